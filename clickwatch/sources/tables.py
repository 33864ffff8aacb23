"""Reading the named input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables a data folder holds, one parquet dataset each.
AD_TABLES = ("raw_lines", "topic_records", "result_writes", "ip_labels", "rule_profiles", "events")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def streamed_table_path(base_dir: str, name: str) -> str:
    """The path of a named table for a stream: a glob that matches it alone.

    The file source reads a table that is a single file only through a glob.
    """
    path = table_path(base_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, base_dir: str, name: str, partitions: int | None = None) -> DataFrame:
    """A named table of ``base_dir``; columns are pruned by the plans that use it.

    ``partitions`` spreads the rows evenly over that many tasks, at the price
    of a shuffle; it helps only where one row group holds all of a table.
    """
    df = spark.read.parquet(table_path(base_dir, name))
    return df.repartition(partitions) if partitions else df
