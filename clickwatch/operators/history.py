"""What readers of the result tables saw at every past moment, rebuilt from the log of writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TABLE_ROW = ("namespace", "table_name", "ip")
SECOND_US = 1_000_000


def _joined(stretches: DataFrame, keys: list[str], *ties: str) -> DataFrame:
    """Stretches of each key, cut where the next one begins, and joined where they touch with an equal ``ctr``.

    Of several that begin at once the last by ``ties`` counts. ``nth`` numbers
    the result from 1 within each key.
    """
    order = Window.partitionBy(*keys).orderBy("valid_from", *ties)
    following = F.lead("valid_from").over(order)
    cut = (stretches.withColumn("following", following)
           .filter("following IS NULL OR valid_from < following")
           .withColumn("valid_to", F.least("valid_to", "following")))
    goes_on = (F.lag("valid_to").over(order) == F.col("valid_from")) & F.lag("ctr").over(order).eqNullSafe(F.col("ctr"))
    return (cut.withColumn("begins", F.when(goes_on, 0).otherwise(1))
            .withColumn("nth", F.sum("begins").over(order))
            .groupBy(*keys, "nth")
            .agg(F.first("ctr").alias("ctr"), F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to")))


def table_history(writes: DataFrame, ttl_s: int, chunk_s: int = 3600) -> DataFrame:
    """The stretches of time in which a row of the ratio or bot table existed with the same ratio.

    A write replaces the row of its namespace, table and ip when it is written,
    and the row expires ``ttl_s`` seconds later unless it is written again.
    ``ctr`` is null for bots. An address written without end is worked off in
    chunks of ``chunk_s`` seconds: only the first and last stretch of a chunk
    can touch those of other chunks, so only these meet again.
    """
    at = F.unix_micros("written_at")
    rows = writes.filter(F.col("table_name").isin("ctr", "bots") & F.col("ip").isNotNull()).select(
        *TABLE_ROW, "write_id", F.when(F.col("table_name") == "ctr", F.col("ctr")).alias("ctr"),
        at.alias("valid_from"), (at + F.lit(ttl_s * SECOND_US)).alias("valid_to"),
        F.floor(at / F.lit(chunk_s * SECOND_US)).alias("chunk"))
    by_chunk = [*TABLE_ROW, "chunk"]
    last = F.max("nth").over(Window.partitionBy(*by_chunk))
    at_edge = (F.col("nth") == 1) | (F.col("nth") == F.col("last"))
    found = (_joined(rows, by_chunk, "write_id").withColumn("last", last)
             .withColumn("chunk", F.when(~at_edge, F.col("chunk"))))
    return _joined(found, by_chunk).select(
        *TABLE_ROW, "ctr", F.timestamp_micros("valid_from").alias("valid_from"), F.timestamp_micros("valid_to").alias("valid_to"))
