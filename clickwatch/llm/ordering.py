"""Giving every row its neighbours in a total order, without sorting everything in one task.

Rows are dealt into ranges of the order key. The ranges are found from a small
hash-chosen sample of keys, so they are the same in every run and in every
retried task. The first row of each range is also sent to the range before it,
and the last one to the range behind it, so that all neighbours meet.
"""

from __future__ import annotations

from bisect import bisect_right

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# About this many sampled keys decide where the ranges begin.
SAMPLED_KEYS = 4000


def with_ranges(rows: DataFrame, key: str, ranges: int) -> DataFrame:
    """``rows`` with ``range_no``: the number of the range of ``key`` they fall in, from 0; a null key falls in 0."""
    total = rows.count()
    draw = F.shiftrightunsigned(F.xxhash64(key), 12) / F.lit(float(1 << 52))
    sample = rows.select(key).filter(F.col(key).isNotNull() & (draw < SAMPLED_KEYS / max(1, total)))
    keys = sorted(r[0] for r in sample.collect())
    starts = sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)}) if keys else []
    if not starts:
        return rows.withColumn("range_no", F.lit(0))

    @F.pandas_udf("int")
    def number(values: pd.Series) -> pd.Series:
        return values.map(lambda v: bisect_right(starts, v)).astype("int32")

    return rows.withColumn("range_no", F.when(F.col(key).isNull(), 0).otherwise(
        number(F.coalesce(F.col(key), F.lit(starts[0])))))


def with_neighbours(rows: DataFrame, key: str, ranges: int, *ties: str) -> DataFrame:
    """``rows`` dealt by ``range_no`` and sorted by ``range_no, side, key`` and ``ties``.

    ``side`` is 0 for the rows of the range, -1 for the last of the range
    before it and 1 for the first of the next (several if they share ``key``).
    The ranges form a ring: the first follows the last.
    """
    ranged = with_ranges(rows, key, ranges)
    # One row per range, so a single task can order them. A struct also counts a null key.
    ends = (with_ranges(rows.select(key), key, ranges).groupBy("range_no")
            .agg(F.min(F.struct(key)).alias("first"), F.max(F.struct(key)).alias("last")))
    order, everything = Window.orderBy("range_no"), Window.partitionBy()
    before = F.coalesce(F.lag("range_no").over(order), F.max("range_no").over(everything))
    behind = F.coalesce(F.lead("range_no").over(order), F.min("range_no").over(everything))
    sent = (ends.select("first", "last", before.alias("before"), behind.alias("behind")).select(F.explode(F.array(
        F.struct(F.col(f"first.{key}").alias("end_key"), F.col("before").alias("to"), F.lit(1).alias("side")),
        F.struct(F.col(f"last.{key}").alias("end_key"), F.col("behind").alias("to"), F.lit(-1).alias("side")))).alias("s"))
        .groupBy("s.end_key").agg(F.collect_set(F.struct(F.col("s.to").alias("range_no"), "s.side")).alias("sent")))
    own = F.array(F.struct("range_no", F.lit(0).alias("side")))
    places = F.when(F.col("sent").isNull(), own).otherwise(F.concat(own, F.col("sent")))
    # At most two rows for each range, so this side is small for any input.
    return (ranged.join(F.broadcast(sent), F.col(key).eqNullSafe(F.col("end_key")), "left")
            .select(*rows.columns, F.explode(places).alias("sent_to"))
            .select(*rows.columns, "sent_to.range_no", "sent_to.side")
            .repartition(ranges, "range_no").sortWithinPartitions("range_no", "side", key, *ties))
