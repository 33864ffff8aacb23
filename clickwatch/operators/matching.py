"""Matching events with the latest earlier mark of the same key, within a reach of seconds.

A range join would compare every event with every mark of its key. Here time
is cut into stretches as long as the reach, so a mark can only matter to events
of its own stretch and the next. Marks are reduced to one per key and second
and listed per key and stretch; a list has at most two entries for each second
of the reach, however busy the key. Events then take part in one equality join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_latest_mark(events: DataFrame, marks: DataFrame, keys: list[str], time: str, reach_s: int,
                     value: Column, name: str) -> DataFrame:
    """``events`` with ``name``: the greatest ``value`` among the marks that lead to each of them, or null.

    A mark leads to an event when all ``keys`` are equal and the mark's
    ``time`` (whole seconds in both tables) is at most ``reach_s`` before the
    event's and not after it. Every event gives exactly one row. A null key or
    time matches nothing. ``value`` must grow with the mark's time.
    """
    stretch = F.floor(F.col(time) / F.lit(reach_s + 1))
    per_second = (marks.groupBy(*keys, F.col(time).alias("_second")).agg(F.max(value).alias("_value")))
    own = F.floor(F.col("_second") / F.lit(reach_s + 1))
    lists = (per_second.withColumn("_stretch", F.explode(F.array(own, own + 1)))
             .groupBy(*keys, "_stretch").agg(F.collect_list(F.struct("_second", "_value")).alias("_marks")))
    leading = F.filter("_marks", lambda m: m["_second"].between(F.col(time) - reach_s, F.col(time)))
    return (events.withColumn("_stretch", stretch).join(lists, [*keys, "_stretch"], "left")
            .select(*events.columns, F.array_max(leading)["_value"].alias(name)))
