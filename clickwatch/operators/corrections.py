"""Verdicts that late events and repaired dead letters change.

The first detection of a window counts what had arrived when it was run. Later
lines and dead letters that could be repaired belong to the window too. Both
counts come from one aggregation: every event is marked in each of its windows
as in time or not, so no window is profiled twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwatch.operators.detection import VERDICT_COLUMNS
from clickwatch.operators.ingest import repair_dead_letters, valid_line_events
from clickwatch.operators.profiles import add_ratio, window_starts
from clickwatch.operators.rules import first_rule
from clickwatch.settings import DetectionSettings

CHANGE_COLUMNS = ("ip", "window_start", "window_end", "old_n_events", "n_events", "ctr", "old_first_rule", "first_rule")


def all_line_events(lines: DataFrame) -> DataFrame:
    """Detection events of ``value, arrived_at``, with ``arrived`` in microseconds; it is null for repaired dead letters."""
    lines = lines.select("value", "arrived_at")
    columns = ("ip", "event_time", "category_id", "click", "view", "arrived")
    valid = valid_line_events(lines).withColumn("arrived", F.unix_micros("arrived_at")).select(*columns)
    repaired = repair_dead_letters(lines, "arrived_at").filter("reject_reason IS NULL").select(
        "ip", "event_time", "category_id", (F.col("topic") == "clicks").cast("bigint").alias("click"),
        (F.col("topic") == "views").cast("bigint").alias("view"), F.lit(None).cast("bigint").alias("arrived"))
    return valid.unionByName(repaired)


def first_and_corrected_windows(events: DataFrame, settings: DetectionSettings, wait_s: int = 1) -> DataFrame:
    """Every window of ``events`` as it was first detected, ``wait_s`` after its end, and as it is with all events.

    Besides the usual columns there are ``old_n_events``, ``old_first_rule``
    and ``first``, the flagged row of the first detection (else null).
    """
    copies = events.withColumn("window_start", F.explode(window_starts(F.col("event_time"), settings.window_s, settings.slide_s)))
    closing = (F.col("window_start") + settings.window_s + wait_s) * 1_000_000
    in_time = F.coalesce(F.col("arrived") < closing, F.lit(False))
    per_category = copies.groupBy("ip", "window_start", "category_id").agg(
        F.sum("click").alias("c"), F.sum("view").alias("v"), F.count_if(in_time).alias("old"),
        F.sum(F.when(in_time, F.col("click")).otherwise(0)).alias("old_c"), F.sum(F.when(in_time, F.col("view")).otherwise(0)).alias("old_v"))
    counts = per_category.groupBy("ip", "window_start").agg(
        F.sum("c").alias("clicks"), F.sum("v").alias("views"), F.count("category_id").alias("n_categories"),
        F.sum("old_c").alias("old_clicks"), F.sum("old_v").alias("old_views"), F.count_if(F.col("old") > 0).alias("old_n_categories"))
    counts = counts.withColumn("window_end", F.col("window_start") + settings.window_s)

    def scored(counts: DataFrame) -> DataFrame:
        return add_ratio(counts, settings).withColumn("first_rule", first_rule(settings)).drop("effective_views")

    now = scored(counts)
    first = scored(now.select(F.struct(*now.columns).alias("now"), "ip", "window_start", "window_end", F.col("old_clicks").alias("clicks"),
                              F.col("old_views").alias("views"), F.col("old_n_categories").alias("n_categories")))
    return first.select(*[f"now.{c}" for c in VERDICT_COLUMNS], F.col("n_events").alias("old_n_events"),
                        F.col("first_rule").alias("old_first_rule"),
                        F.when(F.col("first_rule").isNotNull(), F.struct(*VERDICT_COLUMNS)).alias("first"))
