"""Queries over a generic event table bound to ad events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwatch.functions.addresses import id_to_ip as id_to_ip_col
from clickwatch.functions.times import epoch_seconds as epoch_seconds_col
from clickwatch.operators.detection import flagged_windows
from clickwatch.settings import DetectionSettings
from clickwatch.sources.events_table import bound_click_view_events
from clickwatch.sources.tables import read_table

# Day-scale settings under which every rule fires on the shared event table:
# six-day windows sliding by a day, at most eight events per window.
DAY_SCALE = DetectionSettings(window_s=518400, slide_s=86400, watermark_s=86400, max_events=8,
                              max_categories=5, max_ctr=3.0, zero_views=0.5, ttl_s=172800)


def id_to_ip(spark: SparkSession, base_dir: str, prefix: str = "172.10") -> DataFrame:
    """The dotted address of every event's user id."""
    return read_table(spark, base_dir, "events").select(
        "event_id", id_to_ip_col(F.col("user_id"), prefix).alias("ip"))


def epoch_seconds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole UTC epoch seconds of every event's timestamp."""
    return read_table(spark, base_dir, "events").select(
        "event_id", epoch_seconds_col(F.col("ts")).alias("unix_time"))


def day_scale_bots_on_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flagship bot query on the bound event table under day-scale settings."""
    events = bound_click_view_events(read_table(spark, base_dir, "events"))
    return flagged_windows(events, DAY_SCALE)
