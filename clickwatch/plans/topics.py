"""Queries over the click and view topics: records, window profiles, rules, verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwatch.operators import records as rec
from clickwatch.operators import rules
from clickwatch.operators.detection import (
    VERDICT_COLUMNS, detect_windows, flagged_windows, multi_profile_windows,
)
from clickwatch.operators.matching import with_latest_mark
from clickwatch.settings import DEFAULT_SETTINGS, DetectionSettings, load_profile, load_profiles
from clickwatch.sources import topics as tp
from clickwatch.sources.tables import read_table

RECORD_KEY = ("topic", "partition", "offset")
# The documented window: ten minutes sliding by one second.
LONG_WINDOW = DEFAULT_SETTINGS.replace(window_s=600, slide_s=1)


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "topic_records")


def events_from_topics(spark: SparkSession, base_dir: str, clock: str = "event") -> DataFrame:
    """Valid click and view records as detection events."""
    return rec.topic_events(_records(spark, base_dir), clock=clock)


def counted_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid records counted by ip, second and category, for queries that use them more than once."""
    # Every event has an ip; saying so here gives all uses of the counts the same plan.
    return rec.second_counts(events_from_topics(spark, base_dir).filter(F.col("ip").isNotNull()))


def _profiles(spark: SparkSession, base_dir: str, settings: DetectionSettings = DEFAULT_SETTINGS,
              clock: str = "event", sets: bool = False) -> DataFrame:
    return detect_windows(events_from_topics(spark, base_dir, clock), settings, need_categories=sets)


def read_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both topics with arrival second and header event time decoded."""
    return tp.read_topics(_records(spark, base_dir))


def merge_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clicks and views inputs unioned, every copy kept."""
    r = _records(spark, base_dir)
    return tp.merge_topics(r.filter(F.col("topic") == "clicks"), r.filter(F.col("topic") == "views"))


def event_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records keyed by ip with click and view indicators."""
    return rec.event_indicators(_records(spark, base_dir))


def extract_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category text of every record's body."""
    return rec.extract_category(_records(spark, base_dir)).select(*RECORD_KEY, "category_id")


def click_view_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks and views per ip and sliding window."""
    return _profiles(spark, base_dir).select("ip", "window_start", "window_end", "clicks", "views")


def event_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw event total per ip and sliding window."""
    return _profiles(spark, base_dir).select("ip", "window_end", "n_events")


def category_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted, comma-joined category set per ip and sliding window."""
    return _profiles(spark, base_dir, sets=True).select(
        "ip", "window_end", F.array_join("categories", ",").alias("categories"))


def category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct categories per ip and sliding window."""
    return _profiles(spark, base_dir).select("ip", "window_end", "n_categories")


def effective_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views per ip and window with zero replaced by the configured divisor."""
    return _profiles(spark, base_dir).select("ip", "window_end", "views", "effective_views")


def click_view_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per effective view per ip and window."""
    return _profiles(spark, base_dir).select("ip", "window_end", "clicks", "views", "ctr")


def ctr_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratio-table rows of every ip window."""
    return _profiles(spark, base_dir).select("ip", "ctr", "window_end")


def rule_event_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event-rate rule per ip window."""
    return rules.rule_event_rate(_profiles(spark, base_dir), DEFAULT_SETTINGS).select(
        "ip", "window_end", "n_events", "rate_hit")


def rule_category_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category-spread rule per ip window."""
    return rules.rule_category_spread(_profiles(spark, base_dir), DEFAULT_SETTINGS).select(
        "ip", "window_end", "n_categories", "category_hit")


def rule_click_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Click-ratio rule per ip window."""
    return rules.rule_click_ratio(_profiles(spark, base_dir), DEFAULT_SETTINGS).select(
        "ip", "window_end", "ctr", "ratio_hit")


def bot_verdict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ip window with the first rule that fires and the verdict."""
    return _profiles(spark, base_dir).select(*VERDICT_COLUMNS, "is_bot")


def bot_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bot-table rows: flagged ip windows."""
    return rules.bot_rows(detect_windows(events_from_topics(spark, base_dir), DEFAULT_SETTINGS,
                                         flagged_only=True))


def bot_windows_from_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which ips behaved like bots, in which windows, and why (default settings)."""
    return flagged_windows(events_from_topics(spark, base_dir), DEFAULT_SETTINGS)


def sliding_profiles(spark: SparkSession, base_dir: str, profile: str = "strict_1min") -> DataFrame:
    """All ip windows under a named settings profile, with category sets."""
    settings = load_profile(read_table(spark, base_dir, "rule_profiles"), profile)
    p = _profiles(spark, base_dir, settings, sets=True)
    return p.select(*VERDICT_COLUMNS, F.array_join("categories", ",").alias("categories"))


def arrival_time_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ip windows on arrival time, where nothing is late."""
    return _profiles(spark, base_dir, clock="arrival").select(*VERDICT_COLUMNS)


def verdicts_per_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged ip windows under every settings profile, tagged with the profile."""
    profiles = load_profiles(read_table(spark, base_dir, "rule_profiles"))
    return multi_profile_windows(counted_events(spark, base_dir), profiles)


def long_window_bots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged ip windows of ten minutes sliding by one second."""
    return flagged_windows(events_from_topics(spark, base_dir), LONG_WINDOW)


def clicks_matched_to_views(spark: SparkSession, base_dir: str, reach_s: int = 600) -> DataFrame:
    """Every click with the time of the latest view of the same ad category by the same ip, up to ten minutes before.

    A click without one is on an ad that the address never saw.
    """
    records = _records(spark, base_dir)
    clicks = rec.topic_events(records.filter(F.col("topic") == rec.CLICK_TOPIC), keep=("partition", "offset"))
    views = rec.topic_events(records.filter(F.col("topic") == rec.VIEW_TOPIC))
    return with_latest_mark(clicks, views, ["ip", "category_id"], "event_time", reach_s, F.col("event_time"),
                            "view_time").select("partition", "offset", "ip", "category_id",
                                                F.col("event_time").alias("click_time"), "view_time")
