"""Analysis queries: rule health, redelivery, activity, labels, sketches and groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwatch.operators import labels as lab
from clickwatch.operators import reports as rep
from clickwatch.operators import sketches
from clickwatch.operators.detection import detect_windows, flagged_windows
from clickwatch.operators.groups import coordinated_groups
from clickwatch.plans.topics import counted_events, events_from_topics
from clickwatch.session import run_dir, shuffles_removed
from clickwatch.settings import DEFAULT_SETTINGS
from clickwatch.sources.tables import read_table

S = DEFAULT_SETTINGS


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "topic_records")


def _verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return detect_windows(events_from_topics(spark, base_dir), S)


def _flagged_with_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    return detect_windows(events_from_topics(spark, base_dir), S, flagged_only=True,
                          need_categories=True)


def rule_hit_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each rule fires, alone, first, and on how many ips."""
    return rep.rule_hit_summary(_verdicts(spark, base_dir), S)


def repeated_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records delivered more than once with identical content."""
    return rep.repeated_records(_records(spark, base_dir))


def topic_record_defects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: skipped records by reason and redelivered copies."""
    return rep.topic_record_defects(_records(spark, base_dir))


def ip_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One profile line per ip over the whole input."""
    events = counted_events(spark, base_dir)
    return rep.ip_activity_summary(events, detect_windows(events, S))


def category_click_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category and hour, with and without flagged ip windows."""
    events = counted_events(spark, base_dir)
    return rep.category_click_rates(events, flagged_windows(events, S), S.zero_views)


def top_flagged_ips(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """The ips flagged in the most windows."""
    return rep.top_flagged_ips(flagged_windows(events_from_topics(spark, base_dir), S), n)


def bot_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consecutive flagged windows of an ip merged into episodes."""
    return rep.bot_episodes(flagged_windows(events_from_topics(spark, base_dir), S))


def coordinated_ip_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged ips linked through shared windows and categories, grouped transitively."""
    return coordinated_groups(_flagged_with_sets(spark, base_dir))


def label_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current verdict per labeled ip, with conflicts shown."""
    return lab.label_resolution(read_table(spark, base_dir, "ip_labels"))


def label_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each rule and their combination scored against reviewed labels."""
    return lab.label_agreement(_verdicts(spark, base_dir), read_table(spark, base_dir, "ip_labels"),
                               S.max_events, S.max_categories, S.max_ctr)


def threshold_fit_from_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best-F1 threshold per rule from reviewed labels."""
    return lab.threshold_fit(_verdicts(spark, base_dir), read_table(spark, base_dir, "ip_labels"))


def bot_score_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leave-one-out bot score per labeled ip with traffic."""
    events = counted_events(spark, base_dir)
    # Stored, one row for each ip, because the model reads them three times.
    path = run_dir(spark, "traffic-features")
    with shuffles_removed(spark):
        lab.traffic_features(events, detect_windows(events, S)).write.parquet(path)
    return lab.leave_one_out_scores(spark.read.parquet(path), read_table(spark, base_dir, "ip_labels"))


def active_ips_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct active ips per minute."""
    return sketches.active_ips_per_minute(events_from_topics(spark, base_dir))


def ctr_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate window-ratio percentiles per hour."""
    return sketches.ctr_quantiles_by_hour(_verdicts(spark, base_dir).select("ctr", "window_end"))


def heavy_hitter_ips_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ips carrying at least one percent of an hour's events."""
    return sketches.heavy_hitters_by_hour(events_from_topics(spark, base_dir))


def first_flag_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long after its first event each flagged ip is first flagged."""
    events = counted_events(spark, base_dir)
    return rep.first_flag_delay(events, flagged_windows(events, S))
