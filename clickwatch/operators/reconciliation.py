"""Auditing the ingest: are the events of the ad log in their topics, each as often as it was logged?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwatch.functions.json import is_scalar_field
from clickwatch.functions.rows import keep_where
from clickwatch.operators.ingest import DEFAULT_INGEST, IngestSettings, classify_lines, route_column
from clickwatch.operators.records import topic_events

EVENT = ("topic", "ip", "event_time", "category_id")


def logged_events(lines: DataFrame, value_col: str = "value", settings: IngestSettings = DEFAULT_INGEST) -> DataFrame:
    """The clicks and views of log lines with the topic they belong to; their category is a number or a text."""
    found = classify_lines(lines.select(value_col), value_col, settings)
    category = F.col(settings.category_field)
    valid = F.col("reject_reason").isNull() & is_scalar_field(F.col(value_col), settings.category_field, category)
    return keep_where(found.select(
        route_column(F.col(settings.type_field), settings).alias("topic"), F.col(settings.key_field).alias("ip"),
        "event_time", category.alias("category_id"), valid.alias("valid")), F.col("valid")).select(*EVENT)


def log_topic_differences(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Events that the log (``n_lines``) and the topics (``n_records``) hold a different number of times.

    Events carry no id: those with equal topic, ip, time and category are
    counted together. More lines than records are lost events, fewer are
    surplus ones. Both sides are added up in one aggregation, without a join.
    """
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    logged = logged_events(lines).select(*EVENT, one.alias("in_log"), none.alias("in_topic"))
    recorded = topic_events(records, keep=("topic",)).select(*EVENT, none.alias("in_log"), one.alias("in_topic"))
    return (logged.unionByName(recorded).groupBy(*EVENT)
            .agg(F.sum("in_log").alias("n_lines"), F.sum("in_topic").alias("n_records"))
            .filter("n_lines <> n_records"))
