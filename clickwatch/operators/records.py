"""Topic records: keys, indicators, category and time extraction, validity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwatch.functions.json import is_scalar_field, json_field_text
from clickwatch.functions.rows import keep_where
from clickwatch.functions.times import epoch_seconds_utc, epoch_text_to_seconds, last_header_text

CLICK_TOPIC = "clicks"
VIEW_TOPIC = "views"
TIME_HEADER = "timestamp"
CATEGORY_FIELD = "category_id"


def indicator_columns(topic: Column, click_topic: str = CLICK_TOPIC,
                      view_topic: str = VIEW_TOPIC) -> list[Column]:
    """0/1 click and view indicators from the topic name; other topics give 0 and 0."""
    return [F.coalesce((topic == F.lit(click_topic)).cast("bigint"), F.lit(0)).alias("click"),
            F.coalesce((topic == F.lit(view_topic)).cast("bigint"), F.lit(0)).alias("view")]


def event_indicators(records: DataFrame, click_topic: str = CLICK_TOPIC,
                     view_topic: str = VIEW_TOPIC) -> DataFrame:
    """Records keyed by IP with click and view indicators; null keys are skipped."""
    return (records.filter(F.col("key").isNotNull())
            .select("topic", "partition", "offset", F.col("key").alias("ip"),
                    *indicator_columns(F.col("topic"), click_topic, view_topic)))


def category_text(value: Column, field: str = CATEGORY_FIELD) -> Column:
    """The body's category as text; null unless the body is an object that has it as a number or text."""
    text = json_field_text(value, field)
    return F.when(is_scalar_field(value, field, text), text)


def extract_category(records: DataFrame, field: str = CATEGORY_FIELD) -> DataFrame:
    """Add ``category_id``, the category text of each record's body."""
    return records.withColumn("category_id", category_text(F.col("value"), field))


def header_event_time(headers: Column, name: str = TIME_HEADER) -> Column:
    """Event time (epoch seconds) from the last ``name`` header, or null."""
    return epoch_text_to_seconds(last_header_text(headers, name))


def decode_records(records: DataFrame) -> DataFrame:
    """Records with ``arrival`` (whole epoch seconds) and ``event_time`` from headers."""
    return (records.withColumn("arrival", epoch_seconds_utc(F.col("timestamp")))
            .withColumn("event_time", header_event_time(F.col("headers"))))


def second_counts(events: DataFrame) -> DataFrame:
    """Detection events with equal ip, second and category as one row with their clicks and views.

    Profiles of these rows equal those of the events. A query that uses the
    events twice reads and parses them once, because both uses share the
    shuffle of this aggregation.
    """
    return events.groupBy("ip", "event_time", "category_id").agg(F.sum("click").alias("click"), F.sum("view").alias("view"))


def topic_events(records: DataFrame, clock: str = "event", click_topic: str = CLICK_TOPIC,
                 view_topic: str = VIEW_TOPIC, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid records as detection events: ip, event_time, category_id, click, view.

    A record is valid when it has a key and a JSON-object body with a
    category. With ``clock="event"`` its time is the last timestamp header,
    which must be a valid epoch second; with ``clock="arrival"`` it is the
    append time rounded down to the second and headers are ignored.
    Repeated records all count: records carry no event id.
    """
    if clock == "event":
        t = header_event_time(F.col("headers"))
    elif clock == "arrival":
        t = epoch_seconds_utc(F.col("timestamp"))
    else:
        raise ValueError("clock is 'event' or 'arrival'")
    df = records.filter(F.col("key").isNotNull()).select(
        *keep, F.col("key").alias("ip"), t.alias("event_time"),
        category_text(F.col("value")).alias("category_id"),
        *indicator_columns(F.col("topic"), click_topic, view_topic))
    return keep_where(df, F.col("category_id").isNotNull() & F.col("event_time").isNotNull())
