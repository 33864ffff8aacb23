"""Ingest: parse raw ad log lines, promote routing fields, route, and quarantine.

Every step is a projection over the lines, so ingest never shuffles. The
promoted fields are configurable; the defaults are the ad log's wire format.
"""

from __future__ import annotations

import string
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwatch.functions.json import field_text, is_json_object, object_fields, object_without_keys
from clickwatch.functions.rows import keep_where
from clickwatch.functions.times import epoch_seconds_utc, epoch_text_to_seconds

# Reject reasons in the order they are tested; the first that applies wins.
REJECT_REASONS = (
    "malformed_json", "missing_time", "bad_time", "missing_type",
    "unknown_type", "missing_ip", "missing_category",
)


@dataclass(frozen=True)
class IngestSettings:
    """Field names and routing of the ingest step."""

    time_field: str = "unix_time"
    type_field: str = "type"
    key_field: str = "ip"
    category_field: str = "category_id"
    default_type: str = "none"
    routes: dict = field(default_factory=lambda: {"view": "views", "click": "clicks"})
    default_route: str = "nonvalid"

    @property
    def fields(self) -> tuple[str, ...]:
        return (self.time_field, self.category_field, self.key_field, self.type_field)

    @property
    def promoted(self) -> tuple[str, ...]:
        return (self.time_field, self.type_field, self.key_field)


DEFAULT_INGEST = IngestSettings()


def parse_events(lines: DataFrame, value_col: str = "value",
                 settings: IngestSettings = DEFAULT_INGEST) -> DataFrame:
    """Add ``is_object`` and the event fields as text; no line is dropped.

    Lines that are not one JSON object get ``is_object = false`` and null
    fields. The line itself stays in ``value_col``.
    """
    df = lines.withColumn("_parsed", object_fields(value_col, settings.fields))
    df = df.withColumn("is_object", is_json_object(F.col("_parsed")))
    for name in settings.fields:
        df = df.withColumn(name, field_text(F.col("_parsed"), name))
    return df.drop("_parsed")


def promote_timestamp(parsed: DataFrame, settings: IngestSettings = DEFAULT_INGEST,
                      arrival_col: str | None = None, max_ahead_s: int | None = None) -> DataFrame:
    """Lift the time field into ``timestamp`` and convert it to ``event_time``.

    ``event_time`` is epoch seconds when the text is an integer in the
    accepted range, else null; ``time_status`` is ok, missing or bad. With
    ``max_ahead_s``, times further than that past ``arrival_col`` (epoch
    seconds) are bad too, so that one far-future stamp cannot push a
    streaming watermark past everything else.
    """
    text = F.col(settings.time_field)
    seconds = epoch_text_to_seconds(text)
    if max_ahead_s is not None:
        if arrival_col is None:
            raise ValueError("max_ahead_s needs an arrival column")
        seconds = F.when(seconds <= F.col(arrival_col) + F.lit(max_ahead_s), seconds)
    status = (F.when(text.isNull(), F.lit("missing"))
              .when(seconds.isNull(), F.lit("bad")).otherwise(F.lit("ok")))
    return (parsed.withColumn("timestamp", text)
            .withColumn("event_time", seconds)
            .withColumn("time_status", status))


def promote_type(parsed: DataFrame, settings: IngestSettings = DEFAULT_INGEST) -> DataFrame:
    """The routing header: the type text exactly as sent, or the default type."""
    return parsed.withColumn(
        "type_header", F.coalesce(F.col(settings.type_field), F.lit(settings.default_type)))


def promote_key(parsed: DataFrame, settings: IngestSettings = DEFAULT_INGEST) -> DataFrame:
    """The message key: the ip text exactly as sent, null when absent."""
    return parsed.withColumn("key", F.col(settings.key_field))


def strip_promoted(parsed: DataFrame, value_col: str = "value",
                   settings: IngestSettings = DEFAULT_INGEST) -> DataFrame:
    """``body``: the object without the promoted fields, everything else kept."""
    return parsed.withColumn(
        "body", F.when(F.col("is_object"),
                       object_without_keys(F.col(value_col), settings.promoted)))


def route_column(type_text: Column, settings: IngestSettings = DEFAULT_INGEST) -> Column:
    """Topic chosen by exact match of the type text; anything else takes the default route."""
    route = None
    for type_value, topic in settings.routes.items():
        cond = type_text == F.lit(type_value)
        route = F.when(cond, F.lit(topic)) if route is None else route.when(cond, F.lit(topic))
    return F.coalesce(route.otherwise(F.lit(settings.default_route)), F.lit(settings.default_route))


def route_events(parsed: DataFrame, settings: IngestSettings = DEFAULT_INGEST) -> DataFrame:
    """Add ``topic``: decided by the type alone."""
    return parsed.withColumn("topic", route_column(F.col(settings.type_field), settings))


def reject_reason(settings: IngestSettings = DEFAULT_INGEST) -> Column:
    """The first reason a parsed, time-promoted line cannot be routed, or null."""
    type_text = F.col(settings.type_field)
    return (F.when(~F.col("is_object"), F.lit("malformed_json"))
            .when(F.col(settings.time_field).isNull(), F.lit("missing_time"))
            .when(F.col("event_time").isNull(), F.lit("bad_time"))
            .when(type_text.isNull(), F.lit("missing_type"))
            .when(~type_text.isin(*settings.routes), F.lit("unknown_type"))
            .when(F.col(settings.key_field).isNull(), F.lit("missing_ip"))
            .when(F.col(settings.category_field).isNull(), F.lit("missing_category")))


def classify_lines(lines: DataFrame, value_col: str = "value",
                   settings: IngestSettings = DEFAULT_INGEST,
                   arrival_col: str | None = None, max_ahead_s: int | None = None) -> DataFrame:
    """Parse, promote the time and add ``reject_reason``; all input columns stay."""
    parsed = promote_timestamp(parse_events(lines, value_col, settings), settings,
                               arrival_col, max_ahead_s)
    return parsed.withColumn("reject_reason", reject_reason(settings))


def ingest_lines(lines: DataFrame, value_col: str = "value",
                 settings: IngestSettings = DEFAULT_INGEST,
                 arrival_col: str | None = None, max_ahead_s: int | None = None) -> DataFrame:
    """Route every line: clicks and views with key, time and body, the rest set aside.

    Adds ``topic``, ``ip``, ``event_time``, ``category_id``, ``body``,
    ``reject_reason`` and ``raw``. A line with any reject reason goes to the
    default route with its raw text and null ip, time and body; routed lines
    have a null ``raw``. No line is dropped or duplicated.
    """
    df = classify_lines(lines, value_col, settings, arrival_col, max_ahead_s)
    return _route_classified(df, lines.columns, value_col, settings)


def _route_classified(df: DataFrame, columns: list[str], value_col: str, settings: IngestSettings) -> DataFrame:
    ok = F.col("reject_reason").isNull()
    return df.select(
        *columns,
        F.when(ok, route_column(F.col(settings.type_field), settings))
         .otherwise(F.lit(settings.default_route)).alias("topic"),
        F.when(ok, F.col(settings.key_field)).alias("ip"),
        F.when(ok, F.col("event_time")).alias("event_time"),
        F.when(ok, F.col(settings.category_field)).alias("category_id"),
        F.when(ok, object_without_keys(F.col(value_col), settings.promoted)).alias("body"),
        F.col("reject_reason"),
        F.when(~ok, F.col(value_col)).alias("raw"),
    )


def dead_letters(ingested: DataFrame) -> DataFrame:
    """Lines set aside, with their reason and raw text."""
    return keep_where(ingested, F.col("reject_reason").isNotNull())


def repair_dead_letters(lines: DataFrame, arrival_col: str, value_col: str = "value",
                        settings: IngestSettings = DEFAULT_INGEST) -> DataFrame:
    """The dead letters among ``lines``, routed again after two repairs.

    A missing or bad time becomes the arrival time in whole seconds. A type
    that differs from a known one only in ASCII case and surrounding spaces
    becomes that type. The columns are those of :func:`ingest_lines` and
    ``first_reason``, the reason before the repair; lines that were valid at
    first are left out.
    """
    first = classify_lines(lines, value_col, settings).withColumnRenamed("reject_reason", "first_reason")
    dead = keep_where(first, F.col("first_reason").isNotNull())
    arrival = epoch_seconds_utc(F.col(arrival_col))
    plain_type = F.translate(F.trim(F.col(settings.type_field)), string.ascii_uppercase, string.ascii_lowercase)
    repaired = dead.withColumns({
        "event_time": F.coalesce(F.col("event_time"), arrival),
        settings.time_field: F.coalesce(F.col(settings.time_field), arrival.cast("string")),
        settings.type_field: F.when(plain_type.isin(*settings.routes), plain_type).otherwise(F.col(settings.type_field)),
    }).withColumn("reject_reason", reject_reason(settings))
    return _route_classified(repaired, [*lines.columns, "first_reason"], value_col, settings)


def routed_events(ingested: DataFrame) -> DataFrame:
    """Lines routed to a topic: the valid clicks and views."""
    return keep_where(ingested, F.col("reject_reason").isNull())


def valid_line_events(lines: DataFrame, value_col: str = "value",
                      settings: IngestSettings = DEFAULT_INGEST,
                      arrival_col: str | None = None, max_ahead_s: int | None = None) -> DataFrame:
    """Valid clicks and views of raw lines as detection events.

    Columns: the input columns plus ``ip``, ``event_time`` (epoch seconds),
    ``category_id`` (text), ``click`` and ``view`` (0 or 1). The body is
    not rebuilt, so this is the cheap path for detection straight from logs.
    """
    df = classify_lines(lines, value_col, settings, arrival_col, max_ahead_s)
    type_text = F.col(settings.type_field)
    click_type = [k for k, v in settings.routes.items() if v == "clicks"]
    view_type = [k for k, v in settings.routes.items() if v == "views"]
    out = df.select(
        *[c for c in lines.columns],
        F.col(settings.key_field).alias("ip"),
        F.col("event_time"),
        F.col(settings.category_field).alias("category_id"),
        type_text.isin(*click_type).cast("bigint").alias("click"),
        type_text.isin(*view_type).cast("bigint").alias("view"),
        F.col("reject_reason").isNull().alias("_ok"),
    )
    return keep_where(out, F.col("_ok")).drop("_ok")
