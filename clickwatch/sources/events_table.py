"""Binding a generic event table to ad events.

A table ``event_id, ts TIMESTAMP_NTZ, user_id, event_type, value, props``
becomes ad events: the time is ``ts`` in whole UTC epoch seconds, the
address is derived from the user id, the type is the event type, and the
category is ``1000 + (k mod 10)`` as text where ``props`` is ``{"k": k}``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwatch.functions.addresses import USER_PREFIX, id_to_ip
from clickwatch.functions.times import epoch_seconds

# First category id and number of categories of the bound events.
CATEGORY_BASE = 1000
CATEGORY_COUNT = 10


def bind_events(events: DataFrame, prefix: str = USER_PREFIX) -> DataFrame:
    """Columns ``event_id, unix_time, ip, type, category_id`` (category as text)."""
    k = F.get_json_object(F.col("props"), "$.k").cast("bigint")
    category = (F.lit(CATEGORY_BASE) + F.pmod(k, F.lit(CATEGORY_COUNT))).cast("string")
    return events.select(
        "event_id", epoch_seconds(F.col("ts")).alias("unix_time"),
        id_to_ip(F.col("user_id"), prefix).alias("ip"), F.col("event_type").alias("type"),
        category.alias("category_id"))


def bound_click_view_events(events: DataFrame, prefix: str = USER_PREFIX) -> DataFrame:
    """Bound clicks and views as detection events (ip, event_time, category_id, click, view)."""
    b = bind_events(events, prefix).filter(F.col("type").isin("click", "view"))
    return b.select("event_id", "ip", F.col("unix_time").alias("event_time"), "category_id",
                    (F.col("type") == "click").cast("bigint").alias("click"),
                    (F.col("type") == "view").cast("bigint").alias("view"))


def wire_line(unix_time, category_id, ip, type_, extra: dict | None = None):
    """One ad log line: unix_time as digit text, category as a number, ip and type as text."""
    fields = [unix_time.cast("string").alias("unix_time"),
              category_id.cast("bigint").alias("category_id"),
              ip.alias("ip"), type_.alias("type")]
    for name, col in (extra or {}).items():
        fields.append(col.alias(name))
    return F.to_json(F.struct(*fields))
