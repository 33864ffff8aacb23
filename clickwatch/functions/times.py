"""Epoch-second conversions and validation of event times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latest accepted event time, 9999-12-31 23:59:59 UTC, in epoch seconds.
MAX_EPOCH_SECONDS = 253402300799


def epoch_text_to_seconds(text: Column) -> Column:
    """Epoch seconds from decimal digit text in 0..MAX_EPOCH_SECONDS, else null.

    Signs, blanks, fractions, exponents and anything but ASCII digits are
    rejected, so this never raises under ANSI mode.
    """
    value = F.when(text.rlike(r"\A0*[0-9]{1,12}\z"), text).cast("bigint")
    return F.when(value <= F.lit(MAX_EPOCH_SECONDS), value)


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds (rounded down) of a TIMESTAMP_NTZ read as UTC wall time."""
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")


def epoch_seconds_utc(ts: Column) -> Column:
    """Whole epoch seconds (rounded down) of a TIMESTAMP instant."""
    return F.unix_seconds(ts)


def floor_to(seconds: Column, step: int) -> Column:
    """Round epoch seconds down to a multiple of ``step``."""
    return seconds - F.pmod(seconds, F.lit(step))


def last_header_text(headers: Column, name: str) -> Column:
    """Text of the last header called ``name``; null when there is none or it is not UTF-8."""
    matching = F.filter(headers, lambda h: h["key"] == F.lit(name))
    return F.try_validate_utf8(F.try_element_at(matching, F.lit(-1))["value"].cast("string"))
