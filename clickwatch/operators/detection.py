"""Detection: window profiles scored by the three rules.

Picks the direct or the sweep strategy (see :mod:`clickwatch.operators.profiles`)
from the window geometry; both give identical rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwatch.operators.profiles import (
    add_ratio, expand_segments, sweep_segments, use_sweep, window_profiles,
)
from clickwatch.operators.rules import bot_verdict
from clickwatch.settings import DetectionSettings

VERDICT_COLUMNS = ("ip", "window_start", "window_end", "clicks", "views", "n_events",
                   "n_categories", "ctr", "first_rule")


def detect_windows(events: DataFrame, settings: DetectionSettings, flagged_only: bool = False,
                   need_categories: bool = False, n_events: int = 0) -> DataFrame:
    """Scored IP windows of detection events (ip, event_time, category_id, click, view).

    Columns: ``ip, window_start, window_end, clicks, views, n_events,
    n_categories, effective_views, ctr, first_rule, is_bot`` and, with
    ``need_categories``, the sorted ``categories`` array.
    With ``flagged_only`` only bot windows are returned; the sweep then
    expands only flagged stretches into windows. A caller that knows the
    number of events gives it as ``n_events``, so that large inputs get more tasks.
    """
    if use_sweep(settings) and not need_categories:
        seg = bot_verdict(add_ratio(sweep_segments(events, settings), settings), settings)
        if flagged_only:
            seg = seg.filter(F.col("is_bot"))
        return expand_segments(seg, settings)
    prof = bot_verdict(window_profiles(events, settings, with_sets=need_categories, n_events=n_events), settings)
    if flagged_only:
        prof = prof.filter(F.col("is_bot"))
    return prof


def flagged_windows(events: DataFrame, settings: DetectionSettings) -> DataFrame:
    """Bot windows with the flagship columns."""
    return detect_windows(events, settings, flagged_only=True).select(*VERDICT_COLUMNS)


def multi_profile_windows(events: DataFrame, profiles: dict[str, DetectionSettings],
                          flagged_only: bool = True) -> DataFrame:
    """Detection under several settings profiles at once, tagged with ``profile``.

    Each profile deals out the events, not their copies in its windows. Give
    events that were counted before, so that all profiles share that shuffle.
    """
    parts = [detect_windows(events, s, flagged_only=flagged_only).select(*VERDICT_COLUMNS).withColumn("profile", F.lit(name))
             for name, s in sorted(profiles.items())]
    return reduce(DataFrame.unionByName, parts)
