"""The three bot rules and the verdict.

All comparisons are strict. The documented order of the rules, rate, then
categories, then ratio, names the first rule that fires; the verdict is
their OR, so the order never changes which windows are flagged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwatch.settings import DetectionSettings

RULES = ("rate", "categories", "ratio")


def rate_hit(settings: DetectionSettings) -> Column:
    """More events in the window than allowed."""
    return F.col("n_events") > F.lit(settings.max_events)


def category_hit(settings: DetectionSettings) -> Column:
    """More distinct categories in the window than allowed."""
    return F.col("n_categories") > F.lit(settings.max_categories)


def ratio_hit(settings: DetectionSettings) -> Column:
    """More clicks per effective view than allowed."""
    return F.col("ctr") > F.lit(settings.max_ctr)


def rule_event_rate(profile: DataFrame, settings: DetectionSettings) -> DataFrame:
    return profile.withColumn("rate_hit", rate_hit(settings))


def rule_category_spread(profile: DataFrame, settings: DetectionSettings) -> DataFrame:
    return profile.withColumn("category_hit", category_hit(settings))


def rule_click_ratio(profile: DataFrame, settings: DetectionSettings) -> DataFrame:
    return profile.withColumn("ratio_hit", ratio_hit(settings))


def first_rule(settings: DetectionSettings) -> Column:
    """Name of the first rule that fires, in the documented order, or null."""
    return (F.when(rate_hit(settings), F.lit("rate"))
            .when(category_hit(settings), F.lit("categories"))
            .when(ratio_hit(settings), F.lit("ratio")))


def bot_verdict(profile: DataFrame, settings: DetectionSettings) -> DataFrame:
    """Add ``first_rule`` and ``is_bot``; every window stays."""
    return (profile.withColumn("first_rule", first_rule(settings))
            .withColumn("is_bot", F.col("first_rule").isNotNull()))


def bot_rows(verdicts: DataFrame) -> DataFrame:
    """Flagged windows as bot-table rows, never with a null ip."""
    return (verdicts.filter(F.col("is_bot") & F.col("ip").isNotNull())
            .select("ip", "window_end"))
