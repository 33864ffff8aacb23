"""Approximate traffic statistics with bounded error.

* Distinct ips per minute: HyperLogLog++ (``approx_count_distinct``),
  merged map-side, so ips never shuffle.
* Ratio quantiles per hour: Spark's percentile sketch.
* Heavy hitters per hour: exact counts, which cost no more than a summary here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwatch.functions.times import floor_to


def active_ips_per_minute(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ips per minute of event time."""
    return (events.groupBy(floor_to(F.col("event_time"), 60).alias("minute"))
            .agg(F.approx_count_distinct("ip", rsd).cast("double").alias("n_ips_estimate")))


def ctr_quantiles_by_hour(ratios: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact window count and approximate 50th, 90th and 99th percentile ratio per hour."""
    q = F.percentile_approx("ctr", [0.5, 0.9, 0.99], accuracy)
    return (ratios.groupBy(floor_to(F.col("window_end"), 3600).alias("hour"))
            .agg(F.count("*").alias("n_windows"), q.alias("q"))
            .select("hour", "n_windows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def heavy_hitters_by_hour(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Ips carrying at least ``share`` of an hour's events, with their event counts.

    Each task first counts its own ``(hour, ip)`` pairs, so what is shuffled is
    one number per pair and task, and the counts are exact.
    """
    counts = (events.groupBy(floor_to(F.col("event_time"), 3600).alias("hour"), "ip")
              .agg(F.count("*").alias("n")))
    totals = counts.groupBy("hour").agg(F.sum("n").alias("total"))
    return (counts.join(totals, "hour").filter(F.col("n") >= F.lit(share) * F.col("total"))
            .select("hour", "ip", F.col("n").cast("double").alias("est_events")))
