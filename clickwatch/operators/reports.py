"""Operational reports over events, records and scored windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwatch.functions.text import headers_text
from clickwatch.functions.times import epoch_seconds_utc, floor_to
from clickwatch.operators.records import category_text, header_event_time
from clickwatch.operators.rules import RULES, category_hit, rate_hit, ratio_hit
from clickwatch.settings import DetectionSettings


def rule_hit_summary(verdicts: DataFrame, settings: DetectionSettings) -> DataFrame:
    """Per rule: windows where it holds, holds alone, fires first, and ips concerned.

    Only flagged windows can hold a rule, so they are filtered first; the
    three rules always get a row, zero counts included.
    """
    hits = {"rate": rate_hit(settings), "categories": category_hit(settings), "ratio": ratio_hit(settings)}
    flagged = verdicts.filter(F.col("first_rule").isNotNull())
    per_rule = []
    for name, cond in hits.items():
        others = [c for n, c in hits.items() if n != name]
        only = cond & ~others[0] & ~others[1]
        per_rule.append(F.struct(F.lit(name).alias("rule"), cond.alias("holds"), only.alias("only"),
                                 (F.col("first_rule") == F.lit(name)).alias("first")))
    exploded = flagged.select("ip", F.explode(F.array(*per_rule)).alias("h")).select("ip", "h.*")
    counted = (exploded.filter(F.col("holds")).groupBy("rule")
               .agg(F.count("*").alias("n_windows"), F.count_if(F.col("only")).alias("n_only"),
                    F.count_if(F.col("first")).alias("n_first"), F.countDistinct("ip").alias("n_ips")))
    names = verdicts.sparkSession.createDataFrame([(r,) for r in RULES], "rule string")
    zero = F.lit(0).cast("bigint")
    return (names.join(F.broadcast(counted), "rule", "left")
            .select("rule", *[F.coalesce(F.col(c), zero).alias(c)
                              for c in ("n_windows", "n_only", "n_first", "n_ips")]))


def repeated_records(records: DataFrame) -> DataFrame:
    """Groups of records with identical topic, key, value and headers, delivered twice or more.

    Counting, min and max combine map-side, so a group holding a large
    share of all records still costs one partial row per task.
    """
    g = (records.groupBy("topic", "key", "value", "headers")
         .agg(F.count("*").alias("n_copies"), F.min("timestamp").alias("first_arrival"),
              F.max("timestamp").alias("last_arrival")))
    return g.filter(F.col("n_copies") >= 2).select(
        "topic", "key", "value", headers_text(F.col("headers")).alias("headers_text"),
        "n_copies", "first_arrival", "last_arrival")


def topic_record_defects(records: DataFrame) -> DataFrame:
    """Per topic partition: records detection must skip, by reason, and redelivered copies.

    Records are first reduced to distinct contents (with their copy count),
    so each distinct body is parsed once.
    """
    contents = (records.groupBy("topic", "partition", "key", "value", "headers")
                .agg(F.count("*").alias("n")))
    has_time = F.coalesce(F.exists("headers", lambda h: h["key"] == F.lit("timestamp")), F.lit(False))
    flags = contents.select(
        "topic", "partition", "n",
        F.col("key").isNull().alias("null_key"),
        category_text(F.col("value")).isNull().alias("no_category"),
        (~has_time).alias("no_time"),
        (has_time & header_event_time(F.col("headers")).isNull()).alias("bad_time"))
    skipped = F.col("null_key") | F.col("no_category") | F.col("no_time") | F.col("bad_time")

    def total(flag):
        return F.sum(F.when(flag, F.col("n")).otherwise(F.lit(0))).cast("bigint")

    return flags.groupBy("topic", "partition").agg(
        F.sum("n").cast("bigint").alias("n_records"),
        total(F.col("null_key")).alias("null_key"), total(F.col("no_category")).alias("no_category"),
        total(F.col("no_time")).alias("no_time"), total(F.col("bad_time")).alias("bad_time"),
        total(skipped).alias("n_skipped"), (F.sum("n") - F.count("*")).cast("bigint").alias("n_repeats"))


def ip_activity_summary(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """One line per ip: volume, clicks, views, categories, active span, busiest window."""
    totals = events.groupBy("ip").agg(
        F.sum(F.col("click") + F.col("view")).alias("n_events"), F.sum("click").alias("clicks"), F.sum("view").alias("views"),
        F.countDistinct("category_id").alias("n_categories"),
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"))
    peaks = profiles.groupBy("ip").agg(F.max("n_events").alias("peak_window_events"))
    return totals.join(peaks, "ip").select(
        "ip", "n_events", "clicks", "views", "n_categories", "first_seen", "last_seen",
        "peak_window_events")


def covered_seconds(flagged: DataFrame) -> DataFrame:
    """Distinct ``(ip, second)`` pairs lying in a flagged window of that ip."""
    return (flagged.select("ip", F.explode(F.sequence(
        F.col("window_start"), F.col("window_end") - F.lit(1))).alias("event_time"))
        .distinct())


def category_click_rates(events: DataFrame, flagged: DataFrame, zero_views: float = 0.5) -> DataFrame:
    """Per category and event hour: clicks, views, ips, ratio, and counts outside flagged windows."""
    covered = covered_seconds(flagged).withColumn("in_flagged", F.lit(True))
    e = events.join(covered, ["ip", "event_time"], "left")
    clean = F.col("in_flagged").isNull()
    out = (e.groupBy("category_id", floor_to(F.col("event_time"), 3600).alias("hour"))
           .agg(F.sum("click").alias("clicks"), F.sum("view").alias("views"),
                F.countDistinct("ip").alias("n_ips"),
                F.sum(F.when(clean, F.col("click")).otherwise(F.lit(0))).alias("clean_clicks"),
                F.sum(F.when(clean, F.col("view")).otherwise(F.lit(0))).alias("clean_views")))
    ctr = F.col("clicks").cast("double") / F.when(F.col("views") > 0, F.col("views").cast("double")) \
        .otherwise(F.lit(zero_views))
    return out.select("category_id", "hour", "clicks", "views", "n_ips", ctr.alias("ctr"),
                      "clean_clicks", "clean_views")


def top_flagged_ips(flagged: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` ips flagged in the most windows; ties by ip. A distributed top-k."""
    per_ip = flagged.groupBy("ip").agg(
        F.count("*").alias("n_flagged"), F.min("window_end").alias("first_window_end"),
        F.max("window_end").alias("last_window_end"))
    top = per_ip.orderBy(F.col("n_flagged").desc(), F.col("ip").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("n_flagged").desc(), F.col("ip").asc()))
    return top.select(rank.cast("bigint").alias("rank"), "ip", "n_flagged", "first_window_end",
                      "last_window_end")


def bot_episodes(flagged: DataFrame, step_s: int = 1, chunk_s: int = 3600) -> DataFrame:
    """Maximal runs of an ip's flagged windows whose ends follow each other by ``step_s``.

    Runs are first found inside ``chunk_s`` slices of time (a sort per ip
    and slice), then runs that touch across slices are joined, so no task
    sorts all windows of one ip.
    """
    f = flagged.select("ip", "window_start", "window_end", "first_rule").withColumn(
        "chunk", F.floor(F.col("window_end") / F.lit(chunk_s)))
    in_chunk = Window.partitionBy("ip", "chunk").orderBy("window_end")
    f = f.withColumn("grp", F.col("window_end") - F.row_number().over(in_chunk) * F.lit(step_s))
    runs = f.groupBy("ip", "chunk", "grp").agg(
        F.min("window_start").alias("start"), F.min("window_end").alias("first_end"),
        F.max("window_end").alias("last_end"), F.count("*").alias("n"),
        F.collect_set("first_rule").alias("rules"))
    by_ip = Window.partitionBy("ip").orderBy("first_end")
    new = F.coalesce(F.lag("last_end").over(by_ip) + F.lit(step_s) != F.col("first_end"), F.lit(True))
    runs = runs.withColumn("new", new.cast("int"))
    runs = runs.withColumn("episode", F.sum("new").over(by_ip.rowsBetween(Window.unboundedPreceding, 0)))
    return (runs.groupBy("ip", "episode").agg(
        F.min("start").alias("episode_start"), F.max("last_end").alias("episode_end"),
        F.sum("n").cast("bigint").alias("n_windows"),
        F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_list("rules")))), ",").alias("rules"))
        .drop("episode"))


def first_flag_delay(events: DataFrame, flagged: DataFrame) -> DataFrame:
    """Per flagged ip: first event, first flagged window end, and the seconds between."""
    first_seen = events.groupBy("ip").agg(F.min("event_time").alias("first_seen"))
    first_flag = flagged.groupBy("ip").agg(F.min("window_end").alias("first_flagged_window_end"),
                                           F.count("*").alias("n_flagged"))
    return (first_flag.join(first_seen, "ip")
            .select("ip", "first_seen", "first_flagged_window_end",
                    (F.col("first_flagged_window_end") - F.col("first_seen")).alias("delay_s"), "n_flagged"))
