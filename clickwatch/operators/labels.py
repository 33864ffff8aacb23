"""Reviewed labels: resolution, rule agreement, threshold fitting and a bot score.

Labeled addresses are a small, bounded share of all traffic, but nothing
here is collected to the driver: every step is an aggregation or a join.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwatch.operators.rules import RULES


def normalise_labels(labels: DataFrame) -> DataFrame:
    """Labels trimmed and lower-cased; exact repeated rows kept once."""
    label = F.lower(F.regexp_replace(F.col("label"), r"^\s+|\s+$", ""))
    return labels.withColumn("label", label).distinct()


def label_resolution(labels: DataFrame) -> DataFrame:
    """One verdict per ip: the label of its latest review, null if reviews at that time disagree."""
    d = normalise_labels(labels)
    per_ip = d.groupBy("ip").agg(
        F.max("labeled_at").alias("labeled_at"), F.count("*").alias("n_reviews"),
        (F.countDistinct("label") > 1).alias("conflicting"))
    latest = (d.join(per_ip.select("ip", "labeled_at"), ["ip", "labeled_at"])
              .groupBy("ip").agg(F.min("label").alias("lo"), F.max("label").alias("hi")))
    return (per_ip.join(latest, "ip")
            .select("ip", F.when(F.col("lo") == F.col("hi"), F.col("lo")).alias("label"),
                    "labeled_at", "n_reviews", "conflicting"))


def resolved_labels(labels: DataFrame) -> DataFrame:
    """Ips with a definite current label, ``bot`` or ``human``."""
    return (label_resolution(labels).filter(F.col("label").isin("bot", "human"))
            .select("ip", "label"))


def rule_maxima(verdicts: DataFrame) -> DataFrame:
    """Per ip: greatest events, categories and ratio over its windows."""
    return verdicts.groupBy("ip").agg(
        F.max("n_events").cast("double").alias("m_rate"),
        F.max("n_categories").cast("double").alias("m_categories"),
        F.max("ctr").alias("m_ratio"))


def label_agreement(verdicts: DataFrame, labels: DataFrame, max_events: int, max_categories: int,
                    max_ctr: float) -> DataFrame:
    """Confusion counts of each rule and of their OR against resolved labels, bot positive."""
    m = rule_maxima(verdicts)
    lab = resolved_labels(labels).join(m, "ip", "left")
    hit = {
        "rate": F.coalesce(F.col("m_rate") > F.lit(max_events), F.lit(False)),
        "categories": F.coalesce(F.col("m_categories") > F.lit(max_categories), F.lit(False)),
        "ratio": F.coalesce(F.col("m_ratio") > F.lit(max_ctr), F.lit(False)),
    }
    hit["any"] = hit["rate"] | hit["categories"] | hit["ratio"]
    bot = F.col("label") == F.lit("bot")
    rows = lab.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), h.alias("hit")) for r, h in hit.items()])).alias("x"), bot.alias("bot"))
    rows = rows.select("x.rule", "x.hit", "bot")
    counts = rows.groupBy("rule").agg(
        F.count_if(F.col("hit") & F.col("bot")).alias("tp"),
        F.count_if(F.col("hit") & ~F.col("bot")).alias("fp"),
        F.count_if(~F.col("hit") & F.col("bot")).alias("fn"),
        F.count_if(~F.col("hit") & ~F.col("bot")).alias("tn"))
    names = verdicts.sparkSession.createDataFrame([(r,) for r in (*RULES, "any")], "rule string")
    zero = F.lit(0).cast("bigint")
    return names.join(F.broadcast(counts), "rule", "left").select(
        "rule", *[F.coalesce(F.col(c), zero).alias(c) for c in ("tp", "fp", "fn", "tn")])


def threshold_fit(verdicts: DataFrame, labels: DataFrame) -> DataFrame:
    """Per rule, the threshold among labeled ips' maxima with the best F1; ties to the smallest.

    A labeled ip without traffic has maxima 0. Candidates are reduced to
    distinct values with bot and human counts before the running sums, so
    the sort per rule is over distinct values only.
    """
    m = rule_maxima(verdicts)
    lab = resolved_labels(labels).join(m, "ip", "left")
    bot = (F.col("label") == F.lit("bot")).cast("bigint")
    vals = lab.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(f"m_{r}"), F.lit(0.0)).alias("m"))
        for r in RULES])).alias("x"), bot.alias("bot")).select("x.rule", "x.m", "bot")
    by_value = vals.groupBy("rule", "m").agg(F.sum("bot").alias("bots"), F.count("*").alias("n"))
    n_bots = vals.groupBy("rule").agg(F.sum("bot").alias("all_bots"))
    above = Window.partitionBy("rule").orderBy(F.col("m").desc()).rowsBetween(Window.unboundedPreceding, -1)
    scored = (by_value.join(n_bots, "rule")
              .withColumn("tp", F.coalesce(F.sum("bots").over(above), F.lit(0)))
              .withColumn("pp", F.coalesce(F.sum("n").over(above), F.lit(0))))
    precision = F.when(F.col("pp") > 0, F.col("tp") / F.col("pp")).otherwise(F.lit(0.0))
    recall = F.when(F.col("all_bots") > 0, F.col("tp") / F.col("all_bots")).otherwise(F.lit(0.0))
    scored = scored.withColumn("precision", precision.cast("double")).withColumn("recall", recall.cast("double"))
    # From whole numbers, so that equal scores are equal and the smallest threshold wins.
    f1 = F.when(F.col("tp") > 0, 2 * F.col("tp") / (F.col("pp") + F.col("all_bots"))).otherwise(F.lit(0.0))
    scored = scored.withColumn("f1", f1.cast("double"))
    best = F.min(F.struct((-F.col("f1")).alias("neg_f1"), F.col("m").alias("threshold"),
                          "precision", "recall", "f1")).alias("b")
    return (scored.groupBy("rule").agg(best)
            .select("rule", F.col("b.threshold").cast("double").alias("threshold"),
                    F.col("b.precision").alias("precision"), F.col("b.recall").alias("recall"),
                    F.col("b.f1").alias("f1")))


FEATURES = ("f_volume", "f_click_share", "f_categories", "f_peak", "f_peak_categories",
            "f_peak_ratio", "f_rate")


# Without labels, people are expected at the mean of all traffic and bots two spreads above it, in every feature.
PRIOR = {"human": 0.0, "bot": 2.0}
PRIOR_LABELS = 5.0


def traffic_features(events: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per-ip features from traffic alone (never from the address text)."""
    totals = events.groupBy("ip").agg(
        F.sum(F.col("click") + F.col("view")).alias("n"), F.sum("click").alias("clicks"),
        F.countDistinct("category_id").alias("cats"),
        (F.max("event_time") - F.min("event_time") + F.lit(1)).alias("span"))
    peaks = verdicts.groupBy("ip").agg(
        F.max("n_events").alias("peak"), F.max("n_categories").alias("peak_cats"),
        F.max("ctr").alias("peak_ratio"))
    return totals.join(peaks, "ip").select(
        "ip",
        F.log1p("n").alias("f_volume"),
        (F.col("clicks") / F.col("n")).alias("f_click_share"),
        F.log1p("cats").alias("f_categories"),
        F.log1p("peak").alias("f_peak"),
        F.log1p("peak_cats").alias("f_peak_categories"),
        F.log1p("peak_ratio").alias("f_peak_ratio"),
        F.log1p(F.col("n") / F.col("span")).alias("f_rate"))


def leave_one_out_scores(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Bot score per labeled ip from a nearest-centroid model fit without that ip.

    Features are standardised over all ips with traffic. For each labeled
    ip the bot and human centroids are recomputed without it, exactly, by
    subtracting its own row from the class sums; its score is
    ``d_human / (d_human + d_bot)`` of its distances to them, in [0, 1]. With
    few labels the centroids stay near where people and bots are expected.
    """
    # The model's parameters are a few numbers: one row of feature means and
    # spreads, and one row of sums per class.
    stats = features.agg(*[F.avg(c).alias(f"mu_{c}") for c in FEATURES],
                         *[F.stddev_pop(c).alias(f"sd_{c}") for c in FEATURES]).first()

    def standard(c: str) -> F.Column:
        mu, sd = stats[f"mu_{c}"] or 0.0, stats[f"sd_{c}"] or 0.0
        return ((F.col(c) - F.lit(mu)) / F.lit(sd if sd > 0 else 1.0)).alias(c)

    z = features.select("ip", *[standard(c) for c in FEATURES])
    lab = resolved_labels(labels).join(z, "ip")
    sums = {r["label"]: r for r in lab.groupBy("label").agg(
        F.count("*").alias("n"), *[F.sum(c).alias(f"s_{c}") for c in FEATURES]).collect()}

    def dist2(cls: str) -> F.Column:
        row = sums.get(cls)
        own = (F.col("label") == F.lit(cls)).cast("double")
        n = F.lit(float(row["n"]) if row else 0.0) - own
        total = None
        for c in FEATURES:
            centroid = (F.lit(float(row[f"s_{c}"]) if row else 0.0) - own * F.col(c) + PRIOR_LABELS * PRIOR[cls]) \
                / (n + PRIOR_LABELS)
            part = (F.col(c) - centroid) * (F.col(c) - centroid)
            total = part if total is None else total + part
        return total

    dh, db = F.sqrt(dist2("human")), F.sqrt(dist2("bot"))
    score = F.when(dh + db == 0, F.lit(0.5)).otherwise(dh / (dh + db))
    return lab.select("ip", "label", score.alias("score"))


def roc_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of ``score`` against ``label`` (bot positive), ties counted half."""
    ranked = scored.withColumn("r", F.avg(F.row_number().over(Window.orderBy("score"))).over(
        Window.partitionBy("score")))
    row = ranked.agg(F.sum(F.when(F.col("label") == "bot", F.col("r"))).alias("rank_sum"),
                     F.count_if(F.col("label") == "bot").alias("p"),
                     F.count_if(F.col("label") == "human").alias("q")).first()
    p, q = row["p"], row["q"]
    if not p or not q:
        return math.nan
    return (row["rank_sum"] - p * (p + 1) / 2) / (p * q)
