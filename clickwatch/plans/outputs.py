"""Queries that write outputs and read them back: topics, dumps, tables, the event log.

Each run writes into a new folder under the session's shared folder
(``spark.checkpoint.dir``), so runs never see each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwatch.functions.json import json_field_text, object_without_keys
from clickwatch.functions.times import epoch_seconds_utc
from clickwatch.functions.times import last_header_text
from clickwatch.operators import ingest as ing
from clickwatch.operators import results as res
from clickwatch.operators.corrections import CHANGE_COLUMNS, all_line_events, first_and_corrected_windows
from clickwatch.operators.detection import detect_windows
from clickwatch.operators.records import topic_events
from clickwatch.session import run_dir
from clickwatch.settings import DEFAULT_SETTINGS
from clickwatch.sources import results as tables
from clickwatch.sources.event_log import read_event_log, write_event_log as append_lines
from clickwatch.sources.events_table import bind_events, wire_line
from clickwatch.sources.replay import publish_repaired, read_replayed
from clickwatch.sources.tables import read_table
from clickwatch.sources.verdicts import StoredVerdicts
from clickwatch.sources.topics import parquet_topics, routed_to_records, write_topics as write_topic_records
from clickwatch.plans.results import AS_OF, TTL_S


def _ingested(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = read_table(spark, base_dir, "raw_lines").select("source_file", "line_no", "value")
    return ing.ingest_lines(lines)


def write_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routed clicks and views written as topic records and read back."""
    out = run_dir(spark, "topics")
    routed = ing.routed_events(_ingested(spark, base_dir))
    write_topic_records(routed_to_records(routed, {"source_file": F.col("source_file"),
                                                   "line_no": F.col("line_no")}), out)
    back = spark.read.parquet(out)
    return back.select(
        last_header_text(F.col("headers"), "source_file").alias("source_file"),
        last_header_text(F.col("headers"), "line_no").cast("bigint").alias("line_no"),
        "topic", "key", "value", last_header_text(F.col("headers"), "timestamp").alias("time_header"))


def write_ctr_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first job's ratio writes dumped as text per window end and read back."""
    out = run_dir(spark, "ctr-text")
    w = res.writes_of(read_table(spark, base_dir, "result_writes"), "ctr").filter(
        F.col("namespace") == "dstream")
    tables.write_ctr_text(w, out)
    return tables.read_ctr_text(spark, out)


def write_result_table(spark: SparkSession, base_dir: str, run: str | None = None) -> DataFrame:
    """Ratio writes appended to ``<namespace>.ctr`` per namespace and read back."""
    run = run or uuid.uuid4().hex[:8]
    root = run_dir(spark, "tables")
    w = (read_table(spark, base_dir, "result_writes").filter(F.col("table_name") == "ctr")
         .select("namespace", "write_id", "ip", "ctr", epoch_seconds_utc(F.col("window_end")).alias("window_end")))
    names = [r[0] for r in w.select("namespace").distinct().toLocalIterator()]
    parts = []
    for name in sorted(n for n in names if n is not None):
        db = f"{name}_{run}"
        tables.write_result_table(w.filter(F.col("namespace") == name).drop("namespace"), db, "ctr",
                                  location=f"{root}/{db}.db")
        parts.append(tables.read_result_table(spark, db, "ctr").withColumn("namespace", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("namespace", "write_id", "ip", "ctr", "window_end")


def write_event_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks and views of the event table appended as wire lines and read back.

    Each line carries its ``event_id`` as an extra field, as log lines may;
    the value read back is the wire object without it.
    """
    out = run_dir(spark, "event-log")
    b = bind_events(read_table(spark, base_dir, "events")).filter(F.col("type").isin("click", "view"))
    lines = b.select(wire_line(F.col("unix_time"), F.col("category_id"), F.col("ip"), F.col("type"),
                               {"event_id": F.col("event_id")}).alias("value"))
    append_lines(lines, out)
    back = read_event_log(spark, out)
    return back.select(json_field_text(F.col("value"), "event_id").cast("bigint").alias("event_id"),
                       object_without_keys(F.col("value"), ["event_id"]).alias("value"))


def lines_to_live_tables(spark: SparkSession, base_dir: str, as_of: int = AS_OF,
                         ttl_s: int = TTL_S) -> DataFrame:
    """Raw lines through ingest, topics and detection to the live tables at ``as_of``.

    Dead letters and topic records are written, detection reads the topic
    records back, the ratio and bot logs are written, and the live tables
    are read from them.
    """
    root = run_dir(spark, "lines-to-live")
    ingested = _ingested(spark, base_dir)
    ingested.write.parquet(f"{root}/ingested")
    ingested = spark.read.parquet(f"{root}/ingested")
    ingested.filter(F.col("reject_reason").isNotNull()).select("source_file", "line_no", "reject_reason", "raw") \
        .write.parquet(f"{root}/dead_letters")
    write_topic_records(routed_to_records(ingested.filter(F.col("reject_reason").isNull())), f"{root}/topics")
    records = parquet_topics(spark, f"{root}/topics")
    scored = detect_windows(topic_events(records), DEFAULT_SETTINGS, n_events=records.count())
    scored.select("ip", "ctr", "window_end", "is_bot").write.parquet(f"{root}/windows")
    live = res.live_filter(as_of, ttl_s)
    ratios = spark.read.parquet(f"{root}/windows").filter(live)
    latest = ratios.groupBy("ip").agg(F.max(F.struct("window_end", "ctr")).alias("w"), F.bool_or("is_bot").alias("is_bot"))
    return latest.select("ip", F.col("w.ctr").alias("ctr"), F.col("w.window_end").alias("ratio_window_end"), "is_bot")


def replay_dead_letters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dead letters repaired where their time or type allows it, published to their topics, and read back."""
    out = run_dir(spark, "replay")
    lines = read_table(spark, base_dir, "raw_lines").select("source_file", "line_no", "value", "arrived_at")
    publish_repaired(ing.repair_dead_letters(lines, "arrived_at"), out, replay=0)
    return read_replayed(spark, out).select("source_file", "line_no", "first_reason", "reject_reason", "topic", "ip",
                                            "event_time", "body")


def correct_verdicts_after_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """The windows that late lines and repaired dead letters changed, after the stored verdicts were corrected."""
    root = run_dir(spark, "corrected")
    events = all_line_events(read_table(spark, base_dir, "raw_lines"))
    first_and_corrected_windows(events, DEFAULT_SETTINGS).write.parquet(f"{root}/windows")
    windows = spark.read.parquet(f"{root}/windows")
    verdicts = StoredVerdicts(spark, f"{root}/verdicts")
    verdicts.store(windows.filter("first IS NOT NULL").select("first.*"))
    gained = windows.filter("n_events > old_n_events")
    verdicts.correct(gained)
    return gained.select(*CHANGE_COLUMNS)
