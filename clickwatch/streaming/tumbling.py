"""Tumbling profiles straight from the log stream, and the events they drop.

Lines become valid events; times further than ``max_ahead_s`` past a line's
arrival are rejected first, so one far-future stamp cannot close every window.
Windows close under the watermark and are written once (append mode).

Each log file counts as one batch, in order of its latest arrival and then its
name. An event is late, and dropped, when its window's end is at or before its
file's watermark: the greatest event time of earlier files minus the lateness
allowance. A micro-batch may take any number of whole files. They are read side
by side; only one row for each file is needed to know its watermark.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwatch.functions.times import epoch_seconds_utc, floor_to
from clickwatch.operators.detection import VERDICT_COLUMNS
from clickwatch.operators.ingest import valid_line_events
from clickwatch.settings import DetectionSettings
from clickwatch.sources.batch_log import BatchLog
from clickwatch.sources.event_log import number_lines
from clickwatch.streaming.panes import OpenWindows

PROFILE_COLUMNS = VERDICT_COLUMNS
LATE_COLUMNS = ("source_file", "line_no", "ip", "event_time", "window_end", "watermark")


def line_events(lines: DataFrame, max_ahead_s: int) -> DataFrame:
    """Valid events of log lines that carry their own ``arrived_at``."""
    arrived = (lines.select("source_file", "line_no", "value", epoch_seconds_utc(F.col("arrived_at")).alias("arrival")))
    return valid_line_events(arrived, arrival_col="arrival", max_ahead_s=max_ahead_s).drop("value", "arrival")


def file_watermarks(lines: DataFrame, events: DataFrame, newest: int | None, delay_s: int) -> tuple[DataFrame, int | None]:
    """``source_file, watermark`` of the files in ``lines``, and the greatest event time up to the last of them.

    ``newest`` is the greatest event time of all files before. There is one row for each log file.
    """
    arrivals = lines.groupBy("source_file").agg(F.max("arrived_at").alias("arrived_at"))
    times = events.groupBy("source_file").agg(F.max("event_time").alias("event_time"))
    marks = []
    for f in arrivals.join(times, "source_file", "left").orderBy("arrived_at", "source_file").toLocalIterator():
        marks.append((f.source_file, None if newest is None else newest - delay_s))
        newest = max((t for t in (newest, f.event_time) if t is not None), default=None)
    return lines.sparkSession.createDataFrame(marks, "source_file string, watermark bigint"), newest


def _start(lines: DataFrame, log: BatchLog, checkpoint: str, settings: DetectionSettings, max_ahead_s: int, trigger: dict | None,
           log_root: str | None, newest_before: Callable[[], int | None], write: Callable[[DataFrame, int | None, int], None]) -> StreamingQuery:
    """Give ``write`` the events of each micro-batch with ``window_end``, ``watermark`` and whether they are ``late``."""
    if settings.window_s != settings.slide_s:
        raise ValueError("late events are defined for tumbling windows")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Every other id is left free for closing the windows at the end of the input.
        batch_id *= 2
        if log.committed(batch_id):
            return
        if log_root is not None:
            batch = number_lines(batch, log_root).withColumnRenamed("file_modified", "arrived_at")
        events = line_events(batch, max_ahead_s).persist()
        try:
            marks, newest = file_watermarks(batch, events, newest_before(), settings.watermark_s)
            window_end = floor_to(F.col("event_time"), settings.slide_s) + settings.window_s
            judged = events.join(F.broadcast(marks), "source_file").withColumn("window_end", window_end)
            late = F.coalesce(F.col("window_end") <= F.col("watermark"), F.lit(False))
            write(judged.withColumn("late", late), newest, batch_id)
        finally:
            events.unpersist()

    return (lines.writeStream.outputMode("append").foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": f"{settings.slide_s} seconds"})).start())


def _profile_windows(log: BatchLog, settings: DetectionSettings) -> OpenWindows:
    return OpenWindows(log, settings, settings.watermark_s)


def start_tumbling_profiles(lines: DataFrame, out_root: str, checkpoint: str, settings: DetectionSettings,
                            max_ahead_s: int = 3600, trigger: dict | None = None, log_root: str | None = None) -> StreamingQuery:
    """Start writing closed tumbling windows of a stream of lines, whole files at a time.

    The lines were stored with their arrival, or come from the log files under ``log_root``.
    """
    log = BatchLog(lines.sparkSession, out_root)
    windows = _profile_windows(log, settings)

    def write(events: DataFrame, newest: int | None, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        closed = windows.add(events.filter(~F.col("late")), batch_id, attempt)
        log.put(batch_id, attempt, "profiles", closed.select(*PROFILE_COLUMNS))
        log.commit(batch_id, attempt)

    return _start(lines, log, checkpoint, settings, max_ahead_s, trigger, log_root, lambda: windows.progress()[0], write)


def close_tumbling_profiles(spark: SparkSession, out_root: str, settings: DetectionSettings) -> None:
    """Write the windows that a job which has ended left open, when no more input will come."""
    log = BatchLog(spark, out_root)
    windows = _profile_windows(log, settings)
    if windows.any_open():
        batch_id, attempt = log.last_committed() | 1, uuid.uuid4().hex
        log.put(batch_id, attempt, "profiles", windows.close_all(batch_id, attempt).select(*PROFILE_COLUMNS))
        log.commit(batch_id, attempt)


def start_late_event_report(lines: DataFrame, out_root: str, checkpoint: str, settings: DetectionSettings,
                            max_ahead_s: int = 3600, trigger: dict | None = None, log_root: str | None = None) -> StreamingQuery:
    """Start listing the events that the tumbling profiles of the same lines drop as late."""
    spark = lines.sparkSession
    log = BatchLog(spark, out_root)

    def newest_before() -> int | None:
        return log.read_batch("newest", log.last_committed()).first()[0] if log.last_committed() >= 0 else None

    def write(events: DataFrame, newest: int | None, batch_id: int) -> None:
        log.write(batch_id, {"late": events.filter("late").select(*LATE_COLUMNS),
                             "newest": spark.createDataFrame([(newest,)], "newest bigint").coalesce(1)})

    return _start(lines, log, checkpoint, settings, max_ahead_s, trigger, log_root, newest_before, write)
