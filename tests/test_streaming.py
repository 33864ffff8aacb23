import datetime as dt
import os
from clickwatch.sources.batch_log import BatchLog
from clickwatch.sources.topics import TOPIC_RECORD_SCHEMA
from clickwatch.operators.records import topic_events


def _records(events, first_offset=0):
    rows = []
    for i, (t, ip, kind, cat) in enumerate(events):
        rows.append(("clicks" if kind == "click" else "views", 0, first_offset + i, ip,
                     '{"category_id":%s}' % cat, dt.datetime.fromtimestamp(t, dt.timezone.utc), 0,
                     [("timestamp", str(t).encode())]))
    return rows


def _append(spark, folder, events, first_offset, stamp):
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    spark.createDataFrame(_records(events, first_offset), TOPIC_RECORD_SCHEMA).coalesce(1) \
        .write.mode("append").parquet(folder)
    for f in set(os.listdir(folder)) - before:
        if f.endswith(".parquet"):
            os.utime(os.path.join(folder, f), (stamp, stamp))


def test_replayed_batch_changes_nothing(spark, scratch):
    log = BatchLog(spark, scratch)
    df = spark.createDataFrame([("a", 1)], "ip string, n int")
    assert log.write(3, {"t": df}) is True
    assert log.write(3, {"t": df}) is False
    assert log.read("t").count() == 1
