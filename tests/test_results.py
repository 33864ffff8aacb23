import datetime as dt

from pyspark.sql import functions as F

from clickwatch.operators.ingest import repair_dead_letters
from clickwatch.operators.matching import with_latest_mark
from clickwatch.operators.results import compact_writes, live_bots, live_ctr
from clickwatch.sources.replay import publish_repaired, read_replayed

LOG = [("a", 100, 4.0, True), ("a", 400, 1.0, False), ("b", 100, 6.0, True), ("b", 500, 5.0, True)]


def _writes(spark):
    rows = []
    wid = 0
    for ip, end, ctr, bot in LOG:
        t = dt.datetime.fromtimestamp(end, dt.timezone.utc)
        rows.append((wid, "ns", "ctr", ip, ctr, t, t)); wid += 1
        if bot:
            rows.append((wid, "ns", "bots", ip, None, t, t)); wid += 1
    return spark.createDataFrame(rows, "write_id bigint, namespace string, table_name string, ip string, "
                                       "ctr double, window_end timestamp, written_at timestamp")


def test_upsert_and_ttl(spark):
    w = _writes(spark)
    expected = {99: (set(), {}), 100: ({"a", "b"}, {"a": 4.0, "b": 6.0}),
                699: ({"a", "b"}, {"a": 1.0, "b": 5.0}), 700: ({"b"}, {"a": 1.0, "b": 5.0}),
                1000: ({"b"}, {"b": 5.0}), 1100: (set(), {})}
    for as_of, (bots, ratios) in expected.items():
        assert {r.ip for r in live_bots(w, as_of, 600).collect()} == bots, as_of
        assert {r.ip: r.ctr for r in live_ctr(w, as_of, 600).collect()} == ratios, as_of


def test_compacted_log_reads_the_same_from_the_cutoff_on(spark):
    w = _writes(spark)
    for cutoff in (99, 100, 400, 699, 700, 1099):
        small = compact_writes(w, cutoff, 600)
        assert small.exceptAll(compact_writes(small, cutoff, 600)).count() == 0
        for as_of in {cutoff, 450, 700, 1000, 1100}:
            if as_of >= cutoff:
                for table in (live_bots, live_ctr):
                    assert sorted(table(small, as_of, 600).collect()) == sorted(table(w, as_of, 600).collect())
    assert compact_writes(w, 1100, 600).count() == 0


def test_marks_lead_to_events_up_to_their_reach(spark):
    marks = spark.createDataFrame([("a", 0), ("a", 10), ("a", 10), (None, 11), ("b", 25)], "k string, t long")
    events = spark.createDataFrame([("a", t) for t in (-1, 0, 9, 10, 15, 16, 16)] + [(None, 11), ("b", 24)],
                                   "k string, t long")
    got = with_latest_mark(events, marks, ["k"], "t", 6, F.col("t"), "mark").collect()
    assert sorted((r.k or "", r.t, r.mark if r.mark is not None else -9) for r in got) == sorted(
        [("", 11, -9), ("a", -1, -9), ("a", 0, 0), ("a", 9, -9), ("a", 10, 10), ("a", 15, 10), ("a", 16, 10),
         ("a", 16, 10), ("b", 24, -9)])


def test_replay_publishes_once(spark, scratch):
    # Made-up lines, damaged on purpose.
    lines = spark.createDataFrame(
        [("f", 1, '{"ip":"a","type":" CLICK","category_id":1,"x":2}', dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)),
         ("f", 2, "{", dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))],
        "source_file string, line_no long, value string, arrived_at timestamp")
    repaired = repair_dead_letters(lines, "arrived_at")
    assert publish_repaired(repaired, scratch, 0) and not publish_repaired(repaired, scratch, 0)
    saved, lost = sorted(read_replayed(spark, scratch).collect(), key=lambda r: r.line_no)
    assert (saved.first_reason, saved.reject_reason, saved.topic, saved.ip, saved.event_time, saved.body) == (
        "missing_time", None, "clicks", "a", 1767225600, '{"category_id":1,"x":2}')
    assert (lost.first_reason, lost.reject_reason, lost.topic) == ("malformed_json", "malformed_json", "nonvalid")
