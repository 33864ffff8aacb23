"""Inputs that are nearly valid. All rows here are made up for the tests."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from clickwatch.operators.detection import detect_windows
from clickwatch.operators.ingest import ingest_lines
from clickwatch.operators.labels import threshold_fit
from clickwatch.operators.records import topic_events
from clickwatch.settings import DetectionSettings

GOOD = '{"unix_time":"100","category_id":7,"ip":"a","type":"click"}'


def _ingest(spark, *lines):
    df = spark.createDataFrame(list(enumerate(lines)), "line_no int, value string")
    return [r for r in ingest_lines(df).orderBy("line_no").collect()]


@pytest.mark.parametrize("line", [
    GOOD + GOOD, GOOD + ' {"x":1}', GOOD + "," + GOOD, GOOD + "}", GOOD + "]}", GOOD + "]", GOOD + " x", "[" + GOOD + "]",
    GOOD + ',{"_end":"x"}', GOOD + ',{"_end":"x"}]', "1", '"a"', "", " ", "null", "{", GOOD[:-1]])
def test_only_one_whole_object_is_an_event(spark, line):
    bad, good = _ingest(spark, line, " " + GOOD + "\r")
    assert (bad.topic, bad.reject_reason, bad.raw) == ("nonvalid", "malformed_json", line)
    assert (good.topic, good.event_time, good.body) == ("clicks", 100, '{"category_id":7}')


def test_digits_must_end_with_the_text(spark):
    assert _ingest(spark, GOOD.replace("100", "100\\n"))[0].reject_reason == "bad_time"


def test_very_long_integers_keep_their_digits(spark):
    long = "123456789" * 5
    row = _ingest(spark, GOOD[:-1] + f',"n":{long},"s":"a\\"b","o":{{"m":{long}}},"z":null}}')[0]
    assert row.body == f'{{"category_id":7,"n":{long},"o":{{"m":{long}}},"s":"a\\"b","z":null}}' or \
        row.body == f'{{"category_id":7,"n":{long},"s":"a\\"b","o":{{"m":{long}}},"z":null}}'


def test_records_with_damaged_headers_or_categories_are_skipped(spark):
    bodies = ['{"category_id":7}', '{"category_id":"7"}', '{"category_id":"[1]"}', '{"category_id":"true"}',
              '{"category_id":true}', '{"category_id":[1]}', '{"category_id":{"a":1}}', '{"category_id":null}']
    rows = [("clicks", "a", b, [("timestamp", bytearray(b"100"))]) for b in bodies]
    rows.append(("clicks", "a", bodies[0], [("timestamp", bytearray(b"\xff"))]))
    records = spark.createDataFrame(
        rows, "topic string, key string, value string, headers array<struct<key string, value binary>>")
    found = sorted(r.category_id for r in topic_events(records).collect())
    assert found == ["7", "7", "[1]", "true"]


@pytest.mark.parametrize("windows", [23, 24])
def test_null_ips_are_a_group_for_any_window_length(spark, windows):
    events = spark.createDataFrame([(None, 100, "1", 1, 0), (None, 101, "2", 1, 0), ("a", 100, "1", 0, 1)],
                                   "ip string, event_time long, category_id string, click long, view long")
    settings = DetectionSettings(window_s=windows, slide_s=1)
    rows = detect_windows(events, settings).groupBy("ip").agg(
        F.count("*").alias("n"), F.max("clicks").alias("clicks"), F.max("n_categories").alias("k")).collect()
    assert {(r.ip, r.n, r.clicks, r.k) for r in rows} == {(None, windows + 1, 2, 2), ("a", windows, 0, 1)}


def test_equal_scores_choose_the_smallest_threshold(spark):
    # With 3 bots, 1 hit of 1 (above 2) and 3 hits of 9 (above 1) both give F1 = 1/2.
    maxima = {"b1": 3, "b2": 2, "b3": 2, **{f"h{i}": 2 for i in range(6)}, "h9": 1}
    verdicts = spark.createDataFrame([(ip, n, 0, 0.0) for ip, n in maxima.items()],
                                     "ip string, n_events long, n_categories long, ctr double")
    labels = spark.createDataFrame([(ip, "bot" if ip[0] == "b" else "human", "manual_review", datetime(2026, 3, 3), None) for ip in maxima],
                                   "ip string, label string, source string, labeled_at timestamp, note string")
    best = {r.rule: r for r in threshold_fit(verdicts, labels).collect()}["rate"]
    assert (best.threshold, best.f1) == (1.0, 0.5)
