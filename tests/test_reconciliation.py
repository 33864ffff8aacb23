import datetime as dt

from clickwatch.operators.reconciliation import log_topic_differences
from clickwatch.sources.topics import TOPIC_RECORD_SCHEMA


def test_lost_and_surplus_events(spark):
    # Made-up lines and records.
    line = '{"unix_time":%s,"type":"%s","ip":"%s","category_id":%s}'
    lines = [line % e for e in [(5, "click", "a", 1), ('"5"', "click", "a", '"1"'), (5, "view", "a", 1), (6, "view", "b", 2),
                                (7, "view", "c", "[1]"), (7, "Click", "c", 1), (8, "view", "d", 1)]] + ["{", None]
    at = dt.datetime(2026, 1, 1)
    records = [(topic, 0, i, ip, '{"category_id":%s}' % c, at, 0, [("timestamp", str(t).encode())])
               for i, (topic, ip, t, c) in enumerate([
                   ("clicks", "a", 5, '"1"'), ("views", "a", 5, 1), ("views", "b", 6, 2), ("views", "b", 6, '"2"'),
                   ("views", "e", 9, 1), ("views", None, 9, 1)])]
    found = log_topic_differences(spark.createDataFrame([(v,) for v in lines], "value string"),
                                  spark.createDataFrame(records, TOPIC_RECORD_SCHEMA))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("clicks", "a", 5, "1", 2, 1), ("views", "b", 6, "2", 1, 2), ("views", "d", 8, "1", 1, 0), ("views", "e", 9, "1", 0, 1)]
