"""How events are dealt out to tasks before they are copied into their windows, on made-up events."""

import random

import pytest

from clickwatch.operators.profiles import WINDOW_TASKS, aggregate_windows
from clickwatch.settings import DetectionSettings


@pytest.mark.parametrize("window_s,slide_s", [(6, 1), (7, 3), (10, 10)])
def test_copies_stay_in_their_task_and_change_no_window(spark, window_s, slide_s):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "b", None]), rng.randrange(-90, 400), rng.choice("xyz"), *rng.choice([(0, 1), (1, 0)])) for _ in range(500)]
    events = spark.createDataFrame(rows, "ip string, event_time bigint, category_id string, click bigint, view bigint")
    settings = DetectionSettings(window_s=window_s, slide_s=slide_s)
    counts = aggregate_windows(events, settings, with_sets=False)
    assert counts.rdd.getNumPartitions() >= WINDOW_TASKS
    expected = aggregate_windows(events, settings, with_sets=True).select(*counts.columns)
    assert counts.exceptAll(expected).count() == 0 and expected.exceptAll(counts).count() == 0


def test_more_events_get_more_tasks(spark):
    events = spark.createDataFrame([("a", 5, "x", 1, 0)], "ip string, event_time bigint, category_id string, click bigint, view bigint")
    settings = DetectionSettings(window_s=6, slide_s=1)
    counts = aggregate_windows(events, settings, with_sets=False, n_events=50_000_000)
    assert counts.rdd.getNumPartitions() == 1500
