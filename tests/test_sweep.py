import random

from pyspark.sql import functions as F

from clickwatch.operators.detection import detect_windows
from clickwatch.operators.profiles import WINDOW_TASKS, aggregate_windows, add_ratio, expand_segments, sweep_segments
from clickwatch.operators.rules import bot_verdict
from clickwatch.settings import DEFAULT_SETTINGS

COLS = ["ip", "window_start", "window_end", "clicks", "views", "n_categories"]


def _random_events(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for ip in ["a", "b", "hot"]:
        t = 1000
        for _ in range(300 if ip == "hot" else 60):
            t += rnd.choice([0, 0, 1, 2, 5, 17, 40, 90])
            for _ in range(rnd.choice([1, 1, 3])):
                rows.append((ip, t, str(rnd.randrange(8)), rnd.randrange(2)))
    rows.append(("a", rows[0][1], rows[0][2], rows[0][3]))
    return spark.createDataFrame([(ip, t, c, k, 1 - k) for ip, t, c, k in rows],
                                 "ip string, event_time bigint, category_id string, click bigint, view bigint")


def test_sweep_equals_direct_for_long_windows(spark):
    for seed, (w, s, chunk) in enumerate([(60, 1, 120), (100, 10, 100), (600, 1, None)]):
        settings = DEFAULT_SETTINGS.replace(window_s=w, slide_s=s)
        ev = _random_events(spark, seed)
        direct = aggregate_windows(ev, settings).select(*COLS)
        sweep = expand_segments(sweep_segments(ev, settings, chunk_s=chunk), settings).select(*COLS)
        assert direct.exceptAll(sweep).count() == 0 and sweep.exceptAll(direct).count() == 0


def test_flagged_only_sweep_matches_filter(spark):
    settings = DEFAULT_SETTINGS.replace(window_s=600, slide_s=1, max_events=40, max_categories=6)
    ev = _random_events(spark, 7)
    full = bot_verdict(add_ratio(aggregate_windows(ev, settings), settings), settings) \
        .filter(F.col("is_bot")).select(*COLS, "first_rule")
    fast = detect_windows(ev, settings, flagged_only=True).select(*COLS, "first_rule")
    assert full.count() > 0
    assert full.exceptAll(fast).count() == 0 and fast.exceptAll(full).count() == 0


def test_chunks_of_long_windows_stay_in_their_tasks(spark):
    # Spark would join the tasks, because it does not know how many changes the events make.
    settings = DEFAULT_SETTINGS.replace(window_s=600, slide_s=1)
    assert sweep_segments(_random_events(spark, 3), settings).rdd.getNumPartitions() >= WINDOW_TASKS
