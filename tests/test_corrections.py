"""Correction of stored verdicts, on made-up log lines."""

import datetime as dt
import random

from pyspark.sql import functions as F

from clickwatch.operators.corrections import all_line_events, first_and_corrected_windows
from clickwatch.operators.detection import VERDICT_COLUMNS, flagged_windows
from clickwatch.settings import DEFAULT_SETTINGS
from clickwatch.sources.verdicts import StoredVerdicts


def _lines(n=400):
    rng, rows = random.Random(4), []
    for _ in range(n):
        t = 7150 + rng.randrange(120)
        kind = rng.choice(("click", "view", "VIEW ", "other"))
        line = '{"unix_time":%s,"ip":"%s","type":"%s","category_id":%d}' % (rng.choice((t, t, t, '"abc"')), rng.choice("abc"), kind, rng.randrange(9))
        rows.append((line, dt.datetime.fromtimestamp(t + rng.choice((0, 2, 6.5, 300)), dt.timezone.utc)))
    return rows


def test_corrected_verdicts_equal_detection_over_all_events(spark, scratch):
    events = all_line_events(spark.createDataFrame(_lines(), "value string, arrived_at timestamp"))
    windows = first_and_corrected_windows(events, DEFAULT_SETTINGS).persist()
    verdicts = StoredVerdicts(spark, f"{scratch}/verdicts")
    first = windows.filter("first IS NOT NULL").select("first.*")
    verdicts.store(first)
    assert sorted(verdicts.read().collect()) == sorted(first.collect())
    gained = windows.filter("n_events > old_n_events")
    assert gained.filter("old_first_rule IS NOT NULL AND first_rule IS NULL").count() > 0  # some flagged windows become clean
    assert verdicts.correct(gained) == 2  # the windows end in two different hours
    expected = flagged_windows(events, DEFAULT_SETTINGS).select(*VERDICT_COLUMNS)
    assert sorted(verdicts.read().collect()) == sorted(expected.collect())
    assert verdicts.correct(gained) == 0 and verdicts.log.last_committed() == 1
    one_hour = gained.filter(F.col("window_end") < 7200).withColumn("ctr", F.col("ctr") + 1)
    assert verdicts.correct(one_hour) == 1
