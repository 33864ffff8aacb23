import pytest

from clickwatch.operators.detection import detect_windows
from clickwatch.settings import DEFAULT_SETTINGS

TUMBLING = DEFAULT_SETTINGS.replace(window_s=6, slide_s=6)

BOUNDARIES = [
    (0, 3, 1, 0.0, None),
    (1, 0, 1, 2.0, None),
    (2, 0, 1, 4.0, "ratio"),
    (3, 1, 1, 3.0, None),
    (7, 2, 1, 3.5, "ratio"),
    (0, 6, 5, 0.0, None),
    (3, 3, 6, 1.0, "categories"),
    (600, 400, 1, 1.5, None),
    (0, 1001, 1, 0.0, "rate"),
    (1000, 0, 1, 2000.0, "ratio"),
    (6, 0, 6, 12.0, "categories"),
    (1000, 1, 6, 1000.0, "rate"),
]


def _events(spark, clicks, views, n_categories):
    rows = []
    for i in range(clicks + views):
        cat = str(1000 + i % n_categories)
        rows.append(("a", 6, cat, int(i < clicks), int(i >= clicks)))
    return spark.createDataFrame(rows, "ip string, event_time bigint, category_id string, click bigint, view bigint")


@pytest.mark.parametrize("clicks,views,n_cat,ctr,rule", BOUNDARIES)
def test_rule_boundaries(spark, clicks, views, n_cat, ctr, rule):
    (r,) = detect_windows(_events(spark, clicks, views, n_cat), TUMBLING).collect()
    assert (r.clicks, r.views, r.n_events, r.n_categories) == (clicks, views, clicks + views, n_cat)
    assert r.ctr == pytest.approx(ctr) and r.first_rule == rule and r.is_bot == (rule is not None)


def test_window_edges(spark):
    ev = spark.createDataFrame([("a", 100, "1", 1, 0), ("a", 105, "1", 0, 1), ("a", 106, "1", 0, 1)],
                               "ip string, event_time bigint, category_id string, click bigint, view bigint")
    got = {r.window_end: (r.clicks, r.views, r.ctr) for r in detect_windows(ev, DEFAULT_SETTINGS).collect()}
    want = {e: (1, 0, 2.0) for e in range(101, 106)}
    want[106] = (1, 1, 1.0)
    want.update({e: (0, 2, 0.0) for e in range(107, 112)})
    want[112] = (0, 1, 0.0)
    assert got == want
