import datetime as dt

import pytest

from clickwatch.operators.history import table_history

EPOCH = dt.datetime(1970, 1, 1)
NAN = float("nan")


@pytest.mark.parametrize("chunk_s", [1, 7, 100, 3600])
def test_stretches_at_expiry_ties_and_equal_ratios(spark, chunk_s):
    # (table, ip, ratio, seconds): rows live for ten seconds.
    log = [("ctr", "a", 1.0, 0), ("ctr", "a", 1.0, 10), ("ctr", "a", 1.0, 20.000001), ("ctr", "a", 2.0, 25),
           ("ctr", "a", 3.0, 25), ("ctr", "a", 3.0, 26), ("ctr", "a", 1.0, 27), ("ctr", "b", NAN, 0), ("ctr", "b", NAN, 5),
           ("ctr", "b", None, 6), ("ctr", "b", None, 16), ("bots", "a", 5.0, 0), ("bots", "a", None, 9), ("bots", "a", 1.0, 30),
           ("ctr", None, 1.0, 0), ("other", "a", 1.0, 0)]
    writes = spark.createDataFrame(
        [(i, "ns", table, ip, ctr, EPOCH + dt.timedelta(seconds=at)) for i, (table, ip, ctr, at) in enumerate(log)],
        "write_id long, namespace string, table_name string, ip string, ctr double, written_at timestamp")
    got = [(r.table_name, r.ip, str(r.ctr), (r.valid_from - EPOCH).total_seconds(), (r.valid_to - EPOCH).total_seconds())
           for r in table_history(writes, 10, chunk_s).collect()]
    assert sorted(got) == sorted([
        ("ctr", "a", "1.0", 0, 20), ("ctr", "a", "1.0", 20.000001, 25), ("ctr", "a", "3.0", 25, 27), ("ctr", "a", "1.0", 27, 37),
        ("ctr", "b", "nan", 0, 6), ("ctr", "b", "None", 6, 26), ("bots", "a", "None", 0, 19), ("bots", "a", "None", 30, 40)])


def test_no_writes_no_history(spark):
    none = spark.createDataFrame([], "write_id long, namespace string, table_name string, ip string, ctr double, "
                                     "written_at timestamp")
    assert table_history(none, 10).count() == 0
