import math
from collections import defaultdict

from pyspark.sql import functions as F

from clickwatch.operators.groups import connected_components
from clickwatch.operators.labels import roc_auc
from clickwatch.plans import analysis, topics


def test_sketches_within_their_bounds(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    events = topics.events_from_topics(spark, base).select("ip", "event_time").collect()
    by_minute, by_hour = defaultdict(set), defaultdict(lambda: defaultdict(int))
    for r in events:
        by_minute[r.event_time - r.event_time % 60].add(r.ip)
        by_hour[r.event_time - r.event_time % 3600][r.ip] += 1
    est = {r.minute: r.n_ips_estimate for r in analysis.active_ips_approx(spark, base).collect()}
    assert set(est) == set(by_minute)
    assert all(abs(est[m] - len(ips)) <= 0.05 * len(ips) for m, ips in by_minute.items())
    hitters = {(r.hour, r.ip): r.est_events for r in analysis.heavy_hitter_ips_approx(spark, base).collect()}
    for hour, counts in by_hour.items():
        n = sum(counts.values())
        for ip, c in counts.items():
            if c >= 0.01 * n:
                assert (hour, ip) in hitters
            if (hour, ip) in hitters:
                assert c >= 0.009 * n and abs(hitters[(hour, ip)] - c) <= 0.001 * n


def test_ratio_quantiles_rank_error(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    ratios = defaultdict(list)
    for r in topics.ctr_rows(spark, base).collect():
        ratios[r.window_end - r.window_end % 3600].append(r.ctr)
    for row in analysis.ctr_quantiles_approx(spark, base).collect():
        values = sorted(ratios[row.hour])
        n = len(values)
        assert row.n_windows == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_threshold_fit_is_the_best_f1(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    labels = {r.ip: r.label for r in analysis.label_resolution(spark, base).collect()
              if r.label in ("bot", "human")}
    maxima = defaultdict(lambda: {"rate": 0.0, "categories": 0.0, "ratio": 0.0})
    for r in topics.bot_verdict(spark, base).collect():
        m = maxima[r.ip]
        m["rate"], m["categories"], m["ratio"] = (max(m["rate"], r.n_events),
                                                  max(m["categories"], r.n_categories), max(m["ratio"], r.ctr))
    fitted = {r.rule: r for r in analysis.threshold_fit_from_labels(spark, base).collect()}
    bots = sum(1 for v in labels.values() if v == "bot")
    for rule in ("rate", "categories", "ratio"):
        values = {ip: maxima[ip][rule] if ip in maxima else 0.0 for ip in labels}
        best = None
        for th in sorted(set(values.values())):
            tp = sum(1 for ip, v in values.items() if v > th and labels[ip] == "bot")
            pp = sum(1 for v in values.values() if v > th)
            p = tp / pp if pp else 0.0
            rc = tp / bots if bots else 0.0
            f1 = 2 * p * rc / (p + rc) if tp else 0.0
            if best is None or f1 > best[0]:
                best = (f1, th)
        assert abs(fitted[rule].f1 - best[0]) < 1e-9 and fitted[rule].threshold == best[1]


def test_score_model_held_out_auc(spark, data_dir):
    scored = analysis.bot_score_model(spark, f"{data_dir}/sf0.1")
    assert scored.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert roc_auc(scored) >= 0.8


def test_components_match_union_find(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("g", "c"), ("h", "i"), ("i", "j"), ("j", "h")]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for u, v in edges:
        parent[find(u)] = find(v)
    groups = defaultdict(set)
    for x in list(parent):
        groups[find(x)].add(x)
    want = {x: min(g) for g in groups.values() for x in g if len(g) > 1}
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(edges, "u string, v string")).collect()}
    assert got == want


def test_episodes_match_a_sort(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    flagged = sorted((r.ip, r.window_end, r.window_start, r.first_rule)
                     for r in topics.bot_windows_from_topics(spark, base).collect())
    want = []
    for ip, end, start, rule in flagged:
        if want and want[-1][0] == ip and want[-1][2] == end - 1:
            want[-1][2] = end
            want[-1][3] += 1
            want[-1][4].add(rule)
        else:
            want.append([ip, start, end, 1, {rule}])
    want = {(w[0], w[1], w[2], w[3], ",".join(sorted(w[4]))) for w in want}
    got = {(r.ip, r.episode_start, r.episode_end, r.n_windows, r.rules)
           for r in analysis.bot_episodes(spark, base).collect()}
    assert got == want


def test_first_flag_delay_matches_minima(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    first_seen = {}
    for r in topics.events_from_topics(spark, base).select("ip", "event_time").collect():
        first_seen[r.ip] = min(first_seen.get(r.ip, r.event_time), r.event_time)
    first_flag = {}
    for r in topics.bot_windows_from_topics(spark, base).collect():
        first_flag[r.ip] = min(first_flag.get(r.ip, r.window_end), r.window_end)
    got = {r.ip: (r.first_seen, r.first_flagged_window_end, r.delay_s)
           for r in analysis.first_flag_delay(spark, base).collect()}
    assert got == {ip: (first_seen[ip], end, end - first_seen[ip]) for ip, end in first_flag.items()}
