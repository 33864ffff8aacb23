"""Removal of repeated passages against a search of all strings, on made-up texts."""

import random

import numpy as np
import pytest

from clickwatch.llm import repeats
from clickwatch.llm.repeats import SPAN, remove_repeats
from clickwatch.llm.suffix_order import deep_shallow_sort

RNG = random.Random(8)


def _text(n, letters="abcdefgh é"):
    return "".join(RNG.choices(letters, k=n))


def _expected(rows):
    seen, found = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for i in range(len(data) - SPAN + 1):
            string = data[i:i + SPAN]
            if string in seen:
                gone[i:i + SPAN] = True
            seen.add(string)
        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]])))
        found[doc_id] = (bytes(np.frombuffer(data, np.uint8)[~gone]), list(zip(edges[::2].tolist(), edges[1::2].tolist())))
    return found


def _rows():
    passage, line = _text(260), _text(60)
    texts = [_text(300), passage, "ab" + passage[3:150] + "zz" + passage[100:], passage[:99], passage[:100], passage[-101:] + "x",
             None, "", "a" * 700, "b" + "a" * 350, "abc" * 120, passage, passage + passage, _text(99), "ß" * 120]
    for _ in range(60):  # a common line with different surroundings, some of which agree in part
        texts.append(_text(RNG.randint(0, 80), "ab") + passage[200:230] + line + passage[:RNG.randint(0, 40)] + _text(30, "ab"))
    for _ in range(30):
        start = RNG.randrange(160)
        texts.append(_text(RNG.randint(0, 9)) + passage[start:start + RNG.randint(80, 140)] + _text(RNG.randint(0, 9)))
    RNG.shuffle(texts)
    return [(None if i == 7 else i * 5 - 100, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("most_sorted", [repeats.MOST_SORTED, 5])
def test_removed_bytes_equal_brute_force(spark, most_sorted):
    rows = _rows()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, pos int").repartition(4)
    got = {r.doc_id: (bytes(r.kept), [(s.start, s.end) for s in r.removed]) for r in remove_repeats(docs, most_sorted).collect()}
    assert got == _expected(rows)


def test_small_batches_and_pieces_change_nothing(spark, monkeypatch):
    rows = _rows()
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = {r.doc_id: bytes(r.kept) for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert got == {i: kept for i, (kept, _) in _expected(rows).items()}
    data = np.frombuffer("".join(t or "" for _, t in rows).encode(), dtype=np.uint8)
    ends = np.array([500, 501, 3000, len(data)])
    whole = repeats.anchors(data, ends)
    monkeypatch.setattr(repeats, "PIECE", 257)
    assert all((a == b).all() for a, b in zip(whole, repeats.anchors(data, ends)))


def test_repeated_rows_are_one_document(spark):
    text = _text(400)
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (2, text[:150]), (2, text[:150])], "doc_id long, text string")
    got = sorted((r.doc_id, len(r.kept), len(r.removed)) for r in remove_repeats(docs).collect())
    assert got[:2] == [(1, len(text.encode()), 0)] * 2 and got[2:] == [(2, 0, 1)] * 3
    assert remove_repeats(docs.filter("doc_id > 5")).collect() == []


def test_sorted_suffixes():
    rng = np.random.default_rng(4)
    texts = rng.integers(97, 99, (3000, 64), dtype=np.uint8)
    texts[1000:] = texts[rng.integers(0, 20, 2000)]
    texts[1500:, 40:] = rng.integers(97, 99, (1500, 24), dtype=np.uint8)
    groups = rng.integers(-3, 3, len(texts))
    order, common = deep_shallow_sort(groups, texts)
    keys = [(g, t.tobytes()) for g, t in zip(groups[order], texts[order])]
    assert keys == sorted(keys) and sorted(order) == list(range(len(texts)))
    for (g, a), (h, b), n in zip(keys, keys[1:], common[1:]):
        assert n == (-1 if g != h else next((i for i in range(64) if a[i] != b[i]), 64))
