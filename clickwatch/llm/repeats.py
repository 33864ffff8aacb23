"""Removing passages that already occur earlier in the corpus, by sorting suffixes.

A byte goes if it lies in a string of ``SPAN`` bytes that also starts at an
earlier place. Sorting the suffixes at all places would find these strings, but
would move each text many times over. Few places are enough:

1. Of all grams of ``GRAM`` bytes within a string of ``SPAN`` bytes, the one
   with the least hash is an anchor. Equal strings have the same anchor, so
   only the surroundings of equal anchors need comparing.
2. Anchors with equal surroundings are repeats as a whole. Long copies consist
   of these, and they are told by a hash.
3. What is left lies where a repeated passage begins or ends. Its surroundings
   are fetched, and the suffixes behind and (read backwards) before each gram
   are sorted. Neighbours in these orders tell how far the texts agree.

Some grams have a great many different surroundings, such as a common line.
They are not sorted in one task: their strings are compared one by one in an
aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwatch.llm.suffix_order import deep_shallow_sort
from clickwatch.session import run_dir

SPAN, GRAM = 100, 36
REACH = SPAN - GRAM
# Window starts that are hashed at a time, which bounds the memory for long texts.
PIECE = 1 << 17
# Grams with more different surroundings are not sorted.
MOST_SORTED = 50_000
# Surroundings that are sorted together, at least, in whole grams.
SORTED_ROWS = 50_000
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(100).integers(1, 2**64, 256, dtype=np.uint64)
PLACE = ("doc", "tie", "pos")


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for all places of a piece and its surroundings."""
    size = PIECE + 4 * SPAN
    return tuple(np.multiply.accumulate(np.append(np.uint64(1), np.full(size, base, dtype=np.uint64)))
                 for base in (_BASE, pow(_BASE, -1, 2**64)))


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _slide(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` of each ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values, reach = best(values[:-reach], values[reach:]), 2 * reach
    return best(values[:reach - width], values[width - reach:]) if width > reach else values


def anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the anchors in ``data``, which holds texts that end at ``ends``, with hashes of gram and surroundings."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))]
    power, inverse = _powers()
    starts = np.append(0, ends[:-1])
    for begin in range(0, len(data) - SPAN + 1, PIECE):
        low, windows = max(0, begin - REACH), min(PIECE, len(data) - SPAN + 1 - begin)
        own = data[low:begin + windows + SPAN + REACH]
        sums = np.append(np.uint64(0), np.cumsum(_BYTES[own] * power[:len(own)]))
        at, size = begin - low, windows + REACH
        gram = _mixed((sums[at + GRAM:at + GRAM + size] - sums[at:at + size]) * inverse[at:at + size])
        least = _slide(gram, REACH + 1, np.minimum)
        # Strings that reach across the end of a text have no anchor.
        near = ends[np.searchsorted(ends, begin, "right"):np.searchsorted(ends, begin + windows + SPAN)]
        across = (near[:, None] - np.arange(1, SPAN) - begin).ravel()
        least[across[(across >= 0) & (across < windows)]] = 0
        edge = np.zeros(REACH, dtype=np.uint64)
        chosen = np.flatnonzero(_slide(np.concatenate([edge, least, edge]), REACH + 1, np.maximum) == gram)
        place = begin + chosen
        text = np.searchsorted(ends, place, "right")
        a = np.maximum(place - REACH, starts[text])
        b = np.minimum(place + SPAN, ends[text])
        around = _mixed((sums[b - low] - sums[a - low]) * inverse[a - low]
                        + (place - a).astype(np.uint64) * np.uint64(_BASE) + (b - place).astype(np.uint64))
        found.append((place, gram[chosen], around))
    place, gram, around = map(np.concatenate, zip(*found))
    # Neighbouring pieces can find the same anchor.
    place, first = np.unique(place, return_index=True)
    return place, gram[first], around[first]


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spans that all given spans cover together; touching ones become one."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    fresh = np.append(True, starts[1:] > reach[:-1])
    return starts[fresh], reach[np.append(np.flatnonzero(fresh)[1:] - 1, len(reach) - 1)]


def _joined(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    texts = batch.column("text").cast(pa.binary()).to_pylist()
    return np.frombuffer(b"".join(texts), dtype=np.uint8), np.cumsum([len(t) for t in texts], dtype=np.int64)


ANCHORS = "gram long, around long, doc long, tie int, pos int, repeats_to int"


def _anchor_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors of the texts. What repeats within a batch is reduced to spans, from ``pos`` to ``repeats_to``."""
    for batch in batches:
        # In the order of the corpus, so that of equal anchors the first comes first.
        batch = batch.take(pc.sort_indices(batch, sort_keys=[("doc", "ascending"), ("tie", "ascending")]))
        data, ends = _joined(batch)
        if len(data) < SPAN:
            continue
        place, gram, around = anchors(data, ends)
        text = np.searchsorted(ends, place, "right")
        begin = np.append(0, ends)[text]
        doc, tie = (batch.column(c).to_numpy() for c in ("doc", "tie"))
        both = gram + around * np.uint64(_BASE)
        order = np.argsort(both, kind="stable")
        fresh = np.append(True, both[order[1:]] != both[order[:-1]])[:len(order)]
        first = order[np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))]
        # A repeated row has the same places once more, which are no repeats.
        same = (doc[text[order]] == doc[text[first]]) & (tie[text[order]] == tie[text[first]]) & (
            (place - begin)[order] == (place - begin)[first])
        later, kept = order[~fresh & ~same], order[fresh]
        a, b = merged(np.maximum(place[later] - REACH, begin[later]), np.minimum(place[later] + SPAN, ends[text[later]]))
        # Spans of neighbouring texts can touch; each text gets its own.
        cut = np.searchsorted(ends, a, "right"), np.searchsorted(ends, b - 1, "right")
        spans = [(t, max(x, ends[t - 1] if t else 0), min(y, ends[t])) for x, y, s, e in zip(a, b, *cut) for t in range(s, e + 1)]
        t, x, y = (np.array(c, dtype=np.int64) for c in zip(*spans)) if spans else (np.zeros(0, np.int64),) * 3
        base = np.append(0, ends)[t]
        rows = text[kept]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([gram[kept].view(np.int64), x * 2654435761 + doc[t]])),
            pa.array(np.concatenate([around[kept].view(np.int64), np.zeros(len(t), np.int64)])),
            pa.array(np.concatenate([doc[rows], doc[t]])), pa.array(np.concatenate([tie[rows], tie[t]])),
            pa.array(np.concatenate([place[kept] - begin[kept], x - base]), pa.int32()),
            pa.array(np.concatenate([np.zeros(len(kept), np.int64), y - base]), pa.int32())],
            ["gram", "around", "doc", "tie", "pos", "repeats_to"])


FOUND = "doc long, tie int, pos int, repeats_to int, gram long, nth int"


def _compared_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of anchors whose surroundings occur earlier, and the first anchors of all surroundings to be compared.

    The rows come sorted by gram, surroundings and place. The latter have no
    ``repeats_to``, and ``nth`` numbers the surroundings of a gram from 0. A
    gram with one kind of surroundings has nothing to compare.
    """
    names = ["gram", "around", *PLACE]
    # The first row of the surroundings that the last batch ended with, its number, and whether it waits to be sent.
    last, last_nth, waiting = None, 0, False

    def sent(rows: np.ndarray, spans: bool, grams: np.ndarray, nth: np.ndarray) -> pa.RecordBatch:
        doc, tie, pos = rows
        ends = pa.array(pos + SPAN, pa.int32()) if spans else pa.nulls(len(pos), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(tie, pa.int32()), pa.array(pos - REACH if spans else pos, pa.int32()),
                                           ends, pa.array(grams), pa.array(nth, pa.int32())],
                                          ["doc", "tie", "pos", "repeats_to", "gram", "nth"])

    for batch in batches:
        given = batch.filter(pc.greater(batch.column("repeats_to"), 0))
        if given.num_rows:
            yield pa.RecordBatch.from_arrays([given.column(c) for c in (*PLACE, "repeats_to", "gram")]
                                             + [pa.nulls(given.num_rows, pa.int32())], [*PLACE, "repeats_to", "gram", "nth"])
        batch = batch.filter(pc.equal(batch.column("repeats_to"), 0))
        if not batch.num_rows:
            continue
        # Row 0 stands for what the last batch ended with.
        rows = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in names])
        rows = np.concatenate([rows[:, :1] if last is None else last, rows], axis=1)
        other_gram = rows[0, 1:] != rows[0, :-1]
        other_gram[0] |= last is None
        fresh = other_gram | (rows[1, 1:] != rows[1, :-1])
        number = np.arange(1, rows.shape[1])
        first = np.maximum.accumulate(np.where(fresh, number, 0))
        later = number[~fresh & (rows[2:, 1:] != rows[2:, first]).any(axis=0)]
        if len(later):
            yield sent(rows[2:, later], True, rows[0, later], np.full(len(later), -1))
        count = np.cumsum(fresh)
        gram_start = np.maximum.accumulate(np.where(other_gram, count, -last_nth))
        nth = count - gram_start
        opened = np.flatnonzero(fresh)
        # The first surroundings of a gram are sent when others follow.
        followed = np.append(~other_gram[opened[1:]], False) if len(opened) else np.zeros(0, bool)
        if waiting and len(opened) and not other_gram[opened[0]]:
            yield sent(last[2:], False, last[0], np.zeros(1))
        chosen = opened[(nth[opened] > 0) | followed]
        if len(chosen):
            yield sent(rows[2:, chosen + 1], False, rows[0, chosen + 1], nth[chosen])
        if len(opened):
            last, last_nth = rows[:, opened[-1] + 1:opened[-1] + 2], int(nth[opened[-1]])
            waiting = last_nth == 0


SURROUNDINGS = "gram long, doc long, tie int, pos int, before binary, behind binary"


def _surroundings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What stands before and behind each gram of ``wanted``, at most ``REACH`` bytes each."""
    for batch in batches:
        rows = []
        for text, doc, tie, wanted in zip(*[batch.column(c) for c in ("text", "doc", "tie", "wanted")]):
            data, doc, tie = text.as_py().encode("utf-8"), doc.as_py(), tie.as_py()
            for w in wanted.as_py():
                p = w["pos"]
                rows.append((w["gram"], doc, tie, p, data[max(0, p - REACH):p], data[p + GRAM:p + SPAN]))
        if rows:
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             ["gram", "doc", "tie", "pos", "before", "behind"])


def repeated_spans(grams: np.ndarray, before: list[bytes], behind: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which places repeat an earlier one of their gram, and from and up to where, counted from the gram's start.

    The places are sorted by gram and order in the corpus.
    """
    size = len(grams)
    levels, lengths = [], []
    for texts in ([b[::-1] for b in before], behind):
        matrix = np.frombuffer(b"".join([t.ljust(REACH, b"\0") for t in texts]), dtype=np.uint8).reshape(size, REACH)
        order, common = deep_shallow_sort(grams, matrix)
        lengths.append(np.array([len(t) for t in texts]))
        levels.append((order, common))
    least, most = np.full(size, SPAN), np.full(size, -1)
    for left in range(REACH + 1):
        # Places agree in a string if the same class of suffixes stands on both sides, as far as the string reaches.
        key = np.zeros(size, dtype=np.int64)
        for (order, common), reach in zip(levels, (left, REACH - left)):
            own = np.empty(size, dtype=np.int64)
            own[order] = np.cumsum(common < reach)
            key = key * (size + 1) + own
        whole = np.flatnonzero((lengths[0] >= left) & (lengths[1] >= REACH - left))
        _, first, back = np.unique(key[whole], return_index=True, return_inverse=True)
        again = whole[first[back] != np.arange(len(whole))]
        least[again], most[again] = np.minimum(least[again], left), left
    again = np.flatnonzero(most >= 0)
    return again, -most[again], SPAN - least[again]


def _sorted_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans that repeat an earlier place of the same gram. The rows come sorted by gram and place."""
    held: list[pa.RecordBatch] = []

    def compared(rows: pa.Table) -> pa.RecordBatch:
        # A repeated document has the same places once more.
        keys = np.stack([rows[c].to_numpy().astype(np.int64) for c in ("gram", *PLACE)])
        rows = rows.filter(pa.array(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))))
        again, start, end = repeated_spans(rows["gram"].to_numpy(), rows["before"].to_pylist(), rows["behind"].to_pylist())
        pos = rows["pos"].to_numpy()[again]
        return pa.RecordBatch.from_arrays([pa.array(rows["doc"].to_numpy()[again]), pa.array(rows["tie"].to_numpy()[again]),
                                           pa.array(pos + start, pa.int32()), pa.array(pos + end, pa.int32())],
                                          ["doc", "tie", "pos", "repeats_to"])
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < SORTED_ROWS:
            continue
        rows = pa.Table.from_batches(held)
        grams = rows["gram"].to_numpy()
        # The last gram may go on in the next batch.
        whole = int(np.searchsorted(grams, grams[-1]))
        if whole:
            yield compared(rows.slice(0, whole))
            held = rows.slice(whole).combine_chunks().to_batches()
    if sum(b.num_rows for b in held):
        yield compared(pa.Table.from_batches(held))


def _strings_of_common_grams(rows: DataFrame) -> DataFrame:
    """The same for grams with too many surroundings to sort: each string is a row, and the first place of each is no repeat."""
    around = F.concat("before", F.lit(b"\0" * GRAM), "behind")
    size = F.octet_length("before")
    starts = F.sequence(F.lit(0), F.octet_length("behind") - REACH + size)
    strings = (rows.filter(F.octet_length("behind") + size >= REACH)
               .select("gram", *PLACE, size.alias("size"), around.alias("around"), F.explode(starts).alias("start"))
               .select(*PLACE, (F.col("pos") - F.col("size") + F.col("start")).alias("at"), F.struct(
                   "gram", (F.col("size") - F.col("start")).alias("left"),
                   F.substring("around", F.col("start") + 1, F.lit(SPAN))).alias("string")))
    first = strings.groupBy("string").agg(F.min(F.struct("doc", "tie", "at")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    return (strings.join(first, "string").filter(F.struct("doc", "tie", "at") != F.col("first"))
            .select("doc", "tie", F.col("at").alias("pos"), (F.col("at") + SPAN).alias("repeats_to")))


def _without(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            data, spans = text.as_py().encode("utf-8"), spans.as_py() or []
            # Surroundings end with the text.
            a, b = merged(*(np.clip(np.array([s[k] for s in spans], dtype=np.int64), 0, len(data)) for k in ("pos", "repeats_to")))
            a, b = a.tolist(), b.tolist()
            rows.append((b"".join(data[x:y] for x, y in zip([0, *b], [*a, len(data)])),
                         [{"start": x, "end": y} for x, y in zip(a, b)]))
        kept, removed = zip(*rows) if rows else ((), ())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), pa.array(kept, pa.binary()),
                                          pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                                         ["doc_id", "text", "kept", "removed"])


def remove_repeats(docs: DataFrame, most_sorted: int = MOST_SORTED) -> DataFrame:
    """``doc_id, text, kept, removed`` for every document: the bytes that stay, and the spans of those that go.

    A byte of the text in UTF-8 goes if a string of ``SPAN`` bytes that covers
    it also starts earlier: in a document with a smaller ``doc_id``, or earlier
    in the same one. Strings do not reach across documents, and are judged by
    the given texts, not by what is left of them.

    A null text counts as empty. Documents without ``doc_id`` come first; of
    different texts that share a ``doc_id``, a hash decides which comes first.
    Rows that repeat both ``doc_id`` and text count as one document, and each
    gets its result. Other columns are ignored.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "repeats")
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("doc"), F.hash(text).alias("tie"),
                        "doc_id", text.alias("text"))
    (texts.select("doc", "tie", "text").mapInArrow(_anchor_rows, ANCHORS)
     .repartition("gram").sortWithinPartitions("gram", "around", *PLACE)
     .mapInArrow(_compared_anchors, FOUND).write.parquet(f"{path}/found"))
    found = spark.read.schema(FOUND).parquet(f"{path}/found")
    compared = found.filter("repeats_to IS NULL")
    common = compared.filter(F.col("nth") == most_sorted).select("gram")

    def around(places: DataFrame) -> DataFrame:
        wanted = places.groupBy("doc", "tie").agg(F.collect_set(F.struct("pos", "gram")).alias("wanted"))
        # All joins with the texts have the same keys and columns, so the texts are shuffled once.
        return texts.join(wanted, ["doc", "tie"]).mapInArrow(_surroundings, SURROUNDINGS)

    repeats = (around(compared.join(common, "gram", "left_anti")).repartition("gram").sortWithinPartitions("gram", *PLACE)
               .mapInArrow(_sorted_repeats, "doc long, tie int, pos int, repeats_to int"))
    spans = (found.filter("repeats_to IS NOT NULL").select(*PLACE, "repeats_to").unionByName(repeats)
             .unionByName(_strings_of_common_grams(around(compared.join(common, "gram", "left_semi"))))
             .groupBy("doc", "tie").agg(F.collect_list(F.struct("pos", "repeats_to")).alias("spans")))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (texts.join(spans, ["doc", "tie"], "left").select("doc_id", "text", "spans")
            .mapInArrow(_without, f"doc_id {kind}, text string, kept binary, removed array<struct<start: int, end: int>>"))
