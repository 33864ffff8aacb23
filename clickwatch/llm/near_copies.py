"""Near copies: documents linked by the Jaccard similarity of their word n-grams.

The link test is a product of the sparse document by n-gram matrix with
itself: overlap counts are accumulated, and pairs below the bound that their
sizes set are discarded. Computing it for all pairs would be quadratic, so the
matrix is first cut into blocks of documents that can have links:

1. Documents with the same set of n-grams become one row of the matrix.
2. Rows that agree in one of many bands of min-hashes and whose sizes and
   sketches allow a link are put into one family. A linked pair misses all
   bands with a probability below 3e-9.
3. Within each family the overlap counts are exact, and so are the links.

Within a family, rows are multiplied with the whole block one at a time, and
only until all rows that were not yet multiplied are in one component. A large
group of near copies is thereby joined after few rows, and no pair is listed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwatch.llm.text import WORD, WORDS, lower_ascii, map_texts, word_hashes
from clickwatch.operators.groups import connected_components
from clickwatch.session import run_dir

SHINGLE_WORDS = 5
# Two documents are linked from this percentage of shared n-grams on.
SIMILARITY_PERCENT = 75
BANDS, ROWS = 36, 3
HASHES = 128
# Of HASHES one-bit min-hashes a linked pair disagrees in 16 on average, and in over 44 with a probability of about 1e-10.
MOST_APART = 44
# A family is split into blocks of about this many n-grams, which bounds a task's memory.
BLOCK_SHINGLES = 1_000_000
_RANDOM = np.random.default_rng(75)
_FACTORS = _RANDOM.integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHORT_FACTORS = (_FACTORS >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_PLACES = _RANDOM.integers(0, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _FACTORS[0]
    return h ^ (h >> np.uint64(29))


def shingles(text: str) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word n-grams of ``text``.

    A text with fewer words has one n-gram of all its words, an empty one none.
    """
    words = WORDS.findall(lower_ascii(text))
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = word_hashes(words)
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    total = np.zeros(n, dtype=np.uint64)
    for i, factor in enumerate(_PLACES[:len(words)]):
        total += hashes[i:i + n] * factor
    return np.unique(_mixed(total))


def signature(text: str) -> tuple:
    """``n_shingles, set_hash, sketch, bands`` of one text."""
    grams = shingles(text)
    if not len(grams):
        return 0, 0, [], []
    short, least = (grams >> np.uint64(32)).astype(np.uint32), np.full(HASHES, 0xFFFFFFFF, dtype=np.uint32)
    for start in range(0, len(short), 1024):
        least = np.minimum(least, (_SHORT_FACTORS[:, None] * short[start:start + 1024]).min(axis=1))
    least = least.astype(np.uint64)
    bits = np.packbits((_mixed(least) & np.uint64(1)).astype(np.uint8)).view(np.int64)
    bands = least[:BANDS * ROWS].reshape(BANDS, ROWS) * _FACTORS[:ROWS]
    keys = _mixed(bands.sum(axis=1) + np.arange(BANDS, dtype=np.uint64))
    return len(grams), int(_mixed(grams).sum().view(np.int64)), bits.tolist(), keys.view(np.int64).tolist()


def join_until_one_rests(size: int, linked_to) -> np.ndarray:
    """Component labels of ``size`` items, where ``linked_to(i)`` tells which items are linked to item ``i``.

    It is called until all items it was not called for have one label, so no
    link between different components can be missed.
    """
    labels, called = np.arange(size), np.zeros(size, dtype=bool)
    at = 0
    while True:
        called[at] = True
        touched = np.unique(labels[linked_to(at)])
        if len(touched) > 1:
            labels[np.isin(labels, touched)] = touched[0]
        resting = np.flatnonzero(~called)
        if not len(resting):
            return labels
        values, counts = np.unique(labels[resting], return_counts=True)
        if len(values) == 1:
            return labels
        at = resting[labels[resting] != values[counts.argmax()]][0]


def _band_links(key: np.ndarray, rep: np.ndarray, n: np.ndarray, sketch: np.ndarray) -> set[tuple[int, int]]:
    """Links within runs of equal ``key`` that join all rows whose sizes and sketches allow it."""
    def alike(i, j):
        close = 100 * np.minimum(n[i], n[j]) >= SIMILARITY_PERCENT * np.maximum(n[i], n[j])
        return close & (np.bitwise_count((sketch[i] ^ sketch[j]).view(np.uint64)).sum(axis=-1) <= MOST_APART)

    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    lengths = np.diff(np.append(starts, len(key)))
    short = np.repeat(lengths <= 8, lengths)
    found = []
    for step in range(1, 8):
        i = np.flatnonzero(short[:-step] & (key[step:] == key[:-step]))
        i = i[alike(i, i + step)]
        found.extend(zip(rep[i].tolist(), rep[i + step].tolist()))
    for start, length in zip(starts[lengths > 8], lengths[lengths > 8]):
        run = slice(start, start + length)
        labels = join_until_one_rests(length, lambda i: alike(start + i, np.arange(start, start + length)))
        found.extend(zip(rep[run][labels].tolist(), rep[run].tolist()))
    return {(u, v) for u, v in found if u != v}


def possible_links(rows: DataFrame) -> DataFrame:
    """Links ``u, v`` that put all rows with a possible link into one family; from ``rep, n_shingles, sketch, bands``."""
    banded = rows.select(F.explode("bands").alias("key"), "rep", "n_shingles", F.col("sketch")[0].alias("s0"),
                         F.col("sketch")[1].alias("s1"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(parts: list[np.ndarray]) -> pa.RecordBatch:
            key, rep, n, s0, s1 = parts
            found = sorted(_band_links(key, rep, n, np.stack([s0, s1], axis=1)))
            return pa.RecordBatch.from_arrays([pa.array([e[i] for e in found], pa.int64()) for i in (0, 1)], ["u", "v"])

        held: list[list[np.ndarray]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(5)]
            # The last run may go on in the next batch.
            cut = int(np.searchsorted(columns[0], columns[0][-1]))
            if cut:
                done = held + [[c[:cut] for c in columns]]
                yield links([np.concatenate(c) for c in zip(*done)])
                held = []
            elif held and held[-1][0][-1] != columns[0][0]:
                yield links([np.concatenate(c) for c in zip(*held)])
                held = []
            held.append([c[cut:] for c in columns])
        if held:
            yield links([np.concatenate(c) for c in zip(*held)])

    return (banded.repartition("key").sortWithinPartitions("key", "rep")
            .mapInArrow(run, "u long, v long").distinct())


def _sharing_rare_columns(places: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Labels that are equal for all rows that can be linked, and mostly differ for others.

    Of two linked rows, each lacks only some of the other's columns. So many
    of the rarest columns of a row, and one more, include a common one.
    """
    row = np.repeat(np.arange(len(sizes)), sizes)
    frequency = np.bincount(places)
    order = np.lexsort((places, frequency[places], row))
    nth = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rare = nth < np.repeat(sizes - -(-percent * sizes // 100) + 1, sizes)
    column, row = places[order][rare], row[rare]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    column_starts = np.flatnonzero(np.append(True, column[1:] != column[:-1]))
    labels, before = np.arange(len(sizes)), None
    while before is None or (labels != before).any():
        before = labels.copy()
        least = np.minimum.reduceat(labels[row], column_starts)
        np.minimum.at(labels, row, np.repeat(least, np.diff(np.append(column_starts, len(column)))))
        labels = labels[labels]
    return labels


def block_components(sets: list[np.ndarray], percent: int = SIMILARITY_PERCENT) -> np.ndarray:
    """Component labels of the rows of a sparse matrix, each given by its column numbers, by exact overlap counts.

    Only rows that share a rare column are multiplied with each other.
    """
    all_sizes = np.array([len(s) for s in sets])
    columns, all_places = np.unique(np.concatenate(sets), return_inverse=True)
    all_starts = np.append(0, np.cumsum(all_sizes)[:-1])
    labels = _sharing_rare_columns(all_places, all_sizes, percent)
    order = np.argsort(labels, kind="stable")
    cuts = np.flatnonzero(np.diff(labels[order])) + 1
    for members in np.split(order, cuts):
        if len(members) == 1:
            continue
        sizes = all_sizes[members]
        starts = np.append(0, np.cumsum(sizes)[:-1])
        places = np.concatenate([all_places[all_starts[m]:all_starts[m] + all_sizes[m]] for m in members])
        row = np.zeros(len(columns), dtype=np.int32)

        def linked_to(i: int) -> np.ndarray:
            own = places[starts[i]:starts[i] + sizes[i]]
            row[own] = 1
            overlap = np.add.reduceat(row[places], starts)
            row[own] = 0
            return 100 * overlap >= percent * (sizes + sizes[i] - overlap)

        labels[members] = members[join_until_one_rests(len(members), linked_to)]
    return labels


def exact_links(members: DataFrame) -> DataFrame:
    """Links ``u, v`` that join the documents of each component; from ``family, doc_id, text``."""
    sets = map_texts(members, lambda text: (shingles(text).view(np.int64).tolist(),), "grams array<long>")
    sizes = members.groupBy("family").agg(F.sum("n_shingles").alias("total"))
    blocks = F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    # Every two blocks of a family meet in one group.
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.struct(F.least(own, other).alias("a"), F.greatest(own, other).alias("b")))
    dealt = (sets.join(sizes.select("family", blocks.alias("blocks")), "family")
             .select("family", "doc_id", "grams", F.explode(pairs).alias("pair"))
             .select("family", "pair.a", "pair.b", "doc_id", "grams"))

    def links(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id")
        ids = group["doc_id"].to_numpy()
        labels = block_components(group["grams"].to_list())
        return pd.DataFrame({"u": ids[labels], "v": ids}).query("u != v")

    return dealt.groupBy("family", "a", "b").applyInPandas(links, "u long, v long")


def _row_key(doc_id: str = "doc_id", text: str = "text") -> list[Column]:
    """``doc, text_hash``: what tells rows apart, also those without ``doc_id`` or with a repeated one."""
    return [F.coalesce(F.col(doc_id).cast("long"), F.lit(2**63 - 1)).alias("doc"),
            F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("text_hash")]


def _components(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The signed rows of ``docs`` with their ``node``, and for each node its component and the component's first row.

    A node is a set of n-grams, so rows that share a ``doc_id`` but not their
    text are told apart.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "signatures")
    texts = docs.select("doc_id", *_row_key(), "text")
    map_texts(texts, signature, "n_shingles long, set_hash long, sketch array<long>, bands array<long>").write.parquet(path)
    signed = spark.read.parquet(path).withColumn("node", F.when(F.col("n_shingles") > 0, F.xxhash64("set_hash", "n_shingles")))
    reps = signed.filter("node IS NOT NULL").groupBy("node").agg(F.min(F.struct("doc", "text_hash")).alias("rep"))
    reps = reps.select("node", "rep.doc", "rep.text_hash")
    distinct = signed.join(reps, ["node", "doc", "text_hash"], "left_semi").dropDuplicates(["node"])
    families = connected_components(possible_links(distinct.withColumn("rep", F.col("node"))))
    members = (families.withColumnRenamed("component", "family").join(reps, "node")
               .join(texts.select("doc", "text_hash", "text"), ["doc", "text_hash"]).dropDuplicates(["node"])
               .join(distinct.select("node", "n_shingles"), "node")
               .select("family", F.col("node").alias("doc_id"), "n_shingles", "text"))
    linked = reps.join(connected_components(exact_links(members)), "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    first = linked.groupBy("component").agg(F.min(F.struct("doc", "text_hash")).alias("first"))
    return signed, linked.join(first, "component").select("node", "first")


def near_copy_components(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    The component is named by the smallest ``doc_id`` that is reachable by
    links; it is null if no row there has one. A null or empty text has no
    n-grams and is linked with nothing. Rows that share a ``doc_id`` are
    compared by their texts, like any others.
    """
    signed, nodes = _components(docs)
    named = F.when(F.col("first.doc") < 2**63 - 1, F.col("first.doc"))
    return (signed.select("doc_id", "n_shingles", "node").join(nodes, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce(named, F.col("doc_id").cast("long")).alias("component_id")))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each component, that of the smallest ``doc_id``, all columns as they were.

    Texts without words are no copies of each other and all stay.
    """
    _, nodes = _components(docs)
    kept = nodes.select("first.*").distinct().select(F.struct("doc", "text_hash").alias("near_copy_key"))
    worded = F.coalesce(F.regexp_like("text", F.lit(WORD)), F.lit(False))
    keyed = docs.withColumn("near_copy_key", F.struct(*_row_key()))
    return (keyed.filter(worded).join(kept, "near_copy_key", "left_semi").dropDuplicates(["near_copy_key"])
            .unionByName(keyed.filter(~worded)).drop("near_copy_key"))
