"""Scores of texts under an n-gram language model, the frequent part of which is kept as an Elias-Fano trie.

The model interpolates word pairs with single words. All words are in it, and
all pairs that occur at least twice, however large the corpus is. Counts are
exact.

What most tokens need, the words and pairs with a given share of all tokens, is
in a trie with a level for each. A pair is stored as the place of its second
word relative to its context, so each level is one increasing sequence, and is
found by a successor search. The probabilities of these pairs are quantised to
16 bits. The levels lie in one file that Spark ships to each machine and that
its workers map; the shares bound its size. All rarer words and pairs stay in a
table that grows with the corpus, and are joined to the texts that have them.
Most pairs of a text are in neither; a bit table of fixed size, shipped beside
the trie, rules most of them out before the join.
"""

from __future__ import annotations

import math
import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwatch.llm.elias_fano import EliasFano
from clickwatch.llm.text import SLICE_ROWS, WORDS, lower_ascii, word_hashes
from clickwatch.session import run_dir, shuffles_removed

# The end of a text is a token of its own, and also the context of the first word.
END = ""
# Words and pairs with such a share of all tokens are in the trie, at most 1 / share of them; others are in the table.
WORD_SHARE, PAIR_SHARE = 5e-7, 2e-7
# Pairs that occur less often say nothing about their context.
LEAST_PAIRS = 2
# The bit table has 2 ** BITS entries, 16 MB. With more pairs than that it rules out fewer, and the join does more.
BITS = 27
DISCOUNT = 0.5
# Log probabilities from 0 down to -LOWEST in steps of LOWEST / 65535.
LOWEST = 13.0


def tokens(text: str) -> np.ndarray:
    return word_hashes(WORDS.findall(lower_ascii(text)) + [END])


def pair_keys(first: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One 64-bit key for each pair of word hashes; ``_pair_key`` is the same for columns."""
    return first ^ (word << np.uint64(1) | word >> np.uint64(63))


def _pair_key(first: str, word: str) -> Column:
    turned = F.shiftleft(word, 1).bitwiseOR(F.shiftrightunsigned(word, 63))
    return F.col(first).bitwiseXOR(turned)


def ngram_counts(texts: DataFrame) -> DataFrame:
    """``first, word, n`` over all of ``text``: how often each word occurs (``first`` is null) and follows another.

    Words are 64-bit hashes. Pairs that occur less than ``LEAST_PAIRS`` times are left out.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            # All texts end with the same token, so what stands before a text is also its own end.
            words = np.concatenate([tokens(t or "") for t in batch.column("text").to_pylist()])
            before = np.roll(words, 1)
            single, n = np.unique(words, return_counts=True)
            _, at, pair_n = np.unique(pair_keys(before, words), return_index=True, return_counts=True)
            first = pa.concat_arrays([pa.nulls(len(single), pa.int64()), pa.array(before[at].view(np.int64))])
            yield pa.RecordBatch.from_arrays([first, pa.array(np.concatenate([single, words[at]]).view(np.int64)),
                                              pa.array(np.concatenate([n, pair_n]), pa.int64())], ["first", "word", "n"])

    return (texts.select("text").mapInArrow(run, "first long, word long, n long").groupBy("first", "word")
            .agg(F.sum("n").alias("n")).filter(F.col("first").isNull() | (F.col("n") >= LEAST_PAIRS)))


@dataclass
class NgramTrie:
    """Words with exact counts, pairs with quantised probabilities, and what each context leaves to single words."""

    words: EliasFano
    counts: np.ndarray
    context_of: np.ndarray  # by word: its number as a context, or -1
    pairs: EliasFano
    pair_scores: np.ndarray
    rest_scores: np.ndarray
    contexts: int
    total: float  # tokens plus the smoothing of all distinct words

    @classmethod
    def build(cls, words: np.ndarray, counts: np.ndarray, contexts: np.ndarray, pairs: np.ndarray,
              pair_n: np.ndarray, total: float, rest: np.ndarray | None = None) -> NgramTrie:
        """``rest`` is what each context leaves to single words; without it, ``pairs`` are all that there are."""
        at = np.searchsorted(words, contexts)
        context_of = np.full(len(words) + 1, -1, dtype=np.int32)
        context_of[at] = np.arange(len(contexts))
        own = counts[at].astype(float)
        first, second = pairs // len(contexts), pairs % len(contexts)
        alone = (own[second] + 0.5) / total
        given = (pair_n - DISCOUNT) / own[first]
        if rest is None:
            rest = 1 - np.bincount(first, weights=given, minlength=len(contexts))

        def quantised(p: np.ndarray) -> np.ndarray:
            return np.round(np.clip(-np.log10(p), 0, LOWEST) * 65535 / LOWEST).astype(np.uint16)

        # One more entry each, which is what place -1 reads for words outside the trie.
        return cls(EliasFano.encode(words), np.append(counts, 0), context_of, EliasFano.encode(pairs.astype(np.uint64)),
                   quantised(np.minimum(given + rest[first] * alone, 1)), np.append(quantised(rest), 0), len(contexts), total)

    def save(self, path: str) -> None:
        """All levels as one file of plain arrays, and the places of the arrays in it."""
        parts = [self.words.low, self.words.bits, self.words.zeros, self.counts, self.context_of, self.pairs.low,
                 self.pairs.bits, self.pairs.zeros, self.pair_scores, self.rest_scores,
                 np.array([self.words.shift, self.words.size, self.pairs.shift, self.pairs.size, self.contexts]),
                 np.array([self.total])]
        with open(path, "wb") as f:
            for part in parts:
                np.lib.format.write_array(f, part)

    @classmethod
    def load(cls, path: str) -> NgramTrie:
        """The trie with its arrays mapped from the file, so that all workers of a machine share its pages."""
        mapped, parts = np.memmap(path, dtype=np.uint8, mode="r"), []
        with open(path, "rb") as f:
            while f.tell() < len(mapped):
                np.lib.format.read_magic(f)
                shape, _, kind = np.lib.format.read_array_header_1_0(f)
                start, size = f.tell(), int(np.prod(shape)) * kind.itemsize
                parts.append(np.frombuffer(mapped, dtype=kind, count=shape[0], offset=start) if size
                             else np.zeros(0, dtype=kind))
                f.seek(start + size)
        (wl, wb, wz, counts, context_of, pl, pb, pz, pair_scores, rest_scores, numbers, total) = parts
        shift, size, pair_shift, pair_size, contexts = numbers.tolist()
        return cls(EliasFano(wl, wb, wz, shift, size), counts, context_of, EliasFano(pl, pb, pz, pair_shift, pair_size),
                   pair_scores, rest_scores, contexts, float(total[0]))

    def score(self, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        """``known, base_score, score``, one of each for each text, and which ``words`` and pairs are in the trie.

        ``words`` are the tokens of many texts in a row, which begin at
        ``starts``; a pair has the place of its second word. The scores lack
        what words and pairs outside the trie add.
        """
        at = _find_repeated(self.words, words)
        known = at >= 0
        base = np.where(known, np.log10((self.counts[at] + 0.5) / self.total), 0.0)
        context = np.where(known, self.context_of[at], -1)
        # All texts end with the same token, so what stands before a text is also its own end.
        before = np.roll(context, 1)
        rest = np.where(before >= 0, self.rest_scores[before] * (-LOWEST / 65535), 0.0)
        score = base + rest
        both = np.flatnonzero((before >= 0) & (context >= 0))
        pair = _find_repeated(self.pairs, (before[both].astype(np.int64) * self.contexts + context[both]).astype(np.uint64))
        found = pair >= 0
        score[both[found]] = self.pair_scores[pair[found]] * (-LOWEST / 65535)
        known_pair = np.zeros(len(words), dtype=bool)
        known_pair[both[found]] = True
        return (np.add.reduceat(known.astype(np.int64), starts), np.add.reduceat(base, starts),
                np.add.reduceat(score, starts), known, known_pair)


def _find_repeated(level: EliasFano, wanted: np.ndarray) -> np.ndarray:
    """``level.find`` with one search for each distinct value, in ascending order."""
    distinct, back = np.unique(wanted, return_inverse=True)
    return level.find(distinct)[back]


_TRIES: dict[str, tuple[NgramTrie, np.ndarray]] = {}


def _shipped(name: str) -> tuple[NgramTrie, np.ndarray]:
    """The trie and the bit table of the pairs outside it."""
    if name not in _TRIES:
        _TRIES.clear()
        _TRIES[name] = (NgramTrie.load(SparkFiles.get(name)),
                        np.memmap(SparkFiles.get(f"{name}-pairs"), dtype=np.uint8, mode="r"))
    return _TRIES[name]


def _bit_table(keys: DataFrame) -> np.ndarray:
    """Bits at the upper ``BITS`` bits of all ``key``."""
    place = F.shiftrightunsigned("key", 64 - BITS) + 1  # counted from 1, as Spark's bitmaps are
    parts = (keys.groupBy(F.bitmap_bucket_number(place).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toArrow())
    table = np.zeros((1 << BITS) // 8, dtype=np.uint8)
    for part, bits in zip(parts["part"], parts["bits"]):
        data = np.frombuffer(bits.as_py(), dtype=np.uint8)
        start = (part.as_py() - 1) * len(data)
        table[start:start + len(data)] = data
    return table


def _has_bit(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - BITS)
    return (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _columns(table: DataFrame) -> list[np.ndarray]:
    return [c.to_numpy() for c in table.toArrow().columns]


def _model_tables(counted: DataFrame, n: int, total: float, path: str) -> tuple[DataFrame, DataFrame]:
    """All words and all pairs of the model, written below ``path``, with what each adds to the score of a text.

    Words: ``word, n, base, rest, in_trie``; ``base`` is the logarithm of the
    probability alone, ``rest`` what the word as a context leaves to single
    words. Pairs: ``first, word, n, gain, in_trie``; ``gain`` is what the pair
    adds to ``base`` of its word and the logarithm of ``rest`` of its context.
    """
    spark = counted.sparkSession
    pairs = counted.filter("first IS NOT NULL")
    given = pairs.groupBy(F.col("first").alias("word")).agg(F.sum(F.col("n") - DISCOUNT).alias("given"))
    (counted.filter("first IS NULL").select("word", "n").join(given, "word", "left")
     .select("word", "n", F.log10((F.col("n") + 0.5) / F.lit(total)).alias("base"),
             (1 - F.coalesce("given", F.lit(0.0)) / F.col("n")).alias("rest"), (F.col("n") >= WORD_SHARE * n).alias("in_trie"))
     .write.parquet(f"{path}/words"))
    words = spark.read.parquet(f"{path}/words")
    context = words.select(F.col("word").alias("first"), F.col("n").alias("first_n"), "rest", F.col("in_trie").alias("first_in"))
    second = words.select("word", "base", F.col("in_trie").alias("word_in"))
    alone = F.col("rest") * F.pow(F.lit(10.0), F.col("base"))
    (pairs.join(context, "first").join(second, "word")
     .select("first", "word", "n", F.log10(1 + (F.col("n") - DISCOUNT) / F.col("first_n") / alone).alias("gain"),
             (F.col("first_in") & F.col("word_in") & (F.col("n") >= PAIR_SHARE * n)).alias("in_trie"))
     .write.parquet(f"{path}/pairs"))
    return words, spark.read.parquet(f"{path}/pairs")


def score_texts(docs: DataFrame, train: DataFrame) -> DataFrame:
    """``docs`` without ``text``, with the log10 probability of each text under a model of the texts in ``train``.

    ``base_score`` is that of single words with add-half smoothing, ``score``
    that of the model; ``n_tokens`` counts the words and the end, ``n_known``
    those that occur in ``train``, which has ``train_tokens``. A null or empty
    text is only its end.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "word-counts")
    with shuffles_removed(spark):
        ngram_counts(train).write.parquet(f"{path}/counts")
    counted = spark.read.parquet(f"{path}/counts")
    n, distinct = counted.filter("first IS NULL").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total = n + 0.5 * (distinct + 1)
    with shuffles_removed(spark):
        words, pairs = _model_tables(counted, n, total, path)
    # The model tables have all that is needed of the counts, whose disk space the scores can use.
    spark.createDataFrame([], counted.schema).write.mode("overwrite").parquet(f"{path}/counts")

    hashes, counts, rest = _columns(words.filter("in_trie").select("word", "n", "rest"))
    order = np.argsort(hashes.view(np.uint64))
    hashes, counts, rest = hashes.view(np.uint64)[order], counts[order], rest[order]
    # Only words that are as frequent themselves can be in a frequent pair.
    often = counts >= max(LEAST_PAIRS, PAIR_SHARE * n)
    contexts = hashes[often]
    first, second, pair_n = _columns(pairs.filter("in_trie").select("first", "word", "n"))
    places = (np.searchsorted(contexts, first.view(np.uint64)) * len(contexts)
              + np.searchsorted(contexts, second.view(np.uint64)))
    order = np.argsort(places)
    trie = NgramTrie.build(hashes, counts, contexts, places[order], pair_n[order], total, rest[often])
    name = f"ngram-trie-{uuid.uuid4().hex}"
    staged = os.path.join(tempfile.mkdtemp(prefix="ngram-trie-"), name)
    trie.save(staged)
    rare_pairs = pairs.filter("NOT in_trie").select(_pair_key("first", "word").alias("key"), F.lit(None).cast("double").alias("base"),
                                                    F.col("gain").alias("more"))
    _bit_table(rare_pairs).tofile(f"{staged}-pairs")
    for file in (staged, f"{staged}-pairs"):
        spark.sparkContext.addFile(file)

    kept = [c for c in docs.columns if c != "text"]
    fields = "n_tokens long, n_known long, base_score double, score double, others array<long>"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                found = [tokens(text or "") for text in part.column("text").to_pylist()]
                ends = np.cumsum([len(f) for f in found])
                words = np.concatenate(found)
                trie, outside = _shipped(name)
                n_known, base, score, known, known_pair = trie.score(words, np.append(0, ends[:-1]))
                keys = np.stack([words, pair_keys(np.roll(words, 1), words)], axis=1)
                wanted = np.stack([~known, ~known_pair & _has_bit(outside, keys[:, 1])], axis=1)
                keys = keys[wanted]
                others = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(wanted.sum(axis=1))[ends - 1]), pa.int32()),
                                                  pa.array(keys.view(np.int64)))
                new = [pa.array(np.diff(ends, prepend=0)), pa.array(n_known), pa.array(base), pa.array(score), others]
                yield pa.RecordBatch.from_arrays([part.column("input")] + new,
                                                 ["input", "n_tokens", "n_known", "base_score", "score", "others"])

    kept_types = docs.select(F.struct(*kept).alias("input"), "text")
    (kept_types.mapInArrow(run, f"input {kept_types.schema['input'].dataType.simpleString()}, {fields}")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{path}/scored"))
    scored = spark.read.parquet(f"{path}/scored")
    rare = (words.filter("NOT in_trie").select(F.col("word").alias("key"), "base", F.log10("rest").alias("more"))
            .unionByName(rare_pairs))
    others = (scored.select("row", F.explode("others").alias("key")).join(rare, "key")
              .groupBy("row").agg(F.sum("base").alias("rare_base"), F.sum("more").alias("rare_more"),
                                  F.count("base").alias("rare_known")))
    n_known = F.col("n_known") + F.coalesce("rare_known", F.lit(0))
    # Words that the model does not have count as half a token each.
    added = F.coalesce("rare_base", F.lit(0.0)) + (F.col("n_tokens") - n_known) * math.log10(0.5 / total)
    return scored.join(others, "row", "left").select(
        "input.*", "n_tokens", n_known.alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base_score") + added).alias("base_score"),
        (F.col("score") + added + F.coalesce("rare_more", F.lit(0.0))).alias("score"))
