"""Toxicity of documents and of their sentences, learned from document labels alone.

Multiple-instance learning: every sentence gets a score, and a document is
toxic if at least one of its sentences is, with the sentence scores combined
by noisy-or. Sentences without telling words count little, and all of them
together have a bound, so that a long text is not toxic by its length. Training on document labels thereby teaches the sentence scores,
which then locate the offending sentences.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from math import exp, log1p

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwatch.llm.text import lower_ascii, map_texts

SENTENCE = re.compile(r"[^.!?\n]+")
TOKEN = re.compile(r"[^\W\d_]+")
# Sentences whose words raise the base value by less are quiet. Together they add at most QUIET to the noisy-or.
LEAST_RISE, QUIET = 3.0, 0.1
# Word weights that a task remembers before it starts anew.
CACHED_WORDS = 100_000


def word_key(word: str) -> int:
    return xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass")) >> 1


class SentenceScorer:
    """A sentence's score is the logistic function of a base value and the weights of its distinct words."""

    def __init__(self, keys: np.ndarray, weights: np.ndarray, base: float):
        self.by_key = dict(zip(keys.tolist(), weights.tolist()))
        self.base = base
        self.cache: dict[str, float] = {}

    def _learned(self, words: set[str]) -> float:
        cache, total = self.cache, 0.0
        for w in words:
            v = cache.get(w)
            if v is None:
                if len(cache) > CACHED_WORDS:
                    cache.clear()
                v = cache[w] = self.by_key.get(word_key(w), 0.0)
            total += v
        return total

    def score(self, text: str) -> tuple[float, int | None, int | None, float]:
        """The document's score, then start, end and score of its worst sentence (null without words)."""
        safe, quiet, worst, start, end = 0.0, 0.0, -np.inf, None, None
        for m in SENTENCE.finditer(lower_ascii(text)):
            words = set(TOKEN.findall(m.group()))
            if words:
                z = self.base + self._learned(words)
                own = log1p(exp(z)) if z < 30 else z
                if z > self.base + LEAST_RISE:
                    safe += own
                else:
                    quiet += own
                if z > worst:
                    worst, start, end = z, m.start(), m.end()
        safe -= QUIET * np.expm1(-quiet / QUIET)
        return float(-np.expm1(-safe)), start, end, float(1 / (1 + np.exp(-worst))) if start is not None else 0.0


def _bags(sample: DataFrame) -> DataFrame:
    """``toxic, words, ends``: the distinct words of each sentence in a row, and where each sentence ends."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, ends = [], []
            for text in batch.column("text").to_pylist():
                own, stops = [], []
                for sentence in SENTENCE.findall(lower_ascii(text or "")):
                    found = {word_key(w) for w in TOKEN.findall(sentence)}
                    if found:
                        own.extend(found)
                        stops.append(len(own))
                words.append(own)
                ends.append(stops)
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(words, pa.list_(pa.int64())),
                                              pa.array(ends, pa.list_(pa.int32()))], ["toxic", "words", "ends"])

    return sample.mapInArrow(run, "toxic int, words array<long>, ends array<int>")


def fit_sentence_scorer(labelled: DataFrame, documents: int = 5000, least_documents: int = 3, steps: int = 120,
                        rate: float = 0.05, evidence: float = 8.0, trust: float = 1e-3) -> SentenceScorer:
    """Learn from ``doc_id, text, toxic``, of about ``documents`` rows chosen by a hash of their ids.

    Words of fewer than ``least_documents`` of them have no weight. Words with
    enough ``evidence`` start from their log odds between toxic and clean
    documents, all others from zero, and ``trust`` holds them near that start,
    so that rare words of a few documents are not learned by heart. Without
    labelled rows every score is low.
    """
    rows = labelled.select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")).dropna(subset=["toxic"])
    total = rows.count()
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 12) / F.lit(float(1 << 52))
    bags = _bags(rows.filter(draw < documents / max(1, total)).select("text", "toxic")).toArrow().to_pandas()
    bags = bags[bags["ends"].map(len) > 0]
    if bags.empty:
        return SentenceScorer(np.zeros(0, np.int64), np.zeros(0), -8.0)
    label = bags["toxic"].to_numpy(float)
    keys, index = np.unique(np.concatenate(bags["words"].to_list()), return_inverse=True)
    doc_of = np.repeat(np.arange(len(bags)), bags["words"].map(len))
    pairs = np.unique(index.astype(np.int64) * len(bags) + doc_of)
    used = np.bincount(pairs // len(bags), minlength=len(keys)) >= least_documents
    sentences = bags["ends"].map(len).to_numpy()
    lengths = np.concatenate([np.diff(e, prepend=0) for e in bags["ends"]])
    sentence_of = np.repeat(np.arange(len(lengths)), lengths)[used[index]]
    keys, word = keys[used], (np.cumsum(used) - 1)[index[used[index]]]
    doc = np.repeat(np.arange(len(bags)), sentences)

    # Start from how much likelier a word is in toxic documents, by the counts of documents that have it.
    seen = np.unique(word * len(bags) + doc[sentence_of])
    toxic = np.bincount(seen // len(bags), weights=label[seen % len(bags)], minlength=len(keys))
    clean = np.bincount(seen // len(bags), minlength=len(keys)) - toxic
    odds = np.log((toxic + 0.1) / (clean + 0.3)) - np.log((label.sum() + 0.1) / ((label == 0).sum() + 0.3))
    weights, base = np.where(toxic * odds >= evidence, odds, 0.0), -5.0
    start = weights
    # Adam on the noisy-or likelihood; the base value is the last parameter.
    m1, m2 = np.zeros(len(keys) + 1), np.zeros(len(keys) + 1)
    for step in range(1, steps + 1):
        z = base + np.bincount(sentence_of, weights=weights[word], minlength=len(lengths))
        safe = np.bincount(doc, weights=np.logaddexp(0.0, z), minlength=len(bags))
        slope = np.where(label > 0, -1 / np.expm1(np.clip(safe, 1e-6, 50)), 1.0)
        by_sentence = slope[doc] / (1 + np.exp(-z)) / len(bags)
        g = np.append(np.bincount(word, weights=by_sentence[sentence_of], minlength=len(keys)) + trust * (weights - start),
                      by_sentence.sum())
        m1, m2 = 0.9 * m1 + 0.1 * g, 0.999 * m2 + 0.001 * g * g
        move = rate * (m1 / (1 - 0.9 ** step)) / (np.sqrt(m2 / (1 - 0.999 ** step)) + 1e-6)
        weights, base = weights - move[:-1], base - move[-1]
    kept = np.abs(weights) > 0.05
    return SentenceScorer(keys[kept], weights[kept], float(base))


def score_toxicity(docs: DataFrame, scorer: SentenceScorer) -> DataFrame:
    """``docs`` without ``text``, with ``score`` and the worst sentence: its character span and own score.

    A text without words, like a null or empty one, has a score of 0 and no worst sentence.
    """
    return map_texts(docs, scorer.score, "score double, worst_start int, worst_end int, worst_score double")
