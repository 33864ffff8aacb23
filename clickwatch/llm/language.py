"""Language identification with n-gram filters that answer for all languages at once.

A Bloom filter per language holds the character n-grams that are typical for
it. The filters are stored bit-sliced: one table of bit masks, in which bit
``l`` of a slot belongs to language ``l``. Looking up an n-gram and combining
its slots with AND gives the set of all languages that contain it. A text's
language is the one that most of its n-grams belong to, after taking off the
matches that the filter's fill would give by chance.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwatch.llm.text import map_texts

N = 3
LETTER = re.compile(r"[^\W\d_]")
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def ngrams(text: str) -> np.ndarray:
    """64-bit hashes of the character n-grams of ``text``, in lower case and padded with blanks."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    n = max(0, len(codes) - N + 1)
    grams = np.zeros(n, dtype=np.uint64)
    for i, factor in enumerate(_MIX):
        grams += codes[i:i + n] * factor
    return grams ^ (grams >> np.uint64(32))


@dataclass(frozen=True)
class LanguageFilters:
    """``planes[p][slot]`` has the bits of languages ``64 * p`` and up; ``chance[l]`` is the false-positive rate."""

    languages: tuple[str, ...]
    planes: np.ndarray
    chance: np.ndarray
    hashes: int

    @staticmethod
    def slots(grams: np.ndarray, hashes: int, size: int) -> list[np.ndarray]:
        step = 64 // hashes
        return [((grams >> np.uint64(i * step)) & np.uint64(size - 1)).astype(np.int64) for i in range(hashes)]

    @classmethod
    def build(cls, grams: dict[str, np.ndarray], hashes: int = 3, size: int = 1 << 18) -> LanguageFilters:
        languages = tuple(sorted(grams))
        planes = np.zeros(((len(languages) + 63) // 64, size), dtype=np.uint64)
        chance = np.zeros(len(languages))
        for i, name in enumerate(languages):
            for slot in cls.slots(grams[name], hashes, size):
                planes[i // 64, slot] |= np.uint64(1 << (i % 64))
            fill = np.count_nonzero(planes[i // 64] & np.uint64(1 << (i % 64))) / size
            chance[i] = fill ** hashes
        return cls(languages, planes, chance, hashes)

    def shares(self, text: str) -> np.ndarray:
        """For each language, the share of the text's n-grams that it contains, without matches by chance."""
        grams = ngrams(text)
        slots = self.slots(grams, self.hashes, self.planes.shape[1])
        found = np.zeros(len(self.languages))
        for p, plane in enumerate(self.planes):
            masks = plane[slots[0]]
            for slot in slots[1:]:
                masks &= plane[slot]
            for i in range(64 * p, min(64 * p + 64, len(self.languages))):
                found[i] = np.count_nonzero(masks & np.uint64(1 << (i % 64)))
        return np.clip((found / max(1, len(grams)) - self.chance) / (1 - self.chance), 0, 1)

    def predict(self, text: str) -> tuple[str, float]:
        """The language and its share; ``und`` and 0 for a text without a letter or if nothing was learned."""
        if not self.languages or not LETTER.search(text):
            return "und", 0.0
        shares = self.shares(text)
        best = int(np.argmax(shares))
        return self.languages[best], float(shares[best])


def fit_language_filters(labelled: DataFrame, documents_per_language: int = 1500,
                         ngrams_per_language: int = 4000) -> LanguageFilters:
    """Learn the filters from ``doc_id, text, lang``; rows without text or language teach nothing.

    Each language is learned from about ``documents_per_language`` documents,
    chosen by a hash of their ids. Of its most frequent n-grams those stay
    that are not much more frequent in another language.
    """
    rows = labelled.select("doc_id", "text", "lang").dropna(subset=["text", "lang"])
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageFilters((), np.zeros((0, 1), dtype=np.uint64), np.zeros(0), 1)
    part = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, documents_per_language / n)])
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 12) / F.lit(float(1 << 52))
    sample = rows.filter(draw < part[F.col("lang")]).select("lang", "text")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                texts.setdefault(lang, []).append(ngrams(text))
            for lang, found in texts.items():
                grams, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()),
                                                  pa.array(grams.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    grams = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    by_lang = Window.partitionBy("lang")
    frequent = (grams.withColumn("share", F.col("n") / F.sum("n").over(by_lang))
                .withColumn("place", F.row_number().over(by_lang.orderBy(F.desc("n"), "gram")))
                .filter(F.col("place") <= ngrams_per_language).toArrow().to_pandas())
    most = frequent.groupby("gram")["share"].transform("max")
    typical = frequent[frequent["share"] >= 0.3 * most]
    return LanguageFilters.build({lang: g["gram"].to_numpy(np.int64).view(np.uint64)
                                  for lang, g in typical.groupby("lang")})


def identify_languages(docs: DataFrame, filters: LanguageFilters, keep_text: bool = False) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the share of n-grams of that language, and without ``text`` by default.

    A null or empty text, like any without a letter, is ``und`` with a score of 0.
    """
    return map_texts(docs, filters.predict, "lang_pred string, score double", keep_text=keep_text)
