"""Short fingerprints of documents whose difference tells how alike two texts are.

Triplets of bytes are hashed into buckets and counted. The digest says for
each bucket in which quarter of all bucket counts it lies, and adds a byte for
the text's length. An edit moves few buckets, so digests of alike texts differ
little, while a cryptographic hash would change altogether.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwatch.llm.ordering import with_neighbours

BUCKETS = 256
# A triplet takes bytes this far apart: neighbours would mostly tell the language.
OFFSETS = (0, 5, 11)
# With fewer bytes than this, such triplets leave some out; there neighbours are taken, and zeros behind the end.
FEWEST_BYTES, SHORT_OFFSETS = 17, (0, 1, 2)
_FACTORS = tuple(np.uint32(f) for f in (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35))
# Differences of this share of the largest possible one, or more, count as nothing in common.
MOST_DIFFERENCE = 0.3


def fingerprint(text: str) -> str:
    """The digest as hexadecimal digits: one byte for the length, then two bits per bucket."""
    data = text.encode("utf-8", "surrogatepass")
    codes = np.frombuffer(data, dtype=np.uint8).astype(np.uint32)
    offsets = OFFSETS
    if 0 < len(codes) < FEWEST_BYTES:
        offsets = SHORT_OFFSETS
        codes = np.pad(codes, (0, max(0, 3 - len(codes))))
    n = max(0, len(codes) - offsets[-1])
    hashed = np.zeros(n, dtype=np.uint32)
    for offset, factor in zip(offsets, _FACTORS):
        hashed = (hashed ^ (hashed >> np.uint32(15))) + codes[offset:offset + n] * factor
    hashed *= _FACTORS[0]
    counts = np.bincount(hashed >> np.uint32(24), minlength=BUCKETS)
    ordered = np.sort(counts)
    quartiles = ordered[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    codes = (counts[:, None] > quartiles).sum(axis=1).astype(np.uint8)
    packed = codes.reshape(-1, 4) @ np.array([64, 16, 4, 1], dtype=np.uint8)
    length = min(255, round(12 * np.log2(1 + len(data))))
    return bytes([length]).hex() + packed.astype(np.uint8).tobytes().hex()


def likeness(a: str, b: str) -> float:
    """From 0 (nothing in common) to 1 (equal digests)."""
    x, y = (np.frombuffer(bytes.fromhex(d), dtype=np.uint8) for d in (a, b))
    codes = [((d[1:, None] >> np.array([6, 4, 2, 0], dtype=np.uint8)) & 3).astype(np.int16) for d in (x, y)]
    apart = np.abs(codes[0] - codes[1])
    # Opposite quarters count double, as for one bucket they are unlikely by chance.
    difference = (apart + 3 * (apart == 3)).sum() / (6 * BUCKETS) + abs(int(x[0]) - int(y[0])) / 2550
    return float(max(0.0, 1.0 - difference / MOST_DIFFERENCE))


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the beginning of ``following``."""
    part = len(text) // 4
    return text[:len(text) - part] + following[:part]


FIELDS = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def compare_with_edits(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, with their likeness.

    The edited version ends with the beginning of the next document by
    ``doc_id`` (after the last the first). ``near_next`` is the likeness to
    that next document. Null texts count as empty. Rows without ``doc_id``
    come first; rows of equal ``doc_id`` follow each other by their text.
    """
    ranges = ranges or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = with_neighbours(rows, "doc_id", ranges, "text").filter("side >= 0")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None  # the id, text and fingerprint still without a successor
        for batch in batches:
            out = []
            columns = [batch.column(c) for c in ("side", "doc_id", "text")]
            for i in range(batch.num_rows):
                side, doc_id, text = (c[i].as_py() for c in columns)
                if side and before is None:
                    continue
                own = fingerprint(text)
                if before is not None:
                    other_id, other, digest = before
                    changed = edited(other, text)
                    new = fingerprint(changed)
                    out.append((other_id, len(other), hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest(),
                                digest, new, likeness(digest, new), likeness(digest, own)))
                before = None if side else (doc_id, text, own)
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in out], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64())] +
                       [(c, pa.string()) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")] +
                       [("near_edited", pa.float64()), ("near_next", pa.float64())])
    return ordered.mapInArrow(run, FIELDS)
