"""Small helpers shared by the corpus operators: words, held-out rows, and per-text Python functions."""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A word is a run of anything but ASCII white space; Java and Python read the pattern alike.
WORD = r"[^\x20\x09-\x0D]+"
WORDS = re.compile(WORD)
# Rows of one Arrow batch that are turned into Python objects at a time.
SLICE_ROWS = 256
# A worker that remembers the hashes of this many words forgets them before it adds more.
CACHED_WORDS = 100_000
_WORD_HASHES: dict[str, int] = {}


def lower_ascii(text: str) -> str:
    """``text`` with A-Z in lower case and every other character as it is."""
    if text.isascii():
        return text.lower()
    # In bytes, lower() knows A-Z alone.
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def word_hashes(words: list[str]) -> np.ndarray:
    """A 64-bit hash of each word."""
    known = _WORD_HASHES
    if len(known) > CACHED_WORDS:
        known.clear()
    for w in {w for w in words if w not in known}:
        known[w] = xxhash.xxh3_64_intdigest(w.encode("utf-8", "surrogatepass"))
    return np.array([known[w] for w in words], dtype=np.uint64)


def lower_ascii_column(text: Column) -> Column:
    """The same as a column expression; null stays null."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def remainder(doc_id: Column, parts: int) -> Column:
    """A stable part number from 0 to ``parts - 1`` for holding documents out; 0 for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts, F.lit(0))


def map_texts(docs: DataFrame, compute: Callable[[str], tuple], fields: str,
              prepare: Callable[[list[str]], None] | None = None, keep_text: bool = False) -> DataFrame:
    """``docs`` with its column ``text`` replaced by what ``compute`` returns for each text.

    ``fields`` is the DDL of the new columns, in the order of the returned
    tuple. A null text is passed as an empty one. All other columns go through
    as they are, and with ``keep_text`` the text does too; only those that have
    the name of a new column give way to it. ``prepare`` sees the texts of a slice before ``compute`` does,
    for work that is cheaper for many texts at once. Memory is bounded by one
    Arrow batch and a slice of texts.
    """
    added = StructType.fromDDL(fields)
    new_names = {name.lower() for name in added.names} | (set() if keep_text else {"text"})
    kept = [c for c in docs.columns if c.lower() not in new_names]
    arrow = to_arrow_schema(added)
    schema = StructType([docs.schema[c] for c in kept] + added.fields)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                texts = [t or "" for t in part.column("text").to_pylist()]
                if prepare:
                    prepare(texts)
                rows = [compute(t) for t in texts]
                new = [pa.array([r[i] for r in rows], type=f.type) for i, f in enumerate(arrow)]
                yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + new, names=kept + arrow.names)

    return docs.select(*kept, *["text"][keep_text:]).mapInArrow(run, schema)
