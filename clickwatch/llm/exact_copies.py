"""Exact copies of documents, found by comparing lists of chunk identifiers.

Each text is cut into chunks at places that its content determines, so equal
texts give equal chunks. Chunks are deduplicated to short identifiers that are
verified to be unique, and two documents are copies when their ordered
identifier lists are equal. A text is read where it lies and never shuffled:
what moves is a digest for each few thousand characters.

Only built-in column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwatch.llm.text import lower_ascii_column

# A chunk has at least MIN_CHUNK and at most MAX_CHUNK characters.
MIN_CHUNK = 1024
MAX_CHUNK = 16384


def _residue(k: int) -> str:
    """A character class of the Latin characters whose code leaves ``k`` when divided by eight."""
    return "[" + "".join(f"\\x{c:02x}" for c in range(k, 256, 8)) + "]"


# A chunk ends behind four characters with these residues (about one place in some thousands), or at its largest size.
CHUNK = (f"(?s).{{{MIN_CHUNK},{MAX_CHUNK - 4}}}?{_residue(5)}{_residue(2)}{_residue(1)}{_residue(4)}"
         f"|.{{1,{MAX_CHUNK}}}")


def _compared(text: str) -> Column:
    """What of a text is compared: A-Z in lower case, null as empty."""
    return F.coalesce(lower_ascii_column(F.col(text)), F.lit(""))


def chunk_digests(docs: DataFrame) -> DataFrame:
    """``doc_id, text_sha256, pos, digest``: one row per chunk of every text, at least one per document."""
    text = docs.select("doc_id", _compared("text").alias("text"))
    chunks = text.select("doc_id", F.sha2(F.col("text"), 256).alias("text_sha256"),
                         F.posexplode_outer(F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0))).alias("pos", "chunk"))
    return chunks.select("doc_id", "text_sha256", F.coalesce("pos", F.lit(0)).alias("pos"),
                         F.unhex(F.sha2(F.coalesce("chunk", F.lit("")), 256)).alias("digest"))


def chunk_identifiers(chunks: DataFrame) -> DataFrame:
    """``digest, chunk``: a short identifier for every distinct chunk.

    The identifier is a 64-bit hash with the chunk's number among the distinct
    chunks of the same hash, so no two different chunks share one.
    """
    distinct = chunks.select("digest").distinct().withColumn("hash", F.xxhash64("digest"))
    nth = F.row_number().over(Window.partitionBy("hash").orderBy("digest"))
    return distinct.select("digest", F.struct("hash", nth.alias("nth")).alias("chunk"))


def copy_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Texts are equal when they agree after lower-casing A-Z; a null text counts
    as empty. The row with the largest ``doc_id`` of a group is kept. Of rows
    that repeat a ``doc_id`` and text, one is kept. Rows without ``doc_id``
    belong to a group like others, but are kept only if no row there has one.
    """
    chunks = chunk_digests(docs)
    recipes = (chunks.join(chunk_identifiers(chunks), "digest")
               .groupBy("doc_id", "text_sha256")
               .agg(F.sort_array(F.collect_set(F.struct("pos", "chunk"))).alias("recipe"),
                    F.count_if(F.col("pos") == 0).alias("copies")))
    groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    return (recipes.join(groups, "recipe")
            .select("doc_id", "keep_id", "group_size", "text_sha256",
                    F.posexplode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("copy", "_"))
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 0)).alias("kept"),
                    "text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were."""
    # Many documents may have no id or share one, so the text is part of the key; a null id is left out of it.
    def key(digest: Column) -> Column:
        return F.concat_ws(" ", F.col("doc_id").cast("string"), digest).alias("kept_key")

    kept = copy_groups(docs).filter("kept").select(key(F.col("text_sha256")))
    return (docs.select("*", key(F.sha2(_compared("text"), 256))).join(kept, "kept_key", "left_semi")
            .dropDuplicates(["kept_key"]).drop("kept_key"))
