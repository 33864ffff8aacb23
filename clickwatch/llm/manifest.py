"""A Merkle manifest of documents, and the check of presented documents against it.

Every document is a leaf. The leaves of each language form a tree in which
eight consecutive nodes have one parent, and the tops of these trees form one
more such tree. Its top, the root, stands for the whole table.

The leaves are cut into superblocks, the nodes below one node of the third
level. The tops of all superblocks are reduced first, which leaves few nodes,
and these give each superblock the outer nodes that its documents need. Leaves
and outer nodes are then cogrouped by superblock. One pass over a superblock
reduces its leaves, joins the proof of each document and folds the presented
document up to the root. Texts are hashed where they lie; only digests move.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwatch.session import run_dir

FAN_OUT = 8
LOCAL_LEVELS = 3
SUPERBLOCK = FAN_OUT ** LOCAL_LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(text: str = "text") -> Column:
    """The digest of a document: its five fields, each with its length in bytes; ``text`` names the text column."""
    values = [F.col(text if name == "text" else name).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]), 256)


def _parents(nodes: Column) -> Column:
    """The parents of an array of nodes: the digest of each eight of them."""
    starts = F.sequence(F.lit(1), F.size(nodes), F.lit(FAN_OUT))
    return F.transform(starts, lambda i: F.sha2(F.array_join(F.slice(nodes, i, FAN_OUT), ""), 256))


def _height(nodes: int) -> int:
    """How many levels lie above so many nodes."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // FAN_OUT), levels + 1
    return levels


def outer_nodes(nodes: DataFrame, levels: int) -> DataFrame:
    """The way of every node up to the top of its tree.

    ``nodes`` has ``tree``, ``pos`` (from 0), ``digest`` and ``size``, the
    number of nodes of the tree. Returned are ``tree, pos, top`` and ``path``,
    which has for each level the digests of the siblings before and behind the
    node. A tree of one node is its own top and has no levels.
    """
    paths = nodes.select("tree", "pos", F.col("pos").alias("at"),
                         F.array().cast("array<struct<before: string, behind: string>>").alias("path"))
    for _ in range(levels):
        runs = nodes.groupBy("tree", F.expr(f"pos DIV {FAN_OUT}").alias("run")).agg(
            F.max("size").alias("size"),
            F.transform(F.sort_array(F.collect_list(F.struct("pos", "digest"))), lambda n: n["digest"]).alias("members"))
        own = (F.col("at") % FAN_OUT).cast("int")
        step = F.struct(F.array_join(F.slice("members", F.lit(1), own), "").alias("before"),
                        F.array_join(F.slice("members", own + 2, F.lit(FAN_OUT)), "").alias("behind"))
        paths = (paths.withColumn("run", F.expr(f"at DIV {FAN_OUT}")).join(runs, ["tree", "run"])
                 .select("tree", "pos", F.col("run").alias("at"),
                         F.when(F.col("size") > 1, F.concat("path", F.array(step))).otherwise(F.col("path")).alias("path")))
        nodes = runs.select("tree", F.col("run").alias("pos"),
                            F.when(F.col("size") > 1, F.sha2(F.array_join("members", ""), 256))
                            .otherwise(F.col("members")[0]).alias("digest"),
                            F.ceil(F.col("size") / FAN_OUT).alias("size"))
    return paths.join(nodes.select("tree", F.col("digest").alias("top")), "tree").select("tree", "pos", "top", "path")


def _digest(text: str) -> str:
    return sha256(text.encode("ascii")).hexdigest()


def finish_superblock(leaves: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Proofs and folded roots of the leaves of one superblock; ``outer`` has one row, its way to the root."""
    leaves, outer = leaves.sort_values("pos"), outer.iloc[0]
    nodes, size = leaves["leaf"].tolist(), outer["leaves"]
    folded = leaves["presented"].where(leaves["presented"].notna(), leaves["leaf"]).tolist()
    proofs = [""] * len(folded)
    width = 1  # leaves below one node of the level
    for _ in range(LOCAL_LEVELS):
        if size <= 1:
            break
        runs = [nodes[i:i + FAN_OUT] for i in range(0, len(nodes), FAN_OUT)]
        for i, node in enumerate(folded):
            run, own = divmod(i // width, FAN_OUT)
            before, behind = "".join(runs[run][:own]), "".join(runs[run][own + 1:])
            proofs[i] += before + behind
            folded[i] = _digest(before + node + behind)
        nodes, size, width = [_digest("".join(run)) for run in runs], -(-size // FAN_OUT), width * FAN_OUT
    rest = "".join(step["before"] + step["behind"] for step in outer["path"])
    for step in outer["path"]:
        folded = [_digest(step["before"] + node + step["behind"]) for node in folded]
    return pd.DataFrame({"doc_id": leaves["doc_id"].tolist(), "leaf": leaves["leaf"].tolist(), "subroot": outer["subroot"],
                         "root": outer["root"], "proof_sha256": [_digest(p + rest) for p in proofs], "folded_root": folded})


def _placed_leaves(docs: DataFrame, presented: str, path: str) -> tuple[DataFrame, DataFrame]:
    """Leaves with their ``tree`` (number of their language) and ``pos`` in it, and the trees with their size."""
    spark = docs.sparkSession
    digests = docs.select("doc_id", "lang", leaf_digest().alias("leaf"),
                          F.when(~F.col(presented).eqNullSafe(F.col("text")), leaf_digest(presented)).alias("presented"))
    digests.write.parquet(f"{path}/digests")
    order = ("lang", "doc_id", "leaf")
    # Within a range, the row number grows with the order, and its upper bits are the number of the range.
    (spark.read.parquet(f"{path}/digests").repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{path}/ordered"))
    rows = spark.read.parquet(f"{path}/ordered").withColumn("part", F.shiftright("row", 33))
    parts = rows.groupBy("lang", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("lang").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each language, so one task can number them; null comes first.
    trees = parts.groupBy("lang").agg(F.sum("n").alias("leaves")).withColumn(
        "tree", F.row_number().over(Window.orderBy(F.asc_nulls_first("lang"))) - 1)
    parts = (parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("p")
             .join(trees.alias("t"), F.col("p.lang").eqNullSafe(F.col("t.lang")))
             .select("p.lang", "part", "first", "before", "tree"))
    placed = (rows.alias("r").join(parts.alias("p"), (F.col("r.part") == F.col("p.part"))
                                   & F.col("r.lang").eqNullSafe(F.col("p.lang")))
              .select("tree", (F.col("row") - F.col("first") + F.col("before")).alias("pos"), "doc_id", "leaf", "presented"))
    return placed.withColumn("block", F.expr(f"pos DIV {SUPERBLOCK}")), trees


def verify_documents(docs: DataFrame, presented: str = "text") -> DataFrame:
    """Check the column ``presented`` of every document against a manifest of ``docs``.

    ``docs`` has ``doc_id, source, lang, n_chars, text`` and the text to check;
    other columns are ignored. Returned are for each row ``doc_id, leaf,
    subroot`` (the top of its language), ``root, proof_sha256`` (the digest of
    all siblings on its way), ``folded_root`` (what the presented document and
    the siblings give) and ``verified``, whether that is the root.

    Nulls are values of their own, unlike empty texts. Rows without
    ``doc_id`` come first in their language, and rows that share one are
    ordered by their digest. An empty table gives no rows.
    """
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType
    path = run_dir(spark, "manifest")
    placed, trees = _placed_leaves(docs, presented, path)
    nodes = F.transform(F.sort_array(F.collect_list(F.struct("pos", "leaf"))), lambda n: n["leaf"])
    blocks = placed.groupBy("tree", "block").agg(nodes.alias("nodes")).join(trees.select("tree", "leaves"), "tree")
    for level in range(LOCAL_LEVELS):
        above = F.col("leaves") > FAN_OUT ** level
        blocks = blocks.withColumn("nodes", F.when(above, _parents(F.col("nodes"))).otherwise(F.col("nodes")))
    blocks.select("tree", F.col("block").alias("pos"), F.col("nodes")[0].alias("digest"), "leaves",
                  F.ceil(F.col("leaves") / SUPERBLOCK).alias("size")).write.parquet(f"{path}/blocks")
    blocks = spark.read.parquet(f"{path}/blocks")
    most, languages = blocks.agg(F.coalesce(F.max("size"), F.lit(0)), F.count_distinct("tree")).first()
    inner = outer_nodes(blocks, _height(most))
    tops = inner.filter("pos = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("pos"), F.col("top").alias("digest"),
                                          F.lit(languages).alias("size"))
    upper = outer_nodes(tops, _height(languages)).select(F.col("pos").alias("tree"), F.col("top").alias("root"),
                                                         F.col("path").alias("upper"))
    outer = (inner.join(upper, "tree").join(trees.select("tree", "leaves"), "tree")
             .select("tree", F.col("pos").alias("block"), "leaves", F.col("top").alias("subroot"), "root",
                     F.concat("path", "upper").alias("path")))
    # Pandas would turn whole numbers with nulls into floats, so ids travel as text.
    leaves = placed.withColumn("doc_id", F.col("doc_id").cast("string"))
    done = leaves.groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(
        finish_superblock, "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return done.withColumn("doc_id", F.col("doc_id").cast(kind)).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
