"""Merkle trees over a table of documents, with a proof for each document.

Each language has a tree of its own, and the roots of these trees are the leaves of one
more, whose root stands for the whole table. A document's proof is the list of digests
that, hashed with its own from level to level, lead to that root; nobody needs other
documents to check it.

A level is a slot pivot: conditional aggregates spread the children of each parent into
one column per slot. All columns together hash to the parent, all but the own one are
the siblings. Leaves stay as rows through ``LEVELS`` levels, grouped so that these need
one shuffle; then each group's top is a leaf of the next, much smaller round.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.staging import read_table, stage

FANOUT = 2
# Levels that are built in one round; a group then has FANOUT ** LEVELS leaves.
LEVELS = 10
GROUP = FANOUT**LEVELS
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

# Digests before and after the own one at each level, from leaf to root.
PATH = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*columns: Column) -> Column:
    """Hash of a row: each value with its length in bytes, so that no two rows read alike. ``-`` stands for null."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _numbered(rows: DataFrame, order: str) -> DataFrame:
    """``rows`` with their ``place`` from 0 in order of ``order`` within ``tree``, and the ``size`` of each tree.

    Rows are sorted in ranges, and each range counts on where the one before ended.
    """
    at = F.monotonically_increasing_id()
    ranged = stage(
        rows.repartitionByRange("tree", order, "digest").sortWithinPartitions("tree", order, "digest").withColumn("at", at), "merkle-order"
    ).withColumn("range", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    ranges = ranged.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    ranges = ranges.select(
        F.col("tree").alias("of"),
        F.col("range").alias("part"),
        (F.sum("n").over(tree.orderBy("range")) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("size"),
    )
    return (
        ranged.join(ranges, ranged["tree"].eqNullSafe(ranges["of"]) & (ranged["range"] == ranges["part"]))
        .withColumn("place", F.col("at") + F.col("shift"))
        .drop("at", "range", "of", "part", "shift")
    )


def _climbed(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, place, size, digest) with the ``top`` of their group and the ``path`` to it."""
    digits = [F.expr(f"place div {FANOUT**k} % {FANOUT}").alias(f"slot{k}") for k in range(LEVELS)]
    group = ["tree", "group"]
    # Sorted once by all slots from the top down, the rows are in order for the window of every level.
    rows = (
        nodes.select("*", F.expr(f"place div {GROUP}").alias("group"), *digits, F.col("digest").alias("top"))
        .repartition(*group)
        .sortWithinPartitions(*group, *[f"slot{k}" for k in reversed(range(LEVELS))])
    )
    for k in range(LEVELS):
        parent = Window.partitionBy(*group, *[f"slot{j}" for j in reversed(range(k + 1, LEVELS))])
        slot = F.col(f"slot{k}")
        rows = rows.withColumns({f"child{i}": F.coalesce(F.max(F.when(slot == i, F.col("top"))).over(parent), F.lit("")) for i in range(FANOUT)})
        children = [F.col(f"child{i}") for i in range(FANOUT)]
        # A tree is complete as soon as one node is left.
        grows = F.col("size") > FANOUT**k
        rows = rows.withColumns(
            {
                "top": F.when(grows, digest(*children)).otherwise(F.col("top")),
                f"before{k}": F.when(grows, F.concat(*[F.when(slot > i, c).otherwise("") for i, c in enumerate(children)])),
                f"after{k}": F.when(grows, F.concat(*[F.when(slot < i, c).otherwise("") for i, c in enumerate(children)])),
            }
        )
    steps = [F.when(F.col(f"before{k}").isNotNull(), F.struct(F.col(f"before{k}").alias("before"), F.col(f"after{k}").alias("after"))) for k in range(LEVELS)]
    return rows.select(*nodes.columns, "group", "top", F.array_compact(F.array(*steps)).cast(PATH).alias("path"))


def _proven(nodes: DataFrame, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes`` with the whole ``path`` to the ``root``, and the ``subroot`` of their tree.

    ``crown`` continues from the trees' roots (tree, digest) to the root of all.
    """
    near = stage(_climbed(nodes), "merkle-levels")
    if (near.agg(F.max("size")).first()[0] or 0) <= GROUP:
        above = crown(near.filter("place = 0").select("tree", F.col("top").alias("digest"))).withColumn("place", F.lit(0).cast("long"))
    else:
        groups = near.filter(f"place % {GROUP} = 0")
        size = F.expr(f"(size + {GROUP - 1}) div {GROUP}").alias("size")
        above = _proven(groups.select("tree", F.col("group").alias("place"), size, F.col("top").alias("digest")), crown)
    above = above.select(
        F.col("tree").alias("of"), F.col("place").alias("part"), F.col("path").alias("rest"), "subroot", "root"
    )
    return (
        near.join(above, near["tree"].eqNullSafe(above["of"]) & (near["group"] == above["part"]))
        .withColumn("path", F.concat("path", "rest"))
        .drop("group", "top", "of", "part", "rest")
    )


def _crown(subroots: DataFrame) -> DataFrame:
    """The tree over all trees' roots, in order of ``tree``."""
    leaves = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("name"), "digest")
    whole = _proven(
        _numbered(leaves, "name"),
        lambda top: top.select("tree", F.array().cast(PATH).alias("path"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root")),
    )
    return whole.select(F.col("name").alias("tree"), "path", F.col("digest").alias("subroot"), "root")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(path, leaf, lambda own, step: digest(step["before"], own, step["after"]))


def merkle_proofs(leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, order, digest, ...) with ``path``, ``subroot`` and ``root``.

    Trees are ordered by ``tree``, leaves by ``order``, null first; leaves with one
    ``order`` go by their digest, and equal ones are interchangeable. Further columns
    stay, except that ``place`` and ``size`` are replaced. No rows give no rows.
    """
    rows = leaves.drop("place", "size", "path", "subroot", "root")
    payload = [c for c in rows.columns if c not in ("tree", "order", "digest")]
    # Parquet takes no empty structs; a name longer than all others cannot clash.
    filler = F.lit(0).alias("_" * (1 + max(map(len, payload), default=0)))
    packed = rows.select("tree", "order", "digest", F.struct(filler, *[F.col(f"`{c}`") for c in payload]).alias("payload"))
    proven = _proven(_numbered(packed, "order"), _crown)
    return proven.select("tree", "order", "digest", *[F.col("payload")[c].alias(c) for c in payload], "path", "subroot", "root")


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's proof, and whether the document still leads to the root after some were tampered with.

    Where 7 divides the checksum of its id, a document claims one character more than when its leaf was made.
    """
    docs = read_table(spark, tables_dir, "documents")
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    columns = [F.col(c) for c in LEAF_COLUMNS]
    changed = [F.col("n_chars") + 1 if c == "n_chars" else F.col(c) for c in LEAF_COLUMNS]
    leaf = leaf_digest(*columns)
    leaves = docs.select(
        F.col("lang").alias("tree"),
        F.col("doc_id").alias("order"),
        leaf.alias("digest"),
        F.when(tampered, leaf_digest(*changed)).alias("claimed"),
    )
    siblings = F.sha2(F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), ""), 256)
    return merkle_proofs(leaves).select(
        F.col("order").alias("doc_id"),
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        siblings.alias("proof_sha256"),
        folded(F.coalesce("claimed", "digest"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
