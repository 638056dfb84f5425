"""Merkle proofs against a tree built in plain Python."""

import hashlib

from pyspark.sql import functions as F

from strata.llm import merkle

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(level):
    """The root, and for each leaf its siblings before and after at each level."""
    paths, own = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for path, i in zip(paths, own, strict=True):
            run = level[i // 2 * 2 : i // 2 * 2 + 2]
            path.append(("".join(run[: i % 2]), "".join(run[i % 2 + 1 :])))
        level, own = [digest(*level[i : i + 2]) for i in range(0, len(level), 2)], [i // 2 for i in own]
    return level[0], paths


def expected(leaves):
    """(tree, order, digest) to (path, subroot, root)."""
    trees = {}
    for row in leaves:
        trees.setdefault(row[0], []).append(row)
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    trees = [sorted(trees[n], key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for n in names]
    built = [tree([r[2] for r in rows]) for rows in trees]
    root, crowns = tree([subroot for subroot, _ in built])
    return sorted(
        (str(row), path + crown, subroot, root)
        for rows, (subroot, paths), crown in zip(trees, built, crowns, strict=True)
        for row, path in zip(rows, paths, strict=True)
    )


def test_proofs_equal_a_plain_tree(spark):
    # One tree spans several groups, one has a single leaf; ids repeat and are missing.
    rows = [("en", i, leaf([i])) for i in range(2 * merkle.GROUP + 5)]
    rows += [("de", i // 2, leaf([i // 4])) for i in range(9)] + [(None, 7, leaf([7])), ("de", None, leaf(["none"])), ("", 1, leaf([""]))]
    frame = spark.createDataFrame(rows, "tree string, order long, digest string").withColumns({"size": F.lit("kept out"), "range": F.col("order"), "n": F.lit(1)})
    got = merkle.merkle_proofs(frame)
    assert got.columns == ["tree", "order", "digest", "range", "n", "path", "subroot", "root"]
    found = sorted((str((r.tree, r.order, r.digest)), [tuple(s) for s in r.path], r.subroot, r.root) for r in got.collect())
    assert found == expected(rows)


def test_only_changed_rows_fail(spark):
    rows = [(i, "x" * (i * 1000 % 7001) if i % 5 else None, ["en", "fr", None][i % 3], None, i) for i in range(40)]
    docs = spark.createDataFrame(rows, COLUMNS)
    made = merkle.leaf_digest(*[F.col(c) for c in merkle.LEAF_COLUMNS])
    leaves = docs.select(F.col("lang").alias("tree"), F.col("doc_id").alias("order"), made.alias("digest"))
    proven = merkle.merkle_proofs(leaves).join(docs.withColumn("text", F.when(F.col("doc_id") == 13, "other").otherwise(F.col("text"))), F.col("order") == F.col("doc_id"))
    holds = proven.select("doc_id", (merkle.folded(made, F.col("path")) == F.col("root")).alias("holds"))
    assert [r.doc_id for r in holds.collect() if not r.holds] == [13]
    assert leaf([1, None, "fr", 1, "x" * 1000]) in {r.digest for r in leaves.collect()}


def test_no_rows(spark):
    assert merkle.merkle_proofs(spark.createDataFrame([], "tree string, order long, digest string")).count() == 0
