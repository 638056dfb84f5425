"""Near-duplicate documents by an LSH forest.

A document is the set of its five-word shingles. In each of ``TREES`` orders it
has a label of ``DEPTH`` minimum hashes, so two documents share a first hash with
the probability of their similarity, two with its square and so on. Sorting an
order brings the longest common prefixes together: a document's neighbours there
are its candidates. The depth adapts by itself. In an empty region neighbours
share three hashes, in a crowd of copies all of them.

Candidates are then confirmed on the full sets. A document in a crowd has many,
and most say nothing new, so first each document's best few are confirmed and
connected.

That leaves documents that share a prefix, a region of an order, but lie in
different components. A region is compared as a whole in one task; where it is too
large for that, the depth adapts again and further hashes split it. First the labels
tell which members resemble one of another component at all. Only these bring their full
sets, and the task returns no pairs but the links that join two components.

An original may have so many edited copies that they don't fit one task and are split
from it. In a crowd like this, each member is also compared with the one that most
others resemble.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.bitsets import among, bit_set
from strata.llm.components import components
from strata.llm.staging import read_table, stage
from strata.llm.words import Words, mix, text_slices

SHINGLE = 5
SIMILARITY_PERCENT = 75
TREES = 20
DEPTH = 8
# Neighbours on each side in an order, and the hashes that they must share.
NEIGHBOURS = 3
LEAST_DEPTH = 3
# Candidates of each document that are confirmed first.
FIRST = 3
# Members of a region that one task compares.
LARGEST = 4096
# Hashes that two labels must share over all orders. Texts at the limit of similarity share 120 of 160 on
# average and fewer than this about once in 20,000 pairs.
LEAST_SHARED = 98

_numbers = mix(np.arange(1, 2 * TREES * DEPTH + 1, dtype=np.uint64))
FACTORS, SHIFTS = _numbers[::2] | np.uint64(1), _numbers[1::2]


def _shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """All texts' distinct shingles, sorted within each text, and where each text's begin.

    A text with fewer than five words has one shingle, the whole.
    """
    values, at = words.grams(SHINGLE)
    owner = words.text_of[at]
    for n in range(1, SHINGLE):
        whole, at = words.grams(n)
        short = words.counts[words.text_of[at]] == n
        values, owner = np.concatenate((values, whole[short])), np.concatenate((owner, words.text_of[at[short]]))
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.searchsorted(owner[new], np.arange(len(words.counts) + 1))


def _sequence_hashes(words: Words) -> np.ndarray:
    """One hash for each text's whole sequence of words, equal for copies up to case and white space."""
    places = np.arange(len(words.starts)) - words.first[words.text_of]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(words.hashes + mix(places.astype(np.uint64))))))
    return mix(np.diff(sums[words.first]) + words.counts.astype(np.uint64))


def _sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's copy class, number of shingles and labels; texts without words have no class."""
    for batch, texts in text_slices(batches):
        words = texts.words()
        values, first = _shingle_sets(words)
        sizes = np.diff(first)
        labels = np.zeros((len(sizes), TREES * DEPTH), ">u2")
        full = sizes > 0
        for k in range(TREES * DEPTH if len(values) else 0):
            # The sets of texts without shingles are empty, so the others' beginnings split the values.
            least = np.minimum.reduceat(values * FACTORS[k] + SHIFTS[k], first[:-1][full])
            labels[full, k] = mix(least) >> np.uint64(48)
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id"),
                "text_key": batch.column("text_key"),
                "copies": pa.array(_sequence_hashes(words).view(np.int64), mask=~full),
                "n_shingles": sizes,
                "labels": pa.array([x.tobytes() for x in labels], pa.binary()),
            }
        )


def _neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of nearby rows in sorted order whose labels share enough hashes. ``depth`` is how many."""
    carried = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([carried, table]) if carried is not None else table
        tree = table.column("tree").to_numpy()
        node = table.column("copies").to_numpy()
        labels = np.frombuffer(b"".join(table.column("label").to_pylist()), ">u2").reshape(-1, DEPTH)
        done = len(carried) if carried is not None else 0
        for k in range(1, NEIGHBOURS + 1):
            same = (labels[k:] == labels[:-k]) & (tree[k:] == tree[:-k])[:, None]
            depth = np.logical_and.accumulate(same, 1).sum(1)
            near = (depth >= LEAST_DEPTH) & (np.arange(k, len(tree)) >= done)
            a, b = node[:-k][near], node[k:][near]
            yield pa.record_batch({"a": np.minimum(a, b), "b": np.maximum(a, b), "depth": depth[near].astype(np.int64)})
        carried = table.slice(max(0, len(table) - NEIGHBOURS))


def _candidates(classes: DataFrame) -> DataFrame:
    """Pairs of copy classes that are neighbours in some order, with the hashes they share over all orders."""
    labels = classes.select("copies", "labels", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")).selectExpr(
        "copies", "tree", f"substring(labels, tree * {2 * DEPTH} + 1, {2 * DEPTH}) AS label"
    )
    return (
        labels.repartitionByRange("tree", "label", "copies")
        .sortWithinPartitions("tree", "label", "copies")
        .mapInArrow(_neighbours, "a long, b long, depth long")
        .groupBy("a", "b")
        .agg(F.sum("depth").alias("depth"))
    )


def _whole_units(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows, sorted by unit, in tables that end where a unit does."""
    waiting = []
    for batch in batches:
        if batch.num_rows:
            unit = batch.column("unit").to_numpy()
            last = int(np.searchsorted(unit, unit[-1]))
            if last:
                yield pa.Table.from_batches([*waiting, batch.slice(0, last)])
                waiting = []
            waiting.append(batch.slice(last))
    if waiting:
        yield pa.Table.from_batches(waiting)


def _resembling(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members of a unit whose labels resemble others', and how much in all; ``open`` if one of these is of another component.

    Outside crowds, members of one component need no comparison.
    """
    for table in _whole_units(batches):
        unit, component, origin = (table.column(x).to_numpy() for x in ("unit", "component", "origin"))
        labels = np.frombuffer(b"".join(table.column("labels").to_pylist()), ">u2").reshape(len(unit), -1).astype(np.uint8)
        resembled, is_open = np.zeros(len(unit), np.int64), np.zeros(len(unit), bool)
        for k in range(1, len(unit)):
            same = unit[k:] == unit[:-k]
            if not same.any():
                break
            x = np.flatnonzero(same & ((component[k:] != component[:-k]) | (unit != origin)[k:]))
            shared = np.count_nonzero(labels[x] == labels[x + k], axis=1)
            x, shared = x[shared >= LEAST_SHARED], shared[shared >= LEAST_SHARED]
            resembled[x] += shared
            resembled[x + k] += shared
            x = x[component[x] != component[x + k]]
            is_open[x] = is_open[x + k] = True
        found = pa.array(resembled > 0)
        kept = table.select(["copies", "component", "unit", "origin"]).filter(found)
        for name, values in (("resembled", resembled), ("open", is_open)):
            kept = kept.append_column(name, pa.array(values).filter(found))
        yield from kept.combine_chunks().to_batches()


def _joining_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between similar members of a unit, by their full sets: one for each two components that they join."""
    for table in _whole_units(batches):
        unit = table.column("unit").to_numpy()
        borders = np.concatenate(([0], np.flatnonzero(unit[1:] != unit[:-1]) + 1, [len(unit)]))
        for begin, end in zip(borders[:-1], borders[1:], strict=True):
            members = table.slice(begin, end - begin)
            node, component = members.column("copies").to_numpy(), members.column("component").to_numpy().copy()
            sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in members.column("shingles")]
            sizes = np.array([len(x) for x in sets])
            owner = np.repeat(np.arange(len(sets)), sizes)
            _, value = np.unique(np.concatenate(sets), return_inverse=True)
            # Members by shingle: those of shingle v are ``holders[starts[v]:starts[v + 1]]``.
            order = np.argsort(value, kind="stable")
            holders, starts = owner[order], np.concatenate(([0], np.cumsum(np.bincount(value))))
            firsts = np.concatenate(([0], np.cumsum(sizes)))
            names, counts = np.unique(component, return_counts=True)
            u, v = [], []
            # Members of the largest component meet all others when it is their turn.
            for i in np.flatnonzero(component != names[np.argmax(counts)]):
                own = value[firsts[i] : firsts[i + 1]]
                lengths = starts[own + 1] - starts[own]
                at = np.arange(lengths.sum()) + np.repeat(starts[own] - np.cumsum(lengths) + lengths, lengths)
                common = np.bincount(holders[at], minlength=len(sets))
                for j in np.flatnonzero(100 * common >= SIMILARITY_PERCENT * (sizes + sizes[i] - common)):
                    if component[i] != component[j]:
                        u.append(node[i])
                        v.append(node[j])
                        component[component == component[j]] = component[i]
            yield pa.record_batch({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})


def _with_components(classes: DataFrame, groups: DataFrame) -> DataFrame:
    return classes.join(groups, classes["copies"] == groups["node"], "left").withColumn("component", F.coalesce("component", "copies")).drop("node")


def _regions(classes: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members of regions with several components, in units that fit one task, and those of regions that had to be split.

    ``origin`` is the region, ``unit`` the part of it. Each order goes on through the hashes of the next.
    """

    def unit(depth: int) -> str:
        return f"xxhash64(tree, substring(concat(labels, labels), tree * {2 * DEPTH} + 1, {2 * depth})) AS unit"

    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    members = _with_components(classes, groups).select("*", trees).selectExpr("copies", "component", "tree", unit(LEAST_DEPTH))
    members = members.withColumn("origin", F.col("unit"))
    fitting, crowds = [], None
    for depth in range(LEAST_DEPTH, TREES * DEPTH + 1):
        sizes = members.groupBy("unit").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
        # Every part of a crowd is compared, since its centre may be in one without open members.
        sizes = sizes.filter("low < high") if depth == LEAST_DEPTH else sizes
        sized = stage(members.join(sizes.select("unit", "n"), "unit"), "regions")
        large = sized.filter(F.col("n") > LARGEST)
        fitting.append(sized.filter(F.col("n") <= LARGEST))
        crowds = large if crowds is None else crowds
        if large.isEmpty():
            break
        members = large.join(classes, "copies").selectExpr("copies", "component", "tree", unit(depth + 1), "origin")
    return reduce(DataFrame.union, fitting).select("copies", "component", "unit", "origin"), crowds


def _in_units(rows: DataFrame) -> DataFrame:
    return rows.repartition("unit").sortWithinPartitions("unit")


def _resembling_members(classes: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    members, crowds = _regions(classes, groups)
    schema = "copies long, component long, unit long, origin long, resembled long, open boolean"
    return stage(_in_units(members.join(classes, "copies")).mapInArrow(_resembling, schema), "resembling"), crowds


def _pairs_with_centres(found: DataFrame, crowds: DataFrame) -> DataFrame:
    """Each member of a crowd with the one that most of its region resemble."""
    centres = found.filter("unit <> origin").groupBy("origin").agg(F.max_by("copies", "resembled").alias("centre"))
    pairs = crowds.join(centres, "origin").filter("copies <> centre")
    return pairs.select(F.least("copies", "centre").alias("a"), F.greatest("copies", "centre").alias("b")).distinct()


def _shingles_of(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The full shingle sets (node, shingles) of at least the copy classes in ``nodes`` (node)."""
    needed = docs.sparkSession.sparkContext.broadcast(bit_set(nodes, "node"))

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches):
            words = texts.words()
            copies = _sequence_hashes(words)
            wanted = np.flatnonzero(among(copies, needed.value) & (words.counts > 0))
            if len(wanted):
                values, first = _shingle_sets(words)
                yield pa.record_batch(
                    {
                        "node": copies[wanted].view(np.int64),
                        "shingles": pa.array([values[first[i] : first[i + 1]].tobytes() for i in wanted], pa.binary()),
                    }
                )

    return docs.select("text").mapInArrow(sets, "node long, shingles binary").groupBy("node").agg(F.min("shingles").alias("shingles"))


def _confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough, as edges (u, v)."""

    def similar(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("of_a"), batch.column("of_b"), strict=True):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                both = np.sort(np.concatenate((x, y)), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= SIMILARITY_PERCENT * (len(both) - common))
            yield batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))

    shingles = _shingles_of(pairs.select(F.explode(F.array("a", "b")).alias("node")), docs)
    return (
        pairs.select("a", "b")
        .join(shingles.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a")
        .join(shingles.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b")
        .select(F.col("a").alias("u"), F.col("b").alias("v"), "of_a", "of_b")
        .mapInArrow(similar, "u long, v long")
    )


def _linked(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` after ``links`` (u, v) joined some of them."""
    known = groups.select(F.col("node").alias("u"), F.col("component").alias("v"))
    return stage(components(known.union(links)), "groups")


def _grouped(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) with its ``text_key``, group and number of shingles."""
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    signed = stage(keyed.mapInArrow(_sign, "doc_id long, text_key long, copies long, n_shingles long, labels binary"), "signatures")
    classes = stage(signed.filter("copies IS NOT NULL").groupBy("copies").agg(F.min("labels").alias("labels")), "copy-classes")
    ranked = stage(_candidates(classes), "candidates").select("a", "b", "depth", F.explode(F.array("a", "b")).alias("of"))
    best = Window.partitionBy("of").orderBy(F.desc("depth"), F.xxhash64("a", "b"))
    tried = stage(ranked.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= FIRST).select("a", "b").distinct(), "best-candidates")
    groups = stage(components(_confirmed(tried, docs)), "groups")
    found, crowds = _resembling_members(classes, groups)
    if not crowds.isEmpty():
        groups = _linked(groups, _confirmed(stage(_pairs_with_centres(found, crowds), "centres"), docs))
        found, _ = _resembling_members(classes, groups)
    found = found.filter("open")
    if not found.isEmpty():
        shingles = _shingles_of(found.select(F.col("copies").alias("node")), docs)
        compared = found.join(shingles, found["copies"] == shingles["node"]).select("copies", "component", "unit", "shingles")
        groups = _linked(groups, stage(_in_units(compared).mapInArrow(_joining_links, "u long, v long"), "links"))

    copies = signed.groupBy("copies").agg(F.min("doc_id").alias("least")).filter("copies IS NOT NULL")
    grouped = copies.join(groups, copies["copies"] == groups["node"], "left").select(
        "copies", "least", F.coalesce("component", "copies").alias("component")
    )
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    of_class = grouped.join(least, "component").select("copies", "component", "component_id")
    component_id = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return signed.drop("labels").join(of_class, "copies", "left").withColumn("component_id", component_id)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) with the number of its shingles and its group.

    ``component_id`` is the smallest ``doc_id`` that links of at least 75 percent
    similarity lead to. A text without words is in no group but its own. Of rows
    without a ``doc_id``, a group takes the others' smallest. No rows give no rows.
    """
    return _grouped(docs).select("doc_id", "n_shingles", "component_id")


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates, with all columns of ``docs``: that with the smallest ``doc_id``.

    Rows equal in ``doc_id`` and text are one document; different texts with one id are
    two. Rows without an id stay, and so do texts without words. Columns of ``docs`` may
    have any names.
    """
    groups = _grouped(docs).filter("doc_id IS NOT NULL")
    first = groups.filter("component IS NOT NULL").groupBy("component").agg(F.min(F.struct("doc_id", "text_key")).alias("first")).select("first.*")
    kept = first.union(groups.filter("component IS NULL").select("doc_id", "text_key").distinct())
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    once = Window.partitionBy("doc_id", "text_key").orderBy(F.lit(0))
    named = rows.join(kept, ["doc_id", "text_key"]).withColumn("copy", F.row_number().over(once)).filter("copy = 1")
    return named.select("row.*").union(rows.filter("doc_id IS NULL").select("row.*"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates, and whether it is the one to keep."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
