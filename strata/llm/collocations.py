"""Phrases whose words stand together more often than chance would have it.

Phrases are counted length by length. A phrase of n words is a pair of two
overlapping phrases of n - 1 words, so only those whose both parts are frequent can
be, and each round ranks the frequent phrases of the last one anew and counts their
pairs.

A task counts its pairs in tiles. The most frequent phrases are numbered by rank; their
pairs form a table that is cut into square tiles. A tile with many pairs is counted
by direct address, cell by cell; the pairs of all others are sorted and counted in
runs. Spark adds up what the tasks counted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.bitsets import among, bit_set
from strata.llm.staging import read_table, stage
from strata.llm.words import LOWER, Texts, mix, text_slices

LEAST_COUNT = 100
LONGEST = 5
NO_LANGUAGE = "und"

# Phrases with a number of their own, and the side of a tile.
RANKED = 4096
SIDE = 1024
# Pairs from which on a tile is counted by direct address.
DENSE = SIDE * SIDE // 8
# Pairs or words that a task holds before it counts them.
HELD = 1 << 20

_BYTES = np.arange(256)
PIECE_END = np.isin(_BYTES, [*b".,;:!?", *range(0x0A, 0x0E)])
SEPARATOR = PIECE_END | np.isin(_BYTES, [0x20, 0x09])
_BASE = np.uint64(0xC2B2AE3D27D4EB4F)


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The key of the phrase that two overlapping phrases, or two neighbouring words, make."""
    return mix(left * _BASE + right)


class Phrases:
    """Keys of all runs of ``n`` words in some texts; words of different languages have different keys."""

    def __init__(self, texts: Texts, langs: np.ndarray) -> None:
        self.words = texts.words(SEPARATOR, LOWER)
        ends = np.concatenate(([0], np.cumsum(PIECE_END[texts.data])))
        # Both parts only ever grow, so equal sums mean the same piece of the same text.
        self.piece = ends[self.words.starts] + self.words.text_of
        self.keys = joined(langs[self.words.text_of], self.words.hashes)
        self.n = 1

    def longer(self) -> None:
        self.keys = joined(self.keys[:-1], self.keys[1:])
        self.n += 1

    def pairs(self, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Neighbouring runs within a piece that are both in the bit set ``frequent``."""
        known = among(self.keys, frequent)
        at = np.flatnonzero(known[:-1] & known[1:] & (self.piece[: -self.n] == self.piece[self.n :])) if len(known) > 1 else []
        return self.keys[:-1][at], self.keys[1:][at]


def count_pairs(left: np.ndarray, right: np.ndarray, ranked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different pairs with their counts. ``ranked`` holds the most frequent keys, the first most frequent."""
    order = np.argsort(ranked)
    in_order = ranked[order]

    def rank(keys: np.ndarray) -> np.ndarray:
        if not len(ranked):
            return np.full(len(keys), RANKED)
        place = np.minimum(np.searchsorted(in_order, keys), len(ranked) - 1)
        return np.where(in_order[place] == keys, order[place], RANKED)

    a, b = rank(left), rank(right)
    tiles = -(-RANKED // SIDE)
    # Pairs with a phrase beyond the ranks lie in no tile.
    tile = np.where((a < RANKED) & (b < RANKED), a // SIDE * tiles + b // SIDE, tiles * tiles)
    sizes = np.bincount(tile, minlength=tiles * tiles + 1)
    lefts, rights, counts = [], [], []
    sparse = np.ones(len(left), bool)
    for t in np.flatnonzero(sizes[:-1] >= DENSE):
        inside = tile == t
        sparse &= ~inside
        cells = np.bincount(a[inside] % SIDE * SIDE + b[inside] % SIDE, minlength=SIDE * SIDE)
        found = np.flatnonzero(cells)
        lefts.append(ranked[t // tiles * SIDE + found // SIDE])
        rights.append(ranked[t % tiles * SIDE + found % SIDE])
        counts.append(cells[found])
    left, right = left[sparse], right[sparse]
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    new = np.ones(len(left), bool)
    new[1:] = (left[1:] != left[:-1]) | (right[1:] != right[:-1])
    runs = np.flatnonzero(new)
    lefts.append(left[runs])
    rights.append(right[runs])
    counts.append(np.diff(np.append(runs, len(left))))
    return np.concatenate(lefts), np.concatenate(rights), np.concatenate(counts)


def _languages(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("lang_key").to_numpy().view(np.uint64)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every different word of each language with its count, and each language's number of words under a null word."""
    for batch, texts in text_slices(batches):
        phrases = Phrases(texts, _languages(batch))
        words = phrases.words
        keys, first, counts = np.unique(phrases.keys, return_index=True, return_counts=True)
        letters = texts.data.tobytes().translate(LOWER.tobytes())
        found = [letters[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist(), strict=True)]
        langs = batch.column("lang")
        yield pa.record_batch(
            {
                "lang": pa.concat_arrays([langs.take(pa.array(words.text_of[first])), langs]),
                "phrase": pa.array([*found, *[None] * len(langs)], pa.binary()).cast(pa.string()),
                "key": np.concatenate((keys, _languages(batch))).view(np.int64),
                "n": np.concatenate((counts, words.counts)),
            }
        )


def _frequent_words(docs: DataFrame, least: int) -> DataFrame:
    counted = docs.mapInArrow(_count_words, "lang string, phrase string, key long, n long")
    return stage(counted.groupBy("lang", "phrase", "key").agg(F.sum("n").alias("n")).filter(F.col("n") >= least), "frequent-words")


def _frequent_pairs(docs: DataFrame, parts: DataFrame, length: int, least: int) -> DataFrame:
    """Frequent phrases of ``length`` words as pairs of the frequent ``parts``, which are one word shorter."""
    spark = docs.sparkSession
    ranked = parts.orderBy(F.desc("n"), "key").limit(RANKED).select("key").toPandas()["key"].to_numpy(np.int64).view(np.uint64)
    shared = spark.sparkContext.broadcast((bit_set(parts, "key"), ranked))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, ranked = shared.value
        held, n = [], 0

        def counted() -> pa.RecordBatch:
            left, right, counts = count_pairs(*(np.concatenate(x) for x in zip(*held, strict=True)), ranked)
            return pa.record_batch({"left": left.view(np.int64), "right": right.view(np.int64), "n": counts})

        for batch, texts in text_slices(batches):
            phrases = Phrases(texts, _languages(batch))
            while phrases.n < length - 1:
                phrases.longer()
            held.append(phrases.pairs(frequent))
            n += len(held[-1][0])
            if n >= HELD:
                yield counted()
                held, n = [], 0
        if n:
            yield counted()

    def name(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (batch.column(c).to_numpy().view(np.uint64) for c in ("left", "right"))
            yield batch.append_column("key", pa.array(joined(left, right).view(np.int64)))

    pairs = docs.mapInArrow(count, "left long, right long, n long").groupBy("left", "right").agg(F.sum("n").alias("n"))
    return stage(pairs.filter(F.col("n") >= least).mapInArrow(name, "left long, right long, n long, key long"), "frequent-pairs")


def _looked_up(rows: DataFrame, column: str, table: DataFrame) -> DataFrame:
    """``rows`` joined to the one row of ``table`` whose ``key`` is in ``column``.

    A very frequent word is part of very many phrases. The table's ``RANKED`` most frequent
    entries therefore go to all tasks, and only phrases with another part are shuffled by it.
    """
    hot = F.broadcast(table.orderBy(F.desc("part_n"), "part").limit(RANKED))
    rest = rows.join(hot.select("part"), F.col(column) == F.col("part"), "left_anti")
    return rows.join(hot, F.col(column) == F.col("part")).drop("part").union(rest.join(table, F.col(column) == F.col("part")).drop("part"))


def _with_parts(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """Frequent phrases with their words, and the counts of their first and last 1, 2, ... words."""
    known = parts.withColumnsRenamed({"key": "part", "n": "part_n"})
    left = _looked_up(pairs, "left", known.select("part", "part_n", "lang", "total", "phrase", "firsts")).select(
        "key", "left", "right", "n", "lang", "total", "phrase", F.concat("firsts", F.array("part_n")).alias("firsts")
    )
    last = F.substring_index("phrase", " ", -1).alias("last")
    both = _looked_up(left, "right", known.select("part", "part_n", last, "lasts"))
    return stage(
        both.select(
            "key", "left", "right", "n", "lang", "total", F.concat_ws(" ", "phrase", "last").alias("phrase"), "firsts",
            F.concat("lasts", F.array("part_n")).alias("lasts"),
        ),
        "phrases",
    )


# The lowest of the scores of all cuts, each 1000 * a * n / (l * r) in whole numbers of up to 38 digits.
_WEAKEST_CUT = """
array_min(transform(sequence(1, size(firsts)), k -> struct(
    (1000BD * cast(n AS decimal(17, 0)) * cast(total AS decimal(17, 0)))
        div (cast(firsts[k - 1] AS decimal(19, 0)) * cast(lasts[size(lasts) - k] AS decimal(19, 0))) AS score,
    k AS cut, firsts[k - 1] AS l, lasts[size(lasts) - k] AS r)))
"""


def collocations(docs: DataFrame, top: int = 2000, least: int = LEAST_COUNT) -> DataFrame:
    """The ``top`` phrases of each language by how much their words attract each other.

    ``docs`` has the columns text and lang; a null lang is ``und``, a null or empty text has
    no words, repeated rows count each time, and further columns are ignored. Phrases of 2
    to ``LONGEST`` words compete if they occur ``least`` times. A phrase that only ever
    occurs inside a longer one gives way to it. No documents give no rows.
    """
    lang = F.coalesce("lang", F.lit(NO_LANGUAGE))
    docs = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_key"), "text")
    words = _frequent_words(docs, least)
    none = F.array().cast("array<long>")
    totals = words.filter("phrase IS NULL").select(F.col("key").alias("part"), F.col("n").alias("part_n"), F.col("n").alias("total"))
    named = words.filter("phrase IS NOT NULL").withColumn("lang_key", F.xxhash64("lang"))
    parts = _looked_up(named, "lang_key", totals).select("key", "n", "lang", "total", "phrase", none.alias("firsts"), none.alias("lasts"))
    parts = stage(parts, "phrases")
    found = []
    for length in range(2, LONGEST + 1):
        longer = _with_parts(_frequent_pairs(docs, parts, length, least), parts)
        if found:
            # A part as frequent as the longer phrase occurs nowhere else.
            inside = longer.filter("n = element_at(firsts, -1)").select(F.col("left").alias("key"))
            inside = inside.union(longer.filter("n = element_at(lasts, -1)").select("right")).distinct()
            found[-1] = found[-1].join(inside, "key", "left_anti")
        found.append(longer.select("key", "n", "lang", "total", "phrase", "firsts", "lasts"))
        parts = longer
    candidates = found[0]
    for more in found[1:]:
        candidates = candidates.union(more)
    best = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("n"), "phrase")
    return (
        candidates.withColumn("weakest", F.expr(_WEAKEST_CUT))
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= top)
        .select(
            "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"), "weakest.l", "weakest.r",
            F.col("total").alias("n"), "weakest.score",
        )
    )


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language over all documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
