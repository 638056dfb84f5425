"""Benchmark decontamination by winnowing.

A benchmark window is ten consecutive words of an item. Of every five
consecutive runs of six words, winnowing keeps the one with the smallest hash.
Two texts that share ten words share five such runs, hence also the kept one: no
shared window is missed, though two thirds of the runs are never looked up.

The items' kept hashes go to every task as a bit set of fixed size, which rules
out nearly all of a document. Around each remaining run the hit is extended: the
windows that hold it are joined with the items' windows as a whole, which settles
what the bit set could only suggest. An item with fewer words is one window and
is looked up at every place.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.bitsets import among, bit_set
from strata.llm.staging import read_table, stage
from strata.llm.words import NOT_ALPHANUMERIC, Words, text_slices

WINDOW = 10
RUN = 6
RUNS_PER_WINDOW = WINDOW - RUN + 1

WINDOWS = "array<struct<start:long,length:int,window:long>>"


def kept_runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of the runs that winnowing keeps; on a tie, all with the smallest hash."""
    hashes, at = words.grams(RUN)
    n = len(hashes) - RUNS_PER_WINDOW + 1
    if n <= 0:
        return hashes[:0], at[:0]
    least = hashes[:n].copy()
    for k in range(1, RUNS_PER_WINDOW):
        np.minimum(least, hashes[k : n + k], out=least)
    inside = words.text_of[at[:n]] == words.text_of[at[RUNS_PER_WINDOW - 1 :]]
    kept = np.zeros(len(hashes), bool)
    for k in range(RUNS_PER_WINDOW):
        kept[k : n + k] |= inside & (hashes[k : n + k] == least)
    return hashes[kept], at[kept]


def _item_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every item's windows, and the hashes by which documents find them."""
    for batch, texts in text_slices(batches):
        words = texts.words(NOT_ALPHANUMERIC)
        ids = batch.column("item_id")
        for length in range(1, WINDOW + 1):
            windows, at = words.grams(length)
            of = words.text_of[at]
            if length < WINDOW:
                whole = words.counts[of] == length
                windows, of = windows[whole], of[whole]
                runs, run_of = windows, of
            else:
                runs, run_at = kept_runs(words)
                run_of = words.text_of[run_at]
            for kind, values, owner in (("window", windows, of), ("run", runs, run_of)):
                yield pa.record_batch(
                    {
                        "item": ids.take(pa.array(owner)),
                        "length": pa.array(np.full(len(values), length, np.int32)),
                        "kind": pa.array([kind] * len(values), pa.string()),
                        "hash": values.view(np.int64),
                    }
                )


def shared_windows(docs: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each row of ``docs`` (doc_id, text) with its number of words, and all windows it shares with items.

    The first table has ``row``, ``doc_id`` and ``n_words``; the second ``row``,
    ``start`` and ``length`` of a window in words, and ``item``. Rows with the same
    or no ``doc_id`` stay apart by ``row``. Null and empty texts share nothing.
    """
    spark = docs.sparkSession
    items = stage(
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(
            _item_windows, "item string, length int, kind string, hash long"
        ),
        "benchmark-windows",
    )
    lengths = sorted(r[0] for r in items.select("length").distinct().collect())
    known = spark.sparkContext.broadcast(bit_set(items.filter("kind = 'run'"), "hash"))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            words = texts.words(NOT_ALPHANUMERIC)
            found = []
            for length in lengths:
                windows, at = words.grams(length)
                if length < WINDOW:
                    near = among(windows, known.value)
                else:
                    runs, run_at = kept_runs(words)
                    run_at = run_at[among(runs, known.value)]
                    close = np.zeros(len(words.starts) + WINDOW, bool)
                    for k in range(RUNS_PER_WINDOW):
                        close[run_at - k] = True  # before the first word this marks the spare places at the end
                    near = close[at]
                found.append((at[near], np.full(near.sum(), length, np.int32), windows[near]))
            at, size, window = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.empty(0, np.int64),) * 3
            order = np.argsort(words.text_of[at], kind="stable")
            at, size, window = at[order], size[order], window[order]
            owner = words.text_of[at]
            values = pa.StructArray.from_arrays(
                [pa.array(at - words.first[owner]), pa.array(size.astype(np.int32)), pa.array(window.view(np.int64))],
                ["start", "length", "window"],
            )
            bounds = pa.array(np.searchsorted(owner, np.arange(len(batch) + 1)).astype(np.int32))
            yield pa.record_batch(
                {"doc_id": batch.column("doc_id"), "n_words": words.counts, "windows": pa.ListArray.from_arrays(bounds, values)}
            )

    looked_up = stage(
        docs.select("doc_id", "text")
        .mapInArrow(find, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, windows {WINDOWS}")
        .withColumn("row", F.monotonically_increasing_id()),
        "document-windows",
    )
    windows = items.filter("kind = 'window'").select("item", "length", F.col("hash").alias("window")).distinct()
    shared = looked_up.select("row", F.inline("windows")).join(windows, ["window", "length"]).select("row", "start", "length", "item")
    return looked_up.select("row", "doc_id", "n_words"), shared


def words_covered(spans: DataFrame) -> DataFrame:
    """The number of words inside any span (row, start, length) of each row."""
    before = Window.partitionBy("row").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    return (
        spans.groupBy("row", "start")
        .agg(F.max("length").alias("length"))
        .withColumn("covered_to", F.greatest(F.coalesce(F.max(end).over(before), F.lit(0)), F.col("start")))
        .groupBy("row")
        .agg(F.sum(F.greatest(end - F.col("covered_to"), F.lit(0))).alias("n_hit"))
    )


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that share no window with any item, with all their columns."""
    key = F.xxhash64("doc_id", "text")
    keyed = docs.select("doc_id", "text")
    rows, shared = shared_windows(keyed.select(key.alias("doc_id"), "text"), benchmark)
    hit = rows.join(shared.select("row").distinct(), "row", "left_semi").select(F.col("doc_id").alias("hit_key")).distinct()
    return docs.join(hit, key == F.col("hit_key"), "left_anti")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words inside benchmark windows, and the items they come from."""
    docs, benchmark = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    rows, shared = shared_windows(docs, benchmark)
    items = shared.groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("items"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    listed = F.coalesce("items", F.array().cast("array<string>"))
    return (
        rows.join(words_covered(shared), "row", "left")
        .join(items, "row", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.cast("long").alias("n_hit"),
            F.size(listed).cast("long").alias("n_items"),
            F.sha2(F.array_join(listed, ","), 256).alias("items_sha256"),
            (n_hit > 0).alias("contaminated"),
        )
    )
