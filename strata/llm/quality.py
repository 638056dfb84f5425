"""Quality rules: short or repetitive texts, and texts whose letters read unlike their language.

A model of three successive characters is counted over the different texts of each
language, however many copies they have, and smoothed by modified Kneser-Ney. Its
perplexity is high for noise and low for monotonous text. A document is rejected
outside the band that its language's own texts set. Texts without a language are
taken as a language of their own.

Trigrams grow with the corpus and its alphabets, so Spark counts and smooths them as
tables. Every task gets the most frequent ones, at most ``COMMON``, as an array sorted
by their hashes. The others that a text contains are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StructField, StructType

from strata.llm.bitsets import among, bit_set
from strata.llm.staging import read_table, stage
from strata.llm.words import AS_IS, NEW_LINE, SPACE, Texts, mix, text_slices

# Trigrams are counted in parts of about this many bytes of text.
PART_BYTES = 8 << 20
# The most trigrams that every task gets, in 8 MB.
COMMON = 1 << 19
# Successive characters are put together in one number, which has room for three of any code point.
CHARACTER_BITS = 21

LEAST_WORDS = 50
MOST_REPEATED = 0.5
# Half the width of a band, in distances from the median to the upper or lower quartile.
BAND = 5.0
# Quartiles closer than this (in bits a character) are taken to be this far apart.
LEAST_SPREAD = 0.02

SYMBOL_SIGNS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])

# The bits of a character's first byte that belong to its code point.
_LEADING = np.array([0x7F] * 192 + [0x1F] * 32 + [0x0F] * 16 + [0x07] * 16)

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_MEASURES = StructType(
    [StructField(name, LongType()) for name in ("row", "language", "key", "n_characters", *_COUNTS)]
    + [StructField("base_failed", BooleanType()), StructField("bits", DoubleType()), StructField("rare", ArrayType(LongType()))]
)


def text_trigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """For every character the three that end there, and the number of characters of each text. A text begins after white space."""
    begins = texts.data & 0xC0 != 0x80
    at, lengths = np.flatnonzero(begins), texts.per_text(begins)
    now, n_bytes = texts.data[at] & _LEADING[texts.data[at]], np.diff(at, append=len(texts.data))
    for k in range(1, 4):
        longer = np.flatnonzero(n_bytes > k)
        now[longer] = now[longer] << 6 | texts.data[at[longer] + k] & 0x3F
    before, earlier = np.full_like(now, 0x20), np.full_like(now, 0x20)
    before[1:], earlier[2:] = now[:-1], now[:-2]
    first = (np.cumsum(lengths) - lengths)[lengths > 0]
    before[first] = earlier[first] = 0x20
    earlier[first[lengths[lengths > 0] > 1] + 1] = 0x20
    return (earlier << CHARACTER_BITS | before) << CHARACTER_BITS | now, lengths


def _count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each language's different trigrams with their counts, in parts."""
    waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    size = 0

    def flush() -> Iterator[pa.RecordBatch]:
        for language, parts in waiting.items():
            trigrams, n = (np.concatenate(x) for x in zip(*parts, strict=True))
            different, where = np.unique(trigrams, return_inverse=True)
            counts = np.bincount(where, n, minlength=len(different)).astype(np.int64)
            yield pa.record_batch({"language": np.full(len(different), language), "run": different, "n": counts})

    for batch, texts in text_slices(batches):
        trigrams, lengths = text_trigrams(texts)
        languages = batch.column("quality_language").to_numpy()
        for language in np.unique(languages).tolist():
            own = np.repeat(languages == language, lengths)
            waiting.setdefault(language, []).append(np.unique(trigrams[own], return_counts=True))
        size += len(texts.data)
        if size >= PART_BYTES:
            yield from flush()
            waiting, size = {}, 0
    yield from flush()


def _smoothed(counts: DataFrame, length: int, lower: DataFrame | None) -> DataFrame:
    """The probability ``p`` of the last character of each run after the others.

    ``counts`` has runs of ``length`` characters (language, run, n), ``lower`` the
    probabilities of the runs without their first. What modified Kneser-Ney takes off
    counts of 1, 2 and 3 or more is shared out as ``lower`` says, or else evenly.
    """
    n1, n2, n3, n4 = (F.greatest(F.lit(1), F.count_if(F.col("n") == k)) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    steps = ((1 - 2 * y * n2 / n1, 0.9), (2 - 3 * y * n3 / n2, 1.8), (3 - 4 * y * n4 / n3, 2.7))
    discounts = counts.groupBy("language").agg(F.array(*(F.least(F.greatest(x, F.lit(0.1)), F.lit(most)) for x, most in steps)).alias("discounts"))
    after_same = Window.partitionBy("language", F.shiftright("run", CHARACTER_BITS))
    runs = (
        counts.join(discounts, "language")
        .withColumn("off", F.element_at("discounts", F.least("n", F.lit(3)).cast("int")))
        .withColumn("total", F.sum("n").over(after_same))
        .withColumn("free", F.sum("off").over(after_same))
    )
    if lower is None:
        runs = runs.withColumn("below", 1 / F.count("*").over(after_same))
    else:
        shorter = lower.select("language", F.col("run").alias("shorter"), F.col("p").alias("below"))
        runs = runs.withColumn("shorter", _without_first(length)).join(shorter, ["language", "shorter"])
    return runs.select("language", "run", "n", F.expr("(n - off + free * below) / total").alias("p"))


def _without_first(length: int) -> Column:
    return F.col("run").bitwiseAND(2 ** (CHARACTER_BITS * (length - 1)) - 1)


def kneser_ney(trigrams: DataFrame) -> DataFrame:
    """The probability ``p`` of each trigram's last character, from counts (language, run, n).

    Shorter runs count the different characters before them.
    """
    pairs = trigrams.groupBy("language", _without_first(3).alias("run")).agg(F.count("*").alias("n"))
    single = pairs.groupBy("language", _without_first(2).alias("run")).agg(F.count("*").alias("n"))
    return _smoothed(trigrams, 3, _smoothed(pairs, 2, _smoothed(single, 1, None)))


@dataclass
class QualityModel:
    """``trigrams`` has each language's probabilities, ``measured`` the documents with their counts in a column ``quality``."""

    trigrams: DataFrame
    measured: DataFrame
    bands: dict[int, tuple[float, float]]  # by hash of the language

    def judged(self) -> DataFrame:
        """``measured`` with a column ``quality_kept``."""
        rows = [(language, *band) for language, band in self.bands.items()]
        bands = self.measured.sparkSession.createDataFrame(rows, "quality_language long, quality_low double, quality_high double")
        inside = F.col("quality.bits").between(F.col("quality_low"), F.col("quality_high"))
        return (
            self.measured.join(bands, F.col("quality.language") == F.col("quality_language"), "left")
            .withColumn("quality_kept", ~F.col("quality.base_failed") & F.coalesce(inside, F.lit(False)))
            .drop("quality_language", "quality_low", "quality_high")
        )


def _chosen(batches: Iterable[pa.RecordBatch], keys: np.ndarray, inside: bool) -> Iterator[pa.RecordBatch]:
    """The rows whose key may be in the set ``keys``, or those whose key is not."""
    for batch in batches:
        yield batch.filter(pa.array(among(batch.column("quality_key").to_numpy().view(np.uint64), keys) == inside))


def fit_quality(docs: DataFrame, columns: list[str] | None = None) -> QualityModel:
    """Count the trigrams of the different texts of ``docs`` (text, lang), measure all texts by them, and take each language's band.

    ``columns`` are those of ``docs`` to keep beside the measures, by default all. Only
    texts that have copies are shuffled to count each once.
    """
    columns = columns or docs.columns
    docs = docs.select("*", F.xxhash64("lang").alias("quality_language"), F.xxhash64("lang", "text").alias("quality_key"))
    texts, broadcast = docs.select("text", "quality_language", "quality_key"), docs.sparkSession.sparkContext.broadcast
    repeated = broadcast(bit_set(texts.groupBy("quality_key").count().filter("count > 1"), "quality_key"))
    counted = "language long, run long, n long"
    copied = texts.mapInArrow(lambda batches: _chosen(batches, repeated.value, True), texts.schema).dropDuplicates(["quality_key"])
    counts = stage(
        texts.mapInArrow(lambda batches: _count_trigrams(_chosen(batches, repeated.value, False)), counted)
        .union(copied.mapInArrow(_count_trigrams, counted))
        .groupBy("language", "run")
        .agg(F.sum("n").alias("n")),
        "trigram-counts",
    )
    trigrams = stage(kneser_ney(counts), "trigrams")
    common = broadcast(_common(trigrams))
    measured = stage(
        docs.mapInArrow(
            lambda batches: _measure(batches, columns, *common.value), StructType([*docs.select(columns).schema, StructField("quality", _MEASURES)])
        ),
        "quality-measures",
    )
    measured = _with_rare(measured, trigrams)
    bands = {}
    for language, (low, middle, high) in (
        measured.select("quality.*")
        .filter(F.col("n_words") >= LEAST_WORDS)
        .dropDuplicates(["key"])
        .groupBy("language")
        .agg(F.percentile_approx("bits", [0.25, 0.5, 0.75], 10_000))
        .collect()
    ):
        bands[language] = (
            middle - BAND * max(middle - low, LEAST_SPREAD),
            middle + BAND * max(high - middle, LEAST_SPREAD),
        )
    return QualityModel(trigrams, measured, bands)


def _common(trigrams: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The hashes, ascending, of the most frequent trigrams, and the bits that each costs."""
    digits = F.length(F.bin("n"))
    least, room = 65, COMMON
    for n_digits, count in trigrams.groupBy(digits.alias("digits")).count().orderBy(F.desc("digits")).collect():
        room -= count
        if room < 0:
            break
        least = n_digits
    found = trigrams.filter(digits >= least).select("language", "run", "p").toPandas()
    hashes = _hashes(found["run"].to_numpy(np.int64), found["language"].to_numpy(np.int64))
    order = np.argsort(hashes)
    return hashes[order], -np.log2(found["p"].to_numpy(float)[order])


def _measure(batches: Iterable[pa.RecordBatch], columns: list[str], hashes: np.ndarray, bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rows with their counts, the bits of their common trigrams together, and all others in ``rare``."""
    row = TaskContext.get().partitionId() << 40
    # The last place stands for all that are not common.
    hashes, bits = np.append(hashes, np.uint64(2**64 - 1)), np.append(bits, 0.0)
    for batch, texts in text_slices(batches):
        trigrams, lengths = text_trigrams(texts)
        language = batch.column("quality_language").to_numpy()
        wanted = _hashes(trigrams, np.repeat(language, lengths))
        at = np.searchsorted(hashes[:-1], wanted)
        rare = (hashes[at] != wanted) | (at == len(hashes) - 1)
        ends = np.concatenate(([0], np.cumsum(lengths)))
        measures = {
            "row": row + np.arange(len(batch)),
            "language": language,
            "key": batch.column("quality_key"),
            "n_characters": lengths,
            **_counts(texts),
            "bits": np.diff(np.concatenate(([0.0], np.cumsum(np.where(rare, 0.0, bits[at]))))[ends]),
            "rare": pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(rare)))[ends].astype(np.int32), trigrams[rare]),
        }
        row += len(batch)
        yield batch.select(columns).append_column("quality", pa.record_batch(measures).to_struct_array())


def _with_rare(measured: DataFrame, trigrams: DataFrame) -> DataFrame:
    """``measured`` with the bits of all trigrams, as a mean over the characters. Only rows with rare ones are joined."""
    has_rare = F.size("quality.rare") > 0
    rare = (
        measured.filter(has_rare)
        .select(F.col("quality.row").alias("quality_row"), F.col("quality.language").alias("language"), F.explode("quality.rare").alias("run"))
        .join(trigrams, ["language", "run"])
        .groupBy("quality_row")
        .agg(F.sum(-F.log2("p")).alias("quality_more"))
    )
    joined = measured.filter(has_rare).join(rare, F.col("quality.row") == F.col("quality_row")).drop("quality_row")
    rows = measured.filter(~has_rare).withColumn("quality_more", F.lit(0.0)).unionByName(joined)
    mean = (F.col("quality.bits") + F.col("quality_more")) / F.greatest(F.col("quality.n_characters"), F.lit(1))
    return rows.withColumn("quality", F.col("quality").withField("bits", mean).dropFields("rare")).drop("quality_more")


def _hashes(trigrams: np.ndarray, language: np.ndarray) -> np.ndarray:
    return mix(trigrams.view(np.uint64) + mix(language.view(np.uint64)))


def _repeats(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each key, whether its text has it more than once."""
    _, where, times = np.unique(mix(keys + mix(owner.astype(np.uint64))), return_inverse=True, return_counts=True)
    return times[where] > 1


def _counts(texts: Texts) -> dict[str, np.ndarray]:
    words = texts.words(SPACE, AS_IS)
    n = words.counts
    in_word = ~SPACE[texts.data]
    grams, at = words.grams(3)
    again = at[_repeats(grams, words.text_of[at])]
    repeated = np.zeros(len(words.starts) + 2, bool)
    for k in range(3):
        repeated[again + k] = True

    lines = texts.words(NEW_LINE, AS_IS)
    so_far = np.concatenate(([0], np.cumsum(in_word)))
    full = np.flatnonzero(so_far[lines.ends] > so_far[lines.starts])
    owner = lines.text_of[full]
    _, kept = np.unique(mix(lines.hashes[full] + mix(owner.astype(np.uint64))), return_index=True)
    different = np.bincount(owner[kept], minlength=len(n))

    n_repeat = np.bincount(words.text_of[repeated[: len(words.starts)]], minlength=len(n))
    failed = (n < LEAST_WORDS) | (n_repeat > MOST_REPEATED * n)
    return {
        "n_words": n,
        "word_chars": texts.per_text(in_word & (texts.data & 0xC0 != 0x80)),
        "n_symbols": texts.per_text(SYMBOL_SIGNS[texts.data]),
        "n_dup_lines": np.bincount(owner, minlength=len(n)) - different,
        "n_repeat_words": n_repeat,
        "base_failed": failed,
    }


def kept_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns, whose names must not begin with ``quality``.

    Null and empty texts do not pass. An empty table gives no rows.
    """
    return fit_quality(docs).judged().filter("quality_kept").select(docs.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts, rule results and perplexity."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    counts = [f"quality.{name}" for name in (*_COUNTS, "base_failed")]
    perplexity = F.pow(F.lit(2.0), F.col("quality.bits")).alias("perplexity")
    return fit_quality(docs, ["doc_id"]).judged().select("doc_id", *counts, F.col("quality_kept").alias("kept"), perplexity)
