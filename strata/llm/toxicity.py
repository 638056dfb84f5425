"""Toxicity of documents, judged by the labelled examples most similar to them.

A document is its TF-IDF vector over a small vocabulary: the words that occur
with significantly different frequency in toxic and harmless examples. The
``NEIGHBOURS`` examples with the highest cosine are found exactly, then vote with
their similarity as weight. Votes become probabilities by comparing each example's
own votes, cast by all others, with its label. The nearest examples are returned as
evidence.

The examples lie in an inverted index cut into blocks. A word's highest weight in
each block bounds the cosine of everything in it, so a search visits the most
promising blocks and stops when no other can hold a nearer example.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.staging import read_table, stage
from strata.llm.words import NOT_ALPHANUMERIC, Texts, text_slices

# The most examples and words that a model learns from and takes to each task.
EXAMPLES = 8192
VOCABULARY = 2048
NEIGHBOURS = 15
# Examples returned with each document.
EVIDENCE = 3
BLOCK = 64
# Weight of all words outside the vocabulary together, about that of two rare words.
OTHER_WORDS = 8.0
# Cosines that differ by less are equal; ties go to the example that comes first.
TIE = 1e-9


@dataclass
class Vectors:
    """Sparse unit vectors in order of ``row``."""

    row: np.ndarray
    term: np.ndarray
    weight: np.ndarray
    n: int


def unit_vectors(row: np.ndarray, term: np.ndarray, count: np.ndarray, idf: np.ndarray, n: int) -> Vectors:
    """TF-IDF vectors; rows without a term stay empty.

    One more term, the last, stands for all other words of a text. Through it, texts
    with one telling word differ from texts with many.
    """
    some = np.unique(row)
    row = np.concatenate((row, some))
    weight = np.concatenate(((1 + np.log(count)) * idf[term], np.full(len(some), OTHER_WORDS)))
    term = np.concatenate((term, np.full(len(some), len(idf))))
    order = np.argsort(row, kind="stable")
    row, term, weight = row[order], term[order], weight[order]
    length = np.sqrt(np.bincount(row, weight**2, minlength=n))
    return Vectors(row, term, weight / length[row], n)


class BlockMaxIndex:
    """Postings of example vectors in blocks of consecutive examples, with each block's highest weights."""

    def __init__(self, examples: Vectors, n_terms: int) -> None:
        self.n = examples.n
        blocks = max(1, -(-examples.n // BLOCK))
        block, slot = examples.row // BLOCK, examples.row % BLOCK
        used, place = np.unique(examples.term * blocks + block, return_inverse=True)
        # Place 0 holds no postings and serves all terms and blocks without any.
        self.postings = np.zeros((len(used) + 1, BLOCK))
        self.postings[place + 1, slot] = examples.weight
        self.place = np.zeros((n_terms, blocks), np.int64)
        self.place.ravel()[used] = np.arange(1, len(used) + 1)
        self.highest = self.postings.max(1)

    def nearest(self, queries: Vectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Cosines and numbers of each query's ``k`` nearest examples; -1 where fewer share a term with it."""
        cosine, found = np.zeros((queries.n, k)), np.full((queries.n, k), -1)
        if not len(queries.row):
            return cosine, found
        rows, first = np.unique(queries.row, return_index=True)
        ends = np.append(first[1:], len(queries.row))
        bound = np.add.reduceat(self.highest[self.place[queries.term]] * queries.weight[:, None], first)
        order = np.argsort(-bound, axis=1, kind="stable")
        best, which = np.zeros((len(rows), k)), np.full((len(rows), k), self.n)
        searching = np.arange(len(rows))
        for step in range(order.shape[1]):
            block = order[searching, step]
            limit = bound[searching, block]
            open_ = (limit > 0) & (limit >= best[searching, -1] - TIE)
            searching, block = searching[open_], block[open_]
            if not len(searching):
                break
            sizes = ends[searching] - first[searching]
            starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
            entry = np.arange(sizes.sum()) + np.repeat(first[searching] - starts, sizes)
            postings = self.postings[self.place[queries.term[entry], np.repeat(block, sizes)]]
            scores = np.round(np.add.reduceat(postings * queries.weight[entry, None], starts) / TIE) * TIE
            numbers = np.where(scores > 0, block[:, None] * BLOCK + np.arange(BLOCK), self.n)
            scores, numbers = np.hstack((best[searching], scores)), np.hstack((which[searching], numbers))
            top = np.lexsort((numbers, -scores))[:, :k]
            best[searching] = np.take_along_axis(scores, top, 1)
            which[searching] = np.take_along_axis(numbers, top, 1)
        cosine[rows], found[rows] = best, np.where(which < self.n, which, -1)
        return cosine, found


def rising_steps(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The share of label 1 as a function of the vote that never falls: points to interpolate between."""
    steps: list[list[float]] = []
    for vote in np.unique(votes):
        own = labels[votes == vote]
        steps.append([own.sum(), len(own), vote * len(own)])
        while len(steps) > 1 and steps[-2][0] / steps[-2][1] >= steps[-1][0] / steps[-1][1]:
            last = steps.pop()
            steps[-1] = [a + b for a, b in zip(steps[-1], last, strict=True)]
    toxic, n, total = np.array(steps).T
    # One harmless and one toxic example more, so that no step is certain.
    return total / n, (toxic + labels.mean()) / (n + 1)


@dataclass
class ToxicityModel:
    """Labelled examples in a block-max index, with what it takes to make and to weigh vectors."""

    terms: np.ndarray
    idf: np.ndarray
    doc_ids: np.ndarray
    labels: np.ndarray
    examples: Vectors
    # Score of a text without any word of the vocabulary.
    otherwise: float = 0.0
    steps: tuple[np.ndarray, np.ndarray] | None = None

    @cached_property
    def index(self) -> BlockMaxIndex:
        return BlockMaxIndex(self.examples, len(self.terms) + 1)

    def vote(self, cosine: np.ndarray, found: np.ndarray) -> np.ndarray:
        """The share of toxic examples among those found, weighted by similarity."""
        toxic = np.where(found >= 0, self.labels[found], 0) if len(self.labels) else np.zeros(found.shape)
        return (cosine * toxic).sum(1) / np.maximum(cosine.sum(1), TIE)

    def calibrate(self) -> None:
        """Fit scores to the examples' labels, leaving each out of its own search."""
        if not self.examples.n:
            return
        cosine, found = self.index.nearest(self.examples, NEIGHBOURS + 1)
        own = found == np.arange(self.examples.n)[:, None]
        # An example that is not among its own nearest has enough equals before it.
        own[~own.any(1), -1] = True
        shape = self.examples.n, NEIGHBOURS
        cosine, found = cosine[~own].reshape(shape), found[~own].reshape(shape)
        known = np.bincount(self.examples.row, minlength=self.examples.n) > 0
        without = self.labels[~known]
        self.otherwise = float((without.sum() + self.labels.mean()) / (len(without) + 1))
        if known.any():
            self.steps = rising_steps(self.vote(cosine, found)[known], self.labels[known])

    def score(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's probability of label 1, and the examples it rests on with their cosines."""
        queries = self.vectors(texts)
        cosine, found = self.index.nearest(queries, NEIGHBOURS)
        scores = np.full(queries.n, self.otherwise)
        near = found[:, 0] >= 0
        if near.any():
            scores[near] = np.interp(self.vote(cosine[near], found[near]), *self.steps)
        return scores, found, cosine

    def vectors(self, texts: Texts) -> Vectors:
        row, term, count = known_terms(texts, self.terms)
        return unit_vectors(row, term, count, self.idf, len(texts.bounds) - 1)


def known_terms(texts: Texts, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which of the (sorted) ``terms`` each text holds and how often, in order of texts."""
    words = texts.words(NOT_ALPHANUMERIC)
    if not len(terms) or not len(words.starts):
        return (np.empty(0, np.int64),) * 3
    place = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
    known = np.flatnonzero(terms[place] == words.hashes)
    pairs, count = np.unique(words.text_of[known] * len(terms) + place[known], return_counts=True)
    return pairs // len(terms), pairs % len(terms), count


def _example_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every distinct word of each example with its count."""
    for batch, texts in text_slices(batches):
        words = texts.words(NOT_ALPHANUMERIC)
        row, term, count = known_terms(texts, np.unique(words.hashes))
        terms = np.unique(words.hashes)[term] if len(term) else np.empty(0, np.uint64)
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id").take(pa.array(row)),
                "toxic": batch.column("toxic").take(pa.array(row)),
                "term": terms.view(np.int64),
                "n": count,
            }
        )


def _telling_terms(terms: DataFrame, toxic: int, harmless: int) -> np.ndarray:
    """The words whose frequency differs most between toxic and harmless examples, by the log-likelihood ratio.

    Of many words some always differ by chance, so the limit rises with their number.
    """
    if not toxic or not harmless:
        return np.empty(0, np.uint64)
    a, b = F.col("a").cast("double"), F.col("b").cast("double")

    def surprise(seen: Column, of_word: Column, of_label: int) -> Column:
        return F.when(seen > 0, seen * F.log(seen * (toxic + harmless) / (of_word * of_label))).otherwise(0.0)

    with_word, without = a + b, (toxic + harmless) - a - b
    ratio = surprise(a, with_word, toxic) + surprise(b, with_word, harmless)
    ratio += surprise(toxic - a, without, toxic) + surprise(harmless - b, without, harmless)
    tested = terms.groupBy("term").agg(F.count_if("toxic").alias("a"), F.count_if(~F.col("toxic")).alias("b")).withColumn("ratio", 2 * ratio)
    limit = 2 * np.log(max(2, tested.filter("a + b > 1").count()))
    best = tested.filter(F.col("ratio") >= float(limit)).orderBy(F.desc("ratio"), "term").limit(VOCABULARY).select("term").toPandas()
    return np.sort(best["term"].to_numpy(np.int64).view(np.uint64))


def _document_counts(docs: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, int]:
    """How many documents hold each term, and how many there are."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(terms) + 1, np.int64)
        for _, texts in text_slices(batches):
            held[:-1] += np.bincount(known_terms(texts, terms)[1], minlength=len(terms))
            held[-1] += len(texts.bounds) - 1
        yield pa.record_batch({"place": np.arange(len(held)), "n": held})

    sums = docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    held = np.zeros(len(terms) + 1, np.int64)
    held[sums["place"]] = sums["n"]
    return held[:-1], int(held[-1])


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model of ``labels`` (doc_id, toxic) on ``docs`` (doc_id, text).

    It learns from at most ``EXAMPLES`` labelled documents, drawn by a hash of their
    id, and weighs words by their frequency in all documents. A document with
    several labels is toxic if one of them says so; null labels and ids say nothing.
    Without examples every text scores 0.
    """
    known = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    drawn = known.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES)
    drawn = stage(drawn, "labelled-examples")
    examples = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").dropDuplicates(["doc_id"])
    terms = stage(examples.mapInArrow(_example_terms, "doc_id long, toxic boolean, term long, n long"), "example-terms")
    given = drawn.toPandas().sort_values("doc_id")
    doc_ids, labels_ = given["doc_id"].to_numpy(np.int64), given["toxic"].to_numpy(bool)
    vocabulary = _telling_terms(terms, int(labels_.sum()), int((~labels_).sum()))
    held, n = _document_counts(docs, vocabulary)
    idf = np.log((1 + n) / (1 + held)) + 1

    wanted = docs.sparkSession.createDataFrame(
        [(int(t), i) for i, t in enumerate(vocabulary.view(np.int64))], "term long, place long"
    )
    entries = terms.join(F.broadcast(wanted), "term").select("doc_id", "place", "n").toPandas()
    row = np.searchsorted(doc_ids, entries["doc_id"].to_numpy(np.int64))
    place, count = entries["place"].to_numpy(np.int64), entries["n"].to_numpy(np.int64)
    # Examples with the same telling word share blocks, so that most blocks lack most words.
    main = np.full(len(doc_ids), len(vocabulary))
    np.minimum.at(main, row, place)
    order = np.lexsort((doc_ids, main))
    number = np.argsort(order)
    sort = np.lexsort((place, number[row]))
    examples_ = unit_vectors(number[row][sort], place[sort], count[sort], idf, len(doc_ids))
    model = ToxicityModel(vocabulary, idf, doc_ids[order], labels_[order], examples_)
    model.calibrate()
    return model


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) with its ``score`` from 0 to 1 and the ``evidence`` for it.

    Evidence is a list of the nearest labelled examples (doc_id, toxic, similarity);
    it is empty for texts without a telling word, null and empty ones included.
    Repeated rows are scored alike; further columns of both tables are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn_toxicity(docs, labels))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch, texts in text_slices(batches):
            scores, found, cosine = model.score(texts)
            found, cosine = found[:, :EVIDENCE], cosine[:, :EVIDENCE]
            real = found >= 0
            evidence = pa.StructArray.from_arrays(
                [pa.array(model.doc_ids[found[real]]), pa.array(model.labels[found[real]]), pa.array(cosine[real])],
                ["doc_id", "toxic", "similarity"],
            )
            ends = np.concatenate(([0], np.cumsum(real.sum(1)))).astype(np.int32)
            yield pa.record_batch(
                {"doc_id": batch.column("doc_id"), "score": scores, "evidence": pa.ListArray.from_arrays(pa.array(ends), evidence)}
            )

    return docs.select("doc_id", "text").mapInArrow(
        score, "doc_id long, score double, evidence array<struct<doc_id: long, toxic: boolean, similarity: double>>"
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from three quarters of the labels; the other quarter is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").filter(~held_out)
    return toxicity_scores(read_table(spark, tables_dir, "documents"), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence"
    )
