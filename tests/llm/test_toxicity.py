"""Toxicity scores on made-up texts, and the search against comparing all vectors."""

import os

import duckdb
import numpy as np

from strata.llm import toxicity

# Made-up insults for the test.
RUDE = ["blatherskite", "nincompoop", "gobermouch", "muttonhead"]
PLAIN = "the river bends north where mills once ground barley for every village along its quiet banks and children still swim in summer".split()


def made_up(rng, n, rude):
    words = list(rng.choice(PLAIN, n))
    for word in rng.choice(RUDE, rude):
        words.insert(int(rng.integers(0, n)), str(word).upper() + "!")
    return " ".join(words)


def test_search_equals_comparing_all():
    rng = np.random.default_rng(1)
    idf = rng.uniform(1, 9, 40)

    def vectors(n):
        row, term = np.unique(np.stack((rng.integers(0, n, 4 * n), rng.zipf(1.5, 4 * n) % 40)), axis=1)
        return toxicity.unit_vectors(row, term, rng.integers(1, 5, len(row)), idf, n)

    def dense(v):
        full = np.zeros((v.n, 41))
        full[v.row, v.term] = v.weight
        return full

    examples, queries = vectors(700), vectors(300)
    cosine, found = toxicity.BlockMaxIndex(examples, 41).nearest(queries, 15)
    every = np.round(dense(queries) @ dense(examples).T / toxicity.TIE) * toxicity.TIE
    order = np.argsort(-every, axis=1, kind="stable")[:, :15]
    some = np.isin(np.arange(300), queries.row)
    assert some.any() and not some.all()
    np.testing.assert_allclose(cosine[some], np.take_along_axis(every, order, 1)[some], atol=1e-8)
    assert (found[some] == order[some]).mean() > 0.99
    assert (found[~some] == -1).all()


def test_rude_texts_score_high(spark):
    rng = np.random.default_rng(2)
    rows = [(i, made_up(rng, 80, 4 * (i % 5 == 0)), "kept out") for i in range(600)]
    rows += [(1000, None, ""), (1001, "", ""), (1002, "nincompoop", ""), (1003, "word " * 50_000, ""), (None, "GOBERMOUCH muttonhead nincompoop blatherskite", ""), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic string")
    given = [(i, int(i % 5 == 0)) for i in range(400)] + [(3, None), (None, 1), (5, 0), (9999, 1), (1000, 0)]
    labels = spark.createDataFrame(given, "doc_id long, toxic int")
    got = [(r.doc_id, r.score, r.evidence) for r in toxicity.toxicity_scores(docs, labels).collect()]
    assert len(got) == len(rows)
    assert all(0 <= score <= 1 for _, score, _ in got)
    held_out = [(i % 5 == 0, score >= 0.3) for i, score, _ in got if i is not None and 400 <= i < 600]
    assert all(toxic == predicted for toxic, predicted in held_out)
    by_id = {i: (score, evidence) for i, score, evidence in got}
    assert by_id[None][0] > 0.3
    assert all(e.toxic and e.doc_id % 5 == 0 and 0 < e.similarity <= 1.000001 for e in by_id[None][1])
    assert by_id[1000] == by_id[1001] == by_id[1003] and by_id[1000][0] < 0.3 and not by_id[1000][1]
    assert len({score for i, score, _ in got if i == 0}) == 1


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    assert [r.score for r in toxicity.toxicity_scores(docs, labels.limit(0)).collect()] == [0.0, 0.0]
    assert toxicity.toxicity_scores(docs.limit(0), labels).count() == 0


def test_held_out_accuracy(spark):
    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    scores = toxicity.document_toxicity(spark, tables).select("doc_id", "held_out", "predicted").toPandas()
    labels = duckdb.sql(f"SELECT doc_id, toxic FROM '{tables}/labels.parquet'").df()
    both = scores[scores["held_out"]].merge(labels, on="doc_id")
    caught = both["predicted"][both["toxic"] == 1].mean()
    right = both["toxic"][both["predicted"] == 1].mean()
    assert caught >= 0.85 and right >= 0.85
