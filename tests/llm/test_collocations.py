"""Phrase mining against counting all phrases one by one."""

import re
from collections import Counter, defaultdict

import numpy as np

from strata.llm import collocations

COLUMNS = "doc_id long, text string, lang string, phrase long, n long"


def expected(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for n in range(1, 6):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = set()
    for lang, all_ in counts.items():
        often = {p: a for p, a in all_.items() if a >= least}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p) and often[p[i:j]] == a}
        best = []
        for p, a in often.items():
            if len(p) > 1 and p not in inside:
                score, cut = min((1000 * a * total[lang] // (often[p[:k]] * often[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), often[p[:cut]], often[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return found


def test_phrases_equal_plain_counts(spark):
    rng = np.random.default_rng(5)
    words = ["the", "OLD", "old", "harbour", "café", "master", "\x00", "日本", "of", "a b"]
    marks = [" ", "  ", "\t", ", ", "\n", ".", "! ", " ", " ", " "]
    texts = ["".join(words[i] + marks[j] for i, j in zip(rng.zipf(1.6, 300) % 10, rng.integers(0, 10, 300), strict=True)) for _ in range(30)]
    texts += ["red herring swims upstream tonight again"] * 40 + [None, "", " \t.,", "again " * 3000, "x" * 100_000]
    rows = [(i, t, ["en", None, "und", "de"][i % 4], i, i) for i, t in enumerate(texts)]
    rows += rows[:3]
    docs = spark.createDataFrame(rows, COLUMNS).repartition(3)
    for top in (5, 2000):
        got = {tuple(r) for r in collocations.collocations(docs, top=top, least=8).collect()}
        assert got == expected(rows, 8, top)
    assert any(phrase.startswith("red herring") for _, _, phrase, *_ in got)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_tiles_and_runs_count_alike(monkeypatch):
    rng = np.random.default_rng(6)
    keys = rng.integers(0, 2**63, 3000).astype(np.uint64)
    left, right = keys[rng.zipf(1.3, 60_000) % 3000], keys[rng.zipf(1.3, 60_000) % 3000]
    # Small tiles, so that some are dense, some sparse, and some phrases have no rank.
    monkeypatch.setattr(collocations, "RANKED", 200)
    monkeypatch.setattr(collocations, "SIDE", 64)
    monkeypatch.setattr(collocations, "DENSE", 512)
    ranked = np.array([k for k, _ in Counter(left.tolist()).most_common(200)], np.uint64)
    for known in (ranked, ranked[:0]):
        a, b, n = collocations.count_pairs(left, right, known)
        assert len(a) == len(set(zip(a, b, strict=True)))
        assert dict(zip(zip(a.tolist(), b.tolist(), strict=True), n.tolist(), strict=True)) == Counter(zip(left.tolist(), right.tolist(), strict=True))
