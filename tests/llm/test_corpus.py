"""Corpus preparation on small made-up tables, each step against a plain version of the same thing."""

import os
import re
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from strata.llm import credentials, decontamination, html_text, language_model, licenses, near_duplicates, packing, quality, shards, token_files
from strata.llm.components import components
from strata.llm.tokens import TOKENIZER_FILE, TextEncoder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
PROSE = (
    "a ferry crossed the bay twice a day until the bridge opened and since then its crew has kept bees on the old pier where visitors may"
    " taste honey from nine kinds of flowers and hear how the boats were steered by bells through the winter fog that no lamp could pierce"
).split()


def text(n, begin=0):
    """Words in an order that doesn't repeat."""
    return " ".join(PROSE[zlib.crc32(f"{begin} {i}".encode()) % len(PROSE)] for i in range(n))


@pytest.fixture(scope="module")
def texts():
    long = text(400, 3)
    return [
        None, "", "   \n\t ", "one", "One  two\nTHREE", "é\x00ß 日本語 \U0001f600 x <|endoftext|> y<|endoftext|>", long, long, long.upper(), long.replace("honey", "wax", 2),
        text(90, 11), text(90, 12), text(60, 30) + "\nUnder the MIT License.", "again and again " * 60, "x" * 5000,
        # Made-up credentials.
        'api_key = "Zx8Qp2Lm9Vt4Rk7W" token: short AKIA' + "Q7" * 8 + " " + "0f9a" * 10,
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, "s", len(t or "")) for i, t in enumerate(texts)]
    rows += [(None, "no id", "en", None, None), rows[6], rows[6]]
    return spark.createDataFrame(rows, COLUMNS).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], COLUMNS)


def plain(t, pattern="[^\x20\x09-\x0d]+"):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))


def test_shards_are_even_and_gapless(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("id"), (F.col("id") % 97 + 8).alias("size"), F.lit(1).alias("slot"))
    got = shards.shard_evenly(rows, F.col("size"), 7).toPandas()
    sums = got.groupby("shard")["size"].sum()
    assert len(got) == 5000 and len(sums) == 7 and sums.max() - sums.min() < 2 * 105
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in got.groupby("shard"))
    assert shards.shard_evenly(rows.limit(0), F.col("size"), 7).count() == 0


def test_page_text_leaves_out_furniture():
    article = "<p>The storm reached the coast late on Monday &amp; tore roofs from a dozen houses.</p>"
    page = f"""<body><nav><ul><li><a href=/>Home</a></li></ul></nav><article><h1>Storm   hits&nbsp;coast</h1>{article}<ul><li>Schools shut</li></ul>
    <p>Two<br>days</p></article><div class="comments"><p>{text(30)}</p></div><footer><p>{text(9)}</p></footer><script>"<p>x</p>"</script>"""
    assert html_text.main_text(page).split("\n") == [
        "Storm hits coast", "The storm reached the coast late on Monday & tore roofs from a dozen houses.", "Schools shut", "Two days",
    ]
    assert html_text.main_text("") == html_text.main_text("<p") == ""


def test_ids_equal_the_tokenizers(texts):
    whole = Tokenizer.from_file(TOKENIZER)
    odd = [t or "" for t in texts] + ["a  b", " it's  x", "\n\n y", "<|endoftext|>", "a\x00 b", "1st--2nd  "]
    got = [np.frombuffer(x, np.uint32).tolist() for x in TextEncoder(TOKENIZER).encode(odd)]
    assert got == [x.ids for x in whole.encode_batch(odd, add_special_tokens=False)]


def test_token_files_return_what_was_written(docs, none):
    files = token_files.write_token_files(docs, TOKENIZER).orderBy("part").collect()
    back = [(i, ids.tobytes()) for f in files for i, ids in token_files.read_token_file(f["path"])]
    encode, end = TextEncoder(TOKENIZER).encode, np.uint32(2).tobytes()
    rows = [(r["doc_id"], encode([r["text"] or ""])[0] + end) for r in docs.collect()]
    assert sorted(back, key=str) == sorted(rows, key=str)
    assert [i for i, _ in back] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    assert token_files.write_token_files(none, TOKENIZER).count() == 0
    ids = np.arange(70_000, dtype=np.uint32) * 61
    assert (token_files.from_planes(token_files.to_planes(ids)) == ids).all()


def test_packing_respects_every_room(docs, none):
    got = packing.pack(packing.token_pieces(docs, TOKENIZER)).toPandas().sort_values(["sequence_id", "offset"])
    for _, g in got.groupby("sequence_id"):
        assert g["length"].sum() <= 1024 and (g["offset"] == g["length"].cumsum() - g["length"]).all()
    assert (got["ids_crc32"] == [zlib.crc32(x) for x in got["ids"]]).all()
    assert packing.pack(packing.token_pieces(none, TOKENIZER)).count() == 0
    room = packing.Room(tokens=10, documents=2, attention=60)
    sequence, _ = packing.best_fit(np.array([1] * 6 + [5, 5, 7]), room)
    assert max(Counter(sequence).values()) == 2
    assert all(sum(n * n for n, s in zip([1] * 6 + [5, 5, 7], sequence, strict=True) if s == k) <= 60 for k in set(sequence))


def plain_kneser_ney(texts):
    """For each language the chance of a trigram's last character, and the trigrams of its texts."""

    def model(runs):
        levels = {3: Counter(runs)}
        for k in (2, 1):
            levels[k] = Counter(run[1:] for run in levels[k + 1])
        off = {}
        for k, level in levels.items():
            n = [0] + [max(1, sum(c == i for c in level.values())) for i in (1, 2, 3, 4)]
            y = n[1] / (n[1] + 2 * n[2])
            off[k] = [0, *(min(max(i - (i + 1) * y * n[i + 1] / n[i], 0.1), 0.9 * i) for i in (1, 2, 3))]
        after = {}
        for level in levels.values():
            for run, n in level.items():
                after.setdefault(run[:-1] if len(run) > 1 else "", []).append((len(run), n))

        def chance(run):
            if not run:
                return 1 / len(levels[1])
            k, same = len(run), after.get(run[:-1], [])
            if not same:
                return chance(run[1:])
            n = levels[k][run]
            free = sum(off[k][min(c, 3)] for _, c in same)
            return (n - off[k][min(n, 3)] + free * chance(run[1:])) / sum(c for _, c in same)

        return chance

    seen = {}
    for lang, t in texts:
        padded = "  " + (t or "")
        seen.setdefault(lang, []).extend(padded[i : i + 3] for i in range(len(padded) - 2))
    return {lang: model(runs) for lang, runs in seen.items()}, {lang: set(runs) for lang, runs in seen.items()}


def test_quality_counts(docs, none):
    texts = [r["text"] for r in docs.collect()]
    tables = quality.fit_quality(docs)
    assert quality.fit_quality(none).bands == {}
    kept = [r["text"] for r in quality.kept_documents(docs).collect()]
    assert text(400, 3) in kept and "again and again " * 60 not in kept and None not in kept
    chances, seen = plain_kneser_ney({(r["lang"], r["text"]) for r in docs.collect()})
    got = {(r["language"], r["run"]): r["p"] for r in tables.trigrams.collect()}
    language = {r["lang"]: r["h"] for r in docs.select("lang", F.xxhash64("lang").alias("h")).distinct().collect()}
    for lang, chance in chances.items():
        for run in seen[lang]:
            assert np.isclose(got.pop((language[lang], sum(ord(c) << 21 * k for k, c in enumerate(reversed(run))))), chance(run))
        signs = {run[-1] for run in seen[lang]}
        assert all(np.isclose(sum(chance(before + c) for c in signs), 1) for before in {run[:2] for run in seen[lang]})
    assert not got
    assert len(kept) <= len(texts)


def test_copies_do_not_set_the_band_of_a_language(spark):
    others = [text(150 + i, 100 + i) for i in range(60)]
    copied = " ".join(w[::-1] for w in text(300, 7).split())
    docs = spark.createDataFrame([(t, "en") for t in [*others, *[copied] * 400]], "text string, lang string")
    assert set(others) <= {r["text"] for r in quality.kept_documents(docs).collect()}


def test_rare_trigrams_count_like_common_ones(docs, monkeypatch):
    bits = []
    for common in (1 << 19, 40, 0):
        monkeypatch.setattr(quality, "COMMON", common)
        rows = quality.fit_quality(docs).measured.select("text", "quality.bits").collect()
        bits.append([r["bits"] for r in sorted(rows, key=lambda r: (r["text"] or "", r["bits"]))])
    assert len(bits[0]) == docs.count() and np.allclose(bits[0], bits[1]) and np.allclose(bits[0], bits[2])


def test_rare_languages_have_models_of_their_own(spark):
    def spelt(t, shift):
        return "".join(chr((ord(c) - 97 + shift) % 26 + 97 if shift < 26 else 0x400 + 32 * (shift - 26) + ord(c) - 97) if c != " " else c for c in t)

    rows = [(spelt(text(120 + i, 50 * k + i), k), f"l{k}") for k in range(40) for i in range(40 if k else 10)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    kept = Counter(r["lang"] for r in quality.kept_documents(docs).collect())
    assert len(kept) == 40 and kept["l0"] == 10
    accents = spark.createDataFrame([("\u0101\u0111", "x"), ("\u0111\u0101", "x")], "text string, lang string")
    assert quality.fit_quality(accents).trigrams.count() == 4


def test_secrets_are_found_and_masked(docs, none):
    cut = credentials.text_likeness_cut(docs)
    row = docs.filter("doc_id = 15").select("text", credentials.secret_spans(F.col("text"), cut).alias("s")).first()
    found = {(credentials.KINDS[s["rank"]], row["text"][s["start"] : s["end"]]) for s in row["s"]}
    assert {("assign", 'api_key = "Zx8Qp2Lm9Vt4Rk7W'), ("access", "AKIA" + "Q7" * 8), ("hex", "0f9a" * 10)} <= found
    masked = {r["doc_id"]: r for r in credentials.redacted_documents(docs).collect()}
    assert "Zx8Qp2" not in masked[15]["text"] and masked[15]["n_chars"] == len(masked[15]["text"])
    assert masked[0]["text"] is None and masked[6]["text"] == text(400, 3)
    assert credentials.redacted_documents(none).count() == 0


def test_a_common_token_does_not_hide_secrets(spark):
    # Made-up secrets, and boilerplate that a third of the rows share.
    signs = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    secrets = ["".join(signs[zlib.crc32(f"{i} {k}".encode()) % 62] for k in range(30)) for i in range(10)]
    rows = [f"see {s} here" for s in secrets] + ["from 2024-Q3-Report-Final-v2 on"] * 3000 + [text(9)] * 6000
    docs = spark.createDataFrame([(t,) for t in rows], "text string")
    cut = credentials.text_likeness_cut(docs)
    assert 0 < cut == credentials.text_likeness_cut(docs.distinct())
    found = docs.filter(F.size(credentials.secret_spans(F.col("text"), cut)) > 0).count()
    assert found >= 8


def test_groups_equal_a_comparison_of_all(docs, none):
    def shingles(t):
        w = plain(t)
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    rows = [(r["doc_id"], shingles(r["text"])) for r in docs.filter("doc_id IS NOT NULL").collect()]
    group = {i: i for i, _ in rows}
    for _ in rows:  # enough rounds for any chain
        for i, a in rows:
            for j, b in rows:
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(docs).collect() if r["doc_id"] is not None}
    assert got == group
    once = [r["doc_id"] for r in near_duplicates.first_of_each_group(docs).collect()]
    assert sorted(once, key=str) == sorted([*set(group.values()), None], key=str)
    assert near_duplicates.near_duplicate_groups(none).count() == 0


@pytest.mark.parametrize("largest", [near_duplicates.LARGEST, 150])
def test_independent_copies_of_one_text_are_one_group(spark, monkeypatch, largest):
    # With the small limit no task can compare them all.
    monkeypatch.setattr(near_duplicates, "LARGEST", largest)
    # Made-up copies: each has 16 words of its own, so it resembles the original (0.82) but no other copy.
    words = [f"w{i}" for i in range(800)]
    rows = [(0, " ".join(words))]
    for i in range(1, 501):
        at = {(50 * k + zlib.crc32(f"{i} {k}".encode()) % 45) for k in range(16)}
        rows.append((i, " ".join(f"own{i}" if k in at else w for k, w in enumerate(words))))
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 501 and {r["component_id"] for r in got} == {0}


def test_links_between_all_but_similar_texts_are_found(spark):
    # Made-up copies with so many changes that some are below the limit: 75 percent of the shingles or less in common.
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in range(150)]
    texts = [[w if rng.random() > 0.035 else f"own{rng.integers(1e9)}" for w in words] for _ in range(300)]
    sets = [{tuple(t[i : i + 5]) for i in range(146)} for t in texts]
    group = list(range(300))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if group[i] != group[j] and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert 20 < len(set(group)) < 280
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    right = sum(r["component_id"] == group[r["doc_id"]] for r in got)
    assert right >= 0.99 * len(group)


def test_different_texts_with_one_id_both_stay(spark):
    rows = [(1, text(50, 1), 0, "a"), (1, text(50, 2), 0, "b"), (2, text(50, 2), 0, "c"), (2, text(50, 2), 0, "c"), (1, text(50, 1), 0, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _kept int, copy string")
    once = near_duplicates.first_of_each_group(docs)
    assert once.columns == docs.columns
    assert sorted(r["copy"] for r in once.collect()) == ["a", "b"]


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 300).select(F.col("id").alias("u"), (F.col("id") + 1).alias("v"))
    assert {(r["node"], r["component"]) for r in components(chain).collect()} == {(i, 1) for i in range(1, 301)}


def test_license_phrases_and_texts(spark):
    wording = licenses.WORDINGS[0][1]
    changed = wording.replace("free of charge", "free of any charge")
    rows = [(1, f"x {changed} y"), (2, "Under the MIT License, under the mit license"), (3, "the license of the software"), (4, None), (5, "")]
    got = {}
    for r in licenses.license_copies(spark.createDataFrame(rows, "key long, text string"), "key", "text").collect():
        got.setdefault(r["key"], []).append((r["label"], r["exact"], r["first_word"]))
    assert got.keys() == {1, 2} and ("mit", False, 1) in got[1]
    assert sorted(got[2]) == [("mit", True, 0), ("mit", True, 4)]


def test_every_shared_window_is_found(spark, docs, none):
    words = text(400, 3).split()
    items = spark.createDataFrame(
        [(1, " ".join(words[50:75])), (2, "nothing of it " * 5), (3, "One, two"), (4, None), (5, ""), (6, " ".join(words[395:]) + " or else " + text(9, 2))],
        "item_id long, text string",
    )
    pattern = "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"
    windows = {}
    for r in items.collect():
        w = plain(r["text"], pattern)
        for i in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(str(r["item_id"]))
    rows, shared = decontamination.shared_windows(docs, items)
    got = {(r["doc_id"], r["start"], r["item"]) for r in rows.join(shared, "row").collect()}
    want = set()
    for r in docs.collect():
        w = plain(r["text"], pattern)
        want |= {(r["doc_id"], i, k) for i in range(len(w)) for n in range(1, 11) if i + n <= len(w) for k in windows.get(tuple(w[i : i + n]), ())}
    assert got == want and want
    assert decontamination.clean_documents(none, items).count() == 0
    assert decontamination.clean_documents(docs, items.limit(0)).count() == docs.count()


def test_scores_equal_a_plain_backoff_model(spark, none):
    rows = [(i, f"{text(40, i % 9)} rare{i % 40} {text(40, i % 7)}", i % 10 == 0) for i in range(200)] + [(None, None, False), (201, "", True), (202, "unseen words", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").repartition(5)
    got = {r["doc_id"]: r for r in language_model.score_texts(docs).collect()}
    train = Counter(w for _, t, h in rows if not h for w in [*plain(t), None])
    pairs = Counter(p for _, t, h in rows if not h for p in pairwise([None, *plain(t), None]))
    total, norm = sum(train.values()), np.log10(sum(train.values()) + 0.1 * (len(train) + 1))
    once, twice = (sum(n == k for n in train.values()) for k in (1, 2))
    discount = once / (once + 2 * twice) if once else 0.5
    root = {w: (n - discount) / total for w, n in train.items()}
    unknown = discount * len(train) / total
    prior = language_model.PRIOR

    def weight(state, word):
        return (pairs[state, word] + prior * root.get(word, unknown)) / (train[state] + prior)

    for i, t, _ in rows:
        assert got[i]["train_tokens"] == total and got[i]["n_tokens"] == len(plain(t)) + 1
        assert np.isclose(got[i]["base_score"], sum(np.log10(train[w] + 0.1) - norm for w in [*plain(t), None]))
        assert np.isclose(got[i]["score"], sum(np.log10(weight(a, b)) for a, b in pairwise([None, *plain(t), None])))
    # A rare word has a state too, which tells what follows it.
    rare = [p for p in pairs if p[0] and p[0].startswith("rare")]
    assert rare and all(train[a] < total**0.5 and weight(a, b) > root[b] for a, b in rare)
    for state in [None, "unseen", *train]:
        assert np.isclose(sum(weight(state, w) for w in [*train, "unseen"]), 1)
    assert sum(got[i]["score"] - got[i]["base_score"] for i, _, h in rows if h) > 0
    assert language_model.score_texts(none.selectExpr("doc_id", "text", "false AS held_out")).count() == 0


def test_scores_do_not_depend_on_ranges(docs, monkeypatch):
    texts = docs.selectExpr("doc_id", "text", "doc_id % 5 <=> 0 AS held_out")
    want, got = [], []
    for block_bytes, rows in ((1 << 30, want), (100, got)):
        monkeypatch.setattr(language_model, "BLOCK_BYTES", block_bytes)
        rows += sorted(language_model.score_texts(texts.repartition(3)).collect(), key=str)
    assert len(want) == docs.count() and got == want


def test_pipeline_keeps_the_columns(spark, docs):
    items = spark.createDataFrame([(1, text(30, 11))], "item_id long, text string")
    out = docs
    for name, apply in corpus_pipeline.STAGES[:4]:
        if name != "benchmark decontamination":
            out = apply(spark, out, "")
            assert out.columns == docs.columns
    assert decontamination.clean_documents(out, items).columns == docs.columns
