"""Secret scanning: credential formats by pattern, unknown ones by tests of randomness.

A pattern finds assigned passwords and tokens, cloud access keys and long hex
strings. Other credentials have no format, but they are random while ordinary
text is not. Every long token with letters and digits is therefore read in the
encoding it seems to use (hex, base32, lower-case alphanumerics or base64) and
tested for

* even use of the alphabet (chi-squared),
* runs of symbols from one half of the alphabet,
* correlation between neighbouring symbols.

A token that passes as random still has to be unlike text: its chi-squared value
gives the probability that text of that length would use the alphabet as evenly.
Short tokens cannot get a small probability, long ones can. The cut on it comes
from the whole table, by the Benjamini-Hochberg rule, so that the expected share
of ordinary tokens among those reported stays below a chosen level.

Everything is a column expression over one text; positions are code points from
0, ends exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.staging import read_table

# Kind: (pattern, group whose length counts, least length, strings of which a text with a match has one).
FORMATS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8, ("=", ":")),
    "access": (r"AKIA[A-Z0-9]+", 0, 16, ("AKIA",)),
    "hex": (r"[0-9a-f]{32,}+", 0, 32, ("",)),
}
RANDOM = "random"
KINDS = [*FORMATS, RANDOM]

CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}"
# Encoding: (pattern of a token, symbols, chance that two symbols of text written in them are equal,
# the same for three). The chances are those of English letters, for hex those of words spelled in a-f and 0-9.
ENCODINGS = [
    (r"^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef", 0.12, 0.018),
    (r"^[A-Z2-7]+$", "abcdefghijklmnopqrstuvwxyz234567", 0.065, 0.0055),
    (r"^[a-z0-9]+$", "abcdefghijklmnopqrstuvwxyz0123456789", 0.065, 0.0055),
    (r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 0.065, 0.0055),
]
# The sum of three squared standard scores exceeds this once in a thousand random tokens.
RANDOM_LIMIT = 16.27
FALSE_SHARE = 0.01
# Probabilities are counted in steps of 10 ** (1 / STEPS) for the cut.
STEPS = 8

SPANS = "array<struct<start:int,rank:int,end:int>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _found(text: Column, pattern: str, group: int, least: int, needs: tuple[str, ...], rank: int) -> Column:
    """Spans of leftmost non-overlapping matches whose ``group`` has ``least`` characters.

    The pieces between the matches are those of ``split`` by the same pattern, so
    lengths add up to positions.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = whole if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    steps = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.char_length).alias("gap"),
        F.transform(whole, F.char_length).alias("length"),
        F.transform(counted, F.char_length).alias("counted"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(done: Column, x: Column) -> Column:
        begin = done["at"] + x["gap"]
        end = begin + F.coalesce(x["length"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))
        return F.struct(
            end.alias("at"),
            F.when(x["counted"] >= least, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"),
        )

    possible = reduce(or_, [text.contains(part) for part in needs]) & text.rlike(pattern)
    return F.when(possible, F.aggregate(steps, start, step, lambda x: x["spans"])).otherwise(F.array().cast(SPANS))


def _tail(z: Column) -> Column:
    """The chance that a standard normal value exceeds ``z``, to three digits also far out."""
    x = F.abs(z)
    upper = F.exp(-x * x / 2) / (2.506628 * (0.661 * x + 0.339 * F.sqrt(x * x + 5.51)))
    return F.when(z >= 0, upper).otherwise(1 - upper)


def _evenness(codes: Column, symbols: int, twins: float, triplets: float) -> Column:
    """Two numbers for a token: how far it is from random, and how likely text is as even as it."""
    k = float(symbols)

    def scores(codes: Column) -> Column:
        n = F.size(codes).cast("double")
        squares = F.aggregate(
            F.array_distinct(codes), F.lit(0.0), lambda s, c: s + F.pow(F.size(F.filter(codes, lambda x: x == c)), F.lit(2))
        )
        chi = squares * k / n - n
        even = (chi - (k - 1)) / F.sqrt(2 * (k - 1) * (1 - 1 / n))
        pairs = F.arrays_zip(F.slice(codes, 1, F.size(codes) - 1).alias("a"), F.slice(codes, 2, F.size(codes) - 1).alias("b"))
        half = (k + 1) / 2
        high = F.size(F.filter(codes, lambda x: x > half)).cast("double")
        expected = 1 + 2 * high * (n - high) / n
        runs = 1 + F.size(F.filter(pairs, lambda p: (p["a"] > half) != (p["b"] > half)))
        spread = F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(0.25))
        # Symbol numbers of a random token have this mean and variance.
        serial = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + (p["a"] - half) * (p["b"] - half)) / (
            (k * k - 1) / 12 * F.sqrt(n - 1)
        )
        distance = F.greatest(even, F.lit(0.0)) ** 2 + (runs - expected) ** 2 / spread + serial**2
        text_mean = (k - 1) + (n - 1) * (k * twins - 1)
        text_spread = F.sqrt(2 * (k - 1) + 4 * (n - 1) * k * k * (triplets - twins * twins))
        return F.struct(distance.alias("distance"), _tail((text_mean - chi) / text_spread).alias("as_text"))

    return _let(codes, scores)


def _symbol_numbers(token: Column, symbols: str) -> Column:
    return F.transform(F.split(token, ""), lambda c: F.instr(F.lit(symbols), c))


def _tested(token: Column) -> Column:
    """The test results of one token in the first encoding that fits it."""
    result = None
    for pattern, symbols, twins, triplets in reversed(ENCODINGS):
        plain = F.translate(token, "-_", "+/") if len(symbols) == 64 else F.lower(token)
        test = _evenness(_symbol_numbers(plain, symbols), len(symbols), twins, triplets)
        result = test if result is None else F.when(token.rlike(pattern), test).otherwise(result)
    return result


def random_tokens(text: Column) -> Column:
    """Long tokens that pass as random: an array of (start, rank, end, as_text)."""
    spans = _found(text, CANDIDATE, 0, 20, tuple("0123456789"), KINDS.index(RANDOM))
    tokens = F.filter(
        F.transform(spans, lambda s: F.struct(s.alias("span"), F.substring(text, s["start"] + 1, s["end"] - s["start"]).alias("token"))),
        lambda t: t["token"].rlike("[0-9]") & t["token"].rlike("[A-Za-z]"),
    )
    tested = F.transform(tokens, lambda t: F.struct(t["span"].alias("span"), _tested(t["token"]).alias("test")))
    return F.transform(
        F.filter(tested, lambda t: t["test"]["distance"] <= RANDOM_LIMIT),
        lambda t: F.struct(
            t["span"]["start"].alias("start"),
            t["span"]["rank"].alias("rank"),
            t["span"]["end"].alias("end"),
            t["test"]["as_text"].alias("as_text"),
        ),
    )


def text_likeness_cut(docs: DataFrame, text: str = "text", false_share: float = FALSE_SHARE) -> float:
    """The largest probability at which reported tokens hold at most ``false_share`` ordinary ones.

    Counts the different tokens of all rows per step of probability; 0 if no cut will do.
    A token is one test however often it occurs, so boilerplate doesn't move the cut.
    """
    step = F.floor(-F.log10(F.greatest(F.col("token.as_text"), F.lit(1e-300))) * STEPS)
    found = F.transform(
        random_tokens(F.col(text)),
        lambda t: F.struct(t["as_text"].alias("as_text"), F.xxhash64(F.substring(F.col(text), t["start"] + 1, t["end"] - t["start"])).alias("key")),
    )
    # The outer form spares a filter that would find the tokens a second time.
    tokens = docs.select(F.explode_outer(found).alias("token")).filter("token IS NOT NULL")
    counts = tokens.select(step.alias("step"), "token.key").distinct().groupBy("step").count().collect()
    total, within, cut = sum(n for _, n in counts), 0, 0.0
    for at, n in sorted(counts, reverse=True):
        within += n
        largest = 10 ** (-at / STEPS)
        if total * largest <= false_share * within:
            cut = largest
    return cut


def secret_spans(text: Column, cut: float) -> Column:
    """All secrets of a text in order: an array of (start, rank, end), ``rank`` being the place in ``KINDS``.

    A random token that overlaps a span found by format is left out. Null and
    empty texts have none.
    """
    text = F.coalesce(text, F.lit(""))
    by_format = F.concat(*[_found(text, *spec, rank) for rank, spec in enumerate(FORMATS.values())])
    random = F.transform(
        F.filter(random_tokens(text), lambda t: t["as_text"] <= cut),
        lambda t: F.struct(t["start"].alias("start"), t["rank"].alias("rank"), t["end"].alias("end")),
    )
    return _let(
        by_format,
        lambda known: F.array_sort(
            F.concat(known, F.filter(random, lambda t: ~F.exists(known, lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"]))))
        ),
    )


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span, or run of overlapping spans, replaced by ``mark``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        return F.struct(
            F.greatest(done["at"], s["end"]).alias("at"),
            F.when(s["start"] < done["at"], done["out"]).otherwise(F.concat(done["out"], gap, F.lit(mark))).alias("out"),
        )

    cut = F.aggregate(spans, start, step, lambda x: F.concat(x["out"], F.substring(text, x["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, cut).otherwise(text)


def redacted_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` masked and ``n_chars`` kept true; all rows and other columns stay.

    The columns are those of the input. Null texts stay null.
    """
    cut = text_likeness_cut(docs)
    clean = redact(F.col("text"), secret_spans(F.col("text"), cut))
    return docs.withColumn("text", clean).withColumn(
        "n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)
    )


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", names[s["rank"]], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def _number_of(spans: str, kind: str) -> Column:
    rank = KINDS.index(kind)
    return F.size(F.filter(spans, lambda s: s["rank"] == rank)).cast("long")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: counts and a digest of those found by format, and the list of all."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", secret_spans(F.col("text"), text_likeness_cut(docs)).alias("found"))
    known = F.filter("found", lambda s: s["rank"] < len(FORMATS))
    return found.select(
        "doc_id",
        *[_number_of("found", kind).alias(f"n_{kind}") for kind in FORMATS],
        F.sha2(_listed(known), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
    )
