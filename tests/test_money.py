"""Money on exact cents, rounded half away from zero."""

import math

from pyspark.sql import functions as F

from strata.functions.columns import money_avg, money_sum, round_ratio


def _agg(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    return df.agg(fn("x").alias("r")).collect()[0]["r"]


def test_half_cent_mean_rounds_away_from_zero(spark):
    assert _agg(spark, [0.01, 0.02], money_avg) == 0.02
    assert _agg(spark, [-0.01, -0.02], money_avg) == -0.02
    assert _agg(spark, [1.00, 1.01], money_avg) == 1.01


def test_sums_are_exact_on_cents(spark):
    assert _agg(spark, [0.1] * 10, money_sum) == 1.0
    assert _agg(spark, [72.03, 0.01], money_sum) == 72.04


def test_nan_propagates_and_empty_is_null(spark):
    assert math.isnan(_agg(spark, [1.0, float("nan")], money_sum))
    assert math.isnan(_agg(spark, [1.0, float("nan")], money_avg))
    assert _agg(spark, [None], money_sum) is None
    assert _agg(spark, [None], money_avg) is None


def test_ratio_rounding(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (5, 0), (2, 3)], "n long, d long")
    got = [r["r"] for r in df.select(round_ratio(F.col("n"), F.col("d")).alias("r")).collect()]
    assert got == [0.13, -0.13, None, 0.67]


def test_hash_key_keeps_separators_for_missing_parts(spark):
    import hashlib

    from strata.functions.columns import md5_key

    df = spark.createDataFrame([("ORD-1", "USR-1"), ("ORD-2", None)], "a string, b string")
    got = [r["k"] for r in df.select(md5_key("a", "b").alias("k")).collect()]
    assert got == [hashlib.md5(b"ORD-1|USR-1").hexdigest(), hashlib.md5(b"ORD-2|").hexdigest()]


def test_session_setting_moves_the_reporting_moment(spark, data_root):
    from compare import data_dir

    from strata.plans import jobs

    spark.conf.set(jobs.AS_OF_SETTING, "2026-09-15 00:00:00")
    try:
        row = jobs.daily_orders(spark, data_dir("sf0.001")).select("processing_timestamp").first()
    finally:
        spark.conf.unset(jobs.AS_OF_SETTING)
    assert str(row["processing_timestamp"]) == "2026-09-15 00:00:00"


def test_huge_and_special_amounts_never_stop_a_sum(spark):
    rows = [("a", 1e15), ("a", 0.1), ("b", 1e17), ("c", 1e300), ("d", float("nan")), ("d", 1.0), ("e", float("inf")), ("f", 0.1), ("f", 0.2)]
    df = spark.createDataFrame(rows, "k string, amount double").groupBy("k")
    got = {r["k"]: (r["s"], r["m"]) for r in df.agg(money_sum("amount").alias("s"), money_avg("amount").alias("m")).collect()}
    assert got["a"] == (1e15 + 0.1, (1e15 + 0.1) / 2)
    assert got["b"] == (1e17, 1e17) and got["c"] == (1e300, 1e300)
    assert all(x != x for x in got["d"]) and got["e"] == (float("inf"),) * 2
    assert got["f"] == (0.3, 0.15)


def test_means_of_very_large_totals_are_right_to_the_cent(spark):
    # Totals of about 4e12 with an odd number of amounts, where a division of doubles is a cent off now and then.
    for i in range(5):
        cents = [400_000_000_000_000 // 7 + 13 * i + k for k in range(7)]
        exact = (2 * sum(cents) + 7) // 14 / 100
        assert _agg(spark, [c / 100 for c in cents], money_avg) == exact
