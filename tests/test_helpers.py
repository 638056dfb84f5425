"""Small helpers: the reporting clock, session settings, shared folder, fan-out, date parsing."""

import datetime as dt

from pyspark.sql import functions as F

from strata.functions.columns import lenient_date, strict_date
from strata.plans.clock import as_datetime, utc_text
from strata.session import prepare, run_dir, shared_dir


def test_clock_text_is_utc():
    assert utc_text("2026-10-01 00:00:00") == "2026-10-01T00:00:00+00:00"
    assert utc_text("2026-10-01") == "2026-10-01T00:00:00+00:00"
    assert utc_text("2026-10-01T02:00:00+02:00") == "2026-10-01T00:00:00+00:00"
    assert utc_text(dt.date(2026, 10, 1)) == "2026-10-01T00:00:00+00:00"
    assert utc_text(None) is None
    assert as_datetime("2026-10-01Z") == dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def test_prepare_pins_utc_and_shared_folder_is_stable(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        prepare(spark)
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    root = shared_dir(spark)
    assert root and shared_dir(spark) == root
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(root)


def test_lenient_and_strict_dates(spark):
    texts = [" 2026-9-6 ", "2026-09-06T10:00:00", "2026-09-06 garbage", "2026-02-30", "06/09/2026", "2026", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r["l"], r["s"]) for r in df.select(lenient_date("t").alias("l"), strict_date("t").alias("s")).collect()]
    assert [str(x[0]) if x[0] else None for x in got] == [
        "2026-09-06", "2026-09-06", "2026-09-06", None, None, None, None,
    ]
    assert all(s is None for _, s in got)
    assert df.select(F.lit(1)).count() == len(texts)
