"""Properties of the Silver history under random feeds, and partition independence."""

import datetime as dt

from compare import normalized
from helpers import HISTORY_SCHEMA, bronze, bronze_row
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.operators import cleanse, marts
from strata.operators import history as h

KEYS = ["A", "B", "C"]
STATUSES = ["pending", "completed", "failed", "refunded"]

# Made-up feed rows: a key, an amount (sometimes negative or NaN), a status and a day.
feed_row = st.tuples(
    st.sampled_from(KEYS),
    st.sampled_from([1.0, 2.0, -1.0, float("nan"), 0.0]),
    st.sampled_from(STATUSES),
    st.integers(min_value=1, max_value=4),
    st.integers(min_value=0, max_value=3),
)


def _rows(spec):
    rows = []
    for i, (key, amount, status, day, hour) in enumerate(spec):
        at = f"2026-09-0{day} 0{hour}:00:00"
        rows.append(bronze_row(key, "U", amount, "2026-09-01", status, at=at, offset=i))
    return rows


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(feed_row, min_size=1, max_size=12))
def test_merged_history_stays_consistent(spark, spec):
    rows = _rows(spec)
    hist = spark.createDataFrame([], HISTORY_SCHEMA)
    feed = bronze(spark, rows)
    for day in sorted({r[-1] for r in rows}):
        eff = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        batch = cleanse.silver_batch(feed.filter(feed["_bronze_ingestion_date"] == day), eff)
        hist = spark.createDataFrame(h.scd2_merge(hist, batch, eff).collect(), HISTORY_SCHEMA)
    assert h.history_integrity(hist).count() == 0
    current = h.current_rows(hist).groupBy("order_id", "user_id").count().collect()
    assert all(r["count"] == 1 for r in current)
    last_day = max(r[-1] for r in rows)
    eff = dt.datetime.combine(last_day + dt.timedelta(days=1), dt.time())
    again = h.scd2_merge(hist, cleanse.silver_batch(feed.filter(feed["_bronze_ingestion_date"] == last_day), eff), eff)
    expected = sorted(normalized(hist.collect()), key=str)
    assert sorted(normalized(again.collect()), key=str) == expected
    assert sorted(normalized(h.replay_daily_loads(feed).collect()), key=str) == expected


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(feed_row, min_size=1, max_size=20))
def test_valid_plus_invalid_is_the_input(spark, spec):
    v = cleanse.validate_orders(cleanse.normalize_orders(bronze(spark, _rows(spec))))
    assert cleanse.valid_rows(v).count() + cleanse.invalid_rows(v).count() == len(spec)


def test_results_do_not_depend_on_partitioning(spark, data_root):
    from compare import data_dir

    versions = spark.read.parquet(f"{data_dir('sf0.001')}/order_versions.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            cur = h.current_rows(versions.repartition(int(n) + 2))
            daily = marts.daily_orders(cur, "2026-10-01 00:00:00").collect()
            ranked = marts.customer_rank(marts.customer_summary(cur, "2026-10-01 00:00:00"), buckets=int(n) + 1).collect()
            results.append((sorted(normalized(daily), key=str), sorted(normalized(ranked), key=str)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
