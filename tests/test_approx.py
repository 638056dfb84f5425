"""Approximate distinct counts stay close to the exact counts."""

from compare import data_dir
from pyspark.sql import functions as F

from strata.plans import jobs


def _check(pairs):
    errors = [abs(a - e) / e for a, e in pairs if e]
    assert all(err <= 0.15 for err in errors)
    assert sum(err <= 0.05 for err in errors) >= 0.95 * len(errors)


def test_daily_customers_close_to_exact(spark, data_root):
    tables = data_dir("sf0.01")
    approx = jobs.approx_daily_customers(spark, tables)
    exact = jobs.daily_orders(spark, tables).select("order_date", "unique_customers", "total_orders")
    rows = approx.join(exact, "order_date", "full_outer").collect()
    assert all(r["total_orders"] is not None for r in rows)
    _check([(r["approx_unique_customers"], r["unique_customers"]) for r in rows])


def test_ingestion_profile_close_to_exact(spark, data_root):
    tables = data_dir("sf0.01")
    approx = jobs.approx_ingestion_profile(spark, tables)
    bronze = spark.read.parquet(f"{tables}/bronze_orders.parquet")
    exact = bronze.groupBy("_source_system", "_bronze_ingestion_date").agg(
        F.count_distinct("order_id").alias("exact"), F.count(F.lit(1)).alias("n")
    )
    rows = approx.join(exact, ["_source_system", "_bronze_ingestion_date"]).collect()
    assert len(rows) == approx.count() == exact.count()
    assert all(r["record_count"] == r["n"] for r in rows)
    _check([(r["approx_unique_orders"], r["exact"]) for r in rows])
