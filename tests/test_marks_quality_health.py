"""Marks, quality checks and health monitors, including empty and boundary inputs."""

import pytest
from helpers import bronze, bronze_row, history, version

from strata.operators import health, marks, quality

AS_OF = "2026-10-01 00:00:00"


def _marks(spark, rows):
    return spark.createDataFrame(rows, "source_table string, last_processed_time timestamp, updated_at timestamp")


def test_incremental_read_excludes_the_mark_itself(spark):
    import datetime as dt

    b = bronze(spark, [
        bronze_row("A", "U", 1.0, "2026-09-01", "pending", at="2026-09-01 10:00:00"),
        bronze_row("B", "U", 1.0, "2026-09-01", "pending", at="2026-09-01 11:00:00"),
        bronze_row("C", "U", 1.0, "2026-09-01", "pending", at="2026-09-01 12:00:00", system="api"),
    ])
    m = _marks(spark, [("bronze_orders_kafka", dt.datetime(2026, 9, 1, 10), dt.datetime(2026, 9, 1, 10))])
    got = [r["order_id"] for r in marks.incremental_read(b, m, "bronze_orders_kafka").collect()]
    assert got == ["B"]
    assert [r["order_id"] for r in marks.incremental_read(b, m, "bronze_orders_api").collect()] == ["C"]
    bounds = {r["source_table"]: r for r in marks.batch_bounds(b, m).collect()}
    assert bounds["bronze_orders_kafka"]["batch_rows"] == 1
    assert bounds["bronze_orders_files"]["batch_rows"] == 0
    assert bounds["bronze_orders_files"]["max_ingestion_time"] is None
    moved = {r["source_table"]: r for r in marks.watermark_upsert(m, marks.batch_bounds(b, m), AS_OF).collect()}
    assert set(moved) == {"bronze_orders_kafka", "bronze_orders_api"}
    assert str(moved["bronze_orders_kafka"]["last_processed_time"]) == "2026-09-01 11:00:00"


def test_checks_fail_on_empty_and_pass_at_limits(spark):
    empty = spark.createDataFrame([], "x double, t timestamp")
    assert not quality.check_not_null(empty, "x").collect()[0]["passed"]
    assert not quality.check_unique(empty, "x").collect()[0]["passed"]
    assert not quality.check_range(empty, "x", 0, 1).collect()[0]["passed"]
    assert not quality.check_freshness(empty, "t", 24, AS_OF).collect()[0]["passed"]
    nulls = spark.createDataFrame([(None,), (None,)], "x double")
    assert not quality.check_range(nulls, "x", 0, 1).collect()[0]["passed"]
    df = spark.createDataFrame([(0.0,), (1.0,), (None,)], "x double")
    assert quality.check_range(df, "x", 0, 1).collect()[0]["passed"]
    assert not quality.check_unique(df, "x").collect()[0]["passed"]
    share = quality.check_not_null(df, "x", 1 / 3).collect()[0]
    assert share["nulls"] == 1 and share["passed"]
    import datetime as dt

    t = spark.createDataFrame([(dt.datetime(2026, 9, 30),)], "t timestamp")
    assert quality.check_freshness(t, "t", 24, AS_OF).collect()[0]["passed"]
    assert not quality.check_freshness(t, "t", 23.99, AS_OF).collect()[0]["passed"]


def test_suite_skips_unknown_logs_then_fails(spark, tmp_path):
    hist = history(spark, [
        version("A", "U", 1.0, "2026-09-01", "pending", "2026-09-01 00:00:00"),
        version("A", "V", -1.0, "2026-09-01", "pending", "2026-09-01 00:00:00"),
    ])
    rules = [
        quality.Rule(1, "order_versions", "order_id", "unique", current_only=True),
        quality.Rule(2, "order_versions", "amount", "range", min_value=0.0),
        quality.Rule(3, "order_versions", "status", "allowed_values"),
        quality.Rule(4, "order_versions", "user_id", "not_null", layer="gold"),
    ]
    path = str(tmp_path / "results")
    with pytest.raises(quality.QualityCheckFailed):
        quality.run_suite(rules, {"order_versions": hist}, path, AS_OF)
    saved = {r["rule_id"]: r for r in spark.read.parquet(path).collect()}
    assert set(saved) == {1, 2, 4}
    assert not saved[1]["passed"] and not saved[2]["passed"] and saved[4]["passed"]
    assert saved[1]["check_name"] == "unique:order_id" and saved[2]["layer"] == "silver"


def test_freshness_statuses_and_lag(spark):
    import datetime as dt

    slas = spark.createDataFrame(
        [("fresh", "bronze", "t", 60), ("stale", "bronze", "t", 60), ("empty", "silver", "t", 60),
         ("broken", "gold", "missing", 60), ("absent", "gold", "t", 60)],
        "table_name string, layer string, timestamp_column string, max_age_minutes int",
    )
    at = spark.createDataFrame([(dt.datetime(2026, 9, 30, 23, 0),)], "t timestamp")
    late = spark.createDataFrame([(dt.datetime(2026, 9, 30, 22, 59),)], "t timestamp")
    none = spark.createDataFrame([(None,)], "t timestamp")
    tables = {"fresh": at, "stale": late, "empty": none, "broken": at}
    got = {r["table_name"]: r for r in health.freshness_sla(slas, tables, AS_OF).collect()}
    assert got["fresh"]["status"] == "FRESH" and got["fresh"]["age_minutes"] == 60.0
    assert got["stale"]["status"] == "STALE" and got["stale"]["severity"] == "CRITICAL"
    assert got["empty"]["status"] == "EMPTY" and got["empty"]["latest"] is None
    assert got["broken"]["status"] == "ERROR" and got["absent"]["status"] == "ERROR"

    b = bronze(spark, [
        bronze_row("A", "U", 1.0, "2026-09-01", "pending", at="2026-09-01 10:30:00"),
        bronze_row("A", "U", 1.0, "2026-09-01", "pending", at="2026-09-01 10:31:00", system="cloud_files"),
        bronze_row("A", "U", 1.0, "2026-09-01", "pending", at="2026-09-01 10:31:00", system="api"),
    ])
    m = _marks(spark, [
        ("bronze_orders_kafka", dt.datetime(2026, 9, 1, 10), dt.datetime(2026, 9, 1, 10)),
        ("bronze_orders_files", dt.datetime(2026, 9, 1, 10), dt.datetime(2026, 9, 1, 10)),
        ("bronze_orders_legacy", dt.datetime(2026, 9, 1, 10), dt.datetime(2026, 9, 1, 10)),
    ])
    lag = {r["source_table"]: r for r in health.processing_lag(b, m).collect()}
    assert lag["bronze_orders_kafka"]["status"] == "OK" and lag["bronze_orders_kafka"]["lag_minutes"] == 30.0
    assert lag["bronze_orders_files"]["status"] == "WARN" and lag["bronze_orders_files"]["severity"] == "WARNING"
    assert lag["bronze_orders_api"]["status"] == "UNPROCESSED"
    assert lag["bronze_orders_legacy"]["status"] == "NO_DATA"
    report = health.health_report(health.freshness_sla(slas, tables, AS_OF), health.processing_lag(b, m), AS_OF)
    rows = report.collect()
    assert len(rows) == 9
    assert all((r["alert"] is not None) == (r["severity"] is not None) for r in rows)


def test_logs_read_newest_first(spark):
    import datetime as dt

    log = spark.createDataFrame([(1, dt.datetime(2026, 9, 1)), (2, dt.datetime(2026, 9, 3)), (3, None)],
                                "id int, checked_at timestamp")
    assert [r["id"] for r in health.newest_first(log, "checked_at").collect()] == [2, 1, 3]


def test_unique_over_several_columns(spark):
    df = spark.createDataFrame([("A", "U"), ("A", "V"), ("B", "U")], "order_id string, user_id string")
    assert not quality.check_unique(df, "order_id").collect()[0]["passed"]
    both = quality.check_unique(df, ["order_id", "user_id"]).collect()[0]
    assert both["passed"] and both["column_name"] == "order_id,user_id"
    with_null = spark.createDataFrame([("A", "U"), ("A", None)], "order_id string, user_id string")
    assert not quality.check_unique(with_null, "order_id,user_id").collect()[0]["passed"]


def test_unreadable_tables_give_rows_and_the_rest_still_runs(spark, tmp_path):
    import datetime as dt

    df = spark.createDataFrame([("x", dt.datetime(2026, 9, 30, 23, 30))], "word string, t timestamp")
    rules = [
        quality.Rule(1, "there", "word", "not_null"),
        quality.Rule(2, "gone", "word", "not_null"),
        quality.Rule(3, "there", "missing", "unique"),
        quality.Rule(4, "there", "word", "range", min_value=0.0),
        quality.Rule(5, "there", "word", "freshness"),
    ]
    saved = quality.run_suite(rules, {"there": df}, str(tmp_path / "results"), AS_OF, raise_on_failure=False)
    assert {r["rule_id"]: r["passed"] for r in saved.collect()} == {1: True, 2: False, 3: False, 4: False, 5: False}
    slas = spark.createDataFrame([("there", "bronze", "t", 60), ("there", "bronze", "word", 60), ("gone", "bronze", "t", 60)],
                                 "table_name string, layer string, timestamp_column string, max_age_minutes int")
    assert [r["status"] for r in health.freshness_sla(slas, {"there": df}, AS_OF).collect()] == ["FRESH", "ERROR", "ERROR"]
