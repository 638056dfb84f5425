"""Streaming landings, incremental Silver loads, the continuous Silver stream and Gold refresh."""

import datetime as dt
import uuid

import pytest
from helpers import bronze, bronze_row, history, version
from pyspark.sql import functions as F

from strata.operators import history as h
from strata.plans import gold, silver
from strata.sources import tables
from strata.sources.lake import Lake
from strata.streaming import landing, sales_stream, silver_stream

AS_OF = "2026-10-01 00:00:00"


def _messages(spark, start, n):
    rows = [(None, f'{{"order_id": "O{i}", "amount": {i}}}'.encode(), "orders", i % 3, i, dt.datetime(2026, 9, 1), 0)
            for i in range(start, start + n)]
    return spark.createDataFrame(rows, landing.MESSAGE_SCHEMA)


def test_topic_landing_resumes_without_loss_or_repeat(spark, tmp_path):
    topic = str(tmp_path / "topic")
    target, ck = str(tmp_path / "bronze"), str(tmp_path / "ck")
    _messages(spark, 0, 20).write.parquet(f"{topic}/part=1")
    stream = landing.read_topic(spark, path=f"{topic}/*")
    landing.drain(landing.land_topic(stream, target, ck))
    _messages(spark, 20, 15).write.parquet(f"{topic}/part=2")
    landing.drain(landing.land_topic(landing.read_topic(spark, path=f"{topic}/*"), target, ck))
    landing.drain(landing.land_topic(landing.read_topic(spark, path=f"{topic}/*"), target, ck))
    out = spark.read.parquet(target)
    assert out.count() == 35
    assert out.select("_kafka_partition", "_kafka_offset").distinct().count() == 35
    assert set(out.columns) >= set(landing.TOPIC_BRONZE_COLUMNS)


def _initial(spark):
    hist = history(spark, [version("A", "U", 1.0, "2026-09-01", "pending", "2026-08-01 00:00:00")])
    marks = spark.createDataFrame(
        [("bronze_orders_kafka", dt.datetime(2026, 9, 1, 9), dt.datetime(2026, 9, 1, 9))],
        "source_table string, last_processed_time timestamp, updated_at timestamp",
    )
    return hist, marks


FEED = [
    bronze_row("A", "U", 2.0, "2026-09-01", "pending", at="2026-09-01 10:00:00", offset=1),
    bronze_row("B", "U", 3.0, "2026-09-01", "pending", at="2026-09-01 11:00:00", offset=2),
    bronze_row("C", "U", -3.0, "2026-09-01", "pending", at="2026-09-01 11:30:00", offset=3),
    bronze_row("Z", "U", 9.0, "2026-09-01", "pending", at="2026-09-01 08:00:00", offset=4),
]


def _silver(spark, lake, initial=None):
    hist, marks = initial or _initial(spark)
    silver.begin(lake, hist, marks)
    return lake


def test_silver_load_replays_cleanly(spark, lake):
    _silver(spark, lake)
    b = bronze(spark, FEED)
    out = silver.load_sources(b, lake, ["bronze_orders_kafka"], AS_OF)
    rows = sorted((r["order_id"], r["amount"], r["is_current"]) for r in out.collect())
    assert rows == [("A", 1.0, False), ("A", 2.0, True), ("B", 3.0, True)]
    assert lake.read(silver.QUARANTINE).count() == 1
    assert str(lake.read(silver.MARKS).first()["last_processed_time"]) == "2026-09-01 11:30:00"
    again = silver.load_sources(b, lake, ["bronze_orders_kafka"], AS_OF)
    assert again.count() == 3 and silver.load_log(lake).count() == 1


@pytest.mark.parametrize("failing", [silver.QUARANTINE, silver.HISTORY, silver.LOADS, silver.MARKS])
def test_rerun_after_a_failure_at_each_write(spark, lake, monkeypatch, failing):
    _silver(spark, lake)
    b = bronze(spark, FEED)

    def broken(write):
        def run(self, table, *args):
            if table == failing:
                raise OSError("disk full")
            return write(self, table, *args)

        return run

    with monkeypatch.context() as m:
        m.setattr(Lake, "rewrite", broken(Lake.rewrite))
        m.setattr(Lake, "replace", broken(Lake.replace))
        with pytest.raises(OSError):
            silver.load_sources(b, lake, ["bronze_orders_kafka"], AS_OF)
    out = silver.load_sources(b, lake, ["bronze_orders_kafka"], AS_OF)
    rows = sorted((r["order_id"], r["amount"], r["is_current"]) for r in out.collect())
    assert rows == [("A", 1.0, False), ("A", 2.0, True), ("B", 3.0, True)]
    assert lake.read(silver.QUARANTINE).count() == 1
    assert [(r.load, r.versions_opened, r.versions_closed) for r in silver.load_log(lake).collect()] == [(1, 2, 1)]


def test_a_load_rewrites_only_touched_months(spark, lake):
    hist = history(spark, [
        version("A", "U", 1.0, "2026-06-15", "pending", "2026-08-01 00:00:00"),
        version("B", "U", 2.0, "2026-09-01", "pending", "2026-08-01 00:00:00"),
        version("N", "U", 2.0, None, "pending", "2026-08-01 00:00:00"),
    ])
    _silver(spark, lake, (hist, _initial(spark)[1]))
    files = {r[0]: r[1] for r in lake.read(silver.HISTORY).select("order_id", F.input_file_name()).collect()}
    feed = [bronze_row("B", "U", 3.0, "2026-09-01", "pending", at="2026-09-01 10:00:00", offset=1)]
    out = silver.load_sources(bronze(spark, feed), lake, ["bronze_orders_kafka"], AS_OF)
    after = {(r[0], r[1]): r[2] for r in lake.read(silver.HISTORY).select("order_id", "amount", F.input_file_name()).collect()}
    assert after["A", 1.0] == files["A"] and after["N", 2.0] == files["N"] and after["B", 2.0] != files["B"]
    assert h.history_integrity(out).count() == 0


def test_silver_starts_from_nothing_with_only_rejected_rows(spark, lake):
    rows = bronze(spark, [bronze_row(None, "U", 1.0, "2026-09-01", "pending")])
    no_marks = spark.createDataFrame([], "source_table string, last_processed_time timestamp, updated_at timestamp")
    _silver(spark, lake, (history(spark, []), no_marks))
    for _ in range(2):
        assert silver.load_sources(rows, lake, ["bronze_orders_kafka"]).count() == 0
        assert silver.load_log(lake).count() == 1 and lake.read(silver.QUARANTINE).count() == 1


def test_an_older_row_in_a_later_batch_replaces_nothing(spark, lake, tmp_path):
    hist, _ = _initial(spark)
    feed = str(tmp_path / "feed")
    newer = [bronze_row("A", "U", 9.0, "2026-09-01", "completed", at="2026-09-02 10:00:00", offset=5), FEED[2]]
    bronze(spark, newer).write.parquet(f"{feed}/a")
    bronze(spark, [bronze_row("A", "U", 3.0, "2026-09-01", "pending", at="2026-09-01 10:00:00", offset=1)]).write.parquet(f"{feed}/b")
    stream = spark.readStream.schema(bronze(spark, FEED).schema).option("maxFilesPerTrigger", 1).parquet(f"{feed}/*")
    silver_stream.begin_states(lake, hist)
    for _ in range(2):
        landing.drain(silver_stream.keep_silver_current(stream, lake, str(tmp_path / "ck")))
    assert [(r.order_id, r.amount, r.status) for r in silver_stream.current_orders(lake, hist).collect()] == [("A", 9.0, "completed")]
    merged = silver_stream.merged_history(lake)
    assert [r.amount for r in merged.orderBy("valid_from").collect()] == [1.0, 3.0, 9.0]
    assert h.history_integrity(merged).count() == 0
    assert lake.read(silver.QUARANTINE).count() == 1


def test_gold_refresh_replaces_and_survives_a_failed_write(spark, lake):
    hist = history(spark, [
        version("A", "U", 1.0, "2026-09-01", "completed", "2026-09-01 10:00:00"),
        version("B", "V", 2.0, "2026-09-02", "failed", "2026-09-02 11:00:00"),
    ])
    for _ in range(2):
        gold.refresh_gold(lake, hist, AS_OF)
    counts = {r["table_name"]: r["rows"] for r in gold.table_counts(lake, gold.GOLD_TABLES).collect()}
    assert counts == {"gold_orders_daily": 2, "gold_orders_by_user": 2, "gold_orders_hourly": 2, "dim_date": 3651}
    gold.publish_views(lake)
    other = spark.newSession()
    assert other.table(lake.named("v_top_customers")).count() == 1
    broken = spark.range(1).selectExpr("raise_error('disk full') AS x")
    with pytest.raises(Exception, match="disk full"):
        lake.replace_all({"dim_date": spark.range(3), "gold_orders_daily": broken})
    assert lake.read("gold_orders_daily").count() == 2 and lake.read("dim_date").count() == 3651
    gold.refresh_gold(lake, hist.limit(0), AS_OF)
    gold.publish_views(lake)
    assert other.table(lake.named("v_top_customers")).count() == 0


def test_layer_tables_are_created_once(spark, tmp_path):
    first = tables.create_layer_tables(spark, str(tmp_path / "layers")).collect()
    again = tables.create_layer_tables(spark, str(tmp_path / "layers")).collect()
    assert len(first) == len(again) == len(tables.LAYER_TABLES)
    part = {r["table_name"]: r["partition_by"] for r in first}
    assert part["bronze_orders_kafka"] == "_bronze_ingestion_date" and part["gold_orders_daily"] == "order_date"


def test_load_log_is_consistent(spark, data_root):
    from compare import data_dir

    from strata.plans import jobs

    log = sorted(jobs.silver_load_log(spark, data_dir("sf0.001")).collect(), key=lambda r: r["load"])
    initial = spark.read.parquet(f"{data_dir('sf0.001')}/order_versions.parquet").count()
    assert [r["load"] for r in log] == [1, 2]
    assert log[0]["total_rows"] == initial + log[0]["versions_opened"]
    assert log[1]["total_rows"] == log[0]["total_rows"] + log[1]["versions_opened"]
    assert log[1]["months_rewritten"] <= log[0]["months_rewritten"]
    assert "bronze_orders_api" in log[1]["marks"] and "bronze_orders_api" not in log[0]["marks"]


def test_topic_landing_reads_files_and_folders_alike(spark, data_root, tmp_path):
    from strata.plans import jobs

    whole = spark.read.parquet(f"{data_root}/sf0.001/order_messages.parquet")
    whole.repartition(5).write.parquet(str(tmp_path / "order_messages.parquet"))
    assert jobs.kafka_to_bronze(spark, str(tmp_path)).count() == whole.count()
    assert jobs.kafka_to_bronze(spark, f"{data_root}/sf0.001").count() == whole.count()


def test_hourly_sales_do_not_depend_on_batches(spark, data_root, tmp_path):
    messages = spark.read.parquet(f"{data_root}/sf0.001/order_messages.parquet")
    sold = {}
    for r in sales_stream.completed_sales(messages).collect():
        key = r.order_id, r.user_id
        sold[key] = min(sold.get(key, tuple(r.sale)), tuple(r.sale))
    expected = {}
    for at, _, _, amount in sold.values():
        hour = at.replace(minute=0, second=0, microsecond=0)
        n, cents = expected.get(hour, (0, 0))
        expected[hour] = n + 1, cents + round(amount * 100) if amount == amount else float("nan")
    results = []
    for cut in (1, 7):
        topic = str(tmp_path / f"topic-{cut}")
        # Messages in random order, so that many orders' earliest message comes in a later batch.
        messages.repartition(cut, F.xxhash64("offset", F.lit(cut))).write.parquet(topic)
        lake = Lake(spark, f"sales_{uuid.uuid4().hex[:8]}", str(tmp_path / f"lake-{cut}"))
        for _ in range(2):
            stream = landing.read_topic(spark, path=topic, max_files=1)
            landing.drain(sales_stream.keep_hourly_sales(stream, lake, str(tmp_path / f"ck-{cut}")))
        results.append(sorted(map(str, lake.read("hourly_sales").collect())))
    assert results[0] == results[1]
    got = {r.hour_start: (r.orders, r.revenue * 100) for r in lake.read("hourly_sales").collect()}
    assert got.keys() == expected.keys()
    assert all(got[h][0] == n and got[h][1] == pytest.approx(cents, nan_ok=True) for h, (n, cents) in expected.items())
