"""Layer tables: their definitions, creation and evolving appends."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TableSpec:
    layer: str
    name: str
    columns: str
    partition_by: tuple[str, ...] = ()
    comment: str = ""


_BRONZE_COMMON = (
    "order_id STRING, user_id STRING, amount DOUBLE, order_date STRING, status STRING"
)
_LINEAGE = (
    "_bronze_ingestion_time TIMESTAMP, _bronze_ingestion_date DATE, _source_system STRING, "
    "_processing_timestamp TIMESTAMP, _load_id STRING"
)

# Every table of the pipeline, by layer. Bronze and Silver history are partitioned
# by date so incremental reads and Gold refreshes prune whole folders.
LAYER_TABLES: tuple[TableSpec, ...] = (
    TableSpec("bronze", "bronze_orders_kafka",
              f"{_BRONZE_COMMON}, _ingested_at STRING, _kafka_partition INT, _kafka_offset BIGINT, "
              f"decode_error STRING, _rescued_data STRING, {_LINEAGE}",
              ("_bronze_ingestion_date",), "Raw orders landed from the order topic, one row per message"),
    TableSpec("bronze", "bronze_orders_api",
              f"{_BRONZE_COMMON}, _api_source STRING, _api_ingestion_timestamp STRING, _rescued_data STRING, "
              f"{_LINEAGE}",
              ("_bronze_ingestion_date",), "Raw orders landed from REST endpoints"),
    TableSpec("bronze", "bronze_orders_files",
              f"{_BRONZE_COMMON}, _file_path STRING, _rescued_data STRING, {_LINEAGE}",
              ("_bronze_ingestion_date",), "Raw orders landed from CSV files"),
    TableSpec("bronze", "bronze_ingestion_metrics",
              "metric_time TIMESTAMP, table_name STRING, record_count BIGINT, unique_orders BIGINT, "
              "earliest_order DATE, latest_order DATE, last_ingestion_time TIMESTAMP",
              (), "Profile of each Bronze table after loading"),
    TableSpec("silver", "silver_orders",
              "order_id STRING, user_id STRING, amount DOUBLE, order_date DATE, order_timestamp TIMESTAMP, "
              "status STRING, order_key STRING, valid_from TIMESTAMP, valid_to TIMESTAMP, is_current BOOLEAN, "
              "_silver_processing_time TIMESTAMP, _load_id STRING",
              ("order_date",), "Type-2 history of orders keyed by (order_id, user_id)"),
    TableSpec("silver", "silver_orders_quarantine",
              "original_data STRING, error_message STRING, error_type STRING, bronze_load_id STRING, "
              "quarantine_timestamp TIMESTAMP",
              (), "Rejected Bronze rows with the rule they broke"),
    TableSpec("silver", "silver_watermarks",
              "source_table STRING, last_processed_time TIMESTAMP, updated_at TIMESTAMP",
              (), "High-water mark of each Bronze source"),
    TableSpec("silver", "silver_quality_metrics",
              "table_name STRING, metric_time TIMESTAMP, total_rows BIGINT, current_rows BIGINT, "
              "unique_orders BIGINT, negative_amounts BIGINT, null_order_dates BIGINT",
              (), "Profile of the order history after each load"),
    TableSpec("gold", "gold_orders_daily",
              "order_date DATE, order_day_key STRING, total_orders BIGINT, completed_orders BIGINT, "
              "failed_orders BIGINT, total_revenue DOUBLE, avg_order_value DOUBLE, min_order_value DOUBLE, "
              "max_order_value DOUBLE, unique_customers BIGINT, processing_timestamp TIMESTAMP",
              ("order_date",), "Daily order facts"),
    TableSpec("gold", "gold_orders_by_user",
              "user_id STRING, total_orders BIGINT, completed_orders BIGINT, total_spent DOUBLE, "
              "avg_completed_order_value DOUBLE, first_order_date DATE, last_order_date DATE, "
              "customer_lifetime_value DOUBLE, order_frequency_days DOUBLE, is_active BOOLEAN, "
              "processing_timestamp TIMESTAMP",
              (), "Per-customer order facts"),
    TableSpec("gold", "gold_orders_hourly",
              "order_date DATE, order_hour INT, hour_timestamp TIMESTAMP, order_count BIGINT, "
              "total_revenue DOUBLE, avg_order_value DOUBLE, processing_timestamp TIMESTAMP",
              ("order_date",), "Hourly order facts"),
    TableSpec("gold", "dim_date",
              "date_key STRING, full_date DATE, year INT, month INT, day INT, day_of_week INT, quarter INT, "
              "week_of_year INT, is_weekend BOOLEAN, month_name STRING, day_name STRING",
              (), "Calendar dimension"),
    TableSpec("monitoring", "quality_check_results",
              "rule_id INT, check_name STRING, table_name STRING, layer STRING, passed BOOLEAN, "
              "message STRING, checked_at TIMESTAMP",
              (), "One row per quality check per run"),
    TableSpec("monitoring", "pipeline_metrics",
              "metric_name STRING, table_name STRING, metric_value DOUBLE, status STRING, severity STRING, "
              "alert STRING, measured_at TIMESTAMP",
              (), "Freshness and lag measurements"),
)


def _sql_text(s: str) -> str:
    return s.replace("\\", "\\\\").replace("'", "\\'")


def create_layer_tables(spark: SparkSession, root: str, specs: Sequence[TableSpec] = LAYER_TABLES) -> DataFrame:
    """Create each layer's database and its tables if absent; list what exists.

    Databases live under ``root/<layer>.db`` and tables under ``root/<layer>/<name>``.
    """
    for layer in sorted({s.layer for s in specs}):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{_sql_text(f'{root}/{layer}.db')}'")
    for s in specs:
        part = f"PARTITIONED BY ({', '.join(s.partition_by)})" if s.partition_by else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {s.layer}.{s.name} ({s.columns}) USING parquet {part} "
            f"COMMENT '{_sql_text(s.comment)}' LOCATION '{_sql_text(f'{root}/{s.layer}/{s.name}')}'"
        )
    rows = []
    for s in specs:
        t = spark.catalog.getTable(f"{s.layer}.{s.name}")
        rows.append((s.layer, s.name, t.description, ",".join(s.partition_by) or None))
    return spark.createDataFrame(rows, "layer string, table_name string, comment string, partition_by string")


def fill_bronze_tables(bronze: DataFrame, systems: Mapping[str, str]) -> None:
    """Put the rows of each source system into its Bronze table, unless that already has some."""
    spark = bronze.sparkSession
    for table, system in systems.items():
        target = spark.table(f"bronze.{table}")
        if target.isEmpty():
            columns = [F.col(f.name) if f.name in bronze.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in target.schema.fields]
            bronze.filter(F.col("_source_system") == system).select(*columns).write.insertInto(f"bronze.{table}")


def append_evolving(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows, adding any new columns; earlier rows read them as null."""
    w = df.write.mode("append").option("mergeSchema", "true")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_evolving(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("mergeSchema", "true").parquet(path)


def row_counts(named: Mapping[str, DataFrame], label: str = "table_name") -> DataFrame:
    """One row per DataFrame with its row count, as a single union of aggregates."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias(label), "rows") for n, df in named.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
