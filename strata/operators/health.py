"""Pipeline health: table profiles, freshness against limits, processing lag, metric log.

The monitors never fail a run: every measurement, whatever its status, becomes
a row with a status, a severity and (when severe) alert text, and the rows are
appended to a metrics log. Configuration tables (limits, marks) are read to the
driver; the data tables are only ever aggregated.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from strata.functions.columns import lenient_date
from strata.operators.marks import SOURCE_SYSTEMS, collect_small
from strata.plans.clock import as_timestamp

log = logging.getLogger(__name__)

# Lag above this many minutes is a warning.
LAG_WARN_MINUTES = 30.0


def _minutes_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(60_000_000.0)


def ingestion_metrics(bronze: DataFrame, as_of=None, systems: Mapping[str, str] = SOURCE_SYSTEMS) -> DataFrame:
    """Profile each Bronze source that has rows: rows, distinct raw ids, date range, latest load.

    Order dates are read leniently here (a profile should see every plausible
    date), unlike the strict parse that decides validity.
    """
    spark = bronze.sparkSession
    names = spark.createDataFrame([(v, k) for k, v in systems.items()], "_source_system string, table_name string")
    d = lenient_date("order_date")
    prof = bronze.groupBy("_source_system").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_distinct("order_id").alias("unique_orders"),
        F.min(d).alias("earliest_order"),
        F.max(d).alias("latest_order"),
        F.max("_bronze_ingestion_time").alias("last_ingestion_time"),
    )
    return prof.join(F.broadcast(names), "_source_system").select(
        as_timestamp(as_of).alias("metric_time"),
        "table_name",
        "record_count",
        "unique_orders",
        "earliest_order",
        "latest_order",
        "last_ingestion_time",
    )


def history_metrics(history: DataFrame, as_of=None, table_name: str = "order_versions") -> DataFrame:
    """One profile row over every version of the history."""
    return history.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("is_current") == F.lit(True)).alias("current_rows"),
        F.count_distinct("order_id").alias("unique_orders"),
        F.count_if(F.col("amount") < 0).alias("negative_amounts"),
        F.count_if(F.col("order_date").isNull()).alias("null_order_dates"),
    ).select(
        F.lit(table_name).alias("table_name"),
        as_timestamp(as_of).alias("metric_time"),
        "total_rows",
        "current_rows",
        "unique_orders",
        "negative_amounts",
        "null_order_dates",
    )


def freshness_sla(
    slas: DataFrame,
    resolve: Callable[[str], DataFrame] | Mapping[str, DataFrame],
    as_of=None,
) -> DataFrame:
    """Label each listed table FRESH, STALE, EMPTY or ERROR against its age limit.

    Each table is measured by a job of its own, one row of which reaches the
    driver, so a table or column that cannot be read gives an ERROR row whenever
    that shows, and the others are still measured.
    """
    if isinstance(resolve, Mapping):
        tables = resolve
        resolve = tables.__getitem__
    spark: SparkSession = slas.sparkSession
    measured = []
    for sla in collect_small(slas):
        name, column = sla["table_name"], sla["timestamp_column"]
        latest, readable = None, True
        try:
            times = resolve(name).select(F.col(column).alias("t"))
            if isinstance(times.schema["t"].dataType, StringType):
                raise TypeError(f"column {column} is text")
            latest = times.agg(F.unix_micros(F.max("t").cast("timestamp"))).first()[0]
        except Exception as exc:  # a monitor reports unreadable tables, it does not stop
            log.warning("freshness check of %s failed: %s", name, exc)
            readable = False
        measured.append((name, sla["layer"], sla["max_age_minutes"], latest, readable))
    latest = F.timestamp_micros("_latest")
    age = _minutes_between(as_timestamp(as_of), latest)
    status = (
        F.when(~F.col("_readable"), "ERROR")
        .when(latest.isNull(), "EMPTY")
        .when(age > F.col("max_age_minutes"), "STALE")
        .otherwise("FRESH")
    )
    schema = "table_name string, layer string, max_age_minutes int, _latest long, _readable boolean"
    return spark.createDataFrame(measured, schema).select(
        "table_name",
        "layer",
        "max_age_minutes",
        latest.alias("latest"),
        age.alias("age_minutes"),
        status.alias("status"),
        F.when(status == "STALE", "CRITICAL").alias("severity"),
    )


def processing_lag(
    bronze: DataFrame,
    marks: DataFrame,
    systems: Mapping[str, str] = SOURCE_SYSTEMS,
    warn_minutes: float = LAG_WARN_MINUTES,
) -> DataFrame:
    """Minutes between each source's newest Bronze row and its Silver mark, with a status.

    Every source in the mark table or the source list gets a row. Bronze is
    aggregated once for all sources.
    """
    spark = bronze.sparkSession
    sources = spark.createDataFrame(list(systems.items()), "source_table string, _source_system string")
    all_sources = (
        marks.select("source_table").unionByName(sources.select("source_table")).distinct()
        .join(sources, "source_table", "left")
    )
    latest = bronze.groupBy("_source_system").agg(F.max("_bronze_ingestion_time").alias("bronze_latest"))
    j = (
        all_sources.join(latest, "_source_system", "left")
        .join(marks.select("source_table", F.col("last_processed_time").alias("mark")), "source_table", "left")
    )
    lag = _minutes_between(F.col("bronze_latest"), F.col("mark"))
    status = (
        F.when(F.col("bronze_latest").isNull(), "NO_DATA")
        .when(F.col("mark").isNull(), "UNPROCESSED")
        .when(lag > F.lit(float(warn_minutes)), "WARN")
        .otherwise("OK")
    )
    return j.select(
        "source_table",
        "bronze_latest",
        "mark",
        F.when(status.isin("WARN", "OK"), lag).alias("lag_minutes"),
        status.alias("status"),
        F.when(status == "UNPROCESSED", "CRITICAL").when(status == "WARN", "WARNING").alias("severity"),
    )


def health_report(freshness: DataFrame, lag: DataFrame, as_of=None) -> DataFrame:
    """Freshness and lag measurements as metric-log rows with alert text."""
    f = freshness.select(
        F.lit("freshness_minutes").alias("metric_name"),
        "table_name",
        F.col("age_minutes").alias("metric_value"),
        "status",
        "severity",
    )
    g = lag.select(
        F.lit("processing_lag_minutes").alias("metric_name"),
        F.col("source_table").alias("table_name"),
        F.col("lag_minutes").alias("metric_value"),
        "status",
        "severity",
    )
    alert = F.when(
        F.col("severity").isNotNull(),
        F.format_string("%s: %s is %s (%s)", F.col("severity"), F.col("table_name"), F.col("status"),
                        F.col("metric_name")),
    )
    return f.unionByName(g).select(
        "metric_name",
        "table_name",
        F.col("metric_value").cast("double").alias("metric_value"),
        "status",
        "severity",
        alert.alias("alert"),
        as_timestamp(as_of).alias("measured_at"),
    )


def newest_first(log: DataFrame, time_column: str) -> DataFrame:
    """A log table in reading order for people: newest rows first (a distributed sort)."""
    return log.orderBy(F.col(time_column).desc_nulls_last())


def append_log(spark: SparkSession, folder: str, table: str, rows: DataFrame) -> DataFrame:
    """Append ``rows`` to the log ``table`` under ``folder`` with the id of this run, and return them read back.

    The log lies in one place for good, so later runs, also of other applications, add to it.
    """
    run = uuid.uuid4().hex
    rows.withColumn("_run_id", F.lit(run)).write.mode("append").parquet(f"{folder}/{table}")
    logged = spark.read.schema(rows.schema.add("_run_id", "string")).parquet(f"{folder}/{table}")
    return logged.filter(F.col("_run_id") == run).drop("_run_id")
