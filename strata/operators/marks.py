"""High-water marks: incremental selection of Bronze rows per source, and mark upkeep.

A mark is the last ingestion time a source's Silver load consumed. Marks are a
small configuration table (one row per source table), so they are read to the
driver and applied as literals: the time predicate then reaches the Parquet
scan as a pushed filter and prunes the date partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.clock import as_timestamp

# Silver source tables and the Bronze ``_source_system`` value each one holds.
SOURCE_SYSTEMS = {
    "bronze_orders_kafka": "kafka",
    "bronze_orders_files": "cloud_files",
    "bronze_orders_api": "api",
}


def collect_small(df: DataFrame) -> list:
    """The rows of a configuration table: one per source, rule or limit that somebody wrote down."""
    return df.collect()


def read_marks(marks: DataFrame) -> dict[str, int | None]:
    """Marks as ``{source_table: microseconds since the epoch}``.

    Marks travel as integers so that no time zone conversion between the JVM
    and Python can shift them.
    """
    rows = collect_small(marks.select("source_table", F.unix_micros("last_processed_time").alias("m")))
    return {r["source_table"]: r["m"] for r in rows}


def _mark_literal(mark):
    if mark is None:
        return None
    if isinstance(mark, int):
        return F.timestamp_micros(F.lit(mark))
    return as_timestamp(mark)


def after_mark(system: str, mark=None, upper=None) -> Column:
    """Whether a row of one source system was ingested after ``mark`` (any when it is None).

    ``upper`` bounds the batch from above (inclusive), so a load reads exactly
    ``(mark, upper]`` even if rows keep arriving. The ingestion date, by which Bronze is
    partitioned, is bounded too, so that older partitions are not read.
    """
    ts, day = F.col("_bronze_ingestion_time"), F.col("_bronze_ingestion_date")
    cond = (F.col("_source_system") == system) & ts.isNotNull()
    if mark is not None:
        cond = cond & (ts > _mark_literal(mark)) & (day >= F.to_date(_mark_literal(mark)))
    if upper is not None:
        cond = cond & (ts <= _mark_literal(upper)) & (day <= F.to_date(_mark_literal(upper)))
    return cond


def up_to_mark(system: str, mark) -> Column:
    """Whether a row of one source system should have been loaded by ``mark`` (none when it is None)."""
    return after_mark(system, upper=mark) if mark is not None else F.lit(False)


def incremental_read(
    bronze: DataFrame, marks: DataFrame, source_table: str = "bronze_orders_kafka", systems: Mapping[str, str] = SOURCE_SYSTEMS
) -> DataFrame:
    """The Bronze rows of ``source_table`` newer than its mark, or all when it has none."""
    mark = read_marks(marks.filter(F.col("source_table") == source_table)).get(source_table)
    return bronze.filter(after_mark(systems[source_table], mark))


def pending_condition(current: Mapping[str, object], systems: Mapping[str, str] = SOURCE_SYSTEMS) -> Column:
    """One predicate selecting every source's rows after its own mark."""
    cond = F.lit(False)
    for table, system in systems.items():
        cond = cond | after_mark(system, current.get(table))
    return cond


def _sources_frame(spark: SparkSession, systems: Mapping[str, str]) -> DataFrame:
    return spark.createDataFrame(list(systems.items()), "source_table string, _source_system string")


def batch_bounds(
    bronze: DataFrame,
    marks: DataFrame,
    systems: Mapping[str, str] = SOURCE_SYSTEMS,
) -> DataFrame:
    """Per source: its mark, pending batch size and newest pending ingestion time.

    All sources are sized in one scan and one (map-side combined) aggregation.
    """
    spark = bronze.sparkSession
    current = read_marks(marks)
    sizes = (
        bronze.filter(pending_condition(current, systems))
        .groupBy("_source_system")
        .agg(
            F.count(F.lit(1)).alias("batch_rows"),
            F.max("_bronze_ingestion_time").alias("max_ingestion_time"),
        )
    )
    mark_rows = [(t, current.get(t)) for t in systems]
    mark_df = spark.createDataFrame(mark_rows, "source_table string, _m long").select(
        "source_table", F.timestamp_micros("_m").alias("mark")
    )
    return (
        _sources_frame(spark, systems)
        .join(mark_df, "source_table", "left")
        .join(sizes, "_source_system", "left")
        .select(
            "source_table",
            "mark",
            F.coalesce("batch_rows", F.lit(0)).cast("long").alias("batch_rows"),
            "max_ingestion_time",
        )
    )


def watermark_upsert(marks: DataFrame, bounds: DataFrame, as_of=None) -> DataFrame:
    """Move each source with a non-empty batch to its newest ingestion time.

    Marks of other sources, and of sources with an empty batch, are kept.
    """
    moved = bounds.filter(F.col("batch_rows") > 0).select(
        "source_table",
        F.col("max_ingestion_time").alias("last_processed_time"),
        as_timestamp(as_of).alias("updated_at"),
    )
    kept = marks.select("source_table", "last_processed_time", "updated_at").join(
        moved.select("source_table"), "source_table", "left_anti"
    )
    return kept.unionByName(moved)


def marks_frame(spark: SparkSession, marks: Mapping[str, object], as_of=None) -> DataFrame:
    """Build a mark table from ``{source_table: last_processed_time}``."""
    rows = [(k, v) for k, v in marks.items()]
    df = spark.createDataFrame(rows, "source_table string, last_processed_time timestamp")
    return df.withColumn("updated_at", as_timestamp(as_of))


__all__: Sequence[str] = [
    "SOURCE_SYSTEMS",
    "after_mark",
    "batch_bounds",
    "collect_small",
    "incremental_read",
    "marks_frame",
    "read_marks",
    "up_to_mark",
    "watermark_upsert",
]
