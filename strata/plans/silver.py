"""Incremental Silver loads: Bronze rows after each source's mark become type-2 history.

The Silver layer is a set of named tables (see ``strata.sources.lake``):

* ``silver_orders``: the history, partitioned by order month;
* ``silver_orders_quarantine``: rejected rows, partitioned by load;
* ``silver_load_log``: one row per load, partitioned by load;
* ``silver_watermarks``: how far each source is loaded.

A load rewrites only the months it touches: those holding a current version of a key
in its batch, and those receiving a new version. Orders change mostly while they are
young, so these are few. The marks are written last. A load that fails before is run
again from the same marks; it then replaces its own quarantine rows and log entry,
and merging the same batch again changes nothing. There must be one load at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators import cleanse, health, history, marks
from strata.plans.clock import as_datetime, as_timestamp
from strata.sources.lake import Lake

HISTORY, QUARANTINE, LOADS, MARKS = "silver_orders", "silver_orders_quarantine", "silver_load_log", "silver_watermarks"

# Partition columns of the history, and of quarantine and log.
MONTH = "order_month"
LOAD = "silver_load"


def _month() -> Column:
    return F.trunc("order_date", "month")


def order_history(lake: Lake) -> DataFrame:
    """The whole history, all versions of all orders."""
    return lake.read(HISTORY).select(*history.HISTORY_COLUMNS)


def replace_history(lake: Lake, versions: DataFrame) -> None:
    """Store ``versions`` as the history. The old one stays in place until they are written."""
    lake.replace(HISTORY, versions.select(*history.HISTORY_COLUMNS, _month().alias(MONTH)), MONTH)


def begin(lake: Lake, versions: DataFrame, initial_marks: DataFrame) -> None:
    """Give the layer its first history and marks; tables that exist stay as they are."""
    if not lake.has(HISTORY):
        replace_history(lake, versions)
    if not lake.has(MARKS):
        lake.replace(MARKS, initial_marks)


def _touched(current: DataFrame, finalized: DataFrame) -> Column:
    """Whether a history row lies in a month that holds a current version of a batch key or receives a new one.

    The distinct months that reach the driver are bounded by the history's time span.
    """
    keys = list(cleanse.ORDER_KEY)
    holders = history.current_rows(current).join(finalized.select(*keys), keys, "left_semi").select(MONTH)
    months = {r[0] for r in holders.union(finalized.select(_month())).distinct().collect()}
    touched = F.col(MONTH).isin(*[m for m in months if m is not None]) if months - {None} else F.lit(False)
    return F.coalesce(touched, F.lit(None in months))


def merge_batch(lake: Lake, finalized: DataFrame, effective_at=None) -> int:
    """Merge a finalized batch into the stored history; returns how many months were rewritten."""
    stored = lake.read(HISTORY)
    affected = stored.filter(_touched(stored, finalized))
    merged = history.scd2_merge(affected, finalized, effective_at)
    lake.rewrite(HISTORY, merged.withColumn(MONTH, _month()), MONTH)
    return affected.select(MONTH).union(finalized.select(_month())).distinct().count()


def load_sources(
    bronze: DataFrame,
    lake: Lake,
    source_tables: Sequence[str],
    effective_at=None,
    systems: Mapping[str, str] = marks.SOURCE_SYSTEMS,
) -> DataFrame:
    """One Silver load over ``source_tables``, each read from its own mark; returns the history after it.

    Deduplication runs over all sources together, so a key seen in two of them keeps
    its latest row. Without new rows nothing is written.
    """
    effective_at = as_datetime(effective_at)  # one time for all steps of the load
    current_marks = lake.read(MARKS)
    known = marks.read_marks(current_marks)
    chosen = {t: systems[t] for t in source_tables}
    sizes = marks.batch_bounds(bronze, current_marks, chosen).select("source_table", F.unix_micros("max_ingestion_time").alias("upper"))
    # One row per source. Each reads exactly (mark, newest row at this moment], even if rows keep arriving.
    pending = {r["source_table"]: r["upper"] for r in marks.collect_small(sizes) if r["upper"] is not None}
    if not pending:
        return order_history(lake)
    condition = F.lit(False)
    for table, upper in pending.items():
        condition |= marks.after_mark(chosen[table], known.get(table), upper)
    load = hashlib.sha256(repr(sorted(known.items())).encode()).hexdigest()[:16]

    validated = cleanse.validate_orders(cleanse.normalize_orders(bronze.filter(condition))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lake.rewrite(QUARANTINE, cleanse.quarantine_records(validated, effective_at).withColumn(LOAD, F.lit(load)), LOAD)
        finalized = cleanse.finalize_orders(cleanse.dedup_latest(cleanse.valid_rows(validated)), effective_at).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            months = merge_batch(lake, finalized, effective_at)
        finally:
            finalized.unpersist()
    finally:
        validated.unpersist()

    moved = marks.watermark_upsert(current_marks, _moved_bounds(lake, pending), effective_at)
    lake.rewrite(LOADS, _log_entry(lake, moved, load, months, effective_at), LOAD)
    lake.replace(MARKS, moved)
    return order_history(lake)


def _moved_bounds(lake: Lake, pending: Mapping[str, int]) -> DataFrame:
    return lake.spark.createDataFrame(list(pending.items()), "source_table string, upper long").select(
        "source_table", F.lit(1).alias("batch_rows"), F.timestamp_micros("upper").alias("max_ingestion_time")
    )


def _log_entry(lake: Lake, moved: DataFrame, load: str, months: int, effective_at) -> DataFrame:
    """What a load did: its marks, rejected rows, changed versions and the history's profile afterwards."""
    at = as_timestamp(effective_at)
    stored = order_history(lake)
    changes = stored.agg(F.count_if(F.col("valid_from") == at).alias("versions_opened"), F.count_if(F.col("valid_to") == at).alias("versions_closed"))
    rejected = lake.read(QUARANTINE).filter(F.col(LOAD) == load).agg(F.count("*").alias("quarantined_rows"))
    reached = moved.agg(F.map_from_entries(F.collect_list(F.struct("source_table", "last_processed_time"))).alias("marks"))
    # Each of these is a single row.
    entry = health.history_metrics(stored, effective_at)
    for one in (changes, rejected, reached):
        entry = entry.join(F.broadcast(one), how="cross")
    return entry.withColumns({"months_rewritten": F.lit(months), LOAD: F.lit(load)})


LOG_SCHEMA = (
    "load int, effective_at timestamp, marks map<string,timestamp>, quarantined_rows bigint, months_rewritten int, "
    "versions_opened bigint, versions_closed bigint, total_rows bigint, current_rows bigint"
)


def load_log(lake: Lake) -> DataFrame:
    """One row per load: when it took effect, its marks, rejected rows and what it changed in the history."""
    if not lake.has(LOADS):
        return lake.spark.createDataFrame([], LOG_SCHEMA)
    # As many rows as there were loads.
    number = F.row_number().over(Window.orderBy("metric_time"))
    return lake.read(LOADS).select(
        number.alias("load"), F.col("metric_time").alias("effective_at"), "marks", "quarantined_rows", "months_rewritten",
        "versions_opened", "versions_closed", "total_rows", "current_rows",
    )
