"""Continuous Silver: Bronze is read as a stream, and every row finds its place in the history.

Bronze files overlap in ingestion time, so an older row may come after a newer one. A
micro-batch therefore only adds its valid rows to the table ``order_states``, each
with the moment it was ingested, and its rejected rows to the quarantine, both in
partitions of its own. A batch that is run again after a failure replaces them. The
history and the current orders follow from all states together, in whatever order
and batches they came.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.columns import md5_key
from strata.operators import cleanse, history
from strata.plans import silver
from strata.sources.lake import Lake

STATES = "order_states"
BATCH = "arrived_with"


def add_states(lake: Lake, bronze: DataFrame, batch: str) -> None:
    """Add the states of one batch of Bronze rows and quarantine its invalid rows, replacing an earlier attempt.

    Rows that arrived at one moment stay apart here; the timeline picks one of them.
    """
    validated = cleanse.validate_orders(cleanse.normalize_orders(bronze)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lake.rewrite(silver.QUARANTINE, cleanse.quarantine_records(validated).withColumn(silver.LOAD, F.lit(batch)), silver.LOAD)
        lake.rewrite(STATES, history.bronze_states(cleanse.valid_rows(validated)).withColumn(BATCH, F.lit(batch)), BATCH)
    finally:
        validated.unpersist()


def begin_states(lake: Lake, versions: DataFrame) -> None:
    """Let the stored ``versions`` be the first states, unless there are some."""
    if not lake.has(STATES):
        lake.replace(STATES, history.version_states(versions).withColumn(BATCH, F.lit("history")), BATCH)


def keep_silver_current(
    bronze_stream: DataFrame, lake: Lake, checkpoint: str, continuous: bool = False, interval: str = "30 seconds"
) -> StreamingQuery:
    """Start adding Bronze micro-batches to the order states; ``begin_states`` comes first."""

    def run(batch: DataFrame, batch_id: int) -> None:
        add_states(lake, batch, f"stream-{batch_id}")

    writer = bronze_stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=interval) if continuous else writer.trigger(availableNow=True)
    return writer.start()


def merged_history(lake: Lake) -> DataFrame:
    """The type-2 history that all states so far make."""
    return history.state_timeline(lake.read(STATES).drop(BATCH))


def current_orders(lake: Lake, initial: DataFrame) -> DataFrame:
    """Each order as its preferred Bronze row shows it, or else its current version in ``initial``.

    Only one row per order and map task is shuffled.
    """
    values = F.struct("amount", "order_date", "status")
    arrived = lake.read(STATES).filter("preference.bronze").select(*cleanse.ORDER_KEY, F.struct(F.lit(1).alias("source"), "preference", values.alias("values")).alias("state"))
    preference = F.struct(
        F.lit(False).alias("bronze"), F.col("valid_from").alias("ingested"), F.lit(None).cast("long").alias("position"),
        F.lit(None).cast("int").alias("part"), F.col("_silver_processing_time").alias("processed"),
        F.lit(None).cast("int").alias("row"),
    )
    stored = history.current_rows(initial).select(*cleanse.ORDER_KEY, F.struct(F.lit(0).alias("source"), preference.alias("preference"), values.alias("values")).alias("state"))
    latest = arrived.union(stored).groupBy(*cleanse.ORDER_KEY).agg(F.max("state").alias("state"))
    return latest.select(*cleanse.ORDER_KEY, "state.values.amount", "state.values.order_date", "state.values.status", md5_key(*cleanse.ORDER_KEY).alias("order_key"))
