"""One run over all layers: raw feeds to Bronze, Silver and Gold, then quality and health.

Everything lies in named tables, and each step goes on where the last run stopped:

* ``bronze_orders`` takes new messages, files and API answers, each landing in a
  partition of its own. A row's ingestion time is the moment it arrived at its feed;
* the order states take the landings that are not in ``loaded_landings`` yet;
* the history follows from all states together, so the number, size and order of
  loads make no difference. Gold and its views are replaced from it;
* results of the quality rules, freshness and lag are appended to their logs.

A landing counts as loaded only after Gold was refreshed. If a run fails before, the
next one takes the same landings and replaces what the failed one left.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators import cleanse, health, history, marks, quality
from strata.plans import gold, silver
from strata.plans.clock import as_timestamp
from strata.sources import api, files, kafka
from strata.sources.lake import Lake
from strata.streaming import landing, silver_stream

BRONZE, LOADED = "bronze_orders", "loaded_landings"
QUALITY_LOG, HEALTH_LOG = "quality_check_results", "pipeline_metrics"
LANDING = "landed_with"
ORDER_COLUMNS = ("order_id", "user_id", "amount", "order_date", "status")


def _land(lake: Lake, rows: DataFrame, source: str, arrived: Column, name: str) -> None:
    """Store rows with their lineage as the landing ``name``, replacing an earlier attempt."""
    stamped = rows.withColumns(
        {
            "_source_system": F.lit(source),
            "_load_id": F.lit(name),
            "_bronze_ingestion_time": arrived,
            "_processing_timestamp": arrived,
            "_bronze_ingestion_date": F.to_date(arrived),
            LANDING: F.lit(name),
        }
    )
    lake.rewrite(BRONZE, stamped, LANDING, "_bronze_ingestion_date")


def land_messages(lake: Lake, messages: DataFrame) -> None:
    """Land what the stream ``messages`` has brought since the last run."""

    def land(batch: DataFrame, batch_id: int) -> None:
        rows = kafka.rescued_text(kafka.decode_messages(batch))
        kept = rows.select("_kafka_partition", "_kafka_offset", *ORDER_COLUMNS, "_rescued_data", "timestamp")
        _land(lake, kept.withColumnRenamed("timestamp", "_arrived"), "kafka", F.col("_arrived"), f"messages-{batch_id}")

    writer = messages.writeStream.foreachBatch(land).option("checkpointLocation", f"{lake.folder}/_checkpoints/messages")
    landing.drain(writer.trigger(availableNow=True).start())


def _not_landed(lake: Lake, rows: DataFrame, own: str, landed: str) -> DataFrame:
    """The rows whose column ``own`` isn't in Bronze as ``landed``."""
    if not lake.has(BRONZE) or landed not in lake.read(BRONZE).columns:
        return rows
    return rows.join(lake.read(BRONZE).select(F.col(landed).alias(own)).distinct(), own, "left_anti")


def land_files(lake: Lake, landing_files: DataFrame) -> None:
    """Land CSV files whose path is new."""
    new = _not_landed(lake, landing_files, "path", "_file_path")
    columns = files.observed_columns(new)
    rows = files.parse_files(new, columns).select(
        *columns, "_rescued_data", F.col("path").alias("_file_path"), F.col("line_number").alias(history.ROW_NUMBER),
        F.col("modificationTime").alias("_arrived"),
    )
    _land(lake, rows, "cloud_files", F.col("_arrived"), f"files-{uuid.uuid4().hex[:12]}")


def land_answers(lake: Lake, responses: DataFrame) -> None:
    """Land the order rows of successful API answers that are new."""
    answered = api.request_outcomes(responses).filter("outcome = 'success'").select("response_id", "requested_at", "body")
    rows = api.unwrap_bodies(_not_landed(lake, answered, "response_id", "_response_id")).select(
        *ORDER_COLUMNS, "_rescued_data", F.col("response_id").alias("_response_id"), F.col("element_index").alias(history.ROW_NUMBER),
        F.col("requested_at").alias("_arrived"),
    )
    _land(lake, rows, "api", F.col("_arrived"), f"answers-{uuid.uuid4().hex[:12]}")


def load_silver(lake: Lake, as_of=None) -> list[str]:
    """Bring Silver up to date with Bronze; returns the landings that were new to it."""
    bronze = lake.read(BRONZE)
    landings = bronze.select(LANDING).distinct()
    if lake.has(LOADED):
        landings = landings.join(lake.read(LOADED), LANDING, "left_anti")
    pending = sorted(r[0] for r in landings.collect())  # one name per landing since the last run
    for name in pending:
        silver_stream.add_states(lake, bronze.filter(F.col(LANDING) == name), name)
    if pending or not lake.has(silver.HISTORY):
        if not pending:
            silver_stream.add_states(lake, bronze, "none")
        merged = silver_stream.merged_history(lake)
        stamps = {"order_timestamp": F.col("valid_from"), "_silver_processing_time": as_timestamp(as_of), "_load_id": F.lit(None).cast("string")}
        silver.replace_history(lake, merged.withColumns(stamps))
        bounds = marks.batch_bounds(bronze, marks.marks_frame(lake.spark, {}))
        lake.replace(silver.MARKS, marks.watermark_upsert(marks.marks_frame(lake.spark, {}), bounds, as_of))
    return pending


def observe(lake: Lake, rules: DataFrame, limits: DataFrame, as_of=None) -> None:
    """Append the results of the quality rules, and freshness and lag, to their logs. A failed check doesn't fail the run."""
    names = {"bronze_orders": BRONZE, "order_versions": silver.HISTORY, "gold_orders_daily": "gold_orders_daily"}

    def resolve(name: str) -> DataFrame:
        return lake.read(names[name])

    lake.append(QUALITY_LOG, quality.evaluate_rules(quality.rules_from_table(rules), resolve, as_of))
    lag = health.processing_lag(lake.read(BRONZE), lake.read(silver.MARKS))
    lake.append(HEALTH_LOG, health.health_report(health.freshness_sla(limits, resolve, as_of), lag, as_of))


def run_layers(
    lake: Lake, messages: DataFrame, landing_files: DataFrame, responses: DataFrame, rules: DataFrame, limits: DataFrame, as_of=None
) -> DataFrame:
    """Run all steps and return the daily Gold table. Feeds without anything new, or empty, change nothing."""
    land_messages(lake, messages)
    land_files(lake, landing_files)
    land_answers(lake, responses)
    loaded = load_silver(lake, as_of)
    if loaded or not lake.has("gold_orders_daily"):
        gold.refresh_gold(lake, silver.order_history(lake), as_of)
        gold.publish_views(lake)
        lake.append(LOADED, lake.spark.createDataFrame([(n,) for n in loaded], f"{LANDING} string"))
    observe(lake, rules, limits, as_of)
    return lake.read("gold_orders_daily")
