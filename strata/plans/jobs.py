"""Packaged jobs: each reads the pipeline's tables from a folder and returns a DataFrame.

Every job has the signature ``job(spark, tables_dir)``: ``tables_dir`` holds
one Parquet table per name (``bronze_orders.parquet``, ``order_versions.parquet``,
...). Jobs that write (Silver loads, Gold refreshes, Bronze landings) write
under the session's shared folder (see ``strata.session.shared_dir``) and
return what they wrote, read back.

Reports are pinned to ``REPORT_AS_OF`` so that a rerun reproduces them; set
``spark.strata.asOf`` on the session (or call the operators with ``as_of``) to report
at another moment.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import audit, cleanse, health, history, marks, marts, quality
from strata.plans import gold, layers, silver
from strata.session import prepare, run_dir, shared_dir
from strata.sources import api, files, kafka, tables
from strata.sources.lake import Lake
from strata.streaming import landing, sales_stream, silver_stream

# The moment the packaged reports describe (UTC): the close of the feed's period.
# A session can report at another moment by setting AS_OF_SETTING.
REPORT_AS_OF = "2026-10-01 00:00:00"
AS_OF_SETTING = "spark.strata.asOf"
DATABASE_SETTING = "spark.strata.database"

# Point-in-time and change-feed moments used by the packaged history reports (UTC).
HISTORY_AS_OF = "2026-08-10 00:00:00"
CHANGES_FROM = "2026-08-10 00:00:00"
CHANGES_TO = "2026-08-15 00:00:00"
# The moment before a data mistake, to which the history is restored (UTC).
RESTORE_TO = "2026-08-10 00:00:00"

NORMALIZED_COLUMNS = (
    "order_id",
    "user_id",
    "amount",
    "order_date_raw",
    "order_date",
    "status",
    "_bronze_ingestion_time",
    "_kafka_partition",
    "_kafka_offset",
    "_processing_timestamp",
    "_source_system",
    "_load_id",
)


def _as_of(spark: SparkSession) -> str:
    """The reporting moment: the session's ``spark.strata.asOf`` setting, else ``REPORT_AS_OF``."""
    return spark.conf.get(AS_OF_SETTING, None) or REPORT_AS_OF


def lake(spark: SparkSession) -> Lake:
    """The session's named tables.

    With the setting ``spark.strata.database`` they last: a later run finds them and goes on
    from there. Without it every run starts with a new, empty database.
    """
    database = prepare(spark).conf.get(DATABASE_SETTING, None) or f"strata_{uuid.uuid4().hex[:12]}"
    return Lake(spark, database, f"{shared_dir(spark)}/strata/{database}")


def _logged(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """Append ``rows`` to the lasting log ``table`` and return them, read back."""
    return health.append_log(prepare(spark), f"{shared_dir(spark)}/strata/logs", table, rows)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table of the pipeline."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _bronze(spark, tables_dir):
    return read_table(prepare(spark), tables_dir, "bronze_orders")


def _versions(spark, tables_dir):
    return read_table(prepare(spark), tables_dir, "order_versions")


def _validated(spark, tables_dir):
    return cleanse.validate_orders(cleanse.normalize_orders(_bronze(spark, tables_dir)))


def _deduped(spark, tables_dir):
    return cleanse.dedup_latest(cleanse.valid_rows(_validated(spark, tables_dir)))


def _current(spark, tables_dir):
    return history.current_rows(_versions(spark, tables_dir))


# --- Cleansing -----------------------------------------------------------------


def normalize_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw Bronze rows with trimmed, re-cased ids and status and a strictly parsed date."""
    return cleanse.normalize_orders(_bronze(spark, tables_dir)).select(*NORMALIZED_COLUMNS)


def validate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every normalized row with the first validation rule it breaks (null when valid)."""
    return _validated(spark, tables_dir).select(*NORMALIZED_COLUMNS, "reason")


def quarantine_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine records of the rejected Bronze rows, appended to the lasting quarantine."""
    return _logged(spark, "orders_quarantine", cleanse.quarantine_records(_validated(spark, tables_dir), _as_of(spark)))


def quarantine_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined rows that today's rules accept, with the rule that last rejected them."""
    return cleanse.replayed_quarantine(read_table(prepare(spark), tables_dir, "orders_quarantine"))


def dedup_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest valid row per (order_id, user_id)."""
    return _deduped(spark, tables_dir).select(*NORMALIZED_COLUMNS)


def finalize_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated valid orders as Silver rows with a hash key."""
    return cleanse.finalize_orders(_deduped(spark, tables_dir), _as_of(spark))


def quarantine_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected Bronze rows per reason."""
    return cleanse.quarantine_reasons(_validated(spark, tables_dir))


def load_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received, valid and quarantined Bronze rows per source and ingestion day."""
    return cleanse.load_outcomes(_validated(spark, tables_dir))


# --- Gold marts ----------------------------------------------------------------


def daily_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily order facts over current history."""
    return marts.daily_orders(_current(spark, tables_dir), _as_of(spark))


def customer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer facts over current history."""
    return marts.customer_summary(_current(spark, tables_dir), _as_of(spark))


def hourly_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly order facts over current history."""
    return marts.hourly_orders(_current(spark, tables_dir), _as_of(spark))


def date_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar of all days from the first order date of the history to the last."""
    return marts.calendar_of(_versions(spark, tables_dir).select("order_date"))


def daily_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily facts with day name and weekend flag (the daily-orders view)."""
    daily = marts.daily_orders(_current(spark, tables_dir), _as_of(spark))
    return marts.daily_calendar(daily, marts.date_dimension(spark, _as_of(spark)))


def customer_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with positive lifetime value, ranked (the top-customers view)."""
    return marts.customer_rank(marts.customer_summary(_current(spark, tables_dir), _as_of(spark)))


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers ranked 100 or better, ties included."""
    return marts.top_customers(customer_rank(spark, tables_dir))


def hourly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly counts with the previous non-empty hour and the change (the hourly-trends view)."""
    return marts.hourly_trend(marts.hourly_orders(_current(spark, tables_dir), _as_of(spark)))


def daily_orders_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily facts straight from dirty Bronze: validate, deduplicate, aggregate."""
    finalized = cleanse.finalize_orders(_deduped(spark, tables_dir), _as_of(spark))
    return marts.daily_orders(finalized, _as_of(spark))


def late_orders_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated valid orders by days between order date and ingestion date."""
    return marts.late_orders(_deduped(spark, tables_dir))


def revenue_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and completed revenue per Bronze source and order date, deduplicated across sources."""
    return marts.revenue_by_source(_deduped(spark, tables_dir))


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by month of first order, followed month by month over current history."""
    return marts.customer_cohorts(_current(spark, tables_dir))


def active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per day who are active, new, or back after a break."""
    return marts.active_customers(_current(spark, tables_dir))


def pending_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long orders stay pending, per week, and how many never left that status."""
    return marts.pending_times(cleanse.valid_rows(_validated(spark, tables_dir)))


def approx_daily_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers per order date."""
    return marts.approx_daily_customers(_current(spark, tables_dir))


def approx_ingestion_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and approximate distinct raw order ids per source and ingestion day."""
    return marts.approx_ingestion_profile(_bronze(spark, tables_dir))


# --- History -------------------------------------------------------------------


def current_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current versions of the order history."""
    return _current(spark, tables_dir)


def history_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order history as it stood at ``HISTORY_AS_OF``."""
    return history.history_as_of(_versions(spark, tables_dir), HISTORY_AS_OF)


def history_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose versions break the type-2 rules."""
    return history.history_integrity(_versions(spark, tables_dir))


def history_changes_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions created between ``CHANGES_FROM`` and ``CHANGES_TO`` with what they replaced."""
    return history.history_changes_between(_versions(spark, tables_dir), CHANGES_FROM, CHANGES_TO)


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status moves between consecutive versions."""
    return history.status_transitions(_versions(spark, tables_dir))


def order_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids held by more than one customer among current versions."""
    return history.order_id_conflicts(_current(spark, tables_dir))


def scd2_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order history after merging all of Bronze, finalized, as one batch."""
    batch = cleanse.finalize_orders(_deduped(spark, tables_dir), _as_of(spark))
    return history.scd2_merge(_versions(spark, tables_dir), batch, _as_of(spark))


def merge_late_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order history after merging Bronze source by source, each row at the moment it arrived."""
    store = lake(spark)
    silver_stream.begin_states(store, _versions(spark, tables_dir))
    bronze = _bronze(spark, tables_dir)
    for system in marks.SOURCE_SYSTEMS.values():
        silver_stream.add_states(store, bronze.filter(bronze["_source_system"] == system), system)
    return store.replace("silver_orders", silver_stream.merged_history(store))


def history_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order history with versions that meet and one of each order current."""
    store = lake(spark)
    silver.replace_history(store, history.repaired_history(_versions(spark, tables_dir)))
    return silver.order_history(store)


def restore_and_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order history as it stood at ``RESTORE_TO``, with all of Bronze loaded again."""
    store = lake(spark)
    silver.replace_history(store, history.restored_history(_versions(spark, tables_dir), RESTORE_TO))
    store.replace(silver.MARKS, read_table(spark, tables_dir, "ingest_marks").filter(~F.col("source_table").isin(*marks.SOURCE_SYSTEMS)))
    return silver.load_sources(_bronze(spark, tables_dir), store, list(marks.SOURCE_SYSTEMS), _as_of(spark))


def silver_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that Silver lost or shows with outdated values, up to each source's mark."""
    given_marks = read_table(prepare(spark), tables_dir, "ingest_marks")
    return audit.silver_gaps(_bronze(spark, tables_dir), _versions(spark, tables_dir), given_marks).select(
        "order_id", "user_id", "problem", "ingested_at", "bronze_amount", "silver_amount", "bronze_status", "silver_status",
        "bronze_order_date", "silver_order_date",
    )


def revenue_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How reported daily revenue changed between ``CHANGES_FROM`` and ``CHANGES_TO``, and why."""
    return audit.revenue_restatement(_versions(spark, tables_dir), CHANGES_FROM, CHANGES_TO)


def history_backfill_by_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order history rebuilt from empty by replaying Bronze one ingestion day at a time."""
    return history.replay_daily_loads(_bronze(spark, tables_dir))


# --- Marks ---------------------------------------------------------------------


def incremental_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kafka Bronze rows newer than the Kafka source's mark."""
    return marks.incremental_read(
        _bronze(spark, tables_dir), read_table(spark, tables_dir, "ingest_marks"), "bronze_orders_kafka"
    )


def batch_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and newest ingestion time of each source's pending batch."""
    return marks.batch_bounds(_bronze(spark, tables_dir), read_table(spark, tables_dir, "ingest_marks"))


def watermark_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mark table after moving every source with pending rows."""
    current = read_table(prepare(spark), tables_dir, "ingest_marks")
    bounds = marks.batch_bounds(_bronze(spark, tables_dir), current)
    return marks.watermark_upsert(current, bounds, _as_of(spark))



# --- Quality -------------------------------------------------------------------


def _rule_tables(spark, tables_dir) -> Callable[[str], DataFrame]:
    """Opens a table that quality rules and freshness limits may name; only then is it read."""
    known = {"order_versions": _versions, "bronze_orders": _bronze, "gold_orders_daily": daily_orders}
    return lambda name: known[name](spark, tables_dir)


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At most 1% of current versions lack a user id."""
    return quality.check_not_null(_current(spark, tables_dir), "user_id", 0.01, "order_versions")


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """No order id occurs twice among current versions."""
    return quality.check_unique(_current(spark, tables_dir), "order_id", "order_versions")


def check_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current amounts lie within 0 and 1,000,000."""
    return quality.check_range(_current(spark, tables_dir), "amount", 0.0, 1_000_000.0, "order_versions")


def check_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze received rows within the last 24 hours."""
    return quality.check_freshness(
        _bronze(spark, tables_dir), "_bronze_ingestion_time", 24.0, _as_of(spark), "bronze_orders"
    )


def quality_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every configured rule, logged to quality_check_results; returns this run's results.

    The packaged job reports failures as rows; ``quality.run_suite`` with
    ``raise_on_failure=True`` (the default) fails the run after logging.
    """
    rules = quality.rules_from_table(read_table(prepare(spark), tables_dir, "quality_rules"))
    path = f"{shared_dir(spark)}/strata/logs/quality_check_results"
    saved = quality.run_suite(rules, _rule_tables(spark, tables_dir), path, _as_of(spark), raise_on_failure=False)
    return saved.select("rule_id", "check_name", "table_name", "layer", "passed", "message", "checked_at")


# --- Health --------------------------------------------------------------------


def ingestion_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of each Bronze source, appended to bronze_ingestion_metrics."""
    rows = health.ingestion_metrics(_bronze(spark, tables_dir), _as_of(spark))
    return _logged(spark, "bronze_ingestion_metrics", rows)


def history_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of the whole order history, appended to silver_quality_metrics."""
    rows = health.history_metrics(_versions(spark, tables_dir), _as_of(spark))
    return _logged(spark, "silver_quality_metrics", rows)


def freshness_sla(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each table of the freshness list against its age limit."""
    slas = read_table(prepare(spark), tables_dir, "freshness_slas")
    return health.freshness_sla(slas, _rule_tables(spark, tables_dir), _as_of(spark))


def processing_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes between each source's newest Bronze row and its mark."""
    return health.processing_lag(_bronze(spark, tables_dir), read_table(spark, tables_dir, "ingest_marks"))


def health_monitor_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freshness and lag measurements appended to pipeline_metrics; never fails on a status."""
    report = health.health_report(freshness_sla(spark, tables_dir), processing_lag(spark, tables_dir), _as_of(spark))
    return _logged(spark, "pipeline_metrics", report)


# --- Order messages ------------------------------------------------------------


def _messages(spark, tables_dir):
    return read_table(prepare(spark), tables_dir, "order_messages")


def kafka_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order message decoded into typed fields, with the reason when it cannot be."""
    return kafka.decode_messages(_messages(spark, tables_dir)).select(*kafka.DECODED_COLUMNS)


def ingest_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages stamped with Bronze lineage at the reporting moment."""
    decoded = kafka.decode_messages(_messages(spark, tables_dir)).select(*kafka.DECODED_COLUMNS)
    return kafka.stamp_lineage(decoded, _as_of(spark))


def order_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kafka-sourced Bronze rows published as topic records; returns the records written."""
    rows = _bronze(spark, tables_dir).filter("_source_system = 'kafka'")
    records = kafka.encode_orders(rows, _as_of(spark))
    path = f"{run_dir(spark, 'publish')}/order-stream"
    records.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def messages_in_offset_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order topic in delivery order."""
    return kafka.messages_in_offset_order(_messages(spark, tables_dir))


def partition_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset range, gaps and repeats per topic partition."""
    return kafka.partition_offset_ranges(_messages(spark, tables_dir))


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads delivered at more than one topic position."""
    return kafka.redelivered_messages(_messages(spark, tables_dir))


def undecodable_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead letters written to their own table; returns the table read back."""
    path = f"{run_dir(spark, 'dead_letters')}/order_dead_letters"
    kafka.undecodable_messages(_messages(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# --- Landing files -------------------------------------------------------------


def _landing(spark, tables_dir):
    return read_table(prepare(spark), tables_dir, "landing_files")


def header_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files grouped by header line."""
    return files.header_drift(_landing(spark, tables_dir))


def file_schema_evolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column seen in a landing-file header, its type and first appearance."""
    return files.schema_evolution(_landing(spark, tables_dir))


def file_rescued_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV lines whose values did not fit the Bronze file schema."""
    return files.rescued_lines(_landing(spark, tables_dir))


# --- REST responses ------------------------------------------------------------


def _responses(spark, tables_dir):
    return read_table(prepare(spark), tables_dir, "api_responses")


def api_request_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each recorded request classified as success or one failure kind."""
    return api.request_outcomes(_responses(spark, tables_dir)).select(
        "request_id", "endpoint", "method", "attempts", "final_status", "outcome", "order_rows"
    )


def api_unwrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows of every successful response body."""
    ok = api.request_outcomes(_responses(spark, tables_dir)).filter("outcome = 'success'")
    return api.unwrap_bodies(ok.select("response_id", "body")).select(
        "response_id", "element_index", *api.ORDER_MEMBERS, "_rescued_data"
    )


def api_to_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows of successful responses landed in the Bronze API table, read back.

    The packaged job reports failed requests through ``api_request_outcomes``
    instead of failing; ``api.land_api_responses`` fails the run by default.
    """
    target = f"{run_dir(spark, 'api')}/bronze_orders_api"
    landed = api.land_api_responses(_responses(spark, tables_dir), target, raise_on_failure=False)
    return landed.select(
        "response_id", "element_index", *api.ORDER_MEMBERS, "_rescued_data", "_api_source",
        "_api_ingestion_timestamp", "_load_id", "_source_system", "_bronze_ingestion_time",
        "_bronze_ingestion_date", "_processing_timestamp",
    )


def append_evolving(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API order rows appended in fetch order to one table whose columns grow."""
    target = f"{run_dir(spark, 'evolving')}/bronze_orders_api"
    out = api.append_evolving(_responses(spark, tables_dir), target)
    cols = ["response_id", "element_index", "order_id", "user_id", "amount", "order_date", "status"]
    return out.select(*cols, *[c for c in out.columns if c not in cols])


def api_poll_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final response of every request in the poll log; ``api.poll_endpoints`` writes such logs."""
    return api.final_responses(_responses(spark, tables_dir))


# --- Layer tables, Gold refresh and views ---------------------------------------


def setup_layer_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the layer databases and tables if absent, put the given Bronze rows into them, and list them."""
    listed = tables.create_layer_tables(prepare(spark), run_dir(spark, "layers"))
    tables.fill_bronze_tables(_bronze(spark, tables_dir), marks.SOURCE_SYSTEMS)
    return listed


def silver_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh Gold from current history and publish the views; rows per written table."""
    store = lake(spark)
    gold.refresh_gold(store, _versions(spark, tables_dir), _as_of(spark))
    gold.publish_views(store)
    return gold.table_counts(store, gold.GOLD_TABLES)


def overwrite_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily Gold table written twice; the second write replaces the first."""
    store = lake(spark)
    daily = marts.daily_orders(_current(spark, tables_dir), _as_of(spark))
    for _ in range(2):
        store.replace("gold_orders_daily", daily, "order_date")
    return store.read("gold_orders_daily")


def publish_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three views published over freshly refreshed Gold tables; rows per view."""
    store = lake(spark)
    gold.refresh_gold(store, _versions(spark, tables_dir), _as_of(spark))
    gold.publish_views(store)
    return gold.table_counts(store, gold.VIEW_NAMES, "view_name")


# --- Silver loads ----------------------------------------------------------------


def _silver(spark, tables_dir) -> Lake:
    store = lake(spark)
    silver.begin(store, _versions(spark, tables_dir), read_table(spark, tables_dir, "ingest_marks"))
    return store


def bronze_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One incremental Silver load of the Kafka source; returns the new history."""
    return silver.load_sources(_bronze(spark, tables_dir), _silver(spark, tables_dir), ["bronze_orders_kafka"], _as_of(spark))


def silver_from_all_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One Silver load over all three Bronze sources, each from its own mark."""
    return silver.load_sources(_bronze(spark, tables_dir), _silver(spark, tables_dir), list(marks.SOURCE_SYSTEMS), _as_of(spark))


def silver_load_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two Silver loads (the Kafka source, then all sources a day later) and the log of both."""
    store, bronze = _silver(spark, tables_dir), _bronze(spark, tables_dir)
    silver.load_sources(bronze, store, ["bronze_orders_kafka"], _as_of(spark))
    silver.load_sources(bronze, store, list(marks.SOURCE_SYSTEMS), "2026-10-02 00:00:00")
    return silver.load_log(store)


def bronze_to_silver_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze streamed into the order states micro-batch by micro-batch; the final current versions."""
    store, versions = lake(spark), _versions(spark, tables_dir)
    silver_stream.begin_states(store, versions)
    stream = landing.stream_table(spark, f"{tables_dir}/bronze_orders.parquet", _bronze(spark, tables_dir).schema)
    landing.drain(silver_stream.keep_silver_current(stream, store, f"{store.folder}/_checkpoints/silver"))
    return silver_stream.current_orders(store, versions)


# --- Bronze landings -------------------------------------------------------------


def _land_topic(spark, tables_dir, continuous: bool) -> DataFrame:
    spark = prepare(spark)
    root = run_dir(spark, "topic")
    target, checkpoint = f"{root}/bronze_orders_kafka", f"{root}/_checkpoints/bronze_orders_kafka"
    messages = landing.read_topic(spark, path=f"{tables_dir}/order_messages.parquet")
    if continuous:
        q = landing.land_topic(messages, target, checkpoint, continuous=True)
        q.processAllAvailable()
        q.stop()
    else:
        for _ in range(2):  # the second run resumes from the checkpoint and adds nothing
            landing.drain(landing.land_topic(messages, target, checkpoint))
    return spark.read.schema(landing.bronze_schema(messages)).parquet(target)


def kafka_to_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order topic drained into the Kafka Bronze table (twice: the rerun adds nothing)."""
    return _land_topic(spark, tables_dir, continuous=False)


def kafka_to_bronze_continuous(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order topic landed by an always-on stream, stopped once it has caught up."""
    return _land_topic(spark, tables_dir, continuous=True)


def files_to_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files loaded into the Bronze file table, twice: the rerun adds nothing."""
    store = lake(spark)
    for _ in range(2):
        out = landing.land_files_once(store, _landing(spark, tables_dir))
    columns = list(files.BASE_COLUMNS)
    extra = [c for c in out.columns if c not in columns and not c.startswith("_")]
    return out.select(*columns, *extra, *files.LINEAGE_COLUMNS)


def live_hourly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed orders and revenue per hour, kept current from the order topic."""
    store = lake(spark)
    messages = landing.read_topic(spark, path=f"{tables_dir}/order_messages.parquet")
    landing.drain(sales_stream.keep_hourly_sales(messages, store, f"{store.folder}/_checkpoints/sales"))
    return store.read(sales_stream.HOURLY)


def raw_feeds_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All layers in one run from the raw feeds; the daily Gold table."""
    store = lake(spark)
    messages = landing.read_topic(spark, path=f"{tables_dir}/order_messages.parquet")
    rules, limits = read_table(spark, tables_dir, "quality_rules"), read_table(spark, tables_dir, "freshness_slas")
    return layers.run_layers(store, messages, _landing(spark, tables_dir), _responses(spark, tables_dir), rules, limits, _as_of(spark))
