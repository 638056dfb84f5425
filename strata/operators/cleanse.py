"""Bronze-to-Silver cleansing: normalize, validate, quarantine, deduplicate, finalize.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark
built-ins. None of them collects rows, and all of them keep the input's
partitioning until a key-based shuffle is genuinely required (deduplication and
the per-reason counts).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import md5_key, strict_date, strip_spaces
from strata.plans.clock import as_timestamp

# Natural key of an order version and the columns whose change makes a new version.
ORDER_KEY = ("order_id", "user_id")
TRACKED_COLUMNS = ("amount", "status", "order_date")

# Order statuses the pipeline accepts, after trimming and lower-casing.
VALID_STATUSES = ("pending", "completed", "failed", "cancelled")

# Validation reasons, in the order they are tested; the first that applies wins.
REASONS = (
    "missing_order_id",
    "missing_user_id",
    "missing_amount",
    "negative_amount",
    "missing_order_date",
    "unparseable_order_date",
    "invalid_status",
)

# Raw Bronze values kept for quarantine records, before any normalizing.
ORIGINAL_COLUMNS = ("order_id", "user_id", "amount", "order_date", "status", "_bronze_ingestion_time")

# How "most recently ingested" is decided, most significant first. Ties after
# the ingestion time (rows of one micro-batch share it) go to the later offset,
# then partition, then processing time; a null sorts lowest.
LATEST_ORDER = ("_bronze_ingestion_time", "_kafka_offset", "_kafka_partition", "_processing_timestamp")

# Columns of the finalized Silver row, in order.
SILVER_COLUMNS = (
    "order_id",
    "user_id",
    "amount",
    "order_date",
    "order_timestamp",
    "status",
    "order_key",
    "_silver_processing_time",
    "_load_id",
)


def normalize_orders(df: DataFrame) -> DataFrame:
    """Trim and upper-case ids, trim and lower-case status, parse the date strictly.

    ``order_date_raw`` keeps the original date text and ``order_date`` becomes a
    ``DATE`` (null unless the text is exactly ``yyyy-MM-dd`` and a real day).
    ``_original`` keeps the untouched values for quarantine records; Catalyst
    prunes it whenever nothing downstream reads it.
    """
    amount = F.col("amount")
    if dict(df.dtypes).get("amount") != "double":
        amount = F.expr("try_cast(amount AS DOUBLE)")
    original = F.struct(*[F.col(c) for c in ORIGINAL_COLUMNS if c in df.columns])
    return df.withColumns(
        {
            "_original": original,
            "order_id": F.upper(strip_spaces("order_id")),
            "user_id": F.upper(strip_spaces("user_id")),
            "amount": amount,
            "order_date_raw": F.col("order_date"),
            "order_date": strict_date("order_date"),
            "status": F.lower(strip_spaces("status")),
        }
    )


def rejection_reason(statuses: Sequence[str] = VALID_STATUSES) -> Column:
    """The first validation rule a normalized row breaks, or null when it is valid."""
    oid, uid, amount = F.col("order_id"), F.col("user_id"), F.col("amount")
    status = F.col("status")
    return (
        F.when(oid.isNull() | (oid == ""), "missing_order_id")
        .when(uid.isNull(), "missing_user_id")
        .when(amount.isNull(), "missing_amount")
        .when(amount < 0, "negative_amount")
        .when(F.col("order_date_raw").isNull(), "missing_order_date")
        .when(F.col("order_date").isNull(), "unparseable_order_date")
        .when(F.coalesce(~status.isin(*statuses), F.lit(True)), "invalid_status")
    )


def validate_orders(normalized: DataFrame, statuses: Sequence[str] = VALID_STATUSES) -> DataFrame:
    """Label each normalized row with ``reason``: the first rule it breaks, null if valid.

    No row is dropped, so valid plus invalid rows always equal the input.
    """
    return normalized.withColumn("reason", rejection_reason(statuses))


def valid_rows(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNull()).drop("reason")


def invalid_rows(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNotNull())


def quarantine_records(validated: DataFrame, as_of=None) -> DataFrame:
    """Wrap each rejected row as a quarantine record.

    ``original_data`` is the JSON of the raw Bronze values (before normalizing),
    with the reason, a fixed error type, the load id (``unknown`` when absent)
    and the quarantine time.
    """
    return invalid_rows(validated).select(
        F.to_json(F.col("_original"), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"}).alias("original_data"),
        F.col("reason").alias("error_message"),
        F.lit("validation_error").alias("error_type"),
        F.coalesce(F.col("_load_id"), F.lit("unknown")).alias("bronze_load_id"),
        as_timestamp(as_of).alias("quarantine_timestamp"),
    )


def dedup_latest(
    valid: DataFrame,
    keys: Sequence[str] = ORDER_KEY,
    order: Sequence[str] = LATEST_ORDER,
) -> DataFrame:
    """Keep the most recently ingested row per key.

    ``row_number() == 1`` over the key lets Spark insert a partial
    ``WindowGroupLimit`` before the shuffle, so a hot key is cut to one row per
    map task before it crosses the network.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order if c in valid.columns])
    return valid.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank", "_original")


def finalize_orders(deduped: DataFrame, as_of=None, event_time: str = "_bronze_ingestion_time") -> DataFrame:
    """Project deduplicated valid rows to the Silver columns with a hash key.

    ``order_timestamp`` is the ingestion time of the kept row by default; pass
    another column as ``event_time`` when the feed carries a real event time.
    """
    return deduped.select(
        "order_id",
        "user_id",
        "amount",
        "order_date",
        F.col(event_time).alias("order_timestamp"),
        "status",
        md5_key("order_id", "user_id").alias("order_key"),
        as_timestamp(as_of).alias("_silver_processing_time"),
        "_load_id",
    )


def silver_batch(bronze: DataFrame, as_of=None) -> DataFrame:
    """Normalize, validate, deduplicate and finalize raw Bronze rows in one plan."""
    return finalize_orders(dedup_latest(valid_rows(validate_orders(normalize_orders(bronze)))), as_of)


def quarantine_reasons(validated: DataFrame) -> DataFrame:
    """Rejected rows per reason (partial aggregation before the shuffle)."""
    return (
        invalid_rows(validated)
        .groupBy(F.col("reason").alias("error_message"))
        .agg(F.count(F.lit(1)).alias("rejected"))
    )


def load_outcomes(validated: DataFrame) -> DataFrame:
    """Per source and ingestion day: rows received, passed and quarantined."""
    bad = F.col("reason").isNotNull()
    return validated.groupBy("_source_system", "_bronze_ingestion_date").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(~bad).alias("valid"),
        F.count_if(bad).alias("quarantined"),
    )


def replayed_quarantine(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows that today's rules accept, with the rule and time of their last rejection.

    Rows are read back from their JSON text and judged anew; why they were rejected has no
    influence. Records with one text are one row that was judged several times. Text
    that is no JSON object never passes.
    """
    # The latest record, and of several the alphabetically first message.
    last = F.min(F.struct(-F.unix_micros("quarantine_timestamp"), "error_message", "quarantine_timestamp")).alias("_last")
    rows = quarantine.groupBy("original_data").agg(last).withColumn("_row", F.try_parse_json("original_data"))
    member = {c: F.try_variant_get("_row", f"$.{c}", "double" if c == "amount" else "string") for c in ORIGINAL_COLUMNS}
    raw = rows.filter(F.schema_of_variant("_row").startswith("OBJECT")).select("_last", *[v.alias(c) for c, v in member.items()])
    return valid_rows(validate_orders(normalize_orders(raw))).select(
        "order_id", "user_id", "amount", "order_date", "status",
        F.col("_bronze_ingestion_time").try_cast("timestamp").alias("ingested_at"),
        F.col("_last.error_message").alias("rejected_by"), F.col("_last.quarantine_timestamp").alias("rejected_at"),
    )
