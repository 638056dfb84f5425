"""Small builders for hand-made test rows."""

import datetime as dt

BRONZE_SCHEMA = (
    "order_id string, user_id string, amount double, order_date string, status string, "
    "_bronze_ingestion_time timestamp, _kafka_partition int, _kafka_offset bigint, "
    "_processing_timestamp timestamp, _source_system string, _load_id string, _bronze_ingestion_date date"
)

HISTORY_SCHEMA = (
    "order_id string, user_id string, amount double, order_date date, order_timestamp timestamp, "
    "status string, order_key string, valid_from timestamp, valid_to timestamp, is_current boolean, "
    "_silver_processing_time timestamp, _load_id string"
)


def ts(text):
    return dt.datetime.fromisoformat(text)


def bronze_row(order_id, user_id, amount, order_date, status, at="2025-03-11 08:15:00",
               partition=0, offset=None, load_id="batch-a", system="kafka"):
    t = ts(at)
    return (order_id, user_id, amount, order_date, status, t, partition, offset, t, system, load_id, t.date())


def bronze(spark, rows):
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def version(order_id, user_id, amount, order_date, status, valid_from, valid_to=None, current=True, load_id=None):
    vf = ts(valid_from)
    vt = ts(valid_to) if valid_to else None
    d = dt.date.fromisoformat(order_date) if order_date else None
    return (order_id, user_id, amount, d, vf, status, f"{order_id}|{user_id}", vf, vt, current, vf, load_id)


def history(spark, rows):
    return spark.createDataFrame(rows, HISTORY_SCHEMA)
