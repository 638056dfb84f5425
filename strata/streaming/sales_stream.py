"""Hourly sales straight from the order topic, kept current while messages arrive.

An order is sold by its earliest completed message. The stream keeps that message per
order as state, so resends and corrections change nothing, and a late message that
turns out to be the earliest moves the order to its own hour. Only orders whose sale
changed leave the stream; the view ``hourly_sales`` adds them up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.columns import EXACT_BELOW
from strata.operators import cleanse
from strata.sources import kafka
from strata.sources.lake import Lake

SALES, HOURLY = "order_sales", "hourly_sales"
BATCH = "changed_in"

# Money is summed in whole cents, except for amounts so large, or not a number, that they have none.
_HOURLY_SALES = f"""
WITH sold AS (SELECT min(sale) AS sale FROM {{sales}} GROUP BY order_id, user_id)
SELECT date_trunc('HOUR', sale.sold_at) AS hour_start, count(*) AS orders,
    CASE WHEN bool_or(isnan(sale.amount) OR abs(sale.amount) >= {EXACT_BELOW}D) THEN sum(sale.amount)
         ELSE cast(sum(CASE WHEN NOT isnan(sale.amount) AND abs(sale.amount) < {EXACT_BELOW}D
                            THEN cast(round(sale.amount * 100) AS decimal(18, 0)) END) AS double) / 100 END AS revenue
FROM sold GROUP BY 1
"""


def completed_sales(messages: DataFrame) -> DataFrame:
    """Each valid message that says an order is completed, as ``sale``: when, where in the topic, how much."""
    decoded = kafka.decode_messages(messages).filter("decode_error IS NULL")
    valid = cleanse.valid_rows(cleanse.validate_orders(cleanse.normalize_orders(decoded)))
    sale = F.struct(F.col("timestamp").alias("sold_at"), F.col("_kafka_partition").alias("part"), F.col("_kafka_offset").alias("position"), "amount")
    return valid.filter("status = 'completed'").select(*cleanse.ORDER_KEY, sale.alias("sale"))


def keep_hourly_sales(messages: DataFrame, lake: Lake, checkpoint: str, continuous: bool = False, interval: str = "30 seconds") -> StreamingQuery:
    """Start keeping the view ``hourly_sales`` current.

    Each micro-batch writes the orders whose sale changed into a partition of its own, which
    a second attempt replaces. How messages are cut into batches makes no difference.
    """
    if not lake.has(SALES):
        lake.replace(SALES, completed_sales(messages.sparkSession.createDataFrame([], messages.schema)).withColumn(BATCH, F.lit(0).cast("long")), BATCH)
    lake.publish(HOURLY, _HOURLY_SALES.format(sales=lake.named(SALES)))
    earliest = completed_sales(messages).groupBy(*cleanse.ORDER_KEY).agg(F.min("sale").alias("sale"))

    def write(changed: DataFrame, batch_id: int) -> None:
        lake.rewrite(SALES, changed.withColumn(BATCH, F.lit(batch_id).cast("long")), BATCH)

    writer = earliest.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=interval) if continuous else writer.trigger(availableNow=True)
    return writer.start()
