"""Checks of one layer or report against another: lost orders, and why revenue changed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import money_sum, round_money
from strata.operators import cleanse, history
from strata.operators.marks import SOURCE_SYSTEMS, read_marks, up_to_mark
from strata.plans.clock import as_timestamp


def silver_gaps(bronze: DataFrame, versions: DataFrame, marks: DataFrame, systems: Mapping[str, str] = SOURCE_SYSTEMS) -> DataFrame:
    """Orders that Silver lacks or shows with other values than the Bronze rows loaded so far.

    Bronze counts up to each source's mark; of an order's rows the latest valid one. Silver
    counts with its current version. Orders that only Silver has are no problem.
    """
    known = read_marks(marks)
    due = F.lit(False)
    for table, system in systems.items():
        due |= up_to_mark(system, known.get(table))
    latest = cleanse.dedup_latest(cleanse.valid_rows(cleanse.validate_orders(cleanse.normalize_orders(bronze.filter(due)))))
    keys, values = cleanse.ORDER_KEY, cleanse.TRACKED_COLUMNS
    current = history.current_rows(versions).groupBy(*keys).agg(
        F.max(F.struct("valid_from", "_silver_processing_time", F.struct(*values).alias("values"))).alias("silver")
    )
    expected, stored = F.struct(*values), F.col("silver.values")
    problem = F.when(F.col("silver").isNull(), "missing").when(~stored.eqNullSafe(expected), "differs")
    return (
        latest.join(current, list(keys), "left")
        .withColumn("problem", problem)
        .filter("problem IS NOT NULL")
        .select(
            *keys, "problem", F.col("_bronze_ingestion_time").alias("ingested_at"),
            *[c.alias(f"{side}_{v}") for v in values for side, c in (("bronze", F.col(v)), ("silver", stored[v]))],
        )
    )


def revenue_restatement(versions: DataFrame, t1, t2) -> DataFrame:
    """Per order date, the completed revenue reported at ``t1`` and at ``t2``, and where the difference comes from.

    Orders without any version at ``t1`` are new; everything else is a correction. An order
    whose date was corrected lowers one date and raises another.
    """
    before, after = (
        (F.col("valid_from") <= as_timestamp(t)) & F.coalesce(as_timestamp(t) < F.col("valid_to"), F.lit(True)) for t in (t1, t2)
    )
    known = F.max("_before").over(Window.partitionBy(*cleanse.ORDER_KEY))
    rows = versions.withColumns({"_before": before, "_after": after}).filter("_before OR _after").withColumn("_known", known)

    def revenue(condition: str):
        return F.coalesce(money_sum(F.when(F.expr(f"status = 'completed' AND {condition}"), F.col("amount"))), F.lit(0.0))

    sums = rows.groupBy("order_date").agg(
        revenue("_before").alias("revenue_before"),
        revenue("_after").alias("revenue_after"),
        revenue("_after AND NOT _known").alias("from_new_orders"),
    )
    corrections = F.col("revenue_after") - F.col("revenue_before") - F.col("from_new_orders")
    return sums.select(
        "order_date", *[round_money(c).alias(c) for c in ("revenue_before", "revenue_after", "from_new_orders")],
        round_money(corrections).alias("from_corrections"),
    )
