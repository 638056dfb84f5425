"""Gold marts: daily, per-customer and hourly aggregates, the calendar, rankings, trends.

All aggregates are declarative ``groupBy().agg()`` plans, so Spark aggregates
partially on the map side before the shuffle; a hot day or a customer holding a
large share of the rows costs one pre-aggregated row per map task. Money is
summed on exact cents and rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import cents_sum, money_avg, money_sum, round_money, round_ratio, special_sum
from strata.operators.ranking import rank_descending
from strata.plans.clock import as_date, as_timestamp

COMPLETED = "completed"

# Days on either side of the reporting date covered by the calendar.
CALENDAR_SPAN_DAYS = 1825

# Customers whose last order is at most this many days old count as active.
ACTIVE_WITHIN_DAYS = 30


def _completed(c: str):
    return F.when(F.col("status") == COMPLETED, F.col(c))


def daily_orders(current: DataFrame, as_of=None) -> DataFrame:
    """Per order date: status counts, completed revenue, amount stats, distinct customers."""
    return (
        current.groupBy("order_date")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.count_if(F.col("status") == COMPLETED).alias("completed_orders"),
            F.count_if(F.col("status") == "failed").alias("failed_orders"),
            F.coalesce(money_sum(_completed("amount")), F.lit(0.0)).alias("total_revenue"),
            money_avg("amount").alias("avg_order_value"),
            round_money(F.min("amount")).alias("min_order_value"),
            round_money(F.max("amount")).alias("max_order_value"),
            F.count_distinct("user_id").alias("unique_customers"),
        )
        .select(
            "order_date",
            F.date_format("order_date", "yyyyMMdd").alias("order_day_key"),
            "total_orders",
            "completed_orders",
            "failed_orders",
            "total_revenue",
            "avg_order_value",
            "min_order_value",
            "max_order_value",
            "unique_customers",
            as_timestamp(as_of).alias("processing_timestamp"),
        )
    )


def customer_summary(current: DataFrame, as_of=None) -> DataFrame:
    """Per customer: counts, spend, first and last order, lifetime value, cadence, activity."""
    first, last = F.col("first_order_date"), F.col("last_order_date")
    orders = F.col("total_orders")
    return (
        current.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.count_if(F.col("status") == COMPLETED).alias("completed_orders"),
            F.coalesce(money_sum(_completed("amount")), F.lit(0.0)).alias("total_spent"),
            money_avg(_completed("amount")).alias("avg_completed_order_value"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
        .select(
            "user_id",
            "total_orders",
            "completed_orders",
            "total_spent",
            "avg_completed_order_value",
            "first_order_date",
            "last_order_date",
            F.col("total_spent").alias("customer_lifetime_value"),
            round_ratio(F.datediff(last, first), orders - 1).alias("order_frequency_days"),
            (F.datediff(as_date(as_of), last) <= ACTIVE_WITHIN_DAYS).alias("is_active"),
            as_timestamp(as_of).alias("processing_timestamp"),
        )
    )


def hourly_orders(current: DataFrame, as_of=None, ts: str = "order_timestamp") -> DataFrame:
    """Per UTC hour with rows: order count, completed revenue, mean amount (no gap filling)."""
    return (
        current.filter(F.col(ts).isNotNull())
        .groupBy(F.date_trunc("hour", F.col(ts)).alias("hour_timestamp"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.coalesce(money_sum(_completed("amount")), F.lit(0.0)).alias("total_revenue"),
            money_avg("amount").alias("avg_order_value"),
        )
        .select(
            F.to_date("hour_timestamp").alias("order_date"),
            F.hour("hour_timestamp").alias("order_hour"),
            "hour_timestamp",
            "order_count",
            "total_revenue",
            "avg_order_value",
            as_timestamp(as_of).alias("processing_timestamp"),
        )
    )


def date_dimension(spark: SparkSession, as_of=None, span_days: int = CALENDAR_SPAN_DAYS) -> DataFrame:
    """A calendar of ``2 * span_days + 1`` days centred on the reporting date.

    Sunday is day 1 and the weekend is days 1 and 7; the week is the ISO week
    while the year is the calendar year. Rows come from ``spark.range``, so the
    calendar is generated in parallel rather than on the driver.
    """
    day = F.date_add(F.date_sub(as_date(as_of), span_days), F.col("id").cast("int"))
    return _calendar(spark.range(0, 2 * span_days + 1).select(day.alias("full_date")))


def calendar_of(dates: DataFrame) -> DataFrame:
    """The calendar of all days from the first to the last in ``dates`` (order_date)."""
    span = dates.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).filter("first IS NOT NULL")
    return _calendar(span.select(F.explode(F.sequence("first", "last")).alias("full_date")))


def _calendar(days: DataFrame) -> DataFrame:
    return days.select(
        F.date_format("full_date", "yyyyMMdd").alias("date_key"),
        "full_date",
        F.year("full_date").alias("year"),
        F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day"),
        F.dayofweek("full_date").alias("day_of_week"),
        F.quarter("full_date").alias("quarter"),
        F.weekofyear("full_date").alias("week_of_year"),
        F.dayofweek("full_date").isin(1, 7).alias("is_weekend"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.date_format("full_date", "EEEE").alias("day_name"),
    )


def daily_calendar(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Daily facts joined to the calendar (inner: days outside it drop out).

    The calendar's size is fixed by its span, never by the data, so it is
    broadcast and the daily facts are not shuffled.
    """
    cal = calendar.select("date_key", "full_date", "day_name", "is_weekend")
    return daily.join(F.broadcast(cal), daily["order_day_key"] == cal["date_key"], "inner").select(
        "full_date",
        "day_name",
        "is_weekend",
        "total_orders",
        "completed_orders",
        "failed_orders",
        "total_revenue",
        "avg_order_value",
        "unique_customers",
    )


def customer_rank(summary: DataFrame, buckets: int | None = None) -> DataFrame:
    """Rank customers with positive lifetime value, highest first (ties share, gaps follow)."""
    ranked = rank_descending(
        summary.filter(F.col("customer_lifetime_value") > 0).drop("processing_timestamp"),
        "customer_lifetime_value",
        "customer_rank",
        buckets=buckets,
    )
    return ranked.select(
        "user_id",
        "total_orders",
        "completed_orders",
        "total_spent",
        "avg_completed_order_value",
        "first_order_date",
        "last_order_date",
        "customer_lifetime_value",
        "order_frequency_days",
        "is_active",
        F.col("customer_rank").cast("int").alias("customer_rank"),
    )


def top_customers(ranked: DataFrame, limit: int = 100) -> DataFrame:
    """Every customer ranked ``limit`` or better; ties at the limit are all kept."""
    return ranked.filter(F.col("customer_rank") <= limit).select(
        "user_id", "customer_lifetime_value", "total_orders", "customer_rank"
    )


def hourly_trend(hourly: DataFrame) -> DataFrame:
    """Each hour with the previous non-empty hour's count and the percentage change.

    The window spans the whole series, which Spark evaluates in one task; the
    series has one row per hour of the reporting span (under 9,000 a year)
    whatever the data volume, so that task stays small.
    """
    w = Window.orderBy("hour_timestamp")
    prev = F.lag("order_count").over(w)
    return hourly.select(
        "hour_timestamp",
        "order_date",
        "order_hour",
        "order_count",
        "total_revenue",
        "avg_order_value",
        prev.alias("prev_hour_count"),
    ).withColumn(
        "hour_over_hour_change_pct",
        round_ratio((F.col("order_count") - F.col("prev_hour_count")) * 100, F.col("prev_hour_count")),
    )


def late_orders(deduped: DataFrame) -> DataFrame:
    """Deduplicated valid orders by days between order date and ingestion date."""
    lag_days = F.datediff(F.to_date("_bronze_ingestion_time"), F.col("order_date")).cast("int")
    return deduped.groupBy(lag_days.alias("lag_days")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(money_sum(_completed("amount")), F.lit(0.0)).alias("completed_revenue"),
    )


def approx_daily_customers(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct customers per order date from a HyperLogLog++ sketch.

    Sketches merge map-side, so a hot day never shuffles its raw user ids.
    """
    return current.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.approx_count_distinct("user_id", rsd).alias("approx_unique_customers"),
    )


def approx_ingestion_profile(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct raw order ids per source and ingestion day."""
    return bronze.groupBy("_source_system", "_bronze_ingestion_date").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.approx_count_distinct("order_id", rsd).alias("approx_unique_orders"),
    )


def revenue_by_source(deduped: DataFrame) -> DataFrame:
    """Orders and completed revenue per Bronze source and order date.

    Runs on rows deduplicated across all sources, so an order delivered by two
    sources counts once, for the source whose row was kept.
    """
    return deduped.groupBy("_source_system", "order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("status") == COMPLETED).alias("completed_orders"),
        F.coalesce(money_sum(_completed("amount")), F.lit(0.0)).alias("completed_revenue"),
    )


def customer_cohorts(current: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first order, followed month by month.

    Per cohort month and order month: customers with an order that month,
    their orders and completed revenue. Rows are first reduced to one per
    customer and month (map-side combined, so a customer with a large share of
    orders shrinks to a few rows per task) before the per-customer window finds
    each cohort; the window then sees at most one row per month per customer.
    """
    month = F.trunc("order_date", "month")
    per_month = (
        current.filter(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("user_id", month.alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("_orders"),
            cents_sum(_completed("amount")).alias("_cents"),
            special_sum(_completed("amount")).alias("_special"),
        )
    )
    cohort = F.min("order_month").over(Window.partitionBy("user_id"))
    return (
        per_month.withColumn("cohort_month", cohort)
        .groupBy("cohort_month", "order_month")
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            F.sum("_orders").alias("orders"),
            F.sum("_cents").alias("_c"),
            F.sum("_special").alias("_s"),
        )
        .select(
            "cohort_month",
            "order_month",
            F.months_between("order_month", "cohort_month").cast("int").alias("months_since_first"),
            "active_customers",
            F.col("orders").cast("long").alias("orders"),
            F.when(F.col("_s").isNotNull(), F.col("_s") + F.coalesce(F.col("_c"), F.lit(0.0)) / F.lit(100))
            .otherwise(F.coalesce(F.col("_c"), F.lit(0)) / F.lit(100))
            .alias("completed_revenue"),
        )
    )


# An order keeps its customer active on its own date and for this many days after.
ACTIVE_DAYS = 30


def active_customers(current: DataFrame) -> DataFrame:
    """Per order date: customers with an order on it or in the ``ACTIVE_DAYS`` before, new ones, and those back after a break.

    A customer's dates merge into runs of activity, and each run adds one on its first day
    and takes one away after its last, so no customer is counted on every single day.
    """
    days = current.filter("user_id IS NOT NULL AND order_date IS NOT NULL").select("user_id", "order_date").distinct()
    by_day = Window.partitionBy("user_id").orderBy("order_date")
    previous, following = F.lag("order_date").over(by_day), F.lead("order_date").over(by_day)
    visits = days.select("order_date", previous.alias("previous"), following.alias("following")).withColumns(
        {
            "begins": F.coalesce(F.datediff("order_date", "previous") > ACTIVE_DAYS, F.lit(True)),
            "ends": F.coalesce(F.datediff("following", "order_date") > ACTIVE_DAYS, F.lit(True)),
        }
    )
    counts = visits.groupBy("order_date").agg(
        F.count_if("begins").alias("begun"),
        F.count_if(F.col("previous").isNull()).alias("new_customers"),
        F.count_if(F.col("begins") & F.col("previous").isNotNull()).alias("returned_customers"),
    )
    ended = visits.filter("ends").groupBy(F.date_add("order_date", ACTIVE_DAYS + 1).alias("order_date")).agg((-F.count("*")).alias("begun"))
    changes = counts.withColumn("has_orders", F.lit(True)).unionByName(ended, allowMissingColumns=True)
    # One row or two for each day of the feed's time span, whatever the number of orders.
    so_far = F.sum("begun").over(Window.orderBy("order_date")).alias("active_customers")
    return changes.select("order_date", so_far, "new_customers", "returned_customers", "has_orders").filter("has_orders").drop("has_orders")


def pending_times(valid: DataFrame) -> DataFrame:
    """Per week: orders that became pending, how many of them left that status, and how long that took.

    An order becomes pending with its first pending row and is settled by the first later row
    of another status; a row at the very same moment settles nothing.
    """
    at = F.col("_bronze_ingestion_time")
    moments = valid.groupBy("order_id", "user_id", "status", at.alias("at")).agg(F.count("*").alias("rows"))
    since = F.min(F.when(F.col("status") == "pending", F.col("at"))).over(Window.partitionBy("order_id", "user_id"))
    waits = (
        moments.withColumn("since", since)
        .filter("since IS NOT NULL")
        .groupBy("order_id", "user_id", "since")
        .agg(F.min(F.when((F.col("status") != "pending") & (F.col("at") > F.col("since")), F.col("at"))).alias("until"))
        .withColumn("hours", (F.unix_micros("until") - F.unix_micros("since")) / F.lit(3_600_000_000.0))
    )
    week = F.to_date(F.date_trunc("week", "since")).alias("week_start")
    return waits.groupBy(week).agg(
        F.count("*").alias("orders"),
        F.count("until").alias("settled"),
        F.count_if(F.col("until").isNull()).alias("still_pending"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY hours)").alias("median_hours"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY hours)").alias("p95_hours"),
    )
