"""Full Gold refresh: daily, per-customer and hourly marts and the calendar, plus views.

Current history is read once and kept (memory, spilling to disk) for the three
aggregates. Each table is replaced as a whole, rows and schema, once it is written;
when a write fails, all tables keep what they had.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from strata.operators import history, marts
from strata.sources.lake import Lake
from strata.sources.tables import row_counts

GOLD_TABLES = ("gold_orders_daily", "gold_orders_by_user", "gold_orders_hourly", "dim_date")
GOLD_PARTITIONS = {"gold_orders_daily": ["order_date"], "gold_orders_hourly": ["order_date"]}
VIEW_NAMES = ("v_daily_orders", "v_top_customers", "v_hourly_trends")


def refresh_gold(lake: Lake, order_history: DataFrame, as_of=None) -> None:
    """Recompute and replace the Gold tables from current history."""
    # Only the columns the three marts read are kept, which keeps the cache small.
    needed = ["order_date", "user_id", "status", "amount", "order_timestamp"]
    current = history.current_rows(order_history).select(*needed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        refreshed = {
            "gold_orders_daily": marts.daily_orders(current, as_of),
            "gold_orders_by_user": marts.customer_summary(current, as_of),
            "gold_orders_hourly": marts.hourly_orders(current, as_of),
            "dim_date": marts.date_dimension(lake.spark, as_of),
        }
        lake.replace_all(refreshed, GOLD_PARTITIONS)
    finally:
        current.unpersist()


def publish_views(lake: Lake) -> None:
    """Keep the three analytics reports as tables of their own under fixed names (no ordering, no limit).

    Their ranking is computed once here, not by every reader.
    """
    daily = lake.read("gold_orders_daily")
    lake.replace_all(
        {
            "v_daily_orders": marts.daily_calendar(daily, lake.read("dim_date")),
            "v_top_customers": marts.customer_rank(lake.read("gold_orders_by_user")),
            "v_hourly_trends": marts.hourly_trend(lake.read("gold_orders_hourly")),
        }
    )


def table_counts(lake: Lake, names: tuple[str, ...], label: str = "table_name") -> DataFrame:
    return row_counts({n: lake.read(n) for n in names}, label)
