"""The physical plans keep the properties that matter at scale."""

import contextlib
import io

from compare import data_dir

from strata.plans import jobs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_latest_row_is_cut_before_the_shuffle(spark, data_root):
    plan = _plan(jobs.dedup_latest(spark, data_dir("sf0.001")))
    assert "Partial" in plan and "WindowGroupLimit" in plan


def test_customer_rank_never_uses_a_single_partition(spark, data_root):
    plan = _plan(jobs.customer_rank(spark, data_dir("sf0.001")))
    assert "SinglePartition" not in plan


def test_merge_is_join_free(spark, data_root):
    plan = _plan(jobs.scd2_merge(spark, data_dir("sf0.001")))
    assert "Join" not in plan


def test_scans_are_pruned_and_filtered(spark, data_root):
    daily = _plan(jobs.daily_orders(spark, data_dir("sf0.001")))
    assert "order_key" not in daily.split("ReadSchema:")[1].split("\n")[0]
    assert "is_current" in daily.split("PushedFilters:")[1].split("\n")[0]
    inc = _plan(jobs.incremental_read(spark, data_dir("sf0.001")))
    assert "GreaterThan(_bronze_ingestion_time" in inc


def test_calendar_join_is_a_broadcast(spark, data_root):
    plan = _plan(jobs.daily_calendar(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
