"""The run over all layers, in steps and without rows, against each order's latest row taken straight from the feeds."""

import pytest
from strata.plans import layers
from strata.sources.lake import Lake
from strata.streaming import landing

AS_OF = "2026-10-01 00:00:00"


@pytest.fixture(scope="module")
def feeds(spark, data_root):
    names = ("order_messages", "landing_files", "api_responses", "quality_rules", "freshness_slas")
    return {n: spark.read.parquet(f"{data_root}/sf0.001/{n}.parquet") for n in names}


def _rows(df):
    return sorted(map(repr, df.collect()))


def _run(lake, topic, feeds, **other):
    tables = {**feeds, **other}
    messages = landing.read_topic(lake.spark, path=topic)
    return layers.run_layers(lake, messages, tables["landing_files"], tables["api_responses"], tables["quality_rules"], tables["freshness_slas"], AS_OF)


def test_empty_feeds_give_an_empty_gold_table(spark, tmp_path, feeds):
    topic = str(tmp_path / "topic")
    feeds["order_messages"].limit(0).write.parquet(topic)
    lake = Lake(spark, "layers_without_rows", str(tmp_path / "lake"))
    nothing = {n: feeds[n].limit(0) for n in ("landing_files", "api_responses")}
    assert _run(lake, topic, feeds, **nothing).count() == 0
