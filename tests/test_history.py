"""Type-2 merges, the day-by-day replay, point-in-time views and history audits."""

import datetime as dt
import random
import uuid

from helpers import HISTORY_SCHEMA, bronze, bronze_row, history, ts, version

from strata.operators import audit, cleanse
from strata.operators import history as h
from strata.sources.lake import Lake
from strata.streaming import silver_stream

EFF = "2026-10-01 00:00:00"


def _batch(spark, rows):
    return cleanse.silver_batch(bronze(spark, rows), EFF)


def _key_rows(df):
    return sorted(
        (r["order_id"], r["user_id"], r["amount"], r["status"], r["is_current"], str(r["valid_from"]), str(r["valid_to"]))
        for r in df.collect()
    )


def test_merge_inserts_closes_and_leaves_equal(spark):
    hist = history(spark, [
        version("A", "U", 1.0, "2026-09-01", "pending", "2026-09-01 00:00:00"),
        version("B", "U", 2.0, "2026-09-01", "pending", "2026-09-01 00:00:00"),
        version("C", "U", 3.0, "2026-09-01", "pending", "2026-09-01 00:00:00"),
        version("N", None, 3.0, "2026-09-01", "pending", "2026-09-01 00:00:00"),
    ])
    batch = _batch(spark, [
        bronze_row("A", "U", 1.0, "2026-09-01", "completed", offset=1),
        bronze_row("B", "U", 2.0, "2026-09-01", "pending", offset=2),
        bronze_row("D", "U", 4.0, "2026-09-01", "pending", offset=3),
    ])
    merged = h.scd2_merge(hist, batch, EFF)
    rows = _key_rows(merged)
    assert ("A", "U", 1.0, "pending", False, "2026-09-01 00:00:00", "2026-10-01 00:00:00") in rows
    assert ("A", "U", 1.0, "completed", True, "2026-10-01 00:00:00", "None") in rows
    assert ("B", "U", 2.0, "pending", True, "2026-09-01 00:00:00", "None") in rows
    assert ("C", "U", 3.0, "pending", True, "2026-09-01 00:00:00", "None") in rows
    assert ("D", "U", 4.0, "pending", True, "2026-10-01 00:00:00", "None") in rows
    assert ("N", None, 3.0, "pending", True, "2026-09-01 00:00:00", "None") in rows
    assert len(rows) == 6
    replay = h.scd2_merge(merged, batch, EFF)
    assert _key_rows(replay) == rows


def test_merge_detects_change_to_null_and_closes_every_current(spark):
    hist = history(spark, [
        version("A", "U", 1.0, "2026-09-01", "pending", "2026-09-01 00:00:00"),
        version("A", "U", 1.0, "2026-09-01", "failed", "2026-08-01 00:00:00"),
    ])
    batch = spark.createDataFrame(
        [("A", "U", None, dt.date(2026, 9, 1), dt.datetime(2026, 9, 30), "pending", "k", dt.datetime(2026, 10, 1), None)],
        "order_id string, user_id string, amount double, order_date date, order_timestamp timestamp, status string, "
        "order_key string, _silver_processing_time timestamp, _load_id string",
    )
    merged = h.scd2_merge(hist, batch, EFF).collect()
    assert sum(1 for r in merged if r["is_current"]) == 1
    assert [r["amount"] for r in merged if r["is_current"]] == [None]


def _brute_force_replay(spark, rows):
    """Load each ingestion day in order through the merge itself."""
    bronze_df = bronze(spark, rows)
    days = sorted({r[-1] for r in rows})
    hist = spark.createDataFrame([], HISTORY_SCHEMA)
    for d in days:
        eff = dt.datetime.combine(d + dt.timedelta(days=1), dt.time())
        day = bronze_df.filter(bronze_df["_bronze_ingestion_date"] == d)
        hist = h.scd2_merge(hist, cleanse.silver_batch(day, eff), eff)
        hist = spark.createDataFrame(hist.collect(), HISTORY_SCHEMA)
    return hist


def test_replay_matches_loading_day_by_day(spark):
    # Made-up feed: a change and a change back, an unchanged repeat, an invalid
    # newer row, two changes within one day, and a key that appears late.
    rows = [
        bronze_row("A", "U", 1.0, "2026-09-01", "pending", at="2026-09-01 08:00:00", offset=1),
        bronze_row("A", "U", 2.0, "2026-09-01", "pending", at="2026-09-02 08:00:00", offset=2),
        bronze_row("A", "U", 1.0, "2026-09-01", "pending", at="2026-09-03 08:00:00", offset=3),
        bronze_row("B", "U", 5.0, "2026-09-01", "pending", at="2026-09-01 09:00:00", offset=4),
        bronze_row("B", "U", 5.0, "2026-09-01", "pending", at="2026-09-03 09:00:00", offset=5),
        bronze_row("B", "U", -5.0, "2026-09-01", "pending", at="2026-09-04 09:00:00", offset=6),
        bronze_row("C", "U", 7.0, "2026-09-01", "pending", at="2026-09-02 01:00:00", offset=7),
        bronze_row("C", "U", 8.0, "2026-09-01", "failed", at="2026-09-02 02:00:00", offset=8),
        bronze_row("C", "U", 9.0, "2026-09-01", "completed", at="2026-09-02 03:00:00", offset=9),
        bronze_row("D", "V", 1.0, "2026-09-01", "pending", at="2026-09-04 03:00:00", offset=10),
    ]
    expected = _key_rows(_brute_force_replay(spark, rows))
    got = _key_rows(h.replay_daily_loads(bronze(spark, rows)))
    assert got == expected


def test_as_of_is_half_open(spark):
    hist = history(spark, [
        version("A", "U", 1.0, "2026-09-01", "pending", "2026-08-01 00:00:00", "2026-08-10 00:00:00", False),
        version("A", "U", 2.0, "2026-09-01", "pending", "2026-08-10 00:00:00"),
    ])
    got = h.history_as_of(hist, "2026-08-10 00:00:00").collect()
    assert [r["amount"] for r in got] == [2.0]


def test_integrity_problems(spark):
    hist = history(spark, [
        version("A", "U", 1.0, "2026-09-01", "pending", "2026-08-01 00:00:00"),
        version("A", "U", 1.0, "2026-09-01", "pending", "2026-08-05 00:00:00"),
        version("B", "U", 1.0, "2026-09-01", "pending", "2026-08-01 00:00:00", "2026-08-02 00:00:00", False),
        version("B", "U", 1.0, "2026-09-01", "pending", "2026-08-03 00:00:00"),
        version("C", "U", 1.0, "2026-09-01", "pending", "2026-08-01 00:00:00", "2026-08-02 00:00:00", True),
        version("D", "U", 1.0, "2026-09-01", "pending", "2026-08-01 00:00:00", "2026-08-02 00:00:00", False),
        version("D", "U", 1.0, "2026-09-01", "pending", "2026-08-02 00:00:00"),
    ])
    got = sorted((r["order_id"], r["problem"], r["versions"]) for r in h.history_integrity(hist).collect())
    assert got == [
        ("A", "overlap", 2), ("A", "several_current", 2), ("B", "gap", 2), ("C", "flag_mismatch", 1),
    ]


def test_changes_and_transitions(spark):
    hist = history(spark, [
        version("A", "U", 1.0, "2026-09-01", "pending", "2026-08-01 00:00:00", "2026-08-12 00:00:00", False),
        version("A", "U", 2.0, "2026-09-01", "completed", "2026-08-12 00:00:00"),
        version("B", "U", 3.0, "2026-09-01", "pending", "2026-08-13 00:00:00"),
    ])
    changes = {r["order_id"]: r for r in h.history_changes_between(hist, "2026-08-10", "2026-08-15").collect()}
    assert changes["A"]["change"] == "update" and changes["A"]["old_amount"] == 1.0
    assert changes["B"]["change"] == "insert" and changes["B"]["old_status"] is None
    t = h.status_transitions(hist).collect()
    assert [(r["from_status"], r["to_status"], r["transitions"], r["keys"]) for r in t] == [
        ("pending", "completed", 1, 1)
    ]


def test_order_id_conflicts(spark):
    hist = history(spark, [
        version("A", "U", 1.0, "2026-09-01", "pending", "2026-08-01 00:00:00"),
        version("A", "V", 1.0, "2026-09-01", "pending", "2026-08-01 00:00:00"),
        version("A", None, 1.0, "2026-09-01", "pending", "2026-08-01 00:00:00"),
        version("B", "U", 1.0, "2026-09-01", "pending", "2026-08-01 00:00:00"),
    ])
    got = h.order_id_conflicts(h.current_rows(hist)).collect()
    assert [(r["order_id"], r["users"], r["rows"], r["user_ids"]) for r in got] == [("A", 3, 3, ["U", "V"])]


def test_merge_outcomes_classify_batch_keys(spark):
    hist = history(spark, [
        version("A", "U", 1.0, "2026-09-01", "pending", "2026-09-01 00:00:00"),
        version("B", "U", 2.0, "2026-09-01", "pending", "2026-09-01 00:00:00"),
    ])
    batch = _batch(spark, [
        bronze_row("A", "U", 1.0, "2026-09-01", "failed", offset=1),
        bronze_row("B", "U", 2.0, "2026-09-01", "pending", offset=2),
        bronze_row("C", "U", 3.0, "2026-09-01", "pending", offset=3),
    ])
    got = {r["order_id"]: r["outcome"] for r in h.merge_outcomes(hist, batch).collect()}
    assert got == {"A": "changed", "B": "unchanged", "C": "new"}


def _values(df):
    return sorted(str(tuple(r)) for r in df.collect())


def test_late_loads_give_one_history_in_any_order(spark, tmp_path):
    rng = random.Random(7)
    rows = [
        bronze_row(f"O{rng.randrange(6)}", "U", float(rng.randrange(3)), "2026-09-01", rng.choice(["pending", "completed"]),
                   at=f"2026-09-{rng.randrange(1, 20):02d} 10:00:00", offset=i)
        for i in range(80)
    ]
    versions = history(spark, [version("O1", "U", 5.0, "2026-09-01", "pending", "2026-09-04 10:00:00"), version("X", None, 1.0, None, "failed", "2026-09-04 10:00:00")])
    results = []
    for seed, loads in ((0, 1), (1, 4), (2, 7)):
        random.Random(seed).shuffle(rows)
        lake = Lake(spark, f"late_{uuid.uuid4().hex[:8]}", str(tmp_path / str(seed)))
        silver_stream.begin_states(lake, versions)
        for i in [*range(loads), 0]:  # the first load comes twice
            silver_stream.add_states(lake, bronze(spark, rows[i::loads]), f"load-{i}")
        merged = silver_stream.merged_history(lake)
        assert h.history_integrity(merged).count() == 0
        results.append(_values(merged))
    assert results[0] == results[1] == results[2]


def test_repair_leaves_nothing_to_repair(spark, data_root):
    repaired = h.repaired_history(spark.read.parquet(f"{data_root}/odd/order_versions.parquet"))
    assert h.history_integrity(repaired).count() == 0
    assert _values(h.repaired_history(repaired)) == _values(repaired)


def test_restoring_undoes_later_changes(spark):
    before = [version("A", "U", 1.0, "2026-09-01", "pending", "2026-08-01 00:00:00")]
    batch = cleanse.silver_batch(bronze(spark, [bronze_row("A", "U", 2.0, "2026-09-01", "failed"), bronze_row("B", "U", 3.0, "2026-09-01", "failed")]), "2026-08-20")
    changed = h.scd2_merge(history(spark, before), batch, "2026-08-20")
    assert changed.count() == 3
    assert _values(h.restored_history(changed, "2026-08-10")) == _values(history(spark, before))


def test_lost_and_outdated_orders_are_found(spark):
    rows = [bronze_row(f"O{i}", "U", float(i), "2026-09-01", "pending", at=f"2026-09-0{1 + i} 10:00:00") for i in range(4)]
    marks = spark.createDataFrame([("bronze_orders_kafka", ts("2026-09-03 10:00:00"))], "source_table string, last_processed_time timestamp")
    versions = history(spark, [version("O0", "U", 0.0, "2026-09-01", "pending", "2026-09-02"), version("O1", "U", 9.0, "2026-09-01", "pending", "2026-09-02")])
    gaps = audit.silver_gaps(bronze(spark, rows), versions, marks)
    assert sorted((r.order_id, r.problem) for r in gaps.collect()) == [("O1", "differs"), ("O2", "missing")]
