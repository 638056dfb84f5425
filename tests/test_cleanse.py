"""Normalizing, validating, quarantining, deduplicating and finalizing raw orders."""

import hashlib
import json
import math

from helpers import bronze, bronze_row

from strata.operators import cleanse

def _validated(spark, rows):
    return cleanse.validate_orders(cleanse.normalize_orders(bronze(spark, rows)))


# One made-up row for each rule that a row can break, by the reason expected.
BROKEN = {
    "missing_order_id": bronze_row("   ", "C-7", 12.0, "2025-02-01", "pending", offset=10),
    "missing_user_id": bronze_row("K-2", None, 8.4, "2025-02-01", "failed", offset=11),
    "negative_amount": bronze_row("K-3", "C-7", -0.01, "2025-02-02", "completed", offset=12),
    "missing_order_date": bronze_row("K-4", "C-8", 3.0, None, "completed", offset=13),
    "unparseable_order_date": bronze_row("K-5", "C-8", 3.0, "2025-02-30", "completed", offset=14),
    "invalid_status": bronze_row("K-6", "C-9", 3.0, "2025-02-03", "lost", offset=15),
}
SOUND = [bronze_row(f"K-{i}", "C-1", float(i), "2025-02-04", s, offset=i) for i, s in enumerate(["pending", "FAILED ", "completed"], 20)]


def test_every_rule_names_its_reason(spark):
    got = {r["_kafka_offset"]: r["reason"] for r in _validated(spark, [*BROKEN.values(), *SOUND]).collect()}
    assert [got[10 + i] for i in range(6)] == list(BROKEN)
    assert [got[20 + i] for i in range(3)] == [None] * 3


def test_normalizing_trims_spaces_only_and_recases(spark):
    rows = [
        bronze_row("\tord-1 ", " usr-1", 1.0, "2026-09-06", " PENDING ", offset=1),
        bronze_row("ord-2", "usr-2", 1.0, " 2026-09-06", "Failed", offset=2),
    ]
    got = {r["order_date_raw"]: r for r in cleanse.normalize_orders(bronze(spark, rows)).collect()}
    assert got["2026-09-06"]["order_id"] == "\tORD-1"
    assert got["2026-09-06"]["user_id"] == "USR-1"
    assert got["2026-09-06"]["status"] == "pending"
    assert got[" 2026-09-06"]["order_date"] is None


def test_dates_parse_strictly(spark):
    texts = ["2026-09-06", "2026-9-6", "2026-02-30", "2026-09-06 10:00", "", "09/06/2026", "2026-09-06T00:00"]
    rows = [bronze_row(f"O{i}", "U", 1.0, t, "pending", offset=i) for i, t in enumerate(texts)]
    got = {r["order_date_raw"]: r["order_date"] for r in cleanse.normalize_orders(bronze(spark, rows)).collect()}
    assert str(got["2026-09-06"]) == "2026-09-06"
    assert all(v is None for k, v in got.items() if k != "2026-09-06")


def test_first_broken_rule_wins_and_edge_values(spark):
    rows = [
        bronze_row(None, None, None, None, None, offset=1),
        bronze_row("  ", "U", 1.0, "2026-09-06", "pending", offset=2),
        bronze_row("A", "", 1.0, "2026-09-06", "pending", offset=3),
        bronze_row("B", "U", float("nan"), "2026-09-06", "pending", offset=4),
        bronze_row("C", "U", 0.0, "2026-09-06", "pending", offset=5),
        bronze_row("D", "U", 1.0, None, "pending", offset=6),
        bronze_row("E", "U", 1.0, "2026-09-06", None, offset=7),
        bronze_row("F", "U", -1.0, "bad", "bad", offset=8),
    ]
    got = {r["_kafka_offset"]: r["reason"] for r in _validated(spark, rows).collect()}
    assert got == {
        1: "missing_order_id",
        2: "missing_order_id",
        3: None,
        4: None,
        5: None,
        6: "missing_order_date",
        7: "invalid_status",
        8: "negative_amount",
    }


def test_valid_plus_invalid_equals_input(spark):
    v = _validated(spark, [*BROKEN.values(), *SOUND] * 2)
    assert cleanse.valid_rows(v).count() + cleanse.invalid_rows(v).count() == 18


def test_quarantine_keeps_raw_values(spark):
    q = cleanse.quarantine_records(_validated(spark, [BROKEN["missing_user_id"], BROKEN["negative_amount"]]), "2026-10-01 00:00:00").collect()
    by_reason = {r["error_message"]: r for r in q}
    raw = json.loads(by_reason["missing_user_id"]["original_data"])
    assert raw["order_id"] == "K-2" and not raw.get("user_id") and raw["amount"] == 8.4
    assert by_reason["negative_amount"]["error_type"] == "validation_error"
    assert by_reason["negative_amount"]["bronze_load_id"] == "batch-a"


def test_quarantine_without_load_id_says_unknown(spark):
    row = bronze_row("X", None, 1.0, "2026-09-06", "pending", load_id=None)
    q = cleanse.quarantine_records(_validated(spark, [row])).collect()
    assert q[0]["bronze_load_id"] == "unknown"


def test_dedup_keeps_latest_and_breaks_ties(spark):
    rows = [
        bronze_row("A", "U", 1.0, "2026-09-06", "pending", at="2026-09-06 10:00:00", offset=5),
        bronze_row("A", "U", 2.0, "2026-09-06", "pending", at="2026-09-06 12:00:00", offset=1),
        bronze_row("B", "U", 3.0, "2026-09-06", "pending", at="2026-09-06 12:00:00", offset=None),
        bronze_row("B", "U", 4.0, "2026-09-06", "pending", at="2026-09-06 12:00:00", offset=7),
        bronze_row("C", "U", 5.0, "2026-09-06", "pending", partition=1, offset=3),
        bronze_row("C", "U", 6.0, "2026-09-06", "pending", partition=2, offset=3),
        bronze_row("A", "V", 7.0, "2026-09-06", "pending"),
        bronze_row("A", "U", 9.0, "2026-09-06", "refunded", at="2026-09-07 00:00:00", offset=9),
    ]
    d = cleanse.dedup_latest(cleanse.valid_rows(_validated(spark, rows)))
    got = {(r["order_id"], r["user_id"]): r["amount"] for r in d.collect()}
    assert got == {("A", "U"): 2.0, ("B", "U"): 4.0, ("C", "U"): 6.0, ("A", "V"): 7.0}


def test_finalize_hashes_the_key(spark):
    rows = [bronze_row(" ord-9 ", "usr-9", 1.0, "2026-09-06", "completed", offset=1)]
    out = cleanse.silver_batch(bronze(spark, rows), "2026-10-01 00:00:00").collect()[0]
    assert out["order_key"] == hashlib.md5(b"ORD-9|USR-9").hexdigest()
    assert list(out.asDict()) == list(cleanse.SILVER_COLUMNS)
    assert str(out["order_timestamp"]) == "2025-03-11 08:15:00"


def test_counts_per_reason_and_per_day(spark):
    v = _validated(spark, [*BROKEN.values(), BROKEN["negative_amount"], *SOUND])
    reasons = {r["error_message"]: r["rejected"] for r in cleanse.quarantine_reasons(v).collect()}
    assert reasons == {reason: 1 + (reason == "negative_amount") for reason in BROKEN}
    out = cleanse.load_outcomes(v).collect()[0]
    assert (out["received"], out["valid"], out["quarantined"]) == (10, 3, 7)
    assert not math.isnan(out["received"])


def test_quarantined_rows_are_judged_by_todays_rules(spark):
    # Made-up records: the old reason does not count, a repeated text is one row, and broken text never passes.
    good = '{"order_id": " a1 ", "user_id": "u", "amount": 0, "order_date": "2026-09-01", "status": "Pending", "_bronze_ingestion_time": "2026-09-01T10:00:00.123456Z"}'
    nan = '{"order_id": "A2", "user_id": "U", "amount": "NaN", "order_date": "2026-09-01", "status": "failed"}'
    rows = [(good, "b", 1), (good, "c", 2), (good, "a", 2), (nan, "x", 1), (good[:-9], "a", 1), (f"[{good}]", "a", 1), ('{"order_id": "A3"}', "a", 1), ("", "a", 1)]
    records = spark.createDataFrame(rows, "original_data string, error_message string, day int").selectExpr(
        "original_data", "error_message", "timestamp_seconds(86400 * day) AS quarantine_timestamp"
    )
    got = {r["order_id"]: r for r in cleanse.replayed_quarantine(records).collect()}
    assert got.keys() == {"A1", "A2"}
    first = got["A1"]
    assert (first["amount"], first["status"], first["rejected_by"], first["rejected_at"].day) == (0.0, "pending", "a", 3)
    assert first["ingested_at"].microsecond == 123456 and got["A2"]["amount"] != got["A2"]["amount"]
