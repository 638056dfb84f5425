"""Reports without a SQL statement, checked against plain Python over the sample tables."""

import csv
import io
import json
import re

import pytest
from compare import data_dir, normalized

from strata.plans import jobs

FOLDERS = ["sf0.001", "odd"]
MEMBERS = ("order_id", "user_id", "amount", "order_date", "status")


def _json(text):
    try:
        return True, json.loads(text)
    except (TypeError, ValueError):
        return False, None


def _elements(body):
    if isinstance(body, list):
        return body
    if isinstance(body, dict):
        data = body.get("data")
        if isinstance(data, list):
            return data
        if isinstance(data, dict):
            return [data]
        return [body]
    return []


def _outcome(last):
    if "${" in (last["auth_header"] or ""):
        return "unexpanded_credential"
    if (last["method"] or "").upper() not in ("GET", "POST"):
        return "unsupported_method"
    if last["status_code"] is None:
        return "timeout"
    if last["status_code"] >= 400:
        return "http_error"
    if "application/json" not in (last["content_type"] or "").lower():
        return "not_json"
    ok, body = _json(last["body"])
    if not ok:
        return "invalid_json"
    if isinstance(body, dict) and "data" in body and body["data"] is None:
        return "null_data"
    return "success"


def _requests(spark, folder):
    rows = spark.read.parquet(f"{data_dir(folder)}/api_responses.parquet").collect()
    by_req = {}
    for r in rows:
        by_req.setdefault(r["request_id"], []).append(r)
    return by_req


@pytest.mark.parametrize("folder", FOLDERS)
def test_api_outcomes_and_rows(spark, data_root, folder):
    by_req = _requests(spark, folder)
    expected_outcomes, expected_rows = {}, []
    for req, attempts in by_req.items():
        last = max(attempts, key=lambda a: a["attempt"])
        outcome = _outcome(last)
        elements = _elements(json.loads(last["body"])) if outcome == "success" else []
        expected_outcomes[req] = (
            req, last["endpoint"], last["method"], sum(a["attempt"] >= 1 for a in attempts),
            last["status_code"], outcome, len(elements) if outcome == "success" else None,
        )
        for i, e in enumerate(elements):
            obj = e if isinstance(e, dict) else {}
            vals = []
            for m in MEMBERS:
                v = obj.get(m)
                if m == "amount":
                    vals.append(float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None)
                else:
                    vals.append(v if isinstance(v, str) else None)
            extra = {k: v for k, v in obj.items() if k not in MEMBERS}
            expected_rows.append((last["response_id"], i, *vals, extra or None))
    got = {r["request_id"]: tuple(r) for r in jobs.api_request_outcomes(spark, data_dir(folder)).collect()}
    assert got == expected_outcomes
    unwrapped = []
    for r in jobs.api_unwrap(spark, data_dir(folder)).collect():
        rescued = json.loads(r["_rescued_data"]) if r["_rescued_data"] else None
        unwrapped.append((*tuple(r)[:-1], rescued))
    assert sorted(normalized(unwrapped), key=str) == sorted(normalized(expected_rows), key=str)


_NUMBER = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def _parse_file(content: bytes):
    text = content.decode("utf-8", "replace")
    if text.startswith("﻿"):
        text = text[1:]
    lines = text.split("\n")
    header = lines[0].rstrip("\r").split(",")
    out = []
    for no, raw in enumerate(lines[1:], start=2):
        line = raw.rstrip("\r") if raw.endswith("\r") else raw
        if line == "":
            continue
        fields = next(csv.reader(io.StringIO(line)))
        fields = [f if f != "" else None for f in fields]
        row = {h: (fields[i] if i < len(fields) else None) for i, h in reversed(list(enumerate(header)))}
        rescued = {}
        amount = row.get("amount")
        if amount is not None and not _NUMBER.match(amount):
            rescued["amount"] = amount
            row["amount"] = None
        elif amount is not None:
            row["amount"] = float(amount)
        if len(fields) > len(header):
            rescued["_extra"] = fields[len(header):]
        out.append((no, row, rescued or None))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_landing_file_rescue(spark, data_root, folder):
    files = spark.read.parquet(f"{data_dir(folder)}/landing_files.parquet").collect()
    expected = []
    for f in files:
        for no, _, rescued in _parse_file(bytes(f["content"])):
            if rescued:
                expected.append((f["path"], no, rescued))
    got = [(r["path"], r["line_number"], json.loads(r["_rescued_data"]))
           for r in jobs.file_rescued_data(spark, data_dir(folder)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("folder", FOLDERS)
def test_landing_file_rows(spark, data_root, folder):
    files = spark.read.parquet(f"{data_dir(folder)}/landing_files.parquet").collect()
    cols = ("order_id", "user_id", "amount", "order_date", "status", "channel")
    expected = []
    for f in files:
        for _, row, rescued in _parse_file(bytes(f["content"])):
            expected.append((*[row.get(c) for c in cols], rescued, f["path"]))
    got = []
    for r in jobs.files_to_bronze(spark, data_dir(folder)).collect():
        rescued = json.loads(r["_rescued_data"]) if r["_rescued_data"] else None
        got.append((*[r[c] for c in cols], rescued, r["_file_path"]))
    assert sorted(normalized(got), key=str) == sorted(normalized(expected), key=str)


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_keeps_raw_bronze_values(spark, data_root, folder):
    tables = data_dir(folder)
    validated = jobs.validate_orders(spark, tables).filter("reason IS NOT NULL")
    expected = sorted(normalized([(r["reason"],) for r in validated.collect()]))
    rows = jobs.quarantine_orders(spark, tables).collect()
    assert sorted(normalized([(r["error_message"],) for r in rows])) == expected
    bronze = spark.read.parquet(f"{tables}/bronze_orders.parquet").collect()
    raw = {(b["order_id"], b["user_id"], b["order_date"], b["status"]) for b in bronze}
    for r in rows:
        data = json.loads(r["original_data"])
        assert (data.get("order_id"), data.get("user_id"), data.get("order_date"), data.get("status")) in raw
        assert r["error_type"] == "validation_error" and r["bronze_load_id"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_published_records_round_trip(spark, data_root, folder):
    tables = data_dir(folder)
    bronze = spark.read.parquet(f"{tables}/bronze_orders.parquet").filter("_source_system = 'kafka'").collect()
    expected = []
    for b in bronze:
        expected.append((b["order_id"], b["user_id"], b["amount"], b["order_date"], b["status"],
                         b["_ingested_at"] or "2026-10-01T00:00:00+00:00"))
    got = []
    for r in jobs.order_publish(spark, tables).collect():
        assert r["topic"] == "order-stream"
        obj = json.loads(bytes(r["value"]).decode("utf-8"))
        amount = obj["amount"]
        got.append((obj["order_id"], obj["user_id"], amount if amount is None else float(amount),
                    obj["order_date"], obj["status"], obj["_ingested_at"]))
    assert sorted(normalized(got), key=str) == sorted(normalized(expected), key=str)
