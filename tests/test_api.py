"""REST responses: outcomes, envelopes, landing and the executor-side poller."""

import datetime as dt
import json

from strata.sources import api

T0 = dt.datetime(2026, 9, 1, 12, 0, 0, 123456)


def _responses(spark, rows):
    full = []
    for i, (req, method, auth, attempt, status, ctype, body) in enumerate(rows):
        full.append((i + 1, req, "orders", "http://example.invalid/orders", method, auth, attempt, T0, status,
                     ctype, body, 10))
    return spark.createDataFrame(full, api.RESPONSE_SCHEMA)


# Made-up response log: one request per outcome kind, plus a retried success.
LOG = [
    (1, "GET", None, 1, 200, "application/json", '[{"order_id": "A", "amount": 1}, {"order_id": "B", "amount": "2"}]'),
    (2, "GET", None, 1, 200, "application/json; charset=utf-8", '{"data": [{"order_id": "C", "currency": "EUR"}], "page": 1}'),
    (3, "POST", None, 1, 200, "application/json", '{"data": {"order_id": "D", "customer": {"tier": "gold"}}}'),
    (4, "GET", None, 1, 200, "application/json", '{"order_id": "E"}'),
    (5, "GET", None, 1, 200, "application/json", "[]"),
    (6, "GET", None, 1, 200, "application/json", '{"data": null}'),
    (7, "GET", None, 1, 200, "text/html", "<html>login</html>"),
    (8, "GET", None, 1, 200, "application/json", '{"data": [1, '),
    (9, "GET", None, 1, 503, "application/json", "{}"),
    (10, "GET", None, 1, None, None, None),
    (11, "PATCH", None, 0, None, None, None),
    (12, "GET", "Bearer ${API_KEY}", 0, None, None, None),
    (13, "GET", None, 1, 429, "application/json", "{}"),
    (13, "GET", None, 2, 200, "application/json", '[{"order_id": "F"}]'),
]


def test_outcomes(spark):
    got = {r["request_id"]: r for r in api.request_outcomes(_responses(spark, LOG)).collect()}
    kinds = {k: v["outcome"] for k, v in got.items()}
    assert kinds == {
        1: "success", 2: "success", 3: "success", 4: "success", 5: "success", 6: "null_data", 7: "not_json",
        8: "invalid_json", 9: "http_error", 10: "timeout", 11: "unsupported_method", 12: "unexpanded_credential",
        13: "success",
    }
    assert got[5]["order_rows"] == 0 and got[1]["order_rows"] == 2 and got[6]["order_rows"] is None
    assert got[13]["attempts"] == 2 and got[13]["final_status"] == 200 and got[11]["attempts"] == 0


def test_unwrap_and_land(spark, tmp_path):
    ok = api.request_outcomes(_responses(spark, LOG)).filter("outcome = 'success'")
    rows = {r["order_id"]: r for r in api.unwrap_bodies(ok.select("response_id", "body")).collect()}
    assert set(rows) == {"A", "B", "C", "D", "E", "F"}
    assert rows["A"]["amount"] == 1.0 and rows["B"]["amount"] is None and rows["B"]["element_index"] == 1
    assert json.loads(rows["C"]["_rescued_data"]) == {"currency": "EUR"}
    assert json.loads(rows["D"]["_rescued_data"]) == {"customer": {"tier": "gold"}}
    landed = api.land_api_responses(_responses(spark, LOG), str(tmp_path / "api"), raise_on_failure=False)
    first = landed.filter("order_id = 'A'").collect()[0]
    assert first["_api_ingestion_timestamp"] == "2026-09-01T12:00:00.123456+00:00"
    assert first["_load_id"] == "api_2026-09-01T12:00:00.123456+00:00" and first["_source_system"] == "api"


def test_landing_fails_after_writing_everything(spark, tmp_path):
    import pytest

    with pytest.raises(api.ApiIngestionFailed):
        api.land_api_responses(_responses(spark, LOG), str(tmp_path / "api"))
    assert spark.read.parquet(str(tmp_path / "api")).count() == 6


def test_evolving_append_adds_columns(spark, tmp_path):
    out = api.append_evolving(_responses(spark, LOG), str(tmp_path / "evolving"))
    assert {"currency", "customer"} <= set(out.columns)
    got = {r["order_id"]: r for r in out.collect()}
    assert got["C"]["currency"] == "EUR" and got["A"]["currency"] is None
    assert json.loads(got["D"]["customer"]) == {"tier": "gold"}
    assert out.count() == 6


def test_poller_retries_and_refuses(spark):
    requests = api.recorded_requests(_responses(spark, LOG))
    polled = api.poll_endpoints(requests, api.replay_transport, sleep=api.no_sleep).collect()
    by_req = {}
    for r in polled:
        by_req.setdefault(r["request_id"], []).append(r)
    assert [r["status_code"] for r in sorted(by_req[13], key=lambda r: r["attempt"])] == [429, 200]
    assert by_req[11][0]["attempt"] == 0 and by_req[12][0]["attempt"] == 0
    assert len(by_req[9]) == 1


def test_final_response_per_request(spark):
    requests = api.recorded_requests(_responses(spark, LOG))
    final = {r["request_id"]: r for r in api.final_responses(
        api.poll_endpoints(requests, api.replay_transport, sleep=api.no_sleep)).collect()}
    assert len(final) == 13
    assert final[13]["status_code"] == 200 and final[13]["attempts"] == 2
    assert final[11]["attempt"] == 0 and final[11]["attempts"] == 0


def _counting(folder, answer):
    """A transport that leaves one file per call and always gives the same answer."""

    def make():
        import uuid

        def send(req):
            open(f"{folder}/{uuid.uuid4().hex}", "w").close()
            return answer

        return send

    return make


def test_landing_polled_requests_sends_each_once(spark, tmp_path):
    import os

    import pytest

    calls = tmp_path / "calls"
    calls.mkdir()
    requests = spark.createDataFrame([(1, "orders", "http://example.invalid", "POST", None)],
                                     "request_id long, endpoint string, url string, method string, auth_header string")
    polled = api.poll_endpoints(requests, _counting(str(calls), (404, "application/json", "{}")), sleep=api.no_sleep)
    with pytest.raises(api.ApiIngestionFailed):
        api.land_api_responses(polled, str(tmp_path / "failed"))
    assert len(os.listdir(calls)) == 1
    # Without an answer a request is tried again.
    silent = api.poll_endpoints(requests, _counting(str(calls), (None, None, None)), sleep=api.no_sleep)
    assert [r["attempt"] for r in silent.collect()] == [1, 2, 3, 4]


def test_an_address_without_scheme_is_a_request_without_answer():
    assert api.urllib_transport()({"url": "example.invalid/orders", "method": "GET"}) == (None, None, None)


def test_landing_only_empty_answers(spark, tmp_path):
    empty = _responses(spark, [(1, "GET", None, 1, 200, "application/json", "[]")])
    assert api.land_api_responses(empty, str(tmp_path / "api")).count() == 0


def test_evolving_append_keeps_members_of_any_type(spark, tmp_path):
    # Made-up elements whose members are flags, lists, or numbers in one order and text in another.
    body = '[{"order_id": "A", "gift": true, "size": 4, "tags": ["x"]}, {"order_id": "B", "gift": null, "size": "XL"}]'
    out = api.append_evolving(_responses(spark, [(1, "GET", None, 1, 200, "application/json", body)]), str(tmp_path / "e"))
    got = {r["order_id"]: r for r in out.collect()}
    assert (got["A"]["gift"], got["A"]["size"], got["A"]["tags"]) == ("true", "4", '["x"]')
    assert (got["B"]["gift"], got["B"]["size"], got["B"]["tags"]) == (None, "XL", None)
