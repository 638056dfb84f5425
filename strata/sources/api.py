"""REST order endpoints: request outcomes, body unwrapping, Bronze landing, live polling.

Responses are rows (one per attempt) of ``response_id, request_id, endpoint,
url, method, auth_header, attempt, requested_at, status_code, content_type,
body, elapsed_ms``. Bodies are parsed into ``VARIANT`` on the JVM, so the
three envelope shapes (a JSON array, a ``data`` envelope, a lone object) are
told apart and exploded without Python.

Live polling runs the HTTP calls inside ``mapInPandas`` on executors, one
partition of requests per task, so concurrency is bounded by the number of
partitions and no response passes through the driver.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.plans.clock import as_timestamp
from strata.session import run_dir

# Methods the poller can send.
SUPPORTED_METHODS = ("GET", "POST")
# Status codes that are retried, as are requests without an answer, with exponential backoff.
RETRY_STATUSES = (429, 500, 502, 503, 504)
MAX_RETRIES = 3
BACKOFF_FACTOR = 1.0
TIMEOUT_SECONDS = 30.0

# Order members read from each element, and which one is a number.
ORDER_MEMBERS = ("order_id", "user_id", "amount", "order_date", "status")
_NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")

RESPONSE_SCHEMA = (
    "response_id bigint, request_id bigint, endpoint string, url string, method string, "
    "auth_header string, attempt int, requested_at timestamp, status_code int, "
    "content_type string, body string, elapsed_ms int"
)


class ApiIngestionFailed(RuntimeError):
    """Raised after landing when at least one request failed."""


def _vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_numeric(t: Column) -> Column:
    return t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL")


def last_attempts(responses: DataFrame) -> DataFrame:
    """One row per request: its attempt count and the row of its highest attempt."""
    last = F.max(
        F.struct(
            "attempt", "response_id", "status_code", "content_type", "body", "requested_at",
            "auth_header", "method", "endpoint", "url",
        )
    )
    return responses.groupBy("request_id").agg(
        F.count_if(F.col("attempt") >= 1).alias("attempts"), last.alias("_last")
    ).select("request_id", "attempts", "_last.*")


def _elements(v: Column) -> Column:
    """The order objects of a body: array items, ``data`` items or object, or the object itself."""
    top = _vtype(v)
    data = F.variant_get(v, "$['data']", "variant")
    dtype = _vtype(data)
    return (
        F.when(top.startswith("ARRAY"), F.variant_get(v, "$", "array<variant>"))
        .when(top.startswith("OBJECT") & dtype.startswith("ARRAY"), F.variant_get(data, "$", "array<variant>"))
        .when(top.startswith("OBJECT") & dtype.startswith("OBJECT"), F.array(data))
        .when(top.startswith("OBJECT"), F.array(v))
    )


def request_outcomes(responses: DataFrame) -> DataFrame:
    """Classify each request from its last attempt as success or one failure kind."""
    last = last_attempts(responses)
    v = F.try_parse_json(F.col("body"))
    staged = last.withColumn("_v", v)
    top = _vtype(F.col("_v"))
    data = F.variant_get(F.col("_v"), "$['data']", "variant")
    has_data = top.startswith("OBJECT") & data.isNotNull()
    null_data = has_data & (_vtype(data) == "VOID")
    outcome = (
        F.when(F.coalesce(F.col("auth_header").contains("${"), F.lit(False)), "unexpanded_credential")
        .when(F.coalesce(~F.upper("method").isin(*SUPPORTED_METHODS), F.lit(True)), "unsupported_method")
        .when(F.col("status_code").isNull(), "timeout")
        .when(F.col("status_code") >= 400, "http_error")
        .when(~F.coalesce(F.lower("content_type").contains("application/json"), F.lit(False)), "not_json")
        .when(F.col("_v").isNull(), "invalid_json")
        .when(null_data, "null_data")
        .otherwise("success")
    )
    return staged.select(
        "request_id",
        "endpoint",
        "method",
        F.col("attempts").cast("long").alias("attempts"),
        F.col("status_code").alias("final_status"),
        outcome.alias("outcome"),
        F.when(outcome == "success", F.coalesce(F.size(_elements(F.col("_v"))), F.lit(0)))
        .cast("long")
        .alias("order_rows"),
        "response_id",
        "requested_at",
        "body",
    )


def unwrap_bodies(successful: DataFrame) -> DataFrame:
    """Order rows from successful bodies, with the other members rescued as JSON.

    ``successful`` needs ``response_id`` and ``body``; other columns are kept.
    """
    exploded = successful.select(
        "*", F.posexplode(_elements(F.try_parse_json(F.col("body")))).alias("element_index", "_e")
    )
    e = F.col("_e")
    members = {}
    for m in ORDER_MEMBERS:
        mv = F.variant_get(e, f"$['{m}']", "variant")
        t = _vtype(mv)
        if m == "amount":
            members[m] = F.when(_is_numeric(t), F.variant_get(mv, "$", "double"))
        else:
            members[m] = F.when(t == "STRING", F.variant_get(mv, "$", "string"))
    as_map = F.try_variant_get(e, "$", "map<string,variant>")
    others = F.map_filter(as_map, lambda k, _: ~k.isin(*ORDER_MEMBERS))
    rescued = F.when(F.size(others) > 0, F.to_json(others))
    return exploded.select(
        *[c for c in successful.columns if c != "body"],
        F.col("element_index").cast("int").alias("element_index"),
        *[members[m].alias(m) for m in ORDER_MEMBERS],
        rescued.alias("_rescued_data"),
        e.alias("_element"),
    )


def iso_utc(ts: Column) -> Column:
    """ISO-8601 text with microseconds and ``+00:00`` (the session zone must be UTC)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")


def api_bronze_rows(responses: DataFrame, as_of=None) -> DataFrame:
    """Bronze API rows for every successful request, with endpoint, fetch time and load id."""
    ok = request_outcomes(responses).filter(F.col("outcome") == "success")
    rows = unwrap_bodies(ok.select("response_id", "endpoint", "requested_at", "body"))
    fetched = iso_utc(F.col("requested_at"))
    ts = as_timestamp(as_of)
    return rows.select(
        "response_id",
        "element_index",
        *ORDER_MEMBERS,
        "_rescued_data",
        F.col("endpoint").alias("_api_source"),
        fetched.alias("_api_ingestion_timestamp"),
        F.concat(F.lit("api_"), fetched).alias("_load_id"),
        F.lit("api").alias("_source_system"),
        ts.alias("_bronze_ingestion_time"),
        F.to_date(ts).alias("_bronze_ingestion_date"),
        ts.alias("_processing_timestamp"),
    )


def land_api_responses(responses: DataFrame, target: str, as_of=None, raise_on_failure: bool = True) -> DataFrame:
    """Append the rows of every successful request to the Bronze API table, then report failures.

    All endpoints are landed in one write before any failure is raised, so one
    failing endpoint never blocks the others. The responses are saved first and
    read back from there, so freshly polled requests are sent only once.
    """
    spark = responses.sparkSession
    saved = run_dir(spark, "api-responses")
    responses.write.parquet(saved)
    responses = spark.read.schema(responses.schema).parquet(saved)
    rows = api_bronze_rows(responses, as_of)
    rows.write.mode("append").partitionBy("_bronze_ingestion_date").parquet(target)
    if raise_on_failure:
        failed = (
            request_outcomes(responses).filter(F.col("outcome") != "success")
            .groupBy("endpoint").count().collect()
        )
        if failed:
            detail = ", ".join(f"{r['endpoint']} ({r['count']})" for r in failed)
            raise ApiIngestionFailed(f"failed requests per endpoint: {detail}")
    # With the schema given, a table that has no rows yet can be read as well.
    return spark.read.schema(rows.schema).parquet(target)


def _member_columns(elements: DataFrame) -> list[tuple[str, str]]:
    """Member names and their merged JSON types across all elements (one small row)."""
    row = elements.select(F.expr("schema_of_variant_agg(_element)").alias("s")).first()
    text = (row["s"] if row else None) or ""
    if not text.startswith("OBJECT<"):
        return []
    body, out, depth, cur = text[len("OBJECT<"):-1], [], 0, ""
    for ch in body:
        if ch == "," and depth == 0:
            out.append(cur.strip())
            cur = ""
            continue
        depth += ch in "<("
        depth -= ch in ">)"
        cur += ch
    if cur.strip():
        out.append(cur.strip())
    cols = []
    for part in out:
        name, _, typ = part.partition(":")
        cols.append((name.strip().strip("`"), typ.strip()))
    return cols


def _member_value(name: str, typ: str) -> Column:
    mv = F.variant_get(F.col("_element"), f"$['{name}']", "variant")
    t = _vtype(mv)
    if name == "amount" or name not in ORDER_MEMBERS and typ.startswith(("DECIMAL", "DOUBLE", "FLOAT", "BIGINT", "INT")):
        return F.when(_is_numeric(t), F.variant_get(mv, "$", "double"))
    text = F.when(t == "STRING", F.variant_get(mv, "$", "string"))
    return text if name in ORDER_MEMBERS else text.when(t != "VOID", F.to_json(mv))


def _at_or_after(pos: tuple) -> Column:
    t, rid = F.lit(pos[0]).cast("timestamp"), F.lit(pos[1]).cast("long")
    return (F.col("requested_at") > t) | ((F.col("requested_at") == t) & (F.col("response_id") >= rid))


def append_evolving(responses: DataFrame, target: str) -> DataFrame:
    """Append each response's order rows in fetch order, adding columns as they appear.

    Members become columns: numbers as doubles, all else as text, which is JSON
    for flags, nested objects, lists, and numbers in a member that also has text.
    Consecutive responses that bring no new member are appended together, so
    the number of writes is the number of schema changes plus one, not the
    number of responses; each write adds the columns its rows first bring.
    """
    ok = request_outcomes(responses).filter(F.col("outcome") == "success")
    elements = unwrap_bodies(ok.select("response_id", "requested_at", "body"))
    members = _member_columns(elements)
    types = dict(members)
    base = list(ORDER_MEMBERS)
    extra = [m for m, _ in members if m not in ORDER_MEMBERS]
    first_pos: dict[str, tuple] = {}
    if extra:
        order = F.struct("requested_at", "response_id")
        has = {m: F.variant_get(F.col("_element"), f"$['{m}']", "variant").isNotNull() for m in extra}
        row = elements.agg(*[F.min(F.when(has[m], order)).alias(m) for m in extra]).first()
        first_pos = {m: tuple(row[m]) for m in extra if row[m] is not None}
    values = elements.select(
        "response_id", "element_index", "requested_at",
        *[_member_value(m, types.get(m, "STRING")).alias(m) for m in [*base, *extra]],
    )
    starts = sorted(set(first_pos.values()))
    bounds = [None, *starts, None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & _at_or_after(lo)
        if hi is not None:
            cond = cond & ~_at_or_after(hi)
        present = [m for m in extra if m in first_pos and lo is not None and first_pos[m] <= lo]
        batch = values.filter(cond).select("response_id", "element_index", *base, *present)
        batch.write.mode("append").option("mergeSchema", "true").parquet(target)
    return responses.sparkSession.read.option("mergeSchema", "true").parquet(target)


# --- Live polling ----------------------------------------------------------------


Transport = Callable[[dict], tuple[int | None, str | None, str | None]]


def urllib_transport(timeout: float = TIMEOUT_SECONDS) -> Transport:
    """An HTTP transport on the standard library: returns (status, content type, body)."""

    def send(req: dict):
        import http.client
        import urllib.error
        import urllib.request

        headers = {"Accept": "application/json"}
        if req.get("auth_header"):
            headers["Authorization"] = req["auth_header"]
        try:
            r = urllib.request.Request(req["url"], method=req["method"].upper(), headers=headers,
                                       data=b"" if req["method"].upper() == "POST" else None)
            with urllib.request.urlopen(r, timeout=timeout) as resp:
                return resp.status, resp.headers.get("Content-Type"), resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as e:
            return e.code, e.headers.get("Content-Type"), e.read().decode("utf-8", "replace")
        except (OSError, ValueError, http.client.HTTPException):  # no answer, or no usable address
            return None, None, None

    return send


def replay_transport() -> Transport:
    """Answer each request from its recorded attempts (``_recorded``), in order.

    When the recorded attempts are used up the transport answers ``None`` and
    the poller stops, as the original run did.

    Re-polling a recorded log through the same retry logic reproduces it, which
    lets a backfill or a test exercise the poller without a network.
    """

    def send(req: dict):
        queue = req.setdefault("_queue", list(req.get("_recorded") or []))
        if not queue:
            return None
        a = queue.pop(0)
        return a["status_code"], a["content_type"], a["body"]

    return send


def no_sleep(seconds: float) -> None:
    """A backoff that does not wait (for replays)."""


def _poll_one(req: dict, send: Transport, sleep: Callable[[float], None]) -> list[dict]:
    """Run one request with retries; one output row per attempt (attempt 0 if refused)."""
    base = {k: req.get(k) for k in ("request_id", "endpoint", "url", "method", "auth_header")}
    method = (req.get("method") or "").upper()
    if "${" in (req.get("auth_header") or "") or method not in SUPPORTED_METHODS:
        return [{**base, "attempt": 0, "requested_at": pd.Timestamp.now(tz="UTC"), "status_code": None,
                 "content_type": None, "body": None, "elapsed_ms": 0}]
    rows = []
    for attempt in range(1, MAX_RETRIES + 2):
        started = time.monotonic()
        at = pd.Timestamp.now(tz="UTC")
        answer = send(req)
        if answer is None:  # a replay whose recorded attempts are used up
            break
        status, ctype, body = answer
        rows.append({**base, "attempt": attempt, "requested_at": at, "status_code": status,
                     "content_type": ctype, "body": body,
                     "elapsed_ms": int((time.monotonic() - started) * 1000)})
        if (status is not None and status not in RETRY_STATUSES) or attempt > MAX_RETRIES:
            break
        sleep(BACKOFF_FACTOR * (2 ** (attempt - 1)))
    return rows


def poll_endpoints(requests: DataFrame, transport: Callable[[], Transport] = urllib_transport,
                   sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Send every request from the executors and record one row per attempt.

    ``requests`` has ``request_id, endpoint, url, method, auth_header`` and,
    for replays, ``_recorded`` (the attempts to answer with). ``transport`` is
    a factory, called once per task, so each task builds its own client.
    """
    # Ship this module's code with the task, so executors need no installed copy.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    has_recorded = "_recorded" in requests.columns
    out_cols = [c.strip().split(" ")[0] for c in RESPONSE_SCHEMA.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        send = transport()
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                if has_recorded and rec.get("_recorded") is not None:
                    rec["_recorded"] = [dict(a) for a in rec["_recorded"]]
                rows.extend(_poll_one(rec, send, sleep))
            out = pd.DataFrame(rows, columns=[c for c in out_cols if c != "response_id"])
            out.insert(0, "response_id", (out["request_id"].astype("int64") * 10 + out["attempt"].astype("int64")))
            yield out

    return requests.mapInPandas(run, RESPONSE_SCHEMA)


def final_responses(polled: DataFrame) -> DataFrame:
    """One row per request: its last attempt, with the number of attempts sent."""
    cols = [c for c in polled.columns if c != "request_id"]
    return (
        polled.groupBy("request_id")
        .agg(F.count_if(F.col("attempt") >= 1).alias("attempts"), F.max(F.struct("attempt", *[c for c in cols if c != "attempt"])).alias("_last"))
        .select("request_id", *[F.col(f"_last.{c}").alias(c) for c in cols], "attempts")
    )


def recorded_requests(responses: DataFrame) -> DataFrame:
    """Requests of a response log, each with its recorded attempts for replay."""
    attempts = F.array_sort(
        F.collect_list(
            F.when(F.col("attempt") >= 1, F.struct("attempt", "status_code", "content_type", "body"))
        )
    )
    return responses.groupBy("request_id").agg(
        F.first("endpoint").alias("endpoint"),
        F.first("url").alias("url"),
        F.first("method").alias("method"),
        F.first("auth_header").alias("auth_header"),
        attempts.alias("_recorded"),
    )

