"""Type-2 order history: merge, replay, point-in-time views, audits and change feeds.

History rows carry ``valid_from``/``valid_to`` (half-open, null meaning open)
and ``is_current``. Without a transactional table format, a merge is a pure
function ``(history, batch, effective_at) -> new history`` built from joins;
the caller decides where the result is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import md5_key
from strata.operators.cleanse import LATEST_ORDER, ORDER_KEY, TRACKED_COLUMNS, valid_rows, validate_orders
from strata.operators.cleanse import normalize_orders
from strata.plans.clock import as_timestamp

HISTORY_COLUMNS = (
    "order_id",
    "user_id",
    "amount",
    "order_date",
    "order_timestamp",
    "status",
    "order_key",
    "valid_from",
    "valid_to",
    "is_current",
    "_silver_processing_time",
    "_load_id",
)


def current_rows(history: DataFrame) -> DataFrame:
    """Versions flagged current; false and null flags are dropped."""
    return history.filter(F.col("is_current") == F.lit(True))


def history_as_of(history: DataFrame, t) -> DataFrame:
    """The versions valid at moment ``t``: ``valid_from <= t < valid_to`` (open end = forever)."""
    ts = as_timestamp(t)
    return history.filter((F.col("valid_from") <= ts) & (F.col("valid_to").isNull() | (ts < F.col("valid_to"))))


def _key_not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def _differs(left: str, right: str, cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def scd2_merge(
    history: DataFrame,
    batch: DataFrame,
    effective_at=None,
    keys: Sequence[str] = ORDER_KEY,
    tracked: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Merge one finalized batch (one row per key) into a type-2 history.

    * a key with no current version gets an open version;
    * a key whose tracked values differ (null-safely) from its current version
      with the latest ``valid_from`` has every current version closed at
      ``effective_at`` and gets a new open version;
    * a key with equal values, and every key absent from the batch, is left as is.

    One instant, ``effective_at``, closes the old and opens the new version, so
    versions meet without gap or overlap, and replaying a batch changes nothing.

    Plan: only current versions can match a batch row. They and the batch are
    united and shuffled once by key; one window per key sees both, and each row
    decides locally whether it is closed, kept or opened. There is no join, so
    nothing is computed twice. Closed versions, and rows whose key has a null part,
    never match and bypass the shuffle.
    """
    eff = as_timestamp(effective_at)
    keys = list(keys)
    tracked = list(tracked)
    cols = list(HISTORY_COLUMNS)
    can_match = F.coalesce(F.col("is_current"), F.lit(False)) & _key_not_null(keys)
    others = history.filter(~can_match)

    hist_rows = history.filter(can_match).select(*cols, F.lit(False).alias("_is_batch"))
    opened = batch.select(
        *[F.col(c) for c in cols if c not in ("valid_from", "valid_to", "is_current", "_silver_processing_time")],
        eff.alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(True).alias("is_current"),
        eff.alias("_silver_processing_time"),
    ).select(*cols, F.lit(True).alias("_is_batch"))

    per_key = Window.partitionBy(*keys)
    is_current = F.col("is_current") == F.lit(True)
    latest = F.max(F.when(~F.col("_is_batch") & is_current, F.struct("valid_from", *tracked))).over(per_key)
    incoming = F.max(F.when(F.col("_is_batch"), F.struct(*tracked))).over(per_key)
    both = hist_rows.unionByName(opened).withColumns({"_latest": latest, "_incoming": incoming})

    has_current = F.col("_latest").isNotNull()
    has_batch = F.col("_incoming").isNotNull()
    differs = F.lit(False)
    for c in tracked:
        differs = differs | ~F.col(f"_latest.{c}").eqNullSafe(F.col(f"_incoming.{c}"))
    changed = has_batch & has_current & differs
    close = ~F.col("_is_batch") & changed & is_current
    keep = ~F.col("_is_batch") | ~has_current | changed
    merged = both.filter(keep).withColumns(
        {
            "valid_to": F.when(close, eff).otherwise(F.col("valid_to")),
            "is_current": F.when(close, F.lit(False)).otherwise(F.col("is_current")),
        }
    )
    return merged.select(*cols).unionByName(others.select(*cols))


def merge_outcomes(history: DataFrame, batch: DataFrame, keys: Sequence[str] = ORDER_KEY,
                   tracked: Sequence[str] = TRACKED_COLUMNS) -> DataFrame:
    """Per batch key, what a merge would do: ``new``, ``changed`` or ``unchanged``."""
    keys = list(keys)
    latest_current = (
        current_rows(history)
        .filter(_key_not_null(keys))
        .groupBy(*keys)
        .agg(F.max(F.struct("valid_from", *tracked)).alias("_latest"))
        .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in tracked], F.lit(True).alias("_has_current"))
    )
    j = batch.alias("b").join(latest_current.alias("c"), keys, "left")
    has = F.col("c._has_current").isNotNull()
    outcome = F.when(~has, "new").when(_differs("b", "c", tracked), "changed").otherwise("unchanged")
    return j.select(*keys, outcome.alias("outcome"))


def replay_daily_loads(
    bronze: DataFrame,
    keys: Sequence[str] = ORDER_KEY,
    tracked: Sequence[str] = TRACKED_COLUMNS,
    day_col: str = "_bronze_ingestion_date",
) -> DataFrame:
    """The history that loading Bronze one ingestion day at a time, in order, produces.

    Each day's load keeps the key's latest valid row of that day and merges it
    at the following midnight. Because an equal row changes nothing and a
    changed row replaces the current version, the current values after a day
    are always that day's row. So a day opens a version exactly when its row
    differs from the key's row on the previous day it appeared - a ``lag``
    over each key's days. No loop over days runs on the driver, and the whole
    replay is one shuffle by key, whatever the number of days.
    """
    keys = list(keys)
    valid = valid_rows(validate_orders(normalize_orders(bronze)))
    order = [F.col(c) for c in LATEST_ORDER if c in valid.columns]
    day_rows = (
        valid.groupBy(*keys, day_col)
        .agg(F.max(F.struct(*order, *[F.col(c) for c in ("amount", "status", "order_date", "_load_id")])).alias("_r"))
        .select(
            *keys,
            day_col,
            F.col("_r.amount").alias("amount"),
            F.col("_r.status").alias("status"),
            F.col("_r.order_date").alias("order_date"),
            F.col("_r._bronze_ingestion_time").alias("order_timestamp"),
            F.col("_r._load_id").alias("_load_id"),
        )
    )
    by_day = Window.partitionBy(*keys).orderBy(day_col)
    changed = F.lag(day_col).over(by_day).isNull()
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(by_day))
    opened = day_rows.withColumn("_opens", changed).filter(F.col("_opens")).drop("_opens")
    effective = F.to_timestamp(F.date_add(F.col(day_col), 1))
    nxt = F.lead("valid_from").over(Window.partitionBy(*keys).orderBy("valid_from"))
    return (
        opened.withColumn("valid_from", effective)
        .withColumn("valid_to", nxt)
        .select(
            "order_id",
            "user_id",
            "amount",
            "order_date",
            "order_timestamp",
            "status",
            md5_key(*keys).alias("order_key"),
            "valid_from",
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
            F.col("valid_from").alias("_silver_processing_time"),
            "_load_id",
        )
    )


# An order's state from a moment on, as one Bronze row or one stored version gives it.
# Where Bronze rows have this column, the later row of one file or answer wins.
ROW_NUMBER = "_row_number"
STATE_COLUMNS = (*ORDER_KEY, "amount", "order_date", "status", "order_key", "starts_at", "preference")


def bronze_states(valid: DataFrame) -> DataFrame:
    """States that valid Bronze rows give from their ingestion on."""
    # Later rows win as in ``dedup_latest``; any Bronze row wins over a stored version.
    order = [F.col(c) if c in valid.columns else F.lit(None) for c in (*LATEST_ORDER, ROW_NUMBER)]
    types = ("timestamp", "long", "int", "timestamp", "int")
    names = ("ingested", "position", "part", "processed", "row")
    preference = F.struct(F.lit(True).alias("bronze"), *[c.cast(t).alias(n) for c, t, n in zip(order, types, names, strict=True)])
    return valid.withColumns(
        {"order_key": md5_key(*ORDER_KEY), "starts_at": F.col("_bronze_ingestion_time"), "preference": preference}
    ).select(*STATE_COLUMNS)


def version_states(history: DataFrame) -> DataFrame:
    """States that stored versions give from their start on, whatever their end and flag say."""
    preference = F.struct(
        F.lit(False).alias("bronze"), F.lit(None).cast("timestamp").alias("ingested"), F.lit(None).cast("long").alias("position"),
        F.lit(None).cast("int").alias("part"), F.col("_silver_processing_time").alias("processed"), F.lit(None).cast("int").alias("row"),
    )
    return history.withColumns({"starts_at": F.col("valid_from"), "preference": preference}).select(*STATE_COLUMNS)


def state_timeline(states: DataFrame, tracked: Sequence[str] = TRACKED_COLUMNS) -> DataFrame:
    """The history that an order's states make, in order of their start.

    Every state takes the place of its own moment, so it makes no difference in which
    order, in how many loads or how often states arrived. Of states with one start the
    preferred one counts; one that changes no tracked value opens no version. All
    steps share one shuffle by key.
    """
    key = Window.partitionBy(*ORDER_KEY)
    arrived = key.orderBy("starts_at", F.desc("preference"))
    first = F.lag(F.struct("starts_at")).over(arrived).isNull() | ~F.lag("starts_at").over(arrived).eqNullSafe(F.col("starts_at"))
    counted = states.withColumn("_first", first).filter("_first")
    by_start = key.orderBy("starts_at")
    same = F.lag(F.struct(*tracked)).over(by_start).eqNullSafe(F.struct(*tracked))
    opened = counted.withColumn("_same", same).filter("NOT _same")
    following = F.lead("starts_at").over(by_start)
    return opened.withColumn("valid_to", following).select(
        *ORDER_KEY, "amount", "order_date", "status", "order_key", F.col("starts_at").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def repaired_history(history: DataFrame) -> DataFrame:
    """Versions that meet without gap or overlap, exactly one of each order current.

    Of versions with one start the latest written stays. Each ends where the next
    begins, and the last is open, even if it was closed: orders are never deleted.
    Null is a value like any other in an order's key.
    """
    key = Window.partitionBy(*ORDER_KEY)
    latest = F.row_number().over(Window.partitionBy(*ORDER_KEY, "valid_from").orderBy(F.desc("_silver_processing_time")))
    # Shuffled by order first, so that both windows find their rows in place.
    kept = history.repartition(*ORDER_KEY).withColumn("_place", latest).filter("_place = 1").drop("_place")
    following = F.lead("valid_from").over(key.orderBy("valid_from"))
    return kept.withColumn("valid_to", following).withColumn("is_current", F.col("valid_to").isNull()).select(*HISTORY_COLUMNS)


def restored_history(history: DataFrame, t) -> DataFrame:
    """The history as it was stored at moment ``t``: later versions are gone, those closed later are open again."""
    ts = as_timestamp(t)
    reopened = F.coalesce(F.col("valid_to") > ts, F.lit(False))
    return history.filter(F.coalesce(F.col("valid_from") <= ts, F.lit(True))).withColumns(
        {
            "is_current": reopened | F.col("is_current"),
            "valid_to": F.when(~reopened, F.col("valid_to")),
        }
    )


def history_integrity(history: DataFrame, keys: Sequence[str] = ORDER_KEY) -> DataFrame:
    """Keys whose versions break the type-2 rules, one row per key and problem.

    Problems: ``several_current``, ``flag_mismatch``, ``overlap`` (two
    half-open intervals share a moment) and ``gap`` (a closed version ends
    before the next one starts). The window and the aggregate use the same key,
    so Spark shuffles the history once.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(F.col("valid_from").asc(), F.col("valid_to").asc_nulls_last())
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    vf, vt = F.col("valid_from"), F.col("valid_to")
    far = F.lit("9999-12-31 23:59:59").cast("timestamp")
    nonempty = vt.isNull() | (vf < vt)
    end = F.when(nonempty, F.coalesce(vt, far))
    flagged = history.select(
        *keys,
        F.col("is_current"),
        ((F.col("is_current") == F.lit(True)) & vt.isNotNull()
         | F.coalesce(F.col("is_current") == F.lit(False), F.lit(True)) & vt.isNull()).alias("_mismatch"),
        (nonempty & (vf < F.max(end).over(before))).alias("_overlap"),
        (vt.isNotNull() & (vt < F.lead("valid_from").over(w))).alias("_gap"),
    )
    per_key = flagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("versions"),
        (F.count_if(F.col("is_current") == F.lit(True)) > 1).alias("several_current"),
        F.bool_or(F.coalesce("_mismatch", F.lit(False))).alias("flag_mismatch"),
        F.bool_or(F.coalesce("_overlap", F.lit(False))).alias("overlap"),
        F.bool_or(F.coalesce("_gap", F.lit(False))).alias("gap"),
    )
    problems = F.array(
        *[F.when(F.col(p), F.lit(p)) for p in ("several_current", "flag_mismatch", "overlap", "gap")]
    )
    return per_key.select(*keys, F.explode(F.array_compact(problems)).alias("problem"), "versions")


def history_changes_between(history: DataFrame, t1, t2, keys: Sequence[str] = ORDER_KEY) -> DataFrame:
    """Versions created in ``(t1, t2]`` with the values of the version they followed.

    Only versions starting by ``t2`` can matter, so that filter runs first and
    reaches the Parquet scan.
    """
    keys = list(keys)
    lo, hi = as_timestamp(t1), as_timestamp(t2)
    upto = history.filter(F.col("valid_from") <= hi).withColumn("_vf", F.unix_micros("valid_from"))
    earlier = Window.partitionBy(*keys).orderBy("_vf").rangeBetween(Window.unboundedPreceding, -1)
    prev = F.last(F.struct("amount", "status", "order_date")).over(earlier)
    return (
        upto.withColumn("_prev", prev)
        .filter(F.col("valid_from") > lo)
        .select(
            *keys,
            "valid_from",
            F.when(F.col("_prev").isNull(), "insert").otherwise("update").alias("change"),
            F.col("_prev.amount").alias("old_amount"),
            F.col("amount").alias("new_amount"),
            F.col("_prev.status").alias("old_status"),
            F.col("status").alias("new_status"),
            F.col("_prev.order_date").alias("old_order_date"),
            F.col("order_date").alias("new_order_date"),
        )
    )


def status_transitions(history: DataFrame, keys: Sequence[str] = ORDER_KEY) -> DataFrame:
    """Counts of status moves between consecutive versions of each key."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("valid_from", "_silver_processing_time")
    pairs = history.select(
        *keys,
        F.lag("status").over(w).alias("from_status"),
        F.col("status").alias("to_status"),
        F.row_number().over(w).alias("_n"),
    ).filter(F.col("_n") > 1)
    return pairs.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct(F.struct(*keys)).alias("keys"),
    )


def order_id_conflicts(current: DataFrame) -> DataFrame:
    """Order ids held by two or more customers (null counting as one) among current rows.

    Distinct ``(order_id, user_id)`` pairs are formed first by a partial
    aggregation, so a hot order id crosses the network once per map task and
    user, never once per row.
    """
    pairs = (
        current.filter(F.col("order_id").isNotNull())
        .groupBy("order_id", "user_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        pairs.groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.sum("_rows").alias("rows"),
            F.array_sort(F.collect_list("user_id")).alias("user_ids"),
        )
        .filter(F.col("users") >= 2)
        .select("order_id", "users", F.col("rows").cast("long").alias("rows"), "user_ids")
    )
