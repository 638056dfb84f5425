"""The packaged reports restated as DuckDB SQL over the named tables.

Each constant states, in plain SQL, what one job returns when run over tables
registered as views under their names (``bronze_orders``, ``order_versions``,
``ingest_marks``, ...). Tests run both and compare. Money follows the same rule
as the operators: sums and means on exact cents, halves away from zero.
"""

from __future__ import annotations

AS_OF = "TIMESTAMPTZ '2026-10-01 00:00:00+00'"
AS_OF_DATE = "DATE '2026-10-01'"


def _cents(x: str) -> str:
    return f"(CASE WHEN isfinite({x}) THEN CAST(round({x} * 100) AS BIGINT) END)"


def _special(x: str) -> str:
    return f"sum(CASE WHEN NOT isfinite({x}) THEN {x} END)"


def money_sum(x: str) -> str:
    return (
        f"(CASE WHEN {_special(x)} IS NOT NULL THEN {_special(x)} "
        f"ELSE CAST(sum({_cents(x)}) AS DOUBLE) / 100.0 END)"
    )


def ratio_2dp(num: str, den: str) -> str:
    """num / den to two decimals, halves away from zero, in integer arithmetic."""
    n, d = f"CAST({num} AS HUGEINT) * 100", f"CAST({den} AS HUGEINT)"
    return (
        f"(CASE WHEN {d} <> 0 THEN sign({n}) * sign({d}) * "
        f"CAST((2 * abs({n}) + abs({d})) // (2 * abs({d})) AS DOUBLE) / 100.0 END)"
    )


def money_avg(x: str) -> str:
    return (
        f"(CASE WHEN {_special(x)} IS NOT NULL THEN {_special(x)} "
        f"ELSE {ratio_2dp(f'sum({_cents(x)})', f'count({_cents(x)}) * 100')} END)"
    )


def _completed(x: str) -> str:
    return f"CASE WHEN status = 'completed' THEN {x} END"


def _utc_date(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"


def _normalized_sql(extra: str = "", source: str = "bronze_orders") -> str:
    return f"""
SELECT upper(trim(order_id, ' ')) AS order_id,
       upper(trim(user_id, ' ')) AS user_id,
       CAST(amount AS DOUBLE) AS amount,
       order_date AS order_date_raw,
       CASE WHEN regexp_full_match(order_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS order_date,
       lower(trim(status, ' ')) AS status,
       _bronze_ingestion_time, _kafka_partition, _kafka_offset, _processing_timestamp,
       _source_system, _load_id{extra}
FROM {source}
"""


def _validated_sql(extra: str = "", source: str = "bronze_orders") -> str:
    return f"""
SELECT *,
  CASE WHEN order_id IS NULL OR order_id = '' THEN 'missing_order_id'
       WHEN user_id IS NULL THEN 'missing_user_id'
       WHEN amount IS NULL THEN 'missing_amount'
       WHEN amount < 0 THEN 'negative_amount'
       WHEN order_date_raw IS NULL THEN 'missing_order_date'
       WHEN order_date IS NULL THEN 'unparseable_order_date'
       WHEN status IS NULL OR status NOT IN ('pending', 'completed', 'failed', 'cancelled') THEN 'invalid_status'
  END AS reason
FROM ({_normalized_sql(extra, source)}) n
"""


NORMALIZED_ORDERS_SQL = _normalized_sql()
VALIDATED_ORDERS_SQL = _validated_sql()

def _latest_valid_sql(source: str = "bronze_orders") -> str:
    return f"""
SELECT * EXCLUDE (reason, _rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY order_id, user_id
    ORDER BY _bronze_ingestion_time DESC, _kafka_offset DESC NULLS LAST,
             _kafka_partition DESC NULLS LAST, _processing_timestamp DESC NULLS LAST) AS _rn
  FROM ({_validated_sql("", source)}) v WHERE reason IS NULL
) WHERE _rn = 1
"""


def _finalized_sql(source: str = "bronze_orders") -> str:
    return f"""
SELECT order_id, user_id, amount, order_date, _bronze_ingestion_time AS order_timestamp, status,
       md5(order_id || '|' || user_id) AS order_key, {AS_OF} AS _silver_processing_time, _load_id
FROM ({_latest_valid_sql(source)}) d
"""


LATEST_VALID_ORDERS_SQL = _latest_valid_sql()
FINALIZED_ORDERS_SQL = _finalized_sql()

QUARANTINE_REASON_COUNTS_SQL = f"""
SELECT reason AS error_message, count(*) AS rejected
FROM ({VALIDATED_ORDERS_SQL}) v WHERE reason IS NOT NULL GROUP BY reason
"""

LOAD_OUTCOMES_SQL = f"""
SELECT _source_system, _bronze_ingestion_date, count(*) AS received,
       count(*) FILTER (WHERE reason IS NULL) AS valid,
       count(*) FILTER (WHERE reason IS NOT NULL) AS quarantined
FROM ({_validated_sql(", _bronze_ingestion_date")}) v GROUP BY ALL
"""

CURRENT_VERSIONS_SQL = "SELECT * FROM order_versions WHERE is_current"


def daily_facts_sql(source: str) -> str:
    return f"""
SELECT order_date, strftime(order_date, '%Y%m%d') AS order_day_key,
       count(*) AS total_orders,
       count(*) FILTER (WHERE status = 'completed') AS completed_orders,
       count(*) FILTER (WHERE status = 'failed') AS failed_orders,
       coalesce({money_sum(_completed('amount'))}, 0.0) AS total_revenue,
       {money_avg('amount')} AS avg_order_value,
       round(min(amount), 2) AS min_order_value,
       round(max(amount), 2) AS max_order_value,
       count(DISTINCT user_id) AS unique_customers,
       {AS_OF} AS processing_timestamp
FROM ({source}) s GROUP BY order_date
"""


DAILY_ORDER_FACTS_SQL = daily_facts_sql(CURRENT_VERSIONS_SQL)
DAILY_FACTS_FROM_RAW_SQL = daily_facts_sql(FINALIZED_ORDERS_SQL)

CUSTOMER_FACTS_SQL = f"""
SELECT user_id, total_orders, completed_orders, total_spent, avg_completed_order_value,
       first_order_date, last_order_date, total_spent AS customer_lifetime_value,
       {ratio_2dp('date_diff(\'day\', first_order_date, last_order_date)', 'total_orders - 1')} AS order_frequency_days,
       date_diff('day', last_order_date, {AS_OF_DATE}) <= 30 AS is_active,
       {AS_OF} AS processing_timestamp
FROM (
  SELECT user_id, count(*) AS total_orders,
         count(*) FILTER (WHERE status = 'completed') AS completed_orders,
         coalesce({money_sum(_completed('amount'))}, 0.0) AS total_spent,
         {money_avg(_completed('amount'))} AS avg_completed_order_value,
         min(order_date) AS first_order_date, max(order_date) AS last_order_date
  FROM ({CURRENT_VERSIONS_SQL}) c GROUP BY user_id
) a
"""

HOURLY_ORDER_FACTS_SQL = f"""
SELECT CAST(h AS DATE) AS order_date, CAST(hour(h) AS INTEGER) AS order_hour,
       timezone('UTC', h) AS hour_timestamp, order_count, total_revenue, avg_order_value,
       {AS_OF} AS processing_timestamp
FROM (
  SELECT date_trunc('hour', timezone('UTC', order_timestamp)) AS h, count(*) AS order_count,
         coalesce({money_sum(_completed('amount'))}, 0.0) AS total_revenue,
         {money_avg('amount')} AS avg_order_value
  FROM ({CURRENT_VERSIONS_SQL}) c WHERE order_timestamp IS NOT NULL GROUP BY 1
) a
"""

CALENDAR_SQL = f"""
SELECT strftime(d, '%Y%m%d') AS date_key, d AS full_date,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year, dayofweek(d) IN (0, 6) AS is_weekend,
       monthname(d) AS month_name, dayname(d) AS day_name
FROM (SELECT CAST({AS_OF_DATE} - INTERVAL 1825 DAY + i * INTERVAL 1 DAY AS DATE) AS d FROM range(0, 3651) t(i))
"""

ORDER_CALENDAR_SQL = CALENDAR_SQL[: CALENDAR_SQL.index("FROM")] + """
FROM (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS d FROM order_versions)
"""

DAILY_CALENDAR_SQL = f"""
SELECT c.full_date, c.day_name, c.is_weekend, d.total_orders, d.completed_orders, d.failed_orders,
       d.total_revenue, d.avg_order_value, d.unique_customers
FROM ({DAILY_ORDER_FACTS_SQL}) d JOIN ({CALENDAR_SQL}) c ON d.order_day_key = c.date_key
"""

CUSTOMER_RANK_SQL = f"""
SELECT * EXCLUDE (processing_timestamp),
       CAST(rank() OVER (ORDER BY customer_lifetime_value DESC) AS INTEGER) AS customer_rank
FROM ({CUSTOMER_FACTS_SQL}) s WHERE customer_lifetime_value > 0
"""

TOP_CUSTOMERS_SQL = f"""
SELECT user_id, customer_lifetime_value, total_orders, customer_rank
FROM ({CUSTOMER_RANK_SQL}) r WHERE customer_rank <= 100
"""

HOURLY_TREND_SQL = f"""
SELECT hour_timestamp, order_date, order_hour, order_count, total_revenue, avg_order_value, prev_hour_count,
       {ratio_2dp('100 * (order_count - prev_hour_count)', 'prev_hour_count')} AS hour_over_hour_change_pct
FROM (
  SELECT *, lag(order_count) OVER (ORDER BY hour_timestamp) AS prev_hour_count
  FROM ({HOURLY_ORDER_FACTS_SQL}) h
) t
"""

LATE_ORDERS_SQL = f"""
SELECT CAST({_utc_date('_bronze_ingestion_time')} - order_date AS INTEGER) AS lag_days,
       count(*) AS orders, coalesce({money_sum(_completed('amount'))}, 0.0) AS completed_revenue
FROM ({LATEST_VALID_ORDERS_SQL}) d GROUP BY 1
"""

HISTORY_AS_OF_SQL = """
SELECT * FROM order_versions
WHERE valid_from <= TIMESTAMPTZ '2026-08-10 00:00:00+00'
  AND (valid_to IS NULL OR TIMESTAMPTZ '2026-08-10 00:00:00+00' < valid_to)
"""

HISTORY_PROBLEMS_SQL = """
WITH flagged AS (
  SELECT order_id, user_id, is_current,
    (is_current AND valid_to IS NOT NULL) OR (coalesce(NOT is_current, true) AND valid_to IS NULL) AS mismatch,
    (valid_to IS NULL OR valid_from < valid_to) AND valid_from < max(
        CASE WHEN valid_to IS NULL OR valid_from < valid_to THEN coalesce(valid_to, TIMESTAMPTZ 'infinity') END)
      OVER (PARTITION BY order_id, user_id ORDER BY valid_from, valid_to NULLS LAST
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS overlap,
    valid_to IS NOT NULL AND valid_to < lead(valid_from) OVER (
      PARTITION BY order_id, user_id ORDER BY valid_from, valid_to NULLS LAST) AS gap
  FROM order_versions
), per_key AS (
  SELECT order_id, user_id, count(*) AS versions,
         count(*) FILTER (WHERE is_current) > 1 AS several_current,
         coalesce(bool_or(mismatch), false) AS flag_mismatch,
         coalesce(bool_or(overlap), false) AS overlap,
         coalesce(bool_or(gap), false) AS gap
  FROM flagged GROUP BY order_id, user_id
)
SELECT order_id, user_id, 'several_current' AS problem, versions FROM per_key WHERE several_current
UNION ALL SELECT order_id, user_id, 'flag_mismatch', versions FROM per_key WHERE flag_mismatch
UNION ALL SELECT order_id, user_id, 'overlap', versions FROM per_key WHERE overlap
UNION ALL SELECT order_id, user_id, 'gap', versions FROM per_key WHERE gap
"""

CHANGES_BETWEEN_SQL = """
SELECT order_id, user_id, valid_from,
       CASE WHEN prev IS NULL THEN 'insert' ELSE 'update' END AS change,
       prev.amount AS old_amount, amount AS new_amount,
       prev.status AS old_status, status AS new_status,
       prev.order_date AS old_order_date, order_date AS new_order_date
FROM (
  SELECT *, last(struct_pack(amount := amount, status := status, order_date := order_date)) OVER (
      PARTITION BY order_id, user_id ORDER BY epoch_us(valid_from)
      RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM order_versions WHERE valid_from <= TIMESTAMPTZ '2026-08-15 00:00:00+00'
) t
WHERE valid_from > TIMESTAMPTZ '2026-08-10 00:00:00+00'
"""

STATUS_TRANSITIONS_SQL = """
SELECT from_status, to_status, count(*) AS transitions,
       count(DISTINCT struct_pack(o := order_id, u := user_id)) AS keys
FROM (
  SELECT order_id, user_id, status AS to_status,
         lag(status) OVER w AS from_status, row_number() OVER w AS n
  FROM order_versions
  WINDOW w AS (PARTITION BY order_id, user_id ORDER BY valid_from, _silver_processing_time)
) t WHERE n > 1 GROUP BY from_status, to_status
"""

ORDER_ID_CONFLICTS_SQL = f"""
SELECT order_id,
       count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS users,
       count(*) AS rows,
       list_sort(list(DISTINCT user_id) FILTER (WHERE user_id IS NOT NULL)) AS user_ids
FROM ({CURRENT_VERSIONS_SQL}) c WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) >= 2
"""

def merged_history_sql(batch_sql: str, versions: str = "order_versions") -> str:
    return f"""
WITH batch AS ({batch_sql}),
cur AS (
  SELECT order_id, user_id,
         arg_max(struct_pack(amount := amount, status := status, order_date := order_date), valid_from) AS v
  FROM {versions} WHERE is_current GROUP BY order_id, user_id
),
cls AS (
  SELECT b.*, c.v IS NOT NULL AS has_cur,
         c.v IS NOT NULL AND (b.amount IS DISTINCT FROM c.v.amount OR b.status IS DISTINCT FROM c.v.status
                              OR b.order_date IS DISTINCT FROM c.v.order_date) AS changed
  FROM batch b LEFT JOIN cur c ON b.order_id = c.order_id AND b.user_id = c.user_id
),
closing AS (SELECT order_id, user_id FROM cls WHERE changed)
SELECT h.order_id, h.user_id, h.amount, h.order_date, h.order_timestamp, h.status, h.order_key, h.valid_from,
       CASE WHEN h.is_current AND k.order_id IS NOT NULL THEN {AS_OF} ELSE h.valid_to END AS valid_to,
       CASE WHEN h.is_current AND k.order_id IS NOT NULL THEN false ELSE h.is_current END AS is_current,
       h._silver_processing_time, h._load_id
FROM {versions} h LEFT JOIN closing k ON h.order_id = k.order_id AND h.user_id = k.user_id
UNION ALL
SELECT order_id, user_id, amount, order_date, order_timestamp, status, order_key, {AS_OF}, NULL, true,
       {AS_OF}, _load_id
FROM cls WHERE NOT has_cur OR changed
"""


MERGED_HISTORY_SQL = merged_history_sql(FINALIZED_ORDERS_SQL)

# The history as stored at the moment before a mistake, then loaded again.
RELOADED_HISTORY_SQL = merged_history_sql(
    FINALIZED_ORDERS_SQL,
    """(SELECT * REPLACE (CASE WHEN valid_to <= TIMESTAMPTZ '2026-08-10 00:00:00+00' THEN valid_to END AS valid_to,
                          is_current OR coalesce(valid_to > TIMESTAMPTZ '2026-08-10 00:00:00+00', false) AS is_current)
        FROM order_versions WHERE valid_from <= TIMESTAMPTZ '2026-08-10 00:00:00+00')""",
)

REPAIRED_HISTORY_SQL = """
SELECT * REPLACE (lead(valid_from) OVER orders AS valid_to, lead(valid_from) OVER orders IS NULL AS is_current)
FROM (SELECT * FROM order_versions
      QUALIFY row_number() OVER (PARTITION BY order_id, user_id, valid_from ORDER BY _silver_processing_time DESC, _load_id) = 1)
WINDOW orders AS (PARTITION BY order_id, user_id ORDER BY valid_from)
"""

# Every stored version and every valid Bronze row in the order in which they took effect.
LATE_MERGED_HISTORY_SQL = f"""
WITH states AS (
  SELECT order_id, user_id, amount, order_date, status, order_key, valid_from, 0 AS bronze, NULL::BIGINT AS _kafka_offset,
         NULL::INTEGER AS _kafka_partition, _silver_processing_time AS processed FROM order_versions
  UNION ALL
  SELECT order_id, user_id, amount, order_date, status, md5(order_id || '|' || user_id), _bronze_ingestion_time, 1, _kafka_offset,
         _kafka_partition, _processing_timestamp FROM ({VALIDATED_ORDERS_SQL}) v WHERE reason IS NULL
),
counted AS (
  SELECT * FROM states QUALIFY row_number() OVER (PARTITION BY order_id, user_id, valid_from
    ORDER BY bronze DESC, _kafka_offset DESC NULLS LAST, _kafka_partition DESC NULLS LAST, processed DESC NULLS LAST) = 1
),
opened AS (
  SELECT * FROM counted WINDOW orders AS (PARTITION BY order_id, user_id ORDER BY valid_from)
  QUALIFY row_number() OVER orders = 1 OR amount IS DISTINCT FROM lag(amount) OVER orders
       OR status IS DISTINCT FROM lag(status) OVER orders OR order_date IS DISTINCT FROM lag(order_date) OVER orders
)
SELECT order_id, user_id, amount, order_date, status, order_key, valid_from, lead(valid_from) OVER orders AS valid_to,
       lead(valid_from) OVER orders IS NULL AS is_current
FROM opened WINDOW orders AS (PARTITION BY order_id, user_id ORDER BY valid_from)
"""

_BY_MARKS = """(
  SELECT b.* FROM bronze_orders b JOIN ingest_marks m ON b._bronze_ingestion_time <= m.last_processed_time
   AND m.source_table = CASE b._source_system WHEN 'kafka' THEN 'bronze_orders_kafka' WHEN 'cloud_files' THEN 'bronze_orders_files'
                                              WHEN 'api' THEN 'bronze_orders_api' END)"""

SILVER_GAPS_SQL = f"""
WITH bronze AS ({_latest_valid_sql(_BY_MARKS)}),
silver AS (
  SELECT * FROM order_versions WHERE is_current
  QUALIFY row_number() OVER (PARTITION BY order_id, user_id ORDER BY valid_from DESC, _silver_processing_time DESC) = 1
)
SELECT b.order_id, b.user_id, CASE WHEN s.valid_from IS NULL THEN 'missing' ELSE 'differs' END AS problem,
       b._bronze_ingestion_time AS ingested_at, b.amount AS bronze_amount, s.amount AS silver_amount, b.status AS bronze_status,
       s.status AS silver_status, b.order_date AS bronze_order_date, s.order_date AS silver_order_date
FROM bronze b LEFT JOIN silver s ON b.order_id = s.order_id AND b.user_id = s.user_id
WHERE s.valid_from IS NULL OR b.amount IS DISTINCT FROM s.amount OR b.status IS DISTINCT FROM s.status
   OR b.order_date IS DISTINCT FROM s.order_date
"""


def _revenue(condition: str) -> str:
    return f"coalesce({money_sum(f'CASE WHEN {condition} THEN {_completed('amount')} END')}, 0)"


REVENUE_RESTATEMENT_SQL = f"""
WITH reported AS (
  SELECT *, valid_from <= TIMESTAMPTZ '2026-08-10 00:00:00+00' AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2026-08-10 00:00:00+00') AS before,
         valid_from <= TIMESTAMPTZ '2026-08-15 00:00:00+00' AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2026-08-15 00:00:00+00') AS after
  FROM order_versions
),
known AS (SELECT *, bool_or(before) OVER (PARTITION BY order_id, user_id) AS was_known FROM reported WHERE before OR after),
sums AS (
  SELECT order_date, {_revenue('before')} AS revenue_before, {_revenue('after')} AS revenue_after,
         {_revenue('after AND NOT was_known')} AS from_new_orders
  FROM known GROUP BY order_date
)
SELECT *, round(revenue_after - revenue_before - from_new_orders, 2) AS from_corrections FROM sums
"""

_KAFKA_AFTER_MARK = """(
  SELECT * FROM bronze_orders
  WHERE _source_system = 'kafka' AND _bronze_ingestion_time > coalesce(
      (SELECT last_processed_time FROM ingest_marks WHERE source_table = 'bronze_orders_kafka'),
      TIMESTAMPTZ '-infinity'))"""

_ALL_SOURCES_AFTER_MARKS = """(
  SELECT b.* FROM bronze_orders b
  JOIN (VALUES ('bronze_orders_kafka', 'kafka'), ('bronze_orders_files', 'cloud_files'),
               ('bronze_orders_api', 'api')) s(source_table, system) ON b._source_system = s.system
  LEFT JOIN ingest_marks m ON m.source_table = s.source_table
  WHERE b._bronze_ingestion_time IS NOT NULL
    AND (m.last_processed_time IS NULL OR b._bronze_ingestion_time > m.last_processed_time))"""

KAFKA_LOAD_HISTORY_SQL = merged_history_sql(_finalized_sql(_KAFKA_AFTER_MARK))
ALL_SOURCES_LOAD_HISTORY_SQL = merged_history_sql(_finalized_sql(_ALL_SOURCES_AFTER_MARKS))

INCREMENTAL_KAFKA_ROWS_SQL = """
SELECT * FROM bronze_orders
WHERE _source_system = 'kafka' AND _bronze_ingestion_time IS NOT NULL
  AND _bronze_ingestion_time > coalesce(
      (SELECT last_processed_time FROM ingest_marks WHERE source_table = 'bronze_orders_kafka'),
      TIMESTAMPTZ '-infinity')
"""

_SOURCES = """(VALUES ('bronze_orders_kafka', 'kafka'), ('bronze_orders_files', 'cloud_files'),
                      ('bronze_orders_api', 'api')) s(source_table, system)"""

PENDING_BATCH_BOUNDS_SQL = f"""
SELECT s.source_table, m.last_processed_time AS mark,
       count(b._bronze_ingestion_time) AS batch_rows, max(b._bronze_ingestion_time) AS max_ingestion_time
FROM {_SOURCES}
LEFT JOIN ingest_marks m ON m.source_table = s.source_table
LEFT JOIN bronze_orders b ON b._source_system = s.system AND b._bronze_ingestion_time IS NOT NULL
     AND (m.last_processed_time IS NULL OR b._bronze_ingestion_time > m.last_processed_time)
GROUP BY s.source_table, m.last_processed_time
"""

MOVED_MARKS_SQL = f"""
WITH bounds AS ({PENDING_BATCH_BOUNDS_SQL})
SELECT source_table, last_processed_time, updated_at FROM ingest_marks
WHERE source_table NOT IN (SELECT source_table FROM bounds WHERE batch_rows > 0)
UNION ALL
SELECT source_table, max_ingestion_time, {AS_OF} FROM bounds WHERE batch_rows > 0
"""

NULL_SHARE_CHECK_SQL = f"""
SELECT 'order_versions' AS table_name, 'user_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE user_id IS NULL) AS nulls,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE user_id IS NULL) / count(*) END AS null_share,
       count(*) > 0 AND coalesce(count(*) FILTER (WHERE user_id IS NULL) / count(*) <= 0.01, false) AS passed
FROM ({CURRENT_VERSIONS_SQL}) c
"""

UNIQUENESS_CHECK_SQL = f"""
SELECT 'order_versions' AS table_name, 'order_id' AS column_name, count(*) AS rows,
       count(DISTINCT order_id) AS distinct_values,
       count(*) > 0 AND count(DISTINCT order_id) = count(*) AS passed
FROM ({CURRENT_VERSIONS_SQL}) c
"""

RANGE_CHECK_SQL = f"""
SELECT 'order_versions' AS table_name, 'amount' AS column_name, min(amount) AS min_value, max(amount) AS max_value,
       coalesce(count(amount) > 0 AND min(amount) >= 0 AND max(amount) <= 1000000, false) AS passed
FROM ({CURRENT_VERSIONS_SQL}) c
"""

FRESHNESS_CHECK_SQL = f"""
SELECT 'bronze_orders' AS table_name, '_bronze_ingestion_time' AS column_name,
       max(_bronze_ingestion_time) AS latest,
       (epoch_us({AS_OF}) - epoch_us(max(_bronze_ingestion_time))) / 3600000000.0 AS age_hours,
       coalesce((epoch_us({AS_OF}) - epoch_us(max(_bronze_ingestion_time))) / 3600000000.0 <= 24, false) AS passed
FROM bronze_orders
"""

HISTORY_PROFILE_SQL = f"""
SELECT 'order_versions' AS table_name, {AS_OF} AS metric_time, count(*) AS total_rows,
       count(*) FILTER (WHERE is_current) AS current_rows, count(DISTINCT order_id) AS unique_orders,
       count(*) FILTER (WHERE amount < 0) AS negative_amounts,
       count(*) FILTER (WHERE order_date IS NULL) AS null_order_dates
FROM order_versions
"""

_LENIENT = "regexp_replace(order_date, '^\\s+|\\s+$', '', 'g')"
_LENIENT_RE = "'^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([ T].*)?$'"
_LENIENT_DATE = (
    f"CASE WHEN regexp_matches({_LENIENT}, {_LENIENT_RE}) THEN CAST(try_strptime("
    f"regexp_extract({_LENIENT}, {_LENIENT_RE}, 1) || '-' || lpad(regexp_extract({_LENIENT}, {_LENIENT_RE}, 2), 2, '0')"
    f" || '-' || lpad(regexp_extract({_LENIENT}, {_LENIENT_RE}, 3), 2, '0'), '%Y-%m-%d') AS DATE) END"
)

BRONZE_PROFILE_SQL = f"""
SELECT {AS_OF} AS metric_time, s.source_table AS table_name, count(*) AS record_count,
       count(DISTINCT order_id) AS unique_orders, min({_LENIENT_DATE}) AS earliest_order,
       max({_LENIENT_DATE}) AS latest_order, max(_bronze_ingestion_time) AS last_ingestion_time
FROM bronze_orders b JOIN {_SOURCES} ON b._source_system = s.system
GROUP BY s.source_table
"""

PROCESSING_LAG_SQL = f"""
WITH srcs AS (
  SELECT source_table FROM ingest_marks UNION SELECT source_table FROM {_SOURCES}
), latest AS (
  SELECT _source_system, max(_bronze_ingestion_time) AS bronze_latest FROM bronze_orders GROUP BY 1
), j AS (
  SELECT x.source_table, l.bronze_latest, m.last_processed_time AS mark,
         (epoch_us(l.bronze_latest) - epoch_us(m.last_processed_time)) / 60000000.0 AS lag
  FROM srcs x
  LEFT JOIN {_SOURCES} ON s.source_table = x.source_table
  LEFT JOIN latest l ON l._source_system = s.system
  LEFT JOIN ingest_marks m ON m.source_table = x.source_table
)
SELECT source_table, bronze_latest, mark,
       CASE WHEN bronze_latest IS NOT NULL AND mark IS NOT NULL THEN lag END AS lag_minutes,
       CASE WHEN bronze_latest IS NULL THEN 'NO_DATA' WHEN mark IS NULL THEN 'UNPROCESSED'
            WHEN lag > 30 THEN 'WARN' ELSE 'OK' END AS status,
       CASE WHEN bronze_latest IS NULL THEN NULL WHEN mark IS NULL THEN 'CRITICAL'
            WHEN lag > 30 THEN 'WARNING' END AS severity
FROM j
"""

REVENUE_BY_SOURCE_SQL = f"""
SELECT _source_system, order_date, count(*) AS orders,
       count(*) FILTER (WHERE status = 'completed') AS completed_orders,
       coalesce({money_sum(_completed('amount'))}, 0.0) AS completed_revenue
FROM ({LATEST_VALID_ORDERS_SQL}) d GROUP BY _source_system, order_date
"""

CUSTOMER_COHORTS_SQL = f"""
WITH months AS (
  SELECT user_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS n,
         sum({_cents(_completed('amount'))}) AS c,
         sum(CASE WHEN NOT isfinite({_completed('amount')}) THEN {_completed('amount')} END) AS s
  FROM ({CURRENT_VERSIONS_SQL}) v WHERE user_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
), cohorts AS (
  SELECT *, min(order_month) OVER (PARTITION BY user_id) AS cohort_month FROM months
)
SELECT cohort_month, order_month, CAST(date_diff('month', cohort_month, order_month) AS INTEGER) AS months_since_first,
       count(*) AS active_customers, sum(n) AS orders,
       CASE WHEN sum(s) IS NOT NULL THEN sum(s) ELSE CAST(coalesce(sum(c), 0) AS DOUBLE) / 100.0 END AS completed_revenue
FROM cohorts GROUP BY cohort_month, order_month
"""

# Query name -> SQL stating its result.
ACTIVE_CUSTOMERS_SQL = f"""
WITH days AS (SELECT DISTINCT user_id, order_date FROM ({CURRENT_VERSIONS_SQL}) c WHERE user_id IS NOT NULL AND order_date IS NOT NULL),
visits AS (SELECT *, lag(order_date) OVER (PARTITION BY user_id ORDER BY order_date) AS previous FROM days)
SELECT order_date,
       (SELECT count(DISTINCT a.user_id) FROM days a WHERE a.order_date BETWEEN v.order_date - 30 AND v.order_date) AS active_customers,
       count(*) FILTER (previous IS NULL) AS new_customers, count(*) FILTER (order_date - previous > 30) AS returned_customers
FROM visits v GROUP BY order_date
"""

PENDING_TIMES_SQL = f"""
WITH valid AS (SELECT order_id, user_id, status, _bronze_ingestion_time AS seen FROM ({VALIDATED_ORDERS_SQL}) v WHERE reason IS NULL),
since AS (SELECT order_id, user_id, min(seen) AS since FROM valid WHERE status = 'pending' GROUP BY ALL),
waits AS (
  SELECT s.order_id, s.user_id, s.since, min(v.seen) AS until
  FROM since s LEFT JOIN valid v ON v.order_id = s.order_id AND v.user_id = s.user_id AND v.status <> 'pending' AND v.seen > s.since GROUP BY ALL
),
hours AS (SELECT *, (epoch_us(until) - epoch_us(since)) / 3600000000.0 AS hours FROM waits)
SELECT CAST(date_trunc('week', timezone('UTC', since)) AS DATE) AS week_start, count(*) AS orders, count(until) AS settled,
       count(*) - count(until) AS still_pending, quantile_disc(hours, 0.5) AS median_hours, quantile_disc(hours, 0.95) AS p95_hours
FROM hours GROUP BY 1
"""

BY_QUERY = {
    "normalize_orders": NORMALIZED_ORDERS_SQL,
    "validate_orders": VALIDATED_ORDERS_SQL,
    "dedup_latest": LATEST_VALID_ORDERS_SQL,
    "finalize_orders": FINALIZED_ORDERS_SQL,
    "quarantine_reasons": QUARANTINE_REASON_COUNTS_SQL,
    "load_outcomes": LOAD_OUTCOMES_SQL,
    "daily_orders": DAILY_ORDER_FACTS_SQL,
    "customer_summary": CUSTOMER_FACTS_SQL,
    "hourly_orders": HOURLY_ORDER_FACTS_SQL,
    "date_dimension": ORDER_CALENDAR_SQL,
    "daily_calendar": DAILY_CALENDAR_SQL,
    "customer_rank": CUSTOMER_RANK_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "hourly_trend": HOURLY_TREND_SQL,
    "daily_orders_from_raw": DAILY_FACTS_FROM_RAW_SQL,
    "late_orders_report": LATE_ORDERS_SQL,
    "active_customers": ACTIVE_CUSTOMERS_SQL,
    "pending_times": PENDING_TIMES_SQL,
    "current_rows": CURRENT_VERSIONS_SQL,
    "history_as_of": HISTORY_AS_OF_SQL,
    "history_integrity": HISTORY_PROBLEMS_SQL,
    "history_changes_between": CHANGES_BETWEEN_SQL,
    "status_transitions": STATUS_TRANSITIONS_SQL,
    "order_id_conflicts": ORDER_ID_CONFLICTS_SQL,
    "scd2_merge": MERGED_HISTORY_SQL,
    "restore_and_reload": RELOADED_HISTORY_SQL,
    "history_repair": REPAIRED_HISTORY_SQL,
    "merge_late_orders": LATE_MERGED_HISTORY_SQL,
    "silver_reconcile": SILVER_GAPS_SQL,
    "revenue_restatement": REVENUE_RESTATEMENT_SQL,
    "bronze_to_silver": KAFKA_LOAD_HISTORY_SQL,
    "silver_from_all_sources": ALL_SOURCES_LOAD_HISTORY_SQL,
    "incremental_read": INCREMENTAL_KAFKA_ROWS_SQL,
    "batch_bounds": PENDING_BATCH_BOUNDS_SQL,
    "watermark_upsert": MOVED_MARKS_SQL,
    "check_not_null": NULL_SHARE_CHECK_SQL,
    "check_unique": UNIQUENESS_CHECK_SQL,
    "check_range": RANGE_CHECK_SQL,
    "check_freshness": FRESHNESS_CHECK_SQL,
    "history_metrics": HISTORY_PROFILE_SQL,
    "ingestion_metrics": BRONZE_PROFILE_SQL,
    "processing_lag": PROCESSING_LAG_SQL,
    "revenue_by_source": REVENUE_BY_SOURCE_SQL,
    "customer_cohorts": CUSTOMER_COHORTS_SQL,
}
