"""Data-quality checks whose results stay in DataFrames.

Each check is one aggregation returning a single row of measurements and a
``passed`` flag. A rule suite fuses every check that targets the same table
into one ``agg`` (one scan, one map-side-combined aggregation) and turns the
measurements into one result row per rule with ``inline``. Only the rule table,
which is configuration, is read to the driver.

Every check fails on empty input; equality with a limit passes.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from strata.operators.history import current_rows
from strata.operators.marks import collect_small
from strata.plans.clock import as_timestamp

log = logging.getLogger(__name__)

# Check kinds the suite knows; other kinds are skipped with a warning.
KNOWN_CHECKS = ("not_null", "unique", "range", "freshness")

DEFAULT_LAYER = "silver"
DEFAULT_MAX_AGE_HOURS = 24.0


RESULT_SCHEMA = (
    "rule_id int, check_name string, table_name string, layer string, passed boolean, message string, checked_at timestamp"
)


class QualityCheckFailed(RuntimeError):
    """Raised after the results are saved when at least one check failed."""


def _age_hours(latest: Column, as_of) -> Column:
    return (F.unix_micros(as_timestamp(as_of)) - F.unix_micros(latest)) / F.lit(3_600_000_000.0)


def check_not_null(df: DataFrame, column: str, threshold: float = 0.0, table_name: str = "") -> DataFrame:
    """Null share of ``column`` is at most ``threshold``."""
    m = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(column).isNull()).alias("nulls"))
    share = F.when(F.col("rows") > 0, F.col("nulls") / F.col("rows"))
    return m.select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        "rows",
        "nulls",
        share.alias("null_share"),
        ((F.col("rows") > 0) & F.coalesce(share <= F.lit(float(threshold)), F.lit(False))).alias("passed"),
    )


def _unique_columns(column: str | Sequence[str]) -> list[str]:
    if isinstance(column, str):
        return [c.strip() for c in column.split(",")]
    return list(column)


def check_unique(df: DataFrame, column: str | Sequence[str], table_name: str = "") -> DataFrame:
    """No value of ``column`` occurs twice, and none is null.

    ``column`` may name several columns (a list, or names joined by commas):
    the combination must be unique, and a row with any null part fails.
    """
    cols = _unique_columns(column)
    m = df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(*[F.col(c) for c in cols]).alias("distinct_values"))
    return m.select(
        F.lit(table_name).alias("table_name"),
        F.lit(",".join(cols)).alias("column_name"),
        "rows",
        "distinct_values",
        ((F.col("rows") > 0) & (F.col("distinct_values") == F.col("rows"))).alias("passed"),
    )


def _range_passed(lo: Column, hi: Column, n: Column, min_value, max_value) -> Column:
    ok = n > 0
    if min_value is not None:
        ok = ok & (lo >= F.lit(float(min_value)))
    if max_value is not None:
        ok = ok & (hi <= F.lit(float(max_value)))
    return F.coalesce(ok, F.lit(False))


def check_range(df: DataFrame, column: str, min_value=None, max_value=None, table_name: str = "") -> DataFrame:
    """Non-null values lie within the inclusive bounds (either may be None)."""
    c = F.col(column)
    m = df.agg(F.min(c).alias("min_value"), F.max(c).alias("max_value"), F.count(c).alias("_n"))
    return m.select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col("min_value").cast("double").alias("min_value"),
        F.col("max_value").cast("double").alias("max_value"),
        _range_passed(F.col("min_value"), F.col("max_value"), F.col("_n"), min_value, max_value).alias("passed"),
    )


def check_freshness(df: DataFrame, column: str, max_age_hours: float = DEFAULT_MAX_AGE_HOURS, as_of=None,
                    table_name: str = "") -> DataFrame:
    """The newest value of ``column`` is at most ``max_age_hours`` old at ``as_of``."""
    m = df.agg(F.max(F.col(column)).alias("latest"))
    age = _age_hours(F.col("latest"), as_of)
    return m.select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        "latest",
        age.alias("age_hours"),
        F.coalesce(age <= F.lit(float(max_age_hours)), F.lit(False)).alias("passed"),
    )


@dataclass(frozen=True)
class Rule:
    """One configured check."""

    rule_id: int
    table_name: str
    column_name: str
    check: str
    layer: str | None = None
    current_only: bool = False
    threshold: float | None = None
    min_value: float | None = None
    max_value: float | None = None
    max_age_hours: float | None = None

    @property
    def check_name(self) -> str:
        return f"{self.check}:{self.column_name}"


def rules_from_table(rules: DataFrame) -> list[Rule]:
    """Read the rule table (configuration, so small) into ``Rule`` objects."""
    fields = Rule.__dataclass_fields__
    out = []
    for r in collect_small(rules):
        d = r.asDict()
        out.append(Rule(**{k: d.get(k) for k in fields}))
    return out


def _measures(rule: Rule, as_of) -> tuple[list[Column], Column, Column]:
    """Aggregates for one rule, plus its pass flag and message over those aggregates."""
    p = f"_r{rule.rule_id}_"
    c = F.col(rule.column_name)
    if rule.check == "not_null":
        limit = float(rule.threshold or 0.0)
        aggs = [F.count(F.lit(1)).alias(p + "rows"), F.count_if(c.isNull()).alias(p + "nulls")]
        rows, nulls = F.col(p + "rows"), F.col(p + "nulls")
        share = F.when(rows > 0, nulls / rows)
        passed = (rows > 0) & F.coalesce(share <= F.lit(limit), F.lit(False))
        msg = F.format_string(f"%d of %d rows null (share %s, limit {limit})", nulls, rows, share.cast("string"))
    elif rule.check == "unique":
        parts = [F.col(x) for x in _unique_columns(rule.column_name)]
        aggs = [F.count(F.lit(1)).alias(p + "rows"), F.count_distinct(*parts).alias(p + "distinct")]
        rows, distinct = F.col(p + "rows"), F.col(p + "distinct")
        passed = (rows > 0) & (distinct == rows)
        msg = F.format_string("%d distinct non-null values in %d rows", distinct, rows)
    elif rule.check == "range":
        aggs = [F.min(c).alias(p + "min"), F.max(c).alias(p + "max"), F.count(c).alias(p + "n")]
        lo, hi, n = F.col(p + "min"), F.col(p + "max"), F.col(p + "n")
        passed = _range_passed(lo, hi, n, rule.min_value, rule.max_value)
        msg = F.format_string(
            f"min %s, max %s over %d values (bounds {rule.min_value}, {rule.max_value})",
            lo.cast("string"), hi.cast("string"), n,
        )
    elif rule.check == "freshness":
        limit = float(rule.max_age_hours if rule.max_age_hours is not None else DEFAULT_MAX_AGE_HOURS)
        aggs = [F.max(c).alias(p + "latest")]
        age = _age_hours(F.col(p + "latest"), as_of)
        passed = F.coalesce(age <= F.lit(limit), F.lit(False))
        msg = F.format_string(
            f"latest %s, age %s hours (limit {limit})", F.col(p + "latest").cast("string"), age.cast("string")
        )
    else:
        raise ValueError(f"unknown check kind {rule.check!r}")
    return aggs, passed, F.coalesce(msg, F.lit("no measurement"))


def _result(rule: Rule, passed: Column, message: Column) -> Column:
    return F.struct(
        F.lit(int(rule.rule_id)).alias("rule_id"),
        F.lit(rule.check_name).alias("check_name"),
        F.lit(rule.table_name).alias("table_name"),
        F.lit(rule.layer or DEFAULT_LAYER).alias("layer"),
        passed.alias("passed"),
        message.alias("message"),
    )


def _require_comparable(df: DataFrame, rule: Rule) -> None:
    """Text has no range and no age: comparing it would fail at its first odd value."""
    if rule.check in ("range", "freshness") and isinstance(df.select(rule.column_name).schema[0].dataType, StringType):
        raise TypeError(f"column {rule.column_name} is text")


def _evaluate_group(rules: list[Rule], resolve: Callable[[str], DataFrame], as_of) -> DataFrame:
    """One aggregation for rules on the same rows of one table."""
    df = resolve(rules[0].table_name)
    if rules[0].current_only:
        df = current_rows(df)
    aggs, rows = [], []
    for r in rules:
        _require_comparable(df, r)
        a, passed, msg = _measures(r, as_of)
        aggs.extend(a)
        rows.append(_result(r, passed, msg))
    out = df.agg(*aggs).select(F.inline(F.array(*rows)))
    out.schema  # resolves all columns now
    return out


def _evaluate_each(rules: list[Rule], resolve: Callable[[str], DataFrame], as_of, spark: SparkSession) -> list[DataFrame]:
    """The rules one by one; one that cannot be measured gives a failed result that says why."""
    parts = []
    for r in rules:
        try:
            parts.append(_evaluate_group([r], resolve, as_of))
        except Exception as exc:  # whatever a table's reader raises
            reason = str(exc).splitlines()[0] if str(exc) else type(exc).__name__
            log.warning("quality rule %s cannot be measured: %s", r.rule_id, reason)
            failed = _result(r, F.lit(False), F.lit(f"cannot be measured: {reason}"))
            parts.append(spark.range(1).select(F.inline(F.array(failed))))
    return parts


def evaluate_rules(
    rules: list[Rule],
    resolve: Callable[[str], DataFrame] | Mapping[str, DataFrame],
    as_of=None,
) -> DataFrame:
    """One result row per known rule; rules on the same table share one aggregation.

    A rule whose table or column cannot be read fails, and the others still run.
    """
    spark = SparkSession.active()
    if isinstance(resolve, Mapping):
        tables = resolve
        resolve = tables.__getitem__
    known = []
    for r in rules:
        if r.check in KNOWN_CHECKS:
            known.append(r)
        else:
            log.warning("skipping quality rule %s: unknown check kind %r", r.rule_id, r.check)
    groups: dict[tuple[str, bool], list[Rule]] = {}
    for r in known:
        groups.setdefault((r.table_name, bool(r.current_only)), []).append(r)
    parts = []
    for group in groups.values():
        try:
            parts.append(_evaluate_group(group, resolve, as_of))
        except Exception:  # find out which of them
            parts.extend(_evaluate_each(group, resolve, as_of, spark))
    if not parts:
        return spark.createDataFrame([], RESULT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("checked_at", as_timestamp(as_of))


def run_suite(
    rules: list[Rule],
    resolve,
    results_path: str,
    as_of=None,
    raise_on_failure: bool = True,
) -> DataFrame:
    """Evaluate the rules, append the results to ``results_path``, then fail if any failed.

    Each run appends its own ``run_id`` partition, and the outcome is read back
    from what was written, so a failed run still leaves its evidence in the log.
    Returns this run's rows.
    """
    run_id = uuid.uuid4().hex
    results = evaluate_rules(rules, resolve, as_of).withColumn("run_id", F.lit(run_id))
    results.write.mode("append").partitionBy("run_id").option("mergeSchema", "true").parquet(results_path)
    saved = results.sparkSession.read.schema(results.schema).parquet(results_path).filter(F.col("run_id") == run_id).drop("run_id")
    if raise_on_failure:
        failed = [r["check_name"] for r in saved.filter(~F.col("passed")).select("check_name").collect()]
        if failed:
            raise QualityCheckFailed(f"quality checks failed: {', '.join(sorted(set(failed)))}")
    return saved
