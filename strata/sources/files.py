"""CSV order files from a landing folder: parsing, header drift, schema growth, rescue.

Files arrive as rows of Spark's ``binaryFile`` shape (``path,
modificationTime, length, content``), whether read in batch, streamed from the
landing folder, or replayed from a table. Parsing is done per file row with
built-in functions: the content is split into lines and exploded, so the
header travels in the same row as its lines and binding columns by header name
needs no join or shuffle.

Rules: a leading UTF-8 byte-order mark and line-ending CRs are removed; the
first line is the header; empty lines are skipped; fields are comma-separated
with double-quote quoting; values bind to columns by header name (so reordered
headers land correctly); empty fields are null and missing trailing fields are
null. Values that do not fit (a non-numeric amount, surplus fields) are kept
in ``_rescued_data`` as JSON.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.plans.clock import as_timestamp

# Columns the Bronze file table always has, in order; amount is the one number.
BASE_COLUMNS = ("order_id", "user_id", "amount", "order_date", "status")
NUMERIC_COLUMNS = ("amount",)
LINEAGE_COLUMNS = (
    "_rescued_data", "_file_path", "_bronze_ingestion_time", "_bronze_ingestion_date", "_source_system", "_processing_timestamp", "_load_id",
)

# A plain decimal number, optionally signed, with an optional exponent.
_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _text(content: Column) -> Column:
    """A file's text; bytes that are not UTF-8 become replacement characters."""
    return F.regexp_replace(F.make_valid_utf8(content.cast("string")), "^\ufeff", "")


def header_line(content: Column) -> Column:
    """A file's first line, without byte-order mark and trailing CR."""
    return F.regexp_replace(F.substring_index(_text(content), "\n", 1), "\r$", "")


def header_columns(content: Column) -> Column:
    return F.split(header_line(content), ",", -1)


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def split_fields(line: Column) -> Column:
    """CSV fields of one line, quotes removed; empty fields become null.

    A comma separates fields where an even number of double quotes follows it.
    Lines without a double quote (nearly all) take a plain split. In the others
    such commas become line breaks, which a line has none of, and split there.
    """

    def mark(between_quotes: Column) -> Column:
        def part(text: Column, i: Column) -> Column:
            outside = (F.size(between_quotes) - i) % 2 == 1
            return F.when(outside, F.replace(text, F.lit(","), F.lit("\n"))).otherwise(text)

        return F.array_join(F.transform(between_quotes, part), '"')

    # Inside transform the line is cut at its quotes once, not again for every part.
    marked = F.transform(F.array(F.split(line, '"', -1)), mark)[0]
    parts = F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(F.split(marked, "\n", -1))
    return F.transform(F.transform(parts, _unquote), lambda x: F.nullif(x, F.lit("")))


def file_lines(files: DataFrame) -> DataFrame:
    """One row per non-empty data line: path, line number (header is 1), header in lower case, fields."""
    # Decode each file and take its header once, before the explode; otherwise
    # the header would be recomputed from the whole content for every line.
    decoded = files.select(
        "path",
        "modificationTime",
        _text(F.col("content")).alias("_text"),
    ).select(
        "path",
        "modificationTime",
        F.split(F.lower(F.regexp_replace(F.substring_index("_text", "\n", 1), "\r$", "")), ",", -1).alias("_header"),
        F.split("_text", "\n", -1).alias("_lines"),
    )
    exploded = decoded.select(
        "path", "modificationTime", "_header", F.posexplode("_lines").alias("_pos", "_line")
    )
    line = F.regexp_replace(F.col("_line"), "\r$", "")
    return exploded.filter((F.col("_pos") >= 1) & (line != "")).select(
        "path",
        "modificationTime",
        (F.col("_pos") + 1).cast("int").alias("line_number"),
        "_header",
        split_fields(line).alias("_fields"),
    )


def _field(name: str) -> Column:
    pos = F.array_position(F.col("_header"), name.lower())
    return F.when(pos > 0, F.try_element_at(F.col("_fields"), pos.cast("int")))


def bind_lines(lines: DataFrame, columns: Sequence[str] = BASE_COLUMNS,
               numeric: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Bind each line's fields to ``columns`` by header name and rescue misfits."""
    raw = {c: _field(c) for c in columns}
    values, misfit = {}, {}
    for c in columns:
        if c in numeric:
            ok = raw[c].rlike(_NUMBER)
            values[c] = F.when(ok, F.trim(raw[c]).try_cast("double"))
            misfit[c] = F.when(raw[c].isNotNull() & ~ok, raw[c])
        else:
            values[c] = raw[c]
    n_header, n_fields = F.size("_header"), F.size("_fields")
    extra = F.when(n_fields > n_header, F.slice(F.col("_fields"), n_header + 1, n_fields - n_header))
    rescued_members = [misfit[c].alias(c) for c in misfit] + [extra.alias("_extra")]
    any_misfit = F.lit(False)
    for m in [*misfit.values(), extra]:
        any_misfit = any_misfit | m.isNotNull()
    return lines.select(
        "path",
        "modificationTime",
        "line_number",
        *[values[c].alias(c) for c in columns],
        F.when(any_misfit, F.to_json(F.struct(*rescued_members))).alias("_rescued_data"),
    )


def parse_files(files: DataFrame, columns: Sequence[str] = BASE_COLUMNS) -> DataFrame:
    """All data lines of the files bound to ``columns``."""
    return bind_lines(file_lines(files), columns)


def observed_columns(files: DataFrame) -> list[str]:
    """Every column name seen in any header, base columns first, then in first-seen order.

    Only distinct header names reach the driver, a set bounded by the schema.
    An empty name is no column, and of names that differ only in case, which a
    table cannot tell apart, the first one seen stands for all.
    """
    names = (
        files.select(F.posexplode(header_columns(F.col("content"))).alias("_i", "name"), "modificationTime", "path")
        .groupBy("name")
        .agg(F.min(F.struct("modificationTime", "path", "_i")).alias("_first"))
        .orderBy("_first")
        .collect()
    )
    columns = {c.lower(): c for c in BASE_COLUMNS}
    for r in names:
        if r["name"]:
            columns.setdefault(r["name"].lower(), r["name"])
    return list(columns.values())


def json_records(lines: DataFrame) -> DataFrame:
    """JSON lines (``path``, ``value``) as one map of raw texts each; a line that is no object is kept whole."""
    values = F.from_json("value", "map<string,string>")
    return lines.filter(F.trim("value") != "").select("path", values.alias("_values"), F.when(values.isNull(), F.col("value")).alias("_line"))


def typed_records(rows: DataFrame) -> DataFrame:
    """Rows of typed columns beside ``path`` as one map of texts each; nested values become JSON."""
    fields = [f for f in rows.schema.fields if f.name != "path"]
    texts = [
        F.to_json(F.col(f"`{f.name}`")) if f.dataType.typeName() in ("struct", "array", "map", "variant") else F.col(f"`{f.name}`").cast("string")
        for f in fields
    ]
    values = F.map_from_arrays(F.array(*[F.lit(f.name) for f in fields]), F.array(*texts))
    return rows.select("path", values.alias("_values"), F.lit(None).cast("string").alias("_line"))


def record_columns(records: DataFrame) -> list[str]:
    """Every member of the records, base columns first. Only distinct names reach the driver."""
    names = [r[0] for r in records.select(F.explode(F.map_keys("_values"))).distinct().collect()]
    columns = {c.lower(): c for c in BASE_COLUMNS}
    for name in sorted(filter(None, names)):
        columns.setdefault(name.lower(), name)
    return list(columns.values())


def bind_records(records: DataFrame, columns: Sequence[str], numeric: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Bind records to ``columns`` by name, in any case. An amount that is no number, and a broken line, are rescued."""
    by_name = F.transform_keys("_values", lambda name, _: F.lower(name))
    bound = records.withColumn("_by_name", by_name)
    raw = {c: F.try_element_at("_by_name", F.lit(c.lower())) for c in columns}
    values = {c: raw[c].try_cast("double") if c in numeric else raw[c] for c in columns}
    misfit = {c: F.when(raw[c].isNotNull() & values[c].isNull(), raw[c]) for c in columns if c in numeric}
    rescued = F.struct(*[m.alias(c) for c, m in misfit.items()], F.col("_line"))
    any_misfit = F.coalesce(*misfit.values(), "_line").isNotNull()
    return bound.select("path", *[v.alias(c) for c, v in values.items()], F.when(any_misfit, F.to_json(rescued)).alias("_rescued_data"))


def to_bronze(parsed: DataFrame, columns: Sequence[str], as_of=None) -> DataFrame:
    """Parsed lines as Bronze file rows with lineage columns."""
    ts = as_timestamp(as_of)
    return parsed.select(
        *columns,
        "_rescued_data",
        F.col("path").alias("_file_path"),
        ts.alias("_bronze_ingestion_time"),
        F.to_date(ts).alias("_bronze_ingestion_date"),
        F.lit("cloud_files").alias("_source_system"),
        ts.alias("_processing_timestamp"),
        F.lit(None).cast("string").alias("_load_id"),
    )


def header_drift(files: DataFrame) -> DataFrame:
    """Files grouped by exact header line, with first and last arrival and the column list."""
    return (
        files.select(header_line(F.col("content")).alias("header"), "modificationTime")
        .groupBy("header")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.min("modificationTime").alias("first_seen"),
            F.max("modificationTime").alias("last_seen"),
        )
        .withColumn("columns", F.split("header", ",", -1))
    )


def schema_evolution(files: DataFrame, numeric: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Every header column: its type, the earliest file that has it, and how many files do."""
    cols = files.select(
        "path", "modificationTime", F.explode(F.array_distinct(header_columns(F.col("content")))).alias("column_name")
    )
    return (
        cols.groupBy("column_name")
        .agg(
            F.min(F.struct("modificationTime", "path")).alias("_first"),
            F.count(F.lit(1)).alias("files"),
        )
        .select(
            "column_name",
            F.when(F.col("column_name").isin(*numeric), "double").otherwise("string").alias("data_type"),
            F.col("_first.path").alias("first_seen_path"),
            F.col("_first.modificationTime").alias("first_seen_time"),
            "files",
        )
    )


def rescued_lines(files: DataFrame) -> DataFrame:
    """Data lines whose values did not fit, with what was rescued."""
    return (
        parse_files(files)
        .filter(F.col("_rescued_data").isNotNull())
        .select("path", "line_number", "_rescued_data")
    )
