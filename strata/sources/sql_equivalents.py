"""Topic and landing-folder reports restated as DuckDB SQL over the named tables.

Each constant states what one job returns when ``order_messages`` and
``landing_files`` are registered as views; tests run both and compare.
"""

from __future__ import annotations

OFFSET_ORDER_SQL = """
SELECT "partition", "offset", "timestamp", value FROM order_messages ORDER BY "partition", "offset"
"""

PARTITION_OFFSET_RANGES_SQL = """
SELECT "partition", count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       count(*) - count(DISTINCT "offset") AS repeated_offsets,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM order_messages GROUP BY "partition"
"""

REDELIVERED_PAYLOADS_SQL = """
SELECT value, count(DISTINCT struct_pack(p := "partition", o := "offset")) AS copies,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
       count(DISTINCT "partition") AS partitions
FROM order_messages WHERE value IS NOT NULL GROUP BY value
HAVING count(DISTINCT struct_pack(p := "partition", o := "offset")) >= 2
"""

_HEADER = (
    "regexp_replace(regexp_replace(split_part(decode(content), chr(10), 1), '^\\x{FEFF}', ''), "
    "chr(13) || '$', '')"
)

HEADER_GROUPS_SQL = f"""
SELECT header, count(*) AS files, min(modificationTime) AS first_seen, max(modificationTime) AS last_seen,
       string_split(header, ',') AS columns
FROM (SELECT {_HEADER} AS header, modificationTime FROM landing_files) h
GROUP BY header
"""

HEADER_COLUMNS_FIRST_SEEN_SQL = f"""
SELECT column_name, CASE WHEN column_name = 'amount' THEN 'double' ELSE 'string' END AS data_type,
       arg_min(path, struct_pack(t := modificationTime, p := path)) AS first_seen_path,
       min(modificationTime) AS first_seen_time, count(*) AS files
FROM (
  SELECT path, modificationTime, unnest(list_distinct(string_split({_HEADER}, ','))) AS column_name
  FROM landing_files
) c GROUP BY column_name
"""

# Query name -> SQL stating its result.
BY_QUERY = {
    "messages_in_offset_order": OFFSET_ORDER_SQL,
    "partition_offset_ranges": PARTITION_OFFSET_RANGES_SQL,
    "redelivered_messages": REDELIVERED_PAYLOADS_SQL,
    "header_drift_report": HEADER_GROUPS_SQL,
    "file_schema_evolution": HEADER_COLUMNS_FIRST_SEEN_SQL,
}
