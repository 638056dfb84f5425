"""Tables under fixed names in Spark's catalogue, replaced and extended without losing readers.

A name is a view over the table that holds the rows at present. Replacing writes a
new table and then points the view at it, so a failed write leaves everything as it
was, and readers see either all old or all new rows. Appending and rewriting single
partitions happen in place, by Spark's own commit protocol.

Views and tables live in the catalogue, where every session of the application
finds them, and later applications too if the catalogue is a lasting metastore.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HOLDER = "strata.rows_in"


def quoted(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


@dataclass(frozen=True)
class Lake:
    """The named tables of one database, whose files lie under ``folder``."""

    spark: SparkSession
    database: str
    folder: str

    def __post_init__(self) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{quoted(self.folder)}'")

    def named(self, table: str) -> str:
        return f"{self.database}.{table}"

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.named(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.named(table))

    def _holder(self, table: str) -> str:
        return self.spark.sql(f"SHOW TBLPROPERTIES {self.named(table)} ('{HOLDER}')").first()["value"]

    def _new_holder(self, table: str, rows: DataFrame, partition_by: tuple[str, ...]) -> str:
        holder = self.named(f"{table}_{uuid.uuid4().hex[:12]}")
        # Rows of one partition are written together; a very large partition is split again.
        rows = rows.hint("rebalance", *partition_by) if partition_by else rows
        rows.write.partitionBy(*partition_by).format("parquet").saveAsTable(holder)
        return holder

    def publish(self, table: str, sql: str, holder: str = "") -> None:
        """Let ``table`` name the rows that ``sql`` returns, from now on."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.named(table)} TBLPROPERTIES ('{HOLDER}' = '{holder}') AS {sql}")

    def _point(self, table: str, holder: str, columns: list[str]) -> None:
        self.publish(table, f"SELECT {', '.join(f'`{c}`' for c in columns)} FROM {holder}", holder)

    def replace(self, table: str, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Replace all rows and the schema. ``rows`` may come from the table itself."""
        self._point(table, self._new_holder(table, rows, partition_by), rows.columns)
        return self.read(table)

    def replace_all(self, tables: Mapping[str, DataFrame], partition_by: Mapping[str, Sequence[str]] | None = None) -> None:
        """Replace several tables, none before all are written. The writes share the cluster."""
        partition_by = partition_by or {}
        with ThreadPoolExecutor(max_workers=4) as pool:
            written = {t: pool.submit(self._new_holder, t, rows, tuple(partition_by.get(t, ()))) for t, rows in tables.items()}
        holders = {t: w.result() for t, w in written.items()}
        for table, holder in holders.items():
            self._point(table, holder, tables[table].columns)

    def _fitted(self, table: str, rows: DataFrame) -> tuple[str, DataFrame]:
        """The holder of ``table``, with new columns added, and ``rows`` in its column order."""
        holder, known = self._holder(table), self.read(table).columns
        lower = {c.lower() for c in known}
        new = [f for f in rows.schema.fields if f.name.lower() not in lower]
        if new:
            self.spark.sql(f"ALTER TABLE {holder} ADD COLUMNS ({', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in new)})")
            self._point(table, holder, [*known, *[f.name for f in new]])
        held = {c.lower() for c in rows.columns}
        target = self.spark.table(holder)
        return holder, rows.select(
            *[F.col(f"`{f.name}`") if f.name.lower() in held else F.lit(None).cast(f.dataType).alias(f.name) for f in target.schema.fields]
        )

    def append(self, table: str, rows: DataFrame, *partition_by: str) -> None:
        """Add rows; new columns are null in earlier rows. Creates the table if it is absent."""
        if not self.has(table):
            self.replace(table, rows, *partition_by)
            return
        holder, fitted = self._fitted(table, rows)
        fitted.write.insertInto(holder)

    def rewrite(self, table: str, rows: DataFrame, *partition_by: str) -> None:
        """Replace the partitions that ``rows`` fall into and keep all others. Creates the table if it is absent.

        The rows are computed in full before anything is replaced, so they may come from the table itself.
        """
        if not self.has(table):
            self.replace(table, rows, *partition_by)
            return
        holder, fitted = self._fitted(table, self.spark.table(self._new_holder(f"{table}_next", rows, partition_by)))
        # Dynamic mode replaces only partitions that receive rows; the setting belongs to the session.
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        fitted.write.insertInto(holder, overwrite=True)
