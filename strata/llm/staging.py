"""Intermediate tables in the cluster's shared folder.

A staged table cuts lineage: a lost executor costs the tasks that it ran, not
the steps before the table, and a table read twice is computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.session import run_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of this run and read it back."""
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")
