"""A global rank that does not funnel every row through one task.

``rank().over(Window.orderBy(v))`` has no partition key, so Spark moves the
whole input into a single partition. Here the value range is cut into buckets
at approximate quantiles; each bucket is ranked in its own task, and the rows
of all higher buckets are added as an offset. Equal values always fall in the
same bucket, so ties keep one rank and the ranks are exact. The only values
that reach the driver are the bucket bounds and sizes (one number per bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import shared_dir


def _bucket_of(value, bounds: list[float]):
    # Number of bounds above the value: 0 for the highest values.
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(float(b)) for b in bounds])
    return F.size(F.filter(arr, lambda b: b > value))


def rank_descending(
    df: DataFrame,
    value: str,
    out: str,
    buckets: int | None = None,
    accuracy: int = 10000,
) -> DataFrame:
    """Add ``out`` = 1 + the number of rows with a strictly greater ``value``.

    Null values are not ranked (``out`` is null for them). The input is
    checkpointed once to the session's shared checkpoint folder, so the
    quantile pass, the bucket sizes and the ranking read it instead of
    recomputing it; only ``buckets - 1`` bounds and ``buckets`` sizes reach the
    driver.
    """
    spark = df.sparkSession
    shared_dir(spark)
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(1, int(buckets))
    base = df.checkpoint(eager=True)
    v = F.col(value)
    bounds: list[float] = []
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        row = base.filter(v.isNotNull()).select(F.percentile_approx(v, probs, accuracy).alias("b")).first()
        if row is not None and row["b"] is not None:
            bounds = sorted({float(x) for x in row["b"] if x is not None})
    keyed = base.withColumn("_bucket", F.when(v.isNotNull(), _bucket_of(v, bounds)))
    sizes = {
        r["_bucket"]: r["n"]
        for r in keyed.filter(F.col("_bucket").isNotNull()).groupBy("_bucket").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    offsets, running = [], 0
    for b in sorted(sizes):
        offsets.extend([F.lit(b), F.lit(running)])
        running += sizes[b]
    offset = F.element_at(F.create_map(*offsets), F.col("_bucket")) if offsets else F.lit(None).cast("long")
    local = F.rank().over(Window.partitionBy("_bucket").orderBy(v.desc()))
    return (
        keyed.withColumn(out, F.when(v.isNotNull(), (offset + local).cast("long")))
        .drop("_bucket")
    )
