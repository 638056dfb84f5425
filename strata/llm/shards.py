"""Even shards by histogram sort.

Every row gets a position on a 64-bit ring: a hash of its content, with the
lowest bits drawn per row so that even a million identical rows are spread out.
The splitters between shards are then found by exact counting. Each round sums
the bytes between evenly spaced candidate keys inside the brackets that still
hold a splitter, and narrows each bracket to the cell where its target falls,
until the bytes below a candidate are within tolerance. Only then do the rows
move, once. Shards are thus consecutive runs of one random order, near equal in
bytes however uneven the texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.staging import read_table, stage

KEY_BITS = 64
IDENTICAL_BITS = 20
# Candidates per bracket and round: 2 ** PROBE_BITS.
PROBE_BITS = 10


def find_splitters(keyed: DataFrame, shards: int, tolerance: float) -> list[int]:
    """Keys that begin shards 1, 2, ...: the bytes below each are within ``tolerance`` shares of a shard from even.

    ``keyed`` has the columns ``key`` (long) and ``size`` (long). The driver sees
    at most ``shards * 2 ** PROBE_BITS`` sums a round, whatever the number of rows.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    slack = tolerance * total / shards
    found: dict[int, int] = {}
    # Splitter -> (first key of its bracket, bytes below that key).
    open_brackets = {i: (-(2 ** (KEY_BITS - 1)), 0) for i in range(1, shards)} if total else {}
    bits = KEY_BITS
    while open_brackets:
        finer = bits - min(PROBE_BITS, bits)
        inside = keyed
        if bits < KEY_BITS:
            prefixes = sorted({low >> bits for low, _ in open_brackets.values()})
            inside = keyed.filter(F.shiftright("key", bits).isin(prefixes))
        sums = inside.groupBy(F.shiftright("key", finer).alias("cell")).agg(F.sum("size"), F.count("*")).collect()
        cells: dict[int, list] = {}
        for cell, size, rows in sorted(sums):
            prefix = cell << finer >> bits if bits < KEY_BITS else -1
            cells.setdefault(prefix, []).append((cell << finer, size, rows))
        narrowed = {}
        for i, (low, below) in open_brackets.items():
            target = total * i / shards
            for start, size, rows in cells[low >> bits]:
                if below + size >= target:
                    break
                below += size
            before, after = target - below, below + size - target
            if min(before, after) <= slack or rows == 1 or finer == 0:
                found[i] = start if before <= after else start + (1 << finer)
            else:
                narrowed[i] = (start, below)
        open_brackets, bits = narrowed, finer
    return [found[i] for i in sorted(found)]


def _shard_of(key: Column, splitters: list[int], first: int = 0) -> Column:
    """The number of splitters at or below ``key``, as a balanced tree of comparisons."""
    if not splitters:
        return F.lit(first)
    middle = len(splitters) // 2
    # A splitter past the largest key leaves the shards after it empty.
    if splitters[middle] >= 2 ** (KEY_BITS - 1):
        return _shard_of(key, splitters[:middle], first)
    return F.when(key < splitters[middle], _shard_of(key, splitters[:middle], first)).otherwise(
        _shard_of(key, splitters[middle + 1 :], first + middle + 1)
    )


def shard_evenly(
    rows: DataFrame, size: Column, shards: int, tolerance: float = 0.001, rows_per_cell: int = 100_000
) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in each shard).

    ``size`` weighs a row in bytes; null counts as 0. Columns already named
    ``shard`` or ``slot`` are replaced. Repeated rows are kept, each with a slot
    of its own. An empty table stays empty.
    """
    rows = rows.drop("shard", "slot")
    content = F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]) if rows.columns else F.lit(0)
    own = F.xxhash64(F.monotonically_increasing_id())
    key = F.shiftleft(F.shiftright(content, IDENTICAL_BITS), IDENTICAL_BITS).bitwiseOR(
        F.shiftrightunsigned(own, KEY_BITS - IDENTICAL_BITS)
    )
    keyed = stage(
        rows.select(
            F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
            F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
            key.alias("key"),
        ),
        "shard-keys",
    )
    splitters = find_splitters(keyed, shards, tolerance)
    # Slots are numbered inside cells of the key range, whose row counts are even by the hash.
    cell_bits = max(1, (keyed.count() // rows_per_cell).bit_length())
    placed = keyed.select(
        "row", "key", _shard_of(F.col("key"), splitters).alias("shard"), F.shiftright("key", KEY_BITS - cell_bits).alias("cell")
    )
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", "cell")
        .agg(F.count("*").alias("n"))
        .select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    )
    return (
        placed.withColumn("place", F.row_number().over(Window.partitionBy("shard", "cell").orderBy("key")))
        .join(offsets, ["shard", "cell"])
        .select("row.*", "shard", (F.col("offset") + F.col("place") - 1).alias("slot"))
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes, each with its text's size and checksum."""
    text = F.col("text").cast("binary")
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.coalesce(F.crc32(text), F.lit(0)).cast("long").alias("text_crc32"),
    )
    return shard_evenly(docs, F.col("size"), shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
