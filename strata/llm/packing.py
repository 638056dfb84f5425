"""Packing documents into training sequences by vector best fit.

A sequence has room for a number of tokens, of documents, and of attention cost
(the sum of squared lengths, since a token attends to its own document only).
Pieces go in by falling length. Each goes to the open sequence in which every
room suffices and the least is left over, measured as the weighted norm of the
remaining shares; without one it opens a new sequence.

Pieces are dealt at random into blocks of some ten thousand, packed side by side.
A block holds enough short pieces to fill its gaps, so its only loss is its last
few sequences.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.staging import read_table, stage
from strata.llm.tokens import END_ID, TOKENIZER_FILE, encoder

BLOCK_PIECES = 10_000


@dataclass(frozen=True)
class Room:
    """What one sequence holds, and how much each kind of room left over weighs."""

    tokens: int = 1024
    documents: int = 1024
    attention: int = 1024 * 1024
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)


def best_fit(lengths: np.ndarray, room: Room) -> tuple[np.ndarray, np.ndarray]:
    """The sequence (from 0) and offset of each piece. No piece may exceed the room of an empty sequence."""
    full = np.array([room.tokens, room.documents, room.attention], float)
    scale = np.array(room.weights) / full**2
    left = np.empty((3, 1024))
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_ids, n_open, made = np.empty(1024, np.int64), 0, 0
    shortest = lengths.min(initial=1)
    for i in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[i], 1, float(lengths[i]) ** 2])
        rest = left[:, :n_open] - need[:, None]
        norm = np.where((rest >= 0).all(0), scale @ (rest * rest), np.inf)
        at = int(norm.argmin()) if n_open else 0
        if not n_open or norm[at] == np.inf:
            if n_open == left.shape[1]:
                left, open_ids = np.concatenate((left, left), 1), np.concatenate((open_ids, open_ids))
            at = n_open
            left[:, at], open_ids[at] = full, made
            n_open, made = n_open + 1, made + 1
        sequence[i], offset[i] = open_ids[at], room.tokens - left[0, at]
        left[:, at] -= need
        if left[0, at] < shortest or left[1, at] < 1:  # closed: the last open one takes its place
            n_open -= 1
            left[:, at], open_ids[at] = left[:, n_open], open_ids[n_open]
    return sequence, offset


def pack(pieces: DataFrame, room: Room = Room()) -> DataFrame:
    """``pieces``, which have a ``length`` in tokens, with ``sequence_id`` and ``offset``; all other columns stay.

    Columns already named so are replaced. An empty table stays empty.
    """
    pieces = stage(pieces.drop("sequence_id", "offset", "_block"), "pieces")
    blocks = pieces.count() // BLOCK_PIECES + 1
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")

    def place(table: pa.Table) -> pa.Table:
        sequence, offset = best_fit(table.column("length").to_numpy(), room)
        block = table.column("_block")[0].as_py()
        return table.drop_columns("_block").append_column("sequence_id", pa.array(block * BLOCK_PIECES * 2 + sequence)).append_column("offset", pa.array(offset))

    block = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks))
    return pieces.withColumn("_block", block).groupBy("_block").applyInArrow(place, schema)


def token_pieces(docs: DataFrame, tokenizer: str, most: int = 1024, keep_ids: bool = True) -> DataFrame:
    """The texts of ``docs`` (doc_id, text) as ids ended by ``END_ID``, in pieces of at most ``most`` tokens.

    All pieces but a document's first are full. A null text is empty, so its only
    token is the end. ``ids`` (binary, unsigned 32-bit little-endian) is left out
    unless ``keep_ids``.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.uint32(END_ID).tobytes()
        with encoder(tokenizer) as tokens:
            for batch in batches:
                for begin in range(0, len(batch), 500):
                    rows = batch.slice(begin, 500)
                    of, piece, start, ids = [], [], [], []
                    for row, whole in enumerate(tokens.encode(rows.column("text").fill_null("").to_pylist())):
                        whole += end
                        n = len(whole) // 4
                        first = (n - 1) % most + 1
                        for k, at in enumerate([0, *range(first, n, most)]):
                            of.append(row)
                            piece.append(k)
                            start.append(at)
                            ids.append(whole[4 * at : 4 * (at + most if k else first)])
                    yield pa.record_batch(
                        {
                            "doc_id": rows.column("doc_id").take(pa.array(of, pa.int64())),
                            "piece": pa.array(piece, pa.int32()),
                            "start": pa.array(start, pa.int64()),
                            "length": pa.array([len(x) // 4 for x in ids], pa.int64()),
                            "ids_crc32": pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                        }
                        | ({"ids": pa.array(ids, pa.binary())} if keep_ids else {})
                    )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", "text").mapInArrow(cut, schema + ", ids binary" * keep_ids)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of at most 1024 tokens: the place of every piece."""
    docs = read_table(spark, tables_dir, "documents")
    return pack(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), keep_ids=False))
