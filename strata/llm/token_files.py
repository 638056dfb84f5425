"""Token files: ids in byte planes, compressed, with an index of chunks and documents.

Neighbouring ids share little, but their high bytes do. Each chunk of a fixed
number of ids is therefore turned from ids of four bytes into four planes of one
byte each, and every plane is compressed by itself; planes of zeros nearly
vanish. A file is

    chunks of planes | index | length of the index (8 bytes) | ``MAGIC``

where the index, an Arrow stream per table, has where each chunk's planes lie and
the id and length of each document. Any range of ids can be read through the index
without the rest.

Files are written by tasks, each under a name of its own, to a folder that all
machines share. A list of the files of successful tasks, itself a table, says
which of them count; what a lost or repeated task leaves behind is never read.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.staging import read_table, stage
from strata.llm.tokens import END_ID, TOKENIZER_FILE, encoder
from strata.session import run_dir

CHUNK_IDS = 1 << 18
PLANES = 4
MAGIC = b"IDPLANE1"


def to_planes(ids: np.ndarray) -> list[bytes]:
    """The compressed byte planes of ids, lowest bytes first."""
    pack = zstandard.ZstdCompressor(level=3).compress
    return [pack(np.ascontiguousarray(plane)) for plane in ids.astype("<u4").view(np.uint8).reshape(-1, PLANES).T]


def from_planes(planes: list[bytes]) -> np.ndarray:
    unpack = zstandard.ZstdDecompressor().decompress
    return np.ascontiguousarray(np.stack([np.frombuffer(unpack(p), np.uint8) for p in planes], 1)).view("<u4").reshape(-1)


class TokenFileWriter:
    """Appends documents to one file; only the chunk being filled is in memory."""

    def __init__(self, path: str, doc_id: pa.DataType) -> None:
        files, place = fs.FileSystem.from_uri(path)
        files.create_dir(os.path.dirname(place))
        self.out = files.open_output_stream(place)
        self.doc_id = doc_id
        self.waiting, self.n_waiting, self.at = [], 0, 0
        self.chunks, self.ids, self.lengths = [], [], []

    def add(self, doc_id: object, ids: np.ndarray) -> None:
        self.ids.append(doc_id)
        self.lengths.append(len(ids))
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= CHUNK_IDS:
            self._write(CHUNK_IDS)

    def _write(self, least: int) -> None:
        ids = np.concatenate([*self.waiting, np.empty(0, np.uint32)])
        while len(ids) >= least and len(ids):
            planes = to_planes(ids[:CHUNK_IDS])
            self.chunks.append((self.at, min(len(ids), CHUNK_IDS), [len(p) for p in planes]))
            for plane in planes:
                self.out.write(plane)
                self.at += len(plane)
            ids = ids[CHUNK_IDS:]
        self.waiting, self.n_waiting = [ids], len(ids)

    def close(self) -> None:
        self._write(1)
        index = pa.BufferOutputStream()
        places, counts, sizes = zip(*self.chunks, strict=True) if self.chunks else ((), (), ())
        for table in (
            pa.table({"place": pa.array(places, pa.int64()), "n": pa.array(counts, pa.int64()), "planes": pa.array(sizes, pa.list_(pa.int64()))}),
            pa.table({"doc_id": pa.array(self.ids, self.doc_id), "n": pa.array(self.lengths, pa.int64())}),
        ):
            with pa.ipc.new_stream(index, table.schema) as stream:
                stream.write_table(table)
        packed = index.getvalue()
        self.out.write(packed)
        self.out.write(struct.pack("<q", packed.size) + MAGIC)
        self.out.close()


def read_token_file(path: str) -> Iterator[tuple[object, np.ndarray]]:
    """The documents of a file in order, each with its ids; a chunk at a time."""
    files, place = fs.FileSystem.from_uri(path)
    with files.open_input_file(place) as file:
        size = file.size()
        length, magic = struct.unpack("<q8s", file.read_at(16, size - 16))
        if magic != MAGIC:
            raise ValueError(f"not a token file: {path}")
        index = pa.BufferReader(file.read_at(length, size - 16 - length))
        chunks, docs = (pa.ipc.open_stream(index).read_all() for _ in range(2))
        ids, next_chunk = np.empty(0, np.uint32), iter(chunks.to_pylist())
        for batch in docs.to_batches(max_chunksize=10_000):
            for doc_id, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                parts = [ids]
                while sum(map(len, parts)) < n:
                    chunk = next(next_chunk)
                    ends = np.cumsum(chunk["planes"])
                    data = file.read_at(int(ends[-1]), chunk["place"])
                    parts.append(from_planes([data[e - s : e] for s, e in zip(chunk["planes"], ends, strict=True)]))
                ids = np.concatenate(parts) if len(parts) > 1 else ids
                yield doc_id, ids[:n]
                ids = ids[n:]


def write_token_files(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write all texts of ``docs`` (doc_id, text) in ascending order of id, each ended by ``END_ID``.

    Returns the files with ``start``, the number of ids in all files before. A null
    text is empty; rows without an id come first; repeated rows are all written.
    """
    folder = run_dir(docs.sparkSession, "token-files")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, n = None, 0
        end = np.uint32(END_ID).tobytes()
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.ids"
        with encoder(tokenizer) as tokens:
            for batch in batches:
                out = out or TokenFileWriter(path, batch.schema.field("doc_id").type)
                for begin in range(0, len(batch), 500):
                    rows = batch.slice(begin, 500)
                    encoded = tokens.encode(rows.column("text").fill_null("").to_pylist())
                    for key, whole in zip(rows.column("doc_id").to_pylist(), encoded, strict=True):
                        ids = np.frombuffer(whole + end, np.uint32)
                        out.add(key, ids)
                        n += len(ids)
        if out:
            out.close()
            yield pa.record_batch({"part": pa.array([part], pa.int32()), "path": [path], "n_ids": [n]})

    files = stage(
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .mapInArrow(write, "part int, path string, n_ids long"),
        "token-file-list",
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place, length and checksum in the token files written from all documents."""
    docs = read_table(spark, tables_dir, "documents")
    files = write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                keys, starts, lengths, sums, start = [], [], [], [], file["start"]
                for key, ids in read_token_file(file["path"]):
                    keys.append(key)
                    starts.append(start)
                    lengths.append(len(ids))
                    sums.append(zlib.crc32(ids))
                    start += len(ids)
                yield pa.record_batch(
                    {"doc_id": pa.array(keys, pa.int64()), "start": starts, "n_tokens": lengths, "ids_crc32": pa.array(sums, pa.int64())}
                )

    return files.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
