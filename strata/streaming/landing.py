"""Bronze landings with Structured Streaming: the order topic and order files.

The topic landing is a stateless projection, written with Spark's file sink:
the checkpoint records which offsets (or files) each micro-batch took and the
sink's metadata log records which output files each batch committed, so a
stopped or failed run resumes without losing or repeating a message.

Order files arrive in landing paths, each with its format. Every path has a stream of
its own, which takes each file once. CSV files are read whole, one file per row, and
parsed by ``strata.sources.files``. Because the column set may grow from one file to
the next, each micro-batch binds the columns it sees and widens the table.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from strata.sources import files, kafka
from strata.sources.lake import Lake

# Kafka source columns, as the stand-in file source must provide them.
MESSAGE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)

TOPIC_BRONZE_COLUMNS = (
    *kafka.DECODED_COLUMNS,
    "_rescued_data",
    "_bronze_ingestion_time",
    "_bronze_ingestion_date",
    "_source_system",
    "_processing_timestamp",
    "_load_id",
)

DEFAULT_INTERVAL = "30 seconds"

# Rows of the binaryFile source: one per file.
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def stream_table(spark: SparkSession, path: str, schema: StructType | str, max_files: int | None = None) -> DataFrame:
    """A whole Parquet table as a stream, whether it is one file or a folder of part files."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).isFile(place):
        return reader.parquet(path)
    # The file source takes folders only: stream the one file out of its folder.
    return reader.option("pathGlobFilter", place.getName()).parquet(place.getParent().toString())


def read_topic(
    spark: SparkSession,
    topic: str | None = None,
    kafka_options: dict | None = None,
    path: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """The order topic as a stream, from the earliest offset.

    With ``kafka_options`` (at least ``kafka.bootstrap.servers``) this is
    Spark's Kafka source and lost offsets are tolerated. Without it, a Parquet
    table of recorded messages at ``path`` stands in for the topic;
    ``max_files`` bounds the files of one micro-batch.
    """
    if kafka_options:
        reader = (
            spark.readStream.format("kafka")
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("failOnDataLoss", "false")
        )
        for k, v in kafka_options.items():
            reader = reader.option(k, v)
        return reader.load()
    return stream_table(spark, path, MESSAGE_SCHEMA, max_files)


def topic_to_bronze_rows(messages: DataFrame) -> DataFrame:
    """Decoded, rescued and stamped Bronze rows; stamps are the micro-batch time."""
    decoded = kafka.rescued_text(kafka.decode_messages(messages))
    return kafka.stamp_lineage(decoded, None).select(*TOPIC_BRONZE_COLUMNS)


def bronze_schema(messages: DataFrame) -> StructType:
    """The Bronze table's schema, which an empty topic leaves no file to tell."""
    return topic_to_bronze_rows(messages).schema


def land_topic(
    messages: DataFrame,
    target: str,
    checkpoint: str,
    continuous: bool = False,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Start the landing: drain what is available and stop, or run every ``interval``.

    Rows are appended to ``target`` partitioned by ingestion date; the
    checkpoint lives apart from the table.
    """
    writer = (
        topic_to_bronze_rows(messages)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .partitionBy("_bronze_ingestion_date")
    )
    writer = writer.trigger(processingTime=interval) if continuous else writer.trigger(availableNow=True)
    return writer.start(target)


def drain(query: StreamingQuery) -> None:
    """Wait for a drain (``availableNow``) run to finish, surfacing its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- Landing files ----------------------------------------------------------------

FILES_TABLE = "bronze_orders_files"
# Files that were landed, so that one without any rows is not looked at again.
LEDGER = "landed_files"
# Each batch of files is a partition of its own, which a second attempt replaces.
BATCH = "_landing_batch"


@dataclass(frozen=True)
class LandingPath:
    """A folder where order files arrive, all in one format: ``csv``, ``json`` (lines) or ``parquet``."""

    folder: str
    file_format: str = "csv"


def _stream_files(spark: SparkSession, place: LandingPath, max_files: int | None) -> DataFrame:
    """New files as a stream: CSV files whole, lines of JSON and rows of Parquet files with their ``path``."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if place.file_format == "csv":
        return reader.format("binaryFile").schema(FILE_SCHEMA).load(place.folder)
    path = F.col("_metadata.file_path").alias("path")
    if place.file_format == "json":
        return reader.text(place.folder).select("value", path)
    if place.file_format == "parquet":
        # A stream needs its columns beforehand; they come from the footers of all files, new ones included.
        schema = spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true").parquet(place.folder).schema
        return reader.schema(schema).parquet(place.folder).select("*", path)
    raise ValueError(f"unknown file format: {place.file_format}")


def land_batch(lake: Lake, batch: DataFrame, file_format: str, name: str, as_of=None) -> None:
    """Append one batch of files to the Bronze files table under ``name``; the table is widened if they bring new columns."""
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if file_format == "csv":
            columns = files.observed_columns(batch)
            parsed = files.parse_files(batch, columns)
        else:
            records = files.json_records(batch) if file_format == "json" else files.typed_records(batch)
            columns = files.record_columns(records)
            parsed = files.bind_records(records, columns)
        rows = files.to_bronze(parsed, columns, as_of).withColumn(BATCH, F.lit(name))
        lake.rewrite(FILES_TABLE, rows, BATCH, "_bronze_ingestion_date")
    finally:
        batch.unpersist()


def land_paths(lake: Lake, places: Sequence[LandingPath], checkpoints: str, as_of=None, max_files: int | None = None) -> None:
    """Land the new files of every path, each with a stream and a checkpoint of its own, into one Bronze table.

    Every path is tried before the run fails. A file is taken once; under another name it is new.
    """
    if not lake.has(FILES_TABLE):
        land_batch(lake, lake.spark.createDataFrame([], FILE_SCHEMA), "csv", "none", as_of)
    failed = []
    for place in places:
        own = hashlib.sha256(f"{place.file_format} {place.folder}".encode()).hexdigest()[:12]

        def land(batch: DataFrame, batch_id: int, place: LandingPath = place, own: str = own) -> None:
            if not batch.isEmpty():
                land_batch(lake, batch, place.file_format, f"{own}-{batch_id}", as_of or dt.datetime.now(dt.timezone.utc))

        try:
            new = _stream_files(lake.spark, place, max_files)
            checkpoint = f"{checkpoints.rstrip('/')}/{own}"
            drain(new.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        except Exception as error:
            failed.append(f"{place.folder}: {error}")
    if failed:
        raise RuntimeError("landing failed for: " + "; ".join(failed))


def land_files_once(lake: Lake, landing: DataFrame, as_of=None) -> DataFrame:
    """Land those of a table of whole CSV files that were not landed before; returns the Bronze files table.

    A rerun adds nothing, while the same content under a new path is landed again.
    """
    paths = landing.select("path")
    if lake.has(LEDGER):
        landing = landing.join(lake.read(LEDGER), "path", "left_anti")
    if lake.has(FILES_TABLE):
        # A run that ended between its two writes left rows, but no entry in the ledger.
        landed = lake.read(FILES_TABLE).select(F.col("_file_path").alias("path")).distinct()
        landing = landing.join(landed, "path", "left_anti")
    if not lake.has(FILES_TABLE) or not landing.isEmpty():
        land_batch(lake, landing, "csv", f"files-{uuid.uuid4().hex[:12]}", as_of)
        lake.append(LEDGER, paths.join(lake.read(LEDGER), "path", "left_anti") if lake.has(LEDGER) else paths)
    return lake.read(FILES_TABLE).drop(BATCH)
