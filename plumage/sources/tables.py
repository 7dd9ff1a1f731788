"""Batch and streaming readers of the three raw tables.

All readers declare their schema instead of inferring it, so a stream can
start on an empty folder and a batch read never scans data to guess types.
Column selection and filters applied later are pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.schema import BATCH_SCHEMA, MESSAGE_SCHEMA, REQUEST_SCHEMA


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (``<base>/<name>.parquet``)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """The landed broker messages as a batch DataFrame."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def stream_messages(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The landed broker messages as a replayable file stream.

    New Parquet files appearing under ``path`` become new micro-batches; the
    checkpoint of the consuming query records which files were read, so a
    restart neither skips nor repeats a file.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_as_glob(path))


def kafka_messages(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """The broker topic itself as a stream, with the columns of the landed table.

    Needs the Spark Kafka connector on the classpath.  Offsets are tracked by
    the consuming query's checkpoint, so a restart neither skips nor repeats
    a message.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("kafka_partition"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("broker_ts"),
    )


def message_source(
    spark: SparkSession, source: str | DataFrame, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A message stream from a landed-files path or an existing streaming DataFrame
    (for example :func:`kafka_messages`)."""
    if isinstance(source, DataFrame):
        return source
    return stream_messages(spark, source, max_files_per_trigger)


def _as_glob(path: str) -> str:
    """A glob matching exactly ``path``.

    The file stream source wants a folder or a glob; landed tables may also be
    single files.  A one-character class turns any path into a glob that
    matches only that name, whether it is a file or a folder.
    """
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Slices of the transactional reader: (txid, partition, offsets, attempt)."""
    return spark.read.schema(BATCH_SCHEMA).parquet(path)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """All client requests to named query functions."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(path)


def request_stream(requests: DataFrame, function_name: str) -> DataFrame:
    """Requests for one function as ``(request_id, args)`` rows.

    The name must match exactly; misspelt or wrongly cased names serve
    nothing.  Works on a batch or a streaming DataFrame of requests.
    """
    return requests.where(F.col("function_name") == F.lit(function_name)).select(
        "request_id", "args"
    )


def requests_for(requests: DataFrame, function_name: str, *extra: str | Column) -> DataFrame:
    """Like :func:`request_stream` but keeps extra columns such as ``requested_at``."""
    return requests.where(F.col("function_name") == F.lit(function_name)).select(
        "request_id", "args", *extra
    )
