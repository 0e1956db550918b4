"""Streaming readers for landed feed lines, the message log and vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poststream import schemas
from poststream.sources.tables import table_path


def file_stream(spark: SparkSession, path: str, schema, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream with a declared schema (no inference on streams)."""
    r = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.load(path)


def feed_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed feed lines (source_file, line_no, received_at, body) as a stream."""
    return file_stream(spark, path, schemas.FEED_LINES, max_files_per_trigger=max_files_per_trigger)


def log_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed copy of the message log with the Kafka source's columns."""
    return file_stream(spark, path, schemas.MESSAGE_LOG, max_files_per_trigger=max_files_per_trigger)


def table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table as a stream, whether it is one file or a folder of them.

    Spark takes a plain path for a folder, so the path is written as a pattern
    that only this table matches.
    """
    return file_stream(spark, table_path(data_dir, name).removesuffix("parquet") + "{parquet}", schemas.TABLES[name])


def kafka_log_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest", **options
) -> DataFrame:
    """The message topic read from Kafka, from the earliest offsets by default.

    Needs the ``spark-sql-kafka-0-10`` package matching the Spark build.
    """
    r = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in options.items():
        r = r.option(k, v)
    return r.load()


def vector_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, path, schemas.POST_VECTORS, max_files_per_trigger=max_files_per_trigger)


def kafka_log_snapshot(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    ending_offsets: str = "latest",
    **options,
) -> DataFrame:
    """The message topic as a bounded table (batch read between two offsets)."""
    r = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("endingOffsets", ending_offsets)
    )
    for k, v in options.items():
        r = r.option(k, v)
    return r.load()
