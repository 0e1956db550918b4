"""Batch readers for the stored tables, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poststream import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema (no inference)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def feed_lines(spark, data_dir):
    return read_table(spark, data_dir, "feed_lines")


def message_log(spark, data_dir):
    return read_table(spark, data_dir, "message_log")


def watchlist(spark, data_dir):
    return read_table(spark, data_dir, "watchlist")


def lexicon(spark, data_dir):
    return read_table(spark, data_dir, "lexicon")


def post_vectors(spark, data_dir):
    return read_table(spark, data_dir, "post_vectors")


def offset_commits(spark, data_dir):
    return read_table(spark, data_dir, "offset_commits")


def index_docs(spark, data_dir):
    return read_table(spark, data_dir, "index_docs")


def index_positions(spark, data_dir):
    return read_table(spark, data_dir, "index_positions")
