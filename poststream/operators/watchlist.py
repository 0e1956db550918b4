"""Watchlist normalization."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poststream.functions.tags import normalize_watch_tag


def normalize(watchlist: DataFrame) -> DataFrame:
    """Distinct watched tags with the raw spellings that produced each."""
    norm = watchlist.withColumn("norm", normalize_watch_tag(F.col("tag"))).where(F.col("norm").isNotNull())
    return norm.groupBy(F.col("norm").alias("tag")).agg(
        F.array_sort(F.collect_set("tag")).alias("spellings"),
        F.min("added_at").alias("first_added_at"),
    )


def watched_tags(watchlist: DataFrame) -> DataFrame:
    """Just the distinct normalized tags (column ``tag``)."""
    return watchlist.select(normalize_watch_tag(F.col("tag")).alias("tag")).where(F.col("tag").isNotNull()).distinct()
