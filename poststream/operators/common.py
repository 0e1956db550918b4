"""Small building blocks shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Broadcast a side only when it is proven to hold at most this many rows.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows.

    ``df`` is a small derived table (a config table, or an aggregate with one
    row per partition, hashtag or cluster).  It is persisted and counted; the
    count materializes it once, so the join that follows reads the cached
    rows instead of recomputing the aggregate.  Above the bound the cache is
    dropped and the frame is returned unmarked, leaving the join strategy to
    Spark's adaptive planner.
    """
    if df.isStreaming:
        return F.broadcast(df)
    cached = df.persist()
    if cached.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(cached)
    cached.unpersist()
    return df


def top_n(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows per group in ``order``, numbered 1..n.

    ``row_number() <= n`` lets Spark insert a partial per-partition group limit
    before the shuffle, so even a hot group sends at most ``n`` rows per map
    task to the final window.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def ranked(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number all rows 1, 2, ... in ``order`` without bringing them to one task.

    The sorted rows are kept, so that both passes see the same partitions; only
    the number of rows per partition is summed up in one place.
    """
    place = F.monotonically_increasing_id()  # the partition, then the row within it in the low 33 bits
    placed = df.orderBy(*order).withColumn("_place", place).withColumn("_part", F.shiftright("_place", 33)).persist()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_part").agg(F.count("*").alias("_rows"))
    starts = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    number = F.col("_start") + F.col("_place").bitwiseAND((1 << 33) - 1) + 1
    return placed.join(F.broadcast(starts), "_part").withColumn(name, number).drop("_place", "_part", "_start")


def evaluate_once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add ``name`` = ``expr``, computed exactly once per row.

    The column is produced by a one-row generator.  Catalyst copies ordinary
    projected expressions into every filter it pushes below them and into
    each conditional branch that reads them; for a JSON parse that means
    parsing the same text several times.  Generator output is never copied,
    so filters on it stay above the parse.
    """
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))


def with_value(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often lambdas inside use it."""
    return F.transform(F.array(value), body)[0]
