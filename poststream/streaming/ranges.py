"""What a stream has already taken, kept as ranges of numbers.

Log offsets and line numbers arrive mostly in sequence.  Remembered as merged
ranges, a partition of the log costs a few rows however many messages it
has held, where a set of all positions would grow with every message.  Ranges are cut at
multiples of ``SPAN``, so that no task has to hold a whole partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from poststream.streaming import storage

SPAN = 1 << 20


def merged(ranges: DataFrame, key: Sequence[str]) -> DataFrame:
    """Ranges (``first``, ``last``) of each key, with those that touch or overlap made one."""
    part = Window.partitionBy(*key, "span").orderBy("first", "last")
    reached = F.max("last").over(part.rowsBetween(Window.unboundedPreceding, -1))
    opened = ranges.withColumn("_new", F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("long"))
    runs = opened.withColumn("_run", F.sum("_new").over(part.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(*key, "span", "_run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_run")


def _spanned(df: DataFrame, number: str) -> DataFrame:
    return df.withColumn("span", F.floor(F.col(number) / SPAN))


def not_in(rows: DataFrame, seen: DataFrame, key: Sequence[str], number: str) -> DataFrame:
    """One row for each number that no range of its key holds, found in one ordered pass over both."""
    both = _spanned(rows, number).unionByName(seen.withColumn(number, F.col("first")), allowMissingColumns=True)
    order = Window.partitionBy(*key, "span").orderBy(number, F.col("first").isNull())
    before = order.rowsBetween(Window.unboundedPreceding, 0)
    marked = both.withColumns({"_reached": F.max("last").over(before), "_same": F.lag(F.when(F.col("first").isNull(), F.col(number))).over(order)})
    new = F.col("first").isNull() & ~F.coalesce(F.col("_reached") >= F.col(number), F.lit(False))
    return marked.where(new & ~F.col("_same").eqNullSafe(F.col(number))).select(*rows.columns)


def read(spark: SparkSession, folder: str, rows: DataFrame, key: Sequence[str], upto: int) -> DataFrame:
    """The ranges seen by batches up to ``upto``."""
    known = [v for v in storage.numbered(spark, folder, "version") if v <= upto]
    if known:
        return spark.read.parquet(f"{folder.rstrip('/')}/version={known[-1]}")
    return rows.limit(0).select(*key, *(F.lit(0).cast("long").alias(c) for c in ("span", "first", "last")))


def take_new(batch: DataFrame, batch_id: int, folder: str, key: Sequence[str], number: str) -> DataFrame:
    """The rows of a batch with numbers that no earlier batch had, one for each; remembers them in ``folder``.

    A replayed batch starts from what the one before it left, and so gets the same rows.
    """
    seen = read(batch.sparkSession, folder, batch, key, batch_id - 1)
    own = _spanned(batch.select(*key, number).distinct(), number).select(*key, "span", *(F.col(number).cast("long").alias(c) for c in ("first", "last")))
    merged(seen.unionByName(own), key).write.mode("overwrite").parquet(f"{folder.rstrip('/')}/version={batch_id}")
    return not_in(batch, seen, key, number)
