"""Tables that a stream writes as one folder per batch, with older batches merged.

A batch writes ``batch_id=N``, and its replay writes the same folder again.  A merge
copies a run of finished batches into one folder below ``_merged``; it counts only
once Spark has marked it as complete, so a stop in between loses nothing.  Readers
take the widest complete folder for every stretch of batches.  Runs of ``EVERY`` batches are merged, then
runs of ``EVERY`` such runs, and so on: a table of n batches is read from about
log(n) folders, and each row is copied about log(n) times.  Folders that were merged
stay until the operator's own retention removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from poststream.streaming import storage

EVERY = 16


def folders(spark: SparkSession, store: str, upto: int | None = None) -> list[tuple[int, int, str]]:
    """(first batch, last batch, path) of the folders to read for all batches up to ``upto``, newest first."""
    found = [(n, n, f"{store}/batch_id={n}") for n in storage.numbered(spark, store, "batch_id")]
    for name in storage.child_names(spark, f"{store}/_merged"):
        if storage.exists(spark, f"{store}/_merged/{name}/_SUCCESS"):
            first, last, _ = name.split("-")
            found.append((int(first), int(last), f"{store}/_merged/{name}"))
    chosen = []
    left = [f for f in found if upto is None or f[1] <= upto]
    while left:
        last = max(f[1] for f in left)
        chosen.append(min(f for f in left if f[1] == last))
        left = [f for f in left if f[1] < chosen[-1][0]]
    return chosen


def _read(spark: SparkSession, chosen: Sequence[tuple[int, int, str]]) -> DataFrame | None:
    parts = [spark.read.parquet(path).withColumn("batch_id", F.lit(last)) for _, last, path in chosen]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts) if parts else None


def latest(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """The rows of the last batch that wrote each key."""
    newest = Window.partitionBy(*key).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_r", F.row_number().over(newest)).where("_r = 1").drop("_r")


def read(spark: SparkSession, store: str, key: Sequence[str] = (), upto: int | None = None) -> DataFrame | None:
    """All rows that batches up to ``upto`` wrote, or with a ``key`` its newest rows; None before the first batch."""
    rows = _read(spark, folders(spark, store.rstrip("/"), upto))
    if rows is not None and key:
        rows = latest(rows, key)
    return None if rows is None else rows.drop("batch_id")


def write(batch: DataFrame, store: str, batch_id: int, key: Sequence[str] = (), every: int = EVERY) -> None:
    """Write one batch, then merge earlier ones if a run of them is full.

    The newest batch may still be replayed, so it is never merged.
    """
    store = store.rstrip("/")
    batch.write.mode("overwrite").parquet(f"{store}/batch_id={batch_id}")
    run = every
    while batch_id and batch_id % (run * every) == 0:
        run *= every
    if batch_id and batch_id % run == 0:
        merge(batch.sparkSession, store, batch_id - run, batch_id - 1, key)


def merge(spark: SparkSession, store: str, first: int, last: int, key: Sequence[str] = ()) -> None:
    """Copy the batches from ``first`` to ``last`` into one folder, with a ``key`` only its newest rows."""
    chosen = [f for f in folders(spark, store, last) if f[0] >= first]
    if len(chosen) < 2:
        return
    rows = _read(spark, chosen)
    rows = (latest(rows, key) if key else rows).drop("batch_id")
    rows.write.parquet(f"{store}/_merged/{first}-{last}-{uuid.uuid4().hex[:12]}")
