"""Refit clusters and the 2-D projection on all stored vectors, per pass.

Each micro-batch (at most one per trigger interval, 30 seconds by default)
stores the positions not seen before under ``store/batch_id=N`` -- overwritten on
replay -- then refits on everything stored so far and writes one snapshot
under ``snapshots/hashtag=H/pass=N``.  A pass with no new rows, or fewer than
three distinct vectors, writes no snapshot and raises no error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from poststream.operators import clusters
from poststream.plans.clusters import cluster_points
from poststream.schemas import POSITION
from poststream.streaming import batches, storage

ALL_TAGS = "__all__"
PERIOD = "30 seconds"


def _history(spark: SparkSession, store: str, upto: int) -> DataFrame | None:
    """The vectors that batches up to ``upto`` stored, or None when there are none."""
    return batches.read(spark, store, upto=upto)


def refit_pass(spark: SparkSession, history: DataFrame) -> DataFrame | None:
    """x, y and label for every stored vector, or None when too few distinct."""
    points = history.select(*POSITION, F.col("features").cast("array<double>").alias("features"))
    if not clusters.has_distinct(points, clusters.K):
        return None
    return cluster_points(points)


def start_recluster(
    spark: SparkSession,
    vector_stream: DataFrame,
    root: str,
    checkpoint: str,
    hashtag: str | None = None,
    positions_of_tag: DataFrame | None = None,
    available_now: bool = True,
    period: str = PERIOD,
) -> StreamingQuery:
    """Start periodic refits; ``positions_of_tag`` restricts to one hashtag."""
    store = f"{root.rstrip('/')}/store"
    snapshots = f"{root.rstrip('/')}/snapshots"
    storage.guard_fresh_start(spark, checkpoint, store)
    tag_value = hashtag if hashtag is not None else ALL_TAGS

    def run_pass(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("features").isNotNull()).select(*POSITION, "features")
        if positions_of_tag is not None:
            new = new.join(positions_of_tag, POSITION, "left_semi")
        new = new.distinct()
        known = _history(batch.sparkSession, store, batch_id - 1)
        if known is not None:
            new = new.join(known, POSITION, "left_anti")
        if new.isEmpty():
            return
        batches.write(new, store, batch_id)
        snap = refit_pass(batch.sparkSession, _history(batch.sparkSession, store, batch_id))
        if snap is None:
            return
        out = snap.withColumn("hashtag", F.lit(tag_value)).withColumn("pass", F.lit(batch_id))
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("hashtag", "pass")
            .parquet(snapshots)
        )

    w = vector_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run_pass)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=period)
    return w.start()


def last_snapshot(spark: SparkSession, root: str, hashtag: str | None = None) -> DataFrame:
    """Rows of the newest snapshot written for ``hashtag`` (all tags when None)."""
    tag_dir = f"{root.rstrip('/')}/snapshots/hashtag={hashtag if hashtag is not None else ALL_TAGS}"
    passes = storage.numbered(spark, tag_dir, "pass")
    if not passes:
        return spark.createDataFrame([], "topic string, partition int, offset bigint, x double, y double, label int")
    snap = spark.read.parquet(f"{tag_dir}/pass={passes[-1]}")
    return snap.select(*POSITION, "x", "y", F.col("label").cast("int"))
