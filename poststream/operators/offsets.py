"""Consumer progress: resume points, lag and commit checks."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poststream.operators.common import bounded_broadcast

PART = ["topic", "partition"]
RANGE_SIZE = 1 << 20


def partition_bounds(positions: DataFrame) -> DataFrame:
    """Smallest and largest offset of each partition (one row per partition)."""
    return positions.groupBy(*PART).agg(F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"))


def committed_positions(commits: DataFrame) -> DataFrame:
    """Latest usable commit per (group, topic, partition).

    The commit of the largest batch id among non-negative offsets wins;
    replays of a batch carry the same offset.
    """
    usable = commits.where(F.col("committed_offset") >= 0)
    return usable.groupBy("group_id", *PART).agg(
        F.max_by("committed_offset", F.struct("batch_id", "committed_at")).alias("committed")
    )


def resume_offsets(bounds: DataFrame, commits: DataFrame, groups: DataFrame) -> DataFrame:
    """Resume offset for every group and every log partition.

    The grid is the product of two small dimension tables (groups and
    partitions), and it is exactly the result; both sides are size-checked.
    """
    grid = bounded_broadcast(groups).crossJoin(bounded_broadcast(bounds))
    latest = committed_positions(commits)
    return grid.join(latest, ["group_id", *PART], "left").withColumn(
        "resume_offset", F.coalesce("committed", "min_offset")
    )


def pending_positions(positions: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """Positions at or above the group's resume offset in their partition."""
    bounds = partition_bounds(positions)
    groups = positions.sparkSession.createDataFrame([(group_id,)], "group_id string")
    resume = bounded_broadcast(
        resume_offsets(bounds, commits.where(F.col("group_id") == group_id), groups).select(*PART, "resume_offset")
    )
    return positions.join(resume, PART).where(F.col("offset") >= F.col("resume_offset")).select(*PART, "offset")


def offset_range(offset: str) -> Column:
    """The fixed range that a number lies in; work on one log partition is split by it."""
    return F.floor(F.col(offset) / RANGE_SIZE).alias("range")


def consumer_lag(positions: DataFrame, commits: DataFrame) -> DataFrame:
    """Resume offset, end and messages left to read for every group and log partition.

    Messages are counted once per offset range.  Single offsets matter only in
    ranges that hold a resume offset, and there one ordered pass serves all groups.
    """
    resume = resume_offsets(partition_bounds(positions), commits, commits.select("group_id").distinct())
    points = resume.select(*PART, offset_range("resume_offset"), F.col("resume_offset").alias("offset"), "group_id", "max_offset", F.lit(0).alias("message"))
    ranged = positions.select(*PART, offset_range("offset"), "offset")
    edges = ranged.join(bounded_broadcast(points.select(*PART, "range").distinct()), [*PART, "range"], "left_semi")
    down = Window.partitionBy(*PART, "range").orderBy(F.col("offset").desc(), F.col("message").desc()).rowsBetween(Window.unboundedPreceding, 0)
    inside = (
        points.unionByName(edges.withColumn("message", F.lit(1)), allowMissingColumns=True)
        .withColumn("inside", F.sum("message").over(down))
        .where("message = 0")
    )
    counts = ranged.withColumn("message", F.lit(1)).unionByName(points.select(*PART, "range", "offset", "message"))
    above = Window.partitionBy(*PART).orderBy(F.col("range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    later = counts.groupBy(*PART, "range").agg(F.sum("message").alias("messages")).select(*PART, "range", F.sum("messages").over(above).alias("later"))
    return inside.join(later, [*PART, "range"]).select(
        "group_id",
        *PART,
        F.col("offset").alias("resume_offset"),
        (F.col("max_offset") + 1).alias("end_offset"),
        (F.col("inside") + F.coalesce("later", F.lit(0))).alias("pending"),
    )


def validate_commits(commits: DataFrame, positions: DataFrame) -> DataFrame:
    """Add ``problem`` to broken commit rows and keep only those.

    A group commits once per batch for as long as it runs, so its history is
    compared range by range: within a range of batches row by row, with all
    earlier ranges through their largest offsets.
    """
    ends = bounded_broadcast(positions.groupBy(*PART).agg((F.max("offset") + 1).alias("end_offset")))
    key = ["group_id", *PART]
    co = F.col("committed_offset")
    valid = F.when(co >= 0, co)
    ranged = commits.select("*", offset_range("batch_id"))
    before = Window.partitionBy(*key).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = ranged.groupBy(*key, "range").agg(F.max(valid).alias("top")).select(*key, "range", F.max("top").over(before).alias("_earlier"))
    same_range = Window.partitionBy(*key, "range").orderBy("batch_id").rangeBetween(Window.unboundedPreceding, -1)
    same_batch = Window.partitionBy(*key, "range", "batch_id")
    checked = (
        ranged.withColumn("_inside", F.max(valid).over(same_range))
        .withColumn("_lo", F.min(co).over(same_batch))
        .withColumn("_hi", F.max(co).over(same_batch))
        .alias("c")
        .join(earlier.alias("e"), reduce(and_, (F.col(f"c.{k}").eqNullSafe(F.col(f"e.{k}")) for k in [*key, "range"])), "left")
        .select("c.*", "_earlier")
        .join(ends, PART, "left")
    )
    problem = (
        F.when(co < 0, "negative")
        .when(F.col("end_offset").isNull() | (co > F.col("end_offset")), "beyond_end")
        .when(co < F.greatest("_inside", "_earlier"), "backwards")
        .when(F.col("_lo") != F.col("_hi"), "replay_mismatch")
    )
    return checked.withColumn("problem", problem).where(F.col("problem").isNotNull()).select(
        "group_id", "batch_id", *PART, "committed_offset", "committed_at", "problem"
    )
