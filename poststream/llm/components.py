"""Connected components of a large graph by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poststream.session import fresh_dir


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps then start from files that outlive any executor.
    """
    folder = fresh_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _star(edges: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Tie the given neighbours of each node to the smallest node next to it."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    tied = neighbours.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return tied.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``edges`` (``a``, ``b``); a component is named by its smallest node.

    Large-star and small-star steps (Kiveris et al., 2014) alternate until
    nothing changes, which takes about the logarithm of the longest path.  Each
    step is one aggregation and one join; no component is gathered anywhere.
    """
    one_way = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    edges = settle(edges.where("a != b").select(*one_way).distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = _star(both, both.where("b > a")).select(*one_way).distinct()
        own = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (
            large.join(own, "a")
            .select(F.explode(F.array(F.struct("b", "least"), F.struct(F.col("a").alias("b"), "least"))).alias("e"))
            .select(F.col("e.b").alias("a"), F.col("e.least").alias("b"))
            .where("a != b")
            .distinct()
        )
        edges = settle(small, "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)
