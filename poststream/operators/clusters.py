"""K-means and PCA over stored embeddings, distributed end to end.

Clustering follows the usual Spark ML set-up (k = 3, seed 1), then refines
the fit with Lloyd steps until every row is nearest its own cluster's mean.
For one fit per hashtag, the steps run for all groups at once: the small centre table -- groups x k rows -- is
broadcast, each row finds its nearest centre with native array functions,
and new means are summed per (group, label) with map-side partial
aggregation.  No group is ever gathered into one task.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from itertools import count

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poststream.operators import kmeans
from poststream.operators.common import bounded_broadcast
from poststream.schemas import POSITION
from poststream.session import checkpoint_root

_log = logging.getLogger(__name__)

K = 3
SEED = 1
MODEL_STEPS = 100


def vectors(post_vectors: DataFrame) -> DataFrame:
    """Distinct positions with non-null features, as double arrays."""
    return (
        post_vectors.where(F.col("features").isNotNull())
        .select(*POSITION, "features")
        .distinct()
        .select(*POSITION, F.col("features").cast("array<double>").alias("features"))
    )


def require_finite(points: DataFrame) -> None:
    """Raise a ValueError if a vector holds NaN or infinite components, which no clustering can settle on."""
    odd = F.exists("features", lambda x: F.isnan(x) | (F.abs(x) == float("inf")))
    if not points.where(odd).isEmpty():
        raise ValueError("the vectors hold NaN or infinite components; leave them out or mend them before clustering")


def has_distinct(df: DataFrame, n: int) -> bool:
    """True when ``df.features`` holds at least ``n`` distinct vectors."""
    return df.select(F.xxhash64("features")).distinct().limit(n).count() >= n


def without_zeros(points: DataFrame, width: int) -> DataFrame:
    """Arrays of ``width`` numbers as Spark ML vectors, which leave out zeros where that is shorter."""
    size = {"ml_attr": {"num_attrs": width}}
    vector = points.select("*", array_to_vector("features").alias("_v", metadata=size)).drop("features")
    return VectorAssembler(inputCols=["_v"], outputCol="features").transform(vector).drop("_v")


def _vector(points: DataFrame) -> Column:
    """``features`` as a Spark ML vector."""
    features = F.col("features")
    return features if isinstance(points.schema["features"].dataType, VectorUDT) else array_to_vector(features)


def squared_distance(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, v: s + v)


def nearest(features: Column, centers: Column) -> Column:
    """``struct<d2, label>`` of the nearest centre; ties go to the smaller label."""
    return F.array_min(
        F.transform(centers, lambda c: F.struct(squared_distance(features, c["center"]).alias("d2"), c["label"].alias("label")))
    )


def _center_table(means: DataFrame, group: Sequence[str]) -> DataFrame:
    """(group..., centers array<struct<label, center>>) -- one row per group."""
    return means.groupBy(*group).agg(
        F.array_sort(F.collect_list(F.struct("label", "center"))).alias("centers")
    )


def assign(points: DataFrame, centers: DataFrame, group: Sequence[str]) -> DataFrame:
    """Add ``label`` and ``distance`` (Euclidean) of the nearest centre."""
    if not group:
        raise ValueError("assign needs at least one group column")
    joined = points.join(bounded_broadcast(centers), list(group))
    n = nearest(F.col("features"), F.col("centers"))
    return joined.withColumn("_n", n).select(
        *points.columns, F.col("_n.label").alias("label"), F.sqrt(F.col("_n.d2")).alias("distance")
    )


def cluster_means(labelled: DataFrame, group: Sequence[str]) -> DataFrame:
    """Element-wise mean and size of every (group, label)."""
    return labelled.groupBy(*group, "label").agg(
        vector_to_array(Summarizer.mean(array_to_vector(F.col("features")))).alias("center"),
        F.count(F.lit(1)).alias("size"),
    )


def _moved(old: DataFrame, new: DataFrame, group: Sequence[str]) -> int:
    keys = [*group, "label"]
    o = old.select(*keys, F.col("center").alias("old"))
    j = new.join(o, keys, "full_outer")
    diff = F.aggregate(F.zip_with("center", "old", lambda a, b: F.abs(a - b)), F.lit(0.0), lambda s, v: F.greatest(s, v))
    size = F.aggregate("center", F.lit(1.0), lambda s, v: F.greatest(s, F.abs(v)))
    return j.where(F.col("old").isNull() | F.col("center").isNull() | (diff > kmeans.TOLERANCE * size)).limit(1).count()


def lloyd(points: DataFrame, seeds: DataFrame, group: Sequence[str] = ()):
    """Refine ``seeds`` (group..., label, center) to a Lloyd fixed point.

    Returns ``(labelled points, means)`` where every point is labelled with
    its nearest mean and the means are those of the labelled points.  NaN and
    infinite components raise a ValueError.
    """
    group = list(group)
    require_finite(points)
    checkpoint_root(points.sparkSession)
    means = seeds.select(*group, "label", "center")
    for step in count():
        labelled = assign(points, _center_table(means, group), group)
        new = cluster_means(labelled, group)
        # A cluster that lost every point keeps its previous centre, so each
        # group keeps k centres (Spark ML does the same).
        kept = means.join(new.select(*group, "label"), [*group, "label"], "left_anti")
        new = new.unionByName(kept.withColumn("size", F.lit(0).cast("bigint")), allowMissingColumns=True).checkpoint()
        if _moved(means, new, group) == 0:
            # The labels were assigned with ``means`` and their own means
            # did not move: this is the fixed point.
            return labelled, new
        _log.debug("lloyd step %d moved centres", step)
        means = new.select(*group, "label", "center")


def fit_global(points: DataFrame, k: int = K, seed: int = SEED) -> kmeans.Fit:
    """One fit of all points: Spark ML k-means, refined until every row is nearest its own cluster's mean."""
    vector = points.select(_vector(points).alias("_v"))
    model = KMeans(featuresCol="_v", k=k, seed=seed, maxIter=MODEL_STEPS).fit(vector)
    return kmeans.refine(points, model.clusterCenters())


def farthest_point_seeds(points: DataFrame, group: Sequence[str], k: int = K) -> DataFrame:
    """k distinct starting centres per group, chosen without moving any group.

    The first centre is the vector with the smallest hash; each next one is
    the vector farthest from the centres chosen so far.  Every step is one
    grouped ``max_by`` with partial aggregation.
    """
    group = list(group)
    checkpoint_root(points.sparkSession)
    first = points.groupBy(*group).agg(F.min_by("features", F.xxhash64("features")).alias("center")).withColumn("label", F.lit(0))
    seeds = first
    for label in range(1, k):
        table = bounded_broadcast(_center_table(seeds, group))
        far = (
            points.join(table, group)
            .withColumn("_d", nearest(F.col("features"), F.col("centers"))["d2"])
            .where(F.col("_d") > 0)
            .groupBy(*group)
            .agg(F.max_by("features", F.struct("_d", F.xxhash64("features"))).alias("center"))
            .withColumn("label", F.lit(label))
        )
        seeds = seeds.unionByName(far).checkpoint()
    return seeds


def pca_projection(points: DataFrame, k: int = 2):
    """Fit PCA and return ``(components, explained, project)``.

    Components are unit vectors flipped so their largest-magnitude element is
    positive; ``project(df)`` adds ``x`` and ``y`` as uncentred dot products.
    """
    vec = points.select(_vector(points).alias("v"))
    model = PCA(k=k, inputCol="v", outputCol="p").fit(vec)
    pc = model.pc.toArray()
    signs = []
    comps = []
    for j in range(k):
        col = pc[:, j]
        s = 1.0 if col[abs(col).argmax()] >= 0 else -1.0
        signs.append(s)
        comps.append([float(s * v) for v in col])
    explained = [float(v) for v in model.explainedVariance.toArray()]

    def project(df: DataFrame) -> DataFrame:
        out = model.setInputCol("_v").setOutputCol("_p").transform(df.withColumn("_v", _vector(df)))
        arr = vector_to_array(F.col("_p"))
        return out.withColumn("x", arr[0] * signs[0]).withColumn("y", arr[1] * signs[1]).drop("_v", "_p")

    return comps, explained, project
