"""Clustering and projection jobs over stored embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poststream.functions import times
from poststream.functions.payload import utf8_text
from poststream.operators import clusters, embedding, history, kmeans
from poststream.operators.common import bounded_broadcast, top_n
from poststream.plans.log import clean_text_only
from poststream.plans.sentiment import sentiment_backfill
from poststream.schemas import POSITION
from poststream.session import fresh_dir, stored
from poststream.sources import tables

EMPTY_POINTS = "topic string, partition int, offset bigint, x double, y double, label int"


def log_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded hashtag of every distinct log position."""
    log = tables.message_log(spark, data_dir).select(*POSITION, "key").distinct()
    return log.select(*POSITION, utf8_text(F.col("key")).alias("Hashtag"))


def selected_vectors(spark: SparkSession, data_dir: str, hashtag: str | None = None) -> DataFrame:
    points = clusters.vectors(tables.post_vectors(spark, data_dir))
    if hashtag is not None:
        keep = log_hashtags(spark, data_dir).where(F.col("Hashtag") == hashtag).select(*POSITION)
        points = points.join(keep, POSITION, "left_semi")
    return points


def fit_all(points: DataFrame) -> tuple[DataFrame, kmeans.Fit] | None:
    """The stored points and one 3-means fit of them all, or None below three distinct vectors."""
    points = stored(points, "points")
    return (points, clusters.fit_global(points)) if clusters.has_distinct(points, clusters.K) else None


def cluster_points(points: DataFrame) -> DataFrame:
    """x, y and label of each point, or no rows below three distinct vectors."""
    found = fit_all(points)
    if found is None:
        return points.sparkSession.createDataFrame([], EMPTY_POINTS)
    points, fit = found
    _, _, project = clusters.pca_projection(points)
    return kmeans.assign(project(points), fit.centers).select(*POSITION, "x", "y", "label")


def cluster_pass_vectors(spark: SparkSession, data_dir: str, hashtag: str | None = None) -> DataFrame:
    """One clustering pass over stored embeddings: 2-D point and cluster per message."""
    return cluster_points(selected_vectors(spark, data_dir, hashtag))


def kmeans_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centres and sizes of the clusters of a pass over all stored embeddings."""
    found = fit_all(selected_vectors(spark, data_dir))
    rows = [] if found is None else [(i, int(found[1].sizes[i]), c) for i, c in enumerate(found[1].means.tolist())]
    return spark.createDataFrame(rows, "label int, size bigint, center array<double>")


def choose_cluster_count(spark: SparkSession, data_dir: str, most: int = 8) -> DataFrame:
    """Clusterings of all stored embeddings with 2 to ``most`` clusters: sizes, centres, cost and silhouette.

    Each count starts from the clusters of the one before and its farthest vector, so the cost never rises.
    """
    points = stored(selected_vectors(spark, data_dir), "points")
    fits: list[kmeans.Fit] = []
    while len(fits) < most and (fit := kmeans.grow(points, fits[-1] if fits else None)):
        fits.append(fit)
    fits = fits[1:]
    rows = [
        (len(fit.means), label, int(fit.sizes[label]), center, float(fit.costs.sum()), float(value))
        for fit, value in zip(fits, kmeans.silhouettes(points, fits) if fits else [], strict=True)
        for label, center in enumerate(fit.means.tolist())
    ]
    return spark.createDataFrame(rows, "k int, label int, size bigint, center array<double>, cost double, silhouette double")


def cluster_history(spark: SparkSession, data_dir: str, hashtag: str = "lanternfest") -> DataFrame:
    """The clusters of one hashtag day by day, with labels that most rows keep from one day to the next.

    The labelled rows of every day are stored as ``hashtag=H/day=D`` in a new folder below the checkpoint folder.
    """
    vectors = tables.post_vectors(spark, data_dir).where(F.col("features").isNotNull())
    keep = log_hashtags(spark, data_dir).where(F.col("Hashtag") == hashtag).select(*POSITION)
    day = times.utc_date(F.col("embedded_at")).alias("day")
    points = vectors.join(keep, POSITION, "left_semi").groupBy(*POSITION).agg(F.min(day).alias("day"), F.first("features").cast("array<double>").alias("features"))
    rows = history.follow(stored(points, "points"), fresh_dir(spark, "cluster-history"), hashtag)
    return spark.createDataFrame(rows, history.ROWS)


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loadings and explained variance of the top two principal components."""
    points = selected_vectors(spark, data_dir)
    if points.limit(2).count() < 2:
        return spark.createDataFrame([], "component int, loadings array<double>, explained_variance double")
    comps, explained, _ = clusters.pca_projection(points)
    rows = [(j + 1, comps[j], explained[j]) for j in range(2)]
    return spark.createDataFrame(rows, "component int, loadings array<double>, explained_variance double")


def _vectors_with_tags(spark, data_dir) -> DataFrame:
    """Distinct post_vectors positions (features may be null) with their hashtag."""
    pv = tables.post_vectors(spark, data_dir).select(*POSITION, "features").distinct()
    return pv.join(log_hashtags(spark, data_dir), POSITION, "left")


def snapshot_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each hashtag has enough distinct vectors for a clustering pass."""
    v = _vectors_with_tags(spark, data_dir)
    per = v.groupBy("Hashtag", "features").agg(F.count("features").alias("n"))
    return per.groupBy("Hashtag").agg(
        F.sum("n").alias("vectors"), F.count("features").alias("distinct_vectors")
    ).withColumn("ready", F.col("distinct_vectors") >= clusters.K)


def cluster_each_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """A separate 3-means fit per ready hashtag, all fitted together."""
    ready = snapshot_readiness(spark, data_dir).where(F.col("ready") & F.col("Hashtag").isNotNull()).select("Hashtag")
    v = _vectors_with_tags(spark, data_dir).where(F.col("features").isNotNull())
    # ``ready`` has one row per hashtag: broadcasting it keeps a hot hashtag's
    # vectors from being shuffled to one task.
    points = v.join(bounded_broadcast(ready), "Hashtag", "left_semi").select("Hashtag", *POSITION, F.col("features").cast("array<double>").alias("features"))
    points = stored(points, "points")
    seeds = clusters.farthest_point_seeds(points, ["Hashtag"])
    labelled, _ = clusters.lloyd(points, seeds, ["Hashtag"])
    return labelled.select("Hashtag", *POSITION, F.col("label").cast("int"))


def cluster_sizes_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each hashtag's messages spread over the clusters of one global pass."""
    pts = cluster_pass_vectors(spark, data_dir)
    return pts.join(log_hashtags(spark, data_dir), POSITION, "left").groupBy("Hashtag", "label").agg(
        F.count(F.lit(1)).alias("messages")
    )


def cluster_sentiment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message count, positive share and mean polarity of each cluster."""
    pts = cluster_pass_vectors(spark, data_dir).select(*POSITION, "label")
    s = sentiment_backfill(spark, data_dir).select(*POSITION, "polarity", "polarity_score")
    j = pts.join(s, POSITION)
    return j.groupBy("label").agg(
        F.count(F.lit(1)).alias("messages"),
        (F.count_if(F.col("polarity") == "positive") / F.count(F.lit(1))).alias("positive_share"),
        F.avg("polarity_score").alias("avg_polarity_score"),
    )


def cluster_representatives(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The messages closest to each cluster's mean, with their cleaned text."""
    found = fit_all(selected_vectors(spark, data_dir))
    if found is None:
        return spark.createDataFrame([], "label int, rank int, topic string, partition int, offset bigint, word string, distance double")
    points, fit = found
    labelled = kmeans.assign(points, fit.means).drop("features")
    ranked = top_n(labelled, ["label"], [F.col("distance"), *[F.col(c) for c in POSITION]], n)
    # Fetch the few chosen positions' words with the ranked rows as the
    # broadcast build side, then attach them (both sides are small).
    words = clean_text_only(spark, data_dir).join(bounded_broadcast(ranked.select(*POSITION)), POSITION)
    return ranked.join(words, POSITION, "left").select(
        "label", F.col("rank").cast("int"), *POSITION, "word", "distance"
    )


def vector_quality_report(spark: SparkSession, data_dir: str, width: int = 384) -> DataFrame:
    """Nulls, wrong widths, zero vectors, shared vectors and orphans per hashtag."""
    pv = tables.post_vectors(spark, data_dir).select(*POSITION, "features").distinct()
    log_pos = log_hashtags(spark, data_dir)
    v = pv.join(log_pos.withColumn("_in_log", F.lit(True)), POSITION, "left")
    f = F.col("features")
    base = v.groupBy("Hashtag").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count_if(f.isNull()).alias("null_features"),
        F.count_if(f.isNotNull() & (F.size(f) != width)).alias("wrong_width"),
        F.count_if(f.isNotNull() & F.forall(f, lambda x: x == 0)).alias("zero_norm"),
        F.count_if(F.col("_in_log").isNull()).alias("orphans"),
    )
    # Shared vectors: count per (features, hashtag) first, then total per
    # features over that small table, so a vector held by many positions
    # never concentrates raw rows in one task.
    per = v.where(f.isNotNull()).groupBy("features", "Hashtag").agg(F.count(F.lit(1)).alias("n"))
    totals = per.groupBy("features").agg(F.sum("n").alias("total"))
    shared = per.join(totals, "features").where(F.col("total") >= 2).groupBy("Hashtag").agg(F.sum("n").alias("shared"))
    return base.join(shared, base["Hashtag"].eqNullSafe(shared["Hashtag"]), "left").select(
        base["Hashtag"], "positions", "null_features", "wrong_width", "zero_norm",
        F.coalesce(shared["shared"], F.lit(0).cast("bigint")).alias("shared"), "orphans",
    )


def kmeans_assign_new(spark: SparkSession, data_dir: str, cutoff: str = "2026-05-18T00:00:00Z") -> DataFrame:
    """Fit on embeddings before ``cutoff``; assign later ones to the nearest centre."""
    pv = tables.post_vectors(spark, data_dir).where(F.col("features").isNotNull())
    cut = F.to_timestamp(F.lit(cutoff.replace("Z", "+00:00")), "yyyy-MM-dd'T'HH:mm:ssXXX")
    before = clusters.vectors(pv.where(F.col("embedded_at") < cut))
    after = clusters.vectors(pv.where(F.col("embedded_at") >= cut))
    found = fit_all(before)
    if found is None:
        return spark.createDataFrame([], "topic string, partition int, offset bigint, label int, distance double")
    return kmeans.assign(after, found[1].means).select(*POSITION, "label", "distance")


def embed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned message text as a 384-wide vector of hashed word counts."""
    return embedding.embed(clean_text_only(spark, data_dir)).select(*POSITION, "word", "features")


def cluster_pass_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clustering pass from message text: clean, embed, 3-means, 2-D PCA."""
    vecs = embed_messages(spark, data_dir).select(
        *POSITION, F.col("features").cast("array<double>").alias("features")
    )
    # A message has few words, so nearly all its numbers are zero.
    return cluster_points(clusters.without_zeros(vecs, embedding.WIDTH))
