"""Clusters of a growing set of vectors, followed from day to day.

Each day starts from the centres of the day before, and its clusters are then
numbered so that as many rows as possible keep their label.  What label a row had the day before
follows from that day's centres, so no rows are joined.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poststream.operators import kmeans

K = 3
ROWS = "day date, label int, size bigint, kept bigint, moved bigint, arrived bigint, center array<double>, shift double"


def best_numbering(counts: np.ndarray) -> tuple[int, ...]:
    """The new label of each cluster that lets most rows keep theirs; ``counts`` is by old label and cluster."""
    return max(permutations(range(counts.shape[1])), key=lambda labels: sum(counts[label, cluster] for cluster, label in enumerate(labels)))


def _counts(points: DataFrame, last_day, before: kmeans.Fit | None, fit: kmeans.Fit) -> np.ndarray:
    """Rows by their label of the day before (the last line: none) and their cluster now."""
    counts = np.zeros((K + 1, K), np.int64)
    if before is None:
        counts[K] = fit.sizes
        return counts
    both = kmeans.assign(kmeans.assign(points, before.centers).withColumnRenamed("label", "old"), fit.centers)
    old = F.when(F.col("day") <= F.lit(last_day), F.col("old")).otherwise(K)
    for r in both.groupBy(old.alias("old"), "label").count().collect():
        counts[r.old, r.label] = r["count"]
    return counts


def follow(points: DataFrame, folder: str, hashtag: str) -> list[tuple]:
    """Cluster all ``points`` (``day``, ``features`` and others) up to each day; days with fewer than three distinct vectors so far give nothing.

    Returns a row for each day and label, and stores every day's labelled rows below ``folder``.
    """
    rows, before, last_day = [], None, None
    for day in sorted(r.day for r in points.select("day").distinct().collect()):
        so_far = points.where(F.col("day") <= F.lit(day))
        fit = kmeans.refine(so_far, before.means) if before else None
        while fit is None or len(fit.means) < K:
            fit = kmeans.grow(so_far, fit)
            if fit is None:
                break
        if fit is None:
            continue
        counts = _counts(so_far, last_day, before, fit)
        order = np.argsort(best_numbering(counts[:K]))  # the cluster that gets each label
        fit = fit._replace(centers=fit.centers[order], means=fit.means[order], sizes=fit.sizes[order], costs=fit.costs[order])
        counts = counts[:, order]
        labelled = kmeans.assign(so_far, fit.centers).drop("features", "day")
        labelled.write.parquet(f"{folder}/hashtag={hashtag}/day={day}")
        for label in range(K):
            kept, arrived, size = int(counts[label, label]), int(counts[K, label]), int(fit.sizes[label])
            if before is None:
                kept, arrived = 0, size
            shift = float(np.linalg.norm(fit.means[label] - before.means[label])) if before else None
            rows.append((day, label, size, kept, size - kept - arrived, arrived, fit.means[label].tolist(), shift))
        before, last_day = fit, day
    return rows
