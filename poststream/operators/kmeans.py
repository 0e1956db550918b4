"""K-means steps for one clustering at a time, with the few centres held by the driver.

Each step is one pass over the vectors and one small aggregation: partitions
send only the size, sum and cost of each cluster and its farthest vector.  A farthest vector is where the
next centre goes, when a cluster runs empty or one more is wanted.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Centres that move less than this, relative to their largest component, have moved by rounding only.
TOLERANCE = 1e-12
# Vectors that a task computes with at a time.
MATRIX_ROWS = 1_000
PARTIAL = "label long, size long, total array<double>, cost double, farthest array<double>, away double"


class Fit(NamedTuple):
    """Clusters of vectors, each nearest its own centre; ``means`` equal the centres but for rounding."""

    centers: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray  # squared distances to the centres, summed by cluster
    farthest: np.ndarray  # of all vectors, the one farthest from its centre
    away: float  # and its squared distance


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length, given as lists or as Spark ML vectors, as the rows of a matrix."""
    if not pa.types.is_struct(column.type):
        return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    kinds, sizes, indices, values = column.flatten()
    counts = values.value_lengths().to_numpy()
    sparse = kinds.to_numpy() == 0
    rows = np.repeat(np.arange(len(column)), counts)
    places = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    places[sparse[rows]] = indices.flatten().to_numpy()
    found = np.zeros((len(column), max(pc.max(sizes).as_py() or 0, counts[~sparse].max(initial=0))))
    found[rows, places] = values.flatten().to_numpy()
    return found


def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Parts of the batches, each with its ``features`` as a matrix; the parts are small, so that several copies take little memory."""
    for batch in batches:
        for start in range(0, len(batch), MATRIX_ROWS):
            part = batch.slice(start, MATRIX_ROWS)
            yield part, matrix(part.column("features"))


def squared_distances(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Of every vector (row) to every centre (column); equal vectors get equal values."""
    return np.stack([np.square(vectors - c).sum(1) for c in centers], 1)


def _measure(points: DataFrame, centers: np.ndarray) -> Fit:
    """Assign the vectors to their nearest centres and sum up the clusters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list] = {}
        for _, vectors in matrices(batches):
            away = squared_distances(vectors, centers)
            labels, away = away.argmin(1), away.min(1)
            for label in np.unique(labels).tolist():
                own = labels == label
                far = int(np.flatnonzero(own)[away[own].argmax()])
                found = [int(own.sum()), vectors[own].sum(0), float(away[own].sum()), vectors[far], float(away[far])]
                if label in parts:
                    old = parts[label]
                    found = [*(a + b for a, b in zip(old[:3], found[:3], strict=True)), *(max(old[3:], found[3:], key=lambda f: f[1]))]
                parts[label] = found
        for label, (size, total, cost, farthest, away) in parts.items():
            columns = [[label], [size], [total.tolist()], [cost], [farthest.tolist()], [away]]
            names = ["label", "size", "total", "cost", "farthest", "away"]
            yield pa.RecordBatch.from_pydict(dict(zip(names, columns, strict=True)))

    total = vector_to_array(Summarizer.sum(array_to_vector(F.col("total"))))
    clusters = points.select("features").mapInArrow(run, StructType.fromDDL(PARTIAL)).groupBy("label").agg(
        F.sum("size").alias("size"), total.alias("total"), F.sum("cost").alias("cost"), F.max_by("farthest", "away").alias("farthest"), F.max("away").alias("away")
    )
    means, sizes, costs = centers.copy(), np.zeros(len(centers), np.int64), np.zeros(len(centers))
    farthest, away = centers[0], 0.0
    for r in clusters.collect():
        means[r.label], sizes[r.label], costs[r.label] = np.array(r.total) / r.size, r.size, r.cost
        if r.away >= away:
            farthest, away = np.array(r.farthest), r.away
    if not np.isfinite(costs).all():
        raise ValueError("the vectors hold NaN or infinite components; leave them out or mend them before clustering")
    return Fit(centers, means, sizes, costs, farthest, away)


def refine(points: DataFrame, centers: np.ndarray) -> Fit:
    """Move the centres until every vector of ``points.features`` is nearest the mean of its own cluster.

    The cost falls with every step, so this ends.  A cluster that runs empty goes on from the farthest
    vector.  NaN and infinite components raise a ValueError.
    """
    fit = _measure(points, np.asarray(centers, np.float64))
    while True:
        empty = np.flatnonzero(fit.sizes == 0)
        if len(empty) and fit.away > 0:
            fit.means[empty[0]] = fit.farthest
        elif (np.abs(fit.means - fit.centers) <= TOLERANCE * max(1.0, np.abs(fit.means).max())).all():
            return fit
        after = _measure(points, fit.means)
        if after.costs.sum() >= fit.costs.sum() and after.sizes.all():
            return after  # only rounding is left
        fit = after


def grow(points: DataFrame, fit: Fit | None = None) -> Fit | None:
    """A fit with one more cluster, which never costs more; None if there are too few distinct vectors.

    Without a fit to start from, it has a single cluster.
    """
    if fit is None:
        first = points.select("features").first()
        return refine(points, np.array([first.features])) if first else None
    return refine(points, np.vstack([fit.means, fit.farthest])) if fit.away > 0 else None


def assign(points: DataFrame, centers: np.ndarray) -> DataFrame:
    """Add ``label``, the number of the nearest centre (the smaller one of equals), and its Euclidean ``distance``.

    Spark ML vectors, which Arrow can't give back, are left out of the result; arrays stay.
    """
    others = [f for f in points.schema.fields if f.name not in ("label", "distance") and not isinstance(f.dataType, VectorUDT)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, vectors in matrices(batches):
            away = squared_distances(vectors, centers)
            found = [pa.array(away.argmin(1).astype(np.int32)), pa.array(np.sqrt(away.min(1)))]
            rest = part.select([f.name for f in others])
            yield pa.RecordBatch.from_arrays([*rest.columns, *found], [*rest.schema.names, "label", "distance"])

    return points.mapInArrow(run, StructType(others + StructType.fromDDL("label int, distance double").fields))


def silhouettes(points: DataFrame, fits: list[Fit]) -> list[float]:
    """The mean silhouette of each fit over all vectors, from squared distances, in one pass.

    The mean squared distance from a vector to a cluster's vectors is its squared distance to the centre plus the
    cluster's own mean cost, so no pairs are formed.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(len(fits)), 0
        for _, vectors in matrices(batches):
            rows += len(vectors)
            each = np.arange(len(vectors))
            for i, fit in enumerate(fits):
                away = squared_distances(vectors, fit.means)
                own = squared_distances(vectors, fit.centers).argmin(1)
                mean = away + fit.costs / fit.sizes
                within = (mean[each, own] * fit.sizes[own]) / np.maximum(fit.sizes[own] - 1, 1)
                mean[each, own] = np.inf
                between = mean.min(1)
                most = np.maximum(within, between)
                value = np.where((fit.sizes[own] > 1) & (most > 0), (between - within) / np.where(most > 0, most, 1), 0)
                total[i] += value.sum()
        yield pa.RecordBatch.from_pydict({"fit": np.arange(len(fits)), "total": total, "rows": np.full(len(fits), rows)})

    found = points.select("features").mapInArrow(run, "fit long, total double, rows long").groupBy("fit").agg(F.sum("total") / F.sum("rows"))
    return [value for _, value in sorted(tuple(r) for r in found.collect())]
