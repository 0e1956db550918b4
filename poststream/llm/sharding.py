"""Shuffle rows uniformly into shards of exact size.

How many rows each source partition sends to each target follows a
hypergeometric communication matrix, so the counts are those of a uniform
permutation of all rows and are known before any row moves.  Each source
permutes its rows and deals them out by its line of the matrix; after the
exchange each target permutes what it received.  Large shards consist of
several targets, so no task holds a shard.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from poststream.session import fresh_dir

# Rows that one task permutes after the exchange, at most.
TARGET_ROWS = 50_000
# monotonically_increasing_id() holds the partition above this many bits, the place in it below.
_PLACE_BITS = 33
# numpy draws from smaller populations than this only.
_NUMPY_TOTAL = 1_000_000_000


def even_sizes(total: int, parts: int) -> np.ndarray:
    """Split ``total`` into ``parts`` sizes that differ by one at most, larger ones first."""
    return total // parts + (np.arange(parts) < total % parts).astype(np.int64)


def draw_one(rng: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """Good items in a sample without replacement, for populations of any size.

    Inversion of the distribution within 12 standard deviations of its mean;
    what lies outside is less than the precision of the random number.
    """
    low, high, total = max(0, sample - bad), min(good, sample), good + bad
    if low == high:
        return low
    mean = sample * (good / total)
    width = 12 * (mean * (bad / total) * ((total - sample) / max(1, total - 1))) ** 0.5 + 12
    k = np.arange(max(low, int(mean - width)), min(high, int(mean + width)) + 1, dtype=np.float64)
    steps = np.log(good - k[:-1]) + np.log(sample - k[:-1]) - np.log(k[1:]) - np.log(bad - sample + k[1:])
    logs = np.concatenate(([0.0], np.cumsum(steps)))
    weights = np.cumsum(np.exp(logs - logs.max()))
    return int(k[min(np.searchsorted(weights, rng.random() * weights[-1], "right"), len(k) - 1)])


def draw(rng: np.random.Generator, sizes: np.ndarray, sample: int) -> np.ndarray:
    """How many rows a uniform sample takes from each of the groups ``sizes``."""
    total = int(sizes.sum())
    if total < _NUMPY_TOTAL:
        return rng.multivariate_hypergeometric(sizes, sample, method="marginals")
    taken = np.zeros_like(sizes)
    for i, size in enumerate(sizes.tolist()):
        total -= size
        taken[i] = draw_one(rng, size, total, sample)
        sample -= int(taken[i])
    return taken


class CommunicationMatrix:
    """Rows that each source sends to each target; lines are drawn on demand.

    The sources are halved again and again; each half draws its share of every
    target with a seed of its own.  So any task gets its line of the same
    matrix in logarithmically many draws, and the matrix is never held whole.
    """

    def __init__(self, sources: np.ndarray, targets: np.ndarray, seed: int):
        self._before = np.concatenate(([0], np.cumsum(sources, dtype=np.int64)))
        self._targets, self._seed = targets.astype(np.int64), seed
        self._part = lru_cache(256)(self._draw_part)

    def _draw_part(self, low: int, high: int) -> np.ndarray:
        """What sources ``low`` to ``high`` send; such ranges arise by halving only."""
        if (low, high) == (0, len(self._before) - 1):
            return self._targets
        first, last = self._parent(low, high)
        middle, whole = (first + last) // 2, self._part(first, last)
        rng = np.random.default_rng([self._seed, first, last])
        left = draw(rng, whole, int(self._before[middle] - self._before[first]))
        return left if low == first else whole - left

    def _parent(self, low: int, high: int) -> tuple[int, int]:
        first, last = 0, len(self._before) - 1
        while True:
            middle = (first + last) // 2
            half = (first, middle) if low < middle else (middle, last)
            if half == (low, high):
                return first, last
            first, last = half

    def line(self, source: int) -> np.ndarray:
        first, last = 0, len(self._before) - 1
        while last - first > 1:
            middle = (first + last) // 2
            first, last = (first, middle) if source < middle else (middle, last)
        return self._part(first, last)

    def __reduce__(self):
        return CommunicationMatrix, (np.diff(self._before), self._targets, self._seed)


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """All rows of ``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in its shard).

    Every order of the rows is equally likely, and shard sizes differ by one
    at most.  Rows are dealt with as such: nulls, equal rows and long texts
    make no difference.  Columns named ``shard`` or ``slot`` are replaced.  The
    input is first written to the checkpoint folder, since places in
    partitions must hold when an executor is lost.
    """
    spark = df.sparkSession
    folder = fresh_dir(spark, "shuffle")
    df = df.drop(*(c for c in df.columns if c.lower() in ("shard", "slot")))
    df.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.schema(df.schema.add("_row", "long")).parquet(folder)

    source = F.shiftright("_row", _PLACE_BITS)
    found = {r[0]: r[1] for r in rows.groupBy(source).count().collect()}
    sources = np.array([found.get(i, 0) for i in range(max(found, default=-1) + 1)], np.int64)
    total = int(sources.sum())
    shard_sizes = even_sizes(total, shards)
    parts = max(1, -(-total // (shards * TARGET_ROWS)))
    matrix = CommunicationMatrix(sources, np.concatenate([even_sizes(n, parts) for n in shard_sizes.tolist()]), seed)

    @F.pandas_udf("long")
    def target(row: pd.Series) -> pd.Series:
        places, out = row.to_numpy(), np.empty(len(row), np.int64)
        for i in np.unique(places >> _PLACE_BITS).tolist():
            own = places >> _PLACE_BITS == i
            dealt = np.random.default_rng([seed, i]).permutation(int(sources[i]))[places[own] & ((1 << _PLACE_BITS) - 1)]
            out[own] = np.searchsorted(np.cumsum(matrix.line(i)), dealt, "right")
        return pd.Series(out)

    part, size = F.col("_target") % parts, F.lit(total // shards) + (F.col("shard") < total % shards).cast("long")
    start = part * F.floor(size / parts) + F.least(part, size % parts)
    received = Window.partitionBy("_target").orderBy(F.xxhash64("_row", F.lit(seed)), "_row")
    return (
        rows.withColumn("_target", target("_row"))
        .withColumn("_place", F.row_number().over(received) - 1)
        .withColumn("shard", F.floor(F.col("_target") / parts).cast("int"))
        .withColumn("slot", (start + F.col("_place")).cast("long"))
        .drop("_row", "_target", "_place")
    )
