"""File-system helpers that work on any Hadoop-compatible path."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def claim(spark: SparkSession, path: str) -> bool:
    """Create an empty file in one step; false if it is there already."""
    fs, p = _fs(spark, path)
    return fs.createNewFile(p)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def has_progress(spark: SparkSession, checkpoint: str) -> bool:
    """True when a streaming checkpoint has recorded at least one batch."""
    return any(not n.startswith(".") for n in child_names(spark, f"{checkpoint.rstrip('/')}/offsets"))


def has_rows(spark: SparkSession, sink: str) -> bool:
    """True when a sink folder already holds data files or a commit log."""
    return any(not n.startswith((".", "_")) or n == "_spark_metadata" for n in child_names(spark, sink))


def guard_fresh_start(spark: SparkSession, checkpoint: str, sink: str) -> None:
    """Refuse to start new progress against a sink that already holds rows.

    A new checkpoint would re-emit everything into the used sink (or, for the
    file sink, silently write nothing).  Give a fresh run a fresh sink.
    """
    if not has_progress(spark, checkpoint) and has_rows(spark, sink):
        raise RuntimeError(f"sink {sink} already holds rows but checkpoint {checkpoint} is new; use a new sink")


def numbered(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Sorted numbers of the ``prefix=N`` entries under ``path``."""
    out = []
    for n in child_names(spark, path):
        if n.startswith(prefix + "="):
            try:
                out.append(int(n.split("=", 1)[1]))
            except ValueError:
                pass
    return sorted(out)
