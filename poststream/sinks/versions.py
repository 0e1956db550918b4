"""A search index kept in versions, of which readers see exactly one.

A version is a folder with its documents and the progress of the stream that
writes them.  Readers follow the highest number below ``live``; creating that
entry is a single step of the file system, so they see either the old index or the
new one and never a mixture.  Old versions stay readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poststream.sinks import index as documents
from poststream.streaming import storage


def _folder(index: str, version: int) -> str:
    return f"{index.rstrip('/')}/version={version}"


def documents_path(index: str, version: int) -> str:
    return f"{_folder(index, version)}/documents"


def progress_path(index: str, version: int) -> str:
    return f"{_folder(index, version)}/progress"


def create(spark: SparkSession, index: str) -> int:
    """Open a new version that nobody reads yet; two callers never get the same one."""
    version = max(storage.numbered(spark, index, "version"), default=0) + 1
    while not storage.claim(spark, f"{_folder(index, version)}/_opened"):
        version += 1
    return version


def live(spark: SparkSession, index: str) -> int | None:
    """The version that readers see, or None before the first."""
    return max(storage.numbered(spark, f"{index.rstrip('/')}/live", "version"), default=None)


def publish(spark: SparkSession, index: str, version: int) -> None:
    """Switch readers to a version; one older than the live version is refused."""
    now = live(spark, index)
    if now is not None and version < now:
        raise ValueError(f"version {version} is older than version {now}, which is live")
    if not storage.exists(spark, documents_path(index, version)):
        raise ValueError(f"version {version} has no documents")
    storage.claim(spark, f"{index.rstrip('/')}/live/version={version}")


def add(docs: DataFrame, index: str) -> int:
    """Write a whole index as a new version and switch readers to it."""
    version = create(docs.sparkSession, index)
    documents.write_batch(docs, 0, documents_path(index, version))
    publish(docs.sparkSession, index, version)
    return version


def read(spark: SparkSession, index: str, version: int | None = None) -> DataFrame:
    """The documents of the live version, or of another one."""
    version = live(spark, index) if version is None else version
    if version is None:
        raise FileNotFoundError(f"no version of {index} is live")
    return documents.read_index(spark, documents_path(index, version))
