"""Score the log anew from its start and replace the search index.

A fresh start ignores all earlier progress and writes a version of its own.  It can
be stopped and started again as often as needed; until ``versions.publish``
switches to it, readers keep the old index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from poststream.sinks import versions
from poststream.streaming import scoring


def start_rebuild(spark: SparkSession, log_stream: DataFrame, lexicon: DataFrame, index: str, version: int, **options) -> StreamingQuery:
    """Score ``log_stream`` into a version of the index, from where that version's progress ends.

    ``log_stream`` must begin at the earliest offsets.  ``options`` are those of ``scoring.start_scoring``.
    """
    return scoring.start_scoring(
        spark, log_stream, lexicon, versions.documents_path(index, version), versions.progress_path(index, version), **options
    )


def fresh_start(spark: SparkSession, log_stream: DataFrame, lexicon: DataFrame, index: str) -> int:
    """Score all that the log holds into a new version, then switch readers to it; returns the version."""
    version = versions.create(spark, index)
    start_rebuild(spark, log_stream, lexicon, index, version).awaitTermination()
    versions.publish(spark, index, version)
    return version
