"""Jobs with side effects: each computes a result with the batch jobs and
writes it where the downstream jobs and services read it."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from poststream.plans import feed, index, log
from poststream.plans.sentiment import lexicon_validation, sentiment_backfill
from poststream.schemas import POSITION
from poststream.sinks import tables as sink
from poststream.sources import tables

_log = logging.getLogger(__name__)


def check_lexicon(spark: SparkSession, data_dir: str, strict: bool = False) -> int:
    """Report lexicon rows that break the rules before scoring.

    Logs how many there are and the first hundred; with ``strict`` it raises
    as well.  Returns the number of broken rows.
    """
    bad = lexicon_validation(spark, data_dir)
    count = bad.count()
    if count:
        _log.warning("%d lexicon rows break the rules", count)
    for r in bad.orderBy("term", "kind").limit(100).collect():
        _log.warning("lexicon row %r (%s) breaks a rule: %s", r.term, r.kind, r.problem)
    if count and strict:
        raise ValueError(f"{count} lexicon rows break the rules")
    return count


def route_backfill(spark: SparkSession, data_dir: str, log_path: str, quarantine_path: str, kafka: dict | None = None) -> None:
    """Route every landed line: messages to the log, unusable lines aside."""
    sink.write_quarantine(feed.feed_quarantine(spark, data_dir), quarantine_path)
    sink.publish_messages(feed.ingest_feed_backfill(spark, data_dir), log_path, kafka)


def quarantine_log(spark: SparkSession, data_dir: str, quarantine_path: str) -> None:
    sink.write_quarantine(log.log_quarantine(spark, data_dir), quarantine_path)


def export_dedup_log(spark: SparkSession, data_dir: str, target: str) -> None:
    sink.write_new_table(log.log_export_dedup(spark, data_dir), target)


def rebuild_index(spark: SparkSession, data_dir: str, target: str) -> None:
    """Write the deduplicated index to a new target; the old one is untouched."""
    sink.write_new_table(index.index_dedup_rebuild(spark, data_dir), target)


def rescore_index(spark: SparkSession, data_dir: str, target: str, elasticsearch: dict | None = None) -> None:
    """Write re-scored documents under their doc_id."""
    check_lexicon(spark, data_dir)
    docs = index.index_rescore(spark, data_dir)
    sink.write_documents(docs, target, elasticsearch)


def resume_group(
    spark: SparkSession,
    data_dir: str,
    group_id: str,
    process: Callable[[DataFrame], None],
    commits_path: str,
    batch_id: int,
) -> DataFrame:
    """Process the positions a stopped group still owes, then commit them.

    ``process`` receives the pending log rows; after it returns, one commit
    row per partition (next offset to read) is appended to ``commits_path``.
    Returns the commits written.
    """
    pending = log.resume_after_stop(spark, data_dir, group_id)
    rows = tables.message_log(spark, data_dir).join(pending, POSITION, "left_semi")
    process(rows)
    commits = sink.progress_commits(pending, group_id, batch_id)
    sink.append_commits(commits, commits_path)
    return commits


def score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment backfill preceded by the lexicon check."""
    check_lexicon(spark, data_dir)
    return sentiment_backfill(spark, data_dir)

