"""Jobs that write their results: quarantine folders, logs, indexes, commits."""

import tempfile

import pytest

from poststream.plans import feed, index, jobs, log
from poststream.sources import tables


@pytest.fixture()
def out():
    return tempfile.mkdtemp(prefix="writes-")


def test_route_backfill_writes_messages_and_quarantine(spark, odd_dir, out):
    jobs.route_backfill(spark, odd_dir, f"{out}/log", f"{out}/quarantine")
    assert spark.read.parquet(f"{out}/log").count() == feed.ingest_feed_backfill(spark, odd_dir).count()
    q = spark.read.parquet(f"{out}/quarantine")
    assert q.count() == feed.feed_quarantine(spark, odd_dir).count()
    assert {r.reason for r in q.select("reason").distinct().collect()} >= {"blank", "bad_json"}


def test_rebuilt_index_goes_to_a_new_target(spark, small_dir, out):
    target = f"{out}/index-v2"
    jobs.rebuild_index(spark, small_dir, target)
    assert spark.read.parquet(target).count() == index.index_dedup_rebuild(spark, small_dir).count()
    with pytest.raises(Exception):
        jobs.rebuild_index(spark, small_dir, target)


def test_rescore_writes_documents_by_id(spark, small_dir, out):
    jobs.rescore_index(spark, small_dir, f"{out}/rescored")
    docs = spark.read.parquet(f"{out}/rescored")
    assert docs.count() == docs.select("doc_id").distinct().count() == tables.index_docs(spark, small_dir).count()


def test_lexicon_check_warns_or_fails(spark, odd_dir):
    assert jobs.check_lexicon(spark, odd_dir) > 0
    with pytest.raises(ValueError):
        jobs.check_lexicon(spark, odd_dir, strict=True)


def test_resume_processes_pending_then_commits(spark, small_dir, out):
    seen = {}

    def process(rows):
        seen["n"] = rows.select("topic", "partition", "offset").distinct().count()

    commits = jobs.resume_group(spark, small_dir, "sentiment-index", process, f"{out}/commits", batch_id=99).collect()
    assert seen["n"] == log.resume_after_stop(spark, small_dir).count()
    ends = {(r.topic, r.partition): r.max_offset + 1 for r in log.log_partition_stats(spark, small_dir).collect()}
    assert {(c.topic, c.partition): c.committed_offset for c in commits} == ends
