"""Streaming jobs on small landed files built by the tests.

The posts and messages below are made up for the tests.
"""

import json
import tempfile
from datetime import datetime, timedelta, timezone

import pytest

from poststream import schemas
from poststream.operators import feed, watchlist as wl
from poststream.sinks import index as index_sink
from poststream.sources import streams
from poststream.streaming import recluster, routing, scoring, storage, upsert, windows

T0 = datetime(2026, 5, 4, tzinfo=timezone.utc)


def _post(pid, text, tags, created="2026-05-04T00:00:00.000Z"):
    return json.dumps({"data": {"id": str(pid), "author_id": "7", "created_at": created, "text": text,
                                "entities": {"hashtags": [{"tag": t} for t in tags]}}})


def _lines_file(spark, folder, rows):
    spark.createDataFrame(rows, schemas.FEED_LINES).coalesce(1).write.mode("append").parquet(folder)


def _watch(spark):
    return wl.watched_tags(spark.createDataFrame([("Alpha", None), (" #beta ", None)], schemas.WATCHLIST))


FILE_A = [
    ("a.jsonl", 1, T0, _post(1, "good movie #Alpha", ["Alpha"])),
    ("a.jsonl", 2, T0, _post(2, "two tags #alpha #ALPHA", ["alpha", "ALPHA"])),
    ("a.jsonl", 3, T0, "{bad json"),
    ("a.jsonl", 4, T0, _post(3, "other #gamma", ["gamma"])),
]
FILE_B = [
    ("b.jsonl", 1, T0 + timedelta(hours=1), _post(4, "beta time #Beta", ["Beta"])),
    ("b.jsonl", 2, T0 + timedelta(hours=1), _post(1, "good movie #Alpha", ["Alpha"])),
]


def _batch_routed(spark, rows):
    lines = spark.createDataFrame(rows, schemas.FEED_LINES)
    r = feed.route(feed.parse_envelopes(lines.dropDuplicates(["source_file", "line_no"])), _watch(spark))
    return sorted((x.source_file, x.line_no, x.tag_pos, bytes(x.key), bytes(x.value)) for x in r.collect())


def _sink_rows(spark, sink):
    return sorted((x.source_file, x.line_no, x.tag_pos, bytes(x.key), bytes(x.value)) for x in spark.read.parquet(sink).collect())


def test_routing_stream_survives_restart(spark):
    root = tempfile.mkdtemp(prefix="route-")
    incoming, sink, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    watched = _watch(spark)

    def run():
        s = streams.feed_line_stream(spark, incoming, max_files_per_trigger=1)
        routing.start_routing(spark, s, watched, sink, ckpt).awaitTermination()

    _lines_file(spark, incoming, FILE_A)
    run()
    # the same landed file arrives again, then a new one
    _lines_file(spark, incoming, FILE_A)
    _lines_file(spark, incoming, FILE_B)
    run()
    run()
    assert _sink_rows(spark, sink) == _batch_routed(spark, FILE_A + FILE_B)
    keys = [r[3] for r in _sink_rows(spark, sink)]
    assert keys.count(b"alpha") == 4 and b"beta" in keys


def test_fresh_checkpoint_on_used_sink_is_refused(spark):
    root = tempfile.mkdtemp(prefix="route-")
    incoming, sink = f"{root}/in", f"{root}/out"
    _lines_file(spark, incoming, FILE_A)
    s = streams.feed_line_stream(spark, incoming)
    routing.start_routing(spark, s, _watch(spark), sink, f"{root}/ckpt1").awaitTermination()
    with pytest.raises(RuntimeError):
        routing.start_routing(spark, streams.feed_line_stream(spark, incoming), _watch(spark), sink, f"{root}/ckpt2")
    # a fresh start with a fresh sink writes everything again
    routing.start_routing(spark, streams.feed_line_stream(spark, incoming), _watch(spark), f"{root}/out2", f"{root}/ckpt3").awaitTermination()
    assert _sink_rows(spark, f"{root}/out2") == _sink_rows(spark, sink)


LEXICON = [("good", "opinion", 70, 60, None), ("bad", "opinion", -70, 65, None), ("not", "negator", None, None, None)]


def _msg(offset, key, text, minutes):
    value = json.dumps({"text": text, "timestamp": "2026-05-04T00:00:00Z"}).encode()
    return (key.encode() if key is not None else None, value, "t", 0, offset, T0 + timedelta(minutes=minutes), 0)


LOG_A = [_msg(0, "alpha", "good", 1), _msg(1, "alpha", "not good", 2), _msg(2, None, "bad", 3)]
LOG_B = [_msg(1, "alpha", "not good", 2), _msg(3, "beta", "bad bad", 15), _msg(4, "alpha", "RT good", 16)]


def test_scoring_stream_indexes_each_position_once(spark):
    root = tempfile.mkdtemp(prefix="score-")
    incoming, index, ckpt = f"{root}/in", f"{root}/index", f"{root}/ckpt"
    lexicon = spark.createDataFrame(LEXICON, schemas.LEXICON)

    def run():
        s = streams.log_file_stream(spark, incoming, max_files_per_trigger=1)
        scoring.start_scoring(spark, s, lexicon, index, ckpt).awaitTermination()

    spark.createDataFrame(LOG_A, schemas.MESSAGE_LOG).coalesce(1).write.parquet(incoming)
    run()
    spark.createDataFrame(LOG_B, schemas.MESSAGE_LOG).coalesce(1).write.mode("append").parquet(incoming)
    run()
    docs = {r.doc_id: r for r in index_sink.read_index(spark, index).collect()}
    assert sorted(docs) == ["t-0-0", "t-0-1", "t-0-3", "t-0-4"]
    assert docs["t-0-1"].polarity == "negative" and docs["t-0-1"].polarity_score == -0.35
    assert docs["t-0-4"].word == " good"


def test_window_counts_and_daily_upsert(spark):
    root = tempfile.mkdtemp(prefix="win-")
    incoming = f"{root}/in"
    lexicon = spark.createDataFrame(LEXICON, schemas.LEXICON)
    spark.createDataFrame(LOG_A, schemas.MESSAGE_LOG).coalesce(1).write.parquet(incoming)
    spark.createDataFrame(LOG_B, schemas.MESSAGE_LOG).coalesce(1).write.mode("append").parquet(incoming)

    s = streams.log_file_stream(spark, incoming, max_files_per_trigger=1)
    windows.start_running_counts(spark, s, lexicon, f"{root}/counts", f"{root}/c1").awaitTermination()
    counts = {(r.Hashtag, r.window_start.minute): (r.messages, r.positive, r.negative)
              for r in windows.read_running_counts(spark, f"{root}/counts").collect()}
    assert counts == {("alpha", 0): (2, 1, 1), ("beta", 10): (1, 0, 1), ("alpha", 10): (1, 1, 0)}

    s = streams.log_file_stream(spark, incoming, max_files_per_trigger=1)
    upsert.start_daily_upsert(spark, s, lexicon, f"{root}/daily", f"{root}/c2").awaitTermination()
    daily = {(r.Hashtag, str(r.day)): (r.messages, r.positive, r.neutral, r.negative)
             for r in upsert.read_version(spark, f"{root}/daily").collect()}
    assert daily == {("alpha", "2026-05-04"): (3, 2, 0, 1), ("beta", "2026-05-04"): (1, 0, 0, 1)}


def test_upsert_merge_is_idempotent(spark):
    prev = spark.createDataFrame([("a", datetime(2026, 5, 4).date(), 2, 1, 1, 0, 0.5)], upsert.DAILY_SCHEMA)
    delta = spark.createDataFrame([("a", datetime(2026, 5, 4).date(), 1, 0, 0, 1, -0.5),
                                   ("b", datetime(2026, 5, 5).date(), 1, 1, 0, 0, 1.0)], upsert.DAILY_SCHEMA)
    merged = {r.Hashtag: tuple(r)[2:] for r in upsert.merge(prev, delta).collect()}
    assert merged == {"a": (3, 1, 1, 1, 0.0), "b": (1, 1, 0, 0, 1.0)}


def test_recluster_skips_small_passes_and_covers_history(spark):
    root = tempfile.mkdtemp(prefix="rc-")
    incoming = f"{root}/in"
    rows1 = [("t", 0, i, [1.0, 0.0], T0) for i in range(2)]
    rows2 = [("t", 0, 10 + i, v, T0) for i, v in enumerate([[0.0, 5.0], [0.1, 5.0], [9.0, 9.0], [9.0, 9.1]])]
    spark.createDataFrame(rows1, schemas.POST_VECTORS).coalesce(1).write.parquet(incoming)
    s = streams.vector_file_stream(spark, incoming, max_files_per_trigger=1)
    recluster.start_recluster(spark, s, f"{root}/rc", f"{root}/ck").awaitTermination()
    assert recluster.last_snapshot(spark, f"{root}/rc").count() == 0
    spark.createDataFrame(rows2, schemas.POST_VECTORS).coalesce(1).write.mode("append").parquet(incoming)
    s = streams.vector_file_stream(spark, incoming, max_files_per_trigger=1)
    recluster.start_recluster(spark, s, f"{root}/rc", f"{root}/ck").awaitTermination()
    snap = {r.offset: r.label for r in recluster.last_snapshot(spark, f"{root}/rc").collect()}
    assert sorted(snap) == [0, 1, 10, 11, 12, 13]
    assert snap[0] == snap[1] and snap[10] == snap[11] and snap[12] == snap[13]
    assert len({snap[0], snap[10], snap[12]}) == 3
    # Positions that arrive again are neither stored again nor worth a new pass.
    stored, passes = spark.read.parquet(f"{root}/rc/store").count(), storage.numbered(spark, f"{root}/rc/snapshots/hashtag=__all__", "pass")
    spark.createDataFrame(rows2, schemas.POST_VECTORS).coalesce(1).write.mode("append").parquet(incoming)
    recluster.start_recluster(spark, streams.vector_file_stream(spark, incoming), f"{root}/rc", f"{root}/ck").awaitTermination()
    assert spark.read.parquet(f"{root}/rc/store").count() == stored == 6
    assert storage.numbered(spark, f"{root}/rc/snapshots/hashtag=__all__", "pass") == passes


def test_elasticsearch_options_key_documents_by_id():
    opts = index_sink.elasticsearch_options("posts", "es.example", 9200)
    assert opts["es.mapping.id"] == "doc_id" and opts["es.write.operation"] == "upsert"
    assert opts["es.resource"] == "posts" and opts["es.nodes.wan.only"] == "true" and opts["es.net.ssl"] == "false"


def test_replayed_index_batch_replaces_itself(spark):
    root = tempfile.mkdtemp(prefix="idx-")
    docs = spark.createDataFrame([("t-0-1", "a", "w", "ts", "neutral", 0.0, 0.0)],
                                 "doc_id string, Hashtag string, word string, timestamp string, polarity string, polarity_score double, subjectivity double")
    index_sink.write_batch(docs, 0, root)
    index_sink.write_batch(docs, 0, root)
    index_sink.write_batch(docs.withColumn("polarity", docs.polarity.substr(1, 3)), 1, root)
    rows = index_sink.read_index(spark, root).collect()
    assert len(rows) == 1 and rows[0].polarity == "neu"


def test_watermarked_counts_drop_late_rows(spark):
    root = tempfile.mkdtemp(prefix="wm-")
    incoming = f"{root}/in"
    lexicon = spark.createDataFrame(LEXICON, schemas.LEXICON)
    early = [_msg(0, "alpha", "good", 0), _msg(1, "alpha", "bad", 5), _msg(2, "alpha", "good", 180)]
    late = [_msg(3, "alpha", "good", 8), _msg(4, "alpha", "good", 181), _msg(5, "alpha", "good", 400)]
    spark.createDataFrame(early, schemas.MESSAGE_LOG).coalesce(1).write.parquet(incoming)

    def run():
        s = streams.log_file_stream(spark, incoming, max_files_per_trigger=1)
        windows.start_final_counts(spark, s, lexicon, f"{root}/out", f"{root}/ck").awaitTermination()

    run()
    spark.createDataFrame(late, schemas.MESSAGE_LOG).coalesce(1).write.mode("append").parquet(incoming)
    run()
    got = {r.window_start.minute + 60 * r.window_start.hour: (r.messages, r.positive, r.negative)
           for r in spark.read.parquet(f"{root}/out").collect()}
    # the row at minute 8 arrives after the watermark passed its window and is dropped;
    # windows at 180 and 400 minutes are not final yet when the input ends
    assert got[0] == (2, 1, 1)
    assert got.get(180) in (None, (2, 2, 0))
    assert all(k in (0, 180) for k in got)
