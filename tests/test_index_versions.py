"""Index versions, repairs, merged batches and remembered ranges, on messages made up for the tests."""

import json
import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from poststream import schemas
from poststream.operators import log as logops
from poststream.operators import repair, sentiment
from poststream.plans import index as index_jobs
from poststream.plans import streams as stream_jobs
from poststream.sinks import versions
from poststream.sources import streams
from poststream.streaming import batches, ranges, rebuild, storage
from tests import model

T0 = datetime(2026, 5, 4, tzinfo=timezone.utc)
TERMS = [("good", "opinion", 70, 60, None), ("bad", "opinion", -70, 65, None)]


def message(offset, text, key=b"alpha"):
    value = json.dumps({"text": text, "timestamp": "2026-05-04T00:00:00Z"}).encode()
    return key, value, "t", 0, offset, T0 + timedelta(minutes=offset), 0


def land(spark, folder, rows):
    spark.createDataFrame(rows, schemas.MESSAGE_LOG).coalesce(1).write.mode("append").parquet(folder)


def test_fresh_start_resumes_and_switches_readers_at_once(spark, tmp_path):
    incoming, index = str(tmp_path / "log"), str(tmp_path / "index")
    lexicon = spark.createDataFrame(TERMS, schemas.LEXICON)
    old = spark.createDataFrame([("old-1", "stale"), ("t-0-0", "stale")], "doc_id string, word string")
    first = versions.add(old, index)
    new = versions.create(spark, index)
    assert new == first + 1
    # The new version is stopped and started again twice; the old one is what readers see all the time.
    for part in ([message(0, "good"), message(1, "bad")], [message(1, "bad"), message(2, "")], [message(3, "so good")]):
        land(spark, incoming, part)
        log = streams.log_file_stream(spark, incoming, max_files_per_trigger=1)
        rebuild.start_rebuild(spark, log, lexicon, index, new).awaitTermination()
        assert {r.word for r in versions.read(spark, index).collect()} == {"stale"}
    versions.publish(spark, index, new)
    got = {r.doc_id: (r.word, r.polarity) for r in versions.read(spark, index).collect()}
    assert got == {"t-0-0": ("good", "positive"), "t-0-1": ("bad", "negative"), "t-0-3": ("so good", "positive")}
    assert versions.read(spark, index, first).count() == 2
    with pytest.raises(ValueError, match="older"):
        versions.publish(spark, index, first)
    empty = versions.create(spark, index)
    with pytest.raises(ValueError, match="no documents"):
        versions.publish(spark, index, empty)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_fresh_start_holds_every_scored_message(spark, data_root, scale):
    d = str(data_root / scale)
    held = Counter((r["topic"], r["partition"], r["offset"]) for r in model._rows(d, "index_positions"))
    want = {"-".join(map(str, p)): (m["Hashtag"], m["word"], m["timestamp"], m["polarity"], held[p]) for p, m in model.scored(d).items()}
    rows = stream_jobs.sentiment_fresh_start(spark, d).collect()
    assert {r.doc_id: (r.Hashtag, r.word, r.timestamp, r.polarity, r.old_docs) for r in rows} == want
    assert len(rows) == len(want)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_repair_makes_the_smallest_changes(spark, data_root, scale):
    d = str(data_root / scale)
    scored, kept, want = model.scored(d), {}, Counter()
    for r in sorted(model._rows(d, "index_positions"), key=lambda r: r["doc_no"]):
        position = r["topic"], r["partition"], r["offset"]
        if position not in scored or position in kept:
            want["delete", *position, r["doc_no"], None] += 1
        kept.setdefault(position, r["doc_no"])
    for position, m in scored.items():
        if position not in kept:
            want["add", *position, None, m["polarity"]] += 1
    rows = index_jobs.index_repair(spark, d).collect()
    assert Counter((r.action, r.topic, r.partition, r.offset, r.doc_no, r.polarity) for r in rows) == want
    assert {a for a, *_ in want} == {"add", "delete"}


def test_a_repaired_index_needs_no_repair(spark, odd_dir, tmp_path):
    index = str(tmp_path / "index")
    versions.add(index_jobs.held_documents(spark, odd_dir), index)
    assert index_jobs.repair_index(spark, odd_dir, index).count() > 0
    live = versions.live(spark, index)
    assert index_jobs.repair_index(spark, odd_dir, index).count() == 0
    assert versions.live(spark, index) == live == 2
    docs = versions.read(spark, index).collect()
    assert len({r.doc_no for r in docs}) == len(docs) == len(model.scored(odd_dir))


def test_repair_of_single_documents(spark):
    log = spark.createDataFrame([message(0, "good"), message(1, "bad"), message(2, "")], schemas.MESSAGE_LOG)
    lexicon = sentiment.load_lexicon(spark.createDataFrame(TERMS, schemas.LEXICON))
    held = [(7, "t", 0, 1, T0), (5, "t", 0, 1, T0), (6, "t", 0, 2, T0), (8, "gone", 3, 9, T0)]
    documents = spark.createDataFrame(held, schemas.INDEX_POSITIONS)
    changes = repair.index_changes(logops.clean_keyed(logops.decode(log)), lexicon, documents)
    got = sorted((r.action, r.topic, r.offset, r.doc_no or 0, r.word) for r in changes.collect())
    assert got == [("add", "t", 0, 0, "good"), ("delete", "gone", 9, 8, None), ("delete", "t", 1, 7, None), ("delete", "t", 2, 6, None)]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_coverage_gaps(spark, data_root, scale):
    d = str(data_root / scale)
    held = {(r["topic"], r["partition"], r["offset"]) for r in model._rows(d, "index_positions")}
    want = {}
    for position, m in model.scored(d).items():
        total, missing = want.get((m["Hashtag"], m["log_time"].date()), (0, 0))
        want[m["Hashtag"], m["log_time"].date()] = total + 1, missing + (position not in held)
    rows = index_jobs.index_coverage_gaps(spark, d).collect()
    assert {(r.Hashtag, r.day): (r.messages, r.missing) for r in rows} == {k: v for k, v in want.items() if v[1]}


def test_batches_are_merged_and_read_from_few_folders(spark, tmp_path):
    store, rng, want = str(tmp_path / "store"), random.Random(2), {}
    for batch in range(19):
        own = {rng.randrange(12): batch for _ in range(3)}
        want |= own
        for _ in range(1 + (batch % 5 == 0)):  # some batches are replayed
            batches.write(spark.createDataFrame(list(own.items()), "id long, value long").coalesce(1), store, batch, ["id"], every=3)
        assert {r.id: r.value for r in batches.read(spark, store, ["id"]).collect()} == want
        assert len(batches.folders(spark, store)) <= 7
    assert batches.folders(spark, store, 8)[-1][:2] == (0, 8)
    # A merge that was stopped halfway left a folder without Spark's mark; it is passed over.
    spark.range(1).selectExpr("id", "99L AS value").write.parquet(f"{store}/_merged/0-18-half")
    storage_mark = tmp_path / "store" / "_merged" / "0-18-half" / "_SUCCESS"
    storage_mark.unlink()
    assert {r.id: r.value for r in batches.read(spark, store, ["id"]).collect()} == want
    assert batches.read(spark, str(tmp_path / "none")) is None


def test_seen_numbers_stay_few_ranges_and_count_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ranges, "SPAN", 50)
    folder, rng, seen = str(tmp_path / "seen"), random.Random(4), set()
    numbers = [(p, n) for p in (0, 1) for n in range(120) if n != 60]
    for batch in range(8):
        own = [x for x in numbers if x[1] // 15 == batch] + rng.sample(numbers[:60], 5) * 2
        df = spark.createDataFrame([("t", p, n, f"row {n}") for p, n in own], "topic string, partition int, offset long, text string")
        for _ in range(2):  # a replay gives the same rows
            rows = ranges.take_new(df, batch, folder, ["topic", "partition"], "offset").collect()
            assert sorted((r.partition, r.offset) for r in rows) == sorted(set(own) - seen)
            assert all(r.text == f"row {r.offset}" for r in rows)
        seen |= set(own)
    assert seen == set(numbers)
    last = spark.read.parquet(f"{folder}/version={storage.numbered(spark, folder, 'version')[-1]}")
    # Three spans of two partitions, one of them with a gap.
    assert last.count() == 8 and last.agg(F.sum(F.expr("last - first + 1"))).first()[0] == len(numbers)
