"""Feed routing jobs against row-by-row Python versions of their rules."""

import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from poststream.plans import feed
from tests import brute


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables_dir(request, data_root):
    return str(data_root / request.param)


def _lines(d):
    return {(r["source_file"], r["line_no"]): r for r in pq.read_table(f"{d}/feed_lines.parquet").to_pylist()}


def _watched(d):
    out = set()
    for r in pq.read_table(f"{d}/watchlist.parquet").to_pylist():
        t = brute.normalize_watch(r["tag"])
        if t:
            out.add(t)
    return out


def test_watchlist_normalized(spark, tables_dir):
    groups = defaultdict(lambda: [set(), []])
    for r in pq.read_table(f"{tables_dir}/watchlist.parquet").to_pylist():
        t = brute.normalize_watch(r["tag"])
        if t:
            groups[t][0].add(r["tag"])
            if r["added_at"] is not None:
                groups[t][1].append(r["added_at"])
    got = {r.tag: r for r in feed.watchlist_normalized(spark, tables_dir).collect()}
    assert got.keys() == groups.keys()
    for t, (sp, added) in groups.items():
        assert got[t].spellings == sorted(sp)
        assert (got[t].first_added_at is None) == (not added)


def test_envelopes_and_quarantine(spark, tables_dir):
    exp_posts, exp_q = {}, {}
    for k, r in _lines(tables_dir).items():
        reason, data = brute.parse_line(r["body"])
        if reason:
            exp_q[k] = reason
        if data is not None:
            tags = brute.post_tags(data)
            exp_posts[k] = (
                brute.int64(data.get("id")), brute.int64(data.get("author_id")), data.get("created_at"),
                data.get("lang"), data.get("text"), None if tags is None else [t for _, t in tags],
            )
    posts = {(r.source_file, r.line_no): (r.post_id, r.author_id, r.created_at, r.lang, r.text, r.tags)
             for r in feed.parse_feed_envelopes(spark, tables_dir).collect()}
    assert posts == exp_posts
    q = {(r.source_file, r.line_no): r.reason for r in feed.feed_quarantine(spark, tables_dir).collect()}
    assert q == exp_q


def test_routing(spark, tables_dir):
    watched = _watched(tables_dir)
    expected = Counter()
    for (f, n), r in _lines(tables_dir).items():
        reason, data = brute.parse_line(r["body"])
        if reason:
            continue
        for pos, tag in brute.post_tags(data):
            if tag.lower() in watched:
                doc = {"text": data.get("text"), "timestamp": data.get("created_at")}
                expected[(f, n, pos, tag.lower(), json.dumps(doc, sort_keys=True))] += 1
    got = Counter()
    for r in feed.ingest_feed_backfill(spark, tables_dir).collect():
        doc = json.loads(bytes(r.value).decode("utf-8"))
        assert set(doc) == {"text", "timestamp"}
        got[(r.source_file, r.line_no, r.tag_pos, bytes(r.key).decode("utf-8"), json.dumps(doc, sort_keys=True))] += 1
    assert got == expected


def test_occurrences_and_matching(spark, tables_dir):
    watched = _watched(tables_dir)
    occ = {}
    matched = defaultdict(set)
    deliveries = Counter()
    for (f, n), r in _lines(tables_dir).items():
        _, data = brute.parse_line(r["body"])
        if data is None:
            continue
        pid = brute.int64(data.get("id"))
        if pid is not None:
            deliveries[pid] += 1
        for pos, tag in brute.post_tags(data) or []:
            low = tag.lower()
            occ[(f, n, pos)] = (pid, tag, low, low in watched)
            if pid is not None and low in watched:
                matched[pid].add(low)
    got = {(r.source_file, r.line_no, r.tag_pos): (r.post_id, r.tag, r.tag_lower, r.watched)
           for r in feed.hashtag_occurrences(spark, tables_dir).collect()}
    assert got == occ
    rules = {r.post_id: (r.matched, r.deliveries) for r in feed.posts_matching_rules(spark, tables_dir).collect()}
    assert rules == {p: (sorted(t), deliveries[p]) for p, t in matched.items()}


def test_read_landed_text_files(spark, tmp_path):
    from poststream.operators import feed as feedops
    from poststream.sources.landed import read_landed_lines

    # made-up landed lines for the test
    (tmp_path / "a.jsonl").write_text('{"data":{"text":"x","created_at":"t","entities":{"hashtags":[]}}}\n\n{bad\n')
    (tmp_path / "b.jsonl").write_text('{"errors":[]}')
    rows = {(r.source_file.rsplit("/", 1)[-1], r.line_no): r.body for r in read_landed_lines(spark, str(tmp_path)).collect()}
    assert rows == {
        ("a.jsonl", 1): '{"data":{"text":"x","created_at":"t","entities":{"hashtags":[]}}}',
        ("a.jsonl", 2): "",
        ("a.jsonl", 3): "{bad",
        ("b.jsonl", 1): '{"errors":[]}',
    }
    reasons = {r.line_no: r.reason for r in feedops.quarantine_reason(feedops.parse_envelopes(read_landed_lines(spark, str(tmp_path)))).where("source_file like '%a.jsonl'").collect()}
    assert reasons == {1: None, 2: "blank", 3: "bad_json"}
