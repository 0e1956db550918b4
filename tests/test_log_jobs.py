"""Message log jobs against row-by-row Python versions of their rules."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from poststream.plans import log
from poststream.plans import sentiment as sent
from tests import brute


def _log_rows(d):
    t = pq.read_table(f"{d}/message_log.parquet").to_pylist()
    seen = {}
    for r in t:
        seen[(r["topic"], r["partition"], r["offset"])] = r
    return seen


def _lexicon(d):
    return brute.usable_lexicon(pq.read_table(f"{d}/lexicon.parquet").to_pylist())


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables_dir(request, data_root):
    return str(data_root / request.param)


def test_decode_matches_rules(spark, tables_dir):
    expected = {}
    for pos, r in _log_rows(tables_dir).items():
        text, ts, _ = brute.decode_value(r["value"])
        expected[pos] = (brute.decode_key(r["key"]), text, ts)
    got = {(r.topic, r.partition, r.offset): (r.Hashtag, r.text, r.timestamp)
           for r in log.decode_log_snapshot(spark, tables_dir).collect()}
    assert got == expected


def test_quarantine_matches_rules(spark, tables_dir):
    expected = {}
    for pos, r in _log_rows(tables_dir).items():
        reason = brute.quarantine(r["key"], r["value"])
        if reason:
            expected[pos] = reason
    got = {(r.topic, r.partition, r.offset): r.reason for r in log.log_quarantine(spark, tables_dir).collect()}
    assert got == expected


def test_clean_keyed_matches_rules(spark, tables_dir):
    expected = {}
    for pos, r in _log_rows(tables_dir).items():
        tag = brute.decode_key(r["key"])
        text, ts, _ = brute.decode_value(r["value"])
        if tag and text and ts:
            expected[pos] = (tag, brute.clean(text), ts)
    got = {(r.topic, r.partition, r.offset): (r.Hashtag, r.word, r.timestamp)
           for r in log.clean_keyed_messages(spark, tables_dir).collect()}
    assert got == expected


def test_clean_text_only_matches_rules(spark, tables_dir):
    expected = {}
    for pos, r in _log_rows(tables_dir).items():
        text, _, _ = brute.decode_value(r["value"])
        if text:
            expected[pos] = brute.clean(text)
    got = {(r.topic, r.partition, r.offset): r.word for r in log.clean_text_only(spark, tables_dir).collect()}
    assert got == expected


def test_sentiment_matches_rules(spark, tables_dir):
    lex = _lexicon(tables_dir)
    expected = {}
    for pos, r in _log_rows(tables_dir).items():
        tag = brute.decode_key(r["key"])
        text, ts, _ = brute.decode_value(r["value"])
        if tag and text and ts:
            expected[pos] = brute.score(brute.clean(text), lex)
    got = {(r.topic, r.partition, r.offset): (r.polarity, r.polarity_score, r.subjectivity)
           for r in sent.sentiment_backfill(spark, tables_dir).collect()}
    assert got.keys() == expected.keys()
    for k, (label, p, s) in expected.items():
        g = got[k]
        assert g[0] == label and brute.close(g[1], p) and brute.close(g[2], s), (k, g, (label, p, s))


def test_event_times_match_rules(spark, tables_dir):
    rows = _log_rows(tables_dir)
    got = {(r.topic, r.partition, r.offset): r for r in log.message_event_times(spark, tables_dir).collect()}
    assert got.keys() == rows.keys()
    for pos, r in rows.items():
        _, ts, _ = brute.decode_value(r["value"])
        et = brute.parse_time(ts)
        g = got[pos]
        if et is None:
            assert g.event_time is None and g.delay_seconds is None
        else:
            assert g.event_time is not None
            expect = (brute.utc(r["timestamp"]) - et).total_seconds()
            assert brute.close(g.delay_seconds, expect, 1e-6), (pos, g, expect)


def test_key_skew_ranks_and_shares(spark, tables_dir):
    keys = Counter(brute.decode_key(r["key"]) for r in _log_rows(tables_dir).values())
    total = sum(keys.values())
    got = log.key_skew_report(spark, tables_dir).collect()
    assert {r.Hashtag: r.messages for r in got} == dict(keys)
    order = sorted(keys.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))
    assert [r.Hashtag for r in sorted(got, key=lambda r: r.rank)] == [k for k, _ in order]
    assert all(brute.close(r.share, r.messages / total) for r in got)
