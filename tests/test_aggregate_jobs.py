"""Aggregate jobs against brute-force counts over the stored tables."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from poststream import schemas
from poststream.plans import clusters, feed, index, log, sentiment
from tests import brute, model


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def d(request, data_root):
    return str(data_root / request.param)


def _hour(ts):
    return ts.replace(minute=0, second=0, microsecond=0)


def _utc(ts):
    return brute.utc(ts)


def test_tag_case_variants(spark, d):
    per = defaultdict(lambda: [0, set()])
    for o in model.occurrences(d):
        e = per[(o["tag_lower"], o["tag"])]
        e[0] += 1
        if o["post_id"] is not None:
            e[1].add(o["post_id"])
    spellings = Counter(k[0] for k in per)
    want = {k: (v[0], len(v[1])) for k, v in per.items() if spellings[k[0]] >= 2}
    got = {(r.tag_lower, r.tag): (r.occurrences, r.posts) for r in feed.tag_case_variants(spark, d).collect()}
    assert got == want


def test_feed_daily_volume_and_coverage(spark, d):
    vol = defaultdict(set)
    per_tag = defaultdict(set)
    for o in model.occurrences(d):
        if o["post_id"] is not None:
            per_tag[o["tag_lower"]].add(o["post_id"])
            if o["watched"]:
                vol[(o["tag_lower"], o["received_at"].date())].add(o["post_id"])
    got = {(r.tag_lower, r.day): r.posts for r in feed.feed_daily_tag_volume(spark, d).collect()}
    assert got == {k: len(v) for k, v in vol.items()}
    keys = Counter()
    seen = set()
    for pos, r in model.log(d).items():
        if pos not in seen and r["key"] is not None:
            seen.add(pos)
            keys[brute.decode_key(r["key"])] += 1
    cov = {r.tag: (r.feed_posts, r.log_messages) for r in feed.watchlist_coverage(spark, d).collect()}
    assert cov == {t: (len(per_tag.get(t, ())), keys.get(t, 0)) for t in model.watched(d)}


def test_feed_arrival_delay(spark, d):
    days = defaultdict(lambda: dict(lines=0, posts=0, delays=[]))
    for k, r in model.lines(d).items():
        day = _utc(r["received_at"]).date()
        days[day]["lines"] += 1
        p = model.posts(d).get(k)
        if p:
            days[day]["posts"] += 1
            t = brute.parse_time(p["created_at"]) if isinstance(p["created_at"], str) else None
            if t is not None:
                days[day]["delays"].append((p["received_at"] - t).total_seconds())
    got = {r.day: r for r in feed.feed_arrival_delay(spark, d).collect()}
    assert got.keys() == days.keys()
    for day, v in days.items():
        g = got[day]
        assert (g.lines, g.posts, g.parsed) == (v["lines"], v["posts"], len(v["delays"]))
        if v["delays"]:
            assert brute.close(g.avg_delay_seconds, sum(v["delays"]) / len(v["delays"]), 1e-6)
            assert brute.close(g.max_delay_seconds, max(v["delays"]), 1e-6)
            assert g.late_posts == sum(x > 3600 for x in v["delays"])


def test_redelivered_and_fanout(spark, d):
    by_post = defaultdict(list)
    for k, p in model.posts(d).items():
        if p["post_id"] is not None:
            by_post[p["post_id"]].append((p["received_at"], k, p))
    want = {pid: (len(v), min(x[0] for x in v), max(x[0] for x in v), len({x[2]["body"] for x in v}) == 1)
            for pid, v in by_post.items() if len(v) >= 2}
    got = {r.post_id: (r.deliveries, _utc(r.first_received_at), _utc(r.last_received_at), r.same_body)
           for r in feed.redelivered_posts(spark, d).collect()}
    assert got == want
    w = model.watched(d)
    hist = Counter()
    for pid, v in by_post.items():
        _, k, p = min(v, key=lambda x: (x[0], x[1][0], x[1][1]))
        n = 0 if p["reason"] else sum(1 for _, t in p["tags"] if t.lower() in w)
        hist[n] += 1
    got = {r.messages_per_post: r.posts for r in feed.multi_tag_fanout(spark, d).collect()}
    assert got == dict(hist)


def test_redelivered_posts_with_copies_and_missing_values(spark, tmp_path):
    # The posts are made up for the test.
    at = [datetime(2026, 5, 4, h, tzinfo=timezone.utc) for h in range(4)]
    one, other, no_id = '{"data":{"id":"1","text":"a"}}', '{"data":{"id":"1","text":"b"}}', '{"data":{"text":"c"}}'
    rows = [
        ("f", 1, at[0], one), ("f", 1, at[0], one), ("f", 2, at[3], other), ("f", None, at[1], one),  # a copy, and a line without number
        ("g", 1, at[1], one.replace("1", "2")), ("g", 2, None, one.replace("1", "2")), (None, 1, None, one.replace("1", "2")),
        ("g", 3, at[1], one.replace("1", "3")), ("g", 3, at[1], one.replace("1", "3")),
        ("h", 1, at[0], no_id), ("h", 2, at[0], no_id), ("h", 3, at[0], None), ("h", 4, at[0], ""), ("h", 5, at[0], '{"errors":[]}'),
    ]
    spark.createDataFrame(rows, schemas.FEED_LINES).write.parquet(str(tmp_path / "feed_lines.parquet"))
    got = {r.post_id: (r.deliveries, r.first_received_at and _utc(r.first_received_at), r.last_received_at and _utc(r.last_received_at), r.same_body)
           for r in feed.redelivered_posts(spark, str(tmp_path)).collect()}
    assert got == {1: (3, at[0], at[3], False), 2: (3, at[1], at[1], True)}


def test_authors_cooccurrence_candidates(spark, d):
    counts = defaultdict(set)
    tags_of = defaultdict(set)
    watched_posts = set()
    for o in model.occurrences(d):
        if o["post_id"] is None:
            continue
        tags_of[o["post_id"]].add(o["tag_lower"])
        if o["watched"]:
            watched_posts.add(o["post_id"])
            if o["author_id"] is not None:
                counts[(o["tag_lower"], o["author_id"])].add(o["post_id"])
    per_tag = defaultdict(list)
    for (t, a), ps in counts.items():
        per_tag[t].append((-len(ps), a))
    want = {}
    for t, lst in per_tag.items():
        for rank, (neg, a) in enumerate(sorted(lst)[:10], 1):
            want[(t, rank)] = (a, -neg)
    got = {(r.tag_lower, r.rank): (r.author_id, r.posts) for r in feed.author_activity_by_tag(spark, d).collect()}
    assert got == want
    w = model.watched(d)
    pairs = Counter()
    for tags in tags_of.values():
        s = sorted(tags)
        for i in range(len(s)):
            for j in range(i + 1, len(s)):
                pairs[(s[i], s[j])] += 1
    got = {(r.tag_a, r.tag_b): (r.posts, r.watched_pair) for r in feed.cooccurring_tags(spark, d).collect()}
    assert got == {k: (v, k[0] in w and k[1] in w) for k, v in pairs.items()}
    cand = Counter()
    for pid in watched_posts:
        for t in tags_of[pid]:
            if t not in w:
                cand[t] += 1
    top = sorted(cand.items(), key=lambda kv: (-kv[1], kv[0]))[:50]
    got = [(r.rank, r.tag, r.posts) for r in sorted(feed.unwatched_tag_candidates(spark, d).collect(), key=lambda r: r.rank)]
    assert got == [(i + 1, t, n) for i, (t, n) in enumerate(top)]


def test_approx_feed_jobs_within_bounds(spark, d):
    authors = defaultdict(set)
    occ = Counter()
    for o in model.occurrences(d):
        occ[o["tag_lower"]] += 1
        if o["author_id"] is not None:
            authors[o["tag_lower"]].add(o["author_id"])
    got = {r.tag_lower: r.authors_estimate for r in feed.approx_distinct_authors_by_tag(spark, d).collect()}
    assert got.keys() == occ.keys()
    for t in occ:
        exact = len(authors.get(t, ()))
        assert abs(got[t] - exact) <= 0.05 * exact
    total = sum(occ.values())
    rows = feed.approx_top_tags(spark, d).collect()
    assert len(rows) == min(20, len(occ))
    for r in rows:
        assert abs(r.occurrences_estimate - occ[r.tag_lower]) <= 0.005 * total
    twentieth = sorted(occ.values(), reverse=True)[min(20, len(occ)) - 1]
    present = {r.tag_lower for r in rows}
    assert all(t in present for t, n in occ.items() if n > twentieth + 0.01 * total)


def test_sentiment_rollups(spark, d):
    s = model.scored(d)
    per = defaultdict(list)
    for v in s.values():
        per[v["Hashtag"]].append(v)
    got = {r.Hashtag: r for r in sentiment.sentiment_share_by_tag(spark, d).collect()}
    assert got.keys() == per.keys()
    for t, rows in per.items():
        g, n = got[t], len(rows)
        labels = Counter(v["polarity"] for v in rows)
        assert (g.messages, g.positive, g.neutral, g.negative) == (n, labels["positive"], labels["neutral"], labels["negative"])
        assert brute.close(g.avg_polarity_score, sum(v["polarity_score"] for v in rows) / n)
        assert brute.close(g.avg_subjectivity, sum(v["subjectivity"] for v in rows) / n)
    hist = Counter((v["Hashtag"], min(9, math.floor(round(v["subjectivity"] * 10000, 6) / 1000))) for v in s.values())
    got = {(r.Hashtag, r.bucket): r.messages for r in sentiment.subjectivity_histogram(spark, d).collect()}
    assert got == dict(hist)
    hourly = defaultdict(list)
    for v in s.values():
        hourly[(v["Hashtag"], _hour(v["log_time"]))].append(v)
    got = {(r.Hashtag, _utc(r.hour)): r for r in sentiment.sentiment_hourly_by_tag(spark, d).collect()}
    assert got.keys() == hourly.keys()
    for k, rows in hourly.items():
        assert got[k].messages == len(rows)
        assert brute.close(got[k].avg_polarity_score, sum(v["polarity_score"] for v in rows) / len(rows))
    mov = {(r.Hashtag, _utc(r.hour)): (r.messages_24h, r.avg_polarity_24h) for r in sentiment.sentiment_moving_average(spark, d).collect()}
    for (t, h) in hourly:
        rows = [v for (t2, h2), vs in hourly.items() if t2 == t and h - timedelta(hours=23) <= h2 <= h for v in vs]
        m = mov[(t, h)]
        assert m[0] == len(rows) and brute.close(m[1], sum(v["polarity_score"] for v in rows) / len(rows))


def test_text_profiles(spark, d):
    s = model.scored(d)
    per = defaultdict(list)
    for v in s.values():
        per[v["Hashtag"]].append(v)
    got = {r.Hashtag: r for r in sentiment.text_length_profile(spark, d).collect()}
    for t, rows in per.items():
        lens = [len(v["word"]) for v in rows]
        g = got[t]
        assert (g.messages, g.min_chars, g.max_chars, g.long_words) == (len(rows), min(lens), max(lens), sum(x > 1000 for x in lens))
    blank = {r.Hashtag: (r.messages, r.blank_words) for r in sentiment.empty_after_cleaning(spark, d).collect()}
    assert blank == {t: (len(rows), sum(1 for v in rows if v["word"].strip(" \t\n\r\f\x0b") == "")) for t, rows in per.items()}
    dup = defaultdict(list)
    for v in s.values():
        dup[(v["Hashtag"], v["word"])].append(v["log_time"])
    got = {(r.Hashtag, r.word): (r.positions, _utc(r.first_time), _utc(r.last_time)) for r in sentiment.duplicate_texts_by_tag(spark, d).collect()}
    assert got == {k: (len(v), min(v), max(v)) for k, v in dup.items() if len(v) >= 2}


def test_terms_and_top_messages(spark, d):
    s = model.scored(d)
    op, inten, neg = model.lexicon(d)
    terms = Counter()
    oov = Counter()
    known = set(op) | set(inten) | set(neg)
    for v in s.values():
        for t in brute.tokens(v["word"]):
            if t in op:
                terms[(v["Hashtag"], t)] += 1
            if t not in known:
                oov[t] += 1
    per = defaultdict(list)
    for (h, t), n in terms.items():
        per[h].append((-n, t))
    want = {(h, i + 1): (t, -n) for h, lst in per.items() for i, (n, t) in enumerate(sorted(lst)[:10])}
    got = {(r.Hashtag, r.rank): (r.term, r.occurrences) for r in sentiment.top_opinion_terms_by_tag(spark, d).collect()}
    assert got == want
    top = sorted(oov.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    got = [(r.rank, r.token, r.occurrences) for r in sorted(sentiment.lexicon_oov_terms(spark, d).collect(), key=lambda r: r.rank)]
    assert got == [(i + 1, t, n) for i, (t, n) in enumerate(top)]
    by_tag = defaultdict(list)
    for pos, v in s.items():
        by_tag[v["Hashtag"]].append((v["polarity_score"], pos))
    want = {}
    for h, lst in by_tag.items():
        for i, (p, pos) in enumerate(sorted(lst, key=lambda x: (-x[0], x[1]))[:5]):
            want[(h, "top", i + 1)] = pos
        for i, (p, pos) in enumerate(sorted(lst, key=lambda x: (x[0], x[1]))[:5]):
            want[(h, "bottom", i + 1)] = pos
    got = {(r.Hashtag, r.side, r.rank): (r.topic, r.partition, r.offset) for r in sentiment.top_messages_by_polarity(spark, d).collect()}
    assert got == want


def test_sketch_jobs_within_bounds(spark, d):
    s = model.scored(d)
    per = defaultdict(list)
    texts = defaultdict(set)
    for v in s.values():
        per[v["Hashtag"]].append(v["polarity_score"])
        texts[v["Hashtag"]].add(v["word"])
    for r in sentiment.approx_polarity_quantiles(spark, d).collect():
        vals = sorted(per[r.Hashtag])
        n = len(vals)
        assert r.messages == n
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == est]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9 or any(
                abs(k - target) <= 0.01 * n for k in ranks), (r, target)
    for r in sentiment.approx_distinct_texts_by_tag(spark, d).collect():
        exact = len(texts[r.Hashtag])
        assert abs(r.texts_estimate - exact) <= 0.02 * exact


def test_spikes_and_late(spark, d):
    counts = Counter()
    seen = {}
    for pos, r in model.log(d).items():
        tag = brute.decode_key(r["key"])
        if tag is not None:
            counts[(tag, _hour(r["timestamp"].astimezone(brute.timezone.utc)))] += 1
    want = {}
    for (t, h), n in counts.items():
        base = sum(counts.get((t, h - timedelta(hours=i)), 0) for i in range(1, 25)) / 24
        if n >= 10 and n > 3 * base:
            want[(t, h)] = (n, base)
    got = {(r.Hashtag, _utc(r.hour)): (r.messages, r.baseline) for r in log.tag_volume_spikes(spark, d).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and brute.close(got[k][1], want[k][1]) for k in want)
    late = set()
    for pos, r in model.log(d).items():
        _, ts, _ = brute.decode_value(r["value"])
        et = brute.parse_time(ts)
        if et is not None and (r["timestamp"].astimezone(brute.timezone.utc) - et).total_seconds() > 3600:
            late.add(pos)
    assert {(r.topic, r.partition, r.offset) for r in log.late_messages(spark, d).collect()} == late
    del seen


def test_index_rescore_and_agreement(spark, d):
    import pyarrow.parquet as pq

    lex = model.lexicon(d)
    docs = pq.read_table(f"{d}/index_docs.parquet").to_pylist()
    got = {r.doc_id: r for r in index.index_rescore(spark, d).collect()}
    agree = defaultdict(lambda: [0, 0, 0])
    for doc in docs:
        label, p, s = brute.score(doc["word"], lex)
        g = got[doc["doc_id"]]
        assert (g.polarity, g.old_polarity, g.changed) == (label, doc["polarity"], doc["polarity"] != label)
        assert brute.close(g.polarity_score, p) and brute.close(g.subjectivity, s)
        a = agree[doc["Hashtag"]]
        a[0] += 1
        a[1] += doc["polarity"] == label
        a[2] += {doc["polarity"], label} == {"positive", "negative"}
    got = {r.Hashtag: (r.docs, r.agree, r.flipped) for r in index.index_label_agreement(spark, d).collect()}
    assert got == {k: tuple(v) for k, v in agree.items()}


def test_vector_reports(spark, d):
    import numpy as np
    import pyarrow.parquet as pq

    vecs = {}
    for r in pq.read_table(f"{d}/post_vectors.parquet").to_pylist():
        vecs[(r["topic"], r["partition"], r["offset"])] = r["features"]
    logpos = model.log(d)
    tag = {p: (brute.decode_key(logpos[p]["key"]) if p in logpos else None) for p in vecs}
    share = Counter(tuple(v) for v in vecs.values() if v is not None)
    want = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    ready = defaultdict(lambda: [0, set()])
    for p, v in vecs.items():
        w = want[tag[p]]
        w[0] += 1
        ready[tag[p]]
        if v is None:
            w[1] += 1
        else:
            w[2] += len(v) != 384
            w[3] += all(x == 0 for x in v)
            w[4] += share[tuple(v)] >= 2
            ready[tag[p]][0] += 1
            ready[tag[p]][1].add(tuple(v))
        w[5] += p not in logpos
    got = {r.Hashtag: (r.positions, r.null_features, r.wrong_width, r.zero_norm, r.shared, r.orphans)
           for r in clusters.vector_quality_report(spark, d).collect()}
    assert got == {k: tuple(v) for k, v in want.items()}
    got = {r.Hashtag: (r.vectors, r.distinct_vectors, r.ready) for r in clusters.snapshot_readiness(spark, d).collect()}
    assert got == {k: (v[0], len(v[1]), len(v[1]) >= 3) for k, v in ready.items()}
    del np


def test_feed_lang_mix(spark, d):
    langs = {k: p["data"].get("lang") for k, p in model.posts(d).items()}
    per = defaultdict(set)
    tag_posts = defaultdict(set)
    for o in model.occurrences(d):
        if o["watched"] and o["post_id"] is not None:
            per[(o["tag_lower"], langs[o["line"]])].add(o["post_id"])
            tag_posts[o["tag_lower"]].add(o["post_id"])
    got = {(r.tag_lower, r.lang): (r.posts, r.share) for r in feed.feed_lang_mix(spark, d).collect()}
    assert got.keys() == per.keys()
    for k, ps in per.items():
        assert got[k][0] == len(ps) and brute.close(got[k][1], len(ps) / len(tag_posts[k[0]]))


def test_routing_reconciliation(spark, d):
    w = model.watched(d)
    routed = Counter()
    for k, p in model.posts(d).items():
        if p["reason"]:
            continue
        for _, tag in p["tags"]:
            if tag.lower() in w:
                routed[(tag.lower(), p["received_at"].date())] += 1
    logged = Counter()
    for pos, r in model.log(d).items():
        tag = brute.decode_key(r["key"])
        if tag in w:
            logged[(tag, r["timestamp"].astimezone(brute.timezone.utc).date())] += 1
    got = {(r.tag, r.day): (r.routed, r.logged, r.difference) for r in feed.routing_reconciliation(spark, d).collect()}
    keys = set(routed) | set(logged)
    assert got == {k: (routed[k], logged[k], logged[k] - routed[k]) for k in keys}


def test_lexicon_coverage_weekly(spark, d):
    op, inten, neg = model.lexicon(d)
    known = set(op) | set(inten) | set(neg)
    weeks = defaultdict(lambda: [0, 0, 0, 0])
    for v in model.scored(d).values():
        day = v["log_time"].date()
        week = day - timedelta(days=day.weekday())
        w = weeks[week]
        w[0] += 1
        for t in brute.tokens(v["word"]):
            w[1] += 1
            w[2] += t in op
            w[3] += t in known
    got = {r.week: (r.messages, r.tokens, r.opinion_tokens, r.known_tokens) for r in sentiment.lexicon_coverage_weekly(spark, d).collect()}
    assert got == {k: tuple(v) for k, v in weeks.items()}
