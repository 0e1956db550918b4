"""Brute-force base tables built in plain Python from the stored parquet files."""

from __future__ import annotations

from datetime import timezone
from functools import lru_cache

import pyarrow.parquet as pq

from tests import brute


def _rows(d, name):
    return pq.read_table(f"{d}/{name}.parquet").to_pylist()


@lru_cache(maxsize=None)
def watched(d):
    return frozenset(t for t in (brute.normalize_watch(r["tag"]) for r in _rows(d, "watchlist")) if t)


@lru_cache(maxsize=None)
def lines(d):
    return {(r["source_file"], r["line_no"]): r for r in _rows(d, "feed_lines")}


@lru_cache(maxsize=None)
def posts(d):
    """(file, line) -> dict(post_id, author_id, received_at, created_at, tags[(pos, tag)], reason)."""
    out = {}
    for k, r in lines(d).items():
        reason, data = brute.parse_line(r["body"])
        if data is None:
            continue
        out[k] = dict(
            post_id=brute.int64(data.get("id")), author_id=brute.int64(data.get("author_id")),
            received_at=r["received_at"].astimezone(timezone.utc), created_at=data.get("created_at"),
            tags=brute.post_tags(data) or [], reason=reason, body=r["body"], data=data,
        )
    return out


@lru_cache(maxsize=None)
def occurrences(d):
    w = watched(d)
    out = []
    for k, p in posts(d).items():
        for pos, tag in p["tags"]:
            out.append(dict(line=k, post_id=p["post_id"], author_id=p["author_id"], received_at=p["received_at"],
                            tag=tag, tag_lower=tag.lower(), watched=tag.lower() in w, pos=pos))
    return out


@lru_cache(maxsize=None)
def log(d):
    return {(r["topic"], r["partition"], r["offset"]): r for r in _rows(d, "message_log")}


@lru_cache(maxsize=None)
def scored(d):
    lex = brute.usable_lexicon(_rows(d, "lexicon"))
    out = {}
    for pos, r in log(d).items():
        tag = brute.decode_key(r["key"])
        text, ts, _ = brute.decode_value(r["value"])
        if tag and text and ts:
            word = brute.clean(text)
            label, p, s = brute.score(word, lex)
            out[pos] = dict(Hashtag=tag, word=word, timestamp=ts, polarity=label, polarity_score=p,
                            subjectivity=s, log_time=r["timestamp"].astimezone(timezone.utc))
    return out


@lru_cache(maxsize=None)
def lexicon(d):
    return brute.usable_lexicon(_rows(d, "lexicon"))
