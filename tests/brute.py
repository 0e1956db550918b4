"""Plain-Python versions of the job rules, row by row, used as test oracles.

They are deliberately naive (dicts and loops over collected test tables) and
share no code with the Spark jobs.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timezone

LINK = re.compile(r"http[^ \t\n\x0b\f\r]+")
MENTION = re.compile(r"@[A-Za-z0-9_]+")
TOKEN = re.compile(r"[a-z]+(?:'[a-z]+)?")
TIME_FORM = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|\+00:00)")


def clean(text: str) -> str:
    text = LINK.sub("", text)
    text = MENTION.sub("", text)
    for lit in ("#", "RT", ":"):
        text = text.replace(lit, "")
    return text


def tokens(word: str) -> list[str]:
    return [m.group(0) for m in TOKEN.finditer(word.lower())]


def _json_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def decode_value(value: bytes | None):
    """(text, timestamp, ok) of a payload."""
    if value is None:
        return None, None, False
    try:
        obj = json.loads(value.decode("utf-8", "replace"))
    except ValueError:
        return None, None, False
    if not isinstance(obj, dict):
        return None, None, False
    return _json_text(obj.get("text")), _json_text(obj.get("timestamp")), True


def decode_key(key: bytes | None):
    return None if key is None else key.decode("utf-8", "replace")


def quarantine(key, value):
    if value is None:
        return "null_value"
    try:
        value.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_json"
    text, ts, ok = decode_value(value)
    if not ok:
        return "bad_json"
    if not text:
        return "no_text"
    if not ts:
        return "no_timestamp"
    if key is None or len(key) == 0:
        return "no_key"
    try:
        key.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_key"
    return None


def parse_time(s):
    if s is None or not TIME_FORM.fullmatch(s):
        return None
    s2 = s.replace("Z", "+00:00")
    try:
        return datetime.fromisoformat(s2)
    except ValueError:
        return None


def usable_lexicon(rows):
    op, inten, neg = {}, {}, set()
    for r in rows:
        k = r["kind"]
        if k == "opinion" and r["polarity"] is not None and r["subjectivity"] is not None \
                and -100 <= r["polarity"] <= 100 and 0 <= r["subjectivity"] <= 100:
            op[r["term"]] = (r["polarity"], r["subjectivity"])
        elif k == "intensifier" and r["intensity"] is not None and r["intensity"] > 0:
            inten[r["term"]] = r["intensity"]
        elif k == "negator":
            neg.add(r["term"])
    return op, inten, neg


def score(word, lex):
    op, inten, neg = lex
    toks = tokens(word)
    sp = ss = n = 0
    for i, t in enumerate(toks):
        if t not in op:
            continue
        prev1 = toks[i - 1] if i >= 1 else None
        prev2 = toks[i - 2] if i >= 2 else None
        if prev1 in inten:
            m = inten[prev1]
            negated = prev2 in neg
        else:
            m = 100
            negated = prev1 in neg
        pol, subj = op[t]
        p = max(-10000, min(10000, pol * m)) * (-1 if negated else 2)
        s = min(subj * m, 10000)
        sp += p
        ss += s
        n += 1
    label = "negative" if sp < 0 else ("neutral" if sp == 0 else "positive")
    if n == 0:
        return label, 0.0, 0.0
    return label, sp / (20000 * n), ss / (10000 * n)


def normalize_watch(tag):
    t = tag.strip()
    if t.startswith("#"):
        t = t[1:]
    t = t.lower()
    return t or None


def parse_line(body):
    """(reason, data) for a feed line body."""
    if body.strip() == "":
        return "blank", None
    try:
        obj = json.loads(body)
    except ValueError:
        return "bad_json", None
    if not isinstance(obj, dict):
        return "bad_json", None
    data = obj.get("data")
    if not isinstance(data, dict):
        return "no_data", None
    if "text" not in data:
        return "no_text", data
    if "created_at" not in data:
        return "no_created_at", data
    ent = data.get("entities")
    if not isinstance(ent, dict) or not isinstance(ent.get("hashtags"), list):
        return "no_hashtags", data
    return None, data


def post_tags(data):
    ent = data.get("entities")
    if not isinstance(ent, dict) or not isinstance(ent.get("hashtags"), list):
        return None
    out = []
    for i, e in enumerate(ent["hashtags"]):
        if isinstance(e, dict) and isinstance(e.get("tag"), str):
            out.append((i, e["tag"]))
    return out


def int64(v):
    if isinstance(v, str) and re.fullmatch(r"-?[0-9]+", v):
        x = int(v)
        if -(2**63) <= x < 2**63:
            return x
    return None


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def utc(dt):
    return dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
