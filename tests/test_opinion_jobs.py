"""What moves sentiment, which way unknown words lean and what authors think, counted in plain Python."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from poststream.plans import sentiment
from tests import brute, model


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def d(request, data_root):
    return str(data_root / request.param)


def shares(word, lexicon):
    """(term, its part of the text's polarity score) of each opinion token, scored with only the two words before it."""
    tokens, opinions = brute.tokens(word), lexicon[0]
    count = sum(t in opinions for t in tokens)
    for i, token in enumerate(tokens):
        if token in opinions:
            before = ["nothing" if t in opinions else t for t in tokens[max(0, i - 2) : i]]
            yield token, brute.score(" ".join([*before, token]), lexicon)[1] / count


def test_terms_explain_the_whole_change(spark, d):
    messages, scores, terms = Counter(), Counter(), defaultdict(Counter)
    for m in model.scored(d).values():
        day = m["log_time"].date()
        key = m["Hashtag"], day - timedelta(days=day.weekday())
        messages[key] += 1
        scores[key] += m["polarity_score"]
        for term, share in shares(m["word"], model.lexicon(d)):
            terms[key][term] += share
    want = {}
    for tag, week in messages:
        last = tag, week - timedelta(days=7)
        if last in messages:
            for term in terms[tag, week].keys() | terms[last].keys():
                want[tag, week, term] = terms[last][term] / messages[last], terms[tag, week][term] / messages[tag, week]
    rows = sentiment.sentiment_change_drivers(spark, d).collect()
    assert {(r.Hashtag, r.week, r.term) for r in rows} == want.keys() and len(rows) == len(want) > 0
    total = Counter()
    for r in rows:
        previous, current = want[r.Hashtag, r.week, r.term]
        assert abs(r.previous - previous) < 1e-9 and abs(r.current - current) < 1e-9 and abs(r.change - current + previous) < 1e-9
        total[r.Hashtag, r.week] += r.current
    assert all(abs(total[key] - scores[key] / messages[key]) < 1e-9 for key in total)


def test_unknown_words_lean_like_their_texts(spark, d):
    opinions, intensifiers, negators = model.lexicon(d)
    usable = {*opinions, *intensifiers, *negators}
    texts = {m["word"]: m["polarity_score"] for m in model.scored(d).values()}
    scored = {word: score for word, score in texts.items() if opinions.keys() & set(brute.tokens(word))}
    mean = sum(scored.values()) / len(scored)
    own = defaultdict(list)
    for word, score in scored.items():
        for token in set(brute.tokens(word)) - usable:
            own[token].append(score)
    rows = {r.token: (r.texts, r.lean) for r in sentiment.unknown_term_polarity(spark, d).collect()}
    assert rows.keys() == own.keys()
    for token, values in own.items():
        assert rows[token][0] == len(values)
        assert abs(rows[token][1] - (sum(values) / len(values) - mean)) < 1e-9


def test_every_author_has_one_vote(spark, d):
    lexicon, first = model.lexicon(d), {}
    for (file, line), p in model.posts(d).items():
        if p["post_id"] is not None:
            first[p["post_id"]] = min(first.get(p["post_id"], (p["received_at"], file, line, p)), (p["received_at"], file, line, p), key=lambda x: x[:3])
    votes, posts = defaultdict(Counter), Counter()
    for *_, p in first.values():
        words = p["data"].get("text")
        if p["author_id"] is None or not words:
            continue
        label = brute.score(brute.clean(words), lexicon)[0]
        for tag in {t.lower() for _, t in p["tags"]} & model.watched(d):
            votes[tag][p["author_id"]] += {"positive": 1, "neutral": 0, "negative": -1}[label]
            posts[tag] += 1
    want = {
        tag: (posts[tag], len(own), *(sum(test(v) for v in own.values()) for test in (lambda v: v > 0, lambda v: v == 0, lambda v: v < 0)))
        for tag, own in votes.items()
    }
    rows = sentiment.author_opinion_by_tag(spark, d).collect()
    assert {r.tag_lower: (r.posts, r.authors, r.positive, r.neutral, r.negative) for r in rows} == want
