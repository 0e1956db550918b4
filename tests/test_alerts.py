"""Alerts of hashtags that turn negative, on messages made up for the tests and on stored ones."""

import json
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from fractions import Fraction

import pytest

from poststream import schemas
from poststream.plans import streams as stream_jobs
from poststream.sources import streams
from poststream.streaming import alerts, batches
from tests import model

T0 = datetime(2026, 5, 4, tzinfo=timezone.utc)
TERMS = [("good", "opinion", 70, 60, None), ("bad", "opinion", -70, 65, None)]


def by_hand(messages):
    """Alerts that (hashtag, time, negative) messages give, by counting every window anew."""
    hours = defaultdict(Counter)
    for tag, time, negative in messages:
        hours[tag].update({time.replace(minute=0, second=0, microsecond=0): 1})
        hours[tag, "negative"].update({time.replace(minute=0, second=0, microsecond=0): int(negative)})
    found = {}
    for tag in [k for k in hours if not isinstance(k, tuple)]:
        alarmed_before = False
        for hour in sorted(hours[tag]):
            def total(counts, first, last):
                return sum(n for h, n in counts.items() if timedelta(hours=first) <= hour - h <= timedelta(hours=last))
            recent, earlier = total(hours[tag], 0, 23), total(hours[tag], 24, 191)
            bad, bad_earlier = total(hours[tag, "negative"], 0, 23), total(hours[tag, "negative"], 24, 191)
            alarmed = recent >= 10 and earlier >= 10 and Fraction(bad, recent) > Fraction(3, 2) * Fraction(bad_earlier, earlier)
            if alarmed and not alarmed_before:
                found[tag, hour] = recent, bad, bad / recent, bad_earlier / earlier
            alarmed_before = alarmed
    return found


def standing(rows):
    return {(r.Hashtag, model.brute.utc(r.hour)): (r.messages, r.negative, r.negative_share, r.earlier_share) for r in rows}


def test_any_order_and_batching_gives_the_same_alerts_each_written_once(spark, tmp_path):
    rng = random.Random(11)
    rows, want = [], []
    for offset in range(700):
        tag, hour = rng.choice(["alpha", "beta", "beta"]), rng.randrange(240)
        bad = rng.random() < (0.6 if hour // 40 % 2 else 0.2)
        time = T0 + timedelta(hours=hour, minutes=rng.randrange(60))
        value = json.dumps({"text": "bad" if bad else "good", "timestamp": "x"}).encode()
        rows.append((tag.encode(), value, "t", offset % 2, offset, time, 0))
        want.append((tag, time, bad))
    rng.shuffle(rows)
    incoming, table, progress = (str(tmp_path / n) for n in ("log", "alerts", "progress"))
    lexicon = spark.createDataFrame(TERMS, schemas.LEXICON)

    def run():
        log = streams.log_file_stream(spark, incoming, max_files_per_trigger=1)
        alerts.start_alerts(spark, log, lexicon, table, progress).awaitTermination()

    for at in range(0, 700, 175):
        # Each part repeats some messages of earlier ones.
        part = rows[at : at + 175] + rows[:at:40]
        spark.createDataFrame(part, schemas.MESSAGE_LOG).coalesce(1).write.mode("append").parquet(incoming)
        run()
    run()
    expected = by_hand(want)
    assert len(expected) > 3
    assert standing(alerts.read_alerts(spark, table).collect()) == expected
    written = spark.read.parquet(table).orderBy("Hashtag", "hour", "batch_id").collect()
    changes = defaultdict(list)
    for r in written:
        changes[r.Hashtag, r.hour].append((r.stands, r.messages, r.negative, r.earlier_share))
    assert all(a != b for own in changes.values() for a, b in zip(own, own[1:]))
    assert any(not own[-1][0] for own in changes.values())  # late messages withdrew some
    assert len(batches.folders(spark, table)) == 4


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_alerts_of_the_stored_log(spark, data_root, scale):
    d = str(data_root / scale)
    want = by_hand((m["Hashtag"], m["log_time"], m["polarity"] == "negative") for m in model.scored(d).values())
    assert standing(stream_jobs.sentiment_alerts_stream(spark, d).collect()) == want
