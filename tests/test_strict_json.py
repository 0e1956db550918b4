"""Malformed JSON, made up for the tests, in feed lines and log payloads; reused targets of streams."""

import pytest
from pyspark.sql import functions as F

from poststream.functions import payload
from poststream.operators import feed


@pytest.mark.parametrize(
    ("value", "want"),
    [
        ('{"text": "a", "timestamp": "t"}', ("a", "t", True)),
        ('{"text": 1.5, "other": [1]}', ("1.5", None, True)),
        ("{}", (None, None, True)),
        ('{"text": "a"} trailing', (None, None, False)),
        ('{"text": "a"}, {"text": "b"}', (None, None, False)),
        ('{"text": "a"}] x', (None, None, False)),
        ('{"text": "a"},{}] x', (None, None, False)),
        ('{"text": "a"}]', (None, None, False)),
        ("{'text': 'a'}", (None, None, False)),
        ('{"text": NaN}', (None, None, False)),
        ('{"text": "a', (None, None, False)),
        ("[1]", (None, None, False)),
        ('"a"', (None, None, False)),
        ("", (None, None, False)),
        (None, (None, None, False)),
    ],
)
def test_payloads(spark, value, want):
    df = spark.createDataFrame([(value,)], "v string").select(payload.payload_struct(F.col("v")).alias("p"))
    assert tuple(df.select(payload.payload_fields(F.col("p")).alias("f")).first().f) == want


def test_odd_hashtag_entries_leave_the_others(spark):
    tags = '[{"tag":"a"},"str",{"tag":123},{"tag":{"x":1}},{"tag":null},7,{"tag":"b\\u00e9"}]'
    body = f'{{"data":{{"id":"1","text":"x","entities":{{"hashtags":{tags}}}}}}}'
    df = spark.createDataFrame([(body,)], "body string")
    assert [(t.pos, t.tag) for t in feed.parse_envelopes(df).first().env.tags] == [(0, "a"), (6, "bé")]


POST = '{"data":{"id":"1","created_at":"t","text":"x","entities":ENTITIES}}'


@pytest.mark.parametrize(
    ("body", "reason", "tags"),
    [
        (POST.replace("ENTITIES", '{"hashtags":[{"tag":"a"},{"start":1,"start":2,"tag":"b"}]}'), None, ["a", "b"]),
        (POST.replace("ENTITIES", '{"hashtags":[]}') + " ", None, []),
        (POST.replace("ENTITIES", '{"hashtags":[{"tag":"a"}]}') + " trailing", "bad_json", None),
        (POST.replace("ENTITIES", '{"hashtags":[{"tag":"a"}]}') + "] x", "bad_json", None),
        (POST.replace("ENTITIES", '{"hashtags":[{"tag":"a"}]}') + ",{}] x", "bad_json", None),
        (POST.replace("ENTITIES", '{"hashtags":["{\\"tag\\":\\"x\\"}",{"tag":"a"}]}'), None, ["a"]),
        (POST.replace("ENTITIES", '"{\\"hashtags\\":[{\\"tag\\":\\"x\\"}]}"'), "no_hashtags", None),
        (POST.replace("ENTITIES", '{"hashtags":"[]"}'), "no_hashtags", None),
        (POST.replace("ENTITIES", "null"), "no_hashtags", None),
        ('{"data":"{}"}', "no_data", None),
        ('[{"data":{}}]', "bad_json", None),
    ],
)
def test_feed_lines(spark, body, reason, tags):
    line = feed.quarantine_reason(feed.parse_envelopes(spark.createDataFrame([(body,)], "body string"))).first()
    assert line.reason == reason
    assert (line.env.tags and [t.tag for t in line.env.tags]) == (tags if line.env.has_data else None)


def test_streams_refuse_new_progress_on_a_used_target(spark, small_dir, tmp_path):
    from poststream.sources import tables
    from poststream.streaming import recluster, scoring, upsert, windows

    used = str(tmp_path / "used")
    spark.range(1).write.parquet(f"{used}/store/batch_id=0")
    log, lexicon = tables.message_log(spark, small_dir), tables.lexicon(spark, small_dir)
    for start in (scoring.start_scoring, windows.start_running_counts, upsert.start_daily_upsert):
        with pytest.raises(RuntimeError, match="already holds rows"):
            start(spark, log, lexicon, used, str(tmp_path / "new"))
    with pytest.raises(RuntimeError, match="already holds rows"):
        recluster.start_recluster(spark, log, used, str(tmp_path / "new"))
