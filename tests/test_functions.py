"""Column functions on small rows built here (the texts are made up)."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from poststream import schemas
from poststream.functions import tags, text, times
from poststream.operators import embedding, sentiment

CLEANING = [
    ("RT @ann: good #Film https://t.example/1", "  good Film "),
    ("https://t.example/1", ""),
    ("GREAT START", "GREAT STA"),
    ("rt HTTP://X", "rt HTTP//X"),
    ("http httpd", "http "),
    ("ann@mail.example", "ann.example"),
    ("@josé", "é"),
    ("at 10:30 :)", "at 1030 )"),
    ("R#T", ""),
    ("R:T", "RT"),
    ("@http://x y", "@ y"),
]


def test_cleaning_steps(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CLEANING)], "i int, t string")
    got = {r.i: r.w for r in df.select("i", text.clean_text(F.col("t")).alias("w")).collect()}
    assert got == {i: w for i, (_, w) in enumerate(CLEANING)}


LEXICON = [
    ("good", "opinion", 70, 60, None), ("great", "opinion", 80, 75, None), ("bad", "opinion", -70, 65, None),
    ("awful", "opinion", -100, 100, None), ("boring", "opinion", -50, 90, None),
    ("very", "intensifier", None, None, 130), ("not", "negator", None, None, None),
]
PHRASES = [
    ("good movie", 0.7, 0.6, "positive"),
    ("very bad plot", -0.91, 0.845, "negative"),
    ("not good", -0.35, 0.6, "negative"),
    ("opens on friday", 0.0, 0.0, "neutral"),
    ("GREAT STA great cast", 0.8, 0.75, "positive"),
    ("good and bad", 0.0, 0.625, "neutral"),
    ("not very bad", 0.455, 0.845, "positive"),
    ("awful ending", -1.0, 1.0, "negative"),
    ("very great café", 1.0, 0.975, "positive"),
    ("boring but good", 0.1, 0.75, "positive"),
    ("not awful", 0.5, 1.0, "positive"),
]


@pytest.mark.parametrize("more_terms", [0, 20_000])
def test_scoring_examples(spark, more_terms):
    filler = spark.range(more_terms).selectExpr(
        "concat('x', translate(id, '0123456789', 'abcdefghij'))", "'opinion'", "1", "1", "CAST(NULL AS INT)"
    )
    lex = spark.createDataFrame(LEXICON, schemas.LEXICON).union(filler)
    df = spark.createDataFrame([(i, p[0]) for i, p in enumerate(PHRASES)], "i int, word string")
    out = sentiment.score(df, sentiment.load_lexicon(lex))
    got = {r.i: (round(r.polarity_score, 9), round(r.subjectivity, 9), r.polarity) for r in out.collect()}
    assert got == {i: (p[1], p[2], p[3]) for i, p in enumerate(PHRASES)}


TIMES = [
    ("2026-05-04T10:00:00Z", datetime(2026, 5, 4, 10, tzinfo=timezone.utc)),
    ("2026-05-04T10:00:00.5+00:00", datetime(2026, 5, 4, 10, 0, 0, 500000, tzinfo=timezone.utc)),
    ("2026-05-04T10:00:00.123456Z", datetime(2026, 5, 4, 10, 0, 0, 123456, tzinfo=timezone.utc)),
    ("2026-05-04T10:00:00.1234567Z", None),
    ("2026-02-30T10:00:00Z", None),
    ("2026-05-04T24:00:00Z", None),
    ("2026-05-04 10:00:00Z", None),
    ("2026-05-04T10:00:00+02:00", None),
    ("1778713905944", None),
    ("Mon May 04 10:00:00 +0000 2026", None),
    ("2026-05-04T10:00:00Z\n", None),
    (None, None),
]


def test_event_time_parsing(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TIMES)], "i int, t string")
    got = {r.i: r.us for r in df.select("i", F.unix_micros(times.parse_event_time(F.col("t"))).alias("us")).collect()}
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    for i, (_, want) in enumerate(TIMES):
        expected = None if want is None else (want - epoch) // timedelta(microseconds=1)
        assert got[i] == expected, TIMES[i]


def test_utc_buckets_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("2026-05-04T23:30:00Z",)], "t string")
        r = df.select(times.utc_date(times.parse_event_time(F.col("t"))).alias("d"),
                      F.date_format(times.utc_hour(times.parse_event_time(F.col("t"))), "HH").alias("h")).first()
        assert str(r.d) == "2026-05-04"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


WATCH = [
    ("ÉtéSonore", "étésonore"),
    ("İnciFest", "i̇ncifest"),
    ("Straßenfest", "straßenfest"),
    ("  #RiverDerby ", "riverderby"),
    ("##double", "#double"),
    ("#", None),
    ("   ", None),
    ("", None),
]


def test_watch_tag_normalization(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(WATCH)], "i int, t string")
    got = {r.i: r.n for r in df.select("i", tags.normalize_watch_tag(F.col("t")).alias("n")).collect()}
    assert got == {i: n for i, (_, n) in enumerate(WATCH)}


def test_blank_words(spark):
    df = spark.createDataFrame([("",), (" \t\n\r\f\x0b",), ("\u00a0",), (" a ",)], "w string")
    assert [r.b for r in df.select(text.is_blank(F.col("w")).alias("b")).collect()] == [True, True, False, False]


def test_lexicon_problems_are_all_counted(spark):
    rows = [(f"term{i}", "opinion", 1, 1, None) for i in range(1500)]
    assert sentiment.warn_lexicon_problems(spark.createDataFrame(rows + LEXICON, schemas.LEXICON)) == 1500


def test_hashed_embeddings(spark):
    df = spark.createDataFrame([("Été good good",), ("good ÉTÉ, good!",), ("",), (None,), ("bad",)], "word string")
    rows = [r.features for r in embedding.embed(df).collect()]
    assert {len(r) for r in rows} == {embedding.WIDTH}
    assert [round(sum(x * x for x in r), 5) for r in rows] == [1, 1, 0, 0, 1]
    assert rows[0] == rows[1] != rows[4]
    assert sorted(x for x in rows[0] if x) == pytest.approx([1 / 5**0.5, 2 / 5**0.5])
