"""The physical plans keep the properties the jobs rely on at scale."""

import re

from pyspark.sql import functions as F

from poststream.functions import text
from poststream.operators import sentiment as scoring
from poststream.plans import feed, log, sentiment


def _plan(df, capsys, mode="simple"):
    df.explain(mode)
    return capsys.readouterr().out


def test_payload_parsed_once(spark, small_dir, capsys):
    plan = _plan(log.log_quarantine(spark, small_dir), capsys)
    assert len(re.findall(r"from_json", plan)) == 1


def test_top_k_limits_before_the_shuffle(spark, small_dir, capsys):
    plan = _plan(sentiment.top_opinion_terms_by_tag(spark, small_dir), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_watchlist_is_broadcast(spark, small_dir, capsys):
    plan = _plan(feed.ingest_feed_backfill(spark, small_dir), capsys)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def _shuffles(plan):
    return len(re.findall(r"Exchange (hashpartitioning|RoundRobin|rangepartitioning)", plan))


def test_scoring_adds_no_shuffle(spark, small_dir, capsys):
    cleaned = _plan(log.clean_keyed_messages(spark, small_dir), capsys)
    scored = _plan(sentiment.sentiment_backfill(spark, small_dir), capsys)
    assert _shuffles(scored) == _shuffles(cleaned)


def test_bodies_that_are_only_compared_are_not_shuffled(spark, small_dir, capsys):
    plan = _plan(feed.redelivered_posts(spark, small_dir), capsys)
    carried = re.findall(r"partial_first\((\w+)#", plan)
    assert sorted(set(carried)) == ["digest", "post_id", "received_at"]


def test_scan_reads_only_needed_columns(spark, small_dir, capsys):
    plan = _plan(log.key_skew_report(spark, small_dir), capsys, "formatted")
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", plan).group(1)
    assert "key" in schema and "value" not in schema


def test_words_are_looked_up_once(spark, capsys):
    entries = spark.createDataFrame([("good", "opinion", 70, 60, None)], "term string, kind string, polarity long, subjectivity long, intensity long")
    lexicon = scoring.load_lexicon(entries)
    texts = spark.range(3).select(F.col("id").cast("string").alias("word"))
    assert _plan(texts.select(scoring.sums_and_unknown(text.tokens(F.col("word")), lexicon).alias("read")), capsys).count("crc32") == 1
    assert _plan(scoring.term_weights(texts, lexicon), capsys).count("crc32") == 1
