"""Sentiment jobs over the message log snapshot and the lexicon."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from poststream.functions import text, times
from poststream.functions.tags import fold_tag
from poststream.operators import sentiment
from poststream.operators.common import bounded_broadcast, evaluate_once, top_n
from poststream.plans.feed import parse_feed_envelopes, watched
from poststream.plans.log import clean_keyed_frame
from poststream.schemas import LINE, POSITION
from poststream.session import stored
from poststream.sources import tables

# Mean scores closer to zero than this are zero but for rounding.
ROUNDING = 1e-12
SCORED = [*POSITION, "Hashtag", "word", "timestamp", "polarity", "polarity_score", "subjectivity"]


def scored_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, scored messages; keeps ``log_time`` for time bucketing."""
    cleaned = clean_keyed_frame(spark, data_dir)
    return sentiment.score(cleaned, sentiment.load_lexicon(tables.lexicon(spark, data_dir)))


def sentiment_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of the log snapshot with its label and scores."""
    return scored_messages(spark, data_dir).select(*SCORED)


def lexicon_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon rows that break a rule, with the first broken rule."""
    checked = sentiment.lexicon_problems(tables.lexicon(spark, data_dir))
    return checked.where(F.col("problem").isNotNull()).select("term", "kind", "problem")


def _label_count(label: str):
    return F.count_if(F.col("polarity") == label)


def sentiment_share_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label counts, shares and mean scores per hashtag."""
    s = scored_messages(spark, data_dir)
    agg = s.groupBy("Hashtag").agg(
        F.count(F.lit(1)).alias("messages"),
        _label_count("positive").alias("positive"),
        _label_count("neutral").alias("neutral"),
        _label_count("negative").alias("negative"),
        F.avg("polarity_score").alias("avg_polarity_score"),
        F.avg("subjectivity").alias("avg_subjectivity"),
    )
    return agg.select(
        "Hashtag", "messages", "positive", "neutral", "negative",
        (F.col("positive") / F.col("messages")).alias("positive_share"),
        (F.col("negative") / F.col("messages")).alias("negative_share"),
        "avg_polarity_score", "avg_subjectivity",
    )


def top_opinion_terms_by_tag(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The opinion words that occur most under each hashtag."""
    cleaned = clean_keyed_frame(spark, data_dir).select("Hashtag", "word")
    occ = sentiment.opinion_term_occurrences(cleaned, tables.lexicon(spark, data_dir))
    counts = occ.groupBy("Hashtag", "term").agg(F.count(F.lit(1)).alias("occurrences"))
    ranked = top_n(counts, ["Hashtag"], [F.col("occurrences").desc(), F.col("term")], n)
    return ranked.select("Hashtag", F.col("rank").cast("int"), "term", "occurrences")


def lexicon_oov_terms(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The most frequent tokens the lexicon does not know."""
    cleaned = clean_keyed_frame(spark, data_dir).select("word")
    counts = sentiment.unknown_token_occurrences(cleaned, tables.lexicon(spark, data_dir)).groupBy("token").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    top = counts.orderBy(F.col("occurrences").desc(), F.col("token")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("occurrences").desc(), F.col("token")))
    return top.select(rank.cast("int").alias("rank"), "token", "occurrences")


def empty_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per hashtag whose cleaned text is empty or blank."""
    c = clean_keyed_frame(spark, data_dir)
    agg = c.groupBy("Hashtag").agg(F.count(F.lit(1)).alias("messages"), F.count_if(text.is_blank(F.col("word"))).alias("blank_words"))
    return agg.withColumn("blank_share", F.col("blank_words") / F.col("messages"))


def duplicate_texts_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned texts repeated under a hashtag."""
    c = clean_keyed_frame(spark, data_dir)
    return (
        c.groupBy("Hashtag", "word")
        .agg(F.count(F.lit(1)).alias("positions"), F.min("log_time").alias("first_time"), F.max("log_time").alias("last_time"))
        .where(F.col("positions") >= 2)
    )


def subjectivity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per hashtag in ten equal subjectivity buckets.

    The bucket is computed from the exact integer sums, so values such as 0.3
    never fall into bucket 2 by rounding.
    """
    s = scored_messages(spark, data_dir)
    # subjectivity = sum(s) / (10000 n); recover the exact bucket from it.
    bucket = F.least(F.floor(F.round(F.col("subjectivity") * 10000, 6) / 1000), F.lit(9)).cast("int")
    return s.groupBy("Hashtag", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("messages"))


def top_messages_by_polarity(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The most positive and most negative messages under each hashtag."""
    s = scored_messages(spark, data_dir).select(*POSITION, "Hashtag", "word", "polarity_score")
    ties = [F.col(c) for c in POSITION]
    top = top_n(s, ["Hashtag"], [F.col("polarity_score").desc(), *ties], n).withColumn("side", F.lit("top"))
    bottom = top_n(s, ["Hashtag"], [F.col("polarity_score").asc(), *ties], n).withColumn("side", F.lit("bottom"))
    return top.unionByName(bottom).select(
        "Hashtag", "side", F.col("rank").cast("int"), *POSITION, "word", "polarity_score"
    )


def _hourly(spark, data_dir) -> DataFrame:
    return scored_messages(spark, data_dir).withColumn("hour", times.utc_hour(F.col("log_time")))


def sentiment_hourly_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly label counts and mean scores per hashtag."""
    return _hourly(spark, data_dir).groupBy("Hashtag", "hour").agg(
        F.count(F.lit(1)).alias("messages"),
        _label_count("positive").alias("positive"),
        _label_count("neutral").alias("neutral"),
        _label_count("negative").alias("negative"),
        F.avg("polarity_score").alias("avg_polarity_score"),
        F.avg("subjectivity").alias("avg_subjectivity"),
    )


def sentiment_moving_average(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """Trailing 24-hour message count and mean polarity per hashtag and hour.

    Hourly partial sums are computed first, so the window runs over at most
    one row per (hashtag, hour), never over raw messages.
    """
    hourly = _hourly(spark, data_dir).groupBy("Hashtag", "hour").agg(
        F.count(F.lit(1)).alias("n"), F.sum("polarity_score").alias("total")
    )
    secs = F.unix_seconds(F.col("hour"))
    w = Window.partitionBy("Hashtag").orderBy(secs).rangeBetween(-(hours - 1) * 3600, 0)
    return hourly.select(
        "Hashtag",
        "hour",
        F.sum("n").over(w).alias("messages_24h"),
        (F.sum("total").over(w) / F.sum("n").over(w)).alias("avg_polarity_24h"),
    )


def text_length_profile(spark: SparkSession, data_dir: str, long_chars: int = 1000) -> DataFrame:
    """Cleaned text length (code points) per hashtag."""
    c = clean_keyed_frame(spark, data_dir).withColumn("len", F.length("word"))
    return c.groupBy("Hashtag").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("len").cast("int").alias("min_chars"),
        F.max("len").cast("int").alias("max_chars"),
        F.avg("len").alias("avg_chars"),
        F.count_if(F.col("len") > long_chars).alias("long_words"),
    )


def approx_polarity_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of polarity score per hashtag (sketch)."""
    s = scored_messages(spark, data_dir)
    q = F.percentile_approx("polarity_score", [0.5, 0.9], accuracy)
    return s.groupBy("Hashtag").agg(F.count(F.lit(1)).alias("messages"), q.alias("q")).select(
        "Hashtag", "messages", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def approx_distinct_texts_by_tag(spark: SparkSession, data_dir: str, lg_k: int = 16) -> DataFrame:
    """Distinct cleaned texts per hashtag, estimated with a sketch that is exact for small tags."""
    c = clean_keyed_frame(spark, data_dir)
    return c.groupBy("Hashtag").agg(F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k)).cast("double").alias("texts_estimate"))


def _week(time: Column) -> Column:
    """The Monday of an instant's UTC week."""
    return F.date_trunc("week", F.to_timestamp(times.utc_date(time))).cast("date")


def _no_rounding(c: Column) -> Column:
    """Zero for values so small that only rounding keeps them from it."""
    return F.when(F.abs(c) < ROUNDING, 0.0).otherwise(c)


def sentiment_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each opinion word moved a hashtag's mean polarity from one week to the next.

    A word's contribution to a week is its share of the messages' polarity scores, divided by
    all messages of the week.  So contributions sum to the weekly mean, and changes to its difference.
    """
    cleaned = clean_keyed_frame(spark, data_dir).select("Hashtag", "word", _week(F.col("log_time")).alias("week"))
    lexicon = sentiment.load_lexicon(tables.lexicon(spark, data_dir))
    keys = ["Hashtag", "week", "term", "opinions"]
    sums = stored(sentiment.term_weights(cleaned, lexicon).groupBy(*keys).agg(F.sum("p").alias("p"), F.count("*").alias("rows")), "term-sums")
    weeks = sums.where("term IS NULL").groupBy("Hashtag", "week").agg(F.sum("rows").alias("messages"))
    amounts = sums.where("term IS NOT NULL").groupBy("Hashtag", "week", "term").agg(F.sum(F.col("p") / (20000.0 * F.col("opinions"))).alias("amount"))
    # Every amount counts in its own week and as the past of the next.
    sides = F.array(
        F.struct(F.col("week"), F.col("amount").alias("current"), F.lit(0.0).alias("previous")),
        F.struct(F.date_add("week", 7).alias("week"), F.lit(0.0).alias("current"), F.col("amount").alias("previous")),
    )
    before = weeks.select("Hashtag", F.date_add("week", 7).alias("week"), F.col("messages").alias("messages_before"))
    pairs = bounded_broadcast(weeks.join(before, ["Hashtag", "week"]))
    terms = amounts.select("Hashtag", "term", F.inline(sides)).groupBy("Hashtag", "week", "term").agg(F.sum("current").alias("current"), F.sum("previous").alias("previous"))
    previous, current = F.col("previous") / F.col("messages_before"), F.col("current") / F.col("messages")
    return terms.join(pairs, ["Hashtag", "week"]).select(
        "Hashtag", "week", "term", _no_rounding(previous).alias("previous"), _no_rounding(current).alias("current"), _no_rounding(current - previous).alias("change")
    )


def unknown_term_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which way words missing from the lexicon lean: the mean polarity of the opinionated texts with them, against all such texts."""
    lexicon = sentiment.load_lexicon(tables.lexicon(spark, data_dir))
    texts = clean_keyed_frame(spark, data_dir).select("word").distinct()
    read = evaluate_once(texts, sentiment.sums_and_unknown(text.tokens(F.col("word")), lexicon), "read").where("read.sums.n > 0")
    scored = read.select("read.unknown", (F.col("read.sums.sp") / (20000.0 * F.col("read.sums.n"))).alias("score"))
    # Every text also counts under a null token, whose mean is that of all texts.
    tokens = F.explode(F.array_append("unknown", F.lit(None).cast("string"))).alias("token")
    leaning = stored(scored.select(tokens, "score").groupBy("token").agg(F.count("*").alias("texts"), F.avg("score").alias("score")), "leaning")
    mean = leaning.where("token IS NULL").select(F.col("score").alias("mean"))  # one row
    return leaning.where("token IS NOT NULL").crossJoin(F.broadcast(mean)).select("token", "texts", _no_rounding(F.col("score") - F.col("mean")).alias("lean"))


def author_opinion_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """What people think under each watched hashtag, with one vote for every author.

    An author's vote is positive or negative as most of their posts with an opinion are, else neutral.
    A post counts once, as it was first received; posts without author or text are left out.
    """
    post = F.col("post")
    received = F.struct("received_at", *LINE, "author_id", "text", "tags")
    first = parse_feed_envelopes(spark, data_dir).where("post_id IS NOT NULL").groupBy("post_id").agg(F.min(received).alias("post"))
    usable = first.where(post["author_id"].isNotNull() & (F.coalesce(post["text"], F.lit("")) != ""))
    tags = F.array_distinct(F.transform(post["tags"], fold_tag))
    rows = usable.select("post_id", post["author_id"].alias("author_id"), text.clean_text(post["text"]).alias("word"), tags.alias("tags"))
    labelled = sentiment.score(rows.where(F.size("tags") > 0), sentiment.load_lexicon(tables.lexicon(spark, data_dir)))
    tagged = labelled.select("author_id", "polarity", F.explode("tags").alias("tag_lower"))
    watched_posts = tagged.join(bounded_broadcast(watched(spark, data_dir).withColumnRenamed("tag", "tag_lower")), "tag_lower", "left_semi")
    authors = watched_posts.groupBy("tag_lower", "author_id").agg(
        F.count("*").alias("posts"), (_label_count("positive") - _label_count("negative")).alias("balance")
    )
    return authors.groupBy("tag_lower").agg(
        F.sum("posts").alias("posts"),
        F.count("*").alias("authors"),
        F.count_if(F.col("balance") > 0).alias("positive"),
        F.count_if(F.col("balance") == 0).alias("neutral"),
        F.count_if(F.col("balance") < 0).alias("negative"),
    )


def lexicon_coverage_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the logged text the lexicon covers, week by week.

    Over the cleaned messages of the log, per UTC week (starting Monday) of
    the log time: messages, tokens (as the scorer tokenizes), opinion_tokens
    (tokens that are usable opinion terms), known_tokens (tokens equal to any
    usable lexicon term), and the opinion and known shares of all tokens
    (null for a week without tokens).  A falling share means the lexicon is
    drifting away from how people write.
    """
    cleaned = clean_keyed_frame(spark, data_dir)
    lex = sentiment.usable_lexicon(tables.lexicon(spark, data_dir))
    terms = bounded_broadcast(lex.select(F.col("term").alias("token"), (F.col("kind") == "opinion").alias("opinion")).distinct())
    msgs = cleaned.select(*POSITION, _week(F.col("log_time")).alias("week"), text.tokens(F.col("word")).alias("toks"))
    per_week_msgs = msgs.groupBy("week").agg(F.count(F.lit(1)).alias("messages"))
    toks = msgs.select("week", F.explode("toks").alias("token")).join(terms, "token", "left")
    per_week_toks = toks.groupBy("week").agg(
        F.count(F.lit(1)).alias("tokens"),
        F.count_if(F.coalesce("opinion", F.lit(False))).alias("opinion_tokens"),
        F.count_if(F.col("opinion").isNotNull()).alias("known_tokens"),
    )
    zero = F.lit(0).cast("bigint")
    joined = per_week_msgs.join(per_week_toks, "week", "left")
    tokens_n = F.coalesce("tokens", zero)
    return joined.select(
        "week",
        "messages",
        tokens_n.alias("tokens"),
        F.coalesce("opinion_tokens", zero).alias("opinion_tokens"),
        F.coalesce("known_tokens", zero).alias("known_tokens"),
        F.when(tokens_n > 0, F.col("opinion_tokens") / tokens_n).alias("opinion_share"),
        F.when(tokens_n > 0, F.col("known_tokens") / tokens_n).alias("known_share"),
    )
