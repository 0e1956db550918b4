"""Jobs over landed feed lines and the watchlist."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from poststream.functions import times
from poststream.functions.payload import utf8_text
from poststream.operators import feed, watchlist as wl
from poststream.operators.common import bounded_broadcast, top_n
from poststream.schemas import LINE, POSITION
from poststream.sources import tables


def parsed_lines(
    spark: SparkSession, data_dir: str, with_body: bool = False, columns: Sequence[Column | str] | None = None
) -> DataFrame:
    """Distinct landed lines with their parsed envelope ``env``.

    Bodies are parsed map-side, once per stored row; copies are then removed
    by line, which keeps later filters above the deduplication so nothing is
    parsed twice.  The raw body is carried only when a job needs it.  A job that
    needs little of a line names it in ``columns``: they are computed before the
    copies are removed and replace all columns but those that identify the line.
    """
    parsed = feed.parse_envelopes(tables.feed_lines(spark, data_dir))
    if columns is None:
        columns = ["received_at", "env"] + (["body"] if with_body else [])
    return parsed.select(*LINE, *columns).dropDuplicates(LINE)


def watched(spark: SparkSession, data_dir: str) -> DataFrame:
    return wl.watched_tags(tables.watchlist(spark, data_dir))


def occurrence_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.occurrences(parsed_lines(spark, data_dir), watched(spark, data_dir))


def parse_feed_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed post row per landed line that carries a post."""
    return feed.posts(parsed_lines(spark, data_dir))


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the router cannot use, each with the first failed check."""
    q = feed.quarantine_reason(parsed_lines(spark, data_dir, with_body=True))
    return q.where(F.col("reason").isNotNull()).select(*LINE, "reason", "body")


def watchlist_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct watched tags with the spellings that produced them."""
    return wl.normalize(tables.watchlist(spark, data_dir))


def hashtag_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hashtag occurrence in the feed, normalized and flagged."""
    return occurrence_frame(spark, data_dir).select(
        *LINE, "post_id", F.col("tag_pos").cast("int"), "tag", "tag_lower", "watched"
    )


def ingest_feed_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed log messages the router publishes for every landed line."""
    routed = feed.route(parsed_lines(spark, data_dir), watched(spark, data_dir))
    return routed.select(*LINE, F.col("tag_pos").cast("int"), "key", "value")


def _line_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tag occurrence of every post line, and one row with a
    null tag for a post line without tags, each flagged ``watched``.

    Lets per-post jobs count deliveries and watched tags from a single parse.
    """
    e = F.col("env")
    lines = parsed_lines(spark, data_dir).where(e["has_data"])
    rows = lines.select(
        *LINE, "received_at", e["post_id"].alias("post_id"), e["lang"].alias("lang"),
        feed.quarantine_reason_column(e).isNull().alias("usable"),
        F.explode_outer(e["tags"]).alias("t"),
    ).withColumn("tag_lower", F.lower(F.col("t.tag"))).drop("t")
    w = bounded_broadcast(watched(spark, data_dir).select(F.col("tag").alias("tag_lower"), F.lit(True).alias("watched")))
    return rows.join(w, "tag_lower", "left").withColumn("watched", F.coalesce("watched", F.lit(False)))


def posts_matching_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post that matches a watched-hashtag rule, once, in one pass.

    Deliveries are the post's distinct lines; matched lists the distinct
    watched tags over all deliveries.  Both come from one grouping of the
    parsed lines, so the feed is parsed once.
    """
    rows = _line_tags(spark, data_dir).where(F.col("post_id").isNotNull())
    per_post = rows.groupBy("post_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("watched"), F.col("tag_lower")))).alias("matched"),
        F.count_distinct("source_file", "line_no").alias("deliveries"),
    )
    return per_post.where(F.size("matched") > 0).select("post_id", "matched", "deliveries")


def tag_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of hashtags that appear in two or more forms.

    Spellings are counted with a window over the aggregated (tag_lower, tag)
    rows, so the feed is parsed once.
    """
    occ = occurrence_frame(spark, data_dir)
    per = occ.groupBy("tag_lower", "tag").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("post_id").alias("posts")
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("tag_lower"))
    return per.withColumn("_spellings", spellings).where(F.col("_spellings") >= 2).drop("_spellings")


def feed_arrival_delay(spark: SparkSession, data_dir: str, late_seconds: float = 3600) -> DataFrame:
    """Per landing day: lines, posts, parsable times, delays and late posts."""
    parsed = parsed_lines(spark, data_dir)
    e = F.col("env")
    created = times.parse_event_time(e["created_at"])
    delay = F.when(e["has_data"], times.seconds_between(F.col("received_at"), created))
    return (
        parsed.withColumn("day", times.utc_date(F.col("received_at")))
        .withColumn("delay", delay)
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(e["has_data"]).alias("posts"),
            F.count("delay").alias("parsed"),
            F.avg("delay").alias("avg_delay_seconds"),
            F.max("delay").alias("max_delay_seconds"),
            F.count_if(F.col("delay") > late_seconds).alias("late_posts"),
        )
    )


def feed_daily_tag_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts per watched hashtag per landing day."""
    occ = occurrence_frame(spark, data_dir).where(F.col("watched") & F.col("post_id").isNotNull())
    return occ.groupBy("tag_lower", times.utc_date(F.col("received_at")).alias("day")).agg(
        F.count_distinct("post_id").alias("posts")
    )


def redelivered_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts the feed delivered on two or more lines.

    Bodies are only compared, so their SHA-256 is carried in their place.
    """
    e = F.col("env")
    post_id = F.when(e["has_data"], e["post_id"]).alias("post_id")
    digest = F.unhex(F.sha2("body", 256)).alias("digest")
    return (
        parsed_lines(spark, data_dir, columns=[F.col("received_at"), post_id, digest])
        .where(F.col("post_id").isNotNull())
        .groupBy("post_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            (F.min("digest") == F.max("digest")).alias("same_body"),
        )
        .where(F.col("deliveries") >= 2)
    )


def author_activity_by_tag(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The most active authors under each watched hashtag."""
    occ = occurrence_frame(spark, data_dir).where(
        F.col("watched") & F.col("post_id").isNotNull() & F.col("author_id").isNotNull()
    )
    counts = occ.groupBy("tag_lower", "author_id").agg(F.count_distinct("post_id").alias("posts"))
    ranked = top_n(counts, ["tag_lower"], [F.col("posts").desc(), F.col("author_id")], n)
    return ranked.select("tag_lower", "author_id", "posts", F.col("rank").cast("int"))


def _post_tags(spark, data_dir) -> DataFrame:
    """Distinct (post_id, tag_lower, watched) over all deliveries."""
    occ = occurrence_frame(spark, data_dir).where(F.col("post_id").isNotNull())
    return occ.select("post_id", "tag_lower", "watched").distinct()


def cooccurring_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many posts carry each pair of different hashtags.

    Each post's own tag set (a handful of tags) is gathered, pairs are formed
    inside it with array functions, and pair counts are summed with map-side
    partial aggregation.  Nothing pairs rows across posts.
    """
    per_post = _post_tags(spark, data_dir).groupBy("post_id").agg(
        F.array_sort(F.collect_set(F.struct("tag_lower", "watched"))).alias("tags")
    )
    pairs = F.flatten(
        F.transform(
            "tags",
            lambda a: F.transform(
                F.filter("tags", lambda b: b["tag_lower"] > a["tag_lower"]),
                lambda b: F.struct(
                    a["tag_lower"].alias("tag_a"), b["tag_lower"].alias("tag_b"), (a["watched"] & b["watched"]).alias("wp")
                ),
            ),
        )
    )
    return (
        per_post.select(F.inline(pairs))
        .groupBy("tag_a", "tag_b")
        .agg(F.count(F.lit(1)).alias("posts"), F.first("wp").alias("watched_pair"))
    )


def unwatched_tag_candidates(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Unwatched hashtags that most often ride along with watched ones.

    Whether a post carries a watched tag is a window flag over its own rows,
    so the feed is parsed once.
    """
    pt = _post_tags(spark, data_dir)
    has_watched = F.max(F.col("watched").cast("int")).over(Window.partitionBy("post_id"))
    counts = (
        pt.withColumn("_has", has_watched)
        .where((F.col("_has") == 1) & ~F.col("watched"))
        .groupBy(F.col("tag_lower").alias("tag"))
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    top = counts.orderBy(F.col("posts").desc(), F.col("tag")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("posts").desc(), F.col("tag")))
    return top.select("tag", "posts", rank.cast("int").alias("rank"))


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed posts and log messages for every watched tag, zeros included."""
    tags = watched(spark, data_dir)
    feed_posts = (
        occurrence_frame(spark, data_dir)
        .where(F.col("post_id").isNotNull())
        .groupBy(F.col("tag_lower").alias("tag"))
        .agg(F.count_distinct("post_id").alias("feed_posts"))
    )
    log = tables.message_log(spark, data_dir).select(*POSITION, "key").distinct()
    log_messages = log.groupBy(utf8_text(F.col("key")).alias("tag")).agg(F.count(F.lit(1)).alias("log_messages"))
    return (
        tags.join(feed_posts, "tag", "left")
        .join(log_messages, "tag", "left")
        .select(
            "tag",
            F.coalesce("feed_posts", F.lit(0).cast("bigint")).alias("feed_posts"),
            F.coalesce("log_messages", F.lit(0).cast("bigint")).alias("log_messages"),
        )
    )


def multi_tag_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many log messages each post fans out to, as a histogram.

    Messages per line are counted from the same parse that finds each post's
    first-received line; a line the router cannot use makes 0.
    """
    rows = _line_tags(spark, data_dir).where(F.col("post_id").isNotNull())
    routed = F.col("watched") & F.col("usable")
    per_line = rows.groupBy(*LINE, "received_at", "post_id").agg(F.count_if(routed).alias("n"))
    first = per_line.groupBy("post_id").agg(
        F.min_by("n", F.struct("received_at", "source_file", "line_no")).alias("messages_per_post")
    )
    return first.groupBy(F.col("messages_per_post").cast("int").alias("messages_per_post")).agg(
        F.count(F.lit(1)).alias("posts")
    )


def approx_distinct_authors_by_tag(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Distinct authors per hashtag, estimated with a sketch that is exact for small tags."""
    occ = occurrence_frame(spark, data_dir)
    return occ.groupBy("tag_lower").agg(F.hll_sketch_estimate(F.hll_sketch_agg("author_id", lg_k)).cast("double").alias("authors_estimate"))


def approx_top_tags(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The most used hashtags of the feed.

    Counts are summed with map-side partial aggregation and the top ``n`` is
    taken with a per-partition top-k, so the error bound is zero.
    """
    occ = occurrence_frame(spark, data_dir)
    counts = occ.groupBy("tag_lower").agg(F.count(F.lit(1)).alias("occurrences_estimate"))
    return counts.orderBy(F.col("occurrences_estimate").desc(), F.col("tag_lower")).limit(n)


def feed_lang_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language mix of posts under each watched hashtag.

    Over watched hashtag occurrences with a post id: distinct posts per
    (tag_lower, lang) -- lang as the envelope states it, null kept -- and
    their share of the tag's distinct posts.  Both aggregates start from the
    same distinct (tag, lang, post) rows, so their shuffle is shared.
    """
    rows = _line_tags(spark, data_dir).where(F.col("watched") & F.col("post_id").isNotNull())
    pairs = rows.select("tag_lower", "lang", "post_id").distinct()
    per = pairs.groupBy("tag_lower", "lang").agg(F.count(F.lit(1)).alias("posts"))
    totals = pairs.groupBy("tag_lower").agg(F.count_distinct("post_id").alias("tag_posts"))
    return per.join(totals, "tag_lower").select(
        "tag_lower", "lang", "posts", (F.col("posts") / F.col("tag_posts")).alias("share")
    )


def routing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the router should have published versus those in the log.

    Per watched tag and UTC day: ``routed`` counts the messages the routing
    rule makes from the landed feed (dated by landing time), ``logged`` the
    distinct log positions whose key is that tag (dated by log time), and
    ``difference`` is logged minus routed.  Days missing on either side
    count 0.
    """
    routed = feed.route(parsed_lines(spark, data_dir), watched(spark, data_dir)).groupBy(
        utf8_text(F.col("key")).alias("tag"), times.utc_date(F.col("received_at")).alias("day")
    ).agg(F.count(F.lit(1)).alias("routed"))
    tags = watched(spark, data_dir)
    log = tables.message_log(spark, data_dir).select(*POSITION, "key", "timestamp").dropDuplicates(POSITION)
    logged = (
        log.select(utf8_text(F.col("key")).alias("tag"), times.utc_date(F.col("timestamp")).alias("day"))
        .join(bounded_broadcast(tags), "tag", "left_semi")
        .groupBy("tag", "day")
        .agg(F.count(F.lit(1)).alias("logged"))
    )
    both = routed.join(logged, ["tag", "day"], "full_outer")
    r, l = F.coalesce("routed", F.lit(0).cast("bigint")), F.coalesce("logged", F.lit(0).cast("bigint"))
    return both.select("tag", "day", r.alias("routed"), l.alias("logged"), (l - r).alias("difference"))
