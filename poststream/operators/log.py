"""Operators over the keyed message log (Kafka source columns)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poststream.functions import payload, text, times
from poststream.operators.common import evaluate_once, ranked
from poststream.schemas import POSITION


def with_payload(log: DataFrame) -> DataFrame:
    """Add ``_parsed`` (text, timestamp, ok), parsing each payload once."""
    parsed = evaluate_once(log, payload.payload_struct(payload.utf8_text(F.col("value"))), "_raw")
    return parsed.withColumn("_parsed", payload.payload_fields(F.col("_raw"))).drop("_raw")


def distinct_positions(log: DataFrame, *cols: str) -> DataFrame:
    """One row per log position, keeping ``cols``.

    Rows that repeat a position are identical copies, so a plain distinct over
    the position and the needed columns is exact; it aggregates map-side
    before the shuffle.
    """
    return log.select(*POSITION, *cols).distinct()


def decode(log: DataFrame) -> DataFrame:
    """Hashtag, text and payload time of each message, with its log time."""
    log = with_payload(log)
    parsed = F.col("_parsed")
    return log.select(
        *POSITION,
        payload.utf8_text(F.col("key")).alias("Hashtag"),
        parsed["text"].alias("text"),
        parsed["timestamp"].alias("timestamp"),
        F.col("timestamp").alias("log_time"),
    )


def quarantine_reason(log: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed check of a message, or null.

    The parsed payload gets its own column first: the checks read it in
    several conditional branches, which would otherwise parse it again.
    """
    log = with_payload(log)
    parsed = F.col("_parsed")
    key_text = F.col("key").cast("string")
    reason = (
        F.when(F.col("value").isNull(), "null_value")
        .when(~payload.is_utf8(F.col("value")) | ~parsed["ok"], "bad_json")
        .when(F.coalesce(parsed["text"], F.lit("")) == "", "no_text")
        .when(F.coalesce(parsed["timestamp"], F.lit("")) == "", "no_timestamp")
        .when(F.col("key").isNull() | (F.length(F.col("key")) == 0), "no_key")
        .when(~F.is_valid_utf8(key_text), "bad_key")
    )
    return log.withColumn("reason", reason).drop("_parsed")


def clean_keyed(decoded: DataFrame) -> DataFrame:
    """Messages fit for sentiment: hashtag, text and time present, text cleaned."""
    cols = {c: text.empty_to_null(F.col(c)) for c in ("Hashtag", "text", "timestamp")}
    return (
        decoded.withColumns(cols)
        .dropna(how="any", subset=list(cols))
        .withColumn("word", text.clean_text(F.col("text")))
    )


def clean_text_only(decoded: DataFrame) -> DataFrame:
    """Messages fit for embedding: only non-empty text is required."""
    return decoded.where(F.coalesce(F.length("text"), F.lit(0)) > 0).withColumn("word", text.clean_text(F.col("text")))


def event_times(decoded: DataFrame) -> DataFrame:
    """Parse payload times and measure the delay until the message was logged."""
    return decoded.withColumn("event_time", times.parse_event_time(F.col("timestamp"))).withColumn(
        "delay_seconds", times.seconds_between(F.col("log_time"), F.col("event_time"))
    )


def key_skew(positions: DataFrame) -> DataFrame:
    """Messages, share and rank per decoded key (null keys form one row)."""
    counts = positions.groupBy("Hashtag").agg(F.count(F.lit(1)).alias("messages"))
    total = counts.agg(F.sum("messages").alias("total"))  # one row
    rows = ranked(counts.crossJoin(F.broadcast(total)), [F.col("messages").desc(), F.col("Hashtag").asc_nulls_last()])
    return rows.select("Hashtag", "messages", (F.col("messages") / F.col("total")).alias("share"), F.col("rank").cast("int"))


def retry_duplicates(positions: DataFrame) -> DataFrame:
    """Groups of equal (topic, partition, key, value) found at several offsets."""
    return (
        positions.where(F.col("value").isNotNull())
        .groupBy("topic", "partition", "key", "value")
        .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("topic", "partition", "key", "first_offset", "last_offset", "copies")
    )


# Offsets are grouped into fixed ranges so that gap detection never puts a
# whole (possibly single, huge) log partition into one task.
OFFSET_RANGE = 1 << 20


def offset_gaps(offsets: DataFrame, range_size: int = OFFSET_RANGE) -> DataFrame:
    """Maximal runs of absent offsets inside each (topic, partition).

    Offsets are bucketed into ranges of ``range_size``.  Gaps inside a range
    come from a window over that range only; gaps between ranges come from the
    per-range minimum and maximum, a table with one row per range.
    """
    part = ["topic", "partition"]
    bucketed = offsets.select(*part, "offset").distinct().withColumn("bucket", F.floor(F.col("offset") / range_size))
    w = Window.partitionBy(*part, "bucket").orderBy("offset")
    inner = (
        bucketed.withColumn("next", F.lead("offset").over(w))
        .where(F.col("next") > F.col("offset") + 1)
        .select(*part, (F.col("offset") + 1).alias("gap_start"), (F.col("next") - 1).alias("gap_end"))
    )
    ranges = bucketed.groupBy(*part, "bucket").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    wr = Window.partitionBy(*part).orderBy("bucket")
    across = (
        ranges.withColumn("next_lo", F.lead("lo").over(wr))
        .where(F.col("next_lo") > F.col("hi") + 1)
        .select(*part, (F.col("hi") + 1).alias("gap_start"), (F.col("next_lo") - 1).alias("gap_end"))
    )
    return inner.unionByName(across).withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1)


def partition_stats(positions: DataFrame) -> DataFrame:
    """Size, offset and time range, and key spread of each log partition."""
    part = ["topic", "partition"]
    base = positions.groupBy(*part).agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
    )
    per_key = positions.where(F.col("key").isNotNull()).groupBy(*part, "key").agg(F.count(F.lit(1)).alias("n"))
    keys = per_key.groupBy(*part).agg(F.count(F.lit(1)).alias("distinct_keys"), F.max("n").alias("top_key_messages"))
    return base.join(keys, part, "left").select(
        *part,
        "messages",
        "min_offset",
        "max_offset",
        "first_time",
        "last_time",
        F.coalesce("distinct_keys", F.lit(0)).alias("distinct_keys"),
        "null_keys",
        (F.coalesce("top_key_messages", F.lit(0)) / F.col("messages")).alias("top_key_share"),
    )
