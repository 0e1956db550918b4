"""Jobs over the message log dump and consumer offset commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from poststream.functions import times
from poststream.functions.payload import utf8_text
from poststream.operators import log as logops
from poststream.operators import offsets
from poststream.schemas import POSITION
from poststream.sources import tables


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct log positions, decoded (internal frame, keeps ``log_time``).

    Payloads are parsed map-side, once per stored row, and copies are then
    removed by position.  Deduplicating by position (rather than a distinct
    over every decoded column) keeps later filters above the deduplication,
    so no payload is parsed twice, and leaves the rows hash-partitioned by
    position for later joins on it.
    """
    return logops.decode(tables.message_log(spark, data_dir)).dropDuplicates(POSITION)


def decode_log_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole log as a table: hashtag, text and payload time per message."""
    return decoded_messages(spark, data_dir).select(*POSITION, "Hashtag", "text", "timestamp", "log_time")


def log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages failing validation, each with the first failed check."""
    checked = logops.quarantine_reason(tables.message_log(spark, data_dir))
    return checked.where(F.col("reason").isNotNull()).select(*POSITION, "reason").distinct()


def clean_keyed_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return logops.clean_keyed(decoded_messages(spark, data_dir))


def clean_keyed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages ready for sentiment scoring: hashtag, cleaned text, time."""
    return clean_keyed_frame(spark, data_dir).select(*POSITION, "Hashtag", "word", "timestamp")


def clean_text_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages ready for embedding: only the cleaned text is required."""
    return logops.clean_text_only(decoded_messages(spark, data_dir)).select(*POSITION, "word")


def log_export_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log dump with one row per position (overlapping exports removed)."""
    log = tables.message_log(spark, data_dir)
    return log.distinct().select("key", "value", *POSITION, "timestamp", "timestampType")


def key_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How messages spread over hashtag keys; spots the hot key."""
    log = logops.distinct_positions(tables.message_log(spark, data_dir), "key")
    return logops.key_skew(log.select(utf8_text(F.col("key")).alias("Hashtag")))


def message_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload time of each message and its delay until it reached the log."""
    return logops.event_times(decoded_messages(spark, data_dir)).select(*POSITION, "event_time", "log_time", "delay_seconds")


def late_messages(spark: SparkSession, data_dir: str, max_delay_seconds: float = 3600) -> DataFrame:
    """Messages logged more than ``max_delay_seconds`` after they were posted."""
    timed = logops.event_times(decoded_messages(spark, data_dir))
    return timed.where(F.col("delay_seconds") > max_delay_seconds).select(
        *POSITION, "Hashtag", "event_time", "log_time", "delay_seconds"
    )


def producer_retry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages a producer wrote more than once at different offsets."""
    log = logops.distinct_positions(tables.message_log(spark, data_dir), "key", "value")
    return logops.retry_duplicates(log)


def offset_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges of offsets missing inside each log partition."""
    return logops.offset_gaps(tables.message_log(spark, data_dir).select(*POSITION))


def log_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, offset and time range, and key spread of each partition."""
    log = logops.distinct_positions(tables.message_log(spark, data_dir), "key", "timestamp")
    return logops.partition_stats(log)


def resume_after_stop(spark: SparkSession, data_dir: str, group_id: str = "sentiment-index") -> DataFrame:
    """Log positions a stopped consumer group still has to process."""
    positions = tables.message_log(spark, data_dir).select(*POSITION).distinct()
    commits = tables.offset_commits(spark, data_dir)
    return offsets.pending_positions(positions, commits, group_id)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume offset, end offset and pending messages per group and partition."""
    positions = tables.message_log(spark, data_dir).select(*POSITION).distinct()
    return offsets.consumer_lag(positions, tables.offset_commits(spark, data_dir))


def commit_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset commits that cannot be right, with the first broken rule."""
    positions = tables.message_log(spark, data_dir).select(*POSITION)
    return offsets.validate_commits(tables.offset_commits(spark, data_dir), positions)


def tag_volume_spikes(
    spark: SparkSession, data_dir: str, min_messages: int = 10, factor: float = 3.0, lookback_hours: int = 24
) -> DataFrame:
    """Hours in which a hashtag's message volume jumps far above its recent level.

    Counts are aggregated per (hashtag, hour) first; the trailing baseline is
    a range window over those hourly rows, and hours without rows count as 0
    because the sum is divided by the full window length.
    """
    decoded = decoded_messages(spark, data_dir).where(F.col("Hashtag").isNotNull())
    hourly = decoded.groupBy("Hashtag", times.utc_hour(F.col("log_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("messages")
    )
    w = Window.partitionBy("Hashtag").orderBy(F.unix_seconds("hour")).rangeBetween(-lookback_hours * 3600, -3600)
    baseline = F.coalesce(F.sum("messages").over(w), F.lit(0)) / F.lit(float(lookback_hours))
    return (
        hourly.withColumn("baseline", baseline)
        .where((F.col("messages") >= min_messages) & (F.col("messages") > factor * F.col("baseline")))
        .select("Hashtag", "hour", "messages", "baseline")
    )
