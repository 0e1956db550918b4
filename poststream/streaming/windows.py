"""Ten-minute sentiment counts per hashtag from the log stream.

``running_window_counts`` keeps every window open (no watermark): late rows
still update their window, and each trigger upserts the changed windows.
``final_window_counts`` uses a one-hour event-time watermark and emits each
window once, after the watermark passes it; rows arriving later are dropped.
Window state lives in the checkpointed state store in both cases.

Event time is the log record's timestamp, which the producer sets at
creation (``timestampType`` 0, create time); the payload's own time is free
text that often does not parse, so it cannot drive a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from poststream.operators import log as logops
from poststream.operators import sentiment
from poststream.schemas import POSITION
from poststream.streaming import batches, storage

WINDOW = "10 minutes"
COUNT_KEY = ["Hashtag", "window_start"]
WINDOW_COLUMNS = ["Hashtag", "window_start", "messages", "positive", "negative", "avg_polarity_score"]


def _scored(positions: DataFrame, lexicon: DataFrame) -> DataFrame:
    return sentiment.score(logops.clean_keyed(logops.decode(positions)), sentiment.load_lexicon(lexicon))


def _counts(scored: DataFrame) -> DataFrame:
    return scored.groupBy("Hashtag", F.window("log_time", WINDOW).alias("w")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("polarity") == "positive").alias("positive"),
        F.count_if(F.col("polarity") == "negative").alias("negative"),
        F.avg("polarity_score").alias("avg_polarity_score"),
    ).select("Hashtag", F.col("w.start").alias("window_start"), *WINDOW_COLUMNS[2:])


def running_window_counts(log_stream: DataFrame, lexicon: DataFrame) -> DataFrame:
    positions = log_stream.select(*POSITION, "key", "value", "timestamp").dropDuplicates(POSITION)
    return _counts(_scored(positions, lexicon))


def final_window_counts(log_stream: DataFrame, lexicon: DataFrame, delay: str = "1 hour") -> DataFrame:
    rows = log_stream.select(*POSITION, "key", "value", "timestamp").withWatermark("timestamp", delay)
    positions = rows.dropDuplicatesWithinWatermark(POSITION)
    # The watermark set on the log time travels with the column into the
    # window aggregation, which then emits each window once it is final.
    return _counts(_scored(positions, lexicon))


def start_running_counts(
    spark: SparkSession, log_stream: DataFrame, lexicon: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Upsert changed windows into ``table`` after every trigger."""
    storage.guard_fresh_start(spark, checkpoint, table)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batches.write(batch, table, batch_id, COUNT_KEY)

    w = running_window_counts(log_stream, lexicon).writeStream.outputMode("update")
    w = w.option("checkpointLocation", checkpoint).foreachBatch(upsert)
    return (w.trigger(availableNow=True) if available_now else w).start()


def read_running_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current row of every window: the one from the latest trigger."""
    counts = batches.read(spark, table, COUNT_KEY)
    if counts is None:
        return spark.createDataFrame([], "Hashtag string, window_start timestamp, messages bigint, positive bigint, negative bigint, avg_polarity_score double")
    return counts.select(*WINDOW_COLUMNS)


def start_final_counts(
    spark: SparkSession, log_stream: DataFrame, lexicon: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append each window once, when the watermark passes its end."""
    storage.guard_fresh_start(spark, checkpoint, sink)
    w = final_window_counts(log_stream, lexicon).writeStream.outputMode("append").format("parquet")
    w = w.option("path", sink).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()
