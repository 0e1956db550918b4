"""Keep a per-hashtag, per-day sentiment table current, batch by batch.

New log positions, told from known ones by their offsets, are scored per
micro-batch and summed per (Hashtag, day).  Version N of the table is
version N-1 with every touched key replaced by its old sums plus the batch's
sums; versions live under ``version=N``.  Replaying batch N recomputes from
version N-1 and overwrites version N, so a batch merged twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from poststream.functions import times
from poststream.operators import log as logops
from poststream.operators import sentiment
from poststream.schemas import POSITION
from poststream.streaming import ranges, storage

KEY = ["Hashtag", "day"]
MEASURES = ["messages", "positive", "neutral", "negative", "polarity_score_sum"]
DAILY_SCHEMA = "Hashtag string, day date, messages bigint, positive bigint, neutral bigint, negative bigint, polarity_score_sum double"


def daily_sums(scored: DataFrame) -> DataFrame:
    """Per (Hashtag, UTC day of the log time): counts and score sum."""
    return scored.groupBy("Hashtag", times.utc_date(F.col("log_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("polarity") == "positive").alias("positive"),
        F.count_if(F.col("polarity") == "neutral").alias("neutral"),
        F.count_if(F.col("polarity") == "negative").alias("negative"),
        F.sum("polarity_score").alias("polarity_score_sum"),
    )


def merge(previous: DataFrame, delta: DataFrame) -> DataFrame:
    """Upsert ``delta`` into ``previous``: touched keys get summed values."""
    old = previous.select(*KEY, *[F.col(m).alias("o_" + m) for m in MEASURES])
    j = old.join(delta, KEY, "full_outer")
    return j.select(
        *KEY,
        *[(F.coalesce(F.col("o_" + m), F.lit(0)) + F.coalesce(F.col(m), F.lit(0))).cast("double" if m == "polarity_score_sum" else "bigint").alias(m) for m in MEASURES],
    )


def read_version(spark: SparkSession, table: str, version: int | None = None) -> DataFrame:
    versions = storage.numbered(spark, table, "version")
    if version is not None:
        versions = [v for v in versions if v <= version]
    if not versions:
        return spark.createDataFrame([], DAILY_SCHEMA)
    return spark.read.parquet(f"{table.rstrip('/')}/version={versions[-1]}").select(*KEY, *MEASURES)


def start_daily_upsert(
    spark: SparkSession, log_stream: DataFrame, lexicon: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Merge each batch's sums into ``table``; new progress needs a new table."""
    storage.guard_fresh_start(spark, checkpoint, table)
    terms = sentiment.load_lexicon(lexicon)
    positions = log_stream.select(*POSITION, "key", "value", "timestamp")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        new = ranges.take_new(batch, batch_id, f"{checkpoint.rstrip('/')}/positions", ["topic", "partition"], "offset")
        delta = daily_sums(sentiment.score(logops.clean_keyed(logops.decode(new)), terms))
        merged = merge(read_version(s, table, batch_id - 1), delta)
        merged.write.mode("overwrite").parquet(f"{table.rstrip('/')}/version={batch_id}")

    w = positions.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge_batch)
    return (w.trigger(availableNow=True) if available_now else w).start()
