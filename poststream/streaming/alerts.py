"""Alerts for hashtags whose messages turn clearly more negative than in the week before.

Messages are summed per hashtag and hour of the log time; these sums, a small
table, are all that alerts depend on.  Each batch adds its new
messages to the sums and compares the alerts of the hashtags it touched before and
after.  Late messages can so raise, change or withdraw an alert of an earlier hour.
Every such change is written once, and the alerts that stand are the last ones written for
their hour, whatever the order or size of the batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from poststream.functions import times
from poststream.operators import log as logops
from poststream.operators import sentiment
from poststream.operators.common import bounded_broadcast
from poststream.schemas import POSITION
from poststream.streaming import batches, ranges, storage

RECENT_HOURS, EARLIER_HOURS = 24, 168
MIN_MESSAGES = 10
HOUR = ["Hashtag", "hour"]
SUMS = "Hashtag string, hour timestamp, messages bigint, negative bigint"
ALERT = "Hashtag string, hour timestamp, messages bigint, negative bigint, negative_share double, earlier_share double"


def hourly_sums(scored: DataFrame) -> DataFrame:
    """Messages and those labelled negative, per hashtag and UTC hour of the log time."""
    return scored.groupBy("Hashtag", times.utc_hour(F.col("log_time")).alias("hour")).agg(
        F.count("*").alias("messages"), F.count_if(F.col("polarity") == "negative").alias("negative")
    )


def alerts(hours: DataFrame) -> DataFrame:
    """The hours at which a hashtag's alarm begins.

    A hashtag is alarmed at an hour with messages if its share of negative ones over the last day is more than one and
    a half times that of the week before, each with at least ten messages.  The alarm begins where the last hour with messages
    before it wasn't alarmed.  Shares are compared in whole numbers.
    """
    order = Window.partitionBy("Hashtag").orderBy(F.unix_seconds("hour"))
    recent = order.rangeBetween(-(RECENT_HOURS - 1) * 3600, 0)
    earlier = order.rangeBetween(-(RECENT_HOURS + EARLIER_HOURS - 1) * 3600, -RECENT_HOURS * 3600)
    sums = hours.select(
        *HOUR,
        *(F.sum(c).over(recent).alias(c) for c in ("messages", "negative")),
        *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"earlier_{c}") for c in ("messages", "negative")),
    )
    enough = (F.col("messages") >= MIN_MESSAGES) & (F.col("earlier_messages") >= MIN_MESSAGES)
    alarmed = enough & (F.expr("2 * negative * earlier_messages > 3 * earlier_negative * messages"))
    begins = F.col("_alarmed") & ~F.lag("_alarmed", 1, False).over(order)
    return (
        sums.withColumn("_alarmed", alarmed).withColumn("_begins", begins).where("_begins")
        .select(*HOUR, "messages", "negative", F.expr("negative / messages").alias("negative_share"), F.expr("earlier_negative / earlier_messages").alias("earlier_share"))
    )


def _sums(spark: SparkSession, folder: str, upto: int) -> DataFrame:
    known = [v for v in storage.numbered(spark, folder, "version") if v <= upto]
    return spark.read.schema(SUMS).parquet(f"{folder}/version={known[-1]}") if known else spark.createDataFrame([], SUMS)


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Alerts that are new or differ from before, and with ``stands`` false those withdrawn."""
    both = alerts(before).alias("b").join(alerts(after).alias("a"), HOUR, "full_outer")
    values = [c.split()[0] for c in ALERT.split(", ")][2:]
    stands = F.col("a.messages").isNotNull()
    same = F.struct(*(F.col(f"b.{v}") for v in values)).eqNullSafe(F.struct(*(F.col(f"a.{v}") for v in values)))
    return both.where(~same).select(*HOUR, *(F.coalesce(f"a.{v}", f"b.{v}").alias(v) for v in values), stands.alias("stands"))


def start_alerts(
    spark: SparkSession, log_stream: DataFrame, lexicon: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Write the alert changes of every batch of log rows to ``table``; new progress needs a new table."""
    storage.guard_fresh_start(spark, checkpoint, table)
    terms = sentiment.load_lexicon(lexicon)
    state = checkpoint.rstrip("/")

    def watch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = ranges.take_new(batch, batch_id, f"{state}/positions", ["topic", "partition"], "offset")
        added = hourly_sums(sentiment.score(logops.clean_keyed(logops.decode(new)), terms))
        before = _sums(session, f"{state}/hours", batch_id - 1)
        total = before.unionByName(added.withColumn("_new", F.lit(True)), allowMissingColumns=True).groupBy(*HOUR)
        total = total.agg(F.sum("messages").alias("messages"), F.sum("negative").alias("negative"), F.max("_new").alias("_new"))
        total.write.mode("overwrite").parquet(f"{state}/hours/version={batch_id}")
        after = session.read.parquet(f"{state}/hours/version={batch_id}")
        touched = bounded_broadcast(after.where("_new").select("Hashtag").distinct())
        found = changes(before.join(touched, "Hashtag", "left_semi"), after.drop("_new").join(touched, "Hashtag", "left_semi"))
        batches.write(found, table, batch_id, HOUR)

    rows = log_stream.select(*POSITION, "key", "value", "timestamp")
    w = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(watch)
    return (w.trigger(availableNow=True) if available_now else w).start()


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    """The alerts that stand."""
    found = batches.read(spark, table, HOUR)
    return spark.createDataFrame([], ALERT) if found is None else found.where("stands").drop("stands")
