"""Jobs over an export of the search index written by the scoring stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poststream.functions import times
from poststream.operators import repair, sentiment
from poststream.plans.log import clean_keyed_frame
from poststream.schemas import POSITION
from poststream.session import fresh_dir
from poststream.sinks import versions
from poststream.sources import tables

MESSAGE = ["Hashtag", "word", "timestamp"]
INDEX_COLUMNS = ["doc_id", "Hashtag", "word", "timestamp", "polarity", "subjectivity"]


def index_duplicate_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the index holds more than once (replayed batches)."""
    docs = tables.index_docs(spark, data_dir)
    return (
        docs.groupBy(*MESSAGE)
        .agg(
            F.count(F.lit(1)).alias("docs"),
            F.array_sort(F.collect_list("doc_id")).alias("doc_ids"),
            F.min(F.struct("polarity", "subjectivity"))
            .eqNullSafe(F.max(F.struct("polarity", "subjectivity")))
            .alias("scores_agree"),
        )
        .where(F.col("docs") >= 2)
    )


def index_dedup_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document per message: the copy with the smallest doc_id."""
    docs = tables.index_docs(spark, data_dir)
    keep = docs.groupBy(*MESSAGE).agg(F.min(F.struct(*INDEX_COLUMNS)).alias("d"))
    return keep.select(*[F.col("d")[c].alias(c) for c in INDEX_COLUMNS])


def index_dashboard_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily label counts per hashtag as stored in the index."""
    docs = tables.index_docs(spark, data_dir)
    day = times.utc_date(times.parse_event_time(F.col("timestamp")))
    return docs.groupBy("Hashtag", day.alias("day")).agg(
        F.count(F.lit(1)).alias("docs"),
        F.count_if(F.col("polarity") == "positive").alias("positive"),
        F.count_if(F.col("polarity") == "neutral").alias("neutral"),
        F.count_if(F.col("polarity") == "negative").alias("negative"),
    )


def index_tag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, distinct messages and mean subjectivity per hashtag."""
    docs = tables.index_docs(spark, data_dir)
    subj = F.col("subjectivity").try_cast("double")
    subj = F.when(~F.isnan(subj) & (F.abs(subj) != float("inf")), subj)
    return docs.groupBy("Hashtag").agg(
        F.count(F.lit(1)).alias("docs"),
        F.count_distinct(F.struct("word", "timestamp")).alias("distinct_messages"),
        F.avg(subj).alias("avg_subjectivity"),
    )


def rescored(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = tables.index_docs(spark, data_dir)
    lexicon = sentiment.load_lexicon(tables.lexicon(spark, data_dir))
    s = sentiment.score(docs.withColumnRenamed("polarity", "old_polarity"), lexicon)
    return s.withColumn("changed", ~F.col("old_polarity").eqNullSafe(F.col("polarity")))


def index_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index documents re-scored with the lexicon scorer, keyed by doc_id."""
    return rescored(spark, data_dir).select(
        "doc_id", "Hashtag", "old_polarity", "polarity", "polarity_score", "subjectivity", "changed"
    )


def index_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the stored labels agree with the lexicon scorer, per hashtag."""
    r = rescored(spark, data_dir)
    flipped = ((F.col("old_polarity") == "positive") & (F.col("polarity") == "negative")) | (
        (F.col("old_polarity") == "negative") & (F.col("polarity") == "positive")
    )
    agg = r.groupBy("Hashtag").agg(
        F.count(F.lit(1)).alias("docs"),
        F.count_if(F.col("old_polarity") == F.col("polarity")).alias("agree"),
        F.count_if(flipped).alias("flipped"),
    )
    return agg.select("Hashtag", "docs", "agree", (F.col("agree") / F.col("docs")).alias("agreement"), "flipped")


def held_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of the live index with the log positions they were written from."""
    return tables.index_positions(spark, data_dir).withColumn("doc_id", F.col("doc_no").cast("string"))


def index_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a repaired version of the index, switch readers to it, and return the changes that it took.

    A second repair, of the version written here, finds nothing to change.
    """
    index = fresh_dir(spark, "repaired-index")
    versions.add(held_documents(spark, data_dir), index)
    changes = repair_index(spark, data_dir, index)
    return changes.select("action", *POSITION, "doc_no", *repair.CHANGED)


def repair_index(spark: SparkSession, data_dir: str, index: str) -> DataFrame:
    """Bring the live version of ``index`` in line with the log; returns the changes, which are kept beside it."""
    documents = versions.read(spark, index)
    lexicon = sentiment.load_lexicon(tables.lexicon(spark, data_dir))
    folder = fresh_dir(spark, "index-changes")
    repair.index_changes(clean_keyed_frame(spark, data_dir), lexicon, documents).write.parquet(folder)
    changes = spark.read.parquet(folder)
    if not changes.isEmpty():
        repaired = repair.apply_changes(documents, changes)
        versions.add(repaired.withColumn("doc_id", F.col("doc_no").cast("string")), index)
    return changes


def index_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored log messages that the index lacks, per hashtag and day of the log time."""
    indexed = tables.index_positions(spark, data_dir).select(*POSITION).distinct().withColumn("indexed", F.lit(1))
    messages = clean_keyed_frame(spark, data_dir).join(indexed, POSITION, "left")
    counts = messages.groupBy("Hashtag", times.utc_date(F.col("log_time")).alias("day")).agg(
        F.count("*").alias("messages"), F.count_if(F.col("indexed").isNull()).alias("missing")
    )
    return counts.where("missing > 0")
