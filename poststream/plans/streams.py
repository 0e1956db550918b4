"""The streaming jobs run once over the stored tables.

Each starts with fresh progress, processes all that its table holds, stops and
returns what it wrote.  The same operators run without end on a live source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poststream.operators import watchlist as wl
from poststream.plans.clusters import log_hashtags
from poststream.schemas import POSITION
from poststream.session import fresh_dir
from poststream.plans.index import held_documents
from poststream.sinks import index as index_sink
from poststream.sinks import versions
from poststream.sources import streams, tables
from poststream.streaming import alerts, rebuild, recluster, routing, scoring, upsert, windows


def ingest_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route landed feed lines to the message log."""
    root = fresh_dir(spark, "ingest-feed")
    watched = wl.watched_tags(tables.watchlist(spark, data_dir))
    lines = streams.table_stream(spark, data_dir, "feed_lines")
    routing.start_routing(spark, lines, watched, f"{root}/messages", f"{root}/progress").awaitTermination()
    return spark.read.parquet(f"{root}/messages").select(*routing.ROUTED)


def _score_log(spark: SparkSession, data_dir: str, start, name: str) -> str:
    """Run a job on the message log and the lexicon; returns the folder it wrote."""
    root = fresh_dir(spark, name)
    log = streams.table_stream(spark, data_dir, "message_log")
    start(spark, log, tables.lexicon(spark, data_dir), f"{root}/result", f"{root}/progress").awaitTermination()
    return f"{root}/result"


def sentiment_stream_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score logged messages into the search index."""
    index = _score_log(spark, data_dir, scoring.start_scoring, "index")
    return index_sink.read_index(spark, index).select(*scoring.DOC_COLUMNS)


def sentiment_fresh_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the search index by one scored anew from the whole log; ``old_docs`` counts what each document replaces.

    The index at first holds the documents of ``index_positions``, which stay readable until the switch.
    """
    index = fresh_dir(spark, "search-index")
    versions.add(held_documents(spark, data_dir), index)
    old = versions.read(spark, index)
    log = streams.table_stream(spark, data_dir, "message_log")
    rebuild.fresh_start(spark, log, tables.lexicon(spark, data_dir), index)
    replaced = old.groupBy(scoring.doc_id(*map(F.col, POSITION)).alias("doc_id")).agg(F.count("*").alias("old_docs"))
    docs = versions.read(spark, index).join(replaced, "doc_id", "left")
    return docs.select(*scoring.DOC_COLUMNS, F.coalesce("old_docs", F.lit(0)).alias("old_docs"))


def sentiment_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for hashtags that turned clearly more negative than in the week before."""
    return alerts.read_alerts(spark, _score_log(spark, data_dir, alerts.start_alerts, "alerts"))


def windowed_tag_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running sentiment counts per hashtag and ten minutes."""
    return windows.read_running_counts(spark, _score_log(spark, data_dir, windows.start_running_counts, "running-counts"))


def windowed_counts_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final sentiment counts per hashtag and ten minutes, once no more messages are awaited."""
    final = _score_log(spark, data_dir, windows.start_final_counts, "final-counts")
    return spark.read.parquet(final).select(*windows.WINDOW_COLUMNS)


def daily_sentiment_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sentiment sums per hashtag, merged batch by batch."""
    return upsert.read_version(spark, _score_log(spark, data_dir, upsert.start_daily_upsert, "daily-sums"))


def recluster_stream(spark: SparkSession, data_dir: str, hashtag: str | None = None) -> DataFrame:
    """Clusters and 2-D places of all vectors, or of one hashtag's, after the last pass."""
    root = fresh_dir(spark, "recluster")
    wanted = None
    if hashtag is not None:
        wanted = log_hashtags(spark, data_dir).where(F.col("Hashtag") == hashtag).select(*POSITION)
    vectors = streams.table_stream(spark, data_dir, "post_vectors")
    recluster.start_recluster(spark, vectors, f"{root}/result", f"{root}/progress", hashtag, wanted).awaitTermination()
    return recluster.last_snapshot(spark, f"{root}/result", hashtag)
