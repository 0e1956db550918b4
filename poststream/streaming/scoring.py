"""Score logged messages continuously and write them to the search index.

Each document's id is its log position, so a position repeated in a later batch
or after a restart replaces its document instead of adding one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from poststream.operators import log as logops
from poststream.operators import sentiment
from poststream.schemas import POSITION
from poststream.sinks import index as index_sink
from poststream.streaming import storage

DOC_COLUMNS = ["doc_id", "Hashtag", "word", "timestamp", "polarity", "polarity_score", "subjectivity"]


def doc_id(topic, partition, offset):
    return F.concat_ws("-", topic, partition.cast("string"), offset.cast("string"))


def score_batch(batch: DataFrame, lexicon: sentiment.Lexicon) -> DataFrame:
    """Decode, clean and score one batch of log rows into index documents."""
    scored = sentiment.score(logops.clean_keyed(logops.decode(batch)), lexicon)
    return scored.select(doc_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("doc_id"), *DOC_COLUMNS[1:])


def start_scoring(
    spark: SparkSession,
    log_stream: DataFrame,
    lexicon: DataFrame,
    index_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    elasticsearch: dict | None = None,
    output_partitions: int | None = None,
) -> StreamingQuery:
    """Start the scoring stream into the index at ``index_path`` (or Elasticsearch).

    ``output_partitions`` optionally repartitions each batch's documents
    before writing (off by default).
    """
    if not elasticsearch:
        storage.guard_fresh_start(spark, checkpoint, index_path)
    terms = sentiment.load_lexicon(lexicon)
    rows = log_stream.select(*POSITION, "key", "value", "timestamp")

    def write(batch: DataFrame, batch_id: int) -> None:
        # A position repeated in a later batch writes the same document again.
        docs = score_batch(batch.dropDuplicates(POSITION), terms)
        if output_partitions:
            docs = docs.repartition(output_partitions)
        if elasticsearch:
            index_sink.write_batch_elasticsearch(docs, elasticsearch)
        else:
            index_sink.write_batch(docs, batch_id, index_path)

    w = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "0 seconds")
    return w.start()
