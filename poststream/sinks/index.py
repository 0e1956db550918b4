"""The search index sink, keyed by document id so replays overwrite.

``elasticsearch_options`` gives the connector settings for a real index
(document id mapped from ``doc_id``, upsert writes).  The file-backed index
used without a search cluster keeps each micro-batch in its own
``batch_id=N`` folder, overwritten when the batch is replayed, and merges older
ones; readers keep the latest copy of every ``doc_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poststream.streaming import batches


def elasticsearch_options(index: str, nodes: str, port: int = 9200, ssl: bool = False, wan_only: bool = True) -> dict:
    return {
        "es.resource": index,
        "es.nodes": nodes,
        "es.port": str(port),
        "es.net.ssl": str(ssl).lower(),
        "es.nodes.wan.only": str(wan_only).lower(),
        "es.mapping.id": "doc_id",
        "es.write.operation": "upsert",
    }


def write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch of documents; a replay of the batch replaces it."""
    batches.write(batch, path, batch_id, ["doc_id"])


def write_batch_elasticsearch(batch: DataFrame, options: dict) -> None:
    batch.write.format("org.elasticsearch.spark.sql").options(**options).mode("append").save()


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Current documents: the copy from the latest batch for every doc_id."""
    docs = batches.read(spark, path, ["doc_id"])
    if docs is None:
        raise FileNotFoundError(f"no index batches under {path}")
    return docs
