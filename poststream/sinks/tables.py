"""Batch writers: quarantine folders, the message log, rebuilt indexes and
offset commits.

Writers never delete what they did not create: a rebuild goes to a new
target, and the caller switches readers over once it is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_quarantine(rows: DataFrame, path: str, partition_by: str = "reason") -> None:
    """Append set-aside rows (with their ``reason``) to a quarantine folder."""
    rows.write.mode("append").partitionBy(partition_by).parquet(path)


def publish_messages(messages: DataFrame, path: str | None = None, kafka: dict | None = None) -> None:
    """Publish keyed messages: to Kafka when ``kafka`` options are given
    (``kafka.bootstrap.servers``, ``topic``), else append to a parquet log."""
    if kafka:
        messages.select("key", "value").write.format("kafka").options(**kafka).save()
    else:
        messages.write.mode("append").parquet(path)


def write_new_table(df: DataFrame, target: str) -> None:
    """Write a complete new table; refuses to overwrite an existing target."""
    df.write.mode("errorifexists").parquet(target)


def write_documents(docs: DataFrame, target: str, elasticsearch: dict | None = None) -> None:
    """Write documents under their ``doc_id``.

    With Elasticsearch options the connector upserts by document id; the
    file-backed index gets a new complete copy at ``target``.
    """
    if elasticsearch:
        docs.write.format("org.elasticsearch.spark.sql").options(**elasticsearch).mode("append").save()
    else:
        write_new_table(docs.repartition("doc_id"), target)


def progress_commits(processed: DataFrame, group_id: str, batch_id: int) -> DataFrame:
    """Offset-commit rows for a processed batch: next offset per partition."""
    return processed.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset")).select(
        F.lit(group_id).alias("group_id"),
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        "topic",
        "partition",
        "committed_offset",
        F.current_timestamp().alias("committed_at"),
    )


def append_commits(commits: DataFrame, path: str) -> None:
    commits.write.mode("append").parquet(path)

