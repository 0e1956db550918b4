"""Route landed feed lines into keyed log messages, continuously.

The lines taken from each file are remembered as ranges of line numbers, so a
landed file that arrives twice is routed once.  The file sink keeps a folder per
batch, which a replay writes again, so stops and restarts lose and repeat
nothing.  Production deployments point the sink at Kafka with
``sink_format="kafka"`` and a ``topic`` option (at-least-once there).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from poststream.operators import feed
from poststream.schemas import LINE
from poststream.streaming import ranges, storage

ROUTED = [*LINE, "tag_pos", "key", "value"]


def routed(lines: DataFrame, watched: DataFrame) -> DataFrame:
    """Keyed messages from distinct landed lines."""
    routed = feed.route(feed.parse_envelopes(lines), watched)
    return routed.select(*LINE, routed["tag_pos"].cast("int").alias("tag_pos"), "key", "value")


def start_routing(
    spark: SparkSession,
    lines: DataFrame,
    watched: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    sink_format: str = "parquet",
    sink_options: dict | None = None,
    output_partitions: int | None = None,
) -> StreamingQuery:
    """Start the routing query; refuses new progress against a used sink.

    ``output_partitions`` optionally repartitions each micro-batch before the
    sink (fewer, larger files); it is off by default so writing stays as
    parallel as the input.
    """
    if sink_format == "parquet":
        storage.guard_fresh_start(spark, checkpoint, sink)
    seen = f"{checkpoint.rstrip('/')}/lines"

    def route(batch: DataFrame, batch_id: int) -> None:
        messages = routed(ranges.take_new(batch, batch_id, seen, ["source_file"], "line_no"), watched)
        if output_partitions:
            messages = messages.repartition(output_partitions)
        if sink_format == "parquet":
            messages.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch_id={batch_id}")
        else:
            messages.write.format(sink_format).options(**(sink_options or {})).mode("append").save()

    w = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(route)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "0 seconds")
    return w.start()
