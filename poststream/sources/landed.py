"""Read raw landed feed files (JSON lines) into the landed-lines table.

Each landed file becomes rows of ``source_file``, 1-based ``line_no``,
``received_at`` and ``body``.  Files are read whole (``wholetext``) so that
line numbers are exact; landed files are small (one per landing interval),
so one file per task is the natural split.  ``received_at`` is the file's
modification time unless the caller supplies another column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_landed_lines(spark: SparkSession, path: str, path_glob: str = "*.jsonl") -> DataFrame:
    files = (
        spark.read.text(path, wholetext=True, pathGlobFilter=path_glob, recursiveFileLookup=True)
        .select(
            "value",
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_modification_time").alias("received_at"),
        )
    )
    # Split on newlines; a trailing newline does not make an extra line.
    body = F.regexp_replace(F.col("value"), r"\r?\n\z", "")
    lines = files.select("source_file", "received_at", F.posexplode(F.split(body, r"\r?\n")).alias("pos", "body"))
    return lines.select(
        "source_file",
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        "received_at",
        "body",
    )
