"""Bring a search index in line with the log by the smallest set of changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poststream.operators import sentiment
from poststream.schemas import POSITION

CHANGED = ["Hashtag", "word", "timestamp", "polarity", "polarity_score", "subjectivity"]


def index_changes(cleaned: DataFrame, lexicon: sentiment.Lexicon, documents: DataFrame) -> DataFrame:
    """What turns ``documents`` into one document for each position of ``cleaned``.

    ``documents`` has a unique ``doc_no`` and the log position of each document.  A position without
    one gives an ``add`` with the scored message; only such messages are scored.  A document gives a
    ``delete`` if the log has no scorable message at its position, or if one with a smaller number covers it.
    """
    covered = documents.groupBy(*POSITION).agg(F.min("doc_no").alias("doc_no"))
    missing = sentiment.score(cleaned.join(covered, POSITION, "left_anti"), lexicon)
    adds = missing.select(F.lit("add").alias("action"), *POSITION, F.lit(None).cast("long").alias("doc_no"), *CHANGED)
    kept = covered.join(cleaned.select(*POSITION), POSITION, "left_semi").select("doc_no")
    deletes = documents.join(kept, "doc_no", "left_anti").select(F.lit("delete").alias("action"), *POSITION, "doc_no")
    return adds.unionByName(deletes, allowMissingColumns=True)


def apply_changes(documents: DataFrame, changes: DataFrame) -> DataFrame:
    """The documents once the changes are made; added ones get new numbers above all others."""
    stay = documents.join(changes.where("action = 'delete'").select("doc_no"), "doc_no", "left_anti")
    last = documents.agg(F.coalesce(F.max("doc_no"), F.lit(0)).alias("_last"))
    added = changes.where("action = 'add'").drop("action", "doc_no").crossJoin(F.broadcast(last))  # one row
    number = F.col("_last") + 1 + F.monotonically_increasing_id()
    added = added.withColumns({"doc_no": number, "indexed_at": F.current_timestamp()}).drop("_last")
    return stay.unionByName(added, allowMissingColumns=True)
