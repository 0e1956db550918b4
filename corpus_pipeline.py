"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it left and the
folder of the tables, and works on all of those documents.  ``run`` writes
every stage's result to the checkpoint folder and reads it again, so a lost
executor or a restart repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poststream.llm import exact_duplicates, jobs, near_duplicates, packing, private_data, quality_rules
from poststream.llm.components import settle
from poststream.operators.common import bounded_broadcast


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves."""
    return quality_rules.apply_quality_rules(docs).where("kept").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the newest of equal texts."""
    return exact_duplicates.drop_copies(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most five-word n-grams."""
    groups = near_duplicates.near_duplicate_groups(docs)
    surplus = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(bounded_broadcast(surplus), "doc_id", "left_anti").select(*docs.columns)


def redact_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind, as learnt from all of these documents."""
    return private_data.redact(docs, private_data.fit_span_model(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and cut them into sequences without padding."""
    return packing.pack(docs, jobs.ranks_file())


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("PII", redact_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of all documents that pass every stage."""
    docs = jobs.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
