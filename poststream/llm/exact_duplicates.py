"""Exact deduplication by sorting content.

Sampled splitters range-partition the rows by content, the external sort of a
window puts equal texts side by side, and full comparisons of neighbours find
each run of equal texts.  A text with very many copies is spread over ``SPREAD`` runs, so
no task ever holds all copies of one text; a second, small step joins the runs
of a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poststream.llm.arrow import free_name

# Runs that the copies of one text are dealt to.
SPREAD = 32
# Characters of a text that order the range partitions, before its hash; they
# bound what the splitter sample sends to the driver, not what is compared.
HEAD = 16


def _first(id_col: str, keep: str) -> Column:
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    return F.col(id_col).asc_nulls_last() if keep == "smallest" else F.col(id_col).desc_nulls_last()


def _whole(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def _by_content(df: DataFrame, text: str, deal: Column) -> tuple[DataFrame, list[str]]:
    """Rows range-partitioned by content, and the columns that do it; equal texts with equal ``deal`` share a partition.

    Only short keys are added, so each text is sent once.
    """
    whole = _whole(text)
    keys = {free_name(df, "_head"): F.substring(whole, 1, HEAD), free_name(df, "_hash"): F.xxhash64(whole), free_name(df, "_deal"): deal}
    return df.withColumns(keys).repartitionByRange(*keys), list(keys)


def _dealt(id_col: str) -> Column:
    return F.pmod(F.xxhash64(id_col), F.lit(SPREAD))


def mark_copies(df: DataFrame, id_col: str = "doc_id", text: str = "text", keep: str = "smallest") -> DataFrame:
    """For every row: its id, the id its text keeps, the number of equal texts, and the text's SHA-256.

    Texts are equal when all their bytes are; null counts as empty.  ``kept``
    is true on the rows that bear the kept id (rows that repeat both id and
    text are alike in this, too).  Null ids lose against any other; if all
    copies have a null id, ``keep_id`` is null and they all stay.
    """
    sorted_rows, keys = _by_content(df.select(id_col, text), text, _dealt(id_col))
    run = Window.partitionBy(*keys, _whole(text)).orderBy(_first(id_col, keep))
    whole = run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    runs = sorted_rows.select(
        F.col(id_col),
        F.sha2(_whole(text), 256).alias("text_sha256"),
        F.col(keys[-1]).alias("_deal"),
        F.row_number().over(run).alias("_place"),
        F.count(F.lit(1)).over(whole).alias("_size"),
    )
    best = F.min(id_col) if keep == "smallest" else F.max(id_col)
    texts = (
        runs.where("_place = 1")
        .groupBy("text_sha256")
        .agg(best.alias("keep_id"), F.sum("_size").alias("group_size"), F.collect_set("_deal").alias("_deals"))
        .select("text_sha256", "keep_id", "group_size", F.explode("_deals").alias("_deal"))
    )
    return runs.join(texts, ["text_sha256", "_deal"]).select(
        id_col, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_copies(df: DataFrame, id_col: str = "doc_id", text: str = "text", keep: str = "smallest") -> DataFrame:
    """Keep one whole row for each distinct text, with all its columns.

    The same sort runs twice: first over the dealt copies, which leaves at
    most ``SPREAD`` rows of a text, then over what is left.  Of rows that repeat
    both id and text, any one stays.  Null counts as empty text; null ids lose.
    """
    columns = df.columns
    for deal in (_dealt(id_col), F.lit(0)):
        rows, keys = _by_content(df, text, deal)
        run = Window.partitionBy(*keys, _whole(text)).orderBy(_first(id_col, keep))
        place = free_name(rows, "_place")
        df = rows.withColumn(place, F.row_number().over(run)).where(F.col(place) == 1).select(*columns)
    return df
