"""Add columns computed from a text column, block by block in Arrow."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from poststream.llm.words import BLOCK_BYTES, blocks


def without(df: DataFrame, added: StructType, *needed: str) -> DataFrame:
    """Drop columns whose names, in any case, the added ones take; columns still needed stay."""
    taken = {f.name.lower() for f in added.fields} - {n.lower() for n in needed}
    return df.drop(*(c for c in df.columns if c.lower() in taken))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` is called so in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def add_columns(
    df: DataFrame, text: str, ddl: str, compute: Callable[[pa.Array], Mapping[str, object]], size: int = BLOCK_BYTES
) -> DataFrame:
    """Add the columns ``ddl`` names, which ``compute`` returns for the texts of a block of rows.

    Every row stays, with its other columns; a column of ``df`` that bears the
    name of an added one is replaced.
    """
    added = StructType.fromDDL(ddl)
    df = without(df, added, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, text, size):
                found = compute(part.column(text))
                columns = [c if isinstance(c, pa.Array) else pa.array(c) for c in (found[f.name] for f in added.fields)]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*part.schema.names, *found])

    return df.mapInArrow(run, StructType(df.schema.fields + added.fields))
