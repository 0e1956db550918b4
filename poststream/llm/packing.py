"""Pack documents into training sequences by powers of two.

A document of n tokens is cut into whole contexts and then into pieces whose
lengths are the binary digits of the rest.  Each piece is a sequence of its
own, so none crosses documents or holds padding, and there are only as many
sequence lengths as a context has binary digits.  Each length is a bucket from
which batches of equal shape are drawn: write the result partitioned by
``length``.
"""

from __future__ import annotations

import base64
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from poststream.llm.arrow import without
from poststream.llm.words import blocks

CONTEXT = 1024
END_ID = 0
PIECES = "start long, length long, ids array<int>, ids_crc32 long, doc_tokens long"
PLACE = "sequence_id long, offset long"

# How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Unicode white space.
_WHITE = "\t-\r \x85\xa0  -     　"
# No token starts before white space and ends after it, so these units are encoded alone.
_UNITS = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
# Memory bounds of the table of units already encoded; it only saves time.
_KEPT_UNITS, _KEPT_LENGTH = 400_000, 40


class TokenIds(dict):
    """Token ids of text units as little-endian 32-bit bytes, encoded when first met."""

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encode = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, unit: str) -> bytes:
        ids = array("I", self._encode(unit)).tobytes()
        if len(unit) <= _KEPT_LENGTH:
            if len(self) >= _KEPT_UNITS:
                self.clear()
            self[unit] = ids
        return ids

    def of(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, _UNITS.findall(text or "")))


@lru_cache(1)
def token_ids(ranks_file: str) -> TokenIds:
    return TokenIds(ranks_file)


def binary_lengths(tokens: int, context: int = CONTEXT) -> list[int]:
    """Whole contexts, then the binary digits of the rest, largest first."""
    digits = [1 << k for k in range(context.bit_length() - 2, -1, -1)]
    return [context] * (tokens // context) + [d for d in digits if tokens % context & d]


def cut(ids: list[bytes], context: int = CONTEXT) -> tuple[np.ndarray, pa.RecordBatch]:
    """The pieces of a block of documents: the row of each, and its columns."""
    row, start, length, checksum, total = [], [], [], [], []
    for i, own in enumerate(ids):
        at = 0
        for size in binary_lengths(len(own) // 4, context):
            row.append(i)
            start.append(at)
            length.append(size)
            checksum.append(zlib.crc32(own[4 * at : 4 * (at + size)]))
            total.append(len(own) // 4)
            at += size
    ends = np.concatenate(([0], np.cumsum(length, dtype=np.int64))).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))
    columns = {"start": start, "length": length, "ids": lists, "ids_crc32": checksum, "doc_tokens": total}
    return np.array(row, np.int64), pa.RecordBatch.from_pydict(columns)


def pack(df: DataFrame, ranks_file: str, text: str = "text", context: int = CONTEXT) -> DataFrame:
    """One row per piece of every document, with the document's other columns.

    A document's ids end with id 0; a null or empty text is that id alone.
    ``start`` and ``length`` place the piece in its document; each piece fills
    the sequence ``sequence_id`` from ``offset`` 0.  ``context`` is a power of two.  The
    text column is dropped, and so are columns with the name of an added one.
    """
    if context < 1 or context & (context - 1):
        raise ValueError("context must be a power of two")
    added = StructType.fromDDL(f"{PIECES}, {PLACE}")
    df = without(df, added, text)
    others = [f for f in df.schema.fields if f.name != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = token_ids(ranks_file)
        end = array("I", [END_ID]).tobytes()
        for batch in batches:
            for part in blocks(batch, text):
                row, pieces = cut([known.of(t) + end for t in part.column(text).to_pylist()], context)
                rest = part.select([f.name for f in others]).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*rest.columns, *pieces.columns], [*rest.schema.names, *pieces.schema.names])

    pieces = df.mapInArrow(run, StructType(others + StructType.fromDDL(PIECES).fields))
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
