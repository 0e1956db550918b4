"""Compress vectors to one byte per part (product quantization).

A vector is cut into equal parts, and each part is replaced by the nearest entry
of that part's codebook.  Codebooks are learnt from all vectors by k-means, in
whole numbers, so that the result is the same on any cluster.

Most distances need not be computed.  Every vector remembers how far the nearest
of each group of entries was at least, and in which round that was measured.  The
codebooks of all rounds are kept, so the bound shrinks only by how far the
group's entries now lie from where they were then.  That is less than the
sum of their steps (Newling and Fleuret, 2016).  Groups that might hold a nearer entry
are measured again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from poststream.llm.arrow import free_name, without
from poststream.llm.components import settle

# Vector components are rounded down to multiples of 1 / SCALE.
SCALE = 1024
# Larger components count as this one: squared distances must be exact in 64-bit floats.
LARGEST = 1 << 21
# Groups of codebook entries that share one distance bound.
GROUPS = 8
# Relative error allowed for square roots when bounds are compared.
SLACK = 1e-6


class Codebooks:
    """The codebooks of every round, as (round, part, entry, position), the latest last."""

    def __init__(self, rounds: np.ndarray):
        self.rounds = rounds
        _, self.parts, self.entries, self.size = rounds.shape
        self.groups = min(GROUPS, self.entries)
        moved = np.sqrt(np.square(rounds - rounds[-1], dtype=np.float64).sum(-1))
        # How far the entries of each group have moved at most since every round.
        self.moved = np.stack([moved[:, :, g :: self.groups].max(-1) for g in range(self.groups)], -1)
        self.layout = np.dtype([
            ("parts", "<i4", (self.parts, self.size)),
            ("entry", "u1", self.parts),
            ("bound", "<f4", (self.parts, self.groups)),
            ("round", "u1", (self.parts, self.groups)),
        ])

    def assign(self, rows: np.ndarray) -> np.ndarray:
        """Give each part its nearest entry (the lower one of equals); returns the squared distances by part."""
        return np.stack([self._assign_part(p, rows["parts"][:, p].astype(np.float64), rows) for p in range(self.parts)], 1)

    def _assign_part(self, p: int, x: np.ndarray, rows: np.ndarray) -> np.ndarray:
        book = self.rounds[-1, p].astype(np.float64)
        old = rows["entry"][:, p].astype(np.int64)
        known = np.square(x - book[old]).sum(1)
        bound = rows["bound"][:, p] - self.moved[rows["round"][:, p], p, np.arange(self.groups)]
        unsure = np.sqrt(known)[:, None] * (1 + SLACK) >= bound
        best, entry = known.copy(), old.copy()
        nearest, next_nearest = np.full(bound.shape, np.inf), np.full(bound.shape, np.inf)
        length = np.square(x).sum(1)
        for g in range(self.groups):
            at = np.flatnonzero(unsure[:, g])
            own = np.arange(g, self.entries, self.groups)
            away = length[at, None] - 2 * (x[at] @ book[own].T) + np.square(book[own]).sum(1)
            away[old[at, None] == own] = np.inf
            each, first = np.arange(len(at)), away.argmin(1)
            nearest[at, g] = away[each, first]
            away[each, first] = np.inf
            next_nearest[at, g] = away.min(1)
            better = (nearest[at, g] < best[at]) | ((nearest[at, g] == best[at]) & (own[first] < entry[at]))
            best[at[better]], entry[at[better]] = nearest[at[better], g], own[first[better]]
        # An entry's group is bounded by its other entries, so one that is left counts again.
        moved = np.flatnonzero(entry != old)
        nearest[moved, entry[moved] % self.groups] = next_nearest[moved, entry[moved] % self.groups]
        bound = np.where(unsure, np.sqrt(nearest), bound)
        left = old[moved] % self.groups
        bound[moved, left] = np.minimum(bound[moved, left], np.sqrt(known[moved]))
        unsure[moved, left] = True
        rows["bound"][:, p] = np.where(unsure, bound * (1 - SLACK), rows["bound"][:, p])
        rows["round"][:, p][unsure] = len(self.rounds) - 1
        rows["entry"][:, p] = entry
        return best

    def sums(self, batches: Iterator[np.ndarray]) -> dict[str, np.ndarray]:
        """How many parts each entry has, and their sums by position."""
        total = np.zeros((self.parts, self.entries, self.size), np.int64)
        count = np.zeros((self.parts, self.entries), np.int64)
        for rows in batches:
            for p in range(self.parts):
                entry = rows["entry"][:, p]
                count[p] += np.bincount(entry, minlength=self.entries)
                for i in range(self.size):
                    total[p, :, i] += np.bincount(entry, rows["parts"][:, p, i], self.entries).astype(np.int64)
        part, entry = np.nonzero(count)
        return {"part": part, "entry": entry, "count": count[part, entry], "total": total[part, entry]}


def _packed(rows: np.ndarray) -> pa.Array:
    """Rows of fixed length as an Arrow column of bytes."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.dtype.itemsize
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(rows.tobytes())])


def _unpacked(column: pa.Array, layout: np.dtype) -> np.ndarray:
    """The rows that ``_packed`` turned into bytes, as a copy that can be changed."""
    return np.frombuffer(b"".join(column.to_pylist()), layout).copy()


def _scaled(column: pa.Array) -> np.ndarray:
    """Vectors without nulls as whole numbers, one row each."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(flat * SCALE), -LARGEST, LARGEST).astype(np.int32).reshape(len(column), -1)


class Compression:
    """Vectors on their way through the rounds; a column of bytes holds each one's state."""

    def __init__(self, df: DataFrame, id_col: str, vector: str, parts: int, entries: int):
        finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
        usable = df.where(F.col(vector).isNotNull() & finite)
        order = [F.col(id_col).asc_nulls_last(), F.col(vector)]
        first = usable.orderBy(*order).select(F.size(vector)).first()
        width = first[0] if first else parts
        if width == 0 or width % parts:
            raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
        usable = usable.where(F.size(vector) == width)
        seeds = usable.orderBy(*order).limit(entries).select(vector).toArrow().column(0).combine_chunks()
        start = _scaled(seeds) if len(seeds) else np.zeros((1, width), np.int32)
        self.books = Codebooks(start.reshape(-1, parts, width // parts).swapaxes(0, 1)[None].astype(np.int64))
        self.vector, self.state = vector, free_name(df, "state")
        self.rows = usable

    def _each(self, finish: Callable[[np.ndarray, np.ndarray], dict[str, pa.Array]], added: StructType) -> DataFrame:
        """Assign all vectors and replace their state by the columns that ``finish`` makes of it."""
        books, vector, state = self.rows.sparkSession.sparkContext.broadcast(self.books), self.vector, self.state
        source = state if state in self.rows.columns else vector
        others = [f for f in self.rows.schema.fields if f.name != source]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                column, layout = batch.column(source), books.value.layout
                if source == state:
                    rows = _unpacked(column, layout)
                else:
                    rows = np.zeros(len(column), layout)
                    rows["parts"] = _scaled(column).reshape(rows["parts"].shape)
                found = finish(rows, books.value.assign(rows))
                rest = batch.select([f.name for f in others])
                yield pa.RecordBatch.from_arrays([*rest.columns, *found.values()], [*rest.schema.names, *found])

        return self.rows.mapInArrow(run, StructType(others + added.fields))

    def improve(self) -> None:
        """One round: assign every vector, then move each entry to the mean of its parts."""
        state, books = self.state, self.books
        kept = StructType([StructField(state, BinaryType())])
        self.rows = settle(self._each(lambda rows, _: {state: _packed(rows)}, kept), "vectors")

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = books.sums(_unpacked(b.column(0), books.layout) for b in batches)
            yield pa.RecordBatch.from_pydict(found | {"total": pa.array(list(found["total"]), pa.list_(pa.int64()))})

        sums = self.rows.select(state).mapInArrow(run, "part long, entry long, count long, total array<long>")
        positions = [F.sum(F.col("total")[i]) for i in range(books.size)]
        latest = books.rounds[-1].copy()
        for part, entry, count, *total in sums.groupBy("part", "entry").agg(F.sum("count"), *positions).collect():
            latest[part, entry] = np.array(total) // count
        self.books = Codebooks(np.concatenate([books.rounds, latest[None]]))

    def codes(self) -> DataFrame:
        """The rows with ``code``, the entry of each part as one byte, and ``error``, the squared distance to them."""

        def finish(rows: np.ndarray, away: np.ndarray) -> dict[str, pa.Array]:
            return {"code": _packed(rows["entry"].copy().view(f"V{rows['entry'].shape[1]}")[:, 0]), "error": pa.array(away.sum(1).astype(np.int64))}

        return settle(self._each(finish, StructType.fromDDL("code binary, error long")), "codes")


def compress(
    df: DataFrame, id_col: str = "vec_id", vector: str = "embedding", parts: int = 4, entries: int = 256, rounds: int = 4
) -> tuple[DataFrame, np.ndarray]:
    """The rows with a short ``code`` and its ``error`` in place of their vectors, and the codebooks (part, entry, position).

    Codebooks start from the vectors with the smallest ids.  ``code`` has one byte for each part, so ``entries`` is
    at most 256.  Rows whose vector is null, holds a null, NaN or infinite component, or is not as long as that of the smallest
    id are dropped; components beyond 2048 in size count as 2048.  With fewer vectors than ``entries`` the codebooks
    are shorter; without any, there are no rows.  Repeated ids and vectors are rows like any others.  Other
    columns stay, but for those named ``code`` or ``error``.
    """
    if not 1 <= entries <= 256:
        raise ValueError("entries must lie between 1 and 256")
    added = StructType.fromDDL("code binary, error long")
    work = Compression(without(df, added, id_col, vector), id_col, vector, parts, entries)
    for _ in range(rounds):
        work.improve()
    return work.codes(), work.books.rounds[-1]
