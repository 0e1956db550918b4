"""Exact Jaccard join of documents on their word n-grams, with its components.

Documents whose n-gram sets are equal form one class.  The rest follows from
prefix filtering: with all n-grams in one order, rare ones first, two similar
sets share an n-gram among the first few of each.  Documents meet on those
n-grams, pass length, positional and suffix filters, and each pair left is
verified once on the whole sets.

Copies of one text meet on many n-grams, and pairing them all would grow with
the square of the group.  So each n-gram first pairs its documents with one
leader only.  Documents linked through a leader need no further comparison with
each other, since only components are asked for; pairs that are still
apart after that are then verified, too, so that no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from poststream.llm.components import connected_components, settle
from poststream.llm.words import TextBlock, blocks, extend, mix
from poststream.operators.common import bounded_broadcast

# Slots of the table of n-gram frequencies.  N-grams that share a slot blur the
# order, which costs time and never a link.
SLOT_BITS = 19
# Parts into which hashes are split for the suffix filter.  Random differences between
# the parts of unrelated sets weigh less the larger the sets are, so large ones are split finer.
PARTS = 32
FINE_PARTS, LARGE_SET = 512, 1024


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word n-grams of each text, as (row, 64-bit hash) in order.

    A text of fewer than ``size`` words has them all as its only n-gram.
    """
    block = TextBlock(texts, ignore_case=True)
    words = block.hashes(block.start, block.end)
    per_row = block.count(block.row)
    first = np.concatenate(([0], np.cumsum(per_row)))[:-1]
    rows, found, grams = [], [], words
    for n in range(1, size + 1):
        grams = (extend(grams, words, n) if len(words) >= n else words[:0]) if n > 1 else words
        if n < size:
            row = np.flatnonzero(per_row == n)
            at = first[row]
        else:
            at = np.flatnonzero(block.row[: len(grams)] == block.row[n - 1 :])
            row = block.row[at]
        rows.append(row)
        found.append(mix(grams[at] + np.uint64(n)))
    row, value = np.concatenate(rows), np.concatenate(found)
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return row[new], value[new]


def _signatures(row: np.ndarray, value: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit sums over each set; equal sets, and in practice no others, agree in both."""
    out = []
    for salt in (1, 2):
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(value + np.uint64(salt)))))
        ends = np.searchsorted(row, np.arange(rows + 1))
        out.append((total[ends[1:]] - total[ends[:-1]]).view(np.int64))
    return out[0], out[1]


class JaccardJoin:
    """One join of ``df`` on word n-grams of ``size`` with at least ``percent`` % of the union shared."""

    def __init__(self, df: DataFrame, id_col: str, text: str, size: int, percent: int):
        self.size, self.percent = size, percent
        self.docs = df.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
        self.id = self.docs.schema["id"]

    def _each(self, schema: StructType, make) -> DataFrame:
        """Rows that ``make`` returns for each block of ids and n-gram sets of a partition."""
        size = self.size

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            state: dict = {}
            for batch in batches:
                for part in blocks(batch, "text"):
                    out = make(part.column("id"), *shingles(part.column("text"), size), state)
                    if out is not None:
                        yield pa.RecordBatch.from_pydict(out)
            if "last" in state:
                yield pa.RecordBatch.from_pydict(state["last"]())

        return self.docs.mapInArrow(run, schema)

    def sets(self) -> DataFrame:
        """Size, signature and part sizes of every document's set, and finer part sizes if it is large."""

        def make(ids, row, value, state):
            one, two = _signatures(row, value, len(ids))
            parts = np.bincount(row * PARTS + (value >> np.uint64(59)).astype(np.int64), minlength=len(ids) * PARTS)
            sizes = np.bincount(row, minlength=len(ids))
            large = np.flatnonzero(sizes >= LARGE_SET)
            fine: list[np.ndarray | None] = [None] * len(ids)
            for i, begin in zip(large.tolist(), np.searchsorted(row, large).tolist(), strict=True):
                fine[i] = np.bincount((value[begin : begin + sizes[i]] >> np.uint64(55)).astype(np.int64), minlength=FINE_PARTS).astype(np.int32)
            return {
                "id": ids,
                "n": sizes,
                "one": one,
                "two": two,
                "parts": pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1, dtype=np.int32) * PARTS), pa.array(parts.astype(np.int32))),
                "fine": pa.array(fine, pa.list_(pa.int32())),
            }

        return self._each(StructType([self.id, *StructType.fromDDL("n long, one long, two long, parts array<int>, fine array<int>").fields]), make)

    def frequencies(self) -> np.ndarray:
        """How often each slot's n-grams occur over all documents.

        Counts stay exact: many rare n-grams share a slot, and one that hundreds of
        documents have raises it by little against their sum, but clearly above the others.
        """

        def make(ids, row, value, state):
            counts = state.setdefault("counts", np.zeros(1 << SLOT_BITS, np.int64))
            counts += np.bincount((value >> np.uint64(64 - SLOT_BITS)).astype(np.int64), minlength=1 << SLOT_BITS)
            state["last"] = lambda: {"slot": (at := np.flatnonzero(counts)).astype(np.int32), "count": counts[at]}

        slots = self._each(StructType.fromDDL("slot int, count long"), make).groupBy("slot").agg(F.sum("count").alias("count")).toArrow()
        counts = np.ones(1 << SLOT_BITS, np.int64)
        counts[slots["slot"].to_numpy()] = slots["count"].to_numpy()
        return counts

    def prefixes(self) -> DataFrame:
        """The rarest n-grams of each set: those that a similar set must share one of."""
        percent = self.percent
        common = self.docs.sparkSession.sparkContext.broadcast(self.frequencies())

        def make(ids, row, value, state):
            seen = state.setdefault("seen", set())
            sizes = np.bincount(row, minlength=len(ids))
            order = np.lexsort((value, common.value[(value >> np.uint64(64 - SLOT_BITS)).astype(np.int64)], row))
            place = np.arange(len(row)) - np.searchsorted(row, row)
            own = sizes[row]
            keep = place < own - -(-percent * own // 100) + 1
            keep &= 100 * own >= percent * (own + 1)  # smaller sets are similar to equal ones only
            new = np.zeros(len(ids), bool)
            for i, key in enumerate(zip(*(s.tolist() for s in _signatures(row, value, len(ids))), strict=True)):
                if key not in seen:
                    seen.add(key)
                    new[i] = True
            keep &= new[row]
            return {
                "gram": value[order][keep].view(np.int64),
                "id": ids.take(pa.array(row[keep])),
                "n": own[keep].astype(np.int32),
                "place": place[keep].astype(np.int32),
            }

        schema = StructType([StructField("gram", LongType()), self.id, *StructType.fromDDL("n int, place int").fields])
        return self._each(schema, make)

    def needed(self, n: Column, m: Column) -> Column:
        """N-grams that similar sets of these sizes share at least."""
        return F.ceil((n + m) * self.percent / F.lit(100 + self.percent) - F.lit(1e-6))

    def may_link(self, a: str, b: str) -> Column:
        """Length and positional filter for two documents that meet on an n-gram."""
        n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
        left = F.least(n - F.col(f"{a}.place"), m - F.col(f"{b}.place"))
        return (F.least(n, m) * 100 >= F.greatest(n, m) * self.percent) & (left >= self.needed(n, m))

    def candidates(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Distinct pairs (``a`` < ``b``) that pass the suffix filter: sets differ at least by what their parts do."""
        sizes = sets.select("id", "n", "parts", "fine")
        by_fine, by_part = (
            F.aggregate(F.zip_with(f"x.{c}", f"y.{c}", lambda p, q: F.abs(p - q)), F.lit(0), lambda s, d: s + d) for c in ("fine", "parts")
        )
        apart = F.coalesce(by_fine, by_part)  # a small set has no fine parts
        return (
            pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
            .join(sizes.alias("x"), F.col("a") == F.col("x.id"))
            .join(sizes.alias("y"), F.col("b") == F.col("y.id"))
            .where(F.col("x.n") + F.col("y.n") - apart >= 2 * self.needed(F.col("x.n"), F.col("y.n")))
            .select("a", "b")
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """The pairs that are similar, each checked once on the whole sets."""
        involved = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        chosen = JaccardJoin(self.docs.join(bounded_broadcast(involved), "id", "left_semi"), "id", "text", self.size, self.percent)

        def make(ids, row, value, state):
            ends = np.searchsorted(row, np.arange(len(ids) + 1)).astype(np.int32)
            return {"id": ids, "grams": pa.ListArray.from_arrays(pa.array(ends), pa.array(value.view(np.int64)))}

        whole = settle(chosen._each(StructType([self.id, StructField("grams", ArrayType(LongType()))]), make), "grams")
        shared = F.size(F.array_intersect("x.grams", "y.grams"))
        return (
            whole.alias("x").join(bounded_broadcast(pairs), F.col("a") == F.col("x.id"))
            .join(whole.alias("y"), F.col("b") == F.col("y.id"))
            .where(100 * shared >= self.percent * (F.size("x.grams") + F.size("y.grams") - shared))
            .select("a", "b")
        )

    def run(self) -> DataFrame:
        sets = settle(self.sets(), "sets")
        prefixes = settle(self.prefixes(), "prefixes")
        leaders = (
            prefixes.groupBy("gram")
            .agg(F.min(F.struct("place", "id", "n")).alias("leader"), F.count("*").alias("members"))
            .where("members > 1")
            .select("gram", "leader.*", "members")
        )
        meeting = settle(
            prefixes.alias("p").join(leaders.alias("l"), "gram").select("gram", "p.id", "p.n", "p.place", F.struct("l.id", "l.n", "l.place").alias("l"), "members"),
            "meeting",
        )
        stars = meeting.select(F.struct("id", "n", "place").alias("p"), "l").where("p.id != l.id").where(self.may_link("p", "l"))
        first = settle(self.candidates(stars.select(F.col("p.id").alias("a"), F.col("l.id").alias("b")), sets), "pairs")
        links = settle(self.verified(first), "links")

        groups = connected_components(links)
        group = F.coalesce("component", "id")
        # Every document has been compared with its leader: only two others that share an n-gram can still link.
        others = meeting.where("members > 2 AND NOT (id <=> l.id AND n = l.n AND place = l.place)")
        tied = others.join(groups, F.col("id") == F.col("node"), "left").select("gram", "id", "n", "place", group.alias("group"), F.col("l.id").alias("leader"))
        tied = tied.join(groups.toDF("node", "leaders"), F.col("leader") == F.col("node"), "left").select(
            "gram", "id", "n", "place", "group", (F.col("group") != F.coalesce("leaders", "leader")).alias("apart")
        )
        tied = settle(tied, "tied")
        rest = (
            tied.where("apart").alias("p").join(tied.alias("q"), F.col("p.gram") == F.col("q.gram"))
            .where("p.group != q.group AND (NOT q.apart OR p.id < q.id)")
            .where(self.may_link("p", "q"))
            .select(F.col("p.id").alias("a"), F.col("q.id").alias("b"))
        )
        second = settle(self.candidates(rest, sets).join(first, ["a", "b"], "left_anti"), "pairs")
        links = links.union(self.verified(second))

        # Links join classes of equal sets; a class goes by its smallest id.
        classes = sets.where("n > 0").groupBy("one", "two").agg(F.min("id").alias("class"))
        named = sets.join(classes, ["one", "two"], "left").select("id", "n", F.coalesce("class", "id").alias("class"))
        ends = named.select("id", "class")
        joined = (
            links.join(ends.toDF("a", "x"), "a").join(ends.toDF("b", "y"), "b").select(F.col("x").alias("a"), F.col("y").alias("b"))
        )
        components = connected_components(joined)
        return named.join(components, F.col("class") == F.col("node"), "left").select(
            "id", F.col("n").alias("n_shingles"), F.coalesce("component", "class").alias("component_id")
        )


def near_duplicate_groups(
    df: DataFrame, id_col: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """For every row its id, the size of its n-gram set and its component of similar documents.

    Two documents are linked when their sets of distinct ``size``-word n-grams
    (A-Z in lower case) share at least ``percent`` % of their union; a
    component goes by its smallest id.  Texts without words, null or empty, are
    linked with nothing.  Ids are taken to be unique.  A row without id can't be
    linked to, but shares the component of rows with an equal set.
    """
    return JaccardJoin(df, id_col, text, size, percent).run().withColumnRenamed("id", id_col)
