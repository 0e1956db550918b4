"""A Merkle manifest of a dataset: one hash that stands for all rows, and for each row the proof that it belongs.

Rows are the leaves of one tree per group, and the roots of the groups are the leaves of
the tree above them.  A tree is cut into aligned blocks of leaves, which are hashed on their
own.  Then the blocks exchange their nodes like a butterfly network: in each
round, neighbouring runs of blocks swap the nodes they have reached, and every
block hashes the next one up itself.  After as many rounds as the tree has
levels above the blocks, each of them knows the root and all upper parts of its rows'
proofs, and nothing needs to be sent back down.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from poststream.llm.arrow import without
from poststream.llm.components import settle
from poststream.operators.common import bounded_broadcast

# Leaves of a block, at most.
BLOCK = 4096
# Proofs are long, so few enough of them are broadcast to stay below about 50 MB.
PROOFS_SENT = 10_000
# A level of a proof: the hashes before and after the node in its run, each joined to one text.
PROOF = "array<struct<before: string, after: string>>"


def hash_row(*columns: str | Column) -> Column:
    """SHA-256 of a row: for each value its length in UTF-8 bytes, a colon and the value, or '-' for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the hashes beside its path lead to."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def levels(leaves: list[str], fanout: int, height: int, whole: bool) -> list[list[str]]:
    """All levels of nodes of a block, leaves included: a whole tree ends with one node, a part of one at ``height``."""
    found = [leaves]
    while len(found[-1]) > 1 if whole else len(found) <= height:
        last = found[-1]
        runs = ("".join(last[i : i + fanout]) for i in range(0, len(last), fanout))
        found.append([hashlib.sha256(run.encode()).hexdigest() for run in runs])
    return found


def _beside(nodes: list[str], fanout: int) -> pa.StructArray:
    """For each node the hashes before and after it in its run."""
    runs = [nodes[i - i % fanout : i - i % fanout + fanout] for i in range(len(nodes))]
    before = ["".join(run[: i % fanout]) for i, run in enumerate(runs)]
    after = ["".join(run[i % fanout + 1 :]) for i, run in enumerate(runs)]
    return pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])


class Forest:
    """One Merkle tree for each group of rows; ``rows`` has columns ``tree``, ``order``, ``leaf`` and ``row``."""

    def __init__(self, rows: DataFrame, fanout: int):
        self.fanout = fanout
        self.height = max(1, int(np.log(BLOCK) / np.log(fanout) + 1e-9))
        self.size = fanout**self.height
        keys = [F.col(c).asc_nulls_first() for c in ("tree", "order", "leaf")]
        place = F.monotonically_increasing_id()  # the partition, then the row within it in the low 33 bits
        placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", place)
        # Written at once, so that a lost task can't deal the places anew.
        placed = settle(placed.withColumn("part", F.shiftright("place", 33)), "leaves")

        # Where each tree goes on in each sorted partition: a table of no more rows than partitions and trees together.
        parts = placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
        tree = Window.partitionBy("tree")
        before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        parts = parts.select(
            "tree", "part", (F.col("first") - F.coalesce(F.sum("rows").over(before), F.lit(0))).alias("shift"), F.sum("rows").over(tree).alias("leaves")
        )
        same = F.col("p.part").eqNullSafe(F.col("t.part")) & F.col("p.tree").eqNullSafe(F.col("t.tree"))
        leaf = F.struct((F.col("place") - F.col("shift")).alias("at"), "leaf", "row")
        dealt = placed.alias("p").join(bounded_broadcast(parts).alias("t"), same).select("p.tree", "leaves", leaf.alias("item"))
        blocks = dealt.groupBy("tree", "leaves", F.floor(F.col("item.at") / self.size).alias("block")).agg(F.sort_array(F.collect_list("item")).alias("items"))
        self.blocks = settle(blocks.select("tree", "leaves", "block", F.col("items.leaf").alias("leaf"), F.col("items.row").alias("row")), "blocks")

    def exchange(self) -> DataFrame:
        """For every block (``tree``, ``block``) the root of its tree and the upper part of its leaves' proofs."""
        fanout, height, size = self.fanout, self.height, self.size

        def top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaves, own = batch.column("leaves").to_pylist(), batch.column("leaf")
                nodes = [levels(own[i].as_py(), fanout, height, n <= size)[-1][0] for i, n in enumerate(leaves)]
                yield pa.RecordBatch.from_arrays([*batch.select(["tree", "leaves", "block"]).columns, pa.array(nodes, pa.string())], ["tree", "leaves", "block", "node"])

        bare = self.blocks.select("tree", "leaves", "block", "leaf")
        schema = StructType(bare.schema.fields[:3] + StructType.fromDDL("node string").fields)
        blocks = settle(bare.mapInArrow(top, schema).withColumn("proof", F.expr(f"cast(array() as {PROOF})")), "nodes")
        most = -(-(blocks.agg(F.max("leaves")).first()[0] or 0) // self.size)
        span = 1  # blocks below each node
        while span < most:
            # A run of neighbouring nodes; each of its blocks gets them all and hashes the run itself.
            run, at = F.floor(F.col("block") / (span * fanout)), F.floor(F.col("block") / span) % fanout
            here = blocks.withColumns({"run": run, "at": at})
            open_runs = here.where(F.col("leaves") > span * self.size)
            swapped = open_runs.groupBy("tree", "run").agg(F.sort_array(F.collect_set(F.struct("at", "node"))).alias("nodes"))
            nodes = F.col("s.nodes")
            before, after = (F.array_join(F.filter(nodes, test)["node"], "") for test in (lambda n: n["at"] < F.col("b.at"), lambda n: n["at"] > F.col("b.at")))
            level = F.struct(before.alias("before"), after.alias("after"))
            same = F.col("b.tree").eqNullSafe(F.col("s.tree")) & (F.col("b.run") == F.col("s.run")) & (F.col("b.leaves") > span * self.size)
            blocks = settle(
                here.alias("b").join(bounded_broadcast(swapped).alias("s"), same, "left").select(
                    "b.tree", "leaves", "block",
                    F.when(nodes.isNull(), F.col("node")).otherwise(F.sha2(F.array_join(nodes["node"], ""), 256)).alias("node"),
                    F.when(nodes.isNull(), F.col("proof")).otherwise(F.concat("proof", F.array(level))).alias("proof"),
                ),
                "nodes",
            )
            span *= fanout
        return blocks.select("tree", "block", F.col("node").alias("root"), "proof")

    def rows(self, upper: DataFrame) -> DataFrame:
        """``row``, ``leaf`` and the whole ``proof`` of every leaf, with the columns that ``upper`` has for its block."""
        fanout, height, size = self.fanout, self.height, self.size
        same = F.col("b.tree").eqNullSafe(F.col("u.tree")) & (F.col("b.block") == F.col("u.block"))
        extra = [c for c in upper.columns if c not in ("tree", "block")]
        joined = self.blocks.alias("b").join(bounded_broadcast(upper, PROOFS_SENT).alias("u"), same).select("leaves", "leaf", "row", *extra)
        row, leaf = joined.schema["row"].dataType.elementType, joined.schema["leaf"].dataType.elementType
        schema = StructType().add("row", row).add("leaf", leaf).add("lower", StructType.fromDDL(f"p {PROOF}")["p"].dataType)
        for name in extra:
            schema = schema.add(joined.schema[name])

        def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i, leaves in enumerate(batch.column("leaves").to_pylist()):
                    own = batch.column("leaf")[i].as_py()
                    steps = levels(own, fanout, height, leaves <= size)[:-1]
                    count, places = len(steps), np.arange(len(own))
                    # All levels one after the other, then picked leaf by leaf.
                    begin = np.cumsum([0, *map(len, steps)])[:-1]
                    picked = np.stack([b + places // fanout**k for k, b in enumerate(begin)], 1).ravel() if steps else places[:0]
                    beside = pa.concat_arrays([_beside(s, fanout) for s in steps] or [_beside([], fanout)]).take(pa.array(picked))
                    proof = pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1, dtype=np.int32) * count), beside)
                    same_for_all = [batch.column(name).take(pa.array(np.full(len(own), i))) for name in extra]
                    columns = [batch.column("row")[i].values, pa.array(own, pa.string()), proof, *same_for_all]
                    yield pa.RecordBatch.from_arrays(columns, ["row", "leaf", "lower", *extra])

        return joined.mapInArrow(spread, schema).withColumn("proof", F.concat("lower", "proof")).drop("lower")


def build_manifest(df: DataFrame, leaf: Column, id_col: str = "doc_id", group: str = "lang", fanout: int = 2) -> DataFrame:
    """The rows with ``leaf``, ``subroot``, ``root`` and ``proof``; ``fold(leaf, proof)`` gives the root.

    In each group, leaves are ordered by id.  Every ``fanout`` consecutive nodes become
    the hash of their joined hashes, and so does a shorter last run, until one is left: the
    ``subroot``, which is the leaf itself in a group of one row.  Subroots, ordered by group, lead to ``root`` in the
    same way.  Null groups and ids come first, texts are ordered by their bytes, and rows that repeat an id by their
    leaves.  Other columns stay, but for those with the name of an added one.  An empty table has an empty manifest.
    """
    if fanout < 2:
        raise ValueError("fanout must be at least 2")
    added = StructType.fromDDL(f"leaf string, subroot string, root string, proof {PROOF}")
    rows = df.select(F.col(group).alias("tree"), F.col(id_col).alias("order"), leaf.alias("leaf"), F.struct(*without(df, added, id_col, group).columns).alias("row"))
    trees = Forest(rows, fanout)
    own = trees.exchange()
    subroots = own.where("block = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("order"), F.col("root").alias("leaf"), F.struct("tree").alias("row"))
    above = Forest(subroots, fanout)
    above = above.rows(above.exchange()).select(F.col("row.tree").alias("tree"), "root", F.col("proof").alias("above"))
    upper = own.withColumnRenamed("root", "subroot").alias("o").join(bounded_broadcast(above, PROOFS_SENT).alias("a"), F.col("o.tree").eqNullSafe(F.col("a.tree")))
    upper = settle(upper.select("o.tree", "block", "subroot", "root", F.concat("proof", "above").alias("proof")), "proofs")
    return trees.rows(upper).select("row.*", "leaf", "subroot", "root", "proof")
