"""A Merkle manifest of a dataset: one root digest, and for every row the proof that it belongs to it.

Rows are the leaves of one tree for each group (such as a source), and the
groups' roots are the leaves of a last tree. Every node is the SHA-256 of its
up to three children. A row's witness lists, level by level, the digests that
stand before and after its own; whoever holds a row, its witness and the root
can check the row without the rest of the data.

A tree grows by appends. An appended digest starts with an empty witness; when
a node gets its last child, the witnesses of all leaves below it are extended
by the siblings that they were waiting for. Spark deals aligned blocks of
3**8 rows to tasks, which append their rows one after another; the blocks'
roots are appended in the same way in the next round. So no group, however
large, is in one task, and 43 million rows in a group need two rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.common import stored

FAN_OUT = 3
BLOCK_LEVELS = 8

WITNESS = "array<struct<before: string, after: string>>"


def record_digest(*values: Column | str) -> Column:
    """The digest of a row's values: each as ``-`` if null, else its length in bytes, a colon and itself."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


class GrowingTree:
    """A tree that digests are appended to, with the witness of every leaf as far as its siblings are known."""

    def __init__(self) -> None:
        self.witnesses: list[list[tuple[str, str]]] = []
        self.open: list[list[tuple[str, int, int]]] = []  # for each level the nodes without a parent: digest, first leaf, end

    def append(self, digest: str) -> None:
        at = len(self.witnesses)
        self.witnesses.append([])
        self._add(0, (digest, at, at + 1))

    def _add(self, level: int, node: tuple[str, int, int]) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append(node)
        if len(self.open[level]) == FAN_OUT:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _, _ in run]
        for i, (_, first, end) in enumerate(run):
            step = ("".join(digests[:i]), "".join(digests[i + 1 :]))
            for witness in self.witnesses[first:end]:
                witness.append(step)
        self._add(level + 1, (hashlib.sha256("".join(digests).encode()).hexdigest(), run[0][1], run[-1][2]))

    def finish(self, levels: int | None = None) -> str:
        """Close what is open, up to one node ``levels`` above the leaves, or else to the first single node."""
        level = 0
        while level < levels if levels is not None else sum(map(len, self.open)) > 1:
            if self.open[level]:
                self._close(level)
            level += 1
        return next(run[0][0] for run in reversed(self.open) if run)


def _in_order(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their place ``pos`` (from 0) in their ``tree`` and its ``size``."""
    placed = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order, "digest")
    placed = stored(placed.withColumn("_n", F.monotonically_increasing_id()), "ordered-leaves")
    part = F.shiftright("_n", 33).alias("_part")
    tree = Window.partitionBy("tree")
    before = F.sum("_rows").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    # One row for each tree and task that wrote some of it.
    parts = placed.groupBy("tree", part).agg(F.min("_n").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    parts = parts.select("tree", "_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_rows").over(tree).alias("size"))
    return placed.withColumn("_part", part).join(parts, ["tree", "_part"]).withColumn("pos", F.col("_n") + F.col("_shift")).drop("_n", "_part", "_shift")


def _climb(nodes: DataFrame, above: Callable[[DataFrame], DataFrame], block_levels: int) -> DataFrame:
    """For each node (``tree, pos, size, digest``) its ``witness`` up to the ``root``, and its tree's own ``subroot``.

    ``above`` gives the same for the finished trees' root nodes.
    """
    width = FAN_OUT**block_levels

    def grow(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("pos", ignore_index=True)
        tree = GrowingTree()
        for digest in rows["digest"]:
            tree.append(digest)
        top = tree.finish(block_levels if rows["size"][0] > width else None)
        steps = [[{"before": b, "after": a} for b, a in witness] for witness in tree.witnesses]
        return rows[["tree", "pos", "size"]].assign(witness=steps, top=top)

    block = F.floor(F.col("pos") / width)
    blocks = nodes.select("tree", "pos", "size", "digest").groupBy("tree", block.alias("_b"))
    low = stored(blocks.applyInPandas(grow, f"tree string, pos bigint, size bigint, witness {WITNESS}, top string"), "witnesses")
    tops = low.filter(F.col("pos") % width == 0).select("tree", block.alias("pos"), F.ceil(F.col("size") / width).alias("size"), F.col("top").alias("digest"))
    high = above(tops) if tops.filter("size > 1").isEmpty() else _climb(tops, above, block_levels)
    high = high.select("tree", F.col("pos").alias("_b"), F.col("witness").alias("_rest"), "subroot", "root")
    joined = low.withColumn("_b", block).join(high, ["tree", "_b"])
    return joined.select("tree", "pos", F.concat("witness", "_rest").alias("witness"), "subroot", "root")


def _root_of_trees(trees: DataFrame, block_levels: int) -> DataFrame:
    """The climb from the trees' own roots to the one root above them."""
    ends = lambda tops: tops.select("tree", "pos", F.array().cast(WITNESS).alias("witness"), F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    listed = stored(_in_order(trees.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"]), "ordered-trees")
    found = _climb(listed, ends, block_levels).join(listed.select("pos", "name", "digest"), "pos")
    return found.select(F.col("name").alias("tree"), F.lit(0).cast("bigint").alias("pos"), "witness", F.col("digest").alias("subroot"), "root")


def witnesses(leaves: DataFrame, group: str, order: str, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Build the trees over ``leaves`` and add ``witness``, ``subroot`` (of the row's group) and ``root`` to each row.

    ``leaves`` has a column ``leaf`` with each row's digest, and any others.
    Within a group, leaves ascend by ``order``, nulls first, and those with
    equal values by their digests; the groups ascend by their names' bytes,
    with rows of a null group as the first. Rows that are repeated are leaves
    of their own. An empty table gives an empty result. A task appends
    ``3**block_levels`` rows at a time.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = leaves.select(name.alias("tree"), F.col(order).alias("_order"), F.col("leaf").alias("digest"), F.struct("*").alias("row"))
    placed = stored(_in_order(rows, ["_order"]), "leaves")
    paths = _climb(placed, lambda trees: _root_of_trees(trees, block_levels), block_levels)
    return placed.select("tree", "pos", "row").join(paths, ["tree", "pos"]).select("row.*", "witness", "subroot", "root")


def folded(leaf: Column | str, witness: Column | str) -> Column:
    """The root that a leaf's digest and its witness lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(witness, start, lambda digest, step: F.sha2(F.concat(step.before, digest, step.after), 256))


def proof_digest(witness: Column | str) -> Column:
    """One digest of all sibling digests in a witness, from the leaf's to the root's."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step.before, step.after)), ""), 256)


RECORD = ("doc_id", "source", "lang", "n_chars", "text")


def audit(docs: DataFrame, received: str) -> DataFrame:
    """Check texts in the column ``received`` against the manifest of the documents as they were.

    Returns for each row ``doc_id``, its ``leaf``, ``subroot`` and ``root`` in
    the manifest, ``proof_sha256``, the ``folded_root`` that the received text
    leads to, and whether that ``verified`` it. A null differs from an empty text.
    """
    copies = record_digest(*RECORD[:-1], received)
    leaves = stored(docs.select("doc_id", "source", record_digest(*RECORD).alias("leaf"), copies.alias("received")), "record-digests")
    found = witnesses(leaves, "source", "doc_id").withColumn("folded_root", folded("received", "witness"))
    return found.select("doc_id", "leaf", "subroot", "root", proof_digest("witness").alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
