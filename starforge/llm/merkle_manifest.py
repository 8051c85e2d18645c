"""A Merkle manifest of a table: one root that fixes every row, and a short proof for each row.

Every group of rows (a language, a source) is a binary tree over its rows in order; the groups'
roots are the leaves of one more tree, whose root is that of the table. Where a level has an odd
number of nodes, the last one is hashed alone, so every leaf of a tree has the same depth.

A tree of any size is built in aligned blocks of ``2 ** levels`` leaves, each by one task, and the
blocks' roots are the leaves of the next tier of blocks. A block is an append log in postorder:
each node is written as soon as its last leaf is. Before leaf ``i`` the log holds ``2 * i -
popcount(i)`` nodes, because every subtree of ``s`` leaves has ``2 * s - 1`` of them; the parents that
a leaf completes follow it. So the place of any node follows from its numbers alone, and proofs
read their siblings from the log without an index.

Digests are lowercase hexadecimal SHA-256, and are hashed as that text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.keys import assign_surrogate_keys
from starforge.session import materialise

BLOCK_LEVELS = 14
ROWS_PER_TASK = 1 << 20
_HEX = 64
_BLOCKS = "__tree long, __block long, leaves long, __size long, digest string, log string"


def row_digest(*values: Column) -> Column:
    """The digest of one row: each value's length in UTF-8 bytes, a colon and the value; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


@dataclass(frozen=True)
class Manifest:
    """``leaves`` are the rows given, each with its ``subroot`` and ``proof``; ``root`` is None without rows.

    A proof lists one step per level, from the leaf up and separated by commas: ``L`` or ``R`` and
    the digest of the sibling on that side, or ``-`` for a node that is hashed alone.
    """

    leaves: DataFrame
    root: str | None


def build_manifest(
    rows: DataFrame, group: str, order: Sequence[str], digest: str, levels: int = BLOCK_LEVELS
) -> Manifest:
    """The manifest of ``rows``, whose column ``digest`` holds :func:`row_digest` of what it protects.

    Groups follow each other by their value, a null one first; text compares by its UTF-8 bytes.
    Rows of a group follow ``order``, then their digest, so repeated rows are leaves of their own
    and the root does not depend on how rows are stored. An empty table gives no leaf and no root.
    """
    rows = materialise(rows.drop("subroot", "proof"), "manifest-rows")
    tasks = 1 + rows.count() // ROWS_PER_TASK
    placed = assign_surrogate_keys(rows, [group, *order, digest], "__place", start=0, partitions=tasks)
    groups = placed.groupBy(F.col(group).alias("__group")).agg(
        F.min("__place").alias("__tree"), F.count(F.lit(1)).alias("__size")
    )
    groups = materialise(groups, "manifest-groups")
    largest, n_groups = groups.agg(F.max("__size"), F.count(F.lit(1))).first()
    joined = placed.join(groups, placed[group].eqNullSafe(groups["__group"]), "left").drop("__group")
    leaves = joined.withColumn("__index", F.col("__place") - F.col("__tree"))

    lower = _build_tiers(leaves.select("__tree", "__index", "__size", F.col(digest).alias("digest")), largest or 1, levels)
    subroots = lower[-1].select("__tree", F.col("digest").alias("subroot"))
    tops = assign_surrogate_keys(subroots, ["__tree"], "__index", start=0, partitions=1 + n_groups // ROWS_PER_TASK)
    tops = tops.select("__tree", "subroot", "__index")
    nodes = tops.select(
        F.lit(-1).cast("long").alias("__tree"), "__index", F.lit(n_groups).cast("long").alias("__size"),
        F.col("subroot").alias("digest"),
    )
    upper = _build_tiers(nodes, n_groups, levels)
    last = upper[-1].select("digest").first()

    above = _prove(tops.select(F.lit(-1).cast("long").alias("__tree"), "__index", F.col("__tree").alias("own")), upper, levels)
    above = above.select(F.col("own").alias("__tree"), F.lit(0).cast("long").alias("__block"), "proof")
    proven = _prove(leaves.drop("__place", "__size"), lower, levels, above)
    found = proven.join(tops.select("__tree", "subroot"), "__tree").drop("__tree", "__index")
    return Manifest(found, last and last[0])


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""

    def up(node: Column, step: Column) -> Column:
        sibling = step.substr(2, _HEX)
        pair = F.when(step.startswith("L"), F.concat(sibling, node)).when(step.startswith("R"), F.concat(node, sibling))
        return F.sha2(F.coalesce(pair, node), 256)

    return F.when(proof == "", leaf).otherwise(F.aggregate(F.split(proof, ","), leaf, up))


def siblings_digest(proof: Column) -> Column:
    """One digest over all siblings of a proof, from the leaf up."""
    return F.sha2(F.translate(proof, "LR,-", ""), 256)


def write_log(leaves: Sequence[str], height: int) -> list[str]:
    """All nodes of the tree over ``leaves`` up to ``height``, each written once its last leaf is."""
    log, waiting, last = [], [""] * height, len(leaves) - 1
    for i, node in enumerate(leaves):
        log.append(node)
        for h in range(height):
            if i >> h & 1:
                node = _hash(waiting[h] + node)
            elif i == last:
                node = _hash(node)
            else:
                waiting[h] = node
                break
            log.append(node)
    return log


def place_in_log(height: int, number: int, leaves: int) -> int:
    """Where the log of a tree over ``leaves`` holds the node with this number on this level."""
    last = min((number + 1) << height, leaves) - 1
    return 2 * last - last.bit_count() + height


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _height(size: int, levels: int) -> int:
    return min(levels, (size - 1).bit_length())


def _build_tiers(nodes: DataFrame, largest: int, levels: int) -> list[DataFrame]:
    """Stored blocks of every tier; the last tier has one block per tree, whose digest is the tree's root."""

    def build(block: pa.Table) -> pa.Table:
        block = block.sort_by("__index")
        size, first = block["__size"][0].as_py(), block["__index"][0].as_py()
        log = write_log(block["digest"].to_pylist(), _height(size, levels))
        return pa.table({
            "__tree": [block["__tree"][0].as_py()], "__block": [first >> levels], "leaves": [block.num_rows],
            "__size": [(size - 1 >> levels) + 1], "digest": [log[-1]], "log": ["".join(log)],
        })

    tiers = []
    while not tiers or largest > 1:
        blocks = nodes.groupBy("__tree", F.shiftright("__index", levels).alias("__block")).applyInArrow(build, _BLOCKS)
        tiers.append(materialise(blocks, "manifest-log"))
        nodes = tiers[-1].select("__tree", F.col("__block").alias("__index"), "__size", "digest")
        largest = (largest - 1 >> levels) + 1
    return tiers


def _prove(nodes: DataFrame, tiers: list[DataFrame], levels: int, above: DataFrame | None = None) -> DataFrame:
    """Add to ``nodes`` (__tree, __index and others) their proofs, which continue with those of ``above``."""
    for k in reversed(range(len(tiers))):
        blocks = tiers[k].select("__tree", "__block", "leaves", "__size", "log")
        blocks = blocks.withColumn("above", F.lit("")) if above is None else blocks.join(
            above.withColumnRenamed("proof", "above"), ["__tree", "__block"]
        )
        if k:
            lower = tiers[k - 1].select("__tree", F.col("__block").alias("__index"))
            above = _prove_tier(lower, blocks, levels).select("__tree", F.col("__index").alias("__block"), "proof")
    return _prove_tier(nodes, blocks, levels)


def _prove_tier(nodes: DataFrame, blocks: DataFrame, levels: int) -> DataFrame:
    kept = nodes.columns

    def prove(found: pa.Table, block: pa.Table) -> pa.Table:
        n, log = block["leaves"][0].as_py(), block["log"][0].as_py()
        height = (len(log) // _HEX - 1) - (2 * (n - 1) - (n - 1).bit_count())
        proofs = [block["above"][0].as_py()]
        for h in reversed(range(height)):
            count = (n - 1 >> h) + 1
            steps = []
            for j in range(count):
                step = "-"
                if j ^ 1 < count:
                    at = _HEX * place_in_log(h, j ^ 1, n)
                    step = ("L" if j & 1 else "R") + log[at : at + _HEX]
                steps.append(f"{step},{proofs[j >> 1]}" if proofs[j >> 1] else step)
            proofs = steps
        first = found["__index"].to_numpy() & ((1 << levels) - 1)
        return found.select(kept).append_column("proof", pa.array([proofs[i] for i in first], pa.string()))

    schema = nodes.withColumn("proof", F.lit("")).schema
    sides = nodes.withColumn("__block", F.shiftright("__index", levels)).groupBy("__tree", "__block")
    return sides.cogroup(blocks.groupBy("__tree", "__block")).applyInArrow(prove, schema)
