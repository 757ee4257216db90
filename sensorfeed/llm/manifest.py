"""A Merkle manifest: one digest that vouches for a whole table, and a short proof for each row.

The rows of each group are the leaves of a tree, in order; every eight successive nodes of a
level make one node of the next, until one is left.  The groups' roots are the leaves of
another such tree, whose root stands for the table.  A row's proof holds, level by level, the
digests beside it: whoever has the root can tell from a row and its proof whether the row is
the one that was published.

The trees are worked through in time-forward order.  Each node has a label, by level and
place, higher than its children's.  A priority queue ordered by label delivers the digests of
finished nodes to their parents, so a parent finds all of them together when its turn comes;
the same order backwards delivers each parent's proof to its children.  A queue of that kind
outgrows memory, so only the part for a block of 4096 successive leaves is held by a task; what
leaves a block goes through a table, grouped by the next block's label.
"""

from __future__ import annotations

from hashlib import sha256
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorfeed.llm.ordering import in_order
from sensorfeed.workspace import written

FAN_BITS = 3  # eight children
BLOCK_LEVELS = 4
BLOCK_BITS = FAN_BITS * BLOCK_LEVELS

PROOF = "array<struct<place: int, others: string>>"
_PROOF_TYPE = pa.list_(pa.struct([("place", pa.int32()), ("others", pa.string())]))
_LEVEL = 1 << 40


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's values as lowercase hex.

    A value is written as text after its length in UTF-8 bytes and a colon, a null as ``-``, so no two rows read alike.
    """
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.when(v.isNull(), "-").otherwise(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v)) for v in values]
    return F.sha2(F.concat(*parts), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with ``proof``: the manifest's own root if, and only if, the row is unchanged."""
    def parent(digest: Column, step: Column) -> Column:
        left = step["place"] * 64
        return F.sha2(F.concat(F.substr(step["others"], F.lit(1), left), digest, F.substr(step["others"], left + 1)), 256)

    return F.aggregate(proof, leaf, parent)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests in a proof, from the leaf's level up and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: step["others"]), ""), 256)


def _height(nodes: int) -> int:
    """How many levels lie above ``nodes`` leaves."""
    return -(-(nodes - 1).bit_length() // FAN_BITS)


def _climb(digests: list[str], levels: int) -> tuple[str, dict[int, list[str]]]:
    """The digest ``levels`` above a block's nodes, and the children of every node on the way, by label."""
    children: dict[int, list[str]] = {}
    if not levels:
        return digests[0], children
    queue = [(_LEVEL + (i >> FAN_BITS), i, digest) for i, digest in enumerate(digests)]
    while True:
        label = queue[0][0]
        run = []
        while queue and queue[0][0] == label:
            run.append(heappop(queue)[2])
        children[label] = run
        digest = sha256("".join(run).encode()).hexdigest()
        level, place = divmod(label, _LEVEL)
        if level == levels:
            return digest, children
        heappush(queue, ((level + 1) * _LEVEL + (place >> FAN_BITS), place, digest))


def _block_tops(key: tuple, block: pa.Table) -> pa.Table:
    """One node for a block: what its nodes become after ``BLOCK_LEVELS`` levels, or sooner if the tree ends."""
    nodes = block.column("n")[0].as_py()
    ordered = block.sort_by("node").column("digest").to_pylist()
    top, _ = _climb(ordered, min(BLOCK_LEVELS, _height(nodes)))
    return pa.table({"tree": [key[0].as_py()], "node": [key[1].as_py()], "n": [-(-nodes >> BLOCK_BITS)], "digest": [top]})


def _proofs(block: pa.Table, above: pa.Table) -> pa.Table:
    """The nodes of a block with their proofs, given that of the node they lead to."""
    block = block.sort_by("node")
    levels = min(BLOCK_LEVELS, _height(block.column("n")[0].as_py()))
    _, children = _climb(block.column("digest").to_pylist(), levels)
    top = [(step["place"], step["others"]) for step in above.column("proof")[0].as_py()]
    proofs = {levels * _LEVEL: top}
    for label in reversed(children):
        parent, run = proofs.pop(label), children[label]
        level, place = divmod(label, _LEVEL)
        for k in range(len(run)):
            others = "".join(run[:k] + run[k + 1:])
            proofs[(level - 1) * _LEVEL + (place << FAN_BITS) + k] = [(k, others), *parent]
    steps = [proofs[i] for i in range(len(block))]
    flat = [step for proof in steps for step in proof]
    fields = [pa.array([s[i] for s in flat], kind) for i, kind in enumerate((pa.int32(), pa.string()))]
    ends = pa.array(np.cumsum([0, *map(len, steps)], dtype=np.int32))
    out = block.drop_columns(["digest", "n", "block"])
    for name in ("subroot", "root"):
        out = out.append_column(name, pa.array(above.column(name).to_pylist() * len(block), pa.string()))
    column = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(fields, ["place", "others"]))
    return out.append_column("proof", column)


def _upwards(nodes: DataFrame, most: int) -> list[DataFrame]:
    """``nodes`` and the tops of their blocks, of those blocks' blocks and so on, up to one node for each tree."""
    tables = [nodes]
    while most > 1:
        blocks = tables[-1].select("tree", F.shiftright("node", BLOCK_BITS).alias("block"), "node", "n", "digest")
        tops = blocks.groupBy("tree", "block").applyInArrow(_block_tops, "tree long, node long, n long, digest string")
        tables.append(written(tops, "manifest-nodes"))
        most = -(-most >> BLOCK_BITS)
    return tables


def _downwards(tables: list[DataFrame], known: DataFrame) -> DataFrame:
    """The lowest of ``tables`` with ``subroot``, ``root`` and ``proof``, from those ``known`` for each tree's root."""
    for nodes in reversed(tables[:-1]):
        blocks = nodes.withColumn("block", F.shiftright("node", BLOCK_BITS)).groupBy("tree", "block")
        above = known.select("tree", F.col("node").alias("block"), "subroot", "root", "proof").groupBy("tree", "block")
        fields = [f for f in nodes.schema if f.name not in ("n", "digest")]
        added = T.StructType.fromDDL(f"subroot string, root string, proof {PROOF}").fields
        known = blocks.cogroup(above).applyInArrow(_proofs, T.StructType(fields + added))
    return known


def merkle_manifest(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot`` (their group's root), ``root`` (the table's) and ``proof``.

    ``leaf`` holds each row's digest, as by :func:`row_digest`.  Leaves go by ``order`` within their ``group``, those with
    equal ones by their digest; groups go by their bytes.  Nulls come first in both, and rows with a null group are a
    group.  Equal rows are leaves of their own.  A proof lists, from the leaf up, the digests that share its node's run
    as one text (``others``) and how many of them come before it (``place``).  All columns of ``rows`` pass through two
    shuffles, so leave long ones out; existing columns with the new ones' names are replaced.
    """
    rows = rows.drop("subroot", "root", "proof")
    packed = written(rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")), "manifest-leaves")
    row = F.col("row")
    leaves = in_order(packed, [row[group], row[order], row[leaf]], "manifest-order")
    trees = leaves.groupBy(row[group].alias("name")).agg(F.min("place").alias("tree"), F.count(F.lit(1)).alias("n"))
    trees = written(trees, "manifest-trees")
    most, groups = trees.agg(F.max("n"), F.count(F.lit(1))).first()
    if not groups:
        return packed.select("row.*", *[F.lit(None).cast(kind).alias(name) for name, kind in
                                        (("subroot", "string"), ("root", "string"), ("proof", PROOF))])
    nodes = leaves.join(trees, row[group].eqNullSafe(F.col("name"))).select(
        "tree", (F.col("place") - F.col("tree")).alias("node"), "n", row[leaf].alias("digest"), "row")
    below = _upwards(nodes, most)

    # the groups' roots are the leaves of the last tree; each group's tree is named by its first leaf's place
    roots = in_order(below[-1].select("tree", "digest"), [F.col("tree")], "manifest-roots")
    roots = roots.select(F.lit(0).cast("long").alias("tree"), F.col("place").alias("node"), F.lit(groups).alias("n"), "digest",
                         F.struct("tree", "digest").alias("of"))
    above = _upwards(roots, groups)
    top = above[-1].select("tree", "node", F.lit("").alias("subroot"), F.col("digest").alias("root"),
                           F.array().cast(PROOF).alias("proof"), *(["of"] if groups == 1 else []))
    known = _downwards(above, top).select(F.col("of.tree").alias("tree"), F.lit(0).cast("long").alias("node"),
                                          F.col("of.digest").alias("subroot"), "root", "proof")
    if most == 1:
        return nodes.join(known, "tree").select("row.*", "subroot", "root", "proof")
    return _downwards(below, known).select("row.*", "subroot", "root", "proof")
