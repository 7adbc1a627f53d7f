"""Merkle manifest of a dataset: one digest that stands for every row, with proofs and versions for single rows.

Every row is a leaf. The leaves of a source, by id, form a tree in which each
node digests up to three nodes below it; the roots of all sources, by name, form
the tree above. The tree is cut into aligned blocks of ``LEVELS`` levels. A task
works out one block; the blocks' roots are the leaves of the next, far smaller
table, until one node is left.

A changed leaf makes a new version of the tree. It copies only the leaf's
ancestors and shares all other nodes: those in its block are at hand there, and
those above come to the block as the digests beside its way to the root. So all
versions are made in parallel, however many meet in the upper nodes.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.exchange import stored
from orderlens.operators.ordering import dense_numbers, number_within

#: Nodes that one node digests, and levels and leaves of a block.
FAN_OUT, LEVELS = 3, 6
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Nodes of one level: their tree, place from 0, how many the tree has on this level, and digest.
NODES = "tree long, position long, total long, digest string"
#: A node's way to the root: on each level the digests to its left and to its right in the same run.
WAYS = "tree long, position long, digest string, left array<string>, right array<string>, subroot string, root string"
PROOFS = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean, copied array<string>"
TEXTS = pa.list_(pa.string())


def leaf_digest(fields: list[Column]) -> Column:
    """Digest of a row: each field as its length in bytes, ``:`` and its text, or ``-`` if null."""
    shown = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-")) for f in shown]).cast("binary"), 256)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def block_levels(nodes: list[str], total: int, most: int) -> list[list[str]]:
    """A block's nodes level by level, up to its root ``most`` levels above or that of the tree, which has ``total`` nodes beside them."""
    levels = [nodes]
    while total > 1 and len(levels) <= most:
        levels.append([digest("".join(nodes[i:i + FAN_OUT])) for i in range(0, len(nodes), FAN_OUT)])
        nodes, total = levels[-1], -(-total // FAN_OUT)
    return levels


def sides(levels: list[list[str]], i: int) -> tuple[list[str], list[str]]:
    """Digests to the left and to the right of leaf ``i`` and of its ancestors below the block's root."""
    left, right = [], []
    for nodes in levels[:-1]:
        start = i - i % FAN_OUT
        left.append("".join(nodes[start:i]))
        right.append("".join(nodes[i + 1:start + FAN_OUT]))
        i //= FAN_OUT
    return left, right


def opened(table: pa.Table, most: int) -> tuple[dict, list[list[str]]]:
    """A block's columns by position, and its levels."""
    rows = table.sort_by("position").to_pydict()
    return rows, block_levels(rows["digest"], rows["total"][0], most)


def block_root(table: pa.Table, most: int) -> pa.Table:
    (rows, levels), width = opened(table, most), FAN_OUT ** most
    return pa.table({"tree": rows["tree"][:1], "position": [rows["position"][0] // width], "total": [-(-rows["total"][0] // width)], "digest": levels[-1]})


def block_ways(table: pa.Table, above: pa.Table, most: int) -> pa.Table:
    """Ways to the root for a block's leaves, given the way of the block's root."""
    (rows, levels), up = opened(table, most), above.to_pylist()[0]
    ways = [sides(levels, i) for i in range(table.num_rows)]
    return pa.table({"tree": rows["tree"], "position": rows["position"], "digest": rows["digest"], "left": pa.array([a + up["left"] for a, _ in ways], TEXTS),
                     "right": pa.array([b + up["right"] for _, b in ways], TEXTS), "subroot": pa.array([up["subroot"]] * len(ways), pa.string()), "root": [up["root"]] * len(ways)})


def block_proofs(table: pa.Table, above: pa.Table, most: int) -> pa.Table:
    """Proofs of a block's rows and, for changed ones, the ancestors that their version copies."""
    (rows, levels), up = opened(table, most), above.to_pylist()[0]
    proofs, folded, copied = [], [], []
    for i, (leaf, received) in enumerate(zip(rows["digest"], rows["received"])):
        left, right = sides(levels, i)
        way = list(zip(left + up["left"], right + up["right"]))
        proofs.append(digest("".join(a + b for a, b in way)))
        version = [received]
        for a, b in way:
            version.append(digest(a + version[-1] + b))
        folded.append(version[-1])
        copied.append(version if received != leaf else None)
    return pa.table({"doc_id": pa.array(rows["doc_id"], pa.int64()), "leaf": rows["digest"], "subroot": [up["subroot"]] * len(proofs), "root": [up["root"]] * len(proofs),
                     "proof_sha256": proofs, "folded_root": folded, "verified": [x == up["root"] for x in folded], "copied": pa.array(copied, TEXTS)})


def with_tops(nodes: DataFrame, beyond: Callable, read: Callable, schema: str, most: int) -> DataFrame:
    """What ``read`` makes of each block of ``nodes`` and the way to the root of the block's own root.

    ``beyond`` gives the ways of the nodes that are left when every tree has come down to one.
    """
    block = [F.col("tree"), F.expr(f"position div {FAN_OUT ** most}")]
    roots = stored(nodes.select("tree", "position", "total", "digest").groupBy(*block).applyInArrow(lambda table: block_root(table, most), NODES), "tree-nodes")
    several = roots.agg(F.max("total")).first()[0] or 0
    above = with_tops(roots, beyond, block_ways, WAYS, most) if several > 1 else beyond(roots)
    return nodes.groupBy(*block).cogroup(above.groupBy("tree", "position")).applyInArrow(lambda table, up: read(table, up, most), schema)


def at_root(nodes: DataFrame) -> DataFrame:
    none = F.array().cast("array<string>")
    return nodes.select("tree", "position", "digest", none.alias("left"), none.alias("right"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))


def over_sources(subroots: DataFrame, most: int) -> DataFrame:
    """Ways of the sources' roots through the tree above them."""
    count = subroots.count()
    nodes = subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"), F.lit(count).cast("long").alias("total"), "digest")
    ways = with_tops(nodes, at_root, block_ways, WAYS, most)
    return ways.select(F.col("position").alias("tree"), F.lit(0).cast("long").alias("position"), "digest", "left", "right", F.col("digest").alias("subroot"), "root")


def prove_documents(docs: DataFrame, received_col: str | None = None, fields: tuple[str, ...] = FIELDS, id_col: str = "doc_id",
                    source_col: str = "source", text_col: str = "text", levels: int = LEVELS) -> DataFrame:
    """Manifest of ``docs`` with a proof for each row, and whether the text received for it still matches.

    Returns for each row doc_id, its leaf, the roots of its source and of the whole dataset, and the digest of its proof:
    all nodes beside its way to the root. ``folded_root`` is the root of the version that holds the text in
    ``received_col`` (by default the row's own) and ``copied`` the nodes that this version does not share, from the leaf
    up; it is null for an unchanged row. Null sources and ids come first, and rows of one id are ordered by their leaves.
    An empty table has no rows and no root. ``levels`` sets the size of the blocks, not the tree.
    """
    given, names = [F.col(f) for f in fields], list(fields)
    received = [F.col(received_col) if received_col and f == text_col else F.col(f) for f in names]
    leaves = stored(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                                leaf_digest(given).alias("digest"), leaf_digest(received).alias("received")), "leaves")
    sources = stored(dense_numbers(leaves.groupBy("source").agg(F.count(F.lit(1)).alias("total")), ["source"], -1, "tree"), "sources")
    known = leaves.join(sources.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")))
    nodes = number_within(known.select("tree", "total", "doc_id", "digest", "received"), "tree", ["doc_id", "digest", "received"], "position")
    nodes = stored(nodes.withColumn("position", F.col("position") - 1), "placed-leaves")
    return with_tops(nodes, lambda subroots: over_sources(subroots, levels), block_proofs, PROOFS, levels)
