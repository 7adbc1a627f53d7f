"""Exact top-k inner products with a bit-sliced index.

Vectors are turned into whole numbers. The index stores them by attribute and
binary digit: one bitmap over the rows of a block for each digit. A query's
score for all rows at once is the sum of its attributes' bitmaps, shifted by the
digits of the query's own value and added with bitwise logic, 64 rows a word.
Sums of a few attributes recur in all queries, so a block works them out once.

The lowest digits are left out of the sums, which leaves every score in a known
interval. From the most significant digit down, rows that may be among the best
k are kept; these few boundary rows are then scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlens.llm.exchange import stored

#: Rows of one index block, queries scored together, and low binary digits that the sums leave out.
BLOCK_ROWS, QUERY_ROWS, LEFT_OUT = 16384, 1024, 3
#: Attributes that make a group. The sums of all subsets of a group are worked out once for a block, not for each query.
TOGETHER = 4


def to_slices(values: np.ndarray, digits: int) -> np.ndarray:
    """Bitmaps of non-negative whole numbers (rows x attributes), as digits x attributes x 64-bit words."""
    rows, attributes = values.shape
    padded = np.zeros((attributes, -(-rows // 64) * 64), np.int64)
    padded[:, :rows] = values.T
    bits = np.stack([(padded >> d & 1).astype(np.uint8) for d in range(digits)])
    return np.packbits(bits, axis=-1, bitorder="little").view(np.uint64)


def add_slices(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sums of two stacks of sliced numbers (digits x numbers x words), one digit longer."""
    out = np.empty((len(a) + 1, *a.shape[1:]), np.uint64)
    carry = np.zeros_like(a[0])
    for d, (x, y) in enumerate(zip(a, b)):
        half = x ^ y
        np.bitwise_xor(half, carry, out=out[d])
        carry = x & y | half & carry
    out[-1] = carry
    return out


def sum_slices(numbers: np.ndarray, doubling: bool = False) -> np.ndarray:
    """Sum of the sliced numbers along the second axis, by halves. If ``doubling``, each counts twice as much as the one before."""
    while numbers.shape[1] > 1:
        if numbers.shape[1] % 2:
            numbers = np.concatenate([numbers, np.zeros_like(numbers[:, :1])], axis=1)
        low, high = np.split(numbers, 2, axis=1)
        if doubling:
            shift = np.zeros((low.shape[1], *low.shape[1:]), np.uint64)
            low, high = np.concatenate([low, shift]), np.concatenate([shift, high])
        numbers = add_slices(low, high)
    return numbers[:, 0]


def subset_sums(slices: np.ndarray) -> np.ndarray:
    """Sums of all subsets of each group of attributes, as digits x groups x subsets x words."""
    digits, attributes, words = slices.shape
    count = max(1, -(-attributes // TOGETHER))
    groups = np.zeros((digits, count * TOGETHER, words), np.uint64)
    groups[:, :attributes] = slices
    groups = groups.reshape(digits, count, TOGETHER, words).swapaxes(1, 2)
    chosen = np.arange(1 << TOGETHER)[:, None] >> np.arange(TOGETHER) & 1
    return np.stack([sum_slices(groups * subset.astype(np.uint64)[:, None, None]) for subset in chosen], axis=2)


def weighted_sum(sums: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sliced sum of the attributes times whole ``weights``, plus a constant that keeps it from being negative.

    Each binary digit of the weights picks one subset of every group of attributes.
    """
    digits, groups = int(np.abs(weights).max(initial=0)).bit_length(), np.arange(sums.shape[1])
    grouped = np.zeros((len(groups) * TOGETHER, 1), np.int64)
    grouped[:len(weights), 0] = weights
    bits = (grouped >> np.arange(digits + 1) & 1).reshape(-1, TOGETHER, digits + 1)
    subsets = (bits << np.arange(TOGETHER)[:, None]).sum(axis=1)
    parts = sum_slices(sums[:, groups[:, None], subsets])
    # The highest digit is the sign's and counts negative, so its part is taken from the most that it can be.
    plus, minus = sum_slices(parts[:, :-1], doubling=True) if digits else parts[:, 0], parts[:, -1]
    both = np.zeros((2, max(len(plus), digits + len(minus)), sums.shape[-1]), np.uint64)
    both[0, :len(plus)], both[1, digits:digits + len(minus)] = plus, minus
    return add_slices(both[0], ~both[1])


def at_least_top(score: np.ndarray, k: int, allowed: np.ndarray) -> tuple[np.ndarray, int]:
    """Rows that are surely among the ``k`` largest sliced scores or tie with the last of them, and that last score."""
    best, level, need = np.zeros_like(allowed), allowed.copy(), min(k, int(np.bitwise_count(allowed).sum()))
    threshold = 0
    for d in range(len(score) - 1, -1, -1):
        ones = level & score[d]
        count = int(np.bitwise_count(ones).sum())
        if count >= need and need:
            level, threshold = ones, threshold | 1 << d
        else:
            best, level, need = best | ones, level & ~score[d], need - count
    return best | level, threshold


def candidates(sums: np.ndarray, query: np.ndarray, k: int, present: np.ndarray) -> np.ndarray:
    """Row numbers that can be among the ``k`` best for ``query``, ties included.

    ``sums`` are the ``subset_sums`` of the attributes without their ``LEFT_OUT`` lowest digits.
    """
    score = weighted_sum(sums, query)
    _, threshold = at_least_top(score, k, present)
    # Left-out digits shift a score by less than 2**LEFT_OUT - 1 for each unit of the query, to either side.
    spread = -(-int(np.abs(query).sum()) * ((1 << LEFT_OUT) - 1) >> LEFT_OUT) + 1
    lowest = max(0, threshold - spread)
    equal, more = present.copy(), np.zeros_like(present)
    for d in range(len(score) - 1, -1, -1):
        if lowest >> d & 1:
            equal &= score[d]
        else:
            more |= equal & score[d]
            equal &= ~score[d]
    return np.flatnonzero(np.unpackbits((equal | more).view(np.uint8), bitorder="little"))


def top_in_block(ids: np.ndarray, values: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple]:
    """For each query the best ``k`` rows of a block, as (query id, row ids, scores)."""
    bound = int(max(np.abs(values).max(initial=0), 1))
    sums = subset_sums(to_slices(values + bound >> LEFT_OUT, (2 * bound >> LEFT_OUT).bit_length() or 1))
    present = to_slices(np.ones((len(ids), 1), np.int64), 1)[0, 0]
    for query_id, query in zip(query_ids, queries):
        rows = candidates(sums, query, k + 1, present)  # one more, as the query itself may be there
        rows = rows[ids[rows] != query_id]
        scores = values[rows] @ query
        best = np.lexsort((ids[rows], -scores))[:k]
        yield query_id, ids[rows[best]], scores[best]


def nearest_by_product(vectors: DataFrame, every: int = 50, k: int = 5, scale: int = 256, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` largest inner products with other rows for every row whose id is divisible by ``every``.

    Components become ``floor(scale * x)``. Returns query_id, rank, vec_id and score; ties go to the smaller id.
    Vectors that are null, or hold a null, infinite or not-a-number component, take no part, nor do null ids. All
    other vectors are compared on the components they share; missing ones count as zero.
    """
    x = F.col("x").cast("double")
    good = F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & ~F.coalesce(F.exists(
        vector_col, lambda v: v.isNull() | F.isnan(v.cast("double")) | (F.abs(v.cast("double")) == float("inf"))), F.lit(True))
    whole = F.transform(F.col(vector_col), lambda v: F.floor(v.cast("double") * scale).cast("long"))
    rows = stored(vectors.where(good).select(F.col(id_col).cast("long").alias("vec_id"), whole.alias("v")), "whole-vectors")
    count, width = rows.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    blocks, query_blocks = 1 + count // BLOCK_ROWS, 1 + count // every // QUERY_ROWS
    packed = "part long, ids array<long>, v array<array<long>>"
    gathered = lambda df, n, salt: df.groupBy(F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).alias("part")).agg(
        F.collect_list("vec_id").alias("ids"), F.collect_list("v").alias("v"))
    index = gathered(rows, blocks, 1)
    queries = gathered(rows.where(F.col("vec_id") % every == 0), query_blocks, 2)
    asked = (queries.select("ids", "v").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    asked = asked.select(F.col("part").cast("long").alias("part"), F.col("ids").alias("query_ids"), F.col("v").alias("queries"))
    # Spark holds all pairs of one left row at once. Queries stand left, so each meets one large block, not a block all its queries.
    pairs = asked.join(index.hint("merge"), "part")

    def matrix(vectors: pa.ListScalar) -> np.ndarray:
        lists = vectors.values
        size = np.diff(lists.offsets.to_numpy())
        out = np.zeros((len(lists), width or 0), np.int64)
        out[np.arange(width or 0) < size[:, None]] = lists.flatten().to_numpy()
        return out

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                found = [(q, v, s) for q, best, scores in top_in_block(
                    row["ids"].values.to_numpy(), matrix(row["v"]), row["query_ids"].values.to_numpy(), matrix(row["queries"]), k)
                    for v, s in zip(best, scores)]
                columns = zip(*found) if found else [()] * 3
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_by_product_job(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector."""
    return nearest_by_product(spark.read.parquet(f"{root}/embeddings.parquet"))
