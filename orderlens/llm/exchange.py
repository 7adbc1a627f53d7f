"""Questions that blocks of documents put to the whole corpus about 64-bit keys.

A corpus has too many words or windows to shuffle a row for each. Documents are
therefore dealt into small blocks by a hash of their id; a block lists its
distinct keys once, packed as binary columns and split by key range. All lists
of one range meet in one group, which answers every block about its own keys.
A key that a third of all documents hold costs one entry for each block, not
one for each document, and no group depends on how often a key occurs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import new_run_dir

PACKED = "range int, block long, keys binary, facts binary"
ANSWERS = "block long, keys binary, facts binary"
BLOCK_DOCS, BLOCK_BYTES = 64, 400_000
#: Bytes of text whose keys make one range.
LEAST_RANGES, RANGE_BYTES = 64, 32_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the cluster's shared folder and continue from the copy."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hashed_sample(rows: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows of (doc_id, text), those with the smallest hashes. Only hashes are sorted, not texts."""
    rows = rows.withColumn("taken", F.xxhash64("doc_id", "text", F.lit(5)))
    last = rows.select("taken").orderBy("taken").limit(most).agg(F.max("taken")).first()[0]
    return rows.where(F.col("taken") <= F.lit(last)).drop("taken").limit(most)


def in_blocks(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, int]:
    """``block``, ``doc_id`` and ``text`` of every document, in blocks of about ``BLOCK_DOCS`` documents
    or ``BLOCK_BYTES`` bytes, whichever is less, and the number of key ranges for a text of this size.
    Null texts become empty."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    count, size = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = 1 + max(count // BLOCK_DOCS, size // BLOCK_BYTES)
    blocked = rows.select(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"), "doc_id", "text")
    return blocked, max(LEAST_RANGES, size // RANGE_BYTES)


def pack(block: int, keys: np.ndarray, ranges: int, facts: np.ndarray | None = None) -> pa.Table:
    """Rows of ``PACKED`` for the distinct keys of a block; ``facts`` holds one or more 64-bit values for each key."""
    order = np.argsort(keys)
    keys = keys[order]
    facts = np.zeros((len(keys), 0), np.int64) if facts is None else facts.reshape(len(keys), facts.size // max(len(keys), 1))[order]
    width = (2 ** 64 - 1) // ranges + 1
    ends = np.searchsorted(keys, np.array([i * width for i in range(1, ranges)], np.uint64)).tolist()
    cuts = [(i, a, b) for i, (a, b) in enumerate(zip([0, *ends], [*ends, len(keys)])) if b > a]
    return pa.table({
        "range": pa.array([i for i, _, _ in cuts], pa.int32()),
        "block": pa.array([block] * len(cuts), pa.int64()),
        "keys": pa.array([keys[a:b].tobytes() for _, a, b in cuts], pa.binary()),
        "facts": pa.array([facts[a:b].tobytes() for _, a, b in cuts], pa.binary()),
    })


def unpack(table: pa.Table, facts: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, facts (a column for each of ``facts``) and the row each key came in."""
    raw = table.column("keys").to_pylist()
    keys = np.frombuffer(b"".join(raw), np.uint64)
    values = np.frombuffer(b"".join(table.column("facts").to_pylist()) if facts else b"", np.int64).reshape(len(keys), facts)
    return keys, values, np.repeat(np.arange(len(raw)), [len(x) // 8 for x in raw])


def answered(questions: DataFrame, answer: Callable, facts: int) -> DataFrame:
    """Rows of ``ANSWERS``. ``answer(keys, facts)`` gets the keys of one range from all blocks and returns
    which entries to answer, the keys and the facts to answer them with."""

    def group(table: pa.Table) -> pa.Table:
        keys, values, row = unpack(table, facts)
        chosen, out_keys, out_facts = answer(keys, values)
        ends = np.searchsorted(row[chosen], np.arange(1, table.num_rows + 1)).tolist()
        blocks = table.column("block").to_pylist()
        cuts = [(i, a, b) for i, (a, b) in enumerate(zip([0, *ends], ends)) if b > a]
        return pa.table({
            "block": pa.array([blocks[i] for i, _, _ in cuts], pa.int64()),
            "keys": pa.array([out_keys[a:b].tobytes() for _, a, b in cuts], pa.binary()),
            "facts": pa.array([out_facts[a:b].tobytes() for _, a, b in cuts], pa.binary()),
        })

    return questions.groupBy("range").applyInArrow(group, ANSWERS)
