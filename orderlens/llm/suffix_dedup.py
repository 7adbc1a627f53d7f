"""De-duplication with a sparse suffix array.

A full suffix array of a corpus has an entry for every word. Here only suffixes
at minimisers are kept: of every 18 consecutive places, the one whose next 8
words have the smallest hash. The choice depends on content alone, so two equal
passages keep the same suffixes. Suffixes are sorted by the hashes of their next
three groups of 8 words; key ranges hold consecutive parts of that order, and
neighbours that agree in all groups mark a repeated passage. The match is then
extended to the left and right as far as whole windows agree.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.repeats import Anchors, remove_repeats
from orderlens.llm.words import Words, mix

GROUP, GROUPS, SPREAD = 8, 3, 18


def minimiser_anchors(window: int) -> Anchors:
    """Anchors for equal passages of ``window`` words."""
    size = GROUP * GROUPS
    if window < size + SPREAD - 1:
        raise ValueError(f"a window needs at least {size + SPREAD - 1} words")

    def mark(words: Words) -> tuple[np.ndarray, np.ndarray]:
        groups = words.windows(GROUP)
        start = np.flatnonzero(words.fits(size + SPREAD - 1))
        if not len(start):
            return start, np.zeros((0, GROUPS), np.uint64)
        best, at = groups[start], start.copy()
        for step in range(1, SPREAD):
            other = groups[start + step]
            less = other < best
            best = np.where(less, other, best)
            at[less] = start[less] + step
        at = np.unique(at)
        return at, np.column_stack([mix(groups[at + GROUP * i]) for i in range(GROUPS)])  # minimisers are small; spread them

    def repeated(parts: np.ndarray) -> np.ndarray:
        order = np.lexsort(parts.T[::-1])
        same = (parts[order[1:]] == parts[order[:-1]]).all(axis=1)
        out = np.zeros(len(parts), bool)
        out[order[1:][same]] = True
        out[order[:-1][same]] = True
        return out

    return Anchors(size, GROUPS, mark, repeated)


def dedup_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove passages of ``window`` or more words that a document with a smaller id also has.

    Returns doc_id, n_words, n_removed, text (what is left, with its own white space) and passages (removed word
    ranges), one row for each input row. A null text counts as empty. Rows that share an id do not remove each
    other's words; a null id counts as larger than any other.
    """
    return remove_repeats(docs, window, minimiser_anchors(window), id_col, text_col, keep_space=True)


def suffix_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 or more words that an earlier document already has, and a digest of the text without them."""
    kept = dedup_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", "passages", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
