"""Substring de-duplication with difference-cover anchors.

Only windows of 7 words that start at places 0, 1 and 3 modulo 7 are listed.
These residues form a difference cover: for any two places there is a shift of
less than 7 that brings both onto listed ones. Two equal passages of 13 words
therefore share a listed window at the same distance from their starts,
wherever they stand, while three places in seven are listed instead of all.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.repeats import Anchors, remove_repeats
from orderlens.llm.words import Words

PERIOD, COVER = 7, (0, 1, 3)


def cover_anchors(window: int) -> Anchors:
    """Anchors for equal passages of ``window`` words, which must be more than the period."""
    size = window - PERIOD + 1
    if size < 1:
        raise ValueError(f"a window needs at least {PERIOD} words")
    listed = np.isin(np.arange(PERIOD), COVER)

    def mark(words: Words) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(words.fits(size) & listed[words.place() % PERIOD])
        return at, words.windows(size)[at, None]

    def repeated(parts: np.ndarray) -> np.ndarray:
        _, group, counts = np.unique(parts[:, 0], return_inverse=True, return_counts=True)
        return counts[group] > 1

    return Anchors(size, 1, mark, repeated)


def dedup_substrings(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word under a window of ``window`` words that also starts in a document with a smaller id.

    Returns doc_id, n_words, n_removed, text (the kept words joined by one space) and passages (removed word
    ranges), one row for each input row. A null text counts as empty and keeps no words. Rows that share an id do not
    remove each other's words; a null id counts as larger than any other.
    """
    return remove_repeats(docs, window, cover_anchors(window), id_col, text_col)


def substring_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once passages of 13 words that an earlier one has are removed."""
    kept = dedup_substrings(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
