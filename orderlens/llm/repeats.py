"""Remove passages that an earlier document already has.

A window is a fixed number of consecutive words of one document. A word goes if
a window over it also starts in a document with a smaller id. Comparing every
window of a corpus is costly, so an anchor method first marks a few positions
whose words occur elsewhere; only windows over such an anchor are then compared
in full, which extends every match to both sides as far as it reaches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlens.llm.exchange import PACKED, answered, in_blocks, pack, unpack
from orderlens.llm.words import Words, mix, utf8

RESULT = "doc_id long, n_words long, n_removed long, text string, passages array<struct<start: long, end: long>>"
NO_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Anchors:
    """``mark(words)`` returns the anchors' word numbers and their parts: 64-bit hashes, in text order, of the
    ``size`` words from there on. ``repeated(parts)`` gets all anchors of one range and tells which occur twice."""

    size: int
    parts: int
    mark: Callable[[Words], tuple[np.ndarray, np.ndarray]]
    repeated: Callable[[np.ndarray], np.ndarray]


def _whole(parts: np.ndarray) -> np.ndarray:
    """One key for all parts of an anchor."""
    key = parts[:, 0]
    for i in range(1, parts.shape[1]):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + parts[:, i])
    return key


def _ids(table: pa.Table) -> np.ndarray:
    return table.column("doc_id").fill_null(NO_ID).to_numpy().astype(np.int64)


def _smallest(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the smallest id of each."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return keys[new], ids[new]


def remove_repeats(docs: DataFrame, window: int, anchors: Anchors, id_col: str = "doc_id", text_col: str = "text",
                   keep_space: bool = False) -> DataFrame:
    """One row for each document: its words, how many went, the remaining text and the removed passages as word numbers.

    The remaining words are joined by one space, or stand with their own white space if ``keep_space``.
    """
    blocks, ranges = in_blocks(docs, id_col, text_col)

    def list_anchors(key: tuple, table: pa.Table) -> pa.Table:
        words = Words(*utf8(table.column("text")))
        _, parts = anchors.mark(words)
        _, once = np.unique(_whole(parts), return_index=True)
        parts = parts[once]
        return pack(key[0].as_py(), parts[:, 0], ranges, parts[:, 1:].astype(np.int64))

    def find_repeated(keys: np.ndarray, rest: np.ndarray) -> tuple:
        parts = np.column_stack([keys, rest.astype(np.uint64)])
        chosen = np.flatnonzero(anchors.repeated(parts))
        return chosen, _whole(parts[chosen]), np.zeros((len(chosen), 0), np.int64)

    def list_windows(key: tuple, table: pa.Table, known: pa.Table) -> pa.Table:
        words = Words(*utf8(table.column("text"))) if table.num_rows else Words(*utf8(pa.array([], pa.string())))
        at, parts = anchors.mark(words)
        whole = _whole(parts)
        values, counts = np.unique(whole, return_counts=True)
        shared = np.union1d(values[counts > 1], unpack(known)[0] if known.num_rows else values[:0])
        seen = np.zeros(len(words) + 1, np.int64)
        seen[at[np.isin(whole, shared)] + 1] = 1
        seen = np.cumsum(seen)
        start = np.flatnonzero(words.fits(window))
        start = start[seen[start + window - anchors.size + 1] > seen[start]]
        keys, ids = _smallest(words.windows(window)[start], _ids(table)[words.text[start]] if len(start) else np.zeros(0, np.int64))
        return pack(key[0].as_py(), keys, ranges, ids)

    def find_earlier(keys: np.ndarray, ids: np.ndarray) -> tuple:
        values, group = np.unique(keys, return_inverse=True)
        least = np.full(len(values), NO_ID)
        np.minimum.at(least, group, ids[:, 0])
        chosen = np.flatnonzero(least[group] < ids[:, 0])
        return chosen, keys[chosen], least[group[chosen]]

    def cut(key: tuple, table: pa.Table, known: pa.Table) -> pa.Table:
        data, offsets = utf8(table.column("text"))
        words, ids = Words(data, offsets), _ids(table)
        start = np.flatnonzero(words.fits(window))
        keys, own = words.windows(window)[start], ids[words.text[start]]
        asked, facts, _ = unpack(known, 1) if known.num_rows else (keys[:0], own[:0].reshape(0, 1), None)
        values, least = _smallest(np.concatenate([keys, asked]), np.concatenate([own, facts[:, 0]]))
        start = start[least[np.searchsorted(values, keys)] < own]
        edge = np.zeros(len(words) + 1, np.int64)
        np.add.at(edge, start, 1)
        np.add.at(edge, start + window, -1)
        gone = np.cumsum(edge[:-1]) > 0
        raw, texts, passages = data.tobytes(), [], []
        for i in range(table.num_rows):
            a, b = words.first[i], words.first[i + 1]
            text, mask = raw[offsets[i]:offsets[i + 1]], gone[a:b]
            if mask.any():
                turns = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
                passages.append([{"start": int(s), "end": int(e)} for s, e in turns.reshape(-1, 2)])
                if keep_space:
                    begin = np.append(words.begin[a:b], offsets[i + 1]) - offsets[i]
                    kept = np.concatenate([[0], begin[turns], [len(text)]]).reshape(-1, 2).tolist()
                    text = b"".join(text[s:e] for s, e in kept)
                else:
                    text = b" ".join(compress(text.split(), (~mask).tolist()))
            else:
                passages.append([])
                text = text if keep_space else b" ".join(text.split())
            texts.append(text.decode())
        return pa.table({
            "doc_id": table.column("doc_id"), "n_words": np.diff(words.first),
            "n_removed": np.add.reduceat(np.append(gone, 0).astype(np.int64), words.first[:-1]) * (np.diff(words.first) > 0),
            "text": pa.array(texts, pa.string()),
            "passages": pa.array(passages, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        })

    grouped = blocks.groupBy("block")
    shared = answered(grouped.applyInArrow(list_anchors, PACKED), find_repeated, anchors.parts - 1)
    windows = grouped.cogroup(shared.groupBy("block")).applyInArrow(list_windows, PACKED)
    earlier = answered(windows, find_earlier, 1)
    return grouped.cogroup(earlier.groupBy("block")).applyInArrow(cut, RESULT)
