"""Subword ids of many texts at once.

Ids are those of a byte-pair vocabulary with word ends, as the ``tokenizers``
library gives them. That library takes one word after the other, while a large
corpus repeats most of its words. Here texts are cut into letter runs, signs and
digits on their bytes, and every different piece is merged once for each worker,
all new pieces of a length side by side. Words with apostrophes, characters outside
Latin-1 or names of special tokens go to the library as they are.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from orderlens.llm.words import segment_hashes, utf8

NO_RANK = np.int32(2 ** 31 - 1)
SLICE_BYTES = 2_000_000
#: Different pieces a worker remembers from one batch to the next.
MOST_PIECES = 2_000_000
SPACE, LETTER, DIGIT, SIGN, ODD = range(5)


def _classes() -> np.ndarray:
    kinds = np.full(256, ODD, np.uint8)
    for byte in range(128):
        c = chr(byte)
        kinds[byte] = LETTER if c.isalpha() else DIGIT if c.isdigit() else SPACE if byte == 32 or 9 <= byte <= 13 else SIGN
    kinds[ord("'")] = ODD
    kinds[:9] = kinds[14:32] = kinds[127] = ODD
    return kinds


_CLASS = _classes()


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(rest)) for b in range(256)]


def lowered(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes with Latin-1 letters in lower case, and the class of each byte."""
    kind = _CLASS[data]
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    lead = np.flatnonzero(data[:-1] == 0xC3)  # the first byte of À to ÿ
    after = data[lead + 1]
    data[lead + 1] = np.where((after <= 0x9E) & (after != 0x97), after + np.uint8(32), after)
    kind[lead] = kind[lead + 1] = np.where((after == 0x97) | (after == 0xB7), ODD, LETTER)
    return data, kind


class WordEncoder:
    """Encodes texts. ``special``: names of special tokens in a text stand for those tokens."""

    def __init__(self, tokenizer_file: str, special: bool = True):
        from tokenizers import Tokenizer

        with open(tokenizer_file) as file:
            model = json.load(file)["model"]
        self.library = Tokenizer.from_file(tokenizer_file)
        self.library.encode_special_tokens = not special
        vocabulary, symbols = model["vocab"], byte_symbols()
        self.inner = np.array([vocabulary[s] for s in symbols], np.int64)
        self.last = np.array([vocabulary[s + "</w>"] for s in symbols], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocabulary[a] << 20 | vocabulary[b] for a, b in pairs], np.int64)
        merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.merged = np.append(keys[order], 2 ** 62), order.astype(np.int32), merged
        self.special = special
        self._forget()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 20 | right
        at = np.searchsorted(self.keys, key)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.ranks[np.minimum(at, len(self.ranks) - 1)], NO_RANK)

    def merge(self, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces of equal length (a row of bytes each) and how many each has: in every round each piece
        merges its leftmost pair of the lowest rank."""
        count, size = raw.shape
        ids = np.concatenate([self.inner[raw[:, :-1]], self.last[raw[:, -1:]]], axis=1)
        ranks = np.full((count, size), NO_RANK)
        ranks[:, :-1] = self._rank(ids[:, :-1], ids[:, 1:])
        out, sizes = np.zeros((count, size), np.uint32), np.empty(count, np.int64)
        rows, column = np.arange(count), np.arange(size)
        for left in range(size, 0, -1):
            each, at = np.arange(len(rows)), ranks.argmin(axis=1)
            rank = ranks[each, at]
            ended = rank == NO_RANK
            out[rows[ended], :left], sizes[rows[ended]] = ids[ended], left
            if ended.all():
                break
            rows, ids, ranks, at, rank = rows[~ended], ids[~ended], ranks[~ended], at[~ended], rank[~ended]
            each = np.arange(len(rows))
            ids[each, at] = self.merged[rank]
            keep = column[:left - 1] + (column[:left - 1] > at[:, None])
            ids, ranks = np.take_along_axis(ids, keep, 1), np.take_along_axis(ranks, keep, 1)
            after = np.where(at + 1 < left - 1, ids[each, np.minimum(at + 1, left - 2)], -1)
            ranks[each, at] = self._rank(ids[each, at], after)
            inside = np.flatnonzero(at > 0)
            ranks[inside, at[inside] - 1] = self._rank(ids[inside, at[inside] - 1], ids[inside, at[inside]])
        return out, sizes

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row and where each text's begin (one more entry than texts); null has none."""
        data, offsets = utf8(texts)
        ids, counts = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]
        if len(self.known) > MOST_PIECES:
            self._forget()
        a = 0
        while a < len(offsets) - 1:
            b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + SLICE_BYTES, side="right")) - 1)
            part, each = self.encode_bytes(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            ids.append(part)
            counts.append(each)
            a = b
        return np.concatenate(ids), np.cumsum(np.concatenate(counts))

    def encode_bytes(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts between ``offsets``, and how many each has."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        low, kind = lowered(data)
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        filled = kind != SPACE
        word = filled.copy()
        word[1:] &= ~filled[:-1] | edge[1:-1]
        number = np.cumsum(word) - 1
        odd = kind == ODD
        if self.special:
            odd[:-1] |= (data[:-1] == 60) & (data[1:] == 124)  # "<|" opens the name of a special token
        odd = np.bincount(number[odd & filled], minlength=number[-1] + 1)[number] > 0
        odd_bytes, start = odd, word.copy()
        start[1:] |= filled[1:] & ~odd[1:] & ((kind[1:] != kind[:-1]) | (kind[1:] == DIGIT))
        begin = np.flatnonzero(start)
        if not len(begin):
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        stop = np.where(filled, len(data), np.arange(len(data)))
        stop[edge[:-1]] = np.flatnonzero(edge[:-1])
        ends = np.minimum.accumulate(np.append(stop, len(data))[::-1])[::-1][begin + 1]
        ends = np.minimum(ends, np.append(begin[1:], len(data)))
        odd = odd[begin]
        values, first, same = np.unique(segment_hashes(np.where(odd_bytes, data, low), begin, ends),
                                   return_index=True, return_inverse=True)
        ids, before = self._recall(values, same, lambda new: self._learn(values[new], begin[first[new]], ends[first[new]], odd[first[new]], data, low))
        return ids, np.diff(before[np.searchsorted(begin, offsets)])

    def _recall(self, values: np.ndarray, same: np.ndarray, learn: Callable[[np.ndarray], None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces ``values[same]`` in a row and where each piece's begin. ``learn`` gets unknown ``values``."""
        place = np.searchsorted(self.known, values)
        new = np.flatnonzero(self.known[np.minimum(place, len(self.known) - 1)] != values)
        if len(new):
            learn(new)
            place = np.searchsorted(self.known, values)
        at, n = self.at[place][same], self.count[place][same]
        before = np.concatenate([[0], np.cumsum(n)])
        return self.flat[np.repeat(at - before[:-1], n) + np.arange(before[-1])], before

    def _forget(self) -> None:
        """Start with one piece that no text has, so look-ups never meet an empty table."""
        self.known, self.at, self.count = np.full(1, 2 ** 64 - 1, np.uint64), np.zeros(1, np.int64), np.zeros(1, np.int64)
        self.flat = np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, begin: np.ndarray, end: np.ndarray, odd: np.ndarray, data: np.ndarray, low: np.ndarray) -> None:
        """Remember the ids of new pieces."""
        sizes, flat, total = end - begin, [self.flat], len(self.flat)
        at, count = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        for size in np.unique(sizes[~odd]).tolist():
            own = np.flatnonzero((sizes == size) & ~odd)
            out, n = self.merge(low[begin[own][:, None] + np.arange(size)])
            flat.append(out[np.arange(size) < n[:, None]])
            at[own], count[own] = total + np.cumsum(n) - n, n
            total += len(flat[-1])
        raw, own = data.tobytes(), np.flatnonzero(odd)
        words = [raw[begin[i]:end[i]].decode() for i in own]
        for i, encoded in zip(own, self.library.encode_batch(words, add_special_tokens=False) if words else []):
            flat.append(np.array(encoded.ids, np.uint32))
            at[i], count[i] = total, len(encoded.ids)
            total += len(encoded.ids)
        self._remember(keys, at, count, np.concatenate(flat))

    def _remember(self, keys: np.ndarray, at: np.ndarray, count: np.ndarray, flat: np.ndarray) -> None:
        self.flat, keys = flat, np.concatenate([self.known, keys])
        order = np.argsort(keys, kind="stable")
        self.known = keys[order]
        self.at, self.count = np.concatenate([self.at, at])[order], np.concatenate([self.count, count])[order]


@functools.lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str, special: bool = True) -> WordEncoder:
    """The encoder of this process, kept between tasks."""
    return WordEncoder(tokenizer_file, special)
