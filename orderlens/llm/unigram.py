"""Encode texts into the most probable pieces of a SentencePiece vocabulary, and decode them again.

All pieces stand in a double-array trie over their UTF-8 bytes: from state ``s``,
byte ``c`` leads to ``base[s] + c`` if ``check`` there names ``s``. The Viterbi
search finds the cut of a word with the best sum of log scores. Bytes that no
piece covers become byte pieces. The white-space marker stands for a space, and
one is put before every text.

No piece has a marker behind another character, so every word with the spaces
before it is cut alone, once for each worker, all words of a length together.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.subwords import WordEncoder
from orderlens.llm.words import segment_hashes, utf8

MARKER = "▁"
#: How much worse a byte piece is than the worst other piece.
BYTE_COST = 10.0


def double_array(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``base``, ``check`` and, for each state, the number of the key that ends there or -1."""
    children: list[dict[int, int]] = [{}]
    ends = {}
    for number, key in enumerate(keys):
        node = 0
        for byte in key:
            node = children[node].setdefault(byte, len(children))
            if node == len(children):
                children.append({})
        ends[node] = number
    size = 8 * len(children) + 1024
    used, place, free, tried = bytearray(size), [0] * len(children), 256, 1
    used[0] = 1
    for node in sorted(range(len(children)), key=lambda n: -len(children[n])):  # nodes with many children need room
        codes = sorted(children[node])
        if not codes:
            break
        while used[free]:
            free += 1
        at = tried if len(codes) > 1 else free - codes[0]
        while any(used[at + code] for code in codes):
            at += 1
        place[node] = at
        tried = at if len(codes) > 1 else tried
        for code in codes:
            used[at + code] = 1
    base, check, key_of = np.zeros(size + 256, np.int64), np.full(size + 256, -1), np.full(size + 256, -1)
    state = [0] * len(children)
    for node, below in enumerate(children):  # parents come before their children
        base[state[node]], key_of[state[node]] = place[node], ends.get(node, -1)
        for code, child in below.items():
            state[child] = place[node] + code
            check[state[child]] = state[node]
    return base, check, key_of


class PieceEncoder(WordEncoder):
    """Cuts texts into pieces of a SentencePiece model file.

    Unigram models bring log scores. Other models only rank their pieces, which stand for log scores by Zipf's law.
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        numbers = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        keys = [model.id_to_piece(i).replace(MARKER, " ").encode() for i in numbers]
        if any(b" " in key.lstrip(b" ") for key in keys):
            raise ValueError("pieces with white space behind other characters are not supported")
        scores = np.array([model.get_score(i) for i in numbers])
        if (scores == np.round(scores)).all():
            scores = -np.log(2 + scores.max() - scores)
            scores -= np.log(np.exp(scores).sum())
        self.base, self.check, key_of = double_array(keys)
        self.piece = np.where(key_of >= 0, np.array(numbers)[key_of], -1)
        self.score = np.where(key_of >= 0, scores[key_of], -np.inf)
        self.byte_piece = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.byte_score = scores.min() - BYTE_COST
        texts = dict(zip(numbers, keys)) | {int(i): bytes([b]) for b, i in enumerate(self.byte_piece)}
        self.text = [texts.get(i, b"") for i in range(model.get_piece_size())]
        self._forget()

    def cut(self, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best pieces of words of equal length (a row of bytes each), at the ends of the rows, and how many each has."""
        count, size = raw.shape
        best, step, piece = np.full((size + 1, count), -np.inf), np.ones((size + 1, count), np.int64), np.zeros((size + 1, count), np.int64)
        best[0] = 0
        for start in range(size):
            score = best[start] + self.byte_score
            better = score > best[start + 1]
            best[start + 1][better], step[start + 1][better] = score[better], 1
            piece[start + 1][better] = self.byte_piece[raw[better, start]]
            rows, state = np.arange(count), np.zeros(count, np.int64)
            for end in range(start + 1, size + 1):
                after = self.base[state] + raw[rows, end - 1]
                inside = self.check[after] == state
                rows, state = rows[inside], after[inside]
                if not len(rows):
                    break
                score = best[start][rows] + self.score[state]
                better = score > best[end][rows]
                own = rows[better]
                best[end][own], step[end][own], piece[end][own] = score[better], end - start, self.piece[state[better]]
        out, sizes, at = np.zeros((count, size), np.uint32), np.zeros(count, np.int64), np.full(count, size)
        rows = np.arange(count)
        while len(rows):
            sizes[rows] += 1
            out[rows, size - sizes[rows]] = piece[at[rows], rows]
            at[rows] -= step[at[rows], rows]
            rows = rows[at[rows] > 0]
        return out, sizes

    def encode_bytes(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        filled = np.flatnonzero(np.diff(offsets) > 0)
        if not len(filled):
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        data = np.insert(data, offsets[filled], 32)
        offsets = offsets + np.append(0, np.cumsum(np.diff(offsets) > 0))
        start = data == 32
        start[1:] &= data[:-1] != 32
        start[offsets[filled]] = True
        begin = np.flatnonzero(start)
        end = np.append(begin[1:], len(data))
        values, first, same = np.unique(segment_hashes(data, begin, end), return_index=True, return_inverse=True)

        def learn(new: np.ndarray) -> None:
            a, size = begin[first[new]], (end - begin)[first[new]]
            flat, at, count, total = [self.flat], np.zeros(len(new), np.int64), np.zeros(len(new), np.int64), len(self.flat)
            for length in np.unique(size).tolist():
                own = np.flatnonzero(size == length)
                out, n = self.cut(data[a[own][:, None] + np.arange(length)])
                flat.append(out[np.arange(length) >= length - n[:, None]])
                at[own], count[own] = total + np.cumsum(n) - n, n
                total += len(flat[-1])
            self._remember(values[new], at, count, np.concatenate(flat))

        ids, before = self._recall(values, same, learn)
        return ids, np.diff(before[np.searchsorted(begin, offsets)])

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` were made from."""
        return b"".join([self.text[i] for i in ids.tolist()])[1:].decode(errors="replace")


@functools.lru_cache(maxsize=1)
def piece_encoder(model_file: str) -> PieceEncoder:
    """The encoder of this process, kept between tasks."""
    return PieceEncoder(model_file)


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, the piece ids of its whole text, and whether they decode to it, for every row. Null and empty texts have no ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_file)
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            raw = data.tobytes()
            ids, first = encoder.encode(batch.column(1))
            exact = [b"".join([encoder.text[i] for i in ids[first[k]:first[k + 1]].tolist()])[1:] == raw[offsets[k]:offsets[k + 1]]
                     for k in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids.astype(np.int32))),
                                              pa.array(exact, pa.bool_())], ["doc_id", "ids", "exact"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(encode, "doc_id long, ids array<int>, exact boolean")


def encode_pieces_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents as ids of a SentencePiece vocabulary."""
    return encode_pieces(spark.read.parquet(f"{root}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
