"""Pack tokenized documents into as few fixed-length training sequences as possible.

How full the sequences get depends only on how many pieces there are of each
length, and there are at most as many lengths as a sequence has tokens. Spark
counts the pieces by length; that small table is packed by bin completion; the
resulting fillings, each with the number of sequences it applies to, are handed
back, and every piece finds its place from its number among pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.exchange import stored
from orderlens.llm.subwords import word_encoder
from orderlens.operators.ordering import number_within

SEQUENCE, END = 4096, 1
#: Fillings tried for one sequence before the best one so far is taken.
MOST_NODES = 2000
PIECES = "doc_id long, piece int, start long, length long, ids array<int>"
PLACES = "row long, sequence_id long, offset long"


def fill(space: int, lengths: list[int], counts: dict[int, int], most_nodes: int = MOST_NODES) -> list[int]:
    """The lengths, largest first, that leave the least of ``space`` unused.

    Depth-first over the sorted ``lengths`` in falling order, taking as many pieces of each as fit. So the first leaf is
    the best-fit filling and serves as the incumbent, however few nodes may be tried after it. A branch is cut when all
    pieces it may still use could not waste less than the incumbent. Among lengths after which nothing else fits, all but
    the largest are dominated and skipped.
    """
    reach = np.cumsum([size * counts[size] for size in lengths]).tolist()
    best: list[tuple[int, int]] = []
    taken: list[tuple[int, int]] = []  # place in ``lengths`` and how many pieces
    waste, nodes, left, at = space, 0, space, bisect_right(lengths, space) - 1
    while True:
        while at >= 0 and left - reach[at] < waste:
            many = min(counts[lengths[at]], left // lengths[at])
            if many:
                taken.append((at, many))
                left -= many * lengths[at]
            at = min(at, bisect_right(lengths, left)) - 1
        if left < waste:
            best, waste = list(taken), left
        nodes += 1
        if not waste or not taken or nodes >= most_nodes:
            return [lengths[i] for i, many in best for _ in range(many)]
        last, many = taken.pop()
        left += lengths[last]
        if many > 1:
            taken.append((last, many - 1))
        at = min(last, bisect_right(lengths, left - lengths[0])) - 1


def complete_bins(counts: dict[int, int], capacity: int = SEQUENCE, most_nodes: int = MOST_NODES) -> list[tuple[int, list[int]]]:
    """Fillings for all pieces as (number of sequences, lengths in order).

    Each filling is built around the largest length left and applied as often as the counts allow, so the work
    depends on the number of different lengths and not on the number of pieces.
    """
    counts = {k: v for k, v in counts.items() if v}
    lengths, out = sorted(counts), []
    while lengths:
        largest = lengths[-1]
        counts[largest] -= 1
        filling = [largest, *fill(capacity - largest, lengths, counts, most_nodes)]
        counts[largest] += 1
        times = min(counts[size] // filling.count(size) for size in set(filling))
        for size in filling:
            counts[size] -= times
        lengths = [size for size in lengths if counts[size]]
        out.append((times, filling))
    return out


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """Every document's pieces of at most ``capacity`` ids, its own end included."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        for batch in batches:
            flat, first = encoder.encode(batch.column(1))
            ids = np.insert(flat.astype(np.int32), first[1:], END)
            size = np.diff(first) + 1
            count = -(-size // capacity)
            doc = np.repeat(np.arange(len(size)), count)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
            length = np.minimum(size[doc] - piece * capacity, capacity)
            cuts = pa.array(np.append(0, np.cumsum(length)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(piece * capacity, pa.int64()),
                 pa.array(length, pa.int64()), pa.ListArray.from_arrays(cuts, pa.array(ids))],
                ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(pieces, PIECES)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Cut every document into pieces of at most ``capacity`` tokens and give each a sequence and an offset there.

    Returns doc_id, piece, start, length, ids (the piece's tokens), sequence_id and offset. A null or empty text is one
    piece that holds only the end token. Rows with equal or null ids are packed as they are.
    """
    pieces = tokenized_pieces(docs, tokenizer_file, capacity, id_col, text_col)
    pieces = stored(pieces.withColumns({"row": F.monotonically_increasing_id(), "content": F.xxhash64("ids")}), "packing-pieces")
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    slots: dict[int, list[tuple[int, int, int, int]]] = {}
    first, used = 0, dict.fromkeys(counts, 0)
    for times, filling in complete_bins(dict(counts), capacity):
        offset = 0
        for size in filling:
            slots.setdefault(size, []).append((used[size], first, offset, times))
            used[size] += times
            offset += size
        first += times
    table = {size: np.array(rows, np.int64) for size, rows in slots.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy() - 1
            sequence, offset = np.empty(len(length), np.int64), np.empty(len(length), np.int64)
            for size in np.unique(length):
                rows, own = table[int(size)], np.flatnonzero(length == size)
                slot = rows[np.searchsorted(rows[:, 0], number[own], side="right") - 1]
                sequence[own], offset[own] = slot[:, 1] + number[own] - slot[:, 0], slot[:, 2]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sequence), pa.array(offset)],
                                             ["row", "sequence_id", "offset"])

    # Only the pieces' names are sorted; their ids stay where they were written until the places are known.
    numbered = number_within(pieces.drop("ids", "start"), "length", ["doc_id", "piece", "content", "row"], "number")
    return pieces.join(numbered.mapInArrow(place, PLACES), "row").select("doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")


def pack_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents as sequences of at most 4096 tokens, with a checksum in place of each piece's ids."""

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            flat, cuts = ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy()
            sums = pa.array([zlib.crc32(flat[a:b]) for a, b in zip(cuts[:-1], cuts[1:])], pa.int64())
            yield batch.set_column(batch.schema.get_field_index("ids"), "ids_crc32", sums)

    packed = pack_documents(spark.read.parquet(f"{root}/documents.parquet"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.mapInArrow(checksums, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
