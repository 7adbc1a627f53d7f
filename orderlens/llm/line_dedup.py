"""Removal of lines that many documents share, such as menus, notices and licence text.

Only hashes of the lines are sorted: they are range-partitioned and lie in each
partition by hash, document and position. One pass over a partition meets all
documents of a line in a row, holds back their places while the line has been
seen in too few of them, and lets the rest stream by. A line that a third of all
documents have is spread over several partitions; each of them tells how many
documents it saw of its first and its last line, and these few counts settle
what lies across the borders.

What comes out is a bitmap of the lines to keep for each document, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.exchange import stored

#: White space that is ignored at both ends of a line.
SPACE = " \t\n\v\f\r"
#: A document is named by its id and a hash of its text; a line by 128 bits of hash.
LINES = "high long, low long, id long, mark long, line int, lines int"
FOUND = "id long, mark long, line int, lines int, high long, low long, docs long"
NAMES = [x.split()[0] for x in FOUND.split(", ")]


def named(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """doc_id and text (null: empty) with ``id`` and ``mark``, which are never null and name the document."""
    text, doc_id = F.coalesce(F.col(text_col), F.lit("")), F.col(id_col).cast("long")
    return docs.select(doc_id.alias("doc_id"), text.alias("text"), F.coalesce(doc_id, F.lit(-2 ** 63)).alias("id"), F.xxhash64(text).alias("mark"))


def hashed_lines(batches: Iterator[pa.RecordBatch], least_chars: int) -> Iterator[pa.RecordBatch]:
    """A row of ``LINES`` for each line whose key has ``least_chars`` characters or more."""
    for batch in batches:
        split = pc.split_pattern(batch.column("text"), "\n")
        count = pc.list_value_length(split).to_numpy()
        keys = pc.ascii_lower(pc.ascii_trim(split.flatten(), SPACE))
        chosen = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= least_chars)
        doc = np.repeat(np.arange(len(count)), count)[chosen]
        line = chosen - (np.cumsum(count) - count)[doc]
        digests = b"".join(map(xxhash.xxh3_128_digest, keys.take(pa.array(chosen)).cast(pa.binary()).to_pylist()))
        hashes = np.frombuffer(digests, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([
            pa.array(hashes[:, 0]), pa.array(hashes[:, 1]), batch.column("id").take(pa.array(doc)), batch.column("mark").take(pa.array(doc)),
            pa.array(line, pa.int32()), pa.array(count[doc], pa.int32())], ["high", "low", "id", "mark", "line", "lines"])


def common_lines(batches: Iterator[pa.RecordBatch], least_docs: int) -> Iterator[pa.RecordBatch]:
    """Read a partition of sorted ``LINES`` and give rows of ``FOUND``.

    Rows without a hash are lines to drop, as ``least_docs`` documents or more have them here. The first and the last
    line of a partition may go on beside it: rows with a hash and ``docs`` count their documents here, and if these are
    too few, rows with a hash but no ``docs`` hold their places. Such places are all that is ever held back.
    """
    held, key, last, before, count, ended = np.zeros((6, 0), np.int64), None, None, 0, 0, 0

    def found(rows: np.ndarray, hashes: bool) -> pa.RecordBatch:
        none = pa.nulls(rows.shape[1], pa.int64())
        given = [pa.array(x) for x in rows]
        return pa.RecordBatch.from_arrays([*given[2:4], given[4].cast(pa.int32()), given[5].cast(pa.int32()), *(given[:2] if hashes else [none, none]), none], NAMES)

    def counted(key: tuple, docs: int) -> pa.RecordBatch:
        none = [pa.nulls(1, kind) for kind in (pa.int64(), pa.int64(), pa.int32(), pa.int32())]
        return pa.RecordBatch.from_arrays([*none, *(pa.array([x], pa.int64()) for x in (*key, docs))], NAMES)

    for batch in batches:
        rows = np.concatenate([held, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])], axis=1)
        if not rows.shape[1]:
            continue
        new_key = np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(0))
        new_doc = new_key | np.append(True, (rows[2:4, 1:] != rows[2:4, :-1]).any(0))
        starts = np.flatnonzero(new_key)
        docs = np.add.reduceat(new_doc.astype(np.int64), starts)
        if key == tuple(rows[:2, 0].tolist()):
            docs[0] += before - (last == tuple(rows[2:4, 0].tolist()))
        elif before:  # the line before ended with its batch
            if not ended:
                yield counted(key, before)
            ended += 1
        many = docs >= least_docs
        if not ended and len(starts) > 1:
            yield counted(tuple(rows[:2, 0].tolist()), int(docs[0]))
            if not many[0]:
                yield found(rows[:, :starts[1]], True)
        ended += len(starts) - 1
        yield found(rows[:, np.repeat(many, np.diff(np.append(starts, rows.shape[1])))], False)
        key, count = tuple(rows[:2, -1].tolist()), int(docs[-1])
        last, before = (tuple(rows[2:4, -1].tolist()), count) if many[-1] else (None, 0)
        held = rows[:, :0] if many[-1] else rows[:, starts[-1]:]
    if key is not None:
        yield counted(key, count)
        yield found(held, True)


def to_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn the dropped line numbers of each document into a compressed bitmap with a 1 for every line to keep."""
    for batch in batches:
        keep = []
        for lines, dropped in zip(batch.column("lines").to_pylist(), batch.column("dropped")):
            bits = np.ones(lines, np.uint8)
            bits[dropped.values.to_numpy()] = 0
            keep.append(zlib.compress(np.packbits(bits).tobytes()))
        dropped = pc.list_value_length(batch.column("dropped"))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("mark"), batch.column("lines"), dropped, pa.array(keep, pa.binary())],
                                         ["id", "mark", "n_lines", "n_dropped", "keep"])


def keep_bitmaps(docs: DataFrame, least_docs: int = 10, least_chars: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bitmaps of the lines to keep, for each document that loses any.

    Lines are alike if they are equal without ``SPACE`` at both ends and with A-Z in lower case. Lines of at least
    ``least_chars`` characters that ``least_docs`` documents or more have are dropped from all of them. Rows with the
    same id and text are one document. Returns id, mark (see ``named``), n_lines, n_dropped and keep.
    """
    rows = named(docs, id_col, text_col).select("id", "mark", "text")
    lines = stored(rows.mapInArrow(lambda batches: hashed_lines(batches, least_chars), LINES), "line-hashes")
    place = ["high", "low", "id", "mark"]
    streamed = lines.repartitionByRange(*place).sortWithinPartitions(*place, "line")
    found = stored(streamed.mapInArrow(lambda batches: common_lines(batches, least_docs), FOUND), "common-lines")
    # At most two lines of each partition.
    across = found.where("docs is not null").groupBy("high", "low").agg(F.sum("docs").alias("n")).where(F.col("n") >= least_docs)
    undecided = found.where("docs is null and high is not null").join(across, ["high", "low"], "left_semi")
    dropped = found.where("docs is null and high is null").unionByName(undecided).groupBy("id", "mark").agg(
        F.first("lines").alias("lines"), F.collect_set("line").alias("dropped"))
    return dropped.mapInArrow(to_bitmaps, "id long, mark long, n_lines int, n_dropped int, keep binary")


def kept_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for i, keep in enumerate(batch.column("keep").to_pylist()):
            if keep is not None:
                lines = texts[i].split("\n")
                bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=len(lines))
                texts[i] = "\n".join([lines[k] for k in np.flatnonzero(bits)])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_lines"), batch.column("n_dropped"), pa.array(texts, pa.string())],
                                         ["doc_id", "n_lines", "n_dropped", "text"])


def drop_common_lines(docs: DataFrame, least_docs: int = 10, least_chars: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_lines, n_dropped and the text left after dropping common lines (see ``keep_bitmaps``), for each row.

    Null and empty texts count as one empty line. Ids may be null or repeated; an empty table gives no rows.
    """
    maps = keep_bitmaps(docs, least_docs, least_chars, id_col, text_col).select("id", "mark", F.col("n_dropped").alias("n"), "keep")
    rows = named(docs, id_col, text_col).join(maps, ["id", "mark"], "left")
    lines = F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1
    given = rows.select("doc_id", lines.cast("long").alias("n_lines"), F.coalesce("n", F.lit(0)).cast("long").alias("n_dropped"), "text", "keep")
    return given.mapInArrow(kept_text, "doc_id long, n_lines long, n_dropped long, text string")


def drop_common_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses because ten documents or more have them, and a digest of what is left."""
    rows = drop_common_lines(spark.read.parquet(f"{root}/documents.parquet"))
    return rows.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
