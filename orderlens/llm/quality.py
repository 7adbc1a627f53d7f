"""Tell documents to reject from clean ones with a weak-label model.

Several heuristic labellers look at a text: much upper case, many signs, table
layout, few different words, insults. Each may be wrong, and they overlap. Human
labels, where there are some, are taken as given. Expectation-maximisation
over the counts of all vote patterns estimates how often each labeller votes on
documents of either kind, and with that how likely each pattern belongs to a
document to reject.

These likelihoods are the training labels of a linear scorer over hashed words
and text shapes, which also judges documents that no labeller marks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.exchange import hashed_sample
from orderlens.llm.words import Words, mix, segment_hashes, utf8

#: Common English insults, for the labeller that looks for them.
INSULTS = ["clown", "disgusting", "dumb", "fool", "garbage", "hate", "idiot", "loser", "moron", "pathetic", "scum", "stupid",
           "trash", "ugly", "vermin", "worthless"]
LABELLERS = ["upper_case", "signs", "table", "repetition", "insults"]
#: Training documents for the scorer, taken by a hash of their text, and hash buckets of its weights.
FIT_DOCS, BUCKETS = 20_000, 1 << 18
#: Documents of the sample that must hold a feature before it gets a weight.
LEAST_DOCS = 6
SLICE_BYTES = 1_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER_OR_SPACE = np.array([chr(b).isalpha() or b in (32, 10, 13, 9) or b >= 128 for b in range(256)])
_UPPER = np.array([65 <= b <= 90 for b in range(256)])
_INSULT_HASHES = np.unique(Words(*utf8(pa.array(INSULTS))).hash)


def _trimmed(data: np.ndarray, words: Words) -> np.ndarray:
    """Hashes of the words without a sign at their end."""
    last = data[words.end - 1]
    sign = ~_LETTER_OR_SPACE[last] & (words.end - words.begin > 1)
    return segment_hashes(data, words.begin, words.end - sign)


def examine(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Votes of the labellers (texts x labellers), and the features of all texts with the text of each."""
    words = Words(_LOWER[data], offsets)
    n, size = len(offsets) - 1, np.maximum(np.diff(offsets), 1)
    share = lambda mask: np.diff(np.append(0, np.cumsum(mask))[offsets]) / size
    count = np.maximum(np.diff(words.first), 1)
    plain = _trimmed(words.data, words)
    upper, signs = share(_UPPER[data]), share(~_LETTER_OR_SPACE[data])
    bars = np.bincount(words.text, (words.end - words.begin == 1) & (words.data[words.begin] == 124), n) / count
    order = np.lexsort((plain, words.text))
    new = np.ones(len(order), bool)
    new[1:] = (plain[order[1:]] != plain[order[:-1]]) | (words.text[order[1:]] != words.text[order[:-1]])
    features, text = plain[order][new], words.text[order][new]
    again = np.zeros(len(words))
    again[1:] = (plain[1:] == plain[:-1]) & (words.text[1:] == words.text[:-1])
    again = np.bincount(words.text, again, n) / count
    insults = np.bincount(text, np.isin(features, _INSULT_HASHES), n)
    votes = np.stack([upper > 0.3, signs > 0.12, bars > 0.2, again > 0.2, insults > 0], axis=1)
    shapes = np.stack([(a * 20).clip(0, 19).astype(np.uint64) + np.uint64(100 * (i + 1)) for i, a in enumerate((upper, signs, bars, again))], axis=1)
    return votes, np.concatenate([features, mix(shapes.ravel())]), np.concatenate([text, np.repeat(np.arange(n), 4)])


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, offsets = utf8(batch.column("text"))
    a = 0
    while a < batch.num_rows:
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + SLICE_BYTES, side="right")) - 1)
        yield a, b, data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        a = b


def posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """How likely each vote pattern is one of a document to reject.

    ``patterns``: 1, 0 or -1 (no vote) for each labeller, the last of which is human and decides where it votes.
    Starts from any vote to reject; a labeller's rates are kept inside (0, 1) by one document more of each kind.
    """
    human = patterns[:, -1]
    voted, yes = patterns[:, :-1] >= 0, patterns[:, :-1] == 1
    p = np.where(human >= 0, human, np.where(yes.any(axis=1), 0.9, 0.05))
    for _ in range(rounds):
        likely = []
        for weight in (counts * p, counts * (1 - p)):
            rate = (weight @ yes + 0.5) / (weight @ voted + 1)
            likely.append(np.log((weight.sum() + 1) / (counts.sum() + 2)) + yes @ np.log(rate) + (voted & ~yes) @ np.log(1 - rate))
        new = np.where(human >= 0, human, 1 / (1 + np.exp(np.clip(likely[1] - likely[0], -500, 500))))
        done, p = np.abs(new - p).max(initial=0) < 1e-6, new
        if done:
            break
    return p


def fit_scorer(buckets: list[np.ndarray], labels: np.ndarray, rate: float = 0.15) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic scorer, by Adagrad with a pull to zero."""
    weights, squares, bias, bias_square = np.zeros(BUCKETS, np.float32), np.full(BUCKETS, 1e-2, np.float32), 0.0, 1e-2
    if not buckets:
        return weights, -1.0
    docs = np.bincount(np.concatenate(buckets), minlength=BUCKETS)
    buckets = [b[docs[b] >= LEAST_DOCS] for b in buckets]
    rng = np.random.default_rng(11)
    for _ in range(max(30, 150_000 // len(buckets))):  # small samples need more turns for as many steps
        order = rng.permutation(len(buckets))
        for a in range(0, len(order), 256):
            part = order[a:a + 256]
            flat, row = np.concatenate([buckets[i] for i in part]), np.repeat(np.arange(len(part)), [len(buckets[i]) for i in part])
            z = np.bincount(row, weights[flat], len(part)) + bias
            off = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[part]
            used, at = np.unique(flat, return_inverse=True)
            g = np.bincount(at, off[row]) / 16 + 2e-3 * weights[used]
            squares[used] += g ** 2
            weights[used] -= rate * g / np.sqrt(squares[used])
            g = off.mean()
            bias_square += g ** 2
            bias -= rate * g / np.sqrt(bias_square)
    return np.where(docs >= LEAST_DOCS, weights, 0).astype(np.float32), float(bias)


def score_quality(docs: DataFrame, labels: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text",
                  fit_docs: int = FIT_DOCS) -> DataFrame:
    """doc_id, the likelihood ``reject`` that a document is low-quality or toxic, and ``keep``, for every row.

    ``labels`` may hold doc_id, quality (1 good) and toxic (1 toxic) for some documents. Null texts count as empty. A text
    without words has no quality to lose and is kept. Rows with equal or null ids are judged each by its own text.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    if labels is None:
        labels = rows.sparkSession.createDataFrame([], "doc_id long, quality int, toxic int")
    human = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 1).when(F.col("quality").isNotNull(), 0)).alias("human"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = [examine(data, offsets)[0] for _, _, data, offsets in _slices(batch)]
            votes = np.concatenate(votes) if votes else np.zeros((0, len(LABELLERS)), bool)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(votes @ (1 << np.arange(len(LABELLERS))), pa.int32())],
                                             ["doc_id", "votes"])

    voted = rows.mapInArrow(vote, "doc_id long, votes int").join(human, "doc_id", "left")
    voted = voted.select("votes", F.coalesce("human", F.lit(-1)).alias("human"))
    found = voted.groupBy("votes", "human").agg(F.count(F.lit(1)).alias("n")).collect()  # at most 3 * 2 ** labellers rows
    patterns = np.array([[r.votes >> i & 1 for i in range(len(LABELLERS))] + [r.human] for r in found], int).reshape(-1, len(LABELLERS) + 1)
    likely = posteriors(patterns, np.array([r.n for r in found], float))
    reject = {(r.votes, r.human): p for r, p in zip(found, likely)}

    sample = hashed_sample(rows, fit_docs).join(human, "doc_id", "left")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in _slices(batch):
                votes, hashes, text = examine(data, offsets)
                order = np.argsort(text, kind="stable")
                parts = np.split((hashes[order] % np.uint64(BUCKETS)).astype(np.int32), np.searchsorted(text[order], np.arange(1, b - a)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([np.unique(p).tobytes() for p in parts], pa.binary()), pa.array(votes @ (1 << np.arange(len(LABELLERS))), pa.int32()),
                     batch.column("human")[a:b]], ["buckets", "votes", "human"])

    taught = sample.select("text", F.coalesce("human", F.lit(-1)).alias("human")).mapInArrow(features, "buckets binary, votes int, human int").collect()
    weights, bias = fit_scorer([np.frombuffer(r.buckets, np.int32) for r in taught], np.array([reject.get((r.votes, r.human), 0.0) for r in taught]))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in _slices(batch):
                _, hashes, text = examine(data, offsets)
                pair = np.unique(text.astype(np.int64) * BUCKETS + (hashes % np.uint64(BUCKETS)).astype(np.int64))
                z = np.bincount(pair // BUCKETS, weights[pair % BUCKETS], b - a) + bias
                score = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
                empty = np.diff(Words(data, offsets).first) == 0
                score[empty] = 0
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[a:b], pa.array(score), pa.array(score < 0.5)], ["doc_id", "reject", "keep"])

    return rows.mapInArrow(judge, "doc_id long, reject double, keep boolean")


def score_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likelihood to be low-quality or toxic, and whether to keep it."""
    return score_quality(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
