"""Groups of near-duplicate documents by Order MinHash.

Each word of a text is labelled with how often it came before. A sketch takes
the eight labelled words with the smallest hashes, in the order of the text, so it is
sensitive to order as an edit distance is. Two texts that have eight in ten
words in common share one of 24 such sketches in all but about one of 80 cases,
texts with nine in ten in practically all. Short texts have sketches of four words.

Texts that share a sketch form a bucket. They are compared with one of them, the
leader, which has the most company in all its buckets, by aligning their words in
order within a band. Texts like their leader need not be compared with each other.
Those that are not connected with it either are compared with all others that it
leads if they are few. If they are many, they are only compared with texts that differ from the leader in the same words:
two texts that are alike share at least half of what sets them apart from a third
one that is unlike one of them. What lies far from the leader skips the leader's
copies: the distance between texts is a metric, so it is like none of them.
No link between two texts of a bucket is lost. Equal texts are grouped beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.exchange import stored
from orderlens.llm.words import Words, mix, utf8

#: How many words a sketch takes, and how many sketches a text has.
LONG, BRIEF = (8, 24), (4, 16)
#: Texts of up to so many words have ``BRIEF`` sketches.
BRIEF_WORDS = 60
SLICE_BYTES = 400_000
#: Up to so many texts that are not connected with their leader are compared with all that it leads.
FEW = 8


def labelled_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, made different for repeated ones, and the text of each. Repeated words follow the first one,
    so that a change to one of them hardly moves the others."""
    order = np.lexsort((words.hash, words.text))
    text, hashes = words.text[order], words.hash[order]
    same = np.zeros(len(order), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    start = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
    label = (np.arange(len(order)) - start).astype(np.uint64)
    hashes = np.where(same, mix(hashes + label * np.uint64(0x9E3779B97F4A7C15)), hashes)
    by_first = np.lexsort((label, order[start]))
    return hashes[by_first], text[by_first]


def order_sketches(hashes: np.ndarray, text: np.ndarray, texts: int, taken: int, sketches: int) -> np.ndarray:
    """Sketches (texts x ``sketches``) of ``taken`` words each."""
    out, numbers = np.empty((texts, sketches), np.uint64), np.arange(texts + 1)
    # The smallest hashes of a text lie below a bound that several times as many are expected to meet; only these are sorted.
    share = np.minimum(1, (taken + 5 * np.sqrt(taken) + 5) / np.maximum(np.bincount(text, minlength=texts), 1))
    bound = (share * 2.0 ** 32).astype(np.uint64)[text]
    for k in range(sketches):
        values = mix(hashes ^ mix(np.array([taken << 32 | k + 1], np.uint64)))
        low = np.flatnonzero(values >> np.uint64(32) < bound)
        order = np.lexsort((values[low], text[low]))
        rank = np.arange(len(low)) - np.searchsorted(text[low], numbers)[text[low]]
        chosen = np.sort(low[order[rank < taken]])
        first = np.searchsorted(text[chosen], numbers)
        place = (np.arange(len(chosen)) - first[text[chosen]]).astype(np.uint64)
        sums = np.append(np.uint64(0), np.cumsum(mix(values[chosen] + place * np.uint64(0x9E3779B97F4A7C15))))
        out[:, k] = sums[first[1:]] - sums[first[:-1]]
    return out


def common_in_order(a: list[int], b: list[int], band: int) -> int:
    """The most words that ``a`` and ``b`` have in common in the same order, none shifted by more than ``band`` places.

    One row of the alignment is a number with a bit for each place in the band; a 0 stands where a further word matches.
    """
    places: dict[int, int] = {}
    for i, word in enumerate(a, band):
        places[word] = places.get(word, 0) | 1 << i
    top = 1 << 2 * band
    full, matched = 2 * top - 1, 0
    row = full
    for j, word in enumerate(b):
        if word in places and (hit := row & places[word] >> j):
            row = (row + hit | row - hit) & full
        matched += ~row & 1
        row = row >> 1 | top
    return matched + 2 * band + 1 - row.bit_count()


def equal_start(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two texts begin with alike."""
    least = min(len(a), len(b))
    differing = a[:least] != b[:least]
    return int(differing.argmax()) if differing.any() else least


def nearness(a: np.ndarray, b: np.ndarray, similarity: float) -> int:
    """2 if the words of two texts are alike, 1 if some third text may be like both, else 0.

    Alike means that the common words in the same order are at least ``similarity`` of all words of both, common ones
    counted once. That is a bound on the words to delete and insert, which is a metric.
    """
    size, share = len(a) + len(b), (1 - similarity) / (1 + similarity)
    near, between = share * size + 1e-9, share * (size + 2 * min(len(a), len(b)) / similarity) + 1e-9
    if abs(len(a) - len(b)) > between or not size:
        return 0
    (left, n), (right, m) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    if size - 2 * int(np.minimum(n[i], m[j]).sum()) > between:
        return 0
    begin = equal_start(a, b)
    end = equal_start(a[begin:][::-1], b[begin:][::-1])
    middle = common_in_order(a[begin:len(a) - end].tolist(), b[begin:len(b) - end].tolist(), int(between) + 1)
    distance = size - 2 * (begin + end + middle)
    return 2 if distance <= near else int(distance <= between)


def sketched(docs: DataFrame, id_col: str, text_col: str, similarity: float) -> DataFrame:
    """doc_id, content (a digest of the text) and its sketches; none for a text without words."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            a = 0
            while a < batch.num_rows:
                b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + SLICE_BYTES, side="right")) - 1)
                words = Words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                hashes, text = labelled_words(words)
                count, found = np.diff(words.first), [[] for _ in range(a, b)]
                # Two texts that are alike have both kinds or one in common, as their lengths differ by less than ``similarity``.
                for (taken, sketches), fits in ((LONG, count >= similarity * BRIEF_WORDS), (BRIEF, (count > 0) & (count <= BRIEF_WORDS))):
                    chosen, number = fits[text], np.cumsum(fits) - 1
                    rows = order_sketches(hashes[chosen], number[text[chosen]], int(fits.sum()), taken, sketches).view(np.int64)
                    for i, row in zip(np.flatnonzero(fits), rows):
                        found[i].extend(row)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[a:b], batch.column("content")[a:b], pa.array(found, pa.list_(pa.int64()))],
                                                 ["doc_id", "content", "sketches"])
                a = b

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"), F.md5(text.cast("binary")).alias("content"))
    return rows.mapInArrow(sketch, "doc_id long, content string, sketches array<long>")


def with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) with text_a and text_b."""
    joined = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
              .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))
    return joined.select("a", "b", "text_a", "text_b")


def side_by_side(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words, Words]]:
    """Parts of ``with_texts`` with the words of both texts."""
    for batch in batches:
        for a in range(0, batch.num_rows, 64):
            part = batch.slice(a, 64)
            yield part, Words(*utf8(part.column("text_a"))), Words(*utf8(part.column("text_b")))


def verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (a, b) whose texts are alike (``near``) or have room for a third text that is like both."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, left, right in side_by_side(batches):
            found = np.array([nearness(left.hash[left.first[i]:left.first[i + 1]], right.hash[right.first[i]:right.first[i + 1]], similarity)
                              for i in range(part.num_rows)], int)
            yield part.select(["a", "b"]).append_column("near", pa.array(found == 2)).filter(pa.array(found > 0))

    return with_texts(pairs, texts).mapInArrow(compare, "a long, b long, near boolean")


def differences(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """For texts and their leaders (head, leader): the words that only one of both has, their ``marks``, and how many words each has.

    A word's second occurrence counts as another word. So the words that set two texts apart are those in which their
    differences from the leader differ. Each word sets one of 256 bits of the marks, so marks differ in no more bits than that.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, left, right in side_by_side(batches):
            (a, of_a), (b, of_b) = labelled_words(left), labelled_words(right)
            at_a, at_b = (np.searchsorted(of, np.arange(part.num_rows + 1)) for of in (of_a, of_b))
            found = [np.setxor1d(a[at_a[i]:at_a[i + 1]], b[at_b[i]:at_b[i + 1]]).view(np.int64) for i in range(part.num_rows)]
            bits = np.zeros((part.num_rows, 256), bool)
            for i, words in enumerate(found):
                bits[i, words & 255] = True
            marks = np.packbits(bits, axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b"), pa.array(np.diff(at_a)), pa.array(np.diff(at_b)),
                                              pa.array(list(marks), pa.list_(pa.int64())), pa.array(found, pa.list_(pa.int64()))],
                                             ["head", "leader", "words", "leader_words", "marks", "differences"])

    return with_texts(pairs.select(F.col("head").alias("a"), F.col("leader").alias("b")), texts).mapInArrow(
        compare, "head long, leader long, words long, leader_words long, marks array<long>, differences array<long>")


#: What to know of a text that is compared with others of its leader, and whether ``head`` has yet to be compared with such a text.
OTHER = ["head as b", "near as other_near", "apart as other_apart", "class as other_class"]
OPEN = "class != other_class and not (far and other_near) and (not other_apart or head < b)"


def alike_in_differences(told: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of texts with the same leader that may be alike and are in different classes so far.

    ``told`` has leader, head, near, far, class and whether this is another one than the leader's (``apart``). If the differences of two texts from their leader are p and q words, and o of
    them are the same, the texts differ in p + q - 2 o words. This bounds o from below for texts that are alike. Differences
    are looked up from the rarest to the most common one, and only as long as enough of them follow.
    """
    share = (1 - similarity) / (1 + similarity)
    found = differences(told, texts).withColumn("size", F.size("differences"))
    # An id may have several texts, each with its own differences.
    rows = stored(told.join(found, ["leader", "head"]).withColumn("row", F.monotonically_increasing_id()), "differences")
    listed = rows.select("leader", "row", F.explode("differences").alias("word"))
    common = listed.groupBy("leader", "word").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    rarest_last = Window.partitionBy("row").orderBy(F.desc("texts"), "word")
    left = listed.join(common, ["leader", "word"]).select("row", "word", F.row_number().over(rarest_last).alias("left"))
    facts = rows.drop("differences")
    placed = stored(left.join(facts, "row"), "shared-differences")

    reordered = F.col("size") <= share * (F.col("words") + F.col("leader_words")) + 1e-9
    other = [*map(F.expr, OTHER), F.col("size").alias("other_size"), F.col("words").alias("other_words"), F.col("marks").alias("other_marks")]
    most = share * (F.col("words") + F.col("other_words")) + 1e-9
    fits = F.expr(" + ".join(f"bit_count(marks[{i}] ^ other_marks[{i}])" for i in range(4))) <= most
    asks = placed.where(F.col("apart") & ~reordered & (F.col("left") >= F.col("size") - share * F.col("words") * (1 + 1 / similarity) - 1e-6))
    enough = 2 * F.col("left") >= F.col("size") + share * (F.col("leader_words") - F.col("words")) - 1e-6
    others = placed.where(enough).select("leader", "word", F.col("left").alias("other_left"), *other)
    sharing = asks.join(others, ["leader", "word"]).where(F.expr(OPEN) & fits & (2 * F.least("left", "other_left") >= F.col("size") + F.col("other_size") - most))
    # Texts with the leader's words in another order hardly differ from it in words, so they are compared with all that do not either.
    moved = facts.where(F.col("apart") & reordered).join(facts.select("leader", *other), "leader")
    moved = moved.where("class != other_class and not (far and other_near)").where(F.col("other_size") - F.col("size") <= most).where(fits)
    return sharing.select(F.col("head").alias("a"), "b").union(moved.select(F.least("head", "b").alias("a"), F.greatest("head", "b").alias("b")))


def smallest_connected(links: DataFrame) -> DataFrame:
    """doc_id and the smallest id it is connected to, for every id in ``links`` (a, b)."""
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("doc_id")).agg(F.least(F.min("b"), F.first("a")).alias("label")), "labels")
    while True:
        near = both.join(labels, both.b == labels.doc_id).groupBy("a").agg(F.min("label").alias("near"))
        stepped = labels.join(near, labels.doc_id == near.a).select("doc_id", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        # A label is itself an id whose label may already be smaller.
        ahead = labels.select(F.col("doc_id").alias("label"), F.col("label").alias("further"))
        moved = stored(stepped.join(ahead, "label", "left").select("doc_id", "old", F.least("label", "further").alias("label")), "labels")
        labels = moved.select("doc_id", "label")
        if moved.where("label < old").isEmpty():
            return labels


def near_duplicates(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and class_id, the smallest doc_id among its near-duplicates, for every document.

    Two texts are alike if the words that they have in common, in the same order, are the share ``similarity`` of all
    their words, common ones counted once. Classes are connected through such pairs that share a sketch. Equal texts share a
    class, also empty ones; a null text counts as empty. Rows with a null id come back with a null class; equal ids are
    one document with all their texts.
    """
    rows = stored(sketched(docs.where(F.col(id_col).isNotNull()), id_col, text_col, similarity), "sketches")
    heads = stored(rows.groupBy("content").agg(F.min("doc_id").alias("head"), F.any_value("sketches").alias("sketches")), "different-texts")
    every = heads.select("head", F.explode("sketches").alias("sketch"))
    shared = stored(every.groupBy("sketch").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "shared-sketches")
    member = stored(every.join(shared, "sketch").distinct(), "sketch-members")
    involved = stored(member.select(F.col("head").alias("doc_id")).distinct(), "involved")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = stored(texts.join(involved, "doc_id", "left_semi").distinct(), "involved-texts")

    def compared(pairs: DataFrame) -> DataFrame:
        found = verified(stored(pairs.distinct(), "pairs"), texts, similarity)
        return stored(found.groupBy("a", "b").agg(F.bool_or("near").alias("near")), "compared-pairs")

    # The original of many copies is in the largest buckets with all its sketches, so it leads wherever it is.
    weights = member.groupBy("head").agg(F.struct(F.sum("size"), F.xxhash64("head")).alias("weight"))
    leaders = member.join(weights, "head").groupBy("sketch").agg(F.max_by("head", "weight").alias("leader"))
    led = stored(member.join(leaders, "sketch").where("head != leader").select("head", "leader").distinct(), "led")
    found = compared(led.select(F.col("head").alias("a"), F.col("leader").alias("b")))
    told = led.join(found.select(F.col("a").alias("head"), F.col("b").alias("leader"), "near"), ["head", "leader"], "left")
    # Texts that are connected already need no further comparison.
    joined = smallest_connected(found.where("near"))
    for name in ("head", "leader"):
        told = told.join(joined.select(F.col("doc_id").alias(name), F.col("label").alias(f"{name}_label")), name, "left")
    told = told.select("leader", "head", F.coalesce("near", F.lit(False)).alias("near"), F.col("near").isNull().alias("far"),
                       F.coalesce("head_label", "head").alias("class"), F.coalesce("leader_label", "leader").alias("leader_class"))
    told = stored(told.withColumn("apart", F.expr("class != leader_class")), "led-compared")
    told = stored(told.join(told.where("apart").groupBy("leader").agg(F.count(F.lit(1)).alias("strangers")), "leader"), "led-with-strangers")
    few, many = told.where(F.col("strangers") <= FEW), told.where(F.col("strangers") > FEW)
    pairs = few.where("apart").join(few.selectExpr("leader", *OTHER), "leader").where(OPEN).select(F.col("head").alias("a"), "b")
    links = found.union(compared(pairs.union(alike_in_differences(many, texts, similarity)))).where("near").select("a", "b")
    same = rows.join(heads.select("content", "head"), "content").where("doc_id != head").select(F.col("doc_id").alias("a"), F.col("head").alias("b"))
    # An id with several texts connects their groups; all others need no link to their equal text's head.
    several = rows.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.col("doc_id").alias("a"))
    classes = smallest_connected(links.union(same.join(several, "a")))
    head = rows.join(heads.select("content", "head"), "content").groupBy("doc_id").agg(F.min("head").alias("head"))
    known = head.join(classes.select(F.col("doc_id").alias("head"), "label"), "head", "left").select("doc_id", F.coalesce("label", "head").alias("class_id"))
    nameless = docs.where(F.col(id_col).isNull()).select(F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("long").alias("class_id"))
    return known.union(nameless)


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the smallest id among its near-duplicates."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
