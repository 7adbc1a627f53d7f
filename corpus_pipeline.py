"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and works on all documents that the stage
before kept: reject low-quality and toxic documents, keep one of each group of
near-duplicates, remove passages that an earlier document has, mask secrets, and
pack what is left. ``sf_dir`` holds the raw tables, of which ``labels`` is used.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.exchange import stored
from orderlens.llm.near_dedup import near_duplicates
from orderlens.llm.packing import pack_documents
from orderlens.llm.quality import score_quality
from orderlens.llm.secrets import mask_secrets
from orderlens.llm.suffix_dedup import dedup_passages
from orderlens.operators.ordering import dense_numbers
from orderlens.session import new_run_dir


#: Columns that a stage adds for its own use: an id for each different text of an id, and whether the row has equals.
ROW, REPEATED = "corpus pipeline row", "corpus pipeline repeated"


def with_row_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with ``ROW``, an id for each different text of an id, and whether the row is ``REPEATED``.

    A text that is alone with its id has that id. Of several texts with one id, one has it; the others, and all texts
    without an id, have numbers after the largest id. Rows equal in id and text share their number.
    """
    given = docs.select(F.struct(*columns_of(docs)).alias("given"))
    given = given.withColumn("key", F.xxhash64("given.doc_id", F.coalesce("given.text", F.lit("")), F.col("given.doc_id").isNull()))
    counted = stored(given.groupBy(F.col("given.doc_id").cast("long").alias("id"), "key").agg(F.count(F.lit(1)).alias("n")), "row-names")
    several = counted.where("id is not null").groupBy("id").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("texts")).where("texts > 1")
    others = counted.join(several, "id").where("key != first").select("id", "key").union(counted.where("id is null").select("id", "key"))
    largest = counted.agg(F.max("id")).first()[0] or 0
    numbers = dense_numbers(others, ["id", "key"], largest, "number").select("key", "number")
    special = counted.where("n > 1").select("key", F.lit(True).alias("repeated")).join(numbers, "key", "full")
    joined = given.join(stored(special, "row-numbers"), "key", "left")
    return joined.select("given.*", F.coalesce("number", F.col("given.doc_id").cast("long")).alias(ROW), F.coalesce("repeated", F.lit(False)).alias(REPEATED))


def columns_of(docs: DataFrame) -> list[Column]:
    return [F.col(f"`{name}`") for name in docs.columns]


def with_text(rows: DataFrame, docs: DataFrame, text: Column) -> DataFrame:
    """The columns of ``docs``, with a new text and its length."""
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.select(*[changed[name].alias(name) if name in changed else F.col(f"`{name}`") for name in docs.columns])


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those that the classifier, fitted on ``labels``, finds toxic or of low quality."""
    rows, labels = with_row_ids(docs), spark.read.parquet(f"{sf_dir}/labels.parquet")
    named = labels.join(rows.select("doc_id", ROW).distinct(), "doc_id").drop("doc_id").withColumnRenamed(ROW, "doc_id")
    rejected = score_quality(rows, named, id_col=ROW).where("not keep").select(F.col("doc_id").alias(ROW)).distinct()
    return rows.join(rejected, ROW, "left_anti").select(*columns_of(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id. Rows without text are copies of each other."""
    rows = with_row_ids(docs)
    copies = near_duplicates(rows, id_col=ROW).where("doc_id != class_id").select(F.col("doc_id").alias(ROW))
    kept, repeated = rows.join(copies, ROW, "left_anti"), F.col(REPEATED)
    return kept.where(~repeated).union(kept.where(repeated).dropDuplicates([ROW])).select(*columns_of(docs))


def remove_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one has."""
    rows = with_row_ids(docs)
    shorter = dedup_passages(rows, id_col=ROW).where("n_removed > 0").select(F.col("doc_id").alias(ROW), F.struct("text").alias("left behind")).dropDuplicates([ROW])
    given = rows.select(F.struct(*columns_of(docs)).alias("given"), ROW).join(shorter, ROW, "left")
    text = F.coalesce(F.col("`left behind`.text"), F.col("given.text"))
    return with_text(given.select("given.*", text.alias(ROW)), docs, F.col(ROW))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark."""
    return with_text(mask_secrets(docs), docs, F.col("text"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents with their token ids and their places in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_clean),
    ("MinHash near-dedup", keep_one_of_each),
    ("suffix-array dedup", remove_passages),
    ("secret scans", hide_secrets),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again by the next."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
