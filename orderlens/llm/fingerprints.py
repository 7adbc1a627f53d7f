"""Document fingerprints by consistent weighted sampling.

A text's terms are its words, weighted by how often they occur. Each sample gives
every term a value drawn from two gamma distributions and a uniform one, all
fixed by the term's hash, and takes the term with the smallest value. Two texts
take the same sample with a probability equal to their generalised Jaccard
similarity: the shared weight of all terms over the larger weight of all terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SAMPLES = 16
#: Characters of text in one range of ids, and ranges between two looked-up bounds.
RANGE_CHARS, MOST_RANGES = 1_000_000, 4096


def sample_value(term: Column, weight: Column, number: int) -> Column:
    """The term's value in sample ``number`` and, in the lower 32 bits, the sample's name if this term is taken."""
    one, two = F.xxhash64(term, F.lit(2 * number)), F.xxhash64(term, F.lit(2 * number + 1))
    unit = lambda bits: (bits.bitwiseAND(F.lit(0xFFFFFFFF)) + F.lit(0.5)) / F.lit(4294967296.0)
    gamma = lambda bits: -F.ln(unit(bits) * unit(F.shiftrightunsigned(bits, 32)))
    shape, shift = gamma(one), unit(one.bitwiseXOR(F.shiftrightunsigned(two, 19)))
    step = F.floor(F.ln(weight) / shape + shift)
    value = F.ln(gamma(two)) - shape * (step - shift + 1)
    name = F.xxhash64(term, step).bitwiseAND(F.lit(0xFFFFFFFF))
    return F.shiftleft(((value + 200) * 4194304).cast("long"), 32).bitwiseOR(name)


def words(text: Column) -> Column:
    return F.split(F.translate(text, "\t\n\x0b\f\r", "     "), " ")


def with_next(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """doc_id, text and following (the text of the next id; the first text after the last), with the ``part`` rows lie in.

    Rows are dealt into ranges of ids that end at ids that occur. The first row of each range also goes to the range
    before, so every row finds its successor without a sort of the whole table in one place.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-2 ** 63)).alias("key"), F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    count = min(MOST_RANGES, 12 + chars // RANGE_CHARS)
    found = rows.agg(F.min("key"), F.percentile_approx("key", [i / count for i in range(1, count)], 20 * count)).first()
    bounds = sorted({found[0], *found[1]}) if found[0] is not None else [0]
    starts = F.array(*[F.lit(b) for b in bounds])
    part = F.size(F.filter(starts, lambda b: b <= F.col("key"))) - 1
    copied = F.array_contains(starts, F.col("key"))
    before = F.pmod(F.col("part") - 1, F.lit(len(bounds)))
    places = F.when(copied, F.array(F.struct(F.col("part").alias("part"), F.lit(0).alias("after")), F.struct(before.alias("part"), F.lit(1).alias("after"))))
    placed = rows.withColumn("part", part).withColumn("place", F.explode(
        F.coalesce(places, F.array(F.struct(F.col("part").alias("part"), F.lit(0).alias("after"))))))
    order = Window.partitionBy("part").orderBy("after", "key", F.xxhash64("text"))
    moved = placed.select(F.col("place.part").alias("part"), F.col("place.after").alias("after"), "key", "doc_id", "text")
    return moved.repartition(max(12, len(bounds) // 4), "part").withColumn("number", F.row_number().over(order)).withColumn("following", F.lead("text").over(order))


def fingerprint_documents(docs: DataFrame, samples: int = SAMPLES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of its edited version, whose second half is the beginning of the next text.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next, one row for each
    input row. Null texts count as empty; texts without words are like each other and like no other text. Rows are
    ordered by id, null first, and rows of one id by a hash of their text.
    """
    edited = F.concat(F.expr("left(text, length(text) - length(text) div 2)"), F.expr("left(following, length(text) div 2)"))
    rows = with_next(docs, id_col, text_col).withColumn("edited", edited)
    kinds = F.array(F.struct(F.lit(0).alias("kind"), F.col("text").alias("t")), F.struct(F.lit(1).alias("kind"), F.col("edited").alias("t")))
    about = ["part", "after", "number", "doc_id"]
    each = rows.select(*about, F.length("text").alias("n_chars"), F.when(F.col("after") == 0, F.sha2(F.col("edited").cast("binary"), 256)).alias("edited_sha256"),
                       F.explode(F.when(F.col("after") == 0, kinds).otherwise(F.slice(kinds, 1, 1))).alias("x"))
    terms = each.select("part", "number", F.col("x.kind").alias("kind"), F.explode(words(F.col("x.t"))).alias("word")).where("word != ''")
    weighed = terms.groupBy("part", "number", "kind", F.xxhash64("word").alias("term")).agg(F.count(F.lit(1)).alias("weight"))
    taken = weighed.groupBy("part", "number", "kind").agg(*[F.min(sample_value(F.col("term"), F.col("weight"), i)).alias(f"s{i}") for i in range(samples)])
    names = F.array(*[F.col(f"s{i}").bitwiseAND(F.lit(0xFFFFFFFF)) for i in range(samples)])
    prints = taken.groupBy("part", "number").agg(*[F.max(F.when(F.col("kind") == k, names)).alias(n) for k, n in ((0, "own"), (1, "other"))])
    facts = each.where("x.kind = 0").select(*about, "n_chars", "edited_sha256").join(prints, ["part", "number"], "left")
    order = Window.partitionBy("part").orderBy("number")
    none = F.array(*[F.lit(-1).cast("long")] * samples)
    own, other = F.coalesce("own", none), F.coalesce("other", none)
    facts = facts.withColumn("own", own).withColumn("other", other).withColumn("next", F.lead("own").over(order)).where("after = 0")
    alike = lambda a, b: sum((F.get(a, F.lit(i)) == F.get(b, F.lit(i))).cast("int") for i in range(samples)) / F.lit(float(samples))
    shown = lambda a: F.concat(*[F.lpad(F.lower(F.hex(F.get(a, F.lit(i)).bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0") for i in range(samples)])
    return facts.select("doc_id", F.col("n_chars").cast("long").alias("n_chars"), "edited_sha256", shown(F.col("own")).alias("fingerprint"),
                        shown(F.col("other")).alias("edited_fingerprint"), alike(F.col("own"), F.col("other")).alias("near_edited"),
                        alike(F.col("own"), F.col("next")).alias("near_next"))


def fingerprint_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and how like they are to an edited version and to the next document."""
    return fingerprint_documents(spark.read.parquet(f"{root}/documents.parquet"))
