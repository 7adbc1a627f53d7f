"""Find secrets in texts and tell widely copied examples from live-looking credentials.

Patterns find assignments to names such as "password", cloud access keys and long
hexadecimal values. In addition, long mixed tokens are found that too few owners
have to be copied examples. Every candidate value is counted over the whole corpus by distinct
repositories and owners: a value that several owners have is an example that was
copied around; one that fewer have looks live, also where a document was quoted.
"""

from __future__ import annotations

import functools
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.exchange import stored

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS, HEX = r"AKIA[A-Z0-9]{12,}", r"[0-9a-f]{32,}"
#: A run of 20 or more token characters with a digit, a capital and a small letter.
MIXED = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])[A-Za-z0-9+/_-]{20,}"
KINDS = ["assign", "access", "hex", "owned"]
LEAST_VALUE, COPIED_OWNERS = 8, 3


def _matches(text: Column, kind: int, pattern: str, needs: str | list[str], group: int = 0) -> Column:
    """The pattern's matches as structs of kind, characters since the last match, length and value.

    Every match holds one of the strings in ``needs``, or a character of that class; other texts are passed over quickly.
    """
    possible = F.regexp_like(text, F.lit(needs)) if isinstance(needs, str) else functools.reduce(or_, [F.contains(text, F.lit(n)) for n in needs])
    regex = F.lit(pattern)
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    found = F.zip_with(F.regexp_extract_all(text, regex, F.lit(0)), F.regexp_extract_all(text, regex, F.lit(group)),
                       lambda whole, value: F.struct(F.length(whole).alias("length"), value.alias("value")))
    each = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, x: F.struct(
        F.lit(kind).alias("kind"), gap.alias("gap"), x["length"].alias("length"), x["value"].alias("value")))
    none = F.array().cast("array<struct<kind:int,gap:int,length:int,value:string>>")
    return F.when(possible & F.regexp_like(text, regex), each).otherwise(none)


def find_secrets(docs: DataFrame, owner_col: str = "source", repository_cols: tuple[str, ...] = ("source", "lang"), id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """doc_id, key (a hash of id and text) and spans, sorted structs of start, kind, end (exclusive) and live, for every row.

    Positions count characters. ``live`` is false for values that ``COPIED_OWNERS`` or more owners have. A null owner is an
    owner of its own. A null text counts as empty and has no spans; equal rows have equal spans.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(F.col(id_col).cast("long"), text).alias("key"),
                       F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"), F.xxhash64(*repository_cols).alias("repository"),
                       F.array(_matches(text, 0, ASSIGN, [":", "="], 2), _matches(text, 1, ACCESS, ["AKIA"]),
                           _matches(text, 2, HEX, "[0-9a-f]{32}"), _matches(text, 3, MIXED, "[0-9]")).alias("found"))
    rows = stored(rows, "secret-candidates")
    # Positions are running sums over the few matches of one text and kind.
    start = lambda kind: F.aggregate(kind, F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>").alias("out")), lambda a, x: F.struct(
        (a["at"] + x["gap"] + x["length"]).alias("at"), F.array_append(a["out"], F.struct(
            (a["at"] + x["gap"]).alias("start"), x["kind"].alias("kind"), (a["at"] + x["gap"] + x["length"]).alias("end"), x["value"].alias("value"))).alias("out")))["out"]
    placed = rows.where(F.exists("found", lambda k: F.size(k) > 0)).select("key", "owner", "repository", F.explode(F.flatten(F.transform("found", start))).alias("x"))
    placed = placed.select("key", "owner", "repository", "x.*").where((F.col("kind") != 0) | (F.length("value") >= LEAST_VALUE))
    placed = stored(placed.withColumn("candidate", F.sha2("value", 256)).drop("value"), "secret-spans")
    owners = placed.select("candidate", "owner", "repository").distinct().groupBy("candidate", "owner").agg(F.count(F.lit(1)).alias("n"))
    owners = owners.groupBy("candidate").agg(F.count(F.lit(1)).alias("owners"), F.sum("n").alias("repositories"))
    known = placed.join(owners, "candidate").where((F.col("kind") != 3) | (F.col("owners") < COPIED_OWNERS))
    span = F.struct("start", "kind", "end", (F.col("owners") < COPIED_OWNERS).alias("live"), "owners", "repositories")
    spans = known.groupBy("key").agg(F.array_sort(F.collect_set(span)).alias("spans"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,live:boolean,owners:bigint,repositories:bigint>>")
    return rows.select("doc_id", "key").join(spans, "key", "left").select("doc_id", "key", F.coalesce("spans", none).alias("spans"))


def mask_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **columns) -> DataFrame:
    """``docs`` with every span replaced, live-looking ones by ``<secret>`` and copied examples by ``<example>``."""
    spans = find_secrets(docs, id_col=id_col, text_col=text_col, **columns).where(F.size("spans") > 0).select("key", "spans").dropDuplicates(["key"])
    marked = docs.withColumn("__key", F.xxhash64(F.col(id_col).cast("long"), F.coalesce(F.col(text_col), F.lit(""))))
    joined = marked.join(spans.select(F.col("key").alias("__key"), F.col("spans").alias("__spans")), "__key", "left")
    text = F.col(text_col)
    cut = F.aggregate("__spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), lambda a, x: F.struct(
        F.greatest(a["at"], x["end"]).alias("at"), F.when(x["start"] < a["at"], a["out"]).otherwise(F.concat(
            a["out"], F.substring(text, a["at"] + 1, x["start"] - a["at"]), F.when(x["live"], "<secret>").otherwise("<example>"))).alias("out")),
        lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))))
    return joined.withColumn(text_col, F.when(F.col("__spans").isNull(), text).otherwise(cut)).select(*[f"`{name}`" for name in docs.columns])


def secret_spans_job(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, with their number of owners in the corpus."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet"))
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")
    line = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.element_at(F.array(*map(F.lit, KINDS)), x["kind"] + 1), x["start"], x["end"])), ",")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(line(F.filter("spans", lambda x: x["kind"] < 3)), 256).alias("base_sha256"), line(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda x: x["live"])).cast("long").alias("n_live"))
