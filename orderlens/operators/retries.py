"""Client retries in the request log: the same request sent again shortly after."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import wall_seconds
from orderlens.operators.ordering import number_within


def repeated_requests(change_requests: DataFrame, within_seconds: int = 300) -> DataFrame:
    """seq, original_seq, gap_seconds for each request repeating an earlier one.

    A retry has the same method, path and body (byte for byte; two missing
    bodies match) as a request with a smaller seq sent at most
    ``within_seconds`` earlier and not later. The original is the largest such
    seq.

    Contents are compared by their SHA-256. Requests of one content are numbered
    by seq on range partitions and joined to the one numbered before, which
    settles most retries; the first request of a content drops out there. Only
    the rest (the copy before is out of the time range, as with late arrivals)
    is matched with all copies of those contents sent close in time, through an
    equi-join on the content and a time bucket of ``within_seconds``.
    """
    content = F.sha2(F.to_json(F.struct("method", "path", "body")).cast("binary"), 256)
    rows = (change_requests.select("seq", content.alias("content"), wall_seconds(F.col("ts")).alias("sent"))
            .dropDuplicates(["seq"]))
    rows = number_within(rows, "content", ["seq"], "number")
    before = rows.select("content", (F.col("number") + 1).alias("number"), F.col("seq").alias("original_seq"),
                         F.col("sent").alias("original_sent"))
    gap = (F.col("sent") - F.col("original_sent")).cast("bigint").alias("gap_seconds")
    again = rows.join(before, ["content", "number"]).select("seq", "content", "sent", "original_seq", gap)
    in_range = F.coalesce(F.col("gap_seconds").between(0, within_seconds), F.lit(False))
    direct = again.where(in_range).select("seq", "original_seq", "gap_seconds")
    bucket = F.floor(F.col("sent") / within_seconds).cast("bigint")
    late = again.where(~in_range).select("seq", "content", "sent", bucket.alias("bucket"))
    copies = (rows.join(late.select("content"), "content", "left_semi")
              .select("content", F.col("seq").alias("original_seq"), F.col("sent").alias("original_sent"),
                      F.explode(F.array(bucket, bucket + 1)).alias("bucket")))
    matched = (late.join(copies, ["content", "bucket"]).select("seq", "original_seq", gap)
               .where((F.col("original_seq") < F.col("seq")) & F.col("gap_seconds").between(0, within_seconds)))
    found = matched.groupBy("seq").agg(F.max(F.struct("original_seq", "gap_seconds")).alias("found"))
    return direct.unionByName(found.select("seq", "found.*"))


REPEATED_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM change_requests),
m AS (
  SELECT a.seq, max(b.seq) AS original_seq
  FROM r a JOIN r b ON a.method = b.method AND a.path = b.path AND a.body IS NOT DISTINCT FROM b.body
   AND b.seq < a.seq AND b.ts <= a.ts AND b.ts >= a.ts - INTERVAL 300 SECOND
  GROUP BY a.seq)
SELECT m.seq, m.original_seq, CAST(epoch(a.ts) - epoch(b.ts) AS BIGINT) AS gap_seconds
FROM m JOIN r a ON a.seq = m.seq JOIN r b ON b.seq = m.original_seq
"""
