"""Running sums and carried values against a plain loop, with groups that lie across many partitions."""

import random

import pytest
from pyspark.sql import functions as F

from orderlens.operators.ordering import running


@pytest.mark.parametrize("group", ["g", None])
@pytest.mark.parametrize("partitions", [1, 7])
def test_running_matches_a_loop(spark, group, partitions):
    rng = random.Random(partitions)
    rows = [(rng.choice([None, "a", "a", "a", "b", f"x{i % 90}"]), i, rng.choice([None, 1, 5]), rng.choice([None, None, f"v{i}"])) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, at int, n int, v string").repartition(3)
    got = {r["at"]: (r.total, r.latest) for r in running(
        df, [F.col("at").desc()], group, {"total": F.col("n")}, {"latest": F.col("v")}, partitions).collect()}
    total, latest, expected = {}, {}, {}
    for g, at, n, v in sorted(rows, key=lambda r: -r[1]):
        g = g if group else 0
        expected[at] = (total.get(g, 0), latest.get(g))
        total[g] = total.get(g, 0) + (n or 0)
        latest[g] = latest.get(g) if v is None else v
    assert got == expected


@pytest.mark.parametrize("partitions", [1, 7])
def test_numbers_are_added_for_every_row_without_a_window(spark, capsys, partitions):
    rows = [(i * 3 % 101, None if i % 4 else "text") for i in range(101)]
    df = spark.createDataFrame(rows, "at int, v string").repartition(3)
    got = running(df, [F.col("at").desc()], sums={"ones": 1, "fives": 5}, partitions=partitions)
    assert {r["at"]: (r.ones, r.fives) for r in got.collect()} == {at: (100 - at, 5 * (100 - at)) for at, _ in rows}
    assert running(df.limit(0), [F.col("at").desc()], sums={"ones": 1}).collect() == []
    got.explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(__part" not in plan.split("BroadcastExchange")[0] and "SortMergeJoin" not in plan


def test_sorted_rows_are_counted_as_they_lie(spark):
    rows = [(i // 2 if i % 5 else None, i) for i in range(200)]
    df = spark.createDataFrame(rows, "moment int, id int").repartition(5)
    order = [F.desc_nulls_last("moment"), F.desc("id")]
    got = running(df.orderBy(*order), [], sums={"before": 1}).collect()
    expected = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), -r[1]))
    assert [(r.moment, r.id) for r in sorted(got, key=lambda r: r.before)] == expected
    assert sorted(r.before for r in got) == list(range(200))
