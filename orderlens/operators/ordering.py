"""Order-dependent computations over a whole table without a single-task window.

A running value over a global order (consecutive ids, "the latest time among
all rows with a smaller id", the position of a row inside its group) would
put every row in one partition if written as a plain window. Here rows are
range-partitioned by the order (Spark samples the keys, so even one very
large key group is split across partitions), each partition is handled in
parallel, and a tiny table with one row per partition carries the running
state from one partition to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import delete_at_exit, new_run_dir


def high_water(df: DataFrame, key: str) -> Column:
    """The highest stored id (0 for an empty table), read once as a plan literal."""
    value = df.agg(F.max(key)).first()[0]
    return F.lit(value or 0).cast("bigint")


def requested(stored: DataFrame, key: str, commands: DataFrame) -> DataFrame:
    """The stored rows whose ``key`` stands in some command.

    The commands are few, so Spark can send their keys to the table; joins that keep every command then meet a
    small table and need not shuffle the whole one.
    """
    return stored.join(commands.select(key), key, "left_semi")


def range_placed(df: DataFrame, order: list, partitions: int | None = None) -> DataFrame:
    """Rows sorted globally by ``order`` with ``__part`` (partition number, in order) and
    ``__idx`` (increasing inside a partition), written once so the layout is fixed.

    Without ``partitions`` the count follows ``spark.sql.shuffle.partitions``
    and adaptive execution may merge neighbouring small partitions, which
    keeps the global order. With an empty ``order`` the rows are taken as they
    lie, which suits a table that is sorted already.
    """
    if order:
        ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
        df = ranged.sortWithinPartitions(*order)
    placed = (df.withColumn("__part", F.spark_partition_id())
              .withColumn("__idx", F.monotonically_increasing_id()))
    return materialize(placed)


def max_before(df: DataFrame, key: str, value: str, out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows with a smaller ``key`` (null when none).

    Keys are assumed distinct. Each range partition takes the running maximum
    of its own rows; the maximum of all earlier partitions comes from a table
    with one row per partition.
    """
    placed = range_placed(df, [F.asc(key)], partitions)
    per_part = placed.groupBy("__part").agg(F.max(value).alias("__part_max"))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_part.select("__part", F.max("__part_max").over(earlier).alias("__carried"))
    inside = Window.partitionBy("__part").orderBy("__idx").rowsBetween(Window.unboundedPreceding, -1)
    return (placed.join(F.broadcast(carried), "__part")
            .withColumn(out, F.greatest(F.col("__carried"), F.max(value).over(inside)))
            .drop("__part", "__idx", "__carried"))


def dense_numbers(df: DataFrame, order_cols: list[str | Column], start: Column | int, out: str,
                  partitions: int | None = None) -> DataFrame:
    """Add ``out``: consecutive numbers ``start + 1, start + 2, ...`` in ``order_cols`` order.

    ``order_cols`` must identify rows uniquely. A row's number is its place
    inside its range partition plus the row counts of all earlier partitions.
    """
    start = start if isinstance(start, Column) else F.lit(start)
    placed = range_placed(df, [F.asc_nulls_first(c) if isinstance(c, str) else c for c in order_cols], partitions)
    counts = placed.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"), F.min("__idx").alias("__first"))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", "__first", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"))
    return (placed.join(F.broadcast(offsets), "__part")
            .withColumn(out, (start.cast("bigint") + F.col("__offset") + F.col("__idx") - F.col("__first") + 1)
                        .cast("bigint"))
            .drop("__part", "__idx", "__first", "__offset"))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and continue from the written copy, which goes when the application ends.

    Used after numbering steps whose result feeds several tables: every table
    then reads the same ids, the plans stay short, and a lost executor does not
    force the numbering to be recomputed. As Spark sees how large a written
    table is, it can send small ones to all executors in later joins.
    """
    path = new_run_dir(df.sparkSession, "steps")
    df.write.parquet(path)
    delete_at_exit(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _positions(df: DataFrame, group: str, order: list, partitions: int | None) -> DataFrame:
    """Rows with ``__pos``: their 0-based place inside their ``group`` in ``order``
    (which must start with the group), computed on range partitions."""
    placed = range_placed(df, order, partitions)
    blocks = (placed.groupBy("__part", group).agg(F.count(F.lit(1)).alias("__n"), F.min("__idx").alias("__first")))
    earlier = Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(F.col("__part").alias("__bp"), F.col(group).alias("__bg"), "__first",
                           F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"))
    return (placed.join(blocks, (F.col("__part") == F.col("__bp")) & F.col(group).eqNullSafe(F.col("__bg")))
            .withColumn("__pos", F.col("__offset") + F.col("__idx") - F.col("__first")))


def number_within(df: DataFrame, group: str, order_cols: list[str], out: str,
                  partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1, 2, ... inside each ``group`` in ``order_cols`` order (unique within a group),
    like ``row_number()`` over ``partitionBy(group)``, with a large group spread over tasks."""
    order = [F.asc_nulls_first(group)] + [F.asc_nulls_first(c) for c in order_cols]
    positioned = _positions(df, group, order, partitions)
    return positioned.select(*df.columns, (F.col("__pos") + 1).cast("bigint").alias(out))


def rank_within(df: DataFrame, group: str, value: str, tiebreak: str, out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1 + the number of rows of the same ``group`` with a strictly larger ``value``.

    Nulls rank after every non-null value and tie with each other, like
    ``rank()`` over ``partitionBy(group).orderBy(desc_nulls_last(value))``,
    but without putting a whole group in one task: rows are range-partitioned
    by (group, value) so a large group spreads over many partitions; each
    row's position inside its group is its position inside its partition plus
    the row counts of the group in earlier partitions (a small table with one
    row per partition and group); tied rows take the smallest position of
    their (group, value).
    """
    order = [F.asc_nulls_first(group), F.desc_nulls_last(value), F.asc(tiebreak)]
    positioned = _positions(df, group, order, partitions)
    firsts = (positioned.groupBy(group, value).agg(F.min("__pos").alias("__min_pos"))
              .select(F.col(group).alias("__g"), F.col(value).alias("__v"), "__min_pos"))
    joined = positioned.join(firsts, F.col(group).eqNullSafe(F.col("__g")) & F.col(value).eqNullSafe(F.col("__v")))
    return joined.select(*df.columns, (F.col("__min_pos") + 1).cast("int").alias(out))


def running(df: DataFrame, order: list, group: str | None = None, sums: dict[str, Column | int] | None = None,
            lasts: dict[str, Column] | None = None, partitions: int | None = None) -> DataFrame:
    """Add what the earlier rows (in ``order``, of the same ``group``) come to.

    ``sums`` maps new columns to what is added up (0 without earlier rows),
    ``lasts`` to values of which the latest non-null one is carried on. The
    order must be unique within a group; null is a group of its own. Only the
    first and the last group of a range partition can go on beyond it, so the
    table that carries state between partitions has two rows for each.

    A whole number in ``sums`` is added for every row. If only such sums are
    wanted, and no groups, they follow from each row's place in the order,
    without a window that shuffles and sorts all rows once more.
    """
    sums, lasts = sums or {}, lasts or {}
    names = df.columns
    if not group and not lasts and all(isinstance(v, int) for v in sums.values()):
        placed = dense_numbers(df, order, -1, "__before", partitions)
        return placed.select(*names, *[(F.col("__before") * v).alias(out) for out, v in sums.items()])
    sums = {out: F.lit(v) for out, v in sums.items()}
    values = {f"__v{i}": v for i, v in enumerate([*sums.values(), *lasts.values()])}
    summed, carried = list(values)[:len(sums)], list(values)[len(sums):]
    rows = df.withColumns({"__g": F.struct(F.col(group) if group else F.lit(0).alias("one")), **values})
    placed = range_placed(rows, ([F.asc_nulls_first(group)] if group else []) + order, partitions)
    ends = placed.groupBy("__part").agg(F.array_distinct(F.array(F.min_by("__g", "__idx"), F.max_by("__g", "__idx"))).alias("__g"))
    ends = ends.select("__part", F.explode("__g").alias("__g"))
    blocks = placed.join(F.broadcast(ends), ["__part", "__g"]).groupBy("__part", "__g").agg(
        *[F.sum(v).alias(v) for v in summed], *[F.max_by(v, F.when(F.col(v).isNotNull(), F.col("__idx"))).alias(v) for v in carried],
        F.lit(1).alias("__one"))
    earlier = Window.partitionBy("__g").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("__part", "__g", *[F.sum(v).over(earlier).alias(f"{v}b") for v in summed],
                           *[F.last(v, ignorenulls=True).over(earlier).alias(f"{v}b") for v in carried])
    inside = Window.partitionBy("__part", "__g").orderBy("__idx").rowsBetween(Window.unboundedPreceding, -1)
    joined = placed.join(F.broadcast(before), ["__part", "__g"], "left")
    zero = lambda v: F.coalesce(v, F.lit(0))
    return joined.select(
        *names,
        *[(zero(F.sum(v).over(inside)) + zero(F.col(f"{v}b"))).alias(out) for out, v in zip(sums, summed)],
        *[F.coalesce(F.last(v, ignorenulls=True).over(inside), F.col(f"{v}b")).alias(out) for out, v in zip(lasts, carried)])
