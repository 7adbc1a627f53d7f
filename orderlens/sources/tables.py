"""Typed access to the stored tables.

Every table is read from ``<root>/<name>.parquet`` and checked against its
declared schema: a column of another type is an error, never a silent cast,
and an absent extract reads as an empty table of the declared schema.
"""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from orderlens import schemas


class SchemaMismatch(ValueError):
    """A stored extract does not carry the declared column types."""


@dataclass(frozen=True)
class Tables:
    """The back-office data set: one DataFrame per stored table."""

    customers: DataFrame
    products: DataFrame
    shop_orders: DataFrame
    order_items: DataFrame
    order_logs: DataFrame
    product_logs: DataFrame
    change_requests: DataFrame

    def replace(self, **changes: DataFrame) -> "Tables":
        return dataclasses.replace(self, **changes)

    def as_dict(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in dataclasses.fields(self)}


TABLE_NAMES = tuple(f.name for f in dataclasses.fields(Tables))


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, name: str, expected=None) -> DataFrame:
    """Select the declared columns in order, failing on a missing or retyped column."""
    expected = expected or schemas.struct_type(name)
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"{field.name}: missing")
        elif actual[field.name] != field.dataType:
            problems.append(f"{field.name}: {actual[field.name].simpleString()} "
                            f"where {field.dataType.simpleString()} is declared")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select([field.name for field in expected.fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema; absent means empty."""
    expected = schemas.struct_type(name)
    try:
        df = spark.read.parquet(table_path(root, name))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], expected)
        raise
    return check_schema(df, name, expected)


def load_tables(spark: SparkSession, root: str) -> Tables:
    """All seven tables of the data set under ``root``, lazily planned."""
    return Tables(**{name: read_table(spark, root, name) for name in TABLE_NAMES})


def save_tables(tables: Tables, out: str, names: tuple[str, ...] | None = None) -> None:
    """Write tables as Parquet under a new folder ``out``; an existing target is an error."""
    for name, df in tables.as_dict().items():
        if names is None or name in names:
            columns = [f.name for f in schemas.struct_type(name).fields]
            df.select(columns).write.mode("errorifexists").parquet(table_path(out, name))
