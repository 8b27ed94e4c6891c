"""Helpers for applying one expression to many columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, expr, lit
from pyspark.sql.types import NumericType


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling colons, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_per_column(
    template: str, names: Iterable[str], suffix: str = ""
) -> list[Column]:
    """Apply a SQL ``template`` to each column (``{0}``), aliased to its name plus ``suffix``."""
    return [
        expr(f"{template.format(quoted(name))} AS {quoted(name + suffix)}")
        for name in names
    ]


def sql_array(template: str, names: Iterable[str]) -> Column:
    """Build an array by applying a SQL ``template`` to each column."""
    return expr(f"array({', '.join(template.format(quoted(name)) for name in names)})")


def array_sum(values: Column) -> Column:
    """Sum an array from left to right. The result is null if any element is null."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def with_sql_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Like ``withColumns``, but takes SQL strings: much faster to build for dozens of columns."""
    expressions = {name: quoted(name) for name in df.columns} | dict(columns)
    return df.selectExpr(
        *(f"{sql} AS {quoted(name)}" for name, sql in expressions.items())
    )


def pick(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns in the given order, allowing special characters in their names."""
    return df.selectExpr(*map(quoted, names))


def move_columns_first(df: DataFrame, *names: str) -> DataFrame:
    """Move the given columns to the front."""
    return pick(df, [*names, *columns_except(df, names)])


def columns_except(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return all column names except the given ones."""
    excluded = set(names)
    return [name for name in df.columns if name not in excluded]


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of the numeric columns not listed in ``exclude``."""
    numeric = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }
    return [name for name in columns_except(df, exclude) if name in numeric]


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns. Duplicate names are allowed; unknown names raise ``ValueError``."""
    names = list(dict.fromkeys(names))
    unknown = [name for name in names if name not in df.columns]
    if unknown:
        raise ValueError(f"cannot drop unknown columns: {', '.join(unknown)}")
    return df.drop(*names)
