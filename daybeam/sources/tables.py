"""Readers for the multi-site input tables, with upfront schema validation and normalisation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from daybeam.functions.columns import quoted
from daybeam.runtime import map_concurrently
from daybeam.schema import (
    ESTIMATED_WEATHER,
    ESTIMATED_FLAG,
    ISSUE_TIME,
    OBSERVED_WEATHER,
    SOURCE,
    TABLE_SCHEMAS,
    TIME,
    VALID_TIME,
    WEATHER_SOURCES,
)
from daybeam.sources.files import escape_glob

Tables = Mapping[str, DataFrame]
_NO_DATA_ERROR_CLASSES = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


class InputError(ValueError):
    """An input is missing, lacks a required column, or has a column of the wrong type."""


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def open_parquet(
    spark: SparkSession, pattern: str, merge_schemas: bool = False
) -> DataFrame | None:
    """Read the Parquet data matching a glob pattern, or return ``None`` if there is none."""
    try:
        return spark.read.parquet(pattern, mergeSchema=merge_schemas)
    except AnalysisException as error:
        if error.getCondition() in _NO_DATA_ERROR_CLASSES:
            return None
        raise
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" in (
            message := error.java_exception.getMessage() or ""
        ):
            reason = message[message.index("CANNOT_MERGE_SCHEMAS") :].partition(
                "SQLSTATE"
            )[0]
            raise InputError(
                f"files at {pattern} disagree on a column's type: {reason}"
            ) from error
        raise


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> dict[str, DataFrame]:
    """Read and normalise tables, raising one ``InputError`` that lists all validation errors."""
    patterns = [escape_glob(get_table_path(data_dir, name)) for name in table_names]
    tables = dict(
        zip(
            table_names, map_concurrently(spark, partial(open_parquet, spark), patterns)
        )
    )
    errors = []
    for name, df in tables.items():
        if df is None:
            errors.append(f"{name}: no data at {get_table_path(data_dir, name)}")
        else:
            schema_errors = find_schema_errors(df.schema, TABLE_SCHEMAS[name])
            errors += [f"{name}: {error}" for error in schema_errors]
    if errors:
        raise InputError("; ".join(errors))
    return {
        name: normalise_columns(df, TABLE_SCHEMAS[name]) for name, df in tables.items()
    }


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read, validate and normalise a single table."""
    return read_tables(spark, data_dir, table_name)[table_name]


def read_weather(spark: SparkSession, data_dir: str, *table_names: str) -> DataFrame:
    """Read and union the named weather tables (default: all three), adding a ``source`` column."""
    tables = read_tables(spark, data_dir, *(table_names or WEATHER_SOURCES))
    return append(
        df.withColumn(SOURCE, lit(WEATHER_SOURCES[name])) for name, df in tables.items()
    )


def union_training_weather(tables: Tables) -> DataFrame:
    """Union the observed (flag 0) and forecast (flag 1) weather for the training period."""
    flags = {OBSERVED_WEATHER: 0, ESTIMATED_WEATHER: 1}
    return append(
        tables[name].withColumn(ESTIMATED_FLAG, lit(flag))
        for name, flag in flags.items()
    )


def append(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def find_schema_errors(
    actual_schema: StructType, expected_schema: StructType
) -> list[str]:
    """Return errors for missing columns and type mismatches. Forecast issue time is optional."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in expected_schema:
        if field.name not in actual_types:
            if field.name != ISSUE_TIME:
                errors.append(f"column {field.name} is missing")
        elif not _is_compatible_type(field.dataType, actual_types[field.name]):
            mismatch = f"{actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            errors.append(f"column {field.name} is {mismatch}")
    return errors


def _is_compatible_type(expected: DataType, actual: DataType) -> bool:
    compatible_types = {
        DoubleType: NumericType,
        LongType: IntegralType,
        TimestampNTZType: (TimestampNTZType, TimestampType),
    }
    return isinstance(actual, compatible_types.get(type(expected), type(expected)))


def normalise_columns(df: DataFrame, expected_schema: StructType) -> DataFrame:
    """Cast to the expected types, rename ``date_forecast`` to ``time`` and replace NaN with null.

    In Spark, NaN propagates through averages and compares greater than any number, so it must be
    replaced at read time.
    """
    column_types = {
        field.name: field.dataType for field in (*df.schema, *expected_schema)
    }
    existing_columns = set(df.columns)
    select_exprs = []
    for name, data_type in column_types.items():
        expr = quoted(name) if name in existing_columns else "NULL"
        if name in expected_schema.names:
            expr = f"CAST({expr} AS {data_type.simpleString()})"
        if isinstance(data_type, (DoubleType, FloatType)):
            expr = f"nanvl({expr}, CAST(NULL AS {data_type.simpleString()}))"
        select_exprs.append(f"{expr} AS {quoted(TIME if name == VALID_TIME else name)}")
    return df.selectExpr(*select_exprs)
