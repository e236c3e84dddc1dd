"""Read Parquet and CSV input files using their declared schemas."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, trim, when
from pyspark.sql.types import IntegralType, StructField, StructType

from rotorwatch.cluster import materialize
from rotorwatch.functions.text import parse_time
from rotorwatch.operators.ordering import number_rows
from rotorwatch.schema import INPUT_TABLES, TIME, require_columns
from rotorwatch.sources.inbox import Inbox
from rotorwatch.sources.storage import Storage

ROW_ID = "row_id"


def input_location(data_dir: str, name: str) -> str:
    """Return the path of the named input table under `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(
    spark: SparkSession, data_dir: str, name: str, as_stored: bool = False
) -> DataFrame:
    """Read an input table with its declared schema, or with the file schema if `as_stored`."""
    reader = spark.read if as_stored else spark.read.schema(INPUT_TABLES[name])
    return reader.parquet(input_location(data_dir, name))


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream."""
    return Inbox(spark, input_location(data_dir, name)).stream(INPUT_TABLES[name])


def read_files(
    spark: SparkSession,
    location: str,
    schema: StructType,
    optional: Collection[str] = (),
) -> DataFrame:
    """Read a Parquet or CSV file or directory and cast it to `schema`.

    Columns are matched by name, case-insensitively. Extra columns are ignored, and missing columns
    raise an error unless listed in `optional`. CSV files must have a header. If `schema` declares
    a `row_id` that the CSV files lack, their rows are numbered in file order.
    """
    storage = Storage(spark, location)
    if not storage.exists(location):
        raise FileNotFoundError(f"no input at {location}")
    if _contains_csv(storage, location):
        return _read_csv(spark, location, schema, optional)
    raw_df = spark.read.parquet(location)
    source_columns = _present_columns(raw_df, schema, optional, location)
    return raw_df.selectExpr(
        *[
            f"cast({field.name if field.name in source_columns else 'NULL'} "
            f"AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        ]
    )


def _contains_csv(storage: Storage, location: str) -> bool:
    basename = location.rstrip("/").rpartition("/")[2]
    return ".csv" in basename.lower() or storage.any_match(f"{location}/*.{{csv,CSV}}*")


def _present_columns(
    df: DataFrame, schema: StructType, optional: Collection[str], location: str
) -> set[str]:
    columns = {name.lower() for name in df.columns}
    require_columns(
        columns, [name for name in schema.names if name not in optional], location
    )
    return columns


def _read_csv(
    spark: SparkSession, location: str, schema: StructType, optional: Collection[str]
) -> DataFrame:
    raw_df = spark.read.csv(
        location, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )
    source_columns = _present_columns(raw_df, schema, {*optional, ROW_ID}, location)
    typed_columns = [
        (_parse_cell(field) if field.name in source_columns else lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in schema
    ]
    if ROW_ID in source_columns or ROW_ID not in schema.names:
        return raw_df.select(typed_columns)
    with_position_df = raw_df.select(
        *typed_columns,
        expr("_metadata.file_name AS _file"),
        expr("_metadata.file_block_start AS _block"),
        expr("monotonically_increasing_id() AS _line"),
    )
    materialized_df = materialize(with_position_df.drop(ROW_ID))
    return number_rows(
        materialized_df, ROW_ID, [], ["_file", "_block", "_line"]
    ).select(schema.names)


def _parse_cell(field: StructField) -> Column:
    """Parse a CSV field. Blanks become null; malformed values fail the job instead."""
    name, dtype = field.name, field.dataType
    if dtype == TIME:
        value = parse_time(name)
    else:
        # Spreadsheet tools export integers as `7.0` when the column has missing values.
        text = (
            rf"regexp_replace({name}, r'\.0*$', '')"
            if isinstance(dtype, IntegralType)
            else name
        )
        value = expr(f"try_cast({text} AS {dtype.simpleString()})")
    parse_error = expr(f"raise_error(concat('unreadable {name}: ', {name}))")
    return when(trim(name) != "", coalesce(value, parse_error))
