"""DataFrame reshaping and query plan helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, struct


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into `rows`, each a mapping of column names to SQL expressions."""
    structs = (
        f"struct({', '.join(f'{sql} AS {name}' for name, sql in row.items())})"
        for row in rows
    )
    return expr(f"inline(array({', '.join(structs)}))")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame from literal rows in the format accepted by `explode_rows`."""
    return spark.sql("SELECT 1").select(explode_rows(rows))


def filter_non_null(df: DataFrame, *column_names: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike `dropna`, this allows predicate pushdown."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in column_names))


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add or replace columns, evaluating each once per row regardless of downstream use.

    Spark inlines a projected expression into every downstream filter on it, which would parse the
    same text repeatedly. A single-row generator acts as an optimization barrier to prevent this.
    """
    record = struct(*[column.alias(name) for name, column in columns.items()])
    passthrough_columns = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_columns, inline(array(record)))
