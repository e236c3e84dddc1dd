"""Parse many small CSV files, each with its own header, from a table of lines.

Spark's CSV reader requires the same column order in all files. Instead, each header is parsed
into the positions of the known columns, and those are joined to the file's lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, regexp_replace, when

from rotorwatch.cluster import repartition_for_parallelism
from rotorwatch.functions import text
from rotorwatch.functions.numbers import concat_flag_names
from rotorwatch.operators.joins import lookup_join
from rotorwatch.operators.reshape import with_columns_evaluated_once
from rotorwatch.schema import LABEL, SENSORS

REQUIRED_COLUMNS = ("turbine_id", *SENSORS)
COLUMNS = (*REQUIRED_COLUMNS, LABEL)
BYTE_ORDER_MARK = "\ufeff"

_IS_DATA = r"line_no > 1 AND line_text NOT IN ('', '\r')"
_CONTENT = (
    r"IF(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
)


def describe_files(lines: DataFrame) -> DataFrame:
    """Return each file's data line count, header width and first position of each known column."""
    header = regexp_replace(expr(_CONTENT), f"^{BYTE_ORDER_MARK}", "")
    with_header = lines.withColumn("header", when(col("line_no") == 1, header))
    positions = {
        name: f"int(nullif(max(array_position(names, '{name}')), 0))"
        for name in COLUMNS
    }
    return (
        with_columns_evaluated_once(with_header, {"names": text.csv_fields("header")})
        .groupBy("file_id")
        .agg(
            expr(f"count_if({_IS_DATA}) AS data_lines"),
            expr("max(size(names)) AS width"),
            *[
                expr(f"{position} AS {_position_column(name)}")
                for name, position in positions.items()
            ],
        )
    )


def check_files(file_metadata: DataFrame) -> DataFrame:
    """Check each file from `describe_files` for the required columns and list any missing ones."""
    missing = concat_flag_names(
        {name: isnull(_position_column(name)) for name in REQUIRED_COLUMNS}
    )
    return file_metadata.withColumn("missing_columns", missing).selectExpr(
        "file_id",
        "missing_columns = '' AS accepted",
        "missing_columns",
        f"{_position_column(LABEL)} IS NOT NULL AS has_label",
        "data_lines",
    )


def parse_lines(lines: DataFrame, file_metadata: DataFrame) -> DataFrame:
    """Parse the data lines of accepted files. Invalid lines get a `reason` and keep `line_text`.

    A valid line has as many fields as its header, an integer turbine id, sensor values that are
    numeric, empty or `nan`, and a label that is an integer or empty.
    """
    accepted_files = file_metadata.dropna(
        subset=[_position_column(name) for name in REQUIRED_COLUMNS]
    )
    data_lines = lookup_join(
        repartition_for_parallelism(lines.filter(_IS_DATA)),
        accepted_files,
        "file_id",
        "inner",
    )
    with_content = data_lines.withColumn("content", expr(_CONTENT))
    with_fields = with_columns_evaluated_once(
        with_content, {"fields": text.csv_fields("content")}
    )
    positions = f"array({', '.join(map(_position_column, COLUMNS))})"
    selected_fields = expr(
        f"transform({positions}, place -> nullif(trim(get(fields, place - 1)), ''))"
    )
    with_cells = with_fields.withColumn("cells", selected_fields).withColumns(
        {
            _cell_column(name): expr(f"cells[{index}]")
            for index, name in enumerate(COLUMNS)
        }
    )
    parsed = with_columns_evaluated_once(
        with_cells, {name: _parse_cell(name) for name in COLUMNS}
    )
    is_valid = (
        expr(
            f"turbine_id IS NOT NULL AND isnull({LABEL}) = isnull({_cell_column(LABEL)})"
        )
        & text.all_finite_or_missing(*SENSORS)
        & text.has_numeric_syntax(*map(_cell_column, SENSORS))
    )
    reason = when(expr("size(fields) != width"), "field_count").when(
        ~is_valid, "bad_value"
    )
    return parsed.withColumn("reason", reason).selectExpr(
        "file_id",
        "line_no",
        *[
            f"nanvl({name}, NULL) AS {name}" if name in SENSORS else name
            for name in COLUMNS
        ],
        "reason",
        "IF(reason IS NULL, NULL, line_text) AS line_text",
    )


def _position_column(name: str) -> str:
    return f"{name}_position"


def _cell_column(name: str) -> str:
    return f"{name}_cell"


def _parse_cell(name: str) -> Column:
    if name in SENSORS:
        return text.read_measurement(_cell_column(name))
    return text.parse_integer(_cell_column(name), "int" if name == LABEL else "bigint")
