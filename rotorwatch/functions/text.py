"""Strict parsing and formatting of integers, numbers and timestamps from sensors and files.

Spark's casts are too lenient here: they accept `7.5F`, `inf` and `2026-05-31T01`. Each cast is
therefore paired with regex validation. Leading and trailing spaces are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

INTEGER = r"[+-]?[0-9]++"
# Characters allowed in decimals and `nan`. A signed `NaN` is rejected.
NUMBER_CHARACTERS = r"[0-9.eEnNaA ]*+(?:[+-](?!N)[0-9.eEnNaA ]*+)*+"
ISO_TIME = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"[T ](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
    r"(?:Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00))?"
)
# A quoted or unquoted CSV field and its trailing comma. Unquoted fields cannot start with a quote.
CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+),'


def _full_match_sql(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A *+(?:{pattern}) *+\z'"


def parse_integer(text: str, kind: str = "bigint") -> Column:
    """Parse an optionally signed integer; return null on invalid input or overflow."""
    return expr(
        f"IF({_full_match_sql(text, INTEGER)}, try_cast({text} AS {kind}), NULL)"
    )


def has_numeric_syntax(*texts: str) -> Column:
    """Check that the strings contain nothing a cast would wrongly accept as a number or `nan`.

    They are concatenated and matched once, which is much cheaper than one regex match per string.
    """
    return expr(
        _full_match_sql(f"concat_ws('', {', '.join(texts)})", NUMBER_CHARACTERS)
    )


def read_measurement(text: str) -> Column:
    """Cast a string that passed `has_numeric_syntax` to double; return null if the cast fails.

    A missing measurement (null or case-insensitive `nan`) becomes NaN. A value that overflows
    a double becomes infinite.
    """
    # The cast parses `NaN` directly, but other spellings go through an exception path.
    return expr(f"try_cast(IF({text} != 'nan', {text}, 'NaN') AS double)")


def all_finite_or_missing(*measurements: str) -> Column:
    """Check that every `read_measurement` result is finite or missing (NaN)."""
    checks = " AND ".join(
        f"abs({measurement}) != double('inf')" for measurement in measurements
    )
    return expr(f"({checks}) IS TRUE")


def parse_measurement(text: str) -> Column:
    """Validate a string and parse it with `read_measurement`; return null if it is invalid."""
    return when(has_numeric_syntax(text), read_measurement(text))


def parse_time(text: str) -> Column:
    """Parse an ISO 8601 timestamp to UTC, or null if invalid. A missing offset means UTC."""
    # Casting to timestamp_ntz drops the offset, so a nonzero offset is subtracted afterwards.
    local_ts = f"try_cast({text} AS timestamp_ntz)"
    offset = f"substr(rtrim({text}), -6)"
    is_utc = f"endswith({text}, '+00:00') OR substr({offset}, 1, 1) NOT IN ('+', '-')"
    return expr(f"""
        CASE WHEN NOT {_full_match_sql(text, ISO_TIME)} THEN NULL
             WHEN {is_utc} THEN {local_ts}
             ELSE {local_ts} - cast({offset} AS INTERVAL HOUR TO MINUTE) END
        """)


def csv_fields(line: str) -> Column:
    """Split a CSV line into fields, stripping their enclosing quotes.

    An unclosed quote yields an empty array. Doubled quotes inside a field are not unescaped.
    """
    terminated_line = f"concat({line}, ',')"
    field_pattern = r'\G"?+((?<=")(?:[^"]++|"")*+|[^,]*+)"?,'
    return expr(rf"""
        CASE WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
             WHEN {terminated_line} RLIKE r'\A(?:{CSV_FIELD})++\z'
             THEN regexp_extract_all({terminated_line}, r'{field_pattern}', 1)
             ELSE array() END
        """)


def format_time(timestamp: str) -> Column:
    """Format as ISO 8601 with a UTC offset and six fractional digits (none for whole seconds)."""
    text = f"replace(string({timestamp}), ' ', 'T')"
    return expr(
        f"concat(IF(length({text}) > 19, rpad({text}, 26, '0'), {text}), '+00:00')"
    )


def format_number(value: str) -> Column:
    """Format a double so it round-trips exactly; null and non-finite values become `nan`."""
    return expr(f"IF(abs({value}) < double('inf'), string({value}), 'nan')")
