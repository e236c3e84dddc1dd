"""Array expressions for operators that run entirely in the JVM."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    get,
    greatest,
    length,
    lit,
    log2,
    octet_length,
    sequence,
    size,
    struct,
    transform,
    when,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and apply `func` to the result.

    Without this, Spark re-evaluates an expression inside a lambda for every array element.
    """
    return transform(F.array(value), lambda bound: func(bound))[0]


def running(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return an array's prefix sums, or its inclusive scan with another associative `combine`.

    Each pass doubles the stride (Hillis-Steele scan). This takes O(n log n) steps, whereas
    appending to an array one element at a time would take O(n^2).
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)

        def combine_at(x: Column, i: Column) -> Column:
            return when(i >= stride, combine(get(acc, i - stride), x)).otherwise(x)

        return transform(acc, combine_at)

    def scan(array: Column) -> Column:
        max_exponent = log2(greatest(size(array), lit(1))).cast("int")
        return aggregate(sequence(lit(0), max_exponent), array, scan_step)

    return bind(values, scan)


def text_end_offsets(texts: Column) -> Column:
    """Return each text's end offset in the concatenated string, in `chars` and UTF-8 `bytes`."""

    def make_offset(n_chars: Column, n_bytes: Column) -> Column:
        return struct(n_chars.alias("chars"), n_bytes.alias("bytes"))

    return running(
        transform(texts, lambda text: make_offset(length(text), octet_length(text))),
        lambda a, b: make_offset(a["chars"] + b["chars"], a["bytes"] + b["bytes"]),
    )
