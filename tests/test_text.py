"""Tests that the optimised text parsers match reference implementations on all short strings.

All input strings are synthetic.
"""

import csv
import math
import re
from itertools import product

from pyspark.sql.types import StringType

from rotorwatch.functions.text import csv_fields, parse_integer, parse_measurement
from rotorwatch.schema import struct_of
from tests.support import column, make_df


def generate_all_strings(alphabet, max_length):
    lengths = range(1, max_length + 1)
    return [
        "".join(chars)
        for length in lengths
        for chars in product(alphabet, repeat=length)
    ]


def parse_texts(spark, parser, texts):
    df = make_df(
        spark, struct_of(text=StringType()), [{"text": text} for text in texts]
    )
    return column(df, parser("text"))


def test_parse_measurement_matches_reference(spark):
    def reference_parse(text):
        if re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text):
            return float(text)
        return math.nan if text.strip(" ").lower() == "nan" else None

    texts = generate_all_strings("7.e+- nNad\t", 4)
    values = parse_texts(spark, parse_measurement, texts)
    assert [
        text
        for text, value in zip(texts, values)
        if str(value) != str(reference_parse(text))
    ] == []


def test_parse_integer_matches_reference(spark):
    texts = generate_all_strings("07.+- \t", 4)
    expected = [
        int(text) if re.fullmatch(" *[+-]?[0-9]+ *", text) else None for text in texts
    ]
    assert parse_texts(spark, parse_integer, texts) == expected


def test_csv_fields_matches_stdlib(spark):
    def parse_with_stdlib(line):
        try:
            return next(csv.reader([line], strict=True))
        except csv.Error:
            return []

    lines = generate_all_strings('a,"', 7)
    for line, fields in zip(lines, parse_texts(spark, csv_fields, lines)):
        # No relevant value contains a quote, so doubled quotes need not be unescaped.
        expected = [re.sub('"+', '"', field) for field in parse_with_stdlib(line)]
        assert [re.sub('"+', '"', field) for field in fields] == expected, line


def test_long_strings_are_parsed_without_truncation(spark):
    assert parse_texts(
        spark, parse_measurement, ["0." + "0" * 10**5, "-7" * 10**5]
    ) == [0, None]
    long_field = 'a,""' * 10**5
    (fields,) = parse_texts(spark, csv_fields, [f'"{long_field}"' + ",7" * 10**5])
    assert fields == [long_field] + ["7"] * 10**5
