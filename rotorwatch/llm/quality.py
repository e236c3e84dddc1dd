"""Quality filters with adaptive thresholds per language and source.

Typical word lengths and symbol ratios differ between German and English, or between a forum and a
manual. Each signal's distribution is therefore summarised in a quantile sketch per language and
source, and a document is rejected if it falls far outside its own group's interquartile range.

The sketch counts values in logarithmic buckets (Masson et al., "DDSketch", 2019). Sketches merge
losslessly by summing counts: across tasks before the shuffle, to avoid skew from large sources;
across sources, as a fallback for small ones; and across runs through `merge_sketches`.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    max_by,
    sequence,
    size,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from rotorwatch.cluster import materialize
from rotorwatch.llm.batches import Columns, annotate, as_bytes, temp_column_name
from rotorwatch.operators.joins import lookup_join

GROUP_COLUMNS = ("lang", "source")
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Tukey's fences for extreme outliers: the number of IQRs allowed beyond the quartiles.
IQR_MULTIPLIER = 3.0
MIN_GROUP_DOCUMENTS = 100
# Tail length is measured from a quartile to the quantile that excludes this fraction of documents.
TAIL_SHARE = 0.01

RELATIVE_ERROR = 0.005
_BUCKET_RATIO = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_SMALLEST_VALUE = 1e-6


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts with an upper threshold, and also a lower one if `two_sided`.

    An IQR below `narrow_spread` is treated as degenerate, as when most documents contain no
    symbols. The length of the group's longer tail is then used instead, capped at `narrow_spread`.
    A group may have no tail either, so the fences always allow a margin of at least `stray`: the
    amount that one long word, symbol, repeated line or repeated phrase adds to a short document.
    """

    name: str
    count: str
    per: str
    narrow_spread: float
    stray: float
    two_sided: bool = False

    def value(self) -> Column:
        """Compute the ratio from a document's count columns; null if it has no words."""
        return try_divide(self.count, self.per)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.5, 25 / MIN_WORDS, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", 0.03, 1 / MIN_WORDS),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.1, 1 / 5),
    Signal("repeated_words", "n_repeat_words", "n_words", 0.1, 6 / MIN_WORDS),
)


def with_quality_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the `COUNT_COLUMNS` (all 0 for null text) and the `base_failed` flag.

    Words are split on ASCII whitespace. A duplicate line is a non-blank line equal to an earlier
    one. A repeated word is part of a trigram that occurs more than once in the text. A text fails
    the base rule if it has fewer than 50 words or more than half of them are repeated.
    """
    counts_df = annotate(
        docs,
        text,
        _compute_batch_counts,
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return counts_df.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def build_sketch(counts_df: DataFrame, by: Sequence[str] = GROUP_COLUMNS) -> DataFrame:
    """Build a quantile sketch: the document count `n` per `group`, `signal` and `bucket`.

    `group` is an array of the `by` column values. Null is treated as a regular group value.
    """
    values = array(*[struct(lit(signal.name), signal.value()) for signal in SIGNALS])
    unpivoted_df = counts_df.select(
        _group_key(by).alias("group"), inline(values).alias("signal", "value")
    )
    bucket = ceil(
        log(greatest("value", lit(_SMALLEST_VALUE))) / math.log(_BUCKET_RATIO)
    )
    grouped = unpivoted_df.dropna(subset="value").groupBy(
        "group", "signal", bucket.alias("bucket")
    )
    return grouped.agg(F.count("*").alias("n"))


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Merge sketches by summing their bucket counts."""
    union_df = reduce(DataFrame.unionByName, sketches)
    return union_df.groupBy("group", "signal", "bucket").agg(F.sum("n").alias("n"))


def thresholds(
    sketches: DataFrame,
    spreads: float = IQR_MULTIPLIER,
    min_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Compute `low` and `high` thresholds per `group` and `signal`, with the `scope` used for each.

    A group with fewer than `min_documents` falls back to the narrowest scope that has enough: its
    language, or else the whole corpus.
    """
    depths = sequence(lit(0), size("group"))
    scope = explode(transform(depths, lambda depth: F.slice("group", 1, depth)))
    rollup_df = merge_sketches(sketches.withColumn("group", scope)).withColumnRenamed(
        "group", "scope"
    )
    eligible_df = _compute_quartiles(rollup_df).filter(
        (col("total") >= min_documents) | (size("scope") == 0)
    )
    candidates_df = (
        sketches.select("group", "signal").distinct().withColumn("scope", scope)
    )
    stats = struct("scope", "lower", "upper", "spread")
    narrowest = max_by(stats, size("scope")).alias("chosen")
    selected_df = (
        candidates_df.join(eligible_df, ["scope", "signal"])
        .groupBy("group", "signal")
        .agg(narrowest)
    )
    margin = spreads * col("chosen.spread")
    is_two_sided = col("signal").isin(
        [signal.name for signal in SIGNALS if signal.two_sided]
    )
    return selected_df.select(
        "group",
        "signal",
        when(is_two_sided, col("chosen.lower") - margin).otherwise(0.0).alias("low"),
        (col("chosen.upper") + margin).alias("high"),
        "chosen.scope",
    )


def apply_thresholds(
    counts_df: DataFrame, thresholds_df: DataFrame, by: Sequence[str] = GROUP_COLUMNS
) -> DataFrame:
    """Add `outliers` (the signals outside their group's thresholds) and the `kept` flag.

    A document is kept if it passes the base rule and has no outliers. If its group has no
    thresholds, only the base rule applies.
    """
    join_key = temp_column_name()
    threshold_cols = {
        f"{join_key}_{signal.name}_{bound}": F.max(
            when(col("signal") == signal.name, col(bound))
        )
        for signal in SIGNALS
        for bound in ("low", "high")
    }
    pivoted_df = thresholds_df.groupBy(xxhash64(to_json("group")).alias(join_key)).agg(
        *[threshold.alias(name) for name, threshold in threshold_cols.items()]
    )
    keyed_df = counts_df.withColumn(join_key, xxhash64(to_json(_group_key(by))))
    joined_df = lookup_join(keyed_df, materialize(pivoted_df), join_key, "left")

    def label_outlier(signal: Signal) -> Column:
        low = col(f"{join_key}_{signal.name}_low")
        high = col(f"{join_key}_{signal.name}_high")
        return when(~signal.value().between(low, high), signal.name)

    outliers = array_compact(array(*map(label_outlier, SIGNALS)))
    flagged_df = joined_df.withColumn("outliers", outliers).drop(
        join_key, *threshold_cols
    )
    return flagged_df.withColumn("kept", ~col("base_failed") & (size("outliers") == 0))


def assess_quality(
    docs: DataFrame,
    by: Sequence[str] = GROUP_COLUMNS,
    spreads: float = IQR_MULTIPLIER,
    min_documents: int = MIN_GROUP_DOCUMENTS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's key, group, counts and quality flags, using thresholds fitted on all rows.

    The text is read once and never shuffled. Duplicate rows are counted and assessed individually.
    """
    counts_df = materialize(
        with_quality_counts(docs.select(key, *by, text), text).drop(text)
    )
    thresholds_df = thresholds(
        materialize(build_sketch(counts_df, by)), spreads, min_documents
    )
    return apply_thresholds(counts_df, thresholds_df, by)


def filter_by_quality(
    docs: DataFrame,
    thresholds_df: DataFrame,
    by: Sequence[str] = GROUP_COLUMNS,
    text: str = "text",
) -> DataFrame:
    """Return the rows that pass the base rule and the given thresholds, unchanged."""
    row_col = temp_column_name()
    counts_df = with_quality_counts(
        docs.select(struct("*").alias(row_col), *by, text), text
    ).drop(text)
    return (
        apply_thresholds(counts_df, thresholds_df, by)
        .filter("kept")
        .select(f"{row_col}.*")
    )


def _group_key(by: Sequence[str]) -> Column:
    return array(*[col(name).cast("string") for name in by]).cast("array<string>")


def _compute_quartiles(sketches: DataFrame) -> DataFrame:
    """Compute the `lower` and `upper` quartiles and the `spread` per scope and signal.

    Each window partition has one row per bucket, so a few thousand rows at most.
    """
    window = Window.partitionBy("scope", "signal")
    value = 2 * F.pow(lit(_BUCKET_RATIO), "bucket") / (_BUCKET_RATIO + 1)
    narrow_spread = coalesce(
        *[when(col("signal") == s.name, s.narrow_spread) for s in SIGNALS]
    )
    min_margin = coalesce(*[when(col("signal") == s.name, s.stray) for s in SIGNALS])
    rank_cols = {
        "size": F.sum("n").over(window),
        "rank": F.sum("n").over(window.orderBy("bucket")),
    }
    lower, upper = col("lower"), col("upper")

    def quantile(probability: float) -> Column:
        return F.min(when(col("rank") >= probability * col("size"), value))

    quartiles = {
        "lower": quantile(0.25).over(window),
        "upper": quantile(0.75).over(window),
    }
    ranked_df = sketches.withColumns(rank_cols).withColumns(
        {"total": col("size"), **quartiles}
    )
    # Exclude outliers beyond the widest possible fences so they do not inflate the tail lengths.
    max_margin = IQR_MULTIPLIER * greatest(upper - lower, narrow_spread)
    inliers_df = ranked_df.filter(
        value.between(lower - max_margin, upper + max_margin)
    ).withColumns(rank_cols)
    tail_length = greatest(
        quantile(1 - TAIL_SHARE) - upper, lower - quantile(TAIL_SHARE)
    )
    spread = greatest(
        upper - lower, least(tail_length, narrow_spread), min_margin / IQR_MULTIPLIER
    )
    return inliers_df.groupBy("scope", "signal", "total", "lower", "upper").agg(
        spread.alias("spread")
    )


def _compute_batch_counts(texts: pa.Array) -> Columns:
    return list(zip(*map(_compute_text_counts, as_bytes(texts))))


def _compute_text_counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode()),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(map(b" ".join, zip(words, words[1:], words[2:])))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    is_repeated = (
        np.fromiter(map(trigram_counts.__getitem__, trigrams), np.int64, len(trigrams))
        > 1
    )
    return np.count_nonzero(np.convolve(is_repeated, [1, 1, 1]))
