"""Tests for quality counts (against a pure Python reference) and per-group thresholds."""

import re

import numpy as np
import pytest

from rotorwatch.llm import quality, queries
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    WORDS,
    collect_by_id,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)


def reference_counts(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    trigram_starts = {}
    for i in range(len(words) - 2):
        trigram_starts.setdefault(tuple(words[i : i + 3]), []).append(i)
    repeated_positions = {
        i + k
        for starts in trigram_starts.values()
        if starts[1:]
        for i in starts
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def generate_hashtag_text(n_words, seed):
    return generate_text(n_words, seed, [f"#{word}" for word in WORDS])


@pytest.fixture(scope="module")
def mixed(spark):
    """Return hashtag-only forum posts, plus documents from large, tiny and null sources."""
    rows = [(n, generate_hashtag_text(80, n), "en", "forum", None) for n in range(120)]
    rows += [(200 + n, generate_text(80, n), "en", "news", None) for n in range(600)]
    rows += [(900 + n, generate_text(80, n), None, None, None) for n in range(110)]
    outliers = [
        (-1, "en", "news"),
        (-2, "en", "tiny"),
        (-3, None, None),
        (-4, "xx", None),
    ]
    rows += [
        (doc_id, generate_hashtag_text(80, doc_id), lang, source, None)
        for doc_id, lang, source in outliers
    ]
    rows += [(-5, " ".join(word * 9 for word in WORDS[:80]), "en", "news", None)]
    return spark.createDataFrame(
        rows + [(None, None, None, None, None)] * 2, DOCUMENTS_SCHEMA
    )


def test_counts_match_reference_for_edge_cases_and_base_thresholds(spark):
    unique_words = [f"w{n}" for n in range(100)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a b\n\n \na b\na b\r\n \na b",
        "x x x x",
        "<a> #1 & 50% | $*",
        " ".join(unique_words[:49]),
        " ".join(unique_words[:50]),
        " ".join(unique_words[:75] + unique_words[:25]),
        " ".join(unique_words[:74] + unique_words[:25]),
        generate_text(100_000, 1, WORDS[:60]),
    ]
    rows = collect_by_id(
        quality.with_quality_counts(
            add_conflicting_columns(
                make_documents_df(spark, texts), "n_words", "base_failed"
            )
        )
    )
    for doc_id, row in rows.items():
        actual = tuple(
            row[name] for name in (*quality.COUNT_COLUMNS[:5], "base_failed")
        )
        assert actual == reference_counts(texts[doc_id])
    assert [rows[len(texts) - n].base_failed for n in (5, 4, 3, 2)] == [
        True,
        False,
        False,
        True,
    ]


def test_uses_per_group_thresholds_with_fallback_for_small_groups(mixed):
    rows = quality.assess_quality(
        add_conflicting_columns(mixed, "kept", "group", "signal")
    ).collect()
    assert {row.doc_id: row.outliers for row in rows if not row.kept} == {
        **dict.fromkeys([-1, -2, -3, -4], ["symbols"]),
        -5: ["word_length"],
        None: [],
    }
    assert len(rows) == mixed.count()


def test_thresholds_use_distribution_tail_when_iqr_is_zero(spark):
    symbol_counts = {
        "plain": [0] * 200 + [1, 12],
        "littered": [0] * 200 + [1, 12] + [200] * 20,
        "prices": [0] * 170 + [2] * 30 + [5, 12],
        "manual": [0] * 170 + [5] * 30 + [12, 17],
    }
    cases = [
        (source, count) for source, counts in symbol_counts.items() for count in counts
    ]
    rows = [
        (n, generate_text(200, n) + "#" * count, "en", source, None)
        for n, (source, count) in enumerate(cases)
    ]
    verdicts = quality.assess_quality(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    ).collect()
    assert {cases[row.doc_id] for row in verdicts if not row.kept} == {
        ("plain", 12),
        ("littered", 12),
        ("littered", 200),
        ("prices", 12),
        ("manual", 17),
    }


def test_sketches_merge_exactly_and_stay_within_relative_error(mixed):
    counts_df = quality.with_quality_counts(mixed).cache()
    full_sketch_df = quality.build_sketch(counts_df)
    partial_sketches = [
        quality.build_sketch(counts_df.filter(f"pmod(doc_id, 2) = {n}")) for n in (0, 1)
    ]
    merged_sketch_df = quality.merge_sketches(*partial_sketches)
    assert sorted(merged_sketch_df.collect(), key=str) == sorted(
        full_sketch_df.collect(), key=str
    )

    thresholds = (
        quality.thresholds(full_sketch_df, spreads=0)
        .filter("signal = 'word_length'")
        .collect()
    )
    by_group = {tuple(row.group): row for row in thresholds}
    news_word_lengths = [
        row.word_chars / row.n_words
        for row in counts_df.filter("source = 'news'").collect()
    ]
    exact_quartiles = np.quantile(
        news_word_lengths, [0.25, 0.75], method="inverted_cdf"
    )
    assert by_group["en", "news"][2:4] == pytest.approx(
        exact_quartiles, rel=quality.RELATIVE_ERROR
    )
    assert (by_group["en", "tiny"].scope, by_group["xx", None].scope) == (["en"], [])


def test_filters_by_precomputed_thresholds_without_broadcast(mixed, as_if_huge):
    thresholds_df = quality.thresholds(
        quality.build_sketch(quality.with_quality_counts(mixed.filter("lang = 'en'")))
    )
    docs_df = add_conflicting_columns(mixed, "kept", "n_words")
    filtered_df = quality.filter_by_quality(docs_df, thresholds_df)
    assert filtered_df.columns == docs_df.columns
    assert {row.doc_id for row in docs_df.exceptAll(filtered_df).collect()} == {
        -1,
        -2,
        -5,
        None,
    }


def test_empty_input_returns_no_verdicts(spark):
    assert quality.assess_quality(make_documents_df(spark, [])).collect() == []


def test_quality_verdicts_query_matches_reference_and_keeps_good_documents(
    spark, sample_dir
):
    verdicts = collect_by_id(queries.quality_verdicts(spark, sample_dir))
    for row in queries.read_table(spark, sample_dir, "documents").collect():
        assert verdicts[row.doc_id][1:7] == reference_counts(row.text)
    labels = queries.read_table(spark, sample_dir, "labels").collect()
    high_quality_rows = [verdicts[row.doc_id] for row in labels if row.quality == 1]
    assert (
        np.mean([row.kept for row in high_quality_rows if not row.base_failed]) > 0.95
    )
    assert not any(row.kept and row.base_failed for row in verdicts.values())
