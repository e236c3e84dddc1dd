"""Tests for the suffix automaton (against brute force) and benchmark decontamination."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rotorwatch.llm import queries, sql
from rotorwatch.llm.decontamination import (
    BenchmarkIndex,
    decontaminate,
    find_contamination,
)
from rotorwatch.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    get_executed_plan,
    generate_text,
    run_sql,
    add_conflicting_columns,
)

# Synthetic benchmark items.
QUESTION = (
    "Which river flows past the old mill and under the three stone bridges of Grünau?"
)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, "Name two moons."),
    (9, "name TWO moons"),
    (3, None),
    (4, "?!"),
]
sequences = st.lists(st.integers(0, 2), max_size=14)


def build(spark, items=BENCHMARK_ITEMS, **kwargs):
    return BenchmarkIndex.build(
        spark.createDataFrame(items, "item_id long, text string"), **kwargs
    )


@pytest.fixture(scope="module")
def index(spark):
    return build(spark)


def contains_sublist(values, sublist):
    return any(values[i : i + len(sublist)] == sublist for i in range(len(values)))


@settings(deadline=None, max_examples=400)
@given(
    st.lists(sequences, max_size=5),
    st.lists(st.integers(0, 3), max_size=30),
    st.integers(1, 6),
    st.sampled_from([1, 2, 5, 100]),
)
def test_automaton_finds_all_windows_and_longest_match(
    items, words, max_width, lane_words
):
    widths = [min(max_width, len(item)) for item in items]
    automaton = SuffixAutomaton.of(items, widths)
    batches = automaton.occurrences(
        np.array(words, int), np.zeros(len(words), bool), lane_words
    )
    matches = set()
    for end, window, match_length in (
        match for batch in batches for match in zip(*batch)
    ):
        matches |= {
            (end, automaton.widths[window], item)
            for item in automaton.items_with(window)
        }
        starts = [
            i
            for i in range(end)
            if any(contains_sublist(item, words[i:end]) for item in items)
        ]
        assert match_length == end - min(starts)
    assert matches == {
        (end, width, item_index)
        for item_index, width in enumerate(widths)
        for end in range(width, len(words) + 1)
        if width and contains_sublist(items[item_index], words[end - width : end])
    }


@pytest.mark.parametrize("block_bytes", [40, 10_000])
def test_match_length_boundaries_with_single_or_multiple_blocks(spark, block_bytes):
    words = QUESTION.split()
    texts = [
        "😀 é, " + "\n".join(words[:10]).upper() + " -- NAME two... moons!",
        " ".join(words[:9]),
        " ".join(words[9:]),
        f"{generate_text(300_000, 1)} {QUESTION}",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, texts), "n_hit", "spans", "item_id"
    )
    rows = collect_by_id(
        find_contamination(docs_df, build(spark, block_bytes=block_bytes))
    )
    assert {doc_id for doc_id, row in rows.items() if row.contaminated} == {0, 3}
    assert (rows[0].n_words, rows[0].n_hit, rows[0].item_ids) == (15, 13, ["10", "9"])
    assert [texts[0][start:end] for start, end in rows[0].spans] == [texts[0][5:-1]]
    assert (rows[3].n_words, rows[3].n_hit, rows[3].longest_match) == (300_015, 15, 15)
    assert [rows[doc_id].n_words for doc_id in (4, 5, 6, 9)] == [0, 0, 0, 6]


def test_large_benchmark_is_deduplicated_and_split_into_blocks(spark):
    items = [(n, generate_text(30, n)) for n in range(200)]
    index = build(spark, items + items[:1] * 2000, block_bytes=8000)
    assert len(index.files) == -(
        -sum(len(f"{n}{text}".encode()) for n, text in items) // 8000
    )
    rows = collect_by_id(
        find_contamination(make_documents_df(spark, [text for _, text in items]), index)
    )
    assert [(rows[n].n_hit, rows[n].item_ids) for n in range(200)] == [
        (30, [str(n)]) for n in range(200)
    ]


def test_min_item_share_allows_partial_matches(spark):
    docs_df = make_documents_df(
        spark, ["two moons", "moons", " ".join(QUESTION.split()[:8])]
    )
    rows = collect_by_id(find_contamination(docs_df, build(spark, min_item_share=0.5)))
    assert [rows[doc_id].n_hit for doc_id in range(3)] == [2, 0, 8]


def test_removes_matches_and_preserves_other_text(spark, index):
    clean_text = generate_text(40, 1)
    texts = [
        f"{clean_text}: {QUESTION} Yes.",
        f"{clean_text} name name two moons two moons.",
        QUESTION,
    ]
    docs_df = make_documents_df(
        spark, [*texts, *EDGE_CASE_TEXTS, "twice", "twice"], [*range(12), None, None]
    )
    cleaned_df = decontaminate(add_conflicting_columns(docs_df, "n_hit"), index)
    expected = [
        f"{clean_text}: ? Yes.",
        f"{clean_text} .",
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
    ]
    assert [row.text for row in cleaned_df.collect()] == expected
    assert (
        "Exchange" not in get_executed_plan(cleaned_df)
        and get_executed_plan(cleaned_df).count("ArrowEvalPython") == 1
    )


def test_handles_empty_corpus_and_empty_benchmark(spark, index):
    assert find_contamination(make_documents_df(spark, []), index).collect() == []
    for items in ([], [(None, None)]):
        (row,) = find_contamination(
            make_documents_df(spark, [QUESTION]), build(spark, items)
        ).collect()
        assert (row.n_words, row.n_hit, row.item_ids) == (15, 0, [])


def test_benchmark_overlap_query_matches_sql(spark, sample_dir):
    rows = sorted(queries.benchmark_overlap(spark, sample_dir).collect())
    assert rows == sorted(run_sql(sample_dir, sql.statement("benchmark_overlap")))
    assert any(row.contaminated for row in rows)
