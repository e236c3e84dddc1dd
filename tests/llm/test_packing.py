"""Tests for Hilbert curve keys and sequence packing in curve order."""

from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pytest

from rotorwatch.llm import queries
from rotorwatch.llm.hilbert import hilbert_keys
from rotorwatch.llm.packing import assemble_sequences, pack_documents, with_curve_keys
from rotorwatch.llm.tokens import Encoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORDS,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)

EOS_TOKEN_ID = 1


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder.load(spark, queries.TOKENIZER_FILE, EOS_TOKEN_ID)


def sort_and_validate_pieces(pieces_df, sequence_length):
    """Return the sorted pieces, asserting they are contiguous and within sequence boundaries."""
    rows = sorted(pieces_df.collect(), key=lambda row: (row.sequence_id, row.offset))
    global_offset = 0
    for row in rows:
        assert (row.sequence_id, row.offset) == divmod(global_offset, sequence_length)
        assert 0 < row.length <= sequence_length - row.offset
        global_offset += row.length
    return rows


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert np.all(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1)


def test_curve_order_clusters_documents_by_topic(spark):
    topics = [WORDS[20 * topic : 20 * topic + 20] for topic in range(8)]
    texts = [generate_text(400, n, topics[n % 8]) for n in range(240)]
    sorted_rows = (
        with_curve_keys(make_documents_df(spark, texts)).orderBy("curve_key").collect()
    )
    same_topic = [
        left.doc_id % 8 == right.doc_id % 8 for left, right in pairwise(sorted_rows)
    ]
    assert np.mean(same_topic) > 0.75


def test_packs_each_token_exactly_once(spark, encoder, plain_ids, many_tasks):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(60_000, 1),
        *["a copy"] * 60,
        "no id",
        "twice",
        "twice",
    ]
    doc_ids = [*range(len(texts) - 3), None, -1, -1]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, texts, doc_ids),
        "curve_key",
        "part",
        "ids",
        "start",
        "tie",
    )
    pieces_df = pack_documents(docs_df, encoder, 64)
    rows = sort_and_validate_pieces(pieces_df, 64)

    actual = defaultdict(list)
    expected = defaultdict(list)
    for row in rows:
        assert row.start == len(actual[row.doc_id]) % row.doc_tokens
        actual[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    for doc_id, text in zip(doc_ids, texts):
        expected[doc_id] += [*plain_ids(text), EOS_TOKEN_ID]
    assert actual == expected
    assert [row.curve_key for row in rows] == sorted(row.curve_key for row in rows)
    assert (
        sort_and_validate_pieces(
            pack_documents(docs_df.repartition(5), encoder, 64), 64
        )
        == rows
    )

    sequences = sorted(assemble_sequences(pieces_df, 258, 64).collect())
    padding = np.full(64 - sequences[-1].n_tokens, 258, "<u4").tobytes()
    assert (
        b"".join(row.ids for row in sequences)
        == b"".join(row.ids for row in rows) + padding
    )
    assert [doc_id for row in sequences for doc_id in row.doc_ids] == [
        row.doc_id for row in rows
    ]


def test_skips_padding_when_length_is_power_of_two(spark):
    rows = [(n, 0, n, n, np.full(n, 7, "<u4").tobytes()) for n in (1, 3, 4, 7, 8)]
    schema = "sequence_id long, offset long, doc_id long, length long, ids binary"
    sequences = sorted(
        assemble_sequences(spark.createDataFrame(rows, schema), 0, 8).collect()
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in sequences] == [
        [7],
        [7] * 3 + [0] * 5,
        [7] * 4,
        [7] * 7 + [0],
        [7] * 8,
    ]


def test_empty_input_returns_no_pieces(spark, encoder):
    assert pack_documents(make_documents_df(spark, []), encoder).collect() == []


def test_packed_pieces_query_fills_all_sequences_except_last(spark, sample_dir):
    rows = sort_and_validate_pieces(queries.packed_pieces(spark, sample_dir), 2048)
    token_counts = {row.doc_id: row.doc_tokens for row in rows}
    assert (
        len(token_counts) == queries.read_table(spark, sample_dir, "documents").count()
    )
    assert sum(token_counts.values()) == sum(row.length for row in rows)
