"""Test token encoding, the Elias-Fano index and token file round trips."""

import math
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rotorwatch.llm import elias_fano, queries, token_files, tokens
from rotorwatch.llm.token_files import TokenShard, read_token_files, write_token_files
from rotorwatch.llm.tokens import Encoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)

EOS_TOKEN_ID = 2


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder.load(spark, queries.TOKENIZER_FILE, EOS_TOKEN_ID)


@settings(deadline=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 9)).map(sorted))
def test_elias_fano_round_trips_sorted_values(values):
    index = elias_fano.EliasFano(elias_fano.encode(np.array(values, np.int64)))
    assert index.between(0, len(index)).tolist() == values == list(index)


def test_elias_fano_selects_across_samples_in_near_optimal_space():
    values = np.cumsum(np.random.default_rng(1).geometric(1 / 1000, 5000))
    encoded = elias_fano.encode(values)
    index = elias_fano.EliasFano(encoded)
    for start, stop in [
        (0, 256),
        (255, 257),
        (256, 512),
        (1000, 4000),
        (4999, 5000),
        (7, 7),
    ]:
        assert index.between(start, stop).tolist() == values[start:stop].tolist()
    assert 8 * len(encoded) / len(values) < math.log2(values[-1] / len(values)) + 2.25


def test_elias_fano_rejects_descending_values():
    with pytest.raises(ValueError):
        elias_fano.encode(np.array([2, 1]))


@settings(deadline=None, max_examples=300)
@given(
    st.text("aZéßİǅ's.,!9 \n\x0b\x1c\x85\u00a0\u0301")
    | st.text()
    | st.sampled_from(EDGE_CASE_TEXTS[1:])
)
def test_per_word_encoding_matches_reference(encoder, plain_ids, text):
    assert encoder.encode(pa.array([text]))[0].tolist() == [
        *plain_ids(text),
        EOS_TOKEN_ID,
    ]


def test_encoding_matches_reference_with_full_cache_and_long_words(
    encoder, plain_ids, monkeypatch
):
    monkeypatch.setattr(tokens, "MAX_CACHED_WORDS", 10)
    text = generate_text(500, 1).replace("ba ", "ba. ") + " " + "kelimo" * 20_000
    assert encoder.encode(pa.array([text]))[0].tolist() == [
        *plain_ids(text),
        EOS_TOKEN_ID,
    ]


def test_encoder_supports_whitespace_preserving_tokenizer_and_32_bit_ids(spark):
    path = str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = "Two  spaces,\n\tand a tab."
    token_ids, _ = Encoder.load(spark, path, 70_000).encode(pa.array([text]))
    assert token_ids.tolist() == [*Tokenizer.from_file(path).encode(text).ids, 70_000]


def test_token_files_round_trip_edge_case_rows(
    spark, encoder, plain_ids, tmp_path, many_tasks
):
    texts = [
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        "same id",
        "no id",
        generate_text(200_000, 1),
    ]
    doc_ids = [2**63 - 1, -(2**63), 9, 8, 7, 6, 5, 4, 3, 20, 20, 20, None, 1]
    docs = add_conflicting_columns(
        make_documents_df(spark, texts, doc_ids), "tie", "start", "ids", "part"
    )
    location = str(tmp_path / "with space%")
    write_token_files(docs, location, encoder, shard_tokens=5)

    rows = sorted(
        read_token_files(spark, location).collect(), key=lambda row: row.start
    )
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    expected = [
        (doc_id, [*plain_ids(text), EOS_TOKEN_ID])
        for doc_id, text in zip(doc_ids, texts)
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert [doc_id for doc_id, _ in actual] == [
        None,
        *sorted(doc_id for doc_id in doc_ids if doc_id is not None),
    ]
    assert [row.n_tokens for row in rows] == [len(token_ids) for _, token_ids in actual]
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows[:-1]]),
    ]


def test_shard_supports_random_access_and_orphan_files_are_ignored(
    spark, encoder, plain_ids, tmp_path
):
    texts = [generate_text(n % 9, n) for n in range(600)]
    write_token_files(
        make_documents_df(spark, texts, range(0, 1800, 3)), str(tmp_path), encoder
    )
    (file,) = (tmp_path / "shards").iterdir()
    with TokenShard.open(str(file)) as shard:
        assert shard.document(3 * 517).tolist() == [
            *plain_ids(texts[517]),
            EOS_TOKEN_ID,
        ]
        with pytest.raises(KeyError):
            shard.document(4)
        index_bytes = file.stat().st_size - 2 * shard.boundaries[len(shard)]
    assert index_bytes < 2 * len(texts)

    # Simulate a partially written file left by a lost executor.
    orphan_file = file.with_name("000000-0000-lost.tokens")
    orphan_file.write_bytes(file.read_bytes()[:1000])
    assert read_token_files(spark, str(tmp_path)).count() == len(texts)
    with pytest.raises(ValueError), TokenShard.open(str(orphan_file)):
        pass


def test_token_files_round_trip_empty_input(spark, encoder, tmp_path):
    write_token_files(make_documents_df(spark, []), str(tmp_path), encoder)
    assert token_files.read_token_files(spark, str(tmp_path)).collect() == []


def test_query_matches_reference_encoding(spark, sample_dir, plain_ids):
    expected, start = [], 0
    for row in sorted(queries.read_table(spark, sample_dir, "documents").collect()):
        token_ids = np.array([*plain_ids(row.text), EOS_TOKEN_ID], "<u4")
        expected.append((row.doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert sorted(queries.token_file_index(spark, sample_dir).collect()) == expected
