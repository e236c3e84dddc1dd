"""Tests that each stage removes only its target content. Toxic text and secrets are synthetic."""

from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from rotorwatch.cluster import materialize
from tests.llm.support import make_documents_df, generate_text, add_conflicting_columns

BENCHMARK_ITEM = "how many sails has the seventh windmill on the road to the coast"
CLEAN_DOCS = {doc_id: generate_text(90, doc_id) for doc_id in range(150)}
TOXIC_DOCS = {
    doc_id: f"{generate_text(40, doc_id)} dunce {generate_text(40, -doc_id)} dunce"
    for doc_id in range(200, 230)
}
LEAKING = f"{generate_text(60, 300)}. {BENCHMARK_ITEM}."
TELLING = f"{generate_text(60, 301)} password=hunter2hunter2"
LONG_TEXT = generate_text(50_000, 306)
EDGE_CASE_DOCS = {
    300: LEAKING,
    301: TELLING,
    302: BENCHMARK_ITEM,
    303: CLEAN_DOCS[5],
    304: None,
    305: "",
    306: LONG_TEXT,
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(doc_id in TOXIC_DOCS))
        for doc_id in [*CLEAN_DOCS, *TOXIC_DOCS]
        if doc_id % 3
    ]
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    make_documents_df(spark, []).write.parquet(f"{corpus_dir}/documents.parquet")
    return str(corpus_dir)


def test_each_stage_produces_expected_output(spark, data_dir, plain_ids):
    texts = CLEAN_DOCS | TOXIC_DOCS | EDGE_CASE_DOCS | {None: "a row without an id"}
    docs_df = make_documents_df(spark, [*texts.values(), CLEAN_DOCS[7]], [*texts, 7])
    docs_df = add_conflicting_columns(
        docs_df, "score", "fingerprint", "spans", "secrets", "ids"
    )
    rows_by_stage = {}
    for stage_name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, data_dir))
        assert result_df.dtypes == docs_df.dtypes
        docs_df, rows_by_stage[stage_name] = result_df, result_df.collect()

    def get_stage_texts(stage_name):
        return {row.doc_id: row.text for row in rows_by_stage[stage_name]}

    expected = {
        doc_id: text for doc_id, text in texts.items() if doc_id not in TOXIC_DOCS
    }
    assert (
        get_stage_texts("toxicity") == expected
        and len(rows_by_stage["toxicity"]) == len(expected) + 1
    )
    del expected[303], expected[305]
    assert get_stage_texts("near_duplicates") == expected
    assert len(rows_by_stage["near_duplicates"]) == len(expected)
    del expected[302]
    expected[300] = LEAKING.replace(BENCHMARK_ITEM, "")
    assert get_stage_texts("decontamination") == expected
    expected[301] = TELLING.replace("hunter2hunter2", "[SECRET]")
    assert get_stage_texts("secrets") == expected
    assert all(
        row.n_chars == (len(row.text or "") or None) for row in rows_by_stage["secrets"]
    )
    assert {row[5:] for row in rows_by_stage["secrets"]} == {("extra",) * 6}

    packed_tokens = defaultdict(list)
    for row in (
        corpus_pipeline.pack_sequences(spark, docs_df, data_dir)
        .orderBy("start")
        .collect()
    ):
        packed_tokens[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert packed_tokens == {
        doc_id: [*plain_ids(text), 1] for doc_id, text in expected.items()
    }


def test_empty_input_returns_no_pieces(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir).collect() == []
