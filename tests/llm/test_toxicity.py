"""Test the CRF against brute-force enumeration and the toxicity tagger on unseen documents."""

import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from rotorwatch.llm import crf, queries, toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)

# Synthetic toxic vocabulary: two words, plus a stem that takes arbitrary suffixes.
INSULTS = [
    "dunce",
    "oaf",
    *(f"grumpf{suffix}" for suffix in "a en ig or us ette".split()),
]
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(seed):
    rng = random.Random(seed)
    words = generate_text(80, seed).split()
    for _ in range(3):
        words.insert(rng.randrange(80), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    """Train with a few noisy or invalid labels and many near-duplicates of one toxic text."""
    texts = [
        generate_toxic_text(n) if n % 5 == 0 else generate_text(80, n)
        for n in range(400)
    ]
    texts += [f"{texts[0]} quiet harbour {n}" for n in range(100)] + [None]
    labels = [
        (n, int(n % 5 == 0 or n in (7, 8) or n >= 400)) for n in range(len(texts))
    ]
    labels += [(None, 1), (1, None), (2, 9), (5, 0), (10, 1), (9999, 1)]
    docs = add_conflicting_columns(
        make_documents_df(spark, texts), "toxic", "draw", "key"
    )
    return toxicity.fit_from_documents(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA)
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(3)
    bounds = [0, 1, 8, 10, 15]
    transitions = rng.normal(0, 2, (2, 2))
    scores = rng.normal(0, 3, 15)
    is_sequence_start = np.isin(np.arange(15), bounds)
    marginals = np.zeros(15)
    transition_counts = np.zeros((2, 2))
    for start, stop in pairwise(bounds):
        paths = np.array(list(product([0, 1], repeat=stop - start)))
        transition_scores = transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        weights = np.exp(paths @ scores[start:stop] + transition_scores)
        marginals[start:stop] = weights @ paths / weights.sum()
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            weights[:, None] / weights.sum(),
        )
    posterior = crf.Posterior.of(scores, transitions, is_sequence_start)
    assert posterior.marginals() == pytest.approx(marginals)
    assert posterior.expected_transitions(
        np.flatnonzero(~is_sequence_start)
    ) == pytest.approx(transition_counts)


def test_classifies_unseen_documents(spark, model):
    texts = [
        generate_toxic_text(n) if n % 2 else generate_text(80, n) + " quiet harbour"
        for n in range(1000, 1200)
    ]
    rows = toxicity.score_toxicity(make_documents_df(spark, texts), model).collect()
    assert np.mean([row.predicted == row.doc_id % 2 for row in rows]) >= 0.98


def test_locates_toxic_spans_in_texts_of_any_length(spark, model):
    long_text = generate_text(300_000, 1)
    texts = [
        "😀 İ ée “DUNCE” ba ke, li grumpfling!",
        f"{long_text} oaf",
        long_text,
        *EDGE_CASE_TEXTS,
    ]
    docs = add_conflicting_columns(
        make_documents_df(spark, texts), "score", "spans", "predicted"
    )
    rows = collect_by_id(toxicity.score_toxicity(docs, model))
    toxic_spans = {doc_id: row.spans for doc_id, row in rows.items() if row.predicted}
    toxic_words = {
        doc_id: [texts[doc_id][start:end] for start, end in toxic_spans[doc_id]]
        for doc_id in toxic_spans
    }
    assert toxic_words == {0: ["DUNCE", "grumpfling"], 1: ["oaf"]}
    assert [rows[doc_id].score for doc_id in (3, 4, 5)] == [0, 0, 0]


def test_drop_toxic_preserves_non_toxic_rows(spark, model):
    docs = make_documents_df(spark, ["you oaf", None, "ba", "ba"], [1, None, 2, 2])
    docs = add_conflicting_columns(docs, "score", "predicted")
    assert toxicity.drop_toxic(docs, model).collect() == docs.collect()[1:]


def test_fit_from_spans_learns_multi_word_phrases(spark):
    rows = [(None, None), ("ba", [(None, 1), (50, 60)])]
    for n in range(150):
        prefix = f"ée {generate_text(10, n)} away {generate_text(10, -n)} "
        rows.append(
            (
                f"{prefix}crawl away {generate_text(10, n + 1)}",
                [(len(prefix), len(prefix) + 10)],
            )
        )
    train_docs = spark.createDataFrame(
        rows, "text string, spans array<struct<start: int, end: int>>"
    )
    test_docs = make_documents_df(spark, ["ba ke crawl away li", "ba ke mo away li"])
    scored = collect_by_id(
        toxicity.score_toxicity(test_docs, toxicity.fit_from_spans(train_docs))
    )
    assert (scored[0].spans, scored[1].spans) == ([(6, 16)], [])


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    empty_docs = make_documents_df(spark, [])
    empty_model = toxicity.fit_from_documents(
        empty_docs, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert toxicity.score_toxicity(empty_docs, empty_model).collect() == []
    assert (
        toxicity.score_toxicity(make_documents_df(spark, ["you oaf"]), empty_model)
        .first()
        .score
        < 0.01
    )


def test_query_meets_minimum_recall_on_held_out_split(spark, sample_dir):
    scores = collect_by_id(queries.toxicity_scores(spark, sample_dir))
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    labels = queries.read_table(spark, sample_dir, "labels").collect()
    held_out = [row for row in labels if scores[row.doc_id].held_out]
    for label, min_recall in ((0, 0.95), (1, 0.7)):
        is_correct = [
            scores[row.doc_id].predicted == label
            for row in held_out
            if row.toxic == label
        ]
        assert np.mean(is_correct) >= min_recall
