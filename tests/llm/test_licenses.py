"""Tests for licence matching against a brute-force scan of every window and wording."""

import math
import random
import re

import pytest

from rotorwatch.llm import queries
from rotorwatch.llm.license_templates import LICENSES, License
from rotorwatch.llm.licenses import LicenseScanner
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    uses_python_udf,
    add_conflicting_columns,
)

WORDINGS = [
    (entry.name, n, text) for entry in LICENSES for n, text in enumerate(entry.wordings)
]


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:], words[2:]))


def reference_containment(doc_shingles, wording):
    license_shingles = set(shingles(wording))
    stride = 2 ** math.ceil(math.log2(len(license_shingles)))
    windows = (
        doc_shingles[i : i + 2 * stride] for i in range(0, len(doc_shingles), stride)
    )
    return max(len(license_shingles.intersection(window)) for window in windows) / len(
        license_shingles
    )


def test_lsh_banding_matches_brute_force(spark):
    rng, texts = random.Random(1), []
    for n, (_, _, wording) in enumerate(WORDINGS * 2):
        # Include each wording twice: once verbatim and once with randomly corrupted words.
        words = [
            w if n < len(WORDINGS) or rng.random() > 0.06 else "zz"
            for w in wording.split()
        ]
        texts.append(
            f"{generate_text(rng.randint(0, 70), n)} {' '.join(words)}\n{generate_text(9, -n)}"
        )
    actual = {}
    for row in LicenseScanner().matches(make_documents_df(spark, texts)).collect():
        match_key = row.doc_id, row.license, row.wording
        actual[match_key] = max(actual.get(match_key, 0), row.containment)
    expected = {
        (doc_id, name, n): containment
        for doc_id, doc_shingles in enumerate(map(shingles, texts))
        for name, n, wording in WORDINGS
        if (containment := reference_containment(doc_shingles, wording)) >= 0.8
    }
    assert actual == expected and any(value < 1 for value in actual.values())


def test_each_scale_has_enough_bands_for_target_recall(spark):
    scanner = LicenseScanner()
    for scale in scanner.scales(spark):
        false_negative_rate = (
            1 - scale.least_similarity**scanner.band_rows
        ) ** scale.bands
        assert false_negative_rate <= 1 - scanner.recall


def test_selects_most_complete_match_among_related_licenses(spark):
    header = (
        "GNU {}General Public License as published by the Free Software Foundation; "
        "either version {} of"
    )
    texts = [
        header.format("", 2),
        header.format("", 3),
        header.format("Lesser ", 3),
        f"RELEASED under\nthe MIT license! {generate_text(200_000, 1)} © All rights reserved.",
        "Licensed under CC BY-NC-SA 4.0. " * 500,
        f"under the MIT {generate_text(50, 1)} the MIT License",
        "All rights reserved",
        "CC0 1.0",
        *EDGE_CASE_TEXTS,
    ]
    doc_ids = [0, 1, 2, 3, 4, 5, None, None, *[9] * len(EDGE_CASE_TEXTS)]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, texts, doc_ids),
        "key",
        "words",
        "at",
        "license",
        "band",
    )
    scanned_df = LicenseScanner().scan(docs_df)
    rows = collect_by_id(scanned_df)
    assert {doc_id: (row.licenses, row.terms) for doc_id, row in rows.items()} == {
        0: (["GPL-2.0"], "copyleft"),
        1: (["GPL-3.0"], "copyleft"),
        2: (["LGPL-3.0"], "copyleft"),
        3: (["LicenseRef-All-Rights-Reserved", "MIT"], "reserved"),
        4: (["CC-BY-NC-SA-4.0"], "restricted"),
        5: ([], None),
        9: ([], None),
        None: (["LicenseRef-All-Rights-Reserved"], "reserved"),
    }
    assert rows[3].notices[0][:3] == (1, 5, "MIT")
    assert not uses_python_udf(scanned_df)


def test_rejects_invalid_license_catalogs(spark):
    with pytest.raises(ValueError):
        LicenseScanner(licenses=[])
    with pytest.raises(Exception, match="shorter than a shingle"):
        LicenseScanner([License("X", "reserved", ("Two words",))]).scales(spark)


def test_empty_input_returns_no_licenses(spark):
    assert (
        LicenseScanner(LICENSES[-1:]).scan(make_documents_df(spark, [])).collect() == []
    )


def test_document_licenses_query_finds_sample_notices(spark, sample_dir):
    notices = {"MIT": "under the mit license", "CC-BY-NC-4.0": "cc by nc 4 0"}
    rows = collect_by_id(queries.document_licenses(spark, sample_dir))
    for doc in queries.read_table(spark, sample_dir, "documents").collect():
        normalized_text = " ".join(re.findall(r"[^\W_]+", doc.text.lower()))
        for name, notice in notices.items():
            assert (name in rows[doc.doc_id].licenses) == (notice in normalized_text)
    assert any(row.licenses for row in rows.values())
