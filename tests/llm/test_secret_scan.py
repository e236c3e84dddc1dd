"""Test secret spans and entropy against Python reference code. All credentials are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from rotorwatch.llm import queries
from rotorwatch.llm.secret_scan import (
    CHARACTER_CLASSES,
    SecretScanner,
    max_window_entropy,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    get_executed_plan,
    generate_text,
    uses_python_udf,
    add_conflicting_columns,
)

SECRET_NAME_PATTERN = "(?ai:password|passwd|secret|token|api_?key)"
PATTERNS = {
    "assign": (SECRET_NAME_PATTERN + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 6),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}
FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123MADEUP"
HEX_SECRET = "5d41402abc4b2a76b9719d911017c592"
HIGH_ENTROPY_SECRET = "q7Zp3Kx9Lm2Vw8Rt5Yb1Nc6Hd4Jf0Gs"


def reference_spans(text, group=1):
    spans = [
        (kind, *match.span(group))
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_rules_match_reference_spans(spark):
    rng = random.Random(1)
    parts = ["token", "Api_Key", "to\u212aen", "=", ": ", " ", '"', "abc", "😀", "\n"]
    parts += ["AKIA", FAKE_ACCESS_KEY, HEX_SECRET]
    texts = ["".join(rng.choices(parts, k=14)) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token: abcdefgh",
        "secret=12345",
        HEX_SECRET[:23],
        HEX_SECRET[:24],
        FAKE_ACCESS_KEY[:19],
    ]
    texts += ["é password=hunter2 " * 5000 + generate_text(100_000, 1) + HEX_SECRET]
    scanned = SecretScanner().scan(
        add_conflicting_columns(make_documents_df(spark, texts), "secrets", "value")
    )
    for doc_id, row in collect_by_id(scanned).items():
        assert [
            secret[:3] for secret in row.secrets if secret.kind in PATTERNS
        ] == reference_spans(texts[doc_id])
        text_bytes = (texts[doc_id] or "").encode()
        for _, start, end, byte_start, byte_end in row.secrets:
            assert text_bytes[byte_start:byte_end].decode() == texts[doc_id][start:end]
    assert not uses_python_udf(scanned) and "Exchange" not in get_executed_plan(scanned)


@pytest.mark.parametrize(
    "kind", CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_incremental_entropy_matches_brute_force(spark, kind):
    rng, width = random.Random(2), kind.window
    alphabets = [
        rng.sample(kind.alphabet, rng.randint(1, len(kind.alphabet))) for _ in range(60)
    ]
    texts = [
        "".join(rng.choices(alphabet, k=width + n))
        for n, alphabet in enumerate(alphabets)
    ]
    entropy_df = make_documents_df(spark, texts).select(
        "text", max_window_entropy(col("text"), kind)
    )
    for text, max_entropy in entropy_df.collect():
        windows = [Counter(text[i : i + width]) for i in range(len(text) - width + 1)]
        entropies = [
            sum(n / width * math.log2(width / n) for n in w.values()) for w in windows
        ]
        assert max_entropy == pytest.approx(max(entropies), abs=1e-8)


def test_entropy_scan_flags_secrets_unless_allow_listed(spark):
    secret_texts = [
        f"é Bearer {HIGH_ENTROPY_SECRET}.",
        "A" * 200 + HIGH_ENTROPY_SECRET + "A" * 200,
        HEX_SECRET.upper(),
    ]
    allowed_texts = [
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "org/wiki/Jumpy_Fox-2024/v3/quick-black-sphinx",
        f"sha512-{HIGH_ENTROPY_SECRET}",
        f"{HIGH_ENTROPY_SECRET}EXAMPLE",
        "3141592653589793238462643",
    ]
    docs = make_documents_df(
        spark,
        [*secret_texts, *allowed_texts, "ab1" * 3 + "Z" * 30, generate_text(2000, 1)],
    )

    def get_first_spans(scanner):
        rows = collect_by_id(scanner.scan(docs))
        return {
            doc_id: row.secrets[0][:3] for doc_id, row in rows.items() if row.secrets
        }

    assert get_first_spans(SecretScanner(rules=())) == {
        0: ("entropy_base64", 9, 40),
        1: ("entropy_base64", 0, 431),
        2: ("entropy_hex", 0, 32),
    }
    assert set(get_first_spans(SecretScanner(rules=(), allow_list=()))) == set(range(8))


def test_redacts_short_and_small_alphabet_random_keys(spark):
    # The keys are fake, generated from random characters.
    base36 = string.ascii_lowercase + string.digits
    base32 = string.ascii_lowercase + "234567"
    alphabets = [
        base36,
        base36.upper(),
        base32,
        base32.upper(),
        base36 + string.ascii_uppercase,
    ]
    cases = [
        (alphabet, length) for alphabet in alphabets for length in (16, 20, 24, 32)
    ]
    rng, n_keys = random.Random(3), 300
    texts = [
        f"Bearer {''.join(rng.choices(chars, k=k))}." for chars, k in cases * n_keys
    ]
    rows = SecretScanner().redact(make_documents_df(spark, texts)).collect()
    redacted_counts = Counter(
        cases[r.doc_id % len(cases)] for r in rows if r.text == "Bearer [SECRET]."
    )
    for alphabet, length in cases:
        assert (
            redacted_counts[alphabet, length] / n_keys
            >= {16: 0.88, 20: 0.94, 24: 0.94, 32: 0.98}[length]
        )


def test_long_identifiers_with_digits_are_not_redacted(spark):
    # The identifiers and the trailing checksum are synthetic.
    identifiers = [
        "base64encodedstring",
        "sha256withrsaencryption",
        "X86INSTRUCTIONSET",
        "2024annualreportfinal",
        "geschwindigkeitsbegrenzung130",
        "getHTTP2ResponseCode",
        "Win32FileSystemWatcher",
        f"sha512-{HIGH_ENTROPY_SECRET[:20]}+{HIGH_ENTROPY_SECRET[10:]}",
    ]
    assert [
        row.text
        for row in SecretScanner()
        .redact(make_documents_df(spark, identifiers))
        .collect()
    ] == identifiers


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [
        f'😀 token = "{HEX_SECRET}" and {FAKE_ACCESS_KEY}, é',
        f"secret=x.{HEX_SECRET}.{FAKE_ACCESS_KEY} z",
        HIGH_ENTROPY_SECRET,
        *EDGE_CASE_TEXTS,
    ]
    docs = add_conflicting_columns(
        make_documents_df(spark, texts, [None] * len(texts)), "secrets"
    )
    redacted = SecretScanner().redact(docs)
    expected = [
        '😀 token = "[SECRET]" and [SECRET], é',
        "secret=[SECRET] z",
        "[SECRET]",
        *EDGE_CASE_TEXTS,
    ]
    assert [row.text for row in redacted.collect()] == expected
    assert redacted.columns == docs.columns and not uses_python_udf(redacted)


def test_scan_handles_empty_input(spark):
    assert SecretScanner().scan(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_spans(spark, sample_dir):
    actual = collect_by_id(queries.document_secrets(spark, sample_dir))
    for doc in queries.read_table(spark, sample_dir, "documents").collect():
        spans, row = reference_spans(doc.text, group=0), actual[doc.doc_id]
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert list(row[1:4]) == [
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(",")) and bool(
            formatted_spans
        ) == bool(row.spans)


def test_query_assignment_span_starts_at_variable_name(spark, tmp_path):
    # The credentials are fake.
    texts = [
        f'😀 Token = "{HEX_SECRET}" secret=12345 {FAKE_ACCESS_KEY}',
        f"{HEX_SECRET}apikey:abcdef",
        None,
    ]
    expected = ["assign:2:43,hex:11:43,access:58:78", "hex:0:33,assign:32:45", ""]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_by_id(queries.document_secrets(spark, str(tmp_path)))
    assert [actual[doc_id][1:4] for doc_id in range(3)] == [
        (1, 1, 1),
        (1, 0, 1),
        (0, 0, 0),
    ]
    for doc_id, formatted_spans in enumerate(expected):
        assert (
            actual[doc_id].base_sha256
            == hashlib.sha256(formatted_spans.encode()).hexdigest()
        )
        assert set(formatted_spans.split(",")) <= set(actual[doc_id].spans.split(","))
