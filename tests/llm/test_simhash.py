"""Test SimHash grouping and connected components against brute-force references."""

import random
import re

import pytest
import xxhash

from rotorwatch.llm import queries
from rotorwatch.llm.components import EDGE_SCHEMA, connected_components
from rotorwatch.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    with_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    get_executed_plan,
    generate_text,
    add_conflicting_columns,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes))
        or "0",
        2,
    )


def reference_connected_components(fingerprints, max_distance):
    """Map each document ID to the smallest ID in its component by comparing all pairs."""
    component_ids = {}
    for root_id in sorted(fingerprints):
        queue = [] if root_id in component_ids else [root_id]
        component_ids.setdefault(root_id, root_id)
        for doc_id in queue:
            for other_id, fingerprint in fingerprints.items():
                if (
                    other_id not in component_ids
                    and (fingerprint ^ fingerprints[doc_id]).bit_count() <= max_distance
                ):
                    component_ids[other_id] = root_id
                    queue.append(other_id)
    return component_ids


def test_fingerprints_match_reference_on_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d e", "a a a a a a a", generate_text(70_000, 1)]
    rows = collect_by_id(
        with_fingerprints(
            add_conflicting_columns(make_documents_df(spark, texts), "fingerprint")
        )
    )
    for doc_id, text in enumerate(texts):
        assert rows[doc_id].fingerprint % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("max_distance", [0, 3, 4])
def test_ball_hashing_matches_all_pairs_comparison(spark, max_distance):
    rng, values = random.Random(max_distance), []
    for _ in range(25):
        values.append(rng.getrandbits(64))
        for _ in range(12):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, 6))
            )
            values.append(rng.choice(values[-3:]) ^ flip_mask)
    rng.shuffle(values)
    signed_rows = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in enumerate(values)
    ]
    fingerprints = spark.createDataFrame(signed_rows, "doc_id long, fingerprint long")
    actual = dict(
        group_fingerprints(fingerprints, max_distance).drop("fingerprint").collect()
    )
    assert actual == reference_connected_components(
        dict(enumerate(values)), max_distance
    )


def test_connected_components_of_long_chain_and_large_star(spark, many_tasks):
    chain = random.Random(1).sample(range(-50, 50), 100)
    edges = [*zip(chain, chain[1:]), *[(2000, leaf) for leaf in range(1000, 1300)]] * 2
    degenerate_edges = [(7000, 7000), (None, 7001)]
    actual = connected_components(
        spark.createDataFrame(edges + degenerate_edges, EDGE_SCHEMA), links_at_once=10
    )
    expected = [(node, -50) for node in range(-49, 50)]
    assert sorted(actual.collect()) == expected + [
        (n, 1000) for n in [*range(1001, 1300), 2000]
    ]


def test_deduplication_keeps_one_full_row_per_group(spark):
    base_text = generate_text(3000, 1)
    other_text = generate_text(3000, 2)
    texts = [
        base_text + " end",
        base_text.replace("b", "B"),
        base_text,
        other_text,
        other_text,
        None,
        "",
        "no id",
        "x",
    ]
    ids = [5, 3, None, 8, 8, 11, 10, None, 8]
    docs = add_conflicting_columns(
        make_documents_df(spark, texts, ids), "fingerprint", "component_id", "key"
    )
    deduplicated = drop_near_duplicates(docs)
    expected = [(3, texts[1]), (8, other_text), (8, "x"), (10, ""), (None, "no id")]
    assert deduplicated.columns == docs.columns
    rows = deduplicated.collect()
    assert sorted((row[:2] for row in rows), key=str) == sorted(expected, key=str)
    assert {row.component_id for row in rows} == {"extra"}


def test_deduplication_shuffles_text_once(spark, as_if_huge, tmp_path):
    make_documents_df(spark, ["a b", "a b", "c"]).write.parquet(str(tmp_path / "docs"))
    deduplicated = drop_near_duplicates(spark.read.parquet(str(tmp_path / "docs")))
    plan_above_scan = get_executed_plan(deduplicated).partition("FileScan")[0]
    assert plan_above_scan.count("Exchange") == 1
    assert sorted(row.doc_id for row in deduplicated.collect()) == [0, 2]


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    fingerprints = {row.doc_id: reference_fingerprint(row.text) for row in docs}
    component_ids = reference_connected_components(fingerprints, 4)
    expected = sorted(
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert (
        sorted(queries.near_duplicate_groups(spark, sample_dir).collect()) == expected
    )
