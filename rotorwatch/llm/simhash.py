"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints within Hamming distance 4 share a variant within distance 2 of both. Each distinct
fingerprint therefore emits all 2,081 variants in its Hamming ball, a shuffle co-locates equal
variants, and colliding fingerprints are verified and connected by an edge.

Variants are XOR-folded to reduce shuffle size. A variant's bucket is the XOR of its k-bit slices,
so one ball maps to only 1 + k + k(k - 1)/2 buckets. A (bucket, fingerprint) row represents all of
that fingerprint's variants in the bucket, and is expanded after the shuffle. For k = 11 this
shuffles 67 rows instead of 2,081. Every bit contributes to the bucket, so near-duplicates do not
cause skew, and exact duplicates have already been reduced to a single fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from rotorwatch.cluster import materialize, compute_task_count
from rotorwatch.llm.batches import (
    Columns,
    annotate,
    as_bytes,
    boundaries,
    map_batches,
    temp_column_name,
)
from rotorwatch.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    compute_star_edges,
    rebatch_by_key,
)
from rotorwatch.operators.joins import salted_join

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Target number of variants per bucket, small enough to sort within the CPU cache.
BUCKET_VARIANTS = 1 << 18
MIN_BUCKET_BITS = 11
# Bounds on the (bucket, fingerprint) rows emitted per task, however few input files there are.
LEAST_TASK_ROWS, MOST_TASK_ROWS = 1 << 18, 1 << 24
_SHINGLES_PER_BATCH = (1 << 16) - 1


def with_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text: str = "text"
) -> DataFrame:
    """Add a 64-bit SimHash `fingerprint`: the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A to Z lowercased. Repeated shingles count each time.
    Text shorter than a shingle forms a single shingle, and text without words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle holds at least one word")

    def fingerprint_batch(texts: pa.Array) -> Columns:
        fingerprints = b"".join(
            _compute_fingerprint(doc, shingle_words) for doc in as_bytes(texts)
        )
        return [np.frombuffer(fingerprints, "<i8")]

    return annotate(docs, text, fingerprint_batch, "fingerprint long")


def group_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = MAX_DISTANCE, key: str = "doc_id"
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `component_id` (its component's smallest key).

    Fingerprints that differ in at most `max_distance` bits are grouped transitively into connected
    components. A null fingerprint is treated as 0. `component_id` is null only if every key in the
    component is null.
    """
    fingerprint = coalesce("fingerprint", lit(0)).alias("fingerprint")
    fingerprints_df = materialize(
        fingerprints_df.select(col(key).alias("key"), fingerprint)
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    roots_df = connected_components(
        _build_similarity_edges(distinct_df.select("fingerprint"), max_distance)
    )
    members_df = materialize(
        distinct_df.join(roots_df, col("fingerprint") == col("node"), "left").select(
            "fingerprint", "first", coalesce("root", "fingerprint").alias("root")
        )
    )
    component_ids_df = members_df.groupBy("root").agg(
        F.min("first").alias("component_id")
    )
    lookup_df = salted_join(members_df, component_ids_df, "root", "inner").select(
        "fingerprint", "component_id"
    )
    grouped_df = salted_join(fingerprints_df, lookup_df, "fingerprint", "inner")
    return grouped_df.select(col("key").alias(key), "fingerprint", "component_id")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one `group_fingerprints` row per input row. Texts without words count as duplicates."""
    fingerprints_df = with_fingerprints(docs.select(key, text), shingle_words, text)
    return group_fingerprints(fingerprints_df, max_distance, key)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one full row per near-duplicate group: the one with the smallest key, nulls last.

    Ties are broken by the smallest text hash. If that is also equal, an arbitrary row is kept.
    """
    row_id_col = temp_column_name()
    row_id = struct(
        isnull(key).alias("unnamed"),
        col(key).alias("key"),
        xxhash64(text).alias("hash"),
    )
    # Match the type the ID has when read back, so the join needs no cast and reuses the shuffle.
    stored_type = docs.select(row_id).schema[0].dataType.toNullable()
    keyed_df = docs.withColumn(row_id_col, row_id.cast(stored_type))
    groups_df = group_near_duplicates(
        keyed_df, shingle_words, max_distance, row_id_col, text
    )
    canonical_df = groups_df.filter(col(row_id_col) == col("component_id")).select(
        row_id_col
    )
    return (
        keyed_df.dropDuplicates([row_id_col])
        .join(canonical_df.distinct(), row_id_col)
        .drop(row_id_col)
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted_words = [
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _build_similarity_edges(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Build edges between distinct fingerprints with the same connectivity as all similar pairs."""
    n_fingerprints = fingerprints_df.count()
    ball = _HammingBall.around(n_fingerprints, max_distance)
    bucket_masks = np.unique(ball.moves)
    n_rows = n_fingerprints * len(bucket_masks)
    n_tasks = compute_task_count(
        fingerprints_df.sparkSession, n_rows, LEAST_TASK_ROWS, MOST_TASK_ROWS
    )
    repartitioned_df = fingerprints_df.repartition(n_tasks, "fingerprint")
    bucketed_df = repartitioned_df.select(
        "fingerprint",
        ball.bucket(col("fingerprint")).alias("home"),
        explode(lit(bucket_masks)).alias("move"),
    ).select(col("home").bitwiseXOR(col("move")).alias("bucket"), "fingerprint")
    sorted_df = bucketed_df.repartition("bucket").sortWithinPartitions("bucket")
    return map_batches(sorted_df, ball.collisions, EDGE_SCHEMA)


@dataclass(frozen=True)
class _HammingBall:
    """All bit masks (`flips`) up to half the distance, sorted by their bucket masks (`moves`)."""

    max_distance: int
    bucket_bits: int
    flips: np.ndarray
    moves: np.ndarray

    @classmethod
    def around(cls, n_fingerprints: int, max_distance: int) -> _HammingBall:
        if not 0 <= max_distance <= 6:
            raise ValueError("ball hashing suits distances of 0 to 6 bits")
        radii = range((max_distance + 1) // 2 + 1)
        bit_positions = (
            bits for radius in radii for bits in combinations(range(64), radius)
        )
        flip_masks = np.array(
            [sum(1 << bit for bit in bits) for bits in bit_positions], np.uint64
        )
        n_buckets = n_fingerprints * len(flip_masks) // BUCKET_VARIANTS
        bucket_bits = max(n_buckets.bit_length(), MIN_BUCKET_BITS)
        bucket_masks = _xor_fold(flip_masks, bucket_bits)
        order = np.argsort(bucket_masks)
        return cls(max_distance, bucket_bits, flip_masks[order], bucket_masks[order])

    def bucket(self, value: Column) -> Column:
        """Compute the bucket ID as a column expression equivalent to `_xor_fold`."""
        folded = lit(0)
        for shift in range(0, 64, self.bucket_bits):
            folded = folded.bitwiseXOR(shiftrightunsigned(value, shift))
        return folded.bitwiseAND((1 << self.bucket_bits) - 1)

    def collisions(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield verified, deduplicated edges from rows sorted by bucket."""
        batch_size = (
            BUCKET_VARIANTS * len(np.unique(self.moves)) // len(self.flips) // 4
        )
        for buckets, fingerprints in rebatch_by_key(batches, batch_size):
            members, hubs = _pair_by_shared_variant(
                *self._variants(buckets, fingerprints.view(np.uint64))
            )
            is_similar = np.bitwise_count(members ^ hubs) <= self.max_distance
            yield compute_star_edges(
                members[is_similar].view(np.int64), hubs[is_similar].view(np.int64)
            )

    def _variants(
        self, buckets: np.ndarray, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand (bucket, fingerprint) rows into variants and their source fingerprints."""
        bucket_masks = buckets ^ _xor_fold(fingerprints, self.bucket_bits)
        starts = np.searchsorted(self.moves, bucket_masks)
        counts = np.searchsorted(self.moves, bucket_masks, "right") - starts
        offsets = boundaries(counts)
        flip_masks = self.flips[
            np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)
        ]
        sources = np.repeat(fingerprints, counts)
        return sources ^ flip_masks, sources


def _xor_fold(values: np.ndarray, n_bits: int) -> np.ndarray:
    """Split each value into slices of `n_bits` bits and XOR them together."""
    folded = np.bitwise_xor.reduce([values >> shift for shift in range(0, 64, n_bits)])
    return (folded & (1 << n_bits) - 1).astype(np.int64)


def _pair_by_shared_variant(
    variants: np.ndarray, sources: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair fingerprints that share a variant with the one nearest to it, instead of all pairs.

    This preserves connectivity: two similar fingerprints share a variant halfway between them, and
    the fingerprint nearest to that variant is similar to both.
    """
    order = np.argsort(variants)
    sorted_variants = variants[order]
    duplicate_idx = np.flatnonzero(sorted_variants[1:] == sorted_variants[:-1])
    shared_idx = order[np.union1d(duplicate_idx, duplicate_idx + 1)]
    variants = variants[shared_idx]
    sources = sources[shared_idx]
    sources = sources[
        np.lexsort((sources, np.bitwise_count(variants ^ sources), variants))
    ]
    return sources, sources[np.searchsorted(variants, variants)]
