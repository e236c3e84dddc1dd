"""Pack documents into training sequences, placing similar documents next to each other.

Each document's hashed bag of words is projected to a few dimensions, and the documents are
range-sorted along a Hilbert curve through that space. Their token ids are concatenated in that
order and split into fixed-length sequences, so only the corpus's last sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    col,
    collect_list,
    lit,
    rpad,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from rotorwatch.cluster import materialize
from rotorwatch.llm.batches import (
    Columns,
    annotate,
    binary_array,
    buffers,
    map_batches,
    iter_slices,
    range_partition_texts,
    iter_sorted_slices,
    sanitize_text,
)
from rotorwatch.llm.hilbert import KEY_BITS, hilbert_keys
from rotorwatch.llm.tokens import ID_TYPE, Encoder
from rotorwatch.llm.words import Words
from rotorwatch.operators.joins import lookup_join
from rotorwatch.operators.ordering import RunningAggregate, SlicedOrder

SEQUENCE_LENGTH = 2048
DIMENSIONS = 6
# Longer words are rarer and more informative, so words are weighted by byte length, up to this cap.
MAX_WORD_WEIGHT = 10

_ENCODED_SCHEMA = (
    "doc_id long, curve_key long, part int, before long, doc_tokens long, ids binary"
)
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "curve_key long, ids binary"
)


def with_curve_keys(
    docs: DataFrame, dimensions: int = DIMENSIONS, text: str = "text"
) -> DataFrame:
    """Add `curve_key`, the document's Hilbert curve index. Texts without words share one key."""
    if not 2 <= dimensions <= 8:
        raise ValueError("the curve runs through 2 to 8 dimensions")
    return annotate(
        docs, text, partial(_compute_curve_keys, dimensions), "curve_key long"
    )


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    sequence_length: int = SEQUENCE_LENGTH,
    dimensions: int = DIMENSIONS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Split documents into pieces that fill consecutive sequences, numbered from 0, without gaps.

    A piece covers `length` tokens from index `start` of document `doc_id`, which has `doc_tokens`
    tokens in total. It is placed at `offset` in sequence `sequence_id`, and `ids` holds its token
    ids as little-endian uint32. Empty or null text encodes to just the end token. Every row is
    packed, even if its integer `key` is null or duplicated. Ties on the curve are broken by key and
    then by text hash, which spreads large groups of duplicates across tasks and makes the result
    independent of the partitioning.
    """
    if sequence_length < 1:
        raise ValueError("a sequence holds at least one token")
    keyed_docs = docs.select(
        col(key).cast("long").alias("doc_id"), sanitize_text(text).alias("text")
    )
    partitioned = range_partition_texts(
        with_curve_keys(keyed_docs, dimensions), "curve_key", "doc_id"
    )
    encoded = materialize(
        map_batches(partitioned, partial(_encode_partition, encoder), _ENCODED_SCHEMA)
    )
    with_offsets = lookup_join(
        encoded, _compute_partition_offsets(encoded), "part", "inner"
    )
    with_offsets = with_offsets.selectExpr(
        "doc_id", "curve_key", "part_start + before AS place", "ids"
    )
    return map_batches(
        with_offsets,
        partial(_split_into_pieces, encoder.id_type, sequence_length),
        _PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence with `n_tokens`, per-piece `doc_ids` and `offsets`, and `ids`.

    The offsets let a trainer mask attention across documents. A short sequence's `ids` are padded
    to `sequence_length`, unless its own length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
    )
    ids = unhex(
        array_join(transform("pieces.ids", lambda piece_ids: F.hex(piece_ids)), "")
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    padded = rpad(ids, sequence_length * ID_TYPE.itemsize, padding)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        when(bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
    )


def _compute_curve_keys(dimensions: int, texts: pa.Array) -> Columns:
    """Compute each text's Hilbert key from a random projection of its bag of words.

    A word's hash bytes serve as its row of the projection matrix, so the matrix is never stored.
    """
    words = Words.of(texts)
    projection = words.hashes().view(np.int8).reshape(-1, 8)
    weights = np.minimum(words.ends - words.starts, MAX_WORD_WEIGHT)
    # Setting the lowest bit centres the entries on zero.
    sums = [
        words.per_text(np.add, (axis | 1) * weights)
        for axis in projection.T[:dimensions]
    ]
    vectors = np.stack(sums, axis=1).astype(float)
    unit_vectors = vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), 1
    )
    bits_per_dim = KEY_BITS // dimensions
    return [
        hilbert_keys(
            np.rint((unit_vectors + 1) / 2 * (2**bits_per_dim - 1)), bits_per_dim
        )
    ]


def _encode_partition(
    encoder: Encoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Encode one range partition, recording each document's token offset within it."""
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    for rows in iter_sorted_slices(batches):
        ids, doc_offsets = encoder.encode(rows["text"])
        yield (
            rows["doc_id"],
            rows["curve_key"],
            np.full(len(rows), partition_id),
            token_offset + doc_offsets[:-1],
            np.diff(doc_offsets),
            binary_array(ids, doc_offsets),
        )
        token_offset += len(ids)


def _compute_partition_offsets(encoded: DataFrame) -> DataFrame:
    totals = materialize(
        encoded.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    )
    prefix_sum = RunningAggregate("sum", col("tokens"), "before")
    return (
        SlicedOrder.of(totals, [], ["part"])
        .running(totals, part_start=prefix_sum)
        .drop("tokens")
    )


def _split_into_pieces(
    id_type: np.dtype, sequence_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for rows in (
        batch[row_slice] for batch in batches for row_slice in iter_slices(batch["ids"])
    ):
        data, byte_offsets = buffers(rows["ids"])
        doc_lengths = np.diff(byte_offsets) // id_type.itemsize
        doc_starts = rows["place"].to_numpy()
        first_seq = doc_starts // sequence_length
        last_seq = (doc_starts + doc_lengths - 1) // sequence_length
        doc_idx = np.repeat(np.arange(len(rows)), last_seq - first_seq + 1)
        sequence_ids = (
            first_seq[doc_idx]
            + np.arange(len(doc_idx))
            - np.searchsorted(doc_idx, doc_idx)
        )
        piece_starts = np.maximum(doc_starts[doc_idx], sequence_ids * sequence_length)
        piece_ends = np.minimum(
            (doc_starts + doc_lengths)[doc_idx], (sequence_ids + 1) * sequence_length
        )
        ids = data.view(id_type).astype(ID_TYPE)
        yield (
            rows["doc_id"].take(doc_idx),
            piece_starts - doc_starts[doc_idx],
            piece_ends - piece_starts,
            doc_lengths[doc_idx],
            sequence_ids,
            piece_starts % sequence_length,
            rows["curve_key"].take(doc_idx),
            binary_array(ids, np.append(0, np.cumsum(piece_ends - piece_starts))),
        )
