"""Store a tokenised corpus as binary shards that a trainer can memory-map.

    <location>/shards/<name>.tokens    token ids | boundaries | document ids | footer
    <location>/manifest/               Parquet, one row per shard

Each shard starts with the concatenated token ids of its documents, stored as little-endian 16-bit
integers, or 32-bit for a larger vocabulary. Document boundaries and document ids are Elias-Fano
encoded, which takes about two bytes per document instead of sixteen.

Every task attempt writes uniquely named files, and Spark commits the manifest rows of only one
attempt, so orphaned files from a lost executor are never read. Executors open the shards through
Arrow's file systems: a shared mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import re
import struct
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rotorwatch.llm import elias_fano
from rotorwatch.llm.batches import (
    Columns,
    binary_array,
    boundaries,
    map_batches,
    range_partition_texts,
    iter_sorted_slices,
    sanitize_text,
)
from rotorwatch.llm.tokens import ID_TYPE, Encoder
from rotorwatch.operators.ordering import RunningAggregate, SlicedOrder
from rotorwatch.sources.storage import Storage

SHARD_TOKENS = 1 << 28
SHARD_DOCUMENTS = 1 << 20
READ_TOKENS = 1 << 20

_MAGIC = b"EFTOKEN1"
# Sizes in bytes of one token id, all token ids, the boundaries and the document ids.
_FOOTER = struct.Struct("<4Q8s")
_MANIFEST_SCHEMA = (
    "part int, number int, file string, n_documents long, n_tokens long, "
    "first_doc_id long, last_doc_id long"
)


def write_token_files(
    docs: DataFrame,
    location: str,
    encoder: Encoder,
    shard_tokens: int = SHARD_TOKENS,
    key: str = "doc_id",
    text: str = "text",
) -> None:
    """Tokenise every document and write the ids to a new `location`, sorted by integer `key`.

    An empty or null text produces only the end id. Every row is written: null keys sort first, and
    duplicate keys are ordered by text hash. A shard is closed once it reaches `shard_tokens`, and
    documents are never split across shards.
    """
    location = Storage(docs.sparkSession, location).qualified(location)
    df = docs.select(
        col(key).cast("long").alias("doc_id"), sanitize_text(text).alias("text")
    )
    write = partial(_write_shards, f"{location}/shards", encoder, shard_tokens)
    map_batches(
        range_partition_texts(df, "doc_id"), write, _MANIFEST_SCHEMA
    ).write.parquet(f"{location}/manifest")


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Return each stored document's `doc_id`, global token offset `start`, `n_tokens` and `ids`.

    `ids` is a binary value of little-endian unsigned 32-bit integers.
    """
    location = Storage(spark, location).qualified(location)
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{location}/manifest")
    order = SlicedOrder.of(manifest, [], ["part", "number"])
    shards = order.running(
        manifest, start=RunningAggregate("sum", col("n_tokens"), "before")
    )
    return map_batches(
        shards.select("file", "start").repartition(max(order.rows, 1)),
        partial(_read_shards, f"{location}/shards"),
        "doc_id long, start long, n_tokens long, ids binary",
    )


class TokenShard:
    """Reader for a single shard. Documents are indexed from 0 in document id order."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer = file.read_at(_FOOTER.size, max(file.size() - _FOOTER.size, 0))
        if len(footer) < _FOOTER.size or not footer.endswith(_MAGIC):
            raise ValueError("not a complete token shard")
        id_bytes, token_bytes, boundary_bytes, key_bytes, _ = _FOOTER.unpack(footer)
        index = file.read_at(boundary_bytes + key_bytes, token_bytes)
        self._file = file
        self.id_type = np.dtype(f"<u{id_bytes}")
        self.boundaries = elias_fano.EliasFano(index[:boundary_bytes])
        self._doc_ids = elias_fano.EliasFano(index[boundary_bytes:])
        self._unnamed = len(self) - len(self._doc_ids)

    @classmethod
    @contextmanager
    def open(cls, location: str) -> Iterator[TokenShard]:
        """Open a shard by its URI or absolute path."""
        fs, path = _resolve_file_system(location)
        with fs.open_input_file(path) as file:
            yield cls(file)

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids of the documents in the index range `[start, stop)`."""
        begin, end = (
            self.boundaries[index] * self.id_type.itemsize for index in (start, stop)
        )
        return np.frombuffer(self._file.read_at(end - begin, begin), self.id_type)

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        """Return the document ids in the index range `[start, stop)`."""
        ids = self._doc_ids.between(
            max(start - self._unnamed, 0), max(stop - self._unnamed, 0)
        )
        return pa.concat_arrays(
            [pa.nulls(stop - start - len(ids), pa.int64()), pa.array(ids)]
        )

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with this id."""
        rank = bisect_left(self._doc_ids, doc_id)
        if rank == len(self._doc_ids) or self._doc_ids[rank] != doc_id:
            raise KeyError(doc_id)
        return self.tokens(self._unnamed + rank, self._unnamed + rank + 1)


def _resolve_file_system(location: str) -> tuple[FileSystem, str]:
    uri = re.sub(r"^s3[an]:", "s3:", re.sub(r"^/", "file:/", location))
    return FileSystem.from_uri(quote(uri, safe="/:@"))


def _write_shards(
    shard_dir: str,
    encoder: Encoder,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    fs, path = _resolve_file_system(shard_dir)
    partition_id = TaskContext.get().partitionId()
    slices = iter_sorted_slices(batches)
    for shard_index, first_slice in enumerate(slices):
        name = f"{partition_id:06d}-{shard_index:04d}-{uuid4().hex}.tokens"
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{name}") as file:
            stats = _write_shard(
                file, chain([first_slice], slices), encoder, shard_tokens
            )
        yield [[value] for value in (partition_id, shard_index, name, *stats)]


def _write_shard(
    file: pa.NativeFile,
    batches: Iterator[pa.RecordBatch],
    encoder: Encoder,
    shard_tokens: int,
) -> tuple[int, int, int | None, int | None]:
    """Fill one shard; return its document count, token count, and first and last document id."""
    keys = []
    lengths = []
    n_documents = 0
    n_tokens = 0
    for batch in batches:
        ids, offsets = encoder.encode(batch["text"])
        file.write(ids)
        keys.append(pa.array(batch["doc_id"].to_pylist(), pa.int64()))
        lengths.append(np.diff(offsets))
        n_documents = n_documents + len(batch)
        n_tokens = n_tokens + len(ids)
        if n_tokens >= shard_tokens or n_documents >= SHARD_DOCUMENTS:
            break
    doc_ids = pa.concat_arrays(keys)
    encoded_offsets = elias_fano.encode(boundaries(np.concatenate(lengths)))
    encoded_ids = elias_fano.encode(doc_ids.drop_null().to_numpy())
    id_bytes = encoder.id_type.itemsize
    footer = _FOOTER.pack(
        id_bytes, id_bytes * n_tokens, len(encoded_offsets), len(encoded_ids), _MAGIC
    )
    file.write(encoded_offsets + encoded_ids + footer)
    return n_documents, n_tokens, doc_ids[0].as_py(), doc_ids[-1].as_py()


def _read_shards(
    shard_dir: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        with TokenShard.open(f"{shard_dir}/{row['file']}") as shard:
            start = 0
            while start < len(shard):
                target_offset = shard.boundaries[start] + READ_TOKENS
                stop = bisect_left(
                    shard.boundaries, target_offset, start + 1, len(shard)
                )
                offsets = shard.boundaries.between(start, stop + 1)
                ids = binary_array(
                    shard.tokens(start, stop).astype(ID_TYPE), offsets - offsets[0]
                )
                yield shard.doc_ids(start, stop), offsets[:-1] + row["start"], np.diff(
                    offsets
                ), ids
                start = stop
