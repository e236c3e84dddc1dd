"""Detect and remove benchmark contamination in training documents.

Normalized benchmark items are indexed in a generalized suffix automaton. Streaming a document's
words through it gives the longest match against any item at each word. A match counts once it
reaches the minimum length, or covers a large enough fraction of a short item. The corpus is
scanned once, without a shuffle.

Words are runs of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from rotorwatch.cluster import new_scratch_dir
from rotorwatch.llm.batches import (
    Columns,
    annotate,
    ship_package,
    temp_column_name,
    sanitize_text,
)
from rotorwatch.llm.suffix_automaton import SuffixAutomaton
from rotorwatch.llm.words import Words

MIN_WORDS = 10
MIN_ITEM_SHARE = 1.0
MAX_DOCUMENT_SHARE = 0.5
# Building the automaton for a block of this size takes about 300 MB of memory.
BLOCK_BYTES = 2 << 20
_SLICE_BYTES = 4 << 20
_CONTAMINATION_SCHEMA = (
    "n_words long, n_hit long, longest_match long, item_ids array<string>, "
    "spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class BenchmarkIndex:
    """A benchmark's suffix automata, stored as files that Spark distributes to every executor."""

    files: tuple[str, ...]

    @classmethod
    def build(
        cls,
        benchmark_df: DataFrame,
        min_words: int = MIN_WORDS,
        min_item_share: float = MIN_ITEM_SHARE,
        block_bytes: int = BLOCK_BYTES,
        key: str = "item_id",
        text: str = "text",
    ) -> BenchmarkIndex:
        """Build an index for matches of at least `min_words` words or `min_item_share` of an item.

        Items are deduplicated and hash-partitioned into blocks of about `block_bytes`. Executors
        build and write the blocks; only file names are collected. Items with no words never match,
        null keys become empty strings, and items that share a key are reported as one.
        """
        if min_words < 1 or not 0 < min_item_share <= 1:
            raise ValueError(
                "a match needs at least one word, and a share above 0 and up to 1"
            )
        spark = benchmark_df.sparkSession
        items_df = benchmark_df.select(
            sanitize_text(key).alias("key"), sanitize_text(text).alias("text")
        )
        items_df = items_df.distinct()
        total_bytes = items_df.agg(
            F.sum(octet_length("key") + octet_length("text"))
        ).first()[0]
        if not total_bytes:
            return cls(())

        def build_block(items: pa.Table) -> pa.Table:
            return pa.table(
                {"block": [_IndexBlock.of(items, min_words, min_item_share).stored()]}
            )

        ship_package(spark)
        block_id = pmod(
            xxhash64("key", "text"), lit(math.ceil(total_bytes / block_bytes))
        )
        items_by_block = items_df.withColumn("number", block_id).groupBy("number")
        index_dir = new_scratch_dir(spark, "benchmark")
        blocks_df = items_by_block.applyInArrow(build_block, "block binary")
        blocks_df.write.option("maxRecordsPerFile", 1).parquet(index_dir)
        files_df = (
            spark.read.schema(blocks_df.schema)
            .parquet(index_dir)
            .select("_metadata.file_name")
        )
        file_names = sorted(row.file_name for row in files_df.collect())
        for file_name in file_names:
            spark.sparkContext.addFile(f"{index_dir}/{file_name}")
        return cls(tuple(file_names))


def find_contamination(
    docs_df: DataFrame, index: BenchmarkIndex, text: str = "text"
) -> DataFrame:
    """Add columns describing each document's overlap with the benchmark.

    `n_words` counts all words, `n_hit` the matched words and `longest_match` the words in the
    longest match. `spans` holds the code point offsets of matched runs, `item_ids` the sorted keys
    of matched items, and `contaminated` flags any match. Null text has zero words.
    """
    annotated_df = annotate(
        docs_df,
        text,
        partial(_compute_contamination, index),
        _CONTAMINATION_SCHEMA,
        _SLICE_BYTES,
    )
    return annotated_df.withColumn("contaminated", col("n_hit") > 0)


def decontaminate(
    docs_df: DataFrame,
    index: BenchmarkIndex,
    max_document_share: float = MAX_DOCUMENT_SHARE,
    text: str = "text",
) -> DataFrame:
    """Remove benchmark matches from the text and drop heavily contaminated documents.

    A document is dropped if more than `max_document_share` of its words are matched. If removing
    a span creates a new match from the surrounding words, that match is removed too. Clean
    documents, including those with null text, are unchanged.
    """
    share_col = temp_column_name()
    cleaned_col = temp_column_name()
    schema = f"{share_col} double, {cleaned_col} string"
    annotated_df = annotate(
        docs_df, text, partial(_remove_matches, index), schema, _SLICE_BYTES
    )
    filtered_df = annotated_df.filter(col(share_col) <= max_document_share)
    return filtered_df.withColumn(text, coalesce(cleaned_col, text)).drop(
        share_col, cleaned_col
    )


class _BenchmarkMatches:
    """Matches for a batch of texts, accumulated across all blocks of a benchmark index."""

    def __init__(self, index: BenchmarkIndex, texts: pa.Array) -> None:
        self.words = Words.of(pc.ascii_lower(texts))
        self.hit = np.zeros(len(self.words), bool)
        self.longest = np.zeros(len(texts), np.int32)
        self.item_ids: dict[int, set[str]] = defaultdict(set)
        word_values = self.words.values()
        for file_name in index.files:
            _IndexBlock.mapped(_ensure_unpacked(file_name)).mark(word_values, self)

    def hit_counts(self) -> np.ndarray:
        return self.words.per_text(np.add, self.hit.astype(np.int64))


@dataclass(frozen=True)
class _IndexBlock:
    """The suffix automaton, item keys and vocabulary for one block of benchmark items."""

    keys: pa.Array
    vocabulary: pa.Array
    automaton: SuffixAutomaton

    @classmethod
    def of(cls, items: pa.Table, min_words: int, min_share: float) -> _IndexBlock:
        words = Words.of(pc.ascii_lower(items["text"].combine_chunks()))
        encoded = words.values().dictionary_encode()
        word_ids = encoded.indices.to_numpy().tolist()
        sequences = [word_ids[start:stop] for start, stop in pairwise(words.bounds)]
        widths = [
            min(min_words, math.ceil(min_share * len(sequence)))
            for sequence in sequences
        ]
        keys = items["key"].combine_chunks()
        return cls(keys, encoded.dictionary, SuffixAutomaton.of(sequences, widths))

    @classmethod
    def mapped(cls, path: str) -> _IndexBlock:
        """Memory-map a serialized block (zero-copy) so workers on one machine share its pages."""
        with pa.memory_map(path) as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        keys, vocabulary, *arrays = (column.values for column in batch.columns)
        return cls(
            keys, vocabulary, SuffixAutomaton(*(arr.to_numpy() for arr in arrays))
        )

    def stored(self) -> bytes:
        """Serialize the block as a single-row Arrow IPC file with one list column per array."""
        arrays = {
            "keys": self.keys,
            "vocabulary": self.vocabulary,
            **self.automaton._asdict(),
        }
        batch = pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(arr)], arr)
                for name, arr in arrays.items()
            }
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write(batch)
        return sink.getvalue().to_pybytes()

    def mark(self, word_values: pa.Array, matches: _BenchmarkMatches) -> None:
        """Update `matches` in place with the matches against this block."""
        automaton, words = self.automaton, matches.words
        word_ids = pc.index_in(word_values, self.vocabulary).fill_null(-1).to_numpy()
        positions, is_start = self._worth_streaming(words, word_ids >= 0)
        for ends, windows, match_lengths in automaton.occurrences(
            word_ids[positions], is_start
        ):
            last_positions = positions[ends - 1]
            widths = automaton.widths[windows]
            doc_indices = np.searchsorted(words.bounds, last_positions, "right") - 1
            for offset in range(widths.max(initial=0)):
                matches.hit[last_positions[offset < widths] - offset] = True
            np.maximum.at(matches.longest, doc_indices, match_lengths)
            self._name_items(set(zip(doc_indices.tolist(), windows.tolist())), matches)

    def _worth_streaming(
        self, words: Words, in_vocab: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of candidate words and a mask marking the start of each run.

        An out-of-vocabulary word resets the automaton, so each run of in-vocabulary words is
        matched independently. Runs shorter than the minimum match length are skipped.
        """
        run_starts, run_ends = words.runs(in_vocab)
        lengths = run_ends - run_starts + 1
        is_candidate = lengths >= self.automaton.widths.min(initial=len(words) + 1)
        positions = np.flatnonzero(in_vocab)[np.repeat(is_candidate, lengths)]
        return positions, positions == np.repeat(
            run_starts[is_candidate], lengths[is_candidate]
        )

    def _name_items(
        self, doc_windows: set[tuple[int, int]], matches: _BenchmarkMatches
    ) -> None:
        items_by_doc = defaultdict(set)
        for doc_idx, window in doc_windows:
            items_by_doc[doc_idx].update(self.automaton.items_with(window).tolist())
        for doc_idx, item_indices in items_by_doc.items():
            matches.item_ids[doc_idx].update(
                self.keys.take(list(item_indices)).to_pylist()
            )


def _ensure_unpacked(file_name: str) -> str:
    """Return the path of a block's executor-local Arrow file, unpacking it on first use."""
    parquet_path = Path(SparkFiles.get(file_name))
    arrow_path = parquet_path.with_suffix(".arrow")
    if not arrow_path.exists():
        # Workers may race here, but they write identical content and the rename is atomic.
        temp_path = parquet_path.with_suffix(f".{uuid4().hex}")
        with pq.ParquetFile(parquet_path) as parquet_file:
            temp_path.write_bytes(
                parquet_file.read(use_threads=False)["block"][0].as_buffer()
            )
        temp_path.replace(arrow_path)
    return str(arrow_path)


def _compute_contamination(index: BenchmarkIndex, texts: pa.Array) -> Columns:
    matches = _BenchmarkMatches(index, texts)
    return (
        matches.words.counts(),
        matches.hit_counts(),
        matches.longest,
        [sorted(matches.item_ids.get(doc_idx, ())) for doc_idx in range(len(texts))],
        matches.words.spans(matches.hit),
    )


def _remove_matches(index: BenchmarkIndex, texts: pa.Array) -> Columns:
    """Return each text's fraction of matched words and its cleaned text (null if unchanged)."""
    matches = _BenchmarkMatches(index, texts)
    matched_shares = matches.hit_counts() / np.maximum(matches.words.counts(), 1)
    cleaned_texts = np.full(len(texts), None)
    doc_indices = np.arange(len(texts))
    while len(hit_idx := np.flatnonzero(matches.hit_counts())):
        spans = matches.words.spans(matches.hit).take(hit_idx).to_pylist()
        doc_indices = doc_indices[hit_idx]
        for doc_idx, text, doc_spans in zip(
            doc_indices, texts.take(hit_idx).to_pylist(), spans
        ):
            cleaned_texts[doc_idx] = _remove_spans(text, doc_spans)
        texts = pa.array(cleaned_texts[doc_indices], pa.string())
        matches = _BenchmarkMatches(index, texts)
    return matched_shares, cleaned_texts


def _remove_spans(text: str, spans: list[dict[str, int]]) -> str:
    starts = [0, *(span["end"] for span in spans)]
    stops = [*(span["start"] for span in spans), len(text)]
    return "".join(text[start:stop] for start, stop in zip(starts, stops))
