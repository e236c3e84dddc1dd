"""Score documents for toxicity and locate the toxic spans.

A linear-chain conditional random field (CRF) tags every word as toxic or non-toxic. Its
forward-backward marginals give both the spans and the document score. The score is the maximum
marginal, so a single insult makes a document toxic, while length alone never does.

The CRF is trained on word-level labels. `fit_from_spans` takes them from annotated spans.
`fit_from_documents` derives them from document-level labels: in a toxic document, it tags the
words and word stems that occur almost exclusively in toxic documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col, expr, octet_length, struct, xxhash64

from rotorwatch.cluster import materialize
from rotorwatch.llm import crf
from rotorwatch.llm.batches import (
    Columns,
    annotate,
    iter_slices,
    temp_column_name,
    sanitize_text,
)
from rotorwatch.llm.words import BYTE_PREFIX_MASKS, Words, mix64

THRESHOLD = 0.5
MAX_TRAINING_DOCUMENTS = 8000
MAX_TRAINING_BYTES = 16 << 20
STEM_BYTES = range(3, 9)

# A cue is a feature with at least this fraction of its occurrences in toxic documents.
MIN_CUE_PRECISION = 0.9
# Log-likelihood ratios against chance. Words with a strong cue are always tagged; a weak cue only
# counts if some toxic document has no stronger evidence for its label.
STRONG_EVIDENCE = 20.0
WEAK_EVIDENCE = 8.0
# Further occurrences of a feature within one document add no evidence.
MAX_COUNT_PER_DOCUMENT = 3

# Cue selection uses feature hashes wide enough to make collisions rare.
_CUE_BITS = 31
_SLICE_BYTES = 1 << 18
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pN\pM]"


def fit_from_documents(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_bytes: int = MAX_TRAINING_BYTES,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> crf.ChainModel:
    """Fit a model on the `docs` that `labels` marks as toxic (1) or non-toxic (0).

    Whole texts are sampled by key hash, up to `max_documents` and `max_bytes`, with each class
    capped at half of each limit. Null keys and other labels are ignored, and a document with both
    labels counts as toxic. Without toxic examples, every score is near 0.
    """
    texts = docs.select(col(key).alias("key"), sanitize_text(text).alias("text"))
    raw_labels = labels.select(
        col(key).alias("key"), col(label).try_cast("int").alias("label")
    )
    valid_labels = (
        raw_labels.filter("label IN (0, 1)")
        .groupBy("key")
        .agg(expr("max(label) = 1 AS toxic"))
    )
    matched = valid_labels.join(texts.select("key").distinct(), "key")
    sampled = _sample_by_class(
        materialize(matched.withColumn("draw", xxhash64("key"))), max_documents
    )
    rows = _collect_within_limits(
        texts.join(broadcast(sampled), "key"), max_documents, max_bytes
    )
    toxic = np.array([row.toxic for row in rows], bool)
    sample = _TrainingSample.of(rows)
    del rows
    pa.default_memory_pool().release_unused()
    sample, is_novel = sample.without_copies(toxic)
    return sample.fit(
        _tag_words_by_cues(
            sample, _compute_cue_evidence(sample.only(is_novel), toxic), toxic
        )
    )


def fit_from_spans(
    docs: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_bytes: int = MAX_TRAINING_BYTES,
    text: str = "text",
    spans: str = "spans",
) -> crf.ChainModel:
    """Fit a model on texts with an array of toxic `spans` (`start` and `end` in code points).

    A word is toxic if it starts within a span. Null spans are ignored. The sample is limited as
    in `fit_from_documents`.
    """
    annotated = docs.select(
        sanitize_text(text).alias("text"), col(spans).alias("spans")
    )
    annotated = annotated.selectExpr(
        "*", "coalesce(size(spans) > 0, false) AS toxic", "xxhash64(text) AS draw"
    )
    rows = _collect_within_limits(annotated, max_documents, max_bytes)
    tags = [_tag_words_by_spans(row.text, row.spans or ()) for row in rows]
    return _TrainingSample.of(rows).fit(np.concatenate([np.zeros(0, bool), *tags]))


def score_toxicity(
    docs: DataFrame,
    model: crf.ChainModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Add `score` (0 to 1), `predicted` (1 if `score >= threshold`) and the toxic `spans`.

    A span is a run of words whose marginals reach the threshold, as `start` and exclusive `end` in
    code points. A text without words scores 0. The model has at most 2^23 weights to broadcast.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> Columns:
        words = _tokenize(texts)
        marginals = broadcast_model.value.marginals(
            _features(words), words.opens_text()
        )
        # Round because the last digits depend on a text's position in its batch.
        marginals = marginals.round(9)
        return words.per_text(np.maximum, marginals), words.spans(
            marginals >= threshold
        )

    schema = "score double, spans array<struct<start: long, end: long>>"
    scored = annotate(docs, text, score_batch, schema, _SLICE_BYTES)
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: crf.ChainModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    struct_col = temp_column_name()
    wrapped = docs.select(struct("*").alias(struct_col))
    scored = score_toxicity(wrapped, model, threshold, f"{struct_col}.{text}")
    return scored.filter("predicted = 0").select(f"{struct_col}.*")


def _sample_by_class(df: DataFrame, max_documents: int) -> DataFrame:
    """Return the rows with the smallest `draw`, up to half of `max_documents` per class."""
    toxic, non_toxic = (
        df.filter(col("toxic") == is_toxic).orderBy("draw").limit(max_documents // 2)
        for is_toxic in (True, False)
    )
    return toxic.unionByName(non_toxic)


def _collect_within_limits(
    df: DataFrame, max_documents: int, max_bytes: int
) -> Sequence[Row]:
    """Collect the sizes of the sampled rows, then the distinct rows that fit the byte budget."""
    df = materialize(df.withColumn("draw", xxhash64("draw", "text", "toxic")))
    sizes = df.select("draw", "toxic", octet_length("text")).distinct()
    remaining_bytes = [max_bytes // 2] * 2
    selected_hashes = []
    for row_hash, is_toxic, size in sorted(
        _sample_by_class(sizes, max_documents).collect()
    ):
        if size <= remaining_bytes[is_toxic]:
            remaining_bytes[is_toxic] -= size
            selected_hashes.append(row_hash)
    if not selected_hashes:
        return []
    sample = df.filter(
        f"draw IN ({', '.join(map(str, selected_hashes))})"
    ).dropDuplicates(["draw"])
    return sorted(sample.collect(), key=lambda row: row.draw)


def _tokenize(texts: pa.Array) -> Words:
    """Split into lowercase words. Characters are replaced one for one to preserve offsets."""
    return Words.of(
        pc.utf8_lower(pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION, " "))
    )


def _features(words: Words, bits: int = crf.FEATURE_BITS) -> np.ndarray:
    """Return a matrix with one column per word: the hashes of its stems and of the whole word."""
    prefixes = words.heads()
    features = np.empty((len(STEM_BYTES) + 1, len(words)), np.int32)
    multipliers = mix64(np.array(STEM_BYTES, np.uint64)) | 1
    for row, size, multiplier in zip(features, STEM_BYTES, multipliers):
        row[:] = (prefixes & BYTE_PREFIX_MASKS[size]) * multiplier >> (64 - bits)
    features[-1] = words.hashes() >> (64 - bits)
    return features


@dataclass(frozen=True)
class _TrainingSample:
    """Training words: `tokens` indexes the columns of `features`; `owners` holds text indices."""

    features: np.ndarray
    tokens: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[Row]) -> _TrainingSample:
        texts = pa.array([row.text for row in rows], pa.string())
        values, counts = [], []
        for text_slice in iter_slices(texts, _SLICE_BYTES):
            words = _tokenize(texts[text_slice])
            values.append(words.values())
            counts.append(words.counts())
        encoded = pa.chunked_array(values).dictionary_encode().combine_chunks()
        text_indices = np.repeat(
            np.arange(len(rows), dtype=np.int32), np.concatenate(counts)
        )
        features = _features(Words.of(encoded.dictionary), _CUE_BITS)
        return cls(features, encoded.indices.to_numpy(), text_indices)

    def only(self, mask: np.ndarray) -> _TrainingSample:
        return _TrainingSample(self.features, self.tokens[mask], self.owners[mask])

    def without_copies(self, toxic: np.ndarray) -> tuple[_TrainingSample, np.ndarray]:
        """Drop near-duplicates: return the texts with mostly novel words, and a novel-word mask.

        A word is novel if it ends the first occurrence of a trigram in its class. Counting only
        those keeps duplicates and repeated passages from being treated as independent examples.
        """
        vocab_hashes = mix64(np.arange(self.features.shape[1], dtype=np.uint64)).astype(
            np.uint32
        )
        hashes = vocab_hashes[self.tokens]
        trigrams = (
            7 * np.roll(hashes, 2)
            + 3 * np.roll(hashes, 1)
            + hashes
            + toxic[self.owners]
        )
        is_novel = np.zeros(len(trigrams), bool)
        is_novel[np.unique(trigrams, return_index=True)[1]] = True
        n_novel = np.bincount(self.owners[is_novel], minlength=len(toxic))
        keep_mask = (2 * n_novel > np.bincount(self.owners, minlength=len(toxic)))[
            self.owners
        ]
        return self.only(keep_mask), is_novel[keep_mask]

    def fit(self, tags: np.ndarray) -> crf.ChainModel:
        features = self.features >> (_CUE_BITS - crf.FEATURE_BITS)
        return crf.fit(
            features, self.tokens, tags, self.owners != np.roll(self.owners, 1)
        )


def _tag_words_by_spans(text: str, spans: Sequence[Row | None]) -> np.ndarray:
    """Tag the words of a text that start within any of the spans."""
    words = _tokenize(pa.array([text]))
    char_offsets = np.flatnonzero(words.data & 0xC0 != 0x80)
    in_span = np.zeros(len(words.data), bool)
    for span in spans:
        if span and None not in (span.start, span.end):
            in_span[char_offsets[max(span.start, 0) : max(span.end, 0)]] = True
    return in_span[words.starts]


def _tag_words_by_cues(
    sample: _TrainingSample, evidence: np.ndarray, toxic: np.ndarray
) -> np.ndarray:
    """Tag words with a cue in toxic documents, unless they occur as often in non-toxic ones."""
    in_toxic = toxic[sample.owners]
    vocab_size = evidence.shape[1]
    word_evidence = evidence.max(axis=0)
    candidates = sample.only(in_toxic & (word_evidence >= WEAK_EVIDENCE)[sample.tokens])
    doc_max = np.zeros(len(toxic), word_evidence.dtype)
    np.maximum.at(doc_max, candidates.owners, word_evidence[candidates.tokens])
    is_doc_max = np.zeros(vocab_size, bool)
    is_doc_max[
        candidates.tokens[
            word_evidence[candidates.tokens] == doc_max[candidates.owners]
        ]
    ] = True
    cues = sample.features[
        evidence >= np.where(is_doc_max, WEAK_EVIDENCE, STRONG_EVIDENCE)
    ]
    counts = [
        np.bincount(ids, minlength=vocab_size)
        for ids in (candidates.tokens, sample.tokens)
    ]
    is_toxic_word = np.isin(sample.features, cues).any(axis=0) & (
        2 * counts[0] > counts[1]
    )
    return in_toxic & is_toxic_word[sample.tokens]


def _compute_cue_evidence(sample: _TrainingSample, toxic: np.ndarray) -> np.ndarray:
    """Return each feature's log-likelihood ratio for toxicity, or 0 if it is not a cue.

    A stem must be associated with toxic documents even without its most frequent word. Otherwise
    one common insult would flag every word with the same prefix.
    """
    *stems, whole_words = sample.features
    counts, indices = _count_by_class(whole_words, sample, toxic)
    word_evidence = _log_ratios(counts, 0)[indices]
    toxic_counts = counts[1, indices]
    stem_evidence = []
    for features in stems:
        counts, indices = _count_by_class(features, sample, toxic)
        max_word_counts = np.zeros(counts.shape[1], counts.dtype)
        np.maximum.at(max_word_counts, indices, toxic_counts)
        stem_evidence.append(_log_ratios(counts, max_word_counts)[indices])
    return np.stack([*stem_evidence, word_evidence])


def _count_by_class(
    features: np.ndarray, sample: _TrainingSample, toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return non-toxic and toxic counts per distinct feature, and each word's feature index."""
    distinct, indices = np.unique(features, return_inverse=True)
    counts = np.zeros((2, len(distinct)), np.float32)
    offsets = np.searchsorted(sample.owners, np.arange(1, len(toxic), dtype=np.int32))
    for is_toxic, tokens in zip(toxic, np.split(sample.tokens, offsets)):
        doc_features, occurrences = np.unique(indices[tokens], return_counts=True)
        counts[int(is_toxic), doc_features] += np.minimum(
            occurrences, MAX_COUNT_PER_DOCUMENT
        )
    return counts, indices


def _log_ratios(counts: np.ndarray, excluded_counts: np.ndarray | int) -> np.ndarray:
    """Return the log-likelihood ratios of high-precision features, and 0 for the rest.

    After subtracting `excluded_counts` toxic occurrences, a feature's precision must still reach
    the midpoint between the class prior and the minimum precision.
    """
    fractions = counts / np.maximum(counts.sum(axis=0), 1)
    priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    ratios = (counts * np.log(np.where(counts > 0, fractions / priors, 1))).sum(axis=0)
    min_precision = max(MIN_CUE_PRECISION, priors[1, 0])
    non_toxic = counts[0]
    toxic = counts[1] - excluded_counts
    is_robust = toxic >= (min_precision + priors[1, 0]) / 2 * (toxic + non_toxic)
    return ratios * ((fractions[1] >= min_precision) & is_robust)
