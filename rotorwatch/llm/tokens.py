"""Encode texts as token ids using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import hashlib
import os
import re
import struct
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rotorwatch.llm.batches import as_bytes, boundaries

# Token ids appear in DataFrames as binary values that hold integers of this type.
ID_TYPE = np.dtype("<u4")
MAX_TOKENIZER_BYTES = 64 << 20
# About 140 MB per Python worker.
MAX_CACHED_WORDS = 1_000_000
# In scripts without spaces a "word" is a whole paragraph, which is unlikely to get a cache hit.
MAX_CACHED_BYTES = 32

_LATIN_LETTERS = [chr(code) for code in range(0x250) if chr(code).isalpha()]
_TRAILING_PUNCTUATION = ".,;:!?"
_WHITESPACE_PROBE_TEXT = " It's  a probe,\tof\n\nwhite \r\n space:\x0b12\x0c345 Élan. "


@dataclass(frozen=True)
class Encoder:
    """A broadcast tokenizer definition and its end-of-document token id."""

    digest: str
    end_id: int
    id_type: np.dtype
    definition: Broadcast = field(compare=False)

    @classmethod
    def load(
        cls, spark: SparkSession, file: str, end_id: int, folder: str | None = None
    ) -> Encoder:
        """Load a tokenizer, resolving a relative `file` in `folder` (default `$TOKENIZER_DIR`)."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", "."), file)
        if path.stat().st_size > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{path} is too large for a tokenizer")
        definition = path.read_bytes()
        max_id = max(end_id, *Tokenizer.from_buffer(definition).get_vocab().values())
        id_type = np.dtype("<u2") if max_id < 1 << 16 else ID_TYPE
        digest = hashlib.sha256(definition).hexdigest()
        return cls(digest, end_id, id_type, spark.sparkContext.broadcast(definition))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and text offsets, appending the end id to each text.

        No other special token is added, and nothing is truncated or padded.
        """
        cache = _get_word_id_cache(self)
        end_token = cache.packed([self.end_id])
        encoded = [cache.of_text(text) + end_token for text in as_bytes(texts)]
        offsets = (
            boundaries([len(packed_ids) for packed_ids in encoded])
            // self.id_type.itemsize
        )
        return np.frombuffer(b"".join(encoded), self.id_type), offsets


@lru_cache(maxsize=1)
def _get_word_id_cache(encoder: Encoder) -> _WordIdCache:
    """Return this Python worker's cache, which is reused across tasks."""
    return _WordIdCache(
        Tokenizer.from_buffer(encoder.definition.value), encoder.id_type
    )


class _WordIdCache(dict):
    """Cache of packed token ids for recently seen words.

    A tokenizer that drops whitespace encodes each word independently, so each word only needs to be
    encoded once. Other tokenizers bypass the cache and encode whole texts.
    """

    def __init__(self, tokenizer: Tokenizer, id_type: np.dtype) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._id_code = id_type.char
        self._by_word = self._drops_white_space()
        if self._by_word:
            self._learn_plain_words()

    def packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self._id_code}", *ids)

    def of_text(self, text: bytes) -> bytes:
        if self._by_word:
            return b"".join(map(self.__getitem__, text.split()))
        return self._encoded(text.decode())

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        plain_match = self._plain_word.fullmatch(text)
        if not plain_match:
            ids = self._encoded(text)
        elif plain_match["mark"]:
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            tokens = self._model.tokenize(text.translate(self._spelling))
            ids = self.packed([token.id for token in tokens])
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= MAX_CACHED_BYTES:
            self[word] = ids
        return ids

    def _encoded(self, text: str) -> bytes:
        return self.packed(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _drops_white_space(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        per_word_ids = b"".join(map(self._encoded, _WHITESPACE_PROBE_TEXT.split()))
        return (
            self._tokenizer.pre_tokenizer is not None
            and all(re.fullmatch(r"[<\[]\S+", token.content) for token in added_tokens)
            and per_word_ids == self._encoded(_WHITESPACE_PROBE_TEXT)
        )

    def _learn_plain_words(self) -> None:
        """Probe how the tokenizer normalises each letter and which punctuation it splits off.

        Words made up of only these characters go directly to its model. This fast path skips
        normalisation and pre-tokenisation, which are two thirds of the cost of a cache miss.
        """
        self._spelling = {}
        for letter in _LATIN_LETTERS:
            pieces = self._pieces(f"a{letter}a")
            if len(pieces) == 1 and re.fullmatch("a.+a", pieces[0]):
                self._spelling[ord(letter)] = pieces[0][1:-1]
        letters = "".join(map(chr, self._spelling))
        punctuation = "".join(
            char
            for char in _TRAILING_PUNCTUATION
            if self._pieces(f"a{char}") == ["a", char]
        )
        # Words never contain a space; it is only there to keep the character classes non-empty.
        self._plain_word = re.compile(f"[ {letters}]+(?P<mark>[ {punctuation}])?")

    def _pieces(self, text: str) -> list[str]:
        if self._tokenizer.normalizer is not None:
            text = self._tokenizer.normalizer.normalize_str(text)
        return [
            piece for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]
