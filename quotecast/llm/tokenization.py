"""Executor-side tokenizers. Each vocabulary file is read once on the driver and broadcast."""

import base64
import os
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from quotecast.llm.batches import lengths_to_offsets, concat_ranges
from quotecast.llm.shipping import ship_library
from quotecast.llm.words import Words

# Pre-tokenization pattern for byte-level BPE. The second line is equivalent to `\s+(?!\S)`, but
# matches whitespace in chunks because one step per character would overflow the regex stack.
BYTE_BPE_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)"
    r"|(?:\s{4096})*\s{1,4096}(?!\S)"
    r"|\s+"
)

_REMEMBERED_WORDS = 3_000_000
_MAX_CACHED_IDS = 16_000_000
_WORDS_PER_CALL = 200
# Uncached words are encoded as one text, with this single-token word after each to delimit its ids.
_SEPARATOR = "~"
_PROBE_TEXT = " One two\nthree\t\t4 \r\nfive,\v's \f\u0301six  "


def resolve_vocabulary_path(name: str) -> Path:
    """Resolve a bare file name against TOKENIZER_DIR; return any other path unchanged."""
    is_bare = Path(name).name == name
    return Path(os.environ.get("TOKENIZER_DIR", "") if is_bare else "", name)


def broadcast_vocabulary(spark: SparkSession, name: str) -> Broadcast:
    """Broadcast a vocabulary file's contents, a few megabytes regardless of corpus size."""
    ship_library(spark)
    return spark.sparkContext.broadcast(
        resolve_vocabulary_path(name).read_text(encoding="utf-8")
    )


class ByteEncoder:
    """Byte-level BPE from a `.tiktoken` rank file. Tokens concatenate to the exact input bytes."""

    def __init__(self, ranks_file: str, pattern: str):
        pairs = map(str.split, ranks_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._sizes = np.zeros(self._encoding.n_vocab, np.int32)
        self._sizes[list(ranks.values())] = [len(token) for token in ranks]

    def token_sizes(self, text: str) -> np.ndarray:
        """Encode `text` as a whole and return the number of bytes in each token."""
        return self._sizes[self._encoding.encode_to_numpy(text, disallowed_special=())]


class TextEncoder:
    """Encodes text with a `tokenizers` JSON vocabulary, without adding special tokens.

    If the tokenizer drops whitespace, a text's token ids are the concatenation of its words' ids.
    Each word is then encoded once and stored in a bounded cache keyed by its 64-bit hash.
    """

    def __init__(self, definition: str):
        # Disable tokenizer parallelism by default because each Spark task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        per_word_ids = chain.from_iterable(map(self._ids, _PROBE_TEXT.split()))
        self._divider = self._ids(_SEPARATOR)
        self._wordwise = (
            self._ids(_PROBE_TEXT) == list(per_word_ids) and len(self._divider) == 1
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        if not self._wordwise:
            ids, counts = self._each(texts.to_pylist())
            return ids, lengths_to_offsets(counts)
        if len(self._hashes) > _REMEMBERED_WORDS or len(self._pool) > _MAX_CACHED_IDS:
            self._forget()
        words = Words.of(texts)
        codes, hashes = pd.factorize(words.hashes(), sort=True)
        cache_misses = np.flatnonzero(self._hashes[self._places(hashes)] != hashes)
        word_positions = np.empty(len(hashes), np.int64)
        word_positions[codes] = np.arange(len(codes))
        self._learn(
            hashes[cache_misses],
            words.spelt(word_positions[cache_misses]).to_numpy(zero_copy_only=False),
        )
        starts, counts = (field[self._places(hashes)][codes] for field in self._spans)
        return (
            self._pool[concat_ranges(starts, counts)],
            lengths_to_offsets(counts)[words.bounds],
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _forget(self) -> None:
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._spans = [np.zeros(1, np.int32), np.zeros(1, np.int32)]
        self._pool = np.zeros(0, np.uint32)

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._hashes, hashes)

    def _word_ids(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the token count of each word."""
        ids = np.array(self._ids(f" {_SEPARATOR} ".join([*words, ""])), np.uint32)
        separator_positions = np.flatnonzero(ids == self._divider[0])
        if len(separator_positions) == len(words):
            return (
                np.delete(ids, separator_positions),
                np.diff(separator_positions, prepend=-1) - 1,
            )
        return self._each(words)

    def _each(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [self._ids(text) for text in texts]
        counts = np.array([len(ids) for ids in encoded])
        return np.fromiter(chain.from_iterable(encoded), np.uint32), counts

    def _learn(self, hashes: np.ndarray, words: np.ndarray) -> None:
        """Encode uncached words and cache their token ids under `hashes`, which must be sorted."""
        id_chunks = [self._pool]
        counts = np.zeros(len(words), np.int32)
        for start in range(0, len(words), _WORDS_PER_CALL):
            chunk = slice(start, start + _WORDS_PER_CALL)
            ids, counts[chunk] = self._word_ids(words[chunk])
            id_chunks.append(ids)
        insert_positions = self._places(hashes)
        new_spans = (len(self._pool) + lengths_to_offsets(counts)[:-1], counts)
        self._hashes = np.insert(self._hashes, insert_positions, hashes)
        self._spans = [
            np.insert(old, insert_positions, new)
            for old, new in zip(self._spans, new_spans)
        ]
        self._pool = np.concatenate(id_chunks)


@lru_cache(maxsize=1)
def byte_encoder(ranks_file: str, pattern: str) -> ByteEncoder:
    """Return the encoder for a rank file, cached across tasks in each Python worker."""
    return ByteEncoder(ranks_file, pattern)


@lru_cache(maxsize=1)
def text_encoder(definition: str, run: str) -> TextEncoder:
    """Return the encoder for a JSON vocabulary, cached per Python worker for the tasks of `run`."""
    return TextEncoder(definition)
