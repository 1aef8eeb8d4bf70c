"""Vectorised tokenisation and word hashing over the UTF-8 bytes of a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quotecast.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    mark_run_starts,
)

_WHITESPACE_BYTES = b" \t\n\v\f\r"
_ALNUM_BYTES = bytes(byte for byte in range(256) if byte >= 0x80 or chr(byte).isalnum())

# Byte-to-class lookup tables. A word is a run of bytes of one class; class 0 marks delimiters.
NON_WHITESPACE_CLASSES = bytes(byte not in _WHITESPACE_BYTES for byte in range(256))
ALNUM_CLASSES = bytes(byte in _ALNUM_BYTES for byte in range(256))
ALNUM_AND_PUNCT_CLASSES = bytes(
    NON_WHITESPACE_CLASSES[byte] + ALNUM_CLASSES[byte] for byte in range(256)
)

# The odd constants of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of integers."""
    return mix64(
        mix64(first.astype(np.uint64)) * _GOLDEN_GAMMA + second.astype(np.uint64)
    )


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of `length` word hashes, indexed by the position of its first word."""
    count = max(len(hashes) - length + 1, 0)
    ngrams = hashes[:count].copy()
    for shift in range(1, length):
        ngrams *= _GOLDEN_GAMMA
        ngrams += hashes[shift : shift + count]
    return mix64(ngrams)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass(frozen=True)
class Words:
    """A batch of tokenised texts, stored as offsets into one byte buffer.

    Word `i` is `data[starts[i]:ends[i]]`; text `t` has the words `bounds[t]:bounds[t + 1]`.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, class_table: bytes = NON_WHITESPACE_CLASSES
    ) -> "Words":
        """Tokenise texts, by default splitting on ASCII whitespace only."""
        delimited = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        content, text_offsets = get_bytes_and_offsets(delimited)
        # The padding lets the last word be read eight bytes at a time.
        data = content.tobytes() + b" " * 8
        byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
        run_starts = np.flatnonzero(mark_run_starts(byte_classes))
        word_runs = np.flatnonzero(byte_classes[run_starts] != 0)
        starts = run_starts[word_runs]
        return cls(
            data,
            starts,
            run_starts[word_runs + 1],
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return lengths_to_parent_indices(self.counts)

    def gram_starts(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of `length` words that fits within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def leading_bytes(self, count: int) -> np.ndarray:
        """Return the first `count` bytes of each word, at most eight, packed into a uint64."""
        return (
            self._octets()[self.starts]
            & _LOW_BYTE_MASKS[np.minimum(self.ends - self.starts, count)]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of all bytes of each word."""
        windows = self._octets()
        lengths = self.ends - self.starts
        hashes = mix64(
            self.leading_bytes(8) + lengths.astype(np.uint64) * _GOLDEN_GAMMA
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                windows[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for word in pending:
            hashes[word] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word] : self.ends[word]]
            )
        return hashes

    def spelt(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as strings."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_delimiters = pa.StringArray.from_buffers(
            len(offsets) - 1,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        )
        return words_and_delimiters.take(2 * indices)

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Return, for each text, the words selected by `mask` joined by single spaces."""
        selected = self.spelt(np.flatnonzero(mask))
        return pc.binary_join(
            to_list_array(lengths_to_offsets(mask)[self.bounds], selected), " "
        )

    def _octets(self) -> np.ndarray:
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
