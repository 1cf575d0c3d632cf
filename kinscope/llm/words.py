"""64-bit fingerprints of the words and word n-grams in a batch of texts.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import xxhash

from kinscope.llm.arrays import (
    ArrowColumn,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    unpack_binary,
)

# Word delimiters, formatted for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

# Spans up to this length use a vectorized hash over 8-byte lanes; longer ones are hashed individually.
_LONG_SPAN_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Multipliers taken from the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finalizer."""
    hashes = values ^ (values >> 30)
    hashes *= _FIRST
    hashes ^= hashes >> 27
    hashes *= _SECOND
    hashes ^= hashes >> 31
    return hashes


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two fingerprint arrays element-wise with an order-sensitive hash."""
    return mix64(left * _GOLDEN + right)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes in UTF-8 text."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def span_fingerprints(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute the fingerprint of each byte span."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def read_lane(spans: np.ndarray | slice, offset: int) -> np.ndarray:
        return (
            uint64_view[starts[spans] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[spans] - offset, 8)]
        )

    hashes = combine(lengths.astype(np.uint64), read_lane(slice(None), 0))
    remaining = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SPAN_BYTES, 8):
        hashes[remaining] = combine(hashes[remaining], read_lane(remaining, offset))
        remaining = remaining[lengths[remaining] > offset + 8]
    for span in remaining:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch."""

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray
    fingerprints: np.ndarray

    @classmethod
    def of(cls, texts: ArrowColumn) -> "Words":
        """Tokenize texts on whitespace. Null texts produce no words."""
        data, byte_bounds = unpack_binary(texts, np.uint8)
        in_word = ~is_space(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[byte_bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
        fingerprints = span_fingerprints(data, starts, lengths)
        return cls(
            data, byte_bounds, starts, starts.searchsorted(byte_bounds), fingerprints
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return self.bounds.searchsorted(word_indices, "right") - 1

    def windows(self, length: int) -> np.ndarray:
        """Fingerprint the `length`-word window starting at each word. Only valid where `fits` is true."""
        if length == 1:
            return self.fingerprints
        half_length = (length + 1) // 2
        half_hashes = self.windows(half_length)
        return combine(half_hashes, np.roll(half_hashes, half_length - length))

    def fits(self, length: int) -> np.ndarray:
        """Return a mask of the start positions whose `length`-word window stays within one text."""
        tail_lengths = np.minimum(self.counts, length - 1)
        in_bounds = np.ones(len(self.starts), bool)
        in_bounds[concat_ranges(self.bounds[1:] - tail_lengths, tail_lengths)] = False
        return in_bounds


def shingle_sets(texts: ArrowColumn, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct `width`-word shingle fingerprints, and per-text offsets.

    A text shorter than `width` words produces a single shingle; a text with no words produces none.
    """
    words = Words.of(texts)
    text_starts = words.bounds[:-1]
    counts = words.counts
    windows = words.windows(width)
    for count in range(1, width):
        short_starts = text_starts[counts == count]
        windows[short_starts] = reduce(
            combine, (words.fingerprints[short_starts + i] for i in range(count))
        )
    sizes = np.maximum(counts - width + 1, counts > 0)
    shingles = windows[concat_ranges(text_starts, sizes)]
    offsets = lengths_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_run_start = run_start_mask(shingles)
    is_run_start[offsets[:-1][sizes > 0]] = True
    distinct_indices = np.flatnonzero(is_run_start)
    return shingles[distinct_indices], distinct_indices.searchsorted(offsets)
