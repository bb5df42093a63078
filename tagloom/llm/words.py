"""Vectorized word tokenization and hashing over the raw UTF-8 bytes of a batch of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tagloom.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    iter_batch_slices,
    concat_ranges,
    splitmix64,
    to_binary_array,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Small enough for the intermediate arrays to fit in a CPU core's cache.
_SUB_BATCH_BYTES = 1 << 19
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Word ``i`` is ``content[starts[i]:ends[i]]``; ``bounds`` holds each text's word offsets."""

    content: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        padded = np.concatenate([self.content, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.content) + 1, "<u8", padded, strides=1)
        lengths = self.ends - self.starts
        hashes = splitmix64(
            uint64_view[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes += lengths.view(np.uint64) * _HASH_MULTIPLIER
        long_words = np.flatnonzero(lengths > 8)
        block_counts = (lengths[long_words] - 1) // 8
        word_ids = np.repeat(long_words, block_counts)
        byte_offsets = 8 * concat_ranges(1, block_counts)
        blocks = uint64_view[self.starts[word_ids] + byte_offsets]
        blocks &= _PREFIX_BYTE_MASKS[np.minimum(lengths[word_ids] - byte_offsets, 8)]
        block_hashes = splitmix64(splitmix64(blocks) + byte_offsets.view(np.uint64))
        hashes[long_words] += np.add.reduceat(
            block_hashes, lengths_to_offsets(block_counts)[:-1]
        )
        return splitmix64(hashes)

    def passages(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """Return the bytes from each ``first`` word to the matching ``last`` word, inclusive."""
        lengths = self.ends[last] - self.starts[first]
        return to_binary_array(
            self.content[concat_ranges(self.starts[first], lengths)],
            lengths_to_offsets(lengths),
        )


def not_space(content: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (content != 0x20) & ((content < 0x09) | (content > 0x0D))


def is_letter(content: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are lowercase ASCII letters."""
    return (content >= ord("a")) & (content <= ord("z"))


def find_words(
    texts: pa.Array, is_word_byte: Callable[[np.ndarray], np.ndarray] = not_space
) -> WordSpans:
    """Find the maximal runs of bytes matching ``is_word_byte`` in each text. Nulls have none."""
    content, offsets = from_binary_array(texts)
    in_word = is_word_byte(content)
    continues_word = np.zeros(len(content) + 1, bool)
    np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    ends = np.flatnonzero(in_word > continues_word[1:]) + 1
    return WordSpans(content, starts, ends, np.searchsorted(starts, offsets))


def hash_ngrams(hashes: np.ndarray, length: int, step: int = 1) -> np.ndarray:
    """Hash the n-gram of ``length`` words, ``step`` apart, at every position where one fits.

    N-grams can cross text boundaries; callers must filter for those within a single text.
    """
    count = max(len(hashes) - (length - 1) * step, 0)
    ngram_hashes = np.zeros(count, np.uint64)
    for offset in range(0, length * step, step):
        ngram_hashes += hashes[offset : offset + count]
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes ^= ngram_hashes >> 32
    return ngram_hashes


def iter_text_slices(texts: pa.Array, size: int = _SUB_BATCH_BYTES) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of about ``size`` bytes."""
    return iter_batch_slices(from_binary_array(texts)[1], size)
