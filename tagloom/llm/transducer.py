"""Compute text metrics in one pass over UTF-8 bytes with a table-driven finite-state transducer.

The transducer has two states: between words and inside a word. For each state and byte, a
transition table gives the next state and an output table gives the flags to emit: word start, word
end, capital letter, symbol or UTF-8 continuation byte. Word spans are inserted into a hash table
that compares their bytes, so the distinct word count is exact.

Long texts are processed in blocks split at word boundaries. Only the distinct words are carried
across blocks, so memory usage scales with vocabulary size rather than text length.
"""

from __future__ import annotations

import re
import string

import numpy as np
import pyarrow as pa

from tagloom.llm.arrays import (
    from_binary_array,
    offsets_to_row_indices,
    concat_ranges,
    splitmix64,
)
from tagloom.llm.words import WordSpans

METRIC_NAMES = (
    "n_words",
    "n_distinct_words",
    "n_capitals",
    "n_code_points",
    "n_symbols",
)
BLOCK_BYTES = 1 << 18

_WHITESPACE_BYTES = b" \t\n\x0b\x0c\r"
_WORD_BOUNDARY_RE = re.compile(rb"[%b]|\Z" % _WHITESPACE_BYTES)
_BETWEEN, _INSIDE = 0, 1
_WORD_START = 1
_WORD_END = 2
_CAPITAL = 4
_SYMBOL = 8
_CONTINUATION = 16
_EMPTY_SLOT = -1
_DISTINCT_WORDS_INDEX = METRIC_NAMES.index("n_distinct_words")


class TextMetricsCounter:
    """Computes the metrics in ``METRIC_NAMES`` for valid UTF-8 texts. ``symbols`` must be ASCII."""

    def __init__(self, symbols: str, block_bytes: int = BLOCK_BYTES):
        if not symbols.isascii() or block_bytes < 1:
            raise ValueError("symbols must be ASCII, and blocks cannot be empty")
        self._block_bytes = block_bytes
        # The next state depends only on the input byte, so all transitions can be vectorized.
        self._next = np.full(256, _INSIDE, np.uint16)
        self._next[list(_WHITESPACE_BYTES)] = _BETWEEN
        self._signals = np.zeros((2, 256), np.uint8)
        self._signals[_BETWEEN, self._next == _INSIDE] |= _WORD_START
        self._signals[_INSIDE, self._next == _BETWEEN] |= _WORD_END
        self._signals[:, list(string.ascii_uppercase.encode())] |= _CAPITAL
        self._signals[:, list(symbols.encode())] |= _SYMBOL
        self._signals[:, 0x80:0xC0] |= _CONTINUATION

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        """Return the metrics for each text, treating null as empty.

        Pass a long text on its own, since only single-text batches are processed in blocks.
        """
        content, offsets = from_binary_array(texts)
        counts = (
            self._in_blocks(content)
            if len(texts) == 1
            else self._run(content, offsets)[0]
        )
        return pa.StructArray.from_arrays(list(counts), METRIC_NAMES)

    def _in_blocks(self, text: np.ndarray) -> np.ndarray:
        def scan_block(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            counts, words, is_distinct = self._run(block, np.array([0, len(block)]))
            starts = words.starts[is_distinct]
            ends = words.ends[is_distinct]
            return counts, words.content[concat_ranges(starts, ends + 1 - starts)]

        totals = np.zeros((len(METRIC_NAMES), 1), np.int64)
        vocabularies = [text[:0]]
        start = 0
        while start < len(text):
            end = _WORD_BOUNDARY_RE.search(text, start + self._block_bytes).start()
            counts, vocabulary = scan_block(text[start:end])
            totals = totals + counts
            vocabularies = [*vocabularies, vocabulary]
            start = end
            # Defer merging until the vocabularies have doubled in size to keep total work linear.
            if end == len(text) or sum(map(len, vocabularies)) > 2 * len(
                vocabularies[0]
            ):
                counts, merged = scan_block(np.concatenate(vocabularies))
                totals[_DISTINCT_WORDS_INDEX], vocabularies = counts[
                    _DISTINCT_WORDS_INDEX
                ], [merged]
        return totals

    def _run(
        self, content: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, WordSpans, np.ndarray]:
        """Return the counts (one row per metric), the word spans and the distinct word mask."""
        # Append a space to each text to end its last word and reset the state.
        padded = np.insert(content, offsets[1:], ord(" "))
        padded_offsets = offsets + np.arange(len(offsets))
        states = np.roll(self._next.take(padded), 1)
        flags = self._signals.take(states << 8 | padded)

        def find_positions(flag: int) -> np.ndarray:
            return np.flatnonzero(flags & flag != 0)

        def count_per_text(positions: np.ndarray) -> np.ndarray:
            return np.diff(np.searchsorted(positions, padded_offsets))

        starts = find_positions(_WORD_START)
        words = WordSpans(
            padded,
            starts,
            find_positions(_WORD_END),
            np.searchsorted(starts, padded_offsets),
        )
        is_distinct = distinct_word_mask(words, words.hashes())
        counts = (
            np.diff(words.bounds),
            count_per_text(starts[is_distinct]),
            count_per_text(find_positions(_CAPITAL)),
            np.diff(offsets) - count_per_text(find_positions(_CONTINUATION)),
            count_per_text(find_positions(_SYMBOL)),
        )
        return np.array(counts), words, is_distinct


def distinct_word_mask(words: WordSpans, hashes: np.ndarray) -> np.ndarray:
    """Return a mask selecting one span per distinct word per text, even if ``hashes`` collide.

    All spans are inserted at once into an open-addressing hash table with quadratic probing. A span
    stops probing when its slot holds the same bytes from the same text.
    """
    text_ids = offsets_to_row_indices(words.bounds)
    lengths = words.ends - words.starts
    padded = np.concatenate([words.content, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(words.content) + 1, "<u8", padded, strides=1)

    def read_block(
        spans: np.ndarray | slice, byte_offset: np.ndarray | int
    ) -> np.ndarray:
        excess_bits = 8 * np.maximum(byte_offset + 8 - lengths[spans], 0)
        return uint64_view[words.starts[spans] + byte_offset] << excess_bits.view(
            np.uint64
        )

    prefixes = read_block(slice(None), 0)
    text_length_keys = text_ids << 32 | lengths

    def spans_equal(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        equal = (prefixes[left] == prefixes[right]) & (
            text_length_keys[left] == text_length_keys[right]
        )
        long_pairs = np.flatnonzero(equal & (lengths[left] > 8) & (left != right))
        block_counts = (lengths[left[long_pairs]] - 1) // 8
        pair_ids = np.repeat(long_pairs, block_counts)
        byte_offsets = 8 * concat_ranges(1, block_counts)
        equal[
            pair_ids[
                read_block(left[pair_ids], byte_offsets)
                != read_block(right[pair_ids], byte_offsets)
            ]
        ] = False
        return equal

    table = np.full(2 << len(text_ids).bit_length(), _EMPTY_SLOT, np.int32)
    slots = (hashes + splitmix64(np.arange(len(words.bounds)))[text_ids]).view(np.int64)
    pending, step = np.arange(len(text_ids)), 0
    while len(pending):
        slots = (slots + step) & (len(table) - 1)
        is_empty = table[slots] == _EMPTY_SLOT
        table[slots[is_empty]] = pending[is_empty]
        collisions = np.flatnonzero(
            ~spans_equal(pending, table[slots].astype(np.int64))
        )
        pending = pending[collisions]
        slots = slots[collisions]
        step = step + 1
    is_distinct = np.zeros(len(text_ids), bool)
    is_distinct[table[table != _EMPTY_SLOT]] = True
    return is_distinct
