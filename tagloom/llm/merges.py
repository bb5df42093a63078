"""Vectorized byte-pair encoding (BPE) using speculative tokenization and verification.

A token sequence is a word's encoding if and only if each token and each adjacent pair encodes to
itself (Berglund and van der Merwe 2023). The encoder proposes greedy longest matches, validates
all adjacent pairs in bulk, and falls back to rank-ordered merging only for words that fail.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd

from tagloom.llm.arrays import lengths_to_offsets, offsets_to_row_indices, concat_ranges

_NO_MERGE_RANK = np.iinfo(np.int32).max
# The number of vectorized steps grows with word length, so longer words are merged using a heap.
_LONG_WORD_THRESHOLD = 64


class _PairHashTable:
    """A hash table that maps pairs of small integers to integer values."""

    def __init__(
        self, left: np.ndarray, right: np.ndarray, values: np.ndarray, default: int
    ):
        self._keys = pd.Index(self._key(left, right))
        self._values = np.append(values, default).astype(np.int32)

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * 2_654_435_761 + right

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = self._key(left, right)
        return self._values[self._keys.get_indexer(keys.ravel())].reshape(keys.shape)


class MergeTable:
    """BPE merge rules ``(left, right, result)`` in priority order, indexed for encoding."""

    def __init__(self, merges: np.ndarray, symbols: np.ndarray, size: int):
        left, right, self._results = merges.reshape(-1, 3).astype(np.int32).T
        ranks = np.arange(len(left), dtype=np.int32)
        self._made_at = np.full(size, -1, np.int32)
        self._made_at[self._results] = ranks
        out_of_order = np.maximum(self._made_at[left], self._made_at[right]) >= ranks
        if out_of_order.any() or (self._made_at[self._results] != ranks).any():
            raise ValueError(
                "each token must come from one merge, of tokens that precede it"
            )
        self._left, self._right = left, right
        self._rank = _PairHashTable(left, right, ranks, _NO_MERGE_RANK)
        self._rank_of_pair: dict[tuple[int, int], int] = {}
        self._build_trie(symbols)

    def _build_trie(self, symbols: np.ndarray) -> None:
        token_symbols = {symbol: (symbol,) for symbol in symbols.tolist()}
        for left, right, token in np.transpose(
            [self._left, self._right, self._results]
        ).tolist():
            token_symbols[token] = token_symbols[left] + token_symbols[right]
        flat_symbols = np.array(
            [symbol for parts in token_symbols.values() for symbol in parts], np.int32
        )
        offsets = lengths_to_offsets([len(parts) for parts in token_symbols.values()])
        merged = flat_symbols.copy()
        lengths = np.diff(offsets)
        self._merge(merged, lengths, offsets, np.arange(len(token_symbols)))
        edges, node_tokens = {}, [-1]
        for (token, parts), length in zip(
            token_symbols.items(), lengths.tolist(), strict=True
        ):
            if length == 1:
                node = 0
                for symbol in parts:
                    node = edges.setdefault((node, symbol), len(node_tokens))
                    if node == len(node_tokens):
                        node_tokens.append(-1)
                node_tokens[node] = token
        self._child = _PairHashTable(
            *np.array(list(edges)).T, np.array(list(edges.values())), -1
        )
        self._token_at = np.array(node_tokens, np.int32)

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode words given as non-empty rows of symbols, and return the tokens and their offsets."""
        word_lengths = np.diff(offsets)
        tokens, lengths = self._propose(
            symbols, offsets, np.flatnonzero(word_lengths <= _LONG_WORD_THRESHOLD)
        )
        pair_counts = np.maximum(lengths - 1, 0)
        pos = concat_ranges(offsets[:-1], pair_counts)
        needs_fallback = word_lengths > _LONG_WORD_THRESHOLD
        needs_fallback[
            offsets_to_row_indices(lengths_to_offsets(pair_counts))[
                ~self.compatible(tokens[pos], tokens[pos + 1])
            ]
        ] = True
        np.copyto(tokens, symbols, where=np.repeat(needs_fallback, word_lengths))
        self._merge(tokens, lengths, offsets, np.flatnonzero(needs_fallback))
        return tokens[concat_ranges(offsets[:-1], lengths)], lengths_to_offsets(lengths)

    def _propose(
        self, symbols: np.ndarray, offsets: np.ndarray, word_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return greedy longest-match tokens, left-aligned in each word's row, and their counts."""
        tokens = np.empty_like(symbols)
        lengths = np.zeros(len(offsets) - 1, np.int64)
        start = offsets[word_indices]
        while len(word_indices):
            end = offsets[word_indices + 1]
            longest_match = np.empty(len(word_indices), np.int32)
            active = np.arange(len(word_indices))
            node = np.zeros(len(word_indices), np.int32)
            pos = start.copy()
            while len(active):
                node = self._child(node, symbols[pos])
                pos = pos + 1
                token = self._token_at[node]
                matched = np.flatnonzero((node >= 0) & (token >= 0))
                longest_match[active[matched]], start[active[matched]] = (
                    token[matched],
                    pos[matched],
                )
                remaining = np.flatnonzero((node >= 0) & (pos < end[active]))
                active = active[remaining]
                node = node[remaining]
                pos = pos[remaining]
            tokens[offsets[word_indices] + lengths[word_indices]] = longest_match
            lengths[word_indices] += 1
            word_indices = word_indices[start < end]
            start = start[start < end]
        return tokens, lengths

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether the concatenated text of each token pair encodes to exactly that pair.

        Merges are undone in reverse order. A pair is incompatible if the subtokens at its boundary
        would have merged before either was consumed by another merge. Ties go to the leftmost merge.
        """
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        rank_limit = np.full(len(left), _NO_MERGE_RANK, np.int32)
        while len(pair_indices):
            crosses_boundary = self._rank(left, right) < rank_limit
            is_compatible[pair_indices[crosses_boundary]] = False
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            latest_rank = np.maximum(left_rank, right_rank)
            remaining = np.flatnonzero(~crosses_boundary & (latest_rank >= 0))
            pair_indices = pair_indices[remaining]
            latest_rank = latest_rank[remaining]
            undo_right = (right_rank >= left_rank)[remaining]
            left = np.where(undo_right, left[remaining], self._right[latest_rank])
            right = np.where(undo_right, self._left[latest_rank], right[remaining])
            rank_limit = latest_rank + undo_right
        return is_compatible

    def _merge(
        self,
        tokens: np.ndarray,
        lengths: np.ndarray,
        offsets: np.ndarray,
        word_indices: np.ndarray,
    ) -> None:
        """Apply exact BPE to the given words in place, batching equal-length words into a matrix."""
        word_lengths = np.diff(offsets)[word_indices]
        for word in word_indices[word_lengths > _LONG_WORD_THRESHOLD].tolist():
            merged = self._merge_long(
                tokens[offsets[word] : offsets[word + 1]].tolist()
            )
            tokens[offsets[word] : offsets[word] + len(merged)], lengths[word] = (
                merged,
                len(merged),
            )
        max_width = int(
            word_lengths[word_lengths <= _LONG_WORD_THRESHOLD].max(initial=0)
        )
        active = np.empty(0, np.int64)
        parts, ranks = np.empty((2, 0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            new_words = word_indices[word_lengths == width]
            new_parts = tokens[offsets[new_words, None] + np.arange(width)]
            new_ranks = np.full_like(new_parts, _NO_MERGE_RANK)
            new_ranks[:, :-1] = self._rank(new_parts[:, :-1], new_parts[:, 1:])
            active = np.concatenate([active, new_words])
            parts, ranks = np.concatenate([parts, new_parts]), np.concatenate(
                [ranks, new_ranks]
            )
            pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(active)), pos]
            done = min_rank == _NO_MERGE_RANK
            tokens[offsets[active[done], None] + np.arange(width)] = parts[done]
            lengths[active[done]] = width
            if width > 1:
                keep_mask = (np.arange(width) != pos[:, None]) & ~done[:, None]
                parts, ranks = (
                    matrix[keep_mask].reshape(-1, width - 1)
                    for matrix in (parts, ranks)
                )
                active = active[~done]
                self._put(parts, ranks, pos[~done], self._results[min_rank[~done]])

    def _put(
        self,
        parts: np.ndarray,
        ranks: np.ndarray,
        pos: np.ndarray,
        new_tokens: np.ndarray,
    ) -> None:
        """Write one merged token into each row and update the ranks of its adjacent pairs."""
        parts[np.arange(len(pos)), pos] = new_tokens
        rows = np.flatnonzero(pos > 0)
        ranks[rows, pos[rows] - 1] = self._rank(
            parts[rows, pos[rows] - 1], new_tokens[rows]
        )
        rows = np.flatnonzero(pos < parts.shape[1] - 1)
        ranks[rows, pos[rows]] = self._rank(
            new_tokens[rows], parts[rows, pos[rows] + 1]
        )

    def _merge_long(self, parts: list[int]) -> list[int]:
        if not self._rank_of_pair:
            pairs = zip(self._left.tolist(), self._right.tolist(), strict=True)
            self._rank_of_pair = {pair: rank for rank, pair in enumerate(pairs)}
        get_rank = self._rank_of_pair.get
        num_symbols = len(parts)
        parts.append(-1)
        prev_pos = list(range(-1, num_symbols))
        next_pos = list(range(1, num_symbols + 2))
        ranks = (
            (get_rank((parts[pos], parts[pos + 1])), pos) for pos in range(num_symbols)
        )
        heap = [rank * num_symbols + pos for rank, pos in ranks if rank is not None]
        heapq.heapify(heap)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), num_symbols)
            if get_rank((parts[pos], parts[next_pos[pos]])) != rank:
                continue
            parts[pos], parts[next_pos[pos]] = int(self._results[rank]), -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (rank := get_rank((parts[left], parts[right]))) is not None:
                    heapq.heappush(heap, rank * num_symbols + left)
        return [part for part in parts if part >= 0]
