"""Encode and decode a corpus with a byte-level BPE vocabulary.

Each task splits its texts into chunks at whitespace, encodes each distinct chunk once (see
``merges``) and reassembles the tokens per text. No shuffle is needed. The output matches the
``tokenizers`` library, without added special tokens, truncation or padding.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame

from tagloom.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    from_list_array,
    to_binary_array,
    to_list_array,
)
from tagloom.llm.frames import make_batched_udf, shared
from tagloom.llm.merges import MergeTable
from tagloom.llm.words import not_space

# The two pre-tokenizer patterns of public byte-level vocabularies: one drops whitespace, one keeps it.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_WORD_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
# NFC normalization, categories and lowercasing of Latin text are stable across recent Unicode versions.
_LATIN_CHAR_RANGES = "\t-\r\x20-\u024f\u2010-\u2027"

_SUB_BATCH_BYTES = 4 << 20
_MAX_CACHED_CHUNKS = 1 << 18
_MAX_CACHED_BYTES = 4 << 20


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its BPE character: printable bytes to themselves, the rest to U+0100 and up."""
    spare_code_points = iter(range(256, 512))
    is_printable = [chr(byte).isprintable() and byte != 32 for byte in range(256)]
    return [
        chr(byte if is_printable[byte] else next(spare_code_points))
        for byte in range(256)
    ]


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return [] if stage is None else stage.get(steps_key, [stage])


def _compile_latin_pattern(pattern: str) -> re.Pattern:
    """Compile the pattern for concatenated, NUL-terminated Latin chunks. It also matches each NUL."""
    latin_chars = "".join(
        re.findall(f"[{_LATIN_CHAR_RANGES}]", "".join(map(chr, range(0x2100))))
    )
    pattern = pattern.replace(r"\S", r"[^\s]").replace("[^", "[^\0")
    pattern = re.sub(
        r"\[.*?]|\\s|\\p{.}", lambda match: f"[{match[0].strip('[]')}]", pattern
    )
    for char_class in (r"\s", r"\p{L}", r"\p{N}"):
        pattern = pattern.replace(
            char_class,
            "".join(regex.findall(char_class, latin_chars + latin_chars.lower())),
        )
    return re.compile(f"\0|{pattern}")


class Vocabulary:
    """A tokenizer file loaded into plain lookup tables of bounded size that can be broadcast."""

    def __init__(self, path: str):
        """Load the file. A relative path that does not exist is resolved against ``TOKENIZER_DIR``."""
        base_dir = "" if Path(path).exists() else os.environ.get("TOKENIZER_DIR", "")
        spec = json.loads(Path(base_dir, path).read_text(encoding="utf-8"))
        model = spec["model"]
        self.specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        token_to_id = model["vocab"] | self.specials
        self.size = max(token_to_id.values()) + 1
        self._read_rules(spec)
        alphabet = _build_byte_alphabet()
        suffix = model.get("end_of_word_suffix") or ""
        self.inner_symbols = np.array(
            [token_to_id[char] for char in alphabet], np.int32
        )
        self.last_symbols = np.array(
            [token_to_id[char + suffix] for char in alphabet], np.int32
        )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = np.array(
            [
                (token_to_id[left], token_to_id[right], token_to_id[left + right])
                for left, right in pairs
            ]
        )
        symbols = np.union1d(self.inner_symbols, self.last_symbols)
        self.merges = MergeTable(merges, symbols, self.size)
        # Without a decoder, ``tokenizers`` joins the raw token strings with spaces.
        self.separator = b"" if spec["decoder"] else b" "
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        self.spellings: list[bytes | None] = [None] * self.size
        for token, token_id in token_to_id.items():
            is_byte_level = spec["decoder"] and all(
                char in char_to_byte for char in token
            )
            self.spellings[token_id] = (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )

    def _read_rules(self, spec: dict) -> None:
        """Validate and store the tokenizer config. No token may span the start of a whitespace run."""
        model = spec["model"]
        normalizers = _get_stage_steps(spec["normalizer"], "normalizers")
        *splits, last_step = _get_stage_steps(
            spec["pre_tokenizer"], "pretokenizers"
        ) or [{"type": None}]
        keeps_whitespace = last_step.get("use_regex", True)
        allowed_normalizers = [
            {"type": "NFC"},
            {"type": "Lowercase"},
            *([] if keeps_whitespace else [_WHITESPACE_NORMALIZER]),
        ]
        unsupported_flags = (
            "single_word",
            "lstrip",
            "rstrip",
            *(["normalized"] if normalizers else []),
        )
        is_supported = (
            model["type"] == "BPE"
            and not any(
                map(
                    model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
                )
            )
            and all(step in allowed_normalizers for step in normalizers)
            and last_step["type"] == "ByteLevel"
            and not last_step["add_prefix_space"]
            and splits == ([] if keeps_whitespace else [_WORD_PRE_TOKENIZER])
            and (spec["decoder"] is None or spec["decoder"]["type"] == "ByteLevel")
            and not any(
                token[flag]
                for token in spec["added_tokens"]
                for flag in unsupported_flags
            )
            and not any(re.search(r"\s", token) for token in self.specials)
        )
        if not is_supported:
            raise ValueError(
                "only plain byte-level BPE with one of the usual splits is supported"
            )
        self.pattern = _BYTE_PATTERN if keeps_whitespace else _WORD_PATTERN
        self.lower_case = {"type": "Lowercase"} in normalizers
        self.rules = json.dumps(spec | {"model": model | {"vocab": {}, "merges": []}})

    @property
    def packing(self) -> str:
        """The narrowest little-endian dtype that fits every token ID."""
        return "<u2" if self.size <= 1 << 16 else "<u4"


class Encoder:
    """Encodes batches of texts within one task, caching the first chunks it sees up to a limit."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._rules = tokenizers.Tokenizer.from_str(vocabulary.rules)
        self._find_words = _compile_latin_pattern(vocabulary.pattern).findall
        self._byte_of = {
            ord(char): byte for byte, char in enumerate(_build_byte_alphabet())
        }
        special_patterns = [
            re.escape(token) for token in sorted(vocabulary.specials, key=len)[::-1]
        ]
        self._specials = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        self._unusual = "|".join([f"[^{_LATIN_CHAR_RANGES}]", *special_patterns])
        self._chunks = self._tokens = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs of all texts and the offsets of each text."""
        data, offsets = from_binary_array(texts)
        chunk_offsets = _find_chunk_offsets(data, offsets)
        num_cached = len(self._chunks)
        dict_array = pa.concat_arrays(
            [self._chunks, to_binary_array(data, chunk_offsets)]
        ).dictionary_encode()
        chunks = dict_array.dictionary
        tokens = pa.concat_arrays(
            [self._tokens, self._encode_chunks(chunks[num_cached:])]
        )
        num_within_byte_limit = (
            np.searchsorted(from_binary_array(chunks)[1], _MAX_CACHED_BYTES) - 1
        )
        cache_size = min(num_within_byte_limit, _MAX_CACHED_CHUNKS)
        self._chunks, self._tokens = chunks[:cache_size], tokens[:cache_size]
        ids, id_offsets = from_binary_array(
            tokens.take(dict_array.indices[num_cached:]), "<i4"
        )
        return ids, id_offsets[np.searchsorted(chunk_offsets, offsets)]

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        texts = chunks.view(pa.string())
        needs_fallback = pc.match_substring_regex(texts, self._unusual).to_numpy(
            zero_copy_only=False
        )
        latin_chunks = chunks.filter(~needs_fallback)
        fallback_chunks = chunks.filter(needs_fallback)
        tokens = pa.concat_arrays(
            [self._encode_latin(latin_chunks), self._encode_any(fallback_chunks)]
        )
        return tokens.take(np.argsort(np.argsort(needs_fallback, kind="stable")))

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = from_binary_array(words)
        symbols = self._vocabulary.inner_symbols[data]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._vocabulary.last_symbols[data[last_indices]]
        return self._vocabulary.merges.encode(symbols, offsets)

    def _encode_latin(self, chunks: pa.Array) -> pa.Array:
        data, offsets = from_binary_array(chunks)
        text = np.insert(data, offsets[1:], 0).tobytes().decode(errors="replace")
        text = text.lower() if self._vocabulary.lower_case else text
        matches = pa.array(self._find_words(text), pa.string())
        is_terminator = pc.equal(matches, "\0").to_numpy(zero_copy_only=False)
        ids, id_offsets = self._encode_words(matches.filter(~is_terminator))
        return to_binary_array(
            ids, id_offsets[np.append(0, np.cumsum(~is_terminator)[is_terminator])]
        )

    def _encode_any(self, chunks: pa.Array) -> pa.Array:
        """Split on special tokens, then pre-tokenize with ``tokenizers`` to use its Unicode tables."""
        words = []
        special_positions = []
        special_ids = []
        chunk_ends = [(0, 0)]
        for chunk in chunks.to_pylist():
            for i, part in enumerate(
                self._specials.split(chunk.decode(errors="replace"))
            ):
                if i % 2:
                    special_positions.append(len(words))
                    special_ids.append(self._vocabulary.specials[part])
                    continue
                if self._rules.normalizer is not None:
                    part = self._rules.normalizer.normalize_str(part)
                pre_tokens = self._rules.pre_tokenizer.pre_tokenize_str(part)
                words += [
                    word.translate(self._byte_of).encode("latin-1")
                    for word, _ in pre_tokens
                ]
            chunk_ends.append((len(words), len(special_ids)))
        ids, id_offsets = self._encode_words(pa.array(words, pa.binary()))
        word_ends, special_ends = np.array(chunk_ends).T
        ids = np.insert(ids, id_offsets[special_positions], special_ids)
        return to_binary_array(ids, id_offsets[word_ends] + special_ends)


def _find_chunk_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return offsets that split between texts and at whitespace runs starting with an ASCII character."""
    is_non_space = not_space(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    np.greater(is_non_space[:-1], is_non_space[1:], out=is_boundary[1:-1])
    # Non-ASCII whitespace has one of these as its second-to-last byte, so the run has already started.
    multibyte_ends = np.flatnonzero(is_boundary[1:] & (data > 127))
    is_boundary[
        multibyte_ends[np.isin(data[multibyte_ends - 1], (0xC2, 0x9A, 0x80, 0x81))] + 1
    ] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _make_decoder(
    vocabulary: Vocabulary, packing: str | None
) -> Callable[[pa.Array], pa.Array]:
    token_bytes = pa.array([*vocabulary.spellings, None], pa.binary())
    is_known = token_bytes.is_valid().to_numpy(zero_copy_only=False)

    def decode_texts(tokens: pa.Array) -> pa.Array:
        ids, offsets = (
            from_binary_array(tokens, packing)
            if packing
            else from_list_array(tokens, -1)
        )
        ids = np.minimum(ids.astype(np.uint64), vocabulary.size).view(np.int64)
        if not (known_mask := is_known[ids]).all():
            ids = ids[known_mask]
            offsets = lengths_to_offsets(known_mask)[offsets]
        joined = pc.binary_join(
            to_list_array(token_bytes.take(ids), offsets), vocabulary.separator
        )
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()]
            )

    return decode_texts


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    packing: str | None = None,
) -> DataFrame:
    """Add a ``tokens`` column: an array of token IDs, or packed bytes if ``packing`` is a NumPy dtype.

    Null text is treated as empty and has no tokens. Texts and words are never truncated, and
    special tokens in the text map to their IDs. Rows are encoded independently, so duplicate rows
    produce duplicate results and empty input produces empty output.
    """
    get_vocabulary = shared(docs.sparkSession, vocabulary)

    def make_encode_fn() -> Callable[[pa.Array], pa.Array]:
        encoder = Encoder(get_vocabulary())

        def encode_texts(texts: pa.Array) -> pa.Array:
            ids, offsets = encoder(texts)
            return (
                to_binary_array(ids.astype(packing), offsets)
                if packing
                else to_list_array(ids, offsets)
            )

        return encode_texts

    return_type = "binary" if packing else "array<int>"
    encode_udf = make_batched_udf(
        docs.sparkSession, make_encode_fn, return_type, _SUB_BATCH_BYTES
    )
    return docs.withColumn("tokens", encode_udf(text_column))


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    tokens_column: str = "tokens",
    packing: str | None = None,
) -> DataFrame:
    """Add a ``decoded`` column with the text of the tokens, including special tokens.

    Null and unknown IDs are skipped, a null array decodes to an empty string, and invalid UTF-8
    is replaced with U+FFFD.
    """
    get_vocabulary = shared(df.sparkSession, vocabulary)
    decode_udf = make_batched_udf(
        df.sparkSession, lambda: _make_decoder(get_vocabulary(), packing), "string"
    )
    return df.withColumn("decoded", decode_udf(tokens_column))
