"""Candidate detection and feature extraction for secret scanning."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Container, Iterator
from itertools import pairwise
from typing import NamedTuple

# The patterns are deliberately permissive and use only syntax supported by both RE2 and Python.
# The capture group name gives the candidate's kind. Lines of a private key may be indented or end
# in escaped newlines, as they do inside JSON.
_LINE_END_PATTERN = r"(?:[ \t\r\n]|\\[rn])+"
_CREDENTIAL_NAME_PATTERN = (
    "(?i:key|token|secret|pass(?:word|wd|phrase)?|pwd|credentials?|auth)"
)
_CREDENTIAL_PREFIX_PATTERN = rf"""(?:{_CREDENTIAL_NAME_PATTERN}["']?[ \t]*(?::=|=>|:|=)[ \t]*|--(?:[a-z]+-)*{_CREDENTIAL_NAME_PATTERN}[ \t]+)"""
# A quoted value extends to its closing quote, even if it contains spaces or delimiters.
_VALUE_PATTERN = "|".join(
    [
        r'"(?P<quoted>(?:[^"\\\n]|\\.){6,})"',
        r"'(?P<single_quoted>(?:[^'\\\n]|\\.){6,})'",
        r"""["']?(?P<assigned>[^\s"',;-][^\s"',;]{5,})""",
    ]
)
_CONTEXT_PATTERN = "|".join(
    [
        r"(?P<private_key>-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
        rf"(?:{_LINE_END_PATTERN}(?:Proc-Type|DEK-Info): [\w,-]+)*(?:{_LINE_END_PATTERN}[A-Za-z0-9+/=]{{20,}})+"
        r"(?:[A-Za-z0-9+/=\\ \t\r\n]{0,80}-----END [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----)?)",
        r"""://[\w.%-]*:(?P<url_password>[^\s/"']+)@""",
        rf"{_CREDENTIAL_NAME_PATTERN}>(?P<element>[^<>\n]{{6,}})</",
        f"{_CREDENTIAL_PREFIX_PATTERN}(?:{_VALUE_PATTERN})",
    ]
)
_TOKEN_FORMAT_PATTERN = (
    r"(?P<web_token>eyJ[\w-]{8,}\.[\w-]{8,}\.[\w-]{8,})|(?P<opaque>[\w+/-]{20,}={0,2})"
)
CANDIDATE_PATTERN = f"{_CONTEXT_PATTERN}|{_TOKEN_FORMAT_PATTERN}"
CONTEXT_CHARS = 60
SHORTEST_WORD, LONGEST_WORD = 4, 10

# Words commonly used as placeholder values in documentation and templates.
PLACEHOLDER_WORDS = (
    "your here example sample dummy fake test change changeme replace insert place holder redacted "
    "secret password token access value none null undefined environ getenv process config xxxx"
).split()
# Keywords near a value, grouped by category: credential, password, digest and example.
CONTEXT_KEYWORDS = (
    "key apikey token secret credential credentials auth authorization bearer",
    "password passwd pass passphrase pwd",
    "sha md checksum digest hash commit revision etag uuid guid id integrity fingerprint version",
    "example sample dummy fake placeholder mock",
)
# Keywords in a file path, grouped by category: tests and docs, configuration, and digest lists.
PATH_KEYWORDS = (
    "test tests spec fixture fixtures example examples sample docs readme mock",
    "env config conf settings secrets credentials deploy prod production properties",
    "lock sum checksums manifest changelog vendor",
)
FEATURE_NAMES = (
    "length",
    "entropy",
    "lower_share",
    "upper_share",
    "digit_share",
    "symbol_share",
    "hex_share",
    "class_transitions",
    "digit_transitions",
    "adjacent_transitions",
    "dictionary_coverage",
    "placeholder_coverage",
    "reads_as_code",
    "issuer_prefix",
    "template_signs",
    "assigned",
    "quoted",
    "in_address",
    "credential_before",
    "password_before",
    "digest_before",
    "example_before",
    "credential_after",
    "password_after",
    "digest_after",
    "example_after",
    "test_path",
    "settings_path",
    "digest_path",
)

_ANNOUNCED = re.compile(_CONTEXT_PATTERN, re.ASCII)
_BARE = re.compile(_TOKEN_FORMAT_PATTERN, re.ASCII)
# Key prefixes used by well-known issuers.
_ISSUER_PREFIX_RE = re.compile(
    r"A[KS]IA|gh[pousr]_|github_pat_|glpat-|xox[abpr]-|[sr]k[_-]|AIza|hf_|eyJ|-----BEGIN"
)
# Match code-like values: numbers, or identifiers with calls, subscripts and attribute access,
# such as row[0].lower() and customer_id2.
_IDENTIFIER_PATTERN = r"[A-Za-z]++\d{0,2}+"
_CODE_RE = re.compile(
    rf"[\d._]++|{_IDENTIFIER_PATTERN}(?:[._(\[][\d()\[\]._]*+(?:{_IDENTIFIER_PATTERN})?[)\]]*+)++"
)
_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LETTER_RUN_RE = re.compile(f"[a-z]{{{SHORTEST_WORD},}}")
_CHAR_CLASSES = {
    code: (
        "l"
        if char.islower()
        else "u" if char.isupper() else "d" if char.isdigit() else "s"
    )
    for code, char in enumerate(map(chr, range(128)))
}
_PLACEHOLDER_SET = frozenset(PLACEHOLDER_WORDS)
_CONTEXT_KEYWORD_SETS = [frozenset(words.split()) for words in CONTEXT_KEYWORDS]
_PATH_KEYWORD_SETS = [frozenset(words.split()) for words in PATH_KEYWORDS]


class Finding(NamedTuple):
    """A candidate secret with its surrounding text and file path."""

    value: str
    before: str
    after: str
    path: str


def _iter_candidate_matches(text: str) -> Iterator[re.Match]:
    """Yield context matches, and token-format matches in the gaps between them.

    Context patterns take precedence. Otherwise a long variable name could match as an opaque token
    and the value assigned to it would be missed.
    """
    pos = 0
    for match in _ANNOUNCED.finditer(text):
        yield from _BARE.finditer(text, pos, match.start())
        yield match
        pos = match.end()
    yield from _BARE.finditer(text, pos)


def find_candidates(text: str, path: str) -> Iterator[tuple[int, str, Finding]]:
    """Yield ``(offset, kind, finding)`` for each candidate. Candidates do not overlap."""
    for match in _iter_candidate_matches(text):
        start, end = match.span(match.lastgroup)
        before = text[max(start - CONTEXT_CHARS, 0) : start]
        after = text[end : end + CONTEXT_CHARS]
        yield start, match.lastgroup, Finding(text[start:end], before, after, path)


def _split_words(text: str) -> list[str]:
    return [word.lower() for word in _WORD_RE.findall(text)]


def _count_dictionary_chars(value: str, dictionary: Container[str]) -> int:
    """Count the characters of ``value`` covered by at least one dictionary word."""
    num_covered = 0
    for letters in _LETTER_RUN_RE.findall(value.lower()):
        covered_end = 0
        for start in range(len(letters) - SHORTEST_WORD + 1):
            min_end = max(start + SHORTEST_WORD, covered_end + 1)
            for end in range(min(start + LONGEST_WORD, len(letters)), min_end - 1, -1):
                if letters[start:end] in dictionary:
                    num_covered = num_covered + end - max(start, covered_end)
                    covered_end = end
                    break
    return num_covered


def _score_keyword_proximity(words: list[str]) -> list[float]:
    """Score each category as 1 / distance to its nearest keyword, or 0 beyond three words."""
    return [
        next(
            (
                1 / distance
                for distance, word in enumerate(words[:3], 1)
                if word in keywords
            ),
            0,
        )
        for keywords in _CONTEXT_KEYWORD_SETS
    ]


def extract_features(finding: Finding, dictionary: Container[str]) -> list[float]:
    """Return the feature vector for a finding, in ``FEATURE_NAMES`` order."""
    value, before, after, path = finding
    length = max(len(value), 1)
    char_classes = value.translate(_CHAR_CLASSES)
    char_counts = Counter(value)
    class_bigrams = Counter(pairwise(char_classes))
    transitions = {
        pair: count for pair, count in class_bigrams.items() if pair[0] != pair[1]
    }
    before = before.rpartition("\n")[2]
    after = after.partition("\n")[0]
    path_words = _split_words(path)
    return [
        len(value),
        -sum(
            count / length * math.log2(count / length) for count in char_counts.values()
        ),
        *(char_classes.count(char_class) / length for char_class in "luds"),
        sum(char_counts[char] for char in "0123456789abcdefABCDEF") / length,
        sum(transitions.values()) / length,
        sum(count for pair, count in transitions.items() if "d" in pair) / length,
        sum(abs(prev - curr) <= 1 for prev, curr in pairwise(map(ord, value))) / length,
        _count_dictionary_chars(value, dictionary) / length,
        _count_dictionary_chars(value, _PLACEHOLDER_SET) / length,
        _CODE_RE.fullmatch(value) is not None,
        _ISSUER_PREFIX_RE.match(value) is not None,
        sum(char_counts[char] for char in "<>{}()[]"),
        before.rstrip(" \t\"'").endswith(("=", ":", ">")),
        before.endswith(("'", '"')),
        after.startswith("@") and "://" in before,
        *_score_keyword_proximity(_split_words(before)[::-1]),
        *_score_keyword_proximity(_split_words(after)),
        *(not keywords.isdisjoint(path_words) for keywords in _PATH_KEYWORD_SETS),
    ]
