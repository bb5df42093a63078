"""Synthetic labelled findings for training the secret filter until reviewed ones are available.

Real credentials cannot be shipped, so the examples are generated: random strings in public
credential formats, plus common scanner false positives. Identifiers and surrounding text are
sampled from the corpus's own dictionary. None of the values is or was a real credential.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from random import Random
from uuid import UUID

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tagloom.llm.secret_features import (
    CONTEXT_CHARS,
    CONTEXT_KEYWORDS,
    PATH_KEYWORDS,
    PLACEHOLDER_WORDS,
    Finding,
)

_HEX_DIGITS = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
# (prefix, alphabet, length) of common API key formats.
_KEY_FORMATS = (
    ("AKIA", string.ascii_uppercase + "234567", 16),
    ("ghp_", _ALPHANUMERIC, 36),
    ("glpat-", _ALPHANUMERIC, 20),
    ("xoxb-", _ALPHANUMERIC + "-", 48),
    ("sk_live_", _ALPHANUMERIC, 24),
    ("sk-", _ALPHANUMERIC, 48),
    ("AIza", _ALPHANUMERIC + "-_", 35),
    ("hf_", string.ascii_letters, 34),
)
# Assignment syntaxes as (separator between name and value, suffix after the value).
_QUOTED_ASSIGNMENTS = ((' = "', '"'), ('": "', '",'), (" = '", "'"))
_ASSIGNMENTS = (
    *_QUOTED_ASSIGNMENTS,
    ("=", ""),
    (" = ", ""),
    (": ", ""),
    (" ", ""),
    (">", "</"),
)
_KEY_NAMES, _PASSWORD_NAMES, _DIGEST_NAMES, _ = (
    words.split() for words in CONTEXT_KEYWORDS
)
_CREDENTIAL_NAMES = [*_KEY_NAMES, *_PASSWORD_NAMES]


class _FindingGenerator(Random):
    """Generates random findings from snippets, which are ``(before, value, after)`` tuples."""

    def __init__(self, words: Iterable[str], seed: int):
        super().__init__(seed)
        self.words = sorted({*words, *PLACEHOLDER_WORDS})

    def noise(self, alphabet: str, length: int) -> str:
        return "".join(self.choices(alphabet, k=length))

    def prose(self, max_words: int, separator: str = " ", least: int = 0) -> str:
        return separator.join(
            self.choices(self.words, k=self.randint(least, max_words))
        )

    def random_value(self) -> str:
        if self.random() < 0.1:
            return str(UUID(int=self.getrandbits(128), version=4))
        alphabet = self.choice(
            [
                _HEX_DIGITS,
                _HEX_DIGITS,
                _HEX_DIGITS.upper(),
                _ALPHANUMERIC,
                _ALPHANUMERIC + "+/",
            ]
        )
        return self.noise(
            alphabet, self.choice([self.randint(12, 31)] * 3 + [32, 40, 44, 64, 88])
        )

    def password(self) -> str:
        alphabet = _ALPHANUMERIC + self.choice(
            ["", "!#$%&*", "!#$%&*+-.:;=?^_~", "äéñßüж"]
        )
        return self.noise(alphabet, self.randint(8, self.choice([20] * 5 + [200])))

    def chosen_password(self) -> str:
        """Generate a human-style password: a word or two with digits and symbols, or a passphrase."""
        parts = [
            self.prose(2, "", 1).title(),
            self.noise(string.digits, self.randint(1, 4)),
        ]
        parts += self.choices(
            [self.prose(3, least=1), self.noise(_ALPHANUMERIC + "äé", 6), "!"]
        )
        return self.choice(["", " ", ";", "#", "ü"]).join(self.sample(parts, 3))

    def code(self) -> str:
        first, second = self.choices(
            [*self.choices(self.words, k=2), self.noise("dimnorsx", 4)], k=2
        )
        digit = self.randrange(10)
        float_literal = f"{self.uniform(0, 99):.{self.randint(4, 12)}f}"
        expressions = (
            f"{first}[{digit}].{second}()",
            f"{first}({second})",
            f"{first}[{second}]",
            f"{first}.{second}",
        )
        return self.choice(
            [
                *expressions,
                f"{first}_{second}{digit}",
                f"{first}_{second}",
                float_literal,
            ]
        )

    def placeholder(self) -> str:
        name = self.choice("_-").join(
            self.choices(PLACEHOLDER_WORDS, k=self.randint(1, 4))
        )
        prefix, _, length = self.choice(_KEY_FORMATS)
        filler = self.choice(
            ["x" * length, "X" * length, "0" * length, _ALPHANUMERIC[:length]]
        )
        templates = [
            f"<{name}>",
            f"${{{name.upper()}}}",
            f"{self.prose(3, '.', 1)}(",
            "*" * length,
        ]
        return self.choice(
            [name, name, name.upper(), filler, prefix + filler, *templates]
        )

    def long_name(self) -> str:
        apply_case = self.choice(
            [str.lower, str.lower, str.upper, str.capitalize, str.title]
        )
        return apply_case(self.prose(6, least=3)).replace(
            " ", self.choice(["", "", "", "_", "-", "/"])
        )

    def assigned(
        self, names: list[str], value: str, syntaxes=_ASSIGNMENTS
    ) -> tuple[str, str, str]:
        name = "_".join(
            [*self.choices(self.words, k=self.randint(0, 1)), self.choice(names)]
        )
        separator, suffix = self.choice(syntaxes)
        return name + separator, value, suffix

    def in_address(self, value: str) -> tuple[str, str, str]:
        return f"https://{self.choice(self.words)}:", value, "@host.example/"

    def secret(self) -> tuple[str, str, str]:
        prefix, alphabet, length = self.choice(_KEY_FORMATS)
        api_key = prefix + self.noise(alphabet, length)
        jwt = "eyJ" + ".".join(self.noise(_ALPHANUMERIC, size) for size in (33, 70, 43))
        pem_body = "\n".join(
            self.noise(_ALPHANUMERIC + "+/", 64) for _ in range(self.randint(1, 25))
        )
        private_key = "-----BEGIN {0}-----\n{1}\n-----END {0}-----".format(
            "PRIVATE KEY", pem_body
        )
        credentials = [
            api_key,
            jwt,
            self.password(),
            *(self.random_value() for _ in range(4)),
        ]
        standalone = [("", value, "") for value in (api_key, api_key, jwt, private_key)]
        assignments = [self.assigned(_CREDENTIAL_NAMES, value) for value in credentials]
        assignments.append(self.assigned(_PASSWORD_NAMES, self.password()))
        assignments.append(
            self.assigned(_PASSWORD_NAMES, self.chosen_password(), _QUOTED_ASSIGNMENTS)
        )
        return self.choice(
            [*assignments, *standalone, self.in_address(self.password())]
        )

    def harmless(self) -> tuple[str, str, str]:
        name = self.choice([self.long_name(), self.choice(self.words)])
        filler = self.choice(
            [self.placeholder(), self.noise(string.digits, 24), "-" * 40]
        )
        return self.choice(
            [
                self.assigned(_CREDENTIAL_NAMES, self.placeholder()),
                self.assigned(_CREDENTIAL_NAMES, self.placeholder()),
                self.assigned(_CREDENTIAL_NAMES, name),
                self.assigned(_CREDENTIAL_NAMES, self.code()),
                self.assigned(_KEY_NAMES, self.code()),
                self.assigned(
                    _KEY_NAMES, self.prose(8, least=2).capitalize(), _QUOTED_ASSIGNMENTS
                ),
                self.assigned(_DIGEST_NAMES, self.random_value()),
                self.assigned(_DIGEST_NAMES, self.random_value()),
                self.in_address(self.placeholder()),
                ("", self.random_value(), ""),
                ("", self.long_name(), ""),
                (
                    "",
                    self.long_name() + self.noise(string.digits, self.randint(0, 4)),
                    "",
                ),
                ("", filler, ""),
                (
                    "base64,",
                    self.noise(_ALPHANUMERIC + "+/", self.randint(100, 1500)),
                    "",
                ),
            ]
        )

    def finding(self, is_secret: bool) -> Finding:
        before, value, after = self.secret() if is_secret else self.harmless()
        weights = (1, 4, 0.2, 5) if is_secret else (3, 1.5, 1.5, 5)
        dir_names = self.choices(
            [*(words.split() for words in PATH_KEYWORDS), self.words], weights
        )[0]
        before = f"{self.prose(4)} {before}"
        after = f"{after} {self.prose(4)}"
        path = f"{self.choice(dir_names)}/{self.choice(self.words)}"
        return Finding(value, before[-CONTEXT_CHARS:], after[:CONTEXT_CHARS], path)


def generate_synthetic_findings(
    spark: SparkSession, dictionary: Iterable[str], count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``value``, ``before``, ``after``, ``path`` and ``is_secret``."""
    generator = _FindingGenerator(dictionary, seed)
    labels = (i % 2 == 0 for i in range(count))
    rows = [
        generator.finding(label)._asdict() | {"is_secret": label} for label in labels
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))
