"""Group rare spelling variants under a frequent word at edit distance 1.

Each word is encoded as a binary vector with one dimension for the first "a", one for the second
"a" and so on, so a single edit flips at most two dimensions. PartEnum (Arasu et al. 2006)
partitions the dimensions and builds one signature for every way to exclude two parts; words one
edit apart share at least one signature. Words are equi-joined on these signatures, and the
candidate pairs are then verified.

Anagrams have identical signatures, so some buckets are heavily skewed. An oversized bucket is
split recursively by which half of the word contains the edit, since the other half must then
match exactly. This loses no pairs and keeps large buckets out of the join.
"""

from __future__ import annotations

import string
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    inline,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from tagloom.llm.frames import materialize, materialize_result
from tagloom.operators.joins import null_safe_join, lookup

LETTERS = "A-Za-zÀ-ÿ"

# Dimensions are XOR-folded into 64 bits, which never increases the Hamming distance.
_LETTER_VECTOR_SQL = """
    aggregate(array_distinct(regexp_extract_all(word, '(?s).', 0)), 0L, (vector, letter) ->
        aggregate(sequence(1, length(word) - length(replace(word, letter))), vector, (bits, nth) ->
            bits ^ shiftleft(1L, pmod(hash(letter, nth), 64))))
"""
# Spark's levenshtein is quadratic, so longer words use a binary search for the first mismatch.
_SHORT_WORD_LENGTH = 64
_SAME_AFTER_FIRST_DIFFERENCE_SQL = """
    aggregate(sequence(30, 0), 0,
        (same, bit) -> same + IF(left(word, same + shiftleft(1, bit))
            = left(other, same + shiftleft(1, bit)), shiftleft(1, bit), 0),
        same -> substr(word, same + 2) = substr(other, same + 2 + length(other) - length(word)))
"""


def extract_words(
    docs: DataFrame,
    text_column: str = "text",
    min_length: int = 1,
    letters: str = LETTERS,
) -> DataFrame:
    """Explode each text into one ``word`` row per maximal run of ``letters``, lowercasing A-Z.

    Words shorter than ``min_length`` are dropped. Texts are never truncated, and null or empty
    texts produce no rows. The text column is dropped and an existing ``word`` column is
    overwritten; other columns are preserved.
    """
    tokens = regexp_extract_all(
        text_column, lit(f"[{letters}]{{{max(min_length, 1)},}}+"), 0
    )
    word = col("word")
    ascii_lowered = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    lowered = when(octet_length(word) == length(word), lower(word)).otherwise(
        ascii_lowered
    )
    words = docs.withColumn("word", explode_outer(tokens)).filter(word.isNotNull())
    return words.drop(*{text_column} - {"word"}).withColumn("word", lowered)


def _build_signature_scheme(parts: int) -> Column:
    """Return each signature's bit ``mask`` and ``longer``, the extra length of the words it matches.

    An insertion flips a single dimension, so its signatures only need to exclude each part once.
    """

    def build_signature(excluded_parts: tuple[int, int], length_delta: int) -> Column:
        mask = sum(1 << bit for bit in range(64) if bit % parts not in excluded_parts)
        signed_mask = lit(mask - (mask >> 63 << 64)).cast("long")
        return struct(signed_mask.alias("mask"), lit(length_delta).alias("longer"))

    substitutions = (build_signature(pair, 0) for pair in combinations(range(parts), 2))
    insertions = (
        build_signature((part, (part + 1) % parts), 1) for part in range(0, parts, 2)
    )
    return array(*substitutions, *insertions)


def _with_bucket(entries: DataFrame) -> DataFrame:
    """Add the ``bucket`` join key for an edit in ``[low, high)`` of a word of ``size`` code points."""
    affixes_sql = "left(word, low), right(word, size - high)"
    bucket_sql = f"xxhash64(mask, vector & mask, size, low, high, {affixes_sql})"
    return entries.withColumn("bucket", expr(bucket_sql))


def build_signature_buckets(
    words: DataFrame, parts: int, bucket_size: int
) -> DataFrame:
    """Expand materialized ``word`` and ``vector`` rows into one row per ``bucket`` they belong to.

    A bucket exceeds ``bucket_size`` only if its words differ at a single position. In that case
    they are all one edit apart, and their number is bounded by the alphabet size.
    """
    signatures = words.select("*", inline(_build_signature_scheme(parts)))
    size = length("word") + col("longer")
    entries = _with_bucket(
        signatures.withColumns({"size": size, "low": lit(0), "high": size})
    )
    midpoint = "shiftright(low + high, 1)"
    pending = entries
    while True:
        bucket_counts = pending.filter("high - low > 1").groupBy("bucket").count()
        oversized = materialize(
            bucket_counts.filter(col("count") > bucket_size).select("bucket")
        )
        if oversized.isEmpty():
            return entries.select(*words.columns, "longer", "bucket")
        flagged = null_safe_join(
            entries, oversized.withColumn("split", lit(True)), ["bucket"], "left"
        )
        halves = flagged.withColumn(
            "half", expr("explode(IF(split, array(1, 2), array(0)))")
        )
        bounds = {
            "low": f"IF(half = 2, {midpoint}, low)",
            "high": f"IF(half = 1, {midpoint}, high)",
        }
        halves = _with_bucket(
            halves.withColumns({name: expr(sql) for name, sql in bounds.items()})
        )
        entries = halves.drop("split", "half")
        pending = halves.filter("split")


def with_letter_vector(words: DataFrame) -> DataFrame:
    """Add ``vector``, a bit vector that differs by at most two bits for words one edit apart."""
    return words.withColumn("vector", expr(_LETTER_VECTOR_SQL))


def _find_single_edit_pairs(entries: DataFrame) -> DataFrame:
    """Return distinct pairs at edit distance 1, with counts. ``other`` is no longer than ``word``."""
    left, right = (entries.alias(side) for side in ("ours", "theirs"))
    # Filter in the join condition, so both sides keep the same plan and Spark reuses the shuffle.
    join_condition = f"""
        ours.bucket = theirs.bucket AND bit_count(ours.vector ^ theirs.vector) <= 2
        AND (ours.longer < theirs.longer OR ours.longer = 0 AND ours.word < theirs.word)
        AND (length(ours.word) > {_SHORT_WORD_LENGTH} OR levenshtein(ours.word, theirs.word, 1) = 1)
    """
    matches = left.join(right.hint("merge"), expr(join_condition)).selectExpr(
        "ours.word", "ours.n", "theirs.word AS other", "theirs.n AS other_n"
    )
    pairs = materialize(matches.distinct())
    return pairs.filter(
        f"length(word) <= {_SHORT_WORD_LENGTH} OR {_SAME_AFTER_FIRST_DIFFERENCE_SQL}"
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``word`` with a non-null ``form`` by pointer jumping."""
    roots = forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        joined = lookup(roots, roots.toDF("root", "further"), "root")
        updated = materialize(joined.withColumn("root", coalesce("further", "root")))
        roots = updated.select("word", "root")
        if updated.filter("further IS NOT NULL").isEmpty():
            return roots


def group_spelling_variants(
    occurrences: DataFrame,
    word_column: str = "word",
    min_length: int = 7,
    min_count: int = 2,
    dominance: float = 10,
    parts: int = 4,
    bucket_size: int = 128,
) -> DataFrame:
    """Return one row per word with at least ``min_length`` code points and ``min_count`` occurrences.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. The
    output columns are ``word``; ``form``, its most frequent neighbour if that is at least
    ``dominance`` times as frequent, else null; ``root``, the last word in the chain of forms;
    ``n``, the word's count; ``n_near``, its number of neighbours; and ``form_n``, the form's count.
    ``parts`` and ``bucket_size`` affect performance only, never the result.

    Each input row is one occurrence, so duplicates are counted. Null words are ignored, words are
    never truncated, and ties go to the smaller word in code-point order. Other columns are ignored
    regardless of their names, and empty input gives empty output.
    """
    if dominance <= 1 or not 3 <= parts <= 64:
        raise ValueError(
            "the dominance must be above 1, and there must be 3 to 64 parts"
        )

    def build_groups() -> DataFrame:
        tokens = occurrences.select(make_valid_utf8(word_column).alias("word"))
        counts = tokens.filter(length("word") >= min_length).groupBy("word").count()
        frequent = counts.filter(col("count") >= min_count).withColumnRenamed(
            "count", "n"
        )
        words = materialize(with_letter_vector(frequent))
        pairs = _find_single_edit_pairs(
            build_signature_buckets(words, parts, bucket_size)
        )
        symmetric_pairs = pairs.selectExpr(
            "stack(2, word, n, other, other_n, other, other_n, word, n) AS (word, n, form, form_n)"
        )
        neighbour_stats = symmetric_pairs.groupBy("word", "n").agg(
            count("*").alias("n_near"),
            expr("min(struct(-form_n, form, form_n)) AS best"),
        )
        dominant_form = when(col("best.form_n") >= col("n") * dominance, col("best"))
        forms = materialize(
            neighbour_stats.withColumn("best", dominant_form).select(
                "word", "n_near", "best.*"
            )
        )
        return lookup(
            lookup(words, forms, "word"), _resolve_roots(forms), "word"
        ).selectExpr(
            "word",
            "form",
            "coalesce(root, word) AS root",
            "n",
            "coalesce(n_near, 0) AS n_near",
            "form_n",
        )

    return materialize_result(occurrences.sparkSession, build_groups)
