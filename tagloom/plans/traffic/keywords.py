"""Find brand and category names within free-text searches that an exact-match lookup would miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    explode_outer,
    expr,
    lit,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    substring,
)

from tagloom.functions.clock import epoch_to_local_date
from tagloom.functions.values import digest, is_non_empty
from tagloom.operators.joins import lookup
from tagloom.sources.log import searches
from tagloom.sources.tables import LOG_TOPIC, InputTables
from tagloom.storage.scratch import materialize

_LEFTMOST_MATCHES_SQL = """
    aggregate(found, struct(0 AS free_from, CAST(array() AS array<string>) AS hits),
        (read, next) -> IF(next.pos < read.free_from, read, struct(
            next.pos + length(next.keyword) AS free_from,
            array_union(read.hits, array(next.keyword)) AS hits)),
        read -> read.hits) AS hits
"""


def match_keywords(terms: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return distinct, non-overlapping, leftmost-longest matches per ``term_id`` as ``hits``.

    Each position in a term is equi-joined to the keywords with the same prefix, so there is no
    limit on the number of keywords.
    """
    min_length, max_length = keywords.selectExpr(
        "min(length(keyword))", "max(length(keyword))"
    ).first()
    substrings = regexp_extract_all("term", lit(f"(?s)(?=(.{{1,{max_length or 1}}}))."))
    positions = terms.select("term_id", posexplode(substrings).alias("pos", "ahead"))
    candidates = lookup(
        positions.withColumn("beginning", substring("ahead", 1, min_length or 1)),
        keywords.withColumn("beginning", substring("keyword", 1, min_length or 1)),
        "beginning",
        "inner",
    )
    # Among keywords matching at the same position, the longest sorts last, so max() selects it.
    by_position = candidates.filter("startswith(ahead, keyword)").groupBy(
        "term_id", "pos"
    )
    by_term = by_position.agg(F.max("keyword").alias("keyword")).groupBy("term_id")
    sorted_matches = by_term.agg(
        sort_array(collect_list(struct("pos", "keyword"))).alias("found")
    )
    return sorted_matches.selectExpr("term_id", _LEFTMOST_MATCHES_SQL)


def search_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches and devices per day and keyword; unmatched searches have a null keyword.

    ``whole_count`` counts searches that exactly equal the keyword. Duplicate messages are counted
    once.
    """
    tables = InputTables(spark, data_dir)
    brands = tables.read("base_trademark")
    categories = tables.read("base_category3")
    catalog_names = (
        brands.select("tm_name").union(categories.select("name")).toDF("keyword")
    )
    keywords = materialize(catalog_names.filter(is_non_empty("keyword")).distinct())
    event_date = epoch_to_local_date(col("ts")).alias("event_date")
    by_device = searches(tables.read(LOG_TOPIC), "value").groupBy(
        event_date, "term", "mid"
    )
    search_counts = by_device.agg(
        count_distinct(digest(col("value"))).alias("searches")
    )
    search_counts = materialize(search_counts).withColumn(
        "term_id", digest(col("term"))
    )
    matches = match_keywords(
        search_counts.select("term_id", "term").distinct(), keywords
    )
    keyword_searches = lookup(search_counts, matches, "term_id").withColumn(
        "keyword", explode_outer("hits")
    )
    return keyword_searches.groupBy("event_date", "keyword").agg(
        F.sum("searches").alias("search_count"),
        expr("sum(IF(term = keyword, searches, 0)) AS whole_count"),
        count_distinct("mid").alias("device_count"),
    )
