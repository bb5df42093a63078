"""Brand and category interests from browsing, so that accounts without purchases get labels too.

A *touch* is a product view or an action on a SKU, and its weight decays exponentially with a given
half-life. Forward decay avoids rewriting stored scores: each touch is weighted relative to the
start of its era, a fixed time window. These weights can be summed in any order, and decay is only
applied on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from tagloom.functions.clock import DAY_MS, floor_to_window
from tagloom.functions.values import digest, epoch_ms, is_non_empty
from tagloom.operators.joins import lookup
from tagloom.plans.catalog.lookups import load_catalogue
from tagloom.sources.log import page_views
from tagloom.sources.tables import LOG_TOPIC, InputTables
from tagloom.streaming.job import Batch, Job, run_once
from tagloom.streaming.keyed import deduplicate_stream
from tagloom.streaming.store import Store

_HALF_LIVES_PER_ERA = 32
_INTEREST_KEY = ("uid", "factor", "label")


def _add_up(touches: DataFrame) -> DataFrame:
    return touches.groupBy(*_INTEREST_KEY, "era_ms", "half_life_ms").agg(
        F.sum("touch_count").alias("touch_count"),
        F.max("last_ts").alias("last_ts"),
        F.sum("weight").alias("weight"),
    )


INTERESTS = Store(
    "interests",
    "uid string, factor string, label string, era_ms bigint, half_life_ms bigint, "
    "touch_count bigint, last_ts bigint, weight double",
    merge=_add_up,
)


def extract_sku_interactions(messages: DataFrame) -> DataFrame:
    """Return the ``uid``, ``sku_id`` and ``ts`` of each touch.

    ``message`` and ``pos`` identify duplicates from redelivered messages.
    """
    views = page_views(messages, "uid", "item", "item_type", "actions", "value")
    view_expr = "struct(string(NULL) AS action_id, item, item_type, string(NULL) AS ts)"
    exploded_actions = expr(
        f"posexplode(array_append(coalesce(actions, array()), {view_expr})) AS (pos, part)"
    )
    touches = (
        views.filter(is_non_empty("uid"))
        .select("*", exploded_actions)
        .filter("part.item_type = 'sku_id'")
    )
    return touches.select(
        digest(col("value")).alias("message"),
        "pos",
        "uid",
        col("part.item").alias("sku_id"),
        coalesce(epoch_ms(col("part.ts")), "ts").alias("ts"),
    )


def start_browsing_interests(
    tables: InputTables, job: Job, half_life_ms: int = 7 * DAY_MS
) -> None:
    """Start a stream that maintains each account's time-decayed brand and category interests."""
    if half_life_ms < 1:
        raise ValueError("the half-life must be positive")
    sku_labels = load_catalogue(tables).selectExpr(
        "sku_id", "tm_name AS brand", "b1_name AS category"
    )
    era_start = floor_to_window(col("ts"), _HALF_LIVES_PER_ERA * half_life_ms)
    measures = {
        "era_ms": era_start,
        "half_life_ms": lit(half_life_ms),
        "touch_count": lit(1),
        "last_ts": col("ts"),
        "weight": F.pow(2, (col("ts") - era_start) / half_life_ms),
    }

    def process_batch(batch: Batch, touches: DataFrame) -> None:
        enriched = lookup(touches, sku_labels, "sku_id", "inner")
        labelled = enriched.unpivot(
            ["uid", "ts"], ["brand", "category"], "factor", "label"
        )
        batch.write(
            INTERESTS,
            _add_up(labelled.filter(is_non_empty("label")).withColumns(measures)),
        )

    stream = extract_sku_interactions(tables.stream(LOG_TOPIC))
    job.for_each_update(
        process_batch,
        touches=deduplicate_stream(stream, stream.columns).drop("message"),
    )


def read_browsing_interests(spark: SparkSession, output: str) -> DataFrame:
    """Return each label's ``score`` and ``share`` as of the account's last touch of that factor."""
    # Rows are pre-aggregated by label, so an account has at most one per catalogue name and era.
    factor_window = Window.partitionBy("uid", "factor")
    elapsed_half_lives = (F.max("last_ts").over(factor_window) - col("era_ms")) / col(
        "half_life_ms"
    )
    decayed = INTERESTS.read(spark, output).withColumn(
        "score", col("weight") * F.pow(0.5, elapsed_half_lives)
    )
    scores = decayed.groupBy(*_INTEREST_KEY).agg(
        F.sum("touch_count").alias("touch_count"),
        F.max("last_ts").alias("last_ts"),
        F.sum("score").alias("score"),
    )
    return scores.withColumn("share", col("score") / F.sum("score").over(factor_window))


def browsing_interest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute browsing interests over the full log with a one-week half-life."""
    return read_browsing_interests(
        spark, run_once(start_browsing_interests, spark, data_dir)
    )
