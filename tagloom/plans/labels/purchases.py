"""Purchase labels (``base4``): order lines with scores for the buyer's age band.

Three models differ in where a line's brand and category come from:

* ``LOOKUP`` reads them from the catalogue and deduplicates lines. Profiles use this model.
* ``STREAMED`` joins sku and brand from change records captured within two minutes of the line.
* ``CHAINED`` also joins all three category levels from change records, and uses its own weights.
"""

from __future__ import annotations

from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tagloom.functions.clock import DAY_MS, MINUTE_MS, clock_text
from tagloom.functions.purchases import line_price_band, price_band, time_slot
from tagloom.functions.scores import band_schema
from tagloom.operators.joins import lookup
from tagloom.operators.scorecard import Scorecard
from tagloom.plans.catalog.lookups import (
    load_catalogue,
    load_scorecard,
    load_top_categories,
)
from tagloom.plans.labels.line_matching import (
    DETAIL_JOIN_STEP,
    ORDERS_WITH_DETAILS,
    JoinChain,
    JoinStep,
    build_distinct_lines,
    deduplicate_lines,
)
from tagloom.session import submit_async
from tagloom.sources.tables import CHANGES_TOPIC, InputTables
from tagloom.streaming.incremental import IncrementalTable, Transform
from tagloom.streaming.job import Batch, Job, run_once
from tagloom.streaming.matching import MatchedOutput, start_matching
from tagloom.streaming.store import Store


class PurchaseModel(StrEnum):
    """The source of an order line's brand and category."""

    LOOKUP = "lookup"
    STREAMED = "streamed"
    CHAINED = "chained"


# Maps each scorecard factor to the name used for its score columns.
PURCHASE_SIGNALS = {
    "time": "pay_time",
    "price": "amount",
    "brand": "tname",
    "category": "b1name",
}
CHAINED_SIGNALS = ("price", "brand", "category")

# The change stream has no interest field, so the chained model scores every line as "family".
CHAINED_INTEREST = "家庭与育儿"

_LINE_SCHEMA = (
    "id string, user_id string, total_amount decimal(16,2), original_total_amount decimal(16,2), "
    "create_time bigint, create_date string, price_range string, time_period string, "
    "ts_ms bigint, order_detail_id string, sku_id string, sku_name string, tm_id string, "
    "category3_id string, tm_name string, b1_name string, "
    + band_schema(*PURCHASE_SIGNALS.values())
)

# Pass-through columns of the lookup model: needed by downstream consumers, not for scoring.
_RECIPIENT_TYPES = {"consignee": "string", "province_id": "string"}
_LINE_AMOUNT_TYPES = {
    "sku_num": "bigint",
    "order_price": "decimal(16,2)",
    "split_total_amount": "decimal(16,2)",
    "split_activity_amount": "decimal(16,2)",
    "split_coupon_amount": "decimal(16,2)",
}
PRICED_LINE_CHAIN = ORDERS_WITH_DETAILS.carrying(
    [*_RECIPIENT_TYPES], {name: name for name in _LINE_AMOUNT_TYPES}
)
PURCHASE_LABELS = Store(
    "base4",
    f"order_seq bigint, detail_seq bigint, {_LINE_SCHEMA}, "
    + ", ".join(
        f"{name} {dtype}"
        for name, dtype in (_RECIPIENT_TYPES | _LINE_AMOUNT_TYPES).items()
    ),
    "json",
    announced=True,
)
STREAMED_PURCHASE_LABELS = Store(
    "base4",
    f"order_seq bigint, detail_seq bigint, sku_seq bigint, brand_seq bigint, {_LINE_SCHEMA}",
    "json",
    announced=True,
)
CHAINED_PURCHASE_LABELS = Store(
    "base4_chained",
    "id string, user_id string, order_status string, payment_way string, "
    "total_amount decimal(16,2), ts_ms bigint, consignee string, trade_body string, "
    "create_time bigint, province_id string, order_detail_id string, sku_id string, "
    "split_total_amount decimal(16,2), tm_id string, tm_name string, category3_id string, "
    "category2_id string, category1_id string, category1_name string, "
    + band_schema(*CHAINED_SIGNALS),
    "json",
)

_SKU_COLUMNS = {"sku_id": "id", "tm_id": "tm_id", "category3_id": "category3_id"}
_BRAND_COLUMNS = {"tm_id": "id", "tm_name": "tm_name"}

_two_minute_join_step = partial(JoinStep, before=2 * MINUTE_MS, after=2 * MINUTE_MS)
STREAMED_CHAIN = JoinChain(
    ORDERS_WITH_DETAILS.order_fields,
    [
        DETAIL_JOIN_STEP,
        _two_minute_join_step("sku_info", "sku_id", {**_SKU_COLUMNS, "sku_seq": "seq"}),
        _two_minute_join_step(
            "base_trademark", "tm_id", {**_BRAND_COLUMNS, "brand_seq": "seq"}
        ),
    ],
)

_DELIVERY_FIELDS = ("consignee", "trade_body", "create_time", "province_id")
_CHARGED_DETAIL_COLUMNS = {
    "order_id": "order_id",
    "order_detail_id": "id",
    "sku_id": "sku_id",
    "split_total_amount": "split_total_amount",
}
_five_minute_join_step = partial(JoinStep, before=5 * MINUTE_MS, after=5 * MINUTE_MS)
_five_day_join_step = partial(JoinStep, before=5 * MINUTE_MS, after=5 * DAY_MS)
FULL_CHAIN = JoinChain(
    ("user_id", "order_status", "payment_way", "total_amount", *_DELIVERY_FIELDS),
    [
        _five_minute_join_step("order_detail", "order_id", _CHARGED_DETAIL_COLUMNS),
        _five_minute_join_step("sku_info", "sku_id", _SKU_COLUMNS),
        _five_day_join_step("base_trademark", "tm_id", _BRAND_COLUMNS),
        _five_day_join_step(
            "base_category3",
            "category3_id",
            {"category3_id": "id", "category2_id": "category2_id"},
        ),
        _five_day_join_step(
            "base_category2",
            "category2_id",
            {"category2_id": "id", "category1_id": "category1_id"},
        ),
        _five_day_join_step(
            "base_category1",
            "category1_id",
            {"category1_id": "id", "category1_name": "name"},
        ),
    ],
)


def score_lines(lines: DataFrame, scorecard: Scorecard, amount_col: str) -> DataFrame:
    """Label and score lines with a brand and top-level category; ``amount_col`` sets the price band."""
    create_time = col("create_time")
    labelled = lines.withColumnRenamed("order_id", "id").withColumns(
        {
            "create_date": clock_text(create_time),
            "time_period": time_slot(create_time),
            "price_range": price_band(col(amount_col)),
        }
    )
    return scorecard.score(
        labelled,
        pay_time=("time", col("time_period")),
        amount=("price", col("price_range")),
        tname=("brand", col("tm_name")),
        b1name=("category", col("b1_name")),
    )


def load_line_scorer(tables: InputTables) -> Transform:
    """Return a transform that enriches lines from the catalogue and scores them.

    The lookups start loading immediately, in the background. Lines with an unknown sku are kept.
    """
    catalogue_future = submit_async(tables.spark, load_catalogue, tables)
    scorecard_future = submit_async(tables.spark, load_scorecard, tables)

    def score(lines: DataFrame) -> DataFrame:
        enriched = lookup(lines, catalogue_future.result(), "sku_id")
        return score_lines(enriched, scorecard_future.result(), "total_amount")

    return score


def score_chained_lines(lines: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Score lines with the alternative weights, using the line amount for the price band."""
    return scorecard.score(
        lines.withColumnRenamed("order_id", "id"),
        price=("price", line_price_band(col("split_total_amount"))),
        brand=("alt_brand", col("tm_name")),
        category=("alt_category", lit(CHAINED_INTEREST)),
    )


def purchase_labels(tables: InputTables) -> DataFrame:
    """Compute the lookup model's labels for the entire change stream in batch mode."""
    score = load_line_scorer(tables)
    return score(build_distinct_lines(tables.read(CHANGES_TOPIC)))


def _build_lookup_output(tables: InputTables) -> MatchedOutput:
    score = load_line_scorer(tables)

    def build_labels(batch: Batch, images: IncrementalTable) -> DataFrame:
        return score(
            deduplicate_lines(batch, PRICED_LINE_CHAIN.new_lines(batch, images))
        )

    return MatchedOutput(PURCHASE_LABELS, PRICED_LINE_CHAIN.wanted, build_labels)


def _build_streamed_output(tables: InputTables) -> MatchedOutput:
    top_categories_future = submit_async(tables.spark, load_top_categories, tables)
    scorecard_future = submit_async(tables.spark, load_scorecard, tables)

    def build_labels(batch: Batch, images: IncrementalTable) -> DataFrame:
        lines = STREAMED_CHAIN.new_lines(batch, images)
        enriched = lookup(lines, top_categories_future.result(), "category3_id")
        return score_lines(enriched, scorecard_future.result(), "original_total_amount")

    return MatchedOutput(STREAMED_PURCHASE_LABELS, STREAMED_CHAIN.wanted, build_labels)


def _build_chained_output(tables: InputTables) -> MatchedOutput:
    scorecard_future = submit_async(tables.spark, load_scorecard, tables)

    def build_labels(batch: Batch, images: IncrementalTable) -> DataFrame:
        return score_chained_lines(
            FULL_CHAIN.new_lines(batch, images), scorecard_future.result()
        )

    return MatchedOutput(CHAINED_PURCHASE_LABELS, FULL_CHAIN.wanted, build_labels)


def build_purchase_output(tables: InputTables, model: PurchaseModel) -> MatchedOutput:
    """Build the matching job output for a model. Its lookups load once, starting immediately."""
    builders = {
        PurchaseModel.LOOKUP: _build_lookup_output,
        PurchaseModel.STREAMED: _build_streamed_output,
        PurchaseModel.CHAINED: _build_chained_output,
    }
    return builders[PurchaseModel(model)](tables)


def start_purchase_labels(
    tables: InputTables, job: Job, model: PurchaseModel = PurchaseModel.LOOKUP
) -> None:
    """Write scored order lines from the change stream."""
    start_matching(tables, job, build_purchase_output(tables, model))


def read_purchase_labels(spark: SparkSession, output: str) -> DataFrame:
    """Read the lookup model's labels, without the pass-through recipient and amount columns."""
    return PURCHASE_LABELS.read(spark, output).drop(
        *_RECIPIENT_TYPES, *_LINE_AMOUNT_TYPES
    )


def order_label_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lookup model and return its purchase labels."""
    return read_purchase_labels(spark, run_once(start_purchase_labels, spark, data_dir))


def order_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streamed model and return one label per combination of four joined row images."""
    output = run_once(
        start_purchase_labels, spark, data_dir, model=PurchaseModel.STREAMED
    )
    return STREAMED_PURCHASE_LABELS.read(spark, output)


def order_label_chain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chained model and return its purchase labels, without the order's delivery fields."""
    output = run_once(
        start_purchase_labels, spark, data_dir, model=PurchaseModel.CHAINED
    )
    return CHAINED_PURCHASE_LABELS.read(spark, output).drop(*_DELIVERY_FIELDS)
