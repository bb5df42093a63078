"""Cumulative activity per account: views, devices, channels and search terms.

Accumulating sets row by row would force a skewed account into a single task. Instead, each value
is recorded once with the position of its *first occurrence*. The set at any position consists of
the values first seen up to that position, which each row can compute independently.

On a stream, occurrences are deduplicated on account, field and value. Only unseen values are
appended to an account's history, so its existing values are never grouped again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    lit,
    size,
    sort_array,
    struct,
    substring_index,
    when,
)

from tagloom.functions.clock import MINUTE_MS, floor_to_window
from tagloom.operators.joins import (
    materialize_hot_keys,
    salted_lookup,
    stack,
    compute_salt_count,
)
from tagloom.sources.log import GUEST_UID, search_term

SNAPSHOT_WINDOW = 2 * MINUTE_MS

# The log fields to parse, the columns of an activity record, and the fields collected into sets.
VIEW_FIELDS = ("uid", "ar", "ba", "ch", "md", "vc", "os", "item", "item_type")
RECORD_COLUMNS = ("uid", "ts", "ar", "ba", "ch", "md", "vc", "os", "search_item")
SET_FIELDS = ("os", "ch", "md", "ba", "search_item")

# Writing this many set values costs about as much as writing one additional row.
_VALUES_PER_ROW_COST = 10

ACTIVITY_SCHEMA = "pv bigint, " + ", ".join(f"{field} string" for field in SET_FIELDS)


def to_activity_records(
    views: DataFrame, *extra_columns: str, guests: bool = True
) -> DataFrame:
    """Project views to ``RECORD_COLUMNS`` and ``extra_columns``. All guests count as one account."""
    normalized = views.withColumns(
        {
            "uid": coalesce("uid", lit(GUEST_UID if guests else "")),
            "os": substring_index("os", " ", 1),
            "search_item": search_term(),
        }
    )
    return normalized.filter("uid != ''").select(*RECORD_COLUMNS, *extra_columns)


def explode_value_occurrences(
    records: DataFrame, order_column: str, fields: Sequence[str] = SET_FIELDS
) -> DataFrame:
    """Unpivot to one row per record and non-null field: ``uid``, ``field``, ``value`` and ``since``."""
    renamed = records.withColumnRenamed(order_column, "since")
    return renamed.unpivot(["uid", "since"], list(fields), "field", "value").dropna(
        subset=["value"]
    )


def get_first_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return the first occurrence of each value per account and field."""
    return occurrences.groupBy("uid", "field", "value").agg(
        F.min("since").alias("since")
    )


def find_skewed_accounts(rows: DataFrame, set_sizes: DataFrame) -> DataFrame | None:
    """Find accounts whose row count times ``n_values`` is too large for one task.

    The result has the same format as that of ``find_skewed_keys``.
    """
    combined = stack(
        rows.selectExpr("uid", "1 AS row"), set_sizes.select("uid", "n_values")
    )
    estimated_cost = count("row") * (1 + F.sum("n_values") / _VALUES_PER_ROW_COST)
    salt_counts = combined.groupBy("uid").agg(
        compute_salt_count(rows.sparkSession, estimated_cost).alias("_tasks")
    )
    return materialize_hot_keys(salt_counts.filter("_tasks > 1"))


def build_history_aggregates(
    fields: Sequence[str] = SET_FIELDS, *extra_columns: str
) -> list[Column]:
    """Build one aggregate per field that collects an account's occurrences, sorted by value.

    Together, the lists are no larger than the account's last output row.
    """
    occurrence = struct("value", "since", *extra_columns)
    histories = {
        field: collect_list(when(col("field") == field, occurrence)) for field in fields
    }
    return [sort_array(history).alias(field) for field, history in histories.items()]


def _join_sets_as_of(
    rows: DataFrame, histories: DataFrame, order_column: str, busy: DataFrame | None
) -> DataFrame:
    as_of_exprs = (
        f"filter({field}, use -> use.since <= {order_column}).value AS {field}"
        for field in histories.drop("uid").columns
    )
    joined = salted_lookup(rows, histories, "uid", busy, spread_by=order_column)
    return joined.selectExpr(*rows.columns, *as_of_exprs)


def with_cumulative_sets(
    rows: DataFrame,
    occurrences: DataFrame,
    order_column: str,
    fields: Sequence[str] = SET_FIELDS,
    busy: DataFrame | None = None,
) -> DataFrame:
    """Add, per field, the sorted values seen for the row's account as of its ``order_column``.

    Rows of the accounts in ``busy`` (see ``find_skewed_accounts``) are salted across several tasks.
    """
    return _join_sets_as_of(
        rows,
        occurrences.groupBy("uid").agg(*build_history_aggregates(fields)),
        order_column,
        busy,
    )


def with_cumulative_sets_from_history(
    rows: DataFrame, histories: DataFrame, order_column: str
) -> DataFrame:
    """Like ``with_cumulative_sets``, but from materialized ``build_history_aggregates`` results.

    If a value has several entries, the earliest is used.
    """
    dedupe_exprs = (
        f"filter({field}, (use, at) -> at = 0 OR {field}[at - 1].value != use.value) AS {field}"
        for field in SET_FIELDS
    )
    skewed_accounts = find_skewed_accounts(
        rows, histories.withColumn("n_values", sum(map(size, SET_FIELDS)))
    )
    return _join_sets_as_of(
        rows, histories.selectExpr("uid", *dedupe_exprs), order_column, skewed_accounts
    )


def sets_as_text(rows: DataFrame) -> DataFrame:
    """Convert each set column to a comma-separated string."""
    present_fields = [field for field in SET_FIELDS if field in rows.columns]
    return rows.withColumns({field: concat_ws(",", field) for field in present_fields})


def assign_snapshot_windows(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Assign each record to its snapshot window, with a view count of one."""
    window_start = floor_to_window(col("ts"), SNAPSHOT_WINDOW).alias("window_start")
    return records.select(
        "uid", window_start, expr("1L AS views"), expr("ts AS ts_ms"), *extra_columns
    )


def aggregate_window_totals(windows: DataFrame) -> DataFrame:
    """Compute the view count and latest timestamp per account and window."""
    return windows.groupBy("uid", "window_start").agg(
        F.sum("views").alias("views"), F.max("ts_ms").alias("ts_ms")
    )


def accumulate_views(windows: DataFrame) -> DataFrame:
    """Replace per-window views with ``pv``, the account's running total at the end of the window.

    An account has at most 720 windows a day, so a plain window function is safe from skew.
    """
    window_spec = Window.partitionBy("uid").orderBy("window_start")
    return windows.withColumn("pv", F.sum("views").over(window_spec)).drop("views")


def build_activity_snapshots(records: DataFrame) -> DataFrame:
    """Compute each account's ``pv`` and sets at the end of every window in which it was active.

    The records must be deduplicated. They are read several times, so they should be materialized.
    """
    windows = aggregate_window_totals(assign_snapshot_windows(records))
    occurrences = get_first_occurrences(explode_value_occurrences(records, "ts"))
    skewed_accounts = find_skewed_accounts(
        windows, occurrences.withColumn("n_values", lit(1))
    )
    return with_cumulative_sets(
        accumulate_views(windows), occurrences, "ts_ms", busy=skewed_accounts
    )
