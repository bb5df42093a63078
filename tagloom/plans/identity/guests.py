"""Identity stitching: attribute guest events to an account active on the same device near that time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.functions.clock import MINUTE_MS
from tagloom.functions.values import is_non_empty
from tagloom.operators.time_joins import RangeJoinSpec, asof_join, prefilter_by_range
from tagloom.sources.log import GUEST_UID, events
from tagloom.sources.tables import LOG_TOPIC, InputTables
from tagloom.storage.scratch import materialize


def stitch_guests(
    log_events: DataFrame, tolerance_ms: int = 30 * MINUTE_MS
) -> DataFrame:
    """Return each guest event with its attributed ``uid`` and the attribution ``basis``.

    Users usually browse before signing in, so the device's ``next`` signed-in event takes precedence
    over its ``previous`` one. If neither is within ``tolerance_ms``, the basis is ``none``.
    """
    log_events = materialize(log_events.select("seq", "mid", "ts", "uid"))
    guests = log_events.filter(~is_non_empty("uid")).drop("uid")
    # In both directions, break timestamp ties by earliest arrival.
    signed_in = log_events.filter(is_non_empty("uid")).selectExpr(
        "mid",
        "ts",
        "struct(ts, seq, uid) AS next",
        "struct(ts, ~seq AS seq, uid) AS previous",
    )
    joined = asof_join(
        guests,
        prefilter_by_range(
            signed_in, guests, RangeJoinSpec.within("mid", "ts", "ts", tolerance_ms)
        ),
        "mid",
        "ts",
        latest=["previous"],
        earliest=["next"],
        ties_are_earlier=False,
    )
    attribution_expr = f"""
        CASE WHEN next.ts - ts <= {tolerance_ms} THEN struct(next.uid AS uid, 'next' AS basis)
             WHEN ts - previous.ts <= {tolerance_ms} THEN struct(previous.uid AS uid, 'previous' AS basis)
             ELSE struct('{GUEST_UID}' AS uid, 'none' AS basis) END AS credit
    """
    return joined.selectExpr(*guests.columns, attribution_expr).select(
        *guests.columns, "credit.*"
    )


def guest_event_stitch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all guest events, attributed to an account seen on their device within 30 minutes."""
    return stitch_guests(events(InputTables(spark, data_dir).read(LOG_TOPIC), "uid"))
