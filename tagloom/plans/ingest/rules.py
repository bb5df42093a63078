"""Routing rules, either loaded once at startup or streamed while a job runs.

A rule is keyed by ``sink_table``, and each edit is a new version with a higher ``rule_seq``.
With live rules, edits and changes are two sources of one query. Spark's offset log then records
which edits belong to which batch, so a retry uses the same rules as the failed attempt.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit

from tagloom.operators.dedupe import get_last_per_key
from tagloom.operators.joins import null_safe_join
from tagloom.sources.changes import changes, check_envelopes
from tagloom.sources.tables import CHANGES_TOPIC, SCHEMAS, InputTables
from tagloom.sources.verdicts import filter_accepted
from tagloom.storage.scratch import materialize
from tagloom.streaming.job import Batch, Job, side, multiplex_streams
from tagloom.streaming.store import State, Store
from tagloom.streaming.watermarks import advance_clock

RULES_TABLE = "table_process"
MAX_NAMED_TABLES = 100

_INITIAL_CURSOR = -(2**63)
_SINK_COLUMNS_SQL = """
    array_remove(array_distinct(
        transform(split(coalesce(sink_columns, ''), ','), name -> trim(name))), '')
"""


def _get_latest_rules(edits: DataFrame) -> DataFrame:
    return get_last_per_key(edits, ["sink_table"], ["rule_seq"])


def _filter_active_rules(edits: DataFrame, kind: str) -> DataFrame:
    active_rules = _get_latest_rules(edits).filter(
        (col("kind") == kind) & expr("op IS DISTINCT FROM 'd'")
    )
    return active_rules.selectExpr(
        "rule_seq",
        "sink_table",
        "source_table AS table_name",
        "source_type",
        "sink_family",
        "sink_row_key",
        f"{_SINK_COLUMNS_SQL} AS columns",
    )


def read_active_rules(tables: InputTables, kind: str) -> DataFrame:
    """Read the ``dim`` or ``fact`` rules whose latest edit is not a delete, with their ``columns``."""
    return _filter_active_rules(tables.read(RULES_TABLE), kind)


def read_backfill_changes(
    tables: InputTables, routes: DataFrame, end_seq: int
) -> DataFrame:
    """Read the changes up to ``end_seq`` that are needed to backfill the materialized ``routes``.

    The routes' table names and minimum ``served_to`` are pushed down to the scan, so a re-enabled
    rule reads only the files from the period it missed. With more than ``MAX_NAMED_TABLES`` tables,
    the table filter is skipped and the join with the routes does the filtering instead.
    """
    cursors = routes.groupBy("table_name").agg(
        F.min(coalesce("served_to", lit(_INITIAL_CURSOR)))
    )
    oldest_cursors = (
        cursors.toDF("name", "mark").orderBy("mark").take(MAX_NAMED_TABLES + 1)
    )
    history = tables.read(CHANGES_TOPIC).filter(
        col("seq").between(oldest_cursors[0].mark + 1, end_seq)
    )
    if len(oldest_cursors) > MAX_NAMED_TABLES:
        return history
    return history.filter(
        col("source.table").isin([cursor.name for cursor in oldest_cursors])
    )


@dataclass(frozen=True)
class Router:
    """Joins changes to rules of one ``kind`` on table name and the ``takes`` predicate.

    A *route* is identified by a rule's ``identity`` columns. With live rules, each route receives
    every change exactly once, including those from before it was added or while it was deleted.
    """

    kind: str
    identity: Sequence[str]
    takes: str = "true"

    @property
    def _edits(self) -> Store:
        return Store(
            f"{self.kind}_rules",
            SCHEMAS[RULES_TABLE],
            merge=_get_latest_rules,
            announced=True,
        )

    def _routed(
        self, envelopes: DataFrame, rules: DataFrame, predicate: str = "true"
    ) -> DataFrame:
        """Return a parsed ``row`` per row version and matching rule. Unrouted changes are not parsed."""
        matched = (
            changes(envelopes)
            .join(rules, "table_name")
            .filter(self.takes)
            .filter(predicate)
        )
        return filter_accepted(check_envelopes(matched, None))

    def _applied_edits(self, spark: SparkSession, output: str) -> DataFrame | None:
        return self._edits.read_before(
            spark, output, self._edits.batches(spark, output)
        )

    def applied_rules(self, spark: SparkSession, output: str) -> DataFrame | None:
        """Return the live rules fully applied to an output, or None if it has never had any."""
        edits = self._applied_edits(spark, output)
        return None if edits is None else _filter_active_rules(edits, self.kind)

    def without_retired(self, rows: DataFrame, output: str) -> DataFrame:
        """Drop rows whose ``rule_seq`` is superseded by an applied edit of their ``sink_table``."""
        if (edits := self._applied_edits(rows.sparkSession, output)) is None:
            return rows
        latest_versions = edits.groupBy("sink_table").agg(
            F.max("rule_seq").alias("newest")
        )
        joined = null_safe_join(rows, latest_versions, ["sink_table"], "left")
        return joined.filter("newest IS NULL OR rule_seq >= newest").drop("newest")

    def start(
        self,
        tables: InputTables,
        job: Job,
        publish: Callable[[Batch, DataFrame], None],
        live_rules: bool,
    ) -> None:
        """Call ``publish`` with each batch's routed row versions. ``rule_seq`` is null for static rules.

        Live rules backfill by re-reading the topic, which requires a monotonically increasing ``seq``.
        """
        envelopes = tables.stream(CHANGES_TOPIC)
        if not live_rules:
            null_rule_seq = {"rule_seq": lit(None).cast("bigint")}
            rules = materialize(
                read_active_rules(tables, self.kind).withColumns(null_rule_seq)
            )
            job.for_each_batch(self._routed(envelopes, rules), publish)
            return
        cursor_state = State(
            "served",
            merge=lambda rows: get_last_per_key(rows, self.identity, ["batch_id"]),
        )

        def process_batch(batch: Batch, multiplexed: DataFrame) -> None:
            new_changes = side(multiplexed, "change")
            edits = materialize(_get_latest_rules(side(multiplexed, "edit")))
            all_edits = (
                edits.unionByName(batch.earlier(self._edits)) if batch.id else edits
            )
            rules = materialize(_filter_active_rules(all_edits, self.kind))
            routed = self._routed(new_changes, rules)
            batch_max_seq = materialize(new_changes.agg(F.max("seq").alias("seq")))
            if (
                previous_max_seq := advance_clock(
                    batch, "last_seq", batch_max_seq, "seq"
                )
            ) is not None:
                cursors = cursor_state.merged(batch.earlier(cursor_state)).drop(
                    "batch_id"
                )
                routes = null_safe_join(rules, cursors, self.identity, "left")
                lagging_routes = materialize(
                    routes.filter(
                        f"served_to IS NULL OR served_to < {previous_max_seq}"
                    )
                )
                if not lagging_routes.isEmpty():
                    history = read_backfill_changes(
                        tables, lagging_routes, previous_max_seq
                    )
                    backfill = self._routed(
                        history, lagging_routes, "served_to IS NULL OR seq > served_to"
                    )
                    routed = routed.unionByName(backfill.drop("served_to"))
            publish(batch, routed)
            served_to = greatest(batch_max_seq.scalar(), lit(previous_max_seq)).alias(
                "served_to"
            )
            cursors = rules.select(
                *self.identity, served_to, lit(batch.id).alias("batch_id")
            )
            batch.write(cursor_state, cursors)
            batch.write(self._edits, edits)

        job.for_each_batch(
            multiplex_streams(change=envelopes, edit=tables.stream(RULES_TABLE)),
            process_batch,
        )
