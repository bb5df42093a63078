"""Account erasure: copy the label and profile outputs, excluding deleted accounts.

A delete in the change stream does not retract any labels. The library never removes another run's
output, so erasing an account takes two steps. This job writes a filtered copy of the outputs and
lists the original files that contain erased records. The operator then points the jobs and their
consumers at the copy, and expires those files. Until then, the account is not erased.

Nothing is recomputed. Retained records are copied verbatim into the same batch folder, so older
revisions are filtered too and a job can resume on the copy. Only the ``LABEL_SETS`` are covered:
checkpoint locations, rejected input and other side outputs still contain the account, and later
activity under its id is labelled as usual. The copy uses the same compression codec as its source.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, from_json, lit, regexp_extract

from tagloom.operators.joins import lookup, stack
from tagloom.plans.labels.behaviour import BEHAVIOUR_LABELS
from tagloom.plans.labels.demographics import DEMOGRAPHIC_LABELS
from tagloom.plans.labels.purchases import CHAINED_PURCHASE_LABELS, PURCHASE_LABELS
from tagloom.plans.profiles.merge import PROFILES, RETRACTED_PROFILES, start_profiles
from tagloom.session import run_concurrently
from tagloom.sources.changes import last_versions, parse_table_versions
from tagloom.sources.tables import CHANGES_TOPIC, InputTables
from tagloom.storage.files import Folder, create_staging_folder
from tagloom.storage.scratch import materialize, new_scratch_path, scratch_scope
from tagloom.streaming.job import run_once
from tagloom.streaming.store import text_write_options

# The folder created under the output location, and the two audit tables stored with the copies.
ERASED_COPY_DIR = "erased"
RECEIPT_DIR = "receipt"
FILES_TO_EXPIRE_DIR = "files_to_expire"

# Maps each output's name in the receipt to its store and account id column.
LABEL_SETS = {
    "base2": (BEHAVIOUR_LABELS, "uid"),
    "base4": (PURCHASE_LABELS, "user_id"),
    "base4_chained": (CHAINED_PURCHASE_LABELS, "user_id"),
    "base6": (DEMOGRAPHIC_LABELS, "uid"),
    "profile": (PROFILES, "uid"),
    "withdrawal": (RETRACTED_PROFILES, "uid"),
}

_CODECS = {
    "snappy": "snappy",
    "lz4": "lz4",
    "gz": "gzip",
    "deflate": "deflate",
    "bz2": "bzip2",
}


def find_deleted_accounts(envelopes: DataFrame) -> DataFrame:
    """Return the ``uid`` of accounts whose latest change is a delete, so not re-created ones."""
    latest = last_versions(parse_table_versions(envelopes, "user_info"))
    return latest.filter("op = 'd'").selectExpr("id AS uid")


def _list_batch_folders(root: Folder, label_set: str) -> list[str]:
    store, _ = LABEL_SETS[label_set]
    names = (root / store.name).names()
    return [f"{store.name}/{name}" for name in names if name.startswith("batch=")]


def _read_raw_records(root: Folder, label_set: str, folders: list[str]) -> DataFrame:
    """Read each line of the batch folders as ``value``, with its ``uid``, ``ts_ms`` and ``file``."""
    _, account_col = LABEL_SETS[label_set]
    if folders:
        paths = [f"{root.path}/{folder}" for folder in folders]
        lines = root.spark.read.text(paths, recursiveFileLookup=True)
        lines = lines.selectExpr("value", "_metadata.file_path AS file")
    else:
        lines = root.spark.range(0).selectExpr("'' AS value", "'' AS file")
    fields = from_json("value", f"{account_col} string, ts_ms bigint")
    return lines.withColumns(
        {
            "label_set": lit(label_set),
            "uid": fields[account_col],
            "ts_ms": fields["ts_ms"],
        }
    )


def _detect_compression(records: DataFrame) -> str | None:
    """Return the compression codec of the input files, or None if all are uncompressed."""
    extensions = {file.rpartition(".")[2] for file in records.inputFiles()}
    return next(
        (codec for extension, codec in _CODECS.items() if extension in extensions), None
    )


def _copy_label_set(
    source: Folder, target: Folder, label_set: str, accounts: DataFrame
) -> DataFrame:
    """Copy one output, excluding ``accounts``. Return the removed counts per account and file."""
    store, _ = LABEL_SETS[label_set]
    published_batches = store.batches(source.spark, source.path)
    folders = _list_batch_folders(source, label_set)
    records = _read_raw_records(source, label_set, folders)
    if folders:
        batch_id = regexp_extract("file", r"/batch=(\d+)/[^/]+$", 1).alias("batch")
        retained = lookup(
            records.select("uid", "value", batch_id), accounts, "uid", "left_anti"
        )
        writer = retained.drop("uid").write.options(
            **text_write_options(_detect_compression(records))
        )
        writer.partitionBy("batch").text(f"{target.path}/{store.name}")
    # Downstream readers open batches by id, so a batch folder must exist even if it is now empty.
    for folder in set(folders).difference(_list_batch_folders(target, label_set)):
        (target / folder).create()
    store.announce(target.spark, target.path, published_batches)
    return lookup(
        records.groupBy("label_set", "uid", "file").count(),
        accounts,
        "uid",
        "left_semi",
    )


def copy_excluding_accounts(accounts: DataFrame, labels: str, output: str) -> None:
    """Copy the outputs in ``labels`` to ``output/erased``, excluding each ``uid`` in ``accounts``.

    The copy, its ``receipt`` and its ``files_to_expire`` are committed by a single rename, so an
    interrupted run is safe to retry. A completed copy may be in use, and is never overwritten.
    """
    spark = accounts.sparkSession
    source = Folder(spark, labels)
    output_dir = Folder(spark, output)
    if (output_dir / ERASED_COPY_DIR).exists():
        raise FileExistsError(
            f"{output}/{ERASED_COPY_DIR} is finished; erase from it into a new location"
        )
    if not any(_list_batch_folders(source, label_set) for label_set in LABEL_SETS):
        raise FileNotFoundError(f"{labels} holds neither labels nor profiles")
    with scratch_scope(spark), create_staging_folder(output_dir) as staging_dir:
        erased_uids = materialize(accounts.select("uid").distinct())
        copy_tasks = (
            partial(_copy_label_set, source, staging_dir, label_set, erased_uids)
            for label_set in LABEL_SETS
        )
        removed = materialize(stack(*run_concurrently(spark, *copy_tasks)))
        for name, key in ((RECEIPT_DIR, "uid"), (FILES_TO_EXPIRE_DIR, "file")):
            counts = removed.groupBy("label_set", key).agg(
                F.sum("count").alias("removed_count")
            )
            counts.write.parquet(f"{staging_dir.path}/{name}")
        staging_dir.move_to(output_dir / ERASED_COPY_DIR)


def write_erased_copy(tables: InputTables, output: str, labels: str) -> None:
    """Copy labels and profiles without the deleted accounts, and list the files to expire.

    ``labels`` is the output location of the label and profile jobs. Stop them first if they will
    resume on the copy, since any batch written during the run would be missing from it.
    """
    copy_excluding_accounts(
        find_deleted_accounts(tables.read(CHANGES_TOPIC)), labels, output
    )


def read_erasure_audit(spark: SparkSession, output: str) -> DataFrame:
    """Reconcile the receipt with the actual contents of the copy, per output and account.

    Either ``removed_count`` or ``kept_count`` is 0. Both count every stored revision of a record.
    """
    copy_dir = Folder(spark, output) / ERASED_COPY_DIR
    retained = (
        _read_raw_records(copy_dir, name, _list_batch_folders(copy_dir, name))
        for name in LABEL_SETS
    )
    entries = stack(spark.read.parquet(f"{copy_dir.path}/{RECEIPT_DIR}"), *retained)
    return entries.groupBy("label_set", "uid").agg(
        expr("coalesce(sum(removed_count), 0) AS removed_count"),
        count("value").alias("kept_count"),
        F.max("ts_ms").alias("newest_ts_ms"),
    )


def erased_label_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an erased copy of all labels and profiles, and return its audit report."""
    output = new_scratch_path(spark)
    labels = run_once(start_profiles, spark, data_dir, compression="snappy")
    write_erased_copy(InputTables(spark, data_dir), output, labels)
    return read_erasure_audit(spark, output)
