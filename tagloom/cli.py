"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import json
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from enum import Enum
from pathlib import Path
from types import NoneType, UnionType
from typing import Any

from pyspark.sql import SparkSession

from tagloom.commands import BATCH_JOBS, EXPORTS, REPORTS, STREAMING_JOBS
from tagloom.plans.ingest.landing import LandedTopic
from tagloom.session import session_builder
from tagloom.sources.jdbc import JdbcSource
from tagloom.sources.kafka import KafkaSource, KafkaArchiveSource
from tagloom.sources.page_topic import PageTopicSource
from tagloom.sources.tables import SCHEMAS, FileSource, Source, InputTables
from tagloom.storage.sinks import overwrite_table
from tagloom.streaming.job import Job

_QUERY_COMMANDS = {
    "report": (REPORTS, "--tables", "Publish a batch report on a folder of tables."),
    "export": (
        EXPORTS,
        "--from",
        "Publish a job's output as a plain table, corrections applied.",
    ),
}


def parse_source(
    location: str, options: Mapping[str, str], files_per_batch: int | None = None
) -> Source:
    """Build a source from a ``scheme:`` location. Without a known scheme, it is a Parquet path."""
    scheme, _, path = location.partition(":")
    match scheme:
        case "kafka":
            servers, _, topic = path.removeprefix("//").partition("/")
            return KafkaSource(servers, topic, options)
        case "jdbc":
            return JdbcSource(location, options)
        case "json":
            return FileSource(path, "json", files_per_batch)
        case "landed":
            return LandedTopic(path)
        case "records":
            return KafkaArchiveSource(path, files_per_batch)
        case "pages":
            return PageTopicSource(path)
        case _:
            return FileSource(location, "parquet", files_per_batch)


def _parse_named_location(text: str) -> tuple[str, str]:
    table_name, _, location = text.partition("=")
    if table_name not in SCHEMAS or not location:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=LOCATION with one of {list(SCHEMAS)}"
        )
    return table_name, location


def _get_job_parameters(job_fn: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the first two (its inputs and output)."""
    return list(inspect.signature(job_fn, eval_str=True).parameters.values())[2:]


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a parameter's type annotation."""
    if isinstance(annotation, UnionType):
        (annotation,) = set(typing.get_args(annotation)) - {NoneType}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if annotation is date:
        return {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    if typing.get_origin(annotation) is Sequence:
        return {"nargs": "+"}
    if issubclass(annotation, Enum):
        return {"type": annotation, "choices": list(annotation)}
    return {"type": annotation}


def _add_job_options(parser: argparse.ArgumentParser, job_fn: Callable) -> None:
    for param in _get_job_parameters(job_fn):
        kwargs = _get_argparse_kwargs(param.annotation)
        if param.default is param.empty:
            kwargs["required"] = True
        else:
            kwargs |= {"default": param.default, "help": "default: %(default)s"}
        parser.add_argument(f"--{param.name.replace('_', '-')}", **kwargs)


def _build_location_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--tables", metavar="FOLDER", help="holds the inputs as <table>.parquet"
    )
    parser.add_argument(
        "--source",
        action="append",
        default=[],
        type=_parse_named_location,
        metavar="TABLE=LOCATION",
        help="read one input from PATH, json:PATH, pages:OUTPUT, landed:OUTPUT, "
        "records:PATH, kafka://SERVERS/TOPIC or jdbc:URL",
    )
    parser.add_argument(
        "--source-options",
        type=Path,
        metavar="FILE",
        help="JSON with connector options by table; keeps credentials off the command line",
    )
    parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="where results go"
    )
    return parser


def _build_streaming_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--checkpoint", required=True, metavar="FOLDER", help="where to resume"
    )
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '30 seconds'; without it, catch up and end",
    )
    parser.add_argument(
        "--compression",
        choices=["gzip", "snappy"],
        help="codec for the stores of JSON lines",
    )
    parser.add_argument(
        "--files-per-batch", type=int, metavar="N", help="limit each batch"
    )
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the top-level argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="tagloom")
    parser.set_defaults(files_per_batch=None)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    io_parser = _build_location_parser()
    stream_parser = _build_streaming_parser()
    for jobs, parents in (
        (STREAMING_JOBS, [io_parser, stream_parser]),
        (BATCH_JOBS, [io_parser]),
    ):
        for name, job_fn in jobs.items():
            doc = inspect.getdoc(job_fn)
            summary = doc.splitlines()[0]
            subparser = subparsers.add_parser(
                name, parents=parents, help=summary, description=doc
            )
            _add_job_options(subparser, job_fn)
    for name, (queries, input_flag, doc) in _QUERY_COMMANDS.items():
        subparser = subparsers.add_parser(name, help=doc, description=doc)
        subparser.add_argument("name", choices=sorted(queries))
        subparser.add_argument(
            input_flag, dest="folder", required=True, help="the folder to read"
        )
        subparser.add_argument(
            "--output", required=True, metavar="FOLDER", help="where it goes"
        )
    return parser


def _build_tables(spark: SparkSession, args: argparse.Namespace) -> InputTables:
    options = json.loads(args.source_options.read_text()) if args.source_options else {}
    sources = {
        name: parse_source(location, options.get(name, {}), args.files_per_batch)
        for name, location in args.source
    }
    return InputTables(spark, args.tables, sources, args.files_per_batch)


def _get_job_options(job_fn: Callable, args: argparse.Namespace) -> dict[str, Any]:
    return {
        param.name: getattr(args, param.name) for param in _get_job_parameters(job_fn)
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession()
    spark = spark or session_builder(f"tagloom {args.command}").getOrCreate()
    if args.command in STREAMING_JOBS:
        paths = args.output, args.checkpoint
        job = Job(*paths, args.every, compression=args.compression)
        start_fn = STREAMING_JOBS[args.command]
        job.run(
            start_fn, _build_tables(spark, args), **_get_job_options(start_fn, args)
        )
    elif args.command in BATCH_JOBS:
        write_fn = BATCH_JOBS[args.command]
        write_fn(
            _build_tables(spark, args), args.output, **_get_job_options(write_fn, args)
        )
    else:
        queries, _, _ = _QUERY_COMMANDS[args.command]
        result_df = queries[args.name](spark, args.folder)
        overwrite_table(result_df, args.output, args.name)
