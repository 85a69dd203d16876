"""Shred XML messages into linked Parquet tables, and maintain those tables."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from docshred import queries
from docshred.jobs.append import MONTH, append_requests
from docshred.jobs.compact import compact_tables
from docshred.jobs.evolve_dynamic import append_dynamic
from docshred.jobs.export import export_by_month
from docshred.jobs.infer_schema import load_with_inferred_schema, propose_message_schema
from docshred.jobs.intake import load_whole_files, validate_messages
from docshred.jobs.load_by_spec import load_by_spec
from docshred.jobs.load_dynamic import load_dynamic
from docshred.jobs.load_files import load_xml_files
from docshred.jobs.load_unknown import load_unknown_layout
from docshred.jobs.migrate import migrate_stored
from docshred.jobs.purge import purge_expired
from docshred.jobs.rekey import write_key_map
from docshred.jobs.repair import repair_tables
from docshred.jobs.resume import resume_load
from docshred.jobs.upsert import upsert_requests
from docshred.jobs.verify import (
    MISMATCH_COLUMNS,
    find_mismatches,
    verify_load,
    build_written_listing,
)
from docshred.jobs.withdraw import read_sources, withdraw_files
from docshred.plans.layout import Element
from docshred.plans.path_tables import entries_from_json
from docshred.plans.policy import LAYOUT, ROW_TAG
from docshred.session import build_session
from docshred.sources.tables import (
    read_messages,
    read_requests,
    read_tables,
    read_uploads,
)
from docshred.sources.xml_files import (
    parse_closed_documents,
    read_documents,
    read_single_documents,
)
from docshred.streaming import queue
from docshred.streaming.match_feeds import match_feeds
from docshred.streaming.runner import read_message_stream, read_upload_stream
from docshred.streaming.shred_files import watch_xml_files

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__
}
QUEUE_JOBS = {
    "latest-requests": queue.track_latest_requests,
    "request-runs": queue.track_request_runs,
    "daily-intake": queue.track_daily_intake,
    "unmapped-paths": queue.track_unmapped_paths,
}

_XML_FILES = "an XML file or folder; a file may hold many requests"
_SINGLE_DOCUMENTS = "an XML file or folder with one document per file"
_DATA_FOLDER = "a data folder of landed Parquet tables"
_QUEUE_FOLDER = "the folder in which the queue lands as Parquet files"


def _load(spark: SparkSession, args: Namespace) -> None:
    """Shred XML files into the eight tables, overwriting existing output."""
    if args.infer_schema:
        load_with_inferred_schema(spark, args.source, args.output)
    else:
        load_xml_files(
            spark, args.source, args.output, record_sources=args.record_sources
        )


def _withdraw(spark: SparkSession, args: Namespace) -> None:
    """Delete requests that came only from the matching files. The load must have recorded its sources."""
    sources = read_sources(spark, args.tables)
    withdraw_files(sources.filter(sources["file"].rlike(args.pattern)), args.tables)


def _verify(spark: SparkSession, args: Namespace) -> int:
    """Reconcile the loaded tables with their source XML files; exit with status 1 if they differ."""
    documents = parse_closed_documents(
        read_documents(spark, args.source, ROW_TAG), LAYOUT
    )
    report = verify_load(documents, args.output)
    report.show(truncate=False)
    if args.details:
        find_mismatches(
            documents, build_written_listing(read_tables(spark, args.output))
        ).write.parquet(args.details)
    return int(
        any(row[column] for row in report.collect() for column in MISMATCH_COLUMNS)
    )


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load new XML files from a folder into the eight tables."""
    watch_xml_files(
        spark, args.source, args.output, args.every, args.files_per_batch
    ).awaitTermination()


def _load_dynamic(spark: SparkSession, args: Namespace) -> None:
    """Shred documents into the eight tables, inferring the columns from the data."""
    load_dynamic(
        read_single_documents(spark, args.source), args.output, by_content=True
    )


def _append_dynamic(spark: SparkSession, args: Namespace) -> None:
    """Append new documents to dynamic tables, evolving the schema as new tags appear."""
    append_dynamic(read_single_documents(spark, args.source), args.output, args.source)


def _load_by_spec(spark: SparkSession, args: Namespace) -> None:
    """Shred documents into the tables defined by a JSON specification."""
    entries = entries_from_json(args.spec.read_text())
    load_by_spec(
        read_single_documents(spark, args.source),
        args.output,
        entries,
        args.root,
        by_content=True,
    )


def _load_unknown(spark: SparkSession, args: Namespace) -> None:
    """Shred documents of any layout, and write a catalogue of the resulting tables."""
    load_unknown_layout(
        read_single_documents(spark, args.source), args.output, by_content=True
    )


def _screen(spark: SparkSession, args: Namespace) -> None:
    """Validate queue messages and split them into accepted and quarantine tables."""
    validate_messages(read_messages(spark, args.source), args.output)


def _accept_files(spark: SparkSession, args: Namespace) -> None:
    """Ingest each uploaded file on an all-or-nothing basis, and record the outcome in a ledger."""
    load_whole_files(read_uploads(spark, args.source), args.output)


def _propose_schema(spark: SparkSession, args: Namespace) -> None:
    """Profile the XML paths in the queue messages and write the inferred schema."""
    propose_message_schema(read_messages(spark, args.source), args.output)


def _rekey(spark: SparkSession, args: Namespace) -> None:
    """Map old keys to new ones for a layout with additional top-level text fields."""
    new_elements = tuple(Element(tag, text="string") for tag in args.add)
    write_key_map(read_messages(spark, args.source), args.output, new_elements)


def _resume(spark: SparkSession, args: Namespace) -> None:
    """Load all nested requests, skipping tables completed by a previous attempt."""
    resume_load(read_requests(spark, args.source), args.output)


def _append(spark: SparkSession, args: Namespace) -> None:
    """Append nested requests that are not already in the eight tables."""
    append_requests(
        read_requests(spark, args.source), args.output, args.source, args.by_month
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Write a compacted copy of the loaded tables with evenly sized files."""
    compact_tables(
        spark, args.source, args.output, [MONTH] if args.by_month else []
    ).show(truncate=False)


def _migrate(spark: SparkSession, args: Namespace) -> None:
    """Migrate the stored tables to the eight content-keyed tables, and map old request keys to new ones."""
    migrate_stored(spark, args.source, args.output)


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert the latest version of each nested request into a copy of the stored tables."""
    upsert_requests(
        read_requests(spark, args.source), args.stored or args.source, args.output
    )


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Copy the stored tables, enforcing unique keys and referential integrity."""
    repair_tables(spark, args.source, args.output).show(truncate=False)


def _purge(spark: SparkSession, args: Namespace) -> None:
    """Copy the stored tables without the expired requests."""
    purge_expired(spark, args.source, args.output, args.keep_from).show(truncate=False)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the stored tables as one named file per table and month."""
    export_by_month(spark, args.source, args.output)


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table from the queue stream."""
    messages = read_message_stream(spark, args.source, args.files_per_batch)
    QUEUE_JOBS[args.table](messages, args.output, args.every).awaitTermination()


def _match(spark: SparkSession, args: Namespace) -> None:
    """Match streaming queue messages to uploads that contain the same requests."""
    messages = read_message_stream(spark, args.source, args.files_per_batch)
    uploads = read_upload_stream(spark, args.uploads, args.files_per_batch)
    match_feeds(messages, uploads, args.output, args.every).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query, and show its first rows or write the full result."""
    result = QUERIES[args.name](spark, args.source)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser("docshred", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], int | None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_job(
        name: str,
        handler: Callable[[SparkSession, Namespace], int | None],
        source_help: str,
    ) -> ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument("source", help=source_help)
        subparser.add_argument("output", help="the folder of the job's tables")
        return subparser

    def add_stream(
        name: str, handler: Callable[[SparkSession, Namespace], None], source_help: str
    ) -> ArgumentParser:
        subparser = add_job(name, handler, source_help)
        subparser.add_argument(
            "--every",
            help="keep running and look for input this often, such as '1 minute'",
        )
        subparser.add_argument(
            "--files-per-batch", type=int, help="take at most this many files at a time"
        )
        return subparser

    load = add_job("load", _load, _XML_FILES).add_mutually_exclusive_group()
    load.add_argument(
        "--infer-schema",
        action="store_true",
        help="take types and columns from the files",
    )
    load.add_argument(
        "--record-sources",
        action="store_true",
        help="list each document's file, to allow withdrawals",
    )
    withdraw = add_command("withdraw", _withdraw)
    withdraw.add_argument(
        "pattern", help="a regular expression that the paths of the files match"
    )
    withdraw.add_argument(
        "tables", help="the output folder of the load, which is changed in place"
    )
    add_job("verify", _verify, _XML_FILES).add_argument(
        "--details", help="a new folder for every damaged key and cell"
    )
    add_job("load-dynamic", _load_dynamic, _SINGLE_DOCUMENTS)
    add_job("append-dynamic", _append_dynamic, _SINGLE_DOCUMENTS)
    by_spec = add_job("load-by-spec", _load_by_spec, _SINGLE_DOCUMENTS)
    by_spec.add_argument(
        "--spec",
        type=Path,
        required=True,
        help="a JSON list of name, parent, path and columns",
    )
    by_spec.add_argument(
        "--root", default=ROW_TAG, help="the root tag of the documents"
    )
    add_job("load-unknown", _load_unknown, _SINGLE_DOCUMENTS)
    add_job("screen", _screen, _DATA_FOLDER)
    add_job("accept-files", _accept_files, _DATA_FOLDER)
    add_job("propose-schema", _propose_schema, _DATA_FOLDER)
    add_job("rekey", _rekey, _DATA_FOLDER).add_argument(
        "--add", nargs="+", required=True, metavar="TAG"
    )
    add_job("resume", _resume, _DATA_FOLDER)
    for subparser in (
        add_job("append", _append, _DATA_FOLDER),
        add_job("compact", _compact, "the output folder of a load"),
    ):
        subparser.add_argument(
            "--by-month",
            action="store_true",
            help="the tables have one folder per request month",
        )
    add_job("migrate", _migrate, _DATA_FOLDER)
    add_job("upsert", _upsert, _DATA_FOLDER).add_argument(
        "--stored", help="where the stored tables are, if not in source"
    )
    add_job("repair", _repair, _DATA_FOLDER)
    purge = add_job("purge", _purge, _DATA_FOLDER)
    purge.add_argument(
        "--keep-from", type=date.fromisoformat, required=True, metavar="YYYY-MM-DD"
    )
    add_job("export", _export, _DATA_FOLDER)
    add_stream("watch", _watch, "the folder in which XML files arrive")
    add_stream("follow", _follow, _QUEUE_FOLDER).add_argument(
        "--table", choices=QUEUE_JOBS, required=True
    )
    match = add_stream("match", _match, _QUEUE_FOLDER)
    match.add_argument(
        "--uploads",
        required=True,
        help="the folder in which the file feed lands as Parquet files",
    )

    query = add_command("query", _query)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("source", help=_DATA_FOLDER)
    query.add_argument("--output", help="a new folder to write the result to")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("docshred").setLevel(logging.INFO)
    return args.run(spark or build_session(args.master), args) or 0
