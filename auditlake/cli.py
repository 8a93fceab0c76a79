"""Run the jobs from a shell or a scheduler: ``python -m auditlake <job> ...``."""

from __future__ import annotations

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from auditlake import models, reports
from auditlake.functions.json_text import NestedFields
from auditlake.functions.keys import LogKeys
from auditlake.operators.budget import UNLIMITED_BUDGET, ColumnBudget
from auditlake.operators.envelopes import UNWANTED_FIELDS, Cleaning
from auditlake.operators.relational import with_row_key
from auditlake.plans.child_tables import write_all_tables
from auditlake.plans.convert import (
    QUARANTINE_FOLDER,
    TABLE_FOLDER,
    logs_to_table,
    sync_buckets,
)
from auditlake.plans.crawl import FLAT_TABLE, crawl_flat_folder, describe_flat_table
from auditlake.plans.flat_sql import query_flat_files
from auditlake.plans.flat_table import FlatTable
from auditlake.plans.foreign_parquet import (
    crawl_foreign_folder,
    profile_source_columns,
    recrawl_folder,
)
from auditlake.plans.incremental import convert_new_files
from auditlake.plans.log_partitions import crawl_log_bucket
from auditlake.plans.normalize import arrival_log, flat_folder, normalize_folder
from auditlake.plans.pseudonyms import pseudonymize_folder
from auditlake.plans.retention import apply_retention
from auditlake.session import build_session
from auditlake.sources.flat_files import read_flat_files
from auditlake.sources.snapshots import SnapshotTable
from auditlake.sources.versions import make_s3_version_reader
from auditlake.streaming.buckets import (
    clean_notified_versions,
    convert_journalled_files,
    read_journal,
)

Report = Callable[[SparkSession, str], DataFrame]

_NOTIFICATION_SCHEMA = "received_at timestamp_ntz, payload string"


def clean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean the log files of a bucket into <lake>/flatfiles, and count the files by status."""
    report = normalize_folder(
        spark, args.bucket, args.lake, _build_cleaning_config(args)
    )
    return report.groupBy("status").count()


def watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean log objects as their notices arrive, each within the bucket that its notice names."""
    notices = spark.readStream.schema(_NOTIFICATION_SCHEMA).parquet(args.notices)
    read_version = make_s3_version_reader() if args.versioned else None
    stream = clean_notified_versions(
        notices,
        args.buckets,
        args.lake,
        _build_cleaning_config(args),
        args.every,
        read_version,
    )
    stream.awaitTermination()
    return read_journal(spark, args.lake).groupBy("bucket", "status").count()


def crawl(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish <lake>/flatfiles as a table, and show the type of each top-level field."""
    crawl_flat_folder(spark, flat_folder(args.lake), args.table, args.columns)
    return describe_flat_table(spark, args.table)


def convert(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add the new and replaced flat files to <lake>/parquettrails, and publish that table."""
    table = FlatTable(spark, f"{args.lake}/{TABLE_FOLDER}", args.columns)
    if args.buckets:
        convert_journalled_files(args.buckets, args.lake, table, args.table)
    else:
        arrivals = None if args.list_all else arrival_log(spark, args.lake)
        convert_new_files(flat_folder(args.lake), table, args.table, arrivals=arrivals)
    return spark.table(args.table).groupBy("batch_id").count()


def split(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write <lake>/flatfiles as a root table and a child table per array into a new folder."""
    lines = with_row_key(
        read_flat_files(spark, flat_folder(args.lake)), "file_key", "line_no"
    )
    _, children = write_all_tables(lines, args.target, args.columns)
    return spark.createDataFrame(
        [(child.name,) for child in children], "array_column string"
    )


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Take the log files of a bucket straight to the published table <lake>/parquettrails."""
    logs_to_table(
        spark,
        args.bucket,
        args.lake,
        args.table,
        _build_cleaning_config(args),
        budget=args.columns,
    )
    return spark.table(args.table).groupBy("batch_id").count()


def sync(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep <lake>/parquettrails, as plain Parquet, in step with the logs of several buckets."""
    table = FlatTable(spark, f"{args.lake}/{TABLE_FOLDER}", args.columns)
    quarantine = f"{args.lake}/{QUARANTINE_FOLDER}"
    sync_buckets(
        args.buckets, args.names, table, quarantine, _build_cleaning_config(args)
    )
    return table.read().groupBy("batch_id").count()


def raw(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Crawl a bucket by account, region and day, and answer a SQL query over its raw records."""
    crawl_log_bucket(spark, args.bucket, args.table)
    return spark.sql(args.query)


def pseudonymize(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy <lake>/flatfiles with the values of the given keys replaced wherever they stand."""
    secret = Path(args.secret_file).read_text(encoding="utf-8").removesuffix("\n")
    lines = pseudonymize_folder(
        spark, flat_folder(args.lake), args.target, args.keys, secret
    )
    return lines.groupBy("withheld").count()


def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish <lake>/parquettrails, and answer a SQL query."""
    FlatTable(spark, f"{args.lake}/{TABLE_FOLDER}").publish(args.table)
    return spark.sql(args.query)


def peek(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Crawl <lake>/flatfiles, and answer a SQL query over them without converting anything."""
    return query_flat_files(spark, flat_folder(args.lake), args.table, args.query)


def adopt(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the Parquet batches of other writers as one table, and show its columns."""
    return profile_source_columns(
        spark, args.name, crawl_foreign_folder(spark, args.folder, args.name)
    )


def recrawl(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Update such a table after its batches have changed, and show what became of its columns."""
    return recrawl_folder(spark, args.folder, args.name)


def expire(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Move events before the cutoff to an archive, unless their labels call them suspicious."""
    table = SnapshotTable(spark, args.events, day_of="event_time")
    apply_retention(table, args.archive, spark.read.parquet(args.labels), args.cutoff)
    return table.read().groupBy().count()


def report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one report or model on a folder of tables."""
    return get_available_reports()[args.name](spark, args.data_dir)


def get_available_reports() -> dict[str, Report]:
    """The reports and models that run on a folder of tables, by name."""
    modules = [
        import_module(f"{package.__name__}.{module.name}")
        for package in (reports, models)
        for module in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _build_cleaning_config(args: argparse.Namespace) -> Cleaning:
    drop = NestedFields(UNWANTED_FIELDS, args.drop_any_case)
    keys = LogKeys() if args.prefix is None else LogKeys(args.prefix, pattern="")
    return Cleaning(
        replace(keys, since=args.since), drop, args.ascii_only, args.fail_on_bad_file
    )


def _day(text: str) -> date:
    if text.endswith("d"):
        return datetime.now(UTC).date() - timedelta(int(text.removesuffix("d")))
    return date.fromisoformat(text)


def _budget(text: str) -> ColumnBudget:
    return UNLIMITED_BUDGET if text == "all" else ColumnBudget(int(text))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="auditlake")
    jobs = parser.add_subparsers(required=True, metavar="job")

    def add(
        job: Callable, *positionals: str, table: str | None = None
    ) -> argparse.ArgumentParser:
        command = jobs.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        for name in positionals:
            command.add_argument(name)
        if table:
            command.add_argument(
                "--table", default=table, help="catalog name (%(default)s)"
            )
        command.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        return command

    watching = add(watch, "notices", "buckets", "lake")
    watching.add_argument(
        "--every", help='keep running, and look this often, such as "1 minute"'
    )
    watching.add_argument(
        "--versioned",
        action="store_true",
        help="ask S3 for each announced version; needs boto3",
    )
    running = add(run, "bucket", "lake", table=TABLE_FOLDER)
    syncing = add(sync, "buckets", "lake")
    syncing.add_argument("names", nargs="+", help="the names that stand for {bucket}")
    listing = (add(clean, "bucket", "lake"), running, syncing)
    for command in listing:
        meaning = "list only the folders from this day on: 2024-04-12, or 3d for three days ago"
        command.add_argument("--since", type=_day, help=meaning)
    watching.set_defaults(since=None)
    for command in (*listing, watching):
        command.add_argument(
            "--prefix", help="take all objects whose key starts like this"
        )
        for flag, meaning in (
            ("--drop-any-case", "drop the unwanted fields in mixed-case spellings too"),
            ("--ascii-only", "escape everything but printable ASCII"),
            ("--fail-on-bad-file", "stop at a bad file instead of reporting it"),
        ):
            command.add_argument(flag, action="store_true", help=meaning)
    converting = add(convert, "lake", table=TABLE_FOLDER)
    converting.add_argument(
        "--buckets",
        help="convert what watch has cleaned in these buckets, like s3a://{bucket}",
    )
    converting.add_argument(
        "--list-all",
        action="store_true",
        help="also find flat files that other tools have added",
    )
    crawling = add(crawl, "lake", table=FLAT_TABLE)
    splitting = add(split, "lake", "target")
    for command in (crawling, converting, splitting, running, syncing):
        meaning = (
            'beyond so many fields, keep rare keys such as tags in a map; or "all"'
        )
        command.add_argument(
            "--columns", type=_budget, default=ColumnBudget(), help=meaning
        )
    add(raw, "bucket", "query", table="rawlogs")
    add(pseudonymize, "lake", "target", "secret_file").add_argument("keys", nargs="+")
    add(sql, "lake", "query", table=TABLE_FOLDER)
    add(peek, "lake", "query", table=FLAT_TABLE)
    add(adopt, "folder", "name")
    add(recrawl, "folder", "name")
    add(expire, "events", "archive", "labels", "cutoff")
    command = add(report)
    names = sorted(get_available_reports())
    command.add_argument("name", choices=names, metavar="name", help=", ".join(names))
    command.add_argument("data_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then show the start of its result or write all of it."""
    args = _build_parser().parse_args(argv)
    result = args.job(build_session(), args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(100, truncate=120)
