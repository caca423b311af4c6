"""Command-line interface with one subcommand per job, plus ``query`` for the predefined queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from sievehouse import schemas
from sievehouse.jobs.archive import migrate_archive
from sievehouse.jobs.chat import refresh_dashboard
from sievehouse.jobs.cleanse import DEFAULT_SPLIT_DATES, run_cleanse
from sievehouse.jobs.curate import run_curate, run_enrich, run_kpis
from sievehouse.jobs.customer_merge import merge_customers
from sievehouse.jobs.deidentify import MIN_GROUP_SIZE, run_deidentify
from sievehouse.jobs.gate import MIN_VALID_RATIO, run_gate
from sievehouse.jobs.master import CustomerMaster
from sievehouse.jobs.warehouse import Warehouse
from sievehouse.queries import archive, chat, curation, deliveries, master, streams
from sievehouse.runtime.session import build_session
from sievehouse.sinks.database import JdbcTable
from sievehouse.sinks.files import write_parquet
from sievehouse.sinks.publication import Publication
from sievehouse.sinks.search_index import SearchIndex
from sievehouse.sources.streams import stream_parquet, stream_text_lines, stream_topic
from sievehouse.sources.text_files import read_lines, read_stopwords
from sievehouse.streaming.chat_feed import drop_retries, monitor_feed, track_sessions
from sievehouse.streaming.insurance import FileLoader, track_daily_ages
from sievehouse.streaming.progress import MonitoredWordCountJob
from sievehouse.streaming.runner import BACKLOG, LIVE, Schedule

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query_fn
    for module in (deliveries, curation, master, archive, chat, streams)
    for name, query_fn in inspect.getmembers(module, inspect.isfunction)
    if query_fn.__module__ == module.__name__ and not name.startswith("_")
}

_STREAMING_JOBS = {
    "hours": monitor_feed,
    "messages": drop_retries,
    "sessions": track_sessions,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query_fn in QUERIES.items():
            print(f"{name:32}{query_fn.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("sievehouse").setLevel(logging.INFO)
    args.run(
        build_session(
            f"sievehouse-{args.command}", master=args.master, settings=dict(args.conf)
        ),
        args,
    )


def cleanse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Strip headers and footers from insurance files, reject malformed lines, merge, deduplicate and split by date."""
    run_cleanse(spark, args.input, args.output, args.split_dates)


def gate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Audit each delivered file, publish records from files that pass and withhold failing files entirely."""
    listing = args.listing and spark.read.schema(schemas.FILE_LISTING).parquet(
        args.listing
    )
    outcomes = run_gate(
        spark, args.input, args.output, listing, args.footer_lines, args.min_good_share
    )
    write_parquet(outcomes, f"{args.output}/outcomes").groupBy("outcome").count().show()


def curate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish complete insurance records in the curated schema to two directories and two tables."""
    run_curate(spark, args.input, _build_publish_targets(args), args.load_time)


def enrich(spark: SparkSession, args: argparse.Namespace) -> None:
    """Join complete insurance records with customer and state master data."""
    run_enrich(spark, args.input, args.master_files, args.output, n_files=args.n_files)


def kpis(spark: SparkSession, args: argparse.Namespace) -> None:
    """Curate, enrich, and append age statistics by state, protocol and profession to a database table."""
    properties = dict(args.jdbc_property)
    if args.jdbc_password_file is not None:
        properties["password"] = args.jdbc_password_file.read_text().rstrip("\r\n")
    table = JdbcTable(args.jdbc_table, args.jdbc_url, properties)
    run_kpis(
        spark,
        args.input,
        args.master_files,
        _build_publish_targets(args),
        table,
        n_files=args.n_files,
        load_time=args.load_time,
    )


def customers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply master files and their corrections to the table of current customers."""
    CustomerMaster(spark, args.output).apply(read_lines(spark, args.master_files))


def migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Migrate the full archive to a table with the curated schema."""
    migrate_archive(
        spark.read.parquet(args.archive), args.managed_table, load_time=args.load_time
    )


def warehouse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the archive and the deliveries into a fact table with network, customer and state dimensions."""
    Warehouse(spark, args.output).load(
        spark.read.parquet(args.archive), args.input, args.master_files
    )


def merge_people(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge duplicate customers and write a copy of the archive remapped to the surviving customer IDs."""
    merge_customers(
        spark, args.master_files, spark.read.parquet(args.archive), args.output
    )


def deidentify(spark: SparkSession, args: argparse.Namespace) -> None:
    """De-identify the enriched records for sharing by removing IDs and enforcing k-anonymity."""
    run_deidentify(
        spark, args.input, args.master_files, args.output, args.min_group_size
    )


def load_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cleanse insurance files as they land and deduplicate their records."""
    FileLoader(spark, args.output).watch(args.landing, _build_schedule(args))


def daily_ages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update age statistics by day, state and protocol as insurance files land, and show the latest."""
    master_lines = read_lines(spark, args.master_files, numbered=False)
    stats = track_daily_ages(
        stream_text_lines(spark, args.landing),
        master_lines,
        args.output,
        _build_schedule(args),
    )
    stats.orderBy("businessdate", "count_age", ascending=False).show(truncate=False)


def chat_words(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the words from customer chat messages and serve cumulative counts per user and word."""
    history = args.history and spark.read.schema(schemas.CHAT_WORD).parquet(
        args.history
    )
    index = args.index and SearchIndex(args.index, dict(args.index_option))
    job = MonitoredWordCountJob(spark, args.output, args.word_table, index)
    job.run(
        _read_chat_stream(spark, args),
        read_stopwords(spark, args.stopwords),
        _build_schedule(args),
        history,
    )
    if args.servers is None:
        job.report_backlog(
            spark.read.schema(schemas.CHAT_RECORD).parquet(
                args.records, recursiveFileLookup=True
            )
        )


def chat_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream the chat feed into a table of hourly health metrics, deduplicated messages or sessions."""
    _STREAMING_JOBS[args.table](
        _read_chat_stream(spark, args), args.output, _build_schedule(args)
    )


def dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the chat dashboard tables."""
    records = spark.read.schema(schemas.CHAT_RECORD).parquet(args.records)
    refresh_dashboard(
        records, read_stopwords(spark, args.stopwords), args.output, args.day
    )


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on the tables in a data directory, and show or save the result."""
    result_df = QUERIES[args.name](spark, args.data_dir)
    if args.save is None:
        result_df.show(truncate=False)
    else:
        write_parquet(result_df, args.save)


def _read_chat_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.servers is None:
        return stream_parquet(spark, args.records, schemas.CHAT_RECORD)
    return stream_topic(spark, args.servers, args.records, dict(args.kafka_option))


def _build_publish_targets(args: argparse.Namespace) -> Publication:
    return Publication(args.output, args.managed_table, args.external_table)


def _build_schedule(args: argparse.Namespace) -> Schedule:
    return (
        BACKLOG
        if args.backlog
        else Schedule(args.batch_seconds, args.limit_seconds or None)
    )


def _key_and_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text} is not KEY=VALUE")
    return key, value


_KEY_VALUE_KWARGS = dict(
    type=_key_and_value, action="append", default=[], metavar="KEY=VALUE"
)
_PATH_LIST_KWARGS = dict(required=True, nargs="+", metavar="PATH")
_OPTIONS = {
    "--master": dict(
        help="Spark master; by default the one that spark-submit was given"
    ),
    "--conf": dict(_KEY_VALUE_KWARGS, help="a Spark setting"),
    "--input": dict(
        _PATH_LIST_KWARGS,
        help="insurance files, folders or patterns; paths ending in .parquet are line tables",
    ),
    "--master-files": dict(
        _PATH_LIST_KWARGS, help="files of customers and states, given like --input"
    ),
    "--output": dict(required=True, help="the folder that the job owns"),
    "--split-dates": dict(
        nargs="+", type=date.fromisoformat, default=DEFAULT_SPLIT_DATES, metavar="DAY"
    ),
    "--listing": dict(
        help="Parquet table of the delivered files and their landing times"
    ),
    "--footer-lines": dict(
        type=int, default=1, help="lines at the end of each file; default: %(default)s"
    ),
    "--min-good-share": dict(
        type=float,
        default=MIN_VALID_RATIO,
        help="of a file's lines; default: %(default)s",
    ),
    "--min-group-size": dict(
        type=int,
        default=MIN_GROUP_SIZE,
        help="people per description; default: %(default)s",
    ),
    "--managed-table": dict(
        required=True, help="catalog table that gets the curated records"
    ),
    "--external-table": dict(
        required=True, help="catalog table over the comma-delimited copy"
    ),
    "--load-time": dict(
        type=datetime.fromisoformat,
        help="the stamp on all records; by default the run's start",
    ),
    "--n-files": dict(
        type=int, help="number of Parquet files for the enriched records"
    ),
    "--jdbc-url": dict(required=True),
    "--jdbc-table": dict(required=True, help="created if absent"),
    "--jdbc-property": dict(
        _KEY_VALUE_KWARGS, help="a connection property, such as user"
    ),
    "--jdbc-password-file": dict(type=Path, help="file that holds the password"),
    "--archive": dict(required=True, help="Parquet table in the old ten-column layout"),
    "--landing": dict(
        required=True, help="the folder into which senders move complete files"
    ),
    "--records": dict(
        required=True,
        help="Parquet table of chat records; with --servers, a Kafka topic",
    ),
    "--servers": dict(help="Kafka bootstrap servers"),
    "--kafka-option": dict(_KEY_VALUE_KWARGS, help="an option of the Kafka source"),
    "--stopwords": dict(
        required=True,
        help="text file with one word per line, or one-column .parquet table",
    ),
    "--history": dict(
        help="Parquet table of earlier words, with which the first run starts"
    ),
    "--word-table": dict(help="catalog name for the word table"),
    "--index": dict(help="search index that mirrors the counts"),
    "--index-option": dict(
        _KEY_VALUE_KWARGS, help="an option of the index connector, such as es.nodes"
    ),
    "--batch-seconds": dict(
        type=float, default=LIVE.batch_seconds, help="default: %(default)s"
    ),
    "--limit-seconds": dict(
        type=float,
        default=LIVE.limit_seconds,
        help="0 for no limit; default: %(default)s",
    ),
    "--backlog": dict(
        action="store_true", help="work off the input that is there, then stop"
    ),
    "--day": dict(type=date.fromisoformat, help="refresh only this day"),
    "table": dict(
        choices=_STREAMING_JOBS, help="each needs an output folder of its own"
    ),
    "name": dict(
        choices=QUERIES,
        metavar="NAME",
        help="one of those that 'sievehouse list' shows",
    ),
    "--data-dir": dict(
        required=True, help="folder with one NAME.parquet per input table"
    ),
    "--save": dict(help="Parquet folder to replace with the result"),
}
_PUBLISH_OPTIONS = ("--output", "--managed-table", "--external-table", "--load-time")
_JDBC_OPTIONS = (
    "--jdbc-url",
    "--jdbc-table",
    "--jdbc-property",
    "--jdbc-password-file",
)
_CHAT_OPTIONS = ("--records", "--stopwords", "--output")
_SERVING_OPTIONS = ("--history", "--word-table", "--index", "--index-option")
_TRIGGER_OPTIONS = ("--batch-seconds", "--limit-seconds", "--backlog")
_COMMANDS = {
    cleanse: ("--input", "--output", "--split-dates"),
    gate: ("--input", "--output", "--listing", "--footer-lines", "--min-good-share"),
    curate: ("--input", *_PUBLISH_OPTIONS),
    enrich: ("--input", "--master-files", "--output", "--n-files"),
    kpis: ("--input", "--master-files", *_PUBLISH_OPTIONS, "--n-files", *_JDBC_OPTIONS),
    customers: ("--master-files", "--output"),
    migrate: ("--archive", "--managed-table", "--load-time"),
    warehouse: ("--archive", "--input", "--master-files", "--output"),
    merge_people: ("--master-files", "--archive", "--output"),
    deidentify: ("--input", "--master-files", "--output", "--min-group-size"),
    load_files: ("--landing", "--output", *_TRIGGER_OPTIONS),
    daily_ages: ("--landing", "--master-files", "--output", *_TRIGGER_OPTIONS),
    chat_words: (
        *_CHAT_OPTIONS,
        "--servers",
        "--kafka-option",
        *_SERVING_OPTIONS,
        *_TRIGGER_OPTIONS,
    ),
    chat_feed: (
        "table",
        "--records",
        "--output",
        "--servers",
        "--kafka-option",
        *_TRIGGER_OPTIONS,
    ),
    dashboard: (*_CHAT_OPTIONS, "--day"),
    query: ("name", "--data-dir", "--save"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sievehouse", description="Insurance file and support chat jobs on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for func, options in _COMMANDS.items():
        subparser = commands.add_parser(
            func.__name__.replace("_", "-"), help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(run=func)
        for option in (*options, "--master", "--conf"):
            subparser.add_argument(option, **_OPTIONS[option])
    commands.add_parser(
        "list", help="Show the ready-made queries and what each returns."
    )
    return parser
