"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lexwake.incremental import merged_log, station_day_counts, term_scores
from lexwake.jobs import corpus as corpus_jobs
from lexwake.jobs import log_tables, vessel_report
from lexwake.operators.vessels.two_stations import DEFAULT_STATIONS
from lexwake.plans.catalog import QUERIES
from lexwake.session import build_session
from lexwake.sources import corpus
from lexwake.sources.deliveries import read_deliveries
from lexwake.sources.log import MissingColumnsError, read_log
from lexwake.sources.sinks import write_table
from lexwake.sources.store import TableStore
from lexwake.streaming import cooccurrence, fleet, inputs, log_ingest, stations, visits

logger = logging.getLogger("lexwake")

# Errors caused by invalid paths or input, which are logged without a traceback.
USAGE_ERRORS = (
    OSError,
    AnalysisException,
    MissingColumnsError,
    corpus_jobs.MalformedLinesError,
)

STREAMING_VIEWS = {
    "position-counts": stations.maintain_position_counts,
    "deviation-windows": stations.maintain_deviation_windows,
    "both-station-alerts": stations.maintain_both_station_alerts,
    "latest-positions": fleet.maintain_latest_positions,
    "status-counts": fleet.maintain_status_counts,
    "visits": visits.maintain_visits,
}

RESULT_READERS: dict[str, Callable[[TableStore], DataFrame]] = {
    "merged-log": merged_log.read,
    "station-day-counts": station_day_counts.read,
    "term-scores": term_scores.read,
    "streamed-log": log_ingest.REPORTS.read,
    "pair-counts": cooccurrence.PAIR_COUNTS.read,
    "position-counts": stations.POSITION_COUNTS.read,
    "deviation-windows": stations.DEVIATION_WINDOWS.read,
    "both-station-alerts": stations.ALERTS.read,
    "latest-positions": fleet.LATEST_POSITIONS.read,
    "status-counts": fleet.STATUS_COUNTS.read,
    "visits": visits.VISITS.read,
}

ARGUMENTS = {
    "assignments": {"help": "text files of category assignments"},
    "vectors": {"help": "pattern that matches the term vector files"},
    "dictionary": {"help": "text file of stems"},
    "log": {"help": "CSV position log with a header"},
    "deliveries": {"help": "folder or pattern of delivered CSV files"},
    "status_codes": {"help": "Parquet table of the known statuses"},
    "tables": {"help": "folder that holds the raw Parquet tables"},
    "output": {"help": "folder to write to"},
    "rejects": {"help": "folder for the input that was set aside"},
    "store": {"help": "folder that keeps the job's tables between runs"},
    "query": {"choices": QUERIES, "metavar": "query", "help": "one of: %(choices)s"},
    "view": {
        "choices": STREAMING_VIEWS,
        "metavar": "view",
        "help": "one of: %(choices)s",
    },
    "result": {
        "choices": RESULT_READERS,
        "metavar": "result",
        "help": "one of: %(choices)s",
    },
    "--question": {
        "choices": vessel_report.build_questions(),
        "help": "answer only this one",
    },
    "--stations": {"nargs": 2, "default": DEFAULT_STATIONS, "metavar": "ID"},
    "--strict": {"action": "store_true", "help": "fail on one-token lines"},
    "--rejects": {"help": "folder for one-token lines"},
    "--initial-log": {
        "help": "CSV log that the deliveries add to; a store takes one, in any run"
    },
    "--interval": {"help": "keep running, with a batch this often, such as '1 minute'"},
    "--files-per-batch": {"type": int, "metavar": "N"},
}


def score_corpus(spark: SparkSession, args: Namespace) -> None:
    """Score each term against each category by the Jaccard index."""
    corpus_jobs.score_corpus(
        spark,
        args.assignments,
        args.vectors,
        args.dictionary,
        args.output,
        args.strict,
        args.rejects,
    )


def report_vessels(spark: SparkSession, args: Namespace) -> None:
    """Answer the five questions about a position log, writing to folders Q1 to Q5."""
    station_pair = tuple(args.stations)
    if args.question:
        output_path = f"{args.output}/{args.question}"
        vessel_report.answer_question(
            spark, args.question, args.log, output_path, station_pair
        )
    else:
        vessel_report.vessel_report(spark, args.log, args.output, station_pair)


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query and write its result as Parquet."""
    write_table(QUERIES[args.query](spark, args.tables), args.output)


def ingest_assignments(spark: SparkSession, args: Namespace) -> None:
    """Load category assignments into a table."""
    corpus_jobs.ingest_assignments(
        spark, args.assignments, args.output, args.rejects, args.strict
    )


def ingest_vectors(spark: SparkSession, args: Namespace) -> None:
    """Load term vectors into a table of occurrences."""
    corpus_jobs.ingest_vectors(spark, args.vectors, args.output)


def ingest_dictionary(spark: SparkSession, args: Namespace) -> None:
    """Load a stem dictionary into a table."""
    corpus_jobs.ingest_dictionary(
        spark, args.dictionary, args.output, args.rejects, args.strict
    )


def ingest_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Load CSV log files with differing headers into one table."""
    log_tables.ingest_deliveries(read_deliveries(spark, args.deliveries), args.output)


def validate_log(spark: SparkSession, args: Namespace) -> None:
    """Write a log's valid reports partitioned by day, and quarantine the invalid ones."""
    log = read_log(spark, args.log)
    status_codes = spark.read.parquet(args.status_codes)
    verdict_counts = log_tables.validate_log(
        log, status_codes, args.output, args.rejects
    )
    verdict_counts.groupBy("verdict").sum("n_reports").orderBy("verdict").show()


def _load_initial_log(
    store: TableStore,
    path: str | None,
    initialize: Callable[[TableStore, DataFrame], bool],
) -> None:
    if path and not initialize(store, read_log(store.spark, path)):
        logger.warning(
            "%s has an initial log already, so %s was not read", store.root, path
        )


def merge_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Merge delivered files into a stored, deduplicated log."""
    store = TableStore(spark, args.store)
    _load_initial_log(store, args.initial_log, merged_log.start)
    merged_log.merge(store, read_deliveries(spark, args.deliveries))


def update_counts(spark: SparkSession, args: Namespace) -> None:
    """Update the stored position counts per station and day from delivered files."""
    store = TableStore(spark, args.store)
    _load_initial_log(store, args.initial_log, station_day_counts.start)
    station_day_counts.update(store, read_deliveries(spark, args.deliveries))


def update_scores(spark: SparkSession, args: Namespace) -> None:
    """Update the stored term-category scores from new vector files."""
    store = TableStore(spark, args.store)
    term_scores.start(
        store, corpus.parse_doc_categories(corpus.read_lines(spark, args.assignments))
    )
    logger.info(
        "took %d new file(s)", len(term_scores.add_vector_files(store, args.vectors))
    )


def stream_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Stream incoming CSV log files into a deduplicated table partitioned by day."""
    stream = inputs.read_delivery_stream(
        spark, args.deliveries, "csv", args.files_per_batch
    )
    log_ingest.maintain_log(stream, args.store, args.interval).awaitTermination()


def stream_log(spark: SparkSession, args: Namespace) -> None:
    """Maintain a streaming view over a folder of incoming CSV logs."""
    stream = inputs.read_log_stream(spark, args.log, "csv", args.files_per_batch)
    options = (
        {"stations": tuple(args.stations)} if args.view == "both-station-alerts" else {}
    )
    STREAMING_VIEWS[args.view](
        stream, args.store, args.interval, **options
    ).awaitTermination()


def stream_corpus(spark: SparkSession, args: Namespace) -> None:
    """Maintain term-category counts over streams of vectors and assignments."""
    vectors = corpus.parse_doc_vectors(
        inputs.read_line_stream(spark, args.vectors, args.files_per_batch)
    )
    assignment_lines = inputs.read_line_stream(
        spark, args.assignments, args.files_per_batch
    )
    query = cooccurrence.maintain_pair_counts(
        vectors,
        corpus.parse_doc_categories(assignment_lines),
        args.store,
        args.interval,
    )
    query.awaitTermination()


def export(spark: SparkSession, args: Namespace) -> None:
    """Write the current result of an incremental or streaming job as Parquet."""
    store = TableStore(spark, args.store)
    if store.is_new:
        raise FileNotFoundError(f"nothing has been stored in {args.store}")
    write_table(RESULT_READERS[args.result](store), args.output)


COMMANDS: dict[Callable[[SparkSession, Namespace], None], str] = {
    score_corpus: "assignments vectors dictionary output --strict --rejects",
    report_vessels: "log output --stations --question",
    run_query: "query tables output",
    ingest_assignments: "assignments output rejects --strict",
    ingest_vectors: "vectors output",
    ingest_dictionary: "dictionary output rejects --strict",
    ingest_deliveries: "deliveries output",
    validate_log: "log status_codes output rejects",
    merge_deliveries: "deliveries store --initial-log",
    update_counts: "deliveries store --initial-log",
    update_scores: "assignments vectors store",
    stream_deliveries: "deliveries store --interval --files-per-batch",
    stream_log: "view log store --interval --files-per-batch --stations",
    stream_corpus: "assignments vectors store --interval --files-per-batch",
    export: "result store output",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(prog="lexwake")
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subcommand = subcommands.add_parser(name, help=summary, description=summary)
        subcommand.set_defaults(run=command)
        for argument in arguments.split():
            subcommand.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.run(spark or build_session(f"lexwake {args.run.__name__}"), args)
    except USAGE_ERRORS as error:
        logger.error("%s", error)
        return 1
    return 0
