"""Report job that answers five standard questions about a CSV position log and writes CSV."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexwake.operators.vessels.headings import heading_deviation_per_station
from lexwake.operators.vessels.positions import (
    most_tracked_vessels,
    positions_per_station_day,
)
from lexwake.operators.vessels.statuses import top_statuses
from lexwake.operators.vessels.two_stations import (
    DEFAULT_STATIONS,
    Stations,
    avg_sog_at_both_stations,
)
from lexwake.scaling.frames import cached, union_all
from lexwake.sources.log import read_log
from lexwake.sources.sinks import write_csv


@dataclass(frozen=True)
class Question:
    """An analysis and the log columns that it requires."""

    answer: Callable[[DataFrame], DataFrame]
    columns: tuple[str, ...]


def build_questions(stations: Stations = DEFAULT_STATIONS) -> dict[str, Question]:
    """Return the questions keyed by output folder name."""
    return {
        "Q1": Question(
            positions_per_station_day,
            ("timestamp", "station", "mmsi", "longitude", "latitude"),
        ),
        "Q2": Question(most_tracked_vessels, ("mmsi", "longitude", "latitude")),
        "Q3": Question(
            partial(avg_sog_at_both_stations, stations=stations),
            ("timestamp", "station", "mmsi", "speedoverground"),
        ),
        "Q4": Question(
            heading_deviation_per_station, ("station", "courseoverground", "heading")
        ),
        "Q5": Question(top_statuses, ("mmsi", "status")),
    }


def answer_question(
    spark: SparkSession,
    name: str,
    log_path: str,
    output_path: str,
    stations: Stations = DEFAULT_STATIONS,
) -> DataFrame:
    """Answer one question (Q1 to Q5), overwrite any previous output and return the written rows."""
    question = build_questions(stations)[name]
    return write_csv(
        question.answer(read_log(spark, log_path, question.columns)), output_path
    )


def _to_common_schema(name: str, result: DataFrame) -> DataFrame:
    subject_col, *_, value_col = result.columns
    date = F.col("date") if "date" in result.columns else F.lit(None).cast("date")
    return result.select(
        F.lit(name).alias("question"),
        F.col(subject_col).alias("subject"),
        date.alias("date"),
        F.col(value_col).cast("double").alias("value"),
    )


def vessel_report(
    spark: SparkSession,
    log_path: str,
    output_root: str,
    stations: Stations = DEFAULT_STATIONS,
) -> DataFrame:
    """Answer all five questions, writing each result to its own folder under ``output_root``.

    The CSV is parsed once and cached on the executors, so all results use the same snapshot even
    if the log is growing, and a bad header or file fails the job before any output is modified. A
    rerun overwrites all five. Returns the written rows as ``(question, subject, date, value)``.
    """

    def write_answer(name: str, question: Question) -> DataFrame:
        return _to_common_schema(
            name, write_csv(question.answer(log), f"{output_root}/{name}")
        )

    # Run the queries concurrently so that their small final stages do not leave the cluster idle.
    with cached(read_log(spark, log_path)) as log, ThreadPoolExecutor() as pool:
        log.count()
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_answer), name, question)
            for name, question in build_questions(stations).items()
        ]
    return union_all(future.result() for future in futures)
