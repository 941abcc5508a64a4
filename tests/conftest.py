from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lexwake.scaling import tasks
from lexwake.session import build_session
from lexwake.sources import filesystem
from tests import samples


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """A local SparkSession with task retries and a non-UTC time zone to expose UTC assumptions."""
    session = build_session(
        "lexwake tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def configured(spark):
    """A context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_conf(settings: dict[str, str]) -> Iterator[None]:
        original_settings = {key: spark.conf.get(key) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_settings.items():
                spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def large_log(spark, monkeypatch, tmp_path):
    """1,200 reports in 12 files of one split each, which Spark would read in a single task."""
    path = tmp_path / "large-log"
    reports = map(samples.report, range(1200))
    samples.create_log_df(spark, reports).repartition(12).write.parquet(str(path))
    max_file_bytes = max(file.stat().st_size for file in path.iterdir())
    monkeypatch.setattr(tasks, "SPLIT_BYTES", max_file_bytes)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    yield spark.read.parquet(str(path))
    spark.conf.unset("spark.sql.files.minPartitionNum")


@pytest.fixture
def failing_commit(monkeypatch):
    """A context manager that injects a failure before or after a job writes its first commit."""
    original_publish = filesystem.publish_text

    @contextmanager
    def inject_failure(after_writing: bool = False) -> Iterator[None]:
        def failing_publish(*args):
            if after_writing:
                original_publish(*args)
            raise OSError("stopped for the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(filesystem, "publish_text", failing_publish)
            yield

    return inject_failure


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds the tables sf0.001 and sf0.01"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    """Path to tables large enough for model training."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def dirty_dir(data_root, tmp_path_factory) -> str:
    """Path to the smallest tables, with the edge-case rows from ``tests.samples`` added."""
    folder = tmp_path_factory.mktemp("dirty")
    return samples.write_tables(
        folder, data_root / "sf0.001", samples.make_edge_case_rows(), keep_rows=True
    )


@pytest.fixture(scope="session")
def empty_dir(data_root, tmp_path_factory) -> str:
    """Path to empty tables."""
    folder = tmp_path_factory.mktemp("empty")
    return samples.write_tables(folder, data_root / "sf0.001", {}, keep_rows=False)
