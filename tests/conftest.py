"""Shared fixtures: the Spark session, sample tables and DuckDB views over them."""

from __future__ import annotations

import os
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from unittest.mock import patch

import hypothesis
import pytest

from tallyhall.session import build_session, run_in_parallel
from tallyhall.sources.files import Folder
from tests.awkward_tables import generate_edge_case_tables
from tests.support import assert_matches_sql, write_dirty_copy, write_tables

hypothesis.settings.register_profile(
    "spark",
    max_examples=10,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")

# Force large-data code paths on small inputs: no broadcasts, many partitions and tiny batches.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
    "spark.tallyhall.hotGroupMinRows": "5",
    "spark.tallyhall.foldChunkSteps": "16",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # A time zone with daylight saving exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.ui.showConsoleProgress": "false",
        # These settings only reduce the overhead of thousands of tiny jobs and writes.
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def damaged_dir(sample_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("damaged")
    write_dirty_copy(sample_dir, output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["sample", "damaged", "awkward"])
def input_dir(request) -> str:
    """Return each dataset directory: the sample, a dirty copy and the edge cases.

    The dirty copy contains nulls and skewed keys and runs with `LARGE_DATA_SETTINGS`.
    """
    if request.param == "damaged":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def compare_with_sql(spark, sample_dir, damaged_dir, awkward_dir):
    """Compare a query with its reference SQL on each `input_dir` dataset, in parallel sessions."""
    sessions = {
        data_dir: spark.newSession()
        for data_dir in (sample_dir, damaged_dir, awkward_dir)
    }
    for name, value in LARGE_DATA_SETTINGS.items():
        sessions[damaged_dir].conf.set(name, value)

    def compare(query, reference_sql: str, **options) -> None:
        def check_dataset(data_dir: str) -> None:
            assert_matches_sql(
                query(sessions[data_dir], data_dir), reference_sql, data_dir, **options
            )

        run_in_parallel(
            spark, *(partial(check_dataset, data_dir) for data_dir in sessions)
        )

    return compare


@contextmanager
def _simulate_job_failure(*, published: bool):
    publish = Folder.create_text

    def interrupt_job(*args):
        if published:
            publish(*args)
        raise InterruptedError("job stopped")

    with patch.object(Folder, "create_text", interrupt_job), pytest.raises(
        Exception, match="job stopped"
    ):
        yield


@pytest.fixture
def stop_before_publishing():
    """Provide a context manager that fails a job after it writes its files, before it publishes."""
    return partial(_simulate_job_failure, published=False)


@pytest.fixture
def stop_after_publishing():
    """Provide a context manager that fails a job immediately after its first publish."""
    return partial(_simulate_job_failure, published=True)


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Apply `LARGE_DATA_SETTINGS` for one test."""
    configure(LARGE_DATA_SETTINGS)
