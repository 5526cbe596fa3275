"""Intermediate tables, kept in the shared folder that `spark.checkpoint.dir` names."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhall.session import writing_settings
from tallyhall.sources.files import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Maps each shared directory used so far to this process's scratch subdirectory.
_app_scratch_dirs: dict[str, str] = {}

_active_scratch: ContextVar[ScratchScope | None] = ContextVar(
    "short_lived", default=None
)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path accessible to all executors.

    The path is valid until the application, or the enclosing `short_lived_scratch` block, exits.
    """
    if scratch := _active_scratch.get():
        return scratch.path(label)
    return f"{_get_app_scratch_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a scratch Parquet table and return a DataFrame that reads it back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size
    statistics. Upstream shuffle files are released as soon as the table is written.
    """
    return _write_and_read(rows, scratch_path(rows.sparkSession, label))


def materialize_bucketed(
    spark: SparkSession,
    parts: Iterable[DataFrame],
    label: str,
    buckets: int,
    by: Sequence[str],
) -> DataFrame:
    """Like `materialize`, but bucketed so that joins and aggregations on `by` avoid a shuffle.

    The result is the union of one or more `parts`. Each is written before the next is requested.
    """
    table_name = f"tallyhall_{uuid.uuid4().hex}"
    path = scratch_path(spark, label)
    buckets = min(
        buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    # Bucketing requires a catalog entry. The DataFrame and its files stay valid after the drop.
    try:
        for part_df in parts:
            writer = part_df.write.format("parquet").mode("append").option("path", path)
            with writing_settings(spark):
                writer.bucketBy(buckets, *by).saveAsTable(table_name)
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class ScratchScope:
    """Context manager for intermediate tables that are deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._cleanup = ExitStack()

    def __enter__(self) -> ScratchScope:
        app_dir = Folder(self._spark, _get_app_scratch_dir(self._spark))
        self._folder = self._cleanup.enter_context(app_dir.subfolder_for_now("step"))
        return self

    def __exit__(self, *exc_info) -> None:
        self.close()

    def close(self) -> None:
        """Delete the tables immediately, without waiting for the block to exit."""
        self._cleanup.close()

    def path(self, label: str) -> str:
        """Return a unique path in this scope, accessible to all executors."""
        return f"{self._folder}/{label}-{uuid.uuid4().hex}"

    def materialize(self, rows: DataFrame, label: str, **options: str) -> DataFrame:
        """Materialize `rows` with Parquet `options`. The result is valid only within this scope."""
        return _write_and_read(rows, self.path(label), **options)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete every scratch path allocated inside the block when the block exits."""
    with ScratchScope(spark) as scratch:
        token = _active_scratch.set(scratch)
        try:
            yield
        finally:
            _active_scratch.reset(token)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory only in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return tempfile.gettempdir()
    raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")


def _get_app_scratch_dir(spark: SparkSession) -> str:
    shared_dir = shared_folder(spark)
    if shared_dir not in _app_scratch_dirs:
        _app_scratch_dirs[shared_dir] = Folder(spark, shared_dir).create_temporary(
            "tallyhall"
        )
    return _app_scratch_dirs[shared_dir]


def _write_and_read(rows: DataFrame, path: str, **options: str) -> DataFrame:
    with writing_settings(rows.sparkSession):
        rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
