"""Atomic commits for a job's output tables.

Each write goes to a new Parquet directory. Once a job has written and validated all of its
output, it commits a small manifest file listing the directories that make up each table:

    <output>/<table>/write_id=<id>/[<partition>=<value>/]part-*.parquet
    <output>/_manifests/<version>.json

Readers use the latest manifest, so a job that fails midway exposes no partial output and can
simply be rerun. Files are never overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhall.operators.merge import conform_to_schema, union_all
from tallyhall.session import run_in_parallel, writing_settings
from tallyhall.sources.files import Folder
from tallyhall.sources.schemas import SCHEMAS, table_path
from tallyhall.sources.scratch import scratch_path

_MANIFESTS = "_manifests/*.json"

# Number of writes at the same merge level that are compacted into one.
WRITES_PER_MERGE = 8


@dataclass(frozen=True)
class _Table:
    schema: dict
    partition_by: Sequence[str] = ()
    folders: Sequence[str] = ()
    # Paths of the input table that `folders` extends, referenced so that appends never copy it.
    base: Sequence[str] = ()

    @classmethod
    def of(cls, entry: dict) -> _Table:
        base = entry["base"] or []
        return cls(**entry | {"base": [base] if isinstance(base, str) else base})

    def only(self, *folders: str) -> _Table:
        return _Table(self.schema, self.partition_by, list(folders))

    def with_folders(self, *folders: str) -> _Table:
        return _Table(self.schema, self.partition_by, list(folders), self.base)


class Snapshot:
    """A warehouse's tables and progress markers as of a committed version."""

    def __init__(
        self, spark: SparkSession, root: Folder, input_dir: str | None, version: int
    ):
        self.spark = spark
        self._root = root
        self.version = version
        manifest = (
            json.loads(root.read_text(_manifest_path(version))) if version else {}
        )
        self.input_dir: str | None = input_dir or manifest.get("input_dir")
        self.marks: dict[str, int | str] = manifest.get("marks", {})
        self._tables = {
            name: _Table.of(item) for name, item in manifest.get("tables", {}).items()
        }

    @property
    def names(self) -> list[str]:
        """The sorted names of the tables written to this warehouse."""
        return sorted(self._tables)

    def read(self, name: str) -> DataFrame:
        """Read a table, falling back to the input directory if no job has written it yet."""
        df = self.read_if_present(name)
        if df is None:
            raise KeyError(f"no table {name} in {self._root.uri}")
        return df

    def read_if_present(self, name: str) -> DataFrame | None:
        """Read a table, or return None if it does not exist."""
        table = self._find(name)
        return table and self._scan(table)

    def read_added(self, name: str) -> DataFrame:
        """Read only the rows stored in this warehouse, excluding the base input table."""
        table = self._find(name)
        return self._scan(table.only(*table.folders))

    def create_views(self) -> None:
        """Register every table as a temporary view, replacing dots in its name with `_`."""
        input_files = (
            Folder(self.spark, self.input_dir).find("*.parquet")
            if self.input_dir
            else []
        )
        input_tables = SCHEMAS.keys() & {
            name.removesuffix(".parquet") for name in input_files
        }
        for name in input_tables | self._tables.keys():
            self.read(name).createOrReplaceTempView(name.replace(".", "_"))

    def unused_paths(self) -> list[str]:
        """List older manifests and directories orphaned by table replacements or failed jobs.

        They are safe to delete only when no job is running and no older snapshot is being read.
        """
        referenced = {
            _get_write_prefix(folder)
            for table in self._tables.values()
            for folder in table.folders
        }
        orphans = [
            folder
            for folder in self._root.find("*/write_id=*")
            if folder not in referenced
        ]
        manifests = [
            name
            for name in self._root.find(_MANIFESTS)
            if name < _manifest_path(self.version)
        ]
        return [f"{self._root.uri}/{name}" for name in orphans + manifests]

    def _find(self, name: str) -> _Table | None:
        if name in self._tables or self.input_dir is None or name not in SCHEMAS:
            return self._tables.get(name)
        # The input directory may itself be the output of an upstream job.
        upstream = Warehouse(self.spark, self.input_dir).snapshot()
        if self.input_dir != self._root.uri and (table := upstream._find(name)):
            folders = (f"{self.input_dir}/{folder}" for folder in table.folders)
            return _Table(table.schema, base=[*table.base, *folders])
        schema = StructType.fromDDL(SCHEMAS[name])
        return _Table(schema.jsonValue(), base=[table_path(self.input_dir, name)])

    def _scan(self, table: _Table) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        dfs = []
        if table.base:
            dfs.append(self.spark.read.schema(schema).parquet(*table.base))
        if table.folders:
            table_root = f"{self._root.uri}/{table.folders[0].split('/')[0]}"
            reader = self.spark.read.schema(schema).option("basePath", table_root)
            paths = (f"{self._root.uri}/{folder}" for folder in table.folders)
            dfs.append(reader.parquet(*paths).select(*schema.names))
        return (
            union_all(dfs)
            if dfs
            else conform_to_schema(self.spark.range(0).select(), schema).limit(0)
        )


class Transaction(Snapshot):
    """Staged writes, visible only within the transaction until it commits."""

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Replace the table's contents with `df`."""
        self._tables[name] = self._write(name, df, partition_by)

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        defaults: Mapping[str, Column] | None = None,
    ) -> None:
        """Append rows to a table, creating it if it does not exist.

        An existing table keeps its partitioning and schema: see `conform_to_schema`.
        """
        table = self._find(name) or _Table(df.schema.jsonValue(), list(partition_by))
        df = conform_to_schema(df, StructType.fromJson(table.schema), defaults)
        appended = self._write(name, df, table.partition_by)
        self._tables[name] = table.with_folders(*table.folders, *appended.folders)

    def record(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append to a table and return only the new rows, read back from storage.

        Downstream tables can then be derived from those rows without recomputing them.
        """
        prior_folder_count = (
            len(self._tables[name].folders) if name in self._tables else 0
        )
        self.append(name, df, partition_by)
        table = self._tables[name]
        return self._scan(table.only(*table.folders[prior_folder_count:]))

    def replace_added(self, name: str, df: DataFrame) -> None:
        """Replace the rows returned by `read_added`, keeping the base input table."""
        self._tables[name] = self._find(name).with_folders()
        self.append(name, df)

    def keep_as(self, name: str, clone_name: str) -> None:
        """Create a read-only, zero-copy clone of a table's current contents."""
        self._tables[clone_name] = self._find(name)

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Replace only the partitions present in `df` (dynamic partition overwrite)."""
        written = self._write(name, df, partition_by)
        overwritten = {_get_partition_suffix(folder) for folder in written.folders}
        existing = self._tables[name].folders if name in self._tables else []
        retained = [
            folder
            for folder in existing
            if _get_partition_suffix(folder) not in overwritten
        ]
        self._tables[name] = written.with_folders(*retained, *written.folders)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several independent tables in parallel."""
        run_in_parallel(
            self.spark, *(partial(self.replace, *table) for table in tables.items())
        )

    def append_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Append to several independent tables in parallel."""
        run_in_parallel(
            self.spark, *(partial(self.append, *table) for table in tables.items())
        )

    def compact(self, name: str) -> None:
        """Rewrite a table into evenly sized files, preserving its partitioning."""
        partition_by = self._tables[name].partition_by
        self.replace(
            name, self.read(name).hint("rebalance", *partition_by), partition_by
        )

    def merge_recent_writes(
        self, name: str, reduce_fn: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Compact a table's last `WRITES_PER_MERGE` writes while they share a merge level.

        This tiered compaction keeps both the directory count and write amplification logarithmic
        in the number of appends. `reduce_fn` optionally aggregates or deduplicates the merged rows.
        """
        while True:
            table = self._tables[name]
            writes = list(dict.fromkeys(map(_get_write_prefix, table.folders)))[
                -WRITES_PER_MERGE:
            ]
            if (
                len(writes) < WRITES_PER_MERGE
                or len(set(map(_get_merge_level, writes))) > 1
            ):
                return
            recent = [
                folder
                for folder in table.folders
                if _get_write_prefix(folder) in writes
            ]
            df = self._scan(table.only(*recent))
            df = (reduce_fn(df) if reduce_fn else df).hint(
                "rebalance", *table.partition_by
            )
            merged = self._write(
                name, df, table.partition_by, _get_merge_level(writes[0]) + 1
            )
            self._tables[name] = table.with_folders(
                *table.folders[: -len(recent)], *merged.folders
            )

    def drop_namespace(self, namespace: str) -> None:
        """Remove every table named `<namespace>.<table>` from the manifest."""
        for name in self.names:
            if name.startswith(f"{namespace}."):
                del self._tables[name]

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        merge_level: int = 0,
    ) -> _Table:
        folder = f"{name}/write_id=w{uuid.uuid4().hex}{'m' * merge_level}"
        with writing_settings(df.sparkSession):
            df.write.parquet(
                f"{self._root.uri}/{folder}", partitionBy=list(partition_by) or None
            )
        folders = self._root.find(folder + "/*=*" * len(partition_by))
        return _Table(df.schema.jsonValue(), list(partition_by), folders)

    def _content(self) -> dict:
        tables = {name: asdict(table) for name, table in self._tables.items()}
        return {"marks": dict(self.marks), "tables": tables}


class Warehouse:
    """A job's output directory, overlaid on the input directory whose tables it extends."""

    def __init__(
        self, spark: SparkSession, output_dir: str, input_dir: str | None = None
    ):
        self.spark = spark
        self._root = Folder(spark, output_dir)
        self._input_dir = Folder(spark, input_dir).uri if input_dir else None
        self._last_seen = 0

    @classmethod
    def temporary(cls, spark: SparkSession, input_dir: str | None = None) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory for temporary output."""
        return cls(spark, scratch_path(spark, "warehouse"), input_dir)

    @property
    def location(self) -> str:
        """The URI of the output directory."""
        return self._root.uri

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot, for consistent reads across tables."""
        return Snapshot(self.spark, self._root, self._input_dir, self._version())

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().read(name)

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace a table with `df`, commit, and return the rows read back from storage."""
        with self.change() as txn:
            txn.replace(name, df, partition_by)
        return txn.read(name)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically if the block exits without an error.

        Raises FileExistsError and commits nothing if a concurrent job has committed first.
        """
        txn = Transaction(self.spark, self._root, self._input_dir, self._version())
        before = txn._content()
        yield txn
        if (after := txn._content()) != before:
            version = txn.version + 1
            manifest = json.dumps(
                {"version": version, "input_dir": txn.input_dir, **after}
            )
            self._root.create_text(_manifest_path(version), manifest)

    def _version(self) -> int:
        """Return the latest version, listing manifests once and then probing only for new ones."""
        version = self._last_seen
        if not version or not self._root.find(_manifest_path(version)):
            manifests = self._root.find(_MANIFESTS)
            version = (
                int(manifests[-1].split("/")[-1].removesuffix(".json"))
                if manifests
                else 0
            )
        while version and self._root.find(_manifest_path(version + 1)):
            version += 1
        self._last_seen = version
        return version


def compact_tables(
    spark: SparkSession, output_dir: str, tables: Sequence[str]
) -> Warehouse:
    """Compact the small files left in the given tables by repeated appends."""
    warehouse = Warehouse(spark, output_dir)
    with warehouse.change() as txn:
        for name in tables:
            txn.compact(name)
    return warehouse


def _manifest_path(version: int) -> str:
    return _MANIFESTS.replace("*", f"{version:012d}")


def _get_write_prefix(folder: str) -> str:
    """Return the `<table>/write_id=<id>` prefix of a data directory."""
    return "/".join(folder.split("/")[:2])


def _get_merge_level(write: str) -> int:
    """Return how many times a write was compacted, encoded in its ID as trailing `m` characters."""
    return len(write) - len(write.rstrip("m"))


def _get_partition_suffix(folder: str) -> str:
    """Return the partition path that follows the table name and write ID."""
    return folder.split("/", 2)[2]
