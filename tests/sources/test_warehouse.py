"""Tests for publishing warehouse tables and for the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyhall.sources.files import Folder
from tallyhall.sources.scratch import materialize, shared_folder
from tallyhall.sources.tables import read_tables
from tallyhall.sources.warehouse import Warehouse, compact_tables
from tests.support import make_df, collect_rows, write_tables

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.fixture
def warehouse(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", employees=[("e1", "Ann", 700)])
    return Warehouse(spark, str(tmp_path / "out put"), input_dir)


def test_tables_are_published_atomically(spark, warehouse):
    df = make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)])
    with pytest.raises(KeyboardInterrupt), warehouse.change() as txn:
        txn.replace_all({"first": df, "second": df})
        txn.marks["progress"] = 1
        assert collect_rows(txn.read("first")) == [("a", 1)]
        raise KeyboardInterrupt
    assert (warehouse.snapshot().names, warehouse.snapshot().marks) == ([], {})

    with warehouse.change() as txn:
        txn.append_all({"first": df, "second": df})
        assert warehouse.snapshot().names == []
    assert (
        collect_rows(warehouse.read("first"))
        == collect_rows(warehouse.read("second"))
        == [("a", 1)]
    )


def test_append_extends_input_table_without_copying_it(spark, warehouse, tmp_path):
    with warehouse.change() as txn:
        appended_df = txn.record(
            "employees", make_df(spark, "employee_id string", [("e2",)])
        )
    assert collect_rows(appended_df) == [("e2", None, None)]
    reloaded_df = Warehouse(spark, warehouse.location).read("employees")
    assert collect_rows(reloaded_df) == [("e1", "Ann", 700), ("e2", None, None)]
    assert (tmp_path / "in/employees.parquet").as_uri() in reloaded_df.inputFiles()


def test_output_dir_can_be_input_to_downstream_reports_and_jobs(spark, warehouse):
    with warehouse.change() as txn:
        txn.append("employees", make_df(spark, "employees", [("e2",)]))
    with Warehouse.temporary(spark, warehouse.location).change() as txn:
        txn.append("employees", make_df(spark, "employees", [("e3",)]))
    employees_df, projects_df = read_tables(
        spark, warehouse.location, "employees", "projects"
    )
    assert (
        employees_df.count(),
        projects_df.count(),
        txn.read("employees").count(),
    ) == (2, 0, 3)


def test_replace_and_drop_preserve_snapshot_isolation(spark, warehouse):
    original_df = warehouse.replace(
        "shop.table", make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)])
    )
    warehouse.replace("shop.table", original_df.selectExpr("key", "value + 1 AS value"))
    assert (collect_rows(original_df), collect_rows(warehouse.read("shop.table"))) == (
        [("a", 1)],
        [("a", 2)],
    )
    with warehouse.change() as txn:
        txn.drop_namespace("shop")
    with pytest.raises(KeyError):
        warehouse.read("shop.table")
    assert collect_rows(original_df) == [("a", 1)]


def test_replace_partitions_overwrites_only_incoming_partitions(spark, warehouse):
    for rows in ([], [("a/b", 1), ("b", 2), (None, 3)], [("b", 4), ("c", 5)], []):
        with warehouse.change() as txn:
            txn.replace_partitions(
                "table", make_df(spark, KEY_VALUE_SCHEMA, rows), ["key"]
            )
        assert warehouse.read("table").dtypes == [("key", "string"), ("value", "int")]
    assert collect_rows(warehouse.read("table")) == [
        ("a/b", 1),
        ("b", 4),
        ("c", 5),
        (None, 3),
    ]


def test_compaction_preserves_rows_and_leaves_old_dirs_unreferenced(spark, warehouse):
    for value in range(3):
        with warehouse.change() as txn:
            txn.append(
                "table",
                make_df(spark, KEY_VALUE_SCHEMA, [("a", value), ("b", value)]),
                ["key"],
            )
    before_df = warehouse.read("table")
    after_df = compact_tables(spark, warehouse.location, ["table"]).read("table")
    assert collect_rows(after_df) == collect_rows(before_df)
    assert (len(before_df.inputFiles()), len(after_df.inputFiles())) == (6, 2)
    unused_names = [Path(path).name for path in warehouse.snapshot().unused_paths()]
    assert len(unused_names) == 6 and not any(
        name in after_df.inputFiles()[0] for name in unused_names
    )


def test_rejects_location_containing_glob_pattern(spark, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        Warehouse(spark, str(tmp_path / "out[1]"))


def test_second_concurrent_commit_fails(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.change() as slow_txn:
        slow_txn.replace("table", make_df(spark, KEY_VALUE_SCHEMA, [("slow", 1)]))
        warehouse.replace("table", make_df(spark, KEY_VALUE_SCHEMA, [("fast", 1)]))
    assert collect_rows(warehouse.read("table")) == [("fast", 1)]


def test_empty_transaction_publishes_nothing(warehouse):
    with warehouse.change():
        pass
    assert warehouse.snapshot().version == 0


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    checkpoint_uri = Folder(spark, shared_folder(spark)).uri.replace("file:", "file://")
    assert files and all(file.startswith(checkpoint_uri) for file in files)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
