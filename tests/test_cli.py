"""Tests for the command-line interface."""

import pytest

from tallyhall import cli
from tests.support import make_call, collect_rows, write_tables


def test_query_prints_result_with_options_and_filter(spark, small_dir, capsys):
    options = ["--input-dir", small_dir, "--year", "2021", "--where", "sale_month = 3"]
    cli.main(["query", "car_monthly_avg_price", *options])
    lines = [line.replace(" ", "") for line in capsys.readouterr().out.splitlines()]
    assert [line[:8] for line in lines if "|2021|" in line] == ["|3|2021|"]


def test_query_saves_result_as_parquet(spark, small_dir, tmp_path):
    options = [
        "--input-dir",
        small_dir,
        "--order-id",
        "7",
        "--save-to",
        str(tmp_path / "result"),
    ]
    cli.main(["query", "delivery_order_time", *options])
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "result")).select("order_id")
    ) == [(7,)]


def test_sql_reads_input_and_published_tables(spark, small_dir, tmp_path, capsys):
    options = [
        "--input-dir",
        small_dir,
        "--output-dir",
        str(tmp_path),
        "--today",
        "2021-01-05",
    ]
    cli.main(["run", "refresh-age-report", *options])
    assert "delivery_reports.age_preferences_by_day" in capsys.readouterr().out

    statement = """SELECT max(refreshed_on) FROM delivery_reports_age_preferences_by_day
        WHERE order_day IN (SELECT date(order_dt) FROM delivery_orders)"""
    dir_options = ["--input-dir", small_dir, "--warehouse-dir", str(tmp_path)]
    cli.main(["sql", "--statement", statement, *dir_options])
    assert "2021-01-05" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments", [[], ["query", "nothing"], ["run", "payroll-month-end"]]
)
def test_rejects_invalid_commands_before_spark_starts(arguments, capsys):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert "usage: tallyhall" in capsys.readouterr().err


def test_query_and_read_commands_use_published_tables(spark, tmp_path, capsys):
    input_dir = write_tables(
        tmp_path / "in", procedure_calls=[make_call(1, "place_order", user_id="ann")]
    )
    output_dir = str(tmp_path / "out")
    cli.main(
        [
            "run",
            "apply-delivery-requests",
            "--input-dir",
            input_dir,
            "--output-dir",
            output_dir,
        ]
    )
    cli.main(
        [
            "query",
            "delivery_order_time",
            "--warehouse-dir",
            output_dir,
            "--order-id",
            "1",
        ]
    )
    assert "2023-10-10" in capsys.readouterr().out
    cli.main(["read", "order-ledger", "--warehouse-dir", output_dir])
    assert "ann" in capsys.readouterr().out
