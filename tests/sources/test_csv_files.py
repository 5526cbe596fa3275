"""Tests for CSV reads and writes. The edge-case and malformed records are synthetic."""

import itertools
import math

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhall.sources.csv_files import read_csv, write_csv
from tests.support import make_df, collect_rows

SCHEMA = "id bigint, text string, number double"


def read_csv_content(spark, tmp_path, content):
    (tmp_path / "export.csv").write_bytes(content.encode())
    return collect_rows(read_csv(spark, str(tmp_path / "export.csv"), SCHEMA))


def test_round_trip_preserves_special_characters(spark, tmp_path):
    tokens = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "é",
        "😀",
        "null",
    ]
    texts = {
        "".join(parts)
        for n in range(4)
        for parts in itertools.product(tokens, repeat=n)
    }
    texts = [*sorted(texts), "x" * 100_000, None]
    rows = [(i, text, text) for i, text in enumerate(texts)]
    schema = "id bigint, middle string, last string"
    path = str(tmp_path / "export")
    write_csv(make_df(spark, schema, rows).repartition(3), path)
    assert collect_rows(read_csv(spark, path, schema)) == rows


def test_round_trip_preserves_extreme_doubles(spark, tmp_path):
    numbers = [
        0.1,
        -0.0,
        5e-324,
        1.7976931348623157e308,
        math.inf,
        -math.inf,
        math.nan,
        None,
    ]
    rows = [(i, "", number) for i, number in enumerate(numbers)]
    path = str(tmp_path / "export")
    write_csv(make_df(spark, SCHEMA, rows), path)
    assert repr(collect_rows(read_csv(spark, path, SCHEMA))) == repr(rows)


def test_reads_columns_by_position_and_empty_fields_as_empty_strings(spark, tmp_path):
    content = "c,b,a\r\n1,,null\r\n2,null,3\r\n"
    actual = read_csv_content(spark, tmp_path, content)
    assert actual == [(1, "", None), (2, None, 3.0)]


@pytest.mark.parametrize(
    "line", ["2,b", "2,b,3,4", "two,b,3", "2,b,", "2.5,b,3", '2,"b,3', '2,"b"c,3']
)
def test_read_fails_on_malformed_record(spark, tmp_path, line):
    with pytest.raises(Exception, match="CSV column"):
        read_csv_content(spark, tmp_path, f"id,text,number\n1,a,2\n{line}\n")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_multiline_records_across_input_splits(
    spark, tmp_path, configure, line_end
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    texts = ["plain", "null", "a\r\nb", '\n"\n"', "1,looks like a record,2\n" * 40] * 8
    rows = [(i, text, None) for i, text in enumerate(texts)]
    escaped_texts = [text.replace('"', '""') for text in texts]
    lines = [
        'id,"te\nxt",number',
        *(f'{i},"{text}",null' for i, text in enumerate(escaped_texts)),
    ]
    assert read_csv_content(spark, tmp_path, line_end.join(lines)) == rows
    assert (
        spark.read.text(str(tmp_path)).select(spark_partition_id()).distinct().count()
        > 20
    )
