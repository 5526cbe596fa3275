"""CSV reader and writer: UTF-8, a header row, quotes escaped by doubling and an unquoted null token.

Spark's CSV source reads each multiline file in a single task and can't distinguish a quoted null
token from an unquoted one. Files are therefore read and written as plain text, which is splittable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    substr,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tallyhall.sources.scratch import materialize

NULL_TOKEN = "null"

# Matches a quoted or unquoted field and its trailing comma, anchored to the end of the last match.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^,"]*+),'

# `monotonically_increasing_id` starts each partition's ids at a multiple of this value.
_IDS_PER_TASK = 2**33


def write_csv(df: DataFrame, path: str, null_token: str = NULL_TOKEN) -> None:
    """Write a DataFrame to a new directory of CSV files, each with a header row."""

    def format_line(values: list[Column]) -> Column:
        return concat_ws(
            ",", *(_format_field(value.cast("string"), null_token) for value in values)
        )

    is_first_row = monotonically_increasing_id() % _IDS_PER_TASK == 0
    header = when(is_first_row, format_line(list(map(lit, df.columns))))
    # `explode` forces Spark to assign row ids in each write task, even for a local relation.
    lines = df.select(
        explode(array(format_line(list(map(col, df.columns))))).alias("line")
    )
    lines = lines.select(concat_ws("\n", header, "line"))
    lines.write.option("maxRecordsPerFile", 0).text(path, lineSep="\n")


def read_csv(
    spark: SparkSession, path: str, schema: str, null_token: str = NULL_TOKEN
) -> DataFrame:
    """Read CSV files, mapping columns to `schema` by position. A malformed record fails the job.

    Lines may end in LF or CRLF, and blank lines are skipped. An empty field is an empty string.
    """
    fields = StructType.fromDDL(schema).fields
    record = col("record")
    tokens = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN), 1)
    tokenized = _read_records(spark, path).select(record, tokens.alias("texts"))
    is_valid = (size("texts") == len(fields)) & (array_join("texts", ",") == record)
    error_message = concat(
        lit(f"not {len(fields)} CSV columns: "), left(record, lit(200))
    )
    validated_tokens = when(is_valid, col("texts")).otherwise(
        raise_error(error_message)
    )
    values = (
        _parse_field(get("texts", i), field, null_token)
        for i, field in enumerate(fields)
    )
    return tokenized.select(validated_tokens.alias("texts")).select(*values)


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return the raw text of each CSV `record`, excluding file headers.

    A line with an odd number of quotes opens or closes a multiline field. Counting these lines
    per file split determines whether the next split starts inside a field. If it does, its lines
    up to and including the closing line are reassigned to the split where the field was opened.
    """
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "value AS line",
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS id",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS flips""",
    )
    # A second scan could use different split boundaries, as they depend on the number of executors.
    lines = materialize(lines, "csv-lines")
    split_stats = lines.groupBy("file", "split").agg(
        F.sum("flips").alias("flips"),
        F.min("id").alias("first_id"),
        expr("min(id) FILTER (WHERE flips = 1)").alias("first_flip"),
    )
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_toggle_split = F.max(when(col("flips") > 0, col("split"))).over(
        preceding_window
    )
    opening_split = when(
        F.sum("flips").over(preceding_window) % 2 == 1, last_toggle_split
    )
    splits = materialize(
        split_stats.withColumn("opened_in", opening_split).drop("flips"), "csv-splits"
    )

    assigned_split = expr("IF(opened_in IS NULL OR id > first_flip, split, opened_in)")
    running_window = Window.partitionBy("file", "home").orderBy("split", "id")
    running_window = running_window.rowsBetween(Window.unboundedPreceding, 0)
    is_header = expr("split = 0 AND id = first_id")
    record_lines = sort_array(collect_list(struct("split", "id", "line")))["line"]
    return (
        lines.join(splits, ["file", "split"])
        .select(
            "file",
            assigned_split.alias("home"),
            "split",
            "id",
            "flips",
            "line",
            is_header.alias("head"),
        )
        .withColumn(
            "opens", 1 - (F.sum("flips").over(running_window) - col("flips")) % 2
        )
        .withColumn("number", F.sum("opens").over(running_window))
        .groupBy("file", "home", "number")
        .agg(
            array_join(record_lines, "\n").alias("record"),
            bool_or("head").alias("head"),
        )
        .filter(~col("head") & ~col("record").isin("", "\r"))
        .select(regexp_replace("record", r"\r\z", "").alias("record"))
    )


def _format_field(text: Column, null_token: str) -> Column:
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    needs_quotes = text.isin("", null_token) | text.rlike('[",\r\n]')
    return when(text.isNull(), null_token).when(needs_quotes, quoted).otherwise(text)


def _parse_field(token: Column, field: StructField, null_token: str) -> Column:
    unquoted = replace(substr(token, lit(2), length(token) - 2), lit('""'), lit('"'))
    text = when(token.startswith('"'), unquoted).when(token != null_token, token)
    if field.dataType == StringType():
        return text.alias(field.name)
    error_prefix = lit(
        f"CSV column {field.name} is no {field.dataType.simpleString()}: "
    )
    value = coalesce(
        text.try_cast(field.dataType), raise_error(concat(error_prefix, text))
    )
    return when(text.isNotNull(), value).alias(field.name)
