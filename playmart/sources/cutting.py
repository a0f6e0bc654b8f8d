"""Split JSON files into raw text records.

A file contains single-line or multiline JSON objects with no commas between them. A record starts at
every line whose first non-whitespace character is `{`, so a truncated record cannot corrupt adjacent
records. A byte-order mark is ignored. The output columns are `path`, `record_no` (1-based within each
file) and `raw_text`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    col,
    collect_list,
    count,
    expr,
    lit,
    ltrim,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    split,
    struct,
    substr,
    when,
)

from playmart import scratch
from playmart.operators.joins import lookup, union_all

_RECORD_START_PATTERN = r"[ \t\r]*\{"
_NON_BLANK_PATTERN = r"[^ \t\r\n]"
_BYTE_ORDER_MARK = "\ufeff"
_BLOCK_KEY = ("path", "block")


def split_files_into_records(files_df: DataFrame) -> DataFrame:
    """Explode each file's `body` into one row per record, without a shuffle. Other columns pass through."""
    body = col("body")
    body = when(body.startswith(_BYTE_ORDER_MARK), substr(body, lit(2))).otherwise(body)
    record_texts = split(ltrim(body, lit(" \t\r\n")), rf"\n(?={_RECORD_START_PATTERN})")
    other_columns = [name for name in files_df.columns if name != "body"]
    records_df = files_df.select(
        *other_columns, posexplode(record_texts).alias("position", "raw_text")
    )
    return records_df.filter("raw_text <> ''").selectExpr(
        *other_columns, "position + 1 AS record_no", "raw_text"
    )


def assemble_records_from_lines(text_df: DataFrame) -> DataFrame:
    """Assemble records from the output of Spark's text reader, which decompresses and splits files into blocks.

    A first pass counts the records that start in each block. Files with one record per line, the
    usual format for large logs, then need no shuffle. Lines from all other files are grouped by
    record. The session must produce the same file splits in both passes.
    """
    lines = text_df.select(
        expr("url_decode(replace(_metadata.file_path, '+', '%2B'))").alias("path"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
        col("value").rlike(rf"\A{_RECORD_START_PATTERN}").cast("int").alias("opens"),
        "value",
    )
    offsets_df = scratch.materialize(_compute_block_offsets(lines))
    lines_with_offsets_df = lookup(lines, offsets_df, _BLOCK_KEY, spread_by=["line"])
    assemblers = {True: _single_line_records, False: _multiline_records}
    return union_all(
        assemblers[is_line_delimited](
            lines_with_offsets_df.filter(col("line_by_line") == is_line_delimited)
        )
        for (is_line_delimited,) in offsets_df.select("line_by_line")
        .distinct()
        .collect()
    )


def _compute_block_offsets(lines: DataFrame) -> DataFrame:
    """Compute each block's `first_line` and `records_before` offsets and its file's `line_by_line` flag."""
    non_blank_line = when(
        col("value").rlike(_NON_BLANK_PATTERN), struct("block", "line", "opens")
    )
    block_stats_df = lines.groupBy(*_BLOCK_KEY).agg(
        F.min("line").alias("first_line"),
        F.min(non_blank_line).alias("first_filled"),
        F.sum("opens").alias("records"),
        count("*").alias("lines"),
    )
    file_window = Window.partitionBy("path")
    # Text before the first `{` counts as a separate record. An all-blank file yields null, so it has no records.
    leading_record_count = 1 - F.min("first_filled").over(file_window)["opens"]
    preceding_record_count = F.sum("records").over(file_window.orderBy("block")) - col(
        "records"
    )
    return block_stats_df.select(
        *_BLOCK_KEY,
        "first_line",
        (leading_record_count + preceding_record_count).alias("records_before"),
        bool_and(expr("records = lines")).over(file_window).alias("line_by_line"),
    )


def _single_line_records(lines: DataFrame) -> DataFrame:
    record_no_sql = "int(records_before + line - first_line + 1) AS record_no"
    return lines.selectExpr("path", record_no_sql, "value AS raw_text")


def _multiline_records(lines: DataFrame) -> DataFrame:
    running_record_count = F.sum("opens").over(
        Window.partitionBy(*_BLOCK_KEY).orderBy("line")
    )
    sorted_lines = sort_array(collect_list(struct("block", "line", "value")))
    return (
        lines.withColumn(
            "record_no", (col("records_before") + running_record_count).cast("int")
        )
        .filter("record_no > 0")
        .groupBy("path", "record_no")
        .agg(array_join(sorted_lines["value"], "\n").alias("raw_text"))
    )
