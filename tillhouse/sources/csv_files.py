"""Read CSV files against a declared schema, in parallel regardless of file size.

Spark's CSV reader is used for files with one correctly quoted record per line, which it parses
accurately. On other files it would accept stray quotes, merge the records following an unclosed
quote, and read a multiline file in a single task. Those files are read as text instead, and
multiline records are reassembled. Validation results are the same on both code paths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    when,
)

from tillhouse.operators.columns import union_all
from tillhouse.operators.joins import anti_join
from tillhouse.operators.ordered import (
    add_window_measures,
    next_non_null,
    previous_non_null,
)
from tillhouse.sources.csv_rules import (
    UNQUOTED_FIELD_PATTERN,
    enforce_schema,
    build_record_pattern,
    split_fields,
    has_valid_quoting,
)
from tillhouse.sources.schema import TableSpec
from tillhouse.sources.scratch import materialize

_FILE_PATH_COLUMN = "_metadata.file_path"
_FILE_EXPR = f"{_FILE_PATH_COLUMN} AS file"


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    spec: TableSpec,
    multiline: bool = False,
    crlf: bool = True,
) -> DataFrame:
    """Read the files or directories at `paths` into one row per record, skipping each file's header.

    Returns `file`, the declared columns and `is_good`; values are unreliable where `is_good` is false.
    Without `multiline`, a record containing a line break is invalid even if the break is quoted.
    Lines end in LF; with `crlf`, CRLF is also accepted.
    """
    lines_df = _read_lines(spark, paths)
    irregular_files_df = (
        lines_df.where(_is_irregular(_strip_line_ending("value", crlf)))
        .selectExpr(_FILE_EXPR)
        .distinct()
    )
    irregular_paths = [path for (path,) in irregular_files_df.collect()]
    parsed_dfs = []
    if irregular_paths:
        raw_records_df = _assemble_records(
            lines_df.where(col(_FILE_PATH_COLUMN).isin(irregular_paths)),
            spec,
            multiline,
            crlf,
        )
        parsed_dfs.append(
            raw_records_df.select(
                "file", split_fields(col("text"), multiline).alias("fields")
            )
        )
    if not irregular_paths or len(irregular_paths) < len(lines_df.inputFiles()):
        parsed_dfs.append(
            _read_regular(spark, paths, spec).where(~col("file").isin(irregular_paths))
        )
    return enforce_schema(union_all(parsed_dfs), spec)


def read_raw_records(
    spark: SparkSession,
    paths: str | list[str],
    spec: TableSpec,
    multiline: bool = False,
    crlf: bool = True,
) -> DataFrame:
    """Read the same records as `read_csv`, unparsed, as `file` and `text` (without the line ending)."""
    return _assemble_records(_read_lines(spark, paths), spec, multiline, crlf)


def _read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    return spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)


def _assemble_records(
    lines_df: DataFrame, spec: TableSpec, multiline: bool, crlf: bool
) -> DataFrame:
    lines_df = _drop_header_lines(lines_df)
    records_df = (
        _merge_multiline_records(lines_df, len(spec.columns)) if multiline else lines_df
    )
    return records_df.select("file", _strip_line_ending("text", crlf).alias("text"))


def _strip_line_ending(column_name: str, crlf: bool) -> Column:
    return _strip_carriage_return(column_name) if crlf else col(column_name)


def _strip_carriage_return(column_name: str) -> Column:
    text = col(column_name)
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def _is_irregular(line: Column) -> Column:
    """Check whether Spark's CSV reader could misparse a line or skip it as blank."""
    return (
        ~has_valid_quoting(line)
        | ~line.contains(",")
        | line.contains("\r")
        | line.contains("\0")
    )


def _read_regular(
    spark: SparkSession, paths: str | list[str], spec: TableSpec
) -> DataFrame:
    string_schema = ", ".join(
        f"`{name}` string" for name in [*spec.columns, "_miscounted"]
    )
    records_df = spark.read.csv(
        paths,
        string_schema,
        header=True,
        escape='"',
        columnNameOfCorruptRecord="_miscounted",
        recursiveFileLookup=True,
    )
    fields_sql = ", ".join(f"coalesce(`{name}`, '')" for name in spec.columns)
    return records_df.selectExpr(
        _FILE_EXPR, f"IF(_miscounted IS NULL, array({fields_sql}), NULL) AS fields"
    )


def _drop_header_lines(lines_df: DataFrame) -> DataFrame:
    """Drop each file's first line and return `file`, `position` and `text`. Materializing keeps positions stable."""
    position_sql = "struct(_metadata.file_block_start AS block, monotonically_increasing_id() AS line) AS position"
    lines_df = materialize(
        lines_df.selectExpr(_FILE_EXPR, position_sql, "value AS text")
    )
    headers_df = lines_df.groupBy("file").agg(F.min("position").alias("position"))
    return anti_join(lines_df, headers_df, ["file", "position"])


def _merge_multiline_records(lines_df: DataFrame, field_count: int) -> DataFrame:
    """Merge physical lines into CSV records.

    A multiline record starts and ends with a line that has an odd number of quotes. Only those lines,
    and lines between a possible opening quote and a possible closing quote, are grouped. A line that
    cannot continue a quoted field starts a new group, so each group normally holds one record.
    """
    text, quote = col("text"), lit('"')
    has_odd_quotes = (octet_length(text) - octet_length(replace(text, quote))) % 2 == 1
    as_continuation = concat(
        quote, _strip_carriage_return("text"), when(has_odd_quotes, "").otherwise(quote)
    )
    flagged_df = lines_df.withColumns(
        {
            "odd": has_odd_quotes,
            "fresh": text.contains(quote) & ~has_valid_quoting(as_continuation),
        }
    )

    has_odd_quotes = col("odd")
    starts_group = col("fresh")
    start_position = when(starts_group, col("position"))
    quote_state_df = add_window_measures(
        flagged_df,
        ["file"],
        ["position"],
        last_start=previous_non_null(start_position),
        opened=previous_non_null(
            when(
                has_odd_quotes | starts_group,
                has_odd_quotes & has_valid_quoting(concat(text, quote)),
            )
        ),
        closed=next_non_null(when(has_odd_quotes | starts_group, ~starts_group)),
    )
    is_merge_candidate = has_odd_quotes | coalesce(
        ~starts_group & col("opened") & col("closed"), lit(False)
    )
    sorted_lines = sort_array(collect_list(struct("position", "text")))["text"]
    group_text = concat(array_join(sorted_lines, "\n"), lit("\n"))
    merged_df = (
        quote_state_df.where(is_merge_candidate)
        .groupBy("file", coalesce(start_position, "last_start"))
        .agg(
            regexp_extract_all(
                group_text, lit(_build_next_record_pattern(field_count)), 1
            ).alias("records")
        )
        .select("file", explode("records").alias("text"))
    )
    return (
        quote_state_df.where(~is_merge_candidate)
        .select("file", "text")
        .unionByName(merged_df)
    )


def _build_next_record_pattern(field_count: int) -> str:
    """Build a regex that matches the next record.

    It tries a well-formed record, then one with the wrong field count that contains no well-formed
    record, then a single line. A stray quote therefore invalidates only its own record.
    """
    valid_record_pattern = rf"{build_record_pattern(field_count)}\r?"
    field_pattern = rf'(?:"(?:[^"\n]++|""|\n(?!{valid_record_pattern}\n))*+"|{UNQUOTED_FIELD_PATTERN})'
    return (
        rf"({valid_record_pattern}|{field_pattern}(?:,{field_pattern})*+\r?|[^\n]*+)\n"
    )
