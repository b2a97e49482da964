"""CSV parsing and validation rules, implemented as column expressions.

Fields are comma-separated and may be enclosed in double quotes. Inside quotes, commas and line breaks
are literal and a doubled quote is an escaped quote. Any other quote is malformed. Empty fields are
null, and whitespace is not trimmed. Spark's casts are more permissive (they accept " 7", "1e3" or a
date without a time), so each value's format is validated before casting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    expr,
    get,
    inline,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from tillhouse.sources.schema import TableSpec, parse_varchar_length

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
UNQUOTED_FIELD_PATTERN = r'[^",\n]*+'
FIELD_PATTERN = rf'(?:"[^"]*+(?:""[^"]*+)*+"|{UNQUOTED_FIELD_PATTERN})'

# Maps each type to its required format and the violation reason reported for invalid values.
TYPE_FORMATS = {
    "bigint": (r"-?\d+", "bad_integer"),
    "decimal": (r"-?\d+(?:\.\d+)?", "bad_decimal"),
    "timestamp_ntz": (r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "bad_timestamp"),
}
TOO_LONG = "too_long"
MALFORMED = "malformed"


def build_record_pattern(field_count: int) -> str:
    """Build a regex that matches a record with valid quoting and exactly `field_count` fields."""
    return rf"{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{field_count - 1}}}"


def has_valid_quoting(record: Column) -> Column:
    """Check whether a record's quoting is valid, regardless of its field count."""
    return is_unquoted_line(record) | record.rlike(
        rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"
    )


def split_fields(record: Column, multiline: bool = True) -> Column:
    """Split a record into an array of unquoted fields.

    Returns null if the quoting is invalid, or if the record has a line break and `multiline` is false.
    """

    def unquote(field: Column) -> Column:
        inner_text = substr(field, lit(2), length(field) - 2)
        return when(
            field.startswith('"'), replace(inner_text, lit('""'), lit('"'))
        ).otherwise(field)

    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({FIELD_PATTERN}),"), 1
    )
    fields = when(is_unquoted_line(record), split(record, ",")).when(
        has_valid_quoting(record), transform(raw_fields, unquote)
    )
    return (
        fields
        if multiline
        else when(~record.contains("\r") & ~record.contains("\n"), fields)
    )


def is_unquoted_line(record: Column) -> Column:
    """Check whether a record has no quotes or line feeds, and so cannot affect how other lines are parsed."""
    return ~record.contains('"') & ~record.contains("\n")


def strict_cast(raw_value: Column, declared_type: str) -> Column:
    """Cast a field to its declared type, returning null if it is empty or invalid for that type."""
    max_length = parse_varchar_length(declared_type)
    if max_length is not None:
        return when(length(raw_value).between(1, max_length), raw_value)
    return when(
        raw_value.rlike(rf"\A{_get_type_format(declared_type)[0]}\z"),
        raw_value.try_cast(declared_type),
    )


def _get_type_format(declared_type: str) -> tuple[str, str]:
    base_type = declared_type.split("(")[0]
    if base_type not in TYPE_FORMATS:
        raise ValueError(f"CSV columns cannot have the type {declared_type}")
    return TYPE_FORMATS[base_type]


def enforce_schema(records_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Replace the `fields` array column with the typed columns in `spec` and an `is_good` flag.

    A record is valid if it has the expected field count and every non-empty field matches its declared type.
    """
    passthrough_columns = [name for name in records_df.columns if name != "fields"]
    typed_columns = (
        strict_cast(get("fields", i), data_type).alias(name)
        for i, (name, data_type) in enumerate(spec.columns.items())
    )
    field_checks = (
        f"(`{name}` IS NOT NULL OR get(fields, {i}) = '')"
        for i, name in enumerate(spec.columns)
    )
    is_valid_sql = " AND ".join(
        [f"size(fields) <=> {len(spec.columns)}", *field_checks]
    )
    return records_df.select("*", *typed_columns).select(
        *passthrough_columns, *spec.columns, expr(is_valid_sql).alias("is_good")
    )


def violations(
    records_df: DataFrame,
    table_column: str,
    text_column: str,
    specs: Sequence[TableSpec],
    multiline: bool = True,
) -> DataFrame:
    """Find schema violations across multiple tables in a single pass.

    `table_column` and `text_column` hold each record's table name and raw text. Returns one row per
    violation, with the input columns plus `column_name`, `reason` and `raw_value`. A malformed record
    has a single violation, on column `*`. Records from tables not in `specs` are ignored.
    """

    def build_schema_clause(spec: TableSpec) -> str:
        column_structs = (
            f"named_struct('name', '{name}', 'type', '{data_type}')"
            for name, data_type in spec.columns.items()
        )
        return f"WHEN '{spec.name}' THEN array({', '.join(column_structs)})"

    malformed_schema = array(
        struct(lit("*").alias("name"), lit(MALFORMED).alias("type"))
    )
    is_well_formed = size("_fields") == size("_declared")
    fields_df = (
        records_df.where(col(table_column).isin([spec.name for spec in specs]))
        .withColumns(
            {
                "_declared": expr(
                    f"CASE `{table_column}` {' '.join(map(build_schema_clause, specs))} END"
                ),
                "_fields": split_fields(col(text_column), multiline),
            }
        )
        .withColumns(
            {
                "_declared": when(is_well_formed, col("_declared")).otherwise(
                    malformed_schema
                ),
                "raw_value": when(is_well_formed, col("_fields")).otherwise(
                    array(text_column)
                ),
            }
        )
        .select(*records_df.columns, inline(arrays_zip("_declared", "raw_value")))
    )

    field_type = col("_declared.type")
    raw_value = col("raw_value")
    reason = when(field_type == MALFORMED, MALFORMED).when(raw_value == "", None)
    for type_name in sorted(
        {declared_type for spec in specs for declared_type in spec.columns.values()}
    ):
        reason_code = (
            TOO_LONG
            if parse_varchar_length(type_name)
            else _get_type_format(type_name)[1]
        )
        reason = reason.when(
            (field_type == type_name) & strict_cast(raw_value, type_name).isNull(),
            reason_code,
        )
    return fields_df.select(
        *records_df.columns,
        col("_declared.name").alias("column_name"),
        reason.alias("reason"),
        "raw_value",
    ).where(isnotnull("reason"))
