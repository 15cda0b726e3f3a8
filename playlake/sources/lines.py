"""Parse the lines of raw files into cells, using each file's own format and header.

Lines come from the upload tables or from files in a store; both carry their file extension in
``ending``. A row's cells are a map from column name to string, so a single job can load files with
different schemas into one table.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions import delimited, strict_json
from playlake.functions.arrays import bind
from playlake.functions.cells import (
    BOOLEAN_PATTERN,
    NUMBER_PATTERN,
    parse_date,
    trim_to_null,
)

HEADER_EXTENSIONS = ("csv", "tsv")
LINE_EXTENSIONS = ("txt", "csv", "tsv", "jsonl")

# Up to 18 digits always fit in a 64-bit integer.
_BIGINT_PATTERN = r"\A[+-]?[0-9]{1,18}\z"

# One bit flag per inferable type, in order of precedence. The fallback type is string.
_TYPE_BITS = {"boolean": 1, "bigint": 2, "double": 4, "date": 8}


def parse_headers(files: DataFrame) -> DataFrame:
    """Replace each file's ``first_line`` with its column ``names`` and a ``header_verdict``."""
    extension = F.col("ending")
    has_header = F.col("ending").isin(*HEADER_EXTENSIONS)
    names = F.when(has_header, delimited.parse_header(F.col("first_line"), extension))
    named_df = files.withColumn(
        "names", names.when(extension == "txt", F.lit(list(delimited.TEXT_COLUMNS)))
    )
    header_status = F.when(
        has_header, delimited.header_verdict(F.col("first_line"), F.col("names"))
    ).otherwise("ok")
    return named_df.withColumn("header_verdict", header_status).drop("first_line")


def rename_text_fields(lines: DataFrame, names: Column) -> DataFrame:
    """Rename the fields of headerless text files to ``names``, which are validated like a header."""
    is_text = F.col("ending") == "txt"
    normalized_names = F.transform(
        names, lambda name: F.lower(F.trim(F.coalesce(name, F.lit(""))))
    )
    renamed_df = lines.withColumn(
        "names", F.when(is_text, normalized_names).otherwise(F.col("names"))
    )
    header_status = delimited.header_verdict(F.array_join("names", " "), F.col("names"))
    needs_validation = is_text & (F.col("header_verdict") == "ok")
    return renamed_df.withColumn(
        "header_verdict",
        F.when(needs_validation, header_status).otherwise(F.col("header_verdict")),
    )


def with_text_records(lines: DataFrame) -> DataFrame:
    """Parse headerless text lines into typed columns, adding a ``reason`` for rejected lines."""
    split_df = lines.withColumn("_fields", F.split("line_text", " "))
    return split_df.withColumns(delimited.parse_text_record(F.col("_fields"))).drop(
        "_fields"
    )


def with_json_members(lines: DataFrame, text: Column) -> DataFrame:
    """Parse ``text`` into a ``members`` column with lowercased keys, or null if it is not a JSON object."""
    parsed_df = lines.withColumn("members", strict_json.parse_object(text))
    return parsed_df.withColumn(
        "members", strict_json.rename_keys(F.col("members"), text)
    )


def all_values(line: Column) -> Column:
    """Parse a JSON line into cells with trimmed, lowercased keys, preserving each value's original text."""

    def parse_members(text: Column) -> Column:
        parsed = strict_json.parse_object(text)
        return bind(
            parsed,
            lambda obj: strict_json.rename_keys(
                obj, line, lambda key: F.lower(F.trim(key))
            ),
        )

    def to_string(name: Column, value: Column) -> Column:
        return (
            F.when(strict_json.is_nested(value), parse_members(line)[name])
            .otherwise(value)
            .try_cast("string")
        )

    return F.transform_values(parse_members(strict_json.quote_numbers(line)), to_string)


def strings_and_integers(line: Column) -> Column:
    """Parse a JSON line into cells with lowercased keys. Values other than strings and integers become null."""
    parsed = strict_json.parse_object(
        strict_json.quote_numbers(line, only_integers=True)
    )
    members = bind(parsed, lambda obj: strict_json.rename_keys(obj, line))
    return F.transform_values(members, lambda _, value: strict_json.as_string(value))


def with_cells(
    lines: DataFrame, json_parser: Callable[[Column], Column] = all_values
) -> DataFrame:
    """Parse data lines into ``cells`` using their attached file header, or set a rejection ``reason``."""
    line = F.col("line_text")
    is_json = F.col("ending") == "jsonl"
    split_df = lines.withColumn(
        "_fields", delimited.parse_delimited_fields(line, F.col("ending"))
    )
    reason = (
        F.when(F.col("header_verdict") != "ok", F.col("header_verdict"))
        .when(line == "", "empty_line")
        .when(is_json, F.when(F.col("members").isNull(), "malformed"))
        .when(F.col("_fields").isNull(), "bad_quotes")
        .when(F.size("_fields") != F.size("names"), "field_count")
    )
    cells = F.when(is_json, F.col("members")).otherwise(
        F.map_from_arrays("names", "_fields")
    )
    validated_df = split_df.withColumn(
        "members", F.when(is_json, json_parser(line))
    ).withColumn("reason", reason)
    parsed_df = validated_df.withColumn(
        "cells", F.when(F.col("reason").isNull(), cells)
    )
    return parsed_df.drop("_fields", "members", "names", "header_verdict", "ending")


def add_cell_rejections(parsed_df: DataFrame, has_invalid_cell: Column) -> DataFrame:
    """Emit an extra row with ``reason`` ``cell_refused`` for each accepted line where a declared type cast fails."""
    reasons = F.when(
        F.col("reason").isNull() & has_invalid_cell,
        F.array("reason", F.lit("cell_refused")),
    )
    return parsed_df.withColumn(
        "reason", F.explode(reasons.otherwise(F.array("reason")))
    )


def infer_column_types(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Infer the narrowest type compatible with every non-empty ``cell``, per ``keys`` and ``column_name``.

    Each cell's compatible types are encoded as a bitmask, so inference is one bitwise AND, combined map-side.
    """
    text = F.col("cell")
    type_mask = (
        F.when(text.isNull(), None)
        .when(text.rlike(_BIGINT_PATTERN), _TYPE_BITS["bigint"] | _TYPE_BITS["double"])
        .when(text.rlike(NUMBER_PATTERN), _TYPE_BITS["double"])
        .when(text.rlike(BOOLEAN_PATTERN), _TYPE_BITS["boolean"])
        .when(parse_date(text).isNotNull(), _TYPE_BITS["date"])
        .otherwise(0)
    )
    candidate_types = (
        F.when(F.bit_and(type_mask).bitwiseAND(bit) != 0, name)
        for name, bit in _TYPE_BITS.items()
    )
    return (
        cells.withColumn("cell", trim_to_null(text))
        .groupBy(*keys, "column_name")
        .agg(
            F.coalesce(*candidate_types, F.lit("string")).alias("column_type"),
            F.count(text).alias("cell_count"),
        )
    )


def explode_cells(parsed_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode ``cells`` into ``column_name`` and ``cell``. Rejected lines produce no rows."""
    # A plain explode would make Spark add a filter that parses every line a second time.
    cells = parsed_df.select(
        *passthrough_cols, F.explode_outer("cells").alias("column_name", "cell")
    )
    return cells.filter(F.col("column_name").isNotNull())
