"""Missing value normalization and strict parsing of strings into typed values.

Every parser takes a string column and returns null for invalid input. Spark's casts are more permissive
(they accept ``yes`` as a boolean and ``2024`` as a date), so each cast is guarded by a regex.
"""

import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

INTEGER_PATTERN = r"\A[+-]?[0-9]{1,9}\z"
LONG_PATTERN = r"\A[+-]?[0-9]{1,19}\z"
NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
BOOLEAN_PATTERN = r"\A(?i:true|false)\z"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"

# JSON options that preserve microsecond precision in timestamps.
LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier. User-supplied names may contain dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return F.col(quote_identifier(name))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Return true if there are no conditions."""
    return reduce(lambda left, right: left & right, conditions, F.lit(True))


def is_text(data_type: DataType) -> bool:
    """Return whether the type is a string type."""
    return isinstance(data_type, StringType)


def is_numeric(data_type: DataType) -> bool:
    """Return whether the type can be treated as numeric, including booleans, dates and timestamps."""
    return isinstance(
        data_type,
        NumericType | BooleanType | DateType | TimestampType | TimestampNTZType,
    )


def is_floating(data_type: DataType) -> bool:
    """Return whether the type is floating-point and can therefore hold NaN and infinity."""
    return isinstance(data_type, DoubleType | FloatType)


def is_finite(number: Column) -> Column:
    """Return whether the number is finite: not null, infinite or NaN (which Spark orders above infinity)."""
    return number.isNotNull() & (F.abs(number.cast("double")) < math.inf)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number.cast("double")) < math.inf, number)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing spaces (U+0020 only), returning null if the result is empty."""
    return null_if_empty(F.trim(text))


def tidy_cell(cell: Column, data_type: DataType) -> Column:
    """Trim strings and normalize missing values (blank strings, NaN and infinity) to null."""
    if is_text(data_type):
        return trim_to_null(cell)
    return finite_or_null(cell) if is_floating(data_type) else cell


def as_double(cell: Column, data_type: DataType) -> Column:
    """Convert a value to a finite double, or null. Dates become epoch days and timestamps become epoch seconds."""
    if is_text(data_type):
        return parse_number(trim_to_null(cell))
    if isinstance(data_type, DateType):
        cell = F.unix_date(cell)
    elif isinstance(data_type, TimestampNTZType):
        cell = F.timestamp_diff(
            "SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), cell
        )
    return (finite_or_null(cell) if is_floating(data_type) else cell).cast("double")


def row_digest(schema: StructType) -> Column:
    """Compute a SHA-256 digest of all values in a row. Equal rows have equal digests."""
    # Adding zero normalizes -0.0 to 0.0; the two compare equal but serialize differently.
    values = (
        (column(f.name) + 0.0 if is_floating(f.dataType) else column(f.name)).alias(
            f.name
        )
        for f in schema
    )
    return F.unhex(F.sha2(F.to_json(F.struct(*values), LOSSLESS_JSON_OPTIONS), 256))


def _cast_if_matches(text: Column, pattern: str, sql_type: str) -> Column:
    return F.when(text.rlike(pattern), text.try_cast(sql_type))


def parse_integer(text: Column) -> Column:
    """Parse an integer from an optional sign and one to nine ASCII digits."""
    return _cast_if_matches(text, INTEGER_PATTERN, "int")


def parse_long(text: Column) -> Column:
    """Parse a 64-bit integer from an optional sign and ASCII digits."""
    return _cast_if_matches(text, LONG_PATTERN, "bigint")


def parse_number(text: Column) -> Column:
    """Parse a finite double with an optional sign, decimal point and exponent."""
    return F.when(text.rlike(NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false``, ignoring case."""
    return _cast_if_matches(text, BOOLEAN_PATTERN, "boolean")


def parse_date(text: Column) -> Column:
    """Parse a valid date in the exact format ``yyyy-MM-dd``."""
    return _cast_if_matches(text, rf"\A{_DATE_PATTERN}\z", "date")


def parse_timestamp(text: Column) -> Column:
    """Parse a valid ISO 8601 timestamp without a time zone."""
    return _cast_if_matches(
        text, rf"\A{_DATE_PATTERN}[T ]{_TIME_PATTERN}(?:\.[0-9]+)?\z", "timestamp_ntz"
    )


def parse_playbook_time(text: Column) -> Column:
    """Parse a valid playbook timestamp: ``yyyy-MM-dd HH:mm:ss:SSS``, with a colon before the milliseconds."""
    normalized = F.overlay(text, F.lit("."), len("yyyy-MM-dd HH:mm:ss:"))
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}:[0-9]{{3}}\z"),
        normalized.try_cast("timestamp_ntz"),
    )


_PARSERS = {
    "string": lambda text: text,
    "int": parse_integer,
    "bigint": parse_long,
    "double": parse_number,
    "boolean": parse_boolean,
    "date": parse_date,
    "timestamp_ntz": parse_timestamp,
}
TEXT_TYPES = tuple(_PARSERS)


def parse_as(text: Column, sql_type: str) -> Column:
    """Parse a string column as the given SQL type."""
    if sql_type not in _PARSERS:
        raise ValueError(
            f"cannot read text as {sql_type}; known types: {', '.join(_PARSERS)}"
        )
    return _PARSERS[sql_type](text)
