"""Record parsing and header validation for delimited files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlake.functions.arrays import bind
from playlake.functions.cells import null_if_empty, parse_as

# Schema of headerless text files, in field order.
TEXT_COLUMNS = {"name": "string", "age": "int", "amount": "int"}

# One RFC 4180 field. Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_CSV_LINE = rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z"
# The next record and its LF or CRLF terminator. In CSV, a quoted line break is part of the record.
_RECORD = r"\G(?!\z)((?:[^\r\n]++|\r(?!\n))*+)(?:\r?\n|\z)"
_CSV_RECORD = r'\G(?!\z)((?:"[^"]*+"|[^"\r\n]++|\r(?!\n))*+)(?:\r?\n|\z)'


def has_unclosed_quote(text: Column) -> Column:
    """Return whether a string contains an odd number of double quotes."""
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))) % 2 == 1


def split_records(content: Column, is_csv: Column) -> Column:
    """Split file content into records, stripping any BOM. Return null for CSV whose quoting violates RFC 4180."""
    text = F.regexp_replace(content, "\\A\ufeff", "")

    def null_if_malformed(records: Column) -> Column:
        all_valid = F.forall(
            records, lambda record: ~record.contains('"') | record.rlike(_CSV_LINE)
        )
        return F.when(~has_unclosed_quote(content) & all_valid, records)

    csv_records = bind(
        F.regexp_extract_all(text, F.lit(_CSV_RECORD)), null_if_malformed
    )
    return F.when(is_csv, csv_records).otherwise(
        F.regexp_extract_all(text, F.lit(_RECORD))
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Return null if its quoting violates RFC 4180.

    ``from_csv`` is unsuitable because it needs the field count up front and silently repairs malformed quotes.
    """
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_CSV_FIELD})"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_CSV_LINE), F.transform(raw_fields, _unquote)
    )


def parse_delimited_fields(line: Column, extension: Column) -> Column:
    """Split a line from a csv, tsv or txt file into fields. Only CSV supports quoting."""
    return (
        F.when(extension == "csv", parse_csv_fields(line))
        .when(extension == "tsv", F.split(line, "\t"))
        .when(extension == "txt", F.split(line, " "))
    )


def parse_header(line: Column, extension: Column) -> Column:
    """Parse a header line into trimmed, lowercase column names. Return null if its quoting is malformed."""
    return F.transform(
        parse_delimited_fields(line, extension), lambda name: F.lower(F.trim(name))
    )


def header_verdict(line: Column, column_names: Column) -> Column:
    """Validate a header, returning ``ok`` or the first error that prevents the file from loading."""
    return (
        F.when(null_if_empty(line).isNull(), "no_header")
        .when(column_names.isNull(), "bad_quotes")
        .when(F.array_contains(column_names, ""), "empty_name")
        .when(
            F.size(F.array_distinct(column_names)) < F.size(column_names), "name_twice"
        )
        .otherwise("ok")
    )


def parse_text_record(fields: Column) -> dict[str, Column]:
    """Parse the fields of a headerless line into typed columns, plus a ``reason`` that is set for rejected records."""
    columns = enumerate(TEXT_COLUMNS.items())
    parsed = {
        name: parse_as(null_if_empty(F.get(fields, index)), sql_type)
        for index, (name, sql_type) in columns
    }
    return {
        **parsed,
        "reason": F.when(F.size(fields) != len(TEXT_COLUMNS), "field_count"),
    }
