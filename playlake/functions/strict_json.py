"""Column expressions for strict (RFC 8259) JSON parsing without type coercion.

Objects are represented as ``map<string, variant>``. The ``as_*`` functions take a member value and return
null unless it has the expected JSON type, so a type mismatch in one member does not affect the others.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlake.functions.arrays import bind
from playlake.functions.cells import finite_or_null

_INTEGER = r"-?(?:0|[1-9][0-9]*+)"
_NUMBER = rf"{_INTEGER}(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"


def parse_object(text: Column) -> Column:
    """Parse ``text`` into a map of members. Return null unless it is exactly one JSON object.

    With the session's ``REQUIRED_SETTINGS``, duplicate keys keep their last value. Spark's parser ignores anything
    after the first value, so the text is parsed as the array ``[text, sentinel]``: the sentinel is the second element
    only if there is no trailing content. The sentinel is a hash of the text itself, so the text cannot
    contain it.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )

    def extract_members(parsed: Column) -> Column:
        sentinel_matches = F.try_variant_get(parsed, "$[1]", "bigint") == sentinel
        return F.when(
            sentinel_matches, F.try_variant_get(parsed, "$[0]", "map<string,variant>")
        )

    return bind(wrapped, extract_members)


def quote_numbers(text: Column, only_integers: bool = False) -> Column:
    """Quote the numeric literals in a JSON string to preserve their original text. Malformed JSON stays malformed.

    Parsing would otherwise lose whether a number had a fractional part, as well as any digits beyond the 38th.
    """
    number_pattern = rf"{_INTEGER if only_integers else _NUMBER}(?=\s*+[,\]}}])"
    skip_pattern = (
        rf'(?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|(?!{number_pattern})[0-9.eE+-]++)*+'
    )
    return F.regexp_replace(text, rf"\G({skip_pattern})({number_pattern})", '$1"$2"')


def rename_keys(
    members: Column, text: Column, rename: Callable[[Column], Column] = F.lower
) -> Column:
    """Apply ``rename`` to the keys of ``members``. If keys collide, keep the value that appears last in ``text``."""
    new_keys = F.array_distinct(
        F.transform(F.map_keys(members), lambda key: rename(key))
    )

    def get_last_value(new_key: Column) -> Column:
        original_keys = F.filter(
            F.json_object_keys(text), lambda key: rename(key) == new_key
        )
        return F.try_element_at(members, F.try_element_at(original_keys, F.lit(-1)))

    values = F.when(
        F.size(new_keys) == F.size(members), F.map_values(members)
    ).otherwise(F.transform(new_keys, get_last_value))
    return F.map_from_arrays(new_keys, values)


def get_member(members: Column, key: str) -> Column:
    """Return the value for ``key``, or null if the key is missing."""
    return F.try_element_at(members, F.lit(key))


def as_string(value: Column) -> Column:
    """Extract a JSON string with its escape sequences decoded."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_boolean(value: Column) -> Column:
    """Extract a JSON boolean."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def as_integer(value: Column) -> Column:
    """Extract a 32-bit integer from a JSON number with no fraction or exponent."""
    return as_long(value).try_cast("int")


def as_long(value: Column) -> Column:
    """Extract a 64-bit integer from a JSON number with no fraction or exponent."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_number(value: Column) -> Column:
    """Extract any finite JSON number as a double."""
    type_name = F.substring_index(F.schema_of_variant(value), "(", 1)
    return F.when(
        type_name.isin("BIGINT", "DECIMAL", "DOUBLE"),
        finite_or_null(value.try_cast("double")),
    )


def as_array(value: Column) -> Column:
    """Extract the elements of a JSON array."""
    return value.try_cast("array<variant>")


def as_object(value: Column) -> Column:
    """Extract the members of a nested JSON object."""
    return value.try_cast("map<string,variant>")


def is_nested(value: Column) -> Column:
    """Return whether a value is a JSON object or array."""
    return F.substring_index(F.schema_of_variant(value), "<", 1).isin("OBJECT", "ARRAY")
