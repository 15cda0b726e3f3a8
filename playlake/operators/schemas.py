"""Apply a JSON schema to a DataFrame: convert valid values and count violations.

The schema is a JSON document: either a JSON Schema object with ``properties``, or the short form
``{"column": "type"}``. Types are string, integer, number, boolean, date (also written as a string of
format date), object and array; ``minimum`` and ``maximum`` bound numbers. Columns are validated by their
string representation. An object column contains JSON strings, whose fields are validated by JSON type.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions import cells, strict_json
from playlake.functions.arrays import bind
from playlake.functions.cells import all_of, column
from playlake.operators.rows import resolve_column_name, unpivot

_TEXT_PARSERS = {
    "string": lambda text: text,
    "integer": cells.parse_integer,
    "number": cells.parse_number,
    "boolean": cells.parse_boolean,
    "date": cells.parse_date,
}
_JSON_PARSERS = {
    "string": strict_json.as_string,
    "integer": strict_json.as_integer,
    "number": strict_json.as_number,
    "boolean": strict_json.as_boolean,
    "date": lambda value: cells.parse_date(strict_json.as_string(value)),
}


@dataclass(frozen=True)
class Rule:
    """Type and range constraints for a column or nested field."""

    kind: str
    minimum: float | None = None
    maximum: float | None = None
    properties: Mapping[str, "Rule"] = field(default_factory=dict)
    items: "Rule | None" = None

    @classmethod
    def of(cls, node: str | Mapping) -> "Rule":
        """Build a rule from a node of a schema document."""
        if isinstance(node, str):
            node = {"type": node}
        kind = "date" if node.get("format") == "date" else node.get("type")
        if kind == "object" and node.get("properties"):
            return cls(
                kind,
                properties={
                    name: cls.of(child) for name, child in node["properties"].items()
                },
            )
        if kind == "array" and node.get("items"):
            return cls(kind, items=cls.of(node["items"]))
        if not isinstance(kind, str) or kind not in _TEXT_PARSERS:
            raise ValueError(f"unsupported schema node: {json.dumps(node)}")
        return cls(kind, node.get("minimum"), node.get("maximum"))

    def in_range(self, value: Column) -> Column:
        """Check whether a parsed value is within the inclusive bounds."""
        min_checks = [] if self.minimum is None else [value >= self.minimum]
        max_checks = [] if self.maximum is None else [value <= self.maximum]
        return all_of(min_checks + max_checks)

    def from_text(self, text: Column) -> Column:
        """Parse a string value, returning null if it violates the rule."""
        return self._bounded(_TEXT_PARSERS[self.kind](text))

    def from_members(self, members: Column) -> Column:
        """Build a struct from a JSON object's declared properties, validating each independently."""
        fields = (
            rule.from_json(strict_json.get_member(members, key)).alias(key)
            for key, rule in self.properties.items()
        )
        return F.when(members.isNotNull(), F.struct(*fields))

    def from_json(self, value: Column) -> Column:
        """Parse a JSON value, returning null if it is invalid. One invalid element makes the whole array null."""
        if self.kind == "object":
            return bind(strict_json.as_object(value), self.from_members)
        if self.kind == "array":
            elements = F.transform(
                strict_json.as_array(value),
                lambda element: self.items.from_json(element),
            )
            return bind(
                elements, lambda parsed: F.when(F.forall(parsed, F.isnotnull), parsed)
            )
        return self._bounded(_JSON_PARSERS[self.kind](value))

    def _bounded(self, value: Column) -> Column:
        return F.when(self.in_range(value), value)


def parse_column_rules(df: DataFrame, json_schema: str | Mapping) -> dict[str, Rule]:
    """Parse a schema into per-column rules. Declared columns must exist and are matched case-insensitively."""
    schema = json.loads(json_schema) if isinstance(json_schema, str) else json_schema
    properties = (
        schema["properties"]
        if isinstance(schema.get("properties"), Mapping)
        else schema
    )
    rules = {
        resolve_column_name(df, name): Rule.of(node)
        for name, node in properties.items()
    }
    if any(rule.kind == "array" for rule in rules.values()):
        raise ValueError("an array can only be a member of an object column")
    return rules


def _as_trimmed_string(name: str) -> Column:
    return cells.trim_to_null(column(name).cast("string"))


def apply_schema(df: DataFrame, json_schema: str | Mapping) -> DataFrame:
    """Convert columns to their declared types. Invalid values become null and never fail the job."""
    rules = parse_column_rules(df, json_schema)
    object_columns = [name for name, rule in rules.items() if rule.kind == "object"]
    parsed_df = df.withColumns(
        {
            name: strict_json.parse_object(_as_trimmed_string(name))
            for name in object_columns
        }
    )
    return parsed_df.withColumns(
        {
            name: (
                rule.from_members(column(name))
                if name in object_columns
                else rule.from_text(_as_trimmed_string(name))
            )
            for name, rule in rules.items()
        }
    )


def count_schema_violations(df: DataFrame, json_schema: str | Mapping) -> DataFrame:
    """Count each declared column's values by validation outcome, with the minimum string value as an example.

    The outcome is the first match among missing, wrong_type, out_of_range and valid.
    """

    def validate_column(name: str, rule: Rule) -> Column:
        text = _as_trimmed_string(name)
        is_object = rule.kind == "object"
        value = (
            strict_json.parse_object(text)
            if is_object
            else _TEXT_PARSERS[rule.kind](text)
        )
        outcome = (
            F.when(text.isNull(), "missing")
            .when(value.isNull(), "wrong_type")
            .when(~rule.in_range(value), "out_of_range")
            .otherwise("valid")
        )
        return F.struct(outcome.alias("outcome"), text.alias("text"))

    outcomes_df = unpivot(
        df,
        {
            name: validate_column(name, rule)
            for name, rule in parse_column_rules(df, json_schema).items()
        },
    )
    return outcomes_df.groupBy("column_name", "value.outcome").agg(
        F.count("*").alias("cell_count"), F.min("value.text").alias("example")
    )
