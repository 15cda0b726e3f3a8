"""Array expressions that operate within a single row."""

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row even if ``func`` uses it inside a lambda."""
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)


def index_of(values: Column, value: Column) -> Column:
    """Return the zero-based index of the first occurrence of ``value``, or null if it is null or not found."""
    return (F.nullif(F.array_position(values, value), F.lit(0)) - 1).cast("int")


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal of any size. Passing it as JSON avoids one JVM call per value."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def index_in_literals(values: Sequence[str], text: Column) -> Column:
    """Return the zero-based index of ``text`` in ``values``, or null if it is not found."""
    return index_of(string_array_literal(values), text)


def labels_where(conditions: dict[str, Column]) -> Column:
    """Return an array of the labels whose condition is true."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in conditions.items()))
    )


def ancestor_paths(parents: Column) -> Column:
    """Return each node's path from the root, given ``parents`` as zero-based parent indices (null for roots).

    Uses pointer jumping: each iteration prepends the path of the first node's parent, doubling the path length, so
    any depth takes a logarithmic number of iterations. A final path whose first node has a parent indicates a cycle.
    """

    def build_paths(parent_indices: Column) -> Column:
        def double_paths(paths: Column, _: Column) -> Column:
            def prepend_ancestors(path: Column) -> Column:
                return F.coalesce(
                    F.concat(F.get(paths, F.get(parent_indices, path[0])), path), path
                )

            return F.transform(paths, prepend_ancestors)

        iterations = F.sequence(
            F.lit(1), F.ceil(F.log2(F.greatest(F.size(parent_indices), F.lit(2))))
        )
        return F.aggregate(
            iterations,
            F.transform(parent_indices, lambda _, index: F.array(index)),
            double_paths,
        )

    return bind(parents, build_paths)
