"""Common DataFrame transformations used by most jobs."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from playlake.functions.cells import all_of, column, is_finite, tidy_cell
from playlake.session import materialize


def normalize_values(df: DataFrame) -> DataFrame:
    """Trim spaces from strings, and replace empty strings, NaN and infinities with null."""
    return df.select(
        *(
            tidy_cell(column(field.name), field.dataType).alias(field.name)
            for field in df.schema
        )
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns of the DDL ``schema`` in order, filling missing columns with null."""
    fields = StructType.fromDDL(schema)
    exprs = (
        column(field.name) if field.name in df.columns else F.lit(None)
        for field in fields
    )
    return df.select(
        *(
            expr.cast(f.dataType).alias(f.name)
            for expr, f in zip(exprs, fields, strict=True)
        )
    )


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Drop rows that have a null in any column."""
    return df.filter(all_of(column(name).isNotNull() for name in df.columns))


def filter_finite(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Keep rows where all the given numeric columns are non-null and finite."""
    return df.filter(all_of(is_finite(column(name)) for name in column_names))


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Lowercase the column names, raising ValueError if any collide."""
    names = [name.lower() for name in df.columns]
    collisions = sorted(name for name, count in Counter(names).items() if count > 1)
    if collisions:
        raise ValueError(f"column names differ only in case: {', '.join(collisions)}")
    return df.toDF(*names)


def resolve_column_name(df: DataFrame, name: str) -> str:
    """Resolve a column name case-insensitively, preferring an exact match."""
    if name in df.columns:
        return name
    for candidate in df.columns:
        if candidate.lower() == name.lower():
            return candidate
    raise ValueError(f"no column {name!r}; the data set has {', '.join(df.columns)}")


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with a column of ``df``."""
    existing_names = {column_name.lower() for column_name in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order``; ``aggregates`` add columns or replace existing ones.

    Map-side partial aggregation keeps hot keys from skewing the shuffle.
    """
    value_columns = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    latest_row = F.max_by(F.struct(*value_columns), F.struct(*order)).alias("_winner")
    grouped_df = df.groupBy(*keys).agg(
        latest_row, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return grouped_df.select(*keys, "_winner.*", *aggregates)


def unpivot(
    df: DataFrame, exprs: Mapping[str, Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``exprs`` into (``keep``..., ``column_name``, ``value``) rows, dropping null values."""
    entries = (
        F.struct(F.lit(name).alias("column_name"), expr.alias("value"))
        for name, expr in exprs.items()
    )
    return df.select(*map(column, keep), F.inline(F.array(*entries))).filter(
        F.col("value").isNotNull()
    )


def collect_distinct_strings(
    df: DataFrame, exprs: Mapping[str, Column], limit: int
) -> dict[str, list[str]] | None:
    """Collect each expression's distinct non-null values as sorted strings, or None if the total exceeds ``limit``."""
    unpivoted_df = unpivot(
        df, {name: expr.cast("string") for name, expr in exprs.items()}
    )
    distinct_rows = unpivoted_df.distinct().take(limit + 1)
    if len(distinct_rows) > limit:
        return None
    values_by_name = {name: [] for name in exprs}
    for name, value in sorted(distinct_rows):
        values_by_name[name].append(value)
    return values_by_name


def collect_distinct_values(df: DataFrame, name: str, limit: int) -> list[str] | None:
    """Collect a column's distinct non-null values as strings in value order, or None if the count exceeds ``limit``."""
    values = collect_distinct_strings(df, {name: column(name)}, limit)
    if values is None:
        return None
    return (
        sorted(values[name], key=float)
        if isinstance(df.schema[name].dataType, NumericType)
        else values[name]
    )


def index_distinct_values(df: DataFrame, name: str, index_column: str) -> DataFrame:
    """Return a column's distinct non-null values with their zero-based sort position in ``index_column``.

    A global window would move all values to a single partition. Instead, values are indexed within
    range partitions, and each partition is offset by the total size of the preceding ones.
    """
    distinct_df = df.select(column(name)).filter(column(name).isNotNull()).distinct()
    partitioned_df = materialize(
        distinct_df.repartitionByRange(column(name)).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    sizes = dict(partitioned_df.groupBy("_range").count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
        )
    )
    local_index = (
        F.row_number().over(Window.partitionBy("_range").orderBy(column(name))) - 1
    )
    return partitioned_df.select(
        column(name),
        (F.lit(offsets).cast("array<bigint>")[F.col("_range")] + local_index).alias(
            index_column
        ),
    )
