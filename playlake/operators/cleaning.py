"""Deduplicate a dataset and handle missing values while limiting the fraction of rows dropped.

Given ``max_shrink``, cleaning has three steps:

1. Normalize values: trim spaces and convert empty strings, NaN and infinities to null.
2. Drop exact duplicates, unless that alone would exceed the limit. The result is the *base* dataset.
3. Drop base rows that contain a null. While that would exceed the limit, impute one more column first,
   in order of descending null count and then name. Floating-point columns are filled with their mean
   and all others with their mode (the smallest value on ties).

Choosing the columns to fill takes two aggregations, regardless of the number of columns. The first
counts nulls to determine the fill order. The second counts rows by their last null column in that
order, because a row is retained if and only if all columns up to and including that one are filled.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.cells import all_of, column, is_floating
from playlake.operators.lookup import ScalarLookup, Lookup, build_lookup
from playlake.operators.rows import normalize_values, union_by_name, drop_null_rows
from playlake.operators.schemas import apply_schema
from playlake.session import materialize, get_shuffle_partitions

# Count columns: the total and distinct number of input rows that an aggregated row represents.
_ROWS = "_rows"
_DISTINCT = "_distinct"
_DUPLICATES_KEPT = "_repeats_kept"
# Maximum number of copies that one task explodes from a single aggregated row.
_MAX_COPIES_PER_ROW = 100_000


class ShrinkLimitError(ValueError):
    """Raised when the shrink limit cannot be met because a column that must be filled is entirely null."""


class GroupedCleaningResult(NamedTuple):
    """Cleaned rows across groups, and the groups that produced no rows because they could not meet their limit."""

    rows: DataFrame
    failures: DataFrame


class _CleaningResult(NamedTuple):
    """Retained base rows before (``survivors``) and after (``rows``) imputation."""

    survivors: DataFrame
    rows: DataFrame
    filled_columns: Sequence[str] = ()
    repeats_dropped: int | None = None


def clean(
    df: DataFrame,
    max_shrink: float | None = None,
    json_schema: str | Mapping | None = None,
) -> DataFrame:
    """Clean a single dataset. Without ``max_shrink`` nothing is imputed; 0 means that no row may be dropped."""
    return _clean(_cast_and_normalize(df, json_schema), max_shrink).rows


def clean_and_report(
    df: DataFrame,
    max_shrink: float | None = None,
    json_schema: str | Mapping | None = None,
) -> tuple[DataFrame, dict]:
    """Clean as in :func:`clean` and report ``rows_in``, ``repeats_dropped`` and per-column null counts (``gaps``).

    Without ``max_shrink``, rows with nulls are dropped before deduplication, so ``repeats_dropped`` is ``None``.
    """

    def count_nulls(
        table: DataFrame, columns: Sequence[str], weight: Column
    ) -> dict[str, int]:
        sums = table.agg(
            _sum_or_zero(weight),
            *(_sum_or_zero(weight, column(name).isNull()) for name in columns),
        ).first()
        return dict(zip([_ROWS, *columns], sums, strict=True))

    converted = _cast_and_normalize(df, json_schema)
    result = _clean(converted, max_shrink)
    before = count_nulls(normalize_values(df), df.columns, F.lit(1))
    after = count_nulls(converted, df.columns, F.lit(1)) if json_schema else before
    filled = (
        count_nulls(result.survivors, result.filled_columns, F.col(_ROWS))
        if result.filled_columns
        else {}
    )
    null_stats = [
        (name, before[name], after[name] - before[name], filled.get(name, 0))
        for name in df.columns
    ]
    return result.rows, {
        "rows_in": before[_ROWS],
        "repeats_dropped": result.repeats_dropped,
        "gaps": null_stats,
    }


def _cast_and_normalize(df: DataFrame, json_schema: str | Mapping | None) -> DataFrame:
    return normalize_values(apply_schema(df, json_schema) if json_schema else df)


def _clean(df: DataFrame, max_shrink: float | None) -> _CleaningResult:
    if max_shrink is None:
        counts = _count_duplicates(drop_null_rows(df))
        return _CleaningResult(counts, counts.drop(_ROWS, _DISTINCT))
    limit = _validate_shrink_limit(max_shrink)
    counts = materialize(_count_duplicates(df))
    plan = _plan(counts, df.columns, [], limit).first()["_plan"]
    if plan.filled_columns and plan.empty_columns:
        empty_columns = ", ".join(plan.empty_columns)
        raise ShrinkLimitError(
            f"cannot keep within max-shrink {max_shrink}: no value to fill {empty_columns} with"
        )
    base = df if plan.repeats_kept else counts
    weight = _weight(F.lit(plan.repeats_kept))
    if plan.filled_columns:
        fill_values = ScalarLookup(
            _compute_fill_values(counts, plan.filled_columns, [], [weight])
        )
        fill_exprs = {
            name: F.coalesce(column(name), F.col("_fills")[name][0])
            for name in plan.filled_columns
        }
        base = fill_values.join(base).withColumns(fill_exprs)
    is_retained = all_of(
        column(name).isNotNull()
        for name in df.columns
        if name not in plan.filled_columns
    )
    retained = counts.filter(is_retained).withColumn(_ROWS, weight)
    cleaned = drop_null_rows(base.select(*map(column, df.columns)))
    return _CleaningResult(retained, cleaned, plan.filled_columns, plan.repeats_dropped)


def clean_by_group(
    df: DataFrame, keys: Sequence[str], max_shrink: float | Column
) -> GroupedCleaningResult:
    """Clean each group of ``keys`` independently, with its own plan and fill values.

    ``max_shrink`` may be an expression over the keys. Rows with a null key are dropped. No group is collected
    into a single task: plans are computed from aggregates and attached to the rows with one skew-safe join.
    """
    limit = (
        max_shrink
        if isinstance(max_shrink, Column)
        else _validate_shrink_limit(max_shrink)
    )
    value_columns = [name for name in df.columns if name not in keys]
    counts = materialize(
        _count_duplicates(
            normalize_values(df).filter(all_of(column(key).isNotNull() for key in keys))
        )
    )
    plans = materialize(
        _plan(
            materialize(_count_null_patterns(counts, value_columns, keys)),
            value_columns,
            keys,
            limit,
        )
    )
    failures = plans.filter(
        (F.size("_plan.filled_columns") > 0) & (F.size("_plan.empty_columns") > 0)
    )

    # Safe to collect: at most one row per column.
    fill_columns = sorted(
        name
        for (name,) in plans.select(F.explode("_plan.filled_columns"))
        .distinct()
        .collect()
    )
    joined = Lookup(
        _select_fill_values_by_group(plans, counts, fill_columns, keys), keys
    ).join(_split_large_counts(counts))
    base = joined.withColumns(
        {name: F.coalesce(column(name), F.col("_fills")[name]) for name in fill_columns}
    )
    copies = F.explode(
        F.array_repeat(F.lit(True), _weight(F.col(_DUPLICATES_KEPT)).cast("int"))
    )
    return GroupedCleaningResult(
        drop_null_rows(
            base.withColumn("_copy", copies).select(*map(column, df.columns))
        ),
        failures.select(*map(column, keys), "_plan.rows_in", "_plan.empty_columns"),
    )


def preview_shrink_limits(df: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Preview the filled columns and retained row count for each shrink limit, scanning the input once."""
    patterns = _materialize_null_patterns(df).withColumn(
        "_percent", F.explode(F.lit(list(percents)))
    )
    return _plan(patterns, df.columns, ["_percent"], F.col("_percent") / 100).select(
        F.col("_percent").alias("limit_pct"),
        "_plan.repeats_kept",
        "_plan.filled_columns",
        "_plan.rows_in",
        "_plan.rows_out",
    )


def build_cleaning_report(df: DataFrame, max_shrink: float | None = None) -> DataFrame:
    """Report the effect of :func:`clean` per column: row counts before and after, nulls found and values filled."""
    columns = df.columns
    patterns = _materialize_null_patterns(df)
    plan = ScalarLookup(
        _plan(
            patterns,
            columns,
            [],
            _validate_shrink_limit(1 if max_shrink is None else max_shrink),
        )
    )
    is_filled = {
        name: F.array_contains("_plan.filled_columns", name) for name in columns
    }
    is_retained = all_of(column(name).isNotNull() | is_filled[name] for name in columns)
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            _sum_or_zero(F.col(_ROWS), column(name).isNull()).alias("nulls_before"),
            _sum_or_zero(
                _weight(F.col("_plan.repeats_kept")),
                column(name).isNull() & is_retained,
            ).alias("cells_filled"),
        )
        for name in columns
    )
    counts = (
        plan.join(patterns)
        .agg(F.array(*column_stats).alias("columns"))
        .select(F.inline("columns"))
    )
    return plan.join(counts).select(
        "column_name",
        F.col("_plan.rows_in").alias("rows_before"),
        "_plan.repeats_dropped",
        F.col("_plan.rows_out").alias("rows_after"),
        "nulls_before",
        F.array_contains("_plan.filled_columns", F.col("column_name")).alias("filled"),
        "cells_filled",
    )


def summarize_null_patterns(df: DataFrame) -> DataFrame:
    """Count the total and distinct rows for each combination of null columns."""
    patterns = _materialize_null_patterns(df)
    total = patterns.agg(F.sum(_ROWS)).first()[0] or 1
    return patterns.select(
        F.concat_ws(
            ",", *(F.when(column(name).isNull(), name) for name in sorted(df.columns))
        ).alias("null_columns"),
        F.col(_ROWS).alias("row_count"),
        F.col(_DISTINCT).alias("distinct_rows"),
        (F.col(_ROWS) / total).alias("row_share"),
    )


def rows_needed(rows_in: Column, max_shrink: Column) -> Column:
    """Return the minimum row count that satisfies the shrink limit.

    Uses decimal arithmetic so that dropping exactly the limit is allowed.
    """
    return rows_in - F.floor(rows_in * max_shrink.cast("decimal(16,15)")).cast("bigint")


def _validate_shrink_limit(max_shrink: float) -> Column:
    if not 0 <= max_shrink <= 1:
        raise ValueError(f"max-shrink must lie between 0 and 1, not {max_shrink}")
    return F.lit(float(max_shrink))


def _count_duplicates(df: DataFrame) -> DataFrame:
    return df.groupBy(*map(column, df.columns)).agg(
        F.count("*").alias(_ROWS), F.lit(1).alias(_DISTINCT)
    )


def _count_null_patterns(
    counts: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Aggregate row counts by group and null pattern. Each of ``columns`` becomes true if present, otherwise null."""
    presence_flags = (
        F.when(column(name).isNotNull(), True).alias(name) for name in columns
    )
    patterns = counts.groupBy(*map(column, keys), *presence_flags)
    return patterns.agg(F.sum(_ROWS).alias(_ROWS), F.count("*").alias(_DISTINCT))


def _materialize_null_patterns(df: DataFrame) -> DataFrame:
    return materialize(
        _count_null_patterns(_count_duplicates(normalize_values(df)), df.columns, [])
    )


def _split_large_counts(counts: DataFrame) -> DataFrame:
    """Split rows with large duplicate counts into chunks, so that exploding them does not overload a task."""
    is_large = F.col(_ROWS) > _MAX_COPIES_PER_ROW
    start = F.col("_start")
    starts = F.explode(
        F.sequence(F.lit(0), F.col(_ROWS) - 1, F.lit(_MAX_COPIES_PER_ROW))
    )
    chunks = (
        counts.filter(is_large)
        .withColumn("_start", starts)
        .repartition(get_shuffle_partitions(counts.sparkSession))
    )
    sizes = {
        _ROWS: F.least(F.col(_ROWS) - start, F.lit(_MAX_COPIES_PER_ROW)),
        _DISTINCT: (start == 0).cast("int"),
    }
    return counts.filter(~is_large).unionByName(
        chunks.withColumns(sizes).drop("_start")
    )


def _sum_or_zero(value: Column, condition: Column | None = None) -> Column:
    return F.coalesce(
        F.sum(value if condition is None else F.when(condition, value)), F.lit(0)
    )


def _weight(keep_duplicates: Column) -> Column:
    """Return the number of base rows that an aggregated row represents."""
    return F.when(keep_duplicates, F.col(_ROWS)).otherwise(F.col(_DISTINCT))


def _compute_fill_order(
    counts: DataFrame, columns: Sequence[str], keys: Sequence[str], limit: Column
) -> DataFrame:
    """Build an ``_order`` struct per group with its row counts, whether to keep duplicates, and the fill order."""
    null_counts = (
        F.struct(
            F.lit(name).alias("name"),
            _sum_or_zero(F.col(_ROWS), column(name).isNull()).alias("in_all"),
            _sum_or_zero(F.col(_DISTINCT), column(name).isNull()).alias("in_distinct"),
        )
        for name in columns
    )
    totals = counts.groupBy(*map(column, keys)).agg(
        _sum_or_zero(F.col(_ROWS)).alias(_ROWS),
        _sum_or_zero(F.col(_DISTINCT)).alias(_DISTINCT),
        F.array(*null_counts).alias("_nulls"),
    )
    min_rows = rows_needed(F.col(_ROWS), limit)
    keep_duplicates = F.col(_DISTINCT) < min_rows

    def sort_key(stats: Column) -> Column:
        base_null_count = F.when(keep_duplicates, stats["in_all"]).otherwise(
            stats["in_distinct"]
        )
        return F.struct(
            (-base_null_count).alias("fewer_gaps"), stats["name"].alias("name")
        )

    sorted_columns = F.sort_array(F.transform("_nulls", sort_key))["name"]
    fill_order = F.struct(
        F.col(_ROWS).alias("rows_in"),
        min_rows.alias("rows_needed"),
        keep_duplicates.alias("repeats_kept"),
        F.when(keep_duplicates, 0)
        .otherwise(F.col(_ROWS) - F.col(_DISTINCT))
        .alias("repeats_dropped"),
        sorted_columns.alias("columns"),
        F.transform(
            "_nulls", lambda stats: F.array_position(sorted_columns, stats["name"])
        ).alias("places"),
        F.filter("_nulls", lambda stats: stats["in_all"] == F.col(_ROWS))["name"].alias(
            "empty_columns"
        ),
    )
    return totals.select(*map(column, keys), fill_order.alias("_order"))


def _plan(
    counts: DataFrame, columns: Sequence[str], keys: Sequence[str], limit: Column
) -> DataFrame:
    """Build a ``_plan`` struct per group with the columns to fill and the resulting row count."""
    fill_order = build_lookup(_compute_fill_order(counts, columns, keys, limit), keys)
    null_ranks = (
        F.when(column(name).isNull(), F.col("_order.places")[index])
        for index, name in enumerate(columns)
    )
    ranked = fill_order.join(counts).select(
        *map(column, keys),
        F.greatest(F.lit(0), *null_ranks).alias("_last_gap"),
        _weight(F.col("_order.repeats_kept")).alias("_weight"),
    )
    retained_counts = (
        _sum_or_zero(F.col("_weight"), F.col("_last_gap") <= n_filled)
        for n_filled in range(len(columns) + 1)
    )
    retention = ranked.groupBy(*map(column, keys)).agg(
        F.array(*retained_counts).alias("_kept")
    )
    n_filled = F.size(
        F.filter("_kept", lambda row_count: row_count < F.col("_order.rows_needed"))
    )
    plan = F.struct(
        "_order.rows_in",
        "_order.repeats_kept",
        "_order.repeats_dropped",
        "_order.empty_columns",
        F.slice("_order.columns", 1, n_filled).alias("filled_columns"),
        F.get("_kept", n_filled).alias("rows_out"),
    )
    return fill_order.join(retention).select(*map(column, keys), plan.alias("_plan"))


def _compute_fill_values(
    counts: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    weights: Sequence[Column],
) -> DataFrame:
    """Build a ``_fills`` struct per group with each column's mean or mode under each of ``weights``."""
    group_keys = [column(key) for key in keys]
    float_columns = [
        name for name in columns if is_floating(counts.schema[name].dataType)
    ]

    def compute_means(name: str) -> Column:
        value = column(name)
        means = (
            F.sum(value * weight) / F.sum(F.when(value.isNotNull(), weight))
            for weight in weights
        )
        return F.array(
            *(mean.cast(counts.schema[name].dataType) for mean in means)
        ).alias(name)

    def compute_modes(name: str) -> DataFrame:
        value = column(name)
        by_value = counts.filter(value.isNotNull()).groupBy(*group_keys, value)
        value_counts = by_value.agg(F.array(*map(F.sum, weights)).alias(_ROWS))
        modes = (
            F.min_by(value, F.struct(-F.col(_ROWS)[index], value))
            for index in range(len(weights))
        )
        return value_counts.groupBy(*group_keys).agg(F.array(*modes).alias(name))

    aggregates = [compute_modes(name) for name in columns if name not in float_columns]
    if float_columns:
        aggregates.append(
            counts.groupBy(*group_keys).agg(*map(compute_means, float_columns))
        )
    fill_values = F.struct(*(F.max(column(name)).alias(name) for name in columns))
    return (
        union_by_name(aggregates).groupBy(*group_keys).agg(fill_values.alias("_fills"))
    )


def _select_fill_values_by_group(
    plans: DataFrame, counts: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Return each group's keep-duplicates flag and the ``_fills`` values for the ``columns`` its plan fills.

    Fill values are computed both with and without duplicates, which is cheaper than joining the rows to their plan.
    """
    flagged_plans = plans.withColumn(_DUPLICATES_KEPT, F.col("_plan.repeats_kept"))
    if not columns:
        return flagged_plans.drop("_plan")
    fill_values = _compute_fill_values(
        counts, columns, keys, [F.col(_DISTINCT), F.col(_ROWS)]
    )
    selected = {
        name: F.get(F.col("_fills")[name], F.col(_DUPLICATES_KEPT).cast("int"))
        for name in columns
    }
    fields = (
        F.when(F.array_contains("_plan.filled_columns", name), selected[name]).alias(
            name
        )
        for name in columns
    )
    joined = flagged_plans.join(fill_values, list(keys), "left")
    return joined.select(
        *map(column, keys), _DUPLICATES_KEPT, F.struct(*fields).alias("_fills")
    )
