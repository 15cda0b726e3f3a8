"""Bounded-size summaries of a dataset's column distributions. Each requires a full scan."""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.arrays import string_array_literal
from playlake.functions.cells import column, finite_or_null
from playlake.operators.rows import unpivot
from playlake.session import create_local_table

# 2^14 HyperLogLog registers give a standard error of 0.8%, and near-exact counts for small groups.
_SKETCH_BITS = 14


def _cast_to_finite_doubles(cols: Sequence[str]) -> dict[str, Column]:
    return {name: finite_or_null(column(name).cast("double")) for name in cols}


def _cast_to_strings(cols: Sequence[str]) -> dict[str, Column]:
    return {name: column(name).cast("string") for name in cols}


def histograms(
    df: DataFrame, cols: Sequence[str], bins: int = 10, min_range: float = 0.0
) -> DataFrame:
    """Compute an equal-width histogram over each column's range of finite values, including empty bins.

    A column that is constant, or spans less than ``min_range``, gets a single bin.
    """
    numeric_cols = _cast_to_finite_doubles(cols)
    bounds = df.agg(
        *(F.struct(F.min(value), F.max(value)) for value in numeric_cols.values())
    ).first()
    bin_rows, bin_exprs = [], {}
    for (name, value), (low, high) in zip(numeric_cols.items(), bounds, strict=True):
        if low is None:
            bin_exprs[name] = F.lit(None).cast("int")
        elif high == low or high - low < min_range:
            bin_rows.append((name, 0, low, high))
            bin_exprs[name] = F.when(value.isNotNull(), 0)
        else:
            edges = [low + index * (high - low) / bins for index in range(bins + 1)]
            bin_rows += [
                (name, index, edges[index], edges[index + 1]) for index in range(bins)
            ]
            bin_index = ((value - low) / (high - low) * bins).cast("int")
            bin_exprs[name] = F.when(bin_index >= bins, bins - 1).otherwise(bin_index)
    binned = unpivot(df, bin_exprs).withColumnRenamed("value", "bin")
    counts = binned.groupBy("column_name", "bin").agg(F.count("*").alias("row_count"))
    all_bins = create_local_table(
        df.sparkSession,
        bin_rows,
        "column_name string, bin int, low_edge double, high_edge double",
    )
    # The broadcast side has at most one row per bin.
    return all_bins.join(F.broadcast(counts), ["column_name", "bin"], "left").fillna(
        {"row_count": 0}
    )


def top_values(df: DataFrame, cols: Sequence[str], k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent values of each column with exact counts, breaking ties by string value.

    Each task keeps only its local top ``k`` before the final ranking, so no task receives all of a column's values.
    """
    grouped_values = unpivot(df, _cast_to_strings(cols)).groupBy(
        "column_name", F.col("value").alias("value_text")
    )
    counts = grouped_values.agg(F.count("*").alias("row_count"))
    totals = counts.groupBy("column_name").agg(F.sum("row_count").alias("total"))
    window = Window.partitionBy("column_name").orderBy(
        F.desc("row_count"), "value_text"
    )
    top_k = counts.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= k
    )
    # The broadcast side has one row per column.
    return top_k.join(F.broadcast(totals), "column_name").select(
        "column_name",
        "place",
        "value_text",
        "row_count",
        (F.col("row_count") / F.col("total")).alias("row_share"),
    )


def estimate_frequent_values(
    df: DataFrame, cols: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Return every value whose relative frequency in its column is at least ``min_support``, and none below half that.

    A fixed-size frequent-items sketch avoids shuffling all distinct values. It tracks enough
    items to keep the frequency error below a tenth of ``min_support``.
    """
    k = math.ceil(2 / min_support)
    max_items_tracked = math.ceil(40 / min_support)
    sketches = (
        unpivot(df, _cast_to_strings(cols))
        .groupBy("column_name")
        .agg(
            F.expr(f"approx_top_k(value, {k}, {max_items_tracked})").alias(
                "candidates"
            ),
            F.count("*").alias("value_count"),
        )
    )
    candidates = sketches.select(
        "column_name",
        F.inline("candidates").alias("value_text", "estimate"),
        "value_count",
    )
    return candidates.filter(
        F.col("estimate") >= 0.75 * min_support * F.col("value_count")
    )


def estimate_quantiles(
    df: DataFrame,
    group_col: str,
    cols: Sequence[str],
    percents: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate each column's percentiles per non-null group, using mergeable sketches to avoid a sort."""
    groups = unpivot(
        df.filter(column(group_col).isNotNull()),
        _cast_to_finite_doubles(cols),
        keep=[group_col],
    ).groupBy(column(group_col), "column_name")
    quantiles = F.percentile_approx(
        "value", [percent / 100 for percent in percents], math.ceil(1 / rank_error)
    )
    summary = groups.agg(
        F.count("*").alias("value_count"),
        quantiles.alias("quantile"),
        F.lit(list(percents)).alias("pct"),
    )
    exploded = summary.select(
        column(group_col),
        "column_name",
        "value_count",
        F.inline(F.arrays_zip("pct", "quantile")),
    )
    return exploded.select(
        column(group_col), "column_name", "pct", "value_count", "quantile"
    )


def compute_correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations over rows where both values are finite; null if either is constant."""
    pairs = list(combinations(cols, 2))
    pair_structs = (
        F.struct(column(left).alias("x"), column(right).alias("y"))
        for left, right in pairs
    )
    points = df.withColumns(_cast_to_finite_doubles(cols)).select(
        F.posexplode(F.array(*pair_structs)).alias("pair", "point")
    )
    is_complete = F.col("point.x").isNotNull() & F.col("point.y").isNotNull()
    x = F.when(is_complete, F.col("point.x"))
    y = F.when(is_complete, F.col("point.y"))
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
    pair_stats = points.groupBy("pair").agg(
        F.count(x).alias("row_count"), correlation.alias("correlation")
    )
    left, right = (
        F.get(string_array_literal(names), "pair") for names in zip(*pairs, strict=True)
    )
    return pair_stats.select(
        left.alias("column_name"),
        right.alias("other_column"),
        "row_count",
        "correlation",
    )


def estimate_distinct_counts(
    df: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    """Return a column's exact non-null ``value_count`` and its HyperLogLog distinct count estimate per group."""
    hashed = df.filter(column(value_col).isNotNull()).select(
        column(group_col), F.xxhash64(column(value_col)).alias("_hash")
    )
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("_hash", _SKETCH_BITS))
    return hashed.groupBy(column(group_col)).agg(
        F.count("*").alias("value_count"),
        F.least(estimate, F.count("*")).alias("distinct_estimate"),
    )


def sample_points(df: DataFrame, group_col: str, size: int, seed: int = 0) -> DataFrame:
    """Uniformly sample up to ``size`` distinct rows per group; ``group_points`` is the group's exact distinct count.

    The rows with the smallest hashes are selected, so the sample is deterministic regardless of row order,
    and each task emits only its local ``size`` candidates per group.
    """
    cols = [column(name) for name in df.columns]
    points = df.distinct()
    window = Window.partitionBy(column(group_col)).orderBy(
        F.xxhash64(F.lit(seed), *cols), *cols
    )
    sampled = (
        points.withColumn("_draw", F.row_number().over(window))
        .filter(F.col("_draw") <= size)
        .drop("_draw")
    )
    return sampled.join(
        points.groupBy(column(group_col)).agg(F.count("*").alias("group_points")),
        group_col,
    )
