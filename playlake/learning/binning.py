"""Pre-aggregation of training rows by feature bin for tree models.

Trees split only on the bin of each numeric feature. Under squared loss, rows with the same bins and categories (a grid
cell) are therefore equivalent to one row with their mean label, weighted by their count: split gains and leaf values
are unchanged. The number of possible cells depends only on the features, not on the row count.
"""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.learning.encoding import Encoding, sql_number
from playlake.learning.examples import LABEL, TrainingSet

WEIGHT = "_weight"

# Below this row count, training is cheap enough without pre-aggregation.
MIN_ROWS = 1_000_000

# Match MLlib's tree defaults: 32 bins per numeric feature, chosen from 10,000 of its values.
BINS, _QUANTILES = 32, 10_000

# Maximum number of rows MLlib can sample for split candidates, since it squares ``maxBins`` as a 32-bit integer.
_MAX_CELLS = 46_340**2


def should_bin_rows(examples: TrainingSet) -> bool:
    """Return whether the training set is large and binning is guaranteed to at least halve its row count."""
    cell_count = _count_possible_cells(examples.encoding)
    return cell_count <= _MAX_CELLS and examples.rows.count() >= max(
        MIN_ROWS, 2 * cell_count
    )


def build_binned_vectors(examples: TrainingSet) -> DataFrame:
    """Return :meth:`TrainingSet.vectors` aggregated to one row per cell, with the cell's row count as ``WEIGHT``.

    Each numeric value is quantized to the nearest bin value. MLlib splits at the midpoints between observed values,
    which are exactly the bin boundaries, so the model can score unbinned rows directly.
    """
    slots = examples.encoding.slots
    exprs_by_slot = {
        slot: feature.places_sql(slot)
        for slot, feature in slots.items()
        if not feature.is_category
    }
    numeric_exprs = [
        expr for slot_exprs in exprs_by_slot.values() for expr in slot_exprs
    ]
    numeric_df = examples.rows.selectExpr(
        *(f"{expr} as _n{index}" for index, expr in enumerate(numeric_exprs))
    )
    probabilities = [i / _QUANTILES for i in range(_QUANTILES + 1)]
    quantiles = dict(
        zip(
            numeric_exprs,
            numeric_df.approxQuantile(
                numeric_df.columns, probabilities, 1 / _QUANTILES
            ),
            strict=True,
        )
    )

    binned_cols = {}
    for slot, slot_exprs in exprs_by_slot.items():
        binned_sql = ", ".join(
            _nearest_bin_sql(expr, _bin_values(quantiles[expr])) for expr in slot_exprs
        )
        binned_cols[slot] = F.expr(
            f"cast(array({binned_sql}) as array<double>)"
            if slots[slot].is_array
            else binned_sql
        )
    aggregated_df = (
        examples.rows.withColumns(binned_cols)
        .groupBy(*slots)
        .agg(F.avg(LABEL).alias(LABEL), F.count("*").alias(WEIGHT))
    )
    return replace(examples, rows=aggregated_df, shared_vectors=None).vectors(WEIGHT)


def get_binned_tree_params(encoding: Encoding) -> dict:
    """Return the tree estimator parameters for training on the output of :func:`build_binned_vectors`.

    MLlib samples ``maxBins`` squared rows for split candidates. The sample must include every cell, because a single
    cell may account for an entire bin.
    """
    return {
        "weightCol": WEIGHT,
        "maxBins": max(BINS, math.ceil(math.sqrt(_count_possible_cells(encoding)))),
    }


def _count_possible_cells(encoding: Encoding) -> int:
    return math.prod(
        feature.width if feature.is_category else BINS**feature.width
        for feature in encoding.features
    )


def _bin_values(quantiles: Sequence[float]) -> list[float]:
    """Select up to ``BINS`` values at evenly spaced ranks.

    A frequent value uses only one bin, which leaves finer resolution for the other values.
    """
    sample_size = quantile_count = len(quantiles)
    while (
        len(
            values := {
                quantiles[(2 * i + 1) * quantile_count // (2 * sample_size)]
                for i in range(sample_size)
            }
        )
        > BINS
    ):
        sample_size -= sample_size // BINS
    return sorted(values)


def _nearest_bin_sql(expr: str, values: Sequence[float]) -> str:
    """Build SQL that rounds ``expr`` to the nearest of the sorted ``values``.

    Ties round down, because trees route values equal to the threshold to the left child.
    """
    mid = len(values) // 2
    if not mid:
        return sql_number(values[0])
    threshold = sql_number(values[mid - 1] / 2 + values[mid] / 2)
    return f"if({expr} <= {threshold}, {_nearest_bin_sql(expr, values[:mid])}, {_nearest_bin_sql(expr, values[mid:])})"
