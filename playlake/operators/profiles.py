"""Exact per-column statistics of a data set."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BooleanType, IntegralType, StructField

from playlake.functions.arrays import string_array_literal
from playlake.functions.cells import column, is_floating, tidy_cell
from playlake.session import create_local_table


def _get_comparison_type(field: StructField) -> str:
    """The type in which the cells of a column are compared."""
    if is_floating(field.dataType):
        return "double"
    if isinstance(field.dataType, IntegralType | BooleanType):
        return "bigint"
    return (
        field.dataType.simpleString()
        if isinstance(field.dataType, AtomicType)
        else "string"
    )


def _unpivot_by_type(rows: DataFrame) -> DataFrame:
    """Each cell with its column's ``place``. There is a column per type, so that no cell is turned into text."""
    types = list(dict.fromkeys(["double", *map(_get_comparison_type, rows.schema)]))

    def cell(place: int, field: StructField) -> Column:
        value = F.when(
            tidy_cell(column(field.name), field.dataType).isNotNull(),
            column(field.name),
        )
        slots = (
            (value if held == _get_comparison_type(field) else F.lit(None)).cast(held)
            for held in types
        )
        return F.struct(
            F.lit(place).alias("place"),
            *(slot.alias(f"slot{index}") for index, slot in enumerate(slots)),
        )

    cells = rows.select(
        F.inline(
            F.array(*(cell(place, field) for place, field in enumerate(rows.schema)))
        )
    )
    return cells.withColumnRenamed("slot0", "number")


def profile_columns(rows: DataFrame) -> DataFrame:
    """One row per column: its missing cells, its different values and, if it is floating point, their spread.

    Null, NaN, infinite and blank cells are missing; other text is taken as it is. One scan and one
    shuffle on (column, value) serve all columns.
    """
    cells = _unpivot_by_type(rows)
    slots = cells.columns[1:]
    is_missing = F.coalesce(
        *(F.when(F.col(slot).isNotNull(), False) for slot in slots), F.lit(True)
    )
    values = cells.groupBy(*cells.columns).agg(F.count("*").alias("cells"))
    # Without this, a table that has no rows would show no columns either.
    no_cells = [(place, 0) for place in range(len(rows.columns))]
    every_column = create_local_table(
        rows.sparkSession, no_cells, "place int, cells int"
    )
    tallies = values.unionByName(every_column, allowMissingColumns=True)

    number = F.col("number")
    weight = F.when(F.col("number").isNotNull(), F.col("cells"))
    # The broadcast side has one row per column. Deviations from the mean keep their digits, unlike raw squares.
    means = tallies.groupBy("place").agg(
        (F.sum(number * weight) / F.sum(weight)).alias("mean_value")
    )
    squares = F.sum(F.pow(number - F.col("mean_value"), 2) * weight)
    return (
        tallies.join(F.broadcast(means), "place")
        .groupBy(
            F.get(string_array_literal(rows.columns), "place").alias("column_name")
        )
        .agg(
            F.sum("cells").alias("row_count"),
            F.sum(F.when(is_missing, F.col("cells"))).alias("missing_count"),
            F.count_if(~is_missing).alias("distinct_count"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
            F.max("mean_value").alias("mean_value"),
            F.sqrt(F.try_divide(squares, F.sum(weight) - 1)).alias("deviation"),
        )
    )
