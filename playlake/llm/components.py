"""Distributed connected components for graphs that are too large for one machine."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.session import (
    materialize_and_clean_up,
    materialize,
    materialize_with_metric,
)


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    ``links`` is an edge list with two integer columns. Each iteration attaches every node to its smallest neighbour
    and halves the paths to the roots (Liu and Tarjan, 2019), so a chain converges in a logarithmic number of
    iterations and the edge count never grows.
    """
    return materialize_and_clean_up(
        links.sparkSession, partial(_contract_edges, links.toDF("one", "other"))
    )


def _contract_edges(links: DataFrame) -> DataFrame:
    edges, n_changed = materialize_with_metric(
        _orient_edges(links).distinct(), F.count("*")
    )
    while n_changed:
        # Materializing both sides lets adaptive query execution split the join when a high-degree root causes skew.
        min_roots = materialize(
            edges.groupBy("node").agg(F.min("root").alias("lowest"))
        )
        joined = edges.join(min_roots, "node").join(
            min_roots.toDF("root", "above"), "root", "left"
        )
        is_min_root = F.col("root") == F.col("lowest")
        updated_edges = joined.select(
            F.when(is_min_root, F.col("node")).otherwise(F.col("lowest")).alias("one"),
            F.coalesce("above", "root").alias("other"),
            (~is_min_root | F.col("above").isNotNull()).alias("moved"),
        )
        # Keep self-loops for one iteration so that creating one counts as a change.
        distinct_edges = updated_edges.groupBy("one", "other").agg(
            F.bool_or("moved").alias("moved")
        )
        materialized_edges, n_changed = materialize_with_metric(
            distinct_edges, F.count_if("moved")
        )
        edges = _orient_edges(materialized_edges)
    return edges


def _orient_edges(links: DataFrame) -> DataFrame:
    non_loop_edges = links.filter(F.col("one") != F.col("other"))
    return non_loop_edges.select(
        F.greatest("one", "other").alias("node"), F.least("one", "other").alias("root")
    )
