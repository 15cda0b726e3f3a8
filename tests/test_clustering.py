"""Tests for k-means: convergence, non-empty clusters, and ignoring the job's column setting."""

import numpy as np
import pytest

from playlake.learning import queries
from playlake.learning.datasets import WATER_MEASURES
from playlake.learning.model import with_predictions
from playlake.plans.queries import clustering_job
from playlake.session import create_local_table
from tests.support import fits, plain
from tests.support.compare import collect_rows


def test_water_samples_converge_to_four_clusters(spark, lake):
    samples = fits.load_samples(lake, WATER_MEASURES)
    predictions = plain.group_by(
        collect_rows(clustering_job(spark, lake.path)), "sample_id"
    )
    rows = [row for sample in samples for row in predictions.pop(sample["sample_id"])]
    sites = {row["sample_id"]: row["site"] for row in lake.rows("lab_samples")}
    assert not predictions and all(
        row["site"] == sites[row["sample_id"]] for row in rows
    )
    x = fits.standardize(fits.build_feature_matrix(samples, WATER_MEASURES))
    costs = fits.assert_kmeans_converged(
        x, fits.values(rows, "prediction"), k=4, settled_share=0.99
    )
    assert costs.sum() < np.square(x).sum() / 2


@pytest.mark.parametrize(("k", "clusters"), [(4, 4), (6, 4)])
def test_rare_points_get_separate_clusters_when_k_allows(spark, k, clusters):
    df = create_local_table(
        spark, [(0.0,)] * 500 + [(1e-6,), (1.0,), (1e9,)], "x double"
    )
    predictions = (
        with_predictions(df, "k-means clustering", None, k=k).distinct().collect()
    )
    assert len({row.prediction for row in predictions}) == clusters


def test_identical_points_form_one_cluster(spark):
    df = create_local_table(spark, [(0.0, "a")] * 3, "x double, kind string")
    assert [
        row.prediction
        for row in with_predictions(df, "k-means clustering", None, k=3).collect()
    ] == [0, 0, 0]
