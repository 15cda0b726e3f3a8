"""Tests for feature selection, feature encoding, and behavior shared by all algorithms."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark import ml
from pyspark.sql import functions as F

from playlake.learning import queries, queries_sql
from playlake.learning.algorithms import ALGORITHMS, resolve_algorithm
from playlake.learning.features import select_features
from playlake.learning.model import Model, fit_model, with_predictions
from playlake.session import default_settings, create_local_table, materialize_bounded
from tests.support import fits
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def people(spark):
    rows = [
        (
            f"town {n % 3}",
            n,
            [n % 5, n % 7],
            2.0 * n + 10 * (n % 3) + n % 5,
            2 + 8 * (n > 19),
        )
        for n in range(40)
    ]
    return create_local_table(
        spark,
        rows,
        "`home.town` string, age int, marks array<int>, amount double, band int",
    )


def _compute_max_abs_error(predictions_df, target: str) -> float:
    return predictions_df.agg(
        F.max(F.abs(F.col("prediction") - F.col(target)))
    ).first()[0]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.choose_feature_columns, queries_sql.FEATURE_ROLES),
        (queries.encode_feature_vectors, queries_sql.FEATURE_VECTORS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_matches_sql(spark, lake, query, sql):
    assert_same_rows(query(spark, lake.path), lake.sql(sql))


def test_string_features_are_limited_to_1000_distinct_values(spark):
    columns = [
        "string(id % 1000) as category",
        "string(id % 1001) as free",
        "' ' as blank",
        "double('nan') as nan",
    ]
    df = spark.range(3000).selectExpr("id", "array(id) as list", *columns)
    assert select_features(df) == ["id", "category"]


def test_registry_matches_algorithms_table(sample_lake):
    registered = [
        {"algorithm": name, "title": algorithm.title}
        for name, algorithm in ALGORITHMS.items()
    ]
    assert_same_rows(registered, sample_lake.rows("algorithms"))


def test_unknown_algorithm_raises_unless_lenient():
    assert resolve_algorithm("regression", None) == "linear regression"
    assert (
        resolve_algorithm("regression", "logistic regression", lenient=True)
        == "decision tree regression"
    )
    with pytest.raises(ValueError, match="choose from"):
        resolve_algorithm("regression", "logistic regression")


@pytest.mark.parametrize(
    "algorithm", ["linear regression", "generalized linear regression"]
)
def test_fit_is_exact_with_collinear_and_constant_features_at_any_scale(
    spark, algorithm
):
    columns = [
        "id * 1e-6 as tiny",
        "id * 1e6 + 5 as huge",
        "0.1D as constant",
        "string(id % 3) as kind",
    ]
    df = spark.range(60).selectExpr(
        *columns, "id % 3 = 1 as flag", "3.0D * id + 7 * (id % 3) as y"
    )
    assert _compute_max_abs_error(with_predictions(df, algorithm, "Y"), "y") < 1e-6


def test_supports_mixed_array_categorical_and_numeric_features(people):
    predictions_df = with_predictions(
        people, "linear regression", "amount", features=["HOME.TOWN", "marks", "age"]
    )
    assert _compute_max_abs_error(predictions_df, "amount") < 1e-6


def test_temporal_features_and_string_target_are_cast_to_numeric(spark):
    rows = [
        (date(2024, 1, 1 + n), datetime(2024, 1, 1, n * n % 7), f" {n + n * n % 7}")
        for n in range(9)
    ]
    df = create_local_table(spark, rows, "day date, at timestamp_ntz, y string")
    predictions_df = with_predictions(df, "linear regression", "y")
    assert _compute_max_abs_error(predictions_df, "y") < 1e-6


@pytest.mark.parametrize(
    ("algorithm", "target"),
    [
        ("linear regression", "amount"),
        ("support vector machine", "band"),
        ("k-means clustering", None),
    ],
)
def test_save_and_load_preserve_predictions(spark, people, tmp_path, algorithm, target):
    model = fit_model(people, algorithm, target, ["home.town", "age"])
    assert not Model.is_saved(spark, str(tmp_path))
    model.save(spark, str(tmp_path))
    test_df = create_local_table(
        spark,
        [(" town 1 ", 35), ("town 9", 1), ("town 1", None)],
        "`home.town` string, age int",
    )
    predictions = collect_rows(
        Model.load(spark, str(tmp_path)).predict(test_df, ["outcome", "scores"])
    )
    assert predictions == collect_rows(model.predict(test_df, ["outcome", "scores"]))
    assert [row["outcome"] for row in predictions] == [
        "scored",
        "unseen_category",
        "incomplete",
    ]
    assert [row["prediction"] is None for row in predictions] == [False, True, True]


def test_numeric_labels_keep_their_type_and_order(people):
    model = fit_model(people, "decision tree classifier", "band", ["age", "home.town"])
    assert model.labels == ["2", "10"]
    assert all(row.prediction == row.band for row in model.predict(people).collect())
    assert model.importances() == {"age": 1.0, "home.town": 0.0}


@pytest.mark.parametrize(
    ("columns", "target", "message"),
    [
        (["id as x"], "y", "no column 'y'"),
        (["id as y"], "y", "no column that can serve as a feature"),
        (["id as x", "id as y"], "y", "cannot be a label"),
        (["id as x", "string(null) as y"], "y", "no complete row"),
        (["id as x"], None, "needs a target"),
    ],
)
def test_invalid_training_input_raises_descriptive_error(
    spark, columns, target, message
):
    with pytest.raises(ValueError, match=message):
        with_predictions(
            spark.range(1001).selectExpr(*columns), "logistic regression", target
        )


def test_wide_glm_with_collinear_features_matches_reference_fit(spark):
    rng = np.random.default_rng(6)
    independent_x = rng.normal(size=(400, 37))
    counts = rng.poisson(np.exp(1 + independent_x[:, :3].sum(axis=1) / 4))
    x = np.column_stack(
        [
            independent_x,
            independent_x[:, 0] - 2 * independent_x[:, 1],
            independent_x[:, 2],
            np.full(400, 0.1),
        ]
    )
    df = create_local_table(
        spark,
        zip(range(400), x, counts, strict=True),
        "id int, x array<double>, y long",
    )
    predictions_df = with_predictions(
        df, "generalized linear regression", "y", features=["x"], family="poisson"
    )
    expected = fits.fit_log_link_means(
        np.column_stack([np.ones(400), independent_x]), counts, 1
    )
    assert fits.values(
        collect_rows(predictions_df.orderBy("id")), "prediction"
    ) == pytest.approx(expected, rel=1e-7)


def test_label_and_category_cardinality_limits_are_configurable(people):
    with pytest.raises(
        ValueError, match="more than 2 different values and cannot be a label"
    ):
        fit_model(people, "logistic regression", "home.town", ["age"], max_labels=2)
    with pytest.raises(ValueError, match="home.town have more than 2"):
        fit_model(people, "linear regression", "age", ["home.town"], max_levels=2)


def _measure_rows_per_task(
    spark, monkeypatch, estimator_cls, algorithm: str, target: str | None, **options
) -> list[int]:
    """Return per-task row counts for an MLlib fit on 4,000 rows, with each task limited to about 200."""
    original_fit, row_counts = estimator_cls.fit, []

    def spy_fit(self, vectors_df):
        row_counts.extend(
            count
            for _, count in vectors_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_fit(self, vectors_df)

    monkeypatch.setattr("playlake.learning.examples.TASK_BYTES", 64_000)
    monkeypatch.setattr(estimator_cls, "fit", spy_fit)
    fit_model(
        spark.range(4000).selectExpr("id as age", "id % 7 as amount"),
        algorithm,
        target,
        **options,
    )
    return row_counts


def test_random_forest_trains_on_all_rows_in_tasks_of_bounded_size(spark, monkeypatch):
    forest_cls = ml.regression.RandomForestRegressor
    row_counts = _measure_rows_per_task(
        spark, monkeypatch, forest_cls, "random forest regression", "amount", depth=2
    )
    assert sum(row_counts) == 4000 and max(row_counts) <= 210


def test_boosted_trees_train_on_all_rows_in_tasks_of_bounded_size(spark, monkeypatch):
    gbt_cls = ml.regression.GBTRegressor
    row_counts = _measure_rows_per_task(
        spark,
        monkeypatch,
        gbt_cls,
        "gradient-boosted tree regression",
        "amount",
        trees=2,
        depth=2,
    )
    assert sum(row_counts) == 4000 and max(row_counts) <= 210


def test_kmeans_trains_on_all_rows_in_tasks_of_bounded_size(spark, monkeypatch):
    row_counts = _measure_rows_per_task(
        spark,
        monkeypatch,
        ml.clustering.KMeans,
        "k-means clustering",
        None,
        max_iterations=2,
    )
    assert sum(row_counts) == 4000 and max(row_counts) <= 210


def test_kmeans_reads_large_dataset_from_files_without_shuffle(spark, monkeypatch):
    """MLlib zips vectors with their norms across two reads, and row order after a shuffle may differ between reads."""
    original_fit = ml.clustering.KMeans.fit
    lineages = []

    def spy_fit(self, vectors_df):
        lineages.append(vectors_df.rdd.toDebugString().decode())
        return original_fit(self, vectors_df)

    monkeypatch.setattr(ml.clustering.KMeans, "fit", spy_fit)
    row_counts = _measure_rows_per_task(
        spark,
        monkeypatch,
        ml.clustering.KMeans,
        "k-means clustering",
        None,
        max_iterations=2,
    )
    (lineage,) = lineages
    assert "FileScanRDD" in lineage and "Shuffled" not in lineage
    assert sum(row_counts) == 4000 and max(row_counts) <= 210


def test_materialize_bounded_preserves_rows_and_session_config(spark):
    df = spark.range(1000, numPartitions=1).selectExpr("nullif(id % 3, 0) as kind")
    with default_settings(
        spark, {"spark.sql.files.maxPartitionNum": "2", "fs.example.region": "north"}
    ):
        original_conf = spark.conf.getAll
        stored_df = materialize_bounded(df, 50)
        assert [
            count
            for _, count in stored_df.groupBy(F.spark_partition_id()).count().collect()
        ] == [50] * 20
        assert dict(stored_df.groupBy("kind").count().collect()) == {
            None: 334,
            1: 333,
            2: 333,
        }
        assert stored_df.sparkSession.conf.get("fs.example.region") == "north"
        assert spark.conf.getAll == original_conf


def test_boosted_trees_read_one_bounded_file_per_task(spark, monkeypatch):
    gbt_cls, files = ml.regression.GBTRegressor, []
    original_fit = gbt_cls.fit

    def spy_fit(self, vectors_df):
        partition_files_df = vectors_df.select(
            F.spark_partition_id(), F.input_file_name()
        ).distinct()
        files.extend(name for _, name in partition_files_df.collect())
        return original_fit(self, vectors_df)

    monkeypatch.setattr(gbt_cls, "fit", spy_fit)
    row_counts = _measure_rows_per_task(
        spark,
        monkeypatch,
        gbt_cls,
        "gradient-boosted tree regression",
        "amount",
        trees=2,
        depth=2,
    )
    assert len(set(files)) == len(files) == len(row_counts)
    assert sum(row_counts) == 4000 and max(row_counts) <= 210


def _spy_on_boosting_inputs(monkeypatch) -> list[tuple[int, int]]:
    """Return a list that records the input row count and total sample weight of each GBTRegressor.fit call."""
    original_fit = ml.regression.GBTRegressor.fit
    input_stats = []

    def spy_fit(self, vectors_df):
        weight = F.col(self.getWeightCol()) if self.isSet("weightCol") else F.lit(1)
        input_stats.append(tuple(vectors_df.agg(F.count("*"), F.sum(weight)).first()))
        return original_fit(self, vectors_df)

    monkeypatch.setattr(ml.regression.GBTRegressor, "fit", spy_fit)
    return input_stats


def test_boosted_trees_aggregate_large_table_into_weighted_rows(spark, monkeypatch):
    input_stats = _spy_on_boosting_inputs(monkeypatch)
    df = spark.range(1_000_000).selectExpr(
        "sqrt(id) as age", "if(id % 10 = 0, exp(sin(id)), 0) as debt"
    )
    df = df.withColumn("amount", F.expr("age / 100 + 3 * debt + sin(age)"))
    predictions_df = with_predictions(
        df, "gradient-boosted tree regression", "amount", trees=1, depth=4
    )
    ((row_count, total_weight),) = input_stats
    assert row_count <= 32 * 32 and total_weight == 1_000_000
    leaves = predictions_df.groupBy("prediction").agg(F.avg("amount")).collect()
    assert len(leaves) == 16 and all(
        prediction == pytest.approx(mean, rel=1e-9) for prediction, mean in leaves
    )


@pytest.mark.parametrize(
    "features", [["town", "age", "marks"], ["town"], ["rare", "constant"]]
)
def test_row_aggregation_preserves_boosted_tree_predictions(
    spark, monkeypatch, features
):
    df = spark.range(8000).selectExpr(
        "id",
        "concat('town ', id % 3) as town",
        "int(sqrt(id % 997)) - 5 as age",
        "array(id % 7) as marks",
        "int(id = 77) as rare",
        "4 as constant",
        "age * marks[0] + 10 * (id % 3) + 500 * rare + sin(id) as amount",
    )
    input_stats = _spy_on_boosting_inputs(monkeypatch)
    baseline_model = fit_model(
        df, "gradient-boosted tree regression", "amount", features, trees=3, depth=3
    )
    monkeypatch.setattr("playlake.learning.binning.MIN_ROWS", 0)
    binned_model = fit_model(
        df, "gradient-boosted tree regression", "amount", features, trees=3, depth=3
    )
    assert input_stats == [
        (8000, 8000),
        (df.select(*features).distinct().count(), 8000),
    ]
    expected, actual = (
        dict(model.predict(df).select("id", "prediction").collect())
        for model in (baseline_model, binned_model)
    )
    assert actual == pytest.approx(expected, rel=1e-9)
