"""Tests for training and unsupervised jobs, using held-out accuracy or brute-force reference results."""

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from candlewatch import Locations
from candlewatch.catalog import JOBS
from candlewatch.config import FEATURE_COLUMNS, SERIES_KEY, WINDOW
from candlewatch.models import (
    evaluation,
    labels,
    neighbors,
    training,
    trees,
    unsupervised,
)
from candlewatch.models.training import BoostingParams
from candlewatch.plans import detection, learning, learning_sql, scoring, series_sql
from candlewatch.sources import layouts
from candlewatch.sources.warehouse import Warehouse
from tests.support import (
    SPIKE_MODEL,
    alert,
    at,
    column,
    connect_duckdb,
    make_tables,
    rows,
    make_series,
    to_arrow,
)

FAST_BOOSTING = BoostingParams(n_trees=3)


def compute_auc(label: pd.Series, score: pd.Series) -> float:
    return (
        np.sign(
            np.subtract.outer(
                score[label == 1].to_numpy(), score[label == 0].to_numpy()
            )
        ).mean()
        + 1
    ) / 2


def get_fold(symbol: str) -> int:
    return int(hashlib.md5(symbol.encode()).hexdigest()[0], 16) // 4


@pytest.fixture(scope="module")
def labelled(sample_tables) -> pd.DataFrame:
    return connect_duckdb(sample_tables).sql(learning_sql.LABELLED_FEATURES).df()


@pytest.fixture(scope="module")
def standardized(sample_tables) -> pd.DataFrame:
    features_pdf = (
        connect_duckdb(sample_tables)
        .sql(series_sql.FEATURES_FULL)
        .df()
        .set_index(list(SERIES_KEY))
    )
    return (features_pdf - features_pdf.mean()) / features_pdf.std()


def test_trained_model_finds_held_out_pumps_and_is_usable_for_detection(
    spark, sample_tables, labelled, tmp_path
):
    locations = Locations(sample_tables, str(tmp_path))
    windows_pdf = learning.train_classifier(spark, locations).toPandas()
    assert len(windows_pdf) == len(labelled)
    assert (windows_pdf.held_out == (windows_pdf.symbol.map(get_fold) == 0)).all()
    held_out_pdf = windows_pdf[windows_pdf.held_out]
    assert compute_auc(held_out_pdf.pumped, held_out_pdf.probability) > 0.9

    model_table = Warehouse(spark, locations).snapshot(layouts.TRAINED_MODEL)
    assert model_table.read().first().feature_names == list(FEATURE_COLUMNS)
    detection_locations = Locations(
        sample_tables, tables={"model_trees": model_table.path}
    )
    assert (
        detection.detect_full(spark, detection_locations, model_name="trained").count()
        > 0
    )


def test_training_ignores_row_order_and_tree_scores_match_mllib(spark, labelled):
    windows_df = spark.createDataFrame(labelled)
    mllib_scores_df = training.cross_validate(
        windows_df, [FAST_BOOSTING.max_depth], FAST_BOOSTING
    ).filter("fold = 0")
    shuffled_df = spark.createDataFrame(
        labelled.sample(frac=1, random_state=0)
    ).repartition(5)
    model = training.train(
        shuffled_df.filter(~labels.is_held_out()), "again", FAST_BOOSTING
    )
    tree_scores_df = trees.score(windows_df.filter(labels.is_held_out()), model)
    actual, expected = (
        [row[-1] for row in rows(df, *WINDOW, "probability")]
        for df in (tree_scores_df, mllib_scores_df)
    )
    assert actual == pytest.approx(expected, abs=1e-12)


def test_tuning_selects_depth_with_lowest_mean_squared_error(
    spark, sample_tables, labelled
):
    trials_pdf = learning.tune_classifier(spark, sample_tables).toPandas()
    assert trials_pdf.max_depth.value_counts().to_dict() == dict.fromkeys(
        (2, 4, 6), len(labelled)
    )
    assert (trials_pdf.fold == trials_pdf.symbol.map(get_fold)).all()
    best_depth = (
        ((trials_pdf.probability - trials_pdf.pumped) ** 2)
        .groupby(trials_pdf.max_depth)
        .mean()
        .idxmin()
    )
    assert (trials_pdf.chosen == (trials_pdf.max_depth == best_depth)).all()
    assert (
        compute_auc(
            trials_pdf.pumped[trials_pdf.chosen],
            trials_pdf.probability[trials_pdf.chosen],
        )
        > 0.9
    )


def test_retraining_alerts_each_coin_once(spark, sample_tables, labelled, tmp_path):
    locations = Locations(sample_tables, str(tmp_path))
    scored_pdf = learning.retrain_and_detect(spark, locations).toPandas()
    recent_pdf = labelled[
        labelled.as_of > labelled.as_of.max() - pd.Timedelta(hours=24)
    ]
    eval_pdf = (
        recent_pdf.sort_values("as_of")
        .groupby(list(SERIES_KEY))
        .tail(1)
        .merge(scored_pdf)
    )
    assert compute_auc(eval_pdf.pumped, eval_pdf.probability) > 0.85

    eligible_pdf = scored_pdf[
        (scored_pdf.probability > 0.5) & ~scored_pdf.already_alerted
    ]
    expected = sorted(eligible_pdf.groupby("symbol").exchange.max().items())
    assert (
        sorted(
            zip(
                scored_pdf.symbol[scored_pdf.new_alert],
                scored_pdf.exchange[scored_pdf.new_alert],
            )
        )
        == expected
        != []
    )
    assert (
        learning.retrain_and_detect(spark, locations).filter("new_alert").count() == 0
    )
    assert (
        rows(
            Warehouse(spark, locations).appended(layouts.ALERTS).read(),
            "coin_name",
            "exchange",
        )
        == expected
    )


def test_calibration_reaches_optimum_and_is_saved(spark, sample_tables, tmp_path):
    locations = Locations(sample_tables, str(tmp_path))
    calibrated_pdf = learning.calibrate_scores(spark, locations).toPandas()
    ((model_name, slope, intercept),) = rows(
        Warehouse(spark, locations).snapshot(layouts.CALIBRATIONS).read()
    )
    assert model_name == "current"
    np.testing.assert_allclose(
        calibrated_pdf.probability,
        1 / (1 + np.exp(-(slope * calibrated_pdf.margin + intercept))),
    )
    residual = calibrated_pdf.probability - calibrated_pdf.pumped
    assert (
        residual @ calibrated_pdf.margin + slope,
        residual.sum() + intercept,
    ) == pytest.approx((0, 0), abs=1e-8)


@pytest.mark.parametrize(
    "tallied",
    [
        [(-900.0, 0, 10**9), (900.0, 10**9, 0)],
        [(3.0, 10**6, 0)],
        [(5.0, 10**10, 10**9)],
    ],
)
def test_calibration_converges_on_separable_and_constant_margins(spark, tallied):
    slope, intercept = evaluation.fit_calibration(
        spark.createDataFrame(tallied, "margin double, positives long, negatives long")
    )
    for margin, positives, negatives in tallied:
        assert 1 / (1 + np.exp(-(slope * margin + intercept))) == pytest.approx(
            positives / (positives + negatives), abs=1e-4
        )


def test_anomaly_scores_identify_pumps_without_using_labels(
    spark, sample_tables, labelled
):
    scored_pdf = (
        to_arrow(learning.unusual_weeks(spark, sample_tables))
        .to_pandas()
        .sort_values(list(WINDOW))
    )
    assert compute_auc(scored_pdf.pumped, scored_pdf.anomaly_score) > 0.85
    flipped_df = unsupervised.with_anomaly_score(
        spark.createDataFrame(labelled.assign(pumped=1 - labelled.pumped))
    )
    assert [
        row[-1] for row in rows(flipped_df, *WINDOW, "anomaly_score")
    ] == pytest.approx(list(scored_pdf.anomaly_score))


def test_clusters_are_compact_converged_and_deterministic(
    spark, sample_tables, standardized
):
    clusters_pdf = (
        scoring.cluster_series(spark, sample_tables)
        .toPandas()
        .set_index(list(SERIES_KEY))
        .loc[standardized.index]
    )
    centroids = standardized.groupby(clusters_pdf.cluster_id).mean()
    distances = np.linalg.norm(
        standardized.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == list(range(8))
    np.testing.assert_allclose(clusters_pdf.distance, distances.min(axis=1), atol=1e-9)
    assert (clusters_pdf.distance**2).sum() < 0.5 * (standardized.to_numpy() ** 2).sum()

    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 3)
    rerun_pdf = (
        scoring.cluster_series(session, sample_tables)
        .toPandas()
        .set_index(list(SERIES_KEY))
        .loc[standardized.index]
    )
    assert (rerun_pdf.cluster_id == clusters_pdf.cluster_id).all()


def test_models_handle_feature_overflow(spark, labelled):
    extreme_pdf = labelled.copy()
    extreme_pdf.loc[:2, "std_high"] = [1e200, np.inf, 1e39]
    windows_df = spark.createDataFrame(extreme_pdf)
    probabilities = column(
        trees.score(windows_df, training.train(windows_df, "extreme", FAST_BOOSTING)),
        "probability",
    )
    scores = column(unsupervised.with_anomaly_score(windows_df), "anomaly_score")
    distances = column(unsupervised.clusters(windows_df, 3), "distance")
    assert np.isfinite([probabilities, scores, distances]).all()


def brute_force_knn(points_pdf: pd.DataFrame, query_keys) -> list[tuple]:
    results = []
    for key in sorted(query_keys):
        distances = np.sqrt(((points_pdf - points_pdf.loc[key]) ** 2).sum(axis=1))
        candidates = sorted(
            (distance, *other_key)
            for other_key, distance in distances.items()
            if other_key[1] != key[1]
        )
        results += [
            (*key, rank, *other_key, pytest.approx(distance))
            for rank, (distance, *other_key) in enumerate(candidates[:5], start=1)
        ]
    return results


def test_similar_series_matches_brute_force(spark, sample_tables, standardized):
    alerted_symbols = set(
        connect_duckdb(sample_tables).sql("FROM stored_alerts").df().coin_name
    )
    query_keys = [key for key in standardized.index if key[1] in alerted_symbols]
    assert (
        rows(scoring.similar_series(spark, sample_tables))
        == brute_force_knn(standardized, query_keys)
        != []
    )


def test_full_recall_knn_is_exact_across_many_lists_with_duplicates_and_outliers(spark):
    vectors = np.random.default_rng(0).standard_t(2, size=(900, 6))
    vectors[::3] = 0.25
    keys = [(("mexc", "kucoin")[i % 2], f"S{i // 2}") for i in range(len(vectors))]
    records = [(*key, vector.tolist()) for key, vector in zip(keys, vectors)]
    points_df = spark.createDataFrame(
        records, "exchange string, symbol string, vector array<double>"
    )
    neighbors_df = neighbors.nearest(
        points_df.filter(col("symbol").startswith("S1")),
        points_df,
        5,
        recall=1.0,
        list_size=6,
    )
    query_keys = [key for key in keys if key[1].startswith("S1")]
    assert rows(neighbors_df) == brute_force_knn(
        pd.DataFrame(vectors, pd.MultiIndex.from_tuples(keys)), query_keys
    )


def compute_recall(spark, vectors: np.ndarray, n_queries: int, **options) -> float:
    points_pdf = pd.DataFrame(
        {
            "exchange": "mexc",
            "symbol": map(str, range(len(vectors))),
            "vector": list(vectors),
        }
    )
    points_df = spark.createDataFrame(pa.Table.from_pandas(points_pdf))
    results = to_arrow(
        neighbors.nearest(
            points_df.filter(f"int(symbol) < {n_queries}"), points_df, 5, **options
        )
    )
    kth_distances = np.array(
        [
            np.partition(np.linalg.norm(vectors - query, axis=1), 5)[5]
            for query in vectors[:n_queries]
        ]
    )
    assert results.num_rows == 5 * n_queries
    return np.mean(
        results["distance"].to_numpy()
        <= kth_distances[results["symbol"].cast("int64").to_numpy()] * (1 + 1e-9)
    )


def test_knn_recall_on_fifty_thousand_random_vectors(spark):
    assert (
        compute_recall(spark, np.random.default_rng(0).normal(size=(50_000, 20)), 1_500)
        > 0.95
    )


@pytest.mark.parametrize("size", [61, 5_000])
def test_knn_recall_is_robust_to_extreme_outlier(spark, size):
    vectors = np.random.default_rng(0).normal(size=(size, 20))
    vectors[-1] = 1e13
    assert (
        compute_recall(
            spark,
            (vectors - vectors.mean(axis=0)) / vectors.std(axis=0),
            60,
            list_size=16,
        )
        > 0.95
    )


SINGLE_SERIES_ROW_COUNTS = {
    "approx_active_symbols": 16,
    "approx_return_quantiles": 30,
    "calibrate_scores": 1,
    "cluster_series": 1,
    "retrain_and_detect": 1,
    "similar_series": 0,
    "train_classifier": 1,
    "tune_classifier": 3,
    "unusual_weeks": 1,
}


@pytest.mark.parametrize("name", SINGLE_SERIES_ROW_COUNTS)
def test_jobs_handle_single_flat_series_and_empty_input(spark, tmp_path, name):
    label = dict(
        exchange="mexc", symbol="A/USDT", as_of=at(169), pumped=1, labelled_at=at(200)
    )
    tables = dict(
        stored_alerts=[alert(0)], pump_labels=[label], model_trees=SPIKE_MODEL
    )
    single_series_df = JOBS[name](
        spark, make_tables(tmp_path / "one", stored_candles=make_series(), **tables)
    )
    empty_df = JOBS[name](spark, make_tables(tmp_path / "none", **tables))
    assert single_series_df.dropna().count() == SINGLE_SERIES_ROW_COUNTS[name]
    assert (empty_df.dtypes, empty_df.count()) == (single_series_df.dtypes, 0)
    if name in ("tune_classifier", "retrain_and_detect"):
        assert set(column(single_series_df, "probability")) == {0.5}
