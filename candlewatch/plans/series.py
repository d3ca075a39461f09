"""Jobs that clean candle series and compute their features and statistics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from candlewatch.config import (
    FEATURE_COLUMNS,
    FULL,
    FULL_AS_STORED,
    SCREENED,
    SERIES_KEY,
    WEEK_HOURS,
    Profile,
)
from candlewatch.functions.market import on_exchanges
from candlewatch.functions.times import timestamp_literal
from candlewatch.operators import cleaning, features, statistics
from candlewatch.operators.history import transform_history, filter_trailing_window
from candlewatch.operators.weeks import compute_rolling_week_features
from candlewatch.sources import layouts
from candlewatch.sources.warehouse import Warehouse, LocationsLike


def excluded_series(
    spark: SparkSession, where: LocationsLike, *, profile: Profile = FULL
) -> DataFrame:
    """Return the series excluded from detection because they have no volume or too few candles."""
    writes = Warehouse(spark, where).writes()
    return features.transform_by_profile(
        writes,
        profile,
        lambda candles: cleaning.find_ineligible_series(candles, profile),
    )


def repair_zero_volume(
    spark: SparkSession, where: LocationsLike, *, profile: Profile = FULL
) -> DataFrame:
    """Return both zero-volume treatments side by side: imputed with the series' mean volume, and set to null."""
    writes = Warehouse(spark, where).writes()
    return features.transform_by_profile(
        writes, profile, lambda candles: cleaning.impute_zero_volumes(candles, profile)
    )


def returns_full(
    spark: SparkSession, where: LocationsLike, *, profile: Profile = FULL
) -> DataFrame:
    """Compute hourly returns for every eligible series, imputing zero volumes and missing values."""
    return features.compute_series_returns(Warehouse(spark, where).writes(), profile)


def returns_screened(
    spark: SparkSession, where: LocationsLike, *, profile: Profile = SCREENED
) -> DataFrame:
    """Compute hourly returns for the series that pass the screen, treating zero volume as missing."""
    return features.compute_series_returns(Warehouse(spark, where).writes(), profile)


def features_full(
    spark: SparkSession, where: LocationsLike, *, profile: Profile = FULL
) -> DataFrame:
    """Compute the twenty return statistics for every eligible series."""
    return features.series_features(Warehouse(spark, where).writes(), profile).drop(
        "n_returns"
    )


def features_screened(
    spark: SparkSession, where: LocationsLike, *, profile: Profile = SCREENED
) -> DataFrame:
    """Compute the twenty return statistics for the series that pass the screen."""
    return features.series_features(Warehouse(spark, where).writes(), profile).drop(
        "n_returns"
    )


def features_as_stored(
    spark: SparkSession, where: LocationsLike, *, profile: Profile = FULL_AS_STORED
) -> DataFrame:
    """Compute features from the raw store in write order, without deduplication, to validate a migration."""
    return features.series_features(Warehouse(spark, where).store, profile)


def returns_with_series_stats(
    spark: SparkSession, where: LocationsLike, *, profile: Profile = FULL
) -> DataFrame:
    """Add series-level features to each hourly return to show which hours drive them."""

    def compute_returns_with_stats(candles: DataFrame) -> DataFrame:
        return features.with_series_statistics(cleaning.clean_returns(candles, profile))

    return features.transform_by_profile(
        Warehouse(spark, where).writes(), profile, compute_returns_with_stats
    )


def rolling_week_features(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Compute daily feature snapshots over the trailing week, for backtests and trend analysis."""
    return compute_rolling_week_features(Warehouse(spark, where).writes())


def model_input_vectors(
    spark: SparkSession, where: LocationsLike, *, profile: Profile = FULL
) -> DataFrame:
    """Write and return each series' feature vector, in the order that classifiers expect."""
    tables = Warehouse(spark, where)
    vectors = features.series_features(tables.writes(), profile).withColumns(
        {
            "features": array(*FEATURE_COLUMNS),
            "feature_names": lit(list(FEATURE_COLUMNS)),
        }
    )
    return tables.snapshot(layouts.MODEL_INPUTS).replace(vectors).drop("feature_names")


def feature_drift(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Measure distribution drift between the last two weeks for each feature and exchange."""
    tables = Warehouse(spark, where)
    as_of = tables.latest_time()
    writes = tables.writes(as_of - timedelta(hours=2 * WEEK_HOURS))
    is_recent = col("ts") > timestamp_literal(as_of - timedelta(hours=WEEK_HOURS))
    last_two_weeks = filter_trailing_window(writes, as_of, 2 * WEEK_HOURS).withColumn(
        "is_recent", is_recent
    )
    return statistics.compute_feature_drift(
        features.series_features(last_two_weeks, FULL, (*SERIES_KEY, "is_recent"))
    )


def approx_return_quantiles(
    spark: SparkSession,
    where: LocationsLike,
    *,
    per_mille: tuple[int, ...] = (10, 250, 500, 750, 990, 999)
) -> DataFrame:
    """Estimate hourly return quantiles per exchange, as a baseline for identifying unusual moves."""
    return statistics.estimate_return_quantiles(
        features.compute_series_returns(Warehouse(spark, where).writes(), FULL),
        per_mille,
    )


def approx_active_symbols(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Estimate the number of distinct symbols traded each day and over its trailing week, per exchange and overall."""
    return statistics.estimate_active_symbols(Warehouse(spark, where).writes())


def clipped_volume_baseline(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Compute each series' sigma-clipped mean volume, since pumps inflate the unclipped mean."""
    writes = Warehouse(spark, where).writes().filter(on_exchanges())
    return transform_history(
        writes,
        statistics.compute_sigma_clipped_volumes,
        order=("exchange", "volume", "ts"),
    )
