"""Compute the twenty return statistics used as classifier features from raw candle writes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from candlewatch.config import (
    CANDLE_KEY,
    FEATURE_COLUMNS,
    RETURN_COLUMNS,
    SERIES_KEY,
    Profile,
)
from candlewatch.functions import market
from candlewatch.operators.cleaning import (
    clean_returns,
    with_returns,
    nullify_incomplete_returns,
)
from candlewatch.operators.history import transform_history
from candlewatch.operators.screen import (
    SymbolSummary,
    transform_spiking_symbols,
    screen,
    with_peak,
)
from candlewatch.operators.skew import Transform, transform_per_symbol
from candlewatch.operators.windows import with_group_aggregates

# A sample standard deviation needs at least two values.
MIN_RETURNS = 2

# Screening outcomes for series that have no qualifying spike on a tracked exchange.
SCREEN_OUT_REASONS = ("other_exchange", "no_peak", "narrow", "thin")

_AGGREGATES = {"mean": "avg", "std": "stddev_samp", "min": "min", "max": "max"}


def transform_by_profile(
    writes: DataFrame,
    profile: Profile,
    transform: Transform,
    census: SymbolSummary | None = None,
) -> DataFrame:
    """Apply a per-series ``transform`` to the candles selected by ``profile``."""
    apply_transform = transform_per_symbol if profile.as_stored else transform_history
    if profile.screen:
        return transform_spiking_symbols(
            writes,
            profile,
            lambda df: transform(screen(df, profile)),
            apply_transform,
            census,
        )
    return apply_transform(
        writes.filter(market.on_exchanges(profile.exchanges)),
        transform,
        ("exchange", profile.order),
    )


def feature_aggregates() -> list[Column]:
    """Build the expressions that aggregate returns into ``n_returns`` and the twenty features."""
    return [expr(f"{sql} AS {name}") for name, sql in _build_statistic_exprs().items()]


def summarize(returns: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Aggregate each series with enough returns into one row holding the return count and the twenty features."""
    return (
        returns.groupBy(*keys)
        .agg(*feature_aggregates())
        .filter(f"n_returns >= {MIN_RETURNS}")
    )


def with_series_statistics(returns: DataFrame) -> DataFrame:
    """Add the series-level features to each return row, dropping series with too few returns."""
    stat_exprs = {name: expr(sql) for name, sql in _build_statistic_exprs().items()}
    with_stats_df = with_group_aggregates(returns, SERIES_KEY, stat_exprs).filter(
        f"n_returns >= {MIN_RETURNS}"
    )
    return with_stats_df.selectExpr(*CANDLE_KEY, *RETURN_COLUMNS, *FEATURE_COLUMNS)


def compute_series_returns(writes: DataFrame, profile: Profile) -> DataFrame:
    """Compute the cleaned returns of every series that ``profile`` scores."""
    return transform_by_profile(
        writes,
        profile,
        lambda df: clean_returns(df, profile).selectExpr(*CANDLE_KEY, *RETURN_COLUMNS),
    )


def series_features(
    writes: DataFrame,
    profile: Profile,
    keys: Sequence[str] = SERIES_KEY,
    census: SymbolSummary | None = None,
) -> DataFrame:
    """Compute the features of every series that ``profile`` scores. Extra ``keys`` split a series into separate groups."""
    return transform_by_profile(
        writes,
        profile,
        lambda df: summarize(clean_returns(df, profile, keys), keys),
        census,
    )


def compute_screening_outcomes(
    candles: DataFrame, profile: Profile, *extra_aggs: Column
) -> DataFrame:
    """Return every series with its features, any ``extra_aggs``, and its exclusion reason (``outcome``), if any."""
    returns_df = nullify_incomplete_returns(
        with_returns(with_peak(candles, profile), profile)
    )
    outcome = (
        when(~market.on_exchanges(profile.exchanges), "other_exchange")
        .when(expr("NOT exchange <=> peak.exchange"), "no_peak")
        .when(~market.is_wide(profile.min_ratio, of="peak"), "narrow")
        .when(~market.is_liquid(profile.min_notional, of="peak"), "thin")
        .when(expr(f"n_candles < {profile.min_candles}"), "short")
        .when(expr("total_volume = 0"), "dead")
    )
    series_df = returns_df.groupBy(*SERIES_KEY, outcome.alias("outcome")).agg(
        *feature_aggregates(), *extra_aggs
    )
    no_features_outcome = when(col("n_returns") < MIN_RETURNS, "no_features")
    return series_df.withColumn("outcome", coalesce("outcome", no_features_outcome))


def _build_statistic_exprs() -> dict[str, str]:
    stat_exprs = {"n_returns": "count(r_close)"}
    for name in FEATURE_COLUMNS:
        statistic, measure = name.split("_")
        stat_exprs[name] = f"{_AGGREGATES[statistic]}(r_{measure})"
    return stat_exprs
