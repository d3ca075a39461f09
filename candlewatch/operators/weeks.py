"""Full-profile features over sliding one-week windows, each treated as an independent series.

Cleaning each window separately would sort every candle once per window that contains it. However, a
window affects a candle's returns in only two ways: it excludes them if they depend on a value from before
the window, and it determines the mean used to impute zero volumes. Returns are therefore computed once per
series and reduced to partial aggregates over candles that every window treats identically. Each window
then merges its partial aggregates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, unix_micros, when

from candlewatch.config import (
    DAY_HOURS,
    FEATURE_COLUMNS,
    FULL,
    OHLCV_COLUMNS,
    SERIES_KEY,
    WEEK_HOURS,
    WINDOW,
)
from candlewatch.functions.market import is_finite, on_exchanges
from candlewatch.functions.times import DAY, floor_div, add_hours, to_micros
from candlewatch.operators.cleaning import (
    has_all_returns,
    is_eligible,
    returns_from_previous,
)
from candlewatch.operators.features import MIN_RETURNS, feature_aggregates
from candlewatch.operators.history import transform_history, get_time_range
from candlewatch.operators.intervals import AnchorInterval, transform_intervals
from candlewatch.operators.skew import PART
from candlewatch.operators.windows import with_previous_non_null, with_group_aggregates
from candlewatch.session import checkpoint

_DAYS_PER_WEEK = WEEK_HOURS // DAY_HOURS


def compute_rolling_week_features(writes: DataFrame) -> DataFrame:
    """Compute each series' trailing-week features at every UTC midnight (``as_of``) in the input's time range."""
    last_day = to_micros(get_time_range(writes).last) // DAY

    def compute_weekly_features(candles: DataFrame) -> DataFrame:
        returns = _compute_candle_returns(candles).withColumns(
            {"day": _next_midnight("ts"), "origin_day": _next_midnight("origin")}
        )
        daily_partials = _pieces(returns, (*SERIES_KEY, "day", "origin_day"))
        window_partials = daily_partials.selectExpr(
            "*", f"explode(sequence(day, day + {_DAYS_PER_WEEK - 1})) AS end"
        ).filter(f"end <= {last_day}")
        as_of = f"timestamp_micros(end * {DAY}) AS as_of"
        origin_in_window = f"origin_day > end - {_DAYS_PER_WEEK} AS counts"
        return _merge_partial_aggregates(
            window_partials.selectExpr("*", as_of, origin_in_window), WINDOW
        )

    return transform_history(writes.filter(on_exchanges()), compute_weekly_features)


def window_features(writes: DataFrame, windows: DataFrame) -> DataFrame:
    """Compute features for the week ending at each window's ``as_of``, keeping the columns of ``windows``."""

    def compute_weekly_features(returns: DataFrame) -> DataFrame:
        labeled = returns.withColumn(
            "counts", col("origin") > add_hours("as_of", -WEEK_HOURS)
        )
        return _merge_partial_aggregates(
            _pieces(labeled, (*windows.columns, "counts")), windows.columns
        )

    trailing_week = AnchorInterval("as_of", hours_before=WEEK_HOURS)
    return transform_intervals(
        writes.filter(on_exchanges()),
        windows.filter(on_exchanges()),
        trailing_week,
        compute_weekly_features,
        prepare=_compute_candle_returns,
    )


def _compute_candle_returns(candles: DataFrame) -> DataFrame:
    """Add each candle's returns and, if all are finite, the earliest timestamp they depend on (``origin``).

    A volume return involving a zero volume is set to 0, and both volumes are kept for later imputation.
    """
    value_timestamps = {
        f"{name}_at": expr(f"if({name} IS NULL, NULL, ts)") for name in OHLCV_COLUMNS
    }
    lagged = with_previous_non_null(
        candles.withColumns(value_timestamps),
        SERIES_KEY,
        "ts",
        (*OHLCV_COLUMNS, *value_timestamps),
    )
    filled_volume = "coalesce(volume, previous_volume)"
    has_zero = f"{filled_volume} = 0 OR previous_volume = 0"
    volume_columns = {
        "r_volume": expr(
            f"if({has_zero}, 0 * previous_volume, try_divide({filled_volume}, previous_volume) - 1)"
        ),
        "volume_from": expr(f"if({has_zero}, previous_volume, NULL)"),
        "volume_to": expr(f"if({has_zero}, {filled_volume}, NULL)"),
    }
    origin = when(
        has_all_returns(), least(*(f"previous_{name}" for name in value_timestamps))
    )
    return lagged.withColumns(returns_from_previous(FULL) | volume_columns).withColumn(
        "origin", origin
    )


def _pieces(returns: DataFrame, keys: Sequence[str]) -> DataFrame:
    total_exprs = (
        "count(*) AS n_candles",
        "sum(volume) AS total_volume",
        "count_if(volume <> 0) AS n_traded",
    )
    aggregates = (*map(expr, total_exprs), *feature_aggregates())
    if PART not in returns.columns:
        return returns.groupBy(*keys, "volume_from", "volume_to").agg(*aggregates)
    # Checkpoint because the partial aggregates of a sub-partitioned symbol are read twice.
    return checkpoint(
        returns.groupBy(*keys, "volume_from", "volume_to", PART).agg(*aggregates)
    )


def _merge_partial_aggregates(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial aggregates into one feature row per window.

    All partials contribute to the candle and volume totals. Only those with ``counts`` set contribute returns.
    """
    totals = {name: F.sum(name) for name in ("n_candles", "total_volume", "n_traded")}
    # Center on the mean of the largest partial to keep the pooled variance numerically stable.
    centers = {
        f"center_{name}": expr(f"max_by(mean_{name}, if(counts, n_returns, NULL))")
        for name in OHLCV_COLUMNS
    }
    eligible_partials = with_group_aggregates(partials, keys, totals | centers).filter(
        col("counts") & is_eligible(FULL)
    )

    mean_nonzero_volume = "try_divide(total_volume, n_traded)"
    imputed_from, imputed_to = (
        f"if({volume} = 0, {mean_nonzero_volume}, {volume})"
        for volume in ("volume_from", "volume_to")
    )
    volume_return = f"try_divide({imputed_to}, {imputed_from}) - 1"
    volume_features = ("mean_volume", "min_volume", "max_volume")
    eligible_partials = eligible_partials.withColumns(
        {
            name: expr(f"if(volume_from IS NULL, {name}, {volume_return})")
            for name in volume_features
        }
    )

    merge_exprs = {}
    for name in OHLCV_COLUMNS:
        offset = f"(mean_{name} - center_{name})"
        sum_sq_within = f"sum((n_returns - 1) * pow(coalesce(std_{name}, 0), 2))"
        sum_sq_between = f"sum(n_returns * pow({offset}, 2)) - pow(sum(n_returns * {offset}), 2) / sum(n_returns)"
        merge_exprs[f"mean_{name}"] = f"sum(n_returns * mean_{name}) / sum(n_returns)"
        merge_exprs[f"std_{name}"] = (
            f"sqrt(try_divide({sum_sq_within} + greatest({sum_sq_between}, 0), sum(n_returns) - 1))"
        )
        merge_exprs[f"min_{name}"], merge_exprs[f"max_{name}"] = (
            f"min(min_{name})",
            f"max(max_{name})",
        )
    columns = (
        "sum(n_returns) AS n_returns",
        *(f"{merge_exprs[name]} AS {name}" for name in FEATURE_COLUMNS),
    )
    features = (
        eligible_partials.filter(is_finite("mean_volume"))
        .groupBy(*keys)
        .agg(*map(expr, columns))
    )
    return features.filter(f"n_returns >= {MIN_RETURNS}").drop("n_returns")


def _next_midnight(timestamp_col: str) -> Column:
    return floor_div(unix_micros(timestamp_col) + (DAY - 1), DAY)
