"""Clean candle series and compute their finite candle-to-candle returns.

``keys`` are the columns that identify a series: exchange and symbol, optionally split by week.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from candlewatch.config import (
    CANDLE_KEY,
    OHLCV_COLUMNS,
    RETURN_COLUMNS,
    SERIES_KEY,
    Profile,
)
from candlewatch.operators.history import to_float32
from candlewatch.operators.windows import (
    with_previous_non_null,
    with_previous,
    with_group_aggregates,
)

_SIZE_AGGREGATES = {"n_candles": "count(*)", "total_volume": "sum(coalesce(volume, 0))"}
_MEAN_VOLUME_AGGREGATE = {"usual_volume": "avg(if(volume = 0, NULL, volume))"}
_ZERO_VOLUME_REPLACEMENTS = {"mean": "usual_volume", "null": "NULL"}


def is_eligible(profile: Profile) -> Column:
    """Return a predicate that checks that a series has enough ``n_candles`` and a non-zero ``total_volume``."""
    return expr(f"n_candles >= {profile.min_candles} AND total_volume <> 0")


def find_ineligible_series(candles: DataFrame, profile: Profile) -> DataFrame:
    """Return the series that have zero total volume, too few candles, or both."""
    sizes_df = candles.groupBy(*SERIES_KEY).agg(
        *(expr(f"{sql} AS {name}") for name, sql in _SIZE_AGGREGATES.items())
    )
    reason_exprs = (
        "total_volume = 0 AS is_dead",
        f"n_candles < {profile.min_candles} AS is_short",
    )
    return sizes_df.filter(~is_eligible(profile)).selectExpr("*", *reason_exprs)


def impute_zero_volumes(candles: DataFrame, profile: Profile) -> DataFrame:
    """Return the volumes of eligible series, with zeros replaced by the non-zero mean and by null in separate columns."""
    agg_exprs = {
        name: expr(sql)
        for name, sql in (_SIZE_AGGREGATES | _MEAN_VOLUME_AGGREGATE).items()
    }
    eligible_df = with_group_aggregates(candles, SERIES_KEY, agg_exprs).filter(
        is_eligible(profile)
    )
    filled_sql = _imputed_volume_sql("volume", "mean")
    masked_sql = _imputed_volume_sql("volume", "null")
    return eligible_df.selectExpr(
        *CANDLE_KEY,
        "volume",
        f"{filled_sql} AS volume_filled",
        f"{masked_sql} AS volume_masked",
    )


def with_returns(
    candles: DataFrame, profile: Profile, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Add the series' size aggregates and the five return columns to every candle without dropping any rows."""
    if profile.float32:
        candles = to_float32(candles)
    if profile.zero_volume == "null" and profile.forward_fill:
        candles = candles.withColumn(
            "volume", expr(_imputed_volume_sql("volume", "null"))
        )
    agg_exprs = _SIZE_AGGREGATES | (
        _MEAN_VOLUME_AGGREGATE if profile.zero_volume == "mean" else {}
    )
    with_lag = with_previous_non_null if profile.forward_fill else with_previous
    with_stats_df = with_group_aggregates(
        candles,
        keys,
        {name: expr(sql) for name, sql in agg_exprs.items()},
        profile.order,
    )
    return with_lag(with_stats_df, keys, profile.order, OHLCV_COLUMNS).withColumns(
        returns_from_previous(profile)
    )


def clean_returns(
    candles: DataFrame, profile: Profile, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return the candles of eligible series whose five returns are all finite.

    Rows are filtered after returns are computed, so a dropped candle still supplies the next candle's lagged values.
    """
    return with_returns(candles, profile, keys).filter(
        is_eligible(profile) & has_all_returns()
    )


def returns_from_previous(profile: Profile) -> dict[str, Column]:
    """Build the five return expressions from the OHLCV columns and their ``previous_`` counterparts."""
    return_exprs = {}
    for measure, name in zip(OHLCV_COLUMNS, RETURN_COLUMNS):
        previous = f"previous_{measure}"
        current = (
            f"coalesce({measure}, {previous})" if profile.forward_fill else measure
        )
        if measure == "volume":
            current = _imputed_volume_sql(current, profile.zero_volume)
            previous = _imputed_volume_sql(previous, profile.zero_volume)
        return_exprs[name] = expr(f"try_divide({current}, {previous}) - 1")
    return return_exprs


def has_all_returns() -> Column:
    """Return a predicate that checks that all five returns are finite."""
    return expr(" AND ".join(f"abs({name}) < double('inf')" for name in RETURN_COLUMNS))


def nullify_incomplete_returns(df: DataFrame) -> DataFrame:
    """Set all of a row's returns to null unless they are all finite. No rows are dropped."""
    with_flag_df = df.withColumn("is_complete", has_all_returns())
    return with_flag_df.withColumns(
        {name: expr(f"if(is_complete, {name}, NULL)") for name in RETURN_COLUMNS}
    ).drop("is_complete")


def _imputed_volume_sql(volume_sql: str, strategy: str) -> str:
    return f"if({volume_sql} = 0, {_ZERO_VOLUME_REPLACEMENTS[strategy]}, {volume_sql})"
