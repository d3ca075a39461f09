"""Column expressions over the standard candle and market columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from candlewatch.config import EXCHANGES, QUOTE, Profile


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinite values, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def is_true(test: Column) -> Column:
    """Evaluate the predicate ``test``, treating null as false."""
    return coalesce(test, lit(False))


def on_exchanges(exchanges: Sequence[str] = EXCHANGES) -> Column:
    """Check whether the row's exchange is in ``exchanges``."""
    return col("exchange").isin(*exchanges)


def has_quote(quote: str = QUOTE) -> Column:
    """Check whether the symbol is quoted in ``quote``. The match is case- and whitespace-sensitive."""
    return col("symbol").endswith(f"/{quote}")


def exchange_rank(preferred: Sequence[str] = EXCHANGES) -> Column:
    """Return the exchange's index in ``preferred``. Unlisted exchanges tie for last."""
    rank = lit(len(preferred))
    for index, name in enumerate(preferred):
        rank = when(col("exchange") == name, index).otherwise(rank)
    return rank


def mid_price(of: str | None = None) -> Column:
    """Return the midpoint of high and low. Here and below, ``of`` names a struct to read instead of the row."""
    return (_ohlcv_column("high", of) + _ohlcv_column("low", of)) / 2


def notional(of: str | None = None) -> Column:
    """Estimate the candle's volume in the quote currency."""
    return _ohlcv_column("volume", of) * mid_price(of)


def is_wide(min_ratio: float, of: str | None = None) -> Column:
    """Check whether the high is at least ``min_ratio`` times the low. Multiplying lets a low of 0 pass."""
    return is_true(_ohlcv_column("high", of) >= _ohlcv_column("low", of) * min_ratio)


def is_liquid(min_notional: float, of: str | None = None) -> Column:
    """Check whether the candle's notional volume is strictly greater than ``min_notional``."""
    return is_true(notional(of) > min_notional)


def is_spike(profile: Profile, of: str | None = None) -> Column:
    """Check whether the candle passes both the ratio and notional thresholds. False if any input is null."""
    return is_wide(profile.min_ratio, of) & is_liquid(profile.min_notional, of)


def _ohlcv_column(name: str, of: str | None) -> Column:
    return expr(f"{of}.{name}" if of else name)
