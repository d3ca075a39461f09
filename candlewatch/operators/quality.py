"""Data quality checks for the candle store: invalid values, duplicates, gaps and coverage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from candlewatch.config import CANDLE_KEY, EXCHANGES, OHLCV_COLUMNS, SERIES_KEY
from candlewatch.functions.market import (
    finite_or_null,
    has_quote,
    is_true,
    on_exchanges,
)
from candlewatch.functions.times import (
    HOUR,
    floor_hour,
    hour_start,
    period_number,
    to_micros,
)
from candlewatch.operators.history import get_time_range
from candlewatch.operators.joins import checkpoint_with_size
from candlewatch.operators.markets import (
    LISTING_KEY,
    get_listed_markets,
    join_listings_as_of,
)
from candlewatch.operators.skew import aggregate_per_symbol

QUALITY_FLAGS = ("no_value", "bad_price", "bad_volume", "bad_range", "off_hour")


def with_quality_flags(raw_writes: DataFrame) -> DataFrame:
    """Add the five ``QUALITY_FLAGS`` columns to raw store rows. Only finite values are compared."""
    finite_values = struct(
        *(finite_or_null(col(name)).alias(name) for name in OHLCV_COLUMNS)
    )
    checks = (
        expr(" OR ".join(f"finite.{name} IS NULL" for name in OHLCV_COLUMNS)),
        expr("least(finite.open, finite.high, finite.low, finite.close) <= 0"),
        expr("finite.volume < 0"),
        expr("finite.high < greatest(finite.open, finite.low, finite.close)")
        | expr("finite.low > least(finite.open, finite.close)"),
        col("ts") != floor_hour("ts"),
    )
    return (
        raw_writes.withColumn("finite", finite_values)
        .withColumns(dict(zip(QUALITY_FLAGS, map(is_true, checks))))
        .drop("finite")
    )


def find_duplicate_candles(writes: DataFrame) -> DataFrame:
    """Return the candles written more than once, with their number of distinct versions."""

    def summarize_versions(df: DataFrame) -> DataFrame:
        versions = df.groupBy(*CANDLE_KEY, *OHLCV_COLUMNS).agg(
            expr("count(*) AS n"),
            expr("min(candle_id) AS lowest"),
            expr("max(candle_id) AS highest"),
        )
        return versions.groupBy(*CANDLE_KEY).agg(
            expr("sum(n) AS n_writes"),
            expr("count(*) AS n_versions"),
            expr("min(lowest) AS first_id"),
            expr("max(highest) AS last_id"),
            expr("min_by(volume, lowest) AS first_volume"),
            expr("max_by(volume, highest) AS last_volume"),
        )

    return aggregate_per_symbol(writes, summarize_versions).filter("n_writes > 1")


def count_rows_by_symbol(writes: DataFrame, alerts: DataFrame) -> DataFrame:
    """Count writes, candles, exchanges and alerts for each symbol in either table, and add its share of all writes."""

    def count_writes(df: DataFrame) -> DataFrame:
        series_counts = df.groupBy(*SERIES_KEY).agg(
            expr("count(*) AS n_writes"), expr("count(DISTINCT ts) AS n_candles")
        )
        return series_counts.groupBy("symbol").agg(
            expr("sum(n_writes) AS n_writes"),
            expr("sum(n_candles) AS n_candles"),
            expr("count(*) AS n_exchanges"),
        )

    alert_counts = alerts.groupBy("symbol").agg(expr("count(*) AS n_alerts"))
    counts = (
        aggregate_per_symbol(writes, count_writes)
        .join(alert_counts, "symbol", "full")
        .fillna(0)
    )
    share_expr = f"try_divide(n_writes, {writes.count()}) AS write_share"
    return counts.selectExpr(
        "symbol", "n_writes", "n_candles", "n_exchanges", share_expr, "n_alerts"
    )


def gaps(writes: DataFrame) -> DataFrame:
    """Find ranges of consecutive missing hours in each series, from its first hour through the latest hour of any series."""
    end_hour = to_micros(get_time_range(writes).last) // HOUR + 1
    bitmasks = _build_hour_bitmasks(
        writes.withColumn("hour", period_number("ts", HOUR)), SERIES_KEY
    )
    # Gaps and islands: within a bitmask, the n-th start and n-th end bound the same island of written hours.
    island_starts = _decode_hour_bitmask("mask & ~shiftleft(mask, 1)")
    island_ends = _decode_hour_bitmask("mask & ~shiftrightunsigned(mask, 1)")
    islands = bitmasks.selectExpr(
        *SERIES_KEY,
        f"inline(arrays_zip({island_starts}, {island_ends})) AS (first, last)",
    )
    next_start = expr(
        f"lead(first, 1, {end_hour}) OVER (PARTITION BY exchange, symbol ORDER BY first)"
    )
    return (
        islands.withColumn("resumed", next_start)
        .filter("resumed > last + 1")
        .select(
            *SERIES_KEY,
            hour_start(expr("last + 1")).alias("since"),
            expr("resumed - last - 1 AS n_candles"),
            expr(f"resumed = {end_hour} AS still_open"),
        )
    )


def compute_hourly_coverage(
    writes: DataFrame, listings: DataFrame, exchanges: Sequence[str] = EXCHANGES
) -> DataFrame:
    """For each tracked exchange and hour in the store's range, count the markets listed at hour end and those with writes."""
    hourly_writes = writes.select(*SERIES_KEY, period_number("ts", HOUR).alias("hour"))
    hour_range = hourly_writes.selectExpr("min(hour) AS first", "max(hour) AS last")
    hours = hour_range.selectExpr("explode(sequence(first, last)) AS hour")
    hours = hours.selectExpr(
        "hour", f"timestamp_micros((hour + 1) * {HOUR} - 1) AS hour_end"
    )
    exchange_hours = checkpoint_with_size(
        join_listings_as_of(hours, "hour_end", listings, exchanges)
    )

    listed_markets = get_listed_markets(listings, exchanges)
    tracked_writes = hourly_writes.filter(on_exchanges(exchanges) & has_quote()).join(
        exchange_hours.join_side(), ["exchange", "hour"]
    )
    market_bitmasks = _build_hour_bitmasks(
        tracked_writes, (*SERIES_KEY, "loaded_at")
    ).join(listed_markets, [*SERIES_KEY, "loaded_at"])
    covered_hours = market_bitmasks.selectExpr(
        "exchange", f"explode({_decode_hour_bitmask('mask')}) AS hour"
    )

    counts = (
        exchange_hours.rows.join(
            listed_markets.groupBy(*LISTING_KEY).agg(expr("count(*) AS n_listed")),
            list(LISTING_KEY),
            "left",
        )
        .join(
            covered_hours.groupBy("exchange", "hour").agg(
                expr("count(*) AS n_covered")
            ),
            ["exchange", "hour"],
            "left",
        )
        .fillna(0)
        .withColumn("hour_start", hour_start(col("hour")))
    )
    coverage_expr = "try_divide(n_covered, n_listed) AS coverage"
    return counts.selectExpr(
        "exchange", "hour_start", "n_listed", "n_covered", coverage_expr
    )


def _build_hour_bitmasks(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Encode the hours present in each group as one bit ``mask`` per 64-hour ``block``.

    This allows map-side aggregation and bounds the number of rows per group by the length of the time range.
    """
    by_block = df.groupBy(*group_keys, expr("shiftright(hour, 6) AS block"))
    return by_block.agg(expr("bit_or(shiftleft(1L, int(hour & 63))) AS mask"))


def _decode_hour_bitmask(mask_expr: str) -> str:
    return f"filter(sequence(block * 64, block * 64 + 63), (hour, bit) -> getbit({mask_expr}, bit) = 1)"
