"""Deduplicate the store's raw writes into the history: one candle per exchange, symbol and timestamp."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, timestamp_micros

from candlewatch.config import CANDLE_KEY, OHLCV_COLUMNS, SERIES_KEY
from candlewatch.functions.market import finite_or_null, is_true
from candlewatch.functions.times import (
    HOUR,
    elapsed_micros,
    from_micros,
    timestamp_literal,
    period_number,
    utc_date,
)
from candlewatch.operators.skew import (
    Transform,
    aggregate_per_symbol,
    transform_split_symbols,
    get_daily_counts_and_hot_symbols,
    partition_evenly_by_day,
    estimate_size_and_hot_symbols,
    split_hot,
    estimate_sort_partitions,
)
from candlewatch.operators.windows import with_running_sums
from candlewatch.session import HOT_ROWS_CONF, checkpoint, get_setting

_DAY_CANDLE_KEY = ("day", "symbol", "exchange", "ts")


class TimeRange(NamedTuple):
    """The earliest and latest timestamps in a table."""

    first: datetime
    last: datetime


def get_time_range(df: DataFrame, column: str = "ts") -> TimeRange:
    """Return the range of a timestamp column. If ``df`` is empty, both bounds are the Unix epoch."""
    bounds = df.selectExpr(
        f"unix_micros(min({column}))", f"unix_micros(max({column}))"
    ).collect()[0]
    return TimeRange(*(from_micros(bound or 0) for bound in bounds))


def filter_trailing_window(
    candles: DataFrame, as_of: datetime, hours: int | None
) -> DataFrame:
    """Return the candles with ``as_of - hours < ts <= as_of``, or all candles up to ``as_of`` if ``hours`` is None."""
    candles = candles.filter(col("ts") <= timestamp_literal(as_of))
    return (
        candles
        if hours is None
        else candles.filter(
            col("ts") > timestamp_literal(as_of - timedelta(hours=hours))
        )
    )


def deduplicate_writes(
    writes: DataFrame, keys: Sequence[str] = CANDLE_KEY
) -> DataFrame:
    """Deduplicate writes by ``keys``, keeping the full row with the lowest ``candle_id``.

    Using ``min_by`` per column keeps this a hash aggregation, which combines duplicates before the shuffle.
    """
    value_cols = (name for name in writes.columns if name not in (*keys, "candle_id"))
    agg_exprs = [f"min_by({name}, candle_id) AS {name}" for name in value_cols] + [
        "min(candle_id) AS candle_id"
    ]
    return writes.groupBy(*keys).agg(*map(expr, agg_exprs))


def transform_history(
    writes: DataFrame,
    transform: Transform,
    order: Sequence[str] = ("exchange", "ts"),
    hot: Sequence[str] | None = None,
    keep_apart: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Apply a per-symbol ``transform`` to ``deduplicate_writes(writes)``, with one shuffle and one sort for both steps.

    Hot (skewed) symbols are deduplicated separately. If the result is small enough, as with over-polled symbols, it is
    unioned with the rest unless ``keep_apart`` is set. Otherwise ``transform`` receives it range-partitioned by ``order``.
    ``tasks`` is the partition count for the other symbols. If omitted, it is estimated during hot symbol detection
    so that the sort fits in memory; if ``hot`` is already provided, Spark chooses the count.
    """
    if hot is None:
        n_writes, hot = estimate_size_and_hot_symbols(writes)
        tasks = tasks or estimate_sort_partitions(writes, n_writes)
    regular_df, hot_df = split_hot(writes, hot)
    if hot_df is not None:
        hot_df = checkpoint(deduplicate_writes(hot_df))
        if not keep_apart and hot_df.count() <= get_setting(
            writes.sparkSession, HOT_ROWS_CONF
        ):
            regular_df = regular_df.unionByName(hot_df)
            hot_df = None
    is_duplicate = expr(
        "ts <=> lag(ts) OVER (PARTITION BY symbol, exchange ORDER BY ts, candle_id)"
    )
    regular_df = (
        regular_df.repartition(tasks, "symbol")
        if tasks
        else regular_df.repartition("symbol")
    )
    candles = regular_df.withColumn("is_repeat", is_duplicate).filter("NOT is_repeat")
    return transform_split_symbols(candles.drop("is_repeat"), hot_df, transform, order)


def get_hourly_first_writes(
    writes: DataFrame, hot: Sequence[str] | None = None
) -> DataFrame:
    """Return the writes that had their candle's lowest ID as of the end of the hour in which they were stored.

    If IDs increase with ``stored_at``, these are just the first writes. A superseding write is flagged ``takes_over``.
    """

    def filter_running_min_id(df: DataFrame) -> DataFrame:
        hourly_df = deduplicate_writes(
            df.withColumn("hour", period_number("stored_at", HOUR)),
            (*CANDLE_KEY, "hour"),
        )
        window_sql = "OVER (PARTITION BY symbol, exchange, ts ORDER BY hour)"
        running_min_df = hourly_df.selectExpr(
            "*",
            f"min(candle_id) {window_sql} AS lowest",
            f"count(*) {window_sql} > 1 AS takes_over",
        )
        return running_min_df.filter("candle_id = lowest").drop("hour", "lowest")

    return aggregate_per_symbol(writes, filter_running_min_id, hot)


def to_candle_versions(writes: DataFrame) -> DataFrame:
    """Convert writes to the input schema of ``merge_candle_versions``. A write is closed if stored after its hour ended."""
    is_closed = (elapsed_micros("ts", "stored_at") >= HOUR).alias("is_closed")
    return writes.select(
        *CANDLE_KEY,
        *OHLCV_COLUMNS,
        "candle_id",
        is_closed,
        col("candle_id").alias("first_id"),
    )


def merge_candle_versions(versions: DataFrame) -> DataFrame:
    """Return each candle's first closed write, or its latest open write if none is closed.

    The result keeps the input columns, so writes can be merged incrementally and in any order. It also includes each
    candle's UTC ``day`` and is partitioned by it, so writing to a day-partitioned table needs no further shuffle.
    Most candles are written only once, so only hot symbols benefit from map-side aggregation.
    """
    versions = versions.withColumn("day", utc_date("ts"))
    daily_counts, hot = get_daily_counts_and_hot_symbols(versions)
    if hot:
        is_hot = is_true(col("symbol").isin(*hot))
        versions = versions.filter(~is_hot).unionByName(
            _select_preferred_versions(versions.filter(is_hot))
        )
    return _select_preferred_versions(
        partition_evenly_by_day(versions, daily_counts, *CANDLE_KEY), "task"
    )


def to_float32(candles: DataFrame) -> DataFrame:
    """Cast the OHLCV columns to single precision. Values that overflow become null."""
    return candles.withColumns(
        {name: finite_or_null(col(name).cast("float")) for name in OHLCV_COLUMNS}
    )


def get_earliest_candles(candles: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` candles of each series, numbered from 1."""
    numbered_df = with_running_sums(
        candles, SERIES_KEY, "ts", {"candle_no": lit(1)}
    ).filter(f"candle_no <= {limit}")
    return numbered_df.selectExpr(
        *CANDLE_KEY, "int(candle_no) AS candle_no", *OHLCV_COLUMNS
    )


def resample_daily(candles: DataFrame) -> DataFrame:
    """Resample to one candle per series and UTC date. All OHLCV aggregations ignore nulls."""
    grouped_by_day = candles.groupBy(*SERIES_KEY, utc_date("ts").alias("candle_date"))
    return grouped_by_day.agg(
        *_build_ohlcv_aggregations(), expr("count(*) AS n_candles")
    )


def resample_candles(candles: DataFrame, hours: int) -> DataFrame:
    """Resample to one candle per series and epoch-aligned period of ``hours``. All OHLCV aggregations ignore nulls."""
    period_start = timestamp_micros(period_number("ts", hours * HOUR) * (hours * HOUR))
    resampled_df = candles.groupBy(*SERIES_KEY, period_start.alias("start")).agg(
        *_build_ohlcv_aggregations()
    )
    return resampled_df.withColumnRenamed("start", "ts").withColumn(
        "volume", finite_or_null(col("volume"))
    )


def _select_preferred_versions(versions: DataFrame, *partition_cols: str) -> DataFrame:
    """Select one version per candle. Using structs forces a sort aggregation, avoiding a per-task hash table of candles."""
    version_sql = f"struct({', '.join(OHLCV_COLUMNS)}, candle_id)"
    first_closed_sql = f"min_by({version_sql}, candle_id) FILTER (WHERE is_closed)"
    latest_sql = f"max_by({version_sql}, candle_id)"
    candles = versions.groupBy(*_DAY_CANDLE_KEY, *partition_cols).agg(
        expr(f"if(bool_or(is_closed), {first_closed_sql}, {latest_sql}) AS winner"),
        expr("bool_or(is_closed) AS is_closed"),
        expr("min(first_id) AS first_id"),
    )
    return candles.select(*CANDLE_KEY, "winner.*", "is_closed", "first_id", "day")


def _build_ohlcv_aggregations() -> list[Column]:
    return [
        expr("min_by(open, ts) FILTER (WHERE open IS NOT NULL) AS open"),
        expr("max(high) AS high"),
        expr("min(low) AS low"),
        expr("max_by(close, ts) FILTER (WHERE close IS NOT NULL) AS close"),
        expr("sum(volume) AS volume"),
    ]
