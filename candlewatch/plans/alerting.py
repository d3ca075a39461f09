"""The alert feed and reports on market activity around recorded alerts."""

from pyspark.sql import DataFrame, SparkSession

from candlewatch.config import (
    CANDLE_KEY,
    DAY_HOURS,
    OHLCV_COLUMNS,
    SERIES_KEY,
    WEEK_HOURS,
)
from candlewatch.functions.times import HOUR, elapsed_micros, floor_div
from candlewatch.operators import alerts
from candlewatch.operators.intervals import AnchorInterval, transform_intervals
from candlewatch.operators.joins import checkpoint_with_size
from candlewatch.sources import layouts
from candlewatch.sources.warehouse import Warehouse, LocationsLike

_AROUND_ALERT = AnchorInterval(
    "detected_at", hours_before=WEEK_HOURS, hours_after=DAY_HOURS
)


def alert_feed(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Return the public feed: every recorded alert as display text with its chart ticker, newest first."""
    return alerts.feed(Warehouse(spark, where).alerts())


def alert_feed_export(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Overwrite ``feed/current`` with the feed as JSON Lines, then read back and return the exported rows."""
    tables = Warehouse(spark, where)
    return alerts.parse_feed_lines(
        tables.export(layouts.FEED).replace(alerts.format_feed_lines(tables.alerts()))
    )


def alert_activity(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Count alerts per exchange and day, with a running total. Duplicates violate the one-alert-per-symbol rule."""
    return alerts.summarize_daily_activity(Warehouse(spark, where).alerts())


def alert_chart_candles(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Return the candles from one week before to one day after each alert, for charting."""
    tables = Warehouse(spark, where)
    offset_hours = (
        floor_div(elapsed_micros("detected_at", "ts"), HOUR)
        .cast("int")
        .alias("offset_hours")
    )

    def select_chart_columns(candles: DataFrame) -> DataFrame:
        return candles.select("alert_id", *CANDLE_KEY, offset_hours, *OHLCV_COLUMNS)

    return transform_intervals(
        tables.writes(), tables.alerts(), _AROUND_ALERT, select_chart_columns
    )


def alert_outcomes(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Return each alert's pump hour, detection delay, price rise and subsequent dump."""
    tables = Warehouse(spark, where)
    recorded_alerts = tables.alerts()
    detections = recorded_alerts.select(*alerts.DETECTION_KEY).distinct()
    outcomes = checkpoint_with_size(
        transform_intervals(
            tables.writes(), detections, _AROUND_ALERT, alerts.measure_pump_and_dump
        )
    )
    alerts_with_outcomes = recorded_alerts.join(
        outcomes.join_side(), list(alerts.DETECTION_KEY)
    )
    return alerts_with_outcomes.select(
        "alert_id", *SERIES_KEY, "pump_ts", "delay_hours", "rise", "dump"
    )
