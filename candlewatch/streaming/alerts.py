"""Streaming jobs over the alert table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode

from candlewatch.config import CANDLE_KEY, DAY_HOURS, SERIES_KEY
from candlewatch.functions.times import add_hours
from candlewatch.operators.alerts import DETECTION_KEY, first_alerts
from candlewatch.operators.history import deduplicate_writes
from candlewatch.operators.intervals import AnchorInterval, transform_intervals
from candlewatch.operators.joins import SizedDataFrame, checkpoint_with_size
from candlewatch.session import run_concurrently
from candlewatch.sources import layouts
from candlewatch.sources.tables import AppendTable
from candlewatch.sources.warehouse import Warehouse, LocationsLike, normalize_alerts
from candlewatch.streaming.candles import arriving_writes
from candlewatch.streaming.runner import CATCH_UP, StreamOptions, run_stream

_DAY_AFTER_ALERT = AnchorInterval("detected_at", hours_after=DAY_HOURS)


def stream_first_alerts(
    spark: SparkSession, where: LocationsLike, *, pace: StreamOptions = CATCH_UP
) -> DataFrame:
    """Append each symbol's first alert to ``first_alerts`` exactly once, for downstream subscribers.

    Files must arrive in time order, and alerts from the same run must arrive together.
    """
    tables = Warehouse(spark, where)
    first_alerts_table = tables.appended(layouts.FIRST_ALERTS)

    def append_first_alerts(batch_df: DataFrame, _: int) -> None:
        first_alerts_table.add(first_alerts(batch_df))

    run_stream(
        tables,
        "stream_first_alerts",
        _read_alert_stream(tables, pace),
        append_first_alerts,
        pace,
    )
    return first_alerts_table.read()


def stream_alert_followup(
    spark: SparkSession, where: LocationsLike, *, pace: StreamOptions = CATCH_UP
) -> DataFrame:
    """Append the candles from the 24 hours after each alert to ``alert_followup``, to track the post-pump dump.

    Either stream may lead by any amount: both sides are persisted, and new rows are joined against the other side.
    """
    tables = Warehouse(spark, where)
    alert_state = tables.appended(layouts.FOLLOWED_ALERTS)
    candle_state = tables.appended(layouts.FOLLOWED_CANDLES)
    followup_table = tables.appended(layouts.ALERT_FOLLOWUP)

    def join_batch(batch_df: DataFrame, _: int) -> None:
        alerts = batch_df.filter("alert_id IS NOT NULL").select(
            "alert_id", *DETECTION_KEY
        )
        writes = batch_df.filter("alert_id IS NULL").drop("alert_id", "detected_at")
        new_alerts, new_candles = run_concurrently(
            spark,
            lambda: checkpoint_with_size(alert_state.absent(alerts)),
            lambda: checkpoint_with_size(
                candle_state.absent(deduplicate_writes(writes))
            ),
        )

        existing_candles = _filter_by_series_and_days(
            candle_state, new_alerts, "detected_at", DAY_HOURS
        )
        matches = _join_post_alert_candles(
            new_alerts.rows, new_candles.rows.unionByName(existing_candles)
        )
        if alert_state.exists():
            matches = matches.unionByName(
                _join_post_alert_candles(
                    _filter_by_series_and_days(
                        alert_state, new_candles, "ts", -DAY_HOURS
                    ),
                    new_candles.rows,
                )
            )
        # Write the matches before updating either state table, so that a failure cannot lose them.
        followup_table.add(matches)
        run_concurrently(
            spark,
            lambda: alert_state.append(new_alerts.rows),
            lambda: candle_state.append(new_candles.rows),
        )

    writes = arriving_writes(tables, pace).select(
        *CANDLE_KEY, "candle_id", "low", "close", "volume"
    )
    combined_stream = writes.unionByName(
        _read_alert_stream(tables, pace), allowMissingColumns=True
    )
    run_stream(tables, "stream_alert_followup", combined_stream, join_batch, pace)
    return followup_table.read()


def _read_alert_stream(tables: Warehouse, pace: StreamOptions) -> DataFrame:
    return normalize_alerts(
        tables.input_stream(layouts.STORED_ALERTS, pace.files_per_batch)
    )


def _filter_by_series_and_days(
    state_table: AppendTable, incoming: SizedDataFrame, time_col: str, hours: int
) -> DataFrame:
    """Read the state of the incoming series from the day partitions of ``time_col`` and ``time_col`` plus ``hours``."""
    endpoints = explode(array(time_col, add_hours(time_col, hours))).alias(
        state_table.layout.parts.column
    )
    return incoming.narrow(
        state_table.read_parts_of(incoming.rows.select(endpoints)), *SERIES_KEY
    )


def _join_post_alert_candles(alerts: DataFrame, candles: DataFrame) -> DataFrame:
    return transform_intervals(
        candles, alerts, _DAY_AFTER_ALERT, lambda joined_df: joined_df
    )
