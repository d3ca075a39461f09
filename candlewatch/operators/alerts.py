"""Generate one alert per coin, and summarize and format existing alerts."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, min_by, struct, when

from candlewatch.config import DAY_HOURS, EXCHANGES, SERIES_KEY
from candlewatch.functions import display
from candlewatch.functions.market import exchange_rank, is_true
from candlewatch.functions.times import (
    HOUR,
    elapsed_micros,
    floor_div,
    floor_hour,
    format_display,
    timestamp_literal,
    utc_date,
)
from candlewatch.operators.windows import (
    first_per_group,
    with_row_number,
    with_group_aggregates,
)

DETECTION_KEY = (*SERIES_KEY, "detected_at")
FEED_FIELDS = ("pair", "exchange_label", "detected")


def filter_never_alerted(df: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the rows whose symbol has never had an alert on any exchange."""
    return df.join(alerts.select("symbol").distinct(), "symbol", "left_anti")


def with_alert_status(df: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add ``already_alerted``, which is true if the symbol has an alert on any exchange."""
    alerted_df = alerts.selectExpr("symbol", "true AS already_alerted").distinct()
    return df.join(alerted_df, "symbol", "left").withColumn(
        "already_alerted", is_true(col("already_alerted"))
    )


def to_alerts(
    flagged_df: DataFrame, run_time: datetime, exchanges: Sequence[str] = EXCHANGES
) -> DataFrame:
    """Create one alert per flagged symbol on its preferred exchange, with ``run_time`` truncated to the hour."""
    series_df = flagged_df.select(*SERIES_KEY, "probability")
    preferred_df = first_per_group(
        series_df, ["symbol"], exchange_rank(exchanges), "exchange"
    )
    return preferred_df.select(
        "symbol",
        "exchange",
        floor_hour(timestamp_literal(run_time)).alias("detected_at"),
        "probability",
    )


def first_alerts(alerts: DataFrame) -> DataFrame:
    """Return the earliest alert for each symbol. Concurrent writers may have recorded duplicates."""
    return first_per_group(
        alerts, ["symbol"], "detected_at", exchange_rank(), "exchange", "alert_id"
    )


def summarize_daily_activity(alerts: DataFrame) -> DataFrame:
    """Count first and repeated alerts per exchange and day, with a running total of alerted coins."""

    def count_per_day(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy("exchange", utc_date("detected_at").alias("alert_date")).agg(
            count("*").alias(count_col)
        )

    first_counts_df = count_per_day(first_alerts(alerts), "n_first")
    daily_df = (
        count_per_day(alerts, "n_alerts")
        .join(first_counts_df, ["exchange", "alert_date"], "left")
        .fillna(0)
    )
    running_total_sql = "sum(n_first) OVER (PARTITION BY exchange ORDER BY alert_date) AS n_coins_to_date"
    return daily_df.selectExpr(
        "exchange",
        "alert_date",
        "n_first",
        "n_alerts - n_first AS n_repeated",
        running_total_sql,
    )


def summarize_flagged_spans(
    flagged_df: DataFrame, exchanges: Sequence[str] = EXCHANGES
) -> DataFrame:
    """Return each symbol's first flagged exchange, first and last ``as_of``, and number of days flagged."""
    return flagged_df.groupBy("symbol").agg(
        min_by("exchange", struct("as_of", exchange_rank(exchanges))).alias("exchange"),
        expr("min(as_of) AS first_as_of"),
        expr("max(as_of) AS last_as_of"),
        expr("count(DISTINCT as_of) AS n_days"),
    )


def measure_pump_and_dump(candles: DataFrame) -> DataFrame:
    """Find the highest-volume hour up to each detection, and measure its price rise and the drop over the next day."""
    before_alert_sql = "ts <= detected_at AND volume IS NOT NULL"
    max_volume_candle = expr(
        f"min(if({before_alert_sql}, struct(-volume AS quietness, ts, open, high), NULL))"
    )
    with_pump_df = with_group_aggregates(
        candles, DETECTION_KEY, {"pump": max_volume_candle}
    ).filter("pump IS NOT NULL")
    is_within_next_day = elapsed_micros("pump.ts", "ts").between(1, DAY_HOURS * HOUR)
    pumps_df = with_pump_df.groupBy(*DETECTION_KEY, expr("pump.ts AS pump_ts")).agg(
        expr("first(pump.open) AS open"),
        expr("first(pump.high) AS high"),
        F.min(when(is_within_next_day, col("low"))).alias("lowest"),
    )
    return pumps_df.select(
        *DETECTION_KEY,
        "pump_ts",
        floor_div(elapsed_micros("pump_ts", "detected_at"), HOUR)
        .cast("int")
        .alias("delay_hours"),
        expr("try_divide(high, open) - 1 AS rise"),
        expr("try_divide(lowest, high) - 1 AS dump"),
    )


def feed(alerts: DataFrame) -> DataFrame:
    """Format every alert for display, ranked from newest to oldest."""
    feed_df = _with_feed_fields(with_row_number(alerts, "feed_rank", *_newest_first()))
    return feed_df.select(
        "alert_id",
        "feed_rank",
        *FEED_FIELDS,
        display.ticker("exchange_label", "pair").alias("ticker"),
        display.headline(*FEED_FIELDS).alias("headline"),
    )


def format_feed_lines(alerts: DataFrame) -> DataFrame:
    """Format the feed as JSON lines in a ``value`` column, globally sorted across partitions."""
    return _with_feed_fields(alerts.orderBy(*_newest_first())).select(
        display.format_feed_line(*FEED_FIELDS).alias("value")
    )


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Number lines consecutively across text files in file name order, and parse the three feed fields."""
    with_position_df = lines.selectExpr(
        "value",
        "_metadata.file_name",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS place_in_block",
    )
    numbered_df = with_row_number(
        with_position_df, "line_no", "file_name", "file_block_start", "place_in_block"
    )
    parsed_df = numbered_df.selectExpr(
        "line_no", "value AS line_text", "from_json(value, 'array<string>') AS fields"
    )
    return parsed_df.selectExpr(
        "line_no",
        "line_text",
        *(f"fields[{i}] AS {name}" for i, name in enumerate(FEED_FIELDS)),
    )


def _newest_first() -> tuple:
    return desc("detected_at"), "symbol", "alert_id"


def _with_feed_fields(alerts: DataFrame) -> DataFrame:
    field_exprs = (
        display.compact_symbol("symbol"),
        display.exchange_label("exchange"),
        format_display("detected_at"),
    )
    return alerts.withColumns(dict(zip(FEED_FIELDS, field_exprs)))
