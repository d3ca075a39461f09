"""Streaming job that runs screened detection after each hour of incoming candles."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from candlewatch.config import CURRENT_MODEL, SCREENED, Profile
from candlewatch.functions.market import is_spike
from candlewatch.functions.times import HOUR, hour_start, period_number
from candlewatch.models.trees import TreeModel, filter_flagged
from candlewatch.operators.alerts import filter_never_alerted
from candlewatch.operators.history import get_hourly_first_writes
from candlewatch.operators.joins import SizedDataFrame, checkpoint_with_size
from candlewatch.operators.replay import hourly_features
from candlewatch.operators.skew import get_hot_symbol_threshold
from candlewatch.operators.windows import first_per_group
from candlewatch.plans.detection import load_model, record_alerts
from candlewatch.session import checkpoint, run_concurrently
from candlewatch.sources import layouts
from candlewatch.sources.history import to_history_rows
from candlewatch.sources.warehouse import Warehouse, LocationsLike
from candlewatch.streaming.candles import arriving_writes
from candlewatch.streaming.runner import CATCH_UP, StreamOptions, run_stream


def stream_detect(
    spark: SparkSession,
    where: LocationsLike,
    *,
    model_name: str = CURRENT_MODEL,
    pace: StreamOptions = CATCH_UP,
    profile: Profile = SCREENED,
    close_last_hour: bool = False,
) -> DataFrame:
    """Store incoming candles and score the history after each arrival hour, raising at most one alert per symbol.

    Files must arrive in ``stored_at`` order. An hour is complete once a write from a later hour arrives, so
    a catch-up run leaves its last hour open for the next run. Set ``close_last_hour`` if no more data is expected
    for that hour. A trial run is never resumed, so it always closes that hour. Returns all alerts raised by jobs.
    """
    tables = Warehouse(spark, where)
    detector = _HourlyDetector(tables, load_model(tables, model_name), profile)
    run_stream(
        tables,
        "stream_detect",
        arriving_writes(tables, pace),
        detector.take_batch,
        pace,
    )
    if (close_last_hour or tables.is_trial) and not pace.every:
        detector.close_open_hour()
    return tables.raised_alerts().select("symbol", "exchange", "detected_at")


class _BatchSummary(NamedTuple):
    """A single-pass summary of a batch: its arrival hours, its hot symbols and a ``spikes`` flag per symbol."""

    hours: list[int]
    hot: list[str]
    symbols: DataFrame


class _HourlyDetector:
    """Scores each batch's hours incrementally, only for symbols whose prediction the batch can change.

    The state persisted between batches is the symbols that have ever spiked, the open hour and that hour's flags.
    """

    def __init__(self, tables: Warehouse, model: TreeModel, profile: Profile) -> None:
        self._spark = tables.spark
        self._tables = tables
        self._model = model
        self._profile = profile
        self._spiked = tables.appended(layouts.SPIKED_SYMBOLS)
        self._progress = tables.snapshot(layouts.DETECTION_PROGRESS)

    def take_batch(self, writes: DataFrame, _: int) -> None:
        progress_df = self._progress.read()
        open_hours = [row.open_hour for row in progress_df.take(1)]
        summary = self._tally(writes, is_first=not open_hours)
        candidates, _ = run_concurrently(
            self._spark,
            lambda: self._suspects(summary.symbols),
            lambda: self._tables.history.add(
                to_history_rows(
                    get_hourly_first_writes(writes, summary.hot), "store", "candle_id"
                )
            ),
        )
        if not summary.hours:
            return
        hours = sorted({*open_hours, *summary.hours})
        retained_flags = _get_open_hour_flags(progress_df).join(
            candidates.join_side(), "symbol", "left_anti"
        )
        flags = self._first_flags(candidates, hours).unionByName(retained_flags)
        self._record(flags.filter(f"hour < {hours[-1]}"))
        sentinel_df = self._spark.sql(f"SELECT {hours[-1]} AS hour")
        open_hour_df = flags.filter(f"hour = {hours[-1]}").unionByName(
            sentinel_df, allowMissingColumns=True
        )
        self._progress.publish(open_hour_df.withColumnRenamed("hour", "open_hour"))

    def close_open_hour(self) -> None:
        flags = _get_open_hour_flags(self._progress.read())
        if not flags.isEmpty():
            self._record(flags)

    def _tally(self, writes: DataFrame, is_first: bool) -> _BatchSummary:
        """Aggregate by symbol and by hour in one pass, because Spark rereads all of a batch's columns on every action."""
        df = writes.withColumns(
            {"hour": period_number("stored_at", HOUR), "is_new": lit(True)}
        )
        if is_first:
            # On the first batch, also pick up spikes from any history written by other jobs.
            df = df.unionByName(self._tables.history.writes(), allowMissingColumns=True)
        df = df.withColumn("spikes", is_spike(self._profile))
        agg_exprs = (
            "grouping(symbol) = 1 AS by_hour",
            "bool_or(spikes) AS spikes",
            "count(is_new) AS n",
        )
        totals = checkpoint(
            df.groupingSets([["symbol"], ["hour"]], "symbol", "hour").agg(
                *map(expr, agg_exprs)
            )
        )
        hourly_counts = totals.filter("by_hour AND n > 0").collect()
        symbol_stats = totals.filter("NOT by_hour")
        hot_threshold = get_hot_symbol_threshold(
            writes, sum(row.n for row in hourly_counts)
        )
        hot_rows = symbol_stats.filter(
            f"symbol IS NOT NULL AND n > {hot_threshold}"
        ).collect()
        return _BatchSummary(
            [row.hour for row in hourly_counts],
            [row.symbol for row in hot_rows],
            symbol_stats.select("symbol", "spikes"),
        )

    def _suspects(self, symbols: DataFrame) -> SizedDataFrame:
        """Record new spikes, and return the batch's symbols that have ever spiked but never triggered an alert."""
        batch_symbols = checkpoint_with_size(symbols)
        self._spiked.add(batch_symbols.rows.filter("spikes"))
        spiked_symbols = self._spiked.read().join(
            batch_symbols.join_side(), "symbol", "left_semi"
        )
        return checkpoint_with_size(
            filter_never_alerted(
                spiked_symbols, batch_symbols.narrow(self._tables.alerts(), "symbol")
            )
        )

    def _first_flags(self, candidates: SizedDataFrame, hours: list[int]) -> DataFrame:
        writes = checkpoint(
            self._tables.history.writes().join(
                candidates.join_side(), "symbol", "left_semi"
            )
        )
        flags = filter_flagged(
            hourly_features(writes, self._profile, hours), self._model
        )
        return checkpoint(
            first_per_group(
                flags.select("symbol", "exchange", "hour"), ["symbol"], "hour"
            )
        )

    def _record(self, flags: DataFrame) -> None:
        record_alerts(
            self._tables,
            flags.withColumn("detected_at", hour_start(col("hour"))),
            self._profile,
        )


def _get_open_hour_flags(progress_df: DataFrame) -> DataFrame:
    return progress_df.filter("symbol IS NOT NULL").selectExpr(
        "symbol", "exchange", "open_hour AS hour"
    )
