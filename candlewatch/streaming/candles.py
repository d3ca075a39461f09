"""Streaming jobs over the candle store. Unless noted otherwise, files must arrive in ``candle_id`` order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, struct

from candlewatch.config import (
    CANDLE_KEY,
    DAY_HOURS,
    OHLCV_COLUMNS,
    SCREENED,
    SERIES_KEY,
    WEEK_HOURS,
    Profile,
)
from candlewatch.functions.market import exchange_rank, is_spike, on_exchanges
from candlewatch.functions.times import (
    DAY,
    HOUR,
    SECOND,
    elapsed_micros,
    floor_div,
    floor_hour,
    period_number,
)
from candlewatch.operators.cleaning import is_eligible
from candlewatch.operators.history import deduplicate_writes
from candlewatch.operators.joins import checkpoint_with_size
from candlewatch.operators.skew import transform_per_symbol
from candlewatch.operators.windows import (
    first_per_group,
    with_running_minima,
    with_running_sums,
)
from candlewatch.session import checkpoint, run_concurrently
from candlewatch.sources import layouts
from candlewatch.sources.history import to_history_rows
from candlewatch.sources.warehouse import (
    MIN_CANDLE_ID,
    Warehouse,
    LocationsLike,
    normalize_writes,
)
from candlewatch.streaming.runner import (
    CATCH_UP,
    BatchHandler,
    StreamOptions,
    run_stream,
)

# A write is late if it is stored more than this long after the start of its candle's hour.
LATE_AFTER = 2 * HOUR


def stream_candle_history(
    spark: SparkSession, where: LocationsLike, *, pace: StreamOptions = CATCH_UP
) -> DataFrame:
    """Add each incoming candle to the history exactly once, however late, and return the history with ``is_late``."""
    tables = Warehouse(spark, where)

    def append_to_history(batch_df: DataFrame, _: int) -> None:
        tables.history.add(
            to_history_rows(deduplicate_writes(batch_df), "store", "candle_id")
        )

    run_stream(
        tables,
        "stream_candle_history",
        arriving_writes(tables, pace),
        append_to_history,
        pace,
    )
    history_df = tables.history.candles("store").withColumn(
        "is_late", elapsed_micros("ts", "stored_at") > LATE_AFTER
    )
    return history_df.selectExpr(
        *CANDLE_KEY, *OHLCV_COLUMNS, "source_id AS candle_id", "is_late"
    )


def stream_peak_screen(
    spark: SparkSession,
    where: LocationsLike,
    *,
    pace: StreamOptions = CATCH_UP,
    profile: Profile = SCREENED,
) -> DataFrame:
    """Track each symbol's highest-volume hour, and append every new peak with its screening result to ``peaks``."""
    tables = Warehouse(spark, where)
    peaks_table = tables.appended(layouts.PEAKS)
    peak_state = tables.snapshot(layouts.CURRENT_PEAKS)
    sort_key = struct(
        expr("-volume"),
        "ts",
        exchange_rank(profile.preference),
        "exchange",
        "candle_id",
    )

    def filter_running_peaks(candles: DataFrame) -> DataFrame:
        ranked = with_running_minima(
            candles, ["symbol"], "candle_id", {"peak": sort_key}
        )
        return ranked.filter("candle_id = peak.candle_id").drop("peak")

    def update_peaks(candles: DataFrame, batch_id: int) -> None:
        symbols = checkpoint_with_size(candles.select("symbol").distinct())
        current_peaks = peak_state.read_near(symbols)
        if _has_batch(current_peaks, batch_id):
            return
        candidates = (
            candles.filter("volume IS NOT NULL")
            .withColumn("batch_id", lit(batch_id))
            .unionByName(current_peaks)
        )
        new_peaks = checkpoint_with_size(
            transform_per_symbol(
                candidates, filter_running_peaks, ["candle_id"]
            ).filter(f"batch_id = {batch_id}")
        )
        # Write the new peaks before publishing the state, which marks the batch as processed.
        peaks_table.add(new_peaks.rows)
        unchanged_peaks = peak_state.read_parts_of(new_peaks.rows).join(
            new_peaks.join_side(), "symbol", "left_anti"
        )
        peak_state.publish(
            unchanged_peaks.unionByName(
                first_per_group(new_peaks.rows, ["symbol"], desc("candle_id"))
            )
        )

    writes = arriving_writes(tables, pace).select(
        *CANDLE_KEY, "candle_id", "volume", is_spike(profile).alias("passes")
    )
    _run_on_new_candles(tables, "stream_peak_screen", writes, update_peaks, pace)
    return peaks_table.read()


def stream_series_readiness(
    spark: SparkSession,
    where: LocationsLike,
    *,
    pace: StreamOptions = CATCH_UP,
    profile: Profile = SCREENED,
) -> DataFrame:
    """Append each series to ``ready_series`` on the first write that gives it enough history to be scored."""
    tables = Warehouse(spark, where)
    ready_table = tables.appended(layouts.READY_SERIES)
    progress_table = tables.snapshot(layouts.SERIES_PROGRESS)

    def get_first_eligible_writes(df: DataFrame) -> DataFrame:
        sum_columns = {"n_candles": col("n_candles"), "total_volume": col("volume")}
        eligible = with_running_sums(df, SERIES_KEY, "candle_id", sum_columns).filter(
            is_eligible(profile)
        )
        return first_per_group(eligible, SERIES_KEY, "candle_id").filter(
            "ready_at IS NOT NULL"
        )

    def update_readiness(candles: DataFrame, batch_id: int) -> None:
        previous_totals = progress_table.read_parts_of(candles)
        if _has_batch(previous_totals, batch_id):
            return
        seed_rows = previous_totals.drop("batch_id").withColumn(
            "candle_id", lit(MIN_CANDLE_ID)
        )
        combined_df = candles.withColumn("n_candles", lit(1)).unionByName(
            seed_rows, allowMissingColumns=True
        )
        ready_table.add(
            transform_per_symbol(
                combined_df, get_first_eligible_writes, ["exchange", "candle_id"]
            )
        )
        totals = combined_df.groupBy(*SERIES_KEY).agg(
            expr("sum(n_candles) AS n_candles"), expr("sum(volume) AS volume")
        )
        progress_table.publish(totals.withColumn("batch_id", lit(batch_id)))

    writes = arriving_writes(tables, pace).filter(on_exchanges(profile.exchanges))
    writes = writes.selectExpr(
        *CANDLE_KEY, "candle_id", "volume", "stored_at AS ready_at"
    )
    _run_on_new_candles(
        tables, "stream_series_readiness", writes, update_readiness, pace
    )
    return ready_table.read()


def stream_week_totals(
    spark: SparkSession, where: LocationsLike, *, pace: StreamOptions = CATCH_UP
) -> DataFrame:
    """Maintain ``week_totals``: per-series aggregates over sliding one-week windows ending at each UTC midnight."""
    tables = Warehouse(spark, where)
    totals_table = tables.snapshot(layouts.WEEK_TOTALS)
    agg_funcs = {
        "n_candles": "sum",
        "total_volume": "sum",
        "top_high": "max",
        "bottom_low": "min",
    }
    agg_exprs = [expr(f"{func}({name}) AS {name}") for name, func in agg_funcs.items()]

    def update_totals(candles: DataFrame, batch_id: int) -> None:
        daily_groups = candles.withColumn("n_candles", lit(1)).groupBy(
            *SERIES_KEY, period_number("ts", DAY).alias("day")
        )
        windowed_df = daily_groups.agg(*agg_exprs).selectExpr(
            "*", f"explode(sequence(day + 1, day + {WEEK_HOURS // DAY_HOURS})) AS end"
        )
        partial_totals = windowed_df.selectExpr(
            *SERIES_KEY, f"timestamp_micros(end * {DAY}) AS week_end", *agg_funcs
        )
        previous_totals = totals_table.read_parts_of(partial_totals)
        if not _has_batch(previous_totals, batch_id):
            totals = (
                partial_totals.unionByName(previous_totals.drop("batch_id"))
                .groupBy(*SERIES_KEY, "week_end")
                .agg(*agg_exprs)
            )
            totals_table.publish(totals.withColumn("batch_id", lit(batch_id)))

    measure_exprs = ("volume AS total_volume", "high AS top_high", "low AS bottom_low")
    writes = (
        arriving_writes(tables, pace)
        .filter(on_exchanges())
        .selectExpr(*CANDLE_KEY, "candle_id", *measure_exprs)
    )
    _run_on_new_candles(tables, "stream_week_totals", writes, update_totals, pace)
    return totals_table.read().drop("batch_id")


def stream_arrival_lag(
    spark: SparkSession, where: LocationsLike, *, pace: StreamOptions = CATCH_UP
) -> DataFrame:
    """Maintain ``arrival_lag``: counts of early and late writes per exchange and hour.

    Files may arrive in any order.
    """
    tables = Warehouse(spark, where)
    lag_table = tables.snapshot(layouts.ARRIVAL_LAG)
    writes = arriving_writes(tables, pace).withColumn(
        "lag", elapsed_micros("ts", "stored_at")
    )
    hourly_stats = writes.groupBy("exchange", floor_hour("ts").alias("hour_start")).agg(
        expr("count(*) AS n_writes"),
        expr(f"count_if(lag < {HOUR}) AS n_open"),
        expr(f"count_if(lag > {LATE_AFTER}) AS n_late"),
        floor_div(F.max("lag"), SECOND).alias("max_lag_seconds"),
    )
    run_stream(
        tables,
        "stream_arrival_lag",
        hourly_stats,
        lambda batch_df, _: lag_table.publish(batch_df),
        pace,
        "complete",
    )
    return lag_table.read()


def arriving_writes(tables: Warehouse, pace: StreamOptions) -> DataFrame:
    """Read the candle store as a stream of normalized writes."""
    return normalize_writes(
        tables.input_stream(layouts.STORED_CANDLES, pace.files_per_batch)
    )


def _run_on_new_candles(
    tables: Warehouse,
    name: str,
    writes: DataFrame,
    handle_batch: BatchHandler,
    pace: StreamOptions,
) -> None:
    """Deduplicate candles within and across batches, and pass the first write of each to ``handle_batch``.

    A batch replayed after a restart yields the same candles as its first attempt.
    """
    seen_table = tables.appended(layouts.seen_candles_layout(name))

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming = checkpoint_with_size(deduplicate_writes(batch_df))
        candles = incoming.rows
        if seen_table.exists():
            seen_candles = incoming.join_side(
                seen_table.read_near(incoming).filter(f"batch_id < {batch_id}")
            )
            candles = checkpoint(
                candles.join(seen_candles, list(CANDLE_KEY), "left_anti")
            )
        run_concurrently(
            tables.spark,
            lambda: seen_table.add(candles.withColumn("batch_id", lit(batch_id))),
            lambda: handle_batch(candles, batch_id),
        )

    run_stream(tables, name, writes, deduplicate_batch, pace)


def _has_batch(df: DataFrame, batch_id: int) -> bool:
    return not df.filter(f"batch_id = {batch_id}").isEmpty()
