"""Jobs that load and maintain the candle tables and report on their data quality."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from candlewatch.config import CANDLE_KEY, OHLCV_COLUMNS, WEEK_HOURS
from candlewatch.functions.times import timestamp_literal, utc_date
from candlewatch.operators import exports, history, quality
from candlewatch.operators.skew import ensure_parallelism
from candlewatch.session import checkpoint, run_concurrently
from candlewatch.sources import layouts
from candlewatch.sources.history import to_history_rows
from candlewatch.sources.warehouse import Warehouse, LocationsLike


def candle_history(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Load each candle's first write from the raw store into the history table and return its store-sourced rows."""
    tables = Warehouse(spark, where)
    tables.history.load(
        to_history_rows(history.deduplicate_writes(tables.store), "store", "candle_id")
    )
    return tables.history.candles("store").selectExpr(
        *CANDLE_KEY, *OHLCV_COLUMNS, "source_id AS candle_id"
    )


def import_candle_exports(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Import JSON Lines dumps into the history and return their candles. Malformed lines go to ``rejected_lines``."""
    tables = Warehouse(spark, where)
    parsed = checkpoint(
        exports.parse(ensure_parallelism(tables.input(layouts.CANDLE_EXPORTS)))
    )
    candles = exports.candles(parsed)
    run_concurrently(
        spark,
        lambda: tables.appended(layouts.REJECTED_LINES).add(
            parsed.filter("reason IS NOT NULL")
        ),
        lambda: tables.history.add(to_history_rows(candles, "export", "line_id")),
    )
    return candles


def upsert_open_candles(
    spark: SparkSession, where: LocationsLike, *, stored_since: datetime | None = None
) -> DataFrame:
    """Upsert writes into ``settled_candles``, where a closed candle replaces one fetched while still open.

    Pass ``stored_since`` to merge only recent writes. Only the affected date partitions are rewritten. Other
    jobs read these candles instead of the first writes when ``settled`` is set in their locations.
    """
    tables = Warehouse(spark, where)
    table = tables.snapshot(layouts.SETTLED_CANDLES)
    writes = (
        tables.store.filter(col("stored_at") >= timestamp_literal(stored_since))
        if stored_since
        else tables.store
    )
    table.publish(
        history.merge_candle_versions(
            table.read_parts_of(writes).unionByName(history.to_candle_versions(writes))
        )
    )
    return (
        table.read()
        .withColumn("replaced", expr("candle_id <> first_id"))
        .drop("first_id")
    )


def expire_old_candles(
    spark: SparkSession, where: LocationsLike, *, hours: int = WEEK_HOURS
) -> DataFrame:
    """Split the store into ``live_candles`` and ``archived_candles``, and count both per exchange and day.

    The archive is written first, so an interrupted run loses no data. The store itself is not modified.
    """
    tables = Warehouse(spark, where)
    stored = tables.input(layouts.STORED_CANDLES)
    is_live = col("ts") > timestamp_literal(
        history.get_time_range(stored).last - timedelta(hours=hours)
    )
    archive = tables.appended(layouts.ARCHIVED_CANDLES)
    archive.add(stored.filter(~is_live))
    live = tables.snapshot(layouts.LIVE_CANDLES).replace(stored.filter(is_live))
    combined = live.withColumn("is_live", lit(True)).unionByName(
        archive.read().withColumn("is_live", lit(False))
    )
    return combined.groupBy("exchange", utc_date("ts").alias("candle_date")).agg(
        expr("count_if(is_live) AS n_live"), expr("count_if(NOT is_live) AS n_archived")
    )


def invalid_candles(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Split the store into ``valid_candles`` and ``invalid_candles``, and return the invalid rows' quality flags."""
    tables = Warehouse(spark, where)
    flagged = quality.with_quality_flags(tables.input(layouts.STORED_CANDLES))
    is_invalid = expr(" OR ".join(quality.QUALITY_FLAGS))
    invalid, _ = run_concurrently(
        spark,
        lambda: tables.snapshot(layouts.INVALID_CANDLES).replace(
            flagged.filter(is_invalid)
        ),
        lambda: tables.snapshot(layouts.VALID_CANDLES).publish(
            flagged.filter(~is_invalid)
        ),
    )
    return invalid.selectExpr(
        "candle_id", "exchange", "coin_name AS symbol", "ts", *quality.QUALITY_FLAGS
    )


def narrow_candles(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Write and return a single-precision copy of the history."""
    tables = Warehouse(spark, where)
    return tables.snapshot(layouts.NARROW_CANDLES).replace(
        history.deduplicate_writes(history.to_float32(tables.writes()))
    )


def candle_range(
    spark: SparkSession,
    where: LocationsLike,
    *,
    since: datetime = datetime(2024, 7, 28),
    n_candles: int = WEEK_HOURS
) -> DataFrame:
    """Return the first ``n_candles`` candles at or after ``since`` for every series."""
    writes = Warehouse(spark, where).writes(since)
    return history.transform_history(
        writes, lambda candles: history.get_earliest_candles(candles, n_candles)
    )


def daily_candles(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Resample the history to daily candles for long chart ranges."""
    return history.transform_history(
        Warehouse(spark, where).writes(), history.resample_daily
    )


def repeated_candles(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Report duplicate candles in the store, distinguishing exact duplicates from conflicting values."""
    return quality.find_duplicate_candles(Warehouse(spark, where).store)


def symbol_row_counts(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Count the rows per symbol in the store and the alert table."""
    tables = Warehouse(spark, where)
    return quality.count_rows_by_symbol(tables.store, tables.alerts())


def series_gaps(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Return one backfill request for each range of consecutive missing hours in a series."""
    return quality.gaps(Warehouse(spark, where).writes())


def hourly_coverage(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Compute the fraction of tracked markets that have a candle, per exchange and hour."""
    tables = Warehouse(spark, where)
    return quality.compute_hourly_coverage(
        tables.writes(), tables.input(layouts.MARKET_LISTINGS)
    )
