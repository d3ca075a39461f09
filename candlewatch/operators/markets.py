"""Market listing history per exchange. A listing is a snapshot: all rows with the same exchange and ``loaded_at``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    isnull,
    lit,
    unix_millis,
    when,
)

from candlewatch.config import EXCHANGES, QUOTE, REQUEST_KEY, SERIES_KEY
from candlewatch.functions.market import has_quote, on_exchanges
from candlewatch.functions.times import floor_hour, format_second, parse_second
from candlewatch.operators.joins import checkpoint_with_size

LISTING_KEY = ("exchange", "loaded_at")


def get_listed_markets(
    listings: DataFrame, exchanges: Sequence[str] = EXCHANGES, quote: str = QUOTE
) -> DataFrame:
    """Return the distinct tracked markets in each listing."""
    return listings.filter(on_exchanges(exchanges) & has_quote(quote)).distinct()


def get_current_markets(
    listings: DataFrame, exchanges: Sequence[str] = EXCHANGES, quote: str = QUOTE
) -> DataFrame:
    """Return the tracked markets in each exchange's latest listing."""
    tracked_listings = listings.filter(on_exchanges(exchanges))
    # One row per exchange, so this is always small enough to broadcast.
    latest_snapshots = broadcast(
        tracked_listings.groupBy("exchange").agg(expr("max(loaded_at) AS loaded_at"))
    )
    by_series = tracked_listings.filter(has_quote(quote)).groupBy(*SERIES_KEY)
    markets = by_series.agg(
        expr("min(loaded_at) AS first_listed"), expr("max(loaded_at) AS loaded_at")
    )
    on_both_expr = "count(*) OVER (PARTITION BY symbol) > 1 AS on_both"
    return markets.join(latest_snapshots, list(LISTING_KEY)).selectExpr(
        *SERIES_KEY, on_both_expr, "first_listed"
    )


def join_listings_as_of(
    df: DataFrame,
    time_col: str,
    listings: DataFrame,
    exchanges: Sequence[str] = EXCHANGES,
) -> DataFrame:
    """Repeat each row for every exchange, with the ``loaded_at`` of its latest listing at or before ``time_col``.

    This as-of join runs a window over the union of the input rows and listing times, so it needs no per-symbol rows.
    """
    exploded = df.withColumn("exchange", explode(lit(sorted(set(exchanges)))))
    snapshots = (
        listings.filter(on_exchanges(exchanges))
        .select(*LISTING_KEY)
        .distinct()
        .withColumn(time_col, col("loaded_at"))
    )
    timeline = exploded.unionByName(snapshots, allowMissingColumns=True).withColumn(
        "is_asked", isnull("loaded_at")
    )
    latest_loaded_at = expr(
        f"max(loaded_at) OVER (PARTITION BY exchange ORDER BY {time_col})"
    )
    return (
        timeline.withColumn("loaded_at", latest_loaded_at)
        .filter("is_asked")
        .drop("is_asked")
    )


def get_expected_requests(
    runs: DataFrame, listings: DataFrame, exchanges: Sequence[str] = EXCHANGES
) -> DataFrame:
    """Join each run to every tracked market that was listed when it started."""
    run_snapshots = checkpoint_with_size(
        join_listings_as_of(runs, "started_at", listings, exchanges)
    )
    return get_listed_markets(
        run_snapshots.narrow(listings, *LISTING_KEY), exchanges
    ).join(run_snapshots.join_side(), list(LISTING_KEY))


def build_request_plan(runs: DataFrame, listings: DataFrame) -> DataFrame:
    """Build the requests for every run with a valid start time. An hourly run requests the hour it started in."""
    since = when(isnull("from_date"), floor_hour("started_at")).otherwise(
        parse_second(col("from_date"))
    )
    time_columns = {
        "since_ms": unix_millis(since),
        "since_text": format_second(since),
        "started_text": format_second("started_at"),
    }
    valid_runs = runs.withColumns(time_columns).filter("since_ms IS NOT NULL")
    return get_expected_requests(valid_runs, listings).select(
        *REQUEST_KEY, *time_columns, "n_candles"
    )


def diff_listings(listings: DataFrame) -> DataFrame:
    """Return the markets added or removed between consecutive listings of each exchange.

    Each row is used in two comparisons, once as the later side and once as the earlier side. A single
    aggregation then finds the markets present on only one side.
    """
    over_clause = "OVER (PARTITION BY exchange ORDER BY loaded_at)"
    snapshots = listings.select(*LISTING_KEY).distinct()
    snapshots = snapshots.selectExpr(
        "*",
        f"lag(loaded_at) {over_clause} AS previous_at",
        f"lead(loaded_at) {over_clause} AS next_at",
    )
    stacked = listings.join(
        checkpoint_with_size(snapshots).join_side(), list(LISTING_KEY)
    ).selectExpr(
        *SERIES_KEY,
        "stack(2, loaded_at, previous_at, true, next_at, loaded_at, false) AS (loaded_at, previous_at, is_later)",
    )
    grouped = stacked.dropna().groupBy(*SERIES_KEY, "loaded_at", "previous_at")
    change_kind_expr = "CASE WHEN bool_and(is_later) THEN 'added' WHEN NOT bool_or(is_later) THEN 'removed' END AS change_kind"
    return grouped.agg(expr(change_kind_expr)).filter("change_kind IS NOT NULL")
