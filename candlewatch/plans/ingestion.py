"""Jobs that ingest candles from the fetch log and report on expected and actual fetch results."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from candlewatch.config import (
    CANDLE_KEY,
    EXCHANGES,
    OHLCV_COLUMNS,
    REQUEST_KEY,
    SERIES_KEY,
)
from candlewatch.functions.market import has_quote, on_exchanges
from candlewatch.operators import markets, responses
from candlewatch.operators.skew import ensure_parallelism
from candlewatch.session import checkpoint, run_concurrently
from candlewatch.sources import layouts
from candlewatch.sources.backlog import Backlog
from candlewatch.sources.history import to_history_rows
from candlewatch.sources.warehouse import Warehouse, LocationsLike


def ingest_candles(
    spark: SparkSession,
    where: LocationsLike,
    *,
    exchanges: tuple[str, ...] = EXCHANGES,
    first_run: int | None = None,
) -> DataFrame:
    """Append deduplicated candles from the tracked exchanges to the history and return the new rows.

    Malformed payloads are written to ``malformed_responses``, and listed markets that a run failed to fetch to
    ``missing_markets``. Reads only the runs affected by new files, skipping any before ``first_run``.
    """
    return ingest(Warehouse(spark, where), exchanges, first_run)


def backfill_candles(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Backfill gaps in the history from multi-candle fetches on any exchange and return the new candles.

    Partial responses are skipped; requests with no complete response are written to ``incomplete_requests``.
    """
    tables = Warehouse(spark, where)
    backlog = Backlog(tables, "backfill")

    def report_incomplete_requests(fetch_log: DataFrame, _: DataFrame) -> None:
        incomplete = responses.summarize_requests(responses.validate(fetch_log)).filter(
            "complete_id IS NULL"
        )
        tables.snapshot(layouts.INCOMPLETE_REQUESTS).replace_where(
            backlog.runs, _filter_listed_markets(tables, incomplete)
        )

    return _process_backlog(
        tables,
        backlog,
        expr("n_candles > 1"),
        responses.is_usable(skip_short=True),
        report_incomplete_requests,
    )


def malformed_responses(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Quarantine responses logged as successful that cannot be parsed into candles, and return the failure reasons."""
    tables = Warehouse(spark, where)
    malformed = checkpoint(
        responses.find_malformed_responses(_load_validated_responses(tables))
    )
    tables.appended(layouts.MALFORMED_RESPONSES).add(malformed)
    return malformed.drop("payload")


def tracked_markets(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Return the USDT pairs in each tracked exchange's latest listing."""
    return markets.get_current_markets(
        Warehouse(spark, where).input(layouts.MARKET_LISTINGS)
    )


def listing_changes(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Return new listings and delistings, which explain short series and wide price ranges in first candles."""
    return markets.diff_listings(Warehouse(spark, where).input(layouts.MARKET_LISTINGS))


def fetch_request_plan(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Return the requests each fetch run must send, with the start time in the formats that exchanges accept."""
    tables = Warehouse(spark, where)
    return markets.build_request_plan(
        tables.input(layouts.FETCH_RUNS), tables.input(layouts.MARKET_LISTINGS)
    )


def request_outcomes(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Return each request's first usable attempt, both including and excluding partial responses."""
    return responses.summarize_requests(
        _load_validated_responses(Warehouse(spark, where))
    )


def missing_symbols(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Return the tracked markets that each run never requested or failed to fetch."""
    tables = Warehouse(spark, where)
    expected = markets.get_expected_requests(
        tables.input(layouts.FETCH_RUNS), tables.input(layouts.MARKET_LISTINGS)
    )
    return responses.find_unfulfilled_requests(
        expected, _load_validated_responses(tables)
    )


def fetch_errors(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Summarize errors by run, exchange and error type to identify outages and rate limiting."""
    return responses.summarize_errors(
        Warehouse(spark, where).input(layouts.FETCH_RESPONSES)
    )


def reconcile_responses(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Return fetched candles that are missing from the history or differ from the stored values."""
    tables = Warehouse(spark, where)
    return responses.find_discrepancies(
        _load_validated_responses(tables), tables.writes
    )


def ingest(
    tables: Warehouse, exchanges: Sequence[str], first_run: int | None = None
) -> DataFrame:
    """Run the ``ingest_candles`` steps on an existing ``Warehouse``, for jobs that reuse it afterwards."""
    backlog = Backlog(tables, f"ingest {sorted(set(exchanges))}", first_run)

    def report_missing_markets(
        fetch_log: DataFrame, accepted_responses: DataFrame
    ) -> None:
        runs = fetch_log.groupBy("run_id").agg(expr("min(received_at) AS started_at"))
        expected = markets.get_expected_requests(
            runs, tables.input(layouts.MARKET_LISTINGS), exchanges
        )
        # Accepted responses identify the fulfilled requests, so other attempts are counted without reading their payloads.
        attempts = fetch_log.select(*REQUEST_KEY, "response_id").unionByName(
            accepted_responses, allowMissingColumns=True
        )
        missing = responses.find_unfulfilled_requests(expected, attempts)
        tables.snapshot(layouts.MISSING_MARKETS).replace_where(
            backlog.runs & on_exchanges(exchanges), missing
        )

    return _process_backlog(
        tables,
        backlog,
        lit(True),
        responses.is_usable() & on_exchanges(exchanges),
        report_missing_markets,
    )


def quarantine_malformed(tables: Warehouse, validated_log: DataFrame) -> None:
    """Store the malformed responses of a validated log with their raw payloads, skipping duplicates."""
    tables.appended(layouts.MALFORMED_RESPONSES).add(
        responses.find_malformed_responses(validated_log)
    )


def _load_validated_responses(tables: Warehouse) -> DataFrame:
    return responses.validate(ensure_parallelism(tables.input(layouts.FETCH_RESPONSES)))


def _filter_listed_markets(tables: Warehouse, requests: DataFrame) -> DataFrame:
    ever_listed = (
        tables.input(layouts.MARKET_LISTINGS)
        .filter(has_quote())
        .select(*SERIES_KEY)
        .distinct()
    )
    return requests.join(ever_listed, list(SERIES_KEY))


def _process_backlog(
    tables: Warehouse,
    backlog: Backlog,
    scope: Column,
    accept_condition: Column,
    report: Callable[[DataFrame, DataFrame], None],
) -> DataFrame:
    """Store and return new candles from the backlog rows in ``scope``, passing those rows and the accepted responses to ``report``."""
    new_candles = tables.history.read(parts=())
    if backlog.runs is not None:
        fetch_log = tables.input(layouts.FETCH_RESPONSES).filter(backlog.runs & scope)
        relevant = checkpoint(
            responses.select_relevant_responses(
                responses.validate(ensure_parallelism(fetch_log)), accept_condition
            )
        )
        accepted_responses = relevant.filter("n_received IS NOT NULL")
        new_candles, _, _ = run_concurrently(
            tables.spark,
            lambda: _store_candles(tables, accepted_responses),
            lambda: quarantine_malformed(tables, relevant),
            lambda: report(fetch_log, accepted_responses),
        )
    backlog.clear()
    return new_candles.selectExpr(
        *CANDLE_KEY, *OHLCV_COLUMNS, "source_id AS response_id"
    )


def _store_candles(tables: Warehouse, accepted_responses: DataFrame) -> DataFrame:
    fetched = responses.extract_requested_candles(
        _filter_listed_markets(tables, accepted_responses)
    )
    new_candles = responses.filter_new_candles(fetched, tables.store)
    return tables.history.add_and_return(
        to_history_rows(new_candles, "response", "response_id")
    )
