"""Streaming jobs over the log of fetch attempts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull

from candlewatch.config import CANDLE_KEY, MAX_ATTEMPTS, OHLCV_COLUMNS, REQUEST_KEY
from candlewatch.functions.market import has_quote, on_exchanges
from candlewatch.operators import responses
from candlewatch.operators.joins import checkpoint_with_size
from candlewatch.operators.skew import ensure_parallelism
from candlewatch.operators.windows import first_per_group
from candlewatch.plans.ingestion import quarantine_malformed
from candlewatch.session import checkpoint, run_concurrently
from candlewatch.sources import layouts
from candlewatch.sources.history import to_history_rows
from candlewatch.sources.warehouse import Warehouse, LocationsLike
from candlewatch.streaming.runner import CATCH_UP, StreamOptions, run_stream


def stream_response_ingest(
    spark: SparkSession, where: LocationsLike, *, pace: StreamOptions = CATCH_UP
) -> DataFrame:
    """Ingest the first usable response per request into the candle history, and return all fetched candles.

    Files must arrive in ``response_id`` order. Malformed payloads are quarantined in ``malformed_responses``.
    """
    tables = Warehouse(spark, where)
    history = tables.history
    accepted_table = tables.appended(layouts.ACCEPTED_REQUESTS)

    def accept_responses(validated_df: DataFrame) -> None:
        usable_df = validated_df.filter(
            responses.is_usable() & on_exchanges() & has_quote()
        )
        new_responses = checkpoint(
            accepted_table.absent(
                first_per_group(usable_df, REQUEST_KEY, "response_id")
            )
        )
        # Write the candles before marking their request as accepted, so that a failure cannot lose them.
        history.add(
            to_history_rows(
                responses.extract_requested_candles(new_responses),
                "response",
                "response_id",
            )
        )
        accepted_table.append(new_responses)

    def ingest_batch(batch_df: DataFrame, _: int) -> None:
        validated_df = checkpoint(responses.validate(ensure_parallelism(batch_df)))
        run_concurrently(
            spark,
            lambda: accept_responses(validated_df),
            lambda: quarantine_malformed(tables, validated_df),
        )

    response_stream = tables.input_stream(layouts.FETCH_RESPONSES, pace.files_per_batch)
    run_stream(tables, "stream_response_ingest", response_stream, ingest_batch, pace)
    return history.candles("response").selectExpr(
        *CANDLE_KEY, *OHLCV_COLUMNS, "source_id AS response_id"
    )


def stream_failed_requests(
    spark: SparkSession, where: LocationsLike, *, pace: StreamOptions = CATCH_UP
) -> DataFrame:
    """Append a request to ``failed_requests`` as soon as all its attempts have failed. Files may arrive in any order."""
    tables = Warehouse(spark, where)
    failed_requests_table = tables.appended(layouts.FAILED_REQUESTS)
    attempt_state = tables.appended(layouts.FAILED_ATTEMPTS)

    def merge_attempt_masks(masks: DataFrame) -> DataFrame:
        return masks.groupBy(*REQUEST_KEY).agg(expr("bit_or(attempts) AS attempts"))

    def record_failures(batch_df: DataFrame, _: int) -> None:
        failures = responses.validate(ensure_parallelism(batch_df)).filter(
            responses.is_allowed_attempt() & isnull("n_received")
        )
        # Track attempt numbers in a bitmask, so that duplicate log rows and replayed batches have no effect.
        batch_masks = checkpoint_with_size(
            merge_attempt_masks(
                failures.selectExpr(*REQUEST_KEY, "shiftleft(1, attempt) AS attempts")
            )
        )
        if batch_masks.n_rows:
            merged_masks = merge_attempt_masks(
                batch_masks.rows.unionByName(attempt_state.read_near(batch_masks))
            )
            failed_requests_table.add(
                merged_masks.filter(f"bit_count(attempts) = {MAX_ATTEMPTS}")
            )
            attempt_state.append(batch_masks.rows)

    response_stream = tables.input_stream(layouts.FETCH_RESPONSES, pace.files_per_batch)
    run_stream(tables, "stream_failed_requests", response_stream, record_failures, pace)
    return failed_requests_table.read()
