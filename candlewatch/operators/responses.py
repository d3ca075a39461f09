"""Validation and parsing of logged fetch responses into candles.

A request is identified by run, exchange and symbol. Arguments named ``validated_responses`` must have been through ``validate``.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    when,
)

from candlewatch.config import (
    CANDLE_KEY,
    MAX_ATTEMPTS,
    OHLCV_COLUMNS,
    REQUEST_KEY,
    SERIES_KEY,
)
from candlewatch.functions.payloads import (
    count_candles,
    payload_error_reason,
    parse_candles,
)
from candlewatch.functions.times import timestamp_literal
from candlewatch.operators.history import deduplicate_writes, get_time_range
from candlewatch.operators.joins import checkpoint_with_size
from candlewatch.operators.windows import first_per_group, with_salted_aggregates


def validate(responses: DataFrame) -> DataFrame:
    """Add the candle count ``n_received``, which is null unless the attempt succeeded with a well-formed payload."""
    n_received = when(isnull("error"), count_candles(col("payload")))
    # The explode blocks predicate pushdown on this column, so each payload is validated only once.
    return responses.withColumn("n_received", explode(array(n_received)))


def is_allowed_attempt() -> Column:
    """Return whether the attempt number is within the retry limit."""
    return expr(f"attempt BETWEEN 0 AND {MAX_ATTEMPTS - 1}")


def is_usable(skip_short: bool = False) -> Column:
    """Return whether a validated response can be accepted. Empty or partial ones qualify unless ``skip_short`` is set."""
    return is_allowed_attempt() & expr(
        "n_received >= n_candles" if skip_short else "n_received IS NOT NULL"
    )


def find_malformed_responses(validated_responses: DataFrame) -> DataFrame:
    """Return the distinct responses that were logged as successful but cannot be parsed, with the ``reason``."""
    malformed = validated_responses.filter(
        "error IS NULL AND n_received IS NULL"
    ).select("response_id", *REQUEST_KEY, "payload")
    return malformed.distinct().withColumn(
        "reason", payload_error_reason(col("payload"))
    )


def select_relevant_responses(
    validated_responses: DataFrame, condition: Column
) -> DataFrame:
    """Keep the responses whose payload is needed: the first per request that matches ``condition``, and all malformed ones."""
    flagged = validated_responses.withColumn(
        "malformed_id",
        expr("if(error IS NULL AND n_received IS NULL, response_id, NULL)"),
    )
    candidates = flagged.filter(condition | isnotnull("malformed_id"))
    return first_per_group(
        candidates, (*REQUEST_KEY, "malformed_id"), "attempt", "response_id"
    ).drop("malformed_id")


def extract_requested_candles(responses: DataFrame) -> DataFrame:
    """Extract each response's earliest ``n_candles`` at or after ``since`` and deduplicate, keeping the first received."""
    requested_expr = "slice(sort_array(filter(candles, candle -> candle.ts >= since)), 1, greatest(n_candles, 0))"
    parsed = responses.withColumn("candles", parse_candles(col("payload")))
    candles = parsed.selectExpr(
        *SERIES_KEY,
        "response_id",
        "received_at AS stored_at",
        f"inline({requested_expr})",
    )
    return first_per_group(candles, CANDLE_KEY, "response_id", "position").drop(
        "position"
    )


def filter_new_candles(candles: DataFrame, writes: DataFrame) -> DataFrame:
    """Return the ``candles`` whose key is not already in ``writes``."""
    incoming = checkpoint_with_size(candles)
    writes_in_range = writes.filter(
        col("ts").between(*map(timestamp_literal, get_time_range(incoming.rows)))
    )
    existing_keys = (
        incoming.narrow(writes_in_range, *CANDLE_KEY).select(*CANDLE_KEY).distinct()
    )
    return incoming.rows.join(
        incoming.join_side(existing_keys), list(CANDLE_KEY), "left_anti"
    )


def summarize_requests(validated_responses: DataFrame) -> DataFrame:
    """Return each request's attempt count, first usable response and first complete response."""
    response_struct = expr("struct(attempt, response_id, n_received)")
    attempts = validated_responses.select(
        *REQUEST_KEY,
        "response_id",
        when(is_usable(), response_struct).alias("usable"),
        when(is_usable(skip_short=True), response_struct).alias("complete"),
    )
    return attempts.groupBy(*REQUEST_KEY).agg(
        expr("count(DISTINCT response_id) AS n_attempts"),
        expr("min(usable).response_id AS accepted_id"),
        expr("min(usable).attempt AS accepted_attempt"),
        expr("min(usable).n_received AS n_received"),
        expr("min(complete).response_id AS complete_id"),
    )


def find_unfulfilled_requests(
    expected_requests: DataFrame, validated_responses: DataFrame
) -> DataFrame:
    """Return the ``expected_requests`` with no usable response, labeled ``never_asked`` or ``all_failed``."""
    attempted_requests = validated_responses.groupBy(*REQUEST_KEY).agg(
        expr("count(DISTINCT response_id) AS n_attempts"),
        bool_or(is_usable()).alias("obtained"),
    )
    unfulfilled = expected_requests.join(
        attempted_requests, list(REQUEST_KEY), "left"
    ).filter("obtained IS NOT TRUE")
    reason_expr = "if(n_attempts IS NULL, 'never_asked', 'all_failed') AS reason"
    return unfulfilled.selectExpr(
        *REQUEST_KEY, "coalesce(n_attempts, 0) AS n_attempts", reason_expr
    )


def summarize_errors(responses: DataFrame) -> DataFrame:
    """Count errors, affected symbols and recovered symbols per run, exchange and error type."""
    classified = responses.selectExpr(
        "response_id", *REQUEST_KEY, "substring_index(error, ':', 1) AS error_type"
    )
    request_stats = classified.groupBy(*REQUEST_KEY, "error_type").agg(
        expr("count(DISTINCT response_id) AS n_responses")
    )
    request_stats = with_salted_aggregates(
        request_stats,
        REQUEST_KEY,
        {"recovered": expr("bool_or(error_type IS NULL)")},
        "error_type",
    )
    run_stats = request_stats.groupBy("run_id", "exchange", "error_type").agg(
        expr("sum(n_responses) AS n_errors"),
        expr("count(*) AS n_symbols"),
        expr("count_if(recovered) AS n_recovered"),
    )
    run_stats = with_salted_aggregates(
        run_stats,
        ["run_id", "exchange"],
        {"n_responses": F.sum("n_errors")},
        "error_type",
    )
    errors = run_stats.filter("error_type IS NOT NULL")
    return errors.withColumn("error_share", expr("n_errors / n_responses")).drop(
        "n_responses"
    )


def find_discrepancies(
    validated_responses: DataFrame,
    read_writes_between: Callable[[datetime, datetime], DataFrame],
) -> DataFrame:
    """Return the fetched candles that are missing from the history or whose stored values differ from the latest response."""
    candles = validated_responses.filter("n_received > 0").select(
        *SERIES_KEY, "response_id", inline(parse_candles(col("payload")))
    )
    latest_fetched = checkpoint_with_size(
        first_per_group(candles, CANDLE_KEY, desc("response_id"), desc("position"))
    )
    ohlcv_expr = f"struct({', '.join(OHLCV_COLUMNS)})"
    writes = latest_fetched.narrow(
        read_writes_between(*get_time_range(latest_fetched.rows)), *CANDLE_KEY
    )
    history = deduplicate_writes(writes).selectExpr(
        *CANDLE_KEY, f"{ohlcv_expr} AS stored"
    )
    joined = latest_fetched.rows.join(
        latest_fetched.join_side(history), list(CANDLE_KEY), "left"
    )
    return joined.filter(f"NOT stored <=> {ohlcv_expr}").selectExpr(
        *CANDLE_KEY,
        "if(stored IS NULL, 'missing', 'differs') AS finding",
        "response_id",
        "volume AS fetched_volume",
        "stored.volume AS stored_volume",
    )
