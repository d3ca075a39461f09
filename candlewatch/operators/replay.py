"""Point-in-time screened features as of the end of each arrival hour, computed for many hours in one pass.

Recomputing every hour would cost O(hours * history). Instead, each candle is converted into *events*:

* A *persistent* event applies from a given hour onward. A candle counts from its arrival, and its return
  from the hour in which both it and its predecessor have arrived.
* A *transient* event applies to a single hour. While a candle is missing, its successor's return spans
  the gap. Likewise, a write counts only until one with a lower id supersedes it.

The state at a given hour is the running total of the persistent events plus that hour's transient events.
The cost is linear in the number of candles and in the hours by which they arrived late.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode,
    expr,
    from_json,
    get,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from candlewatch.config import OHLCV_COLUMNS, SERIES_KEY, Profile
from candlewatch.functions.market import on_exchanges
from candlewatch.functions.times import HOUR, period_number
from candlewatch.operators.cleaning import (
    is_eligible,
    returns_from_previous,
    nullify_incomplete_returns,
)
from candlewatch.operators.features import MIN_RETURNS
from candlewatch.operators.screen import passes_screen, peak_rank
from candlewatch.operators.skew import transform_per_symbol
from candlewatch.operators.windows import with_next, with_previous

# Maps each per-series total to its aggregate function and per-event input expression.
_AGGREGATE_SPECS = {
    "n_candles": ("sum", "int(counts_candle)"),
    "total_volume": ("sum", "if(counts_candle, volume, 0)"),
    "n_returns": ("sum", "int(r_close IS NOT NULL)"),
    **{f"sum_{name}": ("sum", f"r_{name}") for name in OHLCV_COLUMNS},
    **{f"squares_{name}": ("sum", f"r_{name} * r_{name}") for name in OHLCV_COLUMNS},
    **{f"min_{name}": ("min", f"r_{name}") for name in OHLCV_COLUMNS},
    **{f"max_{name}": ("max", f"r_{name}") for name in OHLCV_COLUMNS},
}
_MERGE_TEMPLATES = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}


def hourly_features(writes: DataFrame, profile: Profile, hours: list[int]) -> DataFrame:
    """Compute features for the series that pass the screen, at each of the ``hours`` in which they changed.

    ``hours`` must be ascending. A write's arrival hour is the first of them that does not end before it was stored.
    """
    if (
        not profile.screen
        or profile.zero_volume != "null"
        or profile.forward_fill
        or profile.as_stored
    ):
        raise ValueError(
            "hourly replay needs a screened profile in time order that fills nothing"
        )
    if profile.float32:
        raise ValueError("hourly replay works in double precision")
    writes_with_arrival = writes.withColumn(
        "arrived", greatest(period_number("stored_at", HOUR), lit(hours[0]))
    )
    next_replay_hour = get(
        F.filter(_hours_array_literal(hours), lambda hour: hour >= col("arrived")), 0
    )
    arrival_hour = when(
        expr(f"arrived IN ({', '.join(map(str, hours))})"), col("arrived")
    ).otherwise(next_replay_hour)

    def replay(df: DataFrame) -> DataFrame:
        return _compute_features(
            _compute_running_totals(_build_events(df, profile, hours), profile)
        )

    writes_to_replay = writes_with_arrival.filter(f"arrived <= {hours[-1]}").withColumn(
        "arrived", arrival_hour
    )
    return transform_per_symbol(
        writes_to_replay, replay, ("exchange", profile.order), costly=True
    )


def _hours_array_literal(hours: list[int]) -> Column:
    return from_json(lit(str(hours)), "array<bigint>")


def _build_events(writes: DataFrame, profile: Profile, hours: list[int]) -> DataFrame:
    lower_ids_window = "PARTITION BY symbol, exchange, ts ORDER BY candle_id, arrived ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    versions = writes.withColumn(
        "replaced", expr(f"min(arrived) OVER ({lower_ids_window})")
    )
    versions = versions.withColumn("is_final", isnull("replaced")).filter(
        "is_final OR arrived < replaced"
    )

    partition_keys = (*SERIES_KEY, "is_final")
    versions = with_next(
        with_previous(versions, partition_keys, "ts", (*OHLCV_COLUMNS, "arrived")),
        partition_keys,
        "ts",
        ["arrived"],
    )
    versions = versions.selectExpr(
        "*",
        "coalesce(replaced, greatest(arrived, previous_arrived)) AS paired",
        "coalesce(replaced, greatest(arrived, previous_arrived, next_arrived)) AS settled",
    )

    persistent_events = versions.withColumn(
        "fact", explode(_build_persistent_events(profile))
    ).drop("exchange")
    persistent_events = persistent_events.selectExpr(
        "*", "fact.*", "true AS is_lasting"
    ).drop("fact")

    # The candles on both sides of a gap stay pending until it is filled, so they are adjacent in this window.
    replay_hours = _hours_array_literal(hours)
    start_pos = array_position(replay_hours, col("arrived"))
    end_pos = array_position(replay_hours, col("settled"))
    pending_hours = F.slice(
        replay_hours, start_pos.cast("int"), (end_pos - start_pos).cast("int")
    )
    pending_versions = versions.filter("arrived < settled").withColumn(
        "hour", explode(pending_hours)
    )
    transient_events = with_previous(
        pending_versions, (*SERIES_KEY, "hour"), "ts", OHLCV_COLUMNS
    ).selectExpr(
        "*",
        "NOT is_final AS counts_candle",
        "hour < paired AS counts_return",
        "false AS is_lasting",
    )

    returns = {
        name: when(col("counts_return"), value)
        for name, value in returns_from_previous(profile).items()
    }
    return nullify_incomplete_returns(
        persistent_events.unionByName(transient_events).withColumns(returns)
    )


def _build_persistent_events(profile: Profile) -> Column:
    def build_event(
        exchange: Column,
        hour_col: str,
        counts_candle: bool = False,
        counts_return: bool = False,
    ) -> Column:
        fields = (
            f"{hour_col} AS hour",
            f"{counts_candle} AS counts_candle",
            f"{counts_return} AS counts_return",
        )
        return struct(exchange.alias("exchange"), *map(expr, fields))

    candle_exchange = col("exchange")
    # Superseding a write can move the peak to any exchange, so emit an empty event for each one at that hour.
    placeholder_events = array(
        *(build_event(lit(exchange), "replaced") for exchange in profile.exchanges)
    )
    return (
        when(expr("NOT is_final"), placeholder_events)
        .when(
            expr("arrived = paired"),
            array(
                build_event(
                    candle_exchange, "arrived", counts_candle=True, counts_return=True
                )
            ),
        )
        .otherwise(
            array(
                build_event(candle_exchange, "arrived", counts_candle=True),
                build_event(candle_exchange, "paired", counts_return=True),
            )
        )
    )


def _compute_running_totals(events: DataFrame, profile: Profile) -> DataFrame:
    """Compute running totals for the series that pass the screen. Windows process at most two rows per series and hour."""
    hourly_totals = events.groupBy("symbol", "exchange", "hour", "is_lasting").agg(
        F.min(when(col("counts_candle"), peak_rank(profile))).alias("peak"),
        *(
            expr(f"{agg_func}({input_expr}) AS {name}")
            for name, (agg_func, input_expr) in _AGGREGATE_SPECS.items()
        ),
    )
    series_window = "PARTITION BY symbol, exchange ORDER BY hour, NOT is_lasting"

    def build_total_expr(name: str, agg_func: str) -> str:
        cumulative_expr = f"{agg_func}(if(is_lasting, {name}, NULL)) OVER ({series_window} ROWS UNBOUNDED PRECEDING)"
        return f"{_MERGE_TEMPLATES[agg_func].format(cumulative_expr, f'if(is_lasting, NULL, {name})')} AS {name}"

    running_totals = hourly_totals.selectExpr(
        *SERIES_KEY,
        "hour",
        "is_lasting",
        "peak",
        f"NOT hour <=> lead(hour) OVER ({series_window}) AS ends_hour",
        *(
            build_total_expr(name, agg_func)
            for name, (agg_func, _) in _AGGREGATE_SPECS.items()
        ),
    )
    peak_expr = """least(min(if(is_lasting, peak, NULL)) OVER (PARTITION BY symbol ORDER BY hour RANGE UNBOUNDED PRECEDING),
                    min(if(is_lasting, NULL, peak)) OVER (PARTITION BY symbol ORDER BY hour RANGE CURRENT ROW))"""
    passes_filters = (
        passes_screen(profile) & on_exchanges(profile.exchanges) & is_eligible(profile)
    )
    return running_totals.withColumn("peak", expr(peak_expr)).filter(
        col("ends_hour") & passes_filters
    )


def _compute_features(running_totals: DataFrame) -> DataFrame:
    feature_exprs = []
    for name in OHLCV_COLUMNS:
        variance_expr = f"greatest(squares_{name} - sum_{name} * sum_{name} / n_returns, 0) / (n_returns - 1)"
        feature_exprs += [
            f"sum_{name} / n_returns AS mean_{name}",
            f"sqrt({variance_expr}) AS std_{name}",
        ]
        feature_exprs += [f"min_{name}", f"max_{name}"]
    return running_totals.filter(f"n_returns >= {MIN_RETURNS}").selectExpr(
        *SERIES_KEY, "hour", *feature_exprs
    )
