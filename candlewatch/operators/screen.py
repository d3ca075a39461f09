"""Spike screening: a symbol is scored only if its peak (highest-volume) hour across all exchanges is a spike."""

from collections.abc import Callable, Sequence
from datetime import datetime
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from candlewatch.config import CANDLE_KEY, Profile
from candlewatch.functions import market
from candlewatch.functions.times import from_micros
from candlewatch.operators.history import transform_history
from candlewatch.operators.joins import SizedDataFrame, row_size_expr
from candlewatch.operators.skew import Transform, get_hot_symbol_threshold
from candlewatch.operators.windows import with_group_aggregates
from candlewatch.session import checkpoint


class SymbolSummary(NamedTuple):
    """A single-pass summary of the writes: the symbols with a spike, the hot ones among them, and the latest timestamp."""

    spiking: SizedDataFrame
    hot: list[str]
    last: datetime


def collect_symbol_summary(writes: DataFrame, profile: Profile) -> SymbolSummary:
    """Summarize each symbol using map-side aggregation. At most two hot symbols per shuffle partition are collected."""
    aggregates = (
        bool_or(market.is_spike(profile)).alias("spikes"),
        count("*").alias("n"),
        F.max("ts").alias("last"),
    )
    symbol_stats = checkpoint(writes.groupBy("symbol").agg(*aggregates))
    spiking_symbols = symbol_stats.filter("spikes").select("symbol")
    size_exprs = (
        f"nvl({agg_expr} FILTER (WHERE spikes), 0)"
        for agg_expr in ("count(*)", f"sum({row_size_expr(spiking_symbols)})", "max(n)")
    )
    global_stats = symbol_stats.selectExpr(
        *size_exprs, "nvl(sum(n), 0)", "nvl(unix_micros(max(last)), 0)"
    )
    n_spiking, n_bytes, max_symbol_rows, n_writes, latest_micros = (
        global_stats.collect()[0]
    )
    hot_threshold = get_hot_symbol_threshold(writes, n_writes)
    hot_symbol_stats = (
        symbol_stats.filter(f"spikes AND n > {hot_threshold}").collect()
        if max_symbol_rows > hot_threshold
        else ()
    )
    return SymbolSummary(
        SizedDataFrame(spiking_symbols, n_spiking, n_bytes),
        [row.symbol for row in hot_symbol_stats],
        from_micros(latest_micros),
    )


def peak_rank(profile: Profile) -> Column:
    """Return a struct sort key whose minimum over a symbol's candles identifies its peak. It is null if volume is null.

    Candles rank by highest volume, then earliest candle, then preferred exchange. The fields
    ``exchange``, ``ts``, ``high``, ``low`` and ``volume`` describe the candle.
    """
    sort_keys = (expr("-volume AS quietness"), expr(f"{profile.order} AS position"))
    preference = market.exchange_rank(profile.preference).alias("preference")
    return when(
        isnotnull("volume"),
        struct(*sort_keys, preference, "exchange", "ts", "high", "low", "volume"),
    )


def with_peak(candles: DataFrame, profile: Profile) -> DataFrame:
    """Add the symbol's ``peak`` (see ``peak_rank``) to every candle."""
    return with_group_aggregates(
        candles, ["symbol"], {"peak": F.min(peak_rank(profile))}
    )


def passes_screen(profile: Profile) -> Column:
    """Return whether the row's series contains the symbol's peak and that peak is a spike. Requires the ``peak`` column."""
    return expr("exchange <=> peak.exchange") & market.is_spike(profile, of="peak")


def screen(candles: DataFrame, profile: Profile) -> DataFrame:
    """Return all candles of the series that pass the screen. Symbols that peak on an untracked exchange are dropped."""
    passes_filters = passes_screen(profile) & market.on_exchanges(profile.exchanges)
    return with_peak(candles, profile).filter(passes_filters).drop("peak")


def transform_spiking_symbols(
    writes: DataFrame,
    profile: Profile,
    transform: Transform,
    apply_transform: Callable[..., DataFrame] = transform_history,
    summary: SymbolSummary | None = None,
) -> DataFrame:
    """Apply a per-symbol ``transform``, which must return no rows for symbols without a spike.

    Most symbols have no spike, so they are filtered out before the shuffle when that can be done cheaply.
    """
    summary = summary or collect_symbol_summary(writes, profile)
    return apply_transform(
        summary.spiking.narrow(writes, "symbol"),
        transform,
        ("exchange", profile.order),
        summary.hot,
    )


def peaks(candles: DataFrame, profile: Profile) -> DataFrame:
    """Return each symbol's peak candle. Symbols whose volumes are all null are omitted."""
    symbol_peaks = (
        candles.filter("volume IS NOT NULL")
        .groupBy("symbol")
        .agg(F.min(peak_rank(profile)).alias("peak"))
    )
    return symbol_peaks.selectExpr(
        "symbol", "peak.exchange", "peak.ts", "peak.high", "peak.low", "peak.volume"
    )


def with_spike_flags(candles: DataFrame, profile: Profile) -> DataFrame:
    """Add the mid price, the notional, a flag for each of the two spike conditions, and the combined result."""
    return candles.withColumns(
        {
            "mid_price": market.mid_price(),
            "notional": market.notional(),
            "is_wide": market.is_wide(profile.min_ratio),
            "is_liquid": market.is_liquid(profile.min_notional),
            "passes": market.is_spike(profile),
        }
    )


def sweep_thresholds(
    peak_candles: DataFrame, ratios: Sequence[float], notionals: Sequence[int]
) -> DataFrame:
    """For each threshold combination, count the peaks that pass and how many of those are marked ``already_alerted``."""
    ratio_conditions = {ratio: market.is_wide(ratio) for ratio in ratios}
    notional_conditions = {
        notional: market.is_liquid(notional) for notional in notionals
    }
    is_alerted = col("already_alerted")
    result_structs = []
    for ratio, notional in product(ratio_conditions, notional_conditions):
        passes = ratio_conditions[ratio] & notional_conditions[notional]
        result_structs.append(
            struct(
                lit(float(ratio)),
                lit(notional),
                count_if(passes),
                count_if(passes & is_alerted),
            )
        )
    result_schema = (
        "min_ratio double, min_notional bigint, n_passing bigint, n_alerted bigint"
    )
    return peak_candles.agg(
        array(*result_structs).cast(f"array<struct<{result_schema}>>").alias("cells")
    ).select(inline("cells"))


def find_missed_spikes(candles: DataFrame, profile: Profile) -> DataFrame:
    """Return spikes on tracked exchanges whose series fails the screen, with the peak that caused the exclusion."""
    is_missed = (
        market.is_spike(profile)
        & market.on_exchanges(profile.exchanges)
        & ~passes_screen(profile)
    )
    spikes = (
        with_peak(candles, profile)
        .filter(is_missed)
        .withColumn("notional", market.notional())
    )
    return spikes.selectExpr(
        *CANDLE_KEY,
        "notional",
        "peak.exchange AS peak_exchange",
        "peak.ts AS peak_ts",
        "if(exchange = peak.exchange, 'peak_fails', 'peak_elsewhere') AS reason",
    )


def compare_peaks_across_exchanges(candles: DataFrame, profile: Profile) -> DataFrame:
    """For each peak that is a spike, summarize the other exchanges' candles for the same symbol and hour."""
    peak_hour_candles = with_peak(candles, profile).filter(
        expr("ts = peak.ts") & market.is_spike(profile, of="peak")
    )
    is_peer = expr("exchange <> peak.exchange")
    return peak_hour_candles.groupBy(
        "symbol", expr("peak.exchange AS exchange"), "ts"
    ).agg(
        count_if(is_peer).alias("n_peers"),
        count_if(is_peer & market.is_wide(profile.min_ratio)).alias("n_wide_peers"),
        F.max(when(is_peer, col("high"))).alias("peer_high"),
        F.sum(when(is_peer, col("volume"))).alias("peer_volume"),
    )
