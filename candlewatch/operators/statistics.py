"""Distribution statistics for returns, features and volumes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, hll_sketch_estimate, hll_union, lit

from candlewatch.config import (
    DAY_HOURS,
    FEATURE_COLUMNS,
    OHLCV_COLUMNS,
    SERIES_KEY,
    WEEK_HOURS,
)
from candlewatch.functions.times import utc_date
from candlewatch.operators.skew import range_partition
from candlewatch.operators.windows import with_running_sums, with_group_aggregates

# KLL sketches of this size keep the normalized rank error below 0.01% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 32_768
_SKETCHES_PER_MERGE = 128
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14


def estimate_return_quantiles(
    returns: DataFrame, per_mille: Sequence[int]
) -> DataFrame:
    """Estimate return quantiles per exchange and OHLCV measure. Each estimate is an observed return.

    Partial sketches are merged in two stages so that no single task merges all sketches for an exchange.
    """
    sketch_aggs = (
        expr(f"kll_sketch_agg_double(r_{name}, {_QUANTILE_SKETCH_SIZE}) AS {name}")
        for name in OHLCV_COLUMNS
    )
    sketch_map_entries = ", ".join(
        f"'{name}', kll_merge_agg_double({name})" for name in OHLCV_COLUMNS
    )
    batched = returns.withColumn(
        "batch", expr(f"spark_partition_id() div {_SKETCHES_PER_MERGE}")
    )
    batch_sketches = batched.groupBy("exchange", "batch").agg(
        expr("count(*) AS n"), *sketch_aggs
    )
    exchange_sketches = batch_sketches.groupBy("exchange").agg(
        expr("sum(n) AS n_returns"), expr(f"map({sketch_map_entries}) AS sketches")
    )

    probabilities = ", ".join(f"{level} / 1000" for level in per_mille)
    measures = exchange_sketches.selectExpr(
        "exchange", "n_returns", "explode(sketches) AS (measure, sketch)"
    )
    measures = measures.withColumn(
        "estimates",
        expr(f"kll_sketch_get_quantile_double(sketch, array({probabilities}))"),
    )
    quantiles = measures.selectExpr("*", "posexplode(estimates) AS (place, estimate)")
    level = lit(list(per_mille))[col("place")].alias("per_mille")
    return quantiles.select("exchange", "measure", level, "n_returns", "estimate")


def estimate_active_symbols(writes: DataFrame) -> DataFrame:
    """Estimate distinct traded symbols per day and trailing week, per exchange and across all exchanges.

    The writes are scanned once to build an HLL sketch per exchange and day. All other counts use unions of these.
    """
    traded = writes.filter("volume > 0").groupBy(
        "exchange", utc_date("ts").alias("day")
    )
    daily_sketches = traded.agg(
        expr(f"hll_sketch_agg(xxhash64(symbol), {_DISTINCT_SKETCH_BITS}) AS sketch")
    )
    scoped_sketches = daily_sketches.selectExpr(
        "day",
        "sketch",
        "stack(2, exchange, false, '', true) AS (exchange, all_exchanges)",
    )
    window_sketches = scoped_sketches.selectExpr(
        "*", f"explode(sequence(0, {WEEK_HOURS // DAY_HOURS - 1})) AS age"
    )
    merged_sketches = window_sketches.groupBy(
        "exchange", "all_exchanges", expr("date_add(day, age) AS candle_date")
    ).agg(
        expr("hll_union_agg(sketch) FILTER (WHERE age = 0) AS day_symbols"),
        expr("hll_union_agg(sketch) AS week_symbols"),
    )
    # Union each sketch with itself, because an unmerged sketch's estimate depends on input order.
    estimates = {
        name: hll_sketch_estimate(hll_union(name, name))
        for name in ("day_symbols", "week_symbols")
    }
    return merged_sketches.withColumns(estimates).filter("day_symbols > 0")


def compute_feature_drift(features: DataFrame) -> DataFrame:
    """Compare each exchange's feature distributions between ``is_recent`` rows and earlier rows.

    ``ks_distance`` is the exact two-sample Kolmogorov-Smirnov statistic.
    """
    keys = ("exchange", "feature")
    unpivoted = features.unpivot(
        ["exchange", "is_recent"], list(FEATURE_COLUMNS), "feature", "value"
    )
    value_counts = unpivoted.groupBy(*keys, "value").agg(
        expr("count_if(NOT is_recent) AS earlier"),
        expr("count_if(is_recent) AS recent"),
    )
    partitioned = range_partition(value_counts, *keys, "value")
    with_sample_sizes = with_group_aggregates(
        partitioned, keys, {"n_earlier": F.sum("earlier"), "n_recent": F.sum("recent")}
    )
    sum_exprs = {"earlier_so_far": col("earlier"), "recent_so_far": col("recent")}
    cumulative_counts = with_running_sums(
        with_sample_sizes.filter("n_earlier > 0 AND n_recent > 0"),
        keys,
        "value",
        sum_exprs,
    )
    return cumulative_counts.groupBy(*keys, "n_earlier", "n_recent").agg(
        expr(
            "sum(value * earlier) FILTER (WHERE earlier > 0) / n_earlier AS mean_earlier"
        ),
        expr("sum(value * recent) FILTER (WHERE recent > 0) / n_recent AS mean_recent"),
        expr(
            "max(abs(earlier_so_far / n_earlier - recent_so_far / n_recent)) AS ks_distance"
        ),
    )


def compute_sigma_clipped_volumes(candles: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compute each series' mean positive volume after iterative sigma clipping.

    Repeatedly removing volumes more than ``sigmas`` standard deviations above the mean always leaves
    the k smallest, for some k. Call k a fixed point if clipping those k volumes removes nothing. Adding
    larger volumes to such a set never lowers the threshold below its maximum, so the iteration cannot
    skip a fixed point and converges to the largest one. Running sums over the sorted volumes find it
    in a single pass.
    """
    traded = with_group_aggregates(
        candles.filter("volume > 0"), SERIES_KEY, {"lowest": F.min("volume")}
    )
    # Subtract the minimum to keep the variance numerically stable when volumes are nearly equal.
    traded = traded.withColumn("excess", expr("volume - lowest"))
    sum_exprs = {
        "k": lit(1),
        "total": col("excess"),
        "squares": expr("excess * excess"),
    }
    prefix_sums = with_running_sums(traded, SERIES_KEY, "volume", sum_exprs)
    threshold = f"total / k + {sigmas}D * sqrt(greatest(squares - total * total / k, 0) / greatest(k - 1, 1))"
    series_stats = prefix_sums.groupBy(*SERIES_KEY).agg(
        expr("avg(volume) AS plain_mean"),
        expr(
            f"max_by(lowest + total / k, k) FILTER (WHERE excess <= {threshold}) AS kept_mean"
        ),
        expr(f"max(k) FILTER (WHERE excess <= {threshold}) AS n_kept"),
        expr("count(*) AS n_volumes"),
    )
    baseline = (
        "if(n_kept = n_volumes, plain_mean, least(kept_mean, plain_mean)) AS baseline"
    )
    return series_stats.selectExpr(
        *SERIES_KEY, "plain_mean", baseline, "n_kept", "n_volumes - n_kept AS n_removed"
    )
