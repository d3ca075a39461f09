"""Skew-aware partitioning that spreads each hot symbol across multiple tasks.

Nearly all candle processing is per symbol or finer, so one shuffle by symbol serves a whole chain of
windows and aggregations, as long as no symbol is much larger than an average partition. The few that are
larger are range-partitioned separately, and the functions in ``windows`` merge results across partitions.
Treating a symbol as hot affects only where its rows are processed, never the result.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    monotonically_increasing_id,
    rand,
    spark_partition_id,
    struct,
    unix_date,
    when,
)

from candlewatch.session import HOT_ROWS_CONF, checkpoint, get_setting

PART = "_part"

Transform = Callable[[DataFrame], DataFrame]

# Expected number of sampled rows for a symbol that is just large enough to be hot.
_SIGHTINGS = 100
# Sorting this many candles takes about 160 MB.
_SORTABLE_ROWS = 1_000_000
# This many candles produce about 1 MB of shuffle data, Spark's own minimum partition size.
_FEWEST_ROWS = 20_000


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_sort_partitions(rows: DataFrame, n_rows: int) -> int | None:
    """Return the partition count needed to sort ``n_rows`` rows in memory, or ``None`` if the session setting suffices."""
    n_partitions = math.ceil(n_rows / _SORTABLE_ROWS)
    return n_partitions if n_partitions > get_shuffle_partitions(rows) else None


def get_hot_symbol_threshold(rows: DataFrame, n_rows: int) -> int:
    """Return the row count above which a symbol is hot, given ``n_rows`` in total, using the ``find_hot_symbols`` rule."""
    return max(
        get_setting(rows.sparkSession, HOT_ROWS_CONF),
        n_rows // (2 * get_shuffle_partitions(rows)),
    )


def find_hot_symbols(rows: DataFrame, weight: int = 1) -> list[str]:
    """Return the symbols estimated to exceed half an average partition, counting each row ``weight`` times.

    There can be at most two per shuffle partition.
    """
    return estimate_size_and_hot_symbols(rows, weight)[1]


def estimate_size_and_hot_symbols(
    rows: DataFrame, weight: int = 1
) -> tuple[int, list[str]]:
    """Estimate the row count and the hot symbols (see ``find_hot_symbols``) in one scan."""
    min_hot_rows = get_setting(rows.sparkSession, HOT_ROWS_CONF) / weight
    sample_fraction = min(1.0, _SIGHTINGS / min_hot_rows)
    max_hot_symbols = 2 * get_shuffle_partitions(rows)
    sample_counts = (
        rows.select("symbol")
        .sample(sample_fraction, seed=0)
        .rollup("symbol")
        .agg(expr("count(*) AS n"))
    )
    top_counts = sample_counts.orderBy(desc("n"), "symbol").take(max_hot_symbols + 1)
    # The rollup's grand total sorts first.
    n_sampled = top_counts[0].n if top_counts else 0
    hot_symbols = [
        symbol
        for symbol, count in top_counts[1:]
        if count > min_hot_rows * sample_fraction
        and count * max_hot_symbols > n_sampled
    ]
    return round(n_sampled / sample_fraction), hot_symbols


def get_daily_counts_and_hot_symbols(
    rows: DataFrame,
) -> tuple[dict[int, int], list[str]]:
    """Return exact row counts per ``day``, keyed by days since the epoch, and the hot symbols, in one scan."""
    weight = max(1, get_setting(rows.sparkSession, HOT_ROWS_CONF) // _SIGHTINGS)
    # About one row in ``weight`` gets a unique group key. These rows form the sample used to detect hot symbols.
    sample_key = when(
        rand(0) * weight < 1, struct("symbol", monotonically_increasing_id())
    )
    keyed = rows.select(unix_date("day").alias("day"), sample_key.alias("drawn"))
    group_counts = checkpoint(keyed.groupBy("day", "drawn").count())
    sample = group_counts.filter("drawn IS NOT NULL").select("drawn.symbol")
    return dict(group_counts.groupBy("day").sum("count").collect()), find_hot_symbols(
        sample, weight
    )


def split_hot(
    rows: DataFrame, hot: Sequence[str] | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of regular symbols and of hot symbols (``None`` if there are none). Pass ``hot`` if already known."""
    hot = find_hot_symbols(rows) if hot is None else hot
    if not hot:
        return rows, None
    is_hot = col("symbol").isin(*hot)
    return rows.filter(~is_hot), rows.filter(is_hot)


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition across all cores if the input has no more partitions than cores. Use before expensive per-row work."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(n_cores) if rows.rdd.getNumPartitions() <= n_cores else rows


def range_partition(
    rows: DataFrame, *order: Column | str, count: int | None = None
) -> DataFrame:
    """Range-partition by ``order`` and add the partition id as ``PART``. If omitted, ``count`` depends on the data size.

    Spark resamples the range boundaries for every action, so the result is checkpointed to keep them stable.
    """
    partitioned = (
        rows.repartitionByRange(count, *order)
        if count
        else rows.repartitionByRange(*order)
    )
    return checkpoint(partitioned.withColumn(PART, spark_partition_id()))


def partition_evenly_by_day(
    rows: DataFrame, daily_counts: Mapping[int, int], *keys: str
) -> DataFrame:
    """Split the rows into evenly sized partitions, numbered by ``task``, using the cumulative ``daily_counts``.

    A hash of ``keys`` determines each row's offset within its day. Unlike range partitioning, this scans the rows only once.
    """
    n_rows = max(1, sum(daily_counts.values()))
    n_partitions = estimate_sort_partitions(rows, n_rows) or min(
        get_shuffle_partitions(rows), math.ceil(n_rows / _FEWEST_ROWS)
    )
    offset_data = {
        "_day": list(daily_counts),
        "_size": list(daily_counts.values()),
        "_end": list(accumulate(daily_counts.values())),
    }
    # One row per day, so this is always small enough to broadcast.
    day_offsets = rows.sparkSession.createDataFrame(
        pa.table(offset_data, pa.schema(dict.fromkeys(offset_data, pa.int64())))
    )
    joined = rows.join(broadcast(day_offsets), expr("unix_date(day) = _day"), "left")
    offset_expr = f"_end - _size + pmod(xxhash64({', '.join(keys)}), _size)"
    with_partition_id = joined.selectExpr(
        *rows.columns, f"int(({offset_expr}) * {n_partitions} DIV {n_rows}) AS task"
    )
    return with_partition_id.repartitionById(n_partitions, "task")


def transform_split_symbols(
    regular_rows: DataFrame,
    hot: DataFrame | None,
    transform: Transform,
    order: Sequence[str],
) -> DataFrame:
    """Apply ``transform`` to co-located regular symbols and to hot ones range-partitioned by ``order``, and union the results."""
    result = transform(regular_rows)
    if hot is None:
        return result
    partitioned = range_partition(
        hot, "symbol", *order, count=get_shuffle_partitions(hot)
    )
    return result.unionByName(transform(partitioned).drop(PART))


def transform_per_symbol(
    rows: DataFrame,
    transform: Transform,
    order: Sequence[str],
    hot: Sequence[str] | None = None,
    costly: bool = False,
) -> DataFrame:
    """Apply a ``transform`` that processes each symbol independently and whose windows follow ``order``.

    Spark coalesces partitions by input size. Set ``costly`` to prevent that when the work is expensive relative to the input.
    """
    regular_rows, hot_rows = split_hot(rows, hot)
    regular_rows = (
        regular_rows.repartition(get_shuffle_partitions(rows), "symbol")
        if costly
        else regular_rows.repartition("symbol")
    )
    return transform_split_symbols(regular_rows, hot_rows, transform, order)


def aggregate_per_symbol(
    rows: DataFrame, aggregate: Transform, hot: Sequence[str] | None = None
) -> DataFrame:
    """Apply a chain of per-symbol aggregations with a single shuffle.

    Hot symbols instead use map-side aggregation and one shuffle per step. Pass ``hot`` if already known.
    """
    regular_rows, hot_rows = split_hot(rows, hot)
    result = aggregate(regular_rows.repartition("symbol"))
    return result if hot_rows is None else result.unionByName(aggregate(hot_rows))
