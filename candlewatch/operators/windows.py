"""Skew-aware window functions that stay exact when a group is split across tasks.

Without a ``PART`` column, each is a plain Spark window. With one (see ``skew``), the window runs within
each sub-partition and is combined with one-row summaries of the group's other sub-partitions.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    isnotnull,
    lag,
    last,
    lead,
    least,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    when,
)

from candlewatch.operators.joins import checkpoint_with_size
from candlewatch.operators.skew import PART, get_shuffle_partitions
from candlewatch.session import checkpoint

# monotonically_increasing_id stores the row number in this many low bits and the partition ID above them.
_ROW_BITS = 33


def first_per_group(
    rows: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the first row of each group. Spark limits each group to one row per task before the shuffle."""
    return top_n_per_group(rows, keys, order, 1, "_place").drop("_place")


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``."""
    return rows.withColumn(
        rank_col, row_number().over(_window_by(keys).orderBy(*order))
    ).filter(f"{rank_col} <= {n}")


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    order: str | None = None,
) -> DataFrame:
    """Add group-level aggregates to each row.

    ``order`` does not affect the result. It lets Spark evaluate this and an adjacent ordered window in one pass.
    """
    if PART in rows.columns:
        return rows.drop(*aggregates).join(
            checkpoint_with_size(
                _replicate_group_aggregates(rows, keys, aggregates)
            ).join_side(),
            [*keys, PART],
        )
    window = _window_by(keys).orderBy(order) if order else _window_by(keys)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {name: agg.over(unbounded_window) for name, agg in aggregates.items()}
    )


def with_salted_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    salt_col: str,
) -> DataFrame:
    """Like ``with_group_aggregates``, but salt by ``salt_col`` to spread groups of unknown size across tasks."""
    salted = checkpoint(
        rows.withColumn(
            PART, F.expr(f"pmod(xxhash64({salt_col}), {get_shuffle_partitions(rows)})")
        )
    )
    return (
        salted.drop(*aggregates)
        .join(_replicate_group_aggregates(salted, keys, aggregates), [*keys, PART])
        .drop(PART)
    )


def with_previous(
    rows: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``previous_<column>``: the value in the group's preceding row."""
    return _with_neighbor(
        rows, keys, order, {f"previous_{name}": name for name in columns}, lag, max_by
    )


def with_next(
    rows: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``next_<column>``: the value in the group's following row."""
    return _with_neighbor(
        rows, keys, order, {f"next_{name}": name for name in columns}, lead, min_by
    )


def with_previous_non_null(
    rows: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``previous_<column>``: the last non-null value in the group's preceding rows."""
    source_cols = {f"previous_{name}": name for name in columns}
    preceding_window = _preceding_frame(_partition_local_window(rows, keys, order))
    local_exprs = {
        name: F.expr(f"last({source}, true)").over(preceding_window)
        for name, source in source_cols.items()
    }
    if PART not in rows.columns:
        return rows.withColumns(local_exprs)
    last_values = {
        name: max_by(source, when(isnotnull(source), col(order)))
        for name, source in source_cols.items()
    }
    return _merge_partition_windows(
        rows,
        keys,
        local_exprs,
        last_values,
        lambda column, summary_window: last(column, True).over(
            _preceding_frame(summary_window)
        ),
        coalesce,
    )


def with_running_sums(
    rows: DataFrame, keys: Sequence[str], order: str, exprs: Mapping[str, Column]
) -> DataFrame:
    """Add each expression's running sum within the group, including the current row and ignoring nulls."""
    return _with_running_aggregate(
        rows,
        keys,
        order,
        exprs,
        F.sum,
        lambda local, carry: coalesce(carry + local, local, carry),
    )


def with_running_minima(
    rows: DataFrame, keys: Sequence[str], order: str, exprs: Mapping[str, Column]
) -> DataFrame:
    """Add each expression's running minimum within the group, including the current row."""
    return _with_running_aggregate(rows, keys, order, exprs, F.min, least)


def with_row_number(
    rows: DataFrame, output_col: str, *order: Column | str
) -> DataFrame:
    """Sort globally and number the rows from 1. Only one count per partition is collected to the driver."""
    sorted_df = checkpoint(
        rows.orderBy(*order).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return sorted_df.withColumn(
        output_col, offset + col(output_col).bitwiseAND((1 << _ROW_BITS) - 1)
    )


def _window_by(keys: Sequence[str]) -> WindowSpec:
    """Partition by ``keys`` with ``symbol`` first, so per-symbol and per-series windows share one sort."""
    return Window.partitionBy(*sorted(keys, key=lambda key: key != "symbol"))


def _partition_local_window(
    rows: DataFrame, keys: Sequence[str], order: str
) -> WindowSpec:
    return _window_by([*keys, PART] if PART in rows.columns else keys).orderBy(order)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _replicate_group_aggregates(
    rows: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    aliased_aggs = (agg.alias(name) for name, agg in aggregates.items())
    return (
        rows.groupBy(*keys)
        .agg(collect_set(PART).alias(PART), *aliased_aggs)
        .withColumn(PART, explode(PART))
    )


def _with_neighbor(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    source_cols: Mapping[str, str],
    offset_fn: Callable[[str], Column],
    boundary_fn: Callable[[str, str], Column],
) -> DataFrame:
    window = _partition_local_window(rows, keys, order)
    local_exprs = {
        name: offset_fn(source).over(window) for name, source in source_cols.items()
    }
    if PART not in rows.columns:
        return rows.withColumns(local_exprs)
    is_boundary_row = offset_fn(order).over(window).isNull()
    return _merge_partition_windows(
        rows,
        keys,
        local_exprs,
        summary={
            name: boundary_fn(source, order) for name, source in source_cols.items()
        },
        across=lambda column, summary_window: offset_fn(column).over(summary_window),
        combine=lambda local, carry: when(is_boundary_row, carry).otherwise(local),
    )


def _with_running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    exprs: Mapping[str, Column],
    agg_fn: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    running_window = _partition_local_window(rows, keys, order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    aggregates = {name: agg_fn(expr) for name, expr in exprs.items()}
    local_exprs = {name: agg.over(running_window) for name, agg in aggregates.items()}
    if PART not in rows.columns:
        return rows.withColumns(local_exprs)
    return _merge_partition_windows(
        rows,
        keys,
        local_exprs,
        aggregates,
        lambda column, summary_window: agg_fn(column).over(
            _preceding_frame(summary_window)
        ),
        combine,
    )


def _merge_partition_windows(
    rows: DataFrame,
    keys: Sequence[str],
    local_exprs: Mapping[str, Column],
    summary: Mapping[str, Column],
    across: Callable[[str, WindowSpec], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Merge each sub-partition's window results (``local_exprs``) with values from the rest of its group.

    ``summary`` aggregates each sub-partition to one row. ``across`` runs over those rows in ``PART`` order
    to compute the value carried into each sub-partition, and ``combine`` merges it with each row's local value.
    """
    summary_window = _window_by(keys).orderBy(PART)
    carry_cols = {name: f"_rest_{name}" for name in local_exprs}
    summaries = rows.groupBy(*keys, PART).agg(
        *(agg.alias(name) for name, agg in summary.items())
    )
    carry_df = summaries.select(
        *keys,
        PART,
        *(across(name, summary_window).alias(carry_cols[name]) for name in local_exprs),
    )
    joined = rows.join(checkpoint_with_size(carry_df).join_side(), [*keys, PART])
    merged = joined.withColumns(
        {
            name: combine(local, col(carry_cols[name]))
            for name, local in local_exprs.items()
        }
    )
    return merged.drop(*carry_cols.values())
