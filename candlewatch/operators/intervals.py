"""Range joins between candles and intervals of their series, such as the week before a label or the day after an alert."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_list, explode, expr, struct

from candlewatch.config import SERIES_KEY
from candlewatch.functions.market import is_true
from candlewatch.functions.times import HOUR, elapsed_micros, period_number, add_hours
from candlewatch.operators.history import transform_history
from candlewatch.operators.joins import SizedDataFrame, checkpoint_with_size
from candlewatch.operators.skew import (
    PART,
    Transform,
    find_hot_symbols,
    get_shuffle_partitions,
    estimate_sort_partitions,
)
from candlewatch.session import run_concurrently

_BUCKET = "_bucket"


@dataclass(frozen=True)
class AnchorInterval:
    """The time interval ``anchor - hours_before < ts <= anchor + hours_after``.

    Timestamps are bucketed by the interval length. An interval overlaps two buckets, so a join on series
    and bucket compares it with only twice the candles it contains, regardless of the series length.
    """

    anchor: str
    hours_before: int = 0
    hours_after: int = 0

    @property
    def hours(self) -> int:
        """The interval length in hours."""
        return self.hours_before + self.hours_after

    def bucketed_anchors(self, anchors: DataFrame) -> DataFrame:
        """Explode each anchor into one row per time bucket that its interval overlaps."""
        first_bucket = period_number(
            add_hours(self.anchor, -self.hours_before), self.hours * HOUR
        )
        return anchors.withColumn(
            _BUCKET, explode(array(first_bucket, first_bucket + 1))
        )

    def bucketed_candles(self, candles: DataFrame) -> DataFrame:
        """Add the time bucket to each candle."""
        return candles.withColumn(_BUCKET, period_number("ts", self.hours * HOUR))

    def pairs(
        self,
        candles: DataFrame,
        bucketed_anchors: SizedDataFrame,
        hot_anchor_symbols: Sequence[str] = (),
    ) -> DataFrame:
        """Join each anchor to the candles in its interval. Candles of ``hot_anchor_symbols`` must have a ``PART`` column."""
        join_keys, candles, anchors = (
            [*SERIES_KEY, _BUCKET],
            self.bucketed_candles(candles),
            bucketed_anchors.rows,
        )
        if PART in candles.columns:
            # Replicate the anchors to every range partition that holds their bucket, and run one task per
            # partition. Spark would size tasks by input, but even a few candles can have a large join fan-out.
            anchors = anchors.join(
                checkpoint_with_size(
                    candles.select(*join_keys, PART).distinct()
                ).join_side(),
                join_keys,
            )
            candles, anchors = (
                df.repartitionById(get_shuffle_partitions(df), PART)
                for df in (candles, anchors)
            )
            joined = candles.join(anchors, [*join_keys, PART])
        elif bucketed_anchors.is_small:
            joined = candles.join(bucketed_anchors.join_side(), join_keys)
        else:
            joined = _join_colocated(
                candles,
                anchors.filter(~is_true(col("symbol").isin(*hot_anchor_symbols))),
            )
        in_interval = elapsed_micros(self.anchor, "ts").between(
            1 - self.hours_before * HOUR, self.hours_after * HOUR
        )
        return joined.filter(in_interval).drop(_BUCKET)


def transform_intervals(
    writes: DataFrame,
    anchors: DataFrame,
    interval: AnchorInterval,
    transform: Transform,
    prepare: Transform | None = None,
) -> DataFrame:
    """Join the history to the interval around each row of ``anchors`` and apply a per-anchor ``transform``.

    ``prepare`` may add columns to the candles before the join. Its input includes at least every candle in an interval.
    """
    bucketed_anchors, hot_symbols, hot_anchor_symbols, n_writes = run_concurrently(
        writes.sparkSession,
        lambda: checkpoint_with_size(interval.bucketed_anchors(anchors)),
        lambda: find_hot_symbols(writes),
        # A symbol with a normal candle count can still have enough anchors to skew the join.
        lambda: find_hot_symbols(anchors, weight=interval.hours),
        writes.count,
    )

    def join_and_transform(candles: DataFrame) -> DataFrame:
        return transform(
            interval.pairs(
                prepare(candles) if prepare else candles,
                bucketed_anchors,
                hot_anchor_symbols,
            )
        )

    candidate_writes = bucketed_anchors.narrow(
        interval.bucketed_candles(writes), *SERIES_KEY, _BUCKET
    ).drop(_BUCKET)
    # Reserve half of each task's memory for aggregating the joined rows.
    n_partitions = estimate_sort_partitions(writes, 2 * n_writes)
    return transform_history(
        candidate_writes,
        join_and_transform,
        hot=hot_symbols + hot_anchor_symbols,
        keep_apart=bool(hot_anchor_symbols),
        tasks=n_partitions,
    )


def _join_colocated(candles: DataFrame, anchors: DataFrame) -> DataFrame:
    """Join on series and bucket without shuffling or sorting candles that are already partitioned by symbol.

    Spark would shuffle both sides by all three keys, and each later per-anchor step would shuffle again.
    Instead, join on symbol alone to a nested map in which each candle looks up its exchange and bucket.
    """
    join_keys = [*SERIES_KEY, _BUCKET]
    anchor_struct = struct(*anchors.drop(*join_keys).columns)
    by_bucket = (
        anchors.dropna(subset=join_keys).repartition("symbol").groupBy(*join_keys)
    )
    anchor_lookup = by_bucket.agg(collect_list(anchor_struct).alias("_anchors"))
    for group_keys, map_key in ((SERIES_KEY, _BUCKET), (["symbol"], "exchange")):
        anchor_lookup = anchor_lookup.groupBy(*group_keys).agg(
            expr(f"map_from_entries(collect_list(({map_key}, _anchors))) AS _anchors")
        )
    joined = candles.join(anchor_lookup.hint("merge"), "symbol")
    return joined.selectExpr(
        *join_keys,
        *candles.drop(*join_keys).columns,
        f"inline(_anchors[exchange][{_BUCKET}])",
    )
