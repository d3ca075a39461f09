"""The candle history table. All jobs access it through this module, so results are consistent in any run order."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from candlewatch.config import CANDLE_KEY, OHLCV_COLUMNS
from candlewatch.functions.times import from_micros, to_micros
from candlewatch.operators.joins import checkpoint_with_size
from candlewatch.sources.tables import AppendTable

# Sentinel candle_id for fetched and imported candles, so any write from the raw store takes precedence.
NON_STORE_RANK = 2**63 - 1

_RANK = f"if(source = 'store', source_id, {NON_STORE_RANK})"


def to_history_rows(candles: DataFrame, source: str, id_column: str) -> DataFrame:
    """Project candles to the history table's schema, adding the ``source`` and ``source_id`` lineage columns."""
    defaults = {"stored_at": "CAST(NULL AS timestamp)", "takes_over": "false"}
    optional_exprs = (
        name if name in candles.columns else f"{default} AS {name}"
        for name, default in defaults.items()
    )
    return candles.selectExpr(
        *CANDLE_KEY,
        *OHLCV_COLUMNS,
        f"'{source}' AS source",
        f"{id_column} AS source_id",
        *optional_exprs,
    )


class HistoryTable(AppendTable):
    """Append-only table that accepts a row if its candle is new or its ``candle_id`` is lower than the stored one.

    Superseded rows remain because files are never rewritten. The superseding row is flagged ``takes_over``,
    which lets readers find the few affected candles without shuffling the rest.
    """

    def absent(self, df: DataFrame) -> DataFrame:
        if not self.exists():
            return df
        incoming = checkpoint_with_size(df)
        return _filter_superseding_rows(
            incoming.rows, incoming.join_side(_get_min_ranks(self.read_near(incoming)))
        )

    def load(self, df: DataFrame) -> None:
        """Bulk version of ``add`` for inputs about as large as the table. Only the new rows are materialized."""
        if self.exists():
            self.append_and_return(
                _filter_superseding_rows(df, _get_min_ranks(self.read()).hint("merge"))
            )
        else:
            self.append(df)

    def candles(self, source: str) -> DataFrame:
        """Return the highest-precedence row from ``source`` for each candle."""
        df = self.read().filter(col("source") == source)
        superseding = df.filter("takes_over")
        if superseding.isEmpty():
            return df
        min_ranks = checkpoint_with_size(_get_min_ranks(superseding)).join_side()
        return (
            df.join(min_ranks, list(CANDLE_KEY), "left")
            .filter(f"best IS NULL OR best = {_RANK}")
            .drop("best")
        )

    def writes(self, days: list[str] | None = None) -> DataFrame:
        """Return all rows, or those of ``days``, as writes to deduplicate against the raw store by ``candle_id``."""
        return self.read(days).selectExpr(
            *CANDLE_KEY, *OHLCV_COLUMNS, f"{_RANK} AS candle_id", "stored_at"
        )

    def days(self, since: datetime | None, until: datetime | None) -> list[str]:
        """Return the date partitions that overlap a time range. Either bound may be None for an unbounded range."""
        bounds = since or datetime.min, until or datetime.max
        first_day, last_day = (
            str(from_micros(to_micros(bound)).date()) for bound in bounds
        )
        return [day for day in self.parts() if first_day <= day <= last_day]


def _get_min_ranks(df: DataFrame) -> DataFrame:
    return df.groupBy(*CANDLE_KEY).agg(expr(f"min({_RANK}) AS best"))


def _filter_superseding_rows(df: DataFrame, min_ranks: DataFrame) -> DataFrame:
    accepted = df.join(min_ranks, list(CANDLE_KEY), "left").filter(
        f"best IS NULL OR {_RANK} < best"
    )
    return accepted.withColumn(
        "takes_over", expr("takes_over OR best IS NOT NULL")
    ).select(*df.columns)
