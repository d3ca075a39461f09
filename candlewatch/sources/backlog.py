"""Tracking of the fetch runs that an incremental job has yet to process."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from candlewatch.config import SERIES_KEY
from candlewatch.operators.joins import checkpoint_with_size
from candlewatch.sources import files, layouts
from candlewatch.sources.tables import TableLayout
from candlewatch.sources.warehouse import Warehouse


class Backlog:
    """The fetch runs affected by new input files, tracked per ``job`` and set of options.

    A run is always read in full, so a late-arriving log row is processed with its request's earlier attempts.
    When a market is first listed, the runs that requested it are reprocessed, as their responses only then qualify.

    Attributes:
        runs: a predicate on ``run_id`` that selects the runs to read, or None if there is nothing to process.
    """

    def __init__(
        self, tables: Warehouse, job: str, first_run: int | None = None
    ) -> None:
        self._tables = tables
        self._done = tables.appended(layouts.INGESTED_FILES)
        # List files before reading the tables, so a file that arrives in between is reprocessed rather than skipped.
        input_files = tables.input_files(layouts.FETCH_RESPONSES).union(
            tables.input_files(layouts.MARKET_LISTINGS)
        )
        self._files = input_files.withColumn(
            "job", lit(job if first_run is None else f"{job} from run {first_run}")
        )
        self.runs: Column | None = (
            lit(True) if first_run is None else col("run_id") >= first_run
        )
        self._has_new_files = True
        if self._done.exists():
            self._files = self._files.join(
                self._done.read(), list(self._done.layout.key), "left_anti"
            )
            new_files = self._files.select("input", "path").collect()
            affected_run_ids = self._touched_runs(new_files)
            self._has_new_files = bool(new_files)
            self.runs = (
                self.runs & col("run_id").isin(affected_run_ids)
                if affected_run_ids
                else None
            )

    def clear(self) -> None:
        """Mark the files as ingested. Call this only after all output derived from them has been written."""
        if self._has_new_files:
            self._done.append(self._files.coalesce(1))

    def _touched_runs(self, new_files: list[tuple[str, str]]) -> list[int]:
        """Return the run IDs affected by ``new_files``. Safe to collect, as the fetch schedule bounds their number."""

        def read_new_files(layout: TableLayout) -> DataFrame | None:
            paths = [
                files.to_literal_path(path)
                for name, path in new_files
                if name == layout.name
            ]
            return (
                self._tables.spark.read.schema(layout.schema).parquet(*paths)
                if paths
                else None
            )

        runs = set()
        if new_responses := read_new_files(layouts.FETCH_RESPONSES):
            runs.update(new_responses.select("run_id").distinct().collect())
        if listings := read_new_files(layouts.MARKET_LISTINGS):
            all_listings = self._tables.input(layouts.MARKET_LISTINGS)
            new_markets = checkpoint_with_size(
                listings.groupBy(*SERIES_KEY)
                .count()
                .intersect(all_listings.groupBy(*SERIES_KEY).count())
            )
            responses = self._tables.input(layouts.FETCH_RESPONSES).join(
                new_markets.join_side(), list(SERIES_KEY), "left_semi"
            )
            runs.update(
                responses.select("run_id").distinct().collect()
                if new_markets.n_rows
                else ()
            )
        return [run_id for (run_id,) in runs]
