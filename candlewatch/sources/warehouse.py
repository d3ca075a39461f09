"""Central catalog that resolves table locations and exposes tables with normalized column names."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from candlewatch.config import CANDLE_KEY, OHLCV_COLUMNS
from candlewatch.functions.market import finite_or_null
from candlewatch.functions.times import timestamp_literal
from candlewatch.operators.history import get_time_range
from candlewatch.session import new_checkpoint_path
from candlewatch.sources import files, layouts
from candlewatch.sources.history import HistoryTable
from candlewatch.sources.tables import (
    AppendTable,
    FileExport,
    TableLayout,
    SnapshotTable,
)

MIN_CANDLE_ID = -(2**63)


@dataclass(frozen=True)
class Locations:
    """The input and output locations of a job.

    Attributes:
        data: the input directory, where each table is a file or directory named ``NAME.parquet``.
        output: the output directory, where each table is a subdirectory ``NAME``. If unset, the job
            does a trial run that writes to a new directory under ``spark.checkpoint.dir``.
        tables: per-table path overrides. An input may point to another job's output table.
            ``None`` denotes an empty input, such as a raw store that was loaded and then retired.
        settled: prefer the finalized candles merged by ``upsert_open_candles`` over the first write of
            each candle. Candles that have not been merged yet are read as usual.
    """

    data: str
    output: str | None = None
    tables: Mapping[str, str | None] = field(default_factory=dict)
    settled: bool = False

    def __post_init__(self) -> None:
        if unknown_tables := self.tables.keys() - layouts.TABLE_NAMES:
            raise ValueError(
                f"there is no table named {', '.join(sorted(unknown_tables))}"
            )


LocationsLike = Locations | str


def normalize_writes(raw_df: DataFrame) -> DataFrame:
    """Normalize the raw store's column names and replace NaN and infinite OHLCV values with null."""
    cleaned_columns = {name: finite_or_null(col(name)) for name in OHLCV_COLUMNS}
    return raw_df.withColumnRenamed("coin_name", "symbol").withColumns(cleaned_columns)


def normalize_alerts(raw_df: DataFrame) -> DataFrame:
    """Select the alert columns under their normalized names."""
    return raw_df.selectExpr(
        "alert_id", "exchange", "coin_name AS symbol", "ts AS detected_at"
    )


def to_alert_rows(alerts: DataFrame, origin: str) -> DataFrame:
    """Convert alerts to the alert table's schema. New alerts get a deterministic id that is stable across reruns."""
    id_expr = (
        "alert_id"
        if "alert_id" in alerts.columns
        else "xxhash64(symbol, exchange, detected_at) AS alert_id"
    )
    return alerts.selectExpr(
        id_expr,
        "detected_at AS ts",
        "exchange",
        "symbol AS coin_name",
        f"'{origin}' AS origin",
    )


class Warehouse:
    """Provides the tables of one job run. ``where`` is a ``Locations`` or just the input directory."""

    def __init__(self, spark: SparkSession, where: LocationsLike) -> None:
        self.spark = spark
        self._locations = (
            where if isinstance(where, Locations) else Locations(str(where))
        )
        self._output = (self._locations.output or new_checkpoint_path(spark)).rstrip(
            "/"
        )
        self._inputs: dict[str, DataFrame] = {}
        self.is_trial = not self._locations.output
        self.history = HistoryTable(
            spark, self.output_path(layouts.HISTORY.name), layouts.HISTORY
        )

    def input(self, layout: TableLayout) -> DataFrame:
        """Read an input table after validating its schema. The file listing is reused for the whole run."""
        path = self._input_path(layout)
        if path is None:
            return files.empty(self.spark, layout.schema)
        if layout.name not in self._inputs:
            files.check_schema(self.spark, path, layout.schema)
            self._inputs[layout.name] = self.spark.read.schema(layout.schema).parquet(
                path
            )
        return self._inputs[layout.name]

    def input_files(self, layout: TableLayout) -> DataFrame:
        """List an input table's current files as ``input`` (the table name), ``path``, ``size`` and ``modified_at``."""
        path = self._input_path(layout)
        if path is None:
            return files.empty(self.spark, layouts.INGESTED_FILES.schema).drop("job")
        metadata_exprs = (
            "file_path AS path",
            "file_size AS size",
            "file_modification_time AS modified_at",
        )
        metadata_df = (
            self.spark.read.format("binaryFile").load(path).select("_metadata")
        )
        return metadata_df.select("_metadata.*").selectExpr(
            f"'{layout.name}' AS input", *metadata_exprs
        )

    def input_stream(
        self, layout: TableLayout, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read an input table as a file stream, oldest files first."""
        path = self._input_path(layout)
        if path is None:
            raise ValueError(f"a stream needs a location for {layout.name}")
        files.check_schema(self.spark, path, layout.schema)
        reader = self.spark.readStream.schema(layout.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Spark can stream a single-file table only if its path is a glob pattern.
        parent_dir, separator, name = path.rstrip("/").rpartition("/")
        return reader.parquet(f"{parent_dir}{separator}{{{name}}}")

    def appended(self, layout: TableLayout) -> AppendTable:
        """Return an append-only output table."""
        return AppendTable(self.spark, self.output_path(layout.name), layout)

    def snapshot(self, layout: TableLayout) -> SnapshotTable:
        """Return an output table that is updated by publishing snapshots."""
        return SnapshotTable(self.spark, self.output_path(layout.name), layout)

    def export(self, layout: TableLayout) -> FileExport:
        """Return a file export for consumers outside Spark."""
        return FileExport(self.spark, self.output_path(layout.name), layout)

    def output_path(self, name: str) -> str:
        """Return the directory of an output table or streaming checkpoint."""
        return self._locations.tables.get(name) or f"{self._output}/{name}"

    @cached_property
    def store(self) -> DataFrame:
        """All writes in the raw store, including duplicates."""
        return normalize_writes(self.input(layouts.STORED_CANDLES))

    def writes(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Return the union of the candle writes in the raw store and the history table.

        ``since`` and ``until`` are inclusive bounds. Only the history's day partitions in that range are listed.
        """
        columns = (*CANDLE_KEY, *OHLCV_COLUMNS, "candle_id")
        writes = self.store.selectExpr(*columns)
        if self.history.exists():
            days = self.history.days(since, until) if since or until else None
            writes = writes.union(self.history.writes(days).selectExpr(*columns))
        if self._locations.settled:
            finalized = (
                self.snapshot(layouts.SETTLED_CANDLES)
                .read()
                .withColumn("candle_id", lit(MIN_CANDLE_ID))
            )
            writes = writes.union(finalized.selectExpr(*columns))
        writes = (
            writes.filter(col("ts") >= timestamp_literal(since)) if since else writes
        )
        return writes.filter(col("ts") <= timestamp_literal(until)) if until else writes

    def latest_time(self) -> datetime:
        """Return the latest candle timestamp, reading the raw store and only the history's last day partition."""
        return get_time_range(
            self.store.select("ts").union(
                self.history.read(self.history.parts()[-1:]).select("ts")
            )
        ).last

    def alerts(self) -> DataFrame:
        """Return both the stored input alerts and those raised by jobs. Either source may be missing."""
        table = self.appended(layouts.ALERTS)
        input_path = self._input_path(layouts.STORED_ALERTS)
        if input_path in (None, table.path) or not files.glob_paths(
            self.spark, input_path
        ):
            return normalize_alerts(table.read())
        return self.raised_alerts().union(
            normalize_alerts(self.input(layouts.STORED_ALERTS))
        )

    def raised_alerts(self) -> DataFrame:
        """Return the alerts raised by jobs, excluding stored alerts that were merged into the same table."""
        return normalize_alerts(
            self.appended(layouts.ALERTS)
            .read()
            .filter("origin IS DISTINCT FROM 'stored'")
        )

    def _input_path(self, layout: TableLayout) -> str | None:
        if layout.name not in self._locations.tables:
            return f"{self._locations.data.rstrip('/')}/{layout.name}.parquet"
        path = self._locations.tables[layout.name]
        versions = SnapshotTable(self.spark, path, layout).versions() if path else []
        return versions[-1] if versions else path
