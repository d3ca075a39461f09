"""Helpers for building small input tables and comparing results. All market data in the tests is synthetic."""

import json
import os
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from candlewatch import Locations
from candlewatch.config import FEATURE_COLUMNS, OHLCV_COLUMNS
from candlewatch.session import HOT_ROWS_CONF
from candlewatch.sources.tables import TableLayout

START = datetime(2024, 7, 25)

INJECTED_FAILURES: list[tuple[str, TableLayout]] = []

_TIME = pa.timestamp("us")
_ID = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_DOUBLE = pa.float64()
_TREE_NODE_TYPE = pa.struct(
    dict(
        feature=_TEXT, threshold=pa.float32(), yes_pos=_INT, no_pos=_INT, weight=_DOUBLE
    )
)

INPUT_SCHEMAS = {
    "stored_candles": dict(
        candle_id=_ID,
        ts=_TIME,
        exchange=_TEXT,
        coin_name=_TEXT,
        **dict.fromkeys(OHLCV_COLUMNS, _DOUBLE),
        stored_at=_TIME,
    ),
    "stored_alerts": dict(alert_id=_ID, ts=_TIME, exchange=_TEXT, coin_name=_TEXT),
    "market_listings": dict(exchange=_TEXT, symbol=_TEXT, loaded_at=_TIME),
    "fetch_runs": dict(run_id=_ID, started_at=_TIME, from_date=_TEXT, n_candles=_INT),
    "fetch_responses": dict(
        response_id=_ID,
        run_id=_ID,
        exchange=_TEXT,
        symbol=_TEXT,
        since=_TIME,
        n_candles=_INT,
    )
    | dict(attempt=_INT, error=_TEXT, payload=_TEXT, received_at=_TIME),
    "candle_exports": dict(line_id=_ID, file_name=_TEXT, line_text=_TEXT),
    "model_trees": dict(tree_id=_ID, model_name=_TEXT, nodes=pa.list_(_TREE_NODE_TYPE)),
    "model_files": dict(file_id=_ID, file_name=_TEXT, content=_TEXT),
    "pump_labels": dict(
        label_id=_ID,
        exchange=_TEXT,
        symbol=_TEXT,
        as_of=_TIME,
        pumped=_INT,
        labelled_at=_TIME,
    ),
}


def at(hours: float) -> datetime:
    """Return the timestamp the given number of hours after ``START``."""
    return START + timedelta(hours=hours)


def epoch_ms(hours: float) -> int:
    return (at(hours) - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def make_candle(
    hour: float, symbol: str = "A/USDT", exchange: str = "mexc", **values
) -> dict:
    """Build a baseline candle with no spike and ``stored_at`` set to the end of its hour."""
    defaults = dict(
        open=1.0, high=1.1, low=0.9, close=1.0, volume=100.0, stored_at=at(hour + 1)
    )
    return dict(ts=at(hour), exchange=exchange, coin_name=symbol) | defaults | values


def make_spike_candle(
    hour: float, symbol: str = "A/USDT", exchange: str = "mexc", **values
) -> dict:
    return make_candle(
        hour, symbol, exchange, **(dict(high=4.0, volume=50_000.0) | values)
    )


def make_series(
    symbol: str = "A/USDT",
    exchange: str = "mexc",
    hours: int = 170,
    spike_at: int | None = None,
) -> list[dict]:
    return [
        (make_spike_candle if hour == spike_at else make_candle)(hour, symbol, exchange)
        for hour in range(hours)
    ]


def alert(
    hour: float, symbol: str = "A/USDT", exchange: str = "mexc", **values
) -> dict:
    return dict(ts=at(hour), exchange=exchange, coin_name=symbol) | values


def listed(symbol: str = "A/USDT", exchange: str = "mexc", hour: float = 0) -> dict:
    return dict(exchange=exchange, symbol=symbol, loaded_at=at(hour))


def payload(*hours: float, volume: float = 100.0, high: float = 1.1) -> str:
    return json.dumps([[epoch_ms(hour), 1.0, high, 0.9, 1.0, volume] for hour in hours])


def response(body: str | None, symbol: str = "A/USDT", **values) -> dict:
    defaults = dict(
        run_id=1,
        exchange="mexc",
        symbol=symbol,
        since=at(0),
        n_candles=1,
        attempt=0,
        received_at=at(1),
    )
    return defaults | dict(payload=body) | values


def make_stump(
    feature: str,
    threshold: float,
    left_weight: float,
    right_weight: float,
    model_name: str = "current",
) -> dict:
    """Build a decision tree with a single split."""
    root = dict(feature=feature, threshold=threshold, yes_pos=1, no_pos=2, weight=0.0)
    return dict(
        model_name=model_name,
        nodes=[root, dict(weight=left_weight), dict(weight=right_weight)],
    )


# Flags a series whose high at least doubled from one candle to the next.
SPIKE_MODEL = [make_stump("max_high", 1.0, -1.0, 1.0)]


def make_xgboost_json(**overrides) -> str:
    """Build an XGBoost JSON model with two identical trees.

    Each tree outputs -2 if the high does not spike, 0.5 if it does, and 3 if the volume also spikes.
    """
    tree = {
        "left_children": [3, -1, -1, -1, 1],
        "right_children": [4, -1, -1, -1, 2],
        "split_indices": [
            FEATURE_COLUMNS.index("max_high"),
            0,
            0,
            0,
            FEATURE_COLUMNS.index("max_volume"),
        ],
        "split_conditions": [1.0, 0.5, 3.0, -2.0, 64.0],
        "split_type": [0] * 5,
        "sum_hessian": [10.0, 1.0, 1.0, 8.0, 2.0],
    }
    model = {"gbtree_model_param": {"num_parallel_tree": "1"}, "trees": [tree, tree]}
    learner = {
        "attributes": {"best_iteration": "0"},
        "feature_names": [name.title() for name in FEATURE_COLUMNS],
        "gradient_booster": {"name": "gbtree", "model": model},
        "learner_model_param": {"base_score": "2E-1", "num_feature": "20"},
        "objective": {"name": "binary:logistic"},
    }
    return json.dumps({"learner": learner | overrides})


def fill_missing_ids(table_name: str, rows: Iterable[dict]) -> list[dict]:
    """Return the rows with any missing ID set to the 1-based row number."""
    id_column = next(iter(INPUT_SCHEMAS[table_name]))
    return [
        {id_column: row_number} | row for row_number, row in enumerate(rows, start=1)
    ]


def append_input_file(
    locations: Locations, table_name: str, rows: Iterable[dict]
) -> None:
    """Append a Parquet file to an input table, setting its mtime so that arrival order matches append order."""
    table_dir = Path(locations.data) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{part_number:04d}.parquet"
    staging_path = path.with_name(f".{path.name}")
    pq.write_table(
        pa.Table.from_pylist(
            fill_missing_ids(table_name, rows), pa.schema(INPUT_SCHEMAS[table_name])
        ),
        staging_path,
    )
    os.utime(staging_path, (1e9 + part_number, 1e9 + part_number))
    staging_path.rename(path)


def make_tables(folder: Path, **tables: Sequence[dict]) -> Locations:
    """Write the input tables, leaving unspecified ones empty, and return the input and output locations."""
    locations = Locations(str(folder / "data"), str(folder / "output"))
    for table_name in INPUT_SCHEMAS:
        append_input_file(locations, table_name, tables.get(table_name, ()))
    return locations


@contextmanager
def fail_before_write(layout: TableLayout, under: str = "") -> Iterator[None]:
    """Inject a failure just before this table is written and assert the job raises (see ``stoppable`` in conftest)."""
    INJECTED_FAILURES.append((under, layout))
    try:
        with pytest.raises(Exception, match="planned stop"):
            yield
    finally:
        INJECTED_FAILURES.remove((under, layout))


def wait_until(condition: Callable[[], bool], timeout_seconds: float = 120) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.1)


def make_large_input_session(spark: SparkSession) -> SparkSession:
    """Create a session that forces the large-input code paths and uses a time zone with a half-hour offset."""
    session = spark.newSession()
    session.conf.set(HOT_ROWS_CONF, 20)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 4)
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for table_name in INPUT_SCHEMAS:
        path = Path(folder) / f"{table_name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table_name)
    return connection


def to_arrow(df: DataFrame) -> pa.Table:
    """Convert a DataFrame to Arrow with timezone-naive UTC timestamps, matching the input tables."""
    table = df.toArrow()
    return table.cast(
        pa.schema(
            {
                f.name: _TIME if pa.types.is_timestamp(f.type) else f.type
                for f in table.schema
            }
        )
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return _sorted_rows(to_arrow(df.select(*columns) if columns else df))


def column(df: DataFrame, name: str) -> list:
    return [value for (value,) in rows(df, name)]


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats to nine significant digits."""
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    sort_columns = sorted(
        actual.column_names, key=lambda name: _needs_tolerance(actual[name].type)
    )
    actual_columns, expected_columns = (
        zip(*_sorted_rows(table.select(sort_columns))) for table in (actual, expected)
    )
    for name, values, expected_values in zip(
        sort_columns, actual_columns, expected_columns
    ):
        if _needs_tolerance(actual[name].type):
            assert [value is None for value in values] == [
                value is None for value in expected_values
            ], name
            pair = np.array(values, float), np.array(expected_values, float)
            np.testing.assert_allclose(*pair, rtol=1e-9, atol=1e-12, err_msg=name)
        else:
            assert [
                pair for pair in zip(values, expected_values) if pair[0] != pair[1]
            ][:5] == [], name


def assert_matches_sql(df: DataFrame, folder: str, query: str) -> None:
    assert_tables_equal(
        to_arrow(df), connect_duckdb(folder).sql(query).to_arrow_table()
    )


def _needs_tolerance(dtype: pa.DataType) -> bool:
    return pa.types.is_floating(dtype) or pa.types.is_list(dtype)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    row_tuples = zip(*(values.to_pylist() for values in table.columns))
    return sorted(
        row_tuples, key=lambda row: [(value is not None, value) for value in row]
    )
