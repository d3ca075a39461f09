"""Tests for schema validation on read and for crash-safe, idempotent table writes."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from candlewatch import Locations
from candlewatch.config import FEATURE_COLUMNS
from candlewatch.plans import alerting, store
from candlewatch.plans.series import model_input_vectors
from candlewatch.sources import layouts
from candlewatch.sources.files import SchemaError
from candlewatch.sources.tables import AppendTable, TableLayout, SnapshotTable
from candlewatch.sources.warehouse import Warehouse
from tests.support import (
    INPUT_SCHEMAS,
    alert,
    at,
    make_candle,
    column,
    append_input_file,
    make_tables,
    rows,
    make_series,
    fail_before_write,
    make_large_input_session,
)

NUMBERS_LAYOUT = TableLayout("numbers", "id bigint", ("id",))


def write_orphan_file(folder: Path, *ids: int) -> None:
    """Write an orphan Parquet file to simulate an interrupted write."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table({"id": ids}), folder / f"part-{ids[0]}-killed.parquet")


def test_missing_and_mistyped_columns_raise_schema_error(spark, tmp_path):
    columns = {
        name: dtype
        for name, dtype in INPUT_SCHEMAS["stored_candles"].items()
        if name != "low"
    } | {"high": pa.string()}
    pq.write_table(
        pa.schema(columns).empty_table(), tmp_path / "stored_candles.parquet"
    )
    with pytest.raises(
        SchemaError,
        match="high should be double but is string; low should be double but is missing",
    ):
        store.candle_history(spark, str(tmp_path))


def test_append_recovers_from_interrupted_write_without_duplicates(spark, tmp_path):
    write_orphan_file(tmp_path, 0)
    write_orphan_file(tmp_path / "_temporary" / "0" / "task_0_0000_m_000002", 2)
    table = AppendTable(spark, str(tmp_path), NUMBERS_LAYOUT)
    assert column(table.add_and_return(spark.range(4)), "id") == [1, 2, 3]
    assert column(table.read(), "id") == [0, 1, 2, 3]
    files_before_rerun = set(tmp_path.iterdir())
    table.add(spark.range(4))
    assert set(tmp_path.iterdir()) == files_before_rerun


def test_unknown_table_name_is_rejected():
    with pytest.raises(ValueError, match="stored_candels"):
        Locations("anywhere", tables={"stored_candels": "elsewhere"})


def test_readers_ignore_uncommitted_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), NUMBERS_LAYOUT)
    assert rows(table.read()) == []
    table.publish(spark.range(2))
    write_orphan_file(tmp_path / "v000000002", 7)
    assert column(table.read(), "id") == [0, 1]
    assert column(table.replace(table.read().selectExpr("id + 10 AS id")), "id") == [
        10,
        11,
    ]
    assert [Path(folder).name for folder in table.superseded()] == ["v000000001"]


def test_history_keeps_all_columns_of_first_write_across_reruns(spark, tmp_path):
    locations = make_tables(
        tmp_path,
        stored_candles=[make_candle(0, close=float("inf")), make_candle(0, close=2.0)],
    )
    assert rows(store.candle_history(spark, locations), "candle_id", "close") == [
        (1, None)
    ]
    append_input_file(
        locations,
        "stored_candles",
        [make_candle(0, candle_id=3), make_candle(30, candle_id=4)],
    )
    assert rows(store.candle_history(spark, locations), "candle_id", "close") == [
        (1, None),
        (4, 1.0),
    ]


def test_multiple_exchange_feeds_are_read_as_one_table(spark, tmp_path):
    for exchange in ("mexc", "kucoin"):
        make_tables(
            tmp_path / exchange, stored_candles=[make_candle(0, exchange=exchange)]
        )
    locations = Locations(f"{tmp_path}/{{mexc,kucoin}}/data")
    assert column(store.daily_candles(spark, locations), "exchange") == [
        "kucoin",
        "mexc",
    ]


@pytest.mark.parametrize(
    ("merges", "n_superseded"),
    [([[1, 2, 5, 6], [3, 4]], 0), ([[4, 6], [2], [1, 3, 5], [1, 3, 5]], 3)],
)
def test_upserts_are_order_independent(spark, tmp_path, merges, n_superseded):
    hours_by_id = {
        1: (0, 0.2),
        2: (0, 0.7),
        3: (0, 1),
        4: (0, 5),
        5: (30, 30.1),
        6: (30, 30.9),
    }
    for batch_index, ids in enumerate(merges):
        writes = [
            make_candle(
                hours_by_id[n][0],
                candle_id=n,
                stored_at=at(hours_by_id[n][1]),
                volume=float(n),
            )
            for n in ids
        ]
        locations = Locations(
            make_tables(tmp_path / str(batch_index), stored_candles=writes).data,
            str(tmp_path / "output"),
        )
        result = store.upsert_open_candles(spark, locations)
    assert rows(result, "candle_id", "volume", "is_closed", "replaced") == [
        (3, 3, True, True),
        (6, 6, False, True),
    ]
    assert (
        len(Warehouse(spark, locations).snapshot(layouts.SETTLED_CANDLES).superseded())
        == n_superseded
    )


def test_expiry_does_not_lose_or_duplicate_rows(spark, tmp_path):
    locations = make_tables(
        tmp_path,
        stored_candles=[
            make_candle(0),
            make_candle(0),
            make_candle(1),
            make_candle(168),
        ],
    )
    with fail_before_write(layouts.LIVE_CANDLES):
        store.expire_old_candles(spark, locations)
    assert rows(store.expire_old_candles(spark, locations), "n_live", "n_archived") == [
        (1, 0),
        (1, 2),
    ]
    append_input_file(locations, "stored_candles", [make_candle(169, candle_id=5)])
    assert rows(store.expire_old_candles(spark, locations), "n_live", "n_archived") == [
        (0, 3),
        (2, 0),
    ]


def test_every_write_is_either_valid_or_quarantined(spark, tmp_path):
    locations = make_tables(
        tmp_path,
        stored_candles=[
            make_candle(0, volume=0.0),
            make_candle(0.5),
            make_candle(1, low=1.05),
            make_candle(2),
        ],
    )
    assert column(store.invalid_candles(spark, locations), "candle_id") == [2, 3]
    assert column(
        Warehouse(spark, locations).snapshot(layouts.VALID_CANDLES).read(), "candle_id"
    ) == [1, 4]


def test_downcast_to_float32_returns_null_on_overflow(spark, tmp_path):
    locations = make_tables(
        tmp_path,
        stored_candles=[make_candle(0, open=1e39, high=2.0**24 + 1, low=1e-60)],
    )
    assert rows(store.narrow_candles(spark, locations), "open", "high", "low") == [
        (None, 2.0**24, 0.0)
    ]


def test_vectors_are_saved_with_their_feature_names(spark, tmp_path):
    locations = make_tables(tmp_path, stored_candles=make_series())
    model_input_vectors(spark, locations)
    assert column(
        Warehouse(spark, locations).snapshot(layouts.MODEL_INPUTS).read(),
        "feature_names",
    ) == [list(FEATURE_COLUMNS)]


def test_export_preserves_feed_order_across_files_and_overwrites_previous_export(
    spark, tmp_path
):
    session = make_large_input_session(spark)
    locations = make_tables(
        tmp_path, stored_alerts=[alert(hour, f'"雲\n{hour}/USDT') for hour in range(40)]
    )
    alerting.alert_feed_export(session, locations)
    append_input_file(locations, "stored_alerts", [alert(48, "NEW/USDT", alert_id=99)])
    assert alerting.alert_feed_export(session, locations).count() == 41

    part_files = sorted(Path(locations.output, "feed", "current").glob("part-*"))
    records = [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_text("utf-8").splitlines()
    ]
    assert len(part_files) > 1
    assert [folder.name for folder in Path(locations.output, "feed").glob("[!_]*")] == [
        "current"
    ]
    assert records[0] == ["NEWUSDT", "MEXC", "July 27, 2024 at 12:00 AM"]
    assert [pair for pair, _, _ in records[1:]] == [
        f'"雲\n{hour}USDT' for hour in reversed(range(40))
    ]
