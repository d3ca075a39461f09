"""Tests that incremental job cost scales with new data rather than with the full history."""

from collections import Counter
from contextlib import contextmanager

import pytest
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql.functions import udf

from candlewatch.catalog import JOBS
from candlewatch.plans import detection, ingestion, store
from candlewatch.sources import layouts
from candlewatch.sources.tables import AppendTable, SnapshotTable
from candlewatch.sources.warehouse import Warehouse
from candlewatch.streaming import detection as detection_stream
from tests.support import (
    SPIKE_MODEL,
    alert,
    at,
    make_candle,
    column,
    append_input_file,
    listed,
    make_tables,
    payload,
    response,
    rows,
    make_series,
    make_spike_candle,
    make_large_input_session,
)


@contextmanager
def count_scanned_rows(spark):
    """Count the rows scanned per table within the context. Filters and column pruning do not lower the count."""
    row_counts = Counter()
    accumulator = spark.sparkContext.accumulator(
        Counter(), AddingAccumulatorParam(Counter())
    )

    def instrument_read(read, get_table_name):
        def read_and_count(instance, *args, **kwargs):
            table_name = get_table_name(instance, *args)
            count_udf = udf(
                lambda: accumulator.add(Counter([table_name])) is None, "boolean"
            ).asNondeterministic()
            return read(instance, *args, **kwargs).filter(count_udf())

        return read_and_count

    with pytest.MonkeyPatch.context() as patch:
        for table_cls in (AppendTable, SnapshotTable):
            patch.setattr(
                table_cls,
                "read",
                instrument_read(table_cls.read, lambda table, *_: table.layout.name),
            )
        patch.setattr(
            Warehouse,
            "input",
            instrument_read(Warehouse.input, lambda _, layout: layout.name),
        )
        yield row_counts
    row_counts.update(accumulator.value)


def test_hourly_run_scans_candles_three_times_and_skips_processed_responses(
    spark, tmp_path
):
    responses = [response(payload(170), since=at(170))]
    tables = dict(
        stored_candles=make_series(spike_at=9),
        fetch_responses=responses,
        market_listings=[listed()],
    )
    locations = make_tables(tmp_path, model_trees=SPIKE_MODEL, **tables)
    with count_scanned_rows(spark) as first:
        assert rows(detection.hourly_run(spark, locations)) == [
            ("A/USDT", "mexc", at(170))
        ]
    with count_scanned_rows(spark) as second:
        assert rows(detection.hourly_run(spark, locations)) == []
    assert (
        first["stored_candles"],
        second["stored_candles"],
        second["fetch_responses"],
    ) == (3 * 170, 2 * 170, 0)


def test_late_responses_and_new_listings_reprocess_only_affected_runs(spark, tmp_path):
    responses = [response(None, error="Timeout", run_id=run) for run in (1, 2)] + [
        response(payload(5), "NEW/USDT", run_id=3)
    ]
    locations = make_tables(
        tmp_path / "a b%20", fetch_responses=responses, market_listings=[listed()]
    )
    missing_markets = Warehouse(spark, locations).snapshot(layouts.MISSING_MARKETS)
    assert rows(ingestion.ingest_candles(spark, locations)) == []
    assert rows(ingestion.ingest_candles(spark, locations, first_run=3)) == []
    assert rows(ingestion.ingest_candles(spark, locations, exchanges=("aurora",))) == []
    assert column(missing_markets.read(), "run_id") == [1, 2, 3]

    append_input_file(
        locations, "fetch_responses", [response(payload(0), response_id=9, attempt=1)]
    )
    assert rows(
        ingestion.ingest_candles(spark, locations), "symbol", "response_id"
    ) == [("A/USDT", 9)]
    append_input_file(
        locations, "market_listings", [listed(hour=24), listed("NEW/USDT", hour=24)]
    )
    assert rows(
        ingestion.ingest_candles(spark, locations), "symbol", "response_id"
    ) == [("NEW/USDT", 3)]
    assert column(missing_markets.read(), "run_id") == [2, 3]


def test_hourly_batch_scans_history_once_and_replays_only_candidates(
    spark, tmp_path, monkeypatch
):
    old_candles = [
        *make_series("OLD", spike_at=9),
        *make_series("CALM"),
        *make_series("IDLE", hours=99, spike_at=9),
        *make_series("NEW"),
    ]
    old_candles += [
        row for row in make_series("GROWN", spike_at=50) if row["ts"] > at(10)
    ]
    locations = make_tables(
        tmp_path, stored_candles=old_candles, model_trees=SPIKE_MODEL
    )
    assert column(detection_stream.stream_detect(spark, locations), "symbol") == ["OLD"]

    replayed_dfs = []
    hourly_features = detection_stream.hourly_features
    monkeypatch.setattr(
        detection_stream,
        "hourly_features",
        lambda *args: replayed_dfs.append(args[0]) or hourly_features(*args),
    )
    new_candles = [
        make_candle(170, "OLD"),
        make_candle(170, "CALM"),
        make_spike_candle(170, "NEW"),
        make_candle(170, "GROWN"),
    ]
    append_input_file(
        locations,
        "stored_candles",
        [row | {"candle_id": 5_000 + i} for i, row in enumerate(new_candles)],
    )
    with count_scanned_rows(spark) as row_counts:
        alerts_df = detection_stream.stream_detect(
            spark, locations, close_last_hour=True
        )
    assert rows(alerts_df, "symbol", "detected_at") == [
        ("GROWN", at(171)),
        ("NEW", at(171)),
        ("OLD", at(160)),
    ]
    assert [set(column(df, "symbol")) for df in replayed_dfs] == [{"GROWN", "NEW"}]
    # One full history scan, plus the last day's eight candles for the append.
    assert row_counts["history"] == len(old_candles) + len(new_candles) + 8


@pytest.mark.parametrize(("n_repeats", "n_scans"), [(0, 2), (400, 3)])
def test_batch_is_scanned_twice_plus_once_for_hot_symbol(
    spark, tmp_path, monkeypatch, n_repeats, n_scans
):
    writes = [make_candle(0, f"{i}/USDT") for i in range(30)] + [
        make_candle(0, "HOT/USDT")
    ] * n_repeats
    locations = make_tables(tmp_path, stored_candles=writes, model_trees=SPIKE_MODEL)
    rows_scanned = spark.sparkContext.accumulator(0)
    count_udf = udf(lambda: rows_scanned.add(1) is None, "boolean").asNondeterministic()
    arriving_writes = detection_stream.arriving_writes
    monkeypatch.setattr(
        detection_stream,
        "arriving_writes",
        lambda *args: arriving_writes(*args).filter(count_udf()),
    )
    assert (
        rows(detection_stream.stream_detect(make_large_input_session(spark), locations))
        == []
    )
    assert rows_scanned.value == n_scans * len(writes)
    assert Warehouse(spark, locations).history.read().count() == 30 + bool(n_repeats)


def make_daily_inputs(days: range) -> dict[str, list[dict]]:
    """Build two new symbols per day, each with an alert, a candle, a successful response and a failed one."""
    coins = [
        (10 * day + n, 24 * day, f"{day}-{n}/USDT") for day in days for n in (0, 1)
    ]
    requests = [
        dict(run_id=hour, symbol=symbol, since=at(hour), response_id=row_id)
        for row_id, hour, symbol in coins
    ]
    return {
        "stored_alerts": [
            alert(hour, symbol, alert_id=row_id) for row_id, hour, symbol in coins
        ],
        "stored_candles": [
            make_candle(hour + 1, symbol, candle_id=row_id)
            for row_id, hour, symbol in coins
        ],
        "fetch_responses": [
            response(payload(request["run_id"]), **request) for request in requests
        ]
        + [
            response(None, **request) | {"response_id": request["response_id"] + 5}
            for request in requests
        ],
    }


@pytest.mark.parametrize(
    "name",
    [
        "stream_response_ingest",
        "stream_failed_requests",
        "stream_peak_screen",
        "stream_alert_followup",
    ],
)
def test_small_batch_does_not_scan_old_state(spark, tmp_path, name):
    locations = make_tables(tmp_path, **make_daily_inputs(range(60)))
    JOBS[name](spark, locations)
    for table, records in make_daily_inputs(range(60, 61)).items():
        append_input_file(locations, table, records)
    with count_scanned_rows(spark) as row_counts:
        JOBS[name](spark, locations)
    # The history table is output rather than state; it is read in full because the job returns it.
    assert {
        table: n_rows for table, n_rows in row_counts.items() if n_rows >= 60
    }.keys() <= {"history"}


@pytest.mark.parametrize(
    ("name", "options", "first_day"),
    [
        ("candle_range", {"since": at(24 * 25)}, 25),
        ("detect_past_week", {}, 22),
        ("feature_drift", {}, 15),
        ("reconcile_responses", {}, 29),
    ],
)
def test_time_range_job_prunes_day_partitions(
    spark, tmp_path, monkeypatch, name, options, first_day
):
    tables = dict(
        stored_candles=[make_candle(24 * day) for day in range(30)],
        fetch_responses=[response(payload(24 * 29))],
    )
    locations = make_tables(tmp_path, model_trees=SPIKE_MODEL, **tables)
    store.candle_history(spark, locations)
    read_dfs, original_read = [], AppendTable.read
    monkeypatch.setattr(
        AppendTable,
        "read",
        lambda *args: read_dfs.append(original_read(*args)) or read_dfs[-1],
    )
    JOBS[name](spark, locations, **options)
    days = {
        path.split("day=")[1][:10]
        for df in read_dfs
        for path in df.inputFiles()
        if "history" in path
    }
    assert days == {str(at(24 * day).date()) for day in range(first_day, 30)}
