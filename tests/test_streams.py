"""Check that streaming output is independent of micro-batch boundaries and failure points."""

import random
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise
from pathlib import Path

import pytest

from candlewatch import Locations
from candlewatch.catalog import JOBS
from candlewatch.plans.store import candle_history
from candlewatch.sources import layouts
from candlewatch.sources.warehouse import Warehouse
from candlewatch.streaming import results_sql
from candlewatch.streaming.alerts import stream_first_alerts
from candlewatch.streaming.detection import stream_detect
from candlewatch.streaming.runner import StreamOptions
from tests.awkward import generate_edge_case_tables
from tests.support import (
    INPUT_SCHEMAS,
    SPIKE_MODEL,
    alert,
    assert_matches_sql,
    at,
    make_candle,
    column,
    append_input_file,
    make_tables,
    fill_missing_ids,
    rows,
    make_series,
    make_spike_candle,
    fail_before_write,
    wait_until,
)

CANDLES = "stored_candles"
RESPONSES = "fetch_responses"
ALERTS = "stored_alerts"

# Per stream: input tables mapped to their arrival-order column (None for any order),
# and the output tables where a failure is injected before the write.
STREAMS = {
    "stream_detect": (
        {CANDLES: "stored_at"},
        [layouts.ALERTS, layouts.DETECTION_PROGRESS],
    ),
    "stream_candle_history": ({CANDLES: "candle_id"}, [layouts.HISTORY]),
    "stream_peak_screen": (
        {CANDLES: "candle_id"},
        [
            layouts.PEAKS,
            layouts.CURRENT_PEAKS,
            layouts.seen_candles_layout("stream_peak_screen"),
        ],
    ),
    "stream_series_readiness": (
        {CANDLES: "candle_id"},
        [
            layouts.READY_SERIES,
            layouts.SERIES_PROGRESS,
            layouts.seen_candles_layout("stream_series_readiness"),
        ],
    ),
    "stream_week_totals": (
        {CANDLES: "candle_id"},
        [layouts.WEEK_TOTALS, layouts.seen_candles_layout("stream_week_totals")],
    ),
    "stream_arrival_lag": ({CANDLES: None}, [layouts.ARRIVAL_LAG]),
    "stream_response_ingest": (
        {RESPONSES: "response_id"},
        [layouts.ACCEPTED_REQUESTS, layouts.MALFORMED_RESPONSES],
    ),
    "stream_failed_requests": (
        {RESPONSES: None},
        [layouts.FAILED_ATTEMPTS, layouts.FAILED_REQUESTS],
    ),
    "stream_first_alerts": ({ALERTS: "ts"}, [layouts.FIRST_ALERTS]),
    "stream_alert_followup": (
        {CANDLES: "candle_id", ALERTS: None},
        [layouts.FOLLOWED_ALERTS, layouts.FOLLOWED_CANDLES],
    ),
}


def split_into_three_files(
    name: str, records: list[dict], sort_column: str | None
) -> list[list[dict]]:
    records = fill_missing_ids(name, records)
    random.Random(0).shuffle(records)
    if sort_column:
        records.sort(key=lambda row: row[sort_column])
    split_indices = [int(len(records) * fraction) for fraction in (0.3, 0.47)]
    if sort_column == "ts":
        split_indices = [
            sum(row["ts"] <= records[index]["ts"] for row in records)
            for index in split_indices
        ]
    return [
        records[start:end] for start, end in pairwise([0, *split_indices, len(records)])
    ]


def replay_with_failures(spark, name: str, folder: Path):
    """Process the first file, fail before each write of the second in turn, then run to completion."""
    input_ordering, failure_points = STREAMS[name]
    tables = generate_edge_case_tables()
    locations = Locations(str(folder / "data"), str(folder / "output"))
    files = {
        table: split_into_three_files(table, tables[table], sort_column)
        for table, sort_column in input_ordering.items()
    }
    for table in INPUT_SCHEMAS:
        append_input_file(
            locations, table, files[table][0] if table in files else tables[table]
        )
    options = {"pace": StreamOptions(files_per_batch=1)}
    JOBS[name](spark, locations, **options)
    for table, (_, *remaining_files) in files.items():
        for records in remaining_files:
            append_input_file(locations, table, records)
    for layout in failure_points:
        with fail_before_write(layout, under=locations.output):
            JOBS[name](spark, locations, **options)
    return (
        JOBS[name](
            spark,
            locations,
            **options,
            **({"close_last_hour": True} if name == "stream_detect" else {}),
        ),
        locations,
    )


@pytest.fixture(scope="module")
def replays(request, spark, tmp_path_factory):
    """Replay the selected streams concurrently and return their futures by stream name."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "replays" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                replay_with_failures, spark, name, tmp_path_factory.mktemp(name)
            )
            for name in names
        }


@pytest.mark.parametrize("name", STREAMS)
def test_batch_boundaries_and_restarts_do_not_change_result(replays, name):
    result, locations = replays[name].result()
    assert_matches_sql(result, locations.data, getattr(results_sql, name.upper()))


def test_only_complete_hours_are_evaluated_and_alerts_are_never_retracted(
    spark, tmp_path
):
    history = (
        make_series("HIDDEN/USDT", hours=165)
        + make_series("KEPT/USDT", hours=165)
        + make_series("LAST/USDT", hours=165)
    )
    first_batch = [
        *history,
        make_spike_candle(165, "HIDDEN/USDT"),
        make_spike_candle(165, "KEPT/USDT"),
    ]
    locations = make_tables(
        tmp_path, stored_candles=first_batch, model_trees=SPIKE_MODEL
    )
    assert rows(stream_detect(spark, locations)) == []

    same_hour = make_candle(
        165, "HIDDEN/USDT", "aurora", candle_id=1000, volume=1e9, stored_at=at(166.5)
    )
    next_hour = [
        make_candle(166, "KEPT/USDT", candle_id=1001, volume=1e9),
        make_spike_candle(166, "LAST/USDT", candle_id=1002),
    ]
    append_input_file(locations, CANDLES, [same_hour, *next_hour])
    assert rows(stream_detect(spark, locations)) == [("KEPT/USDT", "mexc", at(166))]
    final_alerts = stream_detect(spark, locations, close_last_hour=True)
    assert rows(final_alerts) == [
        ("KEPT/USDT", "mexc", at(166)),
        ("LAST/USDT", "mexc", at(167)),
    ]


def test_replacing_peak_on_another_exchange_can_trigger_alert(spark, tmp_path):
    superseded_peak = make_candle(0, exchange="aurora", candle_id=900, volume=1e9)
    replacement = make_candle(0, exchange="aurora", candle_id=800, stored_at=at(300))
    candles = [*make_series(spike_at=9), superseded_peak, replacement]
    locations = make_tables(tmp_path, stored_candles=candles, model_trees=SPIKE_MODEL)
    assert rows(stream_detect(spark, locations, close_last_hour=True)) == [
        ("A/USDT", "mexc", at(300))
    ]


def test_first_batch_uses_existing_spikes_without_evaluating_past_hours(
    spark, tmp_path
):
    history_locations = make_tables(
        tmp_path / "earlier", stored_candles=make_series(spike_at=9)
    )
    candle_history(spark, history_locations)
    candles_with_nulls = [
        make_candle(170, None, candle_id=900),
        *[make_candle(170, "B/USDT", candle_id=901, volume=None)] * 2,
    ]
    locations = Locations(
        make_tables(
            tmp_path, stored_candles=candles_with_nulls, model_trees=SPIKE_MODEL
        ).data,
        history_locations.output,
    )
    assert rows(stream_detect(spark, locations, close_last_hour=True)) == [
        ("A/USDT", "mexc", at(171))
    ]
    assert column(
        Warehouse(spark, locations).history.read().filter("source_id >= 900"), "symbol"
    ) == [None, "B/USDT"]


def test_extremely_late_write_is_evaluated_on_arrival(spark, tmp_path):
    candles = make_series()
    candles[9] = make_spike_candle(9, stored_at=at(60_000_000))
    locations = make_tables(tmp_path, stored_candles=candles, model_trees=SPIKE_MODEL)
    assert rows(stream_detect(spark, locations, close_last_hour=True)) == [
        ("A/USDT", "mexc", at(60_000_000))
    ]


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    session = spark.newSession()
    locations = make_tables(tmp_path, stored_alerts=[alert(0)])
    commits_dir = Path(locations.output, "stream_first_alerts_checkpoint", "commits")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_first_alerts,
            session,
            locations,
            pace=StreamOptions(every="1 second"),
        )
        try:
            wait_until((commits_dir / "0").exists)
            append_input_file(
                locations,
                ALERTS,
                [alert(5, alert_id=2), alert(5, "B/USDT", alert_id=3)],
            )
            wait_until((commits_dir / "1").exists)
        finally:
            for query in session.streams.active:
                query.stop()
    assert rows(future.result(), "symbol", "alert_id") == [("A/USDT", 1), ("B/USDT", 3)]
