"""Test that jobs sharing a history table produce the same candles regardless of run order."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from candlewatch import Locations
from candlewatch.operators.history import deduplicate_writes
from candlewatch.plans import store_sql
from candlewatch.plans.ingestion import ingest_candles
from candlewatch.plans.store import candle_history, import_candle_exports
from candlewatch.sources.warehouse import Warehouse
from candlewatch.streaming import results_sql
from candlewatch.streaming.candles import stream_candle_history
from candlewatch.streaming.detection import stream_detect
from tests.support import (
    SPIKE_MODEL,
    assert_matches_sql,
    at,
    make_candle,
    append_input_file,
    make_tables,
    rows,
)

SQL_BY_JOB = {
    candle_history: store_sql.CANDLE_HISTORY,
    stream_candle_history: results_sql.STREAM_CANDLE_HISTORY,
}
JOB_ORDERS = [
    (
        import_candle_exports,
        ingest_candles,
        candle_history,
        stream_detect,
        stream_candle_history,
    ),
    (ingest_candles, import_candle_exports, stream_candle_history, candle_history),
    (
        stream_detect,
        import_candle_exports,
        stream_candle_history,
        ingest_candles,
        candle_history,
    ),
]


def test_stored_candles_load_fully_in_any_job_order_and_source_can_be_disabled(
    spark, sample_tables, tmp_path
):
    def run_jobs(order_index, jobs):
        locations = Locations(sample_tables, str(tmp_path / str(order_index)))
        for job in jobs:
            result_df = job(spark, locations)
            if job in SQL_BY_JOB:
                assert_matches_sql(result_df, sample_tables, SQL_BY_JOB[job])
        without_stored_candles = replace(locations, tables={"stored_candles": None})
        return [
            rows(deduplicate_writes(Warehouse(spark, config).writes()))
            for config in (locations, without_stored_candles)
        ]

    with ThreadPoolExecutor() as pool:
        first, *others = (
            candles
            for results in pool.map(run_jobs, range(len(JOB_ORDERS)), JOB_ORDERS)
            for candles in results
        )
    assert all(candles == first for candles in others)


def test_late_write_with_lower_id_replaces_candle_without_duplicating_it(
    spark, tmp_path
):
    writes = [
        make_candle(0, candle_id=9),
        make_candle(0, candle_id=5, stored_at=at(7), close=5.0),
        make_candle(1, candle_id=7),
    ]
    locations = make_tables(tmp_path, stored_candles=writes, model_trees=SPIKE_MODEL)
    stream_detect(spark, locations)
    assert rows(candle_history(spark, locations), "candle_id", "close") == [
        (5, 5),
        (7, 1),
    ]
    append_input_file(
        locations,
        "stored_candles",
        [make_candle(0, candle_id=3, stored_at=at(8), close=3.0)],
    )
    assert rows(stream_candle_history(spark, locations), "candle_id", "close") == [
        (3, 3),
        (7, 1),
    ]
