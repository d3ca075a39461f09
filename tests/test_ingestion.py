"""Tests for response validation, quarantine of malformed records and idempotent candle appends."""

from candlewatch.plans import ingestion, store
from candlewatch.sources import layouts
from candlewatch.sources.warehouse import Warehouse
from tests.support import at, make_candle, listed, make_tables, payload, response, rows


def test_ingest_is_idempotent_and_reports_failures(spark, tmp_path):
    responses = [
        response(None, error="Timeout"),
        # A deliberately truncated payload.
        response("[[1,2", attempt=1),
        response(payload(3, 2, 1, 0, -1), attempt=2, n_candles=3),
        response(payload(7), attempt=3),
        response("[]", "EMPTY/USDT"),
        response(payload(0), "TOO_LATE/USDT", attempt=5),
        response(payload(0), "UNLISTED/USDT"),
    ]
    markets = [
        listed(symbol)
        for symbol in ("A/USDT", "EMPTY/USDT", "TOO_LATE/USDT", "UNASKED/USDT", "A/BTC")
    ]
    locations = make_tables(
        tmp_path,
        fetch_responses=responses,
        market_listings=markets,
        stored_candles=[make_candle(1)],
    )

    assert rows(ingestion.ingest_candles(spark, locations, first_run=2)) == []
    assert rows(ingestion.ingest_candles(spark, locations), "ts", "response_id") == [
        (at(0), 3),
        (at(2), 3),
    ]
    assert rows(ingestion.ingest_candles(spark, locations)) == []

    warehouse = Warehouse(spark, locations)
    assert rows(warehouse.appended(layouts.HISTORY).read(), "ts", "source") == [
        (at(0), "response"),
        (at(2), "response"),
    ]
    assert rows(
        warehouse.appended(layouts.MALFORMED_RESPONSES).read(), "reason", "payload"
    ) == [("not_array", "[[1,2")]
    assert rows(
        warehouse.snapshot(layouts.MISSING_MARKETS).read(), "symbol", "reason"
    ) == [
        ("TOO_LATE/USDT", "all_failed"),
        ("UNASKED/USDT", "never_asked"),
    ]


def test_backfill_skips_incomplete_responses(spark, tmp_path):
    responses = [
        response(payload(0), n_candles=2, exchange="aurora"),
        response(payload(0, 1), n_candles=2, exchange="aurora", attempt=1),
        response(payload(0), "SHORT/USDT", n_candles=2),
    ]
    markets = [listed(exchange="aurora"), listed("SHORT/USDT")]
    locations = make_tables(
        tmp_path, fetch_responses=responses, market_listings=markets
    )
    assert rows(ingestion.backfill_candles(spark, locations), "ts", "response_id") == [
        (at(0), 2),
        (at(1), 2),
    ]
    assert rows(ingestion.backfill_candles(spark, locations)) == []
    incomplete_df = (
        Warehouse(spark, locations).snapshot(layouts.INCOMPLETE_REQUESTS).read()
    )
    assert rows(incomplete_df, "symbol", "n_received") == [("SHORT/USDT", 1)]


def test_import_quarantines_malformed_lines(spark, tmp_path):
    valid_line = '{"_id":{"$oid":"0a"},"timestamp":{"$date":"2024-07-25T01:00:00Z"},"exchange":"mexc","coinName":"\\u0041"'
    valid_line += ',"open":1.5,"high":"2","low":1e999}'
    # Deliberately corrupted variants of the valid line, mapped to their rejection reasons.
    malformed_lines = {
        "": "blank",
        valid_line[:-9]: "not_an_object",
        valid_line + " {}": "not_an_object",
        valid_line.replace('"', "'"): "not_an_object",
        valid_line.replace("1.5", "NaN"): "not_an_object",
        valid_line.replace('{"$oid":"0a"}', '"0a"'): "bad_id",
        valid_line.replace('"mexc"', "7"): "bad_exchange",
        valid_line.replace("coinName", "coinname"): "bad_symbol",
        valid_line.replace("07-25", "02-30"): "bad_time",
        valid_line.replace("T01:00:00", "T24:00:00"): "bad_time",
        valid_line.replace("T01:00:00", "T23:59:60"): "bad_time",
    }
    locations = make_tables(
        tmp_path,
        candle_exports=[
            dict(file_name="dump", line_text=text)
            for text in (valid_line, *malformed_lines)
        ],
    )
    for _ in range(2):
        imported_df = store.import_candle_exports(spark, locations)
        assert rows(imported_df) == [
            ("mexc", "A", at(1), 1.5, None, None, None, None, "0a", 1)
        ]
    warehouse = Warehouse(spark, locations)
    assert warehouse.appended(layouts.HISTORY).read().count() == 1
    assert rows(
        warehouse.appended(layouts.REJECTED_LINES).read(), "line_text", "reason"
    ) == sorted(malformed_lines.items())
