"""Tests that merging candle versions shuffles once and scales partitions with input size. Market data is synthetic."""

import re

from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import isnotnull, spark_partition_id, udf

from candlewatch.config import OHLCV_COLUMNS
from candlewatch.operators import history, skew
from candlewatch.plans import store
from candlewatch.session import checkpoint
from tests.support import (
    at,
    make_candle,
    column,
    make_tables,
    rows,
    make_large_input_session,
)


def settle_writes(spark, symbol_expr: str, hour_expr: str):
    writes_df = spark.range(4_000).selectExpr(
        "id AS candle_id",
        "'mexc' AS exchange",
        f"{symbol_expr} AS symbol",
        f"timestamp_seconds(3600 * ({hour_expr})) AS ts",
        f"timestamp_seconds(3600 * ({hour_expr} + 1)) AS stored_at",
        *(f"double(id) AS {name}" for name in OHLCV_COLUMNS),
    )
    # Checkpoint to hide constant columns from the optimizer, as reading a stored table would.
    return history.to_candle_versions(checkpoint(writes_df))


def test_merge_write_plan_has_one_shuffle_and_one_sort(
    spark, tmp_path, monkeypatch, capsys
):
    def explain_and_get_writer(df):
        df.explain()
        return DataFrameWriter(df)

    monkeypatch.setattr(type(spark.range(0)), "write", property(explain_and_get_writer))
    locations = make_tables(
        tmp_path,
        stored_candles=[
            make_candle(0, stored_at=at(0.5)),
            make_candle(0, volume=None),
            make_candle(30),
        ],
    )
    for _ in range(2):
        merged_df = store.upsert_open_candles(spark, locations)
        plan = capsys.readouterr().out
        assert re.findall(r"\b(Exchange|Sort) ", plan) == ["Sort", "Exchange"]
        assert rows(merged_df, "candle_id", "volume", "replaced") == [
            (2, None, True),
            (3, 100, False),
        ]


def test_partition_count_scales_with_writes_in_single_hour(spark, monkeypatch):
    monkeypatch.setattr(skew, "_SORTABLE_ROWS", 200)
    merged_df = history.merge_candle_versions(settle_writes(spark, "string(id)", "0"))
    partition_sizes = column(merged_df.groupBy(spark_partition_id()).count(), "count")
    assert (len(partition_sizes), sum(partition_sizes)) == (20, 4_000)
    assert max(partition_sizes) < 400


def test_merge_deduplicates_hot_symbol_and_preserves_other_symbols(spark):
    writes_df = settle_writes(
        make_large_input_session(spark),
        "CASE id WHEN 0 THEN NULL WHEN 1 THEN 'A' ELSE 'HOT' END",
        "id % 2",
    )
    assert skew.find_hot_symbols(writes_df) == ["HOT"]
    expected = [(None, 0, 0), ("A", 1, 1), ("HOT", 2, 2), ("HOT", 3, 3)]
    assert (
        rows(history.merge_candle_versions(writes_df), "symbol", "candle_id", "volume")
        == expected
    )


def test_merge_scans_writes_twice_plus_once_for_hot_symbol(spark):
    for symbol_expr, n_scans in (
        ("string(id)", 2),
        ("if(id % 2 = 0, 'HOT', string(id))", 3),
    ):
        rows_scanned = spark.sparkContext.accumulator(0)
        count_udf = udf(
            lambda rows_scanned=rows_scanned: rows_scanned.add(1) is None, "boolean"
        ).asNondeterministic()
        history.merge_candle_versions(
            settle_writes(
                make_large_input_session(spark), symbol_expr, "id % 100"
            ).filter(count_udf())
        ).collect()
        assert rows_scanned.value == n_scans * 4_000


def test_skewed_days_produce_balanced_partitions_and_few_files(spark, monkeypatch):
    monkeypatch.setattr(skew, "_SORTABLE_ROWS", 400)
    merged_df = history.merge_candle_versions(
        settle_writes(spark, "string(id)", "if(id < 3000, 0, 24 * (id % 5 + 1))")
    )
    partitioned_df = merged_df.withColumn("task", spark_partition_id())
    partition_sizes = column(partitioned_df.groupBy("task").count(), "count")
    assert (len(partition_sizes), sum(partition_sizes)) == (10, 4_000)
    assert max(partition_sizes) < 500
    assert len(rows(partitioned_df.groupBy("task", "day").count())) < 10 + 6


def test_merge_handles_null_keys_duplicates_and_empty_input(spark):
    writes_df = settle_writes(
        spark, "if(id % 2 = 0, 'A', NULL)", "if(id < 2, NULL, -30)"
    )
    expected = [(None, 1, False), (None, 3, True), ("A", 0, False), ("A", 2, True)]
    merged_df = history.merge_candle_versions(writes_df.union(writes_df)).withColumn(
        "has_time", isnotnull("ts")
    )
    assert rows(merged_df, "symbol", "candle_id", "has_time") == expected
    assert rows(history.merge_candle_versions(writes_df.filter("candle_id < 0"))) == []
