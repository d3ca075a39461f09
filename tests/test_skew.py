"""Tests for hot symbol detection, skew mitigation, range-partitioned windows and query plan shape."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from candlewatch.config import FULL_AS_STORED
from candlewatch.operators import skew, windows
from candlewatch.operators.features import transform_by_profile
from candlewatch.operators.history import transform_history
from candlewatch.operators.intervals import AnchorInterval, transform_intervals
from candlewatch.operators.joins import checkpoint_with_size
from candlewatch.plans import learning, scoring, series, store
from candlewatch.session import BROADCAST_BYTES_CONF
from tests.support import column, rows, make_large_input_session

KEYS = ["symbol"]
WINDOW_OPERATIONS = {
    "totals": lambda df: windows.with_group_aggregates(
        df, KEYS, {"n": F.count("*"), "value": F.max("value")}
    ),
    "previous": lambda df: windows.with_previous(df, KEYS, "step", ["value"]),
    "next": lambda df: windows.with_next(df, KEYS, "step", ["value"]),
    "last_known": lambda df: windows.with_previous_non_null(
        df, KEYS, "step", ["value"]
    ),
    "running_sums": lambda df: windows.with_running_sums(
        df, KEYS, "step", {"total": col("value")}
    ),
    "running_minima": lambda df: windows.with_running_minima(
        df, KEYS, "step", {"least": col("value")}
    ),
}


@pytest.fixture(scope="module")
def session(spark):
    session = make_large_input_session(spark)
    session.conf.set("spark.sql.shuffle.partitions", 8)
    return session


def make_skewed_writes(session, hot_time: str):
    return session.range(30_000).selectExpr(
        "id AS candle_id",
        "'mexc' AS exchange",
        "if(id < 10000, 'HOT', string(id div 20)) AS symbol",
        f"timestamp_seconds(if(id < 10000, {hot_time}, id)) AS ts",
    )


def get_max_partition_share(df, count_column: str = "previous_ts") -> float:
    sizes = column(
        df.groupBy(spark_partition_id()).agg(F.count(count_column).alias("n")), "n"
    )
    return max(sizes) / sum(sizes)


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("name", WINDOW_OPERATIONS)
def test_range_partitioning_preserves_window_results(session, name):
    rng = random.Random(1)
    # The long run of nulls spans entire partitions.
    values = [
        ("HOT", step, None if 20 < step < 150 else rng.choice([None, *range(-3, 9)]))
        for step in range(200)
    ]
    values += [("A", 1, None), ("Z", 1, 5), ("Z", 2, None)]
    df = session.createDataFrame(values, "symbol string, step int, value int")
    partitioned_df = skew.range_partition(df, "symbol", "step")
    assert partitioned_df.select(skew.PART).distinct().count() == 8
    expected_df = WINDOW_OPERATIONS[name](df)
    assert rows(WINDOW_OPERATIONS[name](partitioned_df), *expected_df.columns) == rows(
        expected_df
    )


def test_only_symbols_above_skew_threshold_are_hot(spark, session):
    assert skew.find_hot_symbols(make_skewed_writes(session, "id")) == ["HOT"]
    assert skew.find_hot_symbols(make_skewed_writes(spark, "id")) == []


@pytest.mark.parametrize("hot_time", ["id", "0"])
def test_hot_symbol_in_history_is_split_across_partitions(session, hot_time):
    result = transform_history(
        make_skewed_writes(session, hot_time),
        lambda df: windows.with_previous(df, KEYS, "ts", ["ts"]),
    )
    assert get_max_partition_share(result) < 0.2


def test_hot_symbol_in_raw_store_is_split_across_partitions(session):
    def with_previous_ts(df):
        return windows.with_previous(df, KEYS, "candle_id", ["ts"])

    assert (
        get_max_partition_share(
            transform_by_profile(
                make_skewed_writes(session, "0"), FULL_AS_STORED, with_previous_ts
            )
        )
        < 0.2
    )


def test_interval_join_is_balanced_for_symbol_with_few_candles_and_many_anchors(spark):
    def make_timestamped_df(count: int, seconds_expr: str):
        return spark.range(count).selectExpr(
            "'mexc' AS exchange",
            "'A' AS symbol",
            "id",
            f"timestamp_seconds({seconds_expr})",
        )

    writes = make_timestamped_df(168, "3600 * id").toDF(
        "exchange", "symbol", "candle_id", "ts"
    )
    anchors = make_timestamped_df(2_000, "3600 * 167 + id").toDF(
        "exchange", "symbol", "label_id", "as_of"
    )
    joined_df = transform_intervals(
        writes, anchors, AnchorInterval("as_of", hours_before=168), lambda df: df
    )
    assert joined_df.count() == 168 * 2_000
    assert get_max_partition_share(joined_df, "label_id") < 0.2


def test_row_numbers_are_consecutive_across_partitions(session):
    numbered_df = windows.with_row_number(session.range(1_000), "number", desc("id"))
    assert numbered_df.rdd.getNumPartitions() == 8
    assert rows(numbered_df) == [(row_id, 1_000 - row_id) for row_id in range(1_000)]


@pytest.mark.parametrize(("length", "is_broadcast"), [(10, True), (1_000, False)])
def test_table_is_broadcast_only_below_size_threshold(
    spark, capsys, length, is_broadcast
):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_CONF, 10_000)
    lookup = checkpoint_with_size(
        session.range(100).selectExpr("id", f"struct(repeat('x', {length})) AS text")
    )
    assert (
        "BroadcastHashJoin"
        in get_query_plan(session.range(10**6).join(lookup.join_side(), "id"), capsys)
    ) == is_broadcast


@pytest.mark.parametrize(
    "job",
    [
        series.features_full,
        series.features_screened,
        series.rolling_week_features,
        series.clipped_volume_baseline,
        learning.labelled_features,
        scoring.explain_scores,
        store.daily_candles,
    ],
)
def test_candles_are_shuffled_once_and_stay_in_the_jvm(
    spark, sample_tables, capsys, job
):
    plan = get_query_plan(job(spark, sample_tables), capsys)
    assert re.findall(r"\bExchange (\w+\(\w+)", plan) == ["hashpartitioning(symbol"]
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|stored_at", plan)


def test_series_gaps_shuffles_bitmasks_instead_of_candles(spark, sample_tables, capsys):
    map_side_plan = get_query_plan(
        store.series_gaps(spark, sample_tables), capsys
    ).rpartition("Exchange")[2]
    assert "partial_bit_or" in map_side_plan
    assert (
        "ReadSchema: struct<ts:timestamp,exchange:string,coin_name:string>"
        in map_side_plan
    )
