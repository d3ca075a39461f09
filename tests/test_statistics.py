"""Check that estimates meet their error bounds and single-pass algorithms match their iterative equivalents."""

import random
import statistics as exact
from unittest import mock

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import collect_list, count, expr, sort_array

from candlewatch.config import RETURN_COLUMNS
from candlewatch.operators import components, statistics
from candlewatch.plans import screening, series, series_sql
from tests.support import (
    at,
    column,
    connect_duckdb,
    make_tables,
    rows,
    make_spike_candle,
    make_large_input_session,
)


def test_return_quantiles_are_observed_values_within_rank_error(spark, sample_tables):
    returns = connect_duckdb(sample_tables).sql(series_sql.RETURNS_FULL).df()
    estimates = rows(series.approx_return_quantiles(spark, sample_tables))
    assert len(estimates) == 2 * 5 * 6
    for exchange, measure, per_mille, n_returns, estimate in estimates:
        values = returns.loc[returns.exchange == exchange, f"r_{measure}"].to_numpy()
        assert n_returns == len(values)
        nearest = values[np.abs(values - estimate).argmin()]
        assert estimate == pytest.approx(nearest, rel=1e-12)
        rank_tolerance = 0.0002 + 1 / n_returns
        assert (
            (values < nearest).mean() - rank_tolerance
            <= per_mille / 1000
            <= (values <= nearest).mean() + rank_tolerance
        )


def test_quantiles_stay_accurate_when_many_sketches_are_merged(spark):
    n_rows = 3_000_000
    ranks = spark.range(0, n_rows, 1, 200).selectExpr(
        "'mexc' AS exchange", *(f"double(id) AS {name}" for name in RETURN_COLUMNS)
    )
    for per_mille, estimate in rows(
        statistics.estimate_return_quantiles(ranks, (10, 500, 999)),
        "per_mille",
        "estimate",
    ):
        assert estimate / n_rows == pytest.approx(per_mille / 1000, abs=0.0003)


def test_active_symbol_estimates_are_within_five_percent(spark):
    writes = spark.range(400_000).selectExpr(
        "if(id < 150000, 'mexc', '') AS exchange",
        "string(pmod(hash(id), 90000)) AS symbol",
        "timestamp_seconds(86400 * element_at(array(0, 1, 6, 7, 20), pmod(hash(id, 1), 5) + 1)) AS ts",
        "element_at(array(1D, 2D, 0D, -1D, NULL), pmod(hash(id, 2), 5) + 1) AS volume",
    )
    active_pdf = writes.filter("volume > 0").toPandas()
    estimates = rows(statistics.estimate_active_symbols(writes.coalesce(1)))
    assert rows(statistics.estimate_active_symbols(writes.union(writes))) == estimates
    assert len(estimates) == 3 * 5
    for exchange, all_exchanges, day, day_symbols, week_symbols in estimates:
        group_pdf = (
            active_pdf if all_exchanges else active_pdf[active_pdf.exchange == exchange]
        )
        age_days = (np.datetime64(day) - group_pdf.ts).dt.days
        assert day_symbols == pytest.approx(
            group_pdf.symbol[age_days == 0].nunique(), rel=0.05
        )
        assert week_symbols == pytest.approx(
            group_pdf.symbol[age_days.between(0, 6)].nunique(), rel=0.05
        )


def clip_iteratively(volumes: list[float]) -> list[float]:
    while len(set(volumes)) > 1:
        upper_bound = exact.mean(volumes) + 3 * exact.stdev(volumes)
        if max(volumes) <= upper_bound:
            break
        volumes = [volume for volume in volumes if volume <= upper_bound]
    return volumes


VOLUMES = st.lists(
    st.one_of(st.floats(1, 2), st.floats(-3, 12).map(lambda exponent: 10**exponent)),
    min_size=1,
    max_size=60,
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(VOLUMES, min_size=5, max_size=12))
@example(
    [
        [0.1] * 50,
        [7.0],
        [2.0**exponent for exponent in range(200)],
        [1e9 + 0.01] * 30 + [1e9 + 0.02],
    ]
)
def test_single_pass_sigma_clipping_matches_iterative_reference(spark, all_volumes):
    values = [
        ("mexc", symbol, volume)
        for symbol, volumes in enumerate(all_volumes)
        for volume in volumes
    ]
    candles = spark.createDataFrame(
        values, "exchange string, symbol int, volume double"
    )
    actual = rows(
        statistics.compute_sigma_clipped_volumes(candles),
        "symbol",
        "n_kept",
        "baseline",
    )
    clipped_volumes = map(clip_iteratively, all_volumes)
    assert actual == [
        (symbol, len(inliers), pytest.approx(exact.mean(inliers)))
        for symbol, inliers in enumerate(clipped_volumes)
    ]


def test_connected_components_of_long_chain_star_and_cycle(spark):
    node_ids = random.Random(0).sample(range(10_000), 403)
    chain = node_ids[:200]
    star = node_ids[200:400]
    cycle = node_ids[400:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle),
    ]
    components_df = components.connected_components(
        spark.createDataFrame(edges * 2, "a long, b long")
    )
    groups = column(
        components_df.groupBy("component").agg(
            sort_array(collect_list("node")).alias("nodes")
        ),
        "nodes",
    )
    assert groups == sorted(map(sorted, (chain, star, cycle)))


def test_large_star_graphs_contract_in_one_iteration(spark):
    star_edges = spark.range(30_000).selectExpr("id % 3 AS a", "id AS b")
    with mock.patch.object(
        components, "_new_names", wraps=components._new_names
    ) as relabel_spy:
        components_df = components.connected_components(star_edges)
    assert relabel_spy.call_count == 1
    sizes = components_df.groupBy("component").agg(
        count("*").alias("n"), expr("count(DISTINCT node % 3) AS hubs")
    )
    assert rows(sizes, "n", "hubs") == [(10_000, 1)] * 3


@pytest.mark.parametrize("is_hot", [False, True])
def test_later_spikes_do_not_extend_episode_window(spark, tmp_path, is_hot):
    spikes = [make_spike_candle(hour) for hour in range(0, 400, 12)] + [
        make_spike_candle(0, exchange="kucoin"),
        make_spike_candle(900, exchange="kucoin"),
    ]
    locations = make_tables(tmp_path, stored_candles=spikes)
    episodes = screening.repeat_spike_episodes(
        make_large_input_session(spark) if is_hot else spark, locations
    )
    assert rows(episodes.drop("symbol")) == [
        (1, "mexc", at(0), at(156), 15),
        (2, "mexc", at(168), at(324), 14),
        (3, "mexc", at(336), at(396), 6),
        (4, "kucoin", at(900), at(900), 1),
    ]
