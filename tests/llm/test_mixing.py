import math
import re
from collections import Counter
from itertools import accumulate, count

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from candlewatch.llm import mixing
from candlewatch.llm.mixing import mix_sources, poisson_quantile
from tests.llm.corpus import (
    collect_multiset,
    get_physical_plan,
    new_session_with_partitions,
)


def make_imbalanced_docs(spark):
    """Create 9,000 web documents of size 10 and 1,000 books of size 40 (text length plus one for end of document)."""
    return spark.range(10_000).selectExpr(
        "id AS doc_id",
        "repeat('x', if(id < 9000, 9, 39)) AS text",
        "if(id < 9000, 'web', 'books') AS source",
    )


def get_sizes_by_source(mixed_df):
    return dict(mixed_df.groupBy("source").agg(F.sum(length("text") + 1)).collect())


def quantile(probability, mean):
    pmf = (math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count())
    return (
        next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)
        if mean
        else 0
    )


def test_poisson_quantile_inverts_cdf_for_small_and_large_means(spark):
    cases = [
        (p, mean)
        for p in (1e-9, 0.1, 0.5, 0.93, 1 - 1e-7)
        for mean in (0.0, 0.01, 1.0, 7.5, 499.0, 500.0, 3e4)
    ]
    result_df = spark.createDataFrame(cases, "p double, mean double").select(
        poisson_quantile(col("p"), col("mean"))
    )
    assert [k for (k,) in result_df.collect()] == [quantile(*case) for case in cases]


def test_source_sizes_match_weights_with_poisson_copy_counts(spark):
    mixed_df = mix_sources(
        make_imbalanced_docs(spark),
        {"web": 1, "books": 3, "absent": 5},
        epochs=2,
        copy_column="copy",
    )
    assert get_sizes_by_source(mixed_df) == pytest.approx(
        {"web": 65_000, "books": 195_000}, rel=0.05
    )
    copies = mixed_df.filter("source = 'books'").select("doc_id", "copy").collect()
    counts = Counter(doc_id for doc_id, _ in copies)
    assert sorted(copies) == [
        (doc_id, copy) for doc_id in sorted(counts) for copy in range(counts[doc_id])
    ]
    assert np.var([counts[doc_id] for doc_id in range(9_000, 10_000)]) == pytest.approx(
        195_000 / 40_000, rel=0.15
    )


def test_temperature_rebalances_sources_and_unlisted_sources_are_excluded(spark):
    assert get_sizes_by_source(
        mix_sources(make_imbalanced_docs(spark))
    ) == pytest.approx({"web": 78_000, "books": 52_000}, rel=0.07)
    assert get_sizes_by_source(
        mix_sources(make_imbalanced_docs(spark), {"books": 1})
    ).keys() == {"books"}


def test_order_is_random_and_depends_only_on_seed(spark):
    def collect_mixed_ids(docs, seed):
        return [row.doc_id for row in mix_sources(docs, seed=seed).collect()]

    doc_ids = collect_mixed_ids(make_imbalanced_docs(spark), 1)
    assert abs(np.corrcoef(doc_ids, range(len(doc_ids)))[0, 1]) < 0.05
    assert (
        doc_ids
        == collect_mixed_ids(
            make_imbalanced_docs(new_session_with_partitions(spark, 3)).repartition(5),
            1,
        )
        != collect_mixed_ids(make_imbalanced_docs(spark), 2)
    )


def test_repartitioning_heavily_upsampled_source_does_not_change_output(
    spark, monkeypatch
):
    def build_mix():
        return mix_sources(
            make_imbalanced_docs(spark).filter("doc_id < 9003"),
            {"web": 1, "books": 1},
            copy_column="copy",
        )

    repartitioned_df = build_mix()
    monkeypatch.setattr(mixing, "_HIGH_RATE", 10**9)
    assert repartitioned_df.collect() == build_mix().collect()
    assert "hashpartitioning(draw" in get_physical_plan(repartitioned_df)


def test_plan_has_one_shuffle_and_no_python_udfs(sample_docs):
    plan = get_physical_plan(mix_sources(sample_docs))
    assert len(re.findall(r"\bExchange", plan)) == 1
    assert not re.search("Python|Arrow|Pandas", plan)


def test_edge_case_rows_are_unchanged(odd_docs, no_docs):
    mixed_df = mix_sources(odd_docs.filter("doc_id IS DISTINCT FROM 4"), epochs=40)
    assert mixed_df.dtypes == odd_docs.dtypes
    assert collect_multiset(mixed_df).keys() == {
        row for row in collect_multiset(odd_docs) if row[0] != 4
    }
    assert {
        row.doc_id for row in mix_sources(odd_docs, {None: 1}, epochs=0.001).collect()
    } == {3, None}
    assert {
        row.doc_id for row in mix_sources(odd_docs, {"books": 1}, epochs=9).collect()
    } == {4}
    assert mix_sources(odd_docs, {"absent": 1}).count() == 0
    assert mix_sources(no_docs, copy_column="copy").columns == odd_docs.columns
    with pytest.raises(ValueError):
        mix_sources(odd_docs, {"web": -1})
