import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from candlewatch.llm import jobs
from candlewatch.llm.decontamination import (
    MatchConfig,
    find_closest_passage,
    find_leaks,
    build_leak_report,
    remove_leaks,
)
from tests.llm.corpus import (
    collect_multiset,
    documents,
    get_physical_plan,
    make_random_text,
    words,
)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string")


def reference_edit_distance(pattern, sequence):
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, symbol in enumerate(sequence, 1):
        prev_column, column = column, [0]
        for i, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    prev_column[i] + (pattern_symbol != symbol),
                    prev_column[i + 1] + 1,
                    column[-1] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90),
    st.lists(st.integers(0, 3), max_size=150),
)
def test_bit_vector_edit_distance_matches_reference(pattern, sequence):
    assert find_closest_passage(pattern, sequence) == reference_edit_distance(
        pattern, sequence
    )


@pytest.mark.parametrize(
    "error_rate, part_bytes", [(0.25, 1 << 20), (0.4, 200), (0.0, 1 << 20)]
)
def test_find_leaks_matches_brute_force_search(spark, error_rate, part_bytes):
    rng = random.Random(0)
    items = [rng.choices("abcd", k=rng.randint(5, 16)) for _ in range(20)]
    texts = [rng.choices("abcd", k=rng.randint(0, 60)) for _ in range(60)]
    closest = (
        (doc, item, reference_edit_distance(items[item], texts[doc]))
        for doc in range(60)
        for item in range(20)
    )
    expected = [
        (doc, item, *best)
        for doc, item, best in closest
        if best[0] <= error_rate * len(items[item])
    ]
    docs = documents(spark, map(" ".join, texts))
    benchmark = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    leaks_df = find_leaks(docs, benchmark, MatchConfig(error_rate), part_bytes)
    assert (
        sorted(leaks_df.selectExpr("row.doc_id", "inline(leaks)").collect())
        == expected
        != []
    )


def test_matching_ignores_case_and_punctuation_and_limits_edit_distance(spark):
    item = ["straße", *words(0, 19)]
    filler = make_random_text(1, 30)
    texts = [
        f"{filler} {'!! '.join(item).upper()}\n{filler}",
        " ".join(
            item[:3]
            + item[5:9]
            + ["new", "words"]
            + item[9:15]
            + ["changed"]
            + item[16:]
        ),
        " ".join(item[:14]),
        "前文。今日は良い天気ですね。後文",
        "yes it is",
    ]
    benchmark = make_benchmark_df(
        spark, [(7, " ".join(item)), (8, "今日は悪い天気ですね"), (9, "Yes, it is.")]
    )
    assert sorted(build_leak_report(documents(spark, texts), benchmark).collect()) == [
        (0, True, [7], 0),
        (1, True, [7], 5),
        (2, False, [], None),
        (3, True, [8], 1),
        (4, False, [], None),
    ]


def test_flags_sample_documents_containing_benchmark_items(
    spark, sample_tables, sample_docs
):
    items = [
        row.text.lower()
        for row in jobs.read_table(spark, sample_tables, "benchmark").collect()
    ]
    exact_match_ids = {
        row.doc_id
        for row in sample_docs.collect()
        if any(map(row.text.lower().__contains__, items))
    }
    flagged_ids = {
        row.doc_id
        for row in jobs.benchmark_leaks(spark, sample_tables).collect()
        if row.contaminated
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )


def test_handles_edge_case_rows(spark, odd_docs, no_docs):
    last_words = " ".join(words(4, 120_000)[-12:])
    benchmark = make_benchmark_df(
        spark,
        [
            (1, last_words),
            (1, last_words),
            (None, make_random_text(6, 60)),
            (2, None),
            (3, ""),
        ],
    )
    assert find_leaks(odd_docs, benchmark).selectExpr("inline(leaks)").count() == 2
    assert build_leak_report(odd_docs, benchmark).count() == odd_docs.count()
    expected = {
        row: n
        for row, n in collect_multiset(odd_docs).items()
        if row[0] != 4 and row[1] != make_random_text(6, 60)
    }
    assert collect_multiset(remove_leaks(odd_docs, benchmark)) == expected
    assert "Exchange" not in get_physical_plan(remove_leaks(odd_docs, benchmark))
    assert collect_multiset(
        remove_leaks(odd_docs, benchmark.limit(0))
    ) == collect_multiset(odd_docs)
    assert build_leak_report(no_docs, benchmark).collect() == []
