import pytest

from candlewatch.llm import jobs
from candlewatch.llm.line_chunks import Chunker, remove_repeated_chunks
from tests.llm.corpus import collect_multiset, documents, lines, get_physical_plan
from tests.support import make_large_input_session


def collect_cleaned_lines(spark, texts, chunker=Chunker()):
    rows = (
        remove_repeated_chunks(documents(spark, map("\n".join, texts)), chunker)
        .orderBy("doc_id")
        .collect()
    )
    return [row.text.split("\n") if row.text else [] for row in rows]


def dedup_chunks_sequentially(texts):
    seen = set()
    for text in texts:
        removed_indices = set()
        for start, n_lines, content in sorted(Chunker().chunks(text.encode())):
            if content in seen:
                removed_indices.update(range(start, start + n_lines))
            seen.add(content)
        yield "\n".join(
            line for i, line in enumerate(text.split("\n")) if i not in removed_indices
        ), len(removed_indices)


@pytest.mark.parametrize("chunker", [Chunker(), Chunker(window=3, span=4)])
def test_passage_chunks_are_position_independent(chunker):
    margin = chunker.window + chunker.span - 2
    for seed in range(200):
        passage, offset = lines(seed, 20), 1 + seed % 7
        left_doc = "\n".join(
            lines(f"a{seed}", offset) + passage + lines(f"b{seed}", 3)
        ).encode()
        right_doc = "\n".join(
            lines(f"c{seed}", seed % 5) + passage + lines(f"d{seed}", seed % 3)
        ).encode()
        right_chunks = {content for *_, content in chunker.chunks(right_doc)}
        shared = [
            range(start, start + n)
            for start, n, content in chunker.chunks(left_doc)
            if content in right_chunks
        ]
        covered = {line - offset for chunk in shared for line in chunk}
        assert set(range(margin, 20 - margin)) <= covered <= set(range(20))


def test_removes_duplicates_and_keeps_first_occurrence(spark):
    passage = lines(0, 12)
    notice = lines(1, 1)
    paragraph = lines(2, 1, width=60)
    first = lines(3, 2) + passage + notice + paragraph
    clean = lines(4, 3) + notice + ["", "}", "}"]
    with_passage = lines(5, 5) + passage + lines(6, 1)
    with_paragraph = paragraph + lines(7, 2) + ["}", "}"]
    actual = collect_cleaned_lines(
        spark, [first, with_passage, first, clean, with_paragraph, notice * 50]
    )
    assert actual[0] == first
    assert [
        line for line in actual[1] if line not in passage[:2] + passage[-2:]
    ] == lines(5, 5) + lines(6, 1)
    assert actual[2:] == [[], clean, lines(7, 2) + ["}", "}"], notice]


@pytest.mark.parametrize(
    "widths",
    [(51,), (4, 47), (46, 10), (20, 11, 20), (13, 13, 13, 13), (30, 30, 30, 30, 30)],
)
def test_fully_removes_long_duplicate_passage_spanning_few_lines(spark, widths):
    passage = [lines(i, 1, width)[0] for i, width in enumerate(widths)]
    contexts = [
        (lines(f"a{seed}", seed % 4), lines(f"b{seed}", 1 + seed % 3))
        for seed in range(40)
    ]
    first, *rest = collect_cleaned_lines(
        spark, [before + passage + after for before, after in contexts]
    )
    assert first == passage + contexts[0][1]
    assert rest == [before + after for before, after in contexts[1:]]


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    class CollidingChunker(Chunker):
        def digest(self, content):
            return 0

    assert collect_cleaned_lines(
        spark, [lines(0, 6), lines(1, 6), lines(0, 6)], CollidingChunker()
    ) == [lines(0, 6), lines(1, 6), []]


def test_matches_sequential_deduplication(spark, sample_tables, sample_docs):
    expected = list(
        dedup_chunks_sequentially(
            row.text for row in sample_docs.orderBy("doc_id").collect()
        )
    )
    actual = jobs.deduplicated_lines(spark, sample_tables).orderBy("doc_id").collect()
    assert [(row.text, row.n_removed_lines) for row in actual] == expected
    assert all(row.n_chars == len(row.text) for row in actual)
    assert 0 < sum(bool(n_removed) for _, n_removed in expected) < len(expected) / 3


def test_shuffles_documents_once_even_without_broadcast_joins(spark, sample_tables):
    result_df = remove_repeated_chunks(
        jobs.read_table(make_large_input_session(spark), sample_tables, "documents")
    )
    result_df.collect()
    plan_above_scan, _ = (
        get_physical_plan(result_df)
        .partition("== Initial Plan ==")[0]
        .split("documents.parquet")
    )
    assert plan_above_scan.count("Exchange") == 1


def test_edge_case_rows_are_unchanged(odd_docs, no_docs):
    assert collect_multiset(remove_repeated_chunks(odd_docs)) == collect_multiset(
        odd_docs.selectExpr("*", "0")
    )
    assert remove_repeated_chunks(no_docs).collect() == []
