import pytest

import corpus_pipeline
from candlewatch.llm import jobs
from candlewatch.session import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_multiset,
    load_reference_tokenizer,
    make_random_text,
    words,
)


def iter_stage_outputs(spark, docs, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        yield (docs := materialize(stage(spark, docs, data_dir)))


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    # Synthetic texts: 0 to 39 are clean, 40 to 59 toxic, 60 and 61 duplicates, and 62 contains a benchmark item.
    item = " ".join(words("item", 30))
    texts = [
        make_random_text(doc_id, 1_000 if doc_id == 1 else 100) for doc_id in range(40)
    ]
    texts += [
        f"{make_random_text(doc_id, 100)} you worthless idiot"
        for doc_id in range(40, 60)
    ]
    texts += [texts[0], f"{texts[1]} more", f"{make_random_text(62, 100)} {item}"]
    docs = spark.createDataFrame(
        [(n, text, "en", f"src{n % 3}", len(text)) for n, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(doc_id, 1, int(doc_id >= 40)) for doc_id in range(0, 60, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    *filtered_dfs, mixed_df, index_df = iter_stage_outputs(spark, docs, str(tmp_path))
    remaining_ids = [sorted(row.doc_id for row in df.collect()) for df in filtered_dfs]
    assert remaining_ids == [[*range(40), 60, 61, 62], [*range(40), 62], [*range(40)]]
    assert all(df.dtypes == docs.dtypes for df in (*filtered_dfs, mixed_df))
    assert collect_multiset(mixed_df).keys() < collect_multiset(filtered_dfs[-1]).keys()
    encodings = load_reference_tokenizer().encode_batch(
        [row.text for row in mixed_df.collect()]
    )
    assert sum(row.n_tokens for row in index_df.collect()) == sum(
        len(encoding) + 1 for encoding in encodings
    )


def test_toxicity_filter_gives_same_result_for_unlabeled_doc_ids(
    spark, sample_tables, sample_docs
):
    renumbered_df = sample_docs.withColumn("doc_id", -1 - sample_docs.doc_id)
    retained_ids = {
        -1 - row.doc_id
        for row in corpus_pipeline.drop_toxic(
            spark, renumbered_df, sample_tables
        ).collect()
    }
    assert retained_ids == {
        row.doc_id
        for row in jobs.toxicity_scores(spark, sample_tables).collect()
        if not row.toxic
    }
    assert len(retained_ids) < sample_docs.count()


def test_sample_output_excludes_toxic_and_contaminated_documents(spark, sample_tables):
    written_ids = {
        doc_id
        for row in corpus_pipeline.run(spark, sample_tables).collect()
        for doc_id in row.doc_ids
    }
    toxic_ids = {
        row.doc_id
        for row in jobs.toxicity_scores(spark, sample_tables).collect()
        if row.toxic
    }
    contaminated_ids = {
        row.doc_id
        for row in jobs.benchmark_leaks(spark, sample_tables).collect()
        if row.contaminated
    }
    assert written_ids and toxic_ids and contaminated_ids
    assert written_ids.isdisjoint(toxic_ids | contaminated_ids)


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_all_stages_handle_edge_case_and_empty_tables(
    spark, sample_tables, request, table
):
    docs = request.getfixturevalue(table)
    *stage_dfs, index_df = iter_stage_outputs(spark, docs, sample_tables)
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    assert index_df.isEmpty() == docs.isEmpty()
