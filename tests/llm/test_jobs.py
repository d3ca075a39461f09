import pytest

from candlewatch.llm.__main__ import JOBS, main
from tests.llm.corpus import make_random_text


@pytest.fixture(scope="module")
def mangled_tables(spark, tmp_path_factory):
    """Write input tables with two identical documents and pages, deliberately corrupted with invalid UTF-8."""
    data_dir = tmp_path_factory.mktemp("mangled")
    text_expr = f"'{make_random_text(0, 60)}' || string(X'FF20C3')"
    tables = {
        "documents": ("id AS doc_id", f"{text_expr} AS text", "'web' AS source"),
        "pages": (
            "id AS page_id",
            f"'http://a.example/' || {text_expr} AS url",
            f"{text_expr} AS html",
        ),
        "benchmark": ("id AS item_id", f"{text_expr} AS text"),
        "labels": ("id AS doc_id", "1 AS quality", "0 AS toxic"),
        "embeddings": ("id AS vec_id", "array(1F, 2F) AS embedding"),
    }
    for name, columns in tables.items():
        spark.range(2).selectExpr(*columns).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", JOBS)
def test_every_job_runs_from_cli_on_invalid_utf8(spark, mangled_tables, tmp_path, name):
    options = ["--epochs", "9"] if name == "mixed_documents" else []
    main([name, "--data", mangled_tables, "--save", f"{tmp_path}/saved", *options])
    assert spark.read.parquet(f"{tmp_path}/saved").count() > 0
