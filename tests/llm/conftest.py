import pytest

from candlewatch.llm.jobs import read_table
from tests.llm.corpus import DOCUMENT_SCHEMA, make_random_text

# Column names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "copy",
    "place",
    "name",
    "rate",
    "cut",
    "lines",
    "count",
    "fingerprint",
    "toxic",
    "a.b",
)


@pytest.fixture(scope="session")
def sample_docs(spark, sample_tables):
    return read_table(spark, sample_tables, "documents")


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """Edge cases: nulls in every column, empty, blank and very long texts, duplicate rows and IDs, and conflicting column names."""
    rows = [
        (1, None, "en", "web", None),
        (2, "", None, "web", 0),
        (3, " \n\t\n", "en", None, 4),
        (4, make_random_text(4, 120_000), "en", "books", 0),
        *[(5, make_random_text(5, 60), "en", "web", 0)] * 2,
        (5, make_random_text(6, 60), "en", "web", 0),
        (None, make_random_text(7, 60), "en", "web", 0),
        (-8, "naïve 😀 \x00 日本語", "ja", "web", 0),
        (None, None, None, None, None),
    ]
    schema = ", ".join(
        [DOCUMENT_SCHEMA, *(f"`{name}` string" for name in CONFLICTING_COLUMNS)]
    )
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    spark.createDataFrame(
        [(*row, *CONFLICTING_COLUMNS) for row in rows], schema
    ).coalesce(2).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
