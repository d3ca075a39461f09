"""Jobs that apply each corpus operator to a full table with production settings.

Every job takes a Spark session and the data directory. Each table is a Parquet file or directory ``NAME.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit

from candlewatch.llm import (
    decontamination,
    line_chunks,
    mixing,
    page_diff,
    pii,
    prefix_counts,
    shards,
    simhash,
    toxicity,
    vector_search,
)
from candlewatch.session import new_checkpoint_path

# The same vocabulary in the two formats that the operators read.
TOKENIZER = "byte_bpe_50k.json"
TOKEN_RANKS = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the ``data`` directory."""
    return spark.read.parquet(f"{str(data).rstrip('/')}/{name}.parquet")


def train_moderation(docs: DataFrame, labels: DataFrame) -> toxicity.ClassifierChain:
    """Train a classifier chain on the label table's two categories: first junk, then toxic."""
    return toxicity.train_chain(
        docs,
        labels.selectExpr("doc_id", "1 - quality AS junk", "toxic"),
        ("junk", "toxic"),
    )


def mixed_documents(
    spark: SparkSession,
    data: str,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample and shuffle the documents, by default weighting each source by the square root of its size."""
    docs = read_table(spark, data, "documents")
    return mixing.mix_sources(
        docs, temperature=temperature, epochs=epochs, seed=seed, copy_column="copy"
    )


def deduplicated_lines(spark: SparkSession, data: str) -> DataFrame:
    """Deduplicate passages across the corpus, keeping the first occurrence of each."""
    deduplicated = line_chunks.remove_repeated_chunks(
        read_table(spark, data, "documents").select("doc_id", "text")
    )
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def benchmark_leaks(
    spark: SparkSession,
    data: str,
    *,
    matching: decontamination.MatchConfig = decontamination.MatchConfig(),
) -> DataFrame:
    """Report whether each document contains an exact or fuzzy match of a benchmark item, and which item matched."""
    docs = read_table(spark, data, "documents")
    benchmark = read_table(spark, data, "benchmark")
    return decontamination.build_leak_report(docs, benchmark, matching)


def page_texts(spark: SparkSession, data: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return page_diff.extract_main_text(read_table(spark, data, "pages"))


def nearest_embeddings(
    spark: SparkSession, data: str, *, query_every: int = 50, count: int = 5
) -> DataFrame:
    """Find the nearest neighbors by cosine similarity for each embedding whose id is divisible by ``query_every``."""
    is_query = col("vec_id") % query_every == 0
    return vector_search.find_nearest_vectors(
        read_table(spark, data, "embeddings"), is_query, count
    )


def toxicity_scores(
    spark: SparkSession, data: str, *, threshold: float = toxicity.THRESHOLD
) -> DataFrame:
    """Train a classifier chain on the labels and return each document's toxicity flag and class probabilities."""
    docs = read_table(spark, data, "documents")
    scores = toxicity.score(
        docs, train_moderation(docs, read_table(spark, data, "labels"))
    )
    return scores.select(
        "doc_id", (col("p_toxic") > threshold).alias("toxic"), "p_toxic", "p_junk"
    )


def near_duplicates(
    spark: SparkSession,
    data: str,
    *,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    return simhash.find_near_duplicate_groups(
        read_table(spark, data, "documents"), shingle_words, max_distance
    )


def training_shards(
    spark: SparkSession,
    data: str,
    *,
    folder: str | None = None,
    vocabulary: str = TOKEN_RANKS,
    key: str = "",
) -> DataFrame:
    """Write the documents as token shards in training order, and return their index.

    If ``folder`` is omitted, shards are written to a new directory under ``spark.checkpoint.dir``.
    """
    docs = read_table(spark, data, "documents")
    return shards.write_shards(
        docs, folder or new_checkpoint_path(spark), vocabulary, key=key, reread=True
    )


def personal_data(
    spark: SparkSession, data: str, *, threshold: float = pii.THRESHOLD
) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those that pass strict validation."""
    return pii.summarize(
        pii.find_personal_data(read_table(spark, data, "documents"), threshold)
    )


def token_counts(
    spark: SparkSession, data: str, *, tokenizer: str = TOKENIZER, limit: int = 512
) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds ``limit``, and how many characters fit."""
    prefix_stats = prefix_counts.count_prefixes(
        read_table(spark, data, "documents"), tokenizer
    )
    return prefix_stats.select(
        *("doc_id", "n_bytes", "n_tokens"),
        (col("n_tokens") > limit).alias("over_limit"),
        prefix_counts.longest_prefix(col("steps"), lit(limit)).alias(
            "n_chars_within_limit"
        ),
    )
