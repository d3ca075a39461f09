"""Pipeline from raw documents to token shards: filter, deduplicate, decontaminate, mix and write.

Each stage takes a Spark session, the output of the previous stage and the directory of the input tables.
All stages but the last preserve their input columns, regardless of name. Every stage accepts an empty
DataFrame and treats null text as an empty string.
"""

from pyspark.sql import DataFrame, SparkSession

from candlewatch.llm import decontamination, jobs, mixing, shards, simhash, toxicity
from candlewatch.session import new_checkpoint_path, materialize

# Spark config key for the shard output directory, which must be new. Defaults to a path under spark.checkpoint.dir.
SHARD_DIR_CONF = "spark.candlewatch.shardFolder"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a classifier chain predicts to be toxic. If there are no labels, none are dropped.

    The chain is trained on the ``documents`` table that the labels reference, so ``docs`` need not contain labeled rows.
    """
    classifier_chain = jobs.train_moderation(
        *(jobs.read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    )
    return toxicity.remove_toxic(docs, classifier_chain, "toxic")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the row with the lowest id in each SimHash cluster. Texts with no words form a single cluster."""
    return simhash.remove_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain an exact or edited copy of a benchmark item."""
    return decontamination.remove_leaks(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle, weighting each source by the square root of its size. Upsampled rows keep their id."""
    return mixing.mix_sources(docs, temperature=2.0)


def write_token_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows as token shards to the directory set by ``SHARD_DIR_CONF``, and return the shard index."""
    output_dir = spark.conf.get(SHARD_DIR_CONF, None) or new_checkpoint_path(spark)
    return shards.write_shards(docs, output_dir, jobs.TOKEN_RANKS, reread=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_shards", write_token_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet, and return the shard index."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
