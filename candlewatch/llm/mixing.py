"""Mix sources to target weights by Poisson resampling, using only DataFrame functions."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    create_map,
    exp,
    explode,
    floor,
    isnull,
    least,
    length,
    lit,
    log,
    pi,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from candlewatch.llm.frames import document_key, partition_count, text
from candlewatch.operators.joins import checkpoint_with_size
from candlewatch.session import checkpoint

# Counts more than this many standard deviations from the mean are too unlikely for a 53-bit uniform sample to reach.
_DEVIATIONS = 10
# At or above this mean, exp(-mean) is too close to underflow to accumulate the CDF from zero.
_LARGE_MEAN = 500
# Above this sampling rate, replication would overload the few tasks that read a small source.
_HIGH_RATE = 32


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
    copy_column: str | None = None,
) -> DataFrame:
    """Upsample or downsample documents so each ``source`` gets its target share of the text, then shuffle them.

    A source's sampling rate is its target size divided by its actual size, measured in characters plus one
    per document. Each document's copy count is sampled from a Poisson distribution with that mean. Random draws
    and ordering depend only on ``seed``, ``doc_id`` and ``text``, so task retries are deterministic. The
    result has the columns of ``docs``; reading its partitions in sequence gives a globally random order.

    A null source is treated as a separate source, null text counts as empty, and duplicate rows each get the
    same number of copies. The result is empty if the input is empty or no source has a positive weight.

    Args:
        weights: relative source weights. Unlisted sources get zero weight, and listed ones without rows are ignored.
        temperature: if ``weights`` is omitted, each source is weighted by ``size ** (1 / temperature)``.
        epochs: the expected output size, as a multiple of the input size.
        copy_column: optional output column for the zero-based copy index. Replaces an existing column of that name.
    """
    if (
        temperature <= 0
        or epochs < 0
        or any(not 0 <= weight < float("inf") for weight in (weights or {}).values())
    ):
        raise ValueError(
            "temperature must be positive, and epochs and weights finite and not negative"
        )
    source = col("source").cast("string")
    source_stats = docs.groupBy(source.alias("name")).agg(
        F.sum(length(text()) + 1).alias("size")
    )
    source_stats = checkpoint(
        source_stats.withColumn("weight", _source_weight(weights, temperature))
    )
    total_size, total_weight = source_stats.agg(F.sum("size"), F.sum("weight")).first()
    target_size = epochs * (total_size or 0)
    rate = col("weight") / (total_weight or 1.0) * target_size / col("size")
    rates = checkpoint_with_size(source_stats.select("name", rate.alias("rate")))

    rows = docs.select(
        struct("*").alias("row"),
        source,
        xxhash64(lit(seed), document_key()).alias("draw"),
    )
    rows = rows.join(rates.join_side(), col("source").eqNullSafe(col("name")))
    sampled = rows.select(
        "row",
        "draw",
        "rate",
        poisson_quantile(_hash_to_uniform(col("draw")), col("rate")).alias("n"),
    )
    n_partitions = partition_count(docs.sparkSession, target_size)
    runs = sampled.withColumn("first", lit(0))
    if not rates.rows.filter(col("rate") > _HIGH_RATE).isEmpty():
        runs = _split_skewed_runs(runs, n_partitions)
    copies = runs.selectExpr(
        "row",
        "draw",
        "explode(if(n > 0, sequence(first, first + n - 1), NULL)) AS copy",
    )

    # Sort keys are uniform, so equal-width ranges give balanced partitions without a sampling pass.
    keyed = copies.withColumn("place", _hash_to_uniform(xxhash64("draw", "copy")))
    shuffled = keyed.repartitionById(
        n_partitions, (col("place") * n_partitions).cast("int")
    ).sortWithinPartitions("place")
    if copy_column:
        shuffled = shuffled.withColumn(
            "row", col("row").withField(copy_column, col("copy"))
        )
    return shuffled.select("row.*")


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count whose cumulative Poisson probability exceeds ``probability``."""
    radius = _DEVIATIONS * (sqrt(mean) + 2)
    k_min = when(mean < _LARGE_MEAN, 0).otherwise(floor(mean - radius))
    # Stirling's series for ln(k_min!), which is accurate to double precision at these magnitudes.
    log_factorial = (
        k_min * log(k_min)
        - k_min
        + log(2 * pi() * k_min) / 2
        + 1 / (12 * k_min)
        - k_min**-3 / 360
    )
    pmf = when(mean < _LARGE_MEAN, exp(-mean)).otherwise(
        exp(k_min * log(mean) - mean - log_factorial)
    )

    def make_state(count: Column, mass: Column, remaining: Column) -> Column:
        return struct(count.alias("count"), mass.alias("mass"), remaining.alias("rest"))

    def step(acc: Column, count: Column) -> Column:
        next_state = make_state(
            count, acc["mass"] * mean / count, acc["rest"] - acc["mass"]
        )
        return when(acc["rest"] < acc["mass"], acc).otherwise(next_state)

    return aggregate(
        sequence(k_min + 1, ceil(mean + radius)),
        make_state(k_min, pmf, probability),
        step,
    )["count"]


def _split_skewed_runs(runs: DataFrame, n_partitions: int) -> DataFrame:
    """Reduce skew by splitting each high-rate document's ``n`` copies into repartitioned runs of about ``sqrt(n)``."""
    is_skewed = col("rate") > _HIGH_RATE
    run_length = ceil(sqrt(col("n") + 1))
    split_runs = runs.filter(is_skewed).withColumn(
        "first", explode(sequence(lit(0), col("n"), run_length))
    )
    split_runs = split_runs.withColumn("n", least(run_length, col("n") - col("first")))
    return runs.filter(~is_skewed).union(
        split_runs.repartition(n_partitions, "draw", "first")
    )


def _source_weight(
    weights: Mapping[str | None, float] | None, temperature: float
) -> Column:
    if weights is None:
        return F.pow("size", 1 / temperature)
    entries = (
        (lit(name), lit(float(weight)))
        for name, weight in weights.items()
        if name is not None
    )
    lookup = try_element_at(
        create_map(*chain.from_iterable(entries)).cast("map<string, double>"),
        col("name"),
    )
    return when(isnull("name"), float(weights.get(None, 0))).otherwise(
        coalesce(lookup, lit(0.0))
    )


def _hash_to_uniform(hash_value: Column) -> Column:
    return shiftrightunsigned(hash_value, 11) / float(1 << 53)
