"""Score documents with a chain of linear classifiers, one for each category of unwanted content."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    size,
    xxhash64,
)

from candlewatch.llm.batches import HashIndex, slice_text_batches
from candlewatch.llm.frames import select_keyed_texts, limit_arrow_batch_size, text
from candlewatch.llm.linear import Sparse, fit_logistic, sigmoid
from candlewatch.llm.words import WordSplitter
from candlewatch.operators.windows import first_per_group, top_n_per_group
from candlewatch.session import materialize

THRESHOLD = 0.5

# Word prefixes of these lengths are also terms, so inflections and compounds of a known word still match.
_STEM_LENGTHS = (4, 5, 6)
# Minimum z-score: a term must be this many standard errors more frequent inside a category than outside it.
_LEAST_EVIDENCE = 2.0

# Identifies a fit as (category index, held-out fold).
_FitKey = tuple[int, int]
_NO_FOLD = -1
_SAMPLE = "turn long, fold long, labels array<double>, terms array<int>, strengths array<float>"


@dataclass(frozen=True)
class Training:
    """Training configuration for a classifier chain.

    Attributes:
        max_rows: maximum number of labelled documents, sampled by a hash of their id.
        max_entries: maximum total number of selected terms across the sampled documents. This bounds
            training memory regardless of text length.
        n_terms: maximum number of terms per category model.
        n_folds: number of folds used to compute a category's out-of-fold probabilities.
        penalty: L2 regularization strength.
    """

    max_rows: int = 20_000
    max_entries: int = 4_000_000
    n_terms: int = 4_096
    n_folds: int = 3
    penalty: float = 0.1

    def __post_init__(self) -> None:
        if self.n_folds < 2 or self.penalty <= 0:
            raise ValueError("training needs at least two folds and a positive penalty")


@dataclass(frozen=True)
class Terms:
    """The distinct terms of ``n_texts`` texts, as parallel arrays of text index, 32-bit hash and strength."""

    n_texts: int
    rows: np.ndarray
    hashes: np.ndarray
    strengths: np.ndarray


@dataclass(frozen=True)
class CategoryModel:
    """Linear model for one category. ``weights`` covers its ``terms``, followed by the earlier categories."""

    terms: np.ndarray
    scales: np.ndarray
    weights: np.ndarray | None = None
    bias: float = 0.0

    def inputs(self, terms: Terms, earlier: np.ndarray) -> Sparse:
        """Build one feature row per text: the scaled strengths of known terms, then the ``earlier`` probabilities."""
        matched, columns = HashIndex(self.terms).find(terms.hashes)
        values = terms.strengths[matched] * self.scales[columns]
        return Sparse(
            terms.rows[matched], columns, values, (terms.n_texts, len(self.terms))
        ).beside(Sparse.of(earlier))

    def predict(self, inputs: Sparse) -> np.ndarray:
        """Return the category's probability for each row of ``inputs``."""
        return sigmoid(inputs @ self.weights + self.bias)


@dataclass(frozen=True)
class ClassifierChain:
    """A sequence of fitted models, each using the probabilities from the earlier ones as extra features."""

    categories: tuple[str, ...]
    links: tuple[CategoryModel, ...]

    def predict(self, terms: Terms) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per category."""
        probabilities = np.empty((terms.n_texts, 0))
        for link in self.links:
            probabilities = np.column_stack(
                (probabilities, link.predict(link.inputs(terms, probabilities)))
            )
        return probabilities


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: Training = Training(),
) -> ClassifierChain:
    """Fit a chain on ``labels``, which has a ``doc_id`` and a 0/1 column for each of ``categories``, in order.

    Each model is trained on the out-of-fold probabilities of the earlier ones. These are as noisy as predictions
    on unseen text, whereas true labels or in-sample predictions would be overweighted. Sampling and feature
    selection run in Spark, and only the entries for the selected terms are collected to the driver.

    A null label excludes the document from that category only. Labels with a null id or no matching document are
    ignored, and duplicate labels resolve to the maximum. A category with no positive examples is never predicted.
    """
    limit_arrow_batch_size(docs.sparkSession)
    sample = _sample_training_data(docs, labels, categories, config)
    fit_keys = [
        *product(range(len(categories) - 1), range(_NO_FOLD, config.n_folds)),
        (len(categories) - 1, _NO_FOLD),
    ]
    unfitted = _select_top_terms(sample, fit_keys, config.n_terms)
    terms, folds, targets = _collect_sample(
        sample, _all_terms(unfitted.values()), len(categories), config.max_entries
    )

    links, earlier = [], np.empty((terms.n_texts, 0))
    for category, target in enumerate(targets):
        links.append(
            _fit(unfitted[category, _NO_FOLD], terms, earlier, target, config.penalty)[
                0
            ]
        )
        if len(links) < len(targets):
            out_of_fold = np.empty(terms.n_texts)
            for fold in range(config.n_folds):
                train_target = np.where(folds == fold, np.nan, target)
                _, predicted = _fit(
                    unfitted[category, fold],
                    terms,
                    earlier,
                    train_target,
                    config.penalty,
                )
                out_of_fold[folds == fold] = predicted[folds == fold]
            earlier = np.column_stack((earlier, out_of_fold))
    return ClassifierChain(tuple(categories), tuple(links))


def score(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Return each row's ``doc_id`` and its probability for each category as ``p_<category>``.

    Texts are scored in full, without a shuffle. A text that is null or has no words scores 0 in every category.
    Null ids and duplicate rows are preserved. Other columns are ignored.
    """
    probability_cols = (
        col("all")[i].alias(f"p_{category}")
        for i, category in enumerate(chain.categories)
    )
    return docs.select(
        "doc_id", _predict_probabilities(docs.sparkSession, chain).alias("all")
    ).select("doc_id", *probability_cols)


def remove_toxic(
    docs: DataFrame, chain: ClassifierChain, category: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to the rows whose ``score`` for ``category`` is at most ``threshold``."""
    return docs.filter(
        _predict_probabilities(docs.sparkSession, chain)[
            chain.categories.index(category)
        ]
        <= threshold
    )


def extract_terms(
    texts: list[str], splitter: WordSplitter, vocabulary: HashIndex | None = None
) -> tuple[Terms, np.ndarray]:
    """Return the words and stems of ``texts``, optionally limited to ``vocabulary``, and each text's word count.

    A term's strength grows sublinearly with its count and is only partly normalized by text length. This way a
    single word does not flag a long document, and an abusive passage is not diluted by the surrounding text.
    """
    words = splitter.split(texts)
    text_indices = words.owners()
    n_words = np.diff(words.offsets)
    rows, hashes = [text_indices], [words.hashes()]
    for length in _STEM_LENGTHS:
        long_words = np.flatnonzero(words.ends - words.starts > length)
        rows.append(text_indices[long_words])
        hashes.append(
            words.hash_letters(
                words.starts[long_words], words.starts[long_words] + length
            )
        )
    rows = np.concatenate(rows)
    hashes = np.concatenate(hashes).astype(np.uint32)
    selected = vocabulary.find(hashes)[0] if vocabulary else slice(None)
    entries, counts = np.unique(
        rows[selected] << 32 | hashes[selected], return_counts=True
    )
    rows = (entries >> 32).astype(np.int32)
    strengths = np.sqrt(counts / np.sqrt(n_words[rows])).astype(np.float32)
    return Terms(len(texts), rows, entries.astype(np.uint32), strengths), n_words


def _predict_probabilities(spark: SparkSession, chain: ClassifierChain) -> Column:
    limit_arrow_batch_size(spark)

    @arrow_udf("array<double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        splitter = WordSplitter()
        vocabulary = HashIndex(_all_terms(chain.links))
        for texts in batches:
            extracted = (
                extract_terms(chunk.to_pylist(), splitter, vocabulary)
                for chunk in slice_text_batches([texts])
            )
            scores = (
                chain.predict(terms) * (n_words > 0)[:, None]
                for terms, n_words in extracted
            )
            yield pa.array(
                [row for chunk in scores for row in chunk.tolist()],
                pa.list_(pa.float64()),
            )

    return predict(text())


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], config: Training
) -> DataFrame:
    """Return one row per sampled id: ``turn`` (the id's hash), ``fold``, ``labels``, ``terms`` and ``strengths``."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    max_labels = array(
        *(
            F.max((labels[name].cast("double") > 0).cast("double"))
            for name in categories
        )
    )
    matched_labels = (
        labels.groupBy(doc_id)
        .agg(max_labels.alias("labels"))
        .join(docs.select(doc_id), "doc_id", "left_semi")
    )
    sampled_labels = (
        matched_labels.withColumn("turn", xxhash64("doc_id"))
        .orderBy("turn")
        .limit(config.max_rows)
    )
    texts = (
        select_keyed_texts(docs)
        .select("key.*", "text")
        .join(broadcast(sampled_labels), "doc_id")
    )

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = WordSplitter()
        for batch in slice_text_batches(batches):
            yield _attach_terms(
                batch, extract_terms(batch["text"].to_pylist(), splitter)[0]
            )

    deduplicated = first_per_group(texts, ["turn"], "text_hash").withColumn(
        "fold", pmod("turn", lit(config.n_folds))
    )
    return materialize(deduplicated.mapInArrow(featurize, _SAMPLE))


def _select_top_terms(
    sample: DataFrame, fit_keys: list[_FitKey], n_terms: int
) -> dict[_FitKey, CategoryModel]:
    """For each fit, select the terms most associated with its category, scaled by their log-count ratio.

    This scaling (Wang and Manning, ACL 2012) reduces the penalty on words that occur in only one class.
    """
    class_filters = [
        [f"labels[{category}] = {label} AND fold <> {fold}" for label in (1, 0)]
        for category, fold in fit_keys
    ]
    entry_count_sql = "(1 + nvl(sum(size(terms)) FILTER (WHERE {}), 0))"
    odds = sample.selectExpr(
        *(
            f"{entry_count_sql.format(pos)} / {entry_count_sql.format(neg)}"
            for pos, neg in class_filters
        )
    ).first()
    count_exprs = (
        f"({i} AS fit, count_if({pos}) AS inside, count_if({neg}) AS outside, {ratio / (1 + ratio)}D AS share)"
        for i, ((pos, neg), ratio) in enumerate(zip(class_filters, odds))
    )
    occurrences = sample.select("fold", "labels", explode("terms").alias("term"))
    term_counts = occurrences.groupBy("term").agg(
        expr(f"inline(array({', '.join(count_exprs)}))")
    )
    term_scores = term_counts.withColumn("seen", expr("inside + outside")).selectExpr(
        "fit",
        "bigint(term) & 4294967295 AS term",
        "ln(1 + inside / share) - ln(1 + outside / (1 - share)) AS scale",
        "try_divide(inside - seen * share - 1, sqrt(seen * share * (1 - share))) AS evidence",
    )
    significant = term_scores.filter(col("evidence") >= _LEAST_EVIDENCE)
    top_terms = (
        top_n_per_group(
            significant, ["fit"], [desc("evidence"), "term"], n_terms, "place"
        )
        .toArrow()
        .sort_by("term")
    )
    fit_ids, terms, scales = (
        top_terms[name].to_numpy() for name in ("fit", "term", "scale")
    )
    return {
        key: CategoryModel(terms[fit_ids == i].astype(np.uint32), scales[fit_ids == i])
        for i, key in enumerate(fit_keys)
    }


def _collect_sample(
    sample: DataFrame, selected_terms: np.ndarray, n_categories: int, max_entries: int
) -> tuple[Terms, np.ndarray, np.ndarray]:
    """Collect the sample's ``selected_terms``, its folds and one row of labels per category, with NaN for null."""

    def filter_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = HashIndex(selected_terms)
        for batch in batches:
            terms = _terms_from_sample(pa.table(batch))
            matched, _ = index.find(terms.hashes)
            yield _attach_terms(
                batch,
                Terms(
                    terms.n_texts,
                    terms.rows[matched],
                    terms.hashes[matched],
                    terms.strengths[matched],
                ),
            )

    filtered = materialize(sample.mapInArrow(filter_terms, _SAMPLE))
    sizes = (
        filtered.select("turn", size("terms").alias("size")).toArrow().sort_by("turn")
    )
    within_limit = sizes["turn"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= max_entries
    ]
    collected = (
        filtered.filter(
            col("turn") <= int(within_limit[-1]) if len(within_limit) else "false"
        )
        .toArrow()
        .sort_by("turn")
    )
    labels = (
        pc.list_flatten(collected["labels"])
        .to_numpy()
        .reshape(len(collected), n_categories)
    )
    return _terms_from_sample(collected), collected["fold"].to_numpy(), labels.T


def _fit(
    link: CategoryModel,
    terms: Terms,
    earlier: np.ndarray,
    target: np.ndarray,
    penalty: float,
) -> tuple[CategoryModel, np.ndarray]:
    """Fit ``link`` on the texts whose ``target`` is not NaN. Return the model and its probabilities for all texts."""
    inputs = link.inputs(terms, earlier)
    weights, bias = fit_logistic(
        inputs, np.nan_to_num(target), ~np.isnan(target), penalty
    )
    link = replace(link, weights=weights, bias=bias if (target == 1).any() else -np.inf)
    return link, link.predict(inputs)


def _all_terms(links: Iterable[CategoryModel]) -> np.ndarray:
    return np.unique(np.concatenate([link.terms for link in links]))


def _attach_terms(batch: pa.RecordBatch, terms: Terms) -> pa.RecordBatch:
    offsets = np.searchsorted(terms.rows, np.arange(len(batch) + 1)).astype(np.int32)
    list_values = {"terms": terms.hashes.view(np.int32), "strengths": terms.strengths}
    passthrough = {name: batch[name] for name in ("turn", "fold", "labels")}
    return pa.record_batch(
        passthrough
        | {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in list_values.items()
        }
    )


def _terms_from_sample(sample: pa.Table) -> Terms:
    hashes, strengths = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("terms", "strengths")
    )
    rows = np.repeat(
        np.arange(len(sample), dtype=np.int32),
        pc.list_value_length(sample["terms"]).to_numpy(),
    )
    return Terms(len(sample), rows, hashes.view(np.uint32), strengths)
