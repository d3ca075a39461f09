"""Detect PII with weak supervision, using only DataFrame functions to process the text."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_size,
    arrays_zip,
    col,
    collect_list,
    concat,
    desc,
    exp,
    expr,
    get,
    inline_outer,
    isnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    nvl,
    posexplode_outer,
    regexp_extract_all,
    right,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from candlewatch.llm.frames import text
from candlewatch.llm.pii_labelers import (
    BASE_KINDS,
    KINDS,
    PiiKind,
    by_kind,
    traits,
    votes,
)
from candlewatch.llm.pii_model import PatternCounts, SpanModel, fit_span_model
from candlewatch.session import materialize

THRESHOLD = 0.5

_CONTEXT_CHARS = 48


def find_personal_data(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` in its full text, sorted by start and then kind.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, a ``probability``, and a
    ``base`` flag. Base spans are emails, IP addresses, card numbers and international phone numbers that
    pass validation. They are always kept, and matches that fail validation are always dropped.

    Looser patterns generate candidates for national phone numbers, spelled-out emails, social security numbers,
    street addresses, names and credentials. Regex, gazetteer and context labeling functions vote on all candidates,
    their accuracies are estimated over the whole corpus, and a classifier is trained on the resulting labels. A
    candidate is added if it has a positive vote, a probability above ``threshold`` and no overlap with a base span.

    Null and empty texts have no spans. Null ids and duplicate rows are preserved, and other
    columns are ignored. Texts are read once and never shuffled.
    """
    candidates = materialize(_extract_candidates(docs))
    scored = candidates.withColumn(
        "probability", _probability(fit_span_model(_count_patterns(candidates)))
    )

    offset_window = (
        Window.partitionBy("row", "kind")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    spans = scored.repartition("row").withColumn(
        "end", F.sum(col("gap") + col("length")).over(offset_window)
    )
    is_predicted = (
        isnull("valid") & array_contains("votes", 1) & (col("probability") > threshold)
    )
    spans = spans.withColumns(
        {"start": col("end") - col("length"), "base": nvl("valid", lit(False))}
    )

    doc_window = Window.partitionBy("row")
    base_end = F.max(when(col("base"), col("end"))).over(doc_window.orderBy("start"))
    base_start = F.min(when(col("base"), col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps = nvl((base_end > col("start")) | (base_start < col("end")), lit(False))
    span = when(
        col("base") | is_predicted & ~overlaps,
        struct("start", "kind", "end", "probability", "base"),
    )
    detections = (
        spans.withColumn("span", span)
        .groupBy("row", "doc_id")
        .agg(collect_list("span").alias("spans"))
    )

    kind_names = lit([kind.name for kind in KINDS])
    named_spans = transform(
        sort_array("spans"), lambda s: s.withField("kind", get(kind_names, s["kind"]))
    )
    return detections.select("doc_id", named_spans.alias("spans"))


def summarize(detections: DataFrame) -> DataFrame:
    """Flatten ``find_personal_data`` output to base span counts and SHA-256, and ``spans`` as ``kind:start:end``."""

    def format_spans(spans_sql: str) -> str:
        return f"array_join(transform({spans_sql}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    counts = (
        f"bigint(size(filter(spans, span -> span.kind = '{kind.name}'))) AS n_{kind.name}"
        for kind in BASE_KINDS
    )
    digest = (
        f"sha2({format_spans('filter(spans, span -> span.base)')}, 256) AS base_sha256"
    )
    return detections.selectExpr(
        "doc_id", *counts, digest, f"{format_spans('spans')} AS spans"
    )


def _extract_candidates(docs: DataFrame) -> DataFrame:
    """Return one row of votes and features per match, or a row with a null ``kind`` for a text with no matches.

    Spark's regex functions do not return match offsets. Splitting on the same pattern gives the text between
    matches, which provides both their context and the lengths needed to compute their offsets.
    """
    texts = docs.select(
        monotonically_increasing_id().alias("row"), "doc_id", text().alias("text")
    )
    texts = texts.withColumn("has_digit", col("text").rlike("[0-9]"))
    matched = texts.withColumns(
        {
            kind.name: when(
                expr(kind.needs), regexp_extract_all("text", lit(kind.pattern), 0)
            )
            for kind in KINDS
        }
    )

    def build_kind_struct(kind_index: int, kind: PiiKind) -> Column:
        spans = col(kind.name).alias("spans")
        gaps = split("text", kind.pattern).alias("gaps")
        return when(
            array_size(kind.name) > 0,
            struct(lit(kind_index).alias("kind"), spans, gaps),
        )

    kind_structs = (
        build_kind_struct(kind_index, kind) for kind_index, kind in enumerate(KINDS)
    )
    matches_by_kind = matched.select(
        "row", "doc_id", inline_outer(array_compact(array(*kind_structs)))
    )
    context_columns = {
        "left": expr("slice(gaps, 1, size(spans))"),
        "right": expr("slice(gaps, 2, size(spans))"),
    }
    exploded_match = posexplode_outer(arrays_zip("spans", *context_columns)).alias(
        "number", "match"
    )
    matches = matches_by_kind.withColumns(context_columns).select(
        "row", "doc_id", "kind", exploded_match
    )
    matches = matches.withColumns(
        {
            "span": col("match.spans"),
            "before": right("match.left", lit(_CONTEXT_CHARS)),
            "after": left("match.right", lit(_CONTEXT_CHARS)),
        }
    )
    return matches.withColumn(
        "valid", by_kind(lambda kind: expr(kind.check or "boolean(NULL)"))
    ).select(
        *("row", "doc_id", "kind", "number", "valid"),
        length("match.left").alias("gap"),
        length("span").alias("length"),
        array(*votes().values()).alias("votes"),
        array(*traits()).alias("traits"),
    )


def _count_patterns(candidates: DataFrame) -> PatternCounts:
    """Count candidates by pattern. The number of kinds, labeling functions and features bounds the rows collected."""
    label = expr(
        "nvl(double(valid), if(array_contains(votes, 1), double('NaN'), 0)) AS known"
    )
    rows = sorted(
        candidates.filter("kind IS NOT NULL")
        .groupBy("kind", "votes", "traits", label)
        .count()
        .collect()
    )

    def to_numpy(column_name: str, *trailing_dims: int) -> np.ndarray:
        return np.array([row[column_name] for row in rows], float).reshape(
            len(rows), *trailing_dims
        )

    return PatternCounts(
        len(KINDS),
        to_numpy("kind").astype(int),
        to_numpy("votes", len(votes())),
        to_numpy("traits", len(traits())),
        to_numpy("known"),
        to_numpy("count"),
    )


def _probability(model: SpanModel) -> Column:
    weights = get(array(*map(lit, model.weights.tolist())), col("kind"))
    products = zip_with(
        concat("votes", "traits", array(lit(1))),
        weights,
        lambda value, weight: value * weight,
    )
    return 1 / (1 + exp(-aggregate(products, lit(0.0), lambda acc, x: acc + x)))
