"""All names, numbers, addresses and credentials in these tests are synthetic."""

import hashlib
import random
import re
from dataclasses import replace

import numpy as np
import pytest

from candlewatch.llm import jobs, pii
from candlewatch.llm.pii import find_personal_data, summarize
from candlewatch.llm.pii_labelers import KINDS
from candlewatch.llm.pii_model import PatternCounts, estimate_reliabilities
from tests.llm.corpus import collect_multiset, documents, get_physical_plan, words


def extract_digits(span):
    return [int(digit) for digit in re.findall("[0-9]", span)]


def passes_luhn(span):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(span)[::-1])
        )
        % 10
        == 0
    )


BASELINE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda span: max(map(int, span.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda span: 14 <= len(extract_digits(span)) <= 19 and passes_luhn(span),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda span: 10 <= len(extract_digits(span)) <= 15,
    ),
}


def assert_baseline_spans(texts, summary):
    assert len(texts) == len(summary)
    for text, row in zip(texts, summary):
        matches = [
            (kind, m)
            for kind, (regex, is_valid) in BASELINE_DETECTORS.items()
            for m in re.finditer(regex, text)
            if is_valid(m[0])
        ]
        spans = [
            f"{kind}:{m.start()}:{m.end()}"
            for kind, m in sorted(matches, key=lambda pair: pair[1].start())
        ]
        counts = [
            sum(kind == detector_kind for kind, _ in matches)
            for detector_kind in BASELINE_DETECTORS
        ]
        assert list(row[1:6]) == [
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        ], text
        assert [
            span
            for span in row.spans.split(",")
            if span.partition(":")[0] in BASELINE_DETECTORS
        ] == spans


def test_baseline_spans_match_reference_regexes_on_fuzzed_text(spark):
    rng = random.Random(0)
    parts = [
        "a@b.c",
        "_d@e.f",
        "1.2.3.4",
        "0255.00.256.1",
        "4111 1111-1111 1111",
        "+1 (234) 567-8901",
        "79927398713",
    ]
    parts += [*"@.-+ ()_a079\n", "😀", "é", "٣"] * 2
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(1_500)]
    assert_baseline_spans(
        texts, sorted(summarize(find_personal_data(documents(spark, texts))).collect())
    )


def test_sample_yields_only_baseline_spans_and_credentials(
    spark, sample_tables, sample_docs
):
    summary = sorted(jobs.personal_data(spark, sample_tables).collect())
    assert_baseline_spans([row.text for row in sorted(sample_docs.collect())], summary)
    assert {kind for row in summary for kind in re.findall("[a-z]+", row.spans)} == {
        *BASELINE_DETECTORS,
        "secret",
    }
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        get_physical_plan(pii._extract_candidates(sample_docs)),
    )


@pytest.mark.parametrize("n_copies, n_noise", [(1, 0), (30, 20_000)])
def test_classifier_detects_pii_and_ignores_hard_negatives(spark, n_copies, n_noise):
    positives = [
        ("name", "Dear ", "Maria Keller"),
        ("name", "seen by Dr. ", "Quentin R. Ashby"),
        ("tel", "call me on ", "(212) 555-0147"),
        ("ssn", "my SSN is ", "219-09-9999"),
        ("address", "she lives at ", "12 Orchard Lane"),
        ("mailbox", "write to ", "kim [at] gmail [dot] com"),
        ("secret", "password=", "hunter2hunter2"),
    ]
    negatives = [
        "the Apache License",
        "a Grand Tour",
        "order 123-45-6789",
        "commit 9fceb02d0ae5",
        "ISBN 3 16 148410 0",
    ]
    negatives += [
        "card 4111 1111 1111 1112",
        "in 1999 Many Things",
        "the key is here",
        "ip 1.2.3.999",
    ]
    noise = ", ".join(f"{word} {word}".title() for word in words(0, n_noise))
    texts = (
        [f"😀 {prefix}{span}, thanks" for _, prefix, span in positives] * n_copies
        + negatives * n_copies
        + [noise]
    )
    rows = sorted(find_personal_data(documents(spark, texts)).collect())
    actual = [
        [(span.kind, texts[doc_id][span.start : span.end]) for span in spans]
        for doc_id, spans in rows
    ]
    assert actual == [[(kind, span)] for kind, _, span in positives] * n_copies + [
        []
    ] * (len(negatives) * n_copies + 1)


def test_disabling_prefilters_does_not_change_candidates(spark, monkeypatch):
    # Synthetic addresses, numbers and a password, one per document.
    ats = (" at ", " [at] ", "(at)", "[at)", "(at]")
    dots = (" dot ", " [dot] ", "(dot)", ".")
    texts = [
        convert_case(f"kim{at}gmail{dot}com")
        for at in ats
        for dot in dots
        for convert_case in (str.lower, str.upper, str.title)
    ]
    texts += [
        "a@b.c",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "+1 (212) 555-0147",
        "219-09-9999",
        "12 Orchard Lane",
    ]
    docs = documents(spark, [*texts, "Maria Keller", "hunter2hunter2"])
    candidates = sorted(pii._extract_candidates(docs).drop("row").collect())
    monkeypatch.setattr(pii, "KINDS", [replace(kind, needs="true") for kind in KINDS])
    assert candidates == sorted(pii._extract_candidates(docs).drop("row").collect())
    assert {row.kind for row in candidates} == set(range(len(KINDS)))


def test_detects_obfuscated_emails_with_mixed_case_and_separators(spark):
    # Synthetic addresses.
    addresses = [
        "kim [AT] gmail [DOT] com",
        "kim AT gmail DOT com",
        "kim at gmail [dot] com",
    ]
    texts = [f"write to {address}, thanks" for address in addresses]
    rows = sorted(find_personal_data(documents(spark, texts)).collect())
    actual = [
        [(span.kind, texts[doc_id][span.start : span.end]) for span in spans]
        for doc_id, spans in rows
    ]
    assert actual == [[("mailbox", address)] for address in addresses]


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.choice([-1, 1], 50_000, p=[0.7, 0.3])
    accuracies = np.array([0.95, 0.8, 0.6, 0.55, 0.55])
    votes = true_labels[:, None] * np.where(rng.random((50_000, 5)) < accuracies, 1, -1)
    patterns, pattern_indices, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    zeros = np.zeros(len(counts), int)
    reliabilities, posteriors = estimate_reliabilities(
        PatternCounts(1, zeros, patterns, zeros, zeros * np.nan, counts)
    )
    assert reliabilities[0, :, 1, 2] == pytest.approx(accuracies, abs=0.04)
    assert (
        np.mean((posteriors[pattern_indices] > 0.5) == (true_labels > 0))
        > np.mean(np.sign(votes.sum(axis=1)) == true_labels) + 0.08
    )


def test_handles_edge_case_rows(odd_docs, no_docs):
    summary_df = summarize(find_personal_data(odd_docs))
    assert collect_multiset(summary_df.select("doc_id", "spans")) == collect_multiset(
        odd_docs.selectExpr("doc_id", "''")
    )
    assert summarize(find_personal_data(no_docs)).collect() == []


def test_long_repeated_runs_do_not_overflow_stack_or_shift_span_offsets(spark):
    runs = [
        run * 200_000
        for run in ("7", "a", "1 ", "300.", "+1", "Ab ", "a.", "a1-", "x dot ")
    ]
    actual = sorted(
        find_personal_data(
            documents(spark, [f"@ {run}; a@b.c" for run in runs])
        ).collect()
    )
    assert [[span.start for span in spans] for _, spans in actual] == [
        [4 + len(run)] for run in runs
    ]
