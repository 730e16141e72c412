"""Test text metrics against a Python reference, and the label model against votes with known accuracies."""

import math
import re
from collections import Counter
from random import Random

import pytest

from spendlens.llm.quality import AGAINST, fit_label_model, score_quality
from spendlens.llm.queries import quality_rules
from tests.llm.corpora import (
    documents,
    sort_rows,
    generate_text,
    read_table_tuples,
    with_edge_case_rows,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_metrics(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    metrics = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        *metrics,
        num_repeated,
        len(words) < 50 or 100 * num_repeated > 50 * len(words),
    )


def test_metrics_match_reference(spark):
    rng = Random(14)
    phrase = generate_text(rng, 15)
    texts = [
        *[
            "a a a",
            "a a a a",
            "a b a b",
            "a b c a b c",
            "ab c d a bc d",
            "x\n \n \nx\nx \nx\r\n#*$%&|<>",
        ],
        *[
            f"{phrase} {phrase} {generate_text(rng, 30)}",
            f"{phrase} {phrase} {generate_text(rng, 29)}",
            generate_text(rng, 49),
        ],
        *[
            generate_text(rng, 150_000),
            generate_text(rng, 30_000, "ab"),
            "same " * 30_000,
        ],
    ]
    rows = with_edge_case_rows(texts)
    scored_df = score_quality(documents(spark, rows))
    assert sort_rows(scored_df.select(*BASE_COLUMNS).collect()) == sort_rows(
        reference_metrics(*row) for row in rows
    )
    assert scored_df.filter(
        "base_failed AND kept OR kept IS NULL OR NOT quality BETWEEN 0 AND 1"
    ).isEmpty()


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = Random(15)
    accuracies = (0.95, 0.9, 0.8, 0.7, 0.55)
    true_labels = [1 if rng.random() < 0.7 else -1 for _ in range(20_000)]
    votes = [
        (
            [
                (
                    0
                    if rng.random() < 0.3
                    else label if rng.random() < accuracy else -label
                )
                for accuracy in accuracies
            ],
        )
        for label in true_labels
    ]
    model = fit_label_model(
        spark.createDataFrame(votes, "votes array<int>"), len(accuracies)
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert [model.accuracy(rule) for rule in range(5)] == pytest.approx(
        accuracies, abs=0.02
    )


def test_posteriors_match_bayes_rule_and_threshold_is_inclusive(spark, sample_dir):
    docs_df = documents(
        spark, read_table_tuples(sample_dir, "documents", "doc_id", "text")[:200]
    )
    scored_rows = score_quality(docs_df).collect()
    votes_df = spark.createDataFrame(
        [(list(row.votes),) for row in scored_rows], "votes array<int>"
    )
    model = fit_label_model(votes_df, len(scored_rows[0].votes))
    for row in scored_rows:
        joint_good, joint_bad = (
            prior
            * math.prod(
                likelihoods[vote + 1]
                for likelihoods, vote in zip(model.chances[is_good], row.votes)
            )
            for is_good, prior in (
                (True, model.good_share),
                (False, 1 - model.good_share),
            )
        )
        assert row.quality == pytest.approx(joint_good / (joint_good + joint_bad))
    min_quality = min(row.quality for row in scored_rows if not row.base_failed)
    assert (
        score_quality(docs_df, least_probability=min_quality)
        .filter("kept = base_failed")
        .isEmpty()
    )


def test_predictions_agree_with_held_out_labels_on_sample_corpus(spark, sample_dir):
    report = {row.doc_id: row for row in quality_rules(spark, sample_dir).collect()}
    expected = [
        reference_metrics(*row)
        for row in read_table_tuples(sample_dir, "documents", "doc_id", "text")
    ]
    assert sort_rows(row[: len(BASE_COLUMNS)] for row in report.values()) == sort_rows(
        expected
    )

    labels = read_table_tuples(sample_dir, "labels", "doc_id", "quality")
    good_kept_flags, bad_kept_flags = (
        [
            report[doc_id].kept
            for doc_id, label in labels
            if label == target_label and not report[doc_id].base_failed
        ]
        for target_label in (1, 0)
    )
    assert sum(good_kept_flags) >= 0.98 * len(good_kept_flags) and sum(
        bad_kept_flags
    ) <= 0.15 * len(bad_kept_flags)
    assert any(
        row.kept and AGAINST in row.votes.asDict().values() for row in report.values()
    )
