"""Test PII detection against reference regexes, enumerated label paths and held-out texts. All data is synthetic."""

import hashlib
import re
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from spendlens.llm.crf import Crf, Sequences
from spendlens.llm.personal_data import (
    Tagger,
    find_personal_data,
    redact_personal_data,
    evaluate_personal_data_detection,
    train_tagger,
)
from spendlens.llm.personal_examples import (
    LABELLED_SCHEMA,
    generate_synthetic_example,
    generate_seed_examples,
)
from spendlens.llm.personal_patterns import find_pattern_spans
from spendlens.llm.queries import personal_data
from tests.llm.corpora import (
    documents,
    sort_rows,
    generate_text,
    read_table_tuples,
    table,
    with_edge_case_rows,
)


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in "0123456789"]


def is_card(text: str) -> bool:
    digits = extract_digits(text)
    checksum = sum(digits[::-2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}

LABELLED_SENTENCES = {
    "Please ask Dr. Imogen Vantreight about the results.": [
        ("name", "Imogen Vantreight")
    ],
    "Reach us at (415) 555-0134 or 415-555-0199 today.": [
        ("phone", "(415) 555-0134"),
        ("phone", "415-555-0199"),
    ],
    "Write to quill [at] example [dot] org for a copy.": [
        ("email", "quill [at] example [dot] org")
    ],
    "The parcel went to 221 Larkspur Street last week.": [
        ("address", "221 Larkspur Street")
    ],
    "The applicant was born on 14 March 1987 in a small town.": [
        ("birthday", "14 March 1987")
    ],
    "The form lists 000-12-3456 as the number.": [("account", "000-12-3456")],
    "Version 2.14.1 was published on 2019-03-14 under the Apache License, Version 2.0.": [],
    "The United Nations met at noon and sold 1,250,000 copies, see pp. 120-134.": [],
    "Order 1234567890123456 ships from New York at 10:45.": [],
}


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_seed_examples(spark))


@pytest.fixture
def small_field():
    rng = np.random.default_rng(5)
    sequences = Sequences(
        rng.integers(0, 6, (5, 2)), rng.integers(0, 5, 12), np.array([3, 0, 5, 1, 3])
    )
    return Crf(rng.standard_normal((3, 6, 3)), rng.standard_normal((3, 3))), sequences


def compute_path_scores(crf: Crf, sequences: Sequences) -> list[dict[tuple, float]]:
    """Score every label path of each sequence by summing its emission and transition weights."""

    def score_path(tokens: np.ndarray, path: tuple) -> float:
        windows = [
            (i, offset)
            for i in range(len(path))
            for offset in (-1, 0, 1)
            if 0 <= i + offset < len(path)
        ]
        weights = (
            crf.weights[offset + 1, sequences.attributes[tokens[i + offset]], path[i]]
            for i, offset in windows
        )
        return sum(map(sum, weights)) + sum(
            crf.transitions[transition] for transition in pairwise((0, *path))
        )

    token_sequences = np.split(sequences.tokens, np.cumsum(sequences.lengths)[:-1])
    return [
        {
            path: score_path(tokens, path)
            for path in product(range(3), repeat=len(tokens))
        }
        for tokens in token_sequences
    ]


def test_viterbi_finds_highest_scoring_path(small_field):
    crf, sequences = small_field
    expected = [
        label
        for scores in compute_path_scores(crf, sequences)
        for label in max(scores, key=scores.get)
    ]
    assert crf.decode(sequences).tolist() == expected


def test_gradient_matches_finite_difference_of_negative_log_likelihood(small_field):
    def compute_loss(model: Crf) -> float:
        true_paths = map(tuple, np.split(labels, np.cumsum(sequences.lengths)[:-1]))
        path_scores = compute_path_scores(model, sequences)
        return sum(
            np.logaddexp.reduce([*scores.values()]) - scores[true_path]
            for scores, true_path in zip(path_scores, true_paths)
        )

    (crf, sequences), rng = small_field, np.random.default_rng(6)
    labels = rng.integers(0, 3, 12)
    perturbation = [1e-6 * rng.standard_normal(params.shape) for params in crf]
    predicted_delta = sum(
        (grad * step).sum()
        for grad, step in zip(crf.gradient(sequences, labels), perturbation)
    )
    assert compute_loss(Crf(*map(np.add, crf, perturbation))) - compute_loss(
        crf
    ) == pytest.approx(predicted_delta, rel=1e-3)


def test_pattern_spans_match_reference_regexes():
    rng = Random(41)
    fragments = [
        *"0149+@.-_ (é\n٣",
        "a",
        "255",
        "256",
        ".1",
        ".1",
        "a@b.c",
        "4111 1111",
        "+49 30 ",
        "000",
    ]
    for _ in range(3000):
        text = "".join(rng.choices(fragments, k=40))
        assert sorted(find_pattern_spans(text)) == sorted(reference_spans(text))


def test_pattern_matching_runs_in_linear_time_on_adversarial_input():
    size = 500_000
    for text in (
        "a" * size + "@",
        "1" * size,
        "1 " * size,
        "+1" + " " * size,
        "a@" * size,
        "9" * size + ".1.1.1",
    ):
        assert find_pattern_spans(text) == []


def test_exact_span_precision_and_recall_on_held_out_examples(tagger):
    rng = Random(42)
    texts, true_spans = zip(*(generate_synthetic_example(rng) for _ in range(1000)))
    predicted_spans = tagger.tag(texts)
    true_positives = sum(
        len(set(predicted) & set(expected))
        for predicted, expected in zip(predicted_spans, true_spans)
    )
    assert true_positives >= 0.95 * sum(
        map(len, predicted_spans)
    ) and true_positives >= 0.85 * sum(map(len, true_spans))


def test_tags_hand_labelled_sentences_without_false_positives(tagger):
    tagged = zip(LABELLED_SENTENCES, tagger.tag(list(LABELLED_SENTENCES)))
    assert {
        text: [(kind, text[start:end]) for kind, start, end in spans]
        for text, spans in tagged
    } == LABELLED_SENTENCES


def test_detects_each_span_once_at_any_offset_in_long_text(tagger):
    rng = Random(43)
    text = "".join(
        f"{generate_text(rng, 40)} 😀 so (415) 555-0134 is " for _ in range(5000)
    )
    (spans,) = tagger.tag([text])
    expected = [
        ("phone", *match.span()) for match in re.finditer(r"\(415\) 555-0134", text)
    ]
    assert [span for span in spans if span.kind == "phone"] == expected


def test_finds_pattern_spans_and_redacts_in_place_on_edge_case_rows(spark, tagger):
    cases = {
        "é😀 mail ann@example.org, card 4111 1111 1111 1111.": "é😀 mail [EMAIL], card [CARD].",
        "from 10.0.0.1 to +4111111111119 ask Mrs. Quillfeather now": "from [IP] to [PHONE] ask Mrs. [NAME] now",
    }
    rows = [*with_edge_case_rows(cases), (100, next(iter(cases)))]
    docs_df = documents(spark, rows)
    detections = find_personal_data(docs_df, tagger).collect()
    pattern_spans = [
        (row.doc_id, [span[:3] for span in row.spans if span.by_pattern])
        for row in detections
    ]
    assert sort_rows(pattern_spans) == sort_rows(
        (doc_id, reference_spans(text)) for doc_id, text in rows
    )
    expected = [
        (row.doc_id, cases.get(row.text, row.text), *row[2:])
        for row in docs_df.collect()
    ]
    assert sort_rows(redact_personal_data(docs_df, tagger).collect()) == sort_rows(
        expected
    )


def test_tagger_learns_custom_entity_types_and_handles_empty_training_data(spark):
    rng = Random(44)
    rows = [
        (f"badge QX-{number} {generate_text(rng, 6)} {number}", [("badge", 6, 13)])
        for number in range(1000, 1200)
    ]
    rows += [
        (None, None),
        ("", []),
        ("no spans", None),
        ("nulls", [None, (None, 0, 2), ("other", None, 2)]),
    ]
    custom_tagger = train_tagger(spark.createDataFrame(rows, LABELLED_SCHEMA))
    assert custom_tagger.tag(["badge QX-7345 lost in 1999", ""]) == [
        [("badge", 6, 13)],
        [],
    ]
    assert train_tagger(spark.createDataFrame([], LABELLED_SCHEMA)).tag(
        ["Dr. Vantreight", " "]
    ) == [[], []]


def test_metrics_match_set_based_reference_on_held_out_and_edge_case_rows(
    spark, tagger
):
    rng = Random(45)
    examples = [generate_synthetic_example(rng) for _ in range(300)] + [
        ("a badge", [("badge", 2, 7)]),
        ("at 10.0.0.1", []),
    ]
    edge_cases = [
        (None, [("name", 0, 1)]),
        ("", None),
        ("at 10.0.0.1", None),
        ("nil", [None, (None, 0, 2), ("ip", None, 2)]),
    ]
    true_spans = {(text, *span) for text, spans in examples for span in spans}
    detections = find_personal_data(
        documents(spark, enumerate(text for text, _ in examples)), tagger
    ).collect()
    predicted_spans = {
        (examples[row.doc_id][0], *span[:3]) for row in detections for span in row.spans
    }

    def reference_metrics(kind: str) -> tuple:
        num_true, num_predicted, num_correct = (
            sum(span[1] == kind for span in spans)
            for spans in (true_spans, predicted_spans, true_spans & predicted_spans)
        )
        return (
            kind,
            num_true,
            num_predicted,
            num_correct,
            num_correct / num_predicted if num_predicted else None,
            num_correct / num_true if num_true else None,
        )

    metrics_df = evaluate_personal_data_detection(
        table(spark, LABELLED_SCHEMA, [*examples, *examples[:20], *edge_cases]), tagger
    )
    assert sort_rows(metrics_df.collect()) == sort_rows(
        map(reference_metrics, {span[1] for span in true_spans | predicted_spans})
    )
    assert (
        evaluate_personal_data_detection(
            table(spark, LABELLED_SCHEMA, []), tagger
        ).collect()
        == []
    )


def test_tagger_save_load_round_trips_and_rejects_unrelated_tables(
    spark, tagger, tmp_path, on_store
):
    tagger.save(spark, on_store(tmp_path / "tagger"))
    docs_df = documents(spark, enumerate(LABELLED_SENTENCES))
    loaded_tagger = Tagger.load(spark, on_store(tmp_path / "tagger"))
    assert (
        find_personal_data(docs_df, loaded_tagger).collect()
        == find_personal_data(docs_df, tagger).collect()
    )
    spark.range(1).write.parquet(str(tmp_path / "other"))
    with pytest.raises(ValueError, match="holds no tagger"):
        Tagger.load(spark, tmp_path / "other")


def test_report_matches_reference_with_few_false_positives_on_sample_corpus(
    spark, sample_dir
):
    report = {row.doc_id: row for row in personal_data(spark, sample_dir).collect()}
    false_positives = 0
    for doc_id, text in read_table_tuples(sample_dir, "documents", "doc_id", "text"):
        spans = [":".join(map(str, span)) for span in reference_spans(text)]
        counts = [sum(span.startswith(kind) for span in spans) for kind in PII_RULES]
        assert report[doc_id][1:6] == (
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert [
            span for span in report[doc_id].spans.split(",") if span in spans
        ] == spans
        false_positives += report[doc_id].has_pii and not spans
    assert false_positives <= 0.002 * len(report)
