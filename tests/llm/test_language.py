"""Test language identification on held-out documents and against a reference naive Bayes implementation."""

import base64
import math
import zlib
from collections import Counter
from random import Random

import pytest

from spendlens.llm.corpus import read_corpus
from spendlens.llm.language import (
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from spendlens.llm.queries import is_held_out, language_id
from tests.llm.corpora import (
    documents,
    sort_rows,
    generate_text,
    read_table_tuples,
    table,
    with_edge_case_rows,
)

# Synthetic languages that differ only in their alphabets.
ALPHABETS = {"aa": "abcdefgh", "bb": "defghijk", "cc": "αβγδεζηθ"}


def labelled(spark, rows):
    return table(spark, "lang string, text string", rows)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(8)
    rows = [
        (language, generate_text(rng, 50, alphabet))
        for language, alphabet in ALPHABETS.items()
        for _ in range(20)
    ]
    return train_language_model(
        labelled(spark, [*rows, (None, "no label"), ("dd", None), ("aa", "")])
    )


def test_identifies_language_of_short_and_long_texts(spark, model):
    rng = Random(9)
    cases = [
        (language, generate_text(rng, num_words, ALPHABETS[language]))
        for language in ALPHABETS
        for num_words in (4, 30_000)
    ]
    cases.append(
        (
            "bb",
            generate_text(rng, 8000, ALPHABETS["aa"])
            + " "
            + generate_text(rng, 30_000, ALPHABETS["bb"]).upper(),
        )
    )
    predictions_df = identify_languages(
        documents(spark, enumerate(text for _, text in cases)), model
    ).orderBy("doc_id")
    assert [row.lang_pred for row in predictions_df.collect()] == [
        language for language, _ in cases
    ]


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = with_edge_case_rows([])
    has_letter = [(doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in rows]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert sort_rows(
        (row.doc_id, row.lang_pred in ALPHABETS) for row in predictions
    ) == sort_rows(has_letter)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 1 / 3 <= row.score <= 1
        for row in predictions
    )
    filtered_df = drop_unidentified(
        documents(spark, rows), model, least_score=0, least_fit=-math.inf
    )
    assert filtered_df.columns == documents(
        spark, rows
    ).columns and filtered_df.count() == sum(flag for _, flag in has_letter)


def test_scores_match_reference_naive_bayes(spark):
    def count_ngrams(text: str) -> Counter:
        padded = f" {text} "
        return Counter(
            padded[start : start + size]
            for start in range(len(text) + 1)
            for size in (1, 2)
        )

    training_rows = [("x", "abab abb"), ("x", "ba"), ("y", "abc cab")]
    counts = {
        label: sum(
            (count_ngrams(text) for lang, text in training_rows if lang == label),
            Counter(),
        )
        for label in "xy"
    }
    score_x, score_y = (
        prior
        * math.prod(
            (counts[label][ngram] + 1) / (counts[label].total() + 2**20)
            for ngram in count_ngrams("abca").elements()
        )
        for label, prior in (("x", 2), ("y", 1))
    )
    trained_model = train_language_model(
        labelled(spark, training_rows), longest_gram=2, hash_bits=20, smoothing=1
    )
    (row,) = identify_languages(
        documents(spark, [(1, "ABCA")]), trained_model
    ).collect()
    assert (row.lang_pred, row.score) == (
        "x" if score_x > score_y else "y",
        pytest.approx(max(score_x, score_y) / (score_x + score_y), rel=1e-4),
    )


def test_ties_break_alphabetically_and_can_be_filtered_out(spark):
    trained_model = train_language_model(
        labelled(spark, [("z", "same"), ("y", "same"), ("x", "same")])
    )
    docs_df = documents(spark, [(1, "same")])
    assert identify_languages(docs_df, trained_model).first()[:3] == (
        1,
        "x",
        pytest.approx(1 / 3),
    )
    assert drop_unidentified(docs_df, trained_model).isEmpty()


def test_untrained_model_identifies_nothing_and_keeps_texts_with_letters(spark):
    untrained_model = train_language_model(labelled(spark, []))
    docs_df = documents(spark, [(1, "words"), (2, "42")])
    assert sort_rows(identify_languages(docs_df, untrained_model).collect()) == [
        (1, "und", 0, 0),
        (2, "und", 0, 0),
    ]
    assert [
        row.doc_id for row in drop_unidentified(docs_df, untrained_model).collect()
    ] == [1]


def test_model_size_is_bounded_with_many_languages(spark):
    rng = Random(7)
    alphabets = {
        f"l{index}": [chr(0x4E00 + 5 * index + offset) for offset in range(5)]
        for index in range(300)
    }
    training_df = labelled(
        spark,
        [
            (language, generate_text(rng, 200, alphabet))
            for language, alphabet in alphabets.items()
        ],
    )
    trained_model = train_language_model(training_df, model_bytes=8 << 20)
    assert 4 << 20 < trained_model.log_likelihoods.nbytes <= 8 << 20
    docs_df = documents(
        spark,
        enumerate(generate_text(rng, 20, alphabet) for alphabet in alphabets.values()),
    )
    assert [
        row.lang_pred
        for row in identify_languages(docs_df, trained_model)
        .orderBy("doc_id")
        .collect()
    ] == list(alphabets)
    with pytest.raises(ValueError, match="model_bytes"):
        train_language_model(training_df, model_bytes=1 << 16)


def test_training_raises_on_missing_lang_column(spark):
    with pytest.raises(ValueError, match="lacks lang"):
        train_language_model(documents(spark, []))


def test_drops_unknown_scripts_and_base64_but_keeps_held_out_documents(
    spark, sample_dir
):
    rng = Random(6)
    corpus_df = read_corpus(spark, sample_dir)
    trained_model = train_language_model(corpus_df.filter(~is_held_out()))
    held_out_df = corpus_df.filter(is_held_out())
    # The unknown-script texts are synthetic, generated from random characters.
    unknown_script_texts = [
        generate_text(rng, 80, alphabet)
        for alphabet in ("абвгдежзиклмн", "冬空山川日月")
    ]
    docs_df = documents(
        spark,
        enumerate(
            [*unknown_script_texts, base64.b64encode(rng.randbytes(600)).decode()]
        ),
    )
    assert drop_unidentified(docs_df, trained_model).isEmpty()
    assert drop_unidentified(held_out_df, trained_model).count() == held_out_df.count()


def test_identifies_held_out_documents_in_sample_corpus(spark, large_sample_dir):
    true_labels = dict(
        read_table_tuples(large_sample_dir, "documents", "doc_id", "lang")
    )
    report = language_id(spark, large_sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in report
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in report if row.held_out
    ]
    assert len(report) == len(true_labels) and sum(is_correct) >= 0.99 * len(is_correct)
