"""Test periodic run detection against a brute-force comparison of each text with itself at every offset."""

import hashlib
import re
from fractions import Fraction
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendlens.llm.batches import mix_bits
from spendlens.llm.periodic import collapse_periodic_runs, find_periodic_runs
from spendlens.llm.queries import periodic_run_report, periodic_runs
from spendlens.llm.synchronising import find_runs, build_synchronising_set
from tests.llm.corpora import (
    documents,
    sort_rows,
    generate_text,
    read_table_tuples,
    with_edge_case_rows,
)


def reference_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_runs(
    words: list, least_words: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    word_ids, runs = {}, {}
    symbols = np.array([word_ids.setdefault(word, len(word_ids)) for word in words])
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = (symbols[period:] == symbols[:-period]).tobytes()
        min_match = b"\x01" * (max(least_words, min_repeats * period) - period)
        for match in (
            re.finditer(b"\x01+", match_mask) if min_match in match_mask else ()
        ):
            if len(match[0]) >= len(min_match):
                runs.setdefault((match.start(), len(match[0]) + period), period)
    return sorted(
        ((*span, period) for span, period in runs.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapse(words: list[str], runs: list[tuple]) -> str:
    dropped_indices = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return " ".join(
        word for index, word in enumerate(words) if index not in dropped_indices
    )


def reference_report(doc_id: int | None, words: list[str]) -> tuple:
    runs = reference_runs(words)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    hash_inputs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    ), reference_collapse(words, runs)
    top_run_fields = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4
    )
    return (
        doc_id,
        len(runs),
        *top_run_fields,
        *(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs),
        len(words),
    )


def repeated(head: list, tail: list, times: float, rest: list) -> list:
    unit = (head + tail)[:80]
    return (unit * 7)[: int(len(unit) * times)] + rest


NESTED_REPEATS = st.recursive(
    st.lists(st.integers(0, 2), max_size=9),
    lambda children: st.builds(repeated, children, children, st.floats(3, 6), children),
    max_leaves=12,
)


@settings(deadline=None, max_examples=200)
@given(st.lists(NESTED_REPEATS, min_size=1, max_size=3), st.sampled_from([1, 2, 8]))
def test_finds_all_runs_in_nested_repeats_for_any_initial_scale(
    sequences, initial_scale
):
    symbols = [
        symbol
        for index, sequence in enumerate(sequences)
        for symbol in [*sequence, -1 - index]
    ]
    runs = find_runs(
        np.array(symbols),
        np.cumsum([len(sequence) + 1 for sequence in sequences]),
        initial_scale,
    )
    assert list(zip(runs.start, runs.stop - runs.start, runs.period)) == reference_runs(
        symbols, least_words=1
    )


def test_synchronising_set_is_sparse_and_consistent_with_bounded_gaps():
    scale = 32
    hashes = mix_bits(mix_bits(np.arange(5000, dtype=np.uint64)))
    positions = build_synchronising_set(
        np.tile(hashes, 2), np.zeros(10_000, bool), scale
    )
    assert np.diff(positions).max() <= scale and len(positions) < 2.5 * 10_000 / scale
    assert list(positions[positions < 5000 - scale]) == list(
        positions[positions >= 5000] - 5000
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(31)
    units = [
        generate_text(rng, period).split()
        for period in (1, 2, 7, 8, 9, 15, 16, 31, 32, 33, 255, 256, 3000)
    ]
    boundary_cases = [
        " ".join(["before", *(unit * 4)[offset:], "after"])
        for unit in units
        for offset in (0, 1)
    ]
    thue_morse = ["ab"[index.bit_count() % 2] for index in range(2048)]
    fibonacci = ["a"], ["a", "b"]
    for _ in range(14):
        fibonacci = fibonacci[1], fibonacci[1] + fibonacci[0]
    adversarial_cases = [
        thue_morse * 4,
        fibonacci[1] * 4,
        (["a"] * 200 + ["b"]) * 5,
        ["é"] * 40_000,
    ]
    tied_runs = "x " * 6 + "y z " * 6 + "w w\t" * 6 + "v " * 5
    return with_edge_case_rows(
        [
            *boundary_cases,
            *map(" ".join, adversarial_cases),
            tied_runs,
            "a a a",
            "a a a",
            "a\na\x0ba\x0ca\ra  a",
        ]
    )


@pytest.mark.parametrize("limits", [(6, 4), (40, 5)])
def test_runs_and_collapsed_texts_match_brute_force(spark, rows, limits):
    results = find_periodic_runs(documents(spark, rows), *limits).collect()
    expected = [
        (
            doc_id,
            len(words),
            runs := reference_runs(words, *limits),
            reference_collapse(words, runs),
        )
        for doc_id, words in ((doc_id, reference_words(text)) for doc_id, text in rows)
    ]
    actual = ((*row[:2], list(map(tuple, row.runs)), row.collapsed) for row in results)
    assert sort_rows(actual) == sort_rows(expected)


def test_collapse_matches_brute_force_and_preserves_other_texts_and_columns(
    spark, rows
):
    docs_df = documents(spark, rows)
    for before, after in zip(
        docs_df.collect(), collapse_periodic_runs(docs_df).collect(), strict=True
    ):
        words = reference_words(before.text)
        runs = reference_runs(words)
        assert " ".join(reference_words(after.text)) == reference_collapse(words, runs)
        assert (after.doc_id, after[2:]) == (before.doc_id, before[2:]) and (
            runs or after.text == before.text
        )
    assert collapse_periodic_runs(documents(spark, [])).collect() == []


def test_collapse_preserves_line_breaks_and_indentation(spark):
    cases = {
        "Title\n\n"
        + "  buy now\n" * 5
        + "\tThe end \n": "Title\n\n  buy now\n\tThe end \n",
        " " + "é " * 9 + "\r\n": " é \r\n",
        "one two\n" * 4 + "one\nthree": "one two\nthree",
    }
    collapsed = collapse_periodic_runs(documents(spark, enumerate(cases))).collect()
    assert [row.text for row in collapsed] == list(cases.values())


def test_finds_run_with_100k_word_period(spark):
    unit = generate_text(Random(32), 100_000)
    (row,) = find_periodic_runs(
        documents(spark, [(1, " ".join(["first", *[unit] * 4, "last"]))])
    ).collect()
    assert (
        list(map(tuple, row.runs)) == [(1, 400_000, 100_000)]
        and row.collapsed == f"first {unit} last"
    )


def test_report_matches_brute_force_on_edge_cases_and_sample_corpus(
    spark, rows, sample_dir
):
    sample_rows = read_table_tuples(sample_dir, "documents", "doc_id", "text")
    report_dfs = periodic_run_report(documents(spark, rows)), periodic_runs(
        spark, sample_dir
    )
    for report_df, input_rows in zip(report_dfs, (rows, sample_rows)):
        expected = (
            reference_report(doc_id, reference_words(text))
            for doc_id, text in input_rows
        )
        assert sort_rows(report_df.collect()) == sort_rows(expected)


@pytest.mark.parametrize("operator", [find_periodic_runs, collapse_periodic_runs])
def test_rejects_repeat_threshold_below_four(spark, operator):
    with pytest.raises(ValueError, match="least_repeats"):
        operator(documents(spark, []), least_repeats=3)
