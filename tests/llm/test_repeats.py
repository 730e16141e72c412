"""Test substring deduplication against brute-force window counts, and the BWT merge against a full suffix sort."""

import hashlib
import re
from collections import Counter
from itertools import chain, pairwise
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendlens.llm import bwt
from spendlens.llm.queries import suffix_array_dedup
from spendlens.llm.repeats import remove_duplicate_substrings
from tests.llm.corpora import (
    documents,
    sort_rows,
    generate_text,
    read_table_tuples,
    with_edge_case_rows,
)


def brute_force_repeats(rows, length: int) -> list[tuple]:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        hash(body[i : i + length])
        for _, body in encoded_docs
        for i in range(len(body) - length + 1)
    )
    results = []
    for doc_id, body in encoded_docs:
        mask = bytearray(len(body))
        for i in range(len(body) - length + 1):
            if counts[hash(body[i : i + length])] > 1:
                mask[i : i + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        results.append(
            (
                doc_id,
                len(body),
                spans,
                bytes(byte for byte, is_removed in zip(body, mask) if not is_removed),
            )
        )
    return results


def find_repeated_passages(rows, window_size: int) -> list[list[tuple[int, int]]]:
    words_by_doc = [(text or "").encode().split() for _, text in rows]
    window_hashes = [
        [
            hash(tuple(words[i : i + window_size]))
            for i in range(len(words) - window_size + 1)
        ]
        for words in words_by_doc
    ]
    counts = Counter(chain.from_iterable(window_hashes))
    passages = []
    for doc_hashes in window_hashes:
        mask = bytearray(len(doc_hashes) + window_size)
        for i in (
            i for i, window_hash in enumerate(doc_hashes) if counts[window_hash] > 1
        ):
            mask[i : i + window_size] = b"x" * window_size
        passages.append([match.span() for match in re.finditer(b"x+", mask)])
    return passages


def assert_equals_brute_force(spark, rows, length: int, **options) -> None:
    result = remove_duplicate_substrings(
        documents(spark, rows), length, **options
    ).collect()
    actual = [
        (doc_id, size, list(map(tuple, spans)), bytes(kept_bytes))
        for doc_id, size, spans, kept_bytes in result
    ]
    assert sort_rows(actual) == sort_rows(brute_force_repeats(rows, length))


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.text("ab", max_size=40), min_size=1, max_size=4),
        min_size=1,
        max_size=4,
    ),
    st.integers(1, 50),
)
def test_bwt_merge_returns_suffix_order_and_lcp_array(shards, depth):
    transforms, suffixes = [], []
    for strings in shards:
        joined = "".join(string + "\0" for string in strings)
        transform, starts = bwt.transform(
            np.frombuffer(joined.encode(), np.uint8).astype(np.uint16)
        )
        transforms.append(transform)
        suffixes += [joined[start:].partition("\0")[0][:depth] for start in starts]
    interleave, lcp_array = bwt.merge(transforms, depth)
    assert sorted(interleave) == list(range(len(suffixes)))
    assert [suffixes[row] for row in interleave] == sorted(suffixes)
    assert list(lcp_array) == [
        len(commonprefix(pair)) for pair in pairwise(sorted(suffixes))
    ]
    shard_ids = np.repeat(np.arange(len(shards)), list(map(len, transforms)))[
        interleave
    ]
    assert list(interleave[np.argsort(shard_ids, kind="stable")]) == list(
        range(len(suffixes))
    )


def test_dedup_respects_min_length_and_document_boundaries(spark):
    rng = Random(3)
    passage = generate_text(rng, 200)[:400]
    short_passage = generate_text(rng, 200)[:399]
    long_text = generate_text(rng, 200_000)
    texts = [
        *[
            f"<{passage}>",
            f"({passage})",
            f"<{short_passage}>",
            f"({short_passage})",
            passage[:200],
            passage[200:],
        ],
        *[
            "a" * 400,
            "b" * 401,
            "ab " * 20_000,
            "é" * 199 + "ñ" + "é" * 300,
            long_text + long_text[5000:5400],
            long_text[-900:],
        ],
    ]
    assert_equals_brute_force(
        spark, [*with_edge_case_rows(texts), *[(60, generate_text(rng, 100))] * 2], 400
    )


@pytest.mark.parametrize("length", [1, 14])
def test_removes_short_random_repeats_in_small_alphabet(spark, length):
    rng = Random(4)
    texts = ["".join(rng.choices("ab", k=rng.randrange(300))) for _ in range(30)]
    assert_equals_brute_force(spark, with_edge_case_rows(texts), length)


def test_splitting_skewed_bucket_preserves_result(spark):
    rng = Random(5)
    passage = generate_text(rng, 90)
    texts = [
        generate_text(rng, 60, "ab") + passage + generate_text(rng, 60, "ab")
        for _ in range(150)
    ]
    assert_equals_brute_force(spark, list(enumerate(texts)), 400, bucket_bytes=3000)


def test_word_level_repeats_are_reported_but_not_removed(spark):
    rng = Random(6)
    at_threshold, below_threshold = (
        " ".join(rng.choices(["a", "é", "of", "it"], k=num_words))
        for num_words in (50, 49)
    )
    respaced = at_threshold.replace(" ", "\n ")
    rows = with_edge_case_rows(
        [
            f"one {at_threshold} two",
            f"{respaced} three",
            f"four {below_threshold} five",
            f"six {below_threshold}",
            "ab " * 51,
        ]
    )
    actual = remove_duplicate_substrings(
        documents(spark, rows), passage_words=50
    ).collect()
    assert not any(row.spans for row in actual)
    passages = {
        row.doc_id: list(map(tuple, row.passages)) for row in actual if row.passages
    }
    assert passages == {100: [(1, 51)], 101: [(0, 50)], 104: [(0, 51)]} and len(
        actual
    ) == len(rows)


def test_sample_corpus_report_matches_brute_force(spark, sample_dir):
    rows = read_table_tuples(sample_dir, "documents", "doc_id", "text")
    expected = []
    for (doc_id, size, spans, kept_bytes), passages in zip(
        brute_force_repeats(rows, 400), find_repeated_passages(rows, 50)
    ):
        removal_stats = (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        repeated_word_count = sum(end - start for start, end in passages)
        expected.append(
            (
                *removal_stats,
                bool(spans or passages),
                repeated_word_count,
                spans,
                kept_bytes.decode(errors="replace"),
            )
        )
    report = suffix_array_dedup(spark, sample_dir).collect()
    actual = ((*row[:7], list(map(tuple, row.spans)), row.kept_text) for row in report)
    assert sort_rows(actual) == sort_rows(expected)
