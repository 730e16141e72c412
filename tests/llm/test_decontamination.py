"""Test decontamination on synthetic documents containing benchmark items, against a brute-force reference."""

import zlib
from functools import cache
from random import Random

import numpy as np
import pytest

from spendlens.llm.batches import mix_bits
from spendlens.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
    weighted_similarity,
    join_within_hamming_radius,
)
from spendlens.llm.queries import benchmark_decontamination
from spendlens.llm.windows import words_of
from tests.llm.corpora import (
    documents,
    sort_rows,
    generate_text,
    read_table_tuples,
    table,
    with_edge_case_rows,
)


def benchmark(spark, items):
    return table(spark, "item_id bigint, text string", list(items))


def collect_matches_by_document(
    spark, rows, items, config: MatchConfig = MatchConfig()
) -> dict:
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), config
    )
    return {
        row.doc_id: list(map(tuple, row.matches))
        for row in result_df.filter("contaminated").collect()
    }


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = ["edit"] * rng.randint(
            len(words) == 1, 1
        )
    return " ".join(words)


@cache
def bits_of(word: bytes) -> np.ndarray:
    return np.unpackbits(
        mix_bits(mix_bits(np.array([zlib.crc32(word)], np.uint64))).view(np.uint8)
    ).astype(int)


def brute_force_matches(rows, items, config: MatchConfig, radius: int) -> dict:
    def simhash(words: list[bytes]) -> np.ndarray:
        return 2 * sum(map(bits_of, words)) > len(words)

    matches_by_doc = {}
    for doc_id, words in ((doc_id, text.encode().split()) for doc_id, text in rows):
        for item_id, item_words in (
            (item_id, text.encode().split()) for item_id, text in items
        ):
            hits = []
            for start in (
                range(max(1, len(words) - len(item_words) + 1))
                if set(item_words) & set(words)
                else ()
            ):
                window = words[start : start + len(item_words)]
                similarity = weighted_similarity(
                    item_words, window, min(len(item_words), config.shingle_words)
                )
                is_similar = similarity >= config.least_similarity
                if (
                    is_similar
                    and (simhash(window) != simhash(item_words)).sum() <= radius
                ):
                    hits.append((item_id, start, similarity))
            if hits:
                matches_by_doc.setdefault(doc_id, []).append(
                    max(hits, key=lambda hit: hit[2])
                )
    return matches_by_doc


@pytest.mark.parametrize(
    ("radius", "broadcast_keys"), [(0, 10**6), (3, 0), (6, 10**6), (11, 0)]
)
def test_hamming_join_returns_exactly_the_pairs_within_radius(
    spark, radius, broadcast_keys
):
    def create_fingerprint_df(values: list[int], id_col: str):
        rows = [
            (index, 9, int(np.uint64(value).view(np.int64)))
            for index, value in enumerate(values)
        ]
        return spark.createDataFrame(
            rows, f"{id_col} bigint, size int, fingerprint bigint"
        )

    rng = Random(10)
    indexed = [rng.getrandbits(64) for _ in range(40)]
    queries = [
        value ^ sum(1 << bit for bit in rng.sample(range(64), n))
        for value in indexed * 5
        for n in range(14)
    ]
    config = MatchConfig(radius=radius, broadcast_keys=broadcast_keys)
    joined_rows = join_within_hamming_radius(
        create_fingerprint_df(queries, "query"),
        create_fingerprint_df(indexed, "item"),
        config,
    ).collect()
    distances = {
        (q, i): (a ^ b).bit_count()
        for q, a in enumerate(queries)
        for i, b in enumerate(indexed)
    }
    assert {(row.query, row.item) for row in joined_rows} == {
        pair for pair, distance in distances.items() if distance <= radius
    }


def test_similarity_weights_shingles_by_length():
    assert (
        words_of("Ünder-Score_x «STRASSE» Straße".encode())
        == "ünder score x strasse strasse".encode().split()
    )
    assert weighted_similarity(b"aa b cccc".split(), b"aa b d".split(), 2) == 4 / (
        4 + 6 + 3
    )


def test_finds_verbatim_items_of_any_length_at_any_offset(spark):
    rng = Random(11)
    items = {1: "unmistakable"} | {
        size: generate_text(rng, size) for size in [*range(2, 70), 130, 255, 256, 900]
    }
    offsets = {size: rng.choice([0, 1, 2, 3, 5, 7, 300]) for size in items} | {
        40: 32_750,
        900: 70_000,
    }
    rows = [
        (
            size,
            f"{generate_text(rng, offsets[size])} {text} {generate_text(rng, size % 3)}",
        )
        for size, text in items.items()
    ]
    assert collect_matches_by_document(spark, rows, items.items()) == {
        size: [(size, offsets[size], 1)] for size in items
    }


@pytest.mark.parametrize(
    "matching",
    [
        MatchConfig(),
        MatchConfig(screen_bytes=0, broadcast_keys=0),
        MatchConfig(screen_bytes=256, shingle_words=5, least_similarity=0.8),
    ],
    ids=["default", "unscreened and shuffled", "crowded screen"],
)
def test_matches_for_edited_items_agree_with_brute_force(spark, matching):
    rng = Random(12)
    items = list(
        enumerate(
            generate_text(rng, rng.choice([2, 4, 9, 20, 35, 60, 110]))
            for _ in range(40)
        )
    )
    rows = [
        (
            doc_id,
            " ".join(
                [
                    generate_text(rng, doc_id % 5),
                    apply_random_edits(rng, text, doc_id % 3),
                    generate_text(rng, doc_id % 4),
                ]
            ),
        )
        for doc_id, (_, text) in enumerate(items * 5)
    ]
    expected = brute_force_matches(rows, items, matching, matching.radius)
    assert collect_matches_by_document(spark, rows, items, matching) == expected
    matches_at_any_radius = brute_force_matches(rows, items, matching, radius=64)
    assert len(rows) > len(expected) >= 0.95 * len(matches_at_any_radius) > 80


def test_finds_sample_items_with_one_word_changed(spark, large_sample_dir):
    rng = Random(14)
    items = read_table_tuples(large_sample_dir, "benchmark", "item_id", "text")
    rows = []
    for item_id, text in items:
        words = text.split()
        words[len(words) // 2] = "changed"
        rows.append(
            (
                item_id,
                " ".join([generate_text(rng, 50), *words, generate_text(rng, 50)]),
            )
        )
    matches_by_doc = collect_matches_by_document(spark, rows, items)
    assert len(matches_by_doc) >= 0.95 * len(items) and all(
        match[0] == doc_id
        for doc_id in matches_by_doc
        for match in matches_by_doc[doc_id]
    )


def test_handles_edge_case_documents_and_items(spark):
    rng = Random(13)
    item = generate_text(rng, 30)
    halves = " ".join(item.split()[:15]), " ".join(item.split()[15:])
    rows = with_edge_case_rows(
        [
            item.upper().replace(" ", ",\n"),
            f"{item} {item}",
            *halves,
            "just two words and more",
        ]
    )
    rows.append(rows[0])
    items_df = benchmark(
        spark,
        [(1, item), (1, item), (None, "two, words!"), (3, None), (4, ""), (5, "...")],
    )
    docs_df = documents(spark, rows)

    result_rows = find_contamination(docs_df, items_df).collect()
    assert len(result_rows) == len(rows)
    flagged = {
        row.doc_id: list(map(tuple, row.matches))
        for row in result_rows
        if row.contaminated
    }
    assert flagged == {
        100: [(1, 0, 1)],
        101: [(1, 0, 1)],
        4: [(None, 0, 1)],
        104: [(None, 1, 1)],
    }
    clean_rows = [row for row in docs_df.collect() if row.doc_id not in flagged]
    assert sort_rows(drop_contaminated(docs_df, items_df).collect()) == sort_rows(
        clean_rows
    )
    assert drop_contaminated(docs_df, benchmark(spark, [])).count() == len(rows)


def test_report_flags_exactly_the_sample_documents_containing_an_item(
    spark, sample_dir
):
    items = sorted(read_table_tuples(sample_dir, "benchmark", "item_id", "text"))
    expected = []
    for doc_id, text in read_table_tuples(sample_dir, "documents", "doc_id", "text"):
        matched_ids = [item_id for item_id, item in items if item in text]
        expected.append(
            (
                doc_id,
                bool(matched_ids),
                len(matched_ids),
                min(matched_ids, default=None),
                float(bool(matched_ids)),
            )
        )
    assert sort_rows(
        benchmark_decontamination(spark, sample_dir).collect()
    ) == sort_rows(expected)
