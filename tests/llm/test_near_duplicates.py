"""Test SimHash clustering against a brute-force pairwise comparison of fingerprints."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from spendlens.llm import golay
from spendlens.llm.batches import generate_flip_masks
from spendlens.llm.near_duplicates import (
    drop_near_duplicates,
    build_fingerprint_edges,
    cluster_near_duplicates,
)
from spendlens.llm.queries import simhash_near_dedup
from tests.llm.corpora import (
    documents,
    sort_rows,
    generate_text,
    read_table_tuples,
    with_edge_case_rows,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def find_near_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def expected_groups(rows) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = [fingerprint for _, fingerprint in doc_fingerprints]
    components = reference_connected_components(
        fingerprints, find_near_pairs(fingerprints, 2)
    )
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    i
                    for i, other in doc_fingerprints
                    if other in components[fingerprint] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(1)
    originals = [generate_text(rng, 400) for _ in range(4)]
    variants = [
        f"{text} {generate_text(rng, rng.randint(1, 6))}"
        for text in originals
        for _ in range(25)
    ]
    return with_edge_case_rows(
        [*variants, *originals, originals[0].upper(), generate_text(rng, 60_000)]
    )


def test_golay_decodes_every_word_to_codeword_within_three_bits():
    words = np.arange(1 << golay.WORD_BITS, dtype=np.uint64)
    indices = golay.decode(words)
    assert (np.bincount(indices.astype(np.intp)) == 2048).all()
    hamming_ball = words[indices == 1234]
    assert (
        sum(
            np.bitwise_count(hamming_ball ^ centre).max() == 3
            for centre in hamming_ball
        )
        == 1
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_fingerprints_within_hamming_distance_share_lsh_key(distance):
    rng = np.random.default_rng(distance)
    flip_masks = rng.permutation(generate_flip_masks(64, distance))[
        : 2100 if distance <= 2 else 300
    ]
    for fingerprint in rng.integers(0, 2**64, 3, np.uint64):
        _, query_keys = golay.compute_lsh_keys(np.array([fingerprint]), distance)
        neighbours, neighbour_keys = golay.compute_lsh_keys(
            fingerprint ^ flip_masks, distance
        )
        assert set(neighbours[np.isin(neighbour_keys, query_keys)]) == set(
            fingerprint ^ flip_masks
        )
        assert distance > 2 or len(query_keys) <= 33


@pytest.mark.parametrize(
    ("distance", "joined_bucket"), [(2, 1), (2, 8), (2, 10**6), (1, 3), (3, 3)]
)
def test_connected_components_are_independent_of_bucket_size_threshold(
    spark, distance, joined_bucket
):
    rng = Random(2)
    centres = [rng.getrandbits(64) for _ in range(3)]
    neighbours = {
        c ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        for c in centres * 120
    }
    signed_values = [value - 2**63 for value in neighbours]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_values], "fingerprint bigint"
    ).coalesce(2)
    edges = build_fingerprint_edges(fingerprints_df, distance, joined_bucket).collect()
    assert reference_connected_components(
        signed_values, edges
    ) == reference_connected_components(
        signed_values, find_near_pairs(signed_values, distance)
    )


@pytest.mark.parametrize(
    ("cluster", "shared_midpoints"),
    [(range(1 << 12), 13), (generate_flip_masks(64, 2).view(np.int64).tolist(), 65)],
)
def test_edge_count_in_skewed_buckets_is_bounded_by_shared_midpoints(
    spark, cluster, shared_midpoints
):
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in cluster], "fingerprint bigint"
    )
    edges_df = build_fingerprint_edges(fingerprints_df, 2, joined_bucket=1)
    assert len(cluster) - 1 <= edges_df.count() <= shared_midpoints * len(cluster)


def test_clusters_match_brute_force(spark, rows):
    clusters = cluster_near_duplicates(documents(spark, rows)).collect()
    assert sort_rows(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in clusters
    ) == sort_rows(expected_groups(rows))
    assert len({row.component_id for row in clusters}) < len(
        {row.fingerprint for row in clusters}
    )


def test_deduplication_keeps_one_full_row_per_cluster(spark, rows):
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    representatives = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, component_id in expected_groups(rows)
        if doc_id == component_id
    }
    assert sort_rows(
        (row.doc_id, reference_simhash(row.text)) for row in deduplicated_df.collect()
    ) == sort_rows(representatives)


def test_report_matches_brute_force_on_sample_corpus(spark, sample_dir):
    expected = expected_groups(
        read_table_tuples(sample_dir, "documents", "doc_id", "text")
    )
    report = simhash_near_dedup(spark, sample_dir).collect()
    assert sort_rows(report) == sort_rows(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    )
