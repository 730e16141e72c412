"""Cluster near-duplicate documents by SimHash Hamming distance, using Golay-code LSH to find candidate pairs."""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm import golay
from spendlens.llm.batches import generate_flip_masks
from spendlens.llm.corpus import (
    document_key,
    to_keyed_rows,
    deduplicate_by,
    stored,
    text_bytes,
)
from spendlens.operators.components import with_connected_component
from spendlens.operators.joins import (
    compute_salt_counts,
    salted_join,
    with_group_aggregates,
)

_SEED = 42
_SHINGLES_PER_BATCH = 50_000
_FINGERPRINTS_PER_BATCH = 512


def simhash(shingle_words: int = 3) -> Column:
    """Return each document's 64-bit SimHash fingerprint as a signed integer.

    Text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes, counting duplicate shingles. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return simhash_udf(text_bytes())


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    joined_bucket: int = 8,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``. Texts with no
    words are clustered like any others, and long texts are not truncated. Duplicate rows are preserved,
    and ``component_id`` is null only if every id in the cluster is null. See
    :func:`build_fingerprint_edges` for ``joined_bucket``.
    """
    clusters = _assign_clusters(docs, shingle_words, max_distance, joined_bucket)
    return clusters.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    joined_bucket: int = 8,
) -> DataFrame:
    """Keep exactly one row per :func:`cluster_near_duplicates` cluster: the one with the smallest id, with all columns."""
    clusters = _assign_clusters(docs, shingle_words, max_distance, joined_bucket)
    canonical_keys = stored(clusters.filter("key = first.key").select("key"))
    return deduplicate_by(
        to_keyed_rows(docs).join(canonical_keys, "key", "semi"), "key"
    ).select("row.*")


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, joined_bucket: int = 8
) -> DataFrame:
    """Build edges (``one``, ``other``) so that distinct ``fingerprints`` within ``max_distance`` bits share a component.

    Fingerprints are self-joined on their Golay LSH keys, then filtered by exact Hamming distance.
    A bucket with more than ``joined_bucket`` members would produce too many pairs, so its members
    are grouped by midpoint (the bit-flipped value before decoding) instead. Each member is then linked
    only to the smallest fingerprint near that midpoint, which is guaranteed to be within range.
    The resulting components do not depend on ``joined_bucket``.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be between 0 and 4.")
    lsh_keys = fingerprints.mapInArrow(
        partial(_generate_lsh_keys, max_distance), "key bigint, fingerprint bigint"
    )
    buckets = stored(
        lsh_keys.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1")
    )
    salts = compute_salt_counts(buckets, ["key"], weight="members")
    # Force a sort-merge join: Spark estimates the keys to be no larger than the fingerprints and could broadcast them.
    members = stored(
        salted_join(
            lsh_keys.hint("merge"), buckets, ["key"], ["fingerprint"], salts=salts
        )
    )

    small_bucket_members = members.filter(F.col("members") <= joined_bucket)
    left, right = (
        small_bucket_members.select("key", F.col("fingerprint").alias(side))
        for side in ("one", "other")
    )
    candidates = left.join(right, "key").filter("one > other").select("one", "other")
    large_bucket_members = (
        members.filter(F.col("members") > joined_bucket)
        .select("fingerprint")
        .distinct()
    )
    candidates = candidates.union(
        _build_edges_via_midpoints(large_bucket_members, max_distance)
    )
    return candidates.filter(
        F.bit_count(F.col("one").bitwiseXOR(F.col("other"))) <= max_distance
    )


def _assign_clusters(
    docs: DataFrame, shingle_words: int, max_distance: int, joined_bucket: int
) -> DataFrame:
    doc_fingerprints = stored(
        docs.select(
            "doc_id",
            document_key().alias("key"),
            simhash(shingle_words).alias("fingerprint"),
        )
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("has_no_id"), "doc_id", "key")
    vertices = stored(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("own_first"))
    )
    edges = build_fingerprint_edges(
        vertices.select("fingerprint"), max_distance, joined_bucket
    )
    components = stored(with_connected_component(vertices, "fingerprint", edges))
    clusters = with_group_aggregates(
        components, ["component"], ["fingerprint"], first=F.min("own_first")
    )
    return salted_join(
        doc_fingerprints,
        clusters.select("fingerprint", "first"),
        ["fingerprint"],
        ["key"],
    )


def _build_edges_via_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link each fingerprint to the hub of every midpoint within ``ceil(max_distance / 2)`` bits of it.

    A midpoint's hub is the smallest fingerprint within ``floor(max_distance / 2)`` bits of that midpoint.
    """
    masks = generate_flip_masks(64, (max_distance + 1) // 2).view(np.int64)
    mask_col = F.explode(F.expr(f"array({', '.join(f'{mask}L' for mask in masks)})"))
    midpoints = fingerprints.select(
        F.col("fingerprint").alias("one"), mask_col.alias("flip")
    )
    midpoints = midpoints.withColumn("midpoint", F.col("one").bitwiseXOR(F.col("flip")))
    hub = F.expr(
        f"min(if(bit_count(flip) <= {max_distance // 2}, one, NULL)) OVER (PARTITION BY midpoint)"
    )
    return midpoints.select("one", hub.alias("other")).filter("one <> other")


def _generate_lsh_keys(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        for start in range(0, len(fingerprints), _FINGERPRINTS_PER_BATCH):
            source_fingerprints, keys = golay.compute_lsh_keys(
                fingerprints[start : start + _FINGERPRINTS_PER_BATCH], max_distance
            )
            yield pa.record_batch(
                {
                    "key": keys.view(np.int64),
                    "fingerprint": source_fingerprints.view(np.int64),
                }
            )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(digests) // 8
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )
