"""Edit-distance matching that uses blocking keys to find every match without a cross join."""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.names import CODE_LENGTH
from spendlens.operators.joins import join_matching_nulls, salted_join

MAX_EDIT_DISTANCE = 2

# A name is split into one segment per code character plus three suffix segments. Names share most of
# their fields and differ mainly by code, so deleting wider code segments would make them all collide.
_SUFFIX_SEGMENTS = 3
_TOTAL_SEGMENTS = CODE_LENGTH + _SUFFIX_SEGMENTS


def build_single_edit_edges(words: DataFrame, word_col: str) -> DataFrame:
    """Return edges (``one``, ``other``) connecting words one edit apart, directly or via a third word.

    Each word is expanded into patterns with a wildcard substituted or inserted at each position.
    Two distinct words share a pattern exactly when they are one edit apart, so it is enough to link
    each word to the minimum word of its pattern. The alphabet size bounds the number of words per
    pattern. Words must not contain the wildcard ``*``.
    """
    word, position = F.col(word_col), F.col("at")
    suffix = F.substr(word, position + F.col("replaced") + 1)
    pattern = F.sha2(F.concat(F.left(word, position), F.lit("*"), suffix), 256)
    return (
        words.withColumn("at", F.explode(F.sequence(F.lit(0), F.length(word))))
        .withColumn("replaced", F.explode(F.lit([0, 1])))
        .select(
            word.alias("one"),
            F.min(word).over(Window.partitionBy(F.unhex(pattern))).alias("other"),
        )
    )


def generate_candidate_pairs(
    query_names: DataFrame, reference_names: DataFrame, scope_cols: Sequence[str]
) -> DataFrame:
    """Return candidate pairs of name hashes (``sought_id``, ``known_id``), including all within two edits.

    Two edits affect at most two segments of the reference name, so the names are equal once those
    segments are deleted from both. Each name is hashed with every pair of segments deleted. Query
    names are also hashed with each deleted span one character shorter or longer.
    """
    query_hashes = _hash_deletion_variants(
        query_names, scope_cols, stretches=(-1, 0, 1)
    ).withColumnRenamed("id", "sought_id")
    reference_hashes = _hash_deletion_variants(
        reference_names, scope_cols, stretches=(0,)
    ).withColumnRenamed("id", "known_id")
    # Force a sort-merge join: Spark estimates the exploded hashes at the size of the names and could broadcast them.
    matches = salted_join(
        reference_hashes,
        query_hashes.hint("merge"),
        [*scope_cols, "hash"],
        ["known_id"],
        match_nulls=True,
    )
    return matches.drop("hash").distinct()


def fuzzy_match_names(
    query_names: DataFrame, reference_names: DataFrame, scope_cols: Sequence[str]
) -> DataFrame:
    """Return all query (``sought``) and reference (``known``) name pairs within two edits, with their ``distance``.

    Both inputs must have ``scope_cols`` and a ``name`` column, and are read more than once.
    Levenshtein distance is computed only for the pairs from :func:`generate_candidate_pairs`.
    """
    pairs = generate_candidate_pairs(query_names, reference_names, scope_cols)
    for side, names in (("sought", query_names), ("known", reference_names)):
        name_lookup = names.select(
            *scope_cols,
            F.xxhash64("name").alias(f"{side}_id"),
            F.col("name").alias(side),
        ).distinct()
        pairs = join_matching_nulls(
            pairs, name_lookup, [*scope_cols, f"{side}_id"], "inner"
        )
    distance = F.levenshtein("sought", "known", MAX_EDIT_DISTANCE)
    return pairs.select(
        *scope_cols, "sought", "known", distance.alias("distance")
    ).filter("distance >= 0")


def _segment_offset(segment_index: Column, length: Column) -> Column:
    """Return the zero-based offset of a segment in a name of the given length."""
    code_length = F.least(length, F.lit(CODE_LENGTH))
    scaled_suffix_offset = (length - code_length) * F.greatest(
        segment_index - CODE_LENGTH, F.lit(0)
    )
    return F.least(segment_index, code_length) + (
        scaled_suffix_offset / _SUFFIX_SEGMENTS
    ).cast("int")


def _hash_deletion_variants(
    names: DataFrame, scope_cols: Sequence[str], stretches: Sequence[int]
) -> DataFrame:
    """Hash each name with every pair of segments deleted, adjusting each deleted span's length by ``stretches``.

    Two insertions or deletions in one segment do not need an adjustment of 2, because adjacent
    deleted spans act as a single span.
    """
    variants_sql = ", ".join(
        f"({first}, {second}, {first_stretch}, {second_stretch})"
        for first, second in combinations(range(_TOTAL_SEGMENTS), 2)
        for first_stretch, second_stretch in product(stretches, repeat=2)
    )
    fields = ("first", "second", "first_stretch", "second_stretch")
    name, length, first, second, first_stretch, second_stretch = map(
        F.col, ("name", "length", *fields)
    )
    middle_offset = _segment_offset(first + 1, length)
    remaining_parts = [
        F.left(name, _segment_offset(first, length)),
        F.substr(
            name,
            middle_offset + first_stretch + 1,
            _segment_offset(second, length) - middle_offset,
        ),
        F.right(name, length - _segment_offset(second + 1, length)),
    ]
    return (
        names.select(
            *scope_cols,
            name,
            F.xxhash64(name).alias("id"),
            F.length(name).alias("length"),
        )
        .select("*", F.inline(F.expr(f"array({variants_sql})")).alias(*fields))
        .withColumn("length", length - first_stretch - second_stretch)
        .select(
            *scope_cols,
            "id",
            F.xxhash64(length, first, second, *remaining_parts).alias("hash"),
        )
    )
