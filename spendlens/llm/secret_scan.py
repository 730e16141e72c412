"""Detect and redact credentials using only built-in Spark functions.

Regex patterns detect secrets with a recognisable format. Any other long token goes through the
:mod:`randomness tests <spendlens.llm.randomness>`, because keys are random while words, names and
paths are not.
"""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.corpus import document_key, to_keyed_rows, let, stored, text_or_empty
from spendlens.llm.randomness import with_randomness_tests
from spendlens.operators.joins import salted_join

RANDOM_KIND = "random"
REDACTION_PLACEHOLDER = "[REDACTED]"


class SecretPattern(NamedTuple):
    """A regex whose leftmost matches count as secrets if capture ``group`` has at least ``least_length`` characters."""

    regex: str
    group: int = 0
    least_length: int = 0


# Patterns for credential assignments, cloud access key ids and hexadecimal keys.
PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": SecretPattern(r"AKIA[A-Z0-9]{14,}"),
    "hex": SecretPattern(r"[0-9a-f]{16,}"),
}

_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
# Numbers and single-case or capitalised words are not treated as encoded bytes.
_NOT_ENCODED_PATTERN = "[A-Z]?[a-z+/_-]++|[A-Z+/_-]++|[0-9+/_-]++"

# Candidate p-value thresholds for each length bucket. The first is the minimum fraction of random tokens missed.
_P_VALUE_THRESHOLDS = (0.001, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5)
# Nearly all non-random tokens fall below the first cutoff. The higher cutoffs detect when that assumption fails.
_P_VALUE_CUTOFFS = (0.05, 0.5, 0.8)


class RandomnessTestConfig(NamedTuple):
    """The minimum length of tokens tested for randomness, and the false discovery rate allowed per length bucket."""

    shortest_token: int = 12
    false_discovery_rate: float = 0.05

    def patterns(self) -> dict[str, SecretPattern]:
        """Return :data:`PATTERNS` followed by the pattern for the candidate tokens to test."""
        min_length_regex = f"(?<!{_TOKEN_CHAR_PATTERN})(?={_TOKEN_CHAR_PATTERN}{{{max(2, self.shortest_token)}}})"
        return PATTERNS | {
            RANDOM_KIND: SecretPattern(
                f"{min_length_regex}(?!(?:{_NOT_ENCODED_PATTERN})(?!{_TOKEN_CHAR_PATTERN})){_TOKEN_CHAR_PATTERN}++"
            )
        }


def find_secrets(
    docs: DataFrame, config: RandomnessTestConfig = RandomnessTestConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, sorted by ``start`` and then ``kind`` in :data:`PATTERNS` order.

    A span covers a full match, with offsets in code points and an exclusive ``end``. Spans of different
    kinds may overlap, but a ``random`` token contained in another span is omitted. Tokens are deduplicated
    before testing, so a key leaked into many documents is detected in all or none of them and does not
    bias the results for other tokens.

    Null or empty texts have no spans, and long texts are never truncated. Duplicate rows are preserved.
    """
    joined_df = docs.select("doc_id", document_key().alias("key")).join(
        _find_secret_spans(docs, config), "key", "left"
    )
    spans = F.transform(
        "spans",
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return joined_df.select("doc_id", F.coalesce(spans, F.array()).alias("spans"))


def redact_secrets(
    docs: DataFrame,
    placeholder: str = REDACTION_PLACEHOLDER,
    config: RandomnessTestConfig = RandomnessTestConfig(),
    length_column: str | None = None,
) -> DataFrame:
    """Replace each text range covered by :func:`find_secrets` with ``placeholder``, keeping all rows and columns.

    Null texts and texts without secrets are unchanged. In redacted rows, ``length_column`` is set
    to the new text length. Only texts that match a pattern are joined with the detected spans,
    so most of the corpus is never shuffled.
    """
    is_candidate = reduce(
        or_,
        (
            text_or_empty().rlike(pattern.regex)
            for pattern in config.patterns().values()
        ),
    )
    candidates_df = stored(docs.filter(is_candidate))
    joined_df = to_keyed_rows(candidates_df).join(
        _find_secret_spans(candidates_df, config), "key", "left"
    )
    disjoint_spans = F.filter(
        "spans", lambda span: span.first_byte > span.covered_before
    )
    last_end = F.array_max("spans.end_byte")

    def redact(body: Column) -> Column:
        def slice_bytes(start: Column, end: Column) -> Column:
            return body.substr(start + 1, end - start).cast("string")

        gaps = F.transform(
            disjoint_spans,
            lambda span: slice_bytes(
                F.greatest(span.covered_before, F.lit(0)), span.first_byte
            ),
        )
        return F.array_join(
            F.array_append(gaps, slice_bytes(last_end, F.length(body))), placeholder
        )

    redacted_text = let(F.col("row.text").cast("binary"), redact)
    redacted_row = F.col("row").withField("text", redacted_text)
    if length_column:
        redacted_row = redacted_row.withField(
            length_column,
            F.length(redacted_text).cast(docs.schema[length_column].dataType),
        )
    redacted_df = joined_df.select(
        F.when(F.col("spans").isNull(), F.col("row"))
        .otherwise(redacted_row)
        .alias("row")
    )
    return docs.filter(~is_candidate).union(redacted_df.select("row.*"))


def select_random_tokens(
    tested_df: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Return the tokens classified as random, based on the ``p_value`` distribution of tokens of similar length.

    Random tokens have uniform p-values and other tokens have small ones, so the count above a cutoff
    estimates the number of random tokens (Storey, 2002). The estimate from the first cutoff is used
    unless a higher cutoff shows, beyond sampling error, that it is too large. Tokens that pass a threshold
    in excess of the expected random count are false positives. Each length bucket uses the lowest
    threshold at which these are at most ``false_discovery_rate`` of all positives. The tests have less
    power on short tokens, so depending on the corpus these get stricter thresholds or are never flagged.
    """
    length_bucket = F.floor(2 * F.log2(F.length("token")))
    threshold = F.col("level")

    def estimate_random_count(cutoff: float) -> Column:
        count_above = F.count_if(F.col("p_value") >= cutoff)
        return F.when(
            threshold <= cutoff,
            (
                count_above
                if cutoff == _P_VALUE_CUTOFFS[0]
                else count_above + 2 * F.sqrt(count_above) + 3
            )
            / (1 - cutoff),
        )

    exploded_df = tested_df.select(
        length_bucket.alias("band"),
        F.explode(F.lit(list(_P_VALUE_THRESHOLDS))).alias("level"),
        "p_value",
    )
    counts_df = exploded_df.groupBy("band", "level").agg(
        F.count_if(F.col("p_value") >= threshold).alias("calls"),
        (
            F.least(*map(estimate_random_count, _P_VALUE_CUTOFFS)) * (1 - threshold)
        ).alias("truly_random"),
    )
    within_fdr_df = counts_df.filter(
        F.col("truly_random") >= (1 - false_discovery_rate) * F.col("calls")
    )
    thresholds_df = within_fdr_df.groupBy("band").agg(F.min("level").alias("level"))
    threshold_map_df = thresholds_df.agg(
        F.map_from_entries(F.collect_list(F.struct("band", "level")))
    )
    return tested_df.filter(
        F.col("p_value") >= F.try_element_at(threshold_map_df.scalar(), length_bucket)
    )


def _find_secret_spans(docs: DataFrame, config: RandomnessTestConfig) -> DataFrame:
    matches_df = stored(_find_regex_matches(docs, config.patterns()))
    candidates_df = matches_df.filter(F.col("kind") == RANDOM_KIND)
    random_tokens_df = select_random_tokens(
        stored(with_randomness_tests(candidates_df.select("token").distinct())),
        config.false_discovery_rate,
    )
    random_matches_df = salted_join(
        candidates_df,
        random_tokens_df.select("token"),
        ["token"],
        ["key", "start"],
        "left_semi",
    )
    spans_df = (
        matches_df.filter(F.col("kind") != RANDOM_KIND)
        .union(random_matches_df.select(*matches_df.columns))
        .drop("token")
    )

    preceding_window = (
        Window.partitionBy("key")
        .orderBy("start", "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans_df = spans_df.withColumn(
        "covered_before",
        F.coalesce(F.max("end_byte").over(preceding_window), F.lit(-1)),
    )
    spans_df = spans_df.filter(
        (F.col("kind") != RANDOM_KIND) | (F.col("end_byte") > F.col("covered_before"))
    )
    span = F.struct(
        "start", "rank", "kind", "end", "first_byte", "end_byte", "covered_before"
    )
    return stored(
        spans_df.groupBy("key").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )


def _find_regex_matches(
    docs: DataFrame, patterns: dict[str, SecretPattern]
) -> DataFrame:
    """Return every match with its offsets, computed from cumulative lengths because Spark's regex functions omit them."""
    text = text_or_empty()

    def extract_matches(rank: int, kind: str, pattern: SecretPattern) -> Column:
        def build_match_struct(match: Column, gap: Column) -> Column:
            long_enough = (
                F.length(F.regexp_extract(match, pattern.regex, pattern.group))
                >= pattern.least_length
            )
            return F.struct(
                F.lit(rank).alias("rank"),
                F.lit(kind).alias("kind"),
                match.alias("token"),
                long_enough.alias("long_enough"),
                (F.length(gap) + F.length(match)).alias("characters"),
                (F.octet_length(gap) + F.octet_length(match)).alias("bytes"),
            )

        def zip_with_gaps(matches: Column) -> Column:
            gaps = F.slice(F.split(text, pattern.regex), 1, F.size(matches))
            return F.when(
                F.size(matches) > 0, F.zip_with(matches, gaps, build_match_struct)
            ).otherwise(F.array())

        return let(F.regexp_extract_all(text, F.lit(pattern.regex), 0), zip_with_gaps)

    all_matches = F.concat(
        *(extract_matches(rank, *item) for rank, item in enumerate(patterns.items()))
    )
    matches_df = docs.select(document_key().alias("key"), "text").select(
        "key", F.posexplode(all_matches).alias("at", "match")
    )
    matches_df = matches_df.select("key", "at", "match.*").distinct()
    cumulative_window = Window.partitionBy("key", "rank").orderBy("at")
    end_cols = {
        "end": F.sum("characters").over(cumulative_window).cast("int"),
        "end_byte": F.sum("bytes").over(cumulative_window).cast("int"),
    }
    start_cols = {
        "start": F.col("end") - F.length("token"),
        "first_byte": F.col("end_byte") - F.octet_length("token"),
    }
    offsets_df = (
        matches_df.withColumns(end_cols).withColumns(start_cols).filter("long_enough")
    )
    return offsets_df.select("key", "rank", "kind", "token", *start_cols, *end_cols)
