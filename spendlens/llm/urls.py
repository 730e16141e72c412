"""Filter URLs by rules, falling back to character language models, using only built-in Spark functions.

URLs matched by a rule provide the training labels. One variable-order Markov model is trained on allowed
URLs and another on blocked URLs, and unmatched URLs are classified by comparing the two likelihoods.
"""

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.corpus import let, stored
from spendlens.operators.joins import compute_salt_counts, salted_join

ALLOW, BLOCK = VERDICTS = ("allow", "block")

_START, _END, _OTHER = "\x02", "\x03", "\x1a"
# Visible ASCII minus uppercase letters, plus the end marker and the placeholder for all other characters.
_ALPHABET_SIZE = 94 - 26 + 2
# One in this many labelled addresses is held out from training for score calibration.
_CALIBRATION_FOLDS = 5
_MIN_VARIANCE = 1e-4
# Log-likelihoods are summed as integer multiples of this unit, so the result is independent of row order.
_FIXED_POINT_UNIT = 1e-6


class UrlRule(NamedTuple):
    """A rule that assigns ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], order: int = 4, block_from: float = 0.5
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, the longest ``rule`` matching its ``url``, and its ``verdict``.

    If no rule matches, a page is blocked when ``p_block`` is at least ``block_from``. ``p_block`` is the
    calibrated probability for ``score``, the per-character log-likelihood ratio of the allowed model
    to the blocked model, using contexts of up to ``order`` characters.

    A URL that is null or lacks ``://`` gets an empty host and path and a null score, and is blocked.
    Training requires the rules to allow and block at least one page each; otherwise ``p_block`` is null and
    the remaining pages are allowed. Ties in rule length go to the first rule. Addresses are deduplicated
    for training and scoring and are never truncated. Every input row gets a verdict.
    """
    if any(rule.verdict not in VERDICTS for rule in rules):
        raise ValueError(f"A rule's verdict must be {ALLOW} or {BLOCK}.")
    url = F.coalesce(F.col("url"), F.lit(""))
    parsed_df = pages.select(
        "page_id",
        _ascii_lower(F.regexp_extract(url, r"://([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1).alias("path"),
        F.regexp_replace(
            _ascii_lower(F.regexp_extract(url, r"(?s)://(.*)", 1)), "[^!-~]", _OTHER
        ).alias("address"),
    )
    labelled_df = stored(
        parsed_df.select("*", _match_longest_rule(rules).alias("fit")).select(
            *parsed_df.columns, "fit.*"
        )
    )

    has_verdict = [
        F.coalesce(F.bool_or(F.col("ruled") == verdict), F.lit(False)).alias(verdict)
        for verdict in VERDICTS
    ]
    addresses_df = (
        labelled_df.filter("address <> ''").groupBy("address").agg(*has_verdict)
    )
    is_held_out = F.pmod(F.xxhash64("address"), F.lit(_CALIBRATION_FOLDS)) == 0
    addresses_df = stored(addresses_df.withColumn("held_out", is_held_out))
    scored_df = stored(_with_scores(addresses_df, order))

    calibrated_df = scored_df.select(
        "address", "score", _calibrate_score(scored_df).alias("p_block")
    )
    should_block = (F.col("address") == "") | (F.col("p_block") >= block_from)
    verdict = F.coalesce("ruled", F.when(should_block, BLOCK).otherwise(ALLOW))
    joined_df = salted_join(
        labelled_df, calibrated_df, ["address"], ["page_id"], "left"
    )
    return joined_df.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "score", "p_block"
    )


def compute_log_likelihood_ratios(counts_df: DataFrame, order: int) -> DataFrame:
    """Return the two models' log-likelihood ``ratio`` for the last character of each ``gram`` of length ``order + 1``.

    ``counts_df`` holds each n-gram's frequency per verdict. Witten-Bell smoothing interpolates each
    context's counts with the probabilities of the next lower order, giving more weight to
    frequent contexts, so the effective order varies by position.
    """
    lower_order_df = None
    # The alphabet size bounds both the continuations per context and the extensions per n-gram, which limits skew.
    context_window = Window.partitionBy(F.expr("left(gram, length(gram) - 1)"))
    for length in range(1, order + 2):
        ngrams_df = counts_df.groupBy(F.right("gram", F.lit(length)).alias("gram")).agg(
            *(F.sum(v).alias(v) for v in VERDICTS)
        )
        if lower_order_df is None:
            ngrams_df = ngrams_df.withColumns(
                {
                    f"shorter_{verdict}": F.lit(1 / _ALPHABET_SIZE)
                    for verdict in VERDICTS
                }
            )
        else:
            ngrams_df = ngrams_df.join(
                lower_order_df, F.substring("gram", 2, length) == F.col("suffix")
            )
        probability_cols = []
        for verdict in VERDICTS:
            context_count = F.sum(verdict).over(context_window)
            num_continuations = F.count_if(F.col(verdict) > 0).over(context_window)
            interpolated = F.try_divide(
                F.col(verdict) + num_continuations * F.col(f"shorter_{verdict}"),
                context_count + num_continuations,
            )
            probability_cols.append(
                F.coalesce(interpolated, f"shorter_{verdict}").alias(
                    f"shorter_{verdict}"
                )
            )
        lower_order_df = ngrams_df.select(
            F.col("gram").alias("suffix"), *probability_cols
        )
    ratio = F.log(F.col(f"shorter_{ALLOW}") / F.col(f"shorter_{BLOCK}"))
    return lower_order_df.select(F.col("suffix").alias("gram"), ratio.alias("ratio"))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        matches_host = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        rule_struct = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("ruled"),
        )
        return F.when(matches_host & F.col("path").startswith(rule.path), rule_struct)

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return F.coalesce(
        *map(match_rule, longest_first),
        F.lit(None).cast("struct<rule: string, ruled: string>"),
    )


def _with_scores(addresses_df: DataFrame, order: int) -> DataFrame:
    def extract_ngrams(padded: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(padded) - order)
        return F.transform(
            starts, lambda start: padded.substr(start, F.lit(order + 1)).cast("string")
        )

    # Addresses are ASCII at this point, and slicing binary avoids scanning the string from the start.
    padded = F.concat(F.lit(_START * order), "address", F.lit(_END)).cast("binary")
    # Use two hashes as a surrogate key, so the address is not repeated on every n-gram row.
    addresses_df = addresses_df.withColumns(
        {"hash": F.xxhash64("address"), "check": F.hash("address")}
    )
    ngrams_df = addresses_df.select(
        "*", F.explode(let(padded, extract_ngrams)).alias("gram")
    )
    training_counts = [
        F.count_if(F.col(verdict) & ~F.col("held_out")).alias(verdict)
        for verdict in VERDICTS
    ]
    counts_df = stored(
        ngrams_df.groupBy("gram").agg(*training_counts, F.count("*").alias("uses"))
    )
    ratios_df = compute_log_likelihood_ratios(counts_df, order)
    ratios_df = stored(
        ratios_df.select(
            "gram",
            F.round(F.col("ratio") / _FIXED_POINT_UNIT).cast("bigint").alias("units"),
        )
    )
    salt_counts = compute_salt_counts(counts_df, ["gram"], weight="uses")
    # Spark estimates the exploded n-grams to be no larger than the addresses, so hint a merge join to prevent a broadcast.
    joined_df = salted_join(
        ngrams_df.select("hash", "check", "gram").hint("merge"),
        ratios_df,
        ["gram"],
        ["hash"],
        salts=salt_counts,
    )
    scores_df = joined_df.groupBy("hash", "check").agg(
        (F.sum("units") * _FIXED_POINT_UNIT / F.count("*")).alias("score")
    )
    return addresses_df.join(scores_df, ["hash", "check"]).drop("hash", "check")


def _calibrate_score(scored_df: DataFrame) -> Column:
    """Convert ``score`` to a block probability using equal-variance Gaussians fitted to held-out scores.

    A verdict with no held-out addresses falls back to its training addresses.
    """
    moments = []
    for verdict in VERDICTS:
        held_out_scores, all_scores = (
            F.when(F.col(verdict) & condition, F.col("score"))
            for condition in (F.col("held_out"), F.lit(True))
        )
        moments += [
            F.count(all_scores),
            *(
                F.coalesce(moment(held_out_scores), moment(all_scores))
                for moment in (F.avg, F.var_pop)
            ),
        ]
    (
        allowed_count,
        allowed_mean,
        allowed_variance,
        blocked_count,
        blocked_mean,
        blocked_variance,
    ) = scored_df.agg(*moments).first()
    if not (allowed_count and blocked_count):
        return F.lit(None).cast("double")
    pooled_variance = max(
        _MIN_VARIANCE,
        (allowed_count * allowed_variance + blocked_count * blocked_variance)
        / (allowed_count + blocked_count),
    )
    slope = max(0.0, allowed_mean - blocked_mean) / pooled_variance
    midpoint = (allowed_mean + blocked_mean) / 2
    return 1 / (
        1
        + F.exp(
            round(slope, 6) * (F.col("score") - round(midpoint, 9))
            + math.log(allowed_count / blocked_count)
        )
    )
