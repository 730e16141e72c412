"""Score document quality with weak supervision, using only built-in Spark functions.

Heuristic labelling rules vote for or against a document, or abstain. No ground-truth labels are needed:
expectation-maximisation (EM) estimates each rule's accuracy from how the rules agree (Dawid and Skene, 1979).
A document is kept if its posterior probability of being good is high enough, even if some rules voted against it.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.corpus import let, stored, text_or_empty

AGAINST, ABSTAIN, FOR = VOTES = (-1, 0, 1)

# Common function words in English, German, French and Spanish.
STOP_WORDS = (
    *"the be to of and that have with a in is it for on as was are by this".split(),
    *"der die das und zu den von mit ist nicht ein eine auf für sich".split(),
    *"le la les de des du et en un une que qui dans pour par sur".split(),
    *"el los las y del se por con una para es no al".split(),
)

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_SYMBOL_PATTERN = r"[#*$%&|<>]"

# The prior assumes that non-abstaining votes are usually correct. Its pseudocount is measured in documents.
_PRIOR_PSEUDOCOUNT = 10
_PRIOR_GOOD_RATE = 0.8
_PRIOR_VOTE_PROBS = {True: (0.02, 0.18, 0.8), False: (0.5, 0.2, 0.3)}
_MAX_EM_ITERATIONS = 200


@dataclass(frozen=True)
class LabellingRule:
    """A rule defined by two SQL predicates over :func:`compute_text_metrics` columns. It abstains if neither holds."""

    against: str
    in_favour: str = "false"

    def vote(self) -> Column:
        """Return a column that evaluates to :data:`AGAINST`, :data:`FOR` or :data:`ABSTAIN`."""
        return (
            F.when(F.expr(self.against), AGAINST)
            .when(F.expr(self.in_favour), FOR)
            .otherwise(ABSTAIN)
        )


RULES = {
    "symbols": LabellingRule("n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    "letters": LabellingRule(
        "n_non_letters > 0.5 * n_words", "n_non_letters < 0.35 * n_words"
    ),
    "stop_words": LabellingRule(
        "n_words >= 30 AND n_stop_words < 3", "n_stop_words >= 6"
    ),
    "word_length": LabellingRule("word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    "capitals": LabellingRule(
        "n_capitals > 0.3 * word_chars", "n_capitals < 0.1 * word_chars"
    ),
    "repeated_lines": LabellingRule("n_dup_lines > 0.3 * n_lines"),
    "repeated_words": LabellingRule(
        "n_repeat_words > 0.4 * n_words", "n_repeat_words < 0.25 * n_words"
    ),
}


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and each rule's class-conditional probabilities of the three :data:`VOTES`."""

    good_share: float
    chances: Mapping[bool, Sequence[Sequence[float]]]

    def accuracy(self, rule_index: int) -> float:
        """Return the probability that the given rule is correct when it does not abstain."""
        good_probs = self.chances[True][rule_index]
        bad_probs = self.chances[False][rule_index]
        p_correct = (
            self.good_share * good_probs[FOR + 1]
            + (1 - self.good_share) * bad_probs[AGAINST + 1]
        )
        p_incorrect = (
            self.good_share * good_probs[AGAINST + 1]
            + (1 - self.good_share) * bad_probs[FOR + 1]
        )
        return p_correct / (p_correct + p_incorrect)

    def weights(self) -> tuple[float, list[list[float]]]:
        """Return the prior log odds of a good document and the log-likelihood ratio for each rule and vote."""
        probs_by_rule = zip(self.chances[True], self.chances[False])
        log_ratios = [
            [math.log(p_good / p_bad) for p_good, p_bad in zip(*rule_probs)]
            for rule_probs in probs_by_rule
        ]
        return math.log(self.good_share / (1 - self.good_share)), log_ratios

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        prior_log_odds, log_ratios = self.weights()
        log_odds = sum(
            (F.get(F.lit(ratios), votes[i] + 1) for i, ratios in enumerate(log_ratios)),
            F.lit(prior_log_odds),
        )
        return 1 / (1 + F.exp(-log_odds))


def compute_text_metrics(
    docs_df: DataFrame, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Return each row's ``doc_id`` with counts over its full text. All counts are 0 for null or empty text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_lines``
    counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a repeated trigram. ``n_stop_words`` counts
    distinct stop words, matched case-sensitively.
    """
    text, words = text_or_empty(), F.col("words")
    patterns = {
        "n_symbols": _SYMBOL_PATTERN,
        "n_capitals": r"\p{Lu}",
        "n_non_letters": rf"[^a-z{_WHITESPACE_CHARS}\p{{L}}\p{{M}}]",
    }
    tokenized_df = docs_df.select(
        "doc_id",
        F.array_remove(
            F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), ""
        ).alias("words"),
        F.filter(
            F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
        ).alias("lines"),
        *(
            F.regexp_count(text, F.lit(pattern)).alias(name)
            for name, pattern in patterns.items()
        ),
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_stop_words": F.size(
            F.array_intersect(words, F.lit(list(stop_words)).cast("array<string>"))
        ),
        "n_repeat_words": _count_repeated_trigram_words(words, F.col("runs")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        **{name: F.col(name) for name in patterns},
    }
    trigrams_df = tokenized_df.withColumn("runs", _sort_trigram_hashes(words))
    return trigrams_df.select(
        "doc_id", *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def fit_label_model(votes_df: DataFrame, num_rules: int) -> LabelModel:
    """Fit a label model to the ``votes`` column, which holds one array per document.

    EM only needs the document count for each vote pattern. These counts are safe to collect to the
    driver because there are at most ``3 ** num_rules`` patterns, regardless of corpus size.
    """
    pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
    model = LabelModel(
        _PRIOR_GOOD_RATE,
        {is_good: [probs] * num_rules for is_good, probs in _PRIOR_VOTE_PROBS.items()},
    )
    for _ in range(_MAX_EM_ITERATIONS):
        previous_model = model
        model = _run_em_step(model, pattern_counts)
        if abs(model.good_share - previous_model.good_share) < 1e-9:
            break
    return model


def score_quality(
    docs_df: DataFrame,
    rules: Mapping[str, LabellingRule] = RULES,
    least_probability: float = 0.5,
    least_words: int = 50,
    most_repeated_percent: int = 50,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the :func:`compute_text_metrics` columns with per-rule ``votes``, a ``quality`` score and a ``kept`` flag.

    ``quality`` is the probability that the document is good. Documents that are too short or too repetitive,
    including null and empty ones, are flagged ``base_failed`` and never kept. Texts are never truncated,
    and duplicate rows are each counted.
    """
    if not 1 <= len(rules) <= 12:
        raise ValueError(
            "Give between 1 and 12 rules, so that their patterns of votes stay few."
        )
    metrics_df = stored(compute_text_metrics(docs_df, stop_words))
    votes_df = metrics_df.withColumn(
        "votes", F.array(*(rule.vote() for rule in rules.values()))
    )
    quality = fit_label_model(votes_df, len(rules)).probability(F.col("votes"))
    word_count = F.col("n_words")
    base_failed = (word_count < least_words) | (
        100 * F.col("n_repeat_words") > most_repeated_percent * word_count
    )
    return votes_df.select(
        *metrics_df.columns,
        base_failed.alias("base_failed"),
        (~base_failed & (quality >= least_probability)).alias("kept"),
        quality.alias("quality"),
        F.struct(
            *(F.col("votes")[i].alias(name) for i, name in enumerate(rules))
        ).alias("votes"),
    )


def _get_trigram_at(words: Column, index: Column) -> list[Column]:
    return [F.get(words, index), F.get(words, index + 1), F.get(words, index + 2)]


def _sort_trigram_hashes(words: Column) -> Column:
    """Pack each trigram's hash (high 32 bits) and index (low 32 bits) into a long, and sort to group equal hashes."""
    hash_multiplier = F.lit(1 << 32)
    return F.sort_array(
        F.transform(
            words,
            lambda _, index: F.hash(*_get_trigram_at(words, index)) * hash_multiplier
            + index,
        )
    )


def _count_repeated_trigram_words(words: Column, trigram_hashes: Column) -> Column:
    """Count words covered by a repeated trigram. Only the few trigrams that share a hash are compared as strings."""

    def filter_adjacent_duplicates(
        items: Column, key: Callable[[Column], Column]
    ) -> Column:
        return F.filter(
            items,
            lambda item, i: key(item).isin(
                key(F.get(items, i - 1)), key(F.get(items, i + 1))
            ),
        )

    def unpack_trigram(packed: Column) -> Column:
        index = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *_get_trigram_at(words, index)).alias("text"),
            index.alias("place"),
        )

    candidates = F.sort_array(
        F.transform(
            filter_adjacent_duplicates(
                trigram_hashes, lambda packed: F.shiftright(packed, 32)
            ),
            unpack_trigram,
        )
    )
    repeated = let(
        candidates,
        lambda trigrams: filter_adjacent_duplicates(
            trigrams, lambda trigram: trigram.text
        ),
    )
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(
                    repeated,
                    lambda trigram: F.sequence(trigram.place, trigram.place + 2),
                )
            )
        )
    )


def _run_em_step(
    model: LabelModel, pattern_counts: Sequence[tuple[list[int], int]]
) -> LabelModel:
    """Compute each vote pattern's expected good and bad counts under ``model``, then re-estimate the parameters."""
    prior_log_odds, log_ratios = model.weights()
    vote_counts = {
        is_good: [[_PRIOR_PSEUDOCOUNT * prob for prob in probs] for _ in log_ratios]
        for is_good, probs in _PRIOR_VOTE_PROBS.items()
    }
    good_count = _PRIOR_PSEUDOCOUNT * _PRIOR_GOOD_RATE
    total_count = _PRIOR_PSEUDOCOUNT
    for votes, count in pattern_counts:
        expected_good = count / (
            1
            + math.exp(
                -prior_log_odds
                - sum(ratios[vote + 1] for ratios, vote in zip(log_ratios, votes))
            )
        )
        good_count = good_count + expected_good
        total_count = total_count + count
        for rule_index, vote in enumerate(votes):
            vote_counts[True][rule_index][vote + 1] += expected_good
            vote_counts[False][rule_index][vote + 1] += count - expected_good
    vote_probs = {
        is_good: [[n / sum(counts) for n in counts] for counts in counts_by_rule]
        for is_good, counts_by_rule in vote_counts.items()
    }
    return LabelModel(good_count / total_count, vote_probs)
