"""Test URL rules on hand-computed cases and the Markov models against a recursive reference. All URLs are synthetic."""

import math
from collections import Counter
from random import Random
from statistics import NormalDist, fmean, pvariance

import pytest
import xxhash

from spendlens.llm.queries import URL_RULES, url_filters
from spendlens.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    compute_log_likelihood_ratios,
)
from tests.llm.corpora import sort_rows, read_table_tuples, table


def pages(spark, rows):
    return table(
        spark,
        "page_id bigint, url string, host string, rule string",
        [(*row, "a", "b") for row in rows],
    )


def reference_ngram_probability(counts: Counter, ngram: str) -> float:
    lower_order_prob = (
        reference_ngram_probability(counts, ngram[1:]) if len(ngram) > 1 else 1 / 70
    )
    next_char_counts = Counter(
        other[-1] for other in counts.elements() if other[:-1].endswith(ngram[:-1])
    )
    num_distinct = len(next_char_counts)
    return (
        (next_char_counts[ngram[-1]] + num_distinct * lower_order_prob)
        / (next_char_counts.total() + num_distinct)
        if num_distinct
        else lower_order_prob
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://Example.ORG/en/15?x=/es/": (
            "example.org",
            "/en/15",
            "example.org/en/1",
            BLOCK,
        ),
        "http://a.b.example.org/es/#top": (
            "a.b.example.org",
            "/es/",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://counterexample.org/es/1": (
            "counterexample.org",
            "/es/1",
            "org/",
            ALLOW,
        ),
        "x://org/://com/de/": ("org", "/://com/de/", "org/", ALLOW),
        "://É.example.com/fr/é\n😀": ("É.example.com", "/fr/é\n😀", "com/fr/", ALLOW),
        "http://example.com/de/"
        + "x" * 100_000: ("example.com", "/de/" + "x" * 100_000, "com/de/", BLOCK),
        "example.org/en/2": ("", "", None, BLOCK),
        "": ("", "", None, BLOCK),
        None: ("", "", None, BLOCK),
    }
    unmatched_cases = {
        "http://example.org?/": ("example.org", ""),
        "http://example.org:80/": ("example.org:80", "/"),
    }
    rows = [*enumerate([*cases, *unmatched_cases]), (None, ""), (None, "")]
    classified = classify_urls(pages(spark, rows), URL_RULES).collect()
    expected = [
        (page_id, *(cases.get(url) or (*unmatched_cases[url], None)))
        for page_id, url in rows
    ]
    assert sort_rows(
        row[:4] if row.host and not row.rule else row[:5] for row in classified
    ) == sort_rows(expected)
    assert {row.verdict for row in classified} == {ALLOW, BLOCK}


def test_log_likelihood_ratios_match_reference_witten_bell_smoothing(spark):
    rng = Random(21)
    class_counts = [
        Counter("".join(rng.choices(alphabet, k=3)) for _ in range(60))
        for alphabet in ("abcd", "cdef")
    ]

    ngrams = class_counts[0] | class_counts[1]
    counts_df = spark.createDataFrame(
        [(ngram, class_counts[0][ngram], class_counts[1][ngram]) for ngram in ngrams],
        "gram string, allow long, block long",
    )
    expected = {
        ngram: math.log(
            reference_ngram_probability(class_counts[0], ngram)
            / reference_ngram_probability(class_counts[1], ngram)
        )
        for ngram in ngrams
    }
    assert dict(
        compute_log_likelihood_ratios(counts_df, order=2).collect()
    ) == pytest.approx(expected)


def test_scores_calibration_and_verdicts_match_reference_and_ties_are_blocked(spark):
    def extract_trigrams(url: str) -> list[str]:
        return [f"\x02\x02{url}\x03"[i : i + 3] for i in range(len(url) + 1)]

    rng = Random(23)
    alphabets = {"a.example": "abcde", "b.example": "bcdef", "c.example": "abcdef"}
    urls = sorted(
        {
            f"{host}/{''.join(rng.choices(alphabets[host], k=9))}"
            for host in [*alphabets] * 30
        }
    )
    held_out = {
        url
        for url in urls
        if int.from_bytes(xxhash.xxh64_digest(url.encode(), 42), signed=True) % 5 == 0
    }
    urls_by_class = [{url for url in urls if url.startswith(host)} for host in "ab"]
    allow_counts, block_counts = (
        Counter(
            ngram for url in class_urls - held_out for ngram in extract_trigrams(url)
        )
        for class_urls in urls_by_class
    )
    scores = {
        url: fmean(
            math.log(
                reference_ngram_probability(allow_counts, ngram)
                / reference_ngram_probability(block_counts, ngram)
            )
            for ngram in extract_trigrams(url)
        )
        for url in urls
    }
    held_out_scores = [
        [scores[url] for url in class_urls & held_out] for class_urls in urls_by_class
    ]
    pooled_stddev = math.sqrt(
        fmean(map(pvariance, held_out_scores), list(map(len, urls_by_class)))
    )

    rules = [UrlRule(ALLOW, "a.example"), UrlRule(BLOCK, "b.example")]
    pages_df = pages(spark, enumerate(f"https://{url}" for url in urls))
    classified = (
        classify_urls(pages_df, rules, order=2).filter("rule IS NULL").collect()
    )
    for row in classified:
        score = scores[urls[row.page_id]]
        weighted_likelihoods = [
            len(class_urls) * NormalDist(fmean(class_scores), pooled_stddev).pdf(score)
            for class_urls, class_scores in zip(urls_by_class, held_out_scores)
        ]
        assert (row.score, row.p_block) == pytest.approx(
            (score, weighted_likelihoods[1] / sum(weighted_likelihoods)), abs=1e-4
        )
        assert row.verdict == (
            BLOCK if weighted_likelihoods[1] >= weighted_likelihoods[0] else ALLOW
        )
    min_p_block = min(row.p_block for row in classified)
    assert (
        classify_urls(pages_df, rules, order=2, block_from=min_p_block)
        .filter("rule IS NULL AND verdict = 'allow'")
        .isEmpty()
    )


def test_unmatched_urls_get_verdict_of_similar_rule_matched_urls(spark):
    rng = Random(22)
    topics = {
        ALLOW: ["history", "physics", "recipes", "poetry"],
        BLOCK: ["jackpot", "xxbonus", "winbig", "freespin"],
    }
    hosts = [
        ("good.example", ALLOW),
        ("bad.example", BLOCK),
        ("other.example", ALLOW),
        ("other.example", BLOCK),
    ] * 150
    urls = [
        f"https://{host}/{'-'.join(rng.choices(topics[label], k=5))}"
        for host, label in hosts
    ]
    rules = [UrlRule(ALLOW, "good.example"), UrlRule(BLOCK, "bad.example")]
    unmatched = (
        classify_urls(pages(spark, enumerate(urls)), rules)
        .filter("rule IS NULL")
        .collect()
    )
    assert len(unmatched) == 300 and all(
        row.verdict == hosts[row.page_id][1] for row in unmatched
    )
    assert all((row.p_block >= 0.5) == (row.verdict == BLOCK) for row in unmatched)


@pytest.mark.parametrize(
    "rules", [[], [UrlRule(BLOCK, "bad.example"), UrlRule(ALLOW, "bad.example")]]
)
def test_unmatched_urls_are_allowed_without_training_examples_for_both_classes(
    spark, rules
):
    classified_df = classify_urls(
        pages(spark, [(1, "http://bad.example/"), (2, "http://bad.example.net/")]),
        rules,
    )
    expected = [(1, BLOCK if rules else ALLOW, None), (2, ALLOW, None)]
    assert (
        sort_rows(classified_df.select("page_id", "verdict", "p_block").collect())
        == expected
    )


def test_models_agree_with_rules_on_sample_pages(spark, large_sample_dir):
    report = url_filters(spark, large_sample_dir).collect()
    assert sort_rows(row[:1] for row in report) == sort_rows(
        read_table_tuples(large_sample_dir, "pages", "page_id")
    )
    agreements = [
        (row.p_block >= 0.5) == (row.verdict == BLOCK) for row in report if row.rule
    ]
    assert sum(agreements) >= 0.95 * len(agreements)
