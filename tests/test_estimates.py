"""Test approximate aggregates, sampling and fuzzy matching against exact results computed row by row."""

import math
from collections import defaultdict
from string import ascii_lowercase, ascii_uppercase

import pytest

from spendlens.plans.audit.double_bookings import find_double_booked_pairs
from spendlens.plans.audit.unmatched import suggest_plan_matches
from spendlens.plans.estimates.click_prices import PERCENTILES, approx_cpc_quantiles
from spendlens.plans.estimates.sites import (
    approx_active_placements,
    estimate_distinct_placements,
)
from spendlens.plans.finance.payables import invoice_audit_sample
from spendlens.sources.tables import read_table
from tests.comparison import (
    assert_matches_reference_sql,
    assert_records,
    run_reference_sql,
)
from tests.edits import edit_distance
from tests.inputs import read_input_rows


def test_placement_estimates_are_within_tolerance_and_sketches_are_mergeable(
    spark, data_dir, output_dir
):
    placements_by_group = defaultdict(list)
    placements_by_year = defaultdict(set)
    for row in run_reference_sql("served_rows", data_dir):
        site, year, week, code = (
            row[name] for name in ("site", "week_year", "week", "code")
        )
        if None not in (site, week, code) and (row["impressions"] or 0) > 0:
            placements_by_year[year].add((row["advertiser_id"], code))
            placements_by_group["site_week", site, year, week].append(
                (row["advertiser_id"], code)
            )
            placements_by_group["site", site, None, None].append(
                (row["advertiser_id"], code)
            )
            placements_by_group["week", None, year, week].append(
                (row["advertiser_id"], code)
            )
            placements_by_group["all", None, None, None].append(
                (row["advertiser_id"], code)
            )

    estimates = approx_active_placements(spark, data_dir, output_dir).collect()
    assert len(estimates) == len(placements_by_group)
    for *group_key, row_count, estimate in estimates:
        assert row_count == len(placements_by_group[tuple(group_key)])
        assert estimate == pytest.approx(
            len(set(placements_by_group[tuple(group_key)])), rel=0.05, abs=1
        )

    sketches_df = spark.read.parquet(
        str(output_dir / "approx_active_placements/sketches")
    )
    yearly_estimates = {
        row.week_year: row.placements
        for row in estimate_distinct_placements(
            sketches_df, {"year": ["week_year"]}
        ).collect()
    }
    assert yearly_estimates == pytest.approx(
        {year: len(codes) for year, codes in placements_by_year.items()}, rel=0.05
    )


def test_cpc_percentiles_are_within_one_percent_rank_error(spark, data_dir):
    cpcs_by_group = defaultdict(list)
    for row in run_reference_sql("single_tactic_rows", data_dir):
        if (row["clicks"] or 0) > 0 and (row["cost"] or 0) > 0:
            cpcs_by_group[
                row["engine"], row["tactic"], row["report_date"].replace(day=1)
            ].append(row["cost"] / row["clicks"])

    result = approx_cpc_quantiles(spark, data_dir).collect()
    assert len(result) == len(cpcs_by_group)
    for engine, tactic, month, count, *estimates in result:
        sorted_cpcs = sorted(cpcs_by_group[engine, tactic, month])
        assert count == len(sorted_cpcs) and estimates == sorted(estimates)
        for percentile, estimate in zip(PERCENTILES, estimates, strict=True):
            min_rank = math.floor((percentile - 1) * count / 100)
            max_rank = math.ceil((percentile + 1) * count / 100)
            assert (
                sorted_cpcs[max(min_rank, 1) - 1]
                <= estimate
                <= sorted_cpcs[max_rank - 1]
            )


def test_invoice_sample_is_proportional_to_spend_and_deterministic(
    spark, sample_dir, configure
):
    charges = {
        (row["line_id"], row["week_year"], row["week"]): row["spend"]
        for row in run_reference_sql("line_spend_weekly", sample_dir)
        if (row["spend"] or 0) > 0
    }
    inclusion_probs = {key: min(1, spend / 2000) for key, spend in charges.items()}
    sample = sorted(invoice_audit_sample(spark, sample_dir).collect())

    assert {row[:3] for row in sample} >= {
        key for key, prob in inclusion_probs.items() if prob == 1
    }
    for row in sample:
        key = row[:3]
        assert (row.spend, row.probability, row.weight) == pytest.approx(
            (charges[key], inclusion_probs[key], 1 / inclusion_probs[key])
        )
    sample_size_stddev = math.sqrt(
        sum(prob * (1 - prob) for prob in inclusion_probs.values())
    )
    assert len(sample) == pytest.approx(
        sum(inclusion_probs.values()), abs=4 * sample_size_stddev
    )
    assert sum(row.spend * row.weight for row in sample) == pytest.approx(
        sum(charges.values()), abs=8000 * sample_size_stddev
    )

    configure(
        {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.shuffle.partitions": 3}
    )
    assert sorted(invoice_audit_sample(spark, sample_dir).collect()) == sample
    assert sorted(invoice_audit_sample(spark, sample_dir, seed=8).collect()) != sample


def test_suggested_matches_equal_brute_force_pairwise_comparison(spark, data_dir):
    def normalize_name(name: str) -> str:
        return name.strip(" ").translate(
            str.maketrans(ascii_uppercase, ascii_lowercase)
        )

    plan_lines = read_input_rows(data_dir, "plan_lines")
    feed_rows = read_input_rows(data_dir, "ad_server_daily")
    expected = []
    for advertiser_id, placement in {
        (row["advertiser_id"], row["placement"]) for row in feed_rows
    }:
        lines = [
            line
            for line in plan_lines
            if line["advertiser_id"] == advertiser_id and line["line_name"] is not None
        ]
        if placement is None or any(
            line["line_name"][:6] == placement[:6] for line in lines
        ):
            continue
        scored_lines = [
            line
            | {
                "distance": edit_distance(
                    normalize_name(placement), normalize_name(line["line_name"])
                )
            }
            for line in lines
        ]
        if candidates := [line for line in scored_lines if line["distance"] <= 2]:
            best_match = min(
                candidates, key=lambda line: (line["distance"], line["line_id"])
            )
            expected.append(
                best_match | {"placement": placement, "candidates": len(candidates)}
            )
    assert_records(suggest_plan_matches(spark, data_dir), expected)


def test_tiling_does_not_change_double_booked_pairs(spark, awkward_dir):
    pairs_df = find_double_booked_pairs(
        read_table(spark, awkward_dir, "plan_lines"), lines_per_tile=2
    )
    assert_matches_reference_sql(pairs_df, "double_booked_codes", awkward_dir)
