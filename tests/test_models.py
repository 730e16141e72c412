"""Model tests: holdout accuracy, absence of data leakage, and recovery of known effects from synthetic data."""

import datetime
import math
from itertools import accumulate, product
from random import Random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from spendlens.operators.delivery import feed_rows, prepare_verification_rows
from spendlens.plans.models import billable, click_rates, spend_forecast
from spendlens.plans.models.exchange_traffic import exchange_traffic_scores
from spendlens.plans.models.search_lift import market_search_lift, media_search_lift
from spendlens.plans.models.shapes import cluster_delivery_shapes
from spendlens.plans.models.suspect_traffic import suspect_traffic_scores
from spendlens.plans.models.tactics import (
    classify_campaign_tactic,
    with_predicted_tactic,
)
from spendlens.sources.tables import DELIVERY_FEEDS, SPEND_INPUTS, read_tables
from tests.comparison import (
    assert_matches_reference_sql,
    assert_rows,
    run_reference_sql,
)
from tests.inputs import day, records, read_input_rows, write_tables


def evaluation(spark, output_dir, job_name: str):
    return spark.read.parquet(str(output_dir / job_name / "evaluation")).first()


def assert_all(df, condition: str) -> None:
    assert df.filter(f"({condition}) IS NOT TRUE").collect() == []


def test_forecasts_cover_every_supplier_and_week(spark, data_dir):
    result = spend_forecast.forecast_supplier_spend(spark, data_dir)
    assert_matches_reference_sql(
        result.drop("forecast_spend"), "weeks_to_forecast", data_dir
    )
    assert_all(result, "forecast_spend BETWEEN 0 AND 1e12")


def test_billable_estimates_cover_every_served_day_after_cutoff(spark, data_dir):
    result = billable.estimate_billable_impressions(spark, data_dir)
    assert_matches_reference_sql(
        result.drop("estimated_billable"), "days_to_estimate", data_dir
    )
    assert_all(result, "estimated_billable BETWEEN 0 AND 2 * impressions")


def test_click_rates_cover_every_new_placement(spark, data_dir):
    result = click_rates.predict_placement_click_rate(spark, data_dir)
    assert_matches_reference_sql(
        result.drop("predicted_rate"), "new_placements", data_dir
    )
    assert_all(result, "predicted_rate BETWEEN 0 AND 1")


def test_tactic_predictions_cover_every_campaign(spark, data_dir):
    result = classify_campaign_tactic(spark, data_dir)
    assert_matches_reference_sql(
        result.drop("predicted_tactic", "confidence"), "labelled_campaigns", data_dir
    )
    assert_all(result, "predicted_tactic IS NOT NULL AND confidence BETWEEN 0 AND 1")


def test_shape_clusters_cover_every_long_flight(spark, data_dir):
    result = cluster_delivery_shapes(spark, data_dir)
    assert_matches_reference_sql(
        result.drop("cluster_no", "centre"), "delivery_shapes", data_dir
    )


@pytest.mark.parametrize(
    "job",
    [
        spend_forecast.forecast_supplier_spend,
        billable.estimate_billable_impressions,
        click_rates.predict_placement_click_rate,
    ],
)
def test_model_outperforms_baseline_on_holdout_data(
    spark, large_sample_dir, output_dir, job
):
    job(spark, large_sample_dir, output_dir)
    metrics = evaluation(spark, output_dir, job.__name__)
    assert metrics.model_error <= 0.6 * metrics.baseline_error


def test_forecasts_ignore_post_cutoff_and_undated_rows(spark, awkward_dir):
    plan, ad_server, verification = read_tables(spark, awkward_dir, *SPEND_INPUTS)

    def run_backtest(row_filter):
        feeds = ad_server.filter(row_filter), prepare_verification_rows(
            verification
        ).filter(row_filter)
        return spend_forecast.backtest(plan, *feeds, spend_forecast.CUTOFF, 4).drop(
            "actual_spend"
        )

    assert_rows(
        run_backtest(F.col("report_date") <= F.lit(spend_forecast.CUTOFF)),
        run_backtest(F.lit(True)).collect(),
    )


def test_billable_estimates_ignore_post_cutoff_verification(spark, awkward_dir):
    feed_df = feed_rows(*read_tables(spark, awkward_dir, *DELIVERY_FEEDS))

    def estimate(row_filter):
        daily_df = billable.code_days(feed_df.filter(row_filter))
        return billable.with_estimated_billable(
            daily_df, billable.TRAINING_CUTOFF
        ).drop("billable_impressions")

    assert_rows(
        estimate(f"feed = 'ad_server' OR report_date <= '{billable.TRAINING_CUTOFF}'"),
        estimate("true").collect(),
    )


def test_click_rates_ignore_post_cutoff_counts_and_saved_model_scores_unseen_names(
    spark, sample_dir, tmp_path, output_dir
):
    def perturb_holdout_counts(row: dict) -> dict:
        is_valid = (
            row["impressions"]
            and row["clicks"] is not None
            and 0 <= row["clicks"] <= row["impressions"]
        )
        is_after_cutoff = row["report_date"] and row["report_date"] > click_rates.CUTOFF
        return (
            row | {"impressions": 10, "clicks": 9}
            if is_valid and is_after_cutoff
            else row
        )

    feed = read_input_rows(sample_dir, "ad_server_daily")
    perturbed_dir = write_tables(
        tmp_path, ad_server_daily=[perturb_holdout_counts(row) for row in feed]
    )
    original_df = click_rates.predict_placement_click_rate(
        spark, sample_dir, output_dir
    ).drop("impressions", "clicks")
    perturbed_df = click_rates.predict_placement_click_rate(spark, perturbed_dir).drop(
        "impressions", "clicks"
    )
    assert_rows(perturbed_df, original_df.collect())

    model = PipelineModel.load(str(output_dir / "predict_placement_click_rate/model"))
    unseen_df = spark.createDataFrame(
        [(404, "malformed", None)],
        "advertiser_id bigint, placement string, site string",
    )
    assert (
        0
        < click_rates.with_predicted_rate(model, unseen_df).first().predicted_rate
        < 0.05
    )


def test_tactic_classifier_meets_accuracy_threshold_and_suggests_missing_labels(
    spark, large_sample_dir, output_dir
):
    result = classify_campaign_tactic(spark, large_sample_dir, output_dir)
    assert (
        evaluation(spark, output_dir, "classify_campaign_tactic").held_out_accuracy
        >= 0.8
    )
    suggestions = spark.read.parquet(
        str(output_dir / "classify_campaign_tactic/suggestions")
    )
    assert suggestions.count() == result.filter("mapped_tactic IS NULL").count() > 0


def test_tactic_prediction_does_not_leak_own_label(spark):
    def predict(*campaigns):
        df = spark.createDataFrame(
            campaigns, "advertiser_id bigint, campaign string, mapped_tactic string"
        )
        return {
            row.campaign: row.predicted_tactic
            for row in with_predicted_tactic(df).collect()
        }

    training_rows = [
        (1, "near me north", "Stores"),
        (2, "Near Me south", "Stores"),
        (1, "own name", "Brand"),
    ]
    assert (
        predict(*training_rows, (1, "near_me_kayaks", "Kayaks"))["near_me_kayaks"]
        == "Stores"
    )
    assert predict((1, "alone", "Brand"), (1, "123", None)) == {
        "alone": None,
        "123": "Brand",
    }


def test_shape_clusters_have_correct_centroids_and_low_inertia(spark, large_sample_dir):
    rows = cluster_delivery_shapes(spark, large_sample_dir).collect()
    shares = np.array([row.shares for row in rows])
    labels = np.array([row.cluster_no for row in rows])
    centroids = np.array([shares[labels == label].mean(axis=0) for label in range(4)])
    distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)

    assert np.allclose([row.centre for row in rows], centroids[labels])
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert ((shares - centroids[labels]) ** 2).sum() <= 0.5 * (
        (shares - shares.mean(axis=0)) ** 2
    ).sum()


def test_lift_recovers_known_carry_over_and_saturation(spark, tmp_path):
    rng = Random(7)
    spend = [rng.choice([0, 0, 100, 400, 900]) for _ in range(30)]
    adstock = [
        sum(
            spend[past_week] * 0.5 ** (week - past_week)
            for past_week in range(week + 1)
        )
        for week in range(30)
    ]
    half_saturation = sum(adstock) / 30
    dates = [day("2017-01-01") + datetime.timedelta(weeks=week) for week in range(30)]
    data_dir = write_tables(
        tmp_path,
        plan_lines=[{"line_name": "AAAAA1", "cost_method": "CPM", "rate": 1000}],
        ad_server_daily=[
            {"placement": "AAAAA1", "report_date": date, "impressions": count}
            for date, count in zip(dates, spend)
        ],
        campaign_tactics=[
            {"campaign": "own name", "tactic": tactic}
            for tactic in ("Brand", "brand ", None)
        ],
        search_a_daily=[
            {"campaign": campaign, "report_date": date, "clicks": clicks}
            for date, level in zip([*dates, None], [*adstock, 0])
            for campaign, clicks in [
                ("own name", round(2000 + 3000 * level / (level + half_saturation))),
                (None, rng.randrange(9999)),
            ]
        ],
    )
    (fit,) = media_search_lift(spark, data_dir).collect()
    assert (fit.carry_over, fit.week_count) == (0.5, 30)
    actual = (
        fit.half_saturation_spend,
        fit.base_daily_clicks,
        fit.saturated_daily_lift,
        fit.lift_clicks,
        fit.r_squared,
    )
    assert actual == pytest.approx(
        (half_saturation, 2000, 3000, fit.brand_clicks - 30 * 2000, 1), rel=0.01
    )


def test_every_advertiser_gets_valid_lift_or_skip_status_on_dirty_data(spark, data_dir):
    fits = media_search_lift(spark, data_dir)
    advertisers_with_spend = {
        row["advertiser_id"] for row in run_reference_sql("spend_combined", data_dir)
    }
    assert advertisers_with_spend <= {row.advertiser_id for row in fits.collect()}
    assert_all(
        fits,
        "IF(status IN ('fitted', 'no_evidence', 'negative'), lift_share BETWEEN 0 AND 1, lift_clicks IS NULL)",
    )


def test_market_lift_controls_for_seasonality_and_recovers_long_carry_over(
    spark, tmp_path
):
    rng, media, search, true_lifts = Random(9), [], [], dict.fromkeys((1, 2), 0)
    weeks = [day("2015-03-01") + datetime.timedelta(weeks=week) for week in range(156)]
    for (advertiser, effect), market in product(
        {1: 0, 2: 0.6}.items(), ("north", "south", "west")
    ):
        demand = [
            1000 * (1 + 0.2 * math.sin(week / 8.3) + 0.4 * (start.month == 12))
            for week, start in enumerate(weeks)
        ]
        spend = [
            (level / 100) ** 3
            * (week // 13 % 3 == len(market) % 3 or rng.random() < 0.2)
            for week, level in enumerate(demand)
        ]
        adstock = list(accumulate(spend, lambda acc, x: 0.9 * acc + x))
        for start, level, week_spend, week_adstock in zip(
            weeks, demand, spend, adstock
        ):
            key = {"advertiser_id": advertiser, "market": market, "week_start": start}
            lift = level * effect * week_adstock / (week_adstock + np.mean(adstock))
            true_lifts[advertiser] += lift
            media += [key | {"spend": week_spend, "market": f" {market.upper()}"}] * 2
            brand, generic = (
                round(clicks * rng.gauss(1, 0.02))
                for clicks in (level + lift, 3 * level)
            )
            search.append(key | {"brand_clicks": brand, "generic_clicks": generic})
    search += [row | {"advertiser_id": 3} for row in search[:5]] + [
        row | {"advertiser_id": 4} for row in search[:50]
    ]

    data_dir = write_tables(
        tmp_path, market_media_weekly=media, market_search_weekly=search
    )
    no_lift, with_lift, few_weeks, no_spend = (
        market_search_lift(spark, data_dir).orderBy("advertiser_id").collect()
    )
    assert no_lift.lift_share == pytest.approx(0, abs=0.01)
    assert (with_lift.carry_over, with_lift.lift_clicks) == (
        0.9,
        pytest.approx(true_lifts[2], rel=0.15),
    )
    assert (few_weeks.status, no_spend.status) == ("too_few_weeks", "no_variation")


def test_forecast_uses_older_delivery_history(spark, tmp_path):
    def run_forecast(early_impressions: int) -> float:
        line = {
            "line_name": "A",
            "cost_method": "CPM",
            "rate": 1,
            "flight_start": "20171001",
            "flight_end": "20171231",
        }
        served = records(
            "placement report_date impressions",
            ("A", day("2017-10-20"), early_impressions),
            ("A", day("2017-12-01"), 9000),
        )
        data_dir = write_tables(
            tmp_path / str(early_impressions), plan_lines=[line], ad_server_daily=served
        )
        return (
            spend_forecast.forecast_supplier_spend(spark, data_dir, weeks=1)
            .first()
            .forecast_spend
        )

    assert 0 < run_forecast(0) < run_forecast(10**6)


def test_injected_invalid_traffic_is_withheld_but_low_volume_site_is_not(
    spark, tmp_path
):
    rng = Random(8)
    sites = {
        f"honest {n}": (
            100_000,
            *(
                rng.randint(*bounds)
                for bounds in [(150, 300), (40_000, 50_000), (60_000, 75_000)]
            ),
        )
        for n in range(40)
    }
    sites |= {
        "click farm": (100_000, 9000, 45_000, 70_000),
        "auto play": (100_000, 200, 99_000, 70_000),
        "hidden frame": (100_000, 200, 45_000, 4000),
        "tiny": (20, 0, 15, 9),
        None: (100_000, None, None, None),
    }
    base_row = {"placement": "AAAAA1"}
    dated_row = base_row | {"report_date": day("2017-10-01")}
    data_dir = write_tables(
        tmp_path,
        ad_server_daily=[
            dated_row
            | {
                "site": site,
                "impressions": impressions,
                "clicks": clicks,
                "video_completions": completions,
            }
            for site, (impressions, clicks, completions, _) in sites.items()
        ],
        verification_daily=[
            base_row
            | {
                "date_text": "10/1/17",
                "media_property": site,
                "billable_impressions": counts[-1],
            }
            for site, counts in sites.items()
        ],
    )
    scores = suspect_traffic_scores(spark, data_dir)
    assert scores.count() == len(sites)
    assert_rows(
        scores.filter("withhold").select("site", "reason", "site_withheld_share"),
        [
            ("click farm", "high_click_rate", 1),
            ("auto play", "high_completion_rate", 1),
            ("hidden frame", "low_billable_share", 1),
        ],
    )


def test_click_farm_in_small_peer_group_is_withheld_and_site_without_peers_is_unscored(
    spark, tmp_path
):
    def score_sites(subdir: str, *clicks: int | None):
        base_row = {
            "placement": "AAAAA1",
            "report_date": day("2017-10-01"),
            "impressions": 900,
        }
        rows = [base_row | {"site": str(count), "clicks": count} for count in clicks]
        return suspect_traffic_scores(
            spark, write_tables(tmp_path / subdir, ad_server_daily=rows)
        )

    assert_rows(
        score_sites("seven", 1, 2, 3, 4, 5, 6, 810).filter("withhold").select("site"),
        [("810",)],
    )
    unscored = [(None, None, "no_peers"), (None, None, "no_rates")]
    assert_rows(
        score_sites("lone", 810, None).select("score", "withhold", "reason"), unscored
    )


def test_traffic_scores_are_finite_or_null_with_reason_on_dirty_data(spark, data_dir):
    scores = suspect_traffic_scores(spark, data_dir)
    assert_all(
        scores,
        "IF(score IS NULL, reason = 'no_rates', score BETWEEN 0 AND 1e6 AND site_withheld_share BETWEEN 0 AND 1)",
    )


def test_exchange_traffic_model_meets_precision_and_recall_on_holdout_audits(
    spark, large_sample_dir, output_dir
):
    assert_all(
        exchange_traffic_scores(spark, large_sample_dir, output_dir),
        "p_invalid BETWEEN 0 AND 1",
    )
    metrics = evaluation(spark, output_dir, "exchange_traffic_scores")
    assert metrics.precision >= 0.85 and metrics.recall >= 0.6
