"""Tests for the spend and search reports, using synthetic inputs small enough to verify by hand."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spendlens.functions.weeks import WEEK_COLUMNS
from spendlens.operators.frames import MissingColumnError
from spendlens.operators.pricing import PRORATED_FLAT_FEE_RULE, PriceList, PricingRule
from spendlens.operators.spend import (
    SUPPLIER_KEY,
    aggregate_spend,
    build_line_ledger,
    build_spend_report,
)
from spendlens.operators.variants import (
    BUDGETED,
    COMBINED,
    DISPLAY,
    PACKAGE,
    VIDEO,
    SpendVariant,
)
from spendlens.plans.audit.resends import resend_overbilling
from spendlens.plans.finance.makegoods import makegood_shortfalls
from spendlens.plans.search.cost_changes import search_cost_bridge
from spendlens.plans.search.reports import search_by_account, search_by_tactic
from spendlens.plans.spend.ledger import price_custom_rules
from spendlens.plans.spend.reports import spend_display, spend_package
from spendlens.sources.tables import SPEND_INPUTS, read_tables
from tests.comparison import assert_rows
from tests.inputs import to_arrow_table, day, moment, records, write_tables

OCTOBER = ("2017-10-01", "2017-10-28")
PLAN = records(
    "line_name placement_number supplier cost_method rate planned_cost flight_start flight_end month_cost",
    ("AAAAA1_display", "AAAAA1", "ALPHA", "CPMV", 10, 5000, *OCTOBER, 400),
    ("AAAAA2_action", "AAAAA2", "ALPHA", "CPA", 0, 1200, *OCTOBER, None),
    ("BBBBB1_sponsor", "BBBBB1", "BETA", "Flat", 0, 900, *OCTOBER, None),
    (
        "BBBBB2_takeover",
        "BBBBB2",
        "BETA",
        "Flat",
        0,
        250,
        "2017-10-02",
        "2017-10-03",
        800,
    ),
    ("CCCCC1_video", "CCCCC1", "GAMMA", "CPCV", 0.05, 700, *OCTOBER, None),
    ("CCCCC2_banner", "CCCCC2", "GAMMA", "CPM", 4, 300, *OCTOBER, None),
    ("DDDDD1_bonus", "DDDDD1", "DELTA", "Free", 0, 0, *OCTOBER, None),
)
SERVED = [
    row | {"package": row["placement"]}
    for row in records(
        "report_date placement impressions clicks video_completions",
        (day("2017-10-01"), "AAAAA1_display", 3000, 30, 0),
        (day("2017-10-02"), "CCCCC1_video", 1000, 5, 600),
        (day("2017-10-03"), "CCCCC2_banner", 5000, 10, 0),
        (day("2017-10-09"), "CCCCC2_banner", 2500, 4, 0),
        (day("2017-10-09"), "BBBBB1_sponsor", 100, 1, 0),
        (day("2017-10-16"), "ZZZZZ9_unplanned", 10, 0, 0),
    )
]
VERIFIED = records(
    "date_text placement billable_impressions",
    ("10/1/2017", "AAAAA1_display", 2000),
    ("10/7/2017", "AAAAA1_display", 500),
    ("10/8/17", "AAAAA1_display", 1000),
    ("10/2/2017", "BBBBB1_sponsor", 10),
    ("10/2/2017", "BBBBB2_takeover", 1),
    ("10/9/2017", "BBBBB2_takeover", 0),
)
UNPRICED = (None, None, None)


def write_spend_inputs(directory, plan=PLAN, served=SERVED, verified=VERIFIED) -> str:
    return write_tables(
        directory, plan_lines=plan, ad_server_daily=served, verification_daily=verified
    )


def weekly_spend(spark, data_dir, variant):
    return build_spend_report(
        *read_tables(spark, data_dir, *SPEND_INPUTS), variant
    ).select("supplier", "week", "spend")


@pytest.mark.parametrize(
    ("variant", "alpha", "gamma"),
    [
        (DISPLAY, UNPRICED, UNPRICED),
        (BUDGETED, (125, 110, 100), UNPRICED),
        (VIDEO, UNPRICED, (50, None, None)),
        (COMBINED, (125, 110, 100), (50, 10, 0)),
    ],
)
def test_report_covers_every_supplier_and_week_including_weeks_with_only_unplanned_delivery(
    spark, tmp_path, variant, alpha, gamma
):
    by_supplier = {
        "ALPHA": alpha,
        "BETA": (550, 0, 0),
        "GAMMA": gamma,
        "DELTA": (0, 0, 0),
    }
    expected = [
        (name, *week)
        for name, amounts in by_supplier.items()
        for week in enumerate(amounts, start=40)
    ]
    assert_rows(weekly_spend(spark, write_spend_inputs(tmp_path), variant), expected)


def test_package_report_uses_iso_weeks_and_writes_totals_and_undated_rows(
    spark, tmp_path, output_dir, caplog
):
    verified = [*VERIFIED, VERIFIED[0] | {"date_text": "Total"}]
    report = spend_package(
        spark,
        write_spend_inputs(tmp_path, [PLAN[0], PLAN[6]], verified=verified),
        output_dir,
    )

    alpha = [
        ("ALPHA", 39, 20, 39),
        ("ALPHA", 40, 15, 40),
        ("ALPHA", 41, None, None),
        ("ALPHA", 42, None, None),
    ]
    delta = [("DELTA", week, 0, None) for week in range(39, 43)]
    assert_rows(
        report.select("supplier", "week", "spend", "matched_week"), alpha + delta
    )
    totals = spark.read.parquet(str(output_dir / "spend_package/totals")).select(
        "level", "supplier", "total_spend"
    )
    by_supplier = [("supplier", "ALPHA", 35), ("supplier", "DELTA", 0)]
    assert_rows(totals, [*by_supplier, ("advertiser", None, 35), ("all", None, 35)])
    assert_rows(
        spark.read.parquet(str(output_dir / "spend_package/undated_rows")).select(
            "date_text"
        ),
        [("Total",)],
    )
    assert "1 feed rows have no readable date" in caplog.text


def test_strict_and_combined_reports_handle_nulls_differently(spark, tmp_path):
    plan = [PLAN[0], PLAN[0] | {"line_name": None, "supplier": None}]
    verified = records(
        "date_text placement billable_impressions",
        ("10/1/17", "AAAAA1", 1000),
        ("10/2/17", "AAAAA1", None),
        ("10/2/17", None, 3000),
        ("someday", "AAAAA1", 5000),
    )
    data_dir = write_spend_inputs(tmp_path, plan, [], verified)
    expected_strict = [
        ("ALPHA", 40, 0),
        (None, 40, 30),
        ("ALPHA", None, 0),
        (None, None, 0),
    ]
    assert_rows(weekly_spend(spark, data_dir, DISPLAY), expected_strict)
    assert_rows(
        weekly_spend(spark, data_dir, COMBINED), [("ALPHA", 40, 10), (None, 40, 0)]
    )


def test_flat_fee_is_divided_by_week_number_difference(spark, tmp_path):
    flights = {
        "new year": ("2017-12-24", "2018-01-07"),
        "reversed": OCTOBER[::-1],
        "open": ("2017-10-01", "TBD"),
    }
    plan = [
        PLAN[2] | {"supplier": name, "flight_start": start, "flight_end": end}
        for name, (start, end) in flights.items()
    ]
    zero_spend_rows = [(name, 41, 0) for name in flights]
    expected = [
        ("new year", 40, 900 / 51),
        ("reversed", 40, 300),
        ("open", 40, None),
        *zero_spend_rows,
    ]
    assert_rows(
        weekly_spend(spark, write_spend_inputs(tmp_path, plan, []), COMBINED), expected
    )


def test_prorated_flat_fee_is_divided_by_weeks_in_flight(spark, tmp_path):
    plan = [
        PLAN[2],
        PLAN[2]
        | {
            "supplier": "new year",
            "flight_start": "2017-12-24",
            "flight_end": "2018-01-07",
        },
    ]
    report = weekly_spend(
        spark,
        write_spend_inputs(tmp_path, plan, []),
        SpendVariant(PriceList({"Flat": PRORATED_FLAT_FEE_RULE})),
    )
    assert_rows(report.filter("week = 40"), [("BETA", 40, 225), ("new year", 40, 300)])


def test_overbilling_equals_cost_of_superseded_row_versions(spark, tmp_path):
    restated_row = VERIFIED[0] | {
        "billable_impressions": 1500,
        "landed_at": moment("2017-11-02"),
    }
    other_site_row = VERIFIED[0] | {"media_property": "another site"}
    data_dir = write_spend_inputs(
        tmp_path, PLAN[:1], [], [*VERIFIED, restated_row, restated_row, other_site_row]
    )
    assert_rows(
        resend_overbilling(spark, data_dir), [(1, "ALPHA", 2017, 40, 75, 40, 35)]
    )


def test_makegood_applies_only_to_underdelivered_completed_flights(spark, tmp_path):
    ended = {"flight_end": "2017-10-08"}
    plan = [
        PLAN[4] | ended,
        PLAN[4] | ended | {"planned_cost": 30},
        PLAN[5] | ended,
        PLAN[5],
    ]
    result = makegood_shortfalls(spark, write_spend_inputs(tmp_path, plan))
    shortfalls = result.select(
        "line_id", "booked_units", "delivered_units", "shortfall_value"
    )
    assert_rows(shortfalls, [(1, 14_000, 600, 670), (3, 75_000, 5000, 280)])


def test_makegood_is_full_cost_without_billable_units_and_rolls_up_package_placements(
    spark, tmp_path
):
    line = PLAN[0] | {"flight_end": "2017-10-08", "planned_cost": 36}
    plan = [
        line | {"line_name": name}
        for name in ("CCCCC1_only served", "PACK01", "NEVER1")
    ]
    data_dir = write_spend_inputs(
        tmp_path, plan, [SERVED[0] | {"package": "PACK01"}, *SERVED[1:]]
    )
    expected = [(1, 0, 36), (2, 3500, 1), (3, 0, 36)]
    assert_rows(
        makegood_shortfalls(spark, data_dir).select(
            "line_id", "delivered_units", "shortfall_value"
        ),
        expected,
    )
    assert_rows(
        makegood_shortfalls(spark, data_dir, least_share=0.9).select("line_id"),
        [(1,), (3,)],
    )


def test_custom_pricing_applies_rules_and_falls_back_to_default(spark, tmp_path):
    result = price_custom_rules(
        spark,
        write_spend_inputs(tmp_path, PLAN[4:]),
        rules={
            "CPCV": PricingRule(
                "least(video_completions * rate, planned_cost / 100)",
                ("video_completions",),
            )
        },
        default=PricingRule("clicks * 2", ("clicks",)),
    )
    assert_rows(
        result.select("week", "rule", "spend"),
        [(40, "CPCV", 7), (40, "default", 20), (41, "default", 8)],
    )
    with pytest.raises(ValueError, match="No feed reports views"):
        PricingRule("views", ("views",))


def test_custom_pricing_supports_rules_without_delivery_metrics(spark, tmp_path):
    result = price_custom_rules(
        spark,
        write_spend_inputs(tmp_path, PLAN[4:5]),
        rules={},
        default=PricingRule("planned_cost"),
    )
    assert_rows(result.select("week", "rule", "spend"), [(40, "default", 700)])


FIXED_CHARGE_VARIANT = SpendVariant(
    PriceList(
        {"Flat": PricingRule("weekly_budget + nullif(clicks, 0)", ("clicks",))},
        PricingRule("rate + clicks", ("clicks",)),
    )
)


@pytest.mark.parametrize("variant", [VIDEO, PACKAGE, FIXED_CHARGE_VARIANT])
def test_aggregate_spend_matches_ledger_totals(spark, awkward_dir, variant):
    plan, ad_server, verification = read_tables(spark, awkward_dir, *SPEND_INPUTS)
    lines = variant.lines(plan)
    delivery = variant.delivery(ad_server, verification)
    unpriced_count = F.count("*") - F.count("spend")
    spend = F.when(F.lit(not variant.strict) | (unpriced_count == 0), F.sum("spend"))
    expected_df = (
        build_line_ledger(lines, delivery, variant)
        .groupBy(*SUPPLIER_KEY, *WEEK_COLUMNS)
        .agg(spend, unpriced_count)
    )
    actual_df = aggregate_spend(lines, delivery, variant).select(
        *SUPPLIER_KEY, *WEEK_COLUMNS, "spend", "unpriced_lines"
    )
    assert_rows(actual_df, expected_df.collect())


def test_missing_column_error_names_table_and_column(spark, tmp_path):
    data_dir = write_spend_inputs(tmp_path)
    pq.write_table(
        to_arrow_table("plan_lines", PLAN).drop_columns("rate"),
        tmp_path / "plan_lines.parquet",
    )
    with pytest.raises(MissingColumnError, match="Table plan_lines lacks rate"):
        spend_display(spark, data_dir)


def test_search_reports(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        advertisers=[{"local_account": "Local"}],
        campaign_tactics=records(
            "campaign tactic", ("brand", "Brand"), ("stores", "Geo")
        ),
        search_a_daily=records(
            "report_date account campaign impressions clicks cost",
            (day("2017-10-01"), "Main", "brand", 100, 10, 5),
            (day("2017-10-02"), "Local", "stores", 50, 5, 10),
            (day("2017-10-09"), "Local", "stores", 40, 0, 2),
        ),
        search_b_daily=records(
            "report_date campaign impr clicks spend",
            (day("2017-10-03"), "brand", 200, 30, 7),
            (day("2017-10-03"), "misc", 10, 2, 1),
        ),
    )
    week_40 = (day("2017-10-01"), day("2017-10-07"))
    week_41 = (day("2017-10-08"), day("2017-10-14"))
    by_tactic = [
        (1, 2017, 40, "Brand", 300, 40, 12, 0.3, *week_40),
        (1, 2017, 40, "Geo", 50, 5, 10, 2, *week_40),
        (1, 2017, 40, None, 10, 2, 1, 0.5, *week_40),
        (1, 2017, 41, "Geo", 40, 0, 2, None, *week_41),
    ]
    assert_rows(search_by_tactic(spark, data_dir), by_tactic)
    by_account = [
        (1, 2017, 40, "Local", 50, 5, 10, 2),
        (1, 2017, 41, "Local", 40, 0, 2, None),
    ]
    assert_rows(search_by_account(spark, data_dir), by_account)


def test_cost_bridge_decomposes_change_into_price_volume_and_mix(spark, tmp_path):
    rows = records(
        "report_date campaign clicks cost",
        (day("2017-12-31"), "cheap", 10, 10),
        (day("2017-12-31"), "dear", 10, 30),
        (day("2018-01-01"), "cheap", 10, 15),
        (day("2018-01-07"), "dear", 20, 60),
        (day("2018-01-15"), "dear", 1, 1),
    )
    result = search_cost_bridge(spark, write_tables(tmp_path, search_a_daily=rows))
    effects = result.select(
        "week", "previous_cost", "cost", "price_effect", "volume_effect", "mix_effect"
    )
    assert_rows(
        effects, [(1, 40, 75, 5, 20, 10), (2, 75, 0, 0, -75, 0), (3, 0, 1, 0, 0, 1)]
    )


def test_cost_bridge_includes_new_and_discontinued_tactics(spark, tmp_path):
    week_40 = day("2017-10-01")
    week_41 = day("2017-10-08")
    rows = [
        (week_40, "stays", 10, 100),
        (week_40, "stops", 9, 900),
        (week_41, "stays", 10, 100),
        (week_41, "starts", 1, 50),
    ]
    data_dir = write_tables(
        tmp_path,
        search_a_daily=records("report_date campaign clicks cost", *rows),
        campaign_tactics=[
            {"campaign": name, "tactic": name} for name in ("stays", "stops", "starts")
        ],
    )
    changes = search_cost_bridge(spark, data_dir).selectExpr(
        "tactic", "week", "price_effect + volume_effect + mix_effect"
    )
    assert_rows(changes, [("stays", 41, 0), ("stops", 41, -900), ("starts", 41, 50)])
