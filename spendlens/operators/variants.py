"""Spend report variants. All share one pricing engine and differ only in configuration."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import parse_either_order, parse_month_first
from spendlens.functions.weeks import BLOCK_WEEKS, ISO_WEEKS, WeekScheme
from spendlens.operators.delivery import (
    DateReader,
    filter_attributable,
    feed_rows,
    aggregate_weekly_delivery,
)
from spendlens.operators.media_plan import parse_plan_lines, with_weekly_budget
from spendlens.operators.pricing import STANDARD_RULES, PriceList, PricingRule
from spendlens.operators.selection import SELECT_ALL, Selection

SEASON_SHEETS_FILTER = "sheet IN ('2h', 'q4')"
FIRST_SHEET_FILTER = "sheet_no = 1"


@dataclass(frozen=True)
class SpendVariant:
    """Configuration for how a spend report filters, joins, prices and aggregates its inputs.

    Attributes:
        prices: Pricing rules for the cost methods that the report supports.
        extra_columns: Output columns that follow advertiser, supplier, week and spend.
        sheets: Filter condition that selects the plan's sheets.
        plan_code: Plan line column used as the join key against the feeds' codes.
        ad_server_code_from: Ad-server name column to extract the code from. Use None for a strict
            report in which that feed only contributes weeks; its widest column is then never read.
        read_date: Parser for the verification feed's dates.
        weeks: Scheme for grouping days into weeks.
        strict: If true, missing data stays visible: nulls propagate through sums, null codes
            match each other, and undated rows add a null week. If false, these are skipped.
        nullable_measures: Measures that stay null when missing instead of defaulting to 0.
    """

    prices: PriceList
    extra_columns: tuple[str, ...] = ()
    sheets: str | Column = "true"
    plan_code: str = "code"
    ad_server_code_from: str | None = "placement"
    read_date: DateReader = parse_month_first
    weeks: WeekScheme = BLOCK_WEEKS
    strict: bool = False
    nullable_measures: tuple[str, ...] = ()

    def lines(self, plan: DataFrame) -> DataFrame:
        """Return the plan lines that this report prices, with the columns its pricing rules need."""
        lines = (
            with_weekly_budget(plan) if self.prices.mentions("weekly_budget") else plan
        )
        return parse_plan_lines(lines.filter(self.sheets)).withColumn(
            "code", F.col(self.plan_code)
        )

    def feed_rows(
        self,
        ad_server: DataFrame,
        verification: DataFrame,
        selection: Selection = SELECT_ALL,
    ) -> DataFrame:
        """Return the selected rows of both feeds, with codes and dates parsed for this variant."""
        return selection.of_feed(
            feed_rows(ad_server, verification, self.ad_server_code_from, self.read_date)
        )

    def delivery(
        self,
        ad_server: DataFrame,
        verification: DataFrame,
        also: Sequence[str] = (),
        selection: Selection = SELECT_ALL,
    ) -> DataFrame:
        """Aggregate the pricing rules' measures, plus those in ``also``, by advertiser, code and week."""
        feed_df = self.feed_rows(ad_server, verification, selection)
        measures = list(dict.fromkeys([*self.prices.measures, *also]))
        return aggregate_weekly_delivery(
            feed_df if self.strict else filter_attributable(feed_df),
            measures,
            self.weeks,
            self.strict,
        )


DISPLAY = SpendVariant(
    PriceList.standard("CPMV", "Flat", "Free"),
    sheets=SEASON_SHEETS_FILTER,
    ad_server_code_from=None,
    strict=True,
)

BUDGETED = SpendVariant(
    PriceList.standard("CPMV", "CPA", "Flat", "Free"),
    extra_columns=("start_date", "end_date"),
    sheets=FIRST_SHEET_FILTER,
    ad_server_code_from=None,
    strict=True,
)

VIDEO = SpendVariant(
    PriceList.standard("CPMV", "CPM", "CPCV", "Flat", "Free"),
    extra_columns=("start_date", "end_date"),
    sheets=FIRST_SHEET_FILTER,
    strict=True,
    nullable_measures=("video_completions",),
)

_CPMV_IF_MATCHED = PricingRule(
    "IF(delivered, billable_impressions / 1000 * coalesce(rate, 0), NULL)",
    ("billable_impressions",),
)

PACKAGE = SpendVariant(
    PriceList({"CPMV": _CPMV_IF_MATCHED, "Free": STANDARD_RULES["Free"]}),
    extra_columns=("matched_week", "unknown_lines"),
    sheets=SEASON_SHEETS_FILTER,
    plan_code="placement_number",
    ad_server_code_from="package",
    read_date=parse_either_order,
    weeks=ISO_WEEKS,
)

COMBINED = SpendVariant(
    PriceList.standard(), extra_columns=("unpriced_lines", "start_date", "end_date")
)
