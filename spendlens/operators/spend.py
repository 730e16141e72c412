"""Price every plan line in every week in which its advertiser had any delivery."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.measures import (
    money_sum,
    money_sum_or_zero,
    zero_if_null,
    sum_columns,
    totals,
)
from spendlens.functions.weeks import WEEK_COLUMNS, WEEKS_PER_YEAR, week_index, week_of
from spendlens.operators.delivery import CODE_KEYS, MEASURES
from spendlens.operators.frames import shared, stack
from spendlens.operators.joins import (
    Salts,
    sources_fit_broadcast_threshold,
    compute_salt_counts,
    salted_join,
)
from spendlens.operators.media_plan import join_by_code
from spendlens.operators.selection import SELECT_ALL, Selection
from spendlens.operators.variants import COMBINED, SpendVariant

SUPPLIER_KEY = ("advertiser_id", "supplier")


def build_spend_report(
    plan: DataFrame,
    ad_server: DataFrame,
    verification: DataFrame,
    variant: SpendVariant = COMBINED,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Compute weekly spend by advertiser and supplier from a plan and the two daily feeds.

    ``selection`` is pushed down to the input scans, unlike a filter applied to the result.
    """
    delivery = variant.delivery(ad_server, verification, selection=selection)
    return build_supplier_report(
        variant.lines(selection.of_advertisers(plan)), delivery, variant
    )


def spend_ledger(
    plan: DataFrame, ad_server: DataFrame, verification: DataFrame
) -> DataFrame:
    """Return one row per line and observed week of its advertiser, with all measures and standard pricing."""
    return build_line_ledger(
        COMBINED.lines(plan),
        COMBINED.delivery(ad_server, verification, also=list(MEASURES)),
    )


def get_ledger_charges(
    plan: DataFrame, ad_server: DataFrame, verification: DataFrame
) -> DataFrame:
    """Return the :func:`spend_ledger` rows with non-zero spend. Only budgeted lines are charged without delivery."""
    lines = _prepare_lines_for_reuse(COMBINED.lines(plan), COMBINED, ["supplier"])
    delivery = shared(COMBINED.delivery(ad_server, verification))
    is_budgeted = F.col("cost_method") == "CPA"
    metered = build_delivered_ledger(lines.filter(~is_budgeted), delivery)
    budgeted = explode_observed_weeks(lines.filter(is_budgeted), delivery, ["line_id"])
    charges = stack(
        [metered, budgeted.withColumn("spend", F.col("weekly_budget"))], pad=True
    )
    return charges.filter("spend <> 0").select(*lines.columns, *WEEK_COLUMNS, "spend")


def compute_spend_scenarios(
    plan: DataFrame, feed_df: DataFrame, **scenarios: Callable[[str], Column]
) -> DataFrame:
    """Compute the combined report's spend from ``feed_df`` under several scenarios, with one column per scenario.

    Each of ``scenarios`` maps a measure name to an expression for a row's contribution to that measure.
    """

    def build_scenario_struct(scenario: str) -> Column:
        measures = (
            F.sum(scenarios[scenario](name)).alias(name)
            for name in COMBINED.prices.measures
        )
        return F.struct(F.lit(scenario).alias("figure"), *measures)

    weekly_groups = feed_df.withColumns(week_of("report_date")).groupBy(
        *CODE_KEYS, *WEEK_COLUMNS
    )
    delivery = weekly_groups.agg(
        F.inline(F.array(*map(build_scenario_struct, scenarios)))
    )
    return (
        aggregate_spend(COMBINED.lines(plan), delivery, versions=["figure"])
        .groupBy(*SUPPLIER_KEY, *WEEK_COLUMNS)
        .agg(
            *(
                F.max(F.when(F.col("figure") == scenario, F.col("spend"))).alias(
                    scenario
                )
                for scenario in scenarios
            )
        )
    )


def compute_spend_deltas(
    plan: DataFrame, increments: DataFrame, step_col: str
) -> DataFrame:
    """Return ``spend`` deltas by supplier, week and step that sum to the combined report as of any step.

    ``increments`` is weekly delivery, with the step at which it arrived in ``step_col``. Recomputing
    the report at every step would cost O(lines * weeks * steps). Instead, a line is priced only at
    the steps that add delivery to its week: each amount is posted at that step and reversed at the
    next one. Baseline (no-delivery) spend is posted at the first step that contains the
    advertiser's week.
    """
    measures = COMBINED.prices.measures
    increments = shared(
        increments.groupBy(*CODE_KEYS, *WEEK_COLUMNS, step_col).agg(
            *sum_columns(*measures)
        )
    )
    baseline_lines = _with_empty_delivery(
        _prepare_lines_for_reuse(COMBINED.lines(plan), COMBINED, ["supplier"]),
        measures,
        COMBINED,
    )
    salts = _compute_line_salts(baseline_lines)

    baseline_totals = baseline_lines.groupBy(*SUPPLIER_KEY).agg(
        money_sum(COMBINED.prices.spend()).alias("spend")
    )
    first_steps = increments.groupBy("advertiser_id", *WEEK_COLUMNS).agg(
        F.min(step_col).alias(step_col)
    )
    fixed = salted_join(
        baseline_totals.filter("spend <> 0"),
        first_steps,
        ["advertiser_id"],
        ["supplier"],
        salts=salts,
    )

    step_window = Window.partitionBy(*CODE_KEYS, *WEEK_COLUMNS).orderBy(step_col)
    running_totals = {measure: F.sum(measure).over(step_window) for measure in measures}
    cumulative_delivery = increments.withColumns(
        running_totals | {"next_step": F.lead(step_col).over(step_window)}
    )
    posting_and_reversal = F.stack(
        F.lit(2), step_col, "spend", "next_step", -F.col("spend")
    ).alias(step_col, "spend")
    metered = _compute_delivery_deltas(
        baseline_lines, cumulative_delivery, COMBINED, salts
    ).select(*SUPPLIER_KEY, *WEEK_COLUMNS, posting_and_reversal)
    return stack([metered.filter(f"spend <> 0 AND {step_col} IS NOT NULL"), fixed])


def matched_week() -> Column:
    """Return the week of an :func:`aggregate_spend` row if any of its lines matched delivery, otherwise null."""
    return F.when(F.col("delivered_lines") > 0, F.col("week")).alias("matched_week")


def build_supplier_report(
    lines: DataFrame, delivery: DataFrame, variant: SpendVariant = COMBINED
) -> DataFrame:
    """Build a variant's report, in its output schema, from its prepared lines and weekly delivery."""
    return (
        aggregate_spend(lines, delivery, variant)
        .withColumns({"matched_week": matched_week(), **variant.weeks.dates()})
        .select(*SUPPLIER_KEY, *WEEK_COLUMNS, "spend", *variant.extra_columns)
    )


def aggregate_spend(
    lines: DataFrame,
    delivery: DataFrame,
    variant: SpendVariant = COMBINED,
    by: Sequence[str] = ("supplier",),
    versions: Sequence[str] = (),
) -> DataFrame:
    """Aggregate spend by advertiser, ``by`` columns and week, without materializing the ledger.

    A line delivers for a few weeks and has a constant baseline cost in all others. Each group is
    therefore charged the baseline cost of all its lines every week, and only delivered line-weeks
    add a delta. The work scales with delivery and result size rather than lines * weeks.

    Returns ``spend``, ``line_count``, ``unpriced_lines``, ``unknown_lines``, ``delivered_lines``
    and the sums of the measures in ``delivery``. If ``delivery`` holds several versions of the same
    weeks, ``versions`` names the columns that identify them, and each is priced separately.
    """
    group_cols = ["advertiser_id", *by]
    measures = _get_measure_columns(delivery)
    delivery = shared(delivery)
    baseline_lines = _with_empty_delivery(
        _prepare_lines_for_reuse(lines, variant, by), measures, variant
    )
    salts = _compute_line_salts(baseline_lines)

    baseline_totals = (
        baseline_lines.withColumn("spend", variant.prices.spend())
        .groupBy(*group_cols)
        .agg(
            money_sum("spend").alias("spend"),
            F.count("*").alias("line_count"),
            F.count("spend").alias("priced_lines"),
            F.count_if(~variant.prices.has_rule()).alias("unknown_lines"),
        )
    )
    charges = [
        explode_observed_weeks(baseline_totals, delivery, group_cols, versions, salts),
        _compute_delivery_deltas(baseline_lines, delivery, variant, salts).select(
            *group_cols,
            *versions,
            *WEEK_COLUMNS,
            "spend",
            "priced_lines",
            "delivered_lines",
            *measures,
        ),
    ]
    has_spend = (
        F.col("unpriced_lines") == 0 if variant.strict else F.col("priced_lines") > 0
    )
    return (
        stack(charges, pad=True)
        .groupBy(*group_cols, *versions, *WEEK_COLUMNS)
        .agg(
            money_sum_or_zero("spend").alias("spend"),
            *totals(
                "line_count",
                "priced_lines",
                "unknown_lines",
                "delivered_lines",
                *measures,
            ),
        )
        .withColumn("unpriced_lines", F.col("line_count") - F.col("priced_lines"))
        .withColumn("spend", F.when(has_spend, F.col("spend")))
    )


def build_line_ledger(
    lines: DataFrame, delivery: DataFrame, variant: SpendVariant = COMBINED
) -> DataFrame:
    """Return one row per line and observed week, with its measures, ``spend`` and ``price_status``.

    Each line is first joined to its code's delivery as a map keyed by week, whose size is bounded
    by the number of calendar weeks. Lines are exploded into line-weeks only after the last join,
    so the ledger itself is never shuffled.
    """
    measures = _get_measure_columns(delivery)
    delivery = shared(delivery)
    map_entry = F.struct(
        week_index(), F.struct(F.lit(True).alias("delivered"), *measures)
    )
    delivery_by_code = (
        delivery.filter("week IS NOT NULL")
        .groupBy(*CODE_KEYS)
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("by_week"))
    )
    salts = _compute_line_salts(lines)
    line_weeks = (
        explode_observed_weeks(
            join_by_code(lines, delivery_by_code, "left", salts),
            delivery,
            ["line_id"],
            salts=salts,
        )
        .withColumn("this_week", F.try_element_at("by_week", week_index()))
        .select(*lines.columns, *WEEK_COLUMNS, "this_week.*")
        .fillna({"delivered": False})
    )
    return _apply_pricing(_fill_null_measures(line_weeks, measures, variant), variant)


def build_delivered_ledger(
    lines: DataFrame, delivery: DataFrame, variant: SpendVariant = COMBINED
) -> DataFrame:
    """Return the rows of :func:`build_line_ledger` that have a matching feed row."""
    return _apply_pricing(
        _join_delivery(lines, delivery, variant, _compute_line_salts(lines)), variant
    )


def explode_observed_weeks(
    df: DataFrame,
    delivery: DataFrame,
    spread_by: Sequence[str],
    versions: Sequence[str] = (),
    salts: Salts | None = None,
) -> DataFrame:
    """Repeat each row for every week in which its advertiser has any ``delivery``, planned or not.

    Each year's weeks are encoded as a bitmask, with bit 0 for the null week. The join is salted to
    handle skew: a small advertiser's calendar is sent to one task, while a large advertiser's is
    replicated in proportion to its share of the rows.
    """
    week_bitmask = F.expr("bit_or(shiftleft(1L, coalesce(week, 0))) AS weeks")
    calendars = delivery.groupBy("advertiser_id", *versions, "week_year").agg(
        week_bitmask
    )
    return (
        salted_join(df, calendars, ["advertiser_id"], spread_by, salts=salts)
        .withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(WEEKS_PER_YEAR))))
        .filter("getbit(weeks, week) = 1")
        .select(*df.columns, *versions, "week_year", F.expr("nullif(week, 0) AS week"))
    )


def rollup_total_spend(report: DataFrame) -> DataFrame:
    """Roll up a spend report across all weeks to supplier, advertiser and grand totals."""
    agg_exprs = [
        money_sum("total_spend").alias("total_spend"),
        *totals("report_rows", "null_spend_rows"),
    ]
    supplier_totals = shared(summarize_spend(report, SUPPLIER_KEY))
    levels = {
        "supplier": supplier_totals,
        "advertiser": supplier_totals.groupBy("advertiser_id").agg(*agg_exprs),
        # Unlike rollup(), a global aggregate returns a grand total row even when the report is empty.
        "all": supplier_totals.agg(*agg_exprs),
    }
    return stack(
        (df.select(F.lit(level).alias("level"), "*") for level, df in levels.items()),
        pad=True,
    )


def summarize_spend(report: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate a spend report into ``total_spend``, ``report_rows`` and ``null_spend_rows`` per group."""
    return report.groupBy(*by).agg(
        money_sum("spend").alias("total_spend"),
        F.count("*").alias("report_rows"),
        F.count_if(F.col("spend").isNull()).alias("null_spend_rows"),
    )


def _prepare_lines_for_reuse(
    lines: DataFrame, variant: SpendVariant, extra_cols: Sequence[str]
) -> DataFrame:
    """Select the columns needed for pricing, repartitioning a large plan so all query branches reuse one shuffle."""
    required_cols = {*CODE_KEYS, "line_id", "cost_method", *extra_cols}
    pruned_lines = lines.select(
        *(
            name
            for name in lines.columns
            if name in required_cols or variant.prices.mentions(name)
        )
    )
    return shared(
        pruned_lines
        if sources_fit_broadcast_threshold(lines)
        else pruned_lines.repartition("line_id")
    )


def _compute_line_salts(lines: DataFrame) -> Salts:
    """Compute salt counts for joining lines to both delivery by code and calendars by advertiser.

    A plan that fits in a single task cannot cause significant skew, so counting is skipped for it.
    """
    return (
        False
        if sources_fit_broadcast_threshold(lines)
        else compute_salt_counts(lines, CODE_KEYS, ["advertiser_id"])
    )


def _get_measure_columns(delivery: DataFrame) -> list[str]:
    return [name for name in delivery.columns if name in MEASURES]


def _fill_null_measures(
    df: DataFrame, measures: Sequence[str], variant: SpendVariant
) -> DataFrame:
    cols_to_fill = [name for name in measures if name not in variant.nullable_measures]
    return df.withColumns({name: zero_if_null(name) for name in cols_to_fill})


def _apply_pricing(line_weeks: DataFrame, variant: SpendVariant) -> DataFrame:
    prices = variant.prices
    return line_weeks.withColumn("spend", prices.spend()).withColumn(
        "price_status", prices.status()
    )


def _with_empty_delivery(
    lines: DataFrame, measures: Sequence[str], variant: SpendVariant
) -> DataFrame:
    """Add the measure columns and ``delivered`` flag that represent a week without delivery."""
    null_measures = {name: F.lit(None).cast("bigint") for name in measures}
    return _fill_null_measures(
        lines.withColumns({**null_measures, "delivered": F.lit(False)}),
        measures,
        variant,
    )


def _join_delivery(
    lines: DataFrame, delivery: DataFrame, variant: SpendVariant, salts: Salts
) -> DataFrame:
    matched = join_by_code(lines, delivery.filter("week IS NOT NULL"), salts=salts)
    return _fill_null_measures(
        matched.withColumn("delivered", F.lit(True)),
        _get_measure_columns(delivery),
        variant,
    )


def _compute_delivery_deltas(
    baseline_lines: DataFrame, delivery: DataFrame, variant: SpendVariant, salts: Salts
) -> DataFrame:
    """Compute each delivered line-week's change in spend and line counts from the no-delivery baseline."""
    price = variant.prices.metered().spend()
    lines = baseline_lines.withColumn("idle_price", price).drop(
        *_get_measure_columns(delivery)
    )
    return (
        _join_delivery(lines, delivery, variant, salts)
        .withColumn("price", price)
        .withColumns(
            {
                "spend": zero_if_null("price") - zero_if_null("idle_price"),
                "priced_lines": F.expr(
                    "bigint(price IS NOT NULL) - bigint(idle_price IS NOT NULL)"
                ),
                "delivered_lines": F.lit(1),
            }
        )
    )
