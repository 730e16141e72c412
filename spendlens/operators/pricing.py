"""Pricing rules that compute a plan line's weekly spend from its cost method."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.operators.delivery import MEASURES


@dataclass(frozen=True)
class PricingRule:
    """A Spark SQL formula for a line's weekly spend, and the delivery measures that it reads.

    Besides those measures, the formula may reference any column of the line. If it reads a measure,
    it may also reference ``delivered``, which is true if a feed has a row for the line in that week.
    """

    formula: str
    reads: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        unknown_measures = [
            measure for measure in self.reads if measure not in MEASURES
        ]
        if unknown_measures:
            raise ValueError(
                f"No feed reports {', '.join(unknown_measures)}; choose from {', '.join(MEASURES)}."
            )


UNPRICED_RULE = PricingRule("NULL")

# The cost methods that suppliers bill by.
STANDARD_RULES = {
    "CPMV": PricingRule(
        "billable_impressions / 1000 * rate", ("billable_impressions",)
    ),
    "CPM": PricingRule("impressions / 1000 * rate", ("impressions",)),
    "CPCV": PricingRule("video_completions * rate", ("video_completions",)),
    "CPA": PricingRule("weekly_budget"),
    "Flat": PricingRule(
        "IF(billable_impressions > 0, planned_cost / fee_divisor, 0)",
        ("billable_impressions",),
    ),
    "Free": PricingRule("0"),
}

# Rate-based cost methods and the number of units that each rate is quoted for.
UNITS_PER_RATE = {"CPMV": 1000, "CPM": 1000, "CPCV": 1}
RATE_METHODS = tuple(UNITS_PER_RATE)

# Unlike the standard flat-fee rule, the weekly amounts sum to the fee if every week of the flight has delivery.
PRORATED_FLAT_FEE_RULE = PricingRule(
    "IF(billable_impressions > 0, planned_cost / weeks_touched, 0)",
    ("billable_impressions",),
)


@dataclass(frozen=True)
class PriceList:
    """Pricing rules keyed by cost method (exact match), with a default rule for all other methods."""

    rules: Mapping[str, PricingRule]
    default: PricingRule = UNPRICED_RULE

    @classmethod
    def standard(cls, *methods: str) -> "PriceList":
        """Build a price list from the standard rules for ``methods``, or from all six if none are given."""
        return cls(
            {method: STANDARD_RULES[method] for method in methods or STANDARD_RULES}
        )

    @property
    def measures(self) -> list[str]:
        """The delivery measures required by any of the rules."""
        required = {
            measure
            for rule in [*self.rules.values(), self.default]
            for measure in rule.reads
        }
        return [measure for measure in MEASURES if measure in required]

    def mentions(self, column: str) -> bool:
        """Return whether any formula may reference ``column``, using a case-insensitive substring match."""
        return any(
            column.lower() in rule.formula.lower()
            for rule in [*self.rules.values(), self.default]
        )

    def metered(self) -> "PriceList":
        """Return a copy in which methods that do not depend on delivery are unpriced."""
        return PriceList(
            {
                method: rule if rule.reads else UNPRICED_RULE
                for method, rule in self.rules.items()
            },
            self.default if self.default.reads else UNPRICED_RULE,
        )

    def has_rule(self) -> Column:
        """Return a predicate for lines whose cost method has an explicit rule."""
        return F.coalesce(F.col("cost_method").isin(list(self.rules)), F.lit(False))

    def spend(self) -> Column:
        """Return a line's weekly spend as a single CASE expression."""
        case_expr = F.when(
            ~self.has_rule(), F.expr(self.default.formula).cast("double")
        )
        for method, rule in self.rules.items():
            case_expr = case_expr.when(
                F.col("cost_method") == method, F.expr(rule.formula).cast("double")
            )
        return case_expr

    def status(self) -> Column:
        """Return a line's pricing status: ``priced``, or the reason its ``spend`` is null."""
        return (
            F.when(F.col("spend").isNotNull(), "priced")
            .when(self.has_rule(), "missing_input")
            .otherwise("unknown_method")
        )
