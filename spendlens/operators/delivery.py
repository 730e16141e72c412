"""Normalise the ad-server and verification feeds to a common schema and aggregate them.

The feeds are unioned and aggregated together instead of being joined. This yields the rows of a
full outer join with a single shuffle, and partial aggregation collapses a placement reported on
thousands of sites before that shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.columns import with_optimizer_barrier
from spendlens.functions.dates import parse_month_first
from spendlens.functions.measures import zero_if_null
from spendlens.functions.names import code_of
from spendlens.functions.weeks import BLOCK_WEEKS, WEEK_COLUMNS, WeekScheme
from spendlens.operators.frames import rename_columns_strict, stack

AD_SERVER = "ad_server"
VERIFICATION = "verification"
CODE_KEYS = ("advertiser_id", "code")

# Maps each delivery measure to the feed that reports it.
MEASURES = {
    "impressions": AD_SERVER,
    "clicks": AD_SERVER,
    "video_completions": AD_SERVER,
    "billable_impressions": VERIFICATION,
}

type DateReader = Callable[[str], Column]


def served_rows(ad_server: DataFrame, code_from: str | None = "placement") -> DataFrame:
    """Add ``feed`` and the ``code`` parsed from column ``code_from``. None skips parsing and leaves ``code`` null."""
    code = code_of(code_from) if code_from else F.lit(None).cast("string")
    return ad_server.withColumns({"code": code, "feed": F.lit(AD_SERVER)})


def prepare_verification_rows(
    verification: DataFrame, date_parser: DateReader = parse_month_first
) -> DataFrame:
    """Add ``code`` and ``feed`` to verification rows, and parse ``report_date`` if that column is missing."""
    if "report_date" not in verification.columns:
        verification = verification.withColumn(
            "report_date", with_optimizer_barrier(date_parser("date_text"))
        )
    return verification.withColumns(
        {"code": code_of("placement"), "feed": F.lit(VERIFICATION)}
    )


def feed_rows(
    ad_server: DataFrame,
    verification: DataFrame,
    ad_server_code_from: str | None = "placement",
    date_parser: DateReader = parse_month_first,
) -> DataFrame:
    """Union both feeds. ``feed`` identifies each row's source, and the other feed's measures are null."""
    ad_server_df = served_rows(ad_server, ad_server_code_from)
    verification_df = prepare_verification_rows(verification, date_parser)
    return stack(
        [
            ad_server_df,
            rename_columns_strict(verification_df, {"media_property": "site"}),
        ],
        pad=True,
    )


def filter_attributable(df: DataFrame) -> DataFrame:
    """Keep the feed rows that have both a date and a code, and so can be billed."""
    return df.filter("report_date IS NOT NULL AND code IS NOT NULL")


def count_feed_rows(feed: str) -> Column:
    """Return an aggregate that counts a group's rows from ``feed``."""
    return F.count_if(F.col("feed") == feed)


def total_if_reported(measure: str) -> Column:
    """Return an aggregate that sums ``measure`` with nulls as 0. It is null only if the feed has no rows in the group."""
    return F.sum(
        F.when(F.col("feed") == MEASURES[measure], zero_if_null(measure))
    ).alias(measure)


def aggregate_weekly_delivery(
    df: DataFrame,
    measures: Sequence[str],
    week_scheme: WeekScheme = BLOCK_WEEKS,
    strict: bool = False,
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Sum the ``measures`` of :func:`feed_rows` output by advertiser, code, week and the ``also_by`` columns.

    A sum is null if it has no non-null inputs or, with ``strict``, if any input from its feed is null.
    """

    def sum_measure(measure: str) -> Column:
        is_complete = (
            F.count(measure) == count_feed_rows(MEASURES[measure])
            if strict
            else F.lit(True)
        )
        return F.when(is_complete, F.sum(measure)).alias(measure)

    with_week = df.withColumns(week_scheme.of("report_date"))
    if not measures:
        return with_week.select(*CODE_KEYS, *WEEK_COLUMNS, *also_by).distinct()
    return with_week.groupBy(*CODE_KEYS, *WEEK_COLUMNS, *also_by).agg(
        *map(sum_measure, measures)
    )
