"""Find delivery with no matching plan line, and plan lines with no delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.measures import totals
from spendlens.functions.names import code_of, fold_case
from spendlens.operators.days import collect_days_by_code
from spendlens.operators.delivery import (
    CODE_KEYS,
    feed_rows,
    served_rows,
    prepare_verification_rows,
)
from spendlens.operators.frames import shared, stack
from spendlens.operators.joins import join_matching_nulls
from spendlens.operators.media_plan import (
    parse_plan_lines,
    get_valid_flight_lines,
    join_by_code,
)
from spendlens.operators.similarity import fuzzy_match_names
from spendlens.sources.tables import SPEND_INPUTS, read_tables_without_landed_at
from spendlens.workspace import checkpointed

_COUNT_COLUMNS = ("impressions", "clicks", "billable_impressions")


def _anti_join_plan(df: DataFrame, plan: DataFrame) -> DataFrame:
    return join_matching_nulls(
        df,
        parse_plan_lines(plan).select(*CODE_KEYS).dropna().distinct(),
        CODE_KEYS,
        "left_anti",
    )


def find_unplanned_codes(
    plan: DataFrame, ad_server: DataFrame, verification: DataFrame
) -> DataFrame:
    """Aggregate delivery for codes that match none of the advertiser's plan lines, including null codes."""
    delivery_by_code = (
        feed_rows(ad_server, verification)
        .groupBy(*CODE_KEYS, "placement")
        .agg(
            *totals(*_COUNT_COLUMNS),
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
        )
        # min() on a string forces a sort-based aggregate, so pre-aggregate to one row per placement name first.
        .groupBy(*CODE_KEYS)
        .agg(
            F.min("placement").alias("placement"),
            *totals(*_COUNT_COLUMNS),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
    return _anti_join_plan(delivery_by_code, plan)


def unplanned_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivery that matches no plan line and is therefore excluded from every spend report."""
    return find_unplanned_codes(
        *read_tables_without_landed_at(spark, data_dir, *SPEND_INPUTS)
    )


def find_closest_plan_lines(plan: DataFrame, ad_server: DataFrame) -> DataFrame:
    """Match each unplanned placement to its advertiser's closest plan line name, within an edit distance of 2."""
    placements = served_rows(
        ad_server.select("advertiser_id", "placement").dropna().distinct()
    )
    unplanned = checkpointed(
        _anti_join_plan(placements, plan).withColumn("name", fold_case("placement"))
    )
    line_names = shared(
        plan.filter("line_name IS NOT NULL")
        .groupBy("advertiser_id", fold_case("line_name").alias("name"))
        .agg(
            F.min(F.struct("line_id", "line_name", "supplier")).alias("line"),
            F.count("*").alias("lines"),
        )
    )
    matches = fuzzy_match_names(unplanned, line_names, ["advertiser_id"])
    best_matches = (
        join_matching_nulls(
            matches,
            line_names.withColumnRenamed("name", "known"),
            ["advertiser_id", "known"],
            "inner",
        )
        .groupBy("advertiser_id", F.col("sought").alias("name"))
        .agg(
            F.min(F.struct("distance", "line")).alias("best"),
            F.sum("lines").alias("candidates"),
        )
    )
    return unplanned.join(best_matches, ["advertiser_id", "name"]).select(
        "advertiser_id", "placement", "best.line.*", "best.distance", "candidates"
    )


def suggest_plan_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the plan line with the most similar name for placements whose code was mistyped."""
    return find_closest_plan_lines(
        *read_tables_without_landed_at(spark, data_dir, "plan_lines", "ad_server_daily")
    )


def find_undelivered_lines(
    plan: DataFrame, ad_server: DataFrame, verification: DataFrame
) -> DataFrame:
    """Return plan lines whose code had no in-flight delivery, either as a placement or as a package."""
    placement_or_package_code = F.explode(
        F.array(code_of("placement"), code_of("package"))
    )
    delivery_dfs = [
        ad_server.filter("impressions > 0").withColumn(
            "code", placement_or_package_code
        ),
        prepare_verification_rows(verification.filter("billable_impressions > 0")),
    ]
    delivered_in_flight = F.exists(
        "days", lambda day: day.between(F.col("start_date"), F.col("end_date"))
    )
    return (
        join_by_code(
            get_valid_flight_lines(plan),
            collect_days_by_code(stack(delivery_dfs, pad=True)),
            "left",
        )
        .filter(F.col("days").isNull() | ~delivered_in_flight)
        .select(
            "line_id",
            *CODE_KEYS,
            "supplier",
            "cost_method",
            "planned_cost",
            "start_date",
            "end_date",
            "days",
        )
        .withColumn("delivered_outside", F.col("days").isNotNull())
        .drop("days")
    )


def idle_plan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find booked lines that delivered nothing during their flight."""
    return find_undelivered_lines(
        *read_tables_without_landed_at(spark, data_dir, *SPEND_INPUTS)
    )
