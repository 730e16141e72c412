"""Audit codes that appear on multiple plan lines. The spend reports bill each line for the same delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.dates import count_overlap_days
from spendlens.functions.measures import money_sum_or_zero
from spendlens.functions.weeks import WEEK_COLUMNS
from spendlens.operators.delivery import CODE_KEYS
from spendlens.operators.joins import with_group_aggregates
from spendlens.operators.media_plan import parse_plan_lines, has_valid_flight
from spendlens.operators.spend import build_delivered_ledger
from spendlens.operators.variants import COMBINED, SpendVariant
from spendlens.sources.tables import (
    SPEND_INPUTS,
    read_tables_without_landed_at,
    read_table,
)

LINES_PER_TILE = 500


def _filter_shared_code_lines(lines: DataFrame) -> DataFrame:
    """Return lines whose code appears on more than one line, with the code's ``line_count``."""
    lines_with_counts = with_group_aggregates(
        lines.filter("code IS NOT NULL"),
        CODE_KEYS,
        ["line_id"],
        line_count=F.count("*"),
    )
    return lines_with_counts.filter("line_count > 1")


def compute_overbilling_by_code(
    plan: DataFrame, ad_server: DataFrame, verification: DataFrame
) -> DataFrame:
    """For each shared code with delivery, compute the total billed and the excess over each week's highest charge."""
    metered_variant = SpendVariant(COMBINED.prices.metered())
    lines = _filter_shared_code_lines(parse_plan_lines(plan))
    return (
        build_delivered_ledger(
            lines, metered_variant.delivery(ad_server, verification), metered_variant
        )
        .filter("spend > 0")
        .groupBy(*CODE_KEYS, "line_count", *WEEK_COLUMNS)
        .agg(
            money_sum_or_zero("spend").alias("billed"),
            F.max("spend").alias("dearest"),
            F.count("*").alias("charges"),
        )
        .groupBy(*CODE_KEYS, "line_count")
        .agg(
            F.count_if(F.col("charges") > 1).alias("weeks_billed_twice"),
            money_sum_or_zero("billed").alias("billed"),
            money_sum_or_zero(F.col("billed") - F.col("dearest")).alias("overbilled"),
        )
    )


def double_billing_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a lower bound on overbilling per double-booked code: all but the highest charge of each week.

    The result has one row per code, so it stays small no matter how many lines share a code.
    """
    return compute_overbilling_by_code(
        *read_tables_without_landed_at(spark, data_dir, *SPEND_INPUTS)
    )


def find_double_booked_pairs(
    plan: DataFrame, lines_per_tile: int = LINES_PER_TILE
) -> DataFrame:
    """Return each pair of lines that share a code, comparing their flights, suppliers and terms.

    The output is inherently quadratic, so the self-join is tiled to distribute it across tasks.
    A code's lines are hashed into buckets of about ``lines_per_tile``, and each pair of buckets
    (a tile) gets its own join key. A typical code fits in one bucket and is not replicated.
    """
    line_struct = F.struct(
        "line_id",
        "supplier",
        F.struct("cost_method", "rate", "planned_cost").alias("terms"),
        "start_date",
        "end_date",
        has_valid_flight().alias("valid"),
    )
    num_buckets = F.ceil(F.col("line_count") / lines_per_tile)
    bucketed_lines = _filter_shared_code_lines(parse_plan_lines(plan)).select(
        *CODE_KEYS,
        line_struct.alias("line"),
        F.pmod(F.xxhash64("line_id"), num_buckets).alias("own_group"),
        F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("partner_group"),
    )
    join_keys = [*CODE_KEYS, "first_group", "second_group"]
    left_df = bucketed_lines.toDF(*CODE_KEYS, "one", "first_group", "second_group")
    right_df = bucketed_lines.toDF(*CODE_KEYS, "other", "second_group", "first_group")

    left_line = F.col("one")
    right_line = F.col("other")
    overlap_days = count_overlap_days(
        left_line["start_date"],
        left_line["end_date"],
        right_line["start_date"],
        right_line["end_date"],
    )
    # Fix the partition count so AQE does not coalesce by input size: a tile's output far exceeds its input.
    # Force a sort-merge join too, since Spark's size estimate ignores replication and could trigger a broadcast.
    return (
        left_df.repartition(
            plan.sparkSession.sparkContext.defaultParallelism, *join_keys
        )
        .join(right_df.hint("merge"), join_keys)
        .filter(left_line["line_id"] < right_line["line_id"])
        .select(
            left_line["line_id"].alias("line_id"),
            right_line["line_id"].alias("other_line_id"),
            *CODE_KEYS,
            F.when(left_line["valid"] & right_line["valid"], overlap_days).alias(
                "overlap_days"
            ),
            left_line["supplier"]
            .eqNullSafe(right_line["supplier"])
            .alias("same_supplier"),
            left_line["terms"].eqNullSafe(right_line["terms"]).alias("same_terms"),
        )
    )


def double_booked_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pairs of plan lines that share a code, with the number of days their flights overlap."""
    return find_double_booked_pairs(read_table(spark, data_dir, "plan_lines"))
