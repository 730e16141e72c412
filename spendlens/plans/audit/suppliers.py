"""Supplier name canonicalization and rate benchmarking across all plans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.measures import money_sum, totals
from spendlens.functions.names import plain_form
from spendlens.functions.weeks import WEEK_COLUMNS
from spendlens.operators.components import with_connected_component
from spendlens.operators.joins import (
    join_matching_nulls,
    compute_salt_counts,
    salted_join,
    with_group_aggregates,
)
from spendlens.operators.pricing import RATE_METHODS
from spendlens.operators.ranks import compute_medians, rank_distinct_values
from spendlens.operators.similarity import build_single_edit_edges
from spendlens.operators.spend import build_spend_report
from spendlens.sinks.tables import write_table
from spendlens.sources.tables import (
    SPEND_INPUTS,
    read_tables_without_landed_at,
    read_table,
)
from spendlens.workspace import checkpointed, get_job_folder

_PEER_GROUP_KEY = ("supplier", "cost_method")


def cluster_supplier_spellings(plan: DataFrame) -> DataFrame:
    """Cluster supplier spellings into connected components, linking normalized names that are one edit apart."""
    spellings = checkpointed(
        plan.filter("supplier IS NOT NULL")
        .groupBy("supplier")
        .agg(F.count("*").alias("line_count"))
        .withColumn("plain", F.nullif(plain_form("supplier"), F.lit("")))
    )
    edges = build_single_edit_edges(
        spellings.select("plain").dropna().distinct(), "plain"
    )
    # A name without letters or digits falls back to its raw value, which cannot collide with a normalized name.
    nodes = spellings.withColumn("plain", F.coalesce("plain", "supplier"))
    clustered_spellings = checkpointed(with_connected_component(nodes, "plain", edges))
    return with_group_aggregates(
        clustered_spellings,
        ["component"],
        spread_by=["supplier"],
        canonical_supplier=F.min(F.struct(-F.col("line_count"), "supplier"))[
            "supplier"
        ],
        group_size=F.count("*"),
        group_lines=F.sum("line_count"),
    ).drop("plain", "component")


def supplier_name_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster each supplier's spellings and pick the most frequent as the canonical name. Writes ``spellings``."""
    clusters = cluster_supplier_spellings(read_table(spark, data_dir, "plan_lines"))
    return write_table(
        clusters, get_job_folder(spark, output_dir, "supplier_name_groups"), "spellings"
    )


def aggregate_by_canonical_supplier(
    report: DataFrame, spellings: DataFrame
) -> DataFrame:
    """Aggregate the combined report by the canonical names from :func:`cluster_supplier_spellings`."""
    canonical_lookup = spellings.select("supplier", "canonical_supplier")
    salts = compute_salt_counts(spellings, ["supplier"], weight="line_count")
    return (
        salted_join(
            report,
            canonical_lookup,
            ["supplier"],
            spread_by=["advertiser_id", *WEEK_COLUMNS],
            how="left",
            salts=salts,
        )
        .groupBy("advertiser_id", "canonical_supplier", *WEEK_COLUMNS)
        .agg(
            money_sum("spend").alias("spend"),
            *totals("unpriced_lines"),
            F.count("*").alias("spellings"),
        )
    )


def spend_by_supplier_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly spend by canonical supplier name, matching how each supplier will invoice."""
    plan, ad_server, verification = read_tables_without_landed_at(
        spark, data_dir, *SPEND_INPUTS
    )
    return aggregate_by_canonical_supplier(
        build_spend_report(plan, ad_server, verification),
        cluster_supplier_spellings(plan),
    )


def compare_rates_to_peers(plan: DataFrame) -> DataFrame:
    """Return each line's rate with the exact median for its supplier and cost method, and the share of cheaper peers."""
    lines = plan.filter("supplier IS NOT NULL AND rate > 0").filter(
        F.col("cost_method").isin(*RATE_METHODS)
    )
    ranked_rates = rank_distinct_values(lines, _PEER_GROUP_KEY, "rate")
    benchmarks = salted_join(
        ranked_rates,
        compute_medians(ranked_rates, _PEER_GROUP_KEY, "rate"),
        _PEER_GROUP_KEY,
        ["rate"],
        salts=compute_salt_counts(lines, _PEER_GROUP_KEY),
    )
    return join_matching_nulls(
        lines, benchmarks, [*_PEER_GROUP_KEY, "rate"], "inner"
    ).select(
        "line_id",
        "advertiser_id",
        *_PEER_GROUP_KEY,
        "rate",
        F.col("group_rows").alias("peer_lines"),
        F.col("median").alias("median_rate"),
        (F.col("rows_below") / F.col("group_rows")).alias("cheaper_share"),
        (F.col("rate") / F.col("median")).alias("rate_index"),
    )


def rate_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each booked rate with what all advertisers pay that supplier under that cost method."""
    return compare_rates_to_peers(read_table(spark, data_dir, "plan_lines"))
