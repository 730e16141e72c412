"""Cluster plan lines by delivery pacing over their flights: even, front-loaded, back-loaded and so on."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.dates import count_days_inclusive
from spendlens.operators.days import pack_daily_sums, explode_daily_sums
from spendlens.operators.delivery import CODE_KEYS, filter_attributable, served_rows
from spendlens.operators.media_plan import get_valid_flight_lines, join_by_code
from spendlens.sources.tables import read_tables
from spendlens.workspace import checkpointed

NUM_PHASES = 5
MIN_FLIGHT_DAYS = 20


def delivery_shapes(plan_df: DataFrame, ad_server_df: DataFrame) -> DataFrame:
    """Compute each line's impression ``shares`` per fifth of its flight, skipping flights under ``MIN_FLIGHT_DAYS``."""
    flight_days = count_days_inclusive("start_date", "end_date")
    packed_df = pack_daily_sums(
        filter_attributable(served_rows(ad_server_df.filter("impressions > 0"))),
        CODE_KEYS,
        "impressions",
    )
    impressions_by_phase = (
        F.when(F.col("phase") == phase, F.col("impressions")).otherwise(0)
        for phase in range(NUM_PHASES)
    )
    return (
        explode_daily_sums(
            join_by_code(
                get_valid_flight_lines(plan_df).filter(flight_days >= MIN_FLIGHT_DAYS),
                packed_df,
            ),
            "impressions",
        )
        .filter("report_date BETWEEN start_date AND end_date")
        .withColumn(
            "phase",
            F.floor(NUM_PHASES * F.datediff("report_date", "start_date") / flight_days),
        )
        .groupBy("line_id", "advertiser_id")
        .agg(
            F.array(
                *(
                    F.sum(phase_impressions) / F.sum("impressions")
                    for phase_impressions in impressions_by_phase
                )
            ).alias("shares")
        )
    )


def with_clusters(shapes_df: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Add each shape's k-means cluster as ``cluster_no`` and the cluster's centroid as ``centre``."""
    features_df = checkpointed(shapes_df).withColumn(
        "features", array_to_vector("shares")
    )
    if features_df.isEmpty():
        return features_df.select(
            *shapes_df.columns,
            F.lit(0).alias("cluster_no"),
            F.col("shares").alias("centre")
        )
    clustered_df = (
        KMeans(k=num_clusters, seed=seed, maxIter=50, predictionCol="cluster_no")
        .fit(features_df)
        .transform(features_df)
    )
    centroid = F.array(*(F.avg(F.col("shares")[phase]) for phase in range(NUM_PHASES)))
    centroids_df = clustered_df.groupBy("cluster_no").agg(centroid.alias("centre"))
    # There is only one centroid per cluster, so the table is small enough to broadcast.
    return clustered_df.join(F.broadcast(centroids_df), "cluster_no").select(
        *shapes_df.columns, "cluster_no", "centre"
    )


def cluster_delivery_shapes(
    spark: SparkSession, data_dir: str, num_clusters: int = 4, seed: int = 7
) -> DataFrame:
    """Cluster plan lines across all advertisers by how delivery is distributed over their flights."""
    shapes_df = delivery_shapes(
        *read_tables(spark, data_dir, "plan_lines", "ad_server_daily")
    )
    return with_clusters(shapes_df, num_clusters, seed)
