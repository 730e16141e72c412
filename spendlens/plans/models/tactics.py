"""Classify search campaigns by tactic from the tokens in their names.

Each token votes for the tactics of the labelled campaigns that contain it. The model is just a
table of counts, so a campaign's own label can be subtracted at prediction time. This gives exact
leave-one-out predictions without fitting a model per fold.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.operators.joins import salted_join
from spendlens.operators.search import CAMPAIGN_KEY, union_search_feeds
from spendlens.plans.models.evaluation import evaluate_and_save
from spendlens.sinks.tables import write_table
from spendlens.sources.tables import SEARCH_FEEDS, read_tables
from spendlens.workspace import checkpointed, get_job_folder

# A vote is a tactic's share of the campaigns containing a token, raised to this power so that one
# discriminative token outweighs several that are common to all tactics. The share's denominator is
# smoothed by adding 1, which down-weights rare tokens.
_VOTE_SHARPNESS = 4


def labelled_campaigns(search_df: DataFrame, campaign_map_df: DataFrame) -> DataFrame:
    """Return each campaign in the feeds with its ``mapped_tactic``, null unless it maps to exactly one tactic."""
    unique_tactic = F.when(F.min("tactic") == F.max("tactic"), F.min("tactic"))
    labels_df = campaign_map_df.groupBy(*CAMPAIGN_KEY).agg(
        unique_tactic.alias("mapped_tactic")
    )
    return (
        search_df.select(*CAMPAIGN_KEY)
        .dropna()
        .distinct()
        .join(labels_df, list(CAMPAIGN_KEY), "left")
    )


def with_predicted_tactic(campaigns_df: DataFrame) -> DataFrame:
    """Add ``predicted_tactic`` and its vote share, ``confidence``, to the output of :func:`labelled_campaigns`."""
    campaigns_df = checkpointed(campaigns_df)
    # Add an empty token to every name, so names with no known tokens fall back to the most frequent tactic.
    name_tokens = F.array_union(
        F.split(F.lower("campaign"), r"\P{L}+"), F.array(F.lit(""))
    )
    tokens_df = campaigns_df.withColumn("word", F.explode(name_tokens))
    token_window = Window.partitionBy("word")
    token_counts_df = (
        tokens_df.groupBy("word", F.col("mapped_tactic").alias("tactic"))
        .agg(F.count("mapped_tactic").alias("with_tactic"))
        .withColumn("with_word", F.sum("with_tactic").over(token_window))
        .filter("tactic IS NOT NULL")
    )
    tactic_count_excl_self = F.expr("with_tactic - int(tactic <=> mapped_tactic)")
    token_count_excl_self = F.expr("with_word - int(mapped_tactic IS NOT NULL)")
    vote = F.pow(tactic_count_excl_self / (token_count_excl_self + 1), _VOTE_SHARPNESS)
    predictions_df = (
        salted_join(tokens_df, token_counts_df, ["word"], spread_by=CAMPAIGN_KEY)
        .filter(tactic_count_excl_self > 0)
        .groupBy(*CAMPAIGN_KEY, "tactic")
        # Integer sums do not depend on row order, which keeps tie-breaking deterministic.
        .agg(F.sum(F.ceil(vote * 1e9)).alias("votes"))
        .groupBy(*CAMPAIGN_KEY)
        .agg(
            F.max(F.struct("votes", "tactic"))["tactic"].alias("predicted_tactic"),
            (F.max("votes") / F.sum("votes")).alias("confidence"),
        )
    )
    return campaigns_df.join(predictions_df, list(CAMPAIGN_KEY), "left")


def classify_campaign_tactic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each search campaign's tactic from its name, to fill in missing mappings and check existing ones.

    Writes ``predictions``, ``suggestions`` for unlabelled campaigns, and ``evaluation``.
    """
    job_dir = get_job_folder(spark, output_dir, "classify_campaign_tactic")
    engine_a_df, engine_b_df, campaign_map_df = read_tables(
        spark, data_dir, *SEARCH_FEEDS, "campaign_tactics"
    )
    predictions_df = evaluate_and_save(
        with_predicted_tactic(
            labelled_campaigns(
                union_search_feeds(engine_a_df, engine_b_df), campaign_map_df
            )
        ),
        job_dir,
        labelled_campaigns=F.count("mapped_tactic"),
        held_out_accuracy=F.avg(F.expr("int(predicted_tactic = mapped_tactic)")),
    )
    write_table(
        predictions_df.filter("mapped_tactic IS NULL").drop("mapped_tactic"),
        job_dir,
        "suggestions",
    )
    return predictions_df
