"""Classify invalid exchange traffic using manual audits as labels.

Invalid traffic follows several patterns, such as abnormally high or low rates and unusually steady
or volatile volume, and it often affects most of a site. A random forest can distinguish these
patterns and is robust to label noise from auditor errors.
"""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.measures import zero_if_null
from spendlens.functions.names import code_of, fold_case
from spendlens.operators.delivery import CODE_KEYS, filter_attributable
from spendlens.operators.frames import shared
from spendlens.operators.joins import join_matching_nulls, with_group_aggregates
from spendlens.operators.versions import deduplicate_by_precedence
from spendlens.plans.models.evaluation import evaluate_and_save
from spendlens.plans.models.suspect_traffic import (
    SIGNALS,
    aggregate_site_placements,
    with_anomaly_scores,
)
from spendlens.sources.tables import read_tables
from spendlens.workspace import checkpointed, get_job_folder

_CODE_SITE_KEY = [*CODE_KEYS, "site"]
_FEATURE_COLUMNS = (
    *(signal.name for signal in SIGNALS),
    "volume_spread",
    "click_spread",
)
_NUM_FOLDS = 4


def build_traffic_features(exchange: DataFrame) -> DataFrame:
    """Compute z-score and dispersion features per code and site, plus the site mean of each as ``site_...``."""
    delivery = filter_attributable(exchange.withColumn("code", code_of("placement")))
    log_volume_percentiles = F.percentile_approx(F.log("impressions"), [0.1, 0.9])
    dispersion = (
        delivery.filter("impressions > 0")
        .groupBy(*_CODE_SITE_KEY)
        .agg(
            (log_volume_percentiles[1] - log_volume_percentiles[0]).alias(
                "volume_spread"
            ),
            F.expr(
                "try_divide(var_pop(clicks / impressions), avg(clicks / impressions / impressions)) AS click_spread"
            ),
        )
    )
    features = shared(
        join_matching_nulls(
            with_anomaly_scores(aggregate_site_placements(delivery)),
            dispersion,
            _CODE_SITE_KEY,
            "left",
        )
    )
    return with_group_aggregates(
        features,
        ["site"],
        CODE_KEYS,
        **{f"site_{name}": F.avg(name) for name in _FEATURE_COLUMNS},
    )


def with_invalid_probability(features: DataFrame, audits: DataFrame) -> DataFrame:
    """Add ``audited_invalid`` from the latest conclusive audit, and the predicted probability ``p_invalid``.

    The model is trained on audited rows that are not ``held_out``. Unless these contain both classes, ``p_invalid`` is null.
    """
    conclusive_audits = audits.withColumn("verdict", fold_case("verdict")).filter(
        "verdict IN ('valid', 'invalid')"
    )
    latest_audits = deduplicate_by_precedence(
        conclusive_audits, _CODE_SITE_KEY, ["audited_on", "audit_id"]
    )
    dataset = features.join(
        latest_audits.selectExpr(
            *_CODE_SITE_KEY, "verdict = 'invalid' AS audited_invalid"
        ),
        _CODE_SITE_KEY,
        "left",
    )
    dataset = checkpointed(
        dataset.withColumn(
            "held_out", F.pmod(F.xxhash64(*_CODE_SITE_KEY), F.lit(_NUM_FOLDS)) == 0
        )
    )

    input_columns = [
        F.log("impressions"),
        *_FEATURE_COLUMNS,
        *(f"site_{name}" for name in _FEATURE_COLUMNS),
    ]
    assembled_data = dataset.withColumn(
        "features",
        array_to_vector(F.array(*(F.round(zero_if_null(x), 6) for x in input_columns))),
    )
    training_data = (
        assembled_data.filter("NOT held_out")
        .selectExpr("features", "double(audited_invalid) AS label")
        .dropna()
    )
    if training_data.select("label").distinct().count() < 2:
        return dataset.withColumn("p_invalid", F.lit(None).cast("double"))
    model = RandomForestClassifier(
        numTrees=60, maxDepth=7, maxBins=128, minInstancesPerNode=3, seed=1
    ).fit(training_data)
    return model.transform(assembled_data).select(
        *dataset.columns, vector_to_array("probability")[1].alias("p_invalid")
    )


def exchange_traffic_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    withhold_from: float = 0.5,
) -> DataFrame:
    """Score each placement and exchange site with the probability that an audit would find its traffic invalid.

    Writes ``predictions``, and ``evaluation`` with the precision and recall of ``withhold`` on a
    holdout set of a quarter of the audits.
    """
    exchange, audits = read_tables(spark, data_dir, "exchange_daily", "traffic_audits")
    scored = with_invalid_probability(build_traffic_features(exchange), audits)
    is_test_row = F.col("held_out") & F.col("audited_invalid").isNotNull()
    true_positives = F.count_if(
        is_test_row & F.col("withhold") & F.col("audited_invalid")
    )
    return evaluate_and_save(
        scored.select(
            *_CODE_SITE_KEY,
            "impressions",
            *_FEATURE_COLUMNS,
            "audited_invalid",
            "held_out",
            "p_invalid",
        ).withColumn("withhold", F.col("p_invalid") >= withhold_from),
        get_job_folder(spark, output_dir, "exchange_traffic_scores"),
        precision=F.try_divide(
            true_positives, F.count_if(is_test_row & F.col("withhold"))
        ),
        recall=F.try_divide(
            true_positives, F.count_if(is_test_row & F.col("audited_invalid"))
        ),
    )
