"""Predict a placement's click rate before it has run.

Channel, targeting, size, supplier and site have multiplicative effects, so the log rate is fitted by
ridge regression. Feature hashing bounds the model size regardless of the number of sites, and
means unseen values have no effect.
"""

import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.measures import totals
from spendlens.functions.names import get_name_field, split_placement_name
from spendlens.operators.delivery import CODE_KEYS, served_rows
from spendlens.operators.joins import join_matching_nulls
from spendlens.plans.models.evaluation import evaluate_and_save
from spendlens.sources.tables import read_table
from spendlens.workspace import checkpointed, get_job_folder

CUTOFF = datetime.date(2017, 10, 31)
_NAME_FEATURES = ("channel", "supplier", "targeting", "audience", "size")
_NUM_HASHED_FEATURES = 1 << 16
_RIDGE_PARAMS = {
    "regParam": 0.002,
    "standardization": False,
    "solver": "l-bfgs",
    "maxIter": 30,
    "tol": 1e-4,
}

# Variance of the log rate between similar placements. Caps the sample weight of very large placements.
_PLACEMENT_VARIANCE = 0.05


def _with_features(placements: DataFrame) -> DataFrame:
    return placements.withColumns(
        {
            field: get_name_field(split_placement_name("placement"), field)
            for field in _NAME_FEATURES
        }
    )


def fit_click_model(placements: DataFrame, overall_rate: float) -> PipelineModel:
    """Fit the model on rows of ``advertiser_id``, ``placement``, ``site``, ``impressions`` and ``clicks``."""
    if not overall_rate:
        return PipelineModel(
            [
                SQLTransformer(
                    statement="SELECT *, double('-inf') AS log_rate FROM __THIS__"
                )
            ]
        )
    # Additive smoothing (half a click at the overall rate) avoids log(0) for placements without clicks.
    smoothed_clicks = F.col("clicks") + 0.5
    training_data = _with_features(placements).withColumns(
        {
            "label": F.log(
                smoothed_clicks / (F.col("impressions") + 0.5 / overall_rate)
            ),
            "weight": 1 / (1 / smoothed_clicks + _PLACEMENT_VARIANCE),
        }
    )
    feature_columns = ["advertiser_id", "site", *_NAME_FEATURES]
    stages = [
        FeatureHasher(
            inputCols=feature_columns,
            categoricalCols=feature_columns,
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        ),
        LinearRegression(weightCol="weight", predictionCol="log_rate", **_RIDGE_PARAMS),
    ]
    return Pipeline(stages=stages).fit(training_data)


def with_predicted_rate(model: PipelineModel, placements: DataFrame) -> DataFrame:
    """Add ``predicted_rate`` to rows of ``advertiser_id``, ``placement`` and ``site``."""
    scored = model.transform(_with_features(placements))
    return scored.select(
        *placements.columns,
        F.least(F.exp("log_rate"), F.lit(1.0)).alias("predicted_rate"),
    )


def predict_placement_click_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime.date = CUTOFF,
) -> DataFrame:
    """Predict the click rate of placements that first ran after ``cutoff``, from names and sites alone.

    Writes ``model``, for ``PipelineModel.load`` and :func:`with_predicted_rate`; ``predictions``;
    and ``evaluation`` with the absolute error in clicks of the model and of an overall-rate baseline.
    """
    folder = get_job_folder(spark, output_dir, "predict_placement_click_rate")
    placements = checkpointed(
        read_table(spark, data_dir, "ad_server_daily")
        .filter("report_date IS NOT NULL AND placement IS NOT NULL")
        .filter("impressions > 0 AND clicks BETWEEN 0 AND impressions")
        .groupBy(
            "advertiser_id",
            "placement",
            "site",
            (F.col("report_date") <= F.lit(cutoff)).alias("is_past"),
        )
        .agg(*totals("impressions", "clicks"))
        .transform(served_rows)
    )
    training_placements = placements.filter("is_past")
    overall_rate = (
        training_placements.agg(F.sum("clicks") / F.sum("impressions")).first()[0]
        or 0.0
    )
    model = fit_click_model(training_placements, overall_rate)
    model.write().overwrite().save(f"{folder}/model")

    new_placements = join_matching_nulls(
        placements,
        training_placements.select(*CODE_KEYS).distinct(),
        CODE_KEYS,
        "left_anti",
    )
    # Weight sites equally, since their delivery volumes are unknown before the placement runs.
    predictions = (
        with_predicted_rate(model, new_placements)
        .groupBy(*CODE_KEYS)
        .agg(
            *totals("impressions", "clicks"),
            F.round(F.avg("predicted_rate"), 9).alias("predicted_rate"),
        )
    )
    return evaluate_and_save(
        predictions,
        folder,
        model_error=F.sum(
            F.abs(F.col("clicks") - F.col("impressions") * F.col("predicted_rate"))
        ),
        baseline_error=F.sum(
            F.abs(F.col("clicks") - F.col("impressions") * overall_rate)
        ),
    )
