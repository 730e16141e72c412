"""Save a model's predictions together with its evaluation metrics."""

import logging

from pyspark.sql import Column, DataFrame

from spendlens.sinks.tables import write_table

log = logging.getLogger(__name__)


def evaluate_and_save(
    predictions: DataFrame, folder: str, **metrics: Column
) -> DataFrame:
    """Write and return ``predictions``. Also write the aggregate ``metrics`` to ``evaluation`` and log them."""
    stored_predictions = write_table(predictions, folder, "predictions")
    evaluation = stored_predictions.agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    log.info(
        "Evaluation in %s: %s",
        folder,
        write_table(evaluation, folder, "evaluation").first().asDict(),
    )
    return stored_predictions
