"""Persistence of model predictions and their evaluation metrics."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from faunalake.scratch import new_scratch_path
from faunalake.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def store_with_evaluation(
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    output_dir: str | None,
) -> DataFrame:
    """Write the `predictions` and `evaluation` tables to `output_dir` and log the metrics."""
    spark = predictions.sparkSession
    output_dir = output_dir or new_scratch_path(spark, "model")
    stored = VersionedTable(spark, f"{output_dir}/predictions").replace(predictions)
    evaluation = VersionedTable(spark, f"{output_dir}/evaluation").replace(
        evaluate(stored)
    )
    log.info("held-out evaluation in %s: %s", output_dir, evaluation.first().asDict())
    return stored
