"""Learned failure analytics as jobs over a folder of raw inputs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwatch.operators import learning
from runwatch.plans.inputs import Inputs
from runwatch.sources import work_folder

log = logging.getLogger(__name__)


def _save_metrics(spark: SparkSession, purpose: str, metrics: dict[str, float]) -> str:
    path = work_folder(spark, purpose) + "/metrics"
    rows = [(k, float(v)) for k, v in metrics.items()]
    spark.createDataFrame(rows, "metric STRING, value DOUBLE").coalesce(1).write.mode("overwrite").json(path)
    return path


def error_code_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted error codes for failed runs that arrived without one.

    The hold-out accuracy is logged and written next to the run's metrics;
    the predictions carry it as DataFrame-level metadata on ``confidence``.
    """
    result = learning.error_code_classifier(Inputs(spark, folder).runs)
    path = _save_metrics(spark, "error_code_classifier", {"holdout_accuracy": result.holdout_accuracy})
    log.warning("error_code_classifier hold-out accuracy %.4f (metrics at %s)", result.holdout_accuracy, path)
    meta = {"holdout_accuracy": result.holdout_accuracy, "labels": ",".join(result.labels)}
    return result.predictions.withColumn("confidence", F.col("confidence").alias("confidence", metadata=meta))


def error_message_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Failure-message signatures with the codes, jobs and runs behind them."""
    return learning.error_message_clusters(Inputs(spark, folder).runs)


def run_failure_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Each catalogued job's probability of failing on its next run, highest first."""
    i = Inputs(spark, folder)
    result = learning.run_failure_risk_model(i.lean_runs, i.jobs)
    path = _save_metrics(spark, "run_failure_risk_model", {"holdout_auc": result.holdout_auc})
    log.warning("run_failure_risk_model hold-out AUC %.4f (metrics at %s)", result.holdout_auc, path)
    return result.scores.orderBy(F.desc("failure_probability"), "job_id")
