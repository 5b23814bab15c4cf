"""Fitted models of Spark's machine-learning library, made fit to travel."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ledgerlake.session import scratch_dir


def without_summary(spark: SparkSession, model):
    """The model stored and read again, which leaves out its training summary.

    The summary refers to the session.  Once a session has observed a metric,
    that reference cannot be sent to tasks, and scoring with the model fails.
    """
    folder = scratch_dir(spark, "model")
    model.write().save(folder)
    return type(model).load(folder)
