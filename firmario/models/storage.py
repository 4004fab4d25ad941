"""Persistence for trained models."""

from __future__ import annotations

from typing import TypeVar

from pyspark.ml import Model
from pyspark.sql import SparkSession

from firmario.workspace import new_output_path

Fitted = TypeVar("Fitted", bound=Model)


def save_and_reload_model(
    spark: SparkSession, model: Fitted, folder: str | None = None
) -> Fitted:
    """Save a model to a new folder and return the reloaded copy.

    Use the copy for scoring: it omits the training summary, which references the Spark session and cannot always be
    serialised for tasks.
    """
    folder = folder or new_output_path(spark, "model")
    model.save(folder)
    return type(model).load(folder)
