"""Persistence for trained models."""

from __future__ import annotations

from typing import TypeVar

from pyspark.ml.util import MLWritable

from ticketmill.sources.run_log import Run
from ticketmill.sources.warehouse import Warehouse

Trained = TypeVar("Trained", bound=MLWritable)


def save_and_reload(warehouse: Warehouse, run: Run, model: Trained) -> Trained:
    """Save a run's model and return the reloaded copy, so scoring uses the persisted model."""
    path = warehouse.path(f"models.{run.stage}.run_{run.run_id}")
    model.save(path)
    run.details["model_path"] = path
    return type(model).load(path)
