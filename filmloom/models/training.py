"""Shared utilities for model training jobs."""

import logging
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from filmloom.location import validate_output_path

log = logging.getLogger(__name__)


class Trained(NamedTuple):
    """A fitted model, its predictions for all films, and its test set metrics."""

    model: PipelineModel
    estimates: DataFrame
    quality: dict[str, float | None]

    def report(self, name: str) -> "Trained":
        """Log the test set metrics."""
        log.info("Quality of %s on the test films: %s", name, self.quality)
        return self

    def save(self, folder: str, name: str) -> "Trained":
        """Save the model to `<folder>/<name>` for `PipelineModel.load`, overwriting any existing model."""
        path = validate_output_path(
            self.estimates.sparkSession, folder, name, parts=("metadata", "stages")
        )
        self.model.write().overwrite().save(path)
        return self


def train_test_split_by_id() -> Column:
    """Return a deterministic split: `test` for film ids divisible by 5 and `train` otherwise."""
    return expr("if(id % 5 = 0, 'test', 'train')")
