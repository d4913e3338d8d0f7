"""Regularised linear models shared by all financial predictions."""

import logging
from collections.abc import Callable

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, lit

from filmloom.workspace import ScratchSpace

log = logging.getLogger(__name__)

# Number of tag hash buckets. Feature hashing keeps the model size fixed without dropping any tags.
NUM_TAG_FEATURES = 2**14
_OPTIONS = {"standardization": False, "maxIter": 1000}


def for_numbers(films: int) -> Estimator:
    """Build a ridge regression estimator whose L2 penalty is equivalent to ten extra films with zero effect.

    Features are not standardised, since that would leave the rarest tags almost unregularised.
    """
    return LinearRegression(
        regParam=10 / films,
        solver="l-bfgs",
        tol=1e-4,
        predictionCol="effect",
        **_OPTIONS
    )


def for_yes_or_no(films: int) -> Estimator:
    """Build a logistic regression estimator with L2 regularisation similar to `for_numbers`."""
    return LogisticRegression(
        regParam=4 / films, tol=1e-3, probabilityCol="", **_OPTIONS
    )


def fit(
    examples: DataFrame, estimator_factory: Callable[[int], Estimator]
) -> PipelineModel:
    """Fit a model that predicts `label` from `tags` and `figures`, using rows whose `data_role` is `train`.

    If there are no training rows, the returned model predicts an `effect` of 0 for every film.
    """
    train = _with_feature_vector(examples.filter("data_role = 'train'")).select(
        "tags", "figures", "label"
    )
    train_count = train.count()
    if not train_count:
        log.warning("There are no films to learn from; the model is neutral")
        return PipelineModel(
            [SQLTransformer(statement="SELECT *, 0D AS effect FROM __THIS__")]
        )
    hashing_tf = HashingTF(
        inputCol="tags", outputCol="tag_counts", numFeatures=NUM_TAG_FEATURES
    )
    assembler = VectorAssembler(
        inputCols=["figures", "tag_counts"], outputCol="features"
    )
    assembled = assembler.transform(hashing_tf.transform(train))
    with ScratchSpace() as scratch:
        # The input plan is serialised on every iteration, so truncate its lineage and drop per-feature metadata.
        stored = scratch.store(
            assembled.withMetadata("features", {}).select("features", "label")
        )
        return PipelineModel(
            [hashing_tf, assembler, estimator_factory(train_count).fit(stored)]
        )


def with_effect(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add the predicted `effect` (a logarithm or log-odds), clipped so that its exponential is finite."""
    scored = model.transform(_with_feature_vector(examples))
    effect = (
        col("effect")
        if "effect" in scored.columns
        else vector_to_array(col("rawPrediction"))[1]
    )
    return scored.withColumn("effect", greatest(least(effect, lit(30.0)), lit(-30.0)))


def _with_feature_vector(examples: DataFrame) -> DataFrame:
    return examples.withColumn("figures", array_to_vector(col("figures")))
