"""A fixed-size softmax regression over hashed features for text classification, fitted with MLlib."""

import json
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymill.operators.common.joins import repartition_for_fan_out
from quaymill.sources import files
from quaymill.sources.workspace import materialized

NUM_HASH_BUCKETS = 2**16


@dataclass(frozen=True)
class SparseClassifier:
    """Model ``weights`` by hash bucket and class, and per-class ``intercepts``. Features are arrays of 32-bit hashes."""

    weights: np.ndarray
    intercepts: np.ndarray

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        penalty: float,
        steps: int,
        slots: int = NUM_HASH_BUCKETS,
    ) -> "SparseClassifier | None":
        """Fit a zero-based ``label`` on ``features`` with a sample ``weight``. Return None for fewer than two classes.

        Duplicate examples are merged first, so boilerplate costs one row. ``penalty`` is the L2 regularization strength.
        """
        # Each text yields many examples, nearly all distinct. Map-side aggregation would buffer an entire file's worth.
        repartitioned_df = repartition_for_fan_out(train_df, "features")
        deduped_df = materialized(
            repartitioned_df.groupBy("features", "label").agg(
                F.sum("weight").alias("weight")
            )
        )
        min_label, max_label = deduped_df.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            return None
        estimator = LogisticRegression(
            featuresCol="vector",
            weightCol="weight",
            family="multinomial",
            regParam=penalty,
            standardization=False,
            maxIter=steps,
        )
        model = estimator.fit(
            HashingTF(
                inputCol="features", outputCol="vector", numFeatures=slots
            ).transform(deduped_df)
        )
        return cls(
            model.coefficientMatrix.toArray().T.astype(np.float32),
            model.interceptVector.toArray(),
        )

    def slots_of(self, features: Column) -> Column:
        """Map features to hash buckets (row indices of ``weights``), matching MLlib's ``HashingTF``."""
        return F.transform(
            features, lambda feature: F.pmod(F.hash(feature), F.lit(len(self.weights)))
        )

    def margin_function(self) -> Callable[[pa.Array], np.ndarray]:
        """Return an executor-side function that computes per-class logits for each list of hash buckets."""
        broadcast_weights = SparkSession.active().sparkContext.broadcast(self.weights)
        intercepts = self.intercepts

        def compute_margins(slots: pa.Array) -> np.ndarray:
            row_indices = np.repeat(np.arange(len(slots)), slots.value_lengths())
            feature_weights = broadcast_weights.value[slots.flatten().to_numpy()]
            return intercepts + np.column_stack(
                [
                    np.bincount(row_indices, class_weights, len(slots))
                    for class_weights in feature_weights.T
                ]
            )

        return compute_margins

    def with_probability(
        self, df: DataFrame, features: Column, label: int, name: str
    ) -> DataFrame:
        """Add the predicted probability of ``label`` as column ``name``."""
        compute_margins = self.margin_function()

        @F.arrow_udf("double")
        def score(slots: pa.Array) -> pa.Array:
            return pa.array(np.exp(log_softmax(compute_margins(slots))[:, label]))

        return (
            with_non_inlined_column(df, "_slots", self.slots_of(features))
            .withColumn(name, score("_slots"))
            .drop("_slots")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new file."""
        nonzero_buckets = np.flatnonzero(self.weights.any(axis=1))
        arrays = {
            "intercepts": self.intercepts,
            "used": nonzero_buckets,
            "weights": self.weights[nonzero_buckets],
        }
        payload = {
            "slots": len(self.weights),
            **{name: values.tolist() for name, values in arrays.items()},
        }
        files.publish_text(spark, path, json.dumps(payload))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SparseClassifier | None":
        """Read a model written by ``save``, or return None if the file does not exist."""
        if not files.is_file(spark, path):
            return None
        payload = json.loads(files.read_text(spark, path))
        weights = np.zeros((payload["slots"], len(payload["intercepts"])), np.float32)
        weights[payload["used"]] = np.reshape(
            payload["weights"], (-1, weights.shape[1])
        )
        return cls(weights, np.array(payload["intercepts"]))


def with_non_inlined_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column the optimizer cannot inline. Spark fails to plan Python UDFs over some deeply nested lambdas."""
    return df.withColumn(name, F.explode(F.array(value)))


def log_softmax(margins: np.ndarray) -> np.ndarray:
    """Return log-probabilities along the last axis."""
    return margins - np.logaddexp.reduce(margins, axis=-1, keepdims=True)
