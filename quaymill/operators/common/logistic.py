"""Logistic regression over named feature columns, for small models trained on hand-engineered features."""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymill.sources import files


@dataclass(frozen=True)
class LogisticModel:
    """A logistic model with weights keyed by feature column. Fitted with MLlib and scored as a column expression."""

    weights: dict[str, float]
    intercept: float

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        penalty: float = 0.01,
    ) -> "LogisticModel":
        """Fit a 0/1 ``label_col`` on non-null ``feature_cols``. If a class is missing, fit only the base rate."""
        class_counts = dict(train_df.groupBy(label_col).count().collect())
        if len(class_counts) < 2:
            return cls(
                {},
                math.log((class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1)),
            )
        assembled_df = VectorAssembler(
            inputCols=list(feature_cols), outputCol="features"
        ).transform(train_df)
        model = LogisticRegression(labelCol=label_col, regParam=penalty, tol=1e-4).fit(
            assembled_df.select("features", label_col)
        )
        return cls(
            dict(zip(feature_cols, model.coefficients.toArray().tolist())),
            model.intercept,
        )

    def probability(self) -> Column:
        """Return the predicted probability of label 1 as an expression over the feature columns."""
        margin = sum(
            (weight * F.col(name) for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-margin))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        files.publish_text(
            spark, f"{path}/model.json", json.dumps(asdict(self), indent=1)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LogisticModel":
        """Read a model written by ``save``."""
        return cls(**json.loads(files.read_text(spark, f"{path}/model.json")))
