"""Queries that train the surge model and evaluate both the model and its heuristic baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymill.functions.dates import month_start
from quaymill.functions.retail import heuristic_surge_score
from quaymill.operators.retail.features import (
    CATEGORICAL_FEATURES,
    LABEL_COLUMN,
    build_surge_features,
)
from quaymill.operators.retail.timeseries import SERIES_DAY_KEY
from quaymill.plans.retail.jobs import read_feeds
from quaymill.sources.workspace import (
    checkpoint_reliably,
    materialized,
    create_scratch_folder,
)

FALSE_NEGATIVE_COSTS = (2, 5, 10, 20, 50)


def _load_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_surge_features(read_feeds(spark, data_dir).without_stock())


def _compute_heuristic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    score = heuristic_surge_score(F.col("active_severity"), F.col("trend"))
    return _load_labelled_features(spark, data_dir).select(
        "date", score.alias("score"), F.col(LABEL_COLUMN).alias("label")
    )
