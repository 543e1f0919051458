"""Predict an auditor's verdict on a post from its automated quality checks."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymill.concurrency import run_concurrently
from quaymill.operators.common.logistic import LogisticModel
from quaymill.operators.content.quality import is_audited
from quaymill.sources.workspace import materialized


def build_verdict_features() -> dict[str, Column]:
    """Build non-null features in the range [0, 1] from a post's quality metrics and ``duplicate_of``."""
    features = {
        "x_in_band": F.col("in_band"),
        "x_has_headings": F.col("has_headings"),
        "x_headings": F.least("heading_count", F.lit(4)) / 4,
        "x_flesch": F.least(F.greatest("flesch", F.lit(0)), F.lit(100)) / 100,
        "x_coverage": F.col("coverage"),
        "x_ungrounded": 1 - F.col("groundedness"),
        "x_duplicate": F.col("duplicate_of").isNotNull(),
    }
    return {
        name: F.coalesce(value.cast("double"), F.lit(0.0))
        for name, value in features.items()
    }


def train_verdict_model(
    post_metrics: DataFrame, num_folds: int = 5
) -> tuple[LogisticModel, DataFrame]:
    """Train a model on all audited posts and return it with every post's ``accept_probability``.

    Audited posts get out-of-fold predictions, which avoids label leakage.
    """
    features = build_verdict_features()
    fold = F.when(is_audited(), F.pmod(F.xxhash64("post_id"), F.lit(num_folds)))
    features_df = post_metrics.withColumns({**features, "fold": fold})
    audited = materialized(
        features_df.filter(is_audited())
        .select(*features, "human_verdict", "fold")
        .hint("rebalance")
    )
    training_sets = [
        audited,
        *[audited.filter(F.col("fold") != fold_id) for fold_id in range(num_folds)],
    ]
    final_model, *fold_models = run_concurrently(
        post_metrics.sparkSession,
        *[
            partial(LogisticModel.fit, train_df, list(features), "human_verdict")
            for train_df in training_sets
        ],
    )
    out_of_fold = [
        F.when(F.col("fold") == fold_id, model.probability())
        for fold_id, model in enumerate(fold_models)
    ]
    probability = F.coalesce(*out_of_fold, final_model.probability())
    return final_model, features_df.select(
        "post_id",
        is_audited().alias("audited"),
        probability.alias("accept_probability"),
    )
