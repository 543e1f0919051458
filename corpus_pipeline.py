"""Corpus pipeline: drop toxic, duplicate and contaminated documents, redact secrets and encode the rest as token ids.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input directory with the tables ``documents``,
``labels`` and ``benchmark``. All stages but the last preserve the input schema. Null and empty texts pass every stage
and produce no token ids, other duplicate rows are deduplicated in the second stage, and empty input gives empty output.
Long texts are not truncated. If ``labels`` or ``benchmark`` is empty, the stage that depends on it drops nothing.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from quaymill.cli import main
from quaymill.llm import jobs, queries
from quaymill.llm.common.frames import (
    SMALL_BATCH_SETTINGS,
    keeps_only_result,
    step_settings,
)
from quaymill.llm.contamination.benchmarks import drop_contaminated
from quaymill.llm.credentials import redact_secrets
from quaymill.llm.similarity.jaccard import drop_near_duplicates
from quaymill.llm.toxicity import drop_toxic

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Apply ``SMALL_BATCH_SETTINGS`` before a stage. They are not restored, as its lazy plan only runs on write."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        for key, value in SMALL_BATCH_SETTINGS.items():
            spark.conf.set(key, value)
        return stage(spark, docs, sf_dir)

    return run_stage


@in_small_batches
def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


@in_small_batches
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id from each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


@in_small_batches
def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark."""
    return drop_contaminated(docs, queries.read(spark, sf_dir, "benchmark"))


@in_small_batches
def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets except widely copied example values."""
    return redact_secrets(docs)


@in_small_batches
def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded text."""
    return queries.round_trip_tokens(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("bpe", encode_tokens),
]


@keeps_only_result
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = queries.read(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with step_settings(spark):
        for stage in upstream_stages:
            docs = keeps_only_result(stage)(spark, docs, sf_dir)
        return final_stage(spark, docs, sf_dir)


def prepare_corpus(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Run all stages and write the ``token_ids`` table."""
    return jobs.write(run(spark, input_dir), output_dir, "token_ids")


if __name__ == "__main__":
    main(jobs=[prepare_corpus])
