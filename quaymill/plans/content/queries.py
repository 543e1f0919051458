"""Queries on the topic sheet and the stored posts."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymill.operators.content import publishing, quality
from quaymill.operators.content.duplicates import NearDuplicateFinder
from quaymill.plans.content import jobs
from quaymill.plans.content.jobs import read_posts
from quaymill.sources.sheet import read_sheet
from quaymill.sources.workspace import create_scratch_folder

# Queries use a fixed run date so that their results are reproducible; jobs take the date as an argument.
RUN_DATE = dt.date(2025, 7, 20)
TOPIC_BATCH_SIZE = 100


def pending_topic_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topics that have no post yet, each with its writing prompt."""
    return publishing.render_prompts(
        publishing.get_pending_topics(read_sheet(spark, data_dir))
    )


def next_topic_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next ``TOPIC_BATCH_SIZE`` pending topics in sheet order."""
    return publishing.select_next_batch(
        publishing.get_pending_topics(read_sheet(spark, data_dir)), TOPIC_BATCH_SIZE
    )


def generate_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a draft for each pending topic, or the writer's error if generation failed."""
    return jobs.draft_posts(
        spark, data_dir, create_scratch_folder(spark, "drafts")
    ).drop("topic")


def content_publish_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the publishing job and return every sheet row with its outcome."""
    sheet = jobs.publish_posts(
        spark, data_dir, create_scratch_folder(spark, "publish"), RUN_DATE
    )
    return sheet.select("row_index", "status", "stage", "updated_date", "blog_link")


def content_error_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that failed in a publishing run, with the stage and the error."""
    return publishing.build_error_log(
        jobs.publish_posts(
            spark, data_dir, create_scratch_folder(spark, "publish"), RUN_DATE
        )
    )


def content_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the completed, failed and skipped rows in a publishing run."""
    return publishing.summarise_run(
        jobs.publish_posts(
            spark, data_dir, create_scratch_folder(spark, "publish"), RUN_DATE
        )
    )


def write_back_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sheet with links for pending rows backfilled from stored posts."""
    return jobs.restore_links(
        spark, data_dir, create_scratch_folder(spark, "links"), RUN_DATE
    )


def post_structure_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each post's word count against the target range, and count its Markdown headings."""
    metrics = quality.check_headings(
        quality.check_word_count(read_posts(spark, data_dir))
    )
    return metrics.select(
        "post_id", "word_count", "in_band", "heading_count", "has_headings"
    )


def post_readability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's Flesch reading ease with its word, sentence and syllable counts."""
    metrics = quality.compute_readability(read_posts(spark, data_dir))
    return metrics.select("post_id", "words", "sentences", "syllables", "flesch")


def post_keyword_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's topic keyword coverage and missing keywords."""
    metrics = quality.compute_keyword_coverage(read_posts(spark, data_dir))
    return metrics.select("post_id", "keywords", "covered", "coverage", "missing")


def post_groundedness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each post's sentences that are supported by its source text."""
    metrics = quality.compute_groundedness(read_posts(spark, data_dir))
    return metrics.select(
        "post_id", F.col("statements").alias("sentences"), "supported", "groundedness"
    )


def post_rubric_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's four rubric scores, flagging posts with any low score."""
    scored = quality.score_with_rubric(
        quality.compute_quality_metrics(read_posts(spark, data_dir))
    )
    return scored.select("post_id", *quality.RUBRIC, "flagged")


def post_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of posts that share at least 80% of their five-word shingles."""
    return NearDuplicateFinder(read_posts(spark, data_dir)).near_duplicates()


def post_near_duplicates_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate pairs with MinHash, which is cheaper than the exact search but may miss a few."""
    return NearDuplicateFinder(read_posts(spark, data_dir)).likely_near_duplicates()


def post_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the posts in the reproducible 7.5% sample for manual review."""
    posts = jobs.draw_audit_sample(
        spark, data_dir, create_scratch_folder(spark, "audit")
    )
    return posts.select("post_id", "created_at", "sampled")


def post_quality_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's quality check results and whether it needs manual review."""
    scores = jobs.review_posts(spark, data_dir, create_scratch_folder(spark, "review"))
    check_columns = (
        "in_band",
        "has_headings",
        "flesch",
        "coverage",
        "groundedness",
        "lowest_score",
        "duplicate_of",
    )
    return scores.select("post_id", *check_columns, "needs_review", "sampled")


def judge_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the rubric's verdicts and the human auditors'."""
    return quality.compute_judge_calibration(
        quality.score_with_rubric(
            quality.compute_quality_metrics(read_posts(spark, data_dir))
        )
    )


def judge_learned_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that an auditor would accept each post."""
    return jobs.predict_verdicts(
        spark, data_dir, create_scratch_folder(spark, "verdicts")
    )
