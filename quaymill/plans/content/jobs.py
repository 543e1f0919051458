"""Jobs that publish posts for the topic sheet and review stored posts."""

import datetime as dt
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymill.concurrency import run_concurrently
from quaymill.operators.content import publishing, quality
from quaymill.operators.content.duplicates import NearDuplicateFinder
from quaymill.operators.content.publishing import (
    PostPublisher,
    PostWriter,
    placeholder_writer,
    table_host,
)
from quaymill.operators.content.quality import Judge, measure_judge
from quaymill.operators.content.verdicts import train_verdict_model
from quaymill.sources.readers import read_table, read_texts
from quaymill.sources.sheet import read_sheet
from quaymill.sources.tables import Artifact, Table
from quaymill.sources.workspace import materialized, releasing_stages

OUTCOME_COLUMNS = ("row_index", "doc_id", "status", "stage", "error", "link")


class Publisher:
    """Drafts and stores posts in an output directory that persists across runs.

    Documents are stored before any link is written, under deterministic keys derived from their sheet row. An
    interrupted run is therefore safe to retry: existing documents are reused rather than regenerated or duplicated.

    ``writer_tasks`` sets how many tasks call the writer and the host concurrently; by default, one per input split.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        writer: PostWriter = placeholder_writer,
        host: PostPublisher = table_host,
        writer_tasks: int | None = None,
    ):
        self.spark = spark
        self.writer = writer
        self.host = host
        self.writer_tasks = writer_tasks
        self.drafts = Table(spark, f"{output_dir}/drafts")
        self.documents = Table(spark, f"{output_dir}/documents")
        self.sheet = Table(spark, f"{output_dir}/sheet")
        self.errors = Table(spark, f"{output_dir}/errors")
        self.setbacks = Table(spark, f"{output_dir}/setbacks")
        self.summary = Table(spark, f"{output_dir}/summary")

    def with_earlier_links(
        self, sheet: DataFrame, row_filter: Column | str = "true"
    ) -> DataFrame:
        """Backfill links and dates from previous runs, in case the input sheet is stale.

        ``row_filter`` is a predicate on ``row_index`` that all input rows must satisfy. Other stored rows are not read.
        """
        if not self.sheet.exists():
            return sheet
        published_links = (
            self.documents.read()
            .filter(row_filter)
            .select("row_index", F.col("link").alias("blog_link"))
        )
        previous_rows = (
            self.sheet.read()
            .filter(row_filter)
            .join(published_links, published_links.columns, "left_semi")
        )
        return publishing.backfill_links(sheet, previous_rows)

    def publish_documents(
        self, pending: DataFrame, row_filter: Column | str = "true"
    ) -> DataFrame:
        """Publish a document for each eligible pending row that lacks one, and return the outcome of every row."""
        pending = pending.withColumn("doc_id", publishing.document_id())
        existing_docs = self.documents.read_or_empty(
            pending.withColumn("link", F.lit(""))
        )
        existing_docs = existing_docs.filter(row_filter).select("doc_id", "link")
        prompts = publishing.render_prompts(
            pending.join(existing_docs, "doc_id", "left_anti")
        )
        if self.writer_tasks:
            prompts = prompts.repartition(self.writer_tasks, "row_index")
        # Write the drafts and read them back so that downstream actions do not call the writer or the host again.
        published = publishing.publish_drafts(
            publishing.generate_drafts(prompts, self.writer), self.host
        )
        drafts = self.drafts.replace(published).read()
        documents = publishing.to_document_rows(drafts).withColumn(
            "run", F.lit(self.drafts.version())
        )
        if not (self.documents.exists() and documents.isEmpty()):
            self.documents.append(documents)
        reused = pending.join(existing_docs, "doc_id").withColumn(
            "status", F.lit("completed")
        )
        return drafts.unionByName(reused, allowMissingColumns=True).select(
            *OUTCOME_COLUMNS
        )

    def run(
        self, sheet: DataFrame, run_date: dt.date, budget: int | None = None
    ) -> DataFrame:
        """Publish all pending rows, or the ``budget`` with the fewest attempts. Return the updated sheet with outcomes."""
        sheet = self.with_earlier_links(sheet)
        pending = publishing.get_pending_topics(sheet)
        if budget is not None:
            failed_attempts = self.setbacks.read_or_empty(
                pending.select(publishing.document_id().alias("doc_id"))
            )
            pending = publishing.select_least_attempted(
                pending, failed_attempts, budget
            )
        outcomes = self.publish_documents(pending)
        run_concurrently(
            self.spark,
            lambda: self.setbacks.append(
                outcomes.filter(F.col("status") != "completed").select("doc_id")
            ),
            lambda: self.sheet.replace(
                publishing.write_back_links(sheet, outcomes, run_date).drop("changed")
            ),
            lambda: self.errors.replace(publishing.build_error_log(outcomes)),
            lambda: self.summary.replace(publishing.summarise_run(outcomes)),
        )
        sheet_with_outcomes = self.sheet.read().join(
            outcomes.drop("doc_id", "link"), "row_index", "left"
        )
        return sheet_with_outcomes.fillna({"status": "untouched"})


def publish_posts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_date: dt.date,
    writer: PostWriter = placeholder_writer,
    host: PostPublisher = table_host,
    writer_tasks: int | None = None,
    budget: int | None = None,
    format: str = "parquet",
) -> DataFrame:
    """Publish a post for each pending topic. Writes ``documents``, ``sheet``, ``errors`` and ``summary``."""
    publisher = Publisher(spark, output_dir, writer, host, writer_tasks)
    return publisher.run(read_sheet(spark, input_dir, format), run_date, budget)


def draft_posts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    writer: PostWriter = placeholder_writer,
    format: str = "parquet",
) -> DataFrame:
    """Run the writer over all pending topics without publishing. Writes drafts and errors to ``drafts``."""
    prompts = publishing.render_prompts(
        publishing.get_pending_topics(read_sheet(spark, input_dir, format))
    )
    return (
        Table(spark, f"{output_dir}/drafts")
        .replace(publishing.generate_drafts(prompts, writer))
        .read()
    )


def restore_links(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_date: dt.date,
    format: str = "parquet",
) -> DataFrame:
    """Backfill the sheet's missing links from stored posts. Writes ``sheet``."""
    links = publishing.get_latest_post_links(read_table(spark, input_dir, "blog_posts"))
    sheet = publishing.write_back_links(
        read_sheet(spark, input_dir, format), links, run_date
    )
    return Table(spark, f"{output_dir}/sheet").replace(sheet).read()


def read_posts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the stored posts for text processing."""
    return read_texts(spark, input_dir, "blog_posts", "post_id", spread_below_mb=512)


def _join_duplicate_of(posts: DataFrame, posts_with_metrics: DataFrame) -> DataFrame:
    """Join ``duplicate_of`` onto the metrics, dropping the text columns first to keep them out of the shuffle."""
    metrics, duplicates = run_concurrently(
        posts.sparkSession,
        lambda: materialized(
            posts_with_metrics.drop("topic", "body", "source_text", "doc_url")
        ),
        lambda: materialized(NearDuplicateFinder(posts).earliest_duplicates()),
    )
    return metrics.join(duplicates, "post_id", "left")


@releasing_stages()
def review_posts(
    spark: SparkSession, input_dir: str, output_dir: str, judge: Judge = measure_judge
) -> DataFrame:
    """Check and score every post. Writes ``scores`` and a ``review_queue`` of flagged and sampled posts."""
    posts = read_posts(spark, input_dir)
    scored = quality.flag_audit_sample(
        quality.score_with_rubric(quality.compute_quality_metrics(posts), judge),
        "post_id",
    )
    reviewed = (
        _join_duplicate_of(posts, scored)
        .withColumn("reasons", quality.review_reasons())
        .withColumn("needs_review", F.size("reasons") > 0)
    )
    scores = Table(spark, f"{output_dir}/scores").replace(reviewed).read()
    reasons = F.when(
        F.col("sampled"), F.array_append("reasons", "random sample")
    ).otherwise(F.col("reasons"))
    queue = scores.filter(F.col("needs_review") | F.col("sampled")).select(
        "post_id", reasons.alias("reasons")
    )
    Table(spark, f"{output_dir}/review_queue").replace(queue)
    return scores


def draw_audit_sample(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    fraction: float = 0.075,
    seed: int = 42,
) -> DataFrame:
    """Flag a reproducible random sample of posts, and write the sampled posts with their text to ``audit_sample``."""
    posts = quality.flag_audit_sample(
        read_table(spark, input_dir, "blog_posts"), "post_id", fraction, seed
    )
    Table(spark, f"{output_dir}/audit_sample").replace(
        posts.filter("sampled").drop("sampled", "human_verdict")
    )
    return posts


@releasing_stages()
def predict_verdicts(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Train a model to predict auditor verdicts from quality metrics. Writes ``verdict_model`` and ``verdicts``."""
    posts = read_posts(spark, input_dir)
    model, verdicts = train_verdict_model(
        _join_duplicate_of(posts, quality.compute_quality_metrics(posts))
    )
    Artifact(spark, f"{output_dir}/verdict_model").save(partial(model.save, spark))
    return Table(spark, f"{output_dir}/verdicts").replace(verdicts).read()
