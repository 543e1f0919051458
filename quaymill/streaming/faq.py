"""Streaming job that answers questions sent to the FAQ bot."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quaymill.functions.dates import ntz_to_date
from quaymill.functions.vectors import Embedder, hashed_token_counts
from quaymill.operators.common.joins import skew_safe_join
from quaymill.operators.faq.answering import (
    AnswerWriter,
    answer_questions,
    daily_answer_counts,
    quote_best_answer,
)
from quaymill.operators.faq.retrieval import deduplicate_questions
from quaymill.plans.faq.jobs import FaqIndex, build_index
from quaymill.sources.readers import stream_table
from quaymill.sources.tables import Table
from quaymill.sources.workspace import checkpoint_reliably, create_scratch_folder
from quaymill.streaming.runner import DailyRecordStore, run_foreach_batch


def answer_batch(
    deliveries: DataFrame,
    index_dir: str,
    output_dir: str,
    writer: AnswerWriter = quote_best_answer,
    embedder: Embedder = hashed_token_counts,
) -> None:
    """Answer a micro-batch's new questions and recompute the daily counts for the dates they were asked."""
    spark = deliveries.sparkSession

    def generate_answers(questions: DataFrame) -> DataFrame:
        questions = checkpoint_reliably(questions)
        org_ids_df = questions.select("org_id").distinct()
        chunks_df = skew_safe_join(
            FaqIndex(spark, index_dir).chunks(), org_ids_df, ["org_id"], "left_semi"
        )
        return answer_questions(questions, chunks_df, writer, embedder).withColumn(
            "asked_on", ntz_to_date("asked_at")
        )

    record_store = DailyRecordStore(
        spark,
        f"{output_dir}/answers",
        f"{output_dir}/daily_counts",
        "question_id",
        "asked_on",
    )
    record_store.add(
        deduplicate_questions(deliveries).withColumn(
            "asked_on", ntz_to_date("asked_at")
        ),
        daily_answer_counts,
        generate_answers,
    )


def answer_arriving_questions(
    spark: SparkSession,
    input_dir: str,
    index_dir: str,
    output_dir: str,
    writer: AnswerWriter = quote_best_answer,
    embedder: Embedder = hashed_token_counts,
    files_per_batch: int | None = None,
) -> None:
    """Answer questions from a stored index as they arrive, maintaining ``answers`` and ``daily_counts``."""
    batch_handler = partial(
        answer_batch,
        index_dir=index_dir,
        output_dir=output_dir,
        writer=writer,
        embedder=embedder,
    )
    run_foreach_batch(
        stream_table(spark, input_dir, "faq_questions", files_per_batch),
        batch_handler,
        output_dir,
    )


def faq_answer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available questions and return the daily answered and declined counts."""
    output_dir = create_scratch_folder(spark, "questions")
    build_index(spark, data_dir, f"{output_dir}/index")
    answer_arriving_questions(spark, data_dir, f"{output_dir}/index", output_dir)
    return Table(spark, f"{output_dir}/daily_counts").read().drop("month_start")
