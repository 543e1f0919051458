"""Evaluation of retrieval and answer quality against the testers' ground-truth pages and replies."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymill.functions import text
from quaymill.functions.ratios import is_true, ratio_or_zero, rate_where
from quaymill.operators.common.joins import with_shuffle_hint, skew_safe_join
from quaymill.operators.faq.answering import meets_similarity_threshold


def compute_answer_metrics(
    test_questions: DataFrame, hits: DataFrame, answers: DataFrame, documents: DataFrame
) -> DataFrame:
    """Compute retrieval ``hit``, answer relevance and answer faithfulness for each test question.

    ``hit`` is true if the tester's page was retrieved. Relevance is the Dice coefficient between the tokens of the
    answer and the tester's reply. Faithfulness is the fraction of the answer's three-word shingles that appear on the
    tester's page.
    """
    retrieved_pages = hits.groupBy("question_id").agg(
        F.collect_set("page_id").alias("pages_found")
    )
    page_shingles = documents.join(
        test_questions.select(F.col("tester_page_id").alias("page_id")),
        "page_id",
        "left_semi",
    ).select(
        F.col("page_id").alias("tester_page_id"),
        text.shingle_hashes(text.tokenize("text"), 3).alias("page_runs"),
    )
    token_columns = {
        "said": text.distinct_tokens("answer"),
        "expected": text.distinct_tokens("tester_reply"),
        "runs": text.shingle_hashes(text.tokenize("answer"), 3),
    }
    relevance = ratio_or_zero(
        2 * text.intersection_size("said", "expected"),
        F.size("said") + F.size("expected"),
    )
    shared_shingle_count = text.intersection_size(
        F.coalesce("page_runs", F.array()), "runs"
    )
    with_answers = test_questions.join(
        answers.select("question_id", "answered", "answer"), "question_id"
    )
    return (
        skew_safe_join(
            with_answers.join(retrieved_pages, "question_id", "left"),
            page_shingles,
            ["tester_page_id"],
            "left",
        )
        .withColumns(token_columns)
        .select(
            "question_id",
            "org_id",
            "answered",
            is_true(F.array_contains("pages_found", F.col("tester_page_id"))).alias(
                "hit"
            ),
            F.when(F.col("tester_reply").isNotNull(), relevance).alias("relevance"),
            F.try_divide(shared_shingle_count, F.size("runs")).alias("faithfulness"),
        )
    )


def evaluate_rag(metrics: DataFrame) -> DataFrame:
    """Aggregate the per-question metrics by organisation."""
    return metrics.groupBy("org_id").agg(
        F.count("*").alias("questions"),
        F.count_if("answered").alias("answered"),
        F.avg(F.col("hit").cast("int")).alias("hit_rate"),
        F.avg("relevance").alias("relevance"),
        F.avg("faithfulness").alias("faithfulness"),
    )


def sweep_guardrail_thresholds(
    questions: DataFrame, hits: DataFrame, step_pct: int = 5
) -> DataFrame:
    """Return answered and declined question counts and citation accuracy for thresholds from 0 to 100%.

    All thresholds are evaluated in a single pass.
    """
    is_labelled = F.col("tester_page_id").isNotNull()
    is_correct = F.col("tester_page_id") == F.col("page_id")
    thresholds = F.sequence(F.lit(0), F.lit(100), F.lit(step_pct))
    num_thresholds_met = F.size(
        F.filter(
            thresholds,
            lambda percent: meets_similarity_threshold(F.col("score"), percent / 100),
        )
    )
    counts = (
        questions.join(hits.filter(F.col("hit_rank") == 1), "question_id", "left")
        .groupBy(num_thresholds_met.alias("cleared"))
        .agg(
            F.count("*").alias("questions"),
            F.count_if(is_labelled).alias("tested"),
            F.count_if(is_correct).alias("correct"),
        )
    )
    meets_threshold = F.col("position") < F.col("cleared")

    def sum_where(count_column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(count_column)).otherwise(0))

    # An all-zero row keeps every threshold in the result when there are no questions.
    zero_row = questions.sparkSession.range(1, numPartitions=1).select(
        *[F.lit(0)] * len(counts.columns)
    )
    return (
        counts.union(zero_row)
        .select("*", F.posexplode(thresholds).alias("position", "threshold_pct"))
        .groupBy("threshold_pct")
        .agg(
            sum_where("questions", meets_threshold).alias("answered"),
            sum_where("questions", ~meets_threshold).alias("declined"),
            sum_where("tested", meets_threshold).alias("tested"),
            sum_where("correct", meets_threshold).alias("correct"),
        )
        .withColumn("accuracy", F.try_divide("correct", "tested"))
    )


def compare_rankings(
    test_questions: DataFrame, rankings: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the top-1 hit rate, overall hit rate and mean reciprocal rank of the tester's page for each ranking."""
    hits_by_method = [
        hits.select("question_id", "page_id", "hit_rank", F.lit(name))
        for name, hits in rankings.items()
    ]
    hits = reduce(DataFrame.union, hits_by_method).toDF(
        "question_id", "tester_page_id", "hit_rank", "method"
    )
    return (
        test_questions.select(
            "question_id",
            "tester_page_id",
            F.explode(F.lit(list(rankings))).alias("method"),
        )
        .join(
            with_shuffle_hint(hits), ["question_id", "tester_page_id", "method"], "left"
        )
        .groupBy("question_id", "tester_page_id", "method")
        .agg(F.min("hit_rank").alias("found_at"))
        .groupBy("method")
        .agg(
            F.count("*").alias("questions"),
            rate_where(F.col("found_at") == 1).alias("first_hit_rate"),
            rate_where(F.isnotnull("found_at")).alias("hit_rate"),
            F.avg(ratio_or_zero(F.lit(1), "found_at")).alias("mean_reciprocal_rank"),
        )
    )
