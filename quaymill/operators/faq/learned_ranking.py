"""A logistic regression reranker trained on the testers' ground-truth pages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaymill.functions.text import distinct_tokens, jaccard, intersection_size
from quaymill.operators.common.logistic import LogisticModel
from quaymill.operators.faq.chunking import CHUNK_KEY

RERANKER_FEATURES = (
    "fused_rank",
    "cosine",
    "keyword_strength",
    "keyword_lead",
    "question_overlap",
    "answer_overlap",
    "same_product",
    "other_product",
)


def build_candidate_features(
    fused_hits: DataFrame, questions: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Compute reranker features for hybrid-search hits, with a ``relevant`` label for labelled questions."""
    question_fields = questions.select(
        "question_id", "asked_at", "product", "tester_page_id", "text"
    )
    chunk_fields = chunks.select(
        *CHUNK_KEY, F.col("product").alias("chunk_product"), "question", "answer"
    )
    query_tokens = distinct_tokens("text")
    features = {
        "fused_rank": 1 / F.col("hit_rank"),
        "cosine": F.col("vector_score"),
        "keyword_strength": F.log1p("keyword_score"),
        "keyword_lead": F.try_divide("keyword_score", "best_keyword_score"),
        "question_overlap": jaccard(query_tokens, distinct_tokens("question")),
        "answer_overlap": F.try_divide(
            intersection_size(query_tokens, distinct_tokens("answer")),
            F.size(query_tokens),
        ),
        "same_product": F.col("product") == F.col("chunk_product"),
        "other_product": F.col("product") != F.col("chunk_product"),
    }
    return (
        fused_hits.withColumn(
            "best_keyword_score",
            F.max("keyword_score").over(Window.partitionBy("question_id")),
        )
        .join(question_fields, "question_id")
        .join(chunk_fields, list(CHUNK_KEY))
        .select(
            "question_id",
            *CHUNK_KEY,
            "asked_at",
            F.col("hit_rank").alias("first_rank"),
            (F.col("page_id") == F.col("tester_page_id")).cast("int").alias("relevant"),
            *[
                F.coalesce(features[name].cast("double"), F.lit(0.0)).alias(name)
                for name in RERANKER_FEATURES
            ],
        )
    )


def train_reranker(candidates: DataFrame) -> LogisticModel:
    """Fit the reranker on the candidate features of labelled questions."""
    return LogisticModel.fit(
        candidates.dropna(subset=["relevant"]), RERANKER_FEATURES, "relevant"
    )


def apply_reranker(model: LogisticModel, candidates: DataFrame) -> DataFrame:
    """Predict each candidate's ``relevance`` and assign a new ``hit_rank``. Ties keep their original order."""
    relevance_window = Window.partitionBy("question_id").orderBy(
        F.desc("relevance"), "first_rank"
    )
    scored = candidates.select(
        "question_id", *CHUNK_KEY, "first_rank", model.probability().alias("relevance")
    )
    return scored.withColumn("hit_rank", F.row_number().over(relevance_window))
