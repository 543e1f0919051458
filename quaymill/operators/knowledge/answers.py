"""Multi-hop question answering from the chunks that connect a question's entities in the knowledge graph."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaymill.operators.faq.answering import (
    AnswerWriter,
    assemble_context,
    quote_best_answer,
)
from quaymill.operators.faq.chunking import CHUNK_KEY
from quaymill.operators.knowledge.entities import find_cooccurrences, mentions
from quaymill.operators.knowledge.graph import PAIR_KEY, find_shortest_paths
from quaymill.sources.workspace import materialized


def get_chunks_along_paths(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the distinct evidence chunks on the shortest paths between each question's entity ``pairs``.

    ``hit_rank`` orders them by pair and then by position along the path.
    """
    src = F.col("path")[F.col("step")]
    dst = F.col("path")[F.col("step") + 1]
    path_edges = (
        pairs.join(find_shortest_paths(edges, pairs), list(PAIR_KEY))
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("hops") - 1)))
        .withColumn("place", F.struct("entity_a", "entity_b", "step"))
        .withColumns({"entity_a": F.least(src, dst), "entity_b": F.greatest(src, dst)})
    )
    cited_chunks = (
        path_edges.join(edges, list(PAIR_KEY))
        .groupBy("question_id", *CHUNK_KEY)
        .agg(F.min("place").alias("place"))
    )
    hit_rank = F.row_number().over(Window.partitionBy("question_id").orderBy("place"))
    return cited_chunks.select("question_id", hit_rank.alias("hit_rank"), *CHUNK_KEY)


def answer_from_graph(
    questions: DataFrame,
    entities: DataFrame,
    edges: DataFrame,
    chunks: DataFrame,
    writer: AnswerWriter = quote_best_answer,
) -> DataFrame:
    """Return a ``prompt``, an ``answer`` and the cited chunks for every question that mentions multiple entities.

    The default writer concatenates the chunks' answers. Questions whose entities are not connected are never passed
    to the writer, and a failed reply has an ``error`` and a null answer.
    """
    question_texts = questions.select("question_id", "org_id", "text")
    pairs = materialized(
        find_cooccurrences(mentions(question_texts, entities), ["question_id"])
    )
    contexts = assemble_context(questions, get_chunks_along_paths(pairs, edges), chunks)
    replies = contexts.withColumn(
        "reply", writer(F.col("prompt"), F.array_join("found.answer", " "))
    )
    return (
        pairs.select("question_id")
        .distinct()
        .join(replies, "question_id", "left")
        .select(
            "question_id",
            F.col("reply.text").isNotNull().alias("answered"),
            *[
                F.coalesce(f"found.{name}", F.array()).alias(f"{name}s")
                for name in CHUNK_KEY
            ],
            "prompt",
            F.col("reply.text").alias("answer"),
            "reply.error",
        )
    )
