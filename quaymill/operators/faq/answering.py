"""Generate answers with citations from ranked chunks."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaymill.concurrency import run_concurrently
from quaymill.functions import text
from quaymill.functions.backends import LanguageModel, call_backend
from quaymill.functions.vectors import Embedder, hashed_token_counts
from quaymill.operators.faq import retrieval
from quaymill.operators.faq.chunking import CHUNK_KEY
from quaymill.operators.faq.retrieval import PairScorer, question_overlap
from quaymill.operators.faq.tiles import SCORE_DECIMALS
from quaymill.sources.workspace import checkpoint_reliably

AnswerWriter = Callable[[Column, Column], Column]
"""Maps a prompt and the top-ranked chunk's answer to a struct with the response ``text`` or an ``error``."""

MIN_SIMILARITY = 0.4

CONTEXT_LINE = "[{rank}] Q: {question} A: {answer}"
ANSWERING_PROMPT = "Answer only from the context. If the answer is not there, say so.\n{context}\nQuestion: {text}"


def quote_best_answer(prompt: Column, best_answer: Column) -> Column:
    """Default answer writer that needs no model. Returns the top-ranked chunk's answer verbatim."""
    return F.struct(
        best_answer.alias("text"), F.lit(None).cast("string").alias("error")
    )


def make_llm_answer_writer(model: LanguageModel) -> AnswerWriter:
    """Create an answer writer that sends the prompt to a language model."""
    return lambda prompt, best_answer: call_backend(model, prompt)


def meets_similarity_threshold(score: Column, threshold: Column | float) -> Column:
    """Return whether a cosine similarity is at least ``threshold``, rounding first to ignore floating-point error."""
    return F.round(score, SCORE_DECIMALS) >= threshold


def _get_best_scores(hits: DataFrame) -> DataFrame:
    return hits.groupBy("question_id").agg(F.max("score").alias("best_score"))


def apply_similarity_guardrail(
    hits: DataFrame, threshold: float = MIN_SIMILARITY
) -> DataFrame:
    """Keep all hits of questions whose best score meets ``threshold``. The rest are declined to avoid guessing."""
    best_score = F.max("score").over(Window.partitionBy("question_id"))
    return (
        hits.withColumn("_best", best_score)
        .filter(meets_similarity_threshold(F.col("_best"), threshold))
        .drop("_best")
    )


def assemble_context(
    questions: DataFrame,
    hits: DataFrame,
    chunks: DataFrame,
    template: str = ANSWERING_PROMPT,
) -> DataFrame:
    """For each question with hits, return ``chunk_count``, a ``prompt`` and its chunks in rank order as ``found``."""

    def format_hit(hit: Column) -> Column:
        return text.fill_template(
            CONTEXT_LINE,
            rank=hit["hit_rank"],
            question=hit["question"],
            answer=hit["answer"],
        )

    context = F.array_join(F.transform("found", format_hit), "\n")
    return (
        hits.join(chunks.select(*CHUNK_KEY, "question", "answer"), list(CHUNK_KEY))
        .groupBy("question_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("hit_rank", *CHUNK_KEY, "question", "answer"))
            ).alias("found")
        )
        .join(questions.select("question_id", "text"), "question_id")
        .select(
            "question_id",
            F.size("found").alias("chunk_count"),
            text.fill_template(template, context=context, text=F.col("text")).alias(
                "prompt"
            ),
            "found",
        )
    )


def _generate_answers(
    questions: DataFrame,
    vector_hits: DataFrame,
    prompts: DataFrame,
    writer: AnswerWriter,
) -> DataFrame:
    """Return every question's outcome. Only those with a prompt go to the writer; failed calls count as unanswered."""
    top_hit = F.col("found")[0]
    responses = prompts.withColumn(
        "reply", writer(F.col("prompt"), top_hit["answer"])
    ).select(
        "question_id",
        F.col("reply.text").alias("answer"),
        *[
            F.when(F.col("reply.text").isNotNull(), top_hit[name]).alias(name)
            for name in CHUNK_KEY
        ],
        "reply.error",
    )
    return (
        questions.join(_get_best_scores(vector_hits), "question_id", "left")
        .join(responses, "question_id", "left")
        .withColumn("answered", F.col("answer").isNotNull())
        .select(
            "question_id",
            "org_id",
            "asked_at",
            "answered",
            "best_score",
            "answer",
            *CHUNK_KEY,
            "error",
        )
    )


def answer_from_hits(
    questions: DataFrame,
    hits: DataFrame,
    index: DataFrame,
    writer: AnswerWriter = quote_best_answer,
    threshold: float = MIN_SIMILARITY,
) -> DataFrame:
    """Answer each question from its cosine similarity hits, citing the top hit, or decline it."""
    prompts = assemble_context(
        questions, apply_similarity_guardrail(hits, threshold), index
    )
    return _generate_answers(questions, hits, prompts, writer)


def answer_questions(
    questions: DataFrame,
    index: DataFrame,
    writer: AnswerWriter = quote_best_answer,
    embedder: Embedder = hashed_token_counts,
    threshold: float = MIN_SIMILARITY,
) -> DataFrame:
    """Embed each question, retrieve chunks, apply the guardrail and generate an answer with a citation."""
    hits = checkpoint_reliably(
        retrieval.cosine_topk(questions, index, embedder=embedder)
    )
    return answer_from_hits(questions, hits, index, writer, threshold)


def answer_with_refinements(
    questions: DataFrame,
    index: DataFrame,
    glossary: DataFrame,
    writer: AnswerWriter = quote_best_answer,
    embedder: Embedder = hashed_token_counts,
    scorer: PairScorer = question_overlap,
    threshold: float = MIN_SIMILARITY,
) -> DataFrame:
    """Like ``answer_questions``, but with synonym expansion, product filtering, hybrid search and reranking."""
    expanded = retrieval.expand_queries(
        questions.drop("tester_page_id", "tester_reply"), glossary
    )
    checkpointed = checkpoint_reliably(expanded)
    queries = checkpointed.withColumn(
        "text", text.tokens_to_text(F.array_join("terms", " "))
    )
    vector_hits, keyword_hits = run_concurrently(
        questions.sparkSession,
        lambda: checkpoint_reliably(
            retrieval.filtered_topk(queries, index, embedder=embedder)
        ),
        lambda: retrieval.keyword_search(queries, index, by_product=True),
    )
    answerable_ids = vector_hits.filter(
        meets_similarity_threshold(F.col("score"), threshold)
    ).select("question_id")
    fused_hits = retrieval.hybrid_search(keyword_hits, vector_hits).join(
        answerable_ids, "question_id", "left_semi"
    )
    prompts = assemble_context(
        checkpointed, retrieval.rerank(fused_hits, queries, index, scorer), index
    )
    return _generate_answers(checkpointed, vector_hits, prompts, writer)


def daily_answer_counts(answers: DataFrame) -> DataFrame:
    """Count answered and declined questions per organisation and ``asked_on`` date."""
    return answers.groupBy("org_id", "asked_on").agg(
        F.count("*").alias("questions"),
        F.count_if("answered").alias("answered"),
        F.count_if(~F.col("answered")).alias("declined"),
        F.avg("best_score").alias("mean_best_score"),
    )
