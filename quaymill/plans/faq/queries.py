"""Queries over FAQ pages and user questions. Retrieval is always scoped to the question's organisation."""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymill.functions.vectors import hashed_token_counts
from quaymill.operators.faq import answering, chunking, evaluation, retrieval
from quaymill.operators.faq.chunking import CHUNK_KEY
from quaymill.operators.faq.topic_chunks import chunk_by_topic
from quaymill.operators.knowledge import entities, graph
from quaymill.plans.faq import jobs
from quaymill.plans.faq.jobs import read_pages, read_questions
from quaymill.sources.readers import read_table
from quaymill.sources.tables import Table
from quaymill.sources.workspace import (
    checkpoint_reliably,
    materialized,
    create_scratch_folder,
)

RERANK_START_DATE = dt.date(2025, 6, 1)
ANSWER_COLUMNS = ("question_id", "answered", "best_score", "answer", *CHUNK_KEY)


def _load_search_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load chunks and embed them on the fly, since a one-off search does not need a stored index."""
    chunks = materialized(faq_qa_chunks(spark, data_dir))
    return chunks.withColumn("embedding", hashed_token_counts(chunking.chunk_text()))


def _run_on_new_index(
    job: Callable[..., DataFrame], spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    scratch_dir = create_scratch_folder(spark, "faq")
    jobs.build_index(spark, data_dir, f"{scratch_dir}/index")
    return job(spark, data_dir, f"{scratch_dir}/index", scratch_dir, **options)


def _build_graph_and_mentions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    scratch_dir = create_scratch_folder(spark, "graph")
    edges = jobs.build_graph(spark, data_dir, scratch_dir)
    questions = read_table(spark, data_dir, "faq_questions").select(
        "question_id", "org_id", "text"
    )
    return edges, entities.mentions(
        questions, Table(spark, f"{scratch_dir}/entities").read()
    )


def faq_clean_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text of each current page with markup stripped and line breaks preserved."""
    return chunking.clean_documents(read_pages(spark, data_dir))


def faq_qa_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each current page into one chunk per question-answer pair."""
    return chunking.chunk_qa_pairs(faq_clean_pages(spark, data_dir))


def faq_window_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each current page into 200-token sliding windows with a 40-token overlap."""
    return chunking.chunk_sliding_windows(faq_clean_pages(spark, data_dir))


def faq_topic_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each current page into topic chunks at the sentence boundaries with the largest vocabulary shift."""
    return chunk_by_topic(faq_clean_pages(spark, data_dir))


def faq_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new stored index and return its embeddings."""
    index = jobs.build_index(spark, data_dir, create_scratch_folder(spark, "index"))
    return index.select(*CHUNK_KEY, "org_id", "product", "embedding", "norm")


def faq_pages_without_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current pages that cannot be cited because they contain no complete question-answer pair."""
    pages = faq_clean_pages(spark, data_dir)
    return pages.filter(F.size(chunking.extract_qa_pairs(F.col("text"))) == 0).drop(
        "text"
    )


def faq_cosine_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five chunks per question by cosine similarity."""
    return retrieval.cosine_topk(
        read_questions(spark, data_dir), _load_search_chunks(spark, data_dir)
    )


def faq_filtered_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five chunks per question, filtered to the product the user selected."""
    return retrieval.filtered_topk(
        read_questions(spark, data_dir), _load_search_chunks(spark, data_dir)
    )


def faq_passage_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five passages per question across both question-answer pairs and prose pages."""
    scratch_dir = create_scratch_folder(spark, "passages")
    jobs.build_passage_index(spark, data_dir, scratch_dir)
    return jobs.search_passages(spark, data_dir, scratch_dir, scratch_dir)


def faq_index_search_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five chunks per question, using only champion lists when they are provably sufficient."""
    scratch_dir = create_scratch_folder(spark, "champions")
    jobs.build_approximate_index(spark, data_dir, scratch_dir)
    return jobs.search_approximately(spark, data_dir, scratch_dir, scratch_dir)


def faq_expand_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's search terms, expanded with glossary synonyms for its slang."""
    expanded = retrieval.expand_queries(
        read_questions(spark, data_dir), read_table(spark, data_dir, "glossary")
    )
    return expanded.select("question_id", "terms", "added")


def faq_spelling_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question with typos corrected to the closest FAQ vocabulary terms, along with its top hit."""
    return _run_on_new_index(jobs.repair_spelling, spark, data_dir)


def faq_spelling_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hit rates on the test questions before and after spelling correction."""
    scratch_dir = create_scratch_folder(spark, "spelling")
    jobs.build_index(spark, data_dir, scratch_dir)
    jobs.repair_spelling(spark, data_dir, scratch_dir, scratch_dir)
    return Table(spark, f"{scratch_dir}/repair_gain").read()


def faq_rewritten_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question rewritten with context-aware spelling correction, along with the resulting answer."""
    answers = _run_on_new_index(jobs.answer_after_rewriting, spark, data_dir)
    return answers.select(*ANSWER_COLUMNS, "rewritten", "repairs")


def faq_rewrite_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hit rates on the test questions with no, nearest-word and context-aware spelling correction."""
    return _run_on_new_index(jobs.measure_rewriting, spark, data_dir)


def faq_keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five chunks per question by BM25 score."""
    return retrieval.keyword_search(
        read_questions(spark, data_dir), _load_search_chunks(spark, data_dir)
    )


def faq_hybrid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuse the keyword and vector rankings and return the top five chunks per question."""
    hits = retrieval.retrieve_fused_hits(
        read_questions(spark, data_dir), _load_search_chunks(spark, data_dir)
    )
    return hits.drop("keyword_score", "vector_score")


def faq_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank the fused hits by how closely their FAQ question matches the user's, and return the top three."""
    questions = read_questions(spark, data_dir)
    chunks = _load_search_chunks(spark, data_dir)
    return retrieval.rerank(
        retrieval.retrieve_fused_hits(questions, chunks), questions, chunks
    )


def faq_context_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a prompt for each answerable question that includes its chunks and restricts the answer to them."""
    questions = read_questions(spark, data_dir)
    chunks = _load_search_chunks(spark, data_dir)
    hits = answering.apply_similarity_guardrail(
        retrieval.cosine_topk(questions, chunks)
    )
    return answering.assemble_context(questions, hits, chunks).drop("found")


def faq_guardrail_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep the similarity threshold to measure the trade-off between declined questions and wrong citations."""
    questions = read_questions(spark, data_dir)
    top_hits = retrieval.cosine_topk(
        questions, _load_search_chunks(spark, data_dir), k=1
    )
    return evaluation.sweep_guardrail_thresholds(questions, top_hits)


def faq_answer_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each question with a citation, or decline it if no chunk meets the similarity threshold."""
    return _run_on_new_index(jobs.answer_questions, spark, data_dir).select(
        *ANSWER_COLUMNS
    )


def faq_advanced_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer or decline each question using query expansion, product filtering, hybrid search and reranking."""
    return _run_on_new_index(jobs.answer_with_refinements, spark, data_dir).select(
        *ANSWER_COLUMNS
    )


def faq_answer_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retrieval hit rate, answer relevance and faithfulness on each organisation's test questions."""
    return _run_on_new_index(jobs.evaluate_answers, spark, data_dir)


def faq_retrieval_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each retrieval strategy with the vector search baseline on the test questions."""
    test_set = jobs.read_test_questions(spark, data_dir)
    chunks = _load_search_chunks(spark, data_dir)
    vector_hits = checkpoint_reliably(retrieval.cosine_topk(test_set, chunks))
    keyword_hits = checkpoint_reliably(retrieval.keyword_search(test_set, chunks))
    hybrid_hits = retrieval.hybrid_search(keyword_hits, vector_hits)
    rankings = {
        "vector": vector_hits,
        "vector by product": retrieval.filtered_topk(test_set, chunks),
        "keyword": keyword_hits,
        "hybrid": hybrid_hits,
        "hybrid reranked": retrieval.rerank(
            hybrid_hits, test_set, chunks, k=retrieval.TOP_K
        ),
    }
    return evaluation.compare_rankings(test_set, rankings)


def faq_learned_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank the fused hits for questions from June 2025 onwards with a model trained on earlier labels."""
    return _run_on_new_index(
        jobs.learn_reranker, spark, data_dir, apply_from=RERANK_START_DATE
    )


def dense_vector_search_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest neighbours for each dense embedding."""
    return jobs.find_neighbours(
        spark, data_dir, create_scratch_folder(spark, "vectors")
    )


def entity_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges between glossary entities that co-occur in a chunk."""
    return jobs.build_graph(spark, data_dir, create_scratch_folder(spark, "graph"))


def entity_multi_hop(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each entity mentioned in a question, return the entities within three hops and a shortest path to each."""
    edges, mentions = _build_graph_and_mentions(spark, data_dir)
    seeds = mentions.select("org_id", F.col("entity").alias("seed")).distinct()
    return graph.multi_hop_retrieve(edges, seeds).drop("evidence")


def entity_connection_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shortest path between each pair of entities in a question, with the supporting page for each edge."""
    edges, mentions = _build_graph_and_mentions(spark, data_dir)
    pairs = checkpoint_reliably(entities.find_cooccurrences(mentions, ["question_id"]))
    answers = pairs.join(
        graph.find_shortest_paths(edges, pairs), list(graph.PAIR_KEY), "left"
    )
    return answers.select(
        "question_id", "entity_a", "entity_b", "hops", "path", "evidence"
    )


def faq_graph_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each multi-entity question with a citation, using the chunks along the paths between its entities."""
    scratch_dir = create_scratch_folder(spark, "graph")
    jobs.build_graph(spark, data_dir, scratch_dir)
    jobs.build_index(spark, data_dir, scratch_dir)
    return jobs.answer_from_graph(
        spark, data_dir, scratch_dir, scratch_dir, scratch_dir
    ).drop("error")


def entity_graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entity graph's connected components with their sizes and top entities."""
    return graph.summarise_graph(entity_graph(spark, data_dir))
