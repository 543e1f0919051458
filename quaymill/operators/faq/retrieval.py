"""Retrieval and ranking of an organisation's FAQ chunks for each of its questions.

``questions`` DataFrames have one row per question. ``hits`` DataFrames have ``question_id``, a 1-based ``hit_rank``,
the chunk's ``page_id`` and ``pair_no``, and a ``score``.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymill.concurrency import run_concurrently
from quaymill.functions.text import distinct_tokens, jaccard, let, tokenize
from quaymill.functions.vectors import Embedder, hashed_token_counts
from quaymill.operators.common.joins import with_shuffle_hint, skew_safe_join
from quaymill.operators.common.ordered import top_k
from quaymill.operators.common.phrases import match_phrases, get_glossary_phrases
from quaymill.operators.faq.chunking import CHUNK_KEY, PASSAGE_KEY, chunk_text
from quaymill.operators.faq.term_search import find_top_matches
from quaymill.operators.faq.tiles import SCORE_DECIMALS, TILE_SIZE
from quaymill.operators.faq.vector_search import VectorSearch
from quaymill.sources.workspace import materialized

PairScorer = Callable[[Column, Column, Column], Column]
"""Scores a chunk's relevance to a question, given the query text and the chunk's question and answer."""

TOP_K = 5

# Standard parameters for BM25 (Robertson and Zaragoza 2009) and reciprocal rank fusion (Cormack et al. 2009).
BM25_K1 = 1.2
BM25_B = 0.75
RRF_RANK_OFFSET = 60


def deduplicate_questions(deliveries: DataFrame) -> DataFrame:
    """Drop duplicate deliveries, keeping one row per ``question_id``."""
    return deliveries.dropDuplicates(["question_id"])


def _build_scope_keys(by_product: bool) -> tuple[Column, Column]:
    """Return the ``scope`` join keys for questions and chunks: the organisation, plus the product if ``by_product``."""

    def build_scope(product: Column) -> Column:
        return F.struct("org_id", product.alias("product"))

    org_scope = build_scope(F.lit(None).cast("string"))
    product_scope = build_scope(F.col("product"))
    query_scope, chunk_scope = (
        (product_scope, F.explode(F.array_distinct(F.array(org_scope, product_scope))))
        if by_product
        else (org_scope, org_scope)
    )
    return query_scope.alias("scope"), chunk_scope.alias("scope")


def cosine_topk(
    questions: DataFrame,
    index: DataFrame,
    k: int = TOP_K,
    embedder: Embedder = hashed_token_counts,
    by_product: bool = False,
    tile_side: int = TILE_SIZE,
    ids: Sequence[str] = CHUNK_KEY,
) -> DataFrame:
    """Return the top ``k`` chunks by positive cosine similarity. ``index`` must be built with the same ``embedder``."""
    query_scope, chunk_scope = _build_scope_keys(by_product)
    queries = questions.select(
        "question_id", query_scope, embedder(F.col("text")).alias("embedding")
    )
    return VectorSearch("question_id", ids, k, tile_side).search(
        queries, index.select(*ids, chunk_scope, "embedding")
    )


def filtered_topk(
    questions: DataFrame,
    index: DataFrame,
    k: int = TOP_K,
    embedder: Embedder = hashed_token_counts,
) -> DataFrame:
    """Run ``cosine_topk`` restricted to the chunks for the question's product, if it has one."""
    return cosine_topk(questions, index, k, embedder, by_product=True)


def passage_search(
    questions: DataFrame,
    passages: DataFrame,
    k: int = TOP_K,
    embedder: Embedder = hashed_token_counts,
) -> DataFrame:
    """Run ``cosine_topk`` over embedded passages, including each hit's ``kind`` and passage text."""
    hits = cosine_topk(questions, passages, k, embedder, ids=PASSAGE_KEY)
    enriched_hits = hits.join(
        passages.select(*PASSAGE_KEY, "kind", "passage"), list(PASSAGE_KEY)
    )
    return enriched_hits.select(
        "question_id", "hit_rank", "page_id", "kind", "passage_no", "score", "passage"
    )


def keyword_search(
    questions: DataFrame, chunks: DataFrame, k: int = TOP_K, by_product: bool = False
) -> DataFrame:
    """Return the top ``k`` chunks by BM25 score, using organisation-wide term statistics."""
    docs = chunks.select(
        *CHUNK_KEY,
        "org_id",
        "product",
        F.sort_array(tokenize(chunk_text())).alias("words")
    )
    docs = materialized(
        docs.withColumns(
            {"length": F.size("words"), "counts": _term_frequencies("words")}
        ).drop("words")
    )
    corpus_stats = docs.groupBy("org_id").agg(
        F.count("*").alias("chunks"), F.avg("length").alias("mean_length")
    )
    doc_freqs = (
        docs.select("org_id", F.explode(F.map_keys("counts")).alias("term"))
        .groupBy("org_id", "term")
        .count()
    )

    query_scope, chunk_scope = _build_scope_keys(by_product)
    length_norm = BM25_K1 * (
        1 - BM25_B + BM25_B * F.col("length") / F.col("mean_length")
    )
    weights = F.transform_values(
        "counts", lambda term, count: (BM25_K1 + 1) * count / (count + length_norm)
    )
    items = skew_safe_join(docs, corpus_stats, ["org_id"]).select(
        chunk_scope, *CHUNK_KEY, weights.alias("weights")
    )
    idf = F.log(1 + (F.col("chunks") - F.col("count") + 0.5) / (F.col("count") + 0.5))
    term_stats = skew_safe_join(doc_freqs, corpus_stats, ["org_id"])
    term_stats = term_stats.select(
        "org_id", "term", idf.alias("rarity"), F.col("count").alias("postings")
    )
    query_terms = questions.select(
        "question_id",
        "org_id",
        query_scope,
        F.explode(distinct_tokens("text")).alias("term"),
    )
    return find_top_matches(
        query_terms.join(with_shuffle_hint(term_stats), ["org_id", "term"]),
        items,
        "question_id",
        CHUNK_KEY,
        k,
    )


def _term_frequencies(sorted_words: str) -> Column:
    """Build a map from word to frequency by run-length encoding a sorted array of words."""
    words = F.col(sorted_words)
    run_starts = F.array_compact(
        F.transform(
            words, lambda word, i: F.when(~word.eqNullSafe(F.get(words, i - 1)), i)
        )
    )

    def build_frequency_map(starts: Column) -> Column:
        run_lengths = F.transform(
            starts,
            lambda start, i: F.coalesce(F.get(starts, i + 1), F.size(words)) - start,
        )
        return F.map_from_arrays(
            F.transform(starts, lambda start: words[start]), run_lengths
        )

    return let(run_starts, build_frequency_map)


def hybrid_search(
    keyword_hits: DataFrame, vector_hits: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Merge two rankings with reciprocal rank fusion, keeping any ``keyword_score`` and ``vector_score`` of a hit."""
    all_hits = keyword_hits.withColumnRenamed("score", "keyword_score").unionByName(
        vector_hits.withColumnRenamed("score", "vector_score"), allowMissingColumns=True
    )
    fused = all_hits.groupBy("question_id", *CHUNK_KEY).agg(
        F.sum(1 / (RRF_RANK_OFFSET + F.col("hit_rank"))).alias("score"),
        F.max("keyword_score").alias("keyword_score"),
        F.max("vector_score").alias("vector_score"),
    )
    ranked = top_k(
        fused,
        ["question_id"],
        [F.round("score", SCORE_DECIMALS).desc(), *CHUNK_KEY],
        k,
        "hit_rank",
    )
    return ranked.select(
        "question_id", "hit_rank", *CHUNK_KEY, "score", "keyword_score", "vector_score"
    )


def retrieve_fused_hits(
    questions: DataFrame, index: DataFrame, embedder: Embedder = hashed_token_counts
) -> DataFrame:
    """Run keyword and vector search concurrently and fuse their rankings."""
    searches = (
        lambda: keyword_search(questions, index),
        lambda: cosine_topk(questions, index, embedder=embedder),
    )
    return hybrid_search(*run_concurrently(questions.sparkSession, *searches))


def question_overlap(asked: Column, question: Column, answer: Column) -> Column:
    """Return the Jaccard similarity of the two questions' tokens. This is the default scorer and needs no model."""
    return F.coalesce(
        jaccard(distinct_tokens(asked), distinct_tokens(question)), F.lit(0.0)
    )


def make_cross_encoder_scorer(
    predict: Callable[[list[tuple[str, str]]], Sequence[float]],
) -> PairScorer:
    """Create a pair scorer that passes batches of (query text, chunk text) to a cross-encoder's ``predict``."""

    @F.arrow_udf("double")
    def score_batch(asked: pa.Array, chunk: pa.Array) -> pa.Array:
        return pa.array(
            np.asarray(
                predict(list(zip(asked.to_pylist(), chunk.to_pylist()))), np.float64
            )
        )

    return lambda asked, question, answer: score_batch(
        asked, F.concat_ws(" ", question, answer)
    )


def rerank(
    hits: DataFrame,
    questions: DataFrame,
    chunks: DataFrame,
    scorer: PairScorer = question_overlap,
    k: int = 3,
) -> DataFrame:
    """Rescore hits with ``scorer`` and keep the top ``k``. The original rank, kept as ``first_rank``, breaks ties."""
    rescored = (
        hits.withColumnRenamed("hit_rank", "first_rank")
        .join(questions.select("question_id", "text"), "question_id")
        .join(chunks.select(*CHUNK_KEY, "question", "answer"), list(CHUNK_KEY))
        .withColumn("score", scorer(F.col("text"), F.col("question"), F.col("answer")))
    )
    ranked = top_k(
        rescored, ["question_id"], [F.desc("score"), "first_rank"], k, "hit_rank"
    )
    return ranked.select("question_id", "hit_rank", *CHUNK_KEY, "score", "first_rank")


def expand_queries(questions: DataFrame, glossary: DataFrame) -> DataFrame:
    """Add each question's sorted search ``terms``, expanded with glossary synonyms, and the number ``added``."""
    synonyms = (
        get_glossary_phrases(glossary, "synonym")
        .select("org_id", "phrase", F.explode(tokenize("detail")).alias("term"))
        .distinct()
    )
    expansion_terms = (
        match_phrases(questions.select("question_id", "org_id", "text"), synonyms)
        .groupBy("question_id")
        .agg(F.collect_set("term").alias("related"))
    )
    return (
        questions.join(expansion_terms, "question_id", "left")
        .withColumn("own", distinct_tokens("text"))
        .withColumn(
            "terms",
            F.sort_array(F.array_union("own", F.coalesce("related", F.array()))),
        )
        .withColumn("added", F.size("terms") - F.size("own"))
        .drop("own", "related")
    )
