"""Summarise graph communities and use the summaries to answer questions that no single chunk covers.

A community's chunks are those that mention one of its members, and its *themes* are the words that distinguish these
from the organisation's other chunks. Each community is summarised once, so a corpus-wide question reads a few
summaries instead of all pages (based on Edge et al. 2024).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymill.functions.text import distinct_tokens, fill_template
from quaymill.operators.common.joins import with_shuffle_hint, skew_safe_join
from quaymill.operators.common.ordered import top_k
from quaymill.operators.faq.answering import (
    ANSWERING_PROMPT,
    AnswerWriter,
    quote_best_answer,
)
from quaymill.operators.faq.chunking import CHUNK_KEY, chunk_text
from quaymill.operators.faq.term_search import find_top_matches
from quaymill.operators.faq.tiles import SCORE_DECIMALS
from quaymill.operators.knowledge.communities import COMMUNITY_KEY
from quaymill.operators.knowledge.entities import mentions
from quaymill.operators.knowledge.relationships import Summariser, keep_digest
from quaymill.sources.workspace import materialized

# A theme must be more than this many times as frequent in a community's chunks as in the other chunks.
MIN_LIFT = 2
MAX_THEMES = 50
THEMES_IN_SUMMARY = 8

DIGEST_TEMPLATE = "A community of {entities} entities in {chunks} entries, led by {leaders}.{themes} Key entry: {answer}"
CONTEXT_LINE = "[{rank}] {summary} (page {page})"


def _match_member_mentions(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Return each distinct row of ``texts``, without its text, once per mentioned member, with that member's community."""
    entity_mentions = mentions(
        texts, members.select("org_id", F.col("entity").alias("name"))
    ).distinct()
    return skew_safe_join(
        entity_mentions,
        with_shuffle_hint(members.select(*COMMUNITY_KEY, "entity", "strength")),
        ["org_id", "entity"],
    )


def map_communities_to_chunks(chunks: DataFrame, members: DataFrame) -> DataFrame:
    """Return the count (``named``) and total ``strength`` of the mentioned members per community and chunk."""
    texts = chunks.select(
        "org_id", *CHUNK_KEY, F.explode(F.array("question", "answer")).alias("text")
    )
    grouped_mentions = _match_member_mentions(texts, members).groupBy(
        *COMMUNITY_KEY, *CHUNK_KEY
    )
    return grouped_mentions.agg(
        F.count("*").alias("named"), F.sum("strength").alias("strength")
    )


def extract_community_themes(
    chunks: DataFrame,
    community_chunks: DataFrame,
    members: DataFrame,
    k: int = MAX_THEMES,
) -> DataFrame:
    """Return each community's ``k`` most distinctive words, ranked by ``place``, excluding its members' names.

    ``share`` is the fraction of the community's chunks that contain the ``word``, and ``rarity`` is its inverse
    document frequency in the organisation. Lift is that share divided by the smoothed share in the other chunks, and
    words are ranked by ``share * log(lift)``.
    """
    chunk_tokens = materialized(
        chunks.select(
            "org_id", *CHUNK_KEY, distinct_tokens(chunk_text()).alias("words")
        )
    )
    word = F.explode("words").alias("word")
    org_doc_freqs = (
        chunk_tokens.select("org_id", word)
        .groupBy("org_id", "word")
        .agg(F.count("*").alias("holders"))
    )
    corpus_sizes = chunk_tokens.groupBy("org_id").agg(F.count("*").alias("total"))
    chunk_counts = skew_safe_join(
        community_chunks.groupBy(*COMMUNITY_KEY).agg(F.count("*").alias("size")),
        corpus_sizes,
        ["org_id"],
    )
    name_tokens = members.select(
        *COMMUNITY_KEY, F.explode(F.split("entity", " ")).alias("word")
    )
    community_doc_freqs = (
        community_chunks.join(
            with_shuffle_hint(chunk_tokens.drop("org_id")), list(CHUNK_KEY)
        )
        .select(*COMMUNITY_KEY, word)
        .groupBy(*COMMUNITY_KEY, "word")
        .agg(F.count("*").alias("inside"))
        .join(with_shuffle_hint(name_tokens), [*COMMUNITY_KEY, "word"], "left_anti")
    )
    share = F.col("inside") / F.col("size")
    lift = share / (
        (F.col("holders") - F.col("inside") + 0.5)
        / (F.col("total") - F.col("size") + 1)
    )
    word_stats = skew_safe_join(
        skew_safe_join(
            community_doc_freqs, with_shuffle_hint(org_doc_freqs), ["org_id", "word"]
        ),
        with_shuffle_hint(chunk_counts),
        COMMUNITY_KEY,
    )
    order_by = [F.round(share * F.log(lift), SCORE_DECIMALS).desc(), "word"]
    idf = F.log1p(F.col("total") / F.col("holders"))
    themes = top_k(
        word_stats.filter(lift > MIN_LIFT), COMMUNITY_KEY, order_by, k, "place"
    )
    return themes.select(
        *COMMUNITY_KEY, "place", "word", share.alias("share"), idf.alias("rarity")
    )


def community_summaries(
    reports: DataFrame,
    chunks: DataFrame,
    community_chunks: DataFrame,
    themes: DataFrame,
    summariser: Summariser = keep_digest,
) -> DataFrame:
    """Return the share of entities, the top ``themes`` and a ``summary`` for each community in ``reports``.

    The summary quotes the key chunk: the one that mentions the most members, with ties broken by highest total
    strength and then by chunk key.
    """
    theme_list = F.sort_array(F.collect_list(F.struct("place", "word")))["word"].alias(
        "themes"
    )
    top_themes = (
        themes.filter(F.col("place") <= THEMES_IN_SUMMARY)
        .groupBy(*COMMUNITY_KEY)
        .agg(theme_list)
    )
    best_chunk = F.min(F.struct(-F.col("named"), -F.col("strength"), *CHUNK_KEY))
    key_chunks = community_chunks.groupBy(*COMMUNITY_KEY).agg(
        F.count("*").alias("chunk_count"),
        *[best_chunk[name].alias(name) for name in CHUNK_KEY],
    )
    entity_counts = reports.groupBy("org_id").agg(
        F.sum("community_size").alias("entities")
    )
    digest = fill_template(
        DIGEST_TEMPLATE,
        entities=F.col("community_size"),
        chunks=F.col("chunk_count"),
        leaders=F.array_join("top_entities", ", "),
        themes=F.concat(F.lit(" Themes: "), F.array_join("themes", ", "), F.lit(".")),
        answer=F.col("answer"),
    )
    return (
        skew_safe_join(reports, entity_counts, ["org_id"])
        .join(with_shuffle_hint(key_chunks), COMMUNITY_KEY)
        .join(with_shuffle_hint(top_themes), COMMUNITY_KEY, "left")
        .join(with_shuffle_hint(chunks.select(*CHUNK_KEY, "answer")), list(CHUNK_KEY))
        .select(
            *COMMUNITY_KEY,
            "community_size",
            (F.col("community_size") / F.col("entities")).alias("entity_share"),
            "chunk_count",
            F.coalesce("themes", F.array()).alias("themes"),
            *CHUNK_KEY,
            summariser(digest).alias("summary"),
        )
    )


def retrieve_communities(
    questions: DataFrame,
    members: DataFrame,
    themes: DataFrame,
    summaries: DataFrame,
    k: int,
) -> DataFrame:
    """Return up to ``k`` communities for each question with at least one token, with ``hit_rank`` and match ``basis``.

    Communities matched on ``entities`` rank first, by number mentioned, followed by those matched on ``themes``, by
    score. A question with no match is treated as corpus-wide and falls back to the largest communities by ``size``.
    Ties are broken by community name.
    """
    valid_questions = materialized(
        questions.select("question_id", "org_id", "text").filter(
            F.size(distinct_tokens("text")) > 0
        )
    )
    entity_hits = (
        _match_member_mentions(valid_questions, members)
        .groupBy("question_id", "community")
        .agg(F.count("*").alias("score"))
    )

    term_idfs = (
        themes.select("org_id", "word", "rarity")
        .distinct()
        .toDF("scope", "term", "rarity")
    )
    terms = valid_questions.select(
        "question_id", "org_id", F.explode(distinct_tokens("text"))
    )
    terms = skew_safe_join(
        terms.toDF("question_id", "scope", "term"), term_idfs, ["scope", "term"]
    )
    # Scale the shares because the search prunes by weight bands designed for weights of about 1 and above.
    weights = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("word", 100 * F.col("share"))))
    )
    profiles = themes.groupBy(F.col("org_id").alias("scope"), "community").agg(
        weights.alias("weights")
    )
    theme_hits = find_top_matches(
        terms, profiles, "question_id", ["community"], k
    ).drop("hit_rank")

    candidate_dfs = [
        hits.withColumn("by_words", F.lit(hits is theme_hits))
        for hits in (entity_hits, theme_hits)
    ]
    sort_key = F.min(F.struct("by_words", -F.round("score", SCORE_DECIMALS))).alias(
        "merit"
    )
    matches = (
        DataFrame.unionByName(*candidate_dfs)
        .groupBy("question_id", "community")
        .agg(sort_key)
    )
    basis = (
        F.when(F.col("merit.by_words"), "themes").otherwise("entities").alias("basis")
    )
    matches = top_k(matches, ["question_id"], ["merit", "community"], k, "hit_rank")
    matches = materialized(
        matches.join(valid_questions, "question_id").select(
            "question_id", *COMMUNITY_KEY, "hit_rank", basis
        )
    )

    largest_communities = top_k(
        summaries, ["org_id"], [F.desc("community_size"), "community"], k, "hit_rank"
    )
    fallback_hits = skew_safe_join(
        valid_questions.join(matches, "question_id", "left_anti"),
        largest_communities,
        ["org_id"],
    )
    return matches.union(
        fallback_hits.select("question_id", *COMMUNITY_KEY, "hit_rank", F.lit("size"))
    )


def answer_from_summaries(
    questions: DataFrame,
    hits: DataFrame,
    summaries: DataFrame,
    writer: AnswerWriter = quote_best_answer,
) -> DataFrame:
    """Answer each question from the summaries of its ``retrieve_communities`` hits, citing their key pages.

    ``coverage`` is the fraction of the organisation's entities in those communities. The default writer concatenates
    the summaries. Questions without hits are kept but never sent to the writer, and a failed reply sets ``error``.
    """

    def format_context_line(hit: Column) -> Column:
        return fill_template(
            CONTEXT_LINE,
            rank=hit["hit_rank"],
            summary=hit["summary"],
            page=hit["page_id"],
        )

    hit_struct = F.struct(
        "hit_rank", "basis", "community", "page_id", "entity_share", "summary"
    )
    context = F.array_join(F.transform("found", format_context_line), "\n")
    replies = (
        skew_safe_join(hits, summaries, COMMUNITY_KEY)
        .groupBy("question_id")
        .agg(F.sort_array(F.collect_list(hit_struct)).alias("found"))
        .join(questions.select("question_id", "text"), "question_id")
        .withColumn(
            "prompt",
            fill_template(ANSWERING_PROMPT, context=context, text=F.col("text")),
        )
        .withColumn(
            "reply", writer(F.col("prompt"), F.array_join("found.summary", "\n"))
        )
    )
    return (
        questions.select("question_id")
        .join(replies, "question_id", "left")
        .select(
            "question_id",
            F.col("reply.text").isNotNull().alias("answered"),
            F.col("found")[0]["basis"].alias("basis"),
            F.coalesce("found.community", F.array()).alias("communities"),
            F.coalesce("found.page_id", F.array()).alias("page_ids"),
            F.aggregate(
                "found.entity_share", F.lit(0.0), lambda acc, share: acc + share
            ).alias("coverage"),
            "prompt",
            F.col("reply.text").alias("answer"),
            "reply.error",
        )
    )
