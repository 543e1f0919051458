"""Jobs that index FAQ pages, answer questions from the index and evaluate the answers."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymill.functions.dates import ntz_to_date, utc_literal
from quaymill.functions.text import tokens_to_text
from quaymill.functions.vectors import Embedder, hashed_token_counts
from quaymill.operators.faq import (
    answering,
    chunking,
    evaluation,
    learned_ranking,
    neighbours,
    retrieval,
    spelling,
)
from quaymill.operators.faq.answering import (
    MIN_SIMILARITY,
    AnswerWriter,
    quote_best_answer,
)
from quaymill.operators.faq.champions import (
    ChampionSettings,
    build_champion_lists,
    search_champion_lists,
)
from quaymill.operators.faq.retrieval import PairScorer, question_overlap
from quaymill.operators.faq.rewriting import BigramModel, rewrite_questions
from quaymill.operators.knowledge import answers as graph_answers
from quaymill.operators.knowledge import entities, relationships
from quaymill.operators.knowledge.relationships import (
    Extractor,
    Summariser,
    keep_digest,
    pattern_extractor,
)
from quaymill.operators.knowledge.tagging import EntityTagger, split_page_lines
from quaymill.sources.readers import read_table, read_texts
from quaymill.sources.tables import Artifact, Table
from quaymill.sources.workspace import (
    checkpoint_reliably,
    materialized,
    releasing_stages,
)


def read_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all FAQ page revisions, partitioned for text processing."""
    # Above a few megabytes, the latest-revision aggregation already distributes the pages well enough.
    return read_texts(spark, input_dir, "faq_pages", "page_id", spread_below_mb=4)


def read_questions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read and deduplicate the user questions."""
    return retrieval.deduplicate_questions(
        read_table(spark, input_dir, "faq_questions")
    )


def read_test_questions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read and deduplicate the questions that a tester labelled with the correct page."""
    return retrieval.deduplicate_questions(
        read_table(spark, input_dir, "faq_questions").dropna(subset=["tester_page_id"])
    )


class FaqIndex:
    """Persisted index of the current FAQ pages' chunks, with their text, metadata, embeddings and norms.

    Refreshes are append-only: each row of a changed page records the revision it supersedes in ``replaces``, and
    superseded revisions are filtered out on read. A full rebuild removes them.
    """

    def __init__(
        self,
        spark: SparkSession,
        index_dir: str,
        embedder: Embedder = hashed_token_counts,
    ):
        self.embedder = embedder
        self.table = Table(spark, f"{index_dir}/chunks")
        self.pages_without_chunks = Table(spark, f"{index_dir}/pages_without_chunks")

    def chunks(self) -> DataFrame:
        """Return the current chunks, excluding superseded revisions."""
        rows = self.table.read()
        superseded = rows.select(
            "page_id", F.col("replaces").alias("updated_at")
        ).dropna()
        if not superseded.isEmpty():
            rows = rows.join(
                materialized(superseded.distinct()), superseded.columns, "left_anti"
            ).select(*rows.columns)
        return _filter_chunk_rows(rows)

    def build(self, pages: DataFrame) -> DataFrame:
        """Rebuild the index from the latest revisions in ``pages`` and return its chunks."""
        rows = chunking.build_index_rows(
            chunking.get_latest_revisions(pages), self.embedder
        )
        rows = self.table.replace(rows.withColumn("replaces", utc_literal(None))).read()
        self.pages_without_chunks.replace(_select_pages_without_chunks(rows))
        return _filter_chunk_rows(rows)

    def refresh(self, pages: DataFrame) -> DataFrame:
        """Upsert page revisions and return the chunks. Only pages with a newer revision are embedded and written."""
        revisions = materialized(chunking.get_newer_revisions(pages, self.table.read()))
        if not revisions.isEmpty():
            changed_pages = revisions.select("page_id", "replaces")
            rows = materialized(
                chunking.build_index_rows(revisions, self.embedder).join(
                    changed_pages, "page_id"
                )
            )
            # Write the chunks last so that a retry after an interrupted run still treats these revisions as new.
            unchanged_pages = self.pages_without_chunks.read().join(
                changed_pages, "page_id", "left_anti"
            )
            self.pages_without_chunks.replace(
                unchanged_pages.unionByName(_select_pages_without_chunks(rows))
            )
            self.table.append(rows)
        return self.chunks()


def _filter_chunk_rows(rows: DataFrame) -> DataFrame:
    return rows.dropna(subset=["pair_no"]).drop("removed", "replaces")


def _select_pages_without_chunks(rows: DataFrame) -> DataFrame:
    return rows.filter(F.isnull("pair_no") & ~F.col("removed")).select(
        "page_id", "org_id", "product", "updated_at"
    )


def build_index(
    spark: SparkSession,
    input_dir: str,
    index_dir: str,
    embedder: Embedder = hashed_token_counts,
) -> DataFrame:
    """Clean, chunk and embed the FAQ pages into a stored index, and record the pages that produced no chunks."""
    return FaqIndex(spark, index_dir, embedder).build(read_pages(spark, input_dir))


def refresh_index(
    spark: SparkSession,
    input_dir: str,
    index_dir: str,
    embedder: Embedder = hashed_token_counts,
) -> DataFrame:
    """Merge new, updated and deleted pages into a stored index, and return each chunk's change status."""
    index = FaqIndex(spark, index_dir, embedder)
    return chunking.diff_index(
        index.chunks(), index.refresh(read_pages(spark, input_dir))
    )


@releasing_stages()
def build_passage_index(
    spark: SparkSession,
    input_dir: str,
    index_dir: str,
    embedder: Embedder = hashed_token_counts,
) -> DataFrame:
    """Build the ``passages`` index from all question-answer pairs, plus sliding windows for pages without pairs."""
    documents = materialized(chunking.clean_documents(read_pages(spark, input_dir)))
    return (
        Table(spark, f"{index_dir}/passages")
        .replace(chunking.build_passage_rows(documents, embedder))
        .read()
    )


@releasing_stages()
def search_passages(
    spark: SparkSession,
    input_dir: str,
    index_dir: str,
    output_dir: str,
    embedder: Embedder = hashed_token_counts,
) -> DataFrame:
    """Retrieve the top five passages per question from a stored passage index. Writes ``passage_hits``."""
    passages = Table(spark, f"{index_dir}/passages").read()
    hits = retrieval.passage_search(
        read_questions(spark, input_dir), passages, embedder=embedder
    )
    return Table(spark, f"{output_dir}/passage_hits").replace(hits).read()


@releasing_stages()
def build_approximate_index(
    spark: SparkSession,
    input_dir: str,
    index_dir: str,
    embedder: Embedder = hashed_token_counts,
    settings: ChampionSettings = ChampionSettings(),
) -> DataFrame:
    """Build an index and its ``champions`` lists for approximate search. A refresh does not update the lists."""
    chunks = build_index(spark, input_dir, index_dir, embedder)
    version = FaqIndex(spark, index_dir).table.version()
    champions = build_champion_lists(chunks, settings).withColumn(
        "index_version", F.lit(version)
    )
    return Table(spark, f"{index_dir}/champions").replace(champions).read()


@releasing_stages()
def search_approximately(
    spark: SparkSession,
    input_dir: str,
    index_dir: str,
    output_dir: str,
    embedder: Embedder = hashed_token_counts,
    settings: ChampionSettings = ChampionSettings(),
) -> DataFrame:
    """Retrieve the top five chunks per question, searching the index's champion lists first. Writes ``hits``."""
    faq_index = FaqIndex(spark, index_dir)
    champions = Table(spark, f"{index_dir}/champions").read()
    # Ignore stale champion lists: those built before a refresh do not cover the new chunks.
    index = faq_index.chunks()
    champions = champions.filter(F.col("index_version") == faq_index.table.version())
    hits = search_champion_lists(
        read_questions(spark, input_dir),
        index,
        champions,
        embedder=embedder,
        settings=settings,
    )
    return Table(spark, f"{output_dir}/hits").replace(hits).read()


@releasing_stages()
def answer_questions(
    spark: SparkSession,
    input_dir: str,
    index_dir: str,
    output_dir: str,
    writer: AnswerWriter = quote_best_answer,
    embedder: Embedder = hashed_token_counts,
    threshold: float = MIN_SIMILARITY,
) -> DataFrame:
    """Answer or decline each question using a stored index. Writes ``answers`` with their citations."""
    index = FaqIndex(spark, index_dir).chunks()
    answers = answering.answer_questions(
        read_questions(spark, input_dir), index, writer, embedder, threshold
    )
    return Table(spark, f"{output_dir}/answers").replace(answers).read()


@releasing_stages()
def answer_with_refinements(
    spark: SparkSession,
    input_dir: str,
    index_dir: str,
    output_dir: str,
    writer: AnswerWriter = quote_best_answer,
    embedder: Embedder = hashed_token_counts,
    scorer: PairScorer = question_overlap,
    threshold: float = MIN_SIMILARITY,
) -> DataFrame:
    """Answer questions using query expansion, product filtering, hybrid search and reranking. Writes ``answers``."""
    questions = read_questions(spark, input_dir)
    index = FaqIndex(spark, index_dir).chunks()
    glossary = read_table(spark, input_dir, "glossary")
    answers = answering.answer_with_refinements(
        questions, index, glossary, writer, embedder, scorer, threshold
    )
    return Table(spark, f"{output_dir}/answers").replace(answers).read()


@releasing_stages()
def evaluate_answers(
    spark: SparkSession,
    input_dir: str,
    index_dir: str,
    output_dir: str,
    writer: AnswerWriter = quote_best_answer,
    embedder: Embedder = hashed_token_counts,
    threshold: float = MIN_SIMILARITY,
) -> DataFrame:
    """Answer the labelled questions and compute evaluation metrics. Writes ``test_measures`` and ``evaluation``."""
    index = FaqIndex(spark, index_dir).chunks()
    test_set = read_test_questions(spark, input_dir)
    hits = checkpoint_reliably(
        retrieval.cosine_topk(test_set, index, embedder=embedder)
    )
    answers = answering.answer_from_hits(test_set, hits, index, writer, threshold)
    metrics = evaluation.compute_answer_metrics(
        test_set, hits, answers, chunking.clean_documents(read_pages(spark, input_dir))
    )
    metrics = Table(spark, f"{output_dir}/test_measures").replace(metrics).read()
    return (
        Table(spark, f"{output_dir}/evaluation")
        .replace(evaluation.evaluate_rag(metrics))
        .read()
    )


@releasing_stages()
def repair_spelling(
    spark: SparkSession,
    input_dir: str,
    index_dir: str,
    output_dir: str,
    embedder: Embedder = hashed_token_counts,
) -> DataFrame:
    """Correct typos and rerun retrieval. Writes ``repaired_questions`` with their top hit, and ``repair_gain``."""
    index = FaqIndex(spark, index_dir).chunks()
    glossary = read_table(spark, input_dir, "glossary")
    vocabulary = materialized(spelling.build_faq_vocabulary(index))
    questions = materialized(
        spelling.correct_question_spelling(
            read_questions(spark, input_dir), vocabulary, glossary
        )
    )
    corrected_queries = questions.withColumn("text", tokens_to_text("repaired"))
    hits = materialized(
        retrieval.cosine_topk(corrected_queries, index, embedder=embedder)
    )

    test_set = questions.dropna(subset=["tester_page_id"])
    misspelled = test_set.filter(F.col("repairs") > 0)
    baseline_hits = retrieval.cosine_topk(misspelled, index, embedder=embedder).union(
        hits.join(misspelled, "question_id", "anti")
    )
    comparison = evaluation.compare_rankings(
        test_set, {"as asked": baseline_hits, "repaired": hits}
    )
    Table(spark, f"{output_dir}/repair_gain").replace(comparison)
    with_top_hit = questions.join(
        hits.filter(F.col("hit_rank") == 1), "question_id", "left"
    )
    repaired = with_top_hit.select(
        "question_id", "repaired", "repairs", *chunking.CHUNK_KEY
    )
    return Table(spark, f"{output_dir}/repaired_questions").replace(repaired).read()


@releasing_stages()
def answer_after_rewriting(
    spark: SparkSession,
    input_dir: str,
    index_dir: str,
    output_dir: str,
    writer: AnswerWriter = quote_best_answer,
    embedder: Embedder = hashed_token_counts,
    threshold: float = MIN_SIMILARITY,
) -> DataFrame:
    """Retrieve with the rewritten questions, but build prompts from the original text. Writes ``answers``."""
    index = FaqIndex(spark, index_dir).chunks()
    glossary = read_table(spark, input_dir, "glossary")
    questions = materialized(
        rewrite_questions(
            read_questions(spark, input_dir), BigramModel(index), glossary
        )
    )
    rewritten_queries = questions.withColumn("text", tokens_to_text("rewritten"))
    hits = materialized(
        retrieval.cosine_topk(rewritten_queries, index, embedder=embedder)
    )
    answers = answering.answer_from_hits(questions, hits, index, writer, threshold)
    answers = answers.join(
        questions.select("question_id", "rewritten", "repairs"), "question_id"
    )
    return Table(spark, f"{output_dir}/answers").replace(answers).read()


@releasing_stages()
def measure_rewriting(
    spark: SparkSession,
    input_dir: str,
    index_dir: str,
    output_dir: str,
    embedder: Embedder = hashed_token_counts,
) -> DataFrame:
    """Compare hit rates for the original, spell-corrected and rewritten test questions. Writes ``rewrite_gain``."""
    index = FaqIndex(spark, index_dir).chunks()
    glossary = read_table(spark, input_dir, "glossary")
    test_set = materialized(read_test_questions(spark, input_dir))
    model = BigramModel(index)
    corrected = spelling.correct_question_spelling(test_set, model.vocabulary, glossary)
    variants = {
        "as asked": test_set,
        "repaired": materialized(
            corrected.withColumn("text", tokens_to_text("repaired"))
        ),
        "rewritten": materialized(
            rewrite_questions(test_set, model, glossary).withColumn(
                "text", tokens_to_text("rewritten")
            )
        ),
    }
    rankings = {
        name: retrieval.cosine_topk(queries, index, embedder=embedder)
        for name, queries in variants.items()
    }
    return (
        Table(spark, f"{output_dir}/rewrite_gain")
        .replace(evaluation.compare_rankings(test_set, rankings))
        .read()
    )


@releasing_stages()
def learn_reranker(
    spark: SparkSession,
    input_dir: str,
    index_dir: str,
    output_dir: str,
    apply_from: dt.date,
    embedder: Embedder = hashed_token_counts,
) -> DataFrame:
    """Train a ``reranker`` on labelled questions before ``apply_from``, and write ``reranked`` hits for later ones."""
    in_scoring_period = ntz_to_date("asked_at") >= apply_from
    questions = checkpoint_reliably(
        read_questions(spark, input_dir).filter(
            in_scoring_period | F.isnotnull("tester_page_id")
        )
    )
    index = FaqIndex(spark, index_dir).chunks()
    hits = retrieval.retrieve_fused_hits(questions, index, embedder)
    candidates = materialized(
        learned_ranking.build_candidate_features(hits, questions, index)
    )
    model = learned_ranking.train_reranker(candidates.filter(~in_scoring_period))
    Artifact(spark, f"{output_dir}/reranker").save(partial(model.save, spark))
    reranked = learned_ranking.apply_reranker(
        model, candidates.filter(in_scoring_period)
    )
    return Table(spark, f"{output_dir}/reranked").replace(reranked).read()


@releasing_stages()
def find_neighbours(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    dimensions: int = 64,
    k: int = 5,
) -> DataFrame:
    """Write the valid ``vectors`` with their norms, and the ``k`` approximate nearest ``neighbours`` of each."""
    valid_vectors = neighbours.filter_valid_vectors(
        read_table(spark, input_dir, "embeddings"), dimensions
    )
    vectors = Table(spark, f"{output_dir}/vectors").replace(valid_vectors).read()
    return (
        Table(spark, f"{output_dir}/neighbours")
        .replace(neighbours.find_approximate_neighbours(vectors, k))
        .read()
    )


def build_graph(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write the glossary ``entities`` and the ``edges`` between entities that co-occur in a chunk."""
    glossary = read_table(spark, input_dir, "glossary")
    entity_names = (
        Table(spark, f"{output_dir}/entities")
        .replace(entities.get_glossary_entities(glossary))
        .read()
    )
    chunks = chunking.chunk_qa_pairs(
        chunking.clean_documents(read_pages(spark, input_dir))
    )
    return (
        Table(spark, f"{output_dir}/edges")
        .replace(entities.build_entity_graph(chunks, entity_names))
        .read()
    )


@releasing_stages()
def answer_from_graph(
    spark: SparkSession,
    input_dir: str,
    graph_dir: str,
    index_dir: str,
    output_dir: str,
    writer: AnswerWriter = quote_best_answer,
) -> DataFrame:
    """Answer questions that mention multiple entities using a stored graph and index. Writes ``graph_answers``."""
    entity_names, edges = (
        Table(spark, f"{graph_dir}/{name}").read() for name in ("entities", "edges")
    )
    questions = read_questions(spark, input_dir)
    chunks = FaqIndex(spark, index_dir).chunks()
    answers = graph_answers.answer_from_graph(
        questions, entity_names, edges, chunks, writer
    )
    return Table(spark, f"{output_dir}/graph_answers").replace(answers).read()


@releasing_stages()
def extract_graph(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    extractor: Extractor = pattern_extractor,
    summariser: Summariser = keep_digest,
    tagger_dir: str | None = None,
) -> DataFrame:
    """Extract typed ``relationships`` with a saved tagger or the extractor, and write per-component ``summaries``."""
    documents = chunking.clean_documents(read_pages(spark, input_dir))
    if tagger_dir:
        tagger = EntityTagger.load(spark, Artifact(spark, tagger_dir).current())
        edges = relationships.extract_tagged_relationships(
            split_page_lines(documents), tagger
        )
    else:
        edges = relationships.extract_relationships(documents, extractor)
    edges = Table(spark, f"{output_dir}/relationships").replace(edges).read()
    return (
        Table(spark, f"{output_dir}/summaries")
        .replace(relationships.summarise_components(edges, summariser))
        .read()
    )
