"""Jobs that train and apply the entity tagger, and that cluster, summarise and search a stored knowledge graph."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymill.concurrency import run_concurrently
from quaymill.operators.faq.answering import AnswerWriter, quote_best_answer
from quaymill.operators.faq.chunking import CHUNK_KEY, clean_documents
from quaymill.operators.knowledge import entities, overviews, tagging
from quaymill.operators.knowledge.aliases import find_aliases
from quaymill.operators.knowledge.communities import (
    LouvainSettings,
    community_reports,
    detect_communities,
)
from quaymill.operators.knowledge.relationships import Summariser, keep_digest
from quaymill.operators.knowledge.tagging import EntityTagger, TaggerSettings
from quaymill.operators.knowledge.walks import PageRankSettings, search_by_pagerank
from quaymill.plans.faq.jobs import FaqIndex, read_pages, read_questions
from quaymill.sources.readers import read_table
from quaymill.sources.tables import Artifact, Table
from quaymill.sources.workspace import materialized, releasing_stages


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split the current pages into cleaned lines, materialized so that cleaning runs only once."""
    return materialized(
        tagging.split_page_lines(clean_documents(read_pages(spark, input_dir)))
    )


def read_glossary_entities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read and materialize the glossary entities with their types."""
    return materialized(
        tagging.get_listed_entities(read_table(spark, input_dir, "glossary"))
    )


@releasing_stages()
def train_entity_tagger(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: TaggerSettings = TaggerSettings(),
) -> None:
    """Train an entity tagger on all pages and glossaries, and save it as ``tagger``."""
    training_lines = tagging.sample_training_lines(
        read_lines(spark, input_dir), read_glossary_entities(spark, input_dir), settings
    )
    Artifact(spark, f"{output_dir}/tagger").save(
        EntityTagger.learn(training_lines, settings).save
    )


@releasing_stages()
def validate_entity_tagger(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: TaggerSettings = TaggerSettings(),
    folds: int = 2,
) -> DataFrame:
    """Save a ``tagger`` and cross-validate by organisation, writing out-of-fold ``mentions`` and ``quality``."""
    lines = read_lines(spark, input_dir)
    glossary_entities = read_glossary_entities(spark, input_dir)
    training_lines = tagging.sample_training_lines(lines, glossary_entities, settings)
    taggers, _ = run_concurrently(
        spark,
        lambda: tagging.train_fold_taggers(training_lines, settings, folds),
        lambda: Artifact(spark, f"{output_dir}/tagger").save(
            EntityTagger.learn(training_lines, settings).save
        ),
    )
    mentions = reduce(
        DataFrame.union,
        [tagger.mentions(lines.filter(in_fold)) for in_fold, tagger in taggers],
    )
    mentions = (
        Table(spark, f"{output_dir}/mentions")
        .replace(tagging.flag_listed_entities(mentions, glossary_entities))
        .read()
    )
    Table(spark, f"{output_dir}/quality").replace(
        tagging.evaluate_tagging(
            mentions, tagging.label_lines(lines, glossary_entities)
        )
    )
    return mentions


@releasing_stages()
def tag_entities(
    spark: SparkSession, input_dir: str, tagger_dir: str, output_dir: str
) -> DataFrame:
    """Tag entities with a saved tagger and no glossary. Writes ``mentions``, and ``names`` with their aliases."""
    tagger = EntityTagger.load(spark, Artifact(spark, tagger_dir).current())
    mentions = (
        Table(spark, f"{output_dir}/mentions")
        .replace(tagger.mentions(read_lines(spark, input_dir)))
        .read()
    )
    return Table(spark, f"{output_dir}/names").replace(find_aliases(mentions)).read()


@releasing_stages()
def divide_graph(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: LouvainSettings = LouvainSettings(),
) -> DataFrame:
    """Run Louvain community detection on the graph in ``input_dir``. Writes ``communities``, ``community_reports``."""
    edges = Table(spark, f"{input_dir}/edges").read()
    members = (
        Table(spark, f"{output_dir}/communities")
        .replace(detect_communities(edges, settings))
        .read()
    )
    Table(spark, f"{output_dir}/community_reports").replace(
        community_reports(edges, members)
    )
    return members


@releasing_stages()
def summarise_communities(
    spark: SparkSession,
    input_dir: str,
    index_dir: str,
    summariser: Summariser = keep_digest,
) -> DataFrame:
    """Summarise the communities in ``input_dir``, writing ``community_themes`` and ``community_summaries`` there."""
    members, reports = (
        Table(spark, f"{input_dir}/{name}").read()
        for name in ("communities", "community_reports")
    )
    chunks = FaqIndex(spark, index_dir).chunks()
    community_chunks = materialized(
        overviews.map_communities_to_chunks(chunks, members)
    )
    themes = Table(spark, f"{input_dir}/community_themes").replace(
        overviews.extract_community_themes(chunks, community_chunks, members)
    )
    summaries = overviews.community_summaries(
        reports, chunks, community_chunks, themes.read(), summariser
    )
    return Table(spark, f"{input_dir}/community_summaries").replace(summaries).read()


@releasing_stages()
def answer_from_communities(
    spark: SparkSession,
    input_dir: str,
    communities_dir: str,
    output_dir: str,
    writer: AnswerWriter = quote_best_answer,
    k: int = 3,
) -> DataFrame:
    """Answer each question from the summaries of up to ``k`` stored communities. Writes ``community_answers``."""
    table_names = ("communities", "community_themes", "community_summaries")
    members, themes, summaries = (
        Table(spark, f"{communities_dir}/{name}").read() for name in table_names
    )
    questions = read_questions(spark, input_dir)
    hits = overviews.retrieve_communities(questions, members, themes, summaries, k)
    answers = overviews.answer_from_summaries(questions, hits, summaries, writer)
    return Table(spark, f"{output_dir}/community_answers").replace(answers).read()


@releasing_stages()
def search_graph(
    spark: SparkSession,
    input_dir: str,
    graph_dir: str,
    index_dir: str,
    output_dir: str,
    k: int = 5,
    settings: PageRankSettings = PageRankSettings(),
) -> DataFrame:
    """Retrieve the top ``k`` chunks by personalized PageRank from each question's entities. Writes ``graph_hits``."""
    entity_names, edges = (
        Table(spark, f"{graph_dir}/{name}").read() for name in ("entities", "edges")
    )
    questions = read_table(spark, input_dir, "faq_questions").select(
        "question_id", "org_id", "text"
    )
    qa_text = F.explode(F.array("question", "answer")).alias("text")
    chunks = FaqIndex(spark, index_dir).chunks().select("org_id", *CHUNK_KEY, qa_text)
    question_mentions, chunk_mentions = (
        entities.mentions(texts, entity_names) for texts in (questions, chunks)
    )
    hits = search_by_pagerank(question_mentions, chunk_mentions, edges, k, settings)
    return Table(spark, f"{output_dir}/graph_hits").replace(hits).read()
