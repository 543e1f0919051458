"""Queries on the named entities in the FAQ pages and on the knowledge graph that links them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from quaymill.operators.knowledge import relationships, tagging
from quaymill.plans.faq.jobs import build_graph, build_index, extract_graph
from quaymill.plans.knowledge import jobs
from quaymill.sources.tables import Table
from quaymill.sources.workspace import create_scratch_folder


def _build_graph_communities(spark: SparkSession, data_dir: str) -> str:
    scratch_dir = create_scratch_folder(spark, "communities")
    build_graph(spark, data_dir, scratch_dir)
    jobs.divide_graph(spark, scratch_dir, scratch_dir)
    return scratch_dir


def _build_community_summaries(spark: SparkSession, data_dir: str) -> str:
    scratch_dir = _build_graph_communities(spark, data_dir)
    build_index(spark, data_dir, scratch_dir)
    jobs.summarise_communities(spark, scratch_dir, scratch_dir)
    return scratch_dir


def _train_new_tagger(spark: SparkSession, data_dir: str) -> str:
    scratch_dir = create_scratch_folder(spark, "tagger")
    jobs.train_entity_tagger(spark, data_dir, scratch_dir)
    return f"{scratch_dir}/tagger"


def entity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's Louvain community and the resulting modularity of its organisation's graph."""
    return Table(
        spark, f"{_build_graph_communities(spark, data_dir)}/communities"
    ).read()


def entity_community_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's size, top entities, source pages and most strongly connected communities."""
    return Table(
        spark, f"{_build_graph_communities(spark, data_dir)}/community_reports"
    ).read()


def entity_community_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's themes, representative chunk and summary."""
    return Table(
        spark, f"{_build_community_summaries(spark, data_dir)}/community_summaries"
    ).read()


def faq_community_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each question from the summaries of its matching communities, falling back to the largest ones."""
    scratch_dir = _build_community_summaries(spark, data_dir)
    return jobs.answer_from_communities(spark, data_dir, scratch_dir, scratch_dir).drop(
        "error"
    )


def faq_graph_ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five chunks for each question, ranked by personalized PageRank from its entities."""
    scratch_dir = create_scratch_folder(spark, "walks")
    build_graph(spark, data_dir, scratch_dir)
    build_index(spark, data_dir, scratch_dir)
    return jobs.search_graph(spark, data_dir, scratch_dir, scratch_dir, scratch_dir)


def entity_mention_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed entity mentions per line, tagging each organisation with its glossary held out of training."""
    mentions = jobs.validate_entity_tagger(
        spark, data_dir, create_scratch_folder(spark, "tagger")
    )
    return mentions.select(
        "page_id", "line_no", "token_start", "entity", "entity_type", "listed"
    )


def entity_tagging_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tagger's precision, recall and type accuracy on held-out organisations."""
    scratch_dir = create_scratch_folder(spark, "tagger")
    jobs.validate_entity_tagger(spark, data_dir, scratch_dir)
    return Table(spark, f"{scratch_dir}/quality").read()


def entity_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every tagged entity name to its canonical name, resolving spelling variants, abbreviations and typos."""
    return jobs.tag_entities(
        spark,
        data_dir,
        _train_new_tagger(spark, data_dir),
        create_scratch_folder(spark, "names"),
    )


def entity_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed entity relationships from each organisation's pages, with its glossary held out of training."""
    lines = jobs.read_lines(spark, data_dir)
    taggers = tagging.train_fold_taggers(
        tagging.sample_training_lines(
            lines, jobs.read_glossary_entities(spark, data_dir)
        )
    )
    fold_results = [
        relationships.extract_tagged_relationships(lines.filter(in_fold), tagger)
        for in_fold, tagger in taggers
    ]
    return reduce(DataFrame.unionByName, fold_results)


def model_built_knowledge_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract entities with a newly trained tagger and summarise each group of related entities, with citations."""
    return extract_graph(
        spark,
        data_dir,
        create_scratch_folder(spark, "graph"),
        tagger_dir=_train_new_tagger(spark, data_dir),
    )
