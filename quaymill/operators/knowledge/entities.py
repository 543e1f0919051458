"""Entity mentions in FAQ chunks and questions, and the entity co-occurrence graph."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaymill.operators.common.phrases import match_phrases, get_glossary_phrases
from quaymill.operators.faq.chunking import CHUNK_KEY
from quaymill.operators.knowledge.graph import PAIR_KEY


def get_glossary_entities(glossary: DataFrame) -> DataFrame:
    """Return each organisation's entities, deduplicated by normalised ``name``, with the alphabetically first type."""
    entries = get_glossary_phrases(glossary, "entity")
    return entries.groupBy("org_id", F.col("phrase").alias("name")).agg(
        F.min("detail").alias("entity_type")
    )


def mentions(texts: DataFrame, entities: DataFrame) -> DataFrame:
    """Return each row of ``texts`` once per ``entity`` of its organisation that its ``text`` mentions."""
    phrases = entities.select("org_id", F.col("name").alias("phrase"))
    return match_phrases(texts, phrases).withColumnRenamed("phrase", "entity")


def find_cooccurrences(
    entity_mentions: DataFrame, passage_key: Sequence[str]
) -> DataFrame:
    """Return each pair of entities mentioned in the same passage, with the two names in alphabetical order.

    The number of pairs is bounded by the passage length.
    """
    subsequent_names = F.slice("names", F.col("position") + 2, F.size("names"))
    return (
        entity_mentions.groupBy("org_id", *passage_key)
        .agg(F.sort_array(F.collect_set("entity")).alias("names"))
        .select("*", F.posexplode("names").alias("position", "entity_a"))
        .select(
            "org_id",
            *passage_key,
            "entity_a",
            F.explode(subsequent_names).alias("entity_b")
        )
    )


def build_entity_graph(chunks: DataFrame, entities: DataFrame) -> DataFrame:
    """Return an edge per co-occurring entity pair, weighted by shared chunk count, with the first chunk as evidence."""
    texts = chunks.select(
        "org_id", *CHUNK_KEY, F.explode(F.array("question", "answer")).alias("text")
    )
    return (
        find_cooccurrences(mentions(texts, entities), CHUNK_KEY)
        .groupBy(*PAIR_KEY)
        .agg(F.count("*").alias("weight"), F.min(F.struct(*CHUNK_KEY)).alias("first"))
        .select(*PAIR_KEY, "weight", "first.*")
    )
