"""Extract a knowledge graph from page text, for organisations that have no entity list."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymill.functions import text
from quaymill.functions.backends import LanguageModel, call_backend
from quaymill.functions.ratios import rate_where
from quaymill.operators.common.joins import with_shuffle_hint
from quaymill.operators.common.ordered import top_k
from quaymill.operators.knowledge.aliases import find_aliases
from quaymill.operators.knowledge.graph import (
    PAIR_KEY,
    find_connected_components,
    describe_components,
)
from quaymill.operators.knowledge.statements import FACTS_TYPE, extract_facts
from quaymill.operators.knowledge.tagging import EntityTagger
from quaymill.sources.workspace import checkpoint_reliably, materialized

Extractor = Callable[[Column], Column]
"""Maps a page's text to an array of structs of ``subject``, ``relation`` and ``object``."""

Summariser = Callable[[Column], Column]
"""Maps the digest of a group of entities to its summary."""

FACT_COLUMNS = ("subject", "relation", "object")
COMPONENT_COLUMNS = (
    *("org_id", "group_name", "entity_count", "relationship_count"),
    *("top_entities", "relation_counts", "key_facts"),
)

# English stop words that are never part of a name, even when capitalised at the start of a sentence.
FUNCTION_WORDS = (
    "a an the this that these those some any each every all both no i we you he she it they my our your his her its "
    "their who what which when where why how and or but nor so if then also as at by for from in on of to with since "
    "after before during is are was were do does did can will please yes there here today yesterday now last next"
).split()

# A name is a sequence of capitalised words. A statement is a list of names, some lower-case words and another list.
_NAME_WORD_PATTERN = rf"(?!(?:{'|'.join(map(str.title, FUNCTION_WORDS))})(?![\p{{L}}\p{{N}}]))\p{{Lu}}[\p{{L}}\p{{N}}-]*+"
_NAME_PATTERN = rf"{_NAME_WORD_PATTERN}(?: {_NAME_WORD_PATTERN})*+"
_AND_PATTERN = "(?:,? and | & )"
_NAME_LIST_PATTERN = (
    rf"{_NAME_PATTERN}(?:(?:, {_NAME_PATTERN})*+{_AND_PATTERN}{_NAME_PATTERN})*+"
)
STATEMENT_PATTERN = rf"(?<![\p{{L}}\p{{N}}])(?=\p{{Lu}})({_NAME_LIST_PATTERN})(?: ((?:\p{{Ll}}[\p{{L}}'-]*+ )++)(?=({_NAME_LIST_PATTERN})))?"
CONJUNCTION_PATTERN = "^(?:and|or|but|nor|while|because) "
TRAILING_ARTICLE_PATTERN = " (?:a|an|the) $"
ONE_WORD_NAME_PATTERN = r"^\p{Lu}\p{Ll}++$"

EXTRACTION_PROMPT = """\
List the relationships between named entities that this page states. Reply with only a JSON array of objects with the \
keys subject, relation and object.
Page: {page}"""
DIGEST_TEMPLATE = (
    "{entities} connected entities, led by {leaders}. Their {count} relationships by type: {types}. "
    "The best attested: {facts}."
)
SUMMARY_PROMPT = "Summarise this part of a knowledge graph in a few sentences, keeping its page citations.\n{digest}"


def pattern_extractor(page: Column) -> Column:
    """Extract facts by regex, using the words between adjacent names as the relation. The default; needs no model."""
    subjects, relations, objects = (
        F.regexp_extract_all(page, F.lit(STATEMENT_PATTERN), group)
        for group in (1, 2, 3)
    )

    def split_names(name_list: Column) -> Column:
        return F.split(name_list, f"{_AND_PATTERN}|, ")

    def expand_to_facts(statement: Column) -> Column:
        relation = F.regexp_replace(statement["relation"], TRAILING_ARTICLE_PATTERN, "")

        def build_subject_facts(subject: Column) -> Column:
            return F.transform(
                split_names(statement["object"]),
                lambda name: F.struct(subject, relation, name),
            )

        return F.flatten(
            F.transform(split_names(statement["subject"]), build_subject_facts)
        ).cast(FACTS_TYPE)

    def has_valid_relation(statement: Column) -> Column:
        return (statement["relation"] != "") & ~statement["relation"].rlike(
            CONJUNCTION_PATTERN
        )

    return F.flatten(
        F.transform(
            F.filter(
                F.arrays_zip(subjects, relations, objects).cast(FACTS_TYPE),
                has_valid_relation,
            ),
            expand_to_facts,
        )
    )


def make_llm_extractor(
    model: LanguageModel, template: str = EXTRACTION_PROMPT
) -> Extractor:
    """Build an LLM-backed extractor. A failed call or an unparseable response yields no facts for that page."""

    def extract(page: Column) -> Column:
        response = call_backend(model, text.fill_template(template, page=page))["text"]
        json_array = F.regexp_extract(response, r"(?s)\[.*\]", 0)
        return F.from_json(json_array, FACTS_TYPE)

    return extract


def keep_digest(digest: Column) -> Column:
    """Return the digest unchanged. This is the default summariser and needs no model."""
    return digest


def make_llm_summariser(
    model: LanguageModel, template: str = SUMMARY_PROMPT
) -> Summariser:
    """Build an LLM-backed summariser. A failed call yields a null summary."""
    return lambda digest: call_backend(
        model, text.fill_template(template, digest=digest)
    )["text"]


def extract_relationships(
    documents: DataFrame, extractor: Extractor = pattern_extractor
) -> DataFrame:
    """Return each distinct normalised, typed relationship with its ``mentions`` count and the first page to state it.

    A single capitalised word counts as a name only if its organisation's pages mostly capitalise it.
    """
    documents = materialized(documents.select("org_id", "page_id", "text"))
    facts = documents.select(
        "org_id", "page_id", extractor(F.col("text")).alias("facts")
    )
    facts = materialized(
        facts.select("org_id", "page_id", F.inline_outer("facts")).dropna()
    )
    common_words = materialized(_find_common_words(documents, facts))
    for entity_col in ("subject", "object"):
        facts = facts.join(
            common_words.toDF("org_id", entity_col), ["org_id", entity_col], "left_anti"
        )
    return _count_facts(_normalise_facts(facts))


def extract_tagged_relationships(lines: DataFrame, tagger: EntityTagger) -> DataFrame:
    """Like ``extract_relationships``, but use the entities that ``tagger`` finds in ``lines`` and resolve aliases.

    Falls back to ``pattern_extractor`` if the tagger had no training data.
    """
    if tagger.tags is None:
        return extract_relationships(lines)
    tagged_lines = materialized(tagger.with_spans(lines))
    canonical_names = materialized(
        find_aliases(tagger.typed(tagged_lines))
        .dropna()
        .select("org_id", "entity", "main_name")
    )
    exploded_facts = F.inline(extract_facts("text", F.col("spans")))
    facts = _normalise_facts(
        tagged_lines.filter(F.size("spans") > 1).select(
            "org_id", "page_id", exploded_facts
        )
    )
    for entity_col in ("subject", "object"):
        facts = facts.join(
            canonical_names.toDF("org_id", entity_col, "main_name"),
            ["org_id", entity_col],
            "left",
        )
        facts = facts.withColumn(entity_col, F.coalesce("main_name", entity_col)).drop(
            "main_name"
        )
    return _count_facts(facts)


def _normalise_facts(facts: DataFrame) -> DataFrame:
    return facts.withColumns(
        {
            column: F.nullif(text.normalize_text(column), F.lit(""))
            for column in FACT_COLUMNS
        }
    )


def _count_facts(facts: DataFrame) -> DataFrame:
    return (
        facts.groupBy("org_id", *FACT_COLUMNS)
        .agg(F.count("*").alias("mentions"), F.min("page_id").alias("page_id"))
        .filter(F.col("relation").isNotNull() & (F.col("subject") != F.col("object")))
    )


def _find_common_words(documents: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the one-word names in ``facts`` that their organisation writes in lower case at least half of the time."""
    names = facts.select(
        "org_id", F.explode(F.array("subject", "object")).alias("name")
    )
    names = names.filter(F.col("name").rlike(ONE_WORD_NAME_PATTERN)).distinct()
    case_variants = materialized(
        names.withColumn("word", F.explode(F.array("name", F.lower("name"))))
    )
    tokens = documents.select(
        "org_id",
        F.explode(F.regexp_extract_all("text", F.lit(text.TOKEN), 0)).alias("word"),
    )
    return (
        tokens.join(case_variants, ["org_id", "word"])
        .groupBy("org_id", "name")
        .agg(rate_where(F.col("word") != F.col("name")).alias("lower_case"))
        .filter(F.col("lower_case") >= 0.5)
        .select("org_id", "name")
    )


def _collect_top_k_per_component(
    df: DataFrame, order_by: list[Column | str], k: int, value: Column, output_col: str
) -> DataFrame:
    ranked_values = F.sort_array(
        F.collect_list(F.struct("place", value.alias("entry")))
    )["entry"].alias(output_col)
    return (
        top_k(df, ["org_id", "group"], order_by, k, "place")
        .groupBy("org_id", "group")
        .agg(ranked_values)
    )


def summarise_components(
    relationships: DataFrame, summariser: Summariser = keep_digest, k: int = 10
) -> DataFrame:
    """Return a ``summary`` of each connected component, built from a digest that accounts for all of its relationships.

    The digest lists the component's top entities and counts its relationships by type: the ``k`` most frequent types
    individually and the rest as one total. It then cites the ``k`` most frequently mentioned facts.
    """
    edges = checkpoint_reliably(
        relationships.withColumn("entity_a", F.least("subject", "object"))
        .withColumn("entity_b", F.greatest("subject", "object"))
        .groupBy(*PAIR_KEY)
        .agg(F.sum("mentions").alias("weight"), F.min("page_id").alias("page_id"))
    )
    components = checkpoint_reliably(find_connected_components(edges))
    subject_components = with_shuffle_hint(
        components.withColumnRenamed("entity", "subject")
    )
    facts = materialized(relationships.join(subject_components, ["org_id", "subject"]))
    citation = F.format_string("%s %s %s (page %s)", *FACT_COLUMNS, "page_id")
    key_facts = _collect_top_k_per_component(
        facts, [F.desc("mentions"), *FACT_COLUMNS], k, citation, "key_facts"
    )
    type_counts = facts.groupBy("org_id", "group", "relation").count()
    count_struct = F.struct("relation", "count")
    top_types = _collect_top_k_per_component(
        type_counts, [F.desc("count"), "relation"], k, count_struct, "main_types"
    )
    other_count = F.aggregate(
        "main_types.count",
        "relationship_count",
        lambda remaining, count: remaining - count,
    )
    type_labels = F.transform(
        "main_types",
        lambda entry: F.format_string("%s (%d)", entry["relation"], entry["count"]),
    )
    relation_counts = F.array_compact(
        F.array_append(
            type_labels,
            F.when(other_count > 0, F.format_string("other types (%d)", other_count)),
        )
    )
    digest = text.fill_template(
        DIGEST_TEMPLATE,
        entities=F.col("entity_count"),
        leaders=F.array_join("top_entities", ", "),
        count=F.col("relationship_count"),
        types=F.array_join("relation_counts", ", "),
        facts=F.array_join("key_facts", "; "),
    )
    return (
        describe_components(edges, components)
        .join(
            facts.groupBy("org_id", "group").agg(
                F.count("*").alias("relationship_count")
            ),
            ["org_id", "group"],
        )
        .join(key_facts, ["org_id", "group"])
        .join(top_types, ["org_id", "group"])
        .withColumn("relation_counts", relation_counts)
        .select(*COMPONENT_COLUMNS, summariser(digest).alias("summary"))
    )
