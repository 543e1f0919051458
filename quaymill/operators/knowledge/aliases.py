"""Entity resolution: finding which of an organisation's names are aliases of the same entity.

To avoid an all-pairs comparison, each name gets a few blocking keys, and only names that share a key are compared.
Every rule requires the canonical name to rank above its alias, primarily by mention count, so aliases form no cycles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymill.functions.text import deletion_variant_hashes
from quaymill.operators.common.joins import (
    repartition_for_fan_out,
    fan_out_join,
    with_shuffle_hint,
    skew_safe_join,
)
from quaymill.sources.workspace import materialized

NAME = ["org_id", "entity"]

# An edit distance of 1 counts as a typo only if the name has at least this many non-space characters and the other
# spelling is at least this many times as frequent.
MIN_TYPO_LENGTH = 8
TYPO_FREQUENCY_RATIO = 4


def _letters(name: Column | str) -> Column:
    return F.replace(name, F.lit(" "), F.lit(""))


def _canonical_name_order() -> Column:
    """Return a sort key that orders names by mention count, then by length, then alphabetically."""
    return F.struct("mentions", F.length("entity").alias("length"), "entity")


def _find_spelling_variants(names: DataFrame) -> DataFrame:
    """Match names that differ only in spacing or only in word order."""
    sorted_words = F.array_join(F.sort_array(F.split("entity", " ")), " ")
    keyed_names = names.withColumn(
        "key", F.explode(F.array(_letters("entity"), sorted_words))
    )
    canonical_names = keyed_names.groupBy("org_id", "key").agg(
        F.max(_canonical_name_order()).alias("main")
    )
    return skew_safe_join(
        keyed_names, with_shuffle_hint(canonical_names), ["org_id", "key"]
    )


def _find_abbreviations(names: DataFrame) -> DataFrame:
    """Match names that abbreviate exactly one other name, as its initials or as its first initial and last word."""
    words = F.split("entity", " ")
    initials = F.array_join(F.transform(words, lambda word: F.left(word, F.lit(1))), "")
    short_form = F.concat_ws(" ", F.left("entity", F.lit(1)), F.element_at(words, -1))
    full_names = names.filter((F.size(words) > 1) & (F.length(words[0]) > 1))
    expansions = full_names.withColumn(
        "short", F.explode(F.array(initials, short_form))
    ).groupBy("org_id", "short")
    expansions = expansions.agg(
        F.count("*").alias("meanings"), F.max(_canonical_name_order()).alias("main")
    )
    return names.join(
        with_shuffle_hint(
            expansions.filter(F.col("meanings") == 1).withColumnRenamed(
                "short", "entity"
            )
        ),
        NAME,
    )


def _find_typos(names: DataFrame) -> DataFrame:
    """Match rare names to frequent names of the same entity type at edit distance 1, provided their digits match."""
    letters = _letters("entity")
    canonical_letters = _letters("main.entity")
    keyed_names = names.filter(F.length(letters) >= MIN_TYPO_LENGTH)
    keyed_names = keyed_names.withColumn(
        "key", F.explode(deletion_variant_hashes(letters, F.lit(1)))
    )
    blocking_key = ["org_id", "entity_type", "key"]
    canonical_names = keyed_names.filter(
        F.col("mentions") >= TYPO_FREQUENCY_RATIO
    ).select(*blocking_key, _canonical_name_order().alias("main"))
    digits = [
        F.regexp_replace(spelling, r"\P{N}", "")
        for spelling in (letters, canonical_letters)
    ]
    is_rare = TYPO_FREQUENCY_RATIO * F.col("mentions") <= F.col("main.mentions")
    is_near_match = (digits[0] == digits[1]) & (
        F.levenshtein(letters, canonical_letters, 1) == 1
    )
    return fan_out_join(keyed_names, canonical_names, blocking_key).filter(
        is_rare & is_near_match
    )


def find_aliases(mentions: DataFrame) -> DataFrame:
    """Return each mentioned ``entity`` with its ``mentions`` count, canonical ``main_name`` and match ``reason``.

    A name that is not an alias maps to itself with a null reason. Alias chains are resolved transitively.
    """
    aggregations = [
        F.count("*").alias("mentions"),
        F.mode("entity_type", deterministic=True).alias("entity_type"),
    ]
    names = materialized(mentions.groupBy(*NAME).agg(*aggregations))
    repartitioned = repartition_for_fan_out(names, *NAME)
    rules = {
        "respelling": _find_spelling_variants,
        "abbreviation": _find_abbreviations,
        "typo": _find_typos,
    }
    spelling_variants, abbreviations, typos = (
        rule(repartitioned)
        .filter(F.col("main") > _canonical_name_order())
        .select(*NAME, "main", F.lit(reason).alias("reason"))
        for reason, rule in rules.items()
    )
    candidates = spelling_variants.union(abbreviations).union(typos)
    best_matches = candidates.groupBy(*NAME).agg(
        F.max(F.struct("main", "reason")).alias("best")
    )
    aliases = materialized(
        best_matches.select(
            *NAME, F.col("best.main.entity").alias("main_name"), "best.reason"
        )
    )
    while True:
        next_hops = aliases.select(*NAME, "main_name").toDF(
            "org_id", "main_name", "further"
        )
        joined = aliases.join(next_hops, ["org_id", "main_name"], "left")
        if joined.dropna(subset=["further"]).isEmpty():
            return names.join(aliases, NAME, "left").withColumn(
                "main_name", F.coalesce("main_name", "entity")
            )
        aliases = materialized(
            joined.select(
                *NAME, F.coalesce("further", "main_name").alias("main_name"), "reason"
            )
        )
