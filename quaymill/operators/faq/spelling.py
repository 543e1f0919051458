"""Spelling correction of questions against the organisation's FAQ vocabulary, using a symmetric-delete index.

Two words that are ``d`` edits apart become equal after deleting at most ``d`` characters from each. Vocabulary words
and unknown tokens are therefore both indexed by their deletion variants, an equi-join on the variants generates
candidate pairs, and edit distance is computed only for those pairs. No token is compared with the entire vocabulary.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymill.functions.text import deletion_variant_hashes, distinct_tokens, tokenize
from quaymill.operators.common.joins import (
    repartition_for_fan_out,
    with_shuffle_hint,
    skew_safe_join,
)
from quaymill.operators.faq.chunking import chunk_text
from quaymill.sources.workspace import materialized

# Minimum token lengths, in code points, at which one edit and two edits are allowed.
MIN_LENGTH_ONE_EDIT = 4
MIN_LENGTH_TWO_EDITS = 8
WORD_KEY = ["org_id", "word"]


def max_edit_distance(word: Column | str) -> Column:
    """Return the maximum edit distance allowed for a word, based on its length."""
    return (F.length(word) >= MIN_LENGTH_ONE_EDIT).cast("int") + (
        F.length(word) >= MIN_LENGTH_TWO_EDITS
    ).cast("int")


def build_faq_vocabulary(chunks: DataFrame) -> DataFrame:
    """Count the ``frequency`` of each ``word`` in each organisation's FAQ questions and answers."""
    words = chunks.select("org_id", F.explode(tokenize(chunk_text())).alias("word"))
    return words.groupBy(*WORD_KEY).agg(F.count("*").alias("frequency"))


def _explode_deletion_variants(words: DataFrame) -> DataFrame:
    """Explode each word into one row per deletion ``variant``.

    A word shorter than a token needs correspondingly fewer deletions, so the same limit works for both join sides.
    """
    variants = deletion_variant_hashes(F.col("word"), max_edit_distance("word"))
    return repartition_for_fan_out(words, *WORD_KEY).withColumn(
        "variant", F.explode(variants)
    )


def find_unknown_words(
    tokens: DataFrame, vocabulary: DataFrame, glossary: DataFrame
) -> DataFrame:
    """Return rows whose ``word`` has no numeric characters and is in neither the FAQ nor the glossary synonyms."""
    synonym_words = glossary.filter(F.col("kind") == "synonym").select(
        "org_id", F.explode(tokenize("term")).alias("word")
    )
    known_words = with_shuffle_hint(vocabulary.select(*WORD_KEY).union(synonym_words))
    return tokens.filter(~F.col("word").rlike(r"\p{N}")).join(
        known_words, WORD_KEY, "left_anti"
    )


def generate_correction_candidates(
    typos: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Pair each distinct ``word`` in ``typos`` with every vocabulary word (``repair``) that shares a deletion variant.

    ``edits`` is the Levenshtein distance, or -1 if it exceeds 2. Only words whose length is within the maximum edit
    distance of some typo in the same organisation are indexed.
    """
    length = F.length("word")
    max_edits = max_edit_distance("word")
    candidate_lengths = typos.select(
        "org_id",
        F.explode(F.sequence(length - max_edits, length + max_edits)).alias("length"),
    ).distinct()
    eligible_words = skew_safe_join(
        vocabulary.withColumn("length", length),
        candidate_lengths,
        ["org_id", "length"],
        "left_semi",
    )
    index = _explode_deletion_variants(eligible_words).withColumnRenamed(
        "word", "repair"
    )
    return (
        _explode_deletion_variants(typos)
        .join(with_shuffle_hint(index), ["org_id", "variant"])
        .filter(F.abs(length - F.col("length")) <= max_edits)
        .select(*WORD_KEY, "repair", "frequency")
        .distinct()
        .withColumn("edits", F.levenshtein("word", "repair", 2))
    )


def select_best_corrections(typos: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the closest vocabulary word (``repair``) within ``max_edit_distance``, if any, for each distinct typo.

    Ties are broken by highest frequency, then alphabetically.
    """
    sort_key = F.struct("edits", -F.col("frequency"), "repair")
    return (
        generate_correction_candidates(typos, vocabulary)
        .groupBy(*WORD_KEY)
        .agg(
            F.min(
                F.when(F.col("edits").between(0, max_edit_distance("word")), sort_key)
            )["repair"].alias("repair")
        )
        .dropna()
    )


def correct_question_spelling(
    questions: DataFrame, vocabulary: DataFrame, glossary: DataFrame
) -> DataFrame:
    """Add each question's corrected, space-joined tokens (``repaired``) and number of corrections (``repairs``).

    A token is left unchanged if it is in the FAQ, is a glossary synonym, contains a number, or has no close enough
    match. Each distinct typo is looked up once per organisation. ``questions`` is read twice.
    """
    question_words = questions.select(
        "question_id", "org_id", F.explode(distinct_tokens("text")).alias("word")
    )
    typos = materialized(
        find_unknown_words(
            question_words.filter(max_edit_distance("word") > 0), vocabulary, glossary
        )
    )
    corrections = skew_safe_join(
        typos,
        select_best_corrections(typos.select(*WORD_KEY).distinct(), vocabulary),
        WORD_KEY,
    )
    correction_map_agg = F.map_from_entries(
        F.collect_list(F.struct("word", "repair"))
    ).alias("by_word")
    tokens = tokenize("text")
    correction_map = F.col("by_word")
    return questions.join(
        corrections.groupBy("question_id").agg(correction_map_agg),
        "question_id",
        "left",
    ).select(
        *questions.columns,
        F.array_join(
            F.transform(tokens, lambda token: F.coalesce(correction_map[token], token)),
            " ",
        ).alias("repaired"),
        F.size(F.filter(tokens, lambda token: correction_map[token].isNotNull())).alias(
            "repairs"
        ),
    )
