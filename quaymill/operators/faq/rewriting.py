"""Context-sensitive spelling correction of questions with a noisy-channel model (Kernighan et al. 1990).

An out-of-vocabulary token has several candidate corrections (the ``reading`` column): words within a few edits or one
adjacent transposition, and word pairs that match it when concatenated. Each edit lowers a candidate's probability. A
bigram model of the organisation's FAQ scores each candidate against the neighbouring tokens, so the same typo may be
corrected differently in different contexts.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymill.functions.text import let, tokenize
from quaymill.operators.common.joins import with_shuffle_hint, skew_safe_join
from quaymill.operators.faq.chunking import chunk_text
from quaymill.operators.faq.spelling import (
    WORD_KEY,
    max_edit_distance,
    generate_correction_candidates,
    find_unknown_words,
)
from quaymill.operators.faq.tiles import SCORE_DECIMALS
from quaymill.sources.workspace import materialized

EDIT_PROBABILITY = 0.01
# Bigram smoothing: the FAQ's unigram distribution is weighted as this many observed successors of each word.
PRIOR_WEIGHT = 5
CONTEXT_KEY = ["org_id", "before", "word", "after"]


def _explode_with_context(text: Column | str) -> Column:
    """Explode text into one row per ``word``, with its index (``place``) and any words ``before`` and ``after`` it."""

    def build_contexts(words: Column) -> Column:
        def build_context(word: Column, i: Column) -> Column:
            before = F.get(words, i - 1).alias("before")
            after = F.get(words, i + 1).alias("after")
            return F.struct(i.alias("place"), before, word.alias("word"), after)

        return F.transform(words, build_context)

    return F.inline(let(tokenize(text), build_contexts))


def _is_transposition(word: Column, other: Column) -> Column:
    """Check whether swapping two adjacent characters of ``word`` yields ``other``."""
    mismatches = F.zip_with(
        F.split(word, ""),
        F.split(other, ""),
        lambda left, right: ~left.eqNullSafe(right),
    )
    first_mismatch = F.array_position(mismatches, True).cast("int")
    swap_length = F.lit(2)
    return let(
        first_mismatch,
        lambda pos: F.overlay(
            word, F.reverse(F.substr(word, pos, swap_length)), pos, swap_length
        )
        == other,
    )


class BigramModel:
    """Unigram and bigram counts over each organisation's chunks."""

    def __init__(self, chunks: DataFrame):
        tokens = chunks.select("org_id", _explode_with_context(chunk_text()))
        self.pairs = materialized(
            tokens.groupBy(*WORD_KEY, "after").agg(F.count("*").alias("together"))
        )
        self.vocabulary = materialized(
            self.pairs.groupBy(*WORD_KEY).agg(F.sum("together").alias("frequency"))
        )

    def readings(self, typos: DataFrame) -> DataFrame:
        """Return the candidate corrections (``reading``) and their ``edits`` for each distinct ``word`` in ``typos``.

        A transposition or a missing space counts as one edit.
        """
        edits = F.when(_is_transposition(F.col("word"), F.col("repair")), 1).otherwise(
            F.col("edits")
        )
        edit_candidates = (
            generate_correction_candidates(typos, self.vocabulary)
            .select(*WORD_KEY, "repair", edits)
            .toDF(*WORD_KEY, "reading", "edits")
        )
        concatenated = self.pairs.dropna().select(
            "org_id", F.concat("word", "after"), F.concat_ws(" ", "word", "after")
        )
        split_candidates = (
            concatenated.toDF(*WORD_KEY, "reading")
            .join(typos, WORD_KEY, "left_semi")
            .withColumn("edits", F.lit(1))
        )
        return edit_candidates.filter(
            F.col("edits").between(1, max_edit_distance("word"))
        ).unionByName(split_candidates)

    def likeliest(self, contexts: DataFrame) -> DataFrame:
        """Return the most probable ``reading``, if any, per distinct typo and context. Ties break alphabetically."""
        candidates = materialized(self.readings(contexts.select(*WORD_KEY).distinct()))
        word_sequence = F.concat(
            F.array("before"), F.split("reading", " "), F.array("after")
        )
        bigram_array = F.arrays_zip(
            word_sequence.alias("first"), F.slice(word_sequence, 2, 3).alias("second")
        )
        bigrams = (
            contexts.join(with_shuffle_hint(candidates), WORD_KEY)
            .select("*", F.inline(bigram_array))
            .dropna(subset=["second"])
        )
        totals = self.vocabulary.groupBy("org_id").agg(
            F.sum("frequency").alias("total")
        )
        bigrams = skew_safe_join(bigrams, totals, ["org_id"])
        for side in ("first", "second"):
            unigram_counts = self.vocabulary.toDF("org_id", side, f"{side}_count")
            bigrams = bigrams.join(
                with_shuffle_hint(unigram_counts), ["org_id", side], "left"
            )
        bigram_key = ["org_id", "first", "second"]
        bigrams = bigrams.join(
            with_shuffle_hint(self.pairs.toDF(*bigram_key, "together")),
            bigram_key,
            "left",
        )

        unigram_prob = (F.col("second_count") + 1) / (F.col("total") + 1)
        bigram_prob = (F.col("together") + PRIOR_WEIGHT * unigram_prob) / (
            F.col("first_count") + PRIOR_WEIGHT
        )
        cost = -F.round(
            F.sum(F.log(bigram_prob)) + F.col("edits") * math.log(EDIT_PROBABILITY),
            SCORE_DECIMALS,
        )
        return (
            bigrams.fillna(0, ["first_count", "second_count", "together"])
            .groupBy(*CONTEXT_KEY, "reading", "edits")
            .agg(cost.alias("cost"))
            .groupBy(*CONTEXT_KEY)
            .agg(F.min(F.struct("cost", "reading"))["reading"].alias("reading"))
        )

    def stray_spaces(self, unknown_words: DataFrame) -> DataFrame:
        """Return, per question, the start positions (``halves``) of adjacent token pairs that form a vocabulary word.

        At least one token of each pair must be in ``unknown_words``. To avoid overlapping merges, a token never starts
        a pair if it could also end one.
        """
        position = F.col("place")
        merged_words = F.create_map(
            position - 1,
            F.concat("before", "word"),
            position,
            F.concat("word", "after"),
        )
        candidates = unknown_words.select(
            "question_id", "org_id", F.explode(merged_words).alias("place", "word")
        ).dropna()
        matches_by_question = candidates.join(
            with_shuffle_hint(self.vocabulary), WORD_KEY, "left_semi"
        ).groupBy("question_id")
        merge_positions = F.filter(
            "places", lambda pos: ~F.array_contains("places", pos - 1)
        ).alias("halves")
        return matches_by_question.agg(F.collect_set("place").alias("places")).select(
            "question_id", merge_positions
        )


def rewrite_questions(
    questions: DataFrame, model: BigramModel, glossary: DataFrame
) -> DataFrame:
    """Add each question's corrected, space-joined tokens (``rewritten``) and number of corrections (``repairs``).

    Split words are merged first, then every remaining typo is replaced with its most probable correction. FAQ words,
    glossary synonyms and numbers are not treated as typos, and tokens too short for an edit have no candidates. Each
    distinct typo is looked up once and scored once per context. ``questions`` is read twice.
    """
    tokens = questions.select("question_id", "org_id", _explode_with_context("text"))
    unknown_words = materialized(find_unknown_words(tokens, model.vocabulary, glossary))
    typos = unknown_words.filter(max_edit_distance("word") > 0)
    # Wrap the join key in a struct so that null neighbours compare as equal.
    context = F.struct(*CONTEXT_KEY).alias("context")
    best_corrections = model.likeliest(typos.select(*CONTEXT_KEY).distinct()).select(
        context, "reading"
    )
    correction_map = F.map_from_entries(
        F.collect_list(F.struct("place", "reading"))
    ).alias("by_place")
    corrections = skew_safe_join(
        typos.select("question_id", "place", context),
        with_shuffle_hint(best_corrections),
        ["context"],
    )

    def is_merge_start(pos: Column) -> Column:
        return F.coalesce(F.array_contains("halves", pos), F.lit(False))

    def rewrite(words: Column) -> Column:
        def correct_token(word: Column, pos: Column) -> Column:
            merged = F.when(is_merge_start(pos), F.concat(word, F.get(words, pos + 1)))
            return merged.when(
                ~is_merge_start(pos - 1), F.coalesce(F.col("by_place")[pos], word)
            )

        return F.array_join(F.transform(words, correct_token), " ")

    replaced_positions = F.filter(
        F.map_keys("by_place"),
        lambda pos: ~is_merge_start(pos) & ~is_merge_start(pos - 1),
    )
    num_corrections = F.coalesce(
        F.array_size(replaced_positions), F.lit(0)
    ) + F.coalesce(F.array_size("halves"), F.lit(0))
    return (
        questions.join(
            corrections.groupBy("question_id").agg(correction_map),
            "question_id",
            "left",
        )
        .join(model.stray_spaces(unknown_words), "question_id", "left")
        .select(
            *questions.columns,
            let(tokenize("text"), rewrite).alias("rewritten"),
            num_corrections.alias("repairs"),
        )
    )
