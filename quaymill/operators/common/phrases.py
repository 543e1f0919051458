"""Match an organisation's glossary phrases against its texts."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymill.functions.text import let, normalize_text, tokenize
from quaymill.operators.common.joins import with_shuffle_hint, skew_safe_join

NUM_BLOOM_MASKS = 4


def get_glossary_phrases(glossary: DataFrame, kind: str) -> DataFrame:
    """Return glossary entries of one ``kind`` with the normalized term as ``phrase``, dropping terms with no tokens."""
    entries = glossary.filter(F.col("kind") == kind)
    return entries.select(
        "org_id", normalize_text("term").alias("phrase"), "detail"
    ).filter(F.col("phrase") != "")


def match_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Join each ``text`` to the ``phrases`` rows with the same ``org_id`` whose ``phrase`` it contains as whole words.

    Each text is replaced by its word n-grams, for the phrase lengths the organisation uses, and those are equi-joined
    to the phrases. The cost therefore scales with text length rather than glossary size. A fixed-size Bloom filter on
    the phrases' first words, stored as a few bit masks, prunes most n-grams before they are built.
    """
    phrase_tokens = F.split("phrase", " ")
    org_filters = phrases.groupBy("org_id").agg(
        F.collect_set(F.size(phrase_tokens)).alias("lengths"),
        F.array(
            *[
                F.bit_or(_word_bloom_bit(phrase_tokens[0], mask_idx))
                for mask_idx in range(NUM_BLOOM_MASKS)
            ]
        ).alias("openings"),
    )

    def might_start_phrase(word: Column) -> Column:
        hits = [
            F.col("openings")[mask_idx].bitwiseAND(_word_bloom_bit(word, mask_idx)) != 0
            for mask_idx in range(NUM_BLOOM_MASKS)
        ]
        return reduce(operator.and_, hits)

    def build_candidate_ngrams(tokens: Column) -> Column:
        def build_ngram(start: Column, length: Column) -> Column:
            positions = F.sequence(start, start + length - 1)
            return F.array_join(F.transform(positions, lambda i: F.get(tokens, i)), " ")

        starts = F.array_compact(
            F.transform(tokens, lambda word, i: F.when(might_start_phrase(word), i))
        )
        return F.flatten(
            F.transform(
                starts,
                lambda start: F.transform(
                    "lengths", lambda length: build_ngram(start, length)
                ),
            )
        )

    passthrough_cols = [name for name in texts.columns if name != "text"]
    ngrams = F.explode(
        F.array_distinct(let(tokenize("text"), build_candidate_ngrams))
    ).alias("phrase")
    candidates = skew_safe_join(texts, org_filters, ["org_id"]).select(
        *passthrough_cols, ngrams
    )
    return skew_safe_join(candidates, with_shuffle_hint(phrases), ["org_id", "phrase"])


def _word_bloom_bit(word: Column, mask_idx: int) -> Column:
    return F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.pmod(F.hash(F.lit(mask_idx), word), F.lit(64)),
    )
