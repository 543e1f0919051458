"""Tokenization, sentence splitting and shingling. A token is a lowercased maximal run of Unicode letters and numbers."""

from collections.abc import Callable
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# The a-z range is redundant, but listing it first speeds up matching.
TOKEN_CHARACTERS = r"a-z\p{L}\p{N}"
TOKEN = f"[{TOKEN_CHARACTERS}]+"
SENTENCE_TERMINATORS = r".!?\n"
DELETION_SPAN = 14


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), body)[0]


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def is_non_empty(text: Column | str) -> Column:
    """Check whether the text is neither null nor empty. Whitespace counts as non-empty."""
    return null_to_empty(text) != ""


def tokenize_preserving_case(text: Column | str) -> Column:
    """Split text into tokens, preserving order and case. Null gives an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(TOKEN), 0)


def tokenize(text: Column | str) -> Column:
    """Split text into lowercase tokens, preserving order. Null gives an empty array.

    Tokens are extracted first because lowercasing can expand one letter into a letter and a combining mark.
    """
    return F.transform(tokenize_preserving_case(text), lambda token: F.lower(token))


def distinct_tokens(text: Column | str) -> Column:
    """Return the distinct tokens in the text."""
    return F.array_distinct(tokenize(text))


def normalize_text(text: Column | str) -> Column:
    """Tokenize the text and join the tokens with single spaces."""
    return F.array_join(tokenize(text), " ")


def tokens_to_text(joined_tokens: Column | str) -> Column:
    """Convert space-separated tokens to text that tokenizes back to exactly the same tokens.

    Only "İ" has a lowercase form ending in a combining mark, which would split the token on re-tokenization.
    """
    return F.replace(joined_tokens, F.lit("İ".lower()), F.lit("İ"))


def sentences(text: Column | str) -> Column:
    """Split text into sentences on full stops, exclamation marks, question marks and newlines."""
    return F.split(null_to_empty(text), f"[{SENTENCE_TERMINATORS}]+")


def shingle_hashes(words: Column, size: int) -> Column:
    """Return the distinct 64-bit hashes of all shingles of ``size`` consecutive words."""

    def hash_shingles(tokens: Column) -> Column:
        first_words = F.slice(
            tokens, 1, F.greatest(F.size(tokens) - (size - 1), F.lit(0))
        )
        return F.transform(
            first_words,
            lambda word, i: F.xxhash64(
                word, *[F.get(tokens, i + n) for n in range(1, size)]
            ),
        )

    return F.array_distinct(let(words, hash_shingles))


def deletion_variant_hashes(word: Column, max_edits: Column) -> Column:
    """Hash the word and every variant formed by deleting up to ``max_edits`` code points (capped at 2).

    Words within that edit distance share a hash. Only the first ``DELETION_SPAN`` code points are used, which bounds
    the number of variants for very long words and can cause false positives but not false negatives.
    """

    def expand(variants: Column) -> Column:
        def single_deletions(variant: Column) -> Column:
            positions = F.sequence(F.lit(1), F.length(variant) + 1)
            return F.transform(
                positions, lambda pos: F.overlay(variant, F.lit(""), pos, F.lit(1))
            )

        return F.array_distinct(F.flatten(F.transform(variants, single_deletions)))

    base = F.array(F.left(word, F.lit(DELETION_SPAN)))
    variants = (
        F.when(max_edits >= 2, expand(expand(base)))
        .when(max_edits == 1, expand(base))
        .otherwise(base)
    )
    return F.transform(variants, lambda variant: F.xxhash64(variant))


def intersection_size(left: Column | str, right: Column | str) -> Column:
    """Count the distinct elements common to both arrays."""
    return F.size(F.array_intersect(left, right))


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two arrays of distinct elements, or null if both are empty."""
    return let(
        intersection_size(left, right),
        lambda overlap: F.try_divide(overlap, F.size(left) + F.size(right) - overlap),
    )


def fill_template(template: str, **values: Column) -> Column:
    """Replace each ``{name}`` placeholder with the matching column. Values are inserted verbatim, and null as empty."""
    parts = []
    for literal, field_name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if field_name is not None:
            parts.append(null_to_empty(values[field_name].cast("string")))
    return F.concat(*parts)
