"""Rule-based extraction of (subject, relation, object) triples between the tagged entities in a line of text."""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quaymill.functions.text import (
    SENTENCE_TERMINATORS,
    TOKEN_CHARACTERS,
    tokenize_preserving_case,
)

FACTS_TYPE = "array<struct<subject: string, relation: string, object: string>>"
FACT_ARROW_TYPE = pa.struct(
    dict.fromkeys(["subject", "relation", "object"], pa.string())
)

# English function words that determine how the phrase between two names attaches to the rest of the sentence.
LIST_CONJUNCTIONS = {"and", "or"}
RELATIVE_PRONOUNS = {"who", "which", "that"}
COORDINATORS = {"and", "but", "or", "then"}
SUBORDINATORS = {"while", "because", "although", "whereas", "when", "if", "so"}
PREPOSITIONS = {"at", "by", "for", "from", "in", "on", "to", "under", "with"}
ARTICLES = {"a", "an", "the"}


def parse_statements(
    names: Sequence[str], phrases: Sequence[str]
) -> Iterator[tuple[str, str, str]]:
    """Yield (subject, relation, object) triples, given a line's entity names and the phrases between them.

    Names in a list share the same grammatical role. A relative clause takes the preceding name as its subject, and the
    main clause's subject is restored afterwards. A coordinated verb or further preposition also keeps that subject.
    """
    subjects, relation, name_list, outer_subjects = [], [], names[:1], None
    for phrase, name, next_phrase in zip(phrases, names[1:], [*phrases[1:], "."]):
        words = _tokenise_phrase(phrase)
        is_list_separator = LIST_CONJUNCTIONS.issuperset(words)
        starts_clause = (
            relation and is_list_separator and words and _is_verb_phrase(next_phrase)
        )
        if (
            _ends_sentence(phrase)
            or SUBORDINATORS.intersection(words[-1:])
            or words == ["but"]
            or starts_clause
        ):
            subjects, relation, name_list, outer_subjects = [], [], [], None
        elif not is_list_separator:
            if words[0] in RELATIVE_PRONOUNS:
                outer_subjects, subjects, words = (
                    subjects or name_list,
                    name_list[-1:],
                    words[1:],
                )
            elif outer_subjects and phrase.lstrip().startswith(","):
                subjects, outer_subjects, words = (
                    outer_subjects,
                    None,
                    words[words[0] in COORDINATORS :],
                )
            elif words[0] in COORDINATORS:
                subjects, words = subjects or name_list, words[1:]
            elif words[0] in PREPOSITIONS and relation:
                words = relation[: -1 if relation[-1] in PREPOSITIONS else None] + words
            else:
                subjects = name_list
            relation, name_list = words, []
        name_list = [*name_list, name]
        yield from (
            (subject, " ".join(relation), name) for subject in subjects if relation
        )


def _tokenise_phrase(phrase: str) -> list[str]:
    words = re.findall(r"\w+", phrase.lower())
    return words[:-1] if ARTICLES.intersection(words[-1:]) else words


def _ends_sentence(phrase: str) -> bool:
    return bool(re.search(f"[{SENTENCE_TERMINATORS};]", phrase))


def _is_verb_phrase(phrase: str) -> bool:
    function_words = RELATIVE_PRONOUNS | COORDINATORS | SUBORDINATORS | PREPOSITIONS
    words = _tokenise_phrase(phrase)
    return (
        bool(words)
        and words[0] not in function_words
        and phrase.startswith(" ")
        and not _ends_sentence(phrase)
    )


def extract_facts(text_col: str, spans: Column) -> Column:
    """Return a line's facts as (subject, relation, object) structs, given the token ``spans`` of its entities."""

    def parse_line(
        tokens: list[str], separators: list[str], line_spans: list[dict]
    ) -> list[tuple[str, str, str]]:
        starts = [span["token_start"] for span in line_spans]
        stops = [sum(span.values()) for span in line_spans]
        names = [" ".join(tokens[start:stop]) for start, stop in zip(starts, stops)]
        tokens_with_separators = [
            token + separator for token, separator in zip(tokens, separators)
        ]
        phrases = [
            separators[stop - 1] + "".join(tokens_with_separators[stop:start])
            for stop, start in zip(stops, starts[1:])
        ]
        return list(parse_statements(names, phrases))

    @F.arrow_udf(FACTS_TYPE)
    def extract_facts_udf(
        tokens: pa.Array, separators: pa.Array, entity_spans: pa.Array
    ) -> pa.Array:
        lines = zip(tokens, separators, entity_spans)
        facts = [
            parse_line(*[field.as_py() for field in line]) if len(line[2]) > 1 else []
            for line in lines
        ]
        return pa.array(facts, pa.list_(FACT_ARROW_TYPE))

    trailing_separators = F.regexp_extract_all(
        text_col, F.lit(f"[{TOKEN_CHARACTERS}]+([^{TOKEN_CHARACTERS}]*)"), 1
    )
    return extract_facts_udf(
        tokenize_preserving_case(text_col), trailing_separators, spans
    )
