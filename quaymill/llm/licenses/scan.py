"""Exact set containment join between text blocks and license templates, using only built-in Spark functions.

Tokens are word bigrams, and containment is the fraction of a template's tokens that appear in a block. With every
token set sorted by ascending corpus frequency, three filters prune candidates losslessly (Xiao et al., 2008):

- Length: a block must have at least as many template tokens as the template requires.
- Prefix: block and template must share one of their rarest tokens, so common bigrams are never used as join keys.
- Position: enough tokens must remain on both sides, starting from the first shared token.

Licenses can differ by a single word, and a few bigrams can co-occur by chance. A match therefore also requires the
template's ``deciding`` words to appear in the block in order.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymill.functions.text import let
from quaymill.llm.common.frames import keeps_only_result, row_key, stored
from quaymill.llm.common.words import SEPARATORS, split_words, word_count, extract_words
from quaymill.llm.licenses.templates import PHRASES, TEMPLATES, Template
from quaymill.operators.common.joins import skew_safe_join

# Bounds the broadcast size: every broadcast table has at most one entry per template word.
MAX_TEMPLATE_WORDS = 500_000


@keeps_only_result
def matching_blocks(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, threshold: float = 0.8
) -> DataFrame:
    """Return the blocks of each distinct document whose containment of a template is at least ``threshold``.

    Blocks overlap by half and are twice as long as the longest template, so a notice always fits in one block
    regardless of line breaks. Each row has the document ``key``, the word offset ``block_start``, the ``template``
    index, its ``label`` and the ``containment``. Templates with fewer than two words never match.
    """
    lengths = [len(split_words(template.text.encode())) for template in templates]
    if not 0 < threshold <= 1 or sum(lengths) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Need a threshold above 0 and up to 1, and at most {MAX_TEMPLATE_WORDS} template words"
        )
    stride = max([1, *lengths])

    template_bigrams = _extract_bigrams(
        _build_template_df(docs.sparkSession, templates),
        "template",
        "label",
        "opens",
        "closes",
    )
    first_occurrence = F.min(F.col("template") * stride + F.col("position"))
    vocabulary = stored(
        template_bigrams.groupBy("first", "second").agg(first_occurrence.alias("token"))
    )
    doc_bigrams = _extract_bigrams(docs.select(row_key(), "text"), "key")
    doc_tokens = stored(
        doc_bigrams.join(F.broadcast(vocabulary), ["first", "second"]).select(
            "key", "position", "token"
        )
    )
    frequencies = F.broadcast(stored(doc_tokens.groupBy("token").count()))
    rarest_first = F.sort_array(F.collect_set(F.struct("count", "token")))["token"]
    occurrence = F.struct("position", "token")
    is_required = F.col("position").between(F.col("opens"), F.col("closes") - 2)

    template_sets = stored(
        template_bigrams.join(vocabulary, ["first", "second"])
        .join(frequencies, "token", "left")
        .groupBy("template", "label")
        .agg(
            rarest_first.alias("template_tokens"),
            F.collect_list(F.when(is_required, occurrence)).alias("deciding"),
        )
        .withColumn(
            "needed",
            F.greatest(F.ceil(F.size("template_tokens") * threshold - 1e-9), F.lit(1)),
        )
    )
    aligned_start = F.col("position") - F.col("position") % stride
    blocks = (
        doc_tokens.join(frequencies, "token")
        .withColumn(
            "block_start", F.explode(F.array(aligned_start - stride, aligned_start))
        )
        .filter(F.col("block_start") >= 0)
        .groupBy("key", "block_start")
        .agg(rarest_first.alias("tokens"), F.collect_set(occurrence).alias("places"))
    )
    return _containment_join(blocks, template_sets)


def _build_template_df(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    columns = ("template", "label", "text", "opens", "closes")
    rows = [
        (index, template.label, template.text, *template.deciding_span())
        for index, template in enumerate(templates)
    ]
    rows_json = json.dumps([dict(zip(columns, row)) for row in rows])
    fields = "template: long, label: string, text: string, opens: int, closes: int"
    return spark.range(1).select(
        F.inline(F.from_json(F.lit(rows_json), f"array<struct<{fields}>>"))
    )


def _extract_bigrams(df: DataFrame, *keep_cols: str) -> DataFrame:
    bigrams = let(
        extract_words("text"),
        lambda words: F.arrays_zip(words, F.slice(words, 2, F.size(words))),
    )
    exploded = df.select(
        *keep_cols, F.posexplode(bigrams).alias("position", "pair")
    ).select(*keep_cols, "position", "pair.*")
    return exploded.toDF(*keep_cols, "position", "first", "second").filter(
        F.col("second").isNotNull()
    )


def _containment_join(blocks: DataFrame, templates: DataFrame) -> DataFrame:
    template_size = F.size("template_tokens")
    min_overlap = F.col("needed")
    prefixes = templates.select(
        "template",
        "needed",
        F.posexplode(
            F.slice("template_tokens", 1, template_size - min_overlap + 1)
        ).alias("skipped", "token"),
    )
    return (
        blocks.select("*", F.posexplode("tokens").alias("at", "token"))
        .join(F.broadcast(prefixes), "token")
        .filter(F.size("tokens") >= min_overlap)
        .join(F.broadcast(templates.drop("needed")), "template")
        .filter(
            F.least(F.size("tokens") - F.col("at"), template_size - F.col("skipped"))
            >= min_overlap
        )
        .withColumn("shared", F.array_intersect("tokens", "template_tokens"))
        # Deduplicate pairs that share several prefix tokens by keeping only the row for the first token.
        .filter(
            (F.get("shared", 0) == F.col("token"))
            & (F.size("shared") >= min_overlap)
            & _has_required_tokens()
        )
        .select(
            "key",
            "block_start",
            "template",
            "label",
            (F.size("shared") / template_size).alias("containment"),
        )
    )


def _has_required_tokens() -> Column:
    """Check that the template's ``deciding`` tokens all appear in the block's ``places`` at a constant offset."""
    first_required = F.get("deciding", 0)

    def matches_at(occurrence: Column) -> Column:
        def is_present(required: Column) -> Column:
            position = (
                required["position"]
                - first_required["position"]
                + occurrence["position"]
            )
            return F.array_contains("places", required.withField("position", position))

        return (occurrence["token"] == first_required["token"]) & F.forall(
            "deciding", is_present
        )

    return first_required.isNull() | F.exists("places", matches_at)


def find_phrase_positions(text: Column, phrases: Mapping[str, str]) -> Column:
    """Return the 0-based word offset ``start`` and the ``label`` of every phrase occurrence in ``text``."""
    tokenized = [
        ([word.decode() for word in split_words(phrase.encode())], label)
        for phrase, label in phrases.items()
    ]
    tokenized = [(phrase, label) for phrase, label in tokenized if phrase]
    no_matches = F.array().cast("array<struct<start: long, label: string>>")

    def find_matches(words: Column, phrase: list[str], label: str) -> Column:
        def match_at(word: Column, index: Column) -> Column:
            is_match = (word == phrase[0]) & (
                F.slice(words, index + 1, len(phrase)) == F.lit(phrase)
            )
            return F.when(
                is_match,
                F.struct(
                    index.cast("long").alias("start"), F.lit(label).alias("label")
                ),
            )

        return F.filter(F.transform(words, match_at), lambda match: match.isNotNull())

    # Most texts contain none of the phrases, so prefilter with one regex to avoid tokenizing them.
    is_candidate = text.rlike(
        "(?i)" + "|".join(f"[{SEPARATORS}]+".join(phrase) for phrase, _ in tokenized)
    )
    matches = let(
        extract_words(text),
        lambda words: F.concat(
            no_matches, *[find_matches(words, *phrase) for phrase in tokenized]
        ),
    )
    return F.when(is_candidate, F.sort_array(matches)).otherwise(no_matches)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, phrase positions (``places``), sorted ``labels`` and ``score``.

    The labels cover all matching phrases and templates, so no tie-breaking is needed. The score is the highest
    containment of any match, or 0 if there is none. Null and empty texts have no words and no labels, very long texts
    just produce more blocks, and duplicate rows get identical results.
    """
    template_matches = (
        matching_blocks(docs, templates, threshold)
        .groupBy("key")
        .agg(
            F.collect_set("label").alias("matched"), F.max("containment").alias("score")
        )
    )
    phrase_positions = find_phrase_positions(F.col("text"), phrases).alias("places")
    doc_features = docs.select(
        row_key(), word_count("text").alias("n_words"), phrase_positions
    )
    return skew_safe_join(doc_features, template_matches, ["key"], "left").select(
        "key.doc_id",
        "n_words",
        "places",
        F.sort_array(
            F.array_union("places.label", F.coalesce("matched", F.array()))
        ).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
