"""Named entity recognition (NER) for any organisation's pages, trained on other organisations' glossaries.

Glossary entity mentions give each token a BIO tag (beginning, inside or outside). A maximum-entropy Markov model
(McCallum et al. 2000) predicts that tag from the previous tag and the surrounding words, letter case and punctuation,
and Viterbi decoding finds the most likely tag sequence for a line. A decision list (Yarowsky 1994) then assigns each
mention the type of its most reliable matching pattern.

``lines`` DataFrames have ``org_id``, ``page_id``, ``line_no`` and ``text``. ``mentions`` DataFrames have the same ids,
the span's ``token_start`` and ``token_count`` within its line, and the ``entity`` name with its ``entity_type``.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymill.concurrency import run_concurrently
from quaymill.functions.ratios import rate_where
from quaymill.functions.text import (
    TOKEN,
    let,
    normalize_text,
    tokenize,
    tokenize_preserving_case,
)
from quaymill.operators.common.joins import skew_safe_join
from quaymill.operators.common.phrases import match_phrases
from quaymill.operators.common.sparse_classifier import (
    SparseClassifier,
    log_softmax,
    with_non_inlined_column,
)
from quaymill.sources.workspace import materialized

LINE_KEY = ["org_id", "page_id", "line_no"]
SPAN_COLUMNS = ["token_start", "token_count"]
SPANS_TYPE = "array<struct<token_start: int, token_count: int>>"
TAGS = OUTSIDE, BEGINS, INSIDE = range(3)
UNKNOWN_TYPE = "unknown"

# A word shape collapses each run of lowercase letters, uppercase letters, digits or caseless letters to one symbol.
WORD_SHAPE_RULES = {r"\p{Ll}+": "a", r"\p{Lu}+": "A", r"\p{N}+": "0", "[^aA0]+": "x"}
# Months and headings are capitalised too, so capitalise some non-entity words in training to avoid relying on case alone.
RANDOM_CAPITALISATION_ONE_IN = 40


@dataclass(frozen=True)
class TaggerSettings:
    """Training settings: lines are hash-sampled to about ``sample_characters`` and fitted in at most ``steps`` passes."""

    sample_characters: int = 50_000_000
    penalty: float = 1e-5
    steps: int = 30


def split_page_lines(documents: DataFrame) -> DataFrame:
    """Split cleaned pages into lines, numbered from 0."""
    return documents.select(
        "org_id",
        "page_id",
        F.posexplode(F.split("text", "\n")).alias("line_no", "text"),
    )


def get_listed_entities(glossary: DataFrame) -> DataFrame:
    """Return each organisation's distinct ``entity`` names, with the ``entity_type`` of their first glossary entry."""
    entity_type = F.coalesce(F.min_by("detail", "entry_id"), F.lit(UNKNOWN_TYPE)).alias(
        "entity_type"
    )
    entries = glossary.filter(F.col("kind") == "entity").withColumn(
        "entity", normalize_text("term")
    )
    return (
        entries.filter(F.col("entity") != "")
        .groupBy("org_id", "entity")
        .agg(entity_type)
    )


def label_lines(lines: DataFrame, entities: DataFrame) -> DataFrame:
    """Add typed, non-overlapping ``spans`` for the glossary entities in each line, using leftmost-longest matching."""
    entity_struct = F.struct(F.split("phrase", " ").alias("words"), "entity_type")
    matches = match_phrases(lines, entities.withColumnRenamed("entity", "phrase"))

    def find_candidate_spans(words: Column) -> Column:
        def longest_match_at(word: Column, index: Column) -> Column:
            def is_match(entity: Column) -> Column:
                return (entity["words"][0] == word) & (
                    F.slice(words, index + 1, F.size(entity["words"]))
                    == entity["words"]
                )

            def to_span(entity: Column) -> Column:
                span_fields = [
                    index.alias("token_start"),
                    F.size(entity["words"]).alias("token_count"),
                ]
                return F.struct(
                    *span_fields, entity["entity_type"].alias("entity_type")
                )

            return F.array_max(F.transform(F.filter("names", is_match), to_span))

        return F.array_compact(F.transform(words, longest_match_at))

    def append_if_disjoint(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        overlaps = span["token_start"] < last["token_start"] + last["token_count"]
        return F.when(overlaps, acc).otherwise(F.array_append(acc, span))

    empty = F.array().cast(
        "array<struct<token_start: int, token_count: int, entity_type: string>>"
    )
    spans = F.when(F.isnull("names"), empty).otherwise(
        F.aggregate(
            let(tokenize("text"), find_candidate_spans), empty, append_if_disjoint
        )
    )
    joined = lines.join(
        matches.groupBy(*LINE_KEY).agg(F.collect_list(entity_struct).alias("names")),
        LINE_KEY,
        "left",
    )
    return joined.select(*lines.columns, spans.alias("spans"))


def _word_shape(word: Column) -> Column:
    return reduce(
        lambda shape, rule: F.regexp_replace(shape, *rule),
        WORD_SHAPE_RULES.items(),
        word,
    )


def _token_features(words: Column) -> Column:
    """Build hashed features for the ``words`` of ``text``. ``look`` is a word's shape plus the punctuation before it."""

    def build_token(word: Column, separator: Column) -> Column:
        shape = _word_shape(word)
        fields = {
            "word": F.lower(word),
            "shape": shape,
            "look": F.concat(F.right(F.trim(separator), F.lit(1)), shape),
        }
        return F.when(
            word.isNotNull(),
            F.struct(*[value.alias(name) for name, value in fields.items()]),
        )

    def build_context_features(tokens: Column) -> Column:
        def features_at(token: Column, index: Column) -> Column:
            prev1, next1, next2 = (
                F.get(tokens, index + offset) for offset in (-1, 1, 2)
            )
            templates = [
                [token["shape"]],
                [token["look"]],
                [token["shape"], next1["look"]],
                [token["look"], next1["look"]],
                [prev1["shape"], token["look"]],
                [prev1["look"], token["look"], next1["look"]],
                [token["look"], next1["look"], next2["look"]],
                [token["word"], token["shape"]],
                [prev1["word"], token["look"]],
                [token["shape"], next1["look"], next1["word"]],
                [token["shape"], next1["look"], next2["look"], next2["word"]],
            ]
            return F.array(
                *[
                    F.hash(F.lit(template_id), *parts)
                    for template_id, parts in enumerate(templates)
                ]
            )

        return F.transform(tokens, features_at)

    separators = F.split(F.concat(F.lit("\n"), "text"), TOKEN)
    return let(
        F.array_compact(F.zip_with(words, separators, build_token)),
        build_context_features,
    )


def _previous_tag_feature(tag: Column) -> Column:
    """Return the hashed feature indicating that the previous token has ``tag``."""
    return F.hash(F.lit("after"), tag)


def _build_token_examples(labelled: DataFrame) -> DataFrame:
    def tag_at(index: Column) -> Column:
        is_span_start = F.exists("spans", lambda span: index == span["token_start"])
        is_in_span = F.exists(
            "spans",
            lambda span: (index - span["token_start"]).between(
                0, span["token_count"] - 1
            ),
        )
        return F.when(is_span_start, BEGINS).when(is_in_span, INSIDE).otherwise(OUTSIDE)

    def build_example(features: Column, index: Column) -> Column:
        return F.struct(
            F.array_append(features, _previous_tag_feature(tag_at(index - 1))).alias(
                "features"
            ),
            tag_at(index).alias("label"),
        )

    def augment_capitalisation(words: Column) -> Column:
        def maybe_capitalise(word: Column, index: Column) -> Column:
            is_sampled = (
                F.pmod(
                    F.hash("page_id", "line_no").cast("long") + index,
                    F.lit(RANDOM_CAPITALISATION_ONE_IN),
                )
                == 0
            )
            no_adjacent_capitals = ~F.concat_ws(
                " ", F.get(words, index - 1), F.get(words, index + 1)
            ).rlike(r"\p{Lu}")
            return F.when(
                is_sampled & no_adjacent_capitals & (tag_at(index) == OUTSIDE),
                F.initcap(word),
            ).otherwise(word)

        return F.transform(words, maybe_capitalise)

    features = _token_features(
        let(tokenize_preserving_case("text"), augment_capitalisation)
    )
    return labelled.select(
        F.inline(F.transform(features, build_example)), F.lit(1.0).alias("weight")
    )


def viterbi(log_probs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Decode the most likely tags for concatenated lines, from ``log_probs`` indexed by (token, previous tag, tag).

    Decoding is vectorised across lines, one position at a time. Each line starts with ``OUTSIDE`` as its previous tag.
    """
    order = np.argsort(-lengths)
    starts = (np.cumsum(lengths) - lengths)[order]
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max()))
    best_scores = np.tile(
        np.where(np.array(TAGS) == OUTSIDE, 0, -np.inf), (len(lengths), 1)
    )
    backpointers = np.empty(log_probs.shape[:2], np.int8)
    tags = np.empty(len(log_probs), np.int8)
    for position, n_lines in enumerate(active_counts):
        path_scores = (
            best_scores[:n_lines, :, None] + log_probs[starts[:n_lines] + position]
        )
        best_scores[:n_lines], backpointers[starts[:n_lines] + position] = (
            path_scores.max(axis=1),
            path_scores.argmax(axis=1),
        )
    current_tags = best_scores.argmax(axis=1)
    for position, n_lines in reversed(list(enumerate(active_counts))):
        tags[starts[:n_lines] + position] = current_tags[:n_lines]
        current_tags[:n_lines] = backpointers[
            starts[:n_lines] + position, current_tags[:n_lines]
        ]
    return tags


def _explode_entity_spans(lines: DataFrame) -> DataFrame:
    """Explode ``spans`` to one row per span, with its ``entity`` and the hashed ``patterns`` it matches."""

    def attach_span_words(words: Column) -> Column:
        def add_words(span: Column) -> Column:
            return span.withField(
                "words", F.slice(words, span["token_start"] + 1, span["token_count"])
            )

        return F.transform("spans", add_words)

    shapes = F.transform("words", _word_shape)
    lower_words = F.transform("words", lambda word: F.lower(word))
    first = lower_words[0]
    last = F.element_at(lower_words, -1)
    templates = [[], [shapes], [first], [last], [shapes, first], [shapes, last]]
    patterns = F.array(
        *[
            F.xxhash64(F.lit(template_id), *parts)
            for template_id, parts in enumerate(templates)
        ]
    )
    spans = lines.select(
        *LINE_KEY,
        F.inline(
            F.when(
                F.size("spans") > 0,
                let(tokenize_preserving_case("text"), attach_span_words),
            )
        ),
    )
    return spans.withColumns(
        {"entity": F.array_join(lower_words, " "), "patterns": patterns}
    ).drop("words")


def _learn_type_rules(labelled: DataFrame) -> DataFrame:
    """Learn a decision list with one row per ``pattern``, giving its ``reliability`` and ``entity_type``.

    Reliability is the smoothed share of the majority type among the distinct entities matching the pattern. A rule only
    applies when no more reliable rule matches, so it predicts the majority type of the entities that fall through to it.
    """
    entity_patterns = _explode_entity_spans(labelled).select(
        "entity", "entity_type", F.explode("patterns").alias("pattern")
    )
    entity_patterns = materialized(entity_patterns.distinct())
    majority_type = F.max(F.struct("count", "entity_type"))["entity_type"]
    reliability = ((F.max("count") - 1) / (F.sum("count") + 10)).alias("reliability")
    rules = (
        entity_patterns.groupBy("pattern", "entity_type")
        .count()
        .groupBy("pattern")
        .agg(majority_type.alias("any"), reliability)
    )
    best_pattern = F.max(F.struct("reliability", "pattern"))["pattern"].alias("pattern")
    assignments = (
        entity_patterns.join(rules, "pattern")
        .groupBy("entity", "entity_type")
        .agg(best_pattern)
    )
    assigned_types = (
        assignments.groupBy("pattern", "entity_type")
        .count()
        .groupBy("pattern")
        .agg(majority_type.alias("own"))
    )
    entity_type = F.coalesce("own", "any").alias("entity_type")
    return rules.join(assigned_types, "pattern", "left").select(
        "pattern", "reliability", entity_type
    )


@dataclass(frozen=True)
class EntityTagger:
    """An NER model: the BIO classifier ``tags`` (None if there was no training data) and the ``type_rules``."""

    tags: SparseClassifier | None
    type_rules: DataFrame

    @classmethod
    def learn(
        cls, labelled: DataFrame, settings: TaggerSettings = TaggerSettings()
    ) -> "EntityTagger":
        """Train a tagger on the materialized output of ``sample_training_lines``."""
        classifier = SparseClassifier.fit(
            _build_token_examples(labelled), settings.penalty, settings.steps
        )
        return cls(classifier, materialized(_learn_type_rules(labelled)))

    def with_spans(self, lines: DataFrame) -> DataFrame:
        """Add ordered, non-overlapping entity ``spans`` to each line, predicted from its text alone."""
        if self.tags is None:
            return lines.withColumn("spans", F.array().cast(SPANS_TYPE))
        previous_tag_slots = self.tags.slots_of(
            F.array(*[_previous_tag_feature(F.lit(tag)) for tag in TAGS])
        )
        transitions = self.tags.weights[
            lines.sparkSession.range(1, numPartitions=1)
            .select(previous_tag_slots)
            .first()[0]
        ]
        compute_margins = self.tags.margin_function()

        @F.arrow_udf(SPANS_TYPE)
        def decode(slots: pa.Array) -> pa.Array:
            lengths = slots.value_lengths().to_numpy()
            margins = compute_margins(slots.flatten())[:, None] + transitions
            logits = np.full((len(margins), len(TAGS), len(TAGS)), -np.inf)
            logits[..., : margins.shape[2]] = margins
            logits[:, OUTSIDE, INSIDE] = -np.inf
            tags = viterbi(log_softmax(logits), lengths)

            starts = np.flatnonzero(tags == BEGINS)
            stops = np.flatnonzero(np.append(tags, OUTSIDE) != INSIDE)
            line_offsets = np.append(0, np.cumsum(lengths))
            token_starts = (
                starts
                - line_offsets[np.searchsorted(line_offsets, starts, "right") - 1]
            )
            token_counts = stops[np.searchsorted(stops, starts, "right")] - starts
            spans = pa.StructArray.from_arrays(
                [token_starts.astype(np.int32), token_counts.astype(np.int32)],
                SPAN_COLUMNS,
            )
            return pa.ListArray.from_arrays(
                np.searchsorted(starts, line_offsets).astype(np.int32), spans
            )

        slots = F.transform(
            _token_features(tokenize_preserving_case("text")),
            lambda features: self.tags.slots_of(features),
        )
        return (
            with_non_inlined_column(lines, "slots", slots)
            .withColumn("spans", decode("slots"))
            .drop("slots")
        )

    def mentions(self, lines: DataFrame) -> DataFrame:
        """Extract typed entity mentions from ``lines``. Only the mentions are shuffled, not the line text."""
        return self.typed(self.with_spans(lines))

    def typed(self, tagged: DataFrame) -> DataFrame:
        """Return typed mentions for lines that already have ``spans``."""
        span_patterns = _explode_entity_spans(tagged).withColumn(
            "pattern", F.explode("patterns")
        )
        best_type = F.max(F.struct("reliability", "pattern", "entity_type"))[
            "entity_type"
        ].alias("entity_type")
        return (
            span_patterns.join(self.type_rules, "pattern")
            .groupBy(*LINE_KEY, *SPAN_COLUMNS, "entity")
            .agg(best_type)
        )

    def save(self, path: str) -> None:
        """Write the tagger to a new directory."""
        self.type_rules.write.parquet(f"{path}/type_rules")
        if self.tags is not None:
            self.tags.save(self.type_rules.sparkSession, f"{path}/tags.json")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "EntityTagger":
        """Read a tagger written by ``save``."""
        return cls(
            SparseClassifier.load(spark, f"{path}/tags.json"),
            spark.read.parquet(f"{path}/type_rules"),
        )


def sample_training_lines(
    lines: DataFrame, entities: DataFrame, settings: TaggerSettings = TaggerSettings()
) -> DataFrame:
    """Sample and label materialized ``lines``. Organisations without glossary entities provide no labels and are skipped."""
    total_characters = lines.agg(F.sum(F.length("text"))).first()[0] or 1
    sampled = lines.filter(
        F.pmod(F.xxhash64(*LINE_KEY), F.lit(2**40))
        < 2**40 * settings.sample_characters / total_characters
    )
    return materialized(
        label_lines(sampled.join(entities, "org_id", "left_semi"), entities)
    )


def train_fold_taggers(
    labelled: DataFrame, settings: TaggerSettings = TaggerSettings(), folds: int = 2
) -> list[tuple[Column, EntityTagger]]:
    """Split organisations into folds and return each fold's filter condition with a tagger trained on the other folds."""
    fold_conditions = [
        F.pmod(F.xxhash64("org_id"), F.lit(folds)) == fold for fold in range(folds)
    ]
    training_jobs = [
        partial(EntityTagger.learn, labelled.filter(~in_fold), settings)
        for in_fold in fold_conditions
    ]
    return list(
        zip(fold_conditions, run_concurrently(labelled.sparkSession, *training_jobs))
    )


def flag_listed_entities(mentions: DataFrame, entities: DataFrame) -> DataFrame:
    """Add a ``listed`` flag for entities in the organisation's glossary. Unlisted entities are candidates to add."""
    listed_entities = entities.select("org_id", "entity", F.lit(True).alias("listed"))
    return skew_safe_join(
        mentions, listed_entities, ["org_id", "entity"], "left"
    ).fillna({"listed": False})


def evaluate_tagging(mentions: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return one row of exact-span precision and recall against ``label_lines``, plus type accuracy on matched spans."""
    ground_truth = _explode_entity_spans(labelled).select(
        *LINE_KEY, *SPAN_COLUMNS, F.col("entity_type").alias("true_type")
    )
    is_predicted = F.isnotnull("entity_type")
    is_labelled = F.isnotnull("true_type")
    return mentions.join(ground_truth, [*LINE_KEY, *SPAN_COLUMNS], "full").agg(
        F.count_if(is_labelled).alias("true_mentions"),
        F.count_if(is_predicted).alias("found_mentions"),
        rate_where(is_labelled, among=is_predicted).alias("span_precision"),
        rate_where(is_predicted, among=is_labelled).alias("span_recall"),
        rate_where(
            F.col("entity_type") == F.col("true_type"), among=is_predicted & is_labelled
        ).alias("type_accuracy"),
    )
