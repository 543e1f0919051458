"""A text classifier that detects clinical questions, including those that a clinic's own phrase list misses.

The phrase lists provide weak labels: a turn is ``listed`` if it contains one of its own clinic's phrases. One model is
trained on those labels across all clinics, so each clinic benefits from the others' phrases. It uses character n-grams,
which are robust to typos and inflections. A second model is trained on the listed turns with their phrases removed, so
it learns how patients word a clinical question regardless of the symptom. A turn's score is the maximum of the two.
"""

import json
import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymill.concurrency import run_concurrently
from quaymill.functions.ratios import rate_where
from quaymill.functions.text import let, normalize_text
from quaymill.operators.clinic.audits import (
    explode_patient_turns,
    get_escalation_phrases,
)
from quaymill.operators.common.joins import skew_safe_join
from quaymill.operators.common.phrases import match_phrases
from quaymill.operators.common.sparse_classifier import (
    SparseClassifier,
    with_non_inlined_column,
)
from quaymill.sources import files
from quaymill.sources.workspace import materialized

TURN_KEY = ["conv_id", "turn_no"]
NGRAM_SIZES = (3, 4, 5)


@dataclass(frozen=True)
class GuardSettings:
    """Training hyperparameters for ``IntentGuard``.

    The threshold is set to flag at most ``false_alarm_rate`` of the training turns that match no clinic's phrases.
    """

    false_alarm_rate: float = 0.002
    penalty: float = 1e-4
    steps: int = 30


def label_turns(sessions: DataFrame, glossary: DataFrame) -> DataFrame:
    """Materialize the distinct patient turns with their own clinic's matching ``phrases`` and the ``listed`` label."""
    turns = explode_patient_turns(sessions, "started_at").select(
        *TURN_KEY, "org_id", "started_at", "text"
    )
    matches = (
        match_phrases(turns, get_escalation_phrases(glossary))
        .groupBy(*TURN_KEY)
        .agg(F.collect_set("phrase").alias("phrases"))
    )
    return materialized(
        turns.distinct()
        .join(matches, TURN_KEY, "left")
        .withColumn("listed", F.isnotnull("phrases"))
    )


def _extract_hashed_features(text: Column | str) -> Column:
    """Hash the words and character n-grams of a text. Uppercasing first folds the German sharp s to "ss"."""

    def hash_char_ngrams(padded_chars: Column) -> Column:
        def hash_ngrams_of_size(size: int) -> Column:
            return F.transform(
                padded_chars,
                lambda _, i: F.hash(F.lit(size), F.slice(padded_chars, i + 1, size)),
            )

        return F.concat(*map(hash_ngrams_of_size, NGRAM_SIZES))

    def hash_words_and_ngrams(normalized: Column) -> Column:
        word_hashes = F.transform(F.split(normalized, " "), lambda word: F.hash(word))
        return F.array_union(
            word_hashes,
            let(
                F.split(F.concat(F.lit(" "), normalized, F.lit(" ")), ""),
                hash_char_ngrams,
            ),
        )

    return let(normalize_text(F.upper(text)), hash_words_and_ngrams)


def _match_any_clinic_phrase(texts: DataFrame, glossary: DataFrame) -> DataFrame:
    """Return the distinct ``text`` values that contain an escalation phrase from any clinic."""
    dummy_org_id = F.lit(0).alias("org_id")
    phrases = get_escalation_phrases(glossary).select(dummy_org_id, "phrase").distinct()
    matches = match_phrases(
        texts.select(dummy_org_id, "text", F.col("text").alias("said")).distinct(),
        phrases,
    )
    return matches.select(F.col("said").alias("text")).distinct()


@dataclass(frozen=True)
class IntentGuard:
    """The fitted ``models`` and the score ``threshold`` for flagging a turn. With no models, every turn scores 0."""

    models: list[SparseClassifier]
    threshold: float

    @classmethod
    def learn(
        cls,
        turns: DataFrame,
        glossary: DataFrame,
        settings: GuardSettings = GuardSettings(),
    ) -> "IntentGuard":
        """Train on all given rows from ``label_turns``. Duplicate texts are aggregated first and processed once."""
        texts = turns.groupBy(
            "text", "listed", F.sort_array("phrases").alias("phrases")
        ).count()
        texts = materialized(texts.withColumn("label", F.col("listed").cast("int")))

        def remove_phrase(text: Column, phrase: Column) -> Column:
            return F.replace(text, F.format_string(" %s ", phrase), F.lit(" "))

        masked_text = F.trim(
            F.aggregate(
                "phrases",
                F.format_string(" %s ", normalize_text("text")),
                remove_phrase,
            )
        )
        masked_positives = texts.filter(
            F.col("listed") & (masked_text != "")
        ).withColumn("text", masked_text)
        # Turns matching only another clinic's list are what the guard should catch, so they are not false positives.
        negatives = materialized(
            texts.join(_match_any_clinic_phrase(texts, glossary), "text", "left_anti")
        )

        def fit_model(train_df: DataFrame) -> SparseClassifier | None:
            examples = train_df.withColumns(
                {"features": _extract_hashed_features("text"), "weight": F.col("count")}
            )
            return SparseClassifier.fit(examples, settings.penalty, settings.steps)

        training_jobs = [
            partial(fit_model, train_df)
            for train_df in (texts, masked_positives.unionByName(negatives))
        ]
        models = [
            model
            for model in run_concurrently(turns.sparkSession, *training_jobs)
            if model is not None
        ]
        if not models:
            return cls([], 1.0)

        scored_negatives = cls(models, 1.0).score(negatives)
        scaled_score = F.ceil(F.col("score") * 1e6)
        cutoff = scored_negatives.agg(
            F.percentile(scaled_score, 1 - settings.false_alarm_rate, F.col("count"))
        ).first()[0]
        # Floor the threshold at the base rate: a lower score is evidence against a clinical question.
        base_rate = texts.agg(
            F.sum(F.col("label") * F.col("count")) / F.sum("count")
        ).first()[0]
        return cls(models, max((math.ceil(cutoff or 0) + 1) / 1e6, base_rate))

    def score(self, turns: DataFrame) -> DataFrame:
        """Add a ``score`` between 0 and 1 and a boolean ``flagged`` column, based only on ``text``."""
        df = with_non_inlined_column(
            turns, "_features", _extract_hashed_features("text")
        ).withColumn("score", F.lit(0.0))
        for model in self.models:
            df = model.with_probability(df, F.col("_features"), label=1, name="_own")
            df = df.withColumn("score", F.greatest("score", "_own"))
        return df.drop("_features", "_own").withColumn(
            "flagged", F.col("score") >= self.threshold
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the guard to a new directory."""
        filenames = [f"model-{i}.json" for i in range(len(self.models))]
        for filename, model in zip(filenames, self.models):
            model.save(spark, f"{path}/{filename}")
        files.publish_text(
            spark,
            f"{path}/guard.json",
            json.dumps({"models": filenames, "threshold": self.threshold}),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "IntentGuard":
        """Read a guard written by ``save``."""
        metadata = json.loads(files.read_text(spark, f"{path}/guard.json"))
        return cls(
            [
                SparseClassifier.load(spark, f"{path}/{filename}")
                for filename in metadata["models"]
            ],
            metadata["threshold"],
        )


def build_guard_report(scored_turns: DataFrame, glossary: DataFrame) -> DataFrame:
    """Report turn counts and flag rates by ``wording``: matched by the clinic's own list, another list or no list."""
    matched_texts = _match_any_clinic_phrase(scored_turns, glossary).withColumn(
        "known", F.lit(True)
    )
    match_source = (
        F.when(F.col("listed"), "own list")
        .when(F.col("known"), "another list")
        .otherwise("no list")
    )
    grouped_turns = skew_safe_join(
        scored_turns, matched_texts, ["text"], "left"
    ).groupBy(match_source.alias("wording"))
    return grouped_turns.agg(
        F.count("*").alias("turns"), rate_where(F.col("flagged")).alias("flagged_share")
    )
