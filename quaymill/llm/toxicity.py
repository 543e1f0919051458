"""Toxicity detection with multiple-instance learning: train on document labels and locate the toxic sentences.

Each feature in a sentence (a word or word prefix) has some probability of making the sentence toxic, and a document is
toxic if any sentence is. The document score is therefore the noisy-OR ``1 - product(1 - sentence score)``, and training
maximises the likelihood of the document labels under that formula. Sentences are scored independently, and score 0 if
they have no known features, so benign text neither raises nor dilutes a document's score.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymill.llm.common.batches import split_batches
from quaymill.llm.common.frames import bounded_sample, broadcast_if_small, stored
from quaymill.sources.workspace import releasing_stages

SENTENCE = re.compile(r"\w[^.!?\n]*[.!?]*")
WORD = re.compile(r"\w+")
STEM_LENGTHS = (3, 5, 7)
REJECT_THRESHOLD = 0.7
SENTENCE_THRESHOLD = 0.25
BATCH_BYTES = 2**21
WORD_CACHE_SIZE = 2**16
INITIAL_WEIGHT = 1e-3
NEGLIGIBLE_WEIGHT = 1e-9


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters and size limits for the labelled sample.

    The sample has at most ``max_labelled`` documents. Spark selects the features that are significantly more frequent
    in toxic documents, with a G statistic of at least ``min_evidence``. The driver then fits their weights, after
    downsampling the documents if they contain more than ``max_occurrences`` feature occurrences.

    ``toxic_weight`` is the positive class weight, which maps even odds to a score near ``REJECT_THRESHOLD``. Two rates
    model label noise: ``unexplained`` is the probability that a document with no features is labelled toxic, and
    ``overlooked`` is the probability that a toxic document is labelled clean.
    """

    max_labelled: int = 50_000
    max_occurrences: int = 2_000_000
    min_evidence: float = 7.0
    toxic_weight: float = 2.5
    unexplained: float = 0.02
    overlooked: float = 0.003
    penalty: float = 0.3
    steps: int = 300
    step_size: float = 0.2


def cues_of(word: str) -> list[str]:
    """Return the features of a lowercased word: the word itself and its prefixes, which also match its inflections."""
    return [
        word,
        *[f"{word[:length]}-" for length in STEM_LENGTHS if len(word) >= length],
    ]


class SentenceFeaturizer:
    """Splits text into sentences and maps each to the ids of its known features."""

    def __init__(self, vocab: Mapping[str, int]):
        self._known = lru_cache(WORD_CACHE_SIZE)(
            lambda word: tuple(vocab[f] for f in cues_of(word) if f in vocab)
        )

    def read(self, text: str | None) -> tuple[list[tuple[int, int]], list[set[int]]]:
        """Return the sentence spans and each sentence's feature ids."""
        spans, features = [], []
        for sentence in SENTENCE.finditer(text or ""):
            spans.append(sentence.span())
            features.append(
                set(
                    chain.from_iterable(
                        map(self._known, WORD.findall(sentence[0].lower()))
                    )
                )
            )
        return spans, features


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model with one weight (hazard) per feature. A sentence scores ``1 - exp(-sum of feature weights)``."""

    weights: Mapping[str, float]

    def assess(
        self, text: Column | str, locate_from: float = SENTENCE_THRESHOLD
    ) -> Column:
        """Return a struct of the text's ``score`` and toxic ``sentences``, each with ``start``, ``end`` and ``score``.

        Offsets are in code points, and ``end`` is exclusive. Sentences scoring at least ``locate_from`` are listed in
        text order, with the same scores used to compute the document score.
        """
        vocab = {feature: i for i, feature in enumerate(self.weights)}
        weights = list(self.weights.values())
        sentence_type = pa.struct(
            {"start": pa.int32(), "end": pa.int32(), "score": pa.float64()}
        )
        result_type = pa.struct(
            {"score": pa.float64(), "sentences": pa.list_(sentence_type)}
        )

        def assess_text(
            featurizer: SentenceFeaturizer, text: str | None
        ) -> tuple[float, list[tuple]]:
            spans, features = featurizer.read(text)
            hazards = np.array(
                [
                    math.fsum(map(weights.__getitem__, feature_ids))
                    for feature_ids in features
                ]
            )
            scores = -np.expm1(-hazards)
            toxic_sentences = [
                (*spans[i], scores[i]) for i in np.flatnonzero(scores >= locate_from)
            ]
            return -math.expm1(-hazards.sum()), toxic_sentences

        @F.arrow_udf(
            "score double, sentences array<struct<start: int, end: int, score: double>>"
        )
        def assess_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            featurizer = SentenceFeaturizer(vocab)
            for texts in batches:
                yield pa.array(
                    [assess_text(featurizer, text.as_py()) for text in texts],
                    result_type,
                )

        return assess_texts(text)


@releasing_stages()
def learn_toxicity(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Train a model on the documents that have a ``toxic`` label of 0 or 1 in ``labels``, joined on ``doc_id``.

    Rows with a null id, label or text are ignored. Texts are deduplicated and count as toxic if any of their labels is.
    If either class is missing, as when ``labels`` is empty, the model has no features and scores every text 0.
    """
    doc_labels = labels.select("doc_id", F.col("toxic").cast("int")).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic") > 0).alias("toxic")
    )
    sample = stored(bounded_sample(stored(doc_labels), settings.max_labelled, "doc_id"))
    labelled = (
        docs.select("doc_id", "text")
        .dropna()
        .join(broadcast_if_small(sample), "doc_id")
    )
    examples = stored(labelled.groupBy("text").agg(F.max("toxic").alias("toxic")))

    features = _select_features(examples, settings)
    if not features:
        return ToxicityModel({})
    bags = stored(_build_feature_bags(examples, list(features)))
    g_stats = np.array(list(features.values()))
    occurrences = bags.agg(F.sum(F.size(F.flatten("sentences")))).first()[0]
    bags = bags.filter(
        F.pmod("draw", F.lit(2**30))
        < 2**30 * settings.max_occurrences / max(occurrences, 1)
    )
    weights = fit_noisy_or(
        Bags.of(bags.toArrow().sort_by("draw")), g_stats, settings
    ).tolist()
    return ToxicityModel(
        {
            feature: weight
            for feature, weight in zip(features, weights)
            if weight > NEGLIGIBLE_WEIGHT
        }
    )


def _select_features(
    examples: DataFrame, settings: TrainingSettings
) -> dict[str, float]:
    """Select the features associated with toxic documents, and return the G statistic of each.

    A feature must occur in at least two toxic documents, have at least twice the relative frequency in toxic documents
    as in clean ones, and reach ``settings.min_evidence``.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_features = lru_cache(WORD_CACHE_SIZE // 2)(cues_of)
        for batch in split_batches(batches, BATCH_BYTES):
            counts = {True: Counter(), False: Counter()}
            for text, toxic in zip(
                batch["text"].to_pylist(), batch["toxic"].to_pylist()
            ):
                counts[toxic].update(
                    set(
                        chain.from_iterable(
                            map(get_features, set(WORD.findall(text.lower())))
                        )
                    )
                )
            for toxic, freqs in counts.items():
                if freqs:
                    yield pa.record_batch(
                        {
                            "cue": list(freqs),
                            "toxic": [toxic] * len(freqs),
                            "n": list(freqs.values()),
                        }
                    )

    def sum_class(toxic: bool) -> Column:
        return F.sum(F.when(F.col("toxic") == toxic, F.col("n")).otherwise(0))

    counts = examples.mapInArrow(count_features, "cue string, toxic boolean, n long")
    counts = stored(
        counts.groupBy("cue").agg(
            sum_class(True).alias("in_toxic"), sum_class(False).alias("in_clean")
        )
    )
    total_toxic, total_clean = counts.agg(F.sum("in_toxic"), F.sum("in_clean")).first()
    if not total_toxic or not total_clean:
        return {}
    toxic_freq = F.col("in_toxic") / total_toxic
    clean_freq = F.col("in_clean") / total_clean
    pooled_freq = (F.col("in_toxic") + F.col("in_clean")) / (total_toxic + total_clean)
    clean_term = F.coalesce(
        F.col("in_clean") * F.log(clean_freq / pooled_freq), F.lit(0)
    )
    g_stat = 2 * (F.col("in_toxic") * F.log(toxic_freq / pooled_freq) + clean_term)
    is_significant = (
        (F.col("in_toxic") >= 2)
        & (toxic_freq >= 2 * clean_freq)
        & (g_stat >= settings.min_evidence)
    )
    return dict(sorted(counts.filter(is_significant).select("cue", g_stat).collect()))


def _build_feature_bags(examples: DataFrame, features: list[str]) -> DataFrame:
    """Convert each example to a bag of ``sentences`` given as feature ids, omitting sentences with no features."""
    vocab = {feature: i for i, feature in enumerate(features)}

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        featurizer = SentenceFeaturizer(vocab)
        for batch in split_batches(batches, BATCH_BYTES):
            bags = [
                [sorted(ids) for ids in featurizer.read(text)[1] if ids]
                for text in batch["text"].to_pylist()
            ]
            yield batch.drop_columns("text").append_column(
                "sentences", pa.array(bags, pa.list_(pa.list_(pa.int32())))
            )

    hashed_examples = examples.select("text", "toxic", F.xxhash64("text").alias("draw"))
    return hashed_examples.mapInArrow(
        featurize_batches, "toxic boolean, draw long, sentences array<array<int>>"
    )


class Bags(NamedTuple):
    """Training data: a ``toxic`` label per document, and a document index and feature id per feature occurrence."""

    toxic: np.ndarray
    documents: np.ndarray
    cues: np.ndarray

    @classmethod
    def of(cls, bags: pa.Table) -> "Bags":
        """Build from an Arrow table with ``toxic`` and ``sentences`` columns."""
        by_document = bags["sentences"].combine_chunks()
        by_sentence = by_document.flatten()
        doc_indices = by_document.value_parent_indices().take(
            by_sentence.value_parent_indices()
        )
        return cls(
            bags["toxic"].to_numpy(),
            doc_indices.to_numpy(),
            by_sentence.flatten().to_numpy(),
        )

    def loss(
        self, weights: np.ndarray, settings: TrainingSettings
    ) -> tuple[float, np.ndarray]:
        """Return the weighted negative log-likelihood of the labels and its gradient."""
        hazards = np.bincount(self.documents, weights[self.cues], len(self.toxic))
        p_benign = (
            (1 - settings.unexplained) * (1 - settings.overlooked) * np.exp(-hazards)
        )
        p_clean_label = settings.overlooked + p_benign
        likelihoods = np.where(self.toxic, 1 - p_clean_label, p_clean_label)
        signed_weights = np.where(self.toxic, -settings.toxic_weight, 1.0)
        hazard_grad = signed_weights * p_benign / likelihoods
        weight_grad = np.bincount(self.cues, hazard_grad[self.documents], len(weights))
        return -np.abs(signed_weights) @ np.log(likelihoods), weight_grad


def fit_noisy_or(
    bags: Bags, g_stats: np.ndarray, settings: TrainingSettings
) -> np.ndarray:
    """Fit the feature weights to the labels using Adam-style updates in log space.

    Each weight has an L1 penalty proportional to ``sqrt(sample size) / G statistic``. Spurious features therefore
    shrink towards zero, while well-supported ones are retained even if other features explain the same documents.
    """
    penalties = settings.penalty * math.sqrt(len(bags.toxic)) / g_stats
    weights = np.full(len(g_stats), INITIAL_WEIGHT)
    grad_avg, grad_sq_avg = np.zeros((2, len(g_stats)))
    for step in range(1, settings.steps + 1):
        grad = bags.loss(weights, settings)[1] + penalties
        grad_avg = 0.9 * grad_avg + 0.1 * grad
        grad_sq_avg = 0.9 * grad_sq_avg + 0.1 * grad**2
        learning_rate = settings.step_size * min(1, 2 - 2 * step / settings.steps)
        weights *= np.exp(-learning_rate * grad_avg / (np.sqrt(grad_sq_avg) + 1e-8))
    return weights


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, locate_from: float = SENTENCE_THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, the ``score`` of its full text from 0 to 1, and its toxic ``sentences``.

    A text that is null, empty or has no words yields no sentences and scores 0. Tied sentences are all listed, and
    duplicate rows are preserved. Runs without a shuffle, in time linear in the text length.
    """
    return docs.select(
        "doc_id", model.assess("text", locate_from).alias("result")
    ).select("doc_id", "result.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, reject_threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Return the rows that score strictly below ``reject_threshold``, keeping all columns."""
    return docs.filter(model.assess("text")["score"] < reject_threshold)
