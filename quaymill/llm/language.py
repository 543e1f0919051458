"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter is assigned a random vector of +1 and -1. An n-gram *binds* its letters by rotating their vectors by
position and multiplying them elementwise. A profile *bundles* n-grams by summing their vectors. A language's prototype
is the profile of all its training text, and each document is assigned the language whose prototype has the highest
cosine similarity to its profile. Model size is independent of both alphabet and corpus size.
"""

import hashlib
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from quaymill.llm.common.batches import split_batches
from quaymill.llm.common.frames import stored
from quaymill.sources.workspace import releasing_stages

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
BATCH_BYTES = 2**20
BATCH_ROWS = 1024
GRAMS_PER_STEP = 2**21
GRAMS_PER_BLOCK = 1024


@dataclass(frozen=True)
class Profiler:
    """Encodes texts as profiles of character n-grams of length ``order``. ``dimensions`` must be a multiple of 8."""

    order: int = 3
    dimensions: int = 2048
    seed: int = 0

    def bundle(
        self, texts: Sequence[str | None], row_indices: np.ndarray
    ) -> np.ndarray:
        """Return a profile matrix in which the n-gram vectors of ``texts[i]`` are added to row ``row_indices[i]``."""
        code_points, text_indices = self._letters(texts)
        profiles = np.zeros((row_indices.max() + 1, self.dimensions))
        is_valid_start = (
            text_indices[: len(text_indices) - self.order + 1]
            == text_indices[self.order - 1 :]
        )
        for offset in range(0, len(is_valid_start), GRAMS_PER_STEP):
            starts = offset + np.flatnonzero(
                is_valid_start[offset : offset + GRAMS_PER_STEP]
            )
            profiles += self._sum_grams(
                code_points, starts, row_indices[text_indices[starts]], len(profiles)
            )
        return profiles

    def bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the vector for each row of code points. Vectors are bit-packed internally, so multiplication is XOR."""
        alphabet, indices = np.unique(ngrams, return_inverse=True)
        seeds = (
            f"{self.seed}:{code_point}".encode() for code_point in alphabet.tolist()
        )
        random_bytes = b"".join(
            hashlib.shake_128(seed).digest(self.dimensions // 8) for seed in seeds
        )
        letter_vectors = np.frombuffer(random_bytes, np.uint8).reshape(
            len(alphabet), -1
        )
        indices = indices.reshape(ngrams.shape)
        packed = np.bitwise_xor.reduce(
            [
                np.roll(letter_vectors, i, axis=1)[indices[:, i]]
                for i in range(self.order)
            ]
        )
        return (1 - 2 * np.unpackbits(packed, axis=1).view(np.int8)).astype(np.float32)

    def _letters(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Return the code points of all lowercased, space-delimited words and the text index of each code point."""
        padding = max(1, self.order - 2)
        padded = [
            (
                f"{' ' * padding}{text.lower()} "
                if text and any(map(str.isalpha, text))
                else ""
            )
            for text in texts
        ]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        text_indices = np.repeat(
            np.arange(len(padded), dtype=np.int32), [len(text) for text in padded]
        )
        letter_lookup = np.zeros(code_points.max(initial=0) + 1, dtype=bool)
        letter_lookup[
            [
                cp
                for cp in pd.unique(code_points).tolist()
                if unicodedata.category(chr(cp))[0] in "LM"
            ]
        ] = True
        is_letter = letter_lookup[code_points]
        keep_mask = np.ones(len(code_points), dtype=bool)
        keep_mask[padding:] = (
            is_letter[padding:]
            | is_letter[padding - 1 : -1]
            | (text_indices[padding:] != text_indices[:-padding])
        )
        return (
            np.where(is_letter, code_points, ord(" "))[keep_mask],
            text_indices[keep_mask],
        )

    def _sum_grams(
        self,
        code_points: np.ndarray,
        starts: np.ndarray,
        row_indices: np.ndarray,
        n_rows: int,
    ) -> np.ndarray:
        """Sum the n-gram vectors for each row, binding each distinct n-gram once and weighting it by its count."""
        hashes = np.zeros(len(starts), dtype=np.uint64)
        for i in range(self.order):
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + code_points[i:][starts]
        ngram_ids, unique_hashes = pd.factorize(hashes)
        ngram_starts = np.empty(len(unique_hashes), dtype=np.int64)
        ngram_starts[ngram_ids] = starts
        flat_indices = np.sort(ngram_ids * n_rows + row_indices)
        profiles = np.zeros((n_rows, self.dimensions), dtype=np.float32)
        for offset in range(0, len(unique_hashes), GRAMS_PER_BLOCK):
            ngrams = code_points[
                ngram_starts[offset : offset + GRAMS_PER_BLOCK, None]
                + np.arange(self.order)
            ]
            low, high = np.searchsorted(
                flat_indices, [offset * n_rows, (offset + len(ngrams)) * n_rows]
            )
            counts = np.bincount(
                flat_indices[low:high] - offset * n_rows, minlength=len(ngrams) * n_rows
            )
            profiles += counts.astype(np.float32).reshape(
                len(ngrams), n_rows
            ).T @ self.bind(ngrams)
        return profiles


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-prototype classifier. ``languages`` is sorted alphabetically, each with a unit vector in ``prototypes``."""

    profiler: Profiler
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """Return the predicted language and cosine similarity for each text."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        profiles = self.profiler.bundle(texts, np.arange(len(texts)))
        norms = np.linalg.norm(profiles, axis=1)
        # Round so that scores and tie-breaking do not depend on which other texts are in the batch.
        similarities = np.round(
            profiles @ self.prototypes.T / np.maximum(norms, 1)[:, None], 9
        )
        predictions = [
            self.languages[i] if norm else UNDETERMINED
            for i, norm in zip(similarities.argmax(axis=1), norms)
        ]
        return predictions, similarities.max(axis=1).clip(0, 1)


@releasing_stages()
def learn_languages(
    labelled: DataFrame, profiler: Profiler = Profiler()
) -> LanguageModel:
    """Train one prototype per ``lang`` from ``text``. Rows with a null ``lang`` or no letters are ignored.

    Each task emits one integer vector per language, so the sums are exact and the model is independent of partitioning.
    """

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in split_batches(batches, BATCH_BYTES):
            languages = batch["lang"].dictionary_encode()
            profiles = profiler.bundle(
                batch["text"].to_pylist(), languages.indices.to_numpy()
            )
            for language, profile in zip(languages.dictionary.to_pylist(), profiles):
                totals[language] = totals.get(language, 0) + profile.astype(np.int64)
            _validate_language_count(len(totals))
        for language, total in totals.items():
            if total.any():
                yield pa.record_batch(
                    {
                        "lang": [language] * len(total),
                        "at": np.arange(len(total)),
                        "total": total,
                    }
                )

    training_df = labelled.select(F.col("lang").cast("string"), "text").dropna()
    partial_sums = training_df.mapInArrow(
        bundle_partition, "lang string, at long, total long"
    )
    sums = stored(partial_sums.groupBy("lang", "at").agg(F.sum("total").alias("total")))
    _validate_language_count(sums.count() // profiler.dimensions)
    table = sums.toArrow().sort_by([("lang", "ascending"), ("at", "ascending")])
    prototypes = (
        table["total"].to_numpy().astype(float).reshape(-1, profiler.dimensions)
    )
    languages = tuple(table["lang"].unique().to_pylist())
    return LanguageModel(
        profiler,
        languages,
        prototypes / np.linalg.norm(prototypes, axis=1, keepdims=True),
    )


def _validate_language_count(count: int) -> None:
    if count > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, so it can hardly hold languages"
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its full text, returning ``doc_id``, ``lang_pred`` and ``score``.

    The score is the cosine similarity, clipped to [0, 1]. Texts that are null or have no letters get ``und`` with
    score 0, as do all texts if the model is empty. Ties are broken alphabetically, and duplicate rows are preserved.
    No shuffle is required.
    """

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES, max_rows=BATCH_ROWS):
            languages, scores = model.predict(batch["text"].to_pylist())
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores}
            )

    schema = (
        StructType([docs.schema["doc_id"]])
        .add("lang_pred", StringType())
        .add("score", DoubleType())
    )
    return docs.select("doc_id", "text").mapInArrow(predict_batches, schema)
