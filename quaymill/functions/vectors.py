"""Helpers for embeddings stored as float arrays."""

import hashlib
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quaymill.functions.text import null_to_empty, tokenize

Embedder = Callable[[Column], Column]
"""Maps a text column to a fixed-length ``array<float>`` column."""

HASHED_DIMENSIONS = 256


def hashed_token_counts(text: Column) -> Column:
    """Count tokens, bucketed by the first byte of their MD5. This is the default embedder and needs no model."""

    @F.arrow_udf("array<float>")
    def count_tokens(token_lists: pa.Array) -> pa.Array:
        tokens = token_lists.flatten().dictionary_encode()
        vocabulary = tokens.dictionary.to_pylist()
        buckets = [
            hashlib.md5(token.encode(), usedforsecurity=False).digest()[0]
            for token in vocabulary
        ]
        row_indices = np.repeat(
            np.arange(len(token_lists)), token_lists.value_lengths().to_numpy()
        )
        counts = np.zeros((len(token_lists), HASHED_DIMENSIONS), np.float32)
        np.add.at(
            counts,
            (row_indices, np.array(buckets, np.intp)[tokens.indices.to_numpy()]),
            1,
        )
        return from_matrix(counts)

    return count_tokens(tokenize(text))


def make_model_embedder(
    encode: Callable[[list[str]], Sequence[Sequence[float]]],
) -> Embedder:
    """Create an embedder that calls a model's ``encode`` function on batches of texts on the executors."""

    @F.arrow_udf("array<float>")
    def embed(texts: pa.Array) -> pa.Array:
        return from_matrix(np.asarray(encode(texts.to_pylist()), np.float32))

    return lambda text: embed(null_to_empty(text))


def norm(vector: Column | str) -> Column:
    """Return the L2 norm in double precision, or null if the vector or any of its elements is null."""
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two equal-length vectors in double precision."""
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length vectors to a float64 matrix with one row per vector."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
