"""Shingle sets and the MinHash sketches that approximate them before exact verification."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from quaymill.llm.common.batches import split_batches
from quaymill.llm.common.frames import row_key
from quaymill.llm.common.words import split_words

SIGNATURE_TOKENS = 128
TOKEN_TYPE = np.dtype("<u2")
BATCH_BYTES = 2**23
SHINGLES_PER_STEP = 2048
SKETCH_FIELDS = pa.struct(
    {"digest": pa.binary(), "n_shingles": pa.int64(), "signature": pa.binary()}
)


def compute_shingle_set(utf8: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's ``shingle_words``-word shingles.

    A shorter text yields a single shingle, and a text without words yields a single shingle of its raw bytes.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, split_words(utf8) or [utf8]), np.uint64
    )
    shingle_words = min(shingle_words, len(word_hashes))
    shingles = np.zeros(len(word_hashes) - shingle_words + 1, dtype=np.uint64)
    for offset in range(shingle_words):
        shingles = (
            shingles + word_hashes[offset : offset + len(shingles)]
        ) * np.uint64(0x9E3779B97F4A7C15)
    shingles.sort()
    return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]


def compute_minhash_signature(
    shingles: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Return one MinHash token per odd multiplier. Two sets' token match rate estimates their Jaccard similarity."""
    high_bits = (shingles >> np.uint64(32)).astype(np.uint32)
    chunks = (
        high_bits[start : start + SHINGLES_PER_STEP]
        for start in range(0, len(high_bits), SHINGLES_PER_STEP)
    )
    return np.min(
        [np.multiply.outer(multipliers, chunk).min(axis=1) for chunk in chunks], axis=0
    ).astype(TOKEN_TYPE)


def compute_sketches(docs: DataFrame, shingle_words: int, seed: int) -> DataFrame:
    """Return each row's ``key`` with the 128-bit ``digest``, ``n_shingles`` and ``signature`` of its shingle set.

    The sketch columns are null if the text is null or empty.
    """
    multipliers = np.random.default_rng(seed).integers(
        2**32, size=SIGNATURE_TOKENS, dtype=np.uint32
    ) | np.uint32(1)

    def sketch_text(utf8: bytes | None) -> tuple:
        if not utf8:
            return None, None, None
        shingles = compute_shingle_set(utf8, shingle_words)
        return (
            xxhash.xxh3_128_digest(shingles.tobytes()),
            len(shingles),
            compute_minhash_signature(shingles, multipliers).tobytes(),
        )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            sketches = pa.array(
                [sketch_text(utf8) for utf8 in batch["text"].to_pylist()], SKETCH_FIELDS
            )
            yield pa.RecordBatch.from_struct_array(sketches).add_column(
                0, "key", batch["key"]
            )

    texts = docs.select(row_key(), F.col("text").cast("binary"))
    schema = StructType([texts.schema["key"]])
    schema = (
        schema.add("digest", BinaryType())
        .add("n_shingles", LongType())
        .add("signature", BinaryType())
    )
    return texts.mapInArrow(sketch_batches, schema)
