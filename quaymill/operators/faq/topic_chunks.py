"""Topic segmentation of prose by vocabulary shift, based on TextTiling (Hearst 1997).

A *gap* is a sentence boundary with a full block of tokens on each side, and its *cohesion* is the cosine similarity of
the token counts of those two blocks. A page is split at the gaps whose cohesion is below the page median and is the
minimum within one block's distance.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaymill.functions.text import sentences, tokenize
from quaymill.operators.faq.tiles import SCORE_DECIMALS

BLOCK_TOKENS = 20
COMPARISON_BATCH_SIZE = 2**22
SEGMENT_TYPE = pa.struct({"token_count": pa.int32(), "text": pa.string()})


def compute_cohesion(
    token_ids: np.ndarray, gaps: np.ndarray, block_size: int
) -> np.ndarray:
    """Return the cohesion at each gap, scaled by ``10**SCORE_DECIMALS`` and rounded to a whole number."""

    def dot_counts(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left[:, :, None] == right[:, None, :]).sum(axis=(1, 2))

    before, after = (
        sliding_window_view(token_ids, block_size)[starts]
        for starts in (gaps - block_size, gaps)
    )
    return np.rint(
        10**SCORE_DECIMALS
        * dot_counts(before, after)
        / np.sqrt(dot_counts(before, before) * dot_counts(after, after))
    )


def find_topic_boundaries(
    token_ids: np.ndarray, sentence_ends: np.ndarray, block_size: int
) -> np.ndarray:
    """Return the token offsets to split a page at. Of tied gaps less than a block apart, only the earlier qualifies."""
    gaps = np.unique(
        sentence_ends[
            (sentence_ends >= block_size)
            & (sentence_ends <= len(token_ids) - block_size)
        ]
    )
    if not len(gaps):
        return gaps
    batches = np.array_split(
        gaps, 1 + len(gaps) * block_size**2 // COMPARISON_BATCH_SIZE
    )
    scores = np.concatenate(
        [compute_cohesion(token_ids, batch, block_size) for batch in batches]
    )
    scores_by_offset = np.full(len(token_ids), np.inf)
    scores_by_offset[gaps] = scores
    window_min = sliding_window_view(scores_by_offset, block_size - 1).min(axis=1)
    is_local_min = (scores < window_min[gaps - block_size + 1]) & (
        scores <= window_min[gaps + 1]
    )
    return gaps[is_local_min & (scores < np.median(scores))]


def chunk_by_topic(documents: DataFrame, block_size: int = BLOCK_TOKENS) -> DataFrame:
    """Split each page into chunks with a ``chunk_no``, a ``token_count`` and their tokens joined as ``text``.

    The chunks cover every token exactly once, in order. A page without tokens yields no chunks. No shuffle is needed.
    """
    if block_size < 2:
        raise ValueError("A block needs two tokens or more")

    def split_page(page: pa.Array) -> list[tuple[int, str]]:
        tokens = page.flatten()
        boundaries = find_topic_boundaries(
            tokens.dictionary_encode().indices.to_numpy(),
            np.cumsum(page.value_lengths()),
            block_size,
        )
        return [
            (len(chunk), " ".join(chunk))
            for chunk in np.split(tokens.to_numpy(zero_copy_only=False), boundaries)
            if len(chunk)
        ]

    @F.arrow_udf("array<struct<token_count: int, text: string>>")
    def split_pages(pages: pa.Array) -> pa.Array:
        return pa.array(
            [split_page(page.values) for page in pages], pa.list_(SEGMENT_TYPE)
        )

    chunks = split_pages(
        F.transform(sentences("text"), lambda sentence: tokenize(sentence))
    )
    exploded = documents.select(
        "page_id", F.posexplode(chunks).alias("chunk_no", "piece")
    )
    return exploded.select("page_id", "chunk_no", "piece.*")
