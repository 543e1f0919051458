"""Personalised PageRank for graphs that fit in a single task's memory, computed per block of seed sets.

Each organisation's links and chunks are replicated to all of its blocks. The entity-by-seed-set relevance matrix then
exists only as batches of NumPy arrays, and only the top chunks are emitted as rows.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaymill.operators.common.joins import repartition_for_fan_out
from quaymill.operators.faq.chunking import CHUNK_KEY
from quaymill.operators.faq.tiles import best, rank_hits
from quaymill.sources.workspace import materialized

SEED_SET_KEY = ["org_id", "seeds"]
BLOCK_KEY = ["org_id", "block"]
BLOCK_TOPICS = 256
VALUES_PER_BATCH = 2**21
# Up to this many entities, solving the linear system directly is cheaper than iterating.
SMALL_GRAPH_MAX_ENTITIES = 256
STEPS_PER_CHECK = 6


def rank_chunks_in_blocks(
    topics: DataFrame,
    links: DataFrame,
    chunks: DataFrame,
    k: int,
    jump: float,
    error: float,
) -> DataFrame:
    """Return the top ``k`` chunks for each distinct set of ``seeds``, with scores within the relative ``error``."""
    block_counts = materialized(
        topics.groupBy("org_id").agg(
            F.ceil(F.count("*") / BLOCK_TOPICS).alias("blocks")
        )
    )
    bucketed_topics = topics.join(block_counts, "org_id").withColumn(
        "block", F.pmod(F.xxhash64("seeds"), "blocks")
    )
    graph = links.unionByName(
        chunks.select("org_id", *CHUNK_KEY, "entities"), allowMissingColumns=True
    )
    replicated_graph = graph.join(block_counts, "org_id").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    rows = bucketed_topics.unionByName(replicated_graph, allowMissingColumns=True).drop(
        "blocks"
    )
    schema = rows.select(
        *SEED_SET_KEY, *CHUNK_KEY, F.lit(0.0).alias("score")
    ).schema.toNullable()
    search = partial(_search_block, k=k, jump=jump, error=error)
    hits = (
        repartition_for_fan_out(rows, *BLOCK_KEY)
        .groupBy(*BLOCK_KEY)
        .applyInArrow(lambda block: search(block), schema)
    )
    return rank_hits(hits, SEED_SET_KEY, CHUNK_KEY, k)


class _SparseMatrix:
    """A sparse matrix built from COO entries. Rows with the same number of entries are multiplied as one batch."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray):
        row_sizes = np.bincount(rows)
        order = np.lexsort((columns, rows))
        row_offsets = np.cumsum(row_sizes) - row_sizes
        self._height = len(row_sizes)
        self._groups = []
        for size in np.unique(row_sizes):
            group_rows = np.flatnonzero(row_sizes == size)
            entries = order[row_offsets[group_rows, None] + np.arange(size)]
            self._groups.append((group_rows, columns[entries], values[entries]))

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        product = np.empty((self._height, dense.shape[1]))
        for group_rows, columns, values in self._groups:
            product[group_rows] = np.einsum(
                "re,rec->rc", values, dense.take(columns, axis=0)
            )
        return product


def _iter_pagerank_estimates(
    transitions: _SparseMatrix, teleport: np.ndarray, jump: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield converging estimates of each entity's relevance to each column of ``teleport``, with their residuals."""
    if len(teleport) <= SMALL_GRAPH_MAX_ENTITIES:
        identity = np.eye(len(teleport))
        yield np.linalg.solve(
            identity - transitions @ identity, teleport
        ), np.zeros_like(teleport)
        return
    momentum = 2 / (1 + math.sqrt(1 - (1 - jump) ** 2)) - 1
    total_pushed = np.zeros_like(teleport)
    residual = teleport.copy()
    pushed = np.zeros_like(teleport)
    while True:
        for _ in range(STEPS_PER_CHECK):
            pushed = residual + momentum * (residual + pushed)
            total_pushed += pushed
            residual += transitions @ pushed - pushed
        yield total_pushed + residual, residual


def _search_block(block: pa.Table, k: int, jump: float, error: float) -> pa.Table:
    """Find the top chunks for one block, iterating until the residuals bound their scores within ``error``."""
    topics, links, chunks = (
        block.select(columns).filter(block[columns[-1]].is_valid())
        for columns in (
            SEED_SET_KEY,
            ["entity", "weight", "neighbour"],
            [*CHUNK_KEY, "entities"],
        )
    )
    if not len(topics) or not len(chunks):
        return pa.table({})
    chunks = chunks.sort_by([(name, "ascending") for name in CHUNK_KEY])
    entity_names = links["entity"].unique().sort()

    def explode_to_indices(
        entity_lists: pa.ChunkedArray,
    ) -> tuple[np.ndarray, np.ndarray]:
        parent_indices = np.repeat(
            np.arange(len(entity_lists)), pc.list_value_length(entity_lists).to_numpy()
        )
        return (
            parent_indices,
            pc.index_in(pc.list_flatten(entity_lists), entity_names).to_numpy(),
        )

    sources, targets = (
        pc.index_in(links[endpoint], entity_names).to_numpy()
        for endpoint in ("entity", "neighbour")
    )
    weights = links["weight"].to_numpy()
    strengths = np.bincount(sources, weights)
    transitions = _SparseMatrix(
        targets, sources, (1 - jump) * weights / strengths[sources]
    )
    (chunk_idx, entity_idx), (topic_idx, seed_idx) = explode_to_indices(
        chunks["entities"]
    ), explode_to_indices(topics["seeds"])
    mention_matrix = _SparseMatrix(chunk_idx, entity_idx, np.ones(len(entity_idx)))
    chunk_strengths = np.bincount(chunk_idx, strengths[entity_idx])
    seed_weights = jump / np.bincount(topic_idx)[topic_idx]

    batch_size = max(VALUES_PER_BATCH // (len(links) + len(entity_idx)), 1)
    results = []
    for offset in range(0, len(topics), batch_size):
        teleport = np.zeros((len(entity_names), min(batch_size, len(topics) - offset)))
        in_batch = topic_idx // batch_size == offset // batch_size
        teleport[seed_idx[in_batch], topic_idx[in_batch] - offset] = seed_weights[
            in_batch
        ]
        for relevance, residual in _iter_pagerank_estimates(
            transitions, teleport, jump
        ):
            error_per_strength = (abs(residual) / strengths[:, None]).max() / jump
            if error_per_strength > error * 1e-4:
                continue
            scores = np.ascontiguousarray((mention_matrix @ relevance).T)
            rows, columns = best(k, above=0)(
                np.where(scores != 0, abs(scores), -1), topics, chunks
            )
            if (
                error_per_strength * chunk_strengths[columns]
                <= error * abs(scores[rows, columns])
            ).all():
                results.append((offset + rows, columns, scores[rows, columns]))
                break
    rows, columns, scores = map(np.concatenate, zip(*results))
    key_arrays = [
        topics["org_id"].take(rows),
        topics["seeds"].take(rows).cast(pa.list_(pa.string())),
    ]
    return pa.table(
        [*key_arrays, *chunks.select(CHUNK_KEY).take(columns).columns, scores],
        names=[*SEED_SET_KEY, *CHUNK_KEY, "score"],
    )
