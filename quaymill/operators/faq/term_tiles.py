"""Term-weight scoring of queries against items in bounded-size tiles, without materializing a row per pair."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from quaymill.operators.common.joins import repartition_for_fan_out
from quaymill.operators.faq.tiles import (
    SCORE_DECIMALS,
    select_candidate_columns,
    in_tiles,
)
from quaymill.sources.workspace import materialized

TILE_QUERIES = 4096
TILE_ITEMS = 16_384
# For terms in more than this fraction of a tile's items, a dense vector add is faster than indexing by posting list.
COMMON_TERM_FRACTION = 1 / 12


def best_in_tiles(
    query_terms: DataFrame,
    items: DataFrame,
    query_id: str,
    item_ids: Sequence[str],
    k: int,
) -> DataFrame:
    """Return each query's top ``k`` items per tile with their ``score``. See ``find_top_matches`` for the inputs."""
    terms = F.sort_array(F.collect_list(F.struct("rarity", "term"))).alias("terms")
    queries = materialized(query_terms.groupBy("scope", query_id).agg(terms))
    items = items.select("scope", *item_ids, F.map_entries("weights").alias("weights"))
    tiled_dfs = in_tiles(queries, items, [query_id], item_ids, TILE_QUERIES, TILE_ITEMS)
    query_groups, item_groups = (
        repartition_for_fan_out(df.toDF(*df.columns), "tile").groupBy("tile")
        for df in tiled_dfs
    )
    schema = StructType(
        [queries.schema[query_id], *items.select(*item_ids).schema]
    ).add("score", DoubleType())
    search = partial(_search_tile, query_id=query_id, item_ids=list(item_ids), k=k)
    return query_groups.cogroup(item_groups).applyInArrow(
        lambda left, right: search(left, right), schema.toNullable()
    )


def _search_tile(
    queries: pa.Table, items: pa.Table, query_id: str, item_ids: list[str], k: int
) -> pa.Table:
    """Return each query's top ``k`` items in one tile. Terms are summed in a fixed order, so identical items tie."""
    if not len(queries) or not len(items):
        return pa.table({})
    items = items.sort_by([(name, "ascending") for name in item_ids])
    item_entries = items["weights"].combine_chunks()
    query_entries = queries["terms"].combine_chunks()
    (item_terms, weights), (rarities, query_terms) = (
        item_entries.flatten().flatten(),
        query_entries.flatten().flatten(),
    )
    item_terms = item_terms.dictionary_encode()
    order = np.argsort(item_terms.indices.to_numpy(), kind="stable")
    item_indices, weights = (
        np.repeat(np.arange(len(items)), item_entries.value_lengths())[order],
        weights.to_numpy()[order],
    )
    query_terms = pc.index_in(query_terms, item_terms.dictionary).to_pylist()
    rarities = rarities.to_pylist()
    postings = [
        _build_posting_list(item_indices[span], weights[span], len(items))
        for span in _iter_slices(np.bincount(item_terms.indices))
    ]

    results = []
    for row, span in enumerate(_iter_slices(query_entries.value_lengths())):
        scores = np.zeros(len(items))
        for term, rarity in zip(query_terms[span], rarities[span]):
            if term is not None:
                indices, values = postings[term]
                scores[indices] += rarity * values
        hits = select_candidate_columns(scores[None], k, 2 / 10**SCORE_DECIMALS)
        hits = hits[scores[hits] > 0]
        hits = hits[
            np.argsort(-np.rint(scores[hits] * 10.0**SCORE_DECIMALS), kind="stable")[:k]
        ]
        results.append((np.full(len(hits), row), hits, scores[hits]))
    rows, hits, scores = map(np.concatenate, zip(*results))
    ids = [queries[query_id].take(rows), *items.select(item_ids).take(hits).columns]
    return pa.table([*ids, scores], names=[query_id, *item_ids, "score"])


def _iter_slices(lengths: Sequence[int]) -> Iterator[slice]:
    offsets = [0, *np.cumsum(lengths).tolist()]
    return map(slice, offsets, offsets[1:])


def _build_posting_list(
    item_indices: np.ndarray, weights: np.ndarray, n_items: int
) -> tuple[np.ndarray | slice, np.ndarray]:
    if len(item_indices) > COMMON_TERM_FRACTION * n_items:
        return slice(None), np.bincount(item_indices, weights, n_items)
    return item_indices, weights
