"""A self-join of documents on the Jaccard similarity of their word n-grams.

Identical shingle sets are deduplicated first. Chosen Path search then groups the candidate sets, and only their texts
are fetched for exact comparison. Links are counted and reduced to a spanning forest within the task that finds them, so
even a large cluster of near-duplicates never produces one row per pair. In large groups, equivalent sets (see
``find_twins``) are collapsed so that only one representative is compared.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaymill.llm.common.components import connected_components, label_components
from quaymill.llm.common.frames import (
    keeps_only_result,
    apply_document_results,
    row_key,
    split_by_membership,
    stored,
)
from quaymill.llm.similarity.chosen_path import ChosenPathSearch
from quaymill.llm.similarity.sketches import compute_shingle_set, compute_sketches
from quaymill.llm.similarity.twins import (
    find_twins,
    collapse_equivalent_sets,
    expand_equivalent_sets,
)
from quaymill.operators.common.joins import (
    repartition_for_fan_out,
    with_shuffle_hint,
    skew_safe_join,
)

BLOCK_SETS = 1024
SHINGLES_PER_SET = 512
COLUMNS_PER_PRODUCT = 2048
# Each text is shuffled once per block in its group. Above this many blocks, collapsing equivalent sets first is cheaper.
LARGE_GROUP_BLOCKS = 8


@keeps_only_result
def jaccard_join(
    docs: DataFrame,
    search: ChosenPathSearch = ChosenPathSearch(),
    shingle_words: int = 5,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return each row's near-duplicate class and link count.

    Two rows are linked if the Jaccard similarity of their ``shingle_words``-word shingles meets ``search.threshold``.
    There are no false positives, and each link is found with probability at least ``search.recall``. Output columns:

    - ``key`` and ``doc_id``: the row's identifiers.
    - ``class_id``: the smallest ``doc_id`` in the row's connected component; null only if all its ids are null.
    - ``n_links``: the number of other rows linked to this one, including identical texts and duplicate rows.
    - ``leads_class``: whether this document is the class representative. If several texts share its id, only one is.

    A text shorter than ``shingle_words`` is a single shingle, and a text without words matches only identical texts.
    Null and empty texts have no links. Very long texts are compared on all their shingles and count as several sets
    when sizing tiles.
    """
    sketches = stored(compute_sketches(docs, shingle_words, search.seed))
    # Sort null ids last so that a class gets a non-null id whenever it has one.
    sort_key = F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")
    sets = stored(
        sketches.filter(F.col("digest").isNotNull())
        .groupBy("digest", "n_shingles", "signature")
        .agg(F.min(sort_key).alias("place"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    groups = connected_components(search.candidate_links(sets))
    verified_links = stored(
        _verify_candidate_groups(
            docs, sets, groups, search.threshold, shingle_words, block_sets
        )
    )

    classes = connected_components(verified_links.select("node", "other"))
    link_counts = verified_links.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = stored(
        sets.join(
            with_shuffle_hint(classes.join(with_shuffle_hint(link_counts), "node")),
            "node",
            "left",
        ).select(
            "digest",
            "place",
            F.coalesce("component", "node").alias("component"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )
    representatives = labelled.groupBy("component").agg(
        F.min("place")["key"].alias("leader")
    )
    representative_key = F.coalesce("leader", "key")
    class_assignments = skew_safe_join(
        labelled, with_shuffle_hint(representatives), ["component"]
    )
    return sketches.join(with_shuffle_hint(class_assignments), "digest", "left").select(
        "key",
        "key.doc_id",
        representative_key["doc_id"].alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (representative_key == F.col("key")).alias("leads_class"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    search: ChosenPathSearch = ChosenPathSearch(),
    shingle_words: int = 5,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each ``jaccard_join`` class, preserving all columns."""

    def keep_representatives(df: DataFrame) -> DataFrame:
        # Duplicate rows without text are not linked, so each forms its own class.
        return (
            df.filter("leads_class")
            .dropDuplicates(["key"])
            .union(df.filter(F.isnull("leads_class")))
        )

    linked = jaccard_join(docs, search, shingle_words).filter(F.col("n_links") > 0)
    return apply_document_results(
        docs,
        stored(linked.select("key", "leads_class").distinct()),
        keep_representatives,
    )


def _verify_candidate_groups(
    docs: DataFrame,
    sets: DataFrame,
    groups: DataFrame,
    threshold: float,
    shingle_words: int,
    block_sets: int,
) -> DataFrame:
    """Compare the sets within each candidate group by exact Jaccard similarity.

    Each output row has a ``node``, a partial count of its ``links`` and an ``other`` node in the same component.
    """
    members = groups.join(with_shuffle_hint(sets), "node")
    members = stored(
        members.select("component", "node", "place.key", "copies", "n_shingles")
    )
    candidates, _ = split_by_membership(docs, row_key(), members.select("key"))

    def join_texts(df: DataFrame) -> DataFrame:
        texts = candidates.select(row_key(), F.col("text").cast("binary"))
        return texts.join(with_shuffle_hint(df), "key").dropDuplicates(["key"])

    def count_blocks(df: DataFrame) -> DataFrame:
        weight = F.greatest(F.col("n_shingles") / SHINGLES_PER_SET, F.lit(1))
        return df.groupBy("component").agg(
            F.ceil(F.sum(weight) / block_sets).alias("blocks")
        )

    def verify_members(df: DataFrame) -> DataFrame:
        texts = join_texts(
            skew_safe_join(df, with_shuffle_hint(count_blocks(df)), ["component"])
        )
        return _verify_block_pairs(texts, threshold, shingle_words)

    large_groups = count_blocks(members).filter(F.col("blocks") > LARGE_GROUP_BLOCKS)
    if not large_groups.count():
        return verify_members(members)
    equivalent_sets = find_twins(
        join_texts(
            skew_safe_join(members, with_shuffle_hint(large_groups), ["component"])
        ),
        shingle_words,
    )
    return expand_equivalent_sets(
        stored(
            verify_members(stored(collapse_equivalent_sets(members, equivalent_sets)))
        ),
        equivalent_sets,
        threshold,
    )


def _verify_block_pairs(
    texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Hash-partition each group into ``blocks`` blocks and compare one pair of blocks (a tile) per task."""
    tiles = (
        texts.withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("against", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "against"), "high": F.greatest("block", "against")}
        )
        .select("component", "low", "high", "block", "node", "copies", "text")
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes, copies, blocks = (
            tile[name].to_numpy() for name in ("node", "copies", "block")
        )
        left, right = (
            np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
        )
        shingle_sets = [
            compute_shingle_set(utf8, shingle_words)
            for utf8 in tile["text"].to_pylist()
        ]
        adjacency = np.zeros((len(nodes), len(nodes)), dtype=bool)
        adjacency[np.ix_(left, right)] = (
            _compute_pairwise_jaccard(shingle_sets, left, right) >= threshold
        )
        adjacency |= adjacency.T
        np.fill_diagonal(adjacency, False)
        link_counts = np.einsum("ij,j->i", adjacency, copies)
        return pa.table(
            {
                "node": nodes,
                "other": nodes[label_components(adjacency)],
                "links": link_counts,
            }
        ).filter(link_counts > 0)

    tile_key = ("component", "low", "high")
    by_tile = repartition_for_fan_out(tiles, *tile_key).groupBy(*tile_key)
    return by_tile.applyInArrow(verify_tile, "node long, other long, links long")


def _compute_pairwise_jaccard(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the Jaccard similarity matrix between the ``left`` and ``right`` sets.

    Intersections are matrix products over only the shingles found in multiple sets, so self-comparisons are not valid.
    """
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    set_idx = np.repeat(np.arange(len(sets)), sizes)[order]
    is_boundary = np.diff(shingles[order]) != 0
    is_first = np.concatenate([[True], is_boundary])
    is_last = np.concatenate([is_boundary, [True]])
    is_shared = ~(is_first & is_last)
    set_idx = set_idx[is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1
    intersections = np.zeros((len(left), len(right)))
    for offset in range(0, columns.max(initial=-1) + 1, COLUMNS_PER_PRODUCT):
        low, high = np.searchsorted(columns, [offset, offset + COLUMNS_PER_PRODUCT])
        incidence = np.zeros(
            (len(sets), columns[high - 1] - offset + 1), dtype=np.float32
        )
        incidence[set_idx[low:high], columns[low:high] - offset] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections / (sizes[left, None] + sizes[right] - intersections)
