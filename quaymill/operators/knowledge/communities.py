"""Community detection on all organisations' graphs at once, using the Louvain method (Blondel et al. 2008).

Nodes move to the neighbouring community with the highest modularity gain. The communities then become the nodes of a
coarser graph, and this repeats until no node moves. Coarsening and totals use joins and aggregations. Local moves run
in *blocks* of nodes with a bounded number of links, each using the last known state of the other blocks, so no graph
has to fit in a single task. Nodes are rehashed into blocks for each sweep.

``links`` DataFrames hold each edge in both directions as ``org_id``, ``node``, ``neighbour`` and ``weight``; a coarse
node's self-loop holds its internal weight. ``labels`` DataFrames map each ``node`` to a ``community``.
"""

from collections import Counter, defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymill.operators.common.joins import with_shuffle_hint, skew_safe_join
from quaymill.operators.common.ordered import top_k
from quaymill.operators.knowledge.graph import (
    symmetrise_edges,
    find_connected_components,
)
from quaymill.sources.workspace import materialized

NODE_KEY = ["org_id", "node"]
COMMUNITY_KEY = ["org_id", "community"]

# Modularity gains below this are treated as rounding errors.
MIN_MODULARITY_GAIN = 1e-12
# A block receives only each node's top candidate communities outside the block, which bounds the rows per hub node.
MAX_EXTERNAL_CANDIDATES = 4


@dataclass(frozen=True)
class LouvainSettings:
    """The approximate number of links per block, and how many times per level a graph's blocks synchronise labels."""

    block_links: int = 500_000
    exchanges: int = 8


def detect_communities(
    edges: DataFrame, settings: LouvainSettings = LouvainSettings()
) -> DataFrame:
    """Return ``strength``, ``community``, ``community_size`` and graph ``modularity`` for each ``entity`` with an edge.

    A community is named after its alphabetically first member. Each community is internally connected, merging two
    never increases their organisation's modularity, and the result does not depend on the order of the edges.
    """
    links = materialized(
        symmetrise_edges(edges, "weight").withColumnRenamed("entity", "node")
    )
    nodes = _compute_node_strengths(links, settings)
    labels = level_labels = _move_nodes(links, nodes, settings)
    graph = links
    while not (active_orgs := _find_coarsened_graphs(level_labels)).isEmpty():
        graph = materialized(
            _coarsen(graph.join(active_orgs, "org_id", "left_semi"), level_labels)
        )
        level_labels = _move_nodes(
            graph, _compute_node_strengths(graph, settings), settings
        )
        labels = _relabel(labels, level_labels)
    # Refine on the original graph: merging whole groups can misassign individual nodes or disconnect a community.
    labels = _move_nodes(links, nodes, settings, labels)
    return _build_community_output(
        links,
        _merge_communities_greedily(
            links, _split_disconnected_communities(links, labels), settings
        ),
    )


def _modularity_gain(
    weight: Column, strength: Column, other_strength: Column
) -> Column:
    """Return the modularity gain from merging two sets of nodes with total edge ``weight`` between them."""
    return 2 * (weight - strength / F.col("total") * other_strength) / F.col("total")


def _compute_node_strengths(links: DataFrame, settings: LouvainSettings) -> DataFrame:
    """Return each node's ``strength`` (weighted degree) with its graph's ``total`` strength and ``blocks`` count."""
    nodes = links.groupBy(*NODE_KEY).agg(
        F.sum("weight").alias("strength"), F.count("*").alias("degree")
    )
    num_blocks = F.ceil(F.sum("degree") / settings.block_links).alias("blocks")
    graph_stats = nodes.groupBy("org_id").agg(
        F.sum("strength").alias("total"), num_blocks
    )
    return materialized(
        skew_safe_join(nodes.drop("degree"), with_shuffle_hint(graph_stats), ["org_id"])
    )


def _move_nodes(
    links: DataFrame,
    nodes: DataFrame,
    settings: LouvainSettings,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Run the local moving phase and return the new labels, starting from ``labels`` or from singleton communities."""
    singletons = nodes.withColumn("community", F.col("node"))
    state = (
        singletons
        if labels is None
        else materialized(nodes.join(with_shuffle_hint(labels), NODE_KEY))
    )
    latest_labels = first_sweep_labels = materialized(_run_block_sweep(links, state, 0))
    multi_block_nodes = nodes.filter(F.col("blocks") > 1)
    if multi_block_nodes.isEmpty():
        return first_sweep_labels
    for sweep in range(1, settings.exchanges):
        latest_labels = materialized(
            _run_block_sweep(
                links,
                materialized(
                    multi_block_nodes.join(with_shuffle_hint(latest_labels), NODE_KEY)
                ),
                sweep,
            )
        )
    return materialized(
        first_sweep_labels.join(
            with_shuffle_hint(latest_labels), NODE_KEY, "left_anti"
        ).unionByName(latest_labels)
    )


def _run_block_sweep(links: DataFrame, state: DataFrame, sweep: int) -> DataFrame:
    """Run one sweep of local moves per block, using its nodes, internal links and top external candidates."""
    volumes = state.groupBy(*COMMUNITY_KEY).agg(F.sum("strength").alias("volume"))
    block = F.pmod(F.xxhash64(F.lit(sweep), "node"), "blocks")
    state = skew_safe_join(state, with_shuffle_hint(volumes), COMMUNITY_KEY).withColumn(
        "block", block
    )
    neighbour_state = state.select(
        "org_id",
        F.col("node").alias("neighbour"),
        "community",
        "volume",
        "block",
        "blocks",
    )
    neighbour_links = links.filter(F.col("node") != F.col("neighbour")).join(
        with_shuffle_hint(neighbour_state), ["org_id", "neighbour"]
    )
    is_same_block = block == F.col("block")
    internal_links = neighbour_links.filter(is_same_block).select(
        *NODE_KEY, "block", "neighbour", "weight"
    )

    is_current_community = F.col("community") == F.col("home")
    is_non_singleton = (F.col("volume") > F.col("strength")).alias("has_company")
    # Two singletons would swap communities forever if both could move, so each sweep allows them only one direction.
    priorities = [
        F.xxhash64(F.lit(sweep // 2), col_name) for col_name in ("community", "home")
    ]
    node_state = state.select(
        *NODE_KEY,
        "block",
        "strength",
        "total",
        F.col("community").alias("home"),
        is_non_singleton,
    )
    external_candidates = (
        neighbour_links.filter(~is_same_block)
        .groupBy(*NODE_KEY, "community", "volume")
        .agg(F.sum("weight").alias("weight"))
        .join(with_shuffle_hint(node_state), NODE_KEY)
        .filter(
            is_current_community
            | F.col("has_company")
            | ((priorities[0] < priorities[1]) == bool(sweep % 2))
        )
    )
    candidate_order = [
        is_current_community.desc(),
        _modularity_gain(F.col("weight"), F.col("strength"), F.col("volume")).desc(),
        "community",
    ]
    external_candidates = top_k(
        external_candidates,
        NODE_KEY,
        candidate_order,
        MAX_EXTERNAL_CANDIDATES + 1,
        "place",
    ).drop("place", "home", "strength", "total")

    block_inputs = state.unionByName(
        internal_links, allowMissingColumns=True
    ).unionByName(external_candidates, allowMissingColumns=True)
    return block_inputs.groupBy("org_id", "block").applyInArrow(
        _move_nodes_in_block, "org_id long, node string, community string"
    )


def _move_nodes_in_block(block: pa.Table) -> pa.Table:
    """Move nodes one at a time, in ascending order of strength, until no move improves modularity."""
    labels, strengths, volumes, total = {}, {}, {}, 0
    internal_links = defaultdict(list)
    external_weights = defaultdict(Counter)
    for batch in block.to_batches(max_chunksize=10_000):
        for row in batch.to_pylist():
            if row["neighbour"] is not None:
                internal_links[row["node"]].append((row["neighbour"], row["weight"]))
                continue
            volumes[row["community"]] = row["volume"]
            if row["strength"] is None:
                external_weights[row["node"]][row["community"]] = row["weight"]
            else:
                labels[row["node"]], strengths[row["node"]], total = (
                    row["community"],
                    row["strength"],
                    row["total"],
                )

    order = sorted(labels, key=lambda node: (strengths[node], node))
    has_moved = True
    while has_moved:
        has_moved = False
        for node in order:
            current, community_weights = labels[node], external_weights[node].copy()
            for neighbour, weight in internal_links[node]:
                community_weights[labels[neighbour]] += weight
            volumes[current] -= strengths[node]
            gains = {
                label: 2
                * (community_weights[label] - strengths[node] * volumes[label] / total)
                / total
                for label in [current, *community_weights]
            }
            target = min(gains, key=lambda label: (-gains[label], label))
            if gains[target] > gains[current] + MIN_MODULARITY_GAIN:
                labels[node], has_moved = target, True
            volumes[labels[node]] += strengths[node]
    return pa.table(
        {
            "org_id": block["org_id"][: len(labels)],
            "node": list(labels),
            "community": list(labels.values()),
        }
    )


def _find_coarsened_graphs(labels: DataFrame) -> DataFrame:
    return materialized(
        labels.groupBy(*COMMUNITY_KEY)
        .count()
        .filter(F.col("count") > 1)
        .select("org_id")
        .distinct()
    )


def _join_community_labels(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each link's node label as ``community`` and its neighbour's label as ``other``."""
    neighbour_labels = labels.select(*NODE_KEY, "community").toDF(
        "org_id", "neighbour", "other"
    )
    return links.join(with_shuffle_hint(labels), NODE_KEY).join(
        with_shuffle_hint(neighbour_labels), ["org_id", "neighbour"]
    )


def _coarsen(links: DataFrame, labels: DataFrame) -> DataFrame:
    community_links = (
        _join_community_labels(links, labels)
        .groupBy(*COMMUNITY_KEY, "other")
        .agg(F.sum("weight"))
    )
    return community_links.toDF(*NODE_KEY, "neighbour", "weight")


def _relabel(labels: DataFrame, coarse_labels: DataFrame) -> DataFrame:
    """Replace each community with its label in ``coarse_labels``, if it has one."""
    joined = labels.join(
        with_shuffle_hint(
            coarse_labels.select(*NODE_KEY, "community").toDF(*COMMUNITY_KEY, "merged")
        ),
        COMMUNITY_KEY,
        "left",
    )
    return joined.select(
        *NODE_KEY, F.coalesce("merged", "community").alias("community")
    )


def _split_disconnected_communities(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Split each community into its connected components, which never decreases modularity."""
    internal_edges = _join_community_labels(links, labels).filter(
        (F.col("community") == F.col("other")) & (F.col("node") < F.col("neighbour"))
    )
    components = find_connected_components(
        materialized(
            internal_edges.select(*NODE_KEY, "neighbour").toDF(
                "org_id", "entity_a", "entity_b"
            )
        )
    )
    components = components.select("org_id", "entity", "group").toDF(
        *NODE_KEY, "community"
    )
    return materialized(
        _relabel(labels.withColumn("community", F.col("node")), components)
    )


def _merge_communities_greedily(
    links: DataFrame, labels: DataFrame, settings: LouvainSettings
) -> DataFrame:
    """Merge adjacent communities that are mutual best matches, until no merge improves modularity."""
    graph = materialized(_coarsen(links, labels))
    while True:
        nodes = _compute_node_strengths(graph, settings)
        neighbour_strengths = nodes.select(*NODE_KEY, "strength").toDF(
            "org_id", "neighbour", "other_strength"
        )
        # Order the operands so that both directions of an edge compute a bit-identical gain.
        ordered_strengths = [
            func("strength", "other_strength") for func in (F.least, F.greatest)
        ]
        pair = F.sort_array(F.array("node", "neighbour")).alias("pair")
        merges = materialized(
            graph.filter(F.col("node") != F.col("neighbour"))
            .join(with_shuffle_hint(nodes), NODE_KEY)
            .join(with_shuffle_hint(neighbour_strengths), ["org_id", "neighbour"])
            .withColumn("gain", _modularity_gain(F.col("weight"), *ordered_strengths))
            .filter(F.col("gain") > MIN_MODULARITY_GAIN)
            .groupBy(*NODE_KEY)
            .agg(F.max(F.struct("gain", pair))["pair"].alias("pair"))
            .groupBy("org_id", "pair")
            .count()
            .filter(F.col("count") == 2)
            .select(
                "org_id",
                F.col("pair")[1].alias("node"),
                F.col("pair")[0].alias("community"),
            )
        )
        if merges.isEmpty():
            return labels
        labels = materialized(_relabel(labels, merges))
        graph = materialized(
            _coarsen(
                graph, _relabel(nodes.withColumn("community", F.col("node")), merges)
            )
        )


def _build_community_output(links: DataFrame, labels: DataFrame) -> DataFrame:
    internal_weight = F.sum(
        F.when(F.col("community") == F.col("other"), F.col("weight")).otherwise(0)
    ).alias("inner")
    members = (
        _join_community_labels(links, labels)
        .groupBy(*NODE_KEY, "community")
        .agg(F.sum("weight").alias("strength"), internal_weight)
    )
    members = materialized(members)
    communities = members.groupBy(*COMMUNITY_KEY).agg(
        F.min("node").alias("name"),
        F.count("*").alias("community_size"),
        F.sum("strength").cast("decimal(18, 0)").alias("volume"),
        F.sum("inner").alias("inner"),
    )
    # These are sums of integers, so the result does not depend on summation order.
    total = F.sum("volume").cast("double")
    sum_of_squares = F.sum(F.col("volume") * F.col("volume")).cast("double")
    modularity_by_org = communities.groupBy("org_id").agg(
        (F.sum("inner") / total - sum_of_squares / total / total).alias("modularity")
    )
    enriched_members = skew_safe_join(
        members, with_shuffle_hint(communities.drop("inner")), COMMUNITY_KEY
    )
    return skew_safe_join(
        enriched_members, with_shuffle_hint(modularity_by_org), ["org_id"]
    ).select(
        "org_id",
        F.col("node").alias("entity"),
        "strength",
        F.col("name").alias("community"),
        "community_size",
        "modularity",
    )


def community_reports(edges: DataFrame, members: DataFrame, k: int = 5) -> DataFrame:
    """Summarise each community from ``detect_communities``: size, top ``k`` members by strength, ``k`` pages to cite.

    ``citing_pages`` are the pages that support the most internal edge weight. ``inner_share`` is the fraction of its
    members' strength on internal edges, and ``related`` lists the top ``k`` other communities by shared edge weight.
    """

    def collect_top_k(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        weights = df.groupBy(*COMMUNITY_KEY, value_col).agg(
            F.sum("weight").alias("weight")
        )
        ranked_values = F.sort_array(F.collect_list(F.struct("place", value_col)))[
            value_col
        ].alias(output_col)
        top_rows = top_k(
            weights, COMMUNITY_KEY, [F.desc("weight"), value_col], k, "place"
        )
        return with_shuffle_hint(top_rows.groupBy(*COMMUNITY_KEY).agg(ranked_values))

    labels = members.select("org_id", F.col("entity").alias("node"), "community")
    links = materialized(
        _join_community_labels(
            symmetrise_edges(edges, "weight", "page_id").withColumnRenamed(
                "entity", "node"
            ),
            labels,
        )
    )
    is_internal = F.col("community") == F.col("other")
    inner_share = F.sum(F.when(is_internal, F.col("weight")).otherwise(0)) / F.sum(
        "weight"
    )
    return (
        links.groupBy(*COMMUNITY_KEY)
        .agg(
            F.count_distinct("node").alias("community_size"),
            inner_share.alias("inner_share"),
        )
        .join(collect_top_k(links, "node", "top_entities"), COMMUNITY_KEY)
        .join(
            collect_top_k(links.filter(is_internal), "page_id", "citing_pages"),
            COMMUNITY_KEY,
            "left",
        )
        .join(
            collect_top_k(links.filter(~is_internal), "other", "related"),
            COMMUNITY_KEY,
            "left",
        )
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("citing_pages", "related")}
        )
    )
