"""Join-based traversal of all organisations' entity graphs at once, so no graph has to fit in a single task.

``edges`` DataFrames hold each undirected edge once, as ``org_id``, ``entity_a`` and ``entity_b``, with a ``weight``
and the ``page_id`` that supports it.
"""

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymill.operators.common.joins import salted_join, with_shuffle_hint
from quaymill.operators.common.ordered import top_k
from quaymill.sources.workspace import checkpoint_reliably, materialized

PAIR_KEY = ("org_id", "entity_a", "entity_b")


def symmetrise_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each edge in both directions, as ``entity`` and ``neighbour``."""
    directed_edges = [
        F.struct(F.col(src).alias("entity"), F.col(dst).alias("neighbour"))
        for src, dst in (("entity_a", "entity_b"), ("entity_b", "entity_a"))
    ]
    return edges.select("org_id", F.inline(F.array(*directed_edges)), *extra_cols)


def _walk_struct(hops: Column, path: Column, evidence: Column) -> Column:
    return F.struct(hops.alias("hops"), path.alias("path"), evidence.alias("evidence"))


def _init_seed_walks(seeds: DataFrame) -> DataFrame:
    initial_walk = _walk_struct(
        F.lit(0), F.array("seed"), F.array().cast("array<bigint>")
    )
    return seeds.select(
        "org_id",
        "seed",
        F.col("seed").alias("entity"),
        initial_walk.alias("out"),
        initial_walk.alias("back"),
    )


def _expand_one_hop(visited: DataFrame, links: DataFrame, hops: int) -> DataFrame:
    """Extend the materialised ``visited`` rows with the entities first reached in ``hops`` steps.

    Each row holds the lexicographically smallest shortest path from the seed (``out``) and to the seed (``back``).
    The join is salted to avoid skew when many seeds reach the same high-degree entity.
    """
    neighbour = F.col("neighbour")
    page_id = F.col("page_id")
    forward = _walk_struct(
        F.lit(hops),
        F.array_append("out.path", neighbour),
        F.array_append("out.evidence", page_id),
    )
    backward = _walk_struct(
        F.lit(hops),
        F.array_prepend("back.path", neighbour),
        F.array_prepend("back.evidence", page_id),
    )
    expanded = salted_join(
        visited.filter(F.col("out.hops") == hops - 1), links, ["org_id", "entity"]
    )
    return (
        visited.unionByName(
            expanded.withColumns(
                {"entity": neighbour, "out": forward, "back": backward}
            ).select(*visited.columns)
        )
        .groupBy("org_id", "seed", "entity")
        .agg(F.min("out").alias("out"), F.min("back").alias("back"))
    )


def multi_hop_retrieve(
    edges: DataFrame, seeds: DataFrame, max_hops: int = 3
) -> DataFrame:
    """Return all other entities within ``max_hops`` of each distinct ``seed``, with ``hops`` and a shortest ``path``."""
    links = symmetrise_edges(edges, "page_id")
    visited = _init_seed_walks(seeds)
    for hops in range(1, max_hops + 1):
        visited = _expand_one_hop(materialized(visited), links, hops)
    return visited.select("org_id", "seed", "entity", "out.*").filter(F.col("hops") > 0)


def find_shortest_paths(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return ``hops``, a shortest ``path`` and the ``evidence`` page of each edge for every connected pair.

    Ties are broken lexicographically by entity name, starting at ``entity_a``, so unrelated edges cannot change the
    result. Uses bidirectional breadth-first search with no depth limit. Only the last two levels are kept for each
    endpoint, and a pair is dropped once either frontier is empty.
    """
    links = symmetrise_edges(edges, "page_id")
    pending_pairs = materialized(pairs.select(*PAIR_KEY).distinct())
    visited = _init_seed_walks(_get_pair_endpoints(pending_pairs))
    path_dfs = []
    for hops in itertools.count(1):
        visited = materialized(
            _expand_one_hop(visited, links, hops).filter(F.col("out.hops") >= hops - 1)
        )
        routes = materialized(_find_meeting_routes(pending_pairs, visited, hops))
        path_dfs.append(
            routes.filter(F.col("route").isNotNull()).select(*PAIR_KEY, "route.*")
        )
        pending_pairs = routes.filter(
            F.col("route").isNull() & F.col("spreading")
        ).select(*PAIR_KEY)
        if pending_pairs.isEmpty():
            return reduce(DataFrame.unionByName, path_dfs)
        visited = visited.join(
            _get_pair_endpoints(pending_pairs), ["org_id", "seed"], "left_semi"
        )


def _get_pair_endpoints(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        "org_id", F.explode(F.array("entity_a", "entity_b")).alias("seed")
    ).distinct()


def _find_meeting_routes(pairs: DataFrame, visited: DataFrame, hops: int) -> DataFrame:
    """Return each pair's shortest ``route`` through an entity visited from both endpoints, if there is one.

    ``spreading`` is true while both search frontiers are non-empty.
    """
    route = _walk_struct(
        F.col("a.hops") + F.col("b.hops"),
        F.concat("a.path", F.slice("b.path", 2, F.col("b.hops"))),
        F.concat("a.evidence", "b.evidence"),
    )
    return (
        salted_join(
            pairs.withColumn("seed", F.explode(F.array("entity_a", "entity_b"))),
            visited,
            ["org_id", "seed"],
        )
        .groupBy(*PAIR_KEY, "entity")
        .agg(
            F.min(F.when(F.col("seed") == F.col("entity_a"), F.col("out"))).alias("a"),
            F.min(F.when(F.col("seed") == F.col("entity_b"), F.col("back"))).alias("b"),
        )
        .groupBy(*PAIR_KEY)
        .agg(
            F.min(F.when(F.col("a").isNotNull() & F.col("b").isNotNull(), route)).alias(
                "route"
            ),
            ((F.max("a.hops") == hops) & (F.max("b.hops") == hops)).alias("spreading"),
        )
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``entity`` that has an edge with a ``group`` that identifies its connected component.

    Each iteration merges an entity into the one with the lowest random priority among itself and its neighbours. This
    shrinks any graph by a constant factor on average, so even long chains converge in few iterations (randomised
    contraction; Boegeholz et al. 2020).
    """
    links, merges = symmetrise_edges(edges), []
    for iteration in itertools.count():
        priorities = [
            F.struct(F.xxhash64(F.lit(iteration), column), F.col(column).alias("name"))
            for column in ("entity", "neighbour")
        ]
        min_priority = F.least(*priorities)
        merges.append(
            materialized(
                links.groupBy("org_id", "entity").agg(
                    F.min(min_priority)["name"].alias("group")
                )
            )
        )
        contracted = _apply_merges(
            _apply_merges(links, "entity", merges[-1]), "neighbour", merges[-1]
        )
        links = materialized(
            contracted.filter(F.col("entity") != F.col("neighbour")).distinct()
        )
        if links.isEmpty():
            # Compose the mappings in reverse, smallest first, so that the full entity set is joined only once.
            return reduce(
                lambda acc, mapping: _apply_merges(mapping, "group", acc),
                reversed(merges),
            )


def _apply_merges(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = df.join(
        with_shuffle_hint(merges.toDF("org_id", column, "merged")),
        ["org_id", column],
        "left",
    )
    return joined.withColumn(column, F.coalesce("merged", column)).select(*df.columns)


def summarise_graph(edges: DataFrame, min_weight: int = 2, k: int = 5) -> DataFrame:
    """Return the size and top ``k`` entities of each component connected by edges of at least ``min_weight``."""
    strong_edges = edges.filter(F.col("weight") >= min_weight)
    return describe_components(
        strong_edges, find_connected_components(strong_edges), k
    ).drop("group")


def describe_components(
    edges: DataFrame, components: DataFrame, k: int = 5
) -> DataFrame:
    """Return each component's alphabetically first entity name, its size and its top ``k`` entities by weighted degree."""
    members = checkpoint_reliably(
        symmetrise_edges(edges, "weight")
        .groupBy("org_id", "entity")
        .agg(F.count("*").alias("degree"), F.sum("weight").alias("strength"))
        .join(with_shuffle_hint(components), ["org_id", "entity"])
    )
    component_stats = members.groupBy("org_id", "group").agg(
        F.min("entity").alias("group_name"),
        F.count("*").alias("entity_count"),
        F.expr("sum(degree) DIV 2").alias("edge_count"),
        F.expr("sum(strength) DIV 2").alias("total_weight"),
    )
    top_entities = (
        top_k(members, ["org_id", "group"], [F.desc("strength"), "entity"], k, "place")
        .groupBy("org_id", "group")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "entity")))["entity"].alias(
                "top_entities"
            )
        )
    )
    return component_stats.join(top_entities, ["org_id", "group"])
