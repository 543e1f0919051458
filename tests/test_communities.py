"""Tests for community detection and personalised PageRank on synthetic graphs, using dense matrices as a reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from quaymill.operators.knowledge import communities
from quaymill.operators.knowledge.communities import (
    LouvainSettings,
    community_reports,
    detect_communities,
)
from quaymill.operators.knowledge.entities import build_entity_graph
from quaymill.operators.knowledge.graph import symmetrise_edges
from quaymill.operators.knowledge.walks import (
    Walks,
    PageRankSettings,
    search_by_pagerank,
)
from quaymill.sources.workspace import materialized
from tests.support import get_broadcast_plans, recording_broadcasts, collect_sorted_rows

BRIDGED_CLIQUES = [
    *[(0, *pair, 2, 10) for pair in combinations("abcd", 2)],
    *[(0, *pair, 1, 20) for pair in combinations("wxyz", 2)],
    (0, "d", "w", 1, 30),
]


def create_edges_df(spark, edges):
    return spark.createDataFrame(
        edges,
        "org_id long, entity_a string, entity_b string, weight long, page_id long",
    )


def generate_random_graph(org_id, num_nodes, num_groups, p_in, p_out):
    rng = random.Random(org_id)
    pairs = [
        (a, b)
        for a, b in combinations(range(num_nodes), 2)
        if rng.random() < (p_out, p_in)[(a - b) % num_groups == 0]
    ]
    return [
        (org_id, f"n{a:03}", f"n{b:03}", rng.choice([1, 1, 1, 5]), 1) for a, b in pairs
    ]


def build_adjacency_matrix(edges):
    names = sorted({name for edge in edges for name in edge[1:3]})
    weights = np.zeros((len(names), len(names)))
    for _, a, b, weight, _ in edges:
        weights[names.index(a), names.index(b)] = weights[
            names.index(b), names.index(a)
        ] = weight
    return names, weights


def compute_community_modularity_matrix(weights, labels):
    """Return the observed minus expected edge weight fraction per community pair. The trace is the modularity."""
    membership = (np.array(labels)[:, None] == np.unique(labels)).astype(float)
    weight_fractions = membership.T @ weights @ membership / weights.sum()
    return weight_fractions - np.outer(
        weight_fractions.sum(axis=0), weight_fractions.sum(axis=0)
    )


def compute_greedy_modularity(weights):
    labels = np.arange(len(weights))
    while (
        gains := np.triu(compute_community_modularity_matrix(weights, labels), 1)
    ).max() > 0:
        target_label, source_label = np.unique(labels)[
            list(np.unravel_index(gains.argmax(), gains.shape))
        ]
        labels[labels == source_label] = target_label
    return compute_community_modularity_matrix(weights, labels).trace()


def assert_good_communities(edges, rows):
    for org_id in {edge[0] for edge in edges}:
        names, weights = build_adjacency_matrix(
            [edge for edge in edges if edge[0] == org_id]
        )
        _, entities, strengths, labels, sizes, modularities = zip(
            *[row for row in rows if row[0] == org_id]
        )
        assert (
            list(entities) == names and list(strengths) == weights.sum(axis=0).tolist()
        )
        assert all(
            names[labels.index(label)] == label and labels.count(label) == size
            for label, size in zip(labels, sizes)
        )
        assert modularities == pytest.approx(
            [compute_community_modularity_matrix(weights, labels).trace()] * len(names)
        )
        assert (
            np.triu(compute_community_modularity_matrix(weights, labels), 1).max()
            < 1e-10
        )
        assert modularities[0] > compute_greedy_modularity(weights) - 0.02
        same_community = np.equal.outer(labels, labels)
        assert (
            (
                np.linalg.matrix_power(
                    same_community * (weights > 0) + np.eye(len(names)), 64
                )
                > 0
            )
            == same_community
        ).all()


@pytest.fixture(scope="module")
def divided(spark):
    edges = [
        *BRIDGED_CLIQUES,
        (1, "a", "b", 3, 1),
        *[(2, "hub", f"n{leaf}", 1, 1) for leaf in range(30)],
    ]
    edges += [
        edge
        for org_id in range(3, 12)
        for edge in generate_random_graph(org_id, 70, org_id, 0.25, 0.02)
    ]
    members_df = detect_communities(create_edges_df(spark, edges).coalesce(1))
    return edges, members_df.schema, collect_sorted_rows(members_df)


def test_communities_are_connected_have_no_merge_gain_and_match_greedy_modularity(
    divided,
):
    edges, _, rows = divided
    assert_good_communities(edges, rows)
    assert "".join(row[3] for row in rows if row[0] == 0) == "aaaawwww"


def test_reports_list_top_entities_pages_and_related_communities(spark, divided):
    _, schema, rows = divided
    reports_df = community_reports(
        create_edges_df(spark, BRIDGED_CLIQUES),
        spark.createDataFrame(rows[:8], schema),
        k=2,
    )
    assert collect_sorted_rows(reports_df) == [
        (0, "a", 4, pytest.approx(24 / 25), ["d", "a"], [10], ["w"]),
        (0, "w", 4, pytest.approx(12 / 13), ["w", "x"], [20], ["a"]),
    ]


def test_community_quality_holds_across_multiple_blocks(spark):
    edges = generate_random_graph(1, 120, 6, 0.4, 0.02)
    members_df = detect_communities(
        create_edges_df(spark, edges).coalesce(1),
        LouvainSettings(block_links=400, exchanges=4),
    )
    assert_good_communities(edges, collect_sorted_rows(members_df))


def test_splits_disconnected_communities_and_merges_on_modularity_gain(spark):
    links_df = symmetrise_edges(
        create_edges_df(spark, BRIDGED_CLIQUES).coalesce(1), "weight"
    ).withColumnRenamed("entity", "node")
    suboptimal_df = spark.createDataFrame(
        zip([0] * 8, "abcdwxyz", "11223331"),
        "org_id long, node string, community string",
    )
    split_df = communities._split_disconnected_communities(links_df, suboptimal_df)
    assert split_df.select("community").distinct().count() == 4
    labels = [
        label
        for *_, label in collect_sorted_rows(
            communities._merge_communities_greedily(
                links_df, split_df, LouvainSettings()
            )
        )
    ]
    assert labels == [labels[0]] * 4 + [labels[4]] * 4 and labels[0] != labels[4]


def test_pagerank_search_matches_dense_solution(spark):
    rng = random.Random(2)
    chunks = [
        rng.sample([f"n{i}" for i in range(25)], rng.choice([1, 2, 2, 3]))
        for _ in range(60)
    ]
    chunks += (
        [["hub", f"n{i}"] for i in range(25)]
        + [["hub", "n1"]] * 9
        + [["x", "y"], ["alone"]]
    )
    chunks += [[f"chain{i}", f"chain{i + 1}"] for i in range(12)]
    pairs = [pair for chunk in chunks for pair in combinations(sorted(chunk), 2)]
    edges = [(1, *pair, pairs.count(pair), 1) for pair in set(pairs)]
    questions = [
        ["hub"],
        ["n3", "n3"],
        ["n4", "n9", "alone"],
        ["x"],
        ["chain0"],
        ["chain5", "y"],
        ["alone"],
        ["n9", "n4"],
    ]

    names, weights = build_adjacency_matrix(edges)
    pagerank_matrix = 0.15 * np.linalg.inv(
        np.eye(len(names)) - 0.85 * weights / weights.sum(axis=0)
    )
    expected = []
    for question_id, question_entities in enumerate(questions):
        if seeds := [names.index(name) for name in set(question_entities) & set(names)]:
            relevance = dict(zip(names, pagerank_matrix[:, seeds].mean(axis=1)))
            scores = [sum(relevance.get(name, 0) for name in chunk) for chunk in chunks]
            top_hits = sorted(
                (-round(score, 9), page_id)
                for page_id, score in enumerate(scores)
                if score > 1e-12
            )[:5]
            for rank, (_, page_id) in enumerate(top_hits, 1):
                expected.append(
                    (
                        question_id,
                        rank,
                        page_id,
                        0,
                        pytest.approx(scores[page_id], rel=1e-5),
                    )
                )

    def create_mentions_df(entity_lists, id_col):
        rows = [
            (i, 0, 1, name)
            for i, entities in enumerate(entity_lists)
            for name in entities
        ]
        return spark.createDataFrame(
            rows, f"{id_col} long, pair_no int, org_id long, entity string"
        ).coalesce(1)

    inputs = (
        create_mentions_df(questions, "question_id"),
        create_mentions_df(chunks, "page_id"),
        create_edges_df(spark, edges).coalesce(1),
    )
    assert (
        collect_sorted_rows(
            search_by_pagerank(*inputs, settings=PageRankSettings(shard_links=4))
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            search_by_pagerank(
                *inputs, settings=PageRankSettings(shard_links=4, task_rows=0)
            )
        )
        == expected
    )


def test_approximate_pagerank_stays_local_and_within_error_bound(spark):
    edges = [(1, "hub", f"n{leaf}", 1, 1) for leaf in range(400)] + [
        (1, "a", "b", 50, 1),
        (1, "b", "hub", 1, 1),
    ]
    seeds_df = spark.createDataFrame([(1, "a")], "org_id long, seed string")
    walks = Walks(
        create_edges_df(spark, edges).coalesce(1),
        seeds_df,
        PageRankSettings(shard_links=20),
    ).refine(0.01)
    assert (
        walks._links.groupBy("entity", "shard").count().filter("count > 40").isEmpty()
    )

    names, weights = build_adjacency_matrix(edges)
    expected = (
        0.15
        * np.linalg.inv(np.eye(len(names)) - 0.85 * weights / weights.sum(axis=0))[
            :, names.index("a")
        ]
    )
    actual = dict(collect_sorted_rows(walks.relevance(), "entity", "relevance"))
    assert set(actual) == {"a", "b", "hub"} and walks.error_per_strength <= 0.01
    assert (
        abs(expected - [actual.get(name, 0) for name in names])
        <= walks.error_per_strength * weights.sum(axis=0)
    ).all()


def test_community_detection_does_not_broadcast_nodes_or_edges(spark):
    schema = "org_id long, entity_a string, entity_b string, weight long"
    edges_df = materialized(
        spark.createDataFrame([(1, "a", "b", 1), (1, "c", "d", 1)], schema)
    )
    with recording_broadcasts(communities) as plans:
        members_df = communities.detect_communities(edges_df)
    assert not [
        plan for plan in plans + get_broadcast_plans(members_df) if "node#" in plan
    ]
    assert collect_sorted_rows(members_df, "entity", "community") == [
        ("a", "a"),
        ("b", "a"),
        ("c", "c"),
        ("d", "c"),
    ]


def test_community_reports_do_not_broadcast(spark):
    edges_df = materialized(create_edges_df(spark, [(1, "a", "b", 1, 7)]).coalesce(1))
    members_df = spark.createDataFrame(
        [(1, "a", "a"), (1, "b", "a")], "org_id long, entity string, community string"
    )
    reports_df = community_reports(edges_df, materialized(members_df.coalesce(1)))
    assert not get_broadcast_plans(reports_df)
    assert collect_sorted_rows(reports_df, "community_size", "inner_share") == [(2, 1)]


def test_entity_graph_broadcasts_at_most_one_row_per_org(spark):
    org_df = spark.range(1, numPartitions=1).selectExpr("id AS org_id")
    names_df = materialized(
        org_df.selectExpr("org_id", "explode(array('a', 'b c')) AS name")
    )
    chunks_df = materialized(
        org_df.selectExpr(
            "org_id", "7L AS page_id", "0 AS pair_no", "'A' question", "'b c' answer"
        )
    )
    edges_df = build_entity_graph(chunks_df, names_df)
    assert not [
        plan
        for plan in get_broadcast_plans(edges_df)
        if "name#" in plan and "bit_or" not in plan
    ]
    assert collect_sorted_rows(edges_df, "entity_a", "entity_b", "weight") == [
        ("a", "b c", 1)
    ]
