from unittest import mock

import numpy as np
import pytest

from quaymill.operators.knowledge import walk_blocks, walks
from quaymill.operators.knowledge.walks import PageRankSettings, search_by_pagerank
from tests.support import collect_sorted_rows


def test_pagerank_on_single_task_graph_avoids_row_per_seed_entity_pair(spark):
    rng = np.random.default_rng(2)
    num_entities = walk_blocks.SMALL_GRAPH_MAX_ENTITIES + 50
    weighted_edges = [
        (int(rng.integers(b)), b, int(rng.integers(1, 90)))
        for b in range(1, num_entities)
    ]
    adjacency = np.zeros((num_entities, num_entities))
    for a, b, weight in weighted_edges:
        adjacency[a, b] = adjacency[b, a] = weight
    pagerank_matrix = 0.15 * np.linalg.inv(
        np.eye(num_entities) - 0.85 * adjacency / adjacency.sum(axis=0)
    )
    seeds = [[i, i + 7][: 1 + i % 2] for i in range(40)]
    expected = []
    for question_id, seed_ids in enumerate(seeds):
        scores = [
            pagerank_matrix[[a, b]][:, seed_ids].mean(axis=1).sum()
            for a, b, _ in weighted_edges
        ]
        top_page_ids = sorted(
            range(len(weighted_edges)),
            key=lambda page_id: (-round(scores[page_id], 9), page_id),
        )[:5]
        expected += [
            (question_id, rank, page_id, 0, pytest.approx(scores[page_id], rel=1e-5))
            for rank, page_id in enumerate(top_page_ids, 1)
        ]

    def create_mentions_df(entity_lists, id_column):
        rows = [
            (text_id, 0, 1, f"e{entity}")
            for text_id, entities in enumerate(entity_lists)
            for entity in entities
        ]
        return spark.createDataFrame(
            rows, f"{id_column} long, pair_no int, org_id long, entity string"
        ).coalesce(1)

    edges = [(1, f"e{a}", f"e{b}", weight) for a, b, weight in weighted_edges]
    edges = spark.createDataFrame(
        edges, "org_id long, entity_a string, entity_b string, weight long"
    ).coalesce(1)
    with (
        mock.patch.object(walk_blocks, "BLOCK_TOPICS", 16),
        mock.patch.object(walks, "Walks", side_effect=AssertionError),
    ):
        hits_df = search_by_pagerank(
            create_mentions_df(seeds, "question_id"),
            create_mentions_df([edge[:2] for edge in weighted_edges], "page_id"),
            edges,
        )
        assert collect_sorted_rows(hits_df) == expected
