import itertools
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from quaymill.operators.knowledge import graph, relationships
from quaymill.plans.faq import jobs, queries, sql
from quaymill.sources.tables import Table
from quaymill.sources.workspace import materialized
from tests.rows import make_faq_html, make_glossary, page, make_question
from tests.support import (
    get_broadcast_plans,
    data_dir,
    recording_broadcasts,
    recording_salted_joins,
    count_rows_per_task,
    run_sql,
    collect_sorted_rows,
    write_inputs,
)

EDGE_SCHEMA = "org_id long, entity_a string, entity_b string, weight long, page_id long"
ENTITY_NAMES = [f"n{number:02d}" for number in range(24)]


@pytest.fixture(scope="module")
def graphs(spark):
    """Return edges, page IDs by edge and Floyd-Warshall distances for a sparse random graph and a star with a tail."""
    random_edges = random.Random(8).sample(
        list(itertools.combinations(range(20), 2)), 22
    )
    edges_by_org = {
        1: [*random_edges, (21, 22)],
        2: [(0, spoke) for spoke in range(1, 9)] + [(n, n + 1) for n in range(8, 12)],
    }
    page_by_edge, distances = {}, {}
    for org, org_edges in edges_by_org.items():
        hops = np.full((24, 24), np.inf)
        for a, b in org_edges:
            hops[a, b] = hops[b, a] = 1
            page_by_edge[org, ENTITY_NAMES[a], ENTITY_NAMES[b]] = len(page_by_edge)
        for via in range(24):
            hops = np.minimum(hops, hops[:, [via]] + hops[[via], :])
        distances |= {
            (org, ENTITY_NAMES[a], ENTITY_NAMES[b]): hops[a, b]
            for a, b in np.argwhere(hops < np.inf)
            if a != b
        }
    edges_df = spark.createDataFrame(
        [(*edge, 1, page_id) for edge, page_id in page_by_edge.items()], EDGE_SCHEMA
    )
    return edges_df.cache(), page_by_edge, distances


def get_pages_along_path(page_by_edge, org, path):
    return [page_by_edge[(org, *sorted(edge))] for edge in itertools.pairwise(path)]


def test_multi_hop_returns_entities_within_three_hops_of_each_seed(spark, graphs):
    edges_df, page_by_edge, distances = graphs
    seeds_df = spark.createDataFrame(
        list(itertools.product((1, 2), ENTITY_NAMES)), "org_id long, seed string"
    )
    rows = graph.multi_hop_retrieve(edges_df, seeds_df).collect()
    assert sorted(row[:4] for row in rows) == sorted(
        (*key, hops) for key, hops in distances.items() if hops <= 3
    )
    for row in rows:
        assert (
            row.path[0],
            row.path[-1],
            len(get_pages_along_path(page_by_edge, row.org_id, row.path)),
        ) == row[1:4]


def find_first_shortest_path(distances, org, source, target):
    path = [source]
    while (remaining_hops := distances.get((org, path[-1], target), 0)) > 1:
        neighbours = (
            name for name in ENTITY_NAMES if distances.get((org, path[-1], name)) == 1
        )
        path.append(
            next(
                name
                for name in neighbours
                if distances[org, name, target] == remaining_hops - 1
            )
        )
    return [*path, target]


def test_all_pairs_shortest_paths_match_floyd_warshall(spark, graphs):
    edges_df, page_by_edge, distances = graphs
    pairs = [
        (org, *pair)
        for org in (1, 2, 3)
        for pair in itertools.combinations(ENTITY_NAMES, 2)
    ]
    pairs_df = spark.createDataFrame(
        pairs * 2, "org_id long, entity_a string, entity_b string"
    )
    rows = graph.find_shortest_paths(edges_df, pairs_df).collect()
    expected = [(*key, distances[key]) for key in pairs if key in distances]
    assert sorted((*row[:3], row.hops) for row in rows) == expected
    for row in rows:
        assert row.path == find_first_shortest_path(distances, *row[:3])
        assert row.evidence == get_pages_along_path(page_by_edge, row.org_id, row.path)


@pytest.mark.parametrize("unrelated", [0, 5000])
def test_unrelated_edges_do_not_affect_shortest_path(spark, unrelated):
    cycle_edges = [
        (1, *pair, 1, page_id)
        for page_id, pair in enumerate(["ad", "de", "be", "ac", "cf", "bf"])
    ]
    edges_df = spark.createDataFrame(
        cycle_edges + [(1, f"x{n}", f"y{n}", 1, 9) for n in range(unrelated)],
        EDGE_SCHEMA,
    )
    pair_df = spark.createDataFrame(
        [(1, "a", "b")], "org_id long, entity_a string, entity_b string"
    )
    assert collect_sorted_rows(
        graph.find_shortest_paths(edges_df, pair_df), "path", "evidence"
    ) == [(list("acfb"), [3, 4, 5])]


def test_multi_hop_salts_skewed_hub_join_across_tasks(spark):
    edges_df = spark.createDataFrame(
        [(1, "hub", f"spoke{i}", 1, 0) for i in range(1500)], EDGE_SCHEMA
    )
    seeds_df = edges_df.selectExpr("org_id", "entity_b AS seed")
    with recording_salted_joins(graph) as joins:
        graph.multi_hop_retrieve(edges_df, seeds_df, max_hops=2)
    rows_per_task = count_rows_per_task(joins[-1])
    assert sum(rows_per_task) == 1500 * 1500 and max(rows_per_task) < 0.6 * sum(
        rows_per_task
    )


def test_each_long_chain_is_one_connected_component(spark):
    chain_edges = [
        (1, f"{prefix}{n:03d}", f"{prefix}{n + 1:03d}", 1, 0)
        for prefix in "ab"
        for n in range(150)
    ]
    components_df = graph.find_connected_components(
        spark.createDataFrame([*chain_edges, (2, "a000", "b000", 1, 0)], EDGE_SCHEMA)
    )
    labelled_df = components_df.selectExpr(
        "org_id", "group", "if(org_id = 1, left(entity, 1), '') AS chain"
    )
    grouped = labelled_df.groupBy("org_id", "chain", "group")
    assert collect_sorted_rows(grouped.count(), "org_id", "chain", "count") == [
        (1, "a", 151),
        (1, "b", 151),
        (2, "", 2),
    ]
    assert components_df.select("org_id", "group").distinct().count() == 3


@pytest.fixture(scope="module")
def handbook(spark, tmp_path_factory):
    # The people and teams are fictional.
    pages = [
        page(
            1,
            make_faq_html(
                (
                    "Who leads?",
                    "Ada King leads Blue Team. Ask us. Blue Team owns PayDesk & Old Mill.",
                )
            ),
        ),
        page(
            2,
            make_faq_html(
                ("And then?", "Old Mill was built by Émile Roux."),
                ("Again?", "Ada King leads Blue Team!"),
            ),
        ),
        page(3, "Red Team reports to Green Board", org_id=2),
        page(4, None),
    ]
    glossary = make_glossary(
        1,
        *[
            ("entity", name, None)
            for name in ("Ada King", "Old Mill", "émile roux", "Red Team")
        ],
    )
    questions = [make_question(1, "Ada King and Émile Roux?")] * 2 + [
        make_question(2, "red team, ada king"),
        make_question(3, None),
    ]
    return write_inputs(
        tmp_path_factory.mktemp("handbook"),
        faq_pages=pages,
        glossary=glossary,
        faq_questions=questions,
    )


def test_connection_answers_include_path_and_evidence_pages(spark, handbook):
    assert collect_sorted_rows(queries.entity_connection_answers(spark, handbook)) == [
        (
            1,
            "ada king",
            "émile roux",
            2,
            ["ada king", "old mill", "émile roux"],
            [1, 2],
        ),
        (2, "ada king", "red team", None, None, None),
    ]


def test_multi_hop_seeds_only_entities_mentioned_in_questions(spark, handbook):
    assert collect_sorted_rows(
        queries.entity_multi_hop(spark, handbook), "seed", "entity", "hops"
    ) == [
        ("ada king", "old mill", 1),
        ("ada king", "émile roux", 2),
        ("émile roux", "ada king", 2),
        ("émile roux", "old mill", 1),
    ]


def test_extracts_and_summarises_relationships_without_glossary(
    spark, handbook, tmp_path
):
    org1_row, org2_row = (
        jobs.extract_graph(spark, handbook, str(tmp_path)).orderBy("org_id").collect()
    )
    assert collect_sorted_rows(Table(spark, f"{tmp_path}/relationships").read()) == [
        (1, "ada king", "leads", "blue team", 2, 1),
        (1, "blue team", "owns", "old mill", 1, 1),
        (1, "blue team", "owns", "paydesk", 1, 1),
        (1, "old mill", "was built by", "émile roux", 1, 2),
        (2, "red team", "reports to", "green board", 1, 3),
    ]
    assert (
        org1_row.entity_count,
        org1_row.relationship_count,
        org1_row.top_entities[0],
    ) == (5, 4, "blue team")
    assert "red team reports to green board (page 3)" in org2_row.summary


# Synthetic sentences mapped to their ground-truth relationships.
LABELLED_SENTENCES = {
    "Acme acquired Globex.": ["acme|acquired|globex"],
    "Last year, Ada King founded Blue Team.": ["ada king|founded|blue team"],
    "Ada King leads Blue Team since 2020.": ["ada king|leads|blue team"],
    "Our partner Blue Team works with Red Team.": ["blue team|works with|red team"],
    "The Green Board oversees the Old Mill.": ["green board|oversees|old mill"],
    "PayDesk has for many years been run by Initech.": [
        "paydesk|has for many years been run by|initech"
    ],
    "Ada King and Bo Lee founded Acme.": [
        "ada king|founded|acme",
        "bo lee|founded|acme",
    ],
    "Acme owns PayDesk, Old Mill and Globex.": [
        "acme|owns|paydesk",
        "acme|owns|old mill",
        "acme|owns|globex",
    ],
    "Yes, Jean-Luc Roux manages HR.": ["jean luc roux|manages|hr"],
    "Since March, Globex supplies Initech.": ["globex|supplies|initech"],
    "Acme builds PayDesk, while Globex sells FastShip.": [
        "acme|builds|paydesk",
        "globex|sells|fastship",
    ],
    "Acme bought Globex and sold Initech.": ["acme|bought|globex", "acme|sold|initech"],
    "Bo Lee, our treasurer, audits Red Team.": ["bo lee|audits|red team"],
    "Bo Lee joined Acme in March.": ["bo lee|joined|acme"],
    "Refunds go through PayDesk. We list all refunds.": [],
    "Can I call Ada King or Bo Lee?": [],
    "We moved to Old Mill. It suits Red Team.": [],
}


def test_relationship_extraction_has_high_precision_and_recall(spark):
    rows = [(i, i, sentence) for i, sentence in enumerate(LABELLED_SENTENCES)]
    pages_df = spark.createDataFrame(rows, "org_id long, page_id long, text string")
    actual = {
        (row.org_id, "|".join(row[1:4]))
        for row in relationships.extract_relationships(pages_df).collect()
    }
    expected = {
        (i, fact)
        for i, facts in enumerate(LABELLED_SENTENCES.values())
        for fact in facts
    }
    assert {(i, fact) for i, fact in expected if i < 11} <= actual
    assert len(actual & expected) >= 0.9 * len(actual) and len(
        actual & expected
    ) >= 0.85 * len(expected)


def test_component_summary_counts_all_relationships(spark):
    relations = ["owns"] * 4 + ["runs"] * 3 + ["sold", "built"]
    rows = [
        (1, "acme", relation, f"site {i}", 1, i) for i, relation in enumerate(relations)
    ]
    facts_df = spark.createDataFrame(
        rows, ["org_id", *relationships.FACT_COLUMNS, "mentions", "page_id"]
    )
    summary = relationships.summarise_components(facts_df, k=2).first().summary
    assert (
        "Their 9 relationships by type: owns (4), runs (3), other types (2)." in summary
    )


def test_extract_graph_uses_llm_extractor_and_summariser(spark, handbook, tmp_path):
    def fake_llm(prompt):
        # Synthetic LLM responses.
        return (
            'Here: [{"subject": "X", "relation": "Likes", "object": "Y"}, {}]'
            if "Red Team" in prompt
            else "none"
        )

    extractor = relationships.make_llm_extractor(fake_llm)
    summariser = relationships.make_llm_summariser(str.upper, "{digest}")
    (summary_row,) = jobs.extract_graph(
        spark, handbook, str(tmp_path), extractor, summariser
    ).collect()
    assert "X LIKES Y (PAGE 3)" in summary_row.summary


def test_paths_match_bfs_on_generated_tables(spark):
    input_dir = data_dir("sf0.1")
    edges_pdf = run_sql(sql.ENTITY_EDGES, input_dir).to_pandas()
    page_by_edge = {
        (edge.org_id, edge.entity_a, edge.entity_b): edge.page_id
        for edge in edges_pdf.itertuples()
    }
    adjacency = defaultdict(set)
    for org, a, b in page_by_edge:
        adjacency[org, a].add(b)
        adjacency[org, b].add(a)

    def bfs_distances(org, seed):
        distances, frontier = {}, {seed}
        for hops in itertools.count():
            if not frontier:
                return distances
            distances |= dict.fromkeys(frontier, hops)
            frontier = {
                name for entity in frontier for name in adjacency[org, entity]
            } - distances.keys()

    names_by_org = (
        run_sql(sql.ENTITIES, input_dir)
        .to_pandas()
        .query("name != ''")
        .groupby("org_id")
        .name.agg(sorted)
    )
    mentions_by_question = {}
    for question in run_sql(sql.QUESTIONS, input_dir).to_pylist():
        normalised_text = " ".join(
            re.findall(r"[^\W_]+", question["text"] or "")
        ).lower()
        org_names = names_by_org.get(question["org_id"], [])
        mentions_by_question[question["question_id"]] = question["org_id"], [
            name for name in org_names if f" {name} " in f" {normalised_text} "
        ]

    seeds = {
        (org, name)
        for org, mentions in mentions_by_question.values()
        for name in mentions
    }
    expected_hops = [
        (*seed, name, hops)
        for seed in seeds
        for name, hops in bfs_distances(*seed).items()
        if 1 <= hops <= 3
    ]
    assert collect_sorted_rows(
        queries.entity_multi_hop(spark, input_dir).drop("path")
    ) == sorted(expected_hops)

    answers = collect_sorted_rows(queries.entity_connection_answers(spark, input_dir))
    pairs = [
        (question_id, org, *pair)
        for question_id, (org, mentions) in mentions_by_question.items()
        for pair in itertools.combinations(mentions, 2)
    ]
    assert [row[:4] for row in answers] == [
        (question_id, a, b, bfs_distances(org, a).get(b))
        for question_id, org, a, b in sorted(pairs)
    ]
    for question_id, _, _, hops, path, evidence in answers:
        assert evidence == (
            hops
            and get_pages_along_path(
                page_by_edge, mentions_by_question[question_id][0], path
            )
        )


def test_connected_components_do_not_broadcast_on_long_chain(spark):
    chain_df = spark.range(40).selectExpr(
        "1L AS org_id", "'e' || id AS entity_a", "'e' || (id + 1) AS entity_b"
    )
    with recording_broadcasts(graph) as plans:
        components_df = graph.find_connected_components(materialized(chain_df))
    assert not plans + get_broadcast_plans(components_df)
    assert collect_sorted_rows(components_df.groupBy("group").count(), "count") == [
        (41,)
    ]
