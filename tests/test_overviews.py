"""Test community themes, summaries and answers on synthetic pages against a pure-Python reference."""

import math
import random

import pytest

from quaymill.operators.faq.answering import make_llm_answer_writer
from quaymill.operators.knowledge import overviews
from quaymill.sources.workspace import materialized
from tests.rows import make_question
from tests.support import get_broadcast_plans, create_input_df, collect_sorted_rows

MEMBER_SCHEMA = "org_id long, entity string, strength long, community string"
CHUNK_SCHEMA = "org_id long, page_id long, pair_no int, question string, answer string"
REPORT_SCHEMA = (
    "org_id long, community string, community_size long, top_entities array<string>"
)


def build_community_summaries(spark, communities, answers, k=overviews.MAX_THEMES):
    """Return the members, themes and summaries DataFrames, naming each community after its first member."""

    def create_df(rows, schema):
        return materialized(spark.createDataFrame(rows, schema).coalesce(1))

    members = create_df(
        [
            (1, entity, len(entity), community[0])
            for community in communities
            for entity in community
        ],
        MEMBER_SCHEMA,
    )
    chunks = create_df(
        [
            (1, page_id, 0, "What now?", answer)
            for page_id, answer in enumerate(answers)
        ],
        CHUNK_SCHEMA,
    )
    reports = create_df(
        [(1, community[0], len(community), community[:2]) for community in communities],
        REPORT_SCHEMA,
    )
    community_chunks = materialized(
        overviews.map_communities_to_chunks(chunks, members)
    )
    themes = materialized(
        overviews.extract_community_themes(chunks, community_chunks, members, k)
    )
    return (
        members,
        themes,
        materialized(
            overviews.community_summaries(reports, chunks, community_chunks, themes)
        ),
    )


def test_themes_and_rankings_match_python_reference(spark):
    rng = random.Random(5)
    communities = [
        [f"e{community}x{i}" for i in range(2 + community % 3)]
        for community in range(7)
    ]
    topics = [
        [f"w{i}" for i in range(4 * community, 4 * community + 7)]
        for community in range(7)
    ]
    entities = sum(communities, [])
    words = sorted(set(sum(topics, [])))
    texts = [
        [
            rng.choice(communities[i % 7]),
            *rng.sample(topics[i % 7], 3),
            rng.choice(words),
        ]
        for i in range(140)
    ]
    texts += [rng.sample(entities, 2) for _ in range(8)] + [
        rng.sample(words, 4) for _ in range(10)
    ]
    community_dfs = build_community_summaries(
        spark, communities, map(" ".join, texts), k=5
    )

    idf = {}
    shares = {community[0]: {} for community in communities}
    expected = []
    for community in communities:
        community_texts, candidates = [
            text for text in texts if set(text) & set(community)
        ], []
        for word in set(words + entities) - set(community):
            community_freq, doc_freq = (
                sum(word in text for text in corpus)
                for corpus in (community_texts, texts)
            )
            lift = (
                community_freq
                / len(community_texts)
                / (
                    (doc_freq - community_freq + 0.5)
                    / (len(texts) - len(community_texts) + 1)
                )
            )
            if lift > 2:
                idf[word] = math.log1p(len(texts) / doc_freq)
                candidates.append(
                    (
                        -round(
                            community_freq / len(community_texts) * math.log(lift), 9
                        ),
                        word,
                        community_freq / len(community_texts),
                    )
                )
        for theme_rank, (_, word, share) in enumerate(sorted(candidates)[:5], 1):
            shares[community[0]][word] = share
            expected.append(
                (
                    1,
                    community[0],
                    theme_rank,
                    word,
                    pytest.approx(share),
                    pytest.approx(idf[word]),
                )
            )
    assert collect_sorted_rows(community_dfs[1]) == expected
    assert all(
        set(shares[community[0]]) <= set(topic)
        for community, topic in zip(communities, topics)
    )

    def rank_communities(tokens):
        entity_hits = sorted(
            (-len(tokens & set(community)), community[0], "entities")
            for community in communities
            if tokens & set(community)
        )
        scores = {
            name: sum(
                word_shares[word] * idf[word] for word in tokens & set(word_shares)
            )
            for name, word_shares in shares.items()
        }
        remaining = set(scores) - {name for _, name, _ in entity_hits}
        theme_hits = sorted(
            (-round(scores[name], 11), name, "themes")
            for name in remaining
            if scores[name]
        )
        return (
            entity_hits + theme_hits
            or sorted(
                (-len(community), community[0], "size") for community in communities
            )
        )[:3]

    question_tokens = [
        {"about", *rng.sample(entities, i % 5), *rng.sample(words, i % 4)}
        for i in range(80)
    ]
    questions = create_input_df(
        spark,
        "faq_questions",
        [
            make_question(i, " ".join(tokens))
            for i, tokens in enumerate(question_tokens)
        ],
    )
    hits_df = overviews.retrieve_communities(questions, *community_dfs, 3)
    hits = collect_sorted_rows(hits_df, "question_id", "hit_rank", "community", "basis")
    assert hits == [
        (i, rank, *hit[1:])
        for i, tokens in enumerate(question_tokens)
        for rank, hit in enumerate(rank_communities(tokens), 1)
    ]
    assert {basis for *_, basis in hits} == {"entities", "themes", "size"}


def test_answers_cite_summaries_and_llm_errors_are_isolated_per_row(spark):
    communities = [["ada king", "billing", "ledger"], ["depot", "fleet"]]
    answers = [
        "Billing sends invoices.",
        "Ada King keeps invoices in the Ledger.",
        "Billing mails invoices.",
    ]
    answers += [
        "The Depot loads parcels on the Fleet.",
        "Fleet carries parcels.",
        "We are closed on the first of May.",
    ]
    community_dfs = build_community_summaries(spark, communities, answers, k=1)
    billing_summary = "A community of 3 entities in 3 entries, led by ada king, billing. Themes: invoices. Key entry: "
    shipping_summary = "A community of 2 entities in 2 entries, led by depot, fleet. Themes: parcels. Key entry: "
    billing_summary = billing_summary + answers[1]
    shipping_summary = shipping_summary + answers[3]
    assert collect_sorted_rows(community_dfs[2]) == [
        (1, "ada king", 3, 0.6, 3, ["invoices"], 1, 0, billing_summary),
        (1, "depot", 2, 0.4, 2, ["parcels"], 3, 0, shipping_summary),
    ]

    texts = [
        "Invoices of the DEPOT?",
        "Parcels?",
        "What are the main topics?",
        "?!",
        None,
    ]
    rows = [make_question(i, text) for i, text in enumerate(texts)] + [
        make_question(5, "Depot?", org_id=2)
    ]
    questions = create_input_df(spark, "faq_questions", rows)
    hits = materialized(overviews.retrieve_communities(questions, *community_dfs, 2))
    answers_df = overviews.answer_from_summaries(
        questions, hits, community_dfs[2]
    ).drop("prompt", "error")
    assert collect_sorted_rows(answers_df) == [
        (
            0,
            True,
            "entities",
            ["depot", "ada king"],
            [3, 1],
            1.0,
            f"{shipping_summary}\n{billing_summary}",
        ),
        (1, True, "themes", ["depot"], [3], 0.4, shipping_summary),
        (
            2,
            True,
            "size",
            ["ada king", "depot"],
            [1, 3],
            1.0,
            f"{billing_summary}\n{shipping_summary}",
        ),
        *[(i, False, None, [], [], None, None) for i in (3, 4, 5)],
    ]

    def echo_model(prompt):
        if "main topics" in prompt:
            raise TimeoutError("too slow")
        return prompt

    llm_answers_df = overviews.answer_from_summaries(
        questions, hits, community_dfs[2], make_llm_answer_writer(echo_model)
    )
    _, parcels_row, timeout_row, *unanswered_rows = collect_sorted_rows(
        llm_answers_df, "question_id", "answer", "error"
    )
    assert parcels_row[1].endswith(
        f"\n[1] {shipping_summary} (page 3)\nQuestion: Parcels?"
    )
    assert (
        timeout_row[1] is None
        and "too slow" in timeout_row[2]
        and unanswered_rows == [(i, None, None) for i in (3, 4, 5)]
    )


def test_theme_extraction_does_not_broadcast_words(spark):
    members = materialized(
        spark.createDataFrame([(1, "ada", 1, "ada")], MEMBER_SCHEMA).coalesce(1)
    )
    rows = [
        (1, page_id, 0, "What now?", answer)
        for page_id, answer in enumerate(["ada tea", "milk", "milk"])
    ]
    chunks = materialized(spark.createDataFrame(rows, CHUNK_SCHEMA).coalesce(1))
    themes = overviews.extract_community_themes(
        chunks,
        materialized(overviews.map_communities_to_chunks(chunks, members)),
        members,
    )
    assert not [plan for plan in get_broadcast_plans(themes) if "word" in plan]
    assert collect_sorted_rows(themes, "word") == [("tea",)]
