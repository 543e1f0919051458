import math
import random
from collections import Counter
from unittest import mock

import pytest

from quaymill.llm import lexical, queries, sql
from quaymill.llm.common import frames
from quaymill.llm.lexical import Bm25, rank_documents
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    sort_rows,
    random_words,
    run_sql,
    reference_tokenize,
)
from tests.support import (
    assert_same_rows,
    data_dir,
    get_physical_plan,
    collect_sorted_rows,
)


def brute_force(docs, items, k=10, k1=8, b=75):
    """Every item against every document."""
    counted = [
        (doc_id, Counter(reference_tokenize(text)))
        for doc_id, text in docs
        if reference_tokenize(text)
    ]
    n_documents = len(counted)
    n_terms = sum(counts.total() for _, counts in counted)
    holders = Counter(term for _, counts in counted for term in counts)
    terms_of = {}
    for item_id, text in set(items):
        terms_of.setdefault(item_id, []).extend(reference_tokenize(text))
    rows = []
    for item_id, terms in terms_of.items():
        scored = []
        for doc_id, counts in counted:
            m = 100 - b + b * counts.total() * n_documents // n_terms
            weights = [
                math.floor(
                    1000 * math.log((2 * n_documents + 2) / (2 * holders[term] + 1))
                )
                for term in terms
            ]
            gains = [
                10**9 * counts[term] // (1000 * counts[term] + k1 * m) for term in terms
            ]
            scored.append(
                (
                    -sum(weight * gain for weight, gain in zip(weights, gains)),
                    doc_id is None,
                    doc_id,
                )
            )
        best = sorted(entry for entry in scored if entry[0])[:k]
        rows += [
            (item_id, rank, doc_id, -score)
            for rank, (score, _, doc_id) in enumerate(best, 1)
        ]
    return sort_rows(rows)


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(5)
    docs = [
        (number, " ".join(random_words(draw, draw.randrange(1, 80), vocabulary=150)))
        for number in range(300)
    ]
    copies = [(number, docs[7][1]) for number in range(1000, 1030)]
    items = [
        (number, ", ".join(random_words(draw, draw.randrange(1, 12), vocabulary=170)))
        for number in range(25)
    ]
    odd_items = [
        (30, None),
        (31, "?!"),
        (32, "Row row ROW"),
        (32, "Row row ROW"),
        (33, "first"),
        (33, "second"),
    ]
    odd_items += [
        (None, "an id"),
        (34, "İSTANBUL οδος 森の家 ß"),
        (35, "z" * 100_000),
        (36, docs[7][1]),
        (37, "long17"),
    ]
    return docs + copies + EDGE_CASE_DOCUMENTS, items + odd_items


def test_the_ranking_equals_brute_force(spark, corpus):
    docs, items = corpus
    assert collect_sorted_rows(
        rank_documents(make_df(spark, docs), make_df(spark, items, "benchmark"))
    ) == brute_force(docs, items)


def test_small_blocks_and_batches_change_nothing(spark, corpus):
    docs, items = corpus
    with mock.patch.multiple(
        lexical, BATCH_BYTES=5000, SCORES_AT_ONCE=200, MERGED_TASKS=2
    ):
        with mock.patch.object(
            lexical, "_search_block", wraps=lexical._search_block
        ) as searching:
            ranked = rank_documents(
                make_df(spark, docs),
                make_df(spark, items, "benchmark"),
                3,
                Bm25(12, 40),
                400,
            )
    assert collect_sorted_rows(ranked) == brute_force(docs, items, 3, 12, 40)
    assert 2 < searching.call_count < 6


def test_only_whole_words_match_and_ties_go_to_the_smaller_id(spark):
    docs = [
        (None, "cat"),
        (3, "CAT"),
        (2, "(cat)"),
        (4, "concatenate cats"),
        (5, "catÉ"),
        (6, "ca"),
        (7, "t"),
    ]
    ranked = rank_documents(
        make_df(spark, docs).coalesce(1), make_df(spark, [(1, "Cat")], "benchmark")
    )
    assert collect_sorted_rows(ranked, "rank", "doc_id") == [(1, 2), (2, 3), (3, None)]


@pytest.mark.parametrize(
    "docs, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_nothing_to_match_gives_no_rows(spark, docs, items):
    assert not rank_documents(
        make_df(spark, docs), make_df(spark, items, "benchmark")
    ).collect()


def test_the_generated_corpus_matches_sql_and_is_never_shuffled(spark):
    folder = data_dir("sf0.01")
    with mock.patch.object(
        frames, "materialized", wraps=frames.materialized
    ) as storing:
        assert_same_rows(
            queries.ranked_documents(spark, folder),
            run_sql(sql.RANKED_DOCUMENTS, folder),
        )
    scans = [
        plan
        for call in storing.call_args_list
        if "MapInArrow" in (plan := get_physical_plan(call.args[0]))
    ]
    assert len(scans) == 2 and not any(
        "Exchange" in plan.partition("MapInArrow")[2] for plan in scans
    )
