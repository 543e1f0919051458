"""Keyword search for long questions in large organisations. All pages and questions are made up."""

import random
from unittest import mock

import pytest

from quaymill.operators.faq import term_search, term_tiles
from quaymill.plans.faq import queries, sql
from tests.rows import make_faq_html, page, make_question, make_words
from tests.support import assert_same_rows, run_sql, collect_sorted_rows, write_inputs


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    draw = random.Random(3)
    answers = [
        " ".join(f"w{draw.randrange(50)}" for _ in range(draw.randrange(2, 9)))
        for _ in range(40)
    ]
    pages = [
        page(at, make_faq_html((f"w{at % 2}", answer)))
        for at, answer in enumerate([*answers, *[make_words(5, 14)] * 14])
    ]
    asked = [
        make_question(1, "w3 w4"),
        *[make_question(at, make_words(at, at + 30)) for at in range(2, 9)],
    ]
    return write_inputs(
        tmp_path_factory.mktemp("faq"),
        faq_pages=pages,
        faq_questions=asked,
        glossary=[],
    )


@pytest.fixture
def pruning():
    """Treats every organisation as large, and records the prefixes that are joined to postings."""
    with (
        mock.patch.object(term_search, "FEW_ITEMS", 0),
        mock.patch.multiple(term_tiles, TILE_QUERIES=6, TILE_ITEMS=30),
        mock.patch.object(
            term_search, "_candidates", wraps=term_search._candidates
        ) as finding,
    ):
        yield finding


def get_pruned_question_ids(pruning) -> list[tuple]:
    return collect_sorted_rows(
        pruning.call_args.args[0].select("question_id").distinct()
    )


def test_long_questions_get_exact_hits_without_a_row_per_prefix(spark, folder, pruning):
    assert_same_rows(
        queries.faq_keyword_search(spark, folder), run_sql(sql.KEYWORD_HITS, folder)
    )
    assert get_pruned_question_ids(pruning) == [(1,)]


def test_long_questions_are_answered_with_all_refinements(spark, folder, pruning):
    with mock.patch.object(
        term_search, "best_in_tiles", wraps=term_tiles.best_in_tiles
    ) as tiling:
        assert_same_rows(
            queries.faq_advanced_answers(spark, folder),
            run_sql(sql.REFINED_ANSWERS, folder),
        )
    assert tiling.call_count == 1


def test_short_questions_of_common_words_join_no_postings_in_a_very_large_organisation(
    spark, folder, pruning
):
    with mock.patch.multiple(term_search, MANY_ITEMS=10, COSTLY_POSTINGS=1):
        assert_same_rows(
            queries.faq_keyword_search(spark, folder), run_sql(sql.KEYWORD_HITS, folder)
        )
    assert get_pruned_question_ids(pruning) == []
