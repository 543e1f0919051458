import random

import pytest

from quaymill.llm import queries
from quaymill.llm.common import frames
from quaymill.llm.common.frames import stored
from quaymill.llm.similarity import chosen_path
from quaymill.llm.similarity.chosen_path import ChosenPathSearch
from quaymill.llm.similarity.jaccard import drop_near_duplicates, jaccard_join
from quaymill.llm.similarity.sketches import compute_sketches
from quaymill.llm.similarity.twins import find_twins, collapse_equivalent_sets
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    sort_rows,
    random_words,
    reference_tokenize,
)
from tests.support import data_dir, recording_broadcasts, collect_sorted_rows


def brute_force(rows):
    """Yield each row's ID, class ID and link count, computed by comparing all pairs."""
    shingle_sets = []
    for _, text in rows:
        words = reference_tokenize(text) or [text]
        shingle_sets.append(
            {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
            if text
            else set()
        )
    neighbors = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if i != j
            and left & right
            and 5 * len(left & right) >= 4 * len(left | right)
        ]
        for i, left in enumerate(shingle_sets)
    ]
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {i}
        while frontier:
            visited |= frontier
            frontier = {j for node in frontier for j in neighbors[node]} - visited
        yield doc_id, min(
            (rows[j][0] for j in visited if rows[j][0] is not None), default=None
        ), len(neighbors[i])


def replace_random_words(rng, words, n_edits):
    positions = rng.sample(range(len(words)), n_edits)
    return " ".join(
        f"x{rng.randrange(10**6)}" if pos in positions else word
        for pos, word in enumerate(words)
    )


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}n{i}" for i in range(start, stop))


def test_clusters_chains_shared_passages_and_edge_cases_match_brute_force(spark):
    rng = random.Random(5)
    template = random_words(rng, 120)
    passage = random_words(rng, 70)
    cluster_texts = [
        replace_random_words(rng, template, rng.randrange(5)) for _ in range(150)
    ]
    chain_texts = [
        make_numbered_words("chain", start, start + 100) for start in range(0, 120, 8)
    ]
    shared_passage_texts = [
        " ".join(passage + random_words(rng, rng.choice([4, 35, 35, 35, 35])))
        for _ in range(120)
    ]
    short_texts = [
        "Two words",
        "two, WORDS!",
        "words two",
        "***",
        "***",
        "###",
        "",
        "a row without an id",
    ]
    rows = [
        *enumerate([*cluster_texts, *chain_texts, *shared_passage_texts, *short_texts]),
        *EDGE_CASE_DOCUMENTS,
    ]
    classes_df = jaccard_join(
        make_df(spark, rows),
        ChosenPathSearch(recall=0.999, small_bucket=16),
        block_sets=40,
    )
    assert collect_sorted_rows(
        classes_df, "doc_id", "class_id", "n_links"
    ) == sort_rows(brute_force(rows))


def test_links_pairs_at_threshold_but_not_below(spark):
    # The 54-word text has 50 shingles. The 44-word text shares 40 of them and the 43-word text shares 39.
    texts = [
        make_numbered_words(f"p{pair}", 0, length)
        for pair in range(600)
        for length in (54, 44 if pair < 500 else 43)
    ]
    linked_ids = [
        row.doc_id
        for row in jaccard_join(make_df(spark, enumerate(texts)))
        .filter("n_links = 1")
        .collect()
    ]
    assert len(linked_ids) >= 0.99 * 1000 and max(linked_ids) < 1000


def test_dense_cluster_yields_linear_number_of_candidate_links(spark):
    rng = random.Random(6)
    template = random_words(rng, 150)
    cluster_df = make_df(
        spark,
        [(doc_id, replace_random_words(rng, template, 1)) for doc_id in range(1000)],
    )
    links_df = ChosenPathSearch().candidate_links(
        stored(
            compute_sketches(cluster_df, 5, 0).selectExpr(
                "key.doc_id AS node", "signature"
            )
        )
    )
    assert 999 <= links_df.count() < 10 * 1000


def replace_words_at(words, token_id, *positions):
    return " ".join(
        f"stamp{token_id}" if pos in positions else word
        for pos, word in enumerate(words)
    )


def test_clusters_of_templated_pages_match_brute_force(spark):
    rng = random.Random(7)
    template, absent_template, unrelated_words = (
        random_words(rng, 104) for _ in range(3)
    )
    # Pages with one replaced word match each other. Pages with a long footer match only the template, if present.
    pages = [
        replace_words_at(template, i, rng.choice([0, 30, 32, 70])) for i in range(60)
    ]
    pages += [f"{replace_words_at(template, i % 4, 50)} page{i}" for i in range(20)]
    pages += [
        f"{' '.join(template)} {make_numbered_words(f'a{i}', 0, 16)}" for i in range(20)
    ]
    orphan_pages = [
        f"{' '.join(absent_template)} {make_numbered_words(f'b{i}', 0, 13)}"
        for i in range(50)
    ]
    pair = [" ".join(unrelated_words), replace_words_at(unrelated_words, 0, 9)]
    rows = [
        *enumerate(
            [
                *pages,
                " ".join(template),
                *pages[::7],
                *orphan_pages,
                orphan_pages[3],
                *pair,
            ]
        ),
        (None, pages[1]),
    ]
    classes_df = jaccard_join(
        make_df(spark, rows), ChosenPathSearch(recall=0.999), block_sets=4
    )
    assert collect_sorted_rows(
        classes_df, "doc_id", "class_id", "n_links"
    ) == sort_rows(brute_force(rows))


def test_collapses_pages_that_differ_only_by_a_unique_token(spark):
    template = make_numbered_words("t", 0, 104).split()
    rows = [
        (0, node, 2, replace_words_at(template, node, (30, 70)[node % 2]).encode())
        for node in range(2000)
    ]
    sets_df = spark.createDataFrame(
        rows, "component long, node long, copies long, text binary"
    )
    equivalent_sets_df = find_twins(sets_df, shingle_words=5)
    assert collect_sorted_rows(equivalent_sets_df) == [
        (node, node % 2, 1998, 95 / 105) for node in range(2000)
    ]
    assert collect_sorted_rows(
        collapse_equivalent_sets(sets_df, equivalent_sets_df), "node", "copies"
    ) == [(0, 2000), (1, 2000)]


def test_drop_near_duplicates_keeps_one_row_per_class_with_all_columns(spark):
    text = make_numbered_words("a", 0, 100)
    rows = [
        (7, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (5, "other"),
        (8, None),
        (9, None),
    ]
    expected = [(3, f"{text} more"), (5, "other"), (8, None), (9, None)]
    assert collect_sorted_rows(
        drop_near_duplicates(make_df(spark, rows))
    ) == collect_sorted_rows(make_df(spark, expected))


def test_generated_documents_match_brute_force(spark):
    input_dir = data_dir("sf0.001")
    rows = collect_sorted_rows(
        queries.read(spark, input_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(
        queries.near_duplicate_classes(spark, input_dir)
    ) == sort_rows(brute_force(rows))


@pytest.mark.parametrize(
    "settings", [{"threshold": 0.1}, {"recall": 1}, {"small_bucket": 1}]
)
def test_rejects_settings_that_would_not_terminate(settings):
    with pytest.raises(ValueError):
        ChosenPathSearch(**settings)


def test_drop_near_duplicates_does_not_broadcast_paths_or_signatures(spark):
    rows = [
        (1, make_numbered_words("a", 0, 100)),
        (2, make_numbered_words("a", 1, 101)),
        (3, make_numbered_words("b", 0, 100)),
    ]
    with recording_broadcasts(chosen_path, "stored") as plans:
        assert collect_sorted_rows(
            drop_near_duplicates(make_df(spark, rows)), "doc_id"
        ) == [(1,), (3,)]
    assert not [plan for plan in plans if "signature" in plan]


def test_jaccard_join_does_not_broadcast_paths_or_signatures(spark):
    rows = [
        (1, make_numbered_words("a", 0, 100)),
        (2, make_numbered_words("a", 1, 101)),
        (3, make_numbered_words("b", 0, 100)),
    ]
    with recording_broadcasts(chosen_path, "stored") as plans:
        classes_df = jaccard_join(make_df(spark, rows))
        assert collect_sorted_rows(classes_df, "doc_id", "class_id", "n_links") == [
            (1, 1, 1),
            (2, 1, 1),
            (3, 3, 0),
        ]
    assert not [plan for plan in plans if "signature" in plan]


def test_only_bounded_bitmap_is_broadcast(spark):
    rows = [
        (1, make_numbered_words("a", 0, 100)),
        (2, make_numbered_words("a", 1, 101)),
        (3, make_numbered_words("b", 0, 100)),
    ]
    with recording_broadcasts(frames) as plans:
        classes_df = jaccard_join(make_df(spark, rows))
    assert collect_sorted_rows(classes_df, "doc_id", "class_id", "n_links") == [
        (1, 1, 1),
        (2, 1, 1),
        (3, 3, 0),
    ]
    assert plans and all("bits#" in plan and "text#" not in plan for plan in plans)
