"""FAQ search against plain Python, and how its work grows. All pages and questions are made up."""

import hashlib
import math
import random
from collections import Counter
from itertools import combinations
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from quaymill.operators.faq import champions, retrieval, term_search, vector_search
from quaymill.operators.faq.tiles import TileJoin
from quaymill.operators.faq.vector_search import VectorSearch
from quaymill.plans.faq import jobs, queries, sql
from quaymill.sources.workspace import materialized
from tests.rows import make_faq_html, page, make_question, make_words
from tests.support import (
    assert_same_rows,
    get_broadcast_plans,
    data_dir,
    get_physical_plan,
    recording_broadcasts,
    recording_salted_joins,
    run_sql,
    collect_sorted_rows,
    write_inputs,
)


def cosine(asked, chunk, chunks):
    first, second = (
        Counter(hashlib.md5(word.encode()).digest()[0] for word in own)
        for own in (asked, chunk)
    )
    return sum(first[at] * second[at] for at in first) / (
        math.hypot(*first.values()) * math.hypot(*second.values())
    )


def bm25(asked, chunk, chunks):
    damping = 1.2 * (0.25 + 0.75 * len(chunk) * len(chunks) / sum(map(len, chunks)))
    score = 0
    for word in set(asked) & set(chunk):
        holders = sum(word in other for other in chunks)
        count = chunk.count(word)
        score += (
            math.log(1 + (len(chunks) - holders + 0.5) / (holders + 0.5))
            * 2.2
            * count
            / (count + damping)
        )
    return score


@pytest.mark.parametrize(
    "search, options, formula",
    [
        (retrieval.cosine_topk, {"tile_side": 16}, cosine),
        (retrieval.keyword_search, {}, bm25),
    ],
    ids=["cosine", "keyword"],
)
def test_hits_equal_brute_force_ties_included(
    spark, tmp_path, search, options, formula
):
    draw = random.Random(5)

    def some_words(most):
        return draw.choices(
            [f"w{n}" for n in range(60)],
            [1 / n for n in range(1, 61)],
            k=draw.randrange(2, most),
        )

    chunks = [some_words(7) for _ in range(130)] + [["w1", "w9"]] * 20
    asked = [some_words(6) for _ in range(80)]
    expected = []
    for number, own in enumerate(asked):
        scores = [formula(own, chunk, chunks) for chunk in chunks]
        best = sorted(
            (-round(score, 9), at) for at, score in enumerate(scores) if score > 0
        )[:5]
        expected += [
            (number, rank, at, 0, pytest.approx(scores[at]))
            for rank, (_, at) in enumerate(best, 1)
        ]
    pages = [
        page(number, make_faq_html((chunk[0], " ".join(chunk[1:]))))
        for number, chunk in enumerate(chunks)
    ]
    questions = [
        make_question(number, " ".join(own)) for number, own in enumerate(asked)
    ]
    folder = write_inputs(tmp_path, faq_pages=pages, faq_questions=questions)
    index = jobs.build_index(spark, folder, folder)
    assert (
        collect_sorted_rows(
            search(jobs.read_questions(spark, folder), index, **options)
        )
        == expected
    )


def test_keyword_search_joins_a_few_rows_per_question_and_needs_no_python(spark):
    size = 20_000
    rows = spark.range(size).selectExpr(
        "id", "1L AS org_id", "'any' AS product", "'how do I use w' || id AS text"
    )
    chunks = rows.selectExpr(
        "*", "id AS page_id", "0 AS pair_no", "text AS question", "'like so' AS answer"
    )
    storing = mock.Mock(wraps=materialized)
    with (
        recording_salted_joins(term_search) as joins,
        mock.patch.object(term_search, "materialized", storing),
        mock.patch.object(retrieval, "materialized", storing),
    ):
        hits = retrieval.keyword_search(
            rows.withColumn("question_id", F.col("id")), chunks
        )
    assert hits.selectExpr(
        "count(*)", "count_if(hit_rank = 1 AND page_id = question_id)"
    ).first() == (5 * size, size)
    # Each question meets its own chunk, and the list of each of the four common words is read once for all.
    assert joins[0].count() == size + 4 * size
    plans = [
        get_physical_plan(step)
        for step in (hits, *[call.args[0] for call in storing.call_args_list])
    ]
    assert not any("Python" in plan or "Arrow" in plan for plan in plans)


def test_keyword_search_scores_a_shrinking_share_of_the_pairs_in_natural_text(spark):
    def scored_rows(size):
        def texts(length):
            ranks = np.exp(
                np.random.default_rng(length).uniform(0, np.log(20_000), (size, length))
            ).astype(int)
            rows = [
                (at, " ".join(f"w{rank}" for rank in own))
                for at, own in enumerate(ranks)
            ]
            return spark.createDataFrame(rows, "id long, text string").selectExpr(
                "*", "1L AS org_id", "'' AS product"
            )

        chunks = texts(30).selectExpr(
            "*", "id AS page_id", "0 AS pair_no", "text AS question", "'' AS answer"
        )
        with mock.patch.object(
            term_search, "_candidates", wraps=term_search._candidates
        ) as finding:
            retrieval.keyword_search(
                texts(6).withColumn("question_id", F.col("id")), chunks
            )
        return term_search._candidates(*finding.call_args.args).count()

    fewer, more = scored_rows(2000), scored_rows(4000)
    assert more < 3.5 * fewer and more < 0.03 * 4000**2, (fewer, more)


def test_vector_search_skips_the_clusters_that_are_out_of_reach(spark):
    draw = np.random.default_rng(0)
    matrix = (
        draw.standard_normal((12, 32))[np.arange(3300) % 12]
        + 0.05 * draw.standard_normal((3300, 32))
    ).tolist()
    rows = spark.createDataFrame(
        enumerate(matrix), "id long, embedding array<double>"
    ).withColumn("scope", F.lit(1))
    asked = rows.where("id >= 3000").withColumnRenamed("id", "asker")
    items = rows.where("id < 3000")
    with mock.patch.object(
        VectorSearch, "_hits", autospec=True, side_effect=VectorSearch._hits
    ) as searching:
        hits = VectorSearch("asker", ["id"], 5, tile_side=50).search(asked, items)
    assert (
        sum(call.args[1].count() for call in searching.call_args_list)
        < 300 * (3000 / 50) / 4
    )
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    nearest = np.argsort(-unit[3000:] @ unit[:3000].T)[:, :5]
    assert [row[2] for row in collect_sorted_rows(hits)] == nearest.ravel().tolist()


@pytest.mark.parametrize("n_items", [10, 250], ids=["one tile", "clusters"])
def test_many_questions_on_few_chunks_never_meet_in_one_group(spark, n_items):
    matrix = np.abs(np.random.default_rng(1).standard_normal((n_items + 1500, 8)))
    rows = spark.createDataFrame(
        enumerate(matrix.tolist()), "id long, embedding array<double>"
    ).coalesce(2)
    asked = rows.where(f"id >= {n_items}").withColumnRenamed("id", "asker")
    items = rows.where(f"id < {n_items}")
    with mock.patch.object(
        TileJoin, "within_tiles", autospec=True, side_effect=TileJoin.within_tiles
    ) as tiling:
        search = VectorSearch("asker", ["id"], 2, tile_side=100)
        hits = search.search(
            *[side.withColumn("scope", F.lit(1)) for side in (asked, items)]
        )
    for call in tiling.call_args_list:
        assert call.args[1].groupBy("tile").count().where("count > 100").isEmpty()
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    assert [row[2] for row in collect_sorted_rows(hits)] == np.argsort(
        -unit[n_items:] @ unit[:n_items].T
    )[:, :2].ravel().tolist()


def test_a_dotted_capital_i_is_answered_with_refinements_too(spark, tmp_path):
    pages = [page(1, make_faq_html(("İstanbul İade", "evet")))]
    asked = [make_question(1, "İstanbul İade")]
    folder = write_inputs(tmp_path, faq_pages=pages, faq_questions=asked, glossary=[])
    answer = queries.faq_advanced_answers(spark, folder)
    assert collect_sorted_rows(answer, "answered", "best_score", "answer") == [
        (True, pytest.approx(math.sqrt(2 / 3)), "evet")
    ]


def test_prose_pages_are_found_by_their_windows(spark, tmp_path):
    pages = [
        page(1, "tea " + make_faq_html(("tea", "milk"))),
        page(2, "İzmir " * 160 + "tea " * 41),
        page(3, "<p>...</p>"),
    ]
    asked = [
        make_question(1, "Tea?"),
        make_question(1, "Tea?"),
        make_question(2, "İzmir"),
        make_question(3, None),
        make_question(4, "tea", 2),
    ]
    hits = queries.faq_passage_search(
        spark, write_inputs(tmp_path, faq_pages=pages, faq_questions=asked)
    )
    assert collect_sorted_rows(hits.drop("passage")) == [
        (1, 1, 2, "window", 1, pytest.approx(1)),
        (1, 2, 1, "pair", 0, pytest.approx(math.sqrt(1 / 2))),
        (1, 3, 2, "window", 0, pytest.approx(40 / math.hypot(160, 40))),
        (2, 1, 2, "window", 0, pytest.approx(160 / math.hypot(160, 40))),
    ]
    assert collect_sorted_rows(
        hits.where("question_id = 1 AND hit_rank < 3"), "passage"
    ) == [("milk",), (" ".join(["tea"] * 41),)]


def test_the_200th_token_ends_a_window_and_the_201st_needs_another(spark, tmp_path):
    pages = [
        page(length, make_words(0, length)) for length in (0, 1, 200, 201, 360, 361)
    ]
    windows = queries.faq_window_chunks(spark, write_inputs(tmp_path, faq_pages=pages))
    spans = {
        1: [(0, 1)],
        200: [(0, 200)],
        201: [(0, 200), (160, 201)],
        360: [(0, 200), (160, 360)],
    }
    spans[361] = [*spans[360], (320, 361)]
    assert collect_sorted_rows(windows) == [
        (page_id, number, end - start, make_words(start, end))
        for page_id, own in spans.items()
        for number, (start, end) in enumerate(own)
    ]


def test_champion_lists_find_nearly_the_best_chunks_with_their_true_cosines(spark):
    folder = data_dir("sf0.1")
    found = queries.faq_index_search_approx(spark, folder).toArrow()
    exact = run_sql(
        f"FROM ({sql.COSINE_HITS}) JOIN ({sql.QUESTIONS}) USING (question_id)", folder
    ).to_pandas()
    both = exact.merge(
        found.to_pandas(), "left", ["question_id", "hit_rank"], suffixes=("", "_found")
    )
    for rows in (both, both[both.org_id == both.org_id.mode()[0]]):
        answered = rows[(rows.hit_rank == 1) & (rows.score >= 0.4)]
        assert rows.score_found.sum() >= 0.97 * rows.score.sum()
        assert np.isclose(answered.score, answered.score_found).mean() >= 0.97
    same = exact.merge(found.to_pandas(), on=["question_id", "page_id", "pair_no"])
    assert np.allclose(same.score_x, same.score_y, rtol=1e-12)


def test_champion_lists_are_exact_for_a_tiny_index(spark, tmp_path):
    pages = [page(1, make_faq_html(("tea or milk", "tea"), ("milk", "no"), ("?", "!")))]
    asked = [
        make_question(1, "TEA, milk"),
        make_question(2, "coffee"),
        make_question(3, None),
    ]
    folder = write_inputs(tmp_path, faq_pages=pages, faq_questions=asked)
    assert_same_rows(
        queries.faq_index_search_approx(spark, folder), run_sql(sql.COSINE_HITS, folder)
    )


def test_chunks_that_champion_lists_leave_out_are_found_even_after_a_refresh(
    spark, tmp_path
):
    short = [
        (f"w{word}", f"w{word} x{other}") for word in range(3) for other in range(12)
    ]
    heavier = [
        (make_words(0, 3), f"{make_words(0, 3)} y{other}") for other in range(12)
    ]
    pasted = [("tea", "tea")] * 12 + [("tea", "milk")]
    pairs = [
        *short,
        *heavier,
        *pasted,
        *[("w0 w1 w2 " * 3, "z")] * 12,
        *[("z " * 5, make_words(0, 3))] * 12,
    ]
    pages = [page(number, make_faq_html(pair)) for number, pair in enumerate(pairs)]
    # Every list of the long chunk is filled by chunks that lack one or two of its words.
    lacking = [
        [f"w{word}" for word in range(12) if word not in gone]
        for gone in combinations(range(13), 2)
    ]
    pages += [
        page(100 + number, make_faq_html((own[0], " ".join(own[1:]))), 2)
        for number, own in enumerate(lacking)
    ]
    pages.append(page(500, make_faq_html(("w0", make_words(1, 12))), 2))
    asked = [
        make_question(1, make_words(0, 12), 2),
        make_question(2, "tea"),
        make_question(3, "milk"),
        make_question(4, "w0 w1 z"),
    ]
    folder = write_inputs(tmp_path, faq_pages=pages, faq_questions=asked)
    assert (
        jobs.build_approximate_index(spark, folder, folder)
        .where("page_id = 500")
        .isEmpty()
    )
    found = jobs.search_approximately(spark, folder, folder, folder)
    assert collect_sorted_rows(
        found.where("question_id = 1 AND hit_rank = 1"), "page_id"
    ) == [(500,)]
    assert_same_rows(found, run_sql(sql.COSINE_HITS, folder))

    write_inputs(tmp_path, faq_pages=[page(501, make_faq_html(("milk", "milk")))])
    jobs.refresh_index(spark, folder, folder)
    assert_same_rows(
        jobs.search_approximately(spark, folder, folder, folder),
        run_sql(sql.COSINE_HITS, folder),
    )


def test_keyword_search_skips_long_lists_once_a_few_chunks_prove_them_hopeless(spark):
    def texts(rows):
        rows = spark.createDataFrame(enumerate(rows), "id long, text string")
        return rows.selectExpr("*", "1L AS org_id", "'' AS product")

    halves = [f"{word} w{number}" for word in ("tea", "milk") for number in range(600)]
    chunks = texts(
        [
            *[f"tea milk x{number}" for number in range(5)],
            *[f"{half} a b" for half in halves],
        ]
    )
    chunks = chunks.selectExpr(
        "*", "id AS page_id", "0 AS pair_no", "text AS question", "'' AS answer"
    )
    with mock.patch.object(
        term_search, "_candidates", wraps=term_search._candidates
    ) as finding:
        hits = retrieval.keyword_search(
            texts(["tea milk"]).withColumn("question_id", F.col("id")), chunks
        )
    assert collect_sorted_rows(hits, "hit_rank", "page_id") == [
        (number + 1, number) for number in range(5)
    ]
    assert term_search._candidates(*finding.call_args.args).count() < 20


def test_the_vectors_of_a_large_scopes_queries_are_not_broadcast(spark):
    rows = materialized(
        spark.range(12).selectExpr(
            "id", "1 AS scope", "array(1d, double(id)) AS embedding"
        )
    )
    with recording_broadcasts(vector_search) as plans:
        hits = VectorSearch("asker", ["id"], 1, tile_side=8).search(
            rows.withColumnRenamed("id", "asker"), rows
        )
    assert not [
        plan
        for plan in plans + get_broadcast_plans(hits)
        if "asker#" in plan and "embedding#" in plan
    ]
    assert collect_sorted_rows(hits, "asker", "id") == [
        (number, number) for number in range(12)
    ]


def test_small_scopes_are_summed_plainly_with_the_hits_that_pruning_gives(
    spark, tables
):
    with mock.patch.object(term_search, "_candidates") as pruning:
        plain = queries.faq_keyword_search(spark, tables)
    assert not pruning.called
    with mock.patch.multiple(term_search, FEW_ITEMS=10, COSTLY_POSTINGS=2):
        assert_same_rows(queries.faq_keyword_search(spark, tables), plain)


def test_pruned_keyword_hits_equal_brute_force_ties_included(spark, tmp_path):
    with mock.patch.multiple(term_search, FEW_ITEMS=0, COSTLY_POSTINGS=20):
        test_hits_equal_brute_force_ties_included(
            spark, tmp_path, retrieval.keyword_search, {}, bm25
        )


def test_only_organisations_with_many_chunks_keep_champion_lists(spark, tmp_path):
    sizes = {1: 300, 2: 20}
    pairs = {
        org: [(f"w{at % 17}", f"w{at % 5} x{at}") for at in range(size)]
        for org, size in sizes.items()
    }
    asked = [
        make_question(10 * org + at, text, org)
        for org in sizes
        for at, text in enumerate(["w1 w3", "x7", "w2 x19"])
    ]
    pages = [page(org, make_faq_html(*own), org) for org, own in pairs.items()]
    folder = write_inputs(tmp_path, faq_pages=pages, faq_questions=asked)
    assert collect_sorted_rows(
        jobs.build_approximate_index(spark, folder, folder).select("org_id").distinct()
    ) == [(1,)]
    assert_same_rows(
        jobs.search_approximately(spark, folder, folder, folder),
        run_sql(sql.COSINE_HITS, folder),
    )


def test_chunks_that_are_left_out_are_found_when_every_organisation_has_lists(
    spark, tmp_path
):
    with mock.patch.object(champions, "FEW_CHUNKS", 0):
        test_chunks_that_champion_lists_leave_out_are_found_even_after_a_refresh(
            spark, tmp_path
        )
