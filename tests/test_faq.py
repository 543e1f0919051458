import datetime as dt
import random
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from quaymill.functions.html import html_to_text
from quaymill.functions.vectors import make_model_embedder
from quaymill.operators.faq import answering, chunking, retrieval
from quaymill.operators.faq.neighbours import (
    find_approximate_neighbours,
    filter_valid_vectors,
)
from quaymill.plans.faq import jobs, sql
from tests.rows import make_faq_html, page, make_question
from tests.support import (
    assert_same_rows,
    create_input_df,
    run_sql,
    stopping_before_commit_of,
    collect_sorted_rows,
    write_inputs,
)


def test_html_to_text_strips_markup_in_order(spark):
    cases = {
        "<script>'</p><!--'</script>a<!-- <style> -->b": "ab",
        "<P class=x>a</P>\r\n\t <pre>b  c</pre><br/>d": "a\nb c\nd",
        "1 < 2 &amp;lt; &lt;b&gt; &copy;&nbsp;": "1 < 2 &lt; <b> &copy;",
        "<script>open<!-- too": "open<!-- too",
    }
    pages_df = spark.createDataFrame([(html,) for html in cases], "html string")
    assert dict(pages_df.select("html", html_to_text("html")).collect()) == cases


def test_cleaning_preserves_long_text_with_less_than_signs(spark):
    text = " ".join(["x<y"] * 200_000)
    assert (
        chunking.clean_documents(
            create_input_df(spark, "faq_pages", [page(1, f"<b>{text}")])
        )
        .first()
        .text
        == text
    )


def test_incomplete_qa_pairs_leave_gaps_in_pair_numbers(spark):
    html = "intro\nA: stray\nQ: alone\nq: why\nnot\na: because\nA: so\nQ:\nA: unasked"
    chunks_df = chunking.chunk_qa_pairs(
        chunking.clean_documents(create_input_df(spark, "faq_pages", [page(1, html)]))
    )
    assert collect_sorted_rows(chunks_df, "pair_no", "question", "answer") == [
        (1, "why not", "because A: so")
    ]


@pytest.fixture(scope="module")
def index(spark, tables, tmp_path_factory):
    return jobs.build_index(spark, tables, str(tmp_path_factory.mktemp("index")))


@pytest.mark.parametrize("by_product", [False, True])
def test_cosine_topk_matches_sql_when_large_org_is_clustered(
    spark, tables, index, by_product
):
    hits_df = retrieval.cosine_topk(
        jobs.read_questions(spark, tables), index, by_product=by_product, tile_side=7
    )
    assert_same_rows(
        hits_df,
        run_sql(sql.PRODUCT_COSINE_HITS if by_product else sql.COSINE_HITS, tables),
    )


@pytest.mark.parametrize(
    "search, statement",
    [
        (
            partial(retrieval.cosine_topk, by_product=True, tile_side=7),
            sql.PRODUCT_COSINE_HITS,
        ),
        (retrieval.keyword_search, sql.KEYWORD_HITS),
    ],
    ids=["cosine", "keyword"],
)
def test_search_matches_sql_with_duplicate_chunks_and_questions(
    spark, tmp_path, search, statement
):
    rng = random.Random(12)

    def random_sentence():
        return " ".join(rng.choices("abcdef", k=rng.randrange(1, 4)))

    def random_scope():
        return {
            "org_id": 1 + (rng.random() < 0.05),
            "product": rng.choice([None, None, None, "", "lamp"]),
        }

    pages = [
        page(
            n,
            make_faq_html((random_sentence(), random_sentence()), ("a b", "pasted")),
            **random_scope(),
        )
        for n in range(80)
    ]
    questions = [
        make_question(n, random_sentence(), **random_scope()) for n in range(200)
    ]
    work_dir = write_inputs(tmp_path, faq_pages=pages, faq_questions=questions)
    index_df = jobs.build_index(spark, work_dir, work_dir)
    hits_df = search(jobs.read_questions(spark, work_dir), index_df)
    assert_same_rows(hits_df, run_sql(statement, work_dir))


def test_refresh_embeds_only_newer_revisions_and_ignores_stale_ones(spark, tmp_path):
    def make_constant_embedder(run_id):
        return lambda text: F.array(F.lit(run_id).cast("float"))

    one_pair = make_faq_html(("a", "b"))
    two_pairs = make_faq_html(("a", "b"), ("c", "d"))
    initial_pages = [
        page(1, one_pair, revised=5),
        page(2, two_pairs),
        page(3, one_pair),
        page(4, None, revised=5),
        page(5, "prose"),
    ]
    stale_pages = [page(1, two_pairs), page(4, one_pair)]
    updates = [
        *stale_pages,
        page(2, make_faq_html(("a", "B")), revised=9),
        page(3, None, revised=9),
        page(6, one_pair),
    ]
    before_df = jobs.FaqIndex(spark, str(tmp_path), make_constant_embedder(1)).build(
        create_input_df(spark, "faq_pages", initial_pages)
    )
    with stopping_before_commit_of("chunks"):
        jobs.FaqIndex(spark, str(tmp_path), make_constant_embedder(9)).refresh(
            create_input_df(spark, "faq_pages", updates)
        )
    for run_id in (2, 3):
        faq_index = jobs.FaqIndex(spark, str(tmp_path), make_constant_embedder(run_id))
        assert collect_sorted_rows(
            chunking.diff_index(
                before_df,
                faq_index.refresh(create_input_df(spark, "faq_pages", updates)),
            )
        ) == [
            (1, 0, "unchanged", 1, 1),
            (2, 0, "changed", 1, 2),
            (2, 1, "removed", 1, None),
            (3, 0, "removed", 1, None),
            (6, 0, "added", None, 2),
        ]
    assert collect_sorted_rows(faq_index.pages_without_chunks.read(), "page_id") == [
        (5,)
    ]


def test_refresh_writes_only_changed_pages_and_is_noop_without_changes(spark, tmp_path):
    def get_file_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.rglob("*")
            if path.is_file()
        }

    pages = [page(page_id, make_faq_html(("a", "b"))) for page_id in range(50)]
    faq_index = jobs.FaqIndex(spark, str(tmp_path))
    faq_index.build(create_input_df(spark, "faq_pages", pages))
    initial_mtimes = get_file_mtimes()
    faq_index.refresh(create_input_df(spark, "faq_pages", pages))
    assert get_file_mtimes() == initial_mtimes
    for revised in (1, 2):
        chunks_df = faq_index.refresh(
            create_input_df(
                spark,
                "faq_pages",
                [*pages, page(7, make_faq_html(("c", revised)), revised=revised)],
            )
        )
    assert (
        initial_mtimes.items() <= get_file_mtimes().items()
        and faq_index.table.read().count() == 52
    )
    assert chunks_df.count() == 50 and collect_sorted_rows(
        chunks_df.where("page_id = 7"), "answer"
    ) == [("2",)]


def test_custom_models_answer_questions_and_declined_questions_skip_llm(
    spark, tmp_path
):
    call_log_path = tmp_path / "calls"

    def encode(texts):
        return [
            [("refund" in text) + ("money" in text), "post" in text, "weather" in text]
            for text in texts
        ]

    def fake_llm(prompt):
        with call_log_path.open("a") as log:
            log.write(prompt.splitlines()[-1] + "\n")
        if "post?" in prompt:
            raise TimeoutError
        return prompt.splitlines()[1]

    work_dir = write_inputs(
        tmp_path,
        faq_pages=[page(1, make_faq_html(("refund", "yes"), ("post", "daily")))],
        faq_questions=[
            make_question(1, "money?"),
            make_question(1, "money?"),
            make_question(2, "weather?"),
            make_question(3, "post?"),
        ],
    )
    embedder = make_model_embedder(encode)
    writer = answering.make_llm_answer_writer(fake_llm)
    jobs.build_index(spark, work_dir, work_dir, embedder)
    answers_df = jobs.answer_questions(
        spark, work_dir, work_dir, work_dir, writer, embedder
    )
    assert collect_sorted_rows(
        answers_df, "question_id", "answered", "answer", "page_id", "error"
    ) == [
        (1, True, "[1] Q: refund A: yes", 1, None),
        (2, False, None, None, None),
        (3, False, None, None, "TimeoutError"),
    ]
    assert sorted(call_log_path.read_text().splitlines()) == [
        "Question: money?",
        "Question: post?",
    ]


def test_cross_encoder_reranks_hits(spark):
    chunks_df = chunking.build_index_rows(
        create_input_df(
            spark, "faq_pages", [page(1, make_faq_html(("tea", "x"), ("tea", "x y z")))]
        )
    )
    questions_df = create_input_df(spark, "faq_questions", [make_question(1, "tea")])
    length_scorer = retrieval.make_cross_encoder_scorer(
        lambda pairs: [len(chunk) for _, chunk in pairs]
    )
    hits_df = retrieval.rerank(
        retrieval.cosine_topk(questions_df, chunks_df),
        questions_df,
        chunks_df,
        length_scorer,
    )
    assert collect_sorted_rows(hits_df, "hit_rank", "first_rank", "score") == [
        (1, 2, 9.0),
        (2, 1, 5.0),
    ]


def test_reranker_learns_product_match_ignored_by_retrieval(spark, tmp_path):
    rng = random.Random(4)
    products = ["kettle", "lamp", "clock"]
    pages = [
        page(n, make_faq_html(("how to reset", "hold the key")), product=name)
        for n, name in enumerate(products)
    ]
    expected_page_ids = [rng.randrange(3) for _ in range(80)]
    questions = [
        make_question(
            i,
            "reset?",
            asked=i,
            product=products[page_id],
            tester_page_id=page_id if i < 50 else None,
        )
        for i, page_id in enumerate(expected_page_ids)
    ]
    work_dir = write_inputs(
        tmp_path,
        faq_pages=pages,
        faq_questions=[*questions, make_question(99, None, asked=70)],
    )
    jobs.build_index(spark, work_dir, work_dir)
    reranked_df = jobs.learn_reranker(
        spark, work_dir, work_dir, work_dir, dt.date(2025, 2, 20)
    )
    assert reranked_df.where(F.col("relevance").between(0, 1)).count() == 3 * 30
    assert (
        collect_sorted_rows(reranked_df.where("hit_rank = 1"), "question_id", "page_id")
        == list(enumerate(expected_page_ids))[50:]
    )


def find_neighbours(spark, matrix, **options):
    invalid_vectors = [
        None,
        [1.0],
        [0.0] * 16,
        [None] + [1.0] * 15,
        [np.nan] * 16,
        [np.inf] * 16,
    ]
    rows = [
        {"vec_id": vec_id, "embedding": vector}
        for vec_id, vector in enumerate([*matrix.tolist(), *invalid_vectors])
    ]
    neighbours_df = find_approximate_neighbours(
        filter_valid_vectors(create_input_df(spark, "embeddings", rows), 16), **options
    )
    unit_vectors = matrix.astype(float) / np.linalg.norm(
        matrix.astype(float), axis=1, keepdims=True
    )
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -np.inf)
    return neighbours_df.orderBy("vec_id", "hit_rank").toPandas(), cosines


@pytest.mark.parametrize(
    "options",
    [{"cell_rows": 40}, {"cell_rows": 2, "layouts": 1}],
    ids=["cells", "lonely"],
)
def test_ann_returns_five_close_neighbours_per_vector(spark, options):
    matrix = np.random.default_rng(0).standard_normal((900, 16)).astype(np.float32)
    matrix[:300] = matrix[0]
    hits_pdf, cosines = find_neighbours(spark, matrix, **options)
    assert hits_pdf.hit_rank.tolist() == [1, 2, 3, 4, 5] * 900
    assert not hits_pdf.duplicated(["vec_id", "neighbour_id"]).any()
    assert np.allclose(hits_pdf.score, cosines[hits_pdf.vec_id, hits_pdf.neighbour_id])
    assert hits_pdf.score.sum() >= 0.85 * np.sort(cosines)[:, -5:].sum()


def test_ann_returns_exact_neighbours_for_dense_cell(spark):
    rng = np.random.default_rng(2)
    matrix = (rng.standard_normal(16) + 0.01 * rng.standard_normal((4500, 16))).astype(
        np.float32
    )
    matrix[:20], matrix[20:120] = matrix[0], matrix[120:220]
    hits_pdf, cosines = find_neighbours(spark, matrix)
    assert np.allclose(
        hits_pdf.score, -np.sort(-cosines)[:, :5].ravel(), rtol=0, atol=2e-9
    )
    assert hits_pdf[hits_pdf.hit_rank == 1].neighbour_id.tolist()[20:120] == list(
        range(120, 220)
    )
    assert hits_pdf[hits_pdf.vec_id.isin([0, 19])].neighbour_id.tolist() == [
        1,
        2,
        3,
        4,
        5,
        0,
        1,
        2,
        3,
        4,
    ]


def test_ann_is_exact_for_small_input(spark):
    hits_pdf, cosines = find_neighbours(
        spark, np.random.default_rng(1).standard_normal((4, 16)).astype(np.float32)
    )
    assert (
        hits_pdf.neighbour_id.tolist() == np.argsort(-cosines)[:, :3].ravel().tolist()
    )
