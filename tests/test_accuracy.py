"""Accuracy tests for model-based and approximate queries, using default settings on the larger generated tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quaymill.operators.clinic.intent_guard import IntentGuard
from quaymill.plans.clinic.jobs import train_intent_guard
from quaymill.plans.clinic.queries import GUARD_TEST_START_DATE
from quaymill.plans.content import queries as content
from quaymill.plans.content.sql import NEAR_DUPLICATES
from quaymill.plans.faq import queries as faq
from quaymill.plans.faq.sql import ENTITIES, HYBRID_HITS, QUESTIONS
from quaymill.plans.knowledge import queries as knowledge
from quaymill.sources.tables import Artifact, Table
from tests.support import assert_same_rows, data_dir, compute_ranking_metrics, run_sql


@pytest.fixture
def large():
    return data_dir("sf0.1")


def test_minhash_has_high_recall_and_no_false_positives(spark, large):
    exact_pdf = run_sql(NEAR_DUPLICATES, large).to_pandas()
    approx_pdf = content.post_near_duplicates_approx(spark, large).toPandas()
    assert len(approx_pdf) == len(approx_pdf.merge(exact_pdf)) >= 0.95 * len(exact_pdf)


def test_learned_verdicts_meet_auc_and_calibration_thresholds(spark, large):
    verdicts_pdf = run_sql(
        "SELECT post_id, human_verdict FROM blog_posts", large
    ).to_pandas()
    audited_pdf = (
        content.judge_learned_verdicts(spark, large)
        .where("audited")
        .toPandas()
        .merge(verdicts_pdf)
    )
    assert (
        compute_ranking_metrics(
            audited_pdf.accept_probability, audited_pdf.human_verdict
        )[0]
        > 0.7
    )
    assert audited_pdf.accept_probability.mean() == pytest.approx(
        audited_pdf.human_verdict.mean(), abs=0.05
    )


def test_learned_reranker_improves_top_1_accuracy(spark, large):
    reranked_df = faq.faq_learned_rerank(spark, large)
    from_clause = f"FROM ({HYBRID_HITS}) JOIN ({QUESTIONS}) USING (question_id) WHERE asked_at >= '{faq.RERANK_START_DATE}'"
    candidates = run_sql(
        f"SELECT question_id, page_id, pair_no, hit_rank AS first_rank, tester_page_id {from_clause}",
        large,
    )
    assert_same_rows(
        reranked_df.drop("relevance", "hit_rank"),
        candidates.drop_columns("tester_page_id"),
    )
    relevant_hits = (
        reranked_df.toPandas()
        .merge(candidates.to_pandas())
        .query("page_id == tester_page_id")
    )
    assert (relevant_hits.hit_rank == 1).sum() > (relevant_hits.first_rank == 1).sum()


def test_approximate_vector_search_has_high_recall_and_is_deterministic(spark, large):
    vectors = np.stack(
        run_sql("FROM embeddings ORDER BY vec_id", large)["embedding"].to_numpy()
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    approx_neighbours = faq.dense_vector_search_approx(spark, large).toArrow()
    assert (
        approx_neighbours["score"].to_numpy().sum()
        > 0.9 * np.sort(vectors @ vectors.T)[:, -6:-1].sum()
    )
    exact_ids = np.argsort(vectors @ vectors.T)[
        approx_neighbours["vec_id"].to_numpy(), -6:-1
    ]
    assert (
        exact_ids == approx_neighbours["neighbour_id"].to_numpy()[:, None]
    ).sum() > 0.9 * 5 * len(vectors)
    assert_same_rows(faq.dense_vector_search_approx(spark, large), approx_neighbours)


def test_extracts_organisation_entities_without_glossary(spark, large):
    expected = set(
        run_sql(ENTITIES, large).to_pandas().itertuples(index=False, name=None)
    )
    rows = knowledge.entity_relationships(spark, large).collect()
    extracted = {
        (row.org_id, name) for row in rows for name in (row.subject, row.object)
    }
    assert len(extracted & expected) > 0.9 * max(len(extracted), len(expected))


def test_intent_guard_generalizes_to_other_clinics_and_unseen_terms_with_few_false_positives(
    spark, large, tmp_path
):
    scored_df = train_intent_guard(spark, large, str(tmp_path), GUARD_TEST_START_DATE)
    flag_rates = dict(
        Table(spark, f"{tmp_path}/report")
        .read()
        .select("wording", "flagged_share")
        .collect()
    )
    assert (
        flag_rates["own list"] > 0.95
        and flag_rates["another list"] > 0.9
        and flag_rates["no list"] < 0.01
    )

    terms = run_sql(
        "SELECT DISTINCT trim(term) FROM glossary WHERE kind = 'clinical' AND length(term) > 3",
        large,
    )
    # Replace known clinical terms with a made-up symptom.
    reworded_text = F.regexp_replace(
        "text", f"(?iu){'|'.join(terms[0].to_pylist())}", "quorblitis"
    )
    guard = IntentGuard.load(spark, Artifact(spark, f"{tmp_path}/guard").current())
    rescored_df = guard.score(
        scored_df.where("held_out AND listed").select(reworded_text.alias("text"))
    )
    assert rescored_df.toPandas().flagged.mean() > 0.5
