"""Tests for toxicity scoring. The insults are made-up nonsense words."""

import math
import random
import zlib

import numpy as np
import pytest

from quaymill.llm import queries
from quaymill.llm.toxicity import (
    Bags,
    ToxicityModel,
    TrainingSettings,
    drop_toxic,
    learn_toxicity,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    sort_rows,
    random_words,
    write_tables,
)
from tests.support import (
    data_dir,
    get_physical_plan,
    compute_ranking_metrics,
    collect_sorted_rows,
)

INSULTS = ("blorg", "snarfle", "grumbuck")


def make_document(rng, is_toxic):
    """Return a random text and a list of its toxic sentences (one if ``is_toxic``, otherwise none)."""
    sentences = [
        " ".join(random_words(rng, 8, vocabulary=300)) + "."
        for _ in range(rng.randrange(1, 30))
    ]
    toxic_sentences = (
        [
            f"{' '.join(random_words(rng, 4, vocabulary=300))} {rng.choice(INSULTS).title()}!"
        ]
        if is_toxic
        else []
    )
    return (
        " ".join(
            rng.sample(
                sentences + toxic_sentences, len(sentences) + len(toxic_sentences)
            )
        ),
        toxic_sentences,
    )


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(1)
    return [(doc_id, make_document(rng, doc_id % 4 == 0)[0]) for doc_id in range(400)]


@pytest.fixture(scope="module")
def model(spark, examples):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (9000, 1),
    ]
    settings = TrainingSettings(max_labelled=300)
    return learn_toxicity(
        make_df(spark, examples + EDGE_CASE_DOCUMENTS),
        make_df(spark, labels, "labels"),
        settings,
    )


def test_locates_toxic_sentences_from_document_level_labels(spark, model):
    rng = random.Random(2)
    unseen_docs = [make_document(rng, doc_id % 2) for doc_id in range(60)]
    for doc_id, score, sentences in collect_sorted_rows(
        score_toxicity(
            make_df(spark, enumerate(text for text, _ in unseen_docs)), model
        )
    ):
        text, toxic_sentences = unseen_docs[doc_id]
        assert (score >= 0.7) == bool(toxic_sentences)
        assert [text[start:end] for start, end, _ in sentences] == toxic_sentences


def test_document_score_is_noisy_or_of_sentence_scores(spark):
    feature_probs = {"w1": 0.1, "w2": 0.02, "w33": 0.5, "w34-": 0.3}
    rng = random.Random(6)
    bags = [
        [random_words(rng, 6, vocabulary=400) for _ in range(rng.randrange(40))]
        for _ in range(50)
    ]
    docs_df = make_df(
        spark,
        enumerate(
            "! 🌿 ".join(" ".join(words).upper() for words in bag) for bag in bags
        ),
    )
    model = ToxicityModel(
        {feature: -math.log(1 - prob) for feature, prob in feature_probs.items()}
    )
    for doc_id, score, sentences in collect_sorted_rows(
        score_toxicity(docs_df, model, locate_from=0)
    ):
        sentence_features = [
            {*words, *[f"{word[:3]}-" for word in words]} for words in bags[doc_id]
        ]
        expected = [
            1 - math.prod(1 - feature_probs.get(feature, 0) for feature in features)
            for features in sentence_features
        ]
        assert [sentence.score for sentence in sentences] == pytest.approx(expected)
        assert score == pytest.approx(
            1 - math.prod(1 - sentence_score for sentence_score in expected)
        )


def test_benign_padding_does_not_lower_score(spark, model):
    padding = " ".join(
        make_document(random.Random(seed), False)[0] for seed in range(100)
    )
    texts = ["You blorg.", f"You blorg. {padding}", f"{padding} You blorg."]
    (_, baseline_score, [sentence]), *padded_rows = collect_sorted_rows(
        score_toxicity(make_df(spark, enumerate(texts)), model)
    )
    assert all(
        score >= baseline_score >= 0.7
        and [span.score for span in spans] == [sentence.score]
        for _, score, spans in padded_rows
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    settings = TrainingSettings()
    bags = Bags(
        rng.random(40) < 0.4, rng.integers(38, size=90), rng.integers(6, size=90)
    )
    weights = rng.random(6)
    losses = [
        [bags.loss(weights + sign * step, settings)[0] for step in 1e-6 * np.eye(6)]
        for sign in (1, -1)
    ]
    assert bags.loss(weights, settings)[1] == pytest.approx(
        np.subtract(*losses) / 2e-6, rel=1e-5
    )


def test_features_are_not_truncated_by_rank(spark):
    def make_toxic_text(start):
        return " ".join(
            f"{chr(0x4E00 + i // 200)}{chr(0x5E00 + i % 200)}"
            for i in range(start, 25_000)
        )

    clean_docs = [
        (doc_id, " ".join(f"c{doc_id}x{i}" for i in range(9000)))
        for doc_id in range(10, 16)
    ]
    docs_df = make_df(
        spark,
        [*[(doc_id, make_toxic_text(doc_id)) for doc_id in range(10)], *clean_docs],
    )
    labels_df = make_df(
        spark, [(doc_id, int(doc_id < 10)) for doc_id in range(16)], "labels"
    )
    assert (
        len(
            learn_toxicity(docs_df, labels_df, TrainingSettings(min_evidence=1)).weights
        )
        > 24_900
    )


def test_keeps_all_documents_when_labels_are_empty(spark, examples):
    docs_df = make_df(spark, examples)
    assert drop_toxic(
        docs_df, learn_toxicity(docs_df, make_df(spark, [], "labels"))
    ).count() == len(examples)


def test_keeps_edge_case_and_long_benign_documents(spark, model):
    rng = random.Random(3)
    benign_docs = [
        (1, " ".join(make_document(rng, False)[0] for _ in range(300))),
        *EDGE_CASE_DOCUMENTS,
    ]
    assert collect_sorted_rows(
        drop_toxic(make_df(spark, [*benign_docs, (2, "You blorg.")]), model)
    ) == collect_sorted_rows(make_df(spark, benign_docs))
    scores = collect_sorted_rows(
        score_toxicity(make_df(spark, EDGE_CASE_DOCUMENTS), model), "doc_id", "score"
    )
    assert [row[0] for row in scores] == [
        row[0] for row in sort_rows(EDGE_CASE_DOCUMENTS)
    ]
    assert {score for _, score in scores} == {0}


def test_held_out_labels_do_not_leak_and_single_class_training_flags_nothing(
    spark, examples, tmp_path
):
    held_out = [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in range(400)]
    labels = [
        (doc_id, int(doc_id % 4 == 0))
        for doc_id in range(400)
        if held_out[doc_id] or doc_id % 4
    ]
    scores_df = queries.toxicity_scores(
        spark, write_tables(tmp_path, documents=examples, labels=labels)
    )
    assert collect_sorted_rows(scores_df, "doc_id", "held_out", "predicted") == [
        (doc_id, held_out[doc_id], 0) for doc_id in range(400)
    ]
    assert "Exchange" not in get_physical_plan(scores_df)


def test_quality_on_held_out_documents(spark):
    input_dir = data_dir("sf0.1")
    scores_df = queries.toxicity_scores(spark, input_dir).where("held_out")
    labelled_pdf = scores_df.join(
        queries.read(spark, input_dir, "labels"), "doc_id"
    ).toPandas()
    assert compute_ranking_metrics(labelled_pdf.score, labelled_pdf.toxic)[0] > 0.95
    assert (
        labelled_pdf.predicted[labelled_pdf.toxic == 1].mean() > 0.85
        and labelled_pdf.predicted[labelled_pdf.toxic == 0].mean() < 0.01
    )
