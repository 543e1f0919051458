import re
import zlib

import numpy as np
import pytest

from quaymill.llm import language, queries
from quaymill.llm.language import Profiler, identify_languages, learn_languages
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_df, sort_rows, write_tables
from tests.support import data_dir, collect_sorted_rows

SAMPLES = [
    (1, "the weather is fine and the children are playing in the garden", "en"),
    (2, "das Wetter ist schön und die Kinder spielen in dem Garten", "de"),
    (3, "погода хорошая и дети играют в саду", "ru"),
]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_profile_is_sum_of_products_of_rotated_character_vectors(order, monkeypatch):
    def encode_char(char):
        return Profiler(1, 64).bind(np.array([[ord(char)]]))[0]

    def reference_profile(text):
        words = re.findall(r"[^\W\d_]+", (text or "").lower())
        padded = " " * max(1, order - 2) + " ".join(words) + " " if words else ""
        ngrams = [
            padded[start : start + order] for start in range(len(padded) - order + 1)
        ]
        ngram_vectors = [
            np.prod(
                [np.roll(encode_char(char), 8 * pos) for pos, char in enumerate(ngram)],
                axis=0,
            )
            for ngram in ngrams
        ]
        return sum(ngram_vectors, np.zeros(64))

    monkeypatch.setattr(language, "GRAMS_PER_STEP", 7)
    monkeypatch.setattr(language, "GRAMS_PER_BLOCK", 3)
    texts = ["  Über 12 Brücken, über!", None, "a", "42", "森の家 abab abab"]
    assert np.array_equal(
        Profiler(order, 64).bundle(texts, np.arange(5)),
        [reference_profile(text) for text in texts],
    )
    assert not Profiler(order, 64).bundle([None], np.arange(1)).any()


def test_predicts_language_of_nearest_prototype(spark, tmp_path):
    def compute_normalized_profile(texts):
        total = sum(Profiler().bundle([text], np.arange(1))[0] for text in texts)
        return total / np.linalg.norm(total)

    docs = [
        (doc_id, " ".join(text.split()[doc_id % 5 :]), lang)
        for doc_id, (_, text, lang) in enumerate(SAMPLES * 8)
    ]
    training_docs = [doc for doc in docs if zlib.crc32(str(doc[0]).encode()) % 4 != 2]
    prototypes = {
        lang: compute_normalized_profile(
            text for _, text, label in training_docs if label == lang
        )
        for *_, lang in SAMPLES
    }
    nearest = [
        max(
            (compute_normalized_profile([text]) @ prototype, lang)
            for lang, prototype in prototypes.items()
        )
        for _, text, _ in docs
    ]
    predictions_df = queries.language_predictions(
        spark, write_tables(tmp_path, documents=docs)
    ).drop("held_out")
    assert collect_sorted_rows(predictions_df) == [
        (doc_id, lang, pytest.approx(score))
        for doc_id, (score, lang) in enumerate(nearest)
    ]


def test_classifies_unseen_sentences_and_edge_case_rows(spark):
    model = learn_languages(
        make_df(
            spark, [*SAMPLES, (4, "no label", None), (5, None, "fr"), (6, "123", "xx")]
        )
    )
    assert model.languages == ("de", "en", "ru")
    unseen_docs = [
        (1, "The garden is there."),
        (2, "Die Kinder sind schön."),
        (3, "Дети в саду."),
    ]
    rows = collect_sorted_rows(
        identify_languages(make_df(spark, unseen_docs + EDGE_CASE_DOCUMENTS), model)
    )
    assert [row[0] for row in rows] == [
        row[0] for row in sort_rows(unseen_docs + EDGE_CASE_DOCUMENTS)
    ]
    assert [row[1] for row in rows[2:5]] == ["en", "de", "ru"] and all(
        0 <= row[2] <= 1 for row in rows
    )
    assert [row for row in rows if row[1] == "und"] == [
        (n, "und", 0.0) for n in (None, 9000, 9001, 9002, 9003)
    ]


def test_model_is_independent_of_partitioning_and_breaks_ties_alphabetically(spark):
    training_df = make_df(
        spark, [(1, "same words", "b"), (2, "same words", "a"), *SAMPLES]
    )
    model = learn_languages(training_df)
    assert np.array_equal(
        model.prototypes, learn_languages(training_df.coalesce(1)).prototypes
    )
    assert model.predict(["same words"])[0] == ["a"]


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    held_out_ids = [
        doc_id for doc_id in range(40) if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    input_dir = write_tables(
        tmp_path, documents=[(doc_id, "some words", "en") for doc_id in held_out_ids]
    )
    assert collect_sorted_rows(queries.language_predictions(spark, input_dir)) == [
        (doc_id, True, "und", 0.0) for doc_id in held_out_ids
    ]


def test_accuracy_on_held_out_documents(spark):
    input_dir = data_dir("sf0.01")
    predictions_df = queries.language_predictions(spark, input_dir).join(
        queries.read(spark, input_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        >= 0.97
    )
