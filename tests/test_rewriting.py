"""Test spelling correction, query rewriting and topic chunking against pure-Python references. Typos are synthetic."""

import math
import random
from collections import Counter
from itertools import accumulate, pairwise

from quaymill.operators.faq import rewriting, spelling
from quaymill.operators.faq.evaluation import compare_rankings
from quaymill.operators.faq.rewriting import BigramModel, rewrite_questions
from quaymill.operators.faq.topic_chunks import chunk_by_topic
from quaymill.sources.workspace import materialized
from tests.rows import make_glossary, make_question
from tests.support import (
    get_broadcast_plans,
    create_input_df,
    get_physical_plan,
    recording_broadcasts,
    collect_sorted_rows,
)

VOCABULARY_SCHEMA = "org_id long, word string, frequency long"


def edit_distance(source, target):
    row = range(len(target) + 1)
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (source_char != target_char),
                )
            )
    return row[-1]


def test_indexed_corrections_match_brute_force(spark):
    def add_typos(word):
        for _ in range(rng.randrange(1, 4)):
            pos = rng.randrange(len(word) + 1)
            word = (
                word[:pos]
                + rng.choice(["", *alphabet])
                + word[pos + rng.randrange(2) :]
            )
        return word

    rng, alphabet = random.Random(1), "abé語𐐨"
    word_counts = Counter(
        "".join(rng.choices(alphabet, k=rng.choice([3, 4, 4, *range(5, 20)])))
        for _ in range(200)
    )
    typos = {
        typo
        for word in word_counts
        for _ in range(4)
        if len(typo := add_typos(word)) >= 4
    } - set(word_counts)
    expected = []
    for typo in sorted(typos):
        candidates = [word for word in word_counts if abs(len(word) - len(typo)) <= 3]
        edits, _, word = min(
            (edit_distance(typo, word), -word_counts[word], word) for word in candidates
        )
        expected += [(typo, word)] * (edits <= 1 + (len(typo) >= 8))
    vocabulary = spark.createDataFrame(
        [(1, *entry) for entry in word_counts.items()], VOCABULARY_SCHEMA
    )
    typos_df = spark.createDataFrame(
        [(1, typo) for typo in typos], "org_id long, word string"
    )
    assert (
        collect_sorted_rows(
            spelling.select_best_corrections(typos_df, vocabulary), "word", "repair"
        )
        == expected
    )
    assert len(typos) / 2 < len(expected) < len(typos)


def test_known_words_glossary_terms_numbers_and_short_tokens_are_not_corrected(spark):
    long_word = "ab" * 500
    vocabulary_rows = [
        (1, "refund", 2),
        (1, "refunds", 9),
        (1, "card", 1),
        (1, "cart", 5),
        (1, long_word, 1),
        (2, "hours", 1),
    ]
    texts = [
        "Refund? REFNUD refnd, refnd",
        "carx car card5 cardo",
        "hourz",
        None,
        f"{long_word}c",
    ]
    questions = create_input_df(
        spark, "faq_questions", [make_question(i, text) for i, text in enumerate(texts)]
    )
    glossary = create_input_df(
        spark, "glossary", make_glossary(1, ("synonym", "my Cardo", "card"))
    )
    corrected = spelling.correct_question_spelling(
        questions, spark.createDataFrame(vocabulary_rows, VOCABULARY_SCHEMA), glossary
    )
    assert collect_sorted_rows(corrected, "question_id", "repaired", "repairs") == [
        (0, "refund refnud refund refund", 2),
        (1, "cart car card5 cardo", 1),
        (2, "hourz", 0),
        (3, "", 0),
        (4, long_word, 1),
    ]


def run_question_rewrite(spark, faq_entries, texts, glossary_entries=()):
    rows = [(1, entry, "") for entry in faq_entries] + [(2, "opening hours", "")]
    model = BigramModel(
        spark.createDataFrame(
            rows, "org_id long, question string, answer string"
        ).coalesce(1)
    )
    questions = create_input_df(
        spark, "faq_questions", [make_question(i, text) for i, text in enumerate(texts)]
    )
    rewritten = rewrite_questions(
        questions,
        model,
        create_input_df(spark, "glossary", make_glossary(1, *glossary_entries)),
    )
    return [
        row[1:]
        for row in collect_sorted_rows(rewritten, "question_id", "rewritten", "repairs")
    ]


def test_rewrite_disambiguates_by_context_and_fixes_transpositions_and_spacing(spark):
    faq_entries = [
        "pay by credit card",
        *["empty the shopping cart"] * 5,
        "reset my password",
        "wordless refund",
    ]
    expected = {
        "Credit carx? Shopping carx!": ("credit card shopping cart", 2),
        "carx": ("cart", 1),
        "refnud": ("refund", 1),
        "reset mypassword": ("reset my password", 1),
        "reset my pass word": ("reset my password", 1),
        "pass word less": ("password less", 1),
        "passwor d": ("password", 1),
        "cardo card5 crd hourz": ("cardo card5 crd hourz", 0),
        None: ("", 0),
    }
    assert run_question_rewrite(
        spark, faq_entries, expected, [("synonym", "Cardo", "card")]
    ) == list(expected.values())


def test_rewrite_matches_brute_force_unigram_and_bigram_scoring(spark):
    rng, alphabet = random.Random(3), "aé語𐐨"
    words = [
        "".join(rng.choices(alphabet, k=rng.choice([2, 4, 4, 4, 5, 9, 16])))
        for _ in range(70)
    ]
    faq_entries = [rng.choices(words, k=6) for _ in range(90)]
    word_counts = Counter(sum(faq_entries, []))
    bigram_counts = Counter(
        bigram for entry in faq_entries for bigram in pairwise(entry)
    )

    def add_typos(text):
        for _ in range(2):
            pos = rng.randrange(len(text) - 1)
            first, second = text[pos : pos + 2]
            mutations = [
                second,
                second + first,
                f"{first} {second}",
                rng.choice(alphabet) + second,
            ]
            text = text[:pos] + rng.choice(mutations) + text[pos + 2 :]
        return text

    def bigram_log_prob(first, second):
        return math.log(
            (
                bigram_counts[first, second]
                + 5 * (word_counts[second] + 1) / (word_counts.total() + 1)
            )
            / (word_counts[first] + 5)
        )

    def select_best_correction(prev_token, token, next_token):
        transpositions = {
            token[:i] + token[i : i + 2][::-1] + token[i + 2 :]
            for i in range(len(token))
        }
        candidates = {
            (word,): 1 if word in transpositions else edit_distance(token, word)
            for word in word_counts
        }
        candidates |= {
            bigram: 1 for bigram in bigram_counts if "".join(bigram) == token
        }
        costs = []
        for candidate, edits in candidates.items():
            if edits <= (len(token) >= 4) + (len(token) >= 8):
                log_likelihood = sum(
                    bigram_log_prob(*bigram)
                    for bigram in pairwise([prev_token, *candidate, next_token])
                    if bigram[1]
                )
                costs.append(
                    (
                        -round(log_likelihood + edits * math.log(0.01), 9),
                        " ".join(candidate),
                    )
                )
        return min(costs, default=(0, token))[1]

    def rewrite_brute_force(text):
        tokens = [None, *text.split(), None]
        merge_candidates = {
            i
            for i, bigram in enumerate(pairwise(tokens[1:-1]), 1)
            if "".join(bigram) in word_counts
        }
        merge_candidates = {
            i
            for i in merge_candidates
            if not (tokens[i] in word_counts and tokens[i + 1] in word_counts)
        }
        merge_starts = {i for i in merge_candidates if i - 1 not in merge_candidates}
        corrected = {}
        for i, token in enumerate(tokens[1:-1], 1):
            if i in merge_starts:
                corrected[i] = token + tokens[i + 1]
            elif i - 1 not in merge_starts:
                corrected[i] = (
                    token
                    if token in word_counts
                    else select_best_correction(*tokens[i - 1 : i + 2])
                )
        return " ".join(corrected.values()), sum(
            word != tokens[i] for i, word in corrected.items()
        )

    originals = [" ".join(entry) for entry in faq_entries]
    texts = [add_typos(text) for text in originals * 2]
    actual = run_question_rewrite(spark, originals, texts)
    assert actual == [rewrite_brute_force(text) for text in texts]
    assert (
        sum(text == original for (text, _), original in zip(actual, originals * 2))
        > len(texts) / 2
    )


def test_topic_chunking_splits_at_topic_boundaries_and_preserves_tokens(spark):
    rng = random.Random(2)
    sentences = [
        [f"t{topic}w{rng.randrange(6)}" for _ in range(8)]
        for topic in range(400)
        for _ in range(4)
    ]
    pages = [
        (1, ". ".join(map(" ".join, sentences)).upper()),
        (2, "Too short. To cut."),
        (3, "?!"),
        (4, None),
    ]
    chunks = chunk_by_topic(spark.createDataFrame(pages, "page_id long, text string"))
    *long_page_chunks, short_page_chunk = collect_sorted_rows(chunks)
    assert short_page_chunk == (
        2,
        0,
        4,
        "too short to cut",
    ) and "Exchange" not in get_physical_plan(chunks)
    assert list(accumulate(count for _, _, count, _ in long_page_chunks)) == list(
        range(32, 12_801, 32)
    )
    assert " ".join(text for *_, text in long_page_chunks).split() == [
        word for sentence in sentences for word in sentence
    ]


def test_deletion_variants_are_not_broadcast_even_for_small_input_files(spark):
    vocabulary = materialized(
        spark.createDataFrame([(1, "refund", 2)], VOCABULARY_SCHEMA)
    )
    typos = materialized(
        spark.createDataFrame([(1, "refnd")], "org_id long, word string")
    )
    corrections = spelling.select_best_corrections(typos, vocabulary)
    assert not [plan for plan in get_broadcast_plans(corrections) if "variant" in plan]
    assert collect_sorted_rows(corrections) == [(1, "refnd", "refund")]


def test_rewrite_does_not_broadcast_deletion_variants_or_word_counts(spark):
    model = BigramModel(
        spark.createDataFrame(
            [(1, "a refund", "yes")], "org_id long, question string, answer string"
        )
    )
    contexts = materialized(
        spark.createDataFrame([(1, "a", "refnd", "yes")], rewriting.CONTEXT_KEY)
    )
    with recording_broadcasts(rewriting) as plans:
        corrections = model.likeliest(contexts)
    plans += get_broadcast_plans(corrections)
    assert not [
        plan
        for plan in plans
        if any(name in plan for name in ("variant", "_count#", "together"))
    ]
    assert collect_sorted_rows(corrections, "reading") == [("refund",)]


def test_compare_rankings_does_not_broadcast_hits(spark):
    hits = materialized(
        spark.range(4).selectExpr(
            "id AS question_id", "id % 2 AS page_id", "1 AS hit_rank"
        )
    )
    metrics = compare_rankings(
        hits.selectExpr("question_id", "0L AS tester_page_id"), {"repaired": hits}
    )
    assert not get_broadcast_plans(metrics)
    assert collect_sorted_rows(metrics, "questions", "first_hit_rate") == [(4, 0.5)]
