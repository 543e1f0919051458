import hashlib
import random
from collections import Counter
from unittest import mock

import pytest

from quaymill.llm import queries
from quaymill.llm.contamination import phrase_index
from quaymill.llm.contamination.benchmarks import (
    drop_contaminated,
    measure_contamination,
)
from quaymill.llm.contamination.phrase_index import PhraseIndex
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    sort_rows,
    random_words,
    reference_tokenize,
    write_tables,
)
from tests.support import data_dir, collect_sorted_rows

BENCHMARK_ITEM = " ".join(f"q{i}" for i in range(13))


def brute_force(docs, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = reference_tokenize(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 13]), set()).add(
                item_id
            )
    for doc_id, text in docs:
        words = reference_tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in item_ids_by_ngram:
                    matched_positions |= set(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        yield doc_id, len(words), len(matched_positions), len(
            matched_ids
        ), digest, bool(matched_positions) and 20 * len(matched_positions) >= len(words)


def test_overlapping_short_and_edge_case_items_match_brute_force(spark, tmp_path):
    rng = random.Random(2)
    passages = [
        random_words(rng, rng.randrange(10, 30), vocabulary=6) for _ in range(12)
    ]
    edge_case_items = [
        (20, None),
        (21, "..."),
        (None, "row without"),
        (22, "The SAME"),
        (22, "The SAME"),
        (23, "w0 w0 w0"),
    ]
    items = [
        *enumerate(map(" ".join, passages)),
        (100, " ".join(passages[2])),
        (24, "long17 long18"),
        *edge_case_items,
    ]
    items += [(25, "İstanbul"), (26, "οδος")]

    def make_contaminated_text():
        excerpts = [
            rng.choice(passages)[rng.randrange(4) :]
            + random_words(rng, rng.randrange(3), 6)
            for _ in range(3)
        ]
        return rng.choice([" ", ",\n"]).join(sum(excerpts, [])).upper()

    docs = [
        (doc_id, make_contaminated_text()) for doc_id in range(60)
    ] + EDGE_CASE_DOCUMENTS
    result_df = queries.benchmark_contamination(
        spark, write_tables(tmp_path, documents=docs, benchmark=items)
    )
    assert collect_sorted_rows(result_df) == sort_rows(brute_force(docs, items))


def test_drops_rows_at_five_percent_threshold_and_preserves_clean_rows(spark):
    clean_rows = [
        (2, f"{BENCHMARK_ITEM} {'x ' * 248}"),
        (3, BENCHMARK_ITEM.removesuffix("q12")),
        (4, None),
        (4, None),
        (None, ""),
    ]
    docs_df = make_df(
        spark,
        [(1, f"{BENCHMARK_ITEM} {'x ' * 247}"), (None, BENCHMARK_ITEM), *clean_rows],
    )
    assert collect_sorted_rows(
        drop_contaminated(docs_df, make_df(spark, [(1, BENCHMARK_ITEM)], "benchmark"))
    ) == collect_sorted_rows(make_df(spark, clean_rows))


@pytest.fixture(scope="module")
def indexed(spark, tmp_path_factory):
    rng = random.Random(4)
    rows = [
        (doc_id, " ".join(random_words(rng, rng.randrange(40), vocabulary=7)))
        for doc_id in range(30)
    ]
    rows = [*rows, (30, f"a b {BENCHMARK_ITEM} {BENCHMARK_ITEM} c {BENCHMARK_ITEM}")]
    path = f"{tmp_path_factory.mktemp('index')}/postings"
    return rows, path, PhraseIndex.build(make_df(spark, rows), path)


@pytest.mark.parametrize("slop, anchors", [(0, 1), (0, 5), (1, 2), (2, 3)])
def test_phrase_and_proximity_search_match_brute_force(spark, indexed, slop, anchors):
    (rows, _, index), rng = indexed, random.Random(slop)
    phrases = {
        tuple(random_words(rng, rng.randrange(1, 5), vocabulary=8)) for _ in range(25)
    }
    word_counts = Counter(word for _, text in rows for word in text.split())
    expected = []
    for phrase in phrases:
        _, rarest_offset = min(
            (word_counts[word], offset) for offset, word in enumerate(phrase)
        )
        for doc_id, words in ((doc_id, text.split()) for doc_id, text in rows):
            for start in (
                pos - rarest_offset
                for pos, word in enumerate(words)
                if word == phrase[rarest_offset]
            ):
                windows = [
                    words[max(pos - slop, 0) : max(pos + slop + 1, 0)]
                    for pos in range(start, start + len(phrase))
                ]
                if all(word in window for word, window in zip(phrase, windows)):
                    expected.append(
                        (
                            doc_id,
                            max(start, 0),
                            min(start + len(phrase), len(words)),
                            list(phrase),
                        )
                    )
    phrases_df = spark.createDataFrame(
        [(None,), ([],), *[(list(phrase),) for phrase in phrases]],
        "phrase array<string>",
    )
    assert collect_sorted_rows(
        index.search(phrases_df, slop, anchors), "key.doc_id", "start", "end", "phrase"
    ) == sorted(expected)


def test_reuses_persisted_index_and_merges_adjacent_spans(spark, indexed):
    rows, path, index = indexed
    assert index.postings.count() == sum(len(text.split()) for _, text in rows)
    contamination_df = measure_contamination(
        index.docs, make_df(spark, [(8, BENCHMARK_ITEM)], "benchmark"), index_path=path
    )
    assert collect_sorted_rows(contamination_df.filter("contaminated")) == [
        (30, 42, 39, [(2, 28), (29, 42)], [8], True)
    ]


def test_generated_documents_match_brute_force(spark):
    input_dir = data_dir("sf0.01")
    docs = collect_sorted_rows(
        queries.read(spark, input_dir, "documents"), "doc_id", "text"
    )
    expected = sort_rows(
        brute_force(
            docs, collect_sorted_rows(queries.read(spark, input_dir, "benchmark"))
        )
    )
    assert (
        any(row[-1] for row in expected)
        and collect_sorted_rows(queries.benchmark_contamination(spark, input_dir))
        == expected
    )


def test_empty_benchmark_drops_no_rows(spark):
    docs_df = make_df(spark, [(1, BENCHMARK_ITEM), (2, None)])
    assert collect_sorted_rows(
        drop_contaminated(docs_df, make_df(spark, [], "benchmark"))
    ) == collect_sorted_rows(docs_df)


def test_lookups_are_deduplicated_across_phrases_of_common_words(spark):
    rng = random.Random(5)
    texts = [" ".join(random_words(rng, 200, vocabulary=10)) for _ in range(20)]
    phrases = [(random_words(rng, 13, vocabulary=10),) for _ in range(2000)] + [
        (texts[3].split()[7:20],)
    ]
    index = PhraseIndex.build(make_df(spark, enumerate(texts)))
    with mock.patch.object(
        phrase_index, "broadcast_if_small", wraps=phrase_index.broadcast_if_small
    ) as broadcast_spy:
        matches_df = index.search(
            spark.createDataFrame(phrases, "phrase array<string>")
        )
    assert collect_sorted_rows(matches_df, "key.doc_id", "start") == [(3, 7)]
    (lookups_df,) = [
        call.args[0]
        for call in broadcast_spy.call_args_list
        if call.args[0].columns == ["parent", "distance"]
    ]
    assert (
        max(Counter(parent for parent, _ in collect_sorted_rows(lookups_df)).values())
        <= 2 * 12
    )
