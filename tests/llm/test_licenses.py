import random
from itertools import pairwise

import pytest

from quaymill.llm import queries
from quaymill.llm.licenses.scan import matching_blocks, scan_licenses
from quaymill.llm.licenses.templates import GNU_HEADER, PHRASES, TEMPLATES, Template
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    sort_rows,
    random_words,
    reference_tokenize,
    write_tables,
)
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_matching_blocks_returns_every_match_exactly_once(spark, threshold):
    rng = random.Random(7)
    template_words = [
        random_words(rng, length, vocabulary=6)
        for length in (0, 1, 2, 3, 6, 6, 9, 11, 12)
    ]
    docs = [
        (doc_id, " ".join(random_words(rng, rng.randrange(80), vocabulary=7)))
        for doc_id in range(80)
    ]
    expected = []
    for doc_id, text in docs:
        bigrams = list(pairwise(text.split()))
        for start in range(0, len(bigrams), 12):
            for template_id, template_bigrams in enumerate(
                set(pairwise(words)) for words in template_words
            ):
                if (
                    template_bigrams
                    and (
                        containment := len(
                            template_bigrams & set(bigrams[start : start + 24])
                        )
                        / len(template_bigrams)
                    )
                    >= threshold
                ):
                    expected.append((doc_id, start, template_id, containment))
    templates = [Template("label", " ".join(words)) for words in template_words]
    matches_df = matching_blocks(make_df(spark, docs + docs[:9]), templates, threshold)
    assert (
        expected
        and collect_sorted_rows(
            matches_df, "key.doc_id", "block_start", "template", "containment"
        )
        == expected
    )


def test_labels_notices_regardless_of_position_and_line_wrapping(spark):
    rng = random.Random(8)
    implied_labels = {"CC-BY-NC-SA": ["cc-by-nc"], "CC-BY-NC-ND": ["cc-by-nc"]}
    notices = [
        (
            text.replace(" ", "\n * ", 3).upper(),
            [*implied_labels.get(text, []), label],
            1.0,
        )
        for label, text, _ in TEMPLATES
    ]
    notices += [
        (
            GNU_HEADER.format(name="General", version="3").replace("modify", "change"),
            ["gpl-3"],
            pytest.approx(26 / 28),
        ),
        (
            "Under the MIT license or the Apache License, Version 2.0",
            ["apache-2", "mit"],
            1.0,
        ),
        ("Licensed under CC BY-NC 4.0.", ["cc-by-nc"], 1.0),
        ("Under the old license, all MIT students reserved their rights.", [], 0.0),
        ("under the GNU Affero General Public License, version 3", ["agpl-3"], 1.0),
        ("under the GNU Lesser General Public License, version 3", ["lgpl-3"], 1.0),
        ("under the GNU General Public License, version 1", ["gpl-1"], 1.0),
        (GNU_HEADER.format(name="General", version="7"), [], 0.0),
        ("CC BY-NC-ND 4.0", ["cc-by-nc", "cc-by-nc-nd"], 1.0),
        ("// SPDX-License-Identifier: GPL-3.0-only", ["gpl-3"], 1.0),
        (
            "We met under the bridge near the MIT campus to renew an MIT license plate",
            [],
            0.0,
        ),
    ]
    docs = [
        (
            doc_id,
            " ".join(
                [*random_words(rng, 7 * doc_id), notice[0], *random_words(rng, 50)]
            ),
        )
        for doc_id, notice in enumerate(notices)
    ]
    actual = collect_sorted_rows(
        scan_licenses(make_df(spark, docs)), "doc_id", "labels", "score"
    )
    assert actual == [(doc_id, *notice[1:]) for doc_id, notice in enumerate(notices)]


def test_phrase_positions_match_brute_force_on_random_and_edge_case_rows(
    spark, tmp_path
):
    def build_expected_row(doc_id, text):
        words = reference_tokenize(text)
        phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]
        label_by_position = {
            pos: label
            for phrase_words, label in phrases
            for pos in range(len(words))
            if words[pos : pos + len(phrase_words)] == phrase_words
        }
        labels = ",".join(sorted(set(label_by_position.values())))
        return (
            doc_id,
            len(words),
            len(label_by_position),
            min(label_by_position, default=None),
            max(label_by_position, default=None),
            labels,
        )

    rng = random.Random(9)
    fragments = [
        "Under the ",
        "MIT\nLicense",
        "apache_license ",
        "version 2",
        "CC-",
        "by",
        " NC",
        " ",
        ".",
        "é",
        "0",
    ]
    docs = [
        (doc_id, "".join(rng.choices(fragments, k=150))) for doc_id in range(200)
    ] + EDGE_CASE_DOCUMENTS
    docs += [(None, "cc by nc cc by nc")] * 2
    rows = queries.license_labels(
        spark, write_tables(tmp_path, documents=docs)
    ).collect()
    assert sort_rows(row[:6] for row in rows) == sort_rows(
        build_expected_row(*doc) for doc in docs
    )
    assert sum(row.n_base for row in rows) > 20
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        and 0 <= row.score <= 1
        for row in rows
    )
