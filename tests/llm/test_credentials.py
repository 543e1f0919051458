"""All keys, tokens and passwords in this module are fake test data."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from quaymill.llm import queries
from quaymill.llm.credentials import OwnershipRule, find_secrets, redact_secrets
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_df, sort_rows, write_tables
from tests.support import collect_sorted_rows

OWN = "q7Zk2Lm9Xv4Rt8Bn"
COPIED = "h3Jd8Wq1Pz6Ys5Fc"
OPAQUE = "madeup_4fT9xK2mQ7vB1nL8sD3hJ6"
TEXT_FRAGMENTS = [
    *[
        "Token",
        "API_KEY",
        "apikey",
        "passwd",
        "ſecret",
        "toKen",
        "password",
        '"',
        "'",
        " ",
        " = ",
        ":",
        "=",
        "\n",
    ],
    *["AKIA", "AKIAMADEUP0", "TEST123", "0a1b2c3d", "0a1b2c3", "x.y-z/", "🌿", "é"],
]


def reference_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = {
        "assign": [
            match
            for match in re.finditer(assignment_pattern, text, re.A | re.I)
            if len(match[2]) >= 12
        ],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 18
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 16
        ],
    }
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return [
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    ]


def test_base_spans_match_reference_regexes_on_random_and_edge_case_rows(
    spark, tmp_path
):
    def build_expected_row(doc_id, text):
        spans = reference_spans(text or "")
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        return (
            doc_id,
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
            spans,
        )

    rng = random.Random(1)
    docs = [
        (doc_id, "".join(rng.choices(TEXT_FRAGMENTS, k=120))) for doc_id in range(500)
    ] + EDGE_CASE_DOCUMENTS
    docs += [(9004, f"token={'0a1b2c3d' * 2}")] * 2 + [(None, f"secret: {OWN}")]
    rows = queries.secret_spans(spark, write_tables(tmp_path, documents=docs)).collect()
    actual = sort_rows(
        (*row[:5], re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans))
        for row in rows
    )
    assert actual == sort_rows(build_expected_row(*doc) for doc in docs)
    assert all(sum(row[column] for row in rows) > 5 for column in (1, 2, 3))
    assert (None, "assign:0:24,live:8:24") in [(row.doc_id, row.spans) for row in rows]


def test_verdict_depends_on_distinct_owners_not_occurrence_count(spark):
    single_owner_rows = [(i, f"token={OWN}", None, "ada") for i in range(30)]
    five_owner_rows = [
        (100 + i, f"token={COPIED}", None, f"owner{i % 5}") for i in range(10)
    ]
    four_owner_rows = [
        (200 + i, f"token={COPIED}x", None, f"owner{i % 4}") for i in range(40)
    ]
    other_rows = [
        (300, "password=changemeplease", None, "ada"),
        (301, f"use {OPAQUE}"),
        (302, f"use {OPAQUE}"),
    ]
    secrets_df = find_secrets(
        make_df(
            spark,
            single_owner_rows
            + single_owner_rows
            + five_owner_rows
            + four_owner_rows
            + other_rows,
        )
    )
    assert collect_sorted_rows(
        secrets_df.groupBy("n_owners", "n_repositories", "kind", "verdict").count()
    ) == [
        (1, 1, "assign", "unclear", 1),
        (1, 2, "opaque", "live", 2),
        (1, 30, "assign", "live", 30),
        (4, 40, "assign", "unclear", 40),
        (5, 10, "assign", "example", 10),
    ]
    assert OWN not in str(secrets_df.collect())


def test_files_in_same_repository_count_once(spark):
    docs_df = make_df(spark, [(doc_id, f"token={OWN}") for doc_id in range(20)])
    docs_df = docs_df.withColumns(
        {"repo": F.col("doc_id") % 6, "account": F.col("doc_id") % 6}
    )
    secrets_df = find_secrets(
        docs_df, OwnershipRule(owner="account", repository="repo")
    )
    assert collect_sorted_rows(
        secrets_df.select("n_owners", "n_repositories", "verdict").distinct()
    ) == [(6, 6, "unclear")]


def test_redacts_secrets_and_preserves_examples_and_clean_rows(spark):
    unchanged_rows = [
        (100 + n, f"token={COPIED} {OPAQUE}", None, f"owner{n}") for n in range(10)
    ] + EDGE_CASE_DOCUMENTS
    secret_row = (1, f'🌿 token = "{"0a1b2c3d" * 4}" and Secret:{OWN}')
    redacted_row = (1, '🌿 token = "[SECRET]" and Secret:[SECRET]', None, None, 40)
    redacted_df = redact_secrets(
        make_df(spark, [secret_row, secret_row, *unchanged_rows])
    )
    assert collect_sorted_rows(redacted_df) == collect_sorted_rows(
        make_df(spark, [redacted_row, redacted_row, *unchanged_rows])
    )


def test_numbers_and_url_paths_are_not_redacted(spark):
    texts = [
        "pi is 3.14159265358979323846",
        "order 2025010112345678 shipped",
        f"https://example.org/a1/{OPAQUE}#top",
    ]
    clean_rows = list(enumerate(texts))
    secret_rows = [(7, f"https://example.org/?k={OPAQUE}"), (8, "passwd=ilikegreentea")]
    redacted_df = redact_secrets(make_df(spark, clean_rows + secret_rows))
    redacted_rows = [(7, "https://example.org/?k=[SECRET]"), (8, "passwd=[SECRET]")]
    assert (
        collect_sorted_rows(redacted_df, "doc_id", "text") == clean_rows + redacted_rows
    )


def test_ownership_counts_match_brute_force(spark):
    rng = random.Random(2)
    values = [f"{OPAQUE}{i}" for i in range(30)]
    docs = [
        (rng.sample(values[: 2 + i // 4], 2), f"owner{rng.randrange(7)}")
        for i in range(112)
    ]
    expected = []
    for doc_id, (secrets, _) in enumerate(docs):
        for start, value in zip([0, len(secrets[0]) + 1], secrets):
            owners = [owner for other_secrets, owner in docs if value in other_secrets]
            if len(set(owners)) < 5 or len(owners) < 10:
                verdict = "live" if len(set(owners)) <= 2 else "unclear"
                expected.append(
                    (
                        doc_id,
                        start,
                        start + len(value),
                        len(owners),
                        len(set(owners)),
                        verdict,
                    )
                )
    secrets_df = find_secrets(
        make_df(
            spark,
            [
                (doc_id, " ".join(secrets), None, owner)
                for doc_id, (secrets, owner) in enumerate(docs)
            ],
        )
    )
    assert (
        collect_sorted_rows(
            secrets_df,
            "key.doc_id",
            "start",
            "end",
            "n_repositories",
            "n_owners",
            "verdict",
        )
        == expected
    )
    assert 0 < len(expected) < 2 * len(docs)
