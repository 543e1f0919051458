"""Test entity tagging, alias resolution and statement parsing. All people and companies in the sentences are fictional."""

from itertools import product
from unittest import mock

import numpy as np
import pytest

from quaymill.operators.common import sparse_classifier
from quaymill.operators.knowledge import aliases, tagging
from quaymill.operators.knowledge.aliases import find_aliases
from quaymill.operators.knowledge.relationships import (
    FACT_COLUMNS,
    extract_tagged_relationships,
)
from quaymill.operators.knowledge.statements import parse_statements
from quaymill.operators.knowledge.tagging import EntityTagger, viterbi
from quaymill.plans.knowledge import jobs
from quaymill.sources.tables import Artifact, Table
from tests.rows import make_glossary, page
from tests.support import (
    data_dir,
    create_input_df,
    get_physical_plan,
    recording_broadcasts,
    collect_sorted_rows,
    write_inputs,
)


def create_lines_df(spark, *texts):
    rows = [(1, page_id, 0, text) for page_id, text in enumerate(texts)]
    return spark.createDataFrame(
        rows, "org_id long, page_id long, line_no int, text string"
    ).coalesce(1)


@pytest.fixture(scope="module")
def validated(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("tagger"))
    jobs.validate_entity_tagger(
        spark,
        data_dir("sf0.1"),
        output_dir,
        tagging.TaggerSettings(sample_characters=600_000),
    )
    return output_dir


@pytest.fixture(scope="module")
def tagger(spark, validated):
    return EntityTagger.load(spark, Artifact(spark, f"{validated}/tagger").current())


def test_viterbi_matches_brute_force_search():
    def score_path(line, tags):
        return sum(
            step[prev_tag, tag]
            for step, prev_tag, tag in zip(line, (tagging.OUTSIDE, *tags), tags)
        )

    lengths = np.array([3, 0, 6, 1, 6, 0, 2])
    step_scores = np.random.default_rng(0).standard_normal((lengths.sum(), 3, 3))
    lines = np.split(step_scores, np.cumsum(lengths)[:-1])
    best_paths = [
        max(
            (score_path(line, tags), tags)
            for tags in product(range(3), repeat=len(line))
        )[1]
        for line in lines
    ]
    assert viterbi(step_scores, lengths).tolist() == [
        tag for tags in best_paths for tag in tags
    ]


def test_glossary_labels_use_leftmost_longest_match_and_first_listed_type(spark):
    entries = [
        ("blue", None),
        ("Blue Team", "team"),
        (" blue TEAM", "later"),
        ("team lead", "role"),
        ("--", "none"),
    ]
    entities_df = tagging.get_listed_entities(
        create_input_df(
            spark,
            "glossary",
            make_glossary(1, *[("entity", *entry) for entry in entries]),
        )
    )
    labeled_df = tagging.label_lines(
        create_lines_df(spark, "The blue-team lead, team lead of BLUE", "bluer", ""),
        entities_df,
    )
    assert collect_sorted_rows(labeled_df, "page_id", "spans") == [
        (0, [(1, 2, "team"), (4, 2, "role"), (7, 1, "unknown")]),
        (1, []),
        (2, []),
    ]


def test_tagger_meets_quality_threshold_on_held_out_organisations(spark, validated):
    metrics = Table(spark, f"{validated}/quality").read().first()
    assert (
        min(metrics.span_precision, metrics.span_recall, metrics.type_accuracy) > 0.93
    ), metrics


def test_saved_tagger_detects_and_classifies_unseen_entities(spark, tagger):
    question = "Can I ask Ada King about Project Zebra? Yes, in March."
    lines_df = create_lines_df(spark, question, "...", "", "so " * 5000 + "OrbitDesk")
    assert collect_sorted_rows(
        tagger.mentions(lines_df), "page_id", "token_start", "entity", "entity_type"
    ) == [
        (0, 3, "ada king", "person"),
        (0, 6, "project zebra", "project"),
        (3, 5000, "orbitdesk", "system"),
    ]


def test_relationship_extraction_handles_titles_months_and_relative_clauses(
    spark, tagger
):
    lines_df = create_lines_df(
        spark,
        "Ada King is the CEO of Acme Labs.",
        "Blue Team was founded in March by Ada King.",
        "Ada King, who leads Blue Team, met Bob Ray. Bob Ray advises AcmeLabs",
    )
    assert collect_sorted_rows(
        extract_tagged_relationships(lines_df, tagger), *FACT_COLUMNS
    ) == [
        ("ada king", "is the ceo of", "acme labs"),
        ("ada king", "leads", "blue team"),
        ("ada king", "met", "bob ray"),
        ("blue team", "was founded in march by", "ada king"),
        ("bob ray", "advises", "acme labs"),
    ]


@pytest.mark.parametrize(
    "phrases, facts",
    [
        ([", ", " and ", " own the "], ["A own D", "B own D", "C own D"]),
        ([" leads ", " and "], ["A leads B", "A leads C"]),
        ([" leads ", " and ", " funds "], ["A leads B", "C funds D"]),
        ([" leads ", " and funds "], ["A leads B", "A funds C"]),
        ([" met ", ", who leads "], ["A met B", "B leads C"]),
        ([" was sold by ", " to "], ["A was sold by B", "A was sold to C"]),
        ([" left. Then ", " stayed because ", " pays "], ["C pays D"]),
    ],
)
def test_parses_lists_and_clauses(phrases, facts):
    assert [" ".join(fact) for fact in parse_statements(list("ABCD"), phrases)] == facts


def test_held_out_organisation_glossary_does_not_leak_into_training(spark, tmp_path):
    pages = [page(page_id, "Ask Ada King today") for page_id in range(20)]
    work_dir = write_inputs(
        tmp_path,
        faq_pages=pages,
        glossary=make_glossary(1, ("entity", "Ada King", "person")),
    )
    assert not jobs.validate_entity_tagger(
        spark, work_dir, work_dir, tagging.TaggerSettings(steps=2)
    ).collect()


def test_aliases_resolve_to_most_frequent_name(spark):
    counts = {
        "ada king": 20,
        "king ada": 4,
        "king adda": 1,
        "ak": 2,
        "a king": 1,
        "acme labs": 9,
        "acmelabs": 4,
    }
    counts |= {
        "acne labs": 1,
        "acme lab5": 1,
        "acme tabs": 3,
        "bob ray": 3,
        "bo ross": 3,
        "br": 1,
    }
    rows = [
        (1, name, "any") for name, count in counts.items() for _ in range(count)
    ] + [(2, "ak", "any")]
    aliases_df = find_aliases(
        spark.createDataFrame(
            rows, "org_id long, entity string, entity_type string"
        ).coalesce(1)
    )
    assert collect_sorted_rows(
        aliases_df.filter("entity != main_name"),
        "org_id",
        "entity",
        "main_name",
        "reason",
    ) == [
        (1, "a king", "ada king", "abbreviation"),
        (1, "acmelabs", "acme labs", "respelling"),
        (1, "acne labs", "acme labs", "typo"),
        (1, "ak", "ada king", "abbreviation"),
        (1, "king ada", "ada king", "respelling"),
    ]


def test_alias_blocking_keys_are_never_broadcast(spark):
    mentions = [(1, "harbour master", "team")] * 4 + [(1, "harbor master", "team")]
    with recording_broadcasts(aliases) as plans:
        aliases_df = find_aliases(
            spark.createDataFrame(
                mentions, "org_id long, entity string, entity_type string"
            )
        )
    assert not [plan for plan in plans if "explode" in plan]
    assert collect_sorted_rows(aliases_df.select("main_name").distinct()) == [
        ("harbour master",)
    ]


def test_training_examples_are_aggregated_only_after_repartitioning(spark):
    examples_df = spark.range(9).selectExpr(
        "array(int(id % 3)) AS features", "0 AS label", "1d AS weight"
    )
    with mock.patch.object(
        sparse_classifier, "materialized", wraps=sparse_classifier.materialized
    ) as materialized_spy:
        sparse_classifier.SparseClassifier.fit(examples_df, penalty=0.1, steps=1)
    aggregated_df = materialized_spy.call_args.args[0]
    assert (
        "Aggregate" not in get_physical_plan(aggregated_df).rpartition("Exchange ")[2]
    )
    assert collect_sorted_rows(aggregated_df, "weight") == [(3,)] * 3
