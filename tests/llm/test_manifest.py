import hashlib
import random
from unittest import mock

import pytest
from pyspark.sql import functions as F

from quaymill.llm import jobs, queries
from quaymill.llm.common import frames
from quaymill.llm.manifest import changes, dataset
from quaymill.llm.manifest.dataset import ManifestLayout, Manifest
from quaymill.llm.manifest.ranks import RankIndex
from quaymill.llm.manifest.trees import MerkleProof
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_df, sort_rows, write_tables
from tests.support import count_rows_per_task, collect_sorted_rows


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    doc_id, text, lang, source, n_chars = (*row, None, None, None)[:5]
    values = (doc_id, source, lang, n_chars, text)
    return digest(
        *[
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        ]
    )


def compute_merkle_path(nodes, index, node):
    """Return the Merkle root of ``nodes``, the sibling path for ``index``, and the root with ``node`` at ``index``."""
    siblings = []
    while len(nodes) > 1:
        pairs = [nodes[start : start + 2] for start in range(0, len(nodes), 2)]
        left = pairs[index // 2][: index % 2]
        right = pairs[index // 2][index % 2 + 1 :]
        siblings += left + right
        nodes, index, node = (
            [digest(*pair) for pair in pairs],
            index // 2,
            digest(*left, node, *right),
        )
    return nodes[0], siblings, node


def brute_force(docs, current_docs):
    """Yield the expected ``check_inclusion_proofs`` rows. Both inputs must have the same IDs in the same order."""
    sorted_leaves = sort_rows((row[2], row[0], leaf_of(row)) for row in docs)
    langs = list(dict.fromkeys(lang for lang, *_ in sorted_leaves))
    leaves_by_lang = {
        lang: [leaf for leaf_lang, _, leaf in sorted_leaves if leaf_lang == lang]
        for lang in langs
    }
    subroots = [compute_merkle_path(leaves_by_lang[lang], 0, "")[0] for lang in langs]
    for row, current_row in zip(docs, current_docs):
        subroot, subtree_siblings, recomputed_root = compute_merkle_path(
            leaves_by_lang[row[2]],
            leaves_by_lang[row[2]].index(leaf_of(row)),
            leaf_of(current_row),
        )
        root, subroot_siblings, recomputed_root = compute_merkle_path(
            subroots, langs.index(row[2]), recomputed_root
        )
        yield row[0], leaf_of(row), subroot, root, digest(
            *subtree_siblings, *subroot_siblings
        ), recomputed_root, recomputed_root == root


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(4)
    ids = [
        None,
        -(2**63),
        2**63 - 1,
        *range(-70, 70),
        *[rng.randrange(-(2**62), 2**62) for _ in range(57)],
    ]
    group_sizes = {None: 16, "": 1, "en": 129, "Z": 17, "é": 2, "🌿": 32, "￮": 3}
    langs = rng.sample(
        [lang for lang, size in group_sizes.items() for _ in range(size)], len(ids)
    )
    texts = (
        [text for _, text in EDGE_CASE_DOCUMENTS]
        + ["-", "1:a"]
        + [f"text {i}" for i in range(len(ids))]
    )
    return [
        (*row, rng.choice([None, "", "web"]), rng.choice([None, -1, 70]))
        for row in zip(ids, texts, langs)
    ]


def test_ranks_match_sort_order(spark, docs):
    keys_df = make_df(spark, docs + docs[:9]).select(
        F.struct("lang").alias("group"), F.col("doc_id").alias("id")
    )
    index = RankIndex.build(keys_df)
    sorted_keys = sort_rows((lang, doc_id) for doc_id, _, lang, *_ in docs)
    expected = [
        (*row, sum(lang == row[0] for lang, _ in sorted_keys[:i]))
        for i, row in enumerate(sorted_keys)
    ]
    assert (
        collect_sorted_rows(
            index.rank(keys_df.distinct()), "group.lang", "id", "position"
        )
        == expected
    )
    assert collect_sorted_rows(index.ids(), "group.lang", "id") == sorted_keys
    missing_keys_df = (
        keys_df.select("group")
        .distinct()
        .withColumn("id", F.explode(F.lit([71, 200, 5000]).cast("array<long>")))
    )
    assert not index.rank(missing_keys_df).dropna(subset=["position"]).collect()


def test_proofs_match_brute_force_and_detect_every_change(spark, docs):
    current_docs = [
        (*row[:4], row[4] + 1) if row[4] and i % 3 == 0 else row
        for i, row in enumerate(docs)
    ]
    proofs = collect_sorted_rows(
        queries.check_inclusion_proofs(
            make_df(spark, docs), make_df(spark, current_docs)
        )
    )
    assert proofs == sort_rows(brute_force(docs, current_docs))
    assert (
        sum(not row[-1] for row in proofs)
        == sum(row != current_row for row, current_row in zip(docs, current_docs))
        > 0
    )


def test_multi_tier_distributed_build_produces_same_tree(spark, docs, tmp_path):
    with mock.patch.object(frames, "ONE_TASK_BYTES", 0):
        manifest = Manifest(spark, str(tmp_path)).write(
            make_df(spark, docs), ManifestLayout(block_levels=2)
        )
    proofs = manifest.verify(make_df(spark, docs)).collect()
    actual = [
        (*row[:4], digest(*row.siblings), row.folded_root, row.verified)
        for row in proofs
    ]
    assert sort_rows(actual) == sort_rows(brute_force(docs, docs))
    assert {
        MerkleProof(row.siblings, row.on_left).fold(row.leaf) for row in proofs
    } == {manifest.summary()["root"]}
    with pytest.raises(FileExistsError):
        manifest.write(make_df(spark, docs))


def test_duplicate_ids_share_one_leaf_without_task_skew(spark, tmp_path):
    conflicting_rows = [(None, f"text {i}") for i in range(1200)]
    manifest = Manifest(spark, str(tmp_path)).write(
        make_df(spark, conflicting_rows * 2)
    )
    min_leaf = min(map(leaf_of, conflicting_rows))
    assert (manifest.summary()["root"], manifest.summary()["n_leaves"]) == (min_leaf, 1)
    with mock.patch.object(dataset, "ROWS_PER_SHARD", 30):
        proofs_df = manifest.verify(make_df(spark, conflicting_rows * 2))
    expected = sorted(
        (leaf_of(row), leaf_of(row) == min_leaf, []) for row in conflicting_rows
    )
    assert (
        collect_sorted_rows(proofs_df, "folded_root", "verified", "siblings")
        == expected
    )
    assert max(count_rows_per_task(proofs_df)) < 400


def test_reports_changed_added_and_missing_documents(spark, tmp_path):
    for name in ("before", "after"):
        (tmp_path / name).mkdir()
    before_dir = write_tables(
        tmp_path / "before",
        documents=[(1, "same", "en"), (2, "old", "en"), (3, "gone", None)],
    )
    after_dir = write_tables(
        tmp_path / "after",
        documents=[(1, "same", "en"), (2, "new", "en"), (4, "more", "en")],
    )
    jobs.write_manifest(spark, before_dir, f"{tmp_path}/manifest")
    mismatches_df = jobs.verify_manifest(
        spark, after_dir, f"{tmp_path}/manifest", str(tmp_path)
    )
    assert collect_sorted_rows(mismatches_df) == [
        (2, "changed"),
        (3, "lost"),
        (4, "added"),
    ]


def test_empty_table_has_no_root(spark, tmp_path):
    manifest = Manifest(spark, str(tmp_path)).write(make_df(spark, []))
    assert (
        manifest.summary()["root"] is None
        and not manifest.verify(make_df(spark, [])).collect()
    )
    assert collect_sorted_rows(
        manifest.verify(make_df(spark, [(1, "a")])), "doc_id", "leaf", "verified"
    ) == [(1, None, False)]


def test_manifest_diff_reports_row_changes_and_skips_unchanged_blocks(
    spark, docs, tmp_path
):
    stable_rows = [(doc_id, "as ever", "la") for doc_id in range(10_000, 15_000)]
    before = [row[:3] for row in docs] + stable_rows
    after = [
        (doc_id, "new" if i % 9 == 0 else text, lang)
        for i, (doc_id, text, lang) in enumerate(before[:200])
    ]
    after = [
        *after[:50],
        (*after[50][:2], "moved"),
        *after[60:],
        (71, "more", "en"),
        (72, None, None),
    ]
    after += [*stable_rows[:4500], (14_500, "edited", "la"), *stable_rows[4501:]]
    for name, rows in {"before": before, "after": after, "empty": []}.items():
        Manifest(spark, f"{tmp_path}/{name}").write(
            make_df(spark, rows), ManifestLayout(block_levels=7)
        )

    old_texts, new_texts = (
        {(doc_id, lang): text for doc_id, text, lang in rows}
        for rows in (before, after)
    )
    expected = [(*key, "added") for key in new_texts.keys() - old_texts] + [
        (*key, "removed") for key in old_texts.keys() - new_texts
    ]
    expected += [
        (*key, "changed")
        for key in old_texts.keys() & new_texts
        if old_texts[key] != new_texts[key]
    ]
    new_manifest, old_manifest, empty_manifest = (
        Manifest(spark, f"{tmp_path}/{name}") for name in ("after", "before", "empty")
    )
    with mock.patch.object(changes, "stored", wraps=changes.stored) as stored_spy:
        assert collect_sorted_rows(
            jobs.compare_manifests(
                spark, new_manifest.path, old_manifest.path, str(tmp_path)
            )
        ) == sort_rows(expected)
    assert (
        stored_spy.call_args_list[0].args[0].filter("group.name = 'la'").count() == 2**7
    )
    assert collect_sorted_rows(new_manifest.changes_since(empty_manifest)) == sort_rows(
        (*key, "added") for key in new_texts
    )

    regrouped_summary = old_manifest.summary() | {
        "layout": {"fields": list(ManifestLayout.fields), "group_by": "source"}
    }
    with mock.patch.object(
        old_manifest, "summary", return_value=regrouped_summary
    ), pytest.raises(ValueError, match="group alike"):
        new_manifest.changes_since(old_manifest)
