import random
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quaymill.llm.common import frames, words
from quaymill.llm.common.batches import split_batches
from quaymill.llm.common.components import connected_components, label_components
from tests.llm.corpus import make_df, reference_tokenize
from tests.support import collect_sorted_rows


def test_spark_and_python_tokenizers_agree(spark):
    rng = random.Random(1)
    alphabet = [*map(chr, range(0x82)), *"ÉİΣ森K 𐐀"]
    texts = [
        "".join(rng.choices(alphabet[: rng.choice([128, None])], k=rng.randrange(30)))
        for _ in range(400)
    ]
    df = make_df(spark, enumerate([*texts, None])).select(
        "text", words.extract_words("text"), words.word_count("text")
    )
    for text, tokens, count in df.collect():
        assert (
            tokens
            == reference_tokenize(text)
            == [word.decode() for word in words.split_words((text or "").encode())]
        )
        assert count == len(tokens)


def test_split_batches_preserves_rows_and_respects_size_limits():
    texts = ["x" * size for size in (5, 0, 90, 700, 1, 1, 60, 60)] + [None] * 40
    batches = list(
        split_batches([pa.record_batch({"text": texts})], budget=100, max_rows=10)
    )
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    for batch in batches:
        assert (
            len(batch) <= 10
            and sum(len(text or "") for text in batch["text"].to_pylist()[:-1]) < 100
        )


def test_connected_components_handles_chains_stars_and_self_loops(spark):
    chain = [(n, n + 1) for n in range(60)]
    star = [(n, 199) for n in range(100, 199)]
    labels_df = connected_components(
        spark.createDataFrame([*chain, *star, (500, 500)], "node long, other long")
    )
    components = labels_df.toPandas().groupby("component").node.agg(sorted)
    assert sorted(components) == [list(range(61)), list(range(100, 200)), [500]]


def test_label_components_matches_transitive_closure():
    rng = np.random.default_rng(2)
    for _ in range(200):
        adjacency = rng.random((25, 25)) < 0.03
        adjacency |= adjacency.T
        reachable = np.linalg.matrix_power(adjacency | np.eye(25, dtype=bool), 25)
        assert label_components(adjacency).tolist() == reachable.argmax(axis=1).tolist()


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        collect_sorted_rows(
            frames.bounded_sample(spark.range(5000, numPartitions=n), 50, "id")
        )
        for n in (1, 7)
    ]
    assert len(samples[0]) == 50 and samples[0] == samples[1]
    assert frames.bounded_sample(spark.range(30), 50, "id").count() == 30


def test_broadcast_if_small_respects_row_limit(spark):
    small_df = spark.range(10)
    large_df = spark.range(11)
    with mock.patch.object(frames, "MAX_BROADCAST_ROWS", 10):
        assert (
            frames.broadcast_if_small(small_df) is not small_df
            and frames.broadcast_if_small(large_df) is large_df
        )


def test_bitmap_false_positives_do_not_drop_rows_or_change_results(spark):
    docs_df = make_df(
        spark, [(doc_id, f"text {doc_id}") for doc_id in range(400)] + [(None, None)]
    )
    marked_df = docs_df.where("doc_id % 10 = 0 OR doc_id IS NULL").select(
        frames.row_key(), F.lit(True).alias("marked")
    )
    with mock.patch.object(frames, "MAX_BROADCAST_ROWS", 1):
        candidates_df, unmatched_df = frames.split_by_membership(
            docs_df, frames.row_key(), marked_df.select("key")
        )
        filtered_df = frames.apply_document_results(
            docs_df, marked_df, lambda df: df.where(F.isnull("marked"))
        )
    assert 41 < candidates_df.count() == 401 - unmatched_df.count() < 401
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        docs_df.where("doc_id % 10 > 0")
    )


def test_operator_deletes_intermediate_tables_and_restores_session_config(spark):
    intermediate_paths = []

    @frames.keeps_only_result
    def operator():
        intermediate_df = frames.stored(spark.range(3))
        intermediate_paths.append(
            Path(intermediate_df.inputFiles()[0].removeprefix("file://"))
        )
        return intermediate_df.selectExpr("id + 1 AS id")

    assert (
        collect_sorted_rows(operator()) == [(1,), (2,), (3,)]
        and not intermediate_paths[0].exists()
    )
    assert all(
        spark.conf.get(name) != value for name, value in frames.STEP_SETTINGS.items()
    )
