import itertools
import os
import random
import zlib
from pathlib import Path
from unittest import mock

import numpy as np
import pytest
import zstandard
from pyspark import TaskContext
from tokenizers import Tokenizer

from quaymill.llm import queries
from quaymill.llm.tokens import store as store_module
from quaymill.llm.tokens.pieces import resolve_tokenizer_path
from quaymill.llm.tokens.store import IdSerializer, TokenStore
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    sort_rows,
    random_words,
    write_tables,
)
from tests.support import collect_sorted_rows

FOOTER = "Thank you for reading; please send your questions and corrections to the editors of this newsletter."
DOCS = [
    (doc_id, f"{' '.join(random_words(random.Random(doc_id), 6))} {FOOTER}")
    for doc_id in range(600, 0, -1)
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text, end_id=2: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


@pytest.fixture(scope="module")
def store(spark, path, tmp_path_factory):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        return TokenStore(spark, f"{tmp_path_factory.mktemp('tokens')}/a b%").write(
            make_df(spark, DOCS), path, 2, 4096
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def get_store_path(store):
    return Path(store.path.removeprefix("file:"))


def test_token_ids_and_start_offsets_round_trip_across_shards(store, ids_of):
    token_ids = [ids_of(text) for _, text in sorted(DOCS)]
    start_offsets = itertools.accumulate(map(len, token_ids), initial=0)
    assert len(store.manifest()["shards"]) > 1
    assert collect_sorted_rows(store.read()) == list(
        zip(range(1, 601), start_offsets, token_ids)
    )


def test_shards_are_plain_zstandard_streams_in_doc_id_order(store, ids_of):
    dictionary = zstandard.ZstdCompressionDict(
        (get_store_path(store) / "dictionary.zdict").read_bytes()
    )
    data = b"".join(
        (get_store_path(store) / "shards" / shard["name"]).read_bytes()
        for shard in store.manifest()["shards"]
    )
    stream = zstandard.ZstdDecompressor(dictionary).stream_reader(
        data, read_across_frames=True
    )
    assert np.frombuffer(stream.read(), "<u2").tolist() == [
        token for _, text in sorted(DOCS) for token in ids_of(text)
    ]


def test_reads_individual_documents_by_offset(store, ids_of):
    filtered_df = store.read("doc_id IN (7, 8, 300, 600)")
    assert collect_sorted_rows(filtered_df, "doc_id", "ids") == [
        (doc_id, ids_of(dict(DOCS)[doc_id])) for doc_id in (7, 8, 300, 600)
    ]


def test_dictionary_improves_compression_of_short_documents(store, ids_of):
    size_without_dictionary = sum(
        len(zstandard.compress(np.array(ids_of(text), "<u2").tobytes()))
        for _, text in DOCS
    )
    assert (
        store.index().groupBy().sum("size").first()[0] < 0.8 * size_without_dictionary
    )


def test_store_rejects_overwrite_and_mismatched_dictionary(
    spark, path, ids_of, tmp_path
):
    store = TokenStore(spark, str(tmp_path)).write(
        make_df(spark, [(1, "tea")]), path, end_id=70_000
    )
    assert (store.manifest()["id_type"], store.read().first().ids) == (
        "<u4",
        ids_of("tea", 70_000),
    )
    with pytest.raises(FileExistsError):
        store.write(make_df(spark, []), path, 2)
    (tmp_path / "dictionary.zdict").write_bytes(b"corrupted for this test")
    with pytest.raises(ValueError, match="dictionary"):
        store.read()


def test_store_ignores_shards_from_failed_task_attempts(spark, path, ids_of, tmp_path):
    class CrashingSerializer(IdSerializer):
        def serialize(self, texts):
            if (
                tmp_path / "shards"
            ).exists() and TaskContext.get().attemptNumber() == 0:
                os._exit(1)
            return IdSerializer.serialize(self, texts)

    with mock.patch.object(store_module, "IdSerializer", CrashingSerializer):
        store = TokenStore(spark, str(tmp_path)).write(
            make_df(spark, DOCS[:20]), path, 2
        )
    assert collect_sorted_rows(store.read(), "doc_id", "ids") == [
        (doc_id, ids_of(text)) for doc_id, text in sorted(DOCS[:20])
    ]
    assert len(list((tmp_path / "shards").iterdir())) > len(store.manifest()["shards"])


def test_edge_case_documents_are_stored_contiguously(spark, ids_of, tmp_path):
    rows = queries.stored_token_ids(
        spark, write_tables(tmp_path, documents=EDGE_CASE_DOCUMENTS)
    ).collect()
    rows.sort(key=lambda row: row.start)
    encoded_docs = [
        (doc_id, np.array(ids_of(text), "<u4")) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    expected = sort_rows(
        (doc_id, len(ids), zlib.crc32(ids.tobytes())) for doc_id, ids in encoded_docs
    )
    assert (
        sort_rows((row.doc_id, row.n_tokens, row.ids_crc32) for row in rows) == expected
    )
    assert [row.doc_id for row in rows] == [row[0] for row in expected[2:]] + [
        None,
        None,
    ]
    assert [row.start for row in rows] == [
        0,
        *itertools.accumulate(row.n_tokens for row in rows[:-1]),
    ]
