"""Tests for the corpus pipeline. The insult and the secret token are synthetic test data."""

import random
import re
from unittest import mock

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from quaymill.llm import queries
from quaymill.llm.common import frames
from quaymill.llm.tokens.pieces import resolve_tokenizer_path
from tests.llm.corpus import (
    TABLE_SCHEMAS,
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    random_words,
    write_tables,
)
from tests.support import data_dir, get_physical_plan, collect_sorted_rows

RESULT_COLUMNS = {
    queries.bpe_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.language_predictions: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.near_duplicate_classes: "doc_id:bigint,class_id:bigint,n_links:bigint",
    queries.benchmark_contamination: "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string",
    queries.secret_spans: "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string",
    queries.nearest_embeddings: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.formatted_chats: "conv_id:bigint,n_turns:bigint,n_copies:bigint,text:string",
    queries.stored_token_ids: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.license_labels: "doc_id:bigint,n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint",
    queries.ranked_documents: "item_id:bigint,rank:int,doc_id:bigint,score:bigint",
    queries.archived_pages: "page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,refers_to:",
    corpus_pipeline.run: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string,ids:array<int>",
}


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    clean_docs = {
        doc_id: " ".join(random_words(rng, 100)) for doc_id in range(100, 160)
    }
    toxic_docs = {
        doc_id: f"{' '.join(random_words(rng, 100))}. You blorg!"
        for doc_id in range(1, 30)
    }
    benchmark_item = " ".join(random_words(rng, 20))
    # If toxic document 0 reached the second stage, it would become the representative of document 100's duplicate class.
    injected_docs = {
        0: f"{clean_docs[100]}. You blorg!",
        200: clean_docs[101],
        201: f"{clean_docs[102]} more",
        300: f"Quiz: {benchmark_item}",
    }
    docs = [
        *clean_docs.items(),
        *toxic_docs.items(),
        *injected_docs.items(),
        (400, "token = q7Zk2Lm9Xv4Rt8Bn"),
        *EDGE_CASE_DOCUMENTS,
    ]
    labels = [
        (doc_id, int(doc_id in toxic_docs)) for doc_id in [*clean_docs, *toxic_docs]
    ]
    input_dir = write_tables(
        tmp_path, documents=docs, labels=labels, benchmark=[(1, benchmark_item)]
    )

    df, dropped_ids = queries.read(spark, input_dir, "documents"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        with frames.step_settings(spark):
            stage(spark, df, input_dir).write.parquet(f"{input_dir}/{name}")
        previous_df, df = df, spark.read.parquet(f"{input_dir}/{name}")
        assert df.dtypes == previous_df.dtypes
        dropped_ids.append(
            [
                doc_id
                for (doc_id,) in collect_sorted_rows(
                    previous_df.select("doc_id").exceptAll(df.select("doc_id"))
                )
            ]
        )
    assert dropped_ids == [[0, *toxic_docs], [200, 201, 9004], [300], []]
    assert collect_sorted_rows(df.where("doc_id = 400"), "text", "n_chars") == [
        ("token = [SECRET]", 16)
    ]

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))
    expected = sort_rows(
        (row.doc_id, tokenizer.encode(row.text or "").ids) for row in df.collect()
    )
    assert (
        collect_sorted_rows(corpus_pipeline.run(spark, input_dir), "doc_id", "ids")
        == expected
    )


@pytest.mark.parametrize("query", RESULT_COLUMNS, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result_with_expected_schema(spark, tmp_path, query):
    result = query(spark, write_tables(tmp_path, **dict.fromkeys(TABLE_SCHEMAS, ())))
    assert (
        result.schema.simpleString().startswith(f"struct<{RESULT_COLUMNS[query]}")
        and not result.collect()
    )


@pytest.mark.parametrize(
    "query",
    [queries.benchmark_contamination, queries.formatted_chats, queries.license_labels],
    ids=lambda query: query.__name__,
)
def test_native_operator_plans_have_no_python_udfs_or_cross_joins(spark, query):
    with mock.patch.object(
        frames, "materialized", wraps=frames.materialized
    ) as materialized_spy:
        result = query(spark, data_dir("sf0.001"))
    for step_df in [
        result,
        *[call.args[0] for call in materialized_spy.call_args_list],
    ]:
        assert not re.search(
            "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", get_physical_plan(step_df)
        )
