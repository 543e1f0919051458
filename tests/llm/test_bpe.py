import hashlib
import itertools
import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from tokenizers import Tokenizer
from tokenizers.models import BPE

from quaymill.llm import queries
from quaymill.llm.tokens import bpe, pieces
from quaymill.llm.tokens.pieces import TokenizerFile, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_df, sort_rows, write_tables
from tests.support import get_physical_plan, collect_sorted_rows

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\xa0　\x85\x1c.,'!sSİΣß́<|>7",
    "'ll",
    "  ",
    "</w>",
    "<|endoftext|>",
    "<|startoftext|>",
    "the",
]


@pytest.fixture(scope="module", params=[WORD_BPE, BYTE_BPE])
def coders(request):
    tokenizer_file = TokenizerFile(resolve_tokenizer_path(request.param))
    return tokenizer_file.load(), *cloudpickle.loads(
        cloudpickle.dumps(
            (bpe.build_text_encoder(tokenizer_file), bpe.TextDecoder(tokenizer_file))
        )
    )


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=25
        ).map("".join),
        min_size=1,
    )
)
def test_encode_and_decode_match_reference_tokenizer(coders, texts):
    reference, encoder, decoder = coders
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = encoder.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert decoder.decode(ids).to_pylist() == [
        reference.decode(token_ids, skip_special_tokens=False) for token_ids in expected
    ]


def test_plain_letter_sequences_match_reference_tokenizer(coders):
    reference, encoder, _ = coders
    rng = random.Random(4)
    letters = [
        chr(code_point)
        for code_point in range(pieces.PLAIN_LETTERS_END)
        if chr(code_point).isalpha()
    ]
    text = (
        " ".join(
            rng.choice(letters) + letter + rng.choice([*letters, ""])
            for letter in letters * 5
        )
        + " ΟΔΟΣ"
    )
    text += "".join(
        f"{letter}{suffix}"
        for letter in letters
        for suffix in (":", "'s", "\n", "<\u0338")
    )
    assert encoder.encode(pa.array([text])).to_pylist() == [reference.encode(text).ids]


def test_prefix_bpe_matches_reference_for_random_merges():
    rng = random.Random(3)
    words = [
        "".join(word)
        for length in range(1, 9)
        for word in itertools.product("ab", repeat=length)
    ]
    for _ in range(60):
        tokens, merges = ["a", "b"], []
        while len(merges) < 14:
            left, right = rng.choices(tokens[:9], k=2)
            if left + right not in tokens:
                tokens.append(left + right)
                merges.append((left, right))
        vocabulary = {
            token: token_id
            for token_id, token in enumerate(rng.sample(tokens, len(tokens)))
        }
        prefix_bpe = bpe.PrefixBpe(vocabulary, merges)
        reference = Tokenizer(BPE(vocabulary, merges))
        for word in [*words, "a?b", "?", ""]:
            assert prefix_bpe.encode(word) == reference.encode(word).ids, (merges, word)


def test_cache_eviction_does_not_change_token_ids(coders, monkeypatch):
    reference, encoder, _ = coders
    monkeypatch.setattr(pieces, "CACHE_BYTES", 1)
    monkeypatch.setattr(bpe, "MAX_REMEMBERED_PAIRS", 2)
    for text in ("quizzical jackdaws", "quizzical vexations"):
        assert encoder.encode(pa.array([text])).to_pylist() == [
            reference.encode(text).ids
        ]


def test_round_trip_digests_match_reference_on_edge_cases(spark, tmp_path):
    def build_expected_row(doc_id, text):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc_id,
            len(ids),
            *[hashlib.sha256(text.encode()).hexdigest() for text in texts],
        )

    reference = Tokenizer.from_file(resolve_tokenizer_path(WORD_BPE))
    result = queries.bpe_round_trip(
        spark, write_tables(tmp_path, documents=EDGE_CASE_DOCUMENTS)
    )
    assert collect_sorted_rows(result) == sort_rows(
        build_expected_row(*row) for row in EDGE_CASE_DOCUMENTS
    )
    assert "Exchange" not in get_physical_plan(result)


def test_byte_level_round_trip_is_lossless(spark):
    path = resolve_tokenizer_path(BYTE_BPE)
    decoded_df = bpe.decode(bpe.encode(make_df(spark, EDGE_CASE_DOCUMENTS), path), path)
    assert collect_sorted_rows(decoded_df, "doc_id", "text") == sort_rows(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_DOCUMENTS
    )


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(coders):
    reference, _, decoder = coders
    token_ids = pa.array([None, [None, 500, -3, 10**6, 158], []], pa.list_(pa.int32()))
    assert decoder.decode(token_ids).to_pylist() == [
        "",
        reference.decode([500, 158]),
        "",
    ]


def write_modified_tokenizer(tmp_path, component, **overrides):
    config = TokenizerFile(resolve_tokenizer_path(BYTE_BPE)).settings()
    config[component].update(overrides)
    (tmp_path / "altered.json").write_text(json.dumps(config))
    return str(tmp_path / "altered.json")


def test_text_is_not_split_when_tokenizer_adds_prefix_space(tmp_path):
    tokenizer_file = TokenizerFile(
        write_modified_tokenizer(tmp_path, "pre_tokenizer", add_prefix_space=True)
    )
    text = "one.\ntwo three"
    assert not tokenizer_file.safe_cuts().any()
    assert bpe.build_text_encoder(tokenizer_file).encode(
        pa.array([text])
    ).to_pylist() == [tokenizer_file.load().encode(text).ids]


def test_rejects_model_with_dropout(spark, tmp_path):
    with pytest.raises(ValueError, match="without dropout"):
        bpe.encode(
            make_df(spark, []), write_modified_tokenizer(tmp_path, "model", dropout=0.1)
        )
