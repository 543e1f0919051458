"""Linear-time byte-pair encoding (BPE) using dynamic programming over the prefixes of each word.

A token sequence is the encoding of its text if and only if every adjacent pair is *compatible*: encoding the pair's
concatenation yields the same two tokens (Berglund and van der Merwe, 2023). Each prefix of a word therefore has a
unique last token: among the tokens that end there, the one compatible with the last token of the preceding prefix. An
Aho-Corasick automaton lists the tokens that are suffixes of each prefix, and backtracking from the end of the word
recovers the encoding.
"""

import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from quaymill.llm.common.batches import flatten_lists, cache_per_worker, split_batches
from quaymill.llm.tokens.pieces import (
    BATCH_BYTES,
    PieceEncoder,
    TokenizerFile,
    WordSplitter,
    has_plain_added_tokens,
)

UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
MAX_REMEMBERED_PAIRS = 170_000
BATCH_IDS = 2**18
FIRST_SYMBOL = 0x10000


class PrefixBpe:
    """BPE encoder for single words. Tokens are indexed internally by rank: base symbols first, then merges in order."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: list[tuple[str, str]],
        word_end: str = "",
    ):
        symbols = [
            token for token in vocabulary if len(token.removesuffix(word_end)) == 1
        ]
        tokens = symbols + [left + right for left, right in merges]
        ranks = {token: rank for rank, token in enumerate(tokens)}
        if len(ranks) < len(tokens):
            raise ValueError("Each token must come from one merge only")
        self._word_end = word_end
        self._ids = array("i", map(vocabulary.__getitem__, tokens))
        self._letters = {
            symbol: chr(FIRST_SYMBOL + rank) for rank, symbol in enumerate(symbols)
        }
        pairs = [(-1, -1)] * len(symbols) + [
            (ranks[left], ranks[right]) for left, right in merges
        ]
        self._lefts, self._rights = (array("i", side) for side in zip(*pairs))
        self._merged = {
            left * len(tokens) + right: token
            for token, (left, right) in enumerate(pairs)
            if left >= 0
        }
        self._compatible: dict[int, bool] = {}

        patterns = dict(enumerate(self._letters.values()))
        for token, (left, right) in enumerate(pairs):
            if max(left, right) > token:
                raise ValueError(
                    "Each merge must come after the merges that make its halves"
                )
            # A token is unreachable if an earlier merge crosses the boundary between its left and right parts.
            if (
                left in patterns
                and right in patterns
                and self._stay_apart(left, right, until=token)
            ):
                patterns[token] = patterns[left] + patterns[right]
        self._lengths = array(
            "i", (len(patterns.get(token, "")) for token in range(len(tokens)))
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, pattern in patterns.items():
            self._automaton.add_word(pattern, token)
        self._automaton.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Return the token ids of one word. Out-of-vocabulary characters are dropped."""
        symbols = "".join(
            filter(
                None, map(self._letters.get, [*word[:-1], word[-1:] + self._word_end])
            )
        )
        last_tokens = self._last_tokens(symbols)
        ids = []
        end = len(symbols)
        while end:
            token = last_tokens[end - 1]
            ids.append(self._ids[token])
            end -= self._lengths[token]
        return ids[::-1]

    def _last_tokens(self, symbols: str) -> list[int]:
        """Return the last token in the encoding of each non-empty prefix."""
        last_tokens = []
        cache = self._compatible
        n_tokens = len(self._ids)
        resolved_end = -1
        for end, token in self._automaton.iter(symbols):
            if end == resolved_end:
                continue
            if (length := self._lengths[token]) <= end:
                prev_token = last_tokens[end - length]
                compatible = cache.get(pair_key := prev_token * n_tokens + token)
                if compatible is None:
                    if len(cache) >= MAX_REMEMBERED_PAIRS:
                        cache.clear()
                    compatible = cache[pair_key] = self._stay_apart(
                        prev_token, token, until=n_tokens
                    )
                if not compatible:
                    continue
            last_tokens.append(token)
            resolved_end = end
        return last_tokens

    def _stay_apart(self, left: int, right: int, until: int) -> bool:
        """Return whether no merge with a rank below ``until`` crosses the boundary between two adjacent tokens.

        Repeatedly undoing the later merge visits every pair that was ever adjacent at the boundary. Merges of equal
        rank apply left to right, so a merge across the boundary wins a tie only against the right side.
        """
        while self._merged.get(left * len(self._ids) + right, until) >= until:
            if max(left, right) < len(self._letters):
                return True
            if left > right:
                until, left = left, self._rights[left]
            else:
                until, right = right + 1, self._lefts[right]
        return False


def build_text_encoder(file: TokenizerFile) -> PieceEncoder:
    """Build a text encoder that runs ``PrefixBpe`` on the words from the file's normaliser and pre-tokenizer."""
    settings = file.settings()
    split_words = WordSplitter(file)
    model = settings["model"]
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    bpe = PrefixBpe(model["vocab"], merges, model.get("end_of_word_suffix") or "")
    added_ids = {token["content"]: token["id"] for token in settings["added_tokens"]}
    added_pattern = re.compile(
        f"({'|'.join(map(re.escape, sorted(added_ids, key=len, reverse=True))) or '(?!)'})"
    )

    def encode_piece(piece: str) -> list[int]:
        ids = []
        for part in added_pattern.split(piece):
            ids += (
                [added_ids[part]]
                if part in added_ids
                else chain.from_iterable(map(bpe.encode, split_words(part)))
            )
        return ids

    return PieceEncoder(file, bpe.encode, encode_piece)


class TextDecoder:
    """Decodes token ids, concatenating bytes for a byte-level decoder or joining with spaces if there is no decoder."""

    def __init__(self, file: TokenizerFile):
        settings = file.settings()
        self._byte_level = settings["decoder"] is not None
        id_to_token = {
            token_id: token for token, token_id in settings["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in settings["added_tokens"]
        }
        byte_map = _build_byte_alphabet() if self._byte_level else {}
        token_bytes = [None] * (max(id_to_token) + 1)
        for token_id, token in id_to_token.items():
            token_bytes[token_id] = (
                bytes(map(byte_map.get, token))
                if set(token) <= byte_map.keys()
                else token.encode()
            )
        self._spellings = pa.array(token_bytes, pa.binary())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids, offsets = flatten_lists(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        if tokens.null_count:
            offsets = np.searchsorted(
                pc.indices_nonzero(tokens.is_valid()).to_numpy(), offsets
            )
        separator = b"" if self._byte_level else b" "
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens.drop_null()), separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def _build_byte_alphabet() -> dict[str, int]:
    """Map byte-level BPE characters to bytes. Visible bytes keep their code point; the rest are numbered from U+0100."""
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return {
        chr(256 + remapped.index(byte) if byte in remapped else byte): byte
        for byte in range(256)
    }


def _load_validated_tokenizer(path: str) -> TokenizerFile:
    file = TokenizerFile(path)
    settings = file.settings()
    model = settings["model"]
    decoder = settings["decoder"]
    if model.get("type") != "BPE" or any(
        model.get(option) for option in UNSUPPORTED_OPTIONS
    ):
        raise ValueError(
            f"{path} must hold a BPE model without {', '.join(UNSUPPORTED_OPTIONS)}"
        )
    if not settings["pre_tokenizer"] or not has_plain_added_tokens(settings):
        raise ValueError(
            f"{path} must have a pre-tokenizer, and match its added tokens literally"
        )
    if decoder and decoder["type"] != "ByteLevel":
        raise ValueError(f"{path} must have a byte-level decoder or none")
    return file


def encode(docs: DataFrame, tokenizer: str, decoded: bool = False) -> DataFrame:
    """Tokenize each row's full text with the BPE file at the path ``tokenizer``, returning ``doc_id`` and ``ids``.

    No special tokens are added, but any that appear literally in the text map to their ids. Null and empty texts yield
    no ids, and duplicate rows are preserved. Runs without a shuffle, in time linear in the text length even for a
    single very long word. With ``decoded``, the same Python worker also adds the ``text`` that ``decode`` would return.
    """
    file = _load_validated_tokenizer(tokenizer)
    # Build the lookup tables on the driver, since parsing the file takes several times as much memory as they do.
    codec = build_text_encoder(file), TextDecoder(file)
    get_codec = cache_per_worker(docs.sparkSession, lambda: codec)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = get_codec()
        for batch in split_batches(batches, BATCH_BYTES):
            encoded = pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": encoder.encode(batch["text"])}
            )
            yield from _decode_batches([encoded], decoder) if decoded else [encoded]

    schema = StructType([docs.schema["doc_id"]]).add("ids", ArrayType(IntegerType()))
    schema = schema.add("text", StringType()) if decoded else schema
    return docs.select("doc_id", "text").mapInArrow(encode_batches, schema)


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Return each row's ``doc_id`` and ``ids`` with the decoded ``text``, including special tokens.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    file = _load_validated_tokenizer(tokenizer)
    get_decoder = cache_per_worker(encoded.sparkSession, lambda: TextDecoder(file))
    ids_df = encoded.select("doc_id", "ids")
    schema = StructType(list(ids_df.schema)).add("text", StringType())
    return ids_df.mapInArrow(
        lambda batches: _decode_batches(batches, get_decoder()), schema
    )


def _decode_batches(
    batches: Iterable[pa.RecordBatch], decoder: TextDecoder
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(
        batches, BATCH_IDS, lambda rows: pc.list_value_length(rows["ids"])
    ):
        yield batch.append_column("text", decoder.decode(batch["ids"]))
