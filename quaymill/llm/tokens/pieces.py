"""Tokenizer file loading and cached encoding, which avoids re-encoding a word at every occurrence."""

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quaymill.llm.common.batches import flatten_strings

BATCH_BYTES = 2**21
CACHE_BYTES = 2**25
CACHE_FIELDS = pa.schema({"piece": pa.string(), "ids": pa.binary()})

# End of the Latin, Greek and Cyrillic blocks, whose letters never compose with each other under Unicode normalisation.
# U+0130 is not a plain letter because its lowercase form ends in a combining mark.
PLAIN_LETTERS_END = 0x530
IS_PLAIN_LETTER = np.array(
    [cp < PLAIN_LETTERS_END and chr(cp).lower().isalpha() for cp in range(0x800)]
)

# Sentinel byte that never occurs in UTF-8. It replaces the continuation byte of a plain letter, which on its own could
# be the end of any multi-byte character.
LETTER_END = 0xFF

# Tokenizer steps that never look across the boundaries in ``build_word_boundary_table``, with their required settings.
WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
WORD_LOCAL_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False},
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_byte_pairs(utf8: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent bytes into a 16-bit integer."""
    prev_bytes = utf8[:-1].astype(np.uint16)
    lead_idx = np.flatnonzero(utf8[:-2] >> 5 == 0b110)
    prev_bytes[
        lead_idx[
            IS_PLAIN_LETTER[
                (prev_bytes[lead_idx] & 0x1F) << 6 | prev_bytes[lead_idx + 1] & 0x3F
            ]
        ]
        + 1
    ] = LETTER_END
    return prev_bytes << 8 | utf8[1:]


def build_word_boundary_table() -> np.ndarray:
    """Build a mask of the byte pairs that always end a word: the start of whitespace, or punctuation after a letter."""
    table = np.zeros((256, 256), dtype=bool)
    table[:, list(b" \n")] = True
    table[[chr(cp).encode()[-1] for cp in range(0x3001) if chr(cp).isspace()]] = False
    table[np.ix_([*ascii_letters.encode(), LETTER_END], list(punctuation.encode()))] = (
        True
    )
    return table.ravel()


class TokenizerFile:
    """In-memory copy of a ``tokenizers`` JSON file. Only the driver needs access to the file itself."""

    def __init__(self, path: str):
        self.content = Path(path).read_text(encoding="utf-8")

    def settings(self) -> dict:
        """Return the parsed JSON config."""
        return json.loads(self.content)

    def load(self) -> Tokenizer:
        """Load the ``Tokenizer`` with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def safe_cuts(self) -> np.ndarray:
        """Return a mask of the byte pairs where a text can be split without changing its token ids.

        The mask is all false if any normaliser or pre-tokenizer step is unsupported.
        """
        settings = self.settings()
        table = build_word_boundary_table()
        steps = [
            *_steps(settings["normalizer"], "normalizers"),
            *_steps(settings["pre_tokenizer"], "pretokenizers"),
        ]
        splits_words = any(_matches_any_config(step, WORD_SPLITTERS) for step in steps)
        all_supported = all(
            _matches_any_config(step, WORD_SPLITTERS + WORD_LOCAL_STEPS)
            for step in steps
        )
        for token in settings["added_tokens"]:
            table[
                encode_byte_pairs(np.frombuffer(token["content"].encode(), np.uint8))
            ] = False
        return table & (
            splits_words and all_supported and has_plain_added_tokens(settings)
        )


def has_plain_added_tokens(settings: dict) -> bool:
    """Return whether every added token is matched literally, regardless of context."""
    options = ("single_word", "lstrip", "rstrip", "normalized")
    return not any(
        token[option] for token in settings["added_tokens"] for option in options
    )


def _steps(step: dict | None, sequence_key: str) -> list[dict]:
    return step.get(sequence_key, [step]) if step else []


def _matches_any_config(step: dict, configs: Iterable[dict]) -> bool:
    return any(
        all(step.get(name) == value for name, value in config.items())
        for config in configs
    )


class WordSplitter:
    """Splits text into the words passed to a tokenizer's model, using the library's normaliser and pre-tokenizer."""

    def __init__(self, file: TokenizerFile):
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
            "post_processor": None,
        }
        self._steps = Tokenizer.from_str(json.dumps(file.settings() | empty_model))

    def __call__(self, text: str) -> list[str]:
        if normalizer := self._steps.normalizer:
            text = normalizer.normalize_str(text)
        return [word for word, _ in self._steps.pre_tokenizer.pre_tokenize_str(text)]

    def spellings(self) -> dict[int, str]:
        """Return a ``str.translate`` table for plain letters and any leading whitespace that stays in the same word."""
        letters = {cp: self(chr(cp)) for cp in np.flatnonzero(IS_PLAIN_LETTER).tolist()}
        spaces = {
            ord(space): "".join(self(space))
            for space in " \n"
            if len(self(f"{space}a")) == 1
        }
        return {
            cp: words[0] for cp, words in letters.items() if len(words) == 1
        } | spaces


class PieceEncoder:
    """Splits texts into word-sized pieces and encodes them through a bounded cache.

    Most pieces are a single run of plain letters. These take a fast path: a translation table, which is several times
    faster than pre-tokenizing, followed by ``encode_word``. All other pieces go to ``encode_piece``. The cache is an
    Arrow table, which uses a fifth of the memory of a ``dict`` per piece.
    """

    def __init__(
        self,
        file: TokenizerFile,
        encode_word: Callable[[str], list[int]],
        encode_piece: Callable[[str], list[int]],
    ):
        self._cuts = file.safe_cuts()
        added_tokens = [token["content"] for token in file.settings()["added_tokens"]]
        splits_at_words = self._cuts.any() and not any(
            re.fullmatch(r" ?\w*", token) for token in added_tokens
        )
        self._spellings = WordSplitter(file).spellings() if splits_at_words else {}
        plain_chars = "".join(map(chr, self._spellings))
        self._plain = re.compile(
            f"[{plain_chars}][{plain_chars.strip()}]+" if plain_chars else "(?!)"
        )
        self._encode_word = encode_word
        self._encode_piece = encode_piece
        self._cache = CACHE_FIELDS.empty_table()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for null."""
        data, text_offsets = flatten_strings(texts)
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[1:-1] = self._cuts[encode_byte_pairs(data)]
        is_boundary[text_offsets] = True
        bounds = np.flatnonzero(is_boundary).astype(np.int32)
        pieces = pa.StringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
        ).dictionary_encode()
        ids, piece_offsets = flatten_strings(
            self._packed_ids(pieces.dictionary).take(pieces.indices)
        )
        return pa.ListArray.from_arrays(
            piece_offsets[np.searchsorted(bounds, text_offsets)] // 4,
            ids.view(np.int32),
        )

    def _packed_ids(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's 32-bit token ids as bytes, encoding and caching any misses. Pieces must be distinct."""
        hit_idx = pc.index_in(self._cache["piece"], value_set=pieces)
        hits = self._cache.filter(hit_idx.is_valid())
        hit_idx = hit_idx.drop_null().to_numpy()
        miss_idx = np.flatnonzero(np.bincount(hit_idx, minlength=len(pieces)) == 0)
        misses = self._entries(pieces.take(miss_idx))
        self._cache = pa.concat_tables(
            [self._cache if self._cache.nbytes < CACHE_BYTES else hits, misses]
        )
        return (
            pa.concat_tables([hits, misses])["ids"]
            .combine_chunks()
            .take(np.argsort(np.append(hit_idx, miss_idx)))
        )

    def _entries(self, pieces: pa.Array) -> pa.Table:
        ids, offsets = array("i"), array("i", [0])
        for piece in pieces.to_numpy(zero_copy_only=False):
            is_plain = self._plain.fullmatch(piece)
            ids.extend(
                self._encode_word(piece.translate(self._spellings))
                if is_plain
                else self._encode_piece(piece)
            )
            offsets.append(4 * len(ids))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        return pa.table(
            [pieces, pa.Array.from_buffers(pa.binary(), len(pieces), buffers)],
            schema=CACHE_FIELDS,
        )
