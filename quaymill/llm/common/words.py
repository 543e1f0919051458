"""Word tokenization for the corpus operators.

A word is a run of ASCII letters, digits and non-ASCII characters, with only A-Z lowercased. This needs no Unicode
tables, so the JVM and Python tokenize every text identically.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from quaymill.functions.text import null_to_empty

SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD = f"[^{SEPARATORS}]+"

_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def extract_words(text: Column | str) -> Column:
    """Tokenize ``text`` into an ordered array of words. Null input yields an empty array."""
    text = null_to_empty(text)
    is_ascii = F.octet_length(text) == F.length(text)
    lowercased = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
    return F.regexp_extract_all(lowercased, F.lit(WORD), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD)).cast("long")


def normalize_bytes(utf8: bytes) -> bytes:
    """Lowercase A-Z and replace each separator with a space in UTF-8 encoded text."""
    return utf8.translate(_BYTE_NORMALIZATION_TABLE)


def split_words(utf8: bytes) -> list[bytes]:
    """Tokenize UTF-8 encoded text into normalized words."""
    return utf8.translate(_BYTE_NORMALIZATION_TABLE).split()
