"""Text-processing SQL expressions shared by the DuckDB queries."""


def tokens_sql(text: str) -> str:
    """Return SQL that splits text into lowercase alphanumeric tokens."""
    return rf"list_transform(regexp_extract_all(coalesce({text}, ''), '[\p{{L}}\p{{N}}]+'), lambda word: lower(word))"


def shingles_sql(tokens: str, size: int) -> str:
    """Return SQL for the distinct shingles of ``size`` consecutive tokens in a list column."""
    shingle = " || ' ' || ".join(
        f"{tokens}[start + {offset}]" for offset in range(size)
    )
    return f"list_distinct(list_transform(generate_series(1, len({tokens}) - {size - 1}), lambda start: {shingle}))"


def normalized_text_sql(text: str) -> str:
    """Return SQL that tokenizes text and joins the tokens with single spaces."""
    return f"coalesce(array_to_string({tokens_sql(text)}, ' '), '')"


def mentions(text: str, phrase: str) -> str:
    """Return a SQL predicate that matches a non-empty ``phrase`` on word boundaries in normalized ``text``."""
    return (
        f"({phrase} <> '' AND contains(' ' || {text} || ' ', ' ' || {phrase} || ' '))"
    )
