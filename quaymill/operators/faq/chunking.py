"""Transform FAQ page revisions into clean text, chunks and index rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymill.functions.html import html_to_text
from quaymill.functions.text import tokens_to_text, tokenize
from quaymill.functions.vectors import Embedder, hashed_token_counts, norm
from quaymill.operators.common.latest import get_latest_rows

CHUNK_KEY = ("page_id", "pair_no")
PASSAGE_KEY = ("page_id", "passage_no")
CHUNK_CONTENT_COLUMNS = ("org_id", "product", "question", "answer")


def get_latest_revisions(pages: DataFrame) -> DataFrame:
    """Return the latest revision of each page, including deletions (revisions with null ``html``)."""
    return get_latest_rows(pages, ["page_id"], "updated_at")


def clean_documents(pages: DataFrame) -> DataFrame:
    """Return the ``text`` of each non-deleted page, with markup stripped and line breaks preserved."""
    active_pages = get_latest_revisions(pages).dropna(subset=["html"])
    return active_pages.select(
        "page_id", "org_id", "product", html_to_text("html").alias("text")
    )


def extract_qa_pairs(text: Column) -> Column:
    """Extract the complete question-answer pairs from clean text, each with its block's position as ``pair_no``.

    A line starting with ``Q:`` opens a block, and the block's first line starting with ``A:`` begins its answer.
    """

    def to_pair(parts: Column, position: Column) -> Column:
        question, answer = (
            F.trim(F.replace(F.get(parts, i), F.lit("\n"), F.lit(" "))) for i in (0, 1)
        )
        return F.struct(
            (position - 1).alias("pair_no"),
            question.alias("question"),
            answer.alias("answer"),
        )

    blocks = F.split(F.concat(F.lit("\n"), text), "\n[Qq]:")
    pairs = F.transform(
        F.transform(blocks, lambda block: F.split(block, "\n[Aa]:", 2)), to_pair
    )
    return F.filter(
        pairs,
        lambda pair: (pair["pair_no"] >= 0)
        & (pair["question"] != "")
        & (pair["answer"] != ""),
    )


def chunk_qa_pairs(documents: DataFrame) -> DataFrame:
    """Split documents into one chunk per question-answer pair, since each pair is self-contained."""
    pairs = documents.select(
        "page_id", "org_id", "product", F.inline(extract_qa_pairs(F.col("text")))
    )
    return pairs.select(*CHUNK_KEY, *CHUNK_CONTENT_COLUMNS)


def chunk_sliding_windows(
    documents: DataFrame, size: int = 200, overlap: int = 40, kept: Sequence[str] = ()
) -> DataFrame:
    """Split each text into overlapping windows of up to ``size`` tokens, for pages without question-answer pairs."""
    if not 0 <= overlap < size:
        raise ValueError("overlap must be at least 0 and below size")
    stride = size - overlap
    num_tokens = F.size("tokens")
    last_window_no = F.ceil(F.greatest(num_tokens - size, F.lit(0)) / stride).cast(
        "int"
    )
    window = F.slice("tokens", F.col("window_no") * stride + 1, size)
    return (
        documents.select("page_id", *kept, tokenize("text").alias("tokens"))
        .withColumn(
            "window_no",
            F.explode(F.when(num_tokens > 0, F.sequence(F.lit(0), last_window_no))),
        )
        .withColumns({"token_count": F.size(window), "text": F.array_join(window, " ")})
        .drop("tokens")
    )


def chunk_text() -> Column:
    """Concatenate a chunk's question and answer."""
    return F.concat_ws(" ", "question", "answer")


def embed_text(
    df: DataFrame, text: Column, embedder: Embedder = hashed_token_counts
) -> DataFrame:
    """Add the ``embedding`` of ``text`` and its ``norm``."""
    return df.withColumn("embedding", embedder(text)).withColumn(
        "norm", norm("embedding")
    )


def build_index_rows(
    revisions: DataFrame, embedder: Embedder = hashed_token_counts
) -> DataFrame:
    """Chunk and embed ``revisions``, which must contain one revision per page.

    A page that is ``removed`` or has no complete pair yields a tombstone row with a null ``pair_no``. The tombstone
    records the revision, so that a late-arriving older revision cannot restore the chunks.
    """
    # Extract the pairs into their own column before exploding; otherwise every chunk would carry its page's HTML.
    pairs = extract_qa_pairs(html_to_text("html")).alias("pairs")
    pages = revisions.select(
        "page_id",
        "org_id",
        "product",
        "updated_at",
        F.isnull("html").alias("removed"),
        pairs,
    )
    chunks = pages.select("*", F.inline_outer("pairs")).drop("pairs")
    return embed_text(chunks, chunk_text(), embedder)


def build_passage_rows(
    documents: DataFrame, embedder: Embedder = hashed_token_counts
) -> DataFrame:
    """Split clean pages into embedded passages: question-answer pairs, or sliding windows if a page has no pairs.

    ``documents`` is scanned twice.
    """
    page_cols = ("page_id", "org_id", "product")
    prose_docs = documents.filter(F.size(extract_qa_pairs(F.col("text"))) == 0)
    pairs = chunk_qa_pairs(documents).select(
        *page_cols, F.lit("pair"), "pair_no", "answer", chunk_text()
    )
    windows = chunk_sliding_windows(prose_docs, kept=page_cols[1:]).select(
        *page_cols, F.lit("window"), "window_no", "text", tokens_to_text("text")
    )
    passages = pairs.union(windows).toDF(
        *page_cols, "kind", "passage_no", "passage", "searched"
    )
    return embed_text(passages, F.col("searched"), embedder).drop("searched")


def get_newer_revisions(pages: DataFrame, index: DataFrame) -> DataFrame:
    """Return the latest page revisions that are newer than ``index``, with the indexed timestamp as ``replaces``."""
    indexed_revisions = index.groupBy("page_id").agg(
        F.max("updated_at").alias("replaces")
    )
    is_newer = F.col("replaces").isNull() | (F.col("updated_at") > F.col("replaces"))
    return (
        get_latest_revisions(pages)
        .join(indexed_revisions, "page_id", "left")
        .filter(is_newer)
    )


def diff_index(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two index snapshots and label each chunk as added, removed, changed or unchanged."""

    def select_snapshot(chunks: DataFrame, name: str) -> DataFrame:
        return chunks.select(
            *CHUNK_KEY,
            F.struct(*CHUNK_CONTENT_COLUMNS).alias(name),
            F.col("norm").alias(f"{name}_norm"),
        )

    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("changed")
    )
    joined = select_snapshot(before, "old").join(
        select_snapshot(after, "new"), list(CHUNK_KEY), "full"
    )
    return joined.select(
        *CHUNK_KEY, change_type.alias("change"), "old_norm", "new_norm"
    )
