"""Queries that run each training-data operator on an input directory and return a compact per-document result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymill.llm import chat, credentials, language, toxicity
from quaymill.llm.common.frames import row_key
from quaymill.llm.contamination.benchmarks import measure_contamination
from quaymill.llm.lexical import rank_documents
from quaymill.llm.licenses.scan import scan_licenses
from quaymill.llm.manifest.dataset import Manifest
from quaymill.llm.neighbours import VectorIndex
from quaymill.llm.similarity.jaccard import jaccard_join
from quaymill.llm.tokens import bpe
from quaymill.llm.tokens.pieces import resolve_tokenizer_path
from quaymill.llm.tokens.store import TokenStore
from quaymill.llm.warc.archive import WebArchive
from quaymill.llm.warc.records import list_captures
from quaymill.operators.common.joins import skew_safe_join
from quaymill.sources.readers import get_table_path
from quaymill.sources.workspace import create_scratch_folder

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SPAN_KINDS = [*credentials.PATTERNS, "live"]


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the input directory."""
    return spark.read.parquet(get_table_path(data_dir, name))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _joined_sha256(values: Column, separator: str = ",") -> Column:
    return F.sha2(F.array_join(values, separator), 256)


def _size(values: Column | str) -> Column:
    return F.size(values).cast("long")


def round_trip_tokens(docs: DataFrame) -> DataFrame:
    """Return each document's token ids, token count, and SHA-256 digests of the ids and the decoded text."""
    return bpe.encode(docs, resolve_tokenizer_path(TOKENIZER), decoded=True).select(
        "doc_id",
        _size("ids").alias("n_tokens"),
        _joined_sha256(F.col("ids").cast("array<string>"), " ").alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
        "ids",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning the token count and digests of the ids and the decoded text."""
    return round_trip_tokens(read(spark, data_dir, "documents")).drop("ids")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using prototypes trained with a quarter of the documents held out."""
    docs = read(spark, data_dir, "documents")
    is_held_out = in_fold(2, 4)
    predictions = language.identify_languages(
        docs, language.learn_languages(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count, at a Jaccard threshold of 0.8 over word 5-grams."""
    return jaccard_join(read(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and flag documents with at least 5% coverage."""
    return measure_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _size("item_ids").alias("n_items"),
        _joined_sha256(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in every document as ``kind:start:end``, with a ``live`` span on each owner-specific value."""

    def build_span(kind: Column, start_col: str) -> Column:
        order = F.array_position(F.lit(SPAN_KINDS), kind)
        return F.struct(
            F.col(start_col).alias("start"),
            order.alias("order"),
            "end",
            kind.alias("kind"),
        )

    def format_spans(*kinds: str) -> Column:
        spans = F.filter(
            F.coalesce("found", F.array()), lambda span: span["kind"].isin(*kinds)
        )
        return F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    docs = read(spark, data_dir, "documents")
    match_spans = F.collect_set(build_span(F.col("kind"), "start"))
    live_spans = F.collect_set(
        F.when(F.col("verdict") == "live", build_span(F.lit("live"), "value_start"))
    )
    example_count = F.count_if(F.col("verdict") == "example").alias("examples")
    secrets_by_doc = credentials.find_secrets(docs).groupBy("key")
    secrets_by_doc = secrets_by_doc.agg(
        F.sort_array(F.concat(match_spans, live_spans)).alias("found"), example_count
    )
    return skew_safe_join(
        docs.select(row_key()), secrets_by_doc, ["key"], "left"
    ).select(
        "key.doc_id",
        *[
            _size(format_spans(kind)).alias(f"n_{kind}")
            for kind in credentials.BASE_PATTERNS
        ],
        _joined_sha256(format_spans(*credentials.BASE_PATTERNS)).alias("base_sha256"),
        F.array_join(format_spans(*SPAN_KINDS), ",").alias("spans"),
        _size(format_spans("live")).alias("n_live"),
        F.coalesce("examples", F.lit(0)).alias("n_example"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = read(spark, data_dir, "embeddings")
    return VectorIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations and mark the assistant turns, dropping duplicates and prefixes of other conversations."""
    return chat.format_chats(read(spark, data_dir, "conversations"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document to a token store, then read back its offset, token count and checksum."""
    store = TokenStore(spark, create_scratch_folder(spark, "tokens"))
    store.write(
        read(spark, data_dir, "documents"), resolve_tokenizer_path(TOKENIZER), END_ID
    )
    n_tokens = F.expr("length(ids) DIV 4").alias("n_tokens")
    return store.read(packed=True).select(
        "doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32")
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the input directory's labels, holding out a third of them."""
    labels = read(spark, data_dir, "labels").filter(~in_fold(1, 3))
    return toxicity.learn_toxicity(read(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and count its offending sentences."""
    return toxicity.score_toxicity(
        read(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        in_fold(1, 3).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.REJECT_THRESHOLD).cast("int").alias("predicted"),
        _size("sentences").alias("n_offending"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licenses whose phrases or notices it contains."""
    return scan_licenses(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _size("places").alias("n_base"),
        F.array_min("places.start").alias("first_word"),
        F.array_max("places.start").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("places.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    return rank_documents(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as a WARC record and return metadata for the records rebuilt from the archive."""
    archive = WebArchive(spark, create_scratch_folder(spark, "archive")).add_pages(
        read(spark, data_dir, "pages")
    )
    captures = list_captures(archive.records())
    return captures.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def check_inclusion_proofs(docs: DataFrame, docs_to_verify: DataFrame) -> DataFrame:
    """Write a manifest for ``docs`` and return the proof digest and result for each row of ``docs_to_verify``."""
    spark = docs.sparkSession
    results = (
        Manifest(spark, create_scratch_folder(spark, "manifest"))
        .write(docs)
        .verify(docs_to_verify)
    )
    proof_digest = _joined_sha256(F.col("siblings"), "").alias("proof_sha256")
    return results.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )
