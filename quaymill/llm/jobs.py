"""Jobs that run the training-data operators, reading from an input directory and writing to an output directory.

Filter jobs write ``documents.parquet``, so one job's output directory can be the next job's input. Jobs never
overwrite an existing table.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymill.llm import chat, credentials, language, toxicity
from quaymill.llm.contamination.benchmarks import ContaminationRule, drop_contaminated
from quaymill.llm.contamination.phrase_index import PhraseIndex
from quaymill.llm.lexical import Bm25, rank_documents
from quaymill.llm.licenses import scan
from quaymill.llm.manifest.dataset import ManifestLayout, Manifest
from quaymill.llm.neighbours import RELAXATION, VectorIndex
from quaymill.llm.queries import read
from quaymill.llm.similarity.chosen_path import ChosenPathSearch
from quaymill.llm.similarity.jaccard import drop_near_duplicates
from quaymill.llm.tokens import bpe
from quaymill.llm.tokens.store import TokenStore
from quaymill.llm.warc.archive import WebArchive
from quaymill.llm.warc.files import read_warc_files, write_warc_files
from quaymill.llm.warc.snapshots import get_pages_as_of
from quaymill.sources.readers import get_table_path
from quaymill.sources.workspace import releasing_stages


def write(df: DataFrame, output_dir: str, table_name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back."""
    df.write.parquet(get_table_path(output_dir, table_name))
    return read(df.sparkSession, output_dir, table_name)


def filter_toxic(
    spark: SparkSession,
    input_dir: str,
    labelled_dir: str,
    output_dir: str,
    reject_from: float = toxicity.REJECT_THRESHOLD,
    settings: toxicity.TrainingSettings = toxicity.TrainingSettings(),
) -> DataFrame:
    """Train a classifier on the documents and labels in ``labelled_dir`` and write the non-toxic ``documents``."""
    model = toxicity.learn_toxicity(
        *[read(spark, labelled_dir, name) for name in ("documents", "labels")], settings
    )
    return write(
        toxicity.drop_toxic(read(spark, input_dir, "documents"), model, reject_from),
        output_dir,
        "documents",
    )


@releasing_stages()
def deduplicate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    search: ChosenPathSearch = ChosenPathSearch(),
    shingle_words: int = 5,
) -> DataFrame:
    """Write ``documents``, keeping one from each cluster of exact and near duplicates."""
    deduplicated = drop_near_duplicates(
        read(spark, input_dir, "documents"), search, shingle_words
    )
    return write(deduplicated, output_dir, "documents")


def index_phrases(spark: SparkSession, input_dir: str, index_dir: str) -> None:
    """Build a persistent phrase index of all documents, so multiple benchmarks can be checked without reindexing."""
    PhraseIndex.build(read(spark, input_dir, "documents"), index_dir)


@releasing_stages()
def decontaminate(
    spark: SparkSession,
    input_dir: str,
    benchmark_dir: str,
    output_dir: str,
    rule: ContaminationRule = ContaminationRule(),
    index_dir: str | None = None,
) -> DataFrame:
    """Write the ``documents`` whose benchmark overlap is below the contamination threshold."""
    docs = read(spark, input_dir, "documents")
    benchmark = read(spark, benchmark_dir, "benchmark")
    return write(
        drop_contaminated(docs, benchmark, rule, index_dir), output_dir, "documents"
    )


@releasing_stages()
def redact_secrets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    rule: credentials.OwnershipRule = credentials.OwnershipRule(),
) -> DataFrame:
    """Write all ``documents`` with secrets masked, leaving widely copied example values intact."""
    return write(
        credentials.redact_secrets(read(spark, input_dir, "documents"), rule),
        output_dir,
        "documents",
    )


def identify_languages(
    spark: SparkSession, input_dir: str, labelled_dir: str, output_dir: str
) -> DataFrame:
    """Train on the documents in ``labelled_dir`` and write each input document's predicted language to ``languages``."""
    model = language.learn_languages(read(spark, labelled_dir, "documents"))
    return write(
        language.identify_languages(read(spark, input_dir, "documents"), model),
        output_dir,
        "languages",
    )


@releasing_stages()
def scan_licenses(
    spark: SparkSession, input_dir: str, output_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Write each document's license labels to ``licenses``."""
    return write(
        scan.scan_licenses(read(spark, input_dir, "documents"), threshold=threshold),
        output_dir,
        "licenses",
    )


@releasing_stages()
def format_chats(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    template: chat.ChatTemplate = chat.ChatTemplate(),
) -> DataFrame:
    """Write conversations to ``chats`` as text with a loss mask, dropping any that are a prefix of another."""
    return write(
        chat.format_chats(read(spark, input_dir, "conversations"), template),
        output_dir,
        "chats",
    )


@releasing_stages()
def search_embeddings(
    spark: SparkSession,
    input_dir: str,
    queries_dir: str,
    output_dir: str,
    k: int = 20,
    relaxation: float = RELAXATION,
) -> DataFrame:
    """Write the ``k`` nearest input embeddings for each embedding in ``queries_dir`` to ``neighbours``."""
    index = VectorIndex.build(read(spark, input_dir, "embeddings"))
    return write(
        index.search(read(spark, queries_dir, "embeddings"), k, relaxation),
        output_dir,
        "neighbours",
    )


def encode(
    spark: SparkSession, input_dir: str, output_dir: str, tokenizer: str
) -> DataFrame:
    """Encode each document using a BPE tokenizer file and write the result to ``token_ids``."""
    return write(
        bpe.encode(read(spark, input_dir, "documents"), tokenizer),
        output_dir,
        "token_ids",
    )


def store_tokens(
    spark: SparkSession, input_dir: str, output_dir: str, tokenizer: str, end_id: int
) -> DataFrame:
    """Write compressed token ids to a token store in ``output_dir`` and return its index."""
    return (
        TokenStore(spark, output_dir)
        .write(read(spark, input_dir, "documents"), tokenizer, end_id)
        .index()
    )


@releasing_stages()
def search_documents(
    spark: SparkSession,
    input_dir: str,
    benchmark_dir: str,
    output_dir: str,
    k: int = 10,
    formula: Bm25 = Bm25(),
) -> DataFrame:
    """Write the top ``k`` documents by BM25 score for each benchmark item to ``matches``."""
    docs = read(spark, input_dir, "documents")
    benchmark = read(spark, benchmark_dir, "benchmark")
    return write(rank_documents(docs, benchmark, k, formula), output_dir, "matches")


def archive_pages(
    spark: SparkSession, input_dir: str, archive_dir: str, captured_at: dt.datetime
) -> None:
    """Add the ``pages`` of one crawl to a web archive, which deduplicates payloads."""
    WebArchive(spark, archive_dir).add_pages(
        read(spark, input_dir, "pages"), captured_at
    )


def import_warc(spark: SparkSession, input_dir: str, archive_dir: str) -> None:
    """Add the records of all WARC files under ``input_dir`` to a web archive."""
    WebArchive(spark, archive_dir).add_records(read_warc_files(spark, input_dir))


@releasing_stages()
def export_warc(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Export the archive in ``input_dir`` as WARC files under ``warc`` and write the record ``offsets``."""
    return write(
        write_warc_files(WebArchive(spark, input_dir).records(), f"{output_dir}/warc"),
        output_dir,
        "offsets",
    )


@releasing_stages()
def restore_pages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Write a point-in-time snapshot of the archive in ``input_dir`` to ``pages``, decoding payloads as UTF-8."""
    pages = get_pages_as_of(WebArchive(spark, input_dir), as_of)
    html = F.make_valid_utf8(F.col("payload").cast("string")).alias("html")
    return write(
        pages.select("page_id", "url", html, "captured_at"), output_dir, "pages"
    )


def write_manifest(
    spark: SparkSession,
    input_dir: str,
    manifest_dir: str,
    layout: ManifestLayout = ManifestLayout(),
) -> None:
    """Write a Merkle tree manifest of all documents, with the root hash in ``manifest.json``."""
    Manifest(spark, manifest_dir).write(read(spark, input_dir, "documents"), layout)


@releasing_stages()
def verify_manifest(
    spark: SparkSession, input_dir: str, manifest_dir: str, output_dir: str
) -> DataFrame:
    """Verify documents against a manifest and write the changed, added and missing ones to ``faults``."""
    manifest = Manifest(spark, manifest_dir)
    docs = read(spark, input_dir, "documents")
    fault_type = F.when(F.isnull("leaf"), "added").otherwise("changed").alias("fault")
    failed = (
        manifest.verify(docs).filter(~F.col("verified")).select("doc_id", fault_type)
    )
    return write(
        failed.union(manifest.missing(docs).select("doc_id", F.lit("lost"))),
        output_dir,
        "faults",
    )


@releasing_stages()
def compare_manifests(
    spark: SparkSession, input_dir: str, earlier_dir: str, output_dir: str
) -> DataFrame:
    """Write the ``changes`` from an earlier manifest to the one in ``input_dir``, without reading any documents."""
    return write(
        Manifest(spark, input_dir).changes_since(Manifest(spark, earlier_dir)),
        output_dir,
        "changes",
    )


JOBS = (
    filter_toxic,
    deduplicate,
    index_phrases,
    decontaminate,
    redact_secrets,
    identify_languages,
    scan_licenses,
    format_chats,
    search_embeddings,
    encode,
    store_tokens,
    search_documents,
    archive_pages,
    import_warc,
    export_warc,
    restore_pages,
    write_manifest,
    verify_manifest,
    compare_manifests,
)
