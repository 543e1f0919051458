"""Small synthetic corpora, plus the edge-case rows and columns that every operator must handle."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, toxic int",
    "embeddings": "vec_id long, embedding array<float>",
    "conversations": "conv_id long, turn long, role string, text string",
    "pages": "page_id long, url string, html string",
}

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "row",
        "found",
        "docs",
        "ids",
        "score",
        "result",
        "start",
        "end",
        "spans",
        "count",
        "position",
        "tie",
    ),
    *(
        "node",
        "digest",
        "document",
        "term",
        "phrase",
        "n_words",
        "n_hit",
        "owner",
        "shard",
        "rank",
        "part",
        "order",
    ),
    *(
        "word",
        "bits",
        "leads_class",
        "n_links",
        "class_id",
        "places",
        "labels",
        "dimensions",
        "n_copies",
        "held_out",
    ),
    *(
        "terms",
        "item",
        "merge",
        "page",
        "payload",
        "address",
        "header",
        "group",
        "id",
        "block",
        "slot",
        "width",
    ),
)

EDGE_CASE_DOCUMENTS = [
    (9000, None),
    (9001, ""),
    (9002, " \n\t"),
    (9003, "?!..."),
    (None, "a row without an id"),
    (None, None),
    (9004, "the same row twice"),
    (9004, "the same row twice"),
    (9005, "one id, first text"),
    (9005, "one id, and a second text"),
    (9006, "İSTANBUL ΟΔΟΣ 森の家 é 🌿 \x00   ß"),
    (9007, " ".join(f"long{i % 5003}" for i in range(60_000))),
    (9008, "z" * 100_000),
]


def table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the ``name`` schema, null-padding short rows and adding every conflicting column."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    rows = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for column_name in CONFLICTING_COLUMN_NAMES:
        rows = rows.append_column(
            column_name, pa.array([f"own {column_name}"] * len(rows), pa.string())
        )
    return rows


def make_df(
    spark: SparkSession, rows: Iterable[tuple], name: str = "documents"
) -> DataFrame:
    """Create a multi-partition DataFrame from ``table(name, rows)``."""
    return spark.createDataFrame(table(name, rows)).repartition(3)


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write each table to ``folder`` as Parquet and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a DuckDB statement against the tables in an input directory and return the result."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            if (path := Path(folder) / f"{name}.parquet").exists():
                connection.sql(f"CREATE VIEW {name} AS FROM '{path}'")
        return pa.table(connection.sql(statement))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of ``tests.support.collect_sorted_rows``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def reference_tokenize(text: str | None) -> list[str]:
    """Split text into words using a plain Python reference implementation of the tokenization rule."""
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def random_words(rng: random.Random, length: int, vocabulary: int = 2000) -> list[str]:
    """Sample ``length`` random words from a vocabulary of the given size."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]
