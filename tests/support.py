"""Test helpers for building small inputs and comparing Spark results against DuckDB."""

import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from types import ModuleType
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from quaymill.operators.common.joins import salted_join
from quaymill.sources import files
from quaymill.sources.schemas import TABLE_SCHEMAS, schema_of


def data_dir(scale: str) -> str:
    """Return the directory of the generated tables for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of the given input table; omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema_of(table_name)))


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the schema of the given input table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), schema_of(table_name)
    )


def write_inputs(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Append one Parquet part file to each named table in ``folder`` and return the folder path."""
    for table_name, rows in tables.items():
        table_dir = folder / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(folder)


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in ``folder``."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(folder) / f"{table_name}.parquet"
            if path.exists():
                connection.sql(
                    f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(connection.sql(statement))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, optionally selecting only ``columns``."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        (tuple(row) for row in rows),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    actual_pdf = _to_sorted_pandas(actual)
    expected_pdf = _to_sorted_pandas(expected)
    for field in actual.schema:
        actual_col = actual_pdf[field.name]
        expected_col = expected_pdf[field.name]
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, equal_nan=True
            )
            assert (
                actual[field.name].null_count == expected[field.name].null_count
            ), field.name
        else:
            matches = (actual_col == expected_col) | (
                actual_col.isna() & expected_col.isna()
            )
        mismatches = [
            pdf[~matches].head(3).to_dict("records")
            for pdf in (actual_pdf, expected_pdf)
        ]
        assert (
            matches.all()
        ), f"{field.name}: found {mismatches[0]}, expected {mismatches[1]}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            (
                f"list of {field.type.value_type}"
                if pa.types.is_list(field.type)
                else str(field.type)
            ),
        )
        for field in table.schema
    ]


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    pdf = table.to_pandas(integer_object_nulls=True)
    for field in table.schema:
        if pa.types.is_list(field.type):
            pdf[field.name] = [repr(value) for value in table[field.name].to_pylist()]
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return pdf.sort_values(
        [field.name for field in fields_floats_last], ignore_index=True
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_broadcast_plans(df: DataFrame) -> list[str]:
    """Return the subplan of each broadcast exchange planned before runtime statistics are available."""
    plans, broadcast_indent = [], None
    for line in get_physical_plan(df).splitlines():
        indent = len(line) - len(line.lstrip(" :+-"))
        if broadcast_indent is not None and indent > broadcast_indent:
            plans[-1] += line
        elif line[indent:].startswith("BroadcastExchange"):
            plans, broadcast_indent = [*plans, ""], indent
        else:
            broadcast_indent = None
    return plans


@contextmanager
def recording_broadcasts(
    module: ModuleType, storing: str = "materialized"
) -> Iterator[list[str]]:
    """Capture ``get_broadcast_plans`` for each DataFrame passed to the module function named by ``storing``."""
    plans, materialize = [], getattr(module, storing)

    def record_plans(df: DataFrame) -> DataFrame:
        plans.extend(get_broadcast_plans(df))
        return materialize(df)

    with mock.patch.object(module, storing, record_plans):
        yield plans


@contextmanager
def recording_salted_joins(module: ModuleType) -> Iterator[list[DataFrame]]:
    """Capture the result of each ``salted_join`` call that ``module`` makes within the context."""
    results = []

    def record_join(*args, **kwargs) -> DataFrame:
        results.append(salted_join(*args, **kwargs))
        return results[-1]

    with mock.patch.object(module, "salted_join", record_join):
        yield results


def count_rows_per_task(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition in the final stage."""
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping_before_commit_of(table_name: str) -> Iterator[None]:
    """Fail the job after it writes the table's data files but before it commits the new version."""
    original_publish = files.publish_text

    def publish_or_fail(spark: SparkSession, path: str, text: str) -> None:
        if f"/{table_name}/_versions/" in path:
            raise SimulatedJobFailure("stopped on purpose")
        original_publish(spark, path, text)

    with mock.patch.object(files, "publish_text", publish_or_fail), pytest.raises(
        Exception, match="on purpose"
    ):
        yield


def compute_ranking_metrics(
    scores: Iterable[float], labels: Iterable[int]
) -> tuple[float, float]:
    """Return ROC AUC over all positive-negative pairs, and average precision using each positive's score as a threshold."""
    scores, labels = np.array(list(scores)), np.array(list(labels))
    pairwise_signs = np.sign(
        np.subtract.outer(scores[labels == 1], scores[labels == 0])
    )
    return (pairwise_signs.mean() + 1) / 2, np.mean(
        [labels[scores >= threshold].mean() for threshold in scores[labels == 1]]
    )
