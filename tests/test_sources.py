from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from quaymill.concurrency import run_concurrently
from quaymill.operators.content.publishing import validate_sheet_dates
from quaymill.sources import workspace
from quaymill.sources.readers import load_table, read_table, stream_table
from quaymill.sources.schemas import SchemaError
from quaymill.sources.sheet import read_sheet_csv, write_sheet_csv
from quaymill.sources.tables import Table
from quaymill.streaming.runner import upsert_rows
from tests.awkward_rows import TOPICS
from tests.rows import day, make_sale, make_sku, topic
from tests.support import (
    assert_same_rows,
    create_input_df,
    stopping_before_commit_of,
    collect_sorted_rows,
)


@pytest.mark.parametrize("format", ["parquet", "orc", "csv", "json"])
def test_every_format_round_trips(spark, tmp_path, format):
    sales_df = create_input_df(
        spark,
        "daily_sales",
        [make_sale(0, 3, price=1.25, promo_flag=True), make_sale(1, None)],
    )
    sales_df.write.format(format).option("header", True).save(str(tmp_path / "sales"))
    assert_same_rows(
        load_table(spark, "daily_sales", str(tmp_path / "sales"), format), sales_df
    )


def test_missing_and_mistyped_columns_raise_schema_error(spark, tmp_path):
    skus_df = (
        create_input_df(spark, "skus", [make_sku(1)])
        .drop("brand")
        .withColumn("unit_size", F.lit("six"))
    )
    skus_df.write.parquet(str(tmp_path / "skus.parquet"))
    with pytest.raises(
        SchemaError, match="brand is missing; column unit_size is string, not bigint"
    ):
        read_table(spark, str(tmp_path), "skus")
    with pytest.raises(SchemaError):
        stream_table(spark, str(tmp_path), "skus")


@pytest.mark.parametrize(
    "content, complaint",
    [
        ("sku_id,category,unit_size,lead_time_days\n1,water,6,2\n", "header"),
        (
            "sku_id,category,brand,unit_size,lead_time_days\n1,water,A,six,2\n",
            "Malformed",
        ),
    ],
    ids=["missing column", "mistyped value"],
)
def test_malformed_csv_raises(spark, tmp_path, content, complaint):
    (tmp_path / "skus.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        read_table(spark, str(tmp_path), "skus", "csv").collect()


def test_stream_can_start_on_empty_directory(spark, tmp_path):
    (tmp_path / "skus.parquet").mkdir()
    assert stream_table(spark, str(tmp_path), "skus").isStreaming


@pytest.mark.parametrize("files", [1, 30])
def test_sheet_cells_round_trip_through_csv(spark, tmp_path, files):
    cells = [
        "a\r\nb",
        "a\rb",
        "\n",
        '"',
        '""',
        "#hash",
        "null",
        "\\N",
        ",",
        "\ufeffmark",
        "a\x00b",
        "x" * 50_000,
    ]
    rows = TOPICS + [
        topic(row_index, cell, category=cell, link=cell)
        for row_index, cell in enumerate(cells)
    ]
    write_sheet_csv(
        create_input_df(spark, "topics", rows).repartition(files),
        str(tmp_path / "sheet"),
    )
    expected = [
        {name: None if cell == "" else cell for name, cell in row.items()}
        for row in rows
    ]
    assert_same_rows(
        read_sheet_csv(spark, str(tmp_path / "sheet")),
        create_input_df(spark, "topics", expected),
    )


def test_reads_spreadsheet_export_with_bom_and_crlf(spark, tmp_path):
    export = '\ufeffRow,Category,Topic,Updated Date,Blog link\r\n2,Home,"two\nlines",,\r\n3,,Tea,,link\r\n'
    (tmp_path / "sheet.csv").write_bytes(export.encode())
    rows = collect_sorted_rows(read_sheet_csv(spark, str(tmp_path / "sheet.csv")))
    assert rows == [
        (2, "Home", "two\nlines", None, None),
        (3, None, "Tea", None, "link"),
    ]


def test_mismatched_sheet_header_raises(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text(
        "Row,Topic,Category,Updated Date,Blog link\n2,a,b,,\n"
    )
    with pytest.raises(Exception, match="header"):
        read_sheet_csv(spark, str(tmp_path / "sheet.csv")).collect()


def test_parses_only_valid_dates_in_exact_format(spark):
    date_strings = [
        "29/02/2024",
        "29/02/2025",
        "1/2/2025",
        "01/02/2025\n",
        "2025-02-01",
        "٠١/٠٢/٢٠٢٥",
        "",
        None,
    ]
    sheet_df = create_input_df(
        spark,
        "topics",
        [
            topic(row_index, "t", updated_date=text)
            for row_index, text in enumerate(date_strings)
        ],
    )
    validated_rows = validate_sheet_dates(sheet_df).orderBy("row_index").collect()
    assert [str(row.updated_on) for row in validated_rows] == ["2024-02-29"] + [
        "None"
    ] * 7
    assert [row.bad_date for row in validated_rows] == [
        False,
        True,
        True,
        True,
        True,
        True,
        False,
        False,
    ]


def create_dated_df(spark, *rows):
    return spark.createDataFrame(
        [(day(offset), name) for offset, name in rows], "date date, name string"
    ).coalesce(1)


def test_interrupted_write_preserves_previous_table_version(spark, tmp_path):
    table = Table(spark, str(tmp_path / "names")).replace(
        create_dated_df(spark, (0, "old"))
    )
    with stopping_before_commit_of("names"):
        table.replace(create_dated_df(spark, (0, "lost")))
    previous_df = table.read()
    table.replace(create_dated_df(spark, (0, "new")))
    assert (
        collect_sorted_rows(previous_df, "name"),
        collect_sorted_rows(table.read(), "name"),
    ) == ([("old",)], [("new",)])
    assert len(table.unused_folders()) == 2


def test_replace_partitions_overwrites_or_clears_only_target_partitions(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), partition_by="date").replace(
        create_dated_df(spark, (0, "a"), (1, "b"), (2, "c"))
    )
    unchanged_files = table.read([day(0)]).inputFiles()
    table.replace_partitions(
        create_dated_df(spark, (1, "B"), (3, "d")), [day(2)]
    ).append(create_dated_df(spark, (3, "e")))
    assert collect_sorted_rows(table.read()) == [
        (day(0), "a"),
        (day(1), "B"),
        (day(3), "d"),
        (day(3), "e"),
    ]
    assert table.read([day(0)]).inputFiles() == unchanged_files
    assert table.read([day(2)]).count() == 0


def test_upsert_inserts_new_keys_and_updates_existing_keys(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by="date")
    for rows in ([(0, "a")], [(1, "b")], [(0, "A"), (2, "c")]):
        upsert_rows(table, create_dated_df(spark, *rows), ["date"])
    assert collect_sorted_rows(table.read()) == [
        (day(0), "A"),
        (day(1), "b"),
        (day(2), "c"),
    ]


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by="month")

    def upsert_and_list_files(*rows):
        upsert_rows(
            table,
            create_dated_df(spark, *rows).withColumn("month", F.month("date")),
            ["date"],
        )
        return set(table.read().inputFiles())

    january_files = upsert_and_list_files((0, "a"), (5, "f"))
    upsert_and_list_files((40, "b"), (41, "c"))
    assert january_files < upsert_and_list_files(
        (40, "B")
    ) == upsert_and_list_files() and collect_sorted_rows(table.read(), "name") == [
        ("B",),
        ("a",),
        ("c",),
        ("f",),
    ]


def test_direct_parquet_read_raises_instead_of_returning_duplicates(spark, tmp_path):
    Table(spark, str(tmp_path)).replace(create_dated_df(spark, (0, "old"))).replace(
        create_dated_df(spark, (0, "new"))
    )
    with pytest.raises(Exception, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(str(tmp_path))


def test_replace_partitions_rejects_unpartitioned_table(spark, tmp_path):
    Table(spark, str(tmp_path)).replace(create_dated_df(spark, (0, "a")))
    with pytest.raises(ValueError, match="not partitioned by date"):
        Table(spark, str(tmp_path), partition_by="date").replace_partitions(
            create_dated_df(spark, (0, "b"))
        )


def test_scratch_folder_is_created_under_shared_folder(spark):
    assert Path(workspace.create_scratch_folder(spark, "test")).parent == Path(
        workspace.get_shared_folder(spark)
    )


def test_job_deletes_only_its_own_staged_data(spark):
    def create_staged_file():
        return Path(
            workspace.materialized(spark.range(3))
            .inputFiles()[0]
            .removeprefix("file://")
        )

    existing_path = create_staged_file()
    with workspace.releasing_stages():
        job_paths = [create_staged_file(), *run_concurrently(spark, create_staged_file)]
        assert all(path.exists() for path in job_paths)
    assert existing_path.exists() and not any(path.exists() for path in job_paths)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_with_local_warehouse_requires_checkpoint_dir(spark, master):
    cluster_session = mock.Mock(
        _jvm=spark._jvm,
        _jsc=spark._jsc,
        conf={"spark.sql.warehouse.dir": "/var/warehouse"},
    )
    cluster_session.sparkContext = mock.Mock(
        master=master, **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(cluster_session)


def test_local_mode_falls_back_to_warehouse_dir(spark, tmp_path):
    local_session = mock.Mock(
        _jvm=spark._jvm,
        _jsc=spark._jsc,
        conf={"spark.sql.warehouse.dir": str(tmp_path)},
    )
    local_session.sparkContext = mock.Mock(
        master="local[2]", **{"getCheckpointDir.return_value": None}
    )
    assert workspace.get_shared_folder(local_session).startswith(f"file:{tmp_path}/")
