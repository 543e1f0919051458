"""Read and write CSV exports of the editors' topic sheet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from quaymill.sources.readers import TEXT_FORMAT_OPTIONS, read_table, get_table_path
from quaymill.sources.schemas import schema_of

# The sheet's column headers, in order.
HEADER = ("Row", "Category", "Topic", "Updated Date", "Blog link")


def write_sheet_csv(sheet: DataFrame, path: str) -> None:
    """Export the sheet to the new folder ``path`` as UTF-8 CSV files, each with a header row."""
    sheet.select(*schema_of("topics").names).toDF(*HEADER).write.csv(
        path,
        header=True,
        escape='"',
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_sheet_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV exports verbatim, except that empty cells become null. Fails on a header mismatch."""
    schema = schema_of("topics")
    csv_schema = StructType(
        [StructField(header, field.dataType) for header, field in zip(HEADER, schema)]
    )
    sheet = (
        spark.read.options(**TEXT_FORMAT_OPTIONS["csv"])
        .schema(csv_schema)
        .csv(path)
        .toDF(*schema.names)
    )
    return sheet.withColumns(
        {name: F.nullif(F.col(name), F.lit("")) for name in schema.names[1:]}
    )


def read_sheet(
    spark: SparkSession, data_dir: str, format: str = "parquet"
) -> DataFrame:
    """Read ``topics`` from an input folder, as either CSV exports or a typed table."""
    if format == "csv":
        return read_sheet_csv(spark, get_table_path(data_dir, "topics", format))
    return read_table(spark, data_dir, "topics", format)
