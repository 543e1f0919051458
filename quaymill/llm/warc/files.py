"""Read and write WARC files for crawlers and replay tools. Files are streamed, so they need not fit in memory."""

import gzip
import io
import uuid
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from quaymill.llm.common.frames import stored
from quaymill.llm.common.streams import create_file, resolve_filesystem, open_file
from quaymill.llm.warc.records import BATCH_BYTES, read_records, split_record_batches
from quaymill.sources import files

PART_FIELDS = pa.schema({"header": pa.binary(), "payload": pa.binary()})


def read_warc_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each record's ``header`` and ``payload`` from the ``.warc`` and ``.warc.gz`` files under ``input_dir``."""

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            with io.BufferedReader(open_file(path), BATCH_BYTES) as stream:
                for record in read_records(
                    gzip.GzipFile(fileobj=stream) if path.endswith(".gz") else stream
                ):
                    rows.append({"header": record.header, "payload": record.payload})
                    buffered_bytes += len(record.header) + len(record.payload)
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, PART_FIELDS)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, PART_FIELDS)

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return (
        reader.load(input_dir)
        .select("path")
        .mapInArrow(read_files, "header binary, payload binary")
    )


def write_warc_files(
    records_df: DataFrame, output_dir: str, compression_level: int = 6
) -> DataFrame:
    """Write each partition's ``record`` bytes to a ``.warc.gz`` file in a new or empty ``output_dir``.

    Each record is a separate gzip member to allow random access. Returns the remaining columns plus the ``file``,
    ``offset`` and ``length`` of that member. Each file is written to a temporary path and renamed on completion. A
    retried task uses the same final name, so executor loss does not duplicate records.
    """
    spark = records_df.sparkSession
    output_dir = files.qualify_path(spark, output_dir)
    if files.list_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = split_record_batches(batches)
        if (first_batch := next(batches, None)) is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        temp_path = f"{output_dir}/.{uuid.uuid4().hex}.open"
        with create_file(temp_path) as stream:
            for batch in chain([first_batch], batches):
                members = (
                    gzip.compress(record, compression_level, mtime=0)
                    for record in batch["record"].to_pylist()
                )
                offsets, lengths = zip(
                    *[(stream.tell(), stream.write(member)) for member in members]
                )
                index_cols = {
                    "file": [file_name] * len(batch),
                    "offset": offsets,
                    "length": lengths,
                }
                yield pa.record_batch(
                    {
                        **{
                            column: batch[column] for column in passthrough_schema.names
                        },
                        **index_cols,
                    }
                )
        filesystem, source_path = resolve_filesystem(temp_path)
        filesystem.move(source_path, resolve_filesystem(f"{output_dir}/{file_name}")[1])

    records_df = records_df.drop("file", "offset", "length").dropna(subset=["record"])
    passthrough_schema = records_df.drop("record").schema
    output_schema = (
        records_df.drop("record")
        .schema.add("file", "string")
        .add("offset", "long")
        .add("length", "long")
    )
    return stored(records_df.mapInArrow(write_partition, output_schema))
