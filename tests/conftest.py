import shutil
from pathlib import Path

import pytest

from quaymill.session import build_session
from quaymill.sources.schemas import TABLE_SCHEMAS
from tests.awkward_rows import EDGE_CASE_ROWS
from tests.support import data_dir, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "3g",
        "spark.buffer.pageSize": "2m",
        "spark.log.level": "ERROR",
        # Test inputs are too small to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Xmn500m",
        # Without Hadoop's native library each new file spawns a process, and checksum files would double the count.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        # Use a time zone far from UTC to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("quaymill tests", "local[*,2]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables(spark, tmp_path_factory) -> str:
    """Return an input directory with the smallest generated tables, each with a second file of edge-case rows."""
    input_dir = tmp_path_factory.mktemp("tables")
    for name in TABLE_SCHEMAS:
        (input_dir / f"{name}.parquet").mkdir()
        shutil.copyfile(
            Path(data_dir("sf0.001")) / f"{name}.parquet",
            input_dir / f"{name}.parquet" / "part-0.parquet",
        )
    return write_inputs(input_dir, **EDGE_CASE_ROWS)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles span multiple partitions, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
