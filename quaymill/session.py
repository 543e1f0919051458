"""SparkSession builder with defaults tuned for these jobs. Every job also runs on an externally created session."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if this adds a shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single job generates more than the default 100 classes, and a recompiled class needs JIT warm-up again.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "quaymill",
    master: str | None = None,
    conf_overrides: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll(list({**SPARK_CONF, **(conf_overrides or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()
