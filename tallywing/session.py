"""SparkSession configuration tuned for these jobs. The library works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # An observation takes about ten bytes in Parquet, so a small file still holds many rows.
    "spark.sql.files.openCostInBytes": "256k",
    # Reports run dozens of short queries; a larger cache avoids recompiling shared generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression doubles the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("tallywing").config(
        map={**SPARK_CONF, **(extra_conf or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
