"""Default Spark configuration for the jobs. These settings tune performance and do not affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that adds a shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A job runs dozens of stages, and incremental jobs rerun them for every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM never JIT-compiles larger methods, so such stages run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # With isolation enabled, executors make a remote lookup for every candidate class name in generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(
    name: str, settings: Mapping[str, object] | None = None
) -> SparkSession.Builder:
    """Return a session builder configured with :data:`DEFAULT_SPARK_CONF`, overridden by ``settings``."""
    return SparkSession.builder.appName(name).config(
        map=DEFAULT_SPARK_CONF | dict(settings or {})
    )
