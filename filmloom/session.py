"""Recommended Spark session configuration. Every job also runs on a user-provided session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds classes to its session, and the isolated class loader slows down every compilation of generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # One loop iteration or micro-batch can generate more than the 100 classes that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def session_builder(app_name: str = "filmloom") -> SparkSession.Builder:
    """Start a builder; the master, sizes and `spark.checkpoint.dir` are left to the deployment."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONFIG)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config for the actions in a `with` block."""
    # Don't set or restore a value that is already in effect, since another thread may have set it.
    original_values = {
        key: current
        for key, value in values.items()
        if (current := spark.conf.get(key)) != value
    }
    for key in original_values:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
