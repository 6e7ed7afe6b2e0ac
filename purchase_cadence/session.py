"""Builds a Spark session with defaults tuned for this library. Any other session also works."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The analyses share many plan fragments; the default of 100 compiled classes would keep evicting them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave `master` unset under `spark-submit`."""
    builder = SparkSession.builder.appName("purchase-cadence")
    builder = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()
