"""Spark session configuration shared by all jobs."""

from pyspark.sql import SparkSession

SQL_SETTINGS = {
    # Responses with duplicate keys are valid JSON; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split partitions skewed by a hot utility or poll key, even if this adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Responses compress about 20x, so partitions well below the default 1 MB still justify their own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Also the minimum scan split size. The default 4 MB holds about 400,000 records that need county assignment.
    "spark.sql.files.openCostInBytes": "1m",
    # A micro-batch compiles more classes than the default 100-entry cache can retain for the next batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings to an existing session without overriding values it has already set."""
    for key, value in SQL_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def session_builder(app_name: str = "darkhour") -> SparkSession.Builder:
    """Return a builder with all settings applied. Master, memory and checkpoint directory come from the cluster."""
    return SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **SQL_SETTINGS}
    )
