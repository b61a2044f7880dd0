"""Spark session setup for the CLI. These settings only affect performance, not results."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has min/max statistics, so time filters can skip files in a month partition.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Clean up batch job checkpoints once they are unreferenced. Streams clean up theirs after every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression doubles the calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "barlake", conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the default config plus `conf_overrides`. The master comes from `spark-submit`."""
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll(list({**DEFAULT_SPARK_CONF, **(conf_overrides or {})}.items()))
    )
    return SparkSession.builder.config(conf=conf).getOrCreate()
