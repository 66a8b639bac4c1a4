"""SparkSession factory with the library's default configuration."""

from pyspark.sql import SparkSession

_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Avoid recompilation: one job generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(app_name: str = "orderloom", **overrides: str) -> SparkSession:
    """Get or create a session. The master and resources are configured through `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=_DEFAULT_CONFIG | overrides)
        .getOrCreate()
    )
