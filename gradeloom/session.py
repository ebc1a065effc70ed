"""SparkSession factory with sensible defaults. The library also works with any existing session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A per-session class loader slows code generation and is unnecessary with one session per app.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("gradeloom").config(
        map=_DEFAULT_CONF | dict(settings or {})
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()
