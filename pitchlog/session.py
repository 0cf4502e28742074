"""SparkSession setup for the CLI and tests. The library itself works with any session."""

from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Long-running streams checkpoint every batch; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("pitchlog").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(
    spark: SparkSession, overrides: Mapping[str, str | int | bool]
) -> SparkSession:
    """Clone the session with the given config overrides, leaving the original unchanged."""
    new_session = spark.newSession()
    runtime_settings = dict(spark.conf.getAll.items() - new_session.conf.getAll.items())
    for name, value in {**runtime_settings, **overrides}.items():
        # A session's config may include application-level settings that cannot be set at runtime.
        with suppress(AnalysisException):
            new_session.conf.set(name, value)
    return new_session
