"""SparkSession setup for the CLI. Library code always uses the caller's session."""

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    name: str = "tailwake", settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a UTC session with the UI disabled. Master and resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(name)
        .config(map=_DEFAULTS | (settings or {}))
        .getOrCreate()
    )
