"""A SparkSession configured for the attendance jobs.

Applications on a cluster usually get their session from the platform; this
helper is for local runs and tests. It turns on adaptive execution (runtime
re-planning, partition coalescing and skew-join splitting), keeps the web UI
off and pins the session time zone.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def make_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "rollcall",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = {**DEFAULT_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions)}
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
