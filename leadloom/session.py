"""SparkSession setup for the CLI and tests. The jobs also run in any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_COMMON_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs run the same steps for every batch, so cache and share the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def _local_mode_settings(cores: int) -> dict[str, str]:
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": str(cores),
        # Every sort allocates at least one memory page, so the default page size is far too large.
        "spark.buffer.pageSize": "2m",
        # Listing local files is faster on the driver than in a Spark job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    }


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session in local mode if ``local_cores`` is set, else on the submitted master."""
    local_settings = _local_mode_settings(local_cores) if local_cores else {}
    merged_settings = {**_COMMON_SETTINGS, **local_settings, **(settings or {})}
    return (
        SparkSession.builder.appName("leadloom")
        .config(map=merged_settings)
        .getOrCreate()
    )
