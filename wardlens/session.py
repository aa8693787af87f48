"""Build a Spark session tuned for these workloads.

No job depends on this module: each uses the caller's session and leaves its configuration unchanged.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These take effect only when Spark starts.
STARTUP_SETTINGS = {
    # With over 2,000 shuffle partitions Spark records only mean block sizes, which would hide data skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Avoid recompiling generated code: the report suite alone needs more than the default 100 cache entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column costs more than planning a small report.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# These apply only if the cluster or ``spark-submit`` has not already set them.
SQL_DEFAULTS = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition of one side is small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``settings`` override this module's defaults."""
    builder = SparkSession.builder.appName("wardlens").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
