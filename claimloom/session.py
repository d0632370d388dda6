"""SparkSession creation and recommended configuration."""

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Performance tuning only; none of these settings affect results.
RECOMMENDED_SETTINGS = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Cleaning text and opening files are expensive relative to data size, so keep parallelism high.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # A run has many more stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds artifacts, and per-session class loaders would recompile code for every stream.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Listing a hundred community partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.sql.session.timeZone": "UTC",
}

_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_AQE_BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"
# Join keys are roughly 40x larger in a hash table than in Parquet, so this expands to about 10 MB.
_MAX_STATIC_BROADCAST_BYTES = 256 << 10

_thresholds_lock = Lock()
_active_scope_counts: Counter[SparkSession] = Counter()
_original_thresholds: dict[SparkSession, tuple[str, str | None]] = {}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and resources come from ``spark-submit``."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def _parse_size_bytes(size: str) -> int:
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


@contextmanager
def measured_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit auto-broadcast to tables that are tiny on disk or small at runtime.

    By default, Spark estimates table size from compressed file size, so a few megabytes on disk
    can become a hash table of hundreds. The session's threshold still applies to the sizes that
    AQE measures. Scopes may nest and overlap; the last one to exit restores the settings.
    """
    with _thresholds_lock:
        if not _active_scope_counts[spark]:
            static_threshold = spark.conf.get(_BROADCAST_THRESHOLD_KEY)
            aqe_threshold = spark.conf.get(_AQE_BROADCAST_THRESHOLD_KEY, None)
            _original_thresholds[spark] = static_threshold, aqe_threshold
            spark.conf.set(
                _AQE_BROADCAST_THRESHOLD_KEY, aqe_threshold or static_threshold
            )
            spark.conf.set(
                _BROADCAST_THRESHOLD_KEY,
                min(_parse_size_bytes(static_threshold), _MAX_STATIC_BROADCAST_BYTES),
            )
        _active_scope_counts[spark] += 1
    try:
        yield
    finally:
        with _thresholds_lock:
            _active_scope_counts[spark] -= 1
            if not _active_scope_counts[spark]:
                del _active_scope_counts[spark]
                static_threshold, aqe_threshold = _original_thresholds.pop(spark)
                spark.conf.set(_BROADCAST_THRESHOLD_KEY, static_threshold)
                if aqe_threshold is None:
                    spark.conf.unset(_AQE_BROADCAST_THRESHOLD_KEY)
