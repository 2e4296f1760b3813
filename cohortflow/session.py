"""Spark session configuration tuned for these jobs. Every job also runs in a default session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
PYTHON_PUSHDOWN = "spark.sql.python.filterPushdown.enabled"
STRICT_CO_PARTITIONING = "spark.sql.requireAllClusterKeysForCoPartition"

# Settings that specific operators need. Spark reads them at execution time, so they can't be restored before then.
REQUIRED_SETTINGS = {
    # Spark's default limit lets batches of long texts use too much Python worker memory.
    ARROW_BATCH_BYTES: str(4 << 20),
    PYTHON_PUSHDOWN: "true",
    # Allow bucketed joins when the bucket columns are a subset of the join keys.
    STRICT_CO_PARTITIONING: "false",
}

SETTINGS = {
    **{name: REQUIRED_SETTINGS[name] for name in (ARROW_BATCH_BYTES, PYTHON_PUSHDOWN)},
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to sort-merge when runtime statistics show that one side's partitions fit in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The data compresses so well that even one megabyte is worth splitting across cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.files.openCostInBytes": "512k",
    # The jobs share many stages. Cache their generated code, and load it with the application's own class loader.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # JVM case mappings are sufficient for codes; loading the ICU mappings takes several seconds per executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Capturing Python call sites adds several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_conf_lock = Lock()
_conf_overrides: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit `master` under spark-submit; `settings` override the defaults."""
    builder = SparkSession.builder.appName("cohortflow").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def ensure_setting(spark: SparkSession, name: str, insist: bool = False) -> None:
    """Apply one of the `REQUIRED_SETTINGS` to a session. An existing value is overwritten only if `insist` is true."""
    if insist or spark.conf.get(name, None) is None:
        spark.conf.set(name, REQUIRED_SETTINGS[name])


@contextmanager
def switched_on(spark: SparkSession, name: str) -> Iterator[None]:
    """Temporarily enable a setting, reference-counted across threads. The last exit restores the original value."""
    with _conf_lock:
        ref_count, original_value = _conf_overrides.get((spark, name)) or (
            0,
            spark.conf.get(name, None),
        )
        spark.conf.set(name, "true")
        _conf_overrides[spark, name] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _conf_lock:
            ref_count, original_value = _conf_overrides.pop((spark, name))
            if ref_count > 1:
                _conf_overrides[spark, name] = ref_count - 1, original_value
            elif original_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_value)
