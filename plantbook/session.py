"""Build a Spark session with the recommended settings for these jobs. Results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state is not bounded by a watermark, so it must be stored on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A rebuild has more stages than the default codegen cache holds, and streams rerun theirs every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site costs a dozen JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit `master` under spark-submit; `settings` override `RECOMMENDED_SETTINGS`."""
    builder = SparkSession.builder.appName("plantbook").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
