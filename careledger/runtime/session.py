"""Spark session setup and default configuration for the jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # The jobs run unattended. Recording a Python call site for every column would double their planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every batch of a feed generates the same classes, more than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Late events are never dropped, so streaming state keeps growing and is stored on disk instead of on the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Job results do not depend on the session settings. These only affect performance and display.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # When AQE finds that every partition fits this threshold, a shuffled hash join avoids sorting by long ids.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    **ROCKSDB_STATE_SETTINGS,
}

_SETTINGS_LOCK = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Values from ``settings`` or ``spark-submit`` override ``SQL_DEFAULTS``."""
    builder = SparkSession.builder.appName("careledger").config(map=STARTUP_SETTINGS)
    if master:
        builder = builder.master(master)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def unless_set(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` to unset session config keys. Keep the block short, as it holds a lock."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
