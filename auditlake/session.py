"""Build Spark sessions tuned for auditlake jobs."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

_STATE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

# Performance tuning for long-running jobs; none of these settings affect results.
TUNING = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and executor sizes are left to ``spark-submit``."""
    options = {**TUNING, **(settings or {})}
    return SparkSession.builder.appName("auditlake").config(map=options).getOrCreate()


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the cluster, catalog and config of ``spark``, then apply ``settings``."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value:
            # Spark rejects changes to cluster-level configs, which both sessions already share.
            with suppress(AnalysisException):
                session.conf.set(key, value)
    for key, value in settings.items():
        session.conf.set(key, value)
    return session
