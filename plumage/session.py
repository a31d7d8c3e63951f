"""Session settings the jobs are designed for.

Adaptive query execution re-plans joins and aggregates from run-time sizes,
splits skewed join partitions, and merges small shuffle partitions.  The
RocksDB state store keeps the prediction stream's table of seen checklist ids
on local disk instead of the executor heap, so it can grow with the data.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(app_name: str = "plumage", master: str | None = None, **overrides: str) -> SparkSession:
    """A session with the recommended settings; ``overrides`` win over them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED, **overrides}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
