"""SparkSession setup for tests, and configuration that reproduces large-scale query plans."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import SparkSession

from estiva.session import build_session

# The tests run many tiny jobs, for which the optimising JIT compiler costs more than it saves.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

CLUSTER_LIKE_CONF = {
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def create_spark_session(tmp_dir: Path) -> SparkSession:
    """Create a local, non-UTC session to catch results that depend on the session time zone."""
    spark = build_session(
        "estiva tests",
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.system.home={tmp_dir}",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark
