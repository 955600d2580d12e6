"""SparkSession builders with the configuration the jobs are tuned for."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Tracker rows compress so well that the 1 MB default can mean seconds of work or a thousand output directories.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Capturing the Python call site of every column expression slows down planning for each batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every batch reruns the same plans. These settings let all queries in a job reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "clickwake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The launcher configures the master, resources and shared directory."""
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll(list({**_DEFAULT_SPARK_CONF, **(settings or {})}.items()))
    )
    return SparkSession.builder.config(conf=conf).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in one process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def build_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session with one shuffle partition per core."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        # Without its native library, Hadoop spawns a process for every local file it writes.
        "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -Djdk.lang.Process.launchMechanism=VFORK",
    }
    return build_session(settings={**local_conf, **(settings or {})})
