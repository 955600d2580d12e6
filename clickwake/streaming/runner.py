"""Start a job's streaming queries together and wait for them to terminate."""

import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickwake.files import SharedPath
from clickwake.operators.windows import format_interval
from clickwake.session import is_local
from clickwake.streaming.options import Mode, RunOptions

_STREAMING_CONF_PREFIX = "spark.sql.streaming"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Windows close in the micro-batch after the one that advanced the watermark, so it must run even without data.
_REQUIRED_CONF = {f"{_STREAMING_CONF_PREFIX}.noDataMicroBatches.enabled": "true"}

# Defaults that the session can override: state is stored off-heap and checkpointed incrementally.
_DEFAULT_CONF = {
    f"{_STREAMING_CONF_PREFIX}.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # All partitions on an executor share one native memory limit, regardless of state size.
    f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Otherwise every partition preallocates megabytes of disk, however little state it has.
    f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.allowFAllocate": "false",
}

# On a mounted disk the default checkpoint file manager spawns shell commands for every file it renames.
# Hadoop already writes a checksum next to each file, so Spark's own checksum is redundant.
_MOUNTED_DISK_DEFAULT_CONF = {
    f"{_STREAMING_CONF_PREFIX}.checkpointFileManagerClass": f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager",
    f"{_STREAMING_CONF_PREFIX}.checkpoint.fileChecksum.enabled": "false",
}

# Executors may still be registering when a job starts, so the core count can be too low.
_MIN_CLUSTER_PARTITIONS = 200

_POLL_SECONDS = 0.1
_settings_lock = threading.Lock()


def run_queries(
    spark: SparkSession,
    writers: Sequence[DataStreamWriter],
    job_dir: SharedPath,
    options: RunOptions,
    interval_seconds: float,
) -> None:
    """Run the queries concurrently. If one fails, stop the others and raise its error."""
    is_live = options.mode == Mode.LIVE
    trigger = (
        {"processingTime": format_interval(interval_seconds)}
        if is_live
        else {"availableNow": True}
    )
    queries: list[StreamingQuery] = []
    try:
        with _settings_lock, _override_session_conf(
            spark, _resolve_streaming_conf(spark, job_dir)
        ):
            for writer in writers:
                queries.append(writer.trigger(**trigger).start())
        while not all([query.awaitTermination(_POLL_SECONDS) for query in queries]):
            if (
                is_live
                and options.stop_when_idle
                and all(_is_idle(query) for query in queries)
            ):
                break
    finally:
        for query in queries:
            query.stop()


def _resolve_streaming_conf(spark: SparkSession, job_dir: SharedPath) -> dict[str, str]:
    defaults = _DEFAULT_CONF | (
        _MOUNTED_DISK_DEFAULT_CONF if job_dir.is_mounted() else {}
    )
    # State partitions are never coalesced or split at runtime, so base their default number on the core count.
    cores = spark.sparkContext.defaultParallelism
    defaults["spark.sql.shuffle.partitions"] = str(
        cores if is_local(spark) else max(cores, _MIN_CLUSTER_PARTITIONS)
    )
    return {
        key: spark.conf.get(key, value) for key, value in defaults.items()
    } | _REQUIRED_CONF


@contextmanager
def _override_session_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session configuration. A query copies the configuration when it starts."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _is_idle(query: StreamingQuery) -> bool:
    progress = query.lastProgress
    if progress is None:
        return False
    if any(operator.numRowsTotal for operator in progress.stateOperators):
        return False
    # The first source is the feed. The live clock always has a tick pending, which does not count as input.
    return progress.sources[0].numInputRows == 0 or not query.status["isDataAvailable"]
