"""A streaming job: one input feed, its outputs, and a directory for its tables and checkpoints."""

import json
import math
import uuid
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickwake.files import SharedPath
from clickwake.operators.windows import format_interval
from clickwake.scratch import transfer_to_session, temporary_tables
from clickwake.sinks.batch_table import BatchTable
from clickwake.sinks.folder_table import FolderTable
from clickwake.sources.feeds import Feed
from clickwake.streaming.options import Clock, Mode, RunOptions
from clickwake.streaming.runner import run_queries

_MAX_TIMESTAMP = "9999-12-31T00:00:00Z"
_DEFAULT_TRIGGER_INTERVAL_MS = 20_000
_EPSILON_SECONDS = 0.001
_PROGRESS = "_progress"
_IS_TICK = "_is_tick"
_LATE = "late"


class _Output(NamedTuple):
    rows: DataFrame
    handle: Callable[[DataFrame, int], object]
    table: BatchTable | None = None


class StreamJob:
    """Registers and runs the outputs of a streaming job.

    Outputs share one streaming query, and therefore the same micro-batches. The checkpoint is stored
    under ``folder``, so rerunning a job with the same folder resumes it.

    Attributes:
        identity: Unique job ID, stable for the lifetime of the checkpoint.
    """

    def __init__(
        self, spark: SparkSession, source: Feed, folder: str, options: RunOptions
    ):
        self.spark = spark
        self._source = source
        self._folder = SharedPath(spark, folder)
        self._options = options
        self._checkpoints = self._folder / "_checkpoints"
        self._end_signals = self._checkpoints / "end_of_input"
        self._feed = source.stream(spark)
        self._outputs: dict[str, _Output] = {}
        self._output_mode = "append"
        self._own_queries: list[DataStreamWriter] = []
        self._timers: list[Callable[[int], object]] = []
        self._step_ms: int | None = None

        identity_file = self._checkpoints / "identity"
        if not identity_file.exists():
            identity_file.publish_text(uuid.uuid4().hex)
        self.identity = identity_file.read_text()
        self._claim(self._folder)

    def path(self, name: str) -> str:
        """Return the path of the job's table called ``name``."""
        return f"{self._folder}/{name}"

    def input(self) -> DataFrame:
        """Return the input stream, with ``arrived_at`` taken from the job's clock."""
        if self._options.clock == Clock.LIVE:
            return self._feed.withColumn("arrived_at", F.current_timestamp())
        return self._feed

    def by_arrival(
        self, df: DataFrame, step_seconds: float, extra_slack_seconds: float = 0
    ) -> DataFrame:
        """Add a watermark on ``arrived_at`` for windows that slide every ``step_seconds``.

        Pass the unfiltered input and filter afterwards, so that all traffic advances the watermark. A row
        that arrives after one of its windows has closed is written unchanged to the ``late`` table. Use a step
        of 0 when grouping by the timestamp itself; the latest timestamp then stays open for further rows.
        """
        self._step_ms = round(step_seconds * 1000)
        if self._options.clock == Clock.RECORDED:
            ticks_df = self._end_tick()
            delay_seconds = self._source.disorder_seconds
        else:
            ticks_df = self._end_tick().union(self._clock_ticks())
            delay_seconds = 0
        delay_seconds += extra_slack_seconds + (0 if step_seconds else _EPSILON_SECONDS)
        return self._with_watermark(
            df, ticks_df, "arrived_at", delay_seconds, F.lit(True)
        )

    def by_event_time(
        self, df: DataFrame, time_col: str, delay_seconds: float, trusted: Column
    ) -> DataFrame:
        """Add a watermark on ``time_col`` that closes a window once a trusted row is ``delay_seconds`` past its end.

        Untrusted rows still count towards their windows, but do not advance the watermark. Otherwise a
        single client whose clock is a year ahead would make all real traffic late.
        """
        return self._with_watermark(
            df, self._end_tick(), time_col, delay_seconds, trusted
        )

    def append(self, name: str, df: DataFrame) -> BatchTable:
        """Add an output that appends each row exactly once to the table at ``path(name)``."""
        table = self.table(name, df.schema.toDDL())
        self._outputs[name] = _Output(df, table.append, table)
        return table

    def table(self, name: str, schema: str, path: str | None = None) -> BatchTable:
        """Return a table for this job's micro-batches, located at ``path(name)`` by default."""
        if path:
            self._claim(SharedPath(self.spark, path))
        return BatchTable(self.spark, path or self.path(name), schema)

    def copy(self, name: str, df: DataFrame, path: str | None = None) -> None:
        """Add a separate query that writes a large, stateless stream directly to a table that other jobs can read."""
        if path:
            self._claim(SharedPath(self.spark, path))
        writer = df.writeStream.format("parquet").option(
            "path", path or self.path(name)
        )
        self._own_queries.append(
            writer.option("checkpointLocation", str(self._checkpoints / name))
        )

    def each_batch(
        self,
        name: str,
        df: DataFrame,
        handler: Callable[[DataFrame, int], object],
        updates: bool = False,
    ) -> None:
        """Add an output that calls ``handler(batch_df, batch_id)`` for every non-empty micro-batch.

        The batch is materialized first, so stateful operators run once however often it is read,
        and the handler gets regular batch planning with adaptive skew handling. The last batch is
        replayed after a failure, so handlers must be idempotent. With ``updates``, the job runs in
        update mode: aggregates are emitted whenever they change, rather than once when their windows close.
        """
        self._outputs[name] = _Output(df, handler)
        if updates:
            self._output_mode = "update"

    def each_batch_with_state(
        self,
        name: str,
        df: DataFrame,
        state_table: FolderTable,
        process_batch: Callable[[DataFrame, int], DataFrame],
        removed: Column | None = None,
    ) -> None:
        """Like :meth:`each_batch`, for a ``process_batch`` function that maintains keyed state across batches.

        The function reads ``state_table``, writes its outputs and returns the state rows that changed or are
        ``removed``. These are committed last, together with the batch ID, so a replayed batch either
        sees the same state as on its first attempt or is skipped. Unlike a per-key state function, it runs a
        full Spark plan and can distribute one key's rows across many tasks.
        """

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            last_committed_id = state_table.last_batch()
            if batch_id < last_committed_id:
                raise RuntimeError(
                    f"the checkpoint in {self._folder} is older than the state kept beside it"
                )
            if batch_id > last_committed_id:
                state_table.upsert(process_batch(batch_df, batch_id), removed, batch_id)

        self.each_batch(name, df, handle_batch)

    def expire(
        self, state_table: FolderTable, get_end_ms: Callable[[str], int]
    ) -> None:
        """Drop each partition of ``state_table`` once the watermark reaches its end time, even in an empty batch."""
        self._timers.append(
            lambda now_ms: state_table.drop(
                [
                    name
                    for name in state_table.partitions()
                    if get_end_ms(name) <= now_ms
                ]
            )
        )

    def watermark_ms(self, batch_id: int) -> int:
        """Read a micro-batch's watermark from the checkpoint's offset log."""
        if batch_id < 0:
            return 0
        _, metadata, *_ = (
            (self._checkpoints / f"main/offsets/{batch_id}").read_text().splitlines()
        )
        return json.loads(metadata)["batchWatermarkMs"]

    def run(self) -> None:
        """Run all outputs, blocking until the run ends according to its options."""
        drain_marker = self._end_signals / "drained"
        is_draining = self._options.mode == Mode.DRAIN
        if drain_marker.exists() and not is_draining:
            raise ValueError(
                f"the job in {self._folder} was drained; start anew in another folder"
            )
        writers = (
            [self._shared_query(), *self._own_queries]
            if self._outputs
            else self._own_queries
        )
        trigger_interval = self._interval_seconds()
        if is_draining and self._end_signals.exists() and not drain_marker.exists():
            if self._source.batch_limit:
                # Process the backlog first, so the drain marker is not read ahead of rows deferred to a later batch.
                run_queries(
                    self.spark, writers, self._folder, self._options, trigger_interval
                )
            drain_marker.publish_text("drained\n")
        run_queries(self.spark, writers, self._folder, self._options, trigger_interval)

    def run_to_table(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table ``name``, run all outputs and return that table."""
        table = self.append(name, df)
        self.run()
        return table.read()

    def _shared_query(self) -> DataStreamWriter:
        """Multiplex all outputs into one query, with a struct column per output and one non-null struct per row.

        Each batch is materialized before it is dispatched, unless its only destination is a single table.
        """
        active_outputs = dict(self._outputs)
        if self._step_ms is not None and self._options.clock == Clock.RECORDED:
            # A new job in drain mode only advances its watermark at the end, so it can skip the late-row check.
            can_be_late = (
                self._options.mode != Mode.DRAIN
                or (self._checkpoints / "main").exists()
            )
            self.append(_LATE, self._feed if can_be_late else self._empty_feed())
            if can_be_late:
                active_outputs = self._outputs

        def dispatch_batch(batch_df: DataFrame, batch_id: int) -> None:
            (first_name, first_output), *other_outputs = active_outputs.items()
            if (
                first_output.table
                and not other_outputs
                and not first_output.table.has(batch_id)
            ):
                first_output.table.append(batch_df.select(f"{first_name}.*"), batch_id)
                return
            if _LATE in active_outputs:
                batch_df = batch_df.filter(
                    F.isnull(_LATE) | self._was_closed(f"{_LATE}.arrived_at", batch_id)
                )
            row_counts = Observation()
            with temporary_tables(self.spark):
                materialized_df = transfer_to_session(
                    batch_df.observe(
                        row_counts, *(F.count(n).alias(n) for n in self._outputs)
                    ),
                    self.spark,
                )
                for name, output in self._outputs.items():
                    if row_counts.get[name]:
                        output.handle(
                            materialized_df.filter(F.isnotnull(name)).select(
                                f"{name}.*"
                            ),
                            batch_id,
                        )
            for timer in self._timers:
                timer(self.watermark_ms(batch_id))

        struct_dfs = (
            output.rows.select(F.struct("*").alias(name))
            for name, output in self._outputs.items()
        )
        union_df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            struct_dfs,
        )
        writer = union_df.writeStream.outputMode(self._output_mode).foreachBatch(
            dispatch_batch
        )
        return writer.option("checkpointLocation", str(self._checkpoints / "main"))

    def _empty_feed(self) -> DataFrame:
        """Return the feed with no rows. This preserves its position in the checkpoint's sources, as restarts require."""
        # Spark still scans a stream under a false filter. limit(0) skips the scan, but update mode does not support it.
        return (
            self._feed.limit(0)
            if self._output_mode == "append"
            else self._feed.filter(F.lit(False))
        )

    def _was_closed(self, time_col: str, batch_id: int) -> Column:
        """Check whether a timestamp's earliest window has closed. Spark uses the previous batch's watermark for this."""
        time_micros = F.unix_micros(time_col)
        step_micros = self._step_ms * 1000
        window_end = (
            time_micros - F.pmod(time_micros, step_micros) + step_micros
            if step_micros
            else time_micros
        )
        return window_end <= self.watermark_ms(batch_id - 1) * 1000

    def _with_watermark(
        self,
        df: DataFrame,
        ticks_df: DataFrame,
        time_col: str,
        delay_seconds: float,
        trusted: Column,
    ) -> DataFrame:
        """Add a watermark that synthetic tick rows can advance when no data row does.

        In drain mode, data rows never advance it, so neither row order nor batch size can make
        a row late. Spark never pushes a filter below ``observe``, so all ticks and data rows reach the
        watermark operator regardless of downstream filters.
        """
        advances_watermark = trusted & F.lit(self._options.mode != Mode.DRAIN)
        progress_time = F.when(advances_watermark, F.col(time_col)).otherwise(
            F.timestamp_seconds(F.lit(0))
        )
        ticks_df = ticks_df.toDF(_PROGRESS).withColumn(_IS_TICK, F.lit(True))
        union_df = df.withColumn(_PROGRESS, progress_time).unionByName(
            ticks_df, allowMissingColumns=True
        )
        is_data_row = F.isnull(_IS_TICK)
        watermarked_df = union_df.withWatermark(
            _PROGRESS, format_interval(delay_seconds)
        )
        watermarked_df = watermarked_df.observe(
            "watermarked", F.count_if(is_data_row).alias("rows")
        ).filter(is_data_row)
        # Spark identifies the watermark column by its metadata.
        return watermarked_df.withMetadata(
            time_col, watermarked_df.schema[_PROGRESS].metadata
        ).drop(_PROGRESS, _IS_TICK)

    def _interval_seconds(self) -> float:
        """Return the trigger interval. The live clock gives each batch one timestamp, so windows must span whole batches."""
        configured_seconds = self._options.interval_seconds
        if self._options.clock == Clock.RECORDED or not self._step_ms:
            return configured_seconds or _DEFAULT_TRIGGER_INTERVAL_MS / 1000
        if configured_seconds and self._step_ms % round(configured_seconds * 1000):
            raise ValueError(
                f"on the live clock, the interval must divide the windows' {self._step_ms / 1000:g} s"
            )
        return (
            configured_seconds
            or math.gcd(self._step_ms, _DEFAULT_TRIGGER_INTERVAL_MS) / 1000
        )

    def _claim(self, folder: SharedPath) -> None:
        """Take ownership of a directory, or raise if another job wrote to it: batches with the same IDs would be skipped."""
        owner_file = folder / "_owner"
        if not owner_file.exists() and not (folder / "_spark_metadata").exists():
            owner_file.publish_text(self.identity)
        if not owner_file.exists() or owner_file.read_text() != self.identity:
            raise ValueError(
                f"{folder} was written under another checkpoint; choose a new folder"
            )

    def _end_tick(self) -> DataFrame:
        """Return a stream that is empty until the job is drained, and then emits the maximum timestamp."""
        self._end_signals.make_folder()
        signals_df = self.spark.readStream.text(str(self._end_signals))
        return signals_df.select(F.lit(_MAX_TIMESTAMP).cast("timestamp"))

    def _clock_ticks(self) -> DataFrame:
        """Return a stream that emits the current processing time in every micro-batch."""
        rate_reader = self.spark.readStream.format("rate-micro-batch").options(
            rowsPerBatch=1, numPartitions=1
        )
        return rate_reader.load().select(F.current_timestamp())


def share_via_shuffle(df: DataFrame) -> DataFrame:
    """Shuffle ``df`` so that it is computed once for all outputs that use it. Keep its rows narrow.

    Spark recomputes each branch of a plan, but reuses identical shuffle exchanges. Rows are packed into
    one struct, so that predicate pushdown and column pruning cannot make the branches' exchanges differ.
    """
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.select(F.struct("*").alias("row"))
        .repartition(num_partitions)
        .select(F.inline(F.array("row")))
    )
