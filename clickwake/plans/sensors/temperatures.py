"""Temperature aggregates per room and arrival-time window, with gap filling and spike removal."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwake.functions.times import MINUTE, window_index
from clickwake.operators.readings import (
    decode_readings,
    rejected_lines,
    parse_sensor_readings,
)
from clickwake.operators.running import with_median
from clickwake.operators.windows import aggregate_windows
from clickwake.scratch import materialize
from clickwake.sources.feeds import Feed
from clickwake.sources.tables import load_table
from clickwake.streaming.job import StreamJob
from clickwake.streaming.options import CATCH_UP, RunOptions
from clickwake.streaming.replay import drain_table

WINDOW_SECONDS = 10


def room_averages(
    readings: DataFrame, window_seconds: float = WINDOW_SECONDS
) -> DataFrame:
    """Compute the mean temperature per room and window."""
    return aggregate_windows(
        readings, "arrived_at", window_seconds, ["room"], avg_temp=F.avg("temperature")
    )


def room_statistics(
    readings: DataFrame,
    window_seconds: float = MINUTE,
    slide_seconds: float = WINDOW_SECONDS,
) -> DataFrame:
    """Compute the count, min, max, mean and standard deviation of readings per room and sliding window."""
    has_variance = F.min("temperature") < F.max("temperature")
    return aggregate_windows(
        readings,
        "arrived_at",
        window_seconds,
        ["room"],
        slide_seconds=slide_seconds,
        readings=F.count("*"),
        min_temp=F.min("temperature"),
        max_temp=F.max("temperature"),
        avg_temp=F.avg("temperature"),
        sd_temp=F.when(has_variance, F.stddev_pop("temperature")).otherwise(0.0),
    )


def filled_averages(
    readings: DataFrame, max_gap: int = 6, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute room averages, linearly interpolating gaps of up to ``max_gap`` windows and marking them ``filled``."""
    window_spec = Window.partitionBy("room").orderBy("window_end")
    end_seconds = F.unix_seconds("window_end")
    segments = room_averages(readings, window_seconds).withColumns(
        {
            "steps": (
                (F.lead(end_seconds).over(window_spec) - end_seconds) / window_seconds
            ).cast("bigint"),
            "rise": F.lead("avg_temp").over(window_spec) - F.col("avg_temp"),
        }
    )
    gap_size = F.col("steps") - 1
    segments = segments.withColumn(
        "step",
        F.explode(
            F.sequence(F.lit(0), F.when(gap_size <= max_gap, gap_size).otherwise(0))
        ),
    )
    step = F.col("step")
    return segments.select(
        "room",
        F.timestamp_seconds(end_seconds + step * window_seconds).alias("window_end"),
        (
            F.col("avg_temp")
            + F.when(step > 0, F.col("rise") * step / F.col("steps")).otherwise(0)
        ).alias("avg_temp"),
        (step > 0).alias("filled"),
    )


def with_spike_flag(
    readings: DataFrame, min_readings: int = 5, max_deviation: float = 10
) -> DataFrame:
    """Add ``is_spike``, true for readings more than ``max_deviation`` from the ``median`` of their room and minute.

    Groups with fewer than ``min_readings`` readings or a range of at most ``max_deviation`` have no spikes.
    Only the few remaining groups are sorted to compute a median; for all other rows it is null.
    """
    keys = ["room", "minute"]
    with_minute = readings.withColumn("minute", window_index("arrived_at", MINUTE))
    may_contain_spike = (F.count("*") >= min_readings) & (
        F.max("temperature") - F.min("temperature") > max_deviation
    )
    candidate_keys = materialize(
        with_minute.groupBy(*keys)
        .agg(may_contain_spike.alias("suspect"))
        .filter("suspect")
        .select(*keys)
    )
    candidates = with_median(
        materialize(with_minute.join(candidate_keys, keys, "left_semi")),
        keys,
        "temperature",
        "line_id",
    )
    candidates = candidates.withColumn(
        "is_spike", F.abs(F.col("temperature") - F.col("median")) > max_deviation
    )
    non_candidates = with_minute.join(candidate_keys, keys, "left_anti").withColumn(
        "is_spike", F.lit(False)
    )
    return candidates.drop("group_size").unionByName(
        non_candidates, allowMissingColumns=True
    )


def despiked_averages(
    flagged_readings: DataFrame, window_seconds: float = WINDOW_SECONDS
) -> DataFrame:
    """Average :func:`with_spike_flag` output with and without spikes; ``clean_temp`` is null if all are spikes."""
    return aggregate_windows(
        flagged_readings,
        "arrived_at",
        window_seconds,
        ["room"],
        avg_temp=F.avg("temperature"),
        clean_temp=F.avg(F.when(~F.col("is_spike"), F.col("temperature"))),
        spikes=F.count_if("is_spike"),
    )


def run_sensor_average(
    spark: SparkSession,
    source: Feed,
    output: str,
    *,
    window_seconds: float = WINDOW_SECONDS,
    options: RunOptions = CATCH_UP,
) -> DataFrame:
    """Append each room's mean temperature per window to ``output/averages``.

    Lines without a temperature go to ``output/quarantine``.
    """
    job = StreamJob(spark, source, output, options)
    lines = job.input()
    job.append("quarantine", rejected_lines(lines))
    readings = parse_sensor_readings(job.by_arrival(lines, window_seconds))
    return job.run_to_table("averages", room_averages(readings, window_seconds))


def run_sensor_statistics(
    spark: SparkSession,
    source: Feed,
    output: str,
    *,
    window_seconds: float = MINUTE,
    slide_seconds: float = WINDOW_SECONDS,
    options: RunOptions = CATCH_UP,
) -> DataFrame:
    """Append each room's temperature statistics per sliding window to ``output/statistics``."""
    job = StreamJob(spark, source, output, options)
    readings = parse_sensor_readings(job.by_arrival(job.input(), slide_seconds))
    return job.run_to_table(
        "statistics", room_statistics(readings, window_seconds, slide_seconds)
    )


def decode_sensor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each sensor line into a typed reading, or report why it is invalid."""
    decoded = decode_readings(load_table(spark, data_dir, "sensor_lines"))
    return decoded.select("line_id", "arrived_at", "status", "room", "temperature")


def job_sensor_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean temperature per room and ten-second window, streaming from the raw sensor lines."""
    return drain_table(run_sensor_average, spark, data_dir, "sensor_lines")


def stream_sensor_sliding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each room's temperature statistics over a one-minute window that slides every ten seconds."""
    return drain_table(run_sensor_statistics, spark, data_dir, "sensor_lines")


def sensor_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each room's ten-second averages as a regular series, interpolating gaps of up to a minute."""
    return filled_averages(
        parse_sensor_readings(load_table(spark, data_dir, "sensor_lines"))
    )


def sensor_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier readings more than ten degrees from the median for their room and minute."""
    spikes = with_spike_flag(
        parse_sensor_readings(load_table(spark, data_dir, "sensor_lines"))
    ).filter("is_spike")
    return spikes.selectExpr(
        "line_id", "room", "arrived_at", "temperature", "median AS median_temp"
    )


def sensor_clean_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each room's ten-second averages with and without outlier readings."""
    return despiked_averages(
        with_spike_flag(
            parse_sensor_readings(load_table(spark, data_dir, "sensor_lines"))
        )
    )
