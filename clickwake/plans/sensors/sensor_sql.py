"""Ad hoc SQL over the decoded sensor feed."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from clickwake.operators.readings import parse_sensor_readings
from clickwake.operators.statements import chain_statements
from clickwake.plans.sensors.temperatures import WINDOW_SECONDS
from clickwake.sources.feeds import Feed
from clickwake.streaming.job import StreamJob
from clickwake.streaming.options import CATCH_UP, RunOptions
from clickwake.streaming.replay import drain_table

ROOM_STATEMENTS = {"room_windows": """
        SELECT room, window.end AS window_end, count(*) AS readings, avg(temperature) AS avg_temp
        FROM sensors
        GROUP BY room, window(arrived_at, '10 seconds')
    """}


def run_sensor_sql(
    spark: SparkSession,
    source: Feed,
    output: str,
    *,
    statements: Mapping[str, str],
    window_seconds: float = WINDOW_SECONDS,
    options: RunOptions = CATCH_UP,
) -> DataFrame:
    """Run chained SQL statements over the readings and append the last result to ``output/result``.

    ``sensors`` has the columns ``room``, ``temperature`` and ``arrived_at``; statements may window on ``arrived_at``.
    ``window_seconds`` is the interval between window ends, used to pace the live clock and detect late rows.
    """
    job = StreamJob(spark, source, output, options)
    readings = parse_sensor_readings(
        job.by_arrival(job.input(), window_seconds)
    ).select("room", "temperature", "arrived_at")
    return job.run_to_table("result", chain_statements("sensors", readings, statements))


def sql_over_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reading count and mean temperature per room and ten-second window with streaming SQL."""
    return drain_table(
        run_sensor_sql, spark, data_dir, "sensor_lines", statements=ROOM_STATEMENTS
    )
