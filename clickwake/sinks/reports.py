"""Run metrics, such as model quality, that are reported separately from the result table."""

import json
import logging

from pyspark.sql import DataFrame

from clickwake.files import SharedPath
from clickwake.scratch import new_scratch_path

_log = logging.getLogger(__name__)


def report(title: str, summary: DataFrame) -> None:
    """Log a single-row summary and save it as JSON under ``reports`` in the shared directory."""
    spark = summary.sparkSession
    metrics_json = json.dumps(summary.first().asDict())
    report_path = (
        SharedPath(spark, new_scratch_path(spark, f"reports/{title}")) / "report.json"
    )
    report_path.publish_text(metrics_json)
    _log.info("%s: %s (kept in %s)", title, metrics_json, report_path)
