"""Metrics that a query reports alongside its results, such as model loss, stored as one JSON line per report."""

import json
import logging
import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from pitchlog.sources.files import Folder
from pitchlog.sources.scratch import application_folder

log = logging.getLogger(__name__)

# If unset, reports are written to the shared scratch folder and deleted when the application exits.
REPORT_FOLDER_SETTING = "spark.pitchlog.reports.dir"


def _folder(spark: SparkSession) -> Folder:
    folder = Folder(
        spark,
        spark.conf.get(REPORT_FOLDER_SETTING, None)
        or f"{application_folder(spark)}/reports",
    )
    folder.make()
    return folder


def report(
    spark: SparkSession, subject: str, metrics: Mapping[str, float | None]
) -> None:
    log.info("%s: %s", subject, metrics)
    line = json.dumps(
        {"subject": subject, "reported_at": int(time.time()), "figures": metrics}
    )
    _folder(spark).publish_text(f"{uuid.uuid4().hex}.json", line)


def read_reports(spark: SparkSession) -> DataFrame:
    schema = "subject string, reported_at timestamp, figures map<string,double>"
    return spark.read.schema(schema).json(
        _folder(spark).location, pathGlobFilter="*.json"
    )
