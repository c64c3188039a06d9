"""Manifest CSV files with forced types for chosen columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.functions.missing import clean_double
from steerage.session import scratch_path
from steerage.sources.manifest import read_labelled
from steerage.sources.sinks import csv_scan

FORCED_TYPES = {c: "string" for c in ("Name", "Sex", "Ticket", "Cabin", "Embarked")} | {"Age": "double", "Fare": "double"}

#: A file whose fields may hold line breaks is read by one task, so its length is limited.
ROWS_PER_FILE = 200_000


def typed_csv_scan(spark: SparkSession, data_dir: str, forced: dict | None = None) -> DataFrame:
    """Write the stored labelled rows as CSV and read them with ``forced`` types, others inferred.

    Missing values, empty strings and NaN come back null; all other text comes back as it was.
    """
    path = scratch_path(spark, "manifest_csv")
    exact = {"header": True, "escape": '"', "emptyValue": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    read_labelled(spark, data_dir).write.options(**exact, maxRecordsPerFile=ROWS_PER_FILE).csv(path)
    rows = csv_scan(spark, path, overrides=forced or FORCED_TYPES)
    return rows.select(*[clean_double(F.col(c)).alias(c) if kind == "double" else c for c, kind in rows.dtypes])
