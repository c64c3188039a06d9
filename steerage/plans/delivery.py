"""Batch jobs over delivered CSV lines: typed ingest with quarantine, upsert, late files."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.operators.quantiles import running_counts
from steerage.session import materialized, scratch_path
from steerage.sources import delivery as dl
from steerage.sources.manifest import read_lines

#: Day numbers from the year 0 to 9999 are positive and fit these bits.
DAYS_BEFORE_1970 = 719_528
DAY_BITS = 22

UPSERT_COLUMNS = [
    "PassengerId", "Survived", "Pclass", "Name", "Sex", "Age", "SibSp", "Parch", "Ticket", "Fare",
    "Cabin", "Embarked", "received_at", "file_name", "line_no",
]


def ingest(spark: SparkSession, lines: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse ``lines``; write valid typed rows and quarantined lines below ``output_dir``.

    Returns the two written tables, read back.
    """
    parsed = dl.parse_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    dl.valid_rows(parsed).write.mode("errorifexists").parquet(f"{output_dir}/rows")
    dl.quarantined(parsed).write.mode("errorifexists").parquet(f"{output_dir}/quarantine")
    parsed.unpersist()
    return spark.read.parquet(f"{output_dir}/rows"), spark.read.parquet(f"{output_dir}/quarantine")


def delivery_csv_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed manifest rows of every valid delivered data line; bad lines go to quarantine."""
    out = output_dir or scratch_path(spark, "delivery_csv_ingest")
    rows, _ = ingest(spark, read_lines(spark, data_dir), out)
    return rows


def delivery_upsert_merge(spark: SparkSession, data_dir: str, manifest_path: str | None = None) -> DataFrame:
    """Upsert valid delivered passengers into the manifest at ``manifest_path``.

    An existing manifest there is merged with the deliveries; the result is written as a
    new version next to it and returned. The latest delivery of each passenger wins.
    """
    base = manifest_path or scratch_path(spark, "delivery_manifest")
    staged = scratch_path(spark, "delivery_ingest")
    rows, _ = ingest(spark, read_lines(spark, data_dir), staged)
    current = _read_current(spark, base)
    merged = dl.latest_per_passenger(rows) if current is None else dl.upsert(current, rows)
    version = _next_version(spark, base)
    merged.select(*UPSERT_COLUMNS).write.mode("errorifexists").parquet(f"{base}/v={version}")
    return spark.read.parquet(f"{base}/v={version}").select(*UPSERT_COLUMNS)


def _versions(spark: SparkSession, base: str) -> list:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(base)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def _next_version(spark: SparkSession, base: str) -> int:
    v = _versions(spark, base)
    return (v[-1] + 1) if v else 0


def _read_current(spark: SparkSession, base: str):
    v = _versions(spark, base)
    return spark.read.parquet(f"{base}/v={v[-1]}") if v else None


def file_summary(lines: DataFrame) -> DataFrame:
    """One row per delivery file: batch date from its path, arrival time, data line count."""
    date_text = F.regexp_extract(F.col("file_name"), r"^delivery/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
    return lines.groupBy("file_name").agg(
        F.max("received_at").alias("received_at"), (F.count(F.lit(1)) - 1).alias("data_lines")
    ).withColumn("batch_date", F.to_date(F.nullif(date_text, F.lit("")))).filter(F.col("batch_date").isNotNull())


def overtaking_counts(files: DataFrame) -> DataFrame:
    """(file_name, overtaken_by): how many files of later batch dates arrived strictly earlier.

    Of two dates as binary day numbers, the later one has a 1 where they first differ. So
    every file stands once for each bit: with a 1 it is counted in the block of days that
    share its leading bits, with a 0 it asks how many files of that block came before it.
    Running counts over each block's arrivals answer that without pairs of files.
    """
    day = F.unix_date("batch_date") + F.lit(DAYS_BEFORE_1970)
    bits = files.select(
        "file_name", "received_at", day.cast("long").alias("_day"), F.explode(F.sequence(F.lit(0), F.lit(DAY_BITS - 1))).alias("_bit")
    ).withColumn("_lead", F.expr("shiftright(_day, _bit)"))
    placed = bits.select(
        "file_name",
        "received_at",
        (F.col("_bit").cast("long") * (1 << DAY_BITS) + F.col("_lead").bitwiseOR(F.lit(1))).alias("_block"),
        (F.col("_lead") % 2).alias("_counts"),
    )
    arrivals = placed.groupBy("_block", "received_at").agg(F.sum("_counts").alias("_n"))
    return (
        placed.filter("_counts = 0")
        .join(running_counts(arrivals, "_block", "received_at"), ["_block", "received_at"])
        .groupBy("file_name")
        .agg(F.sum("_before").alias("overtaken_by"))
    )


def delivery_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files received after some file with a later batch date, how late, and by how many."""
    files = materialized(file_summary(read_lines(spark, data_dir)))
    # From midnight UTC, whatever the session's time zone.
    days = (F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)) - F.unix_date("batch_date")).cast("int")
    return files.join(overtaking_counts(files).filter("overtaken_by > 0"), "file_name").select(
        "file_name", "batch_date", "received_at", days.alias("days_late"), "overtaken_by", "data_lines"
    )


DELIVERY_LATE_FILES_SQL = r"""
WITH f AS (
  SELECT file_name, max(received_at) AS received_at, count(*) - 1 AS data_lines,
    CAST(regexp_extract(file_name, '^delivery/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS batch_date
  FROM manifest_lines GROUP BY file_name
), o AS (
  SELECT a.file_name, count(*) AS overtaken_by
  FROM f a JOIN f b ON b.batch_date > a.batch_date AND b.received_at < a.received_at
  GROUP BY a.file_name
)
SELECT f.file_name, f.batch_date, f.received_at,
  CAST(floor((epoch_us(f.received_at) - epoch_us(CAST(f.batch_date AS TIMESTAMP))) / 86400000000) AS INTEGER) AS days_late,
  o.overtaken_by, f.data_lines
FROM f JOIN o USING (file_name)"""
