"""Streaming ingest of delivery files: parse, quarantine, upsert, resume after a stop.

The source is a folder into which delivery files land; each file holds the lines of
one delivery (file_name, line_no, received_at, line) and arrives whole. The file
source hands files to micro-batches in arrival order, many at a time, never splitting one.
Each micro-batch parses its lines and writes them once, as its own partition of one table,
with valid and quarantined lines apart. The manifest is that table's valid rows, reduced on
reading to the latest delivery of each passenger. This is a maximum over (received_at,
file_name, line_no), so late files count like any other and order never changes the result.

The checkpoint folder records which files each batch took, so a restart continues
with the next batch; a batch that was interrupted is replayed and overwrites its own
partition.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from steerage.sources import delivery as dl

LINES_SCHEMA = "file_name string, line_no int, received_at timestamp, line string"
PARSED_SCHEMA = (
    "PassengerId long, Survived int, Pclass int, Name string, Sex string, Age double, SibSp int, Parch int, "
    "Ticket string, Fare double, Cabin string, Embarked string, received_at timestamp, file_name string, line_no int"
)
FILES_PER_BATCH = 5_000


def line_stream(spark: SparkSession, source_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    return (
        spark.readStream.schema(LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(source_dir)
    )


def read_batches(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The rows that all micro-batches wrote, with their ``batch``; none before the first batch."""
    schema += ", batch long"
    try:
        return spark.read.schema(schema).parquet(table_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def merge_batch(state_dir: str):
    """The foreachBatch function: write the parsed lines of a batch, valid and quarantined apart."""

    def run(batch: DataFrame, batch_id: int) -> None:
        parsed = dl.parse_lines(batch).drop("labelled").withColumn("line", F.when(~F.col("is_valid"), F.col("line")))
        parsed.write.mode("overwrite").partitionBy("is_valid").parquet(f"{state_dir}/lines/batch={batch_id}")

    return run


def finish(query: StreamingQuery, timeout_s: int | None) -> None:
    """Wait until the query has processed what has landed; stop it and fail if that takes too long."""
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"the stream did not finish within {timeout_s} s; the next run resumes it")


def run_delivery_stream(
    spark: SparkSession, source_dir: str, state_dir: str, files_per_batch: int = FILES_PER_BATCH, timeout_s: int | None = None
) -> None:
    """Process every file that has landed in ``source_dir`` and stop; resumable."""
    query = (
        line_stream(spark, source_dir, files_per_batch)
        .writeStream.foreachBatch(merge_batch(state_dir))
        .option("checkpointLocation", f"{state_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    finish(query, timeout_s)


def _parsed_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_batches(spark, f"{state_dir}/lines", PARSED_SCHEMA + ", line string, reason string, is_valid boolean")


def current_manifest(spark: SparkSession, state_dir: str) -> DataFrame:
    """One row per passenger: the latest valid delivery."""
    columns = [field.split()[0] for field in PARSED_SCHEMA.split(", ")]
    return dl.latest_per_passenger(dl.valid_rows(_parsed_lines(spark, state_dir))).select(*columns)


def quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every line that could not be parsed, with the reason."""
    return dl.quarantined(_parsed_lines(spark, state_dir))
