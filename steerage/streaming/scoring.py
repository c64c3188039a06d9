"""Streaming survival scores of delivered unlabelled passengers.

Each micro-batch keeps the valid lines of unlabelled files (files whose header has no
``Survived`` column), scores them with a fixed logistic rule, and writes the scored rows
as its own partition of the score table. The table is reduced on reading to the latest line
of each passenger (by received_at, file_name, line_no). Restarts resume from the checkpoint
as in ``delivery_stream``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.sources import delivery as dl
from steerage.streaming.delivery_stream import FILES_PER_BATCH, finish, line_stream, read_batches

SCORES_SCHEMA = (
    "PassengerId long, probability double, Survived int, received_at timestamp, file_name string, line_no int"
)

# Default coefficients of the streaming rule: intercept, female, class, age, fare.
DEFAULT_STREAM_COEFFICIENTS = {"b": 1.2, "wf": 2.6, "wc": -0.95, "wa": -0.035, "wfare": 0.002}


def score_columns(coef: dict):
    female = F.coalesce((F.col("Sex") == "female").cast("int"), F.lit(0))
    z = (
        F.lit(float(coef["b"]))
        + F.lit(float(coef["wf"])) * female
        + F.lit(float(coef["wc"])) * F.col("Pclass")
        + F.lit(float(coef["wa"])) * F.coalesce(F.col("Age"), F.lit(0.0))
        + F.lit(float(coef["wfare"])) * F.coalesce(F.col("Fare"), F.lit(0.0))
    )
    return [(F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).alias("probability"), (z > 0).cast("int").alias("Survived")]


def unlabelled_rows(parsed: DataFrame) -> DataFrame:
    return dl.valid_rows(parsed.filter(~F.col("labelled")))


def score_batch(state_dir: str, coef: dict):
    """The foreachBatch function: score the unlabelled passengers of a batch."""

    def run(batch: DataFrame, batch_id: int) -> None:
        rows = unlabelled_rows(dl.parse_lines(batch))
        scored = rows.select("PassengerId", *score_columns(coef), "received_at", "file_name", "line_no")
        scored.write.mode("overwrite").parquet(f"{state_dir}/scores/batch={batch_id}")

    return run


def run_scoring_stream(
    spark: SparkSession, source_dir: str, state_dir: str, coefficients: dict | None = None,
    files_per_batch: int = FILES_PER_BATCH, timeout_s: int | None = None,
) -> None:
    coef = coefficients or DEFAULT_STREAM_COEFFICIENTS
    query = (
        line_stream(spark, source_dir, files_per_batch)
        .writeStream.foreachBatch(score_batch(state_dir, coef))
        .option("checkpointLocation", f"{state_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    finish(query, timeout_s)


def current_scores(spark: SparkSession, state_dir: str) -> DataFrame:
    """One row per passenger: the score of the latest delivery."""
    order = F.struct("received_at", "file_name", "line_no")
    rows = read_batches(spark, f"{state_dir}/scores", SCORES_SCHEMA)
    latest = rows.groupBy("PassengerId").agg(F.max_by(F.struct("probability", "Survived"), order).alias("_latest"))
    return latest.select("PassengerId", "_latest.*")
