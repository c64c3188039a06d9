"""Passenger manifest schemas and readers.

A manifest has one row per stored passenger record. Copies of a record share a
PassengerId and are identical, so jobs work on one row per distinct PassengerId.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_FIELDS = [
    ("PassengerId", T.LongType()),
    ("Survived", T.IntegerType()),
    ("Pclass", T.IntegerType()),
    ("Name", T.StringType()),
    ("Sex", T.StringType()),
    ("Age", T.DoubleType()),
    ("SibSp", T.IntegerType()),
    ("Parch", T.IntegerType()),
    ("Ticket", T.StringType()),
    ("Fare", T.DoubleType()),
    ("Cabin", T.StringType()),
    ("Embarked", T.StringType()),
]

LABELLED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in MANIFEST_FIELDS])
UNLABELLED_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in MANIFEST_FIELDS if n != "Survived"]
)
MANIFEST_COLUMNS = [n for n, _ in MANIFEST_FIELDS]
SHARED_COLUMNS = [n for n in MANIFEST_COLUMNS if n != "Survived"]


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project a frame onto a declared schema, casting each column to its declared type."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table and conform it to ``schema``; only declared columns are scanned."""
    return conform(spark.read.parquet(path), schema)


def read_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled manifest ``manifest_train`` under ``data_dir``."""
    return read_table(spark, f"{data_dir}/manifest_train.parquet", LABELLED_SCHEMA)


def read_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unlabelled manifest ``manifest_test`` under ``data_dir``."""
    return read_table(spark, f"{data_dir}/manifest_test.parquet", UNLABELLED_SCHEMA)


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw delivered CSV lines ``manifest_lines`` under ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/manifest_lines.parquet").select(
        F.col("file_name").cast("string"),
        F.col("line_no").cast("int"),
        F.col("received_at").cast("timestamp"),
        F.col("line").cast("string"),
    )


def distinct_passengers(df: DataFrame) -> DataFrame:
    """One row per PassengerId. Copies of a passenger are identical, so any copy serves."""
    return df.dropDuplicates(["PassengerId"])


def stack_manifests(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Stack both manifests into one row per distinct PassengerId with an ``is_train`` flag.

    Survived is null for unlabelled passengers. If a PassengerId occurs in both inputs,
    the labelled row wins. One shuffle on PassengerId does both the union's de-duplication
    and the preference, with partial aggregation before the exchange.
    """
    lab = labelled.select(*MANIFEST_COLUMNS, F.lit(True).alias("is_train"))
    unl = unlabelled.select(
        *[F.lit(None).cast("int").alias(c) if c == "Survived" else F.col(c) for c in MANIFEST_COLUMNS],
        F.lit(False).alias("is_train"),
    )
    both = lab.unionByName(unl).withColumn("_rank", F.col("is_train").cast("int"))
    rest = [c for c in MANIFEST_COLUMNS if c != "PassengerId"]
    # One aggregate per column, so that a query reading a few columns scans only those.
    # Copies within a manifest are identical, so the labelled copy of each column wins
    # consistently; an unlabelled-only passenger keeps its own values.
    aggs = [F.max_by(F.col(c), F.col("_rank")).alias(c) for c in rest]
    return both.groupBy("PassengerId").agg(*aggs, F.max("is_train").alias("is_train"))


def load_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both manifests under ``data_dir``, stacked to one row per passenger."""
    return stack_manifests(read_labelled(spark, data_dir), read_unlabelled(spark, data_dir))


def load_labelled_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled manifest with one row per distinct PassengerId."""
    return distinct_passengers(read_labelled(spark, data_dir))


def load_unlabelled_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unlabelled manifest with one row per distinct PassengerId."""
    return distinct_passengers(read_unlabelled(spark, data_dir))
