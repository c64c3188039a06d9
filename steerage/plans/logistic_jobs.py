"""Logistic jobs: the L1 coefficient report, bagged votes, and the hold-out error analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.functions.missing import present
from steerage.models.logistic import fit_l1_logistic
from steerage.sources.manifest import load_labelled_distinct

COEFFICIENT_FEATURES = ["female", "Pclass", "Age", "Fare", "SibSp"]


def coefficient_rows(df: DataFrame) -> DataFrame:
    """Training rows with a known age and fare and a Sex of exactly 'female' or 'male'."""
    return df.filter(present(F.col("Age")) & present(F.col("Fare")) & F.col("Sex").isin("female", "male")).withColumn(
        "female", (F.col("Sex") == "female").cast("int")
    )


def logistic_l1_coefficients(spark: SparkSession, data_dir: str, C: float = 1.0) -> DataFrame:
    """Coefficients of an L1 logistic regression of survival on sex, class, age, fare, siblings.

    The intercept is penalized like every other coefficient.
    """
    rows = coefficient_rows(load_labelled_distinct(spark, data_dir))
    rule = fit_l1_logistic(rows, COEFFICIENT_FEATURES, "Survived", C)
    return spark.createDataFrame(rule.as_rows(), "feature string, coefficient double")
