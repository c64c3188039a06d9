"""Survival by a caller's own rule for one passenger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from steerage.functions.caller import map_rows
from steerage.plans.expected_sql import STACK_CTE
from steerage.session import materialized, scratch_path
from steerage.sources.manifest import load_stack


def women_and_children(passenger: dict, child_age: float = 18) -> int:
    """Women survive, and so does everyone known to be younger than ``child_age``."""
    age = passenger["Age"]
    return int(passenger["Sex"] == "female" or (age is not None and age < child_age))


def caller_rule_predictions(
    spark: SparkSession, data_dir: str, rule: Callable = women_and_children, *given, output_dir: str | None = None, **named
) -> DataFrame:
    """What ``rule`` says of every passenger, and whether it is right.

    The rule takes a passenger's columns as a dictionary and the further arguments, and returns
    0, 1 or None. Its accuracy over the labelled passengers is written below ``output_dir``.
    """
    ruled = map_rows(load_stack(spark, data_dir), rule, IntegerType(), "prediction", *given, **named)
    wrong = F.raise_error(F.concat(F.lit("a rule returns 0, 1 or None, not "), F.col("prediction").cast("string")))
    checked = F.when(F.col("prediction").isNull() | F.col("prediction").isin(0, 1), F.col("prediction")).otherwise(wrong)
    judged = materialized(
        ruled.withColumn("prediction", checked.cast("int")).select(
            "PassengerId", "is_train", "prediction", (F.col("prediction") == F.col("Survived")).alias("correct")
        )
    )
    accuracy = judged.filter("is_train").agg(F.count("correct").alias("judged"), F.avg(F.col("correct").cast("double")).alias("accuracy"))
    accuracy.write.parquet(f"{output_dir or scratch_path(spark, 'caller_rule')}/accuracy")
    return judged


WOMEN_AND_CHILDREN_SQL = STACK_CTE + """
SELECT PassengerId, is_train, prediction, prediction = Survived AS correct
FROM (SELECT *, CAST(coalesce(Sex = 'female', false) OR coalesce(NOT isnan(Age) AND Age < 18, false) AS INTEGER) AS prediction FROM stack)"""
