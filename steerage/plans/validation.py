"""Validation assignments and univariate feature scores over the labelled manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from steerage.operators import folds
from steerage.operators.stats import anova_scores
from steerage.plans.profiling import TRAIN_CTE
from steerage.sources.manifest import load_labelled_distinct, read_labelled

ANOVA_FEATURES = ["Pclass", "Age", "SibSp", "Parch", "Fare"]


def holdout_split(spark: SparkSession, data_dir: str, seed: int = 0, test_fraction: float = 0.3) -> DataFrame:
    """Seeded 70/30 assignment of the distinct labelled passengers, with exact sizes."""
    return folds.holdout_split(read_labelled(spark, data_dir), "PassengerId", test_fraction, seed)


HOLDOUT_SPLIT_SQL = TRAIN_CTE + """, h AS (
  SELECT PassengerId, row_number() OVER (ORDER BY md5('0:' || CAST(PassengerId AS VARCHAR)), PassengerId) - 1 AS r,
    count(*) OVER () AS n
  FROM tr
)
SELECT PassengerId, CASE WHEN r < ceil(0.3 * n - 1e-9) THEN 'test' ELSE 'train' END AS side FROM h"""


def kfold_assign(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """k contiguous folds of the distinct labelled passengers in ascending PassengerId order."""
    return folds.kfold_assign(read_labelled(spark, data_dir), "PassengerId", k)


def fold_sql(k: int) -> str:
    """The fold of the row at place r of n, from 0."""
    return f"""CAST(CASE WHEN r < (n // {k} + 1) * (n % {k}) THEN r // (n // {k} + 1)
    ELSE n % {k} + (r - (n // {k} + 1) * (n % {k})) // (n // {k}) END AS INTEGER)"""


KFOLD_ASSIGN_SQL = TRAIN_CTE + """, h AS (
  SELECT PassengerId, row_number() OVER (ORDER BY PassengerId) - 1 AS r, count(*) OVER () AS n FROM tr
)
SELECT PassengerId, """ + fold_sql(3) + """ AS fold FROM h"""


def stratified_kfold_assign(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """k folds per survival label, contiguous within each label in PassengerId order."""
    return folds.stratified_kfold_assign(read_labelled(spark, data_dir), "PassengerId", "Survived", k)


STRATIFIED_KFOLD_ASSIGN_SQL = TRAIN_CTE + """, h AS (
  SELECT PassengerId, row_number() OVER (PARTITION BY Survived ORDER BY PassengerId) - 1 AS r,
    count(*) OVER (PARTITION BY Survived) AS n FROM tr
)
SELECT PassengerId, """ + fold_sql(10) + """ AS fold FROM h"""


def anova_feature_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way ANOVA F and -log10 p of each numeric feature against survival, ranked."""
    df = load_labelled_distinct(spark, data_dir)
    rows = anova_scores(df, ANOVA_FEATURES, "Survived")
    out = spark.createDataFrame(rows, "feature string, n bigint, f_statistic double, neg_log10_p double")
    w = Window.orderBy(F.col("neg_log10_p").desc_nulls_last(), F.col("feature").asc())
    # One row per feature: the ranking window covers a handful of rows.
    return out.withColumn("rank", F.row_number().over(w).cast("int"))
