"""Rule baselines: the women-survive rule and a logistic rule with given coefficients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.functions.missing import clean_double
from steerage.plans.profiling import TRAIN_CTE
from steerage.session import scratch_path
from steerage.sources.manifest import MANIFEST_COLUMNS, load_labelled_distinct, load_unlabelled_distinct
from steerage.sources.sinks import write_and_verify

# Default coefficients of the fixed logistic rule: intercept, female, class, age, fare, siblings.
DEFAULT_COEFFICIENTS = {"b": 1.2, "wf": 2.6, "wc": -0.95, "wa": -0.035, "wfare": 0.002, "ws": -0.3}

TEST_CTE = """
WITH te AS (
  SELECT * FROM manifest_test
  QUALIFY row_number() OVER (PARTITION BY PassengerId ORDER BY PassengerId) = 1
)"""


def women_survive(sex: Column) -> Column:
    """1 when Sex is 'female' exactly, else 0 ('Female' and NULL give 0)."""
    return F.coalesce((sex == "female").cast("int"), F.lit(0))


def gender_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the women-survive rule over the labelled passengers."""
    df = load_labelled_distinct(spark, data_dir)
    hit = (women_survive(F.col("Sex")) == F.col("Survived")).cast("int")
    return df.agg(F.count(F.lit(1)).alias("n"), F.sum(hit).cast("long").alias("correct")).withColumn(
        "accuracy", F.col("correct") / F.col("n")
    )


GENDER_RULE_ACCURACY_SQL = TRAIN_CTE + """
SELECT count(*) AS n, CAST(sum(CASE WHEN (CASE WHEN Sex = 'female' THEN 1 ELSE 0 END) = Survived THEN 1 ELSE 0 END) AS BIGINT) AS correct,
  sum(CASE WHEN (CASE WHEN Sex = 'female' THEN 1 ELSE 0 END) = Survived THEN 1 ELSE 0 END) / count(*) AS accuracy
FROM tr"""


def rule_misclassified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled passengers the women-survive rule gets wrong, in the stored schema."""
    df = load_labelled_distinct(spark, data_dir)
    return df.filter(women_survive(F.col("Sex")) != F.col("Survived")).select(*MANIFEST_COLUMNS)


RULE_MISCLASSIFIED_ROWS_SQL = TRAIN_CTE + """
SELECT * FROM tr WHERE (CASE WHEN Sex = 'female' THEN 1 ELSE 0 END) <> Survived"""


def gender_rule_submission(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write and verify the prediction file in which exactly the women survive."""
    df = load_unlabelled_distinct(spark, data_dir).select(
        "PassengerId", women_survive(F.col("Sex")).alias("Survived")
    )
    path = output_path or scratch_path(spark, "gender_rule_submission")
    return write_and_verify(spark, df, path)


GENDER_RULE_SUBMISSION_SQL = TEST_CTE + """
SELECT PassengerId, CASE WHEN Sex = 'female' THEN 1 ELSE 0 END AS Survived FROM te"""


def logistic_score(coef: dict, with_siblings: bool = True) -> Column:
    """z = b + wf*female + wc*Pclass + wa*Age + wfare*Fare (+ ws*SibSp); a missing term adds 0."""
    female = women_survive(F.col("Sex"))
    age = F.coalesce(clean_double(F.col("Age")), F.lit(0.0))
    fare = F.coalesce(clean_double(F.col("Fare")), F.lit(0.0))
    z = (
        F.lit(float(coef["b"]))
        + F.lit(float(coef["wf"])) * female
        + F.lit(float(coef["wc"])) * F.col("Pclass")
        + F.lit(float(coef["wa"])) * age
        + F.lit(float(coef["wfare"])) * fare
    )
    if with_siblings:
        z = z + F.lit(float(coef.get("ws", 0.0))) * F.coalesce(F.col("SibSp"), F.lit(0))
    return z


def fixed_logistic_scoring(spark: SparkSession, data_dir: str, coefficients: dict | None = None) -> DataFrame:
    """Probability and 0/1 prediction of the logistic rule for every unlabelled passenger."""
    coef = coefficients or DEFAULT_COEFFICIENTS
    df = load_unlabelled_distinct(spark, data_dir).withColumn("_z", logistic_score(coef))
    return df.select(
        "PassengerId",
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("_z")))).alias("probability"),
        (F.col("_z") > 0).cast("int").alias("Survived"),
    )


def _z_sql(coef: dict, siblings: bool = True) -> str:
    z = (
        f"{coef['b']} + {coef['wf']} * (CASE WHEN Sex = 'female' THEN 1 ELSE 0 END) + {coef['wc']} * Pclass"
        f" + {coef['wa']} * coalesce(CASE WHEN isnan(Age) THEN NULL ELSE Age END, 0)"
        f" + {coef['wfare']} * coalesce(CASE WHEN isnan(Fare) THEN NULL ELSE Fare END, 0)"
    )
    return z + (f" + {coef['ws']} * coalesce(SibSp, 0)" if siblings else "")


FIXED_LOGISTIC_SCORING_SQL = TEST_CTE + f"""
SELECT PassengerId, 1.0 / (1.0 + exp(-({_z_sql(DEFAULT_COEFFICIENTS)}))) AS probability,
  CASE WHEN ({_z_sql(DEFAULT_COEFFICIENTS)}) > 0 THEN 1 ELSE 0 END AS Survived
FROM te"""


def fixed_logistic_misclassified(spark: SparkSession, data_dir: str, coefficients: dict | None = None) -> DataFrame:
    """Labelled passengers the logistic rule misclassifies, in the stored schema, with z."""
    coef = coefficients or DEFAULT_COEFFICIENTS
    df = load_labelled_distinct(spark, data_dir).withColumn("z", logistic_score(coef))
    return df.filter((F.col("z") > 0).cast("int") != F.col("Survived")).select(*MANIFEST_COLUMNS, "z")


FIXED_LOGISTIC_MISCLASSIFIED_SQL = TRAIN_CTE + f""", s AS (SELECT *, {_z_sql(DEFAULT_COEFFICIENTS)} AS z FROM tr)
SELECT * FROM s WHERE (CASE WHEN z > 0 THEN 1 ELSE 0 END) <> Survived"""
