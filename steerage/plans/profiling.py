"""Profiles and data-quality checks of the manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.functions.missing import present
from steerage.operators import profile as prof
from steerage.sources.manifest import (
    MANIFEST_COLUMNS,
    SHARED_COLUMNS,
    load_labelled_distinct,
    read_labelled,
    read_unlabelled,
)

NUMERIC_COLUMNS = ["Survived", "Pclass", "Age", "SibSp", "Parch", "Fare"]
CATEGORY_COLUMNS = ["Survived", "Pclass", "Sex", "SibSp", "Parch", "Embarked"]
RATE_COLUMNS = ["Sex", "Pclass", "Embarked", "SibSp", "Parch"]

# The labelled manifest with one row per distinct PassengerId.
TRAIN_CTE = """
WITH tr AS (
  SELECT * FROM manifest_train
  QUALIFY row_number() OVER (PARTITION BY PassengerId ORDER BY PassengerId) = 1
)"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and non-missing count of every stored column of both manifests."""
    return prof.column_profile(read_labelled(spark, data_dir), "manifest_train").unionByName(
        prof.column_profile(read_unlabelled(spark, data_dir), "manifest_test")
    )


def _profile_sql(table: str, columns: list, types: dict) -> str:
    parts = []
    for c in columns:
        cond = f"{c} IS NOT NULL AND NOT isnan({c})" if types[c] == "double" else f"{c} IS NOT NULL"
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, '{types[c]}' AS data_type, "
            f"count(*) AS rows, count(*) FILTER (WHERE {cond}) AS non_missing FROM {table}"
        )
    return "\nUNION ALL ".join(parts)


_TYPES = {
    "PassengerId": "bigint", "Survived": "int", "Pclass": "int", "Name": "string", "Sex": "string",
    "Age": "double", "SibSp": "int", "Parch": "int", "Ticket": "string", "Fare": "double",
    "Cabin": "string", "Embarked": "string",
}
COLUMN_PROFILE_SQL = (
    _profile_sql("manifest_train", MANIFEST_COLUMNS, _TYPES)
    + "\nUNION ALL "
    + _profile_sql("manifest_test", SHARED_COLUMNS, _TYPES)
)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of the numeric columns."""
    return prof.numeric_summary(load_labelled_distinct(spark, data_dir), NUMERIC_COLUMNS)


def numeric_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric summary with approximate quartiles, for tables too large for exact ones."""
    return prof.numeric_summary(load_labelled_distinct(spark, data_dir), NUMERIC_COLUMNS, approx=True)


def _summary_sql() -> str:
    parts = []
    for c in NUMERIC_COLUMNS:
        v = f"CAST({c} AS DOUBLE)"
        parts.append(
            f"SELECT '{c}' AS column_name, count({v}) AS n, avg({v}) AS mean, "
            f"CASE WHEN count({v}) >= 2 THEN stddev_samp({v}) END AS stddev, min({v}) AS min, "
            f"quantile_cont({v}, 0.25) AS q25, quantile_cont({v}, 0.5) AS q50, "
            f"quantile_cont({v}, 0.75) AS q75, max({v}) AS max "
            f"FROM tr WHERE {c} IS NOT NULL AND NOT isnan({v})"
        )
    return TRAIN_CTE + "\n" + "\nUNION ALL ".join(parts)


NUMERIC_SUMMARY_SQL = _summary_sql()


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency and rank of every stored value of the categorical columns."""
    return prof.value_counts(load_labelled_distinct(spark, data_dir), CATEGORY_COLUMNS)


CATEGORY_VALUE_COUNTS_SQL = TRAIN_CTE + """, v AS (
""" + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM tr WHERE {c} IS NOT NULL"
    for c in CATEGORY_COLUMNS
) + """
)
SELECT column_name, value, count(*) AS n,
  CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS INTEGER) AS rank
FROM v GROUP BY column_name, value"""


def sex_survival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled passengers by stored Sex and outcome; NULL Sex is left out."""
    df = load_labelled_distinct(spark, data_dir)
    return df.filter(F.col("Sex").isNotNull()).groupBy("Sex", "Survived").agg(F.count(F.lit(1)).alias("n"))


SEX_SURVIVAL_COUNTS_SQL = TRAIN_CTE + """
SELECT Sex, Survived, count(*) AS n FROM tr WHERE Sex IS NOT NULL GROUP BY Sex, Survived"""


def survival_rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival counts and rates for each stored value of sex, class, port, siblings, parents."""
    return prof.rate_by_group(load_labelled_distinct(spark, data_dir), RATE_COLUMNS)


SURVIVAL_RATE_BY_GROUP_SQL = TRAIN_CTE + """, v AS (
""" + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS group_column, CAST({c} AS VARCHAR) AS group_value, Survived FROM tr WHERE {c} IS NOT NULL"
    for c in RATE_COLUMNS
) + """
)
SELECT group_column, group_value, count(*) AS passengers, count(*) FILTER (WHERE Survived = 1) AS survivors,
  count(*) FILTER (WHERE Survived = 1) / count(*) AS survival_rate
FROM v GROUP BY group_column, group_value"""


def age_density_by_class(spark: SparkSession, data_dir: str, points: int = 1000) -> DataFrame:
    """Gaussian kernel density of age per class on a grid of ``points`` points."""
    return prof.gaussian_kde_grid(load_labelled_distinct(spark, data_dir), "Pclass", "Age", points)


AGE_DENSITY_BY_CLASS_SQL = TRAIN_CTE + """, a AS (
  SELECT Pclass, Age FROM tr WHERE Age IS NOT NULL AND NOT isnan(Age)
), s AS (
  SELECT Pclass, count(*) AS n, stddev_samp(Age) * pow(count(*), -0.2) AS h,
    min(Age) - (max(Age) - min(Age)) / 2 AS lo, max(Age) + (max(Age) - min(Age)) / 2 AS hi
  FROM a GROUP BY Pclass HAVING count(*) >= 2 AND stddev_samp(Age) > 0
), g AS (
  SELECT s.*, i AS point_index, lo + i * (hi - lo) / 999 AS x FROM s, range(1000) t(i)
)
SELECT g.Pclass, CAST(point_index AS INTEGER) AS point_index, x AS age,
  sum(exp(-0.5 * ((x - a.Age) / h) * ((x - a.Age) / h)) / sqrt(2 * pi())) / (n * h) AS density
FROM g JOIN a ON g.Pclass = a.Pclass
GROUP BY g.Pclass, point_index, x, n, h"""


def age_by_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers per (Survived, Age) pair; NULL and NaN ages are left out."""
    df = load_labelled_distinct(spark, data_dir)
    return df.filter(present(F.col("Age"))).groupBy("Survived", "Age").agg(F.count(F.lit(1)).alias("n"))


AGE_BY_LABEL_COUNTS_SQL = TRAIN_CTE + """
SELECT Survived, Age, count(*) AS n FROM tr WHERE Age IS NOT NULL AND NOT isnan(Age) GROUP BY Survived, Age"""


def class_mean_age_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative mean squared error of predicting age by its class mean, per class and overall."""
    df = load_labelled_distinct(spark, data_dir).filter(present(F.col("Age"))).select("Pclass", "Age")
    means = df.groupBy("Pclass").agg(F.avg("Age").alias("_m"))
    err = df.join(means, "Pclass").withColumn("_se", F.pow(F.col("Age") - F.col("_m"), 2))
    # rollup gives one row per class plus the grand total, whose Pclass is NULL.
    return err.rollup("Pclass").agg(F.count(F.lit(1)).alias("n"), (-F.avg("_se")).alias("neg_mse"))


CLASS_MEAN_AGE_MSE_SQL = TRAIN_CTE + """, a AS (
  SELECT Pclass, Age, avg(Age) OVER (PARTITION BY Pclass) AS m FROM tr WHERE Age IS NOT NULL AND NOT isnan(Age)
)
SELECT Pclass, count(*) AS n, -avg((Age - m) * (Age - m)) AS neg_mse FROM a GROUP BY Pclass
UNION ALL
SELECT NULL, count(*), -avg((Age - m) * (Age - m)) FROM a"""


def row_count_check(spark: SparkSession, data_dir: str, expected_train: int | None = None, expected_test: int | None = None) -> DataFrame:
    """Stored rows, distinct passengers and repeats per manifest, checked against expectations.

    The job fails when a manifest's distinct passenger count differs from its expected
    count. A manifest without an expected count is reported with its own count as
    expected; pass the sizes your delivery promises to make the check bind.
    """
    def counts(df: DataFrame, name: str, expected):
        row = df.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("PassengerId").alias("d")).first()
        exp = row["d"] if expected is None else int(expected)
        return (name, row["rows"], row["d"], row["rows"] - row["d"], exp, row["d"] == exp)

    result = [
        counts(read_labelled(spark, data_dir), "manifest_train", expected_train),
        counts(read_unlabelled(spark, data_dir), "manifest_test", expected_test),
    ]
    bad = [r for r in result if not r[5]]
    if bad:
        raise ValueError("row count check failed: " + ", ".join(f"{r[0]} has {r[2]} passengers, expected {r[4]}" for r in bad))
    return spark.createDataFrame(
        result, "table_name string, rows bigint, distinct_ids bigint, repeated_rows bigint, expected bigint, ok boolean"
    )


def duplicate_passenger_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers stored more than once in a manifest, or in both, and whether copies disagree.

    Copies agree when the smallest and the largest row of the group are equal; row
    comparison treats two NULLs and two NaNs as equal. Both are streaming aggregates, so
    a heavily repeated passenger needs no more memory than any other.
    """
    lab, unl = read_labelled(spark, data_dir), read_unlabelled(spark, data_dir)

    def within(df: DataFrame, name: str, cols: list) -> DataFrame:
        row = F.struct(*cols)
        return (
            df.groupBy("PassengerId")
            .agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi"))
            .filter(F.col("copies") > 1)
            .select(F.lit(name).alias("table_name"), "PassengerId", "copies", (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting"))
        )

    shared = [c for c in SHARED_COLUMNS if c != "PassengerId"]
    rest = [c for c in MANIFEST_COLUMNS if c != "PassengerId"]
    both_rows = lab.select("PassengerId", *shared, F.lit(0).alias("_src")).unionByName(
        unl.select("PassengerId", *shared, F.lit(1).alias("_src"))
    )
    row = F.struct(*shared)
    both = (
        both_rows.groupBy("PassengerId")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("_src").alias("_a"),
            F.max("_src").alias("_b"),
            F.min(row).alias("_lo"),
            F.max(row).alias("_hi"),
        )
        .filter(F.col("_a") != F.col("_b"))
        .select(F.lit("both").alias("table_name"), "PassengerId", "copies", (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting"))
    )
    return within(lab, "manifest_train", rest).unionByName(within(unl, "manifest_test", shared)).unionByName(both)


DUPLICATE_PASSENGER_REPORT_SQL = """
WITH a AS (
  SELECT 'manifest_train' AS table_name, PassengerId, count(*) AS copies,
    count(DISTINCT (Survived, Pclass, Name, Sex, CASE WHEN isnan(Age) THEN 'NaN' ELSE CAST(Age AS VARCHAR) END,
      SibSp, Parch, Ticket, CASE WHEN isnan(Fare) THEN 'NaN' ELSE CAST(Fare AS VARCHAR) END, Cabin, Embarked)) > 1
      AS conflicting
  FROM manifest_train GROUP BY PassengerId HAVING count(*) > 1
), b AS (
  SELECT 'manifest_test' AS table_name, PassengerId, count(*) AS copies,
    count(DISTINCT (Pclass, Name, Sex, CASE WHEN isnan(Age) THEN 'NaN' ELSE CAST(Age AS VARCHAR) END,
      SibSp, Parch, Ticket, CASE WHEN isnan(Fare) THEN 'NaN' ELSE CAST(Fare AS VARCHAR) END, Cabin, Embarked)) > 1
  FROM manifest_test GROUP BY PassengerId HAVING count(*) > 1
), u AS (
  SELECT PassengerId, 0 AS src, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked FROM manifest_train
  UNION ALL
  SELECT PassengerId, 1, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked FROM manifest_test
), c AS (
  SELECT 'both' AS table_name, PassengerId, count(*) AS copies,
    count(DISTINCT (Pclass, Name, Sex, CASE WHEN isnan(Age) THEN 'NaN' ELSE CAST(Age AS VARCHAR) END,
      SibSp, Parch, Ticket, CASE WHEN isnan(Fare) THEN 'NaN' ELSE CAST(Fare AS VARCHAR) END, Cabin, Embarked)) > 1
  FROM u GROUP BY PassengerId HAVING min(src) <> max(src)
)
SELECT * FROM a UNION ALL SELECT * FROM b UNION ALL SELECT * FROM c"""


def survival_by_sex_and_class(df: DataFrame) -> DataFrame:
    """Passengers, survivors and survival rate per (Sex, Pclass) among rows with a Sex."""
    return (
        df.filter(F.col("Sex").isNotNull())
        .groupBy("Sex", "Pclass")
        .agg(F.count(F.lit(1)).alias("passengers"), F.count(F.when(F.col("Survived") == 1, F.lit(1))).alias("survivors"))
        .withColumn("survival_rate", F.col("survivors") / F.col("passengers"))
    )


def manifest_profile_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Profile the labelled manifest and write each profile table below ``output_dir``.

    Written: column_profile, category_value_counts, sex_survival_counts,
    age_density_by_class and age_by_label_counts. Returned: survival by sex and class.
    The distinct labelled rows are read once and reused by every profile.
    """
    from pyspark import StorageLevel

    from steerage.session import scratch_path

    out = output_dir or scratch_path(spark, "manifest_profile")
    distinct = load_labelled_distinct(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    side = {
        "column_profile": prof.column_profile(distinct, "manifest_train"),
        "category_value_counts": prof.value_counts(distinct, CATEGORY_COLUMNS),
        "sex_survival_counts": distinct.filter(F.col("Sex").isNotNull()).groupBy("Sex", "Survived").agg(
            F.count(F.lit(1)).alias("n")
        ),
        "age_density_by_class": prof.gaussian_kde_grid(distinct, "Pclass", "Age"),
        "age_by_label_counts": distinct.filter(present(F.col("Age"))).groupBy("Survived", "Age").agg(
            F.count(F.lit(1)).alias("n")
        ),
    }
    for name, table in side.items():
        table.write.mode("errorifexists").parquet(f"{out}/{name}")
    survival_by_sex_and_class(distinct).write.mode("errorifexists").parquet(f"{out}/survival_by_sex_and_class")
    distinct.unpersist()
    return spark.read.parquet(f"{out}/survival_by_sex_and_class")


MANIFEST_PROFILE_JOB_SQL = TRAIN_CTE + """
SELECT Sex, Pclass, count(*) AS passengers, count(*) FILTER (WHERE Survived = 1) AS survivors,
  count(*) FILTER (WHERE Survived = 1) / count(*) AS survival_rate
FROM tr WHERE Sex IS NOT NULL GROUP BY Sex, Pclass"""
