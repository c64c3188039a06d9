"""A model's input matrix from the labelled manifest, and the correlations of its columns."""

from __future__ import annotations

import re
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.functions.missing import clean_double
from steerage.operators.correlation import correlations
from steerage.operators.scale import fit_standard_scaler, standard_scale
from steerage.session import stored
from steerage.sources.manifest import load_labelled_distinct

MODEL_COLUMNS = "Survived|Age_.*|SibSp|Parch|Fare_.*|Cabin_.*|Embarked_.*|Sex_.*|Pclass_.*"
INDICATORS = {"Embarked": ("C", "Q", "S"), "Pclass": ("1", "2", "3"), "Sex": ("female", "male")}


def with_class_means(df: DataFrame, columns: list) -> DataFrame:
    """Fill missing values of ``columns`` with the mean known value of the passenger's class, or of everyone."""
    known = {c: clean_double(F.col(c)) for c in columns}
    overall = df.agg(*[F.avg(known[c]).alias(c) for c in columns]).first()
    means = df.groupBy(F.col("Pclass").alias("_class")).agg(*[F.avg(known[c]).alias(f"_mean_{c}") for c in columns])
    filled = {c: F.coalesce(known[c], f"_mean_{c}", F.lit(overall[c]).cast("double")) for c in columns}
    return df.join(F.broadcast(means), F.col("Pclass") == F.col("_class"), "left").withColumns(filled).drop(*means.columns)


class Encoding(NamedTuple):
    """The statistics behind the encoded columns: mean ages by class and of all, and (mean, deviation) of scaled columns."""

    class_ages: dict[int, float]
    age: float | None
    scales: dict[str, tuple[float, float]]

    def ages(self) -> Column:
        """The known age, or the mean age of the class, or of everyone."""
        by_class = [F.lit(cell) for pair in self.class_ages.items() for cell in pair]
        mean = F.try_element_at(F.create_map(*by_class), F.col("Pclass")) if by_class else F.lit(None)
        return F.coalesce(clean_double(F.col("Age")), mean, F.lit(self.age).cast("double"))


def _fares() -> Column:
    return F.coalesce(clean_double(F.col("Fare")), F.lit(0.0))


def fit_encoding(df: DataFrame) -> Encoding:
    """Learn the encoding's statistics from one row per passenger."""
    age = clean_double(F.col("Age"))
    by_class = df.groupBy("Pclass").agg(F.avg(age).alias("mean")).filter("Pclass is not null and mean is not null").collect()
    unscaled = Encoding({row.Pclass: row["mean"] for row in by_class}, df.agg(F.avg(age)).first()[0], {})
    filled = df.select(unscaled.ages().alias("Age"), _fares().alias("Fare"))
    return unscaled._replace(scales=fit_standard_scaler(filled, ["Age", "Fare"]))


def encode_passengers(df: DataFrame, encoding: Encoding | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Indicators of cabin, port, class and sex, and age and fare filled and scaled.

    The statistics come from ``encoding``, or from ``df`` itself. The columns in ``keep`` stay as they are.
    """
    encoding = encoding or fit_encoding(df)
    columns = {
        "Fare": _fares(),
        "Cabin_No": F.col("Cabin").isNull().cast("int"),
        "Cabin_Yes": F.col("Cabin").isNotNull().cast("int"),
    }
    for source, values in INDICATORS.items():
        for value in values:
            columns[f"{source}_{value}"] = F.coalesce((F.col(source).cast("string") == value).cast("int"), F.lit(0))
    encoded = df.withColumns({"Age": encoding.ages(), **columns})
    scaled = standard_scale(encoded, encoding.scales, {"Age": "Age_scaled", "Fare": "Fare_scaled"})
    kept = [c for c in ("PassengerId", "Survived", "Age", "SibSp", "Parch", "Fare", *list(columns)[1:]) if c in df.columns or c in columns]
    return scaled.select(*kept, "Age_scaled", "Fare_scaled", *keep)


def pattern_feature_matrix(spark: SparkSession, data_dir: str, pattern: str = MODEL_COLUMNS) -> DataFrame:
    """PassengerId and the encoded columns in whose name ``pattern`` matches."""
    encoded = encode_passengers(load_labelled_distinct(spark, data_dir))
    return encoded.select(*[c for c in encoded.columns if c == "PassengerId" or re.search(pattern, c)])


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Pearson correlation of every pair of matrix columns; null if one is constant."""
    matrix = stored(pattern_feature_matrix(spark, data_dir).drop("PassengerId"))
    names = sorted(matrix.columns)
    found = correlations(matrix, names)
    pairs = [(names[a], names[b], None if np.isnan(found[a, b]) else float(found[a, b])) for a, b in combinations(range(len(names)), 2)]
    return spark.createDataFrame(pairs, "feature_a string, feature_b string, correlation double")
