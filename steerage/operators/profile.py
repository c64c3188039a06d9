"""Table profiles: fill counts, numeric summaries, frequencies, rates and densities.

Every profile is one or two grouped aggregations. Several columns are profiled in one
pass by unpivoting them into (column, value) pairs, so the work is a single shuffle
whatever the number of columns, and partial aggregation keeps hot values cheap.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from steerage.functions.missing import clean_double, present
from steerage.operators.quantiles import exact_quantiles

SUMMARY_PROBS = [0.25, 0.5, 0.75]


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, data_type, rows, non_missing) for every column, in one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        c = F.col(f.name)
        ok = present(c) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else c.isNotNull()
        aggs.append(F.count(F.when(ok, F.lit(1))).alias(f.name))
    counts = df.agg(*aggs)
    cells = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f.name).alias("non_missing"),
        )
        for f in df.schema.fields
    ]
    return counts.select(F.col("_rows").alias("rows"), F.explode(F.array(*cells)).alias("c")).select(
        F.lit(table_name).alias("table_name"), "c.column_name", "c.data_type", "rows", "c.non_missing"
    )


def long_numeric(df: DataFrame, columns: list) -> DataFrame:
    """(column_name, value) pairs of the non-missing numeric values of ``columns``."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
    return df.select(F.explode(cells).alias("c")).select("c.*").filter(present(F.col("value")))


def numeric_moments(long_df: DataFrame, columns: list) -> DataFrame:
    """Moments of each column; one without values has n = 0 and nothing else."""
    moments = long_df.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    named = long_df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return named.join(moments, "column_name", "left").fillna({"n": 0})


def numeric_summary(df: DataFrame, columns: list, approx: bool = False, accuracy: int = 10_000) -> DataFrame:
    """n, mean, sample deviation, min, quartiles and max for each column.

    Exact quartiles come from the distributed rank; the approximate ones from
    ``percentile_approx`` within a rank error of n/accuracy.
    """
    long_df = long_numeric(df, columns)
    moments = numeric_moments(long_df, columns)
    if approx:
        q = long_df.groupBy("column_name").agg(F.percentile_approx("value", SUMMARY_PROBS, accuracy).alias("q"))
        out = moments.join(q, "column_name", "left")
        qcols = [F.col("q")[i].alias(name) for i, name in enumerate(["q25", "q50", "q75"])]
    else:
        quart = exact_quantiles(long_df, "column_name", "value", SUMMARY_PROBS)
        spark = df.sparkSession
        qdf = spark.createDataFrame(
            [(k, *v) for k, v in quart.items()],
            "column_name string, q25 double, q50 double, q75 double",
        )
        out = moments.join(qdf, "column_name", "left")
        qcols = [F.col("q25"), F.col("q50"), F.col("q75")]
    stddev = F.when(F.col("n") >= 2, F.col("stddev"))
    return out.select("column_name", "n", "mean", stddev.alias("stddev"), "min", *qcols, "max")


def value_counts(df: DataFrame, columns: list) -> DataFrame:
    """(column_name, value, n, rank) with values as stored text; rank by n desc, value asc."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    counts = (
        df.select(F.explode(cells).alias("c"))
        .select("c.*")
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def rate_by_group(df: DataFrame, columns: list, label: str = "Survived") -> DataFrame:
    """(group_column, group_value, passengers, survivors, survival_rate) for each column."""
    cells = F.array(
        *[F.struct(F.lit(c).alias("group_column"), F.col(c).cast("string").alias("group_value")) for c in columns]
    )
    return (
        df.select(F.col(label), F.explode(cells).alias("c"))
        .select("c.*", label)
        .filter(F.col("group_value").isNotNull())
        .groupBy("group_column", "group_value")
        .agg(F.count(F.lit(1)).alias("passengers"), F.count(F.when(F.col(label) == 1, F.lit(1))).alias("survivors"))
        .withColumn("survival_rate", F.col("survivors") / F.col("passengers"))
    )


def gaussian_kde_grid(df: DataFrame, group: str, value: str, points: int = 1000) -> DataFrame:
    """Gaussian kernel density per group on an even grid, with Scott's bandwidth s*n^(-1/5).

    The grid spans the value range widened by half of it on each side. Values are first
    counted per (group, value) so the kernel sum runs over distinct values with weights;
    each distinct value then contributes to every grid point of its group.
    """
    vals = df.select(F.col(group), clean_double(F.col(value)).alias("v")).filter(F.col("v").isNotNull())
    stats = vals.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("v").alias("s"),
        F.min("v").alias("lo_v"),
        F.max("v").alias("hi_v"),
    ).filter((F.col("n") >= 2) & (F.col("s") > 0))
    stats = stats.select(
        group,
        "n",
        (F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h"),
        (F.col("lo_v") - (F.col("hi_v") - F.col("lo_v")) / 2).alias("lo"),
        (F.col("hi_v") + (F.col("hi_v") - F.col("lo_v")) / 2).alias("hi"),
    )
    weights = vals.groupBy(group, "v").agg(F.count(F.lit(1)).alias("w"))
    grid = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point_index")
    pairs = weights.join(stats, group).select(group, "v", "w", "n", "h", "lo", "hi", grid)
    x = F.col("lo") + F.col("point_index") * (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    z = (x - F.col("v")) / F.col("h")
    kernel = F.col("w") * F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    return (
        pairs.withColumn("age", x)
        .groupBy(group, "point_index")
        .agg(F.first("age").alias("age"), F.sum(kernel).alias("_k"), F.first("n").alias("n"), F.first("h").alias("h"))
        .select(
            F.col(group),
            F.col("point_index").cast("int"),
            "age",
            (F.col("_k") / (F.col("n") * F.col("h"))).alias("density"),
        )
    )
