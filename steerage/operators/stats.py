"""One-way analysis of variance and the F distribution's upper tail in log space.

The per-group counts, sums and sums of squares come from one grouped aggregation over
all features unpivoted; only one small row per (feature, group) reaches the driver,
where F and its tail probability are computed. The tail is evaluated as a regularized
incomplete beta function in log space, so very significant features give finite
-log10(p) values instead of underflowing to infinity.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steerage.functions.missing import present

#: The fraction needs about as many terms as the square root of the row count.
MOST_TERMS = 1 << 22


def _beta_fraction(a: float, b: float, x: float) -> float:
    """The continued fraction 1 + t1/(1 + t2/(1 + ...)) by which the incomplete beta function is divided.

    It is evaluated from its last term backwards, with twice the terms until it no longer changes.
    """

    def term(k: int) -> float:
        m = k // 2
        if k % 2:
            return -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        return m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))

    terms, before = 32, math.inf
    while True:
        value = 1.0
        for k in range(terms, 0, -1):
            value = 1.0 + term(k) / value
        if abs(value - before) <= 1e-13 * abs(value) or terms >= MOST_TERMS:
            return value
        terms, before = 2 * terms, value


def log_betainc_reg(a: float, b: float, x: float) -> float:
    """log I_x(a, b), the regularized incomplete beta function."""
    if x <= 0:
        return -math.inf
    if x >= 1:
        return 0.0
    front = a * math.log(x) + b * math.log1p(-x) + math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    # The fraction converges fast on this side of the mean; the other side is the complement.
    if x < (a + 1) / (a + b + 2):
        return front - math.log(a * _beta_fraction(a, b, x))
    rest = math.exp(front) / (b * _beta_fraction(b, a, 1 - x))
    return math.log1p(-rest) if rest < 1 else -math.inf


def f_upper_tail_log10(f: float, d1: float, d2: float) -> float:
    """log10 P(F(d1, d2) > f)."""
    if f <= 0:
        return 0.0
    x = d2 / (d2 + d1 * f)
    return log_betainc_reg(d2 / 2.0, d1 / 2.0, x) / math.log(10.0)


def anova_group_stats(df: DataFrame, features: list, label: str) -> DataFrame:
    """(feature, label, n, sum, sumsq) per feature and label over present values."""
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in features])
    long_df = df.select(F.col(label), F.explode(cells).alias("c")).select("c.*", label).filter(
        present(F.col("x")) & F.col(label).isNotNull()
    )
    return long_df.groupBy("feature", label).agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("s"), F.sum(F.col("x") * F.col("x")).alias("ss"),
        F.avg("x").alias("m"),
    )


def anova_scores(df: DataFrame, features: list, label: str) -> list:
    """[(feature, n, F, -log10 p)] for each feature; F and p are None without within-group spread.

    The within-group sum of squares is taken as a second pass over the values around the
    group means, which avoids the cancellation of the one-pass formula.
    """
    stats = anova_group_stats(df, features, label)
    means = {(r["feature"], r[label]): (r["n"], r["m"]) for r in stats.collect()}
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in features])
    long_df = df.select(F.col(label), F.explode(cells).alias("c")).select("c.*", label).filter(
        present(F.col("x")) & F.col(label).isNotNull()
    )
    mean_rows = df.sparkSession.createDataFrame(
        [(f, g, float(m)) for (f, g), (_, m) in means.items()], f"feature string, {label} int, _m double"
    )
    within = {
        r["feature"]: r["w"]
        for r in long_df.join(F.broadcast(mean_rows), ["feature", label])
        .groupBy("feature")
        .agg(F.sum(F.pow(F.col("x") - F.col("_m"), 2)).alias("w"))
        .collect()
    }
    out = []
    for feat in features:
        groups = [(n, m) for (f, _), (n, m) in means.items() if f == feat]
        n_total = sum(n for n, _ in groups)
        k = len(groups)
        if n_total == 0:
            out.append((feat, 0, None, None))
            continue
        grand = sum(n * m for n, m in groups) / n_total
        between = sum(n * (m - grand) ** 2 for n, m in groups)
        w = within.get(feat, 0.0)
        if k < 2 or n_total <= k or not w or w <= 0:
            out.append((feat, n_total, None, None))
            continue
        f_stat = (between / (k - 1)) / (w / (n_total - k))
        out.append((feat, n_total, f_stat, -f_upper_tail_log10(f_stat, k - 1, n_total - k)))
    return out
