"""Operators: distributed ranks, folds, ANOVA, approximate quantiles and sketches, checks."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from steerage.operators.ranking import with_global_rank, with_group_rank
from steerage.operators.stats import anova_scores, f_upper_tail_log10
from steerage.plans import logistic_jobs, passenger_features, profiling, validation
from steerage.sources.manifest import load_stack


def test_global_rank_is_a_permutation_in_order(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5003).alias("v"), F.col("id")).repartition(6)
    ranked = with_global_rank(df, ["v", "id"], "r").collect()
    by_rank = sorted(ranked, key=lambda r: r["r"])
    assert [r["r"] for r in by_rank] == list(range(5000))
    assert [(r["v"], r["id"]) for r in by_rank] == sorted((r["v"], r["id"]) for r in ranked)


def test_group_rank_restarts_per_group(spark):
    df = spark.range(300).select((F.col("id") % 3).alias("g"), F.col("id"))
    got = {(r["g"], r["id"]): r["r"] for r in with_group_rank(df, ["g"], ["id"], "r").collect()}
    for g in range(3):
        ids = sorted(i for (gg, i) in got if gg == g)
        assert [got[(g, i)] for i in ids] == list(range(len(ids)))


def test_anova_matches_direct_formula(spark, data_dir):
    from steerage.sources.manifest import load_labelled_distinct

    df = load_labelled_distinct(spark, data_dir)
    got = {r[0]: r for r in anova_scores(df, ["Pclass", "Age"], "Survived")}
    pdf = df.select("Pclass", "Age", "Survived").toPandas()
    for feat in ["Pclass", "Age"]:
        sub = pdf[pdf[feat].notna() & ~np.isnan(pdf[feat].astype(float))]
        groups = [sub[sub.Survived == k][feat].astype(float).to_numpy() for k in (0, 1)]
        allv = np.concatenate(groups)
        between = sum(len(g) * (g.mean() - allv.mean()) ** 2 for g in groups)
        within = sum(((g - g.mean()) ** 2).sum() for g in groups)
        f = between / (within / (len(allv) - 2))
        assert got[feat][1] == len(allv)
        assert got[feat][2] == pytest.approx(f, rel=1e-9)
        assert math.isfinite(got[feat][3]) and got[feat][3] > 0


def test_f_tail_known_values():
    assert 10 ** f_upper_tail_log10(4.96, 1, 10) == pytest.approx(0.05, abs=2e-4)
    assert 10 ** f_upper_tail_log10(3.49, 2, 20) == pytest.approx(0.05, abs=2e-4)
    assert math.isfinite(f_upper_tail_log10(1e6, 1, 1e5))


def test_approximate_quantiles_stay_within_rank_error(spark, data_dir):
    approx = {r["column_name"]: r for r in profiling.numeric_summary_approx(spark, data_dir).collect()}
    from steerage.sources.manifest import load_labelled_distinct

    pdf = load_labelled_distinct(spark, data_dir).toPandas()
    for col, row in approx.items():
        v = np.sort(pdf[col].dropna().astype(float).to_numpy())
        v = v[~np.isnan(v)]
        n = len(v)
        for p, q in zip([0.25, 0.5, 0.75], [row["q25"], row["q50"], row["q75"]]):
            ranks = np.nonzero(v == q)[0]
            assert len(ranks) and np.min(np.abs(ranks - p * (n - 1))) <= 0.01 * n


def test_approximate_fare_bins_follow_their_edges(spark, data_dir):
    rows = passenger_features.fare_quantile_bins_approx(spark, data_dir).collect()
    edges = rows[0]["edges"]
    assert all(a < b for a, b in zip(edges, edges[1:]))
    exact = {r["PassengerId"]: r["fare_per_head"] for r in passenger_features.fare_per_head(spark, data_dir).collect()}
    v = np.sort(np.array([x for x in exact.values() if x is not None]))
    n = len(v)
    assert edges[0] == v[0] and edges[-1] == v[-1]
    for p, e in zip([0.2, 0.4, 0.6, 0.8], edges[1:-1]):
        ranks = np.nonzero(v == e)[0]
        assert len(ranks) and np.min(np.abs(ranks - p * (n - 1))) <= 0.001 * n
    for r in rows:
        x = exact[r["PassengerId"]]
        if x is None:
            assert r["fare_bin"] is None
        else:
            want = 0 if x <= edges[1] else next(j for j in range(1, 5) if edges[j] < x <= edges[j + 1])
            assert r["fare_bin"] == want


def test_row_count_check_fails_on_a_wrong_expectation(spark, data_dir):
    ok = profiling.row_count_check(spark, data_dir).collect()
    assert all(r["ok"] for r in ok)
    n_train = [r for r in ok if r["table_name"] == "manifest_train"][0]["distinct_ids"]
    assert profiling.row_count_check(spark, data_dir, expected_train=n_train).count() == 2
    with pytest.raises(ValueError):
        profiling.row_count_check(spark, data_dir, expected_train=n_train + 1)


def test_stack_is_invariant_to_partitioning(spark, data_dir):
    a = load_stack(spark, data_dir)
    assert a.count() == a.select("PassengerId").distinct().count()
    rep = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        b = passenger_features.ticket_features(spark, data_dir)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", rep)
    c = passenger_features.ticket_features(spark, data_dir)
    assert b.exceptAll(c).count() == 0 and c.exceptAll(b).count() == 0


def test_rank_numbers_all_rows_in_order(spark):
    df = spark.range(3000).select((F.col("id") * 31 % 2999).alias("v"), F.col("id")).repartition(4)
    got = sorted((r["r"], r["v"], r["id"]) for r in with_global_rank(df, ["v", "id"], "r").collect())
    assert [g[0] for g in got] == list(range(3000))
    assert [(g[1], g[2]) for g in got] == sorted((g[1], g[2]) for g in got)


def test_anova_ranks_strong_features_first(spark, data_dir):
    rows = validation.anova_feature_scores(spark, data_dir).collect()
    assert sorted(r.feature for r in rows) == sorted(validation.ANOVA_FEATURES)
    expected = sorted(rows, key=lambda r: (r.neg_log10_p is None, -(r.neg_log10_p or 0), r.feature))
    assert [r["rank"] for r in expected] == list(range(1, len(rows) + 1))


def test_coefficients_are_fitted_on_complete_rows_only(spark):
    rows = [("female", 3.0, 7.0), ("male", None, 7.0), ("male", 3.0, float("nan")), ("Male", 3.0, 7.0), (None, 3.0, 7.0), ("male", 1.0, 0.0)]
    frame = spark.createDataFrame(rows, "Sex string, Age double, Fare double")
    kept = logistic_jobs.coefficient_rows(frame).collect()
    assert sorted((r.Sex, r.Age, r.female) for r in kept) == [("female", 3.0, 1), ("male", 1.0, 0)]
