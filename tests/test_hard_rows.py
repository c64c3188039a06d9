"""Hand-worked results for rows that are easy to get wrong: long fields, hot values, variant spellings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from steerage.functions.names import surname_key
from steerage.operators.profile import numeric_summary
from steerage.plans import csv_files, delivery, model_features, spellings
from steerage.sources import delivery as dl
from steerage.sources.manifest import read_labelled
from steerage.streaming.delivery_stream import LINES_SCHEMA

HEADER = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"


def _write_manifests(spark, folder, rows):
    """Made-up passengers: (id, survived, name, ticket), labelled; the unlabelled manifest is empty."""
    full = [(i, s, 3, n, "male", None, 0, 0, t, 1.0, None, "S") for i, s, n, t in rows]
    kind = "PassengerId long, Survived int, Pclass int, Name string, Sex string, Age double, SibSp int, Parch int, Ticket string, Fare double, Cabin string, Embarked string"
    train = spark.createDataFrame(full, kind)
    train.write.parquet(f"{folder}/manifest_train.parquet")
    train.filter("false").drop("Survived").write.parquet(f"{folder}/manifest_test.parquet")


def test_very_long_quoted_fields_parse(spark):
    name = 'A, Mr. ""B"" ' * 8_000
    lines = [HEADER, f'1,1,1,"{name}",male,30,0,0,T1,10,,S', f'2,1,1,"{name},male,30,0,0,T1,10,,S']
    rows = [("delivery/2026-01-05/labelled_a_1.csv", i + 1, dt.datetime(2026, 1, 5), text) for i, text in enumerate(lines)]
    parsed = dl.parse_lines(spark.createDataFrame(rows, LINES_SCHEMA))
    assert [r.Name for r in dl.valid_rows(parsed).collect()] == [name.replace('""', '"')]
    assert [r.line_no for r in dl.quarantined(parsed).collect()] == [3]


def test_days_late_do_not_depend_on_the_session_time_zone(spark, tmp_path):
    arrivals = {"2026-01-05": dt.datetime(2026, 1, 8, 1, tzinfo=dt.timezone.utc), "2026-01-06": dt.datetime(2026, 1, 6, 2, tzinfo=dt.timezone.utc)}
    rows = [(f"delivery/{day}/labelled_a_1.csv", 1, at, HEADER) for day, at in arrivals.items()]
    spark.createDataFrame(rows, LINES_SCHEMA).write.parquet(f"{tmp_path}/manifest_lines.parquet")
    for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            assert [r.days_late for r in delivery.delivery_late_files(spark, str(tmp_path)).collect()] == [3], zone
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_summary_has_a_row_for_a_column_without_values(spark):
    frame = spark.createDataFrame([(1.0, None), (3.0, None)], "a double, b double")
    for approx in (False, True):
        rows = {r.column_name: r for r in numeric_summary(frame, ["a", "b"], approx).collect()}
        assert (rows["a"].n, rows["a"]["mean"], rows["b"].n, rows["b"]["mean"], rows["b"].q50) == (2, 2.0, 0, None, None)


def test_surname_keys_lower_each_character_by_itself(spark):
    frame = spark.createDataFrame([("ΑΣ, Mr. X",), ("O'Neil Jr",)], "n string")
    assert [r[0] for r in frame.select(surname_key(F.col("n"))).collect()] == ["ασ", "o'neil jr"]


def test_spellings_of_one_ticket_prefix_and_surname(spark, tmp_path):
    rows = [(1, 1, "É, Mr. A", "B/7 1"), (2, 0, "É , Mr. B", "B/7 1"), (3, 0, "É, Mr. C", "b.7. 2"), (4, 1, "Li, Mr. D", "99"),
            (5, 1, "Ek, Mr. E", ""), (6, 0, "Ek, Mr. F", "  ")]
    _write_manifests(spark, tmp_path, rows)
    prefixes = {r.ticket_prefix: (r.normalized_prefix, r.passengers, r.survivors, r.group_passengers, r.group_survivors)
                for r in spellings.ticket_prefix_survival(spark, str(tmp_path)).collect()}
    assert prefixes == {"B/7": ("B7", 2, 1, 3, 1), "b.7.": ("B7", 1, 0, 3, 1), "U0": ("U0", 1, 1, 1, 1),
                        "": ("", 2, 1, 2, 1)}
    groups = {tuple(r) for r in spellings.surname_normalized_groups(spark, str(tmp_path)).collect()}
    assert groups == {("é", 3, 2, 2, 1), ("li", 1, 1, 1, 0), ("ek", 2, 1, 2, 0)}


def test_typed_csv_keeps_text_as_it_is(spark, tmp_path):
    rows = [(1, 1, 'A "b", c\\ \n d ', "007"), (2, 0, " x", "1.50"), (3, 0, "", "8"), (3, 0, "", "8")]
    _write_manifests(spark, tmp_path, rows)
    found = csv_files.typed_csv_scan(spark, str(tmp_path))
    assert sorted((r.PassengerId, r.Name or "", r.Ticket) for r in found.collect()) == sorted((i, n, t) for i, _, n, t in rows)
    assert found.filter("Name = ''").count() == 0 and dict(found.dtypes)["PassengerId"] == "bigint"


def test_matrix_columns_and_correlations(spark, small_dir):
    matrix = model_features.pattern_feature_matrix(spark, small_dir)
    assert matrix.columns[:5] == ["PassengerId", "Survived", "SibSp", "Parch", "Cabin_No"] and len(matrix.columns) == 16
    assert matrix.count() == read_labelled(spark, small_dir).select("PassengerId").distinct().count()
    pairs = {(r.feature_a, r.feature_b): r.correlation for r in model_features.feature_correlations(spark, small_dir).collect()}
    assert len(pairs) == 105 and pairs["Cabin_No", "Cabin_Yes"] == pytest.approx(-1)
    table = matrix.toPandas()
    assert pairs["Fare_scaled", "Survived"] == pytest.approx(table["Fare_scaled"].corr(table["Survived"]), abs=1e-9)
