"""Cleaning the manifests and retraining after deliveries, on small made-up passengers."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from steerage.plans import delivery, retraining
from steerage.sources.manifest import LABELLED_SCHEMA
from steerage.streaming.delivery_stream import LINES_SCHEMA

HEADER = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"


def _passenger(number, survived=0, pclass=3, name="A, Mr. B", sex="male", age=30.0, ticket="1", fare=8.0, cabin=None, port="S"):
    return (number, survived, pclass, name, sex, age, 0, 0, ticket, fare, cabin, port)


def test_retraining_merges_deliveries_and_scores_the_unlabelled(spark, tmp_path):
    train = [_passenger(i, survived=int(i % 3 > 0), sex="female" if i % 3 else "male", age=None if i % 5 == 0 else 20.0 + i) for i in range(60)]
    test = [_passenger(100 + i, survived=None, sex="female" if i % 2 else "male", fare=None) for i in range(4)]
    spark.createDataFrame(train, LABELLED_SCHEMA).write.parquet(f"{tmp_path}/manifest_train.parquet")
    spark.createDataFrame(test, LABELLED_SCHEMA).drop("Survived").write.parquet(f"{tmp_path}/manifest_test.parquet")
    texts = [HEADER, "100,1,3,X,female,30,0,0,1,8,,S", "101,,3,X,male,abt 4,0,0,1,8,,S", "200,,1,X,female,,0,0,1,,,S", "1,,3,X,male,5,0,0,1,8,,S"]
    lines = [("delivery/2026-01-05/labelled_a_1.csv", i + 1, dt.datetime(2026, 1, 5), t) for i, t in enumerate(texts)]
    spark.createDataFrame(lines, LINES_SCHEMA).write.parquet(f"{tmp_path}/manifest_lines.parquet")
    scores = {r.PassengerId: r for r in retraining.delivery_retraining_job(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    # 100 now has a label, 1 has lost its own, 200 is new, and the malformed line for 101 has no effect.
    assert scores.keys() == {1, 101, 102, 103, 200}
    assert scores[101].Survived == 1 and scores[102].Survived == 0
    w = {r.feature: r.coefficient for r in spark.read.parquet(f"{tmp_path}/out/weights").collect()}
    z = w["intercept"] + w["female"] + 3 * w["Pclass"] + 30 * w["Age"] + 8 * w["Fare"]
    assert scores[101].probability == pytest.approx(1 / (1 + math.exp(-z)))
    assert [r.line_no for r in spark.read.parquet(f"{tmp_path}/out/deliveries/quarantine").collect()] == [3]
    assert spark.read.parquet(f"{tmp_path}/out/manifest").count() == 65


def test_overtaking_files_against_all_pairs(spark):
    # Made-up files, several of them with the same date or the same time of arrival.
    days = [dt.date(2026, 1, 1) + dt.timedelta(i * i % 37) for i in range(80)] + [dt.date(1, 1, 1), dt.date(9999, 12, 31)]
    files = [(f"f{i}", day, dt.datetime(2026, 3, 1) + dt.timedelta(hours=i * 7 % 29)) for i, day in enumerate(days)]
    frame = spark.createDataFrame(files, "file_name string, batch_date date, received_at timestamp")
    found = {r.file_name: r.overtaken_by for r in delivery.overtaking_counts(frame).filter(F.col("overtaken_by") > 0).collect()}
    expected = {a: sum(e > d and s < t for _, e, s in files) for a, d, t in files}
    assert found == {name: n for name, n in expected.items() if n}
