"""The rows of a large group are dealt over the tasks."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from steerage.operators import groups
from steerage.plans.features import with_fare_per_head


@pytest.fixture
def plain_joins(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_rows_of_a_large_ticket_are_dealt_over_the_tasks(spark, plain_joins, monkeypatch):
    monkeypatch.setattr(groups, "LARGEST_GROUPS", 2)
    tickets = ["FLEET"] * 800 + [str(i // 2) for i in range(200)] + [None] * 3
    rows = spark.createDataFrame([(i, t, 1, 8.0) for i, t in enumerate(tickets)], "PassengerId long, Ticket string, Pclass int, Fare double")
    found = with_fare_per_head(rows).withColumn("part", F.spark_partition_id()).collect()
    sizes = Counter(t for t in tickets if t is not None)
    assert sorted((row.PassengerId, row.ticket_members) for row in found) == [(i, sizes.get(t)) for i, t in enumerate(tickets)]
    assert max(Counter(row.part for row in found).values()) < 300
