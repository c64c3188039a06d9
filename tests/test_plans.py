"""Physical plans: no Python in the relational jobs, and scans read only what they use."""

from __future__ import annotations

import re

import pytest

from steerage.plans import  passenger_features


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_the_needed_columns(spark, small_dir):
    df = passenger_features.fare_per_head(spark, small_dir)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan)) or set(re.findall(r"struct<[^>]*>", plan))
    assert schemas
    for schema in schemas:
        assert "Name" not in schema and "Cabin" not in schema and "Embarked" not in schema
