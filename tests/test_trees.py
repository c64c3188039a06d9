"""Tree models: accuracy on hidden labels, laws of the reports, and stumps on a known rule."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from steerage.session import spread


def test_model_rows_fill_every_core(spark):
    few = spark.range(4000).select("id", (F.col("id") % 7).alias("x")).coalesce(1)
    rows = spread(few, "id")
    assert rows.count() == 4000
    assert rows.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert rows.agg(F.sum("x")).first() == few.agg(F.sum("x")).first()
