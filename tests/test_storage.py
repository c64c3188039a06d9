"""What stored tables leave on the disk."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from steerage import session


def _folder(table):
    return os.path.dirname(table.inputFiles()[0].removeprefix("file://"))


def test_a_stored_table_leaves_no_shuffle_files(spark):
    shuffles = []
    manager = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    for _ in range(2):
        before = manager.shuffleStatuses().size()
        counted = session.stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
        shuffles.append(manager.shuffleStatuses().size() - before)
        assert counted.agg(F.sum("count")).first()[0] == 1000
    assert max(shuffles) <= 0
    assert spark.conf.get(session.SHUFFLE_CLEANUP) == "false"


def test_replaced_removes_only_tables_that_it_reads_and_stored_made(spark, tmp_path):
    spark.range(5).write.parquet(f"{tmp_path}/own")
    own = spark.read.parquet(f"{tmp_path}/own")
    first, other = session.stored(own), session.stored(own)
    second = session.replaced(first.join(own, "id"))
    assert not os.path.exists(_folder(first))
    assert os.path.exists(_folder(other)) and os.path.exists(f"{tmp_path}/own")
    assert second.count() == 5


def test_files_of_model_rows_are_short(spark, monkeypatch):
    monkeypatch.setattr(session, "MOST_ROWS_PER_FILE", 100)
    rows = session.spread(spark.range(10_000), "id")
    per_file = rows.groupBy(F.input_file_name()).count()
    assert rows.count() == 10_000 and per_file.agg(F.max("count")).first()[0] <= 100
