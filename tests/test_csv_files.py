"""Manifest CSV files."""

from __future__ import annotations

from steerage.plans import csv_files
from steerage.sources.manifest import LABELLED_SCHEMA


def test_a_csv_file_has_a_limited_length(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 3)
    rows = [(i, 1, 3, f"Doe, Mr. {i}\nJohn", "male", 30.0, 0, 0, "007", 8.0, None, "S") for i in range(10)]
    spark.createDataFrame(rows, LABELLED_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/manifest_train.parquet")
    found = csv_files.typed_csv_scan(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == rows
    assert len(found.inputFiles()) == 4
