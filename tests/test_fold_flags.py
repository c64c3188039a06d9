"""Flags that leave out a fold's labels: no leak into training or validation, and the forest's fold scores."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from steerage.operators.groups import out_of_fold_flags


@pytest.mark.parametrize("hidden", [None, 1])
def test_labels_of_a_left_out_fold_change_no_flag(spark, hidden):
    # Made-up parties: a key, a fold (null for the unlabelled) and a label, all women with relatives.
    rows = [(k, k % 5, None if k % 4 == 3 else k % 4, int(k % 7 > 1) if k % 4 < 3 else None) for k in range(60)]
    frame = spark.createDataFrame(rows, "id int, party int, fold int, Survived int")
    frame = frame.withColumns({"person": F.lit("female_adult"), "SibSp": F.lit(1), "Parch": F.lit(0)})
    found = {row.id: row.ticket_perishing_women for row in out_of_fold_flags(frame, "party", "ticket", 3, hidden).collect()}
    for k, party, fold, _ in rows:
        others = [s for _, p, f, s in rows if p == party and s is not None and f not in (fold, hidden)]
        assert found[k] == int(0 in others)
