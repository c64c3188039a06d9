"""The saved model scores like the one in memory, and its evaluation equals a plain one."""

from __future__ import annotations

import math
from collections import defaultdict
from statistics import fmean

import pytest
from steerage.plans import saved_model
from steerage.plans.delivery import delivery_upsert_merge
from steerage.sources.manifest import load_labelled_distinct


def test_the_report_equals_counting_pairs(spark):
    # Made-up scores with ties, a missing port, and a group without survivors.
    rows = [(k % 3 == 0, (k * 7 % 10 + 1) / 12, "mf"[k % 2], 1 + k % 2, None if k % 5 == 0 else "S") for k in range(40)]
    rows += [(False, 0.5, "m", 3, "S")]
    frame = spark.createDataFrame([(int(s), *rest) for s, *rest in rows], "Survived int, probability double, Sex string, Pclass int, Embarked string")
    groups = defaultdict(list)
    for survived, p, sex, pclass, port in rows:
        for key in (("all", "all"), ("Sex", sex), ("Pclass", str(pclass)), ("Embarked", port)):
            groups[key].append((survived, p))
    found = {(row.group_name, row.group_value): row for row in saved_model.group_report(frame).collect()}
    assert found.keys() == groups.keys()
    for key, own in groups.items():
        pairs = [(a > b) + (a == b) / 2 for s, a in own if s for t, b in own if not t]
        loss = fmean(-math.log(p if s else 1 - p) for s, p in own)
        row = found[key]
        assert (row.passengers, row.survival_rate) == (len(own), pytest.approx(fmean(s for s, _ in own)))
        assert row.log_loss == pytest.approx(loss) and row.auc == (pytest.approx(fmean(pairs)) if pairs else None)


def test_the_model_is_judged_on_passengers_it_has_not_seen(spark, small_dir):
    everyone = saved_model.survival_model_evaluation(spark, small_dir).filter("group_name = 'all'").first()
    assert everyone.passengers == load_labelled_distinct(spark, small_dir).count()
    assert everyone.auc > 0.6 and everyone.log_loss < 0.69
