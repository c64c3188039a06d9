"""A caller's own functions, and the logistic model with an effect for every ticket."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.types import IntegerType, StringType

from steerage.functions.caller import map_column, map_rows
from steerage.plans import caller_rules, ticket_effects
from tests.conftest import assert_same_rows


def test_functions_see_missing_values_and_further_arguments(spark):
    frame = spark.createDataFrame([(1, None), (None, float("nan")), (3, 2.0)], "a int, b double")
    seen = map_rows(frame, lambda row, mark, end: f"{row['a']}{mark}{row['b']}{end}", StringType(), "said", "/", end="!")
    assert [row.said for row in seen.collect()] == ["1/None!", "None/nan!", "3/2.0!"]
    doubled = map_column(frame, "a", lambda a, by: None if a is None else a * by, IntegerType(), "a", by=2)
    assert [row.a for row in doubled.collect()] == [2, None, 6]
    assert map_column(frame.filter("false"), "a", str, StringType(), "s").count() == 0
    with pytest.raises(Exception, match="Arrow|convert|int"):
        map_column(frame, "a", lambda a: "many", IntegerType(), "a").collect()


def test_the_default_rule_matches_sql(spark, data_dir):
    assert_same_rows(caller_rules.caller_rule_predictions(spark, data_dir), data_dir, caller_rules.WOMEN_AND_CHILDREN_SQL)


def test_a_rule_may_return_none_but_nothing_else(spark, small_dir):
    unsure = caller_rules.caller_rule_predictions(spark, small_dir, lambda row: None)
    assert unsure.filter("prediction is not null or correct is not null").count() == 0 < unsure.count()
    with pytest.raises(Exception, match="0, 1 or None, not 2"):
        caller_rules.caller_rule_predictions(spark, small_dir, lambda row, answer: answer, 2)


def test_passengers_of_a_ticket_share_its_effect(spark, small_dir):
    from steerage.sources.manifest import load_labelled_distinct, load_unlabelled_distinct

    tickets = {row.PassengerId: row.Ticket for row in load_unlabelled_distinct(spark, small_dir).collect()}
    known = {row.Ticket for row in load_labelled_distinct(spark, small_dir).select("Ticket").distinct().collect()}
    shared = {}
    found = ticket_effects.ticket_effect_scoring(spark, small_dir).collect()
    assert {row.PassengerId for row in found} == set(tickets)
    for row in found:
        assert shared.setdefault(tickets[row.PassengerId], row.ticket_effect) == row.ticket_effect
        assert tickets[row.PassengerId] in known or row.ticket_effect == 0
        assert row.Survived == int(row.probability > 0.5)
    assert any(shared.values())
