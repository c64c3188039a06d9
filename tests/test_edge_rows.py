"""Hand-worked expectations on ten small rows covering ties, bin edges, missing values
and unmapped titles."""

from __future__ import annotations

import io

import pandas as pd
import pytest

from steerage.plans.features import (
    fare_bin_edges,
    row_features,
    surname_group_table,
    ticket_group_table,
    with_codes,
    with_embarked_filled,
    with_fare_band,
    with_fare_bins,
    with_fare_per_head,
)
from steerage.sources.manifest import LABELLED_SCHEMA, UNLABELLED_SCHEMA, conform, stack_manifests

# Made-up passengers for the test; rows 9 and 10 are unlabelled.
EDGE_CSV = '''PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked
1,0,3,"Abel, Mr. Tom",male,22,0,0,A/5 100,8,,S
2,1,1,"Birch, Mrs. Ann",female,38,1,1,PC 200,90,C85,C
3,1,1,"Birch, Mr. Joe",male,40,1,1,PC 200,90,C86 C87,C
4,0,3,"Cole, Ms. Eve",female,,1,0,300,16,,S
5,0,3,"COLE, Master. Sam",male,17.5,1,0,300,16,F G73,S
6,1,1,"Dane, the Countess. of Elm",female,18,0,0,400,60,D,
7,0,2,"Eyck, Jonkheer. Jan",male,38,0,0,LINE,0,,Q
8,1,2,"Frey, Miss. Zoe ""Zo"", Jr",female,4,3,1,500,26,,C
9,,1,"Birch, Master. Tim",male,6,0,3,PC 200,90,C22,C
10,,3,"Gray, Dona. Ida",female,,0,0,600,,,S
'''

# Expected values per PassengerId, worked out by hand.
EXPECTED = {
    1: ("Mr", "Mr", "abel", "0", 0, "A/5", "Single", "male_adult", 8.0, 0, "Pclass3_Low", 0, 0),
    2: ("Mrs", "Mrs", "birch", "C", 1, "PC", "Small_Family", "female_adult", 30.0, 3, "Pclass1_Low", 0, 1),
    3: ("Mr", "Mr", "birch", "C", 2, "PC", "Small_Family", "male_adult", 30.0, 3, "Pclass1_Low", 0, 1),
    4: ("Ms", "Ms", "cole", "0", 0, "U0", "Small_Family", "female_adult", 8.0, 0, "Pclass3_Low", 1, 0),
    5: ("Master", "Master", "cole", "F", 1, "U0", "Small_Family", "child", 8.0, 0, "Pclass3_Low", 1, 0),
    6: ("the Countess", "Countess", "dane", "D", 0, "U0", "Single", "female_adult", 60.0, 4, "Pclass1_High", 0, 0),
    7: ("Jonkheer", "Jonkheer", "eyck", "0", 0, "LINE", "Single", "male_adult", 0.0, 0, "Pclass2_Low", 0, 0),
    8: ("Miss", "Miss", "frey", "0", 0, "U0", "Large_Family", "child", 26.0, 2, "Pclass2_High", 0, 0),
    9: ("Master", "Master", "birch", "C", 2, "PC", "Small_Family", "child", 30.0, 3, "Pclass1_Low", 0, 1),
    10: ("Dona", "Dona", "gray", "0", 0, "U0", "Single", "female_adult", 40 / 3, 2, "Pclass3_High", 0, 0),
}


@pytest.fixture(scope="module")
def edge_stack(spark):
    pdf = pd.read_csv(io.StringIO(EDGE_CSV), dtype={"Cabin": str, "Embarked": str})
    pdf = pdf.astype(object).where(pdf.notna(), None)
    rows = [tuple(r) for r in pdf.itertuples(index=False)]
    df = spark.createDataFrame(rows, "PassengerId long, Survived double, Pclass long, Name string, Sex string, Age double, SibSp long, Parch long, Ticket string, Fare double, Cabin string, Embarked string")
    lab = conform(df.filter("Survived IS NOT NULL"), LABELLED_SCHEMA)
    unl = conform(df.filter("Survived IS NULL"), UNLABELLED_SCHEMA)
    return stack_manifests(lab, unl)


def test_row_level_and_fare_features(edge_stack):
    rows = with_fare_band(with_fare_per_head(row_features(edge_stack))).cache()
    edges = fare_bin_edges(rows)
    assert edges == pytest.approx([0.0, 8.0, 11.2, 27.6, 30.0, 60.0])
    binned = with_fare_bins(rows, edges)
    tickets = ticket_group_table(binned).select("Ticket", "perishing_women", "surviving_men")
    got = binned.join(tickets, "Ticket").collect()
    assert len(got) == 10
    for r in got:
        e = EXPECTED[r["PassengerId"]]
        actual = (
            r["title_after_comma"], r["title_word"], r["surname_key"], r["deck"], r["cabin_parity"],
            r["ticket_prefix"], r["family_category"], r["person"], r["fare_per_head"], r["fare_bin"],
            r["fare_band"], r["perishing_women"], r["surviving_men"],
        )
        assert actual[:8] == e[:8], r["PassengerId"]
        assert actual[8] == pytest.approx(e[8]), r["PassengerId"]
        assert actual[9:] == e[9:], r["PassengerId"]


def test_title_dictionaries_leave_unknown_titles_null(edge_stack):
    rows = {r["PassengerId"]: r for r in row_features(edge_stack).collect()}
    assert rows[7]["title_group"] is None  # 'Jonkheer' is outside the title groups
    assert rows[7]["title_code"] == 10
    assert rows[6]["title_group"] == "Royal" and rows[6]["title_code"] == 10
    assert rows[10]["title_group"] == "Royal" and rows[10]["title_code"] == 9


def test_mode_fill_and_codes(edge_stack):
    filled = with_embarked_filled(edge_stack)
    by_id = {r["PassengerId"]: r["embarked_filled"] for r in filled.collect()}
    assert by_id[6] == "C"  # S and C tie; the smaller value wins
    coded = with_codes(filled, first={"embarked_filled": "embarked_code"}, sorted_={"Embarked": "embarked_sorted_code"})
    got = {r["PassengerId"]: (r["embarked_code"], r["embarked_sorted_code"]) for r in coded.collect()}
    assert got[1] == (0, 2) and got[2] == (1, 0) and got[6] == (1, -1) and got[7] == (2, 1)


def test_group_ids_collapse_small_groups(edge_stack):
    rows = row_features(edge_stack)
    tickets = {r["Ticket"]: r for r in ticket_group_table(rows).collect()}
    assert tickets["PC 200"]["members"] == 3 and tickets["PC 200"]["ticket_id"] >= 0
    assert all(t["ticket_id"] == -1 for k, t in tickets.items() if k != "PC 200")
    surnames = {r["surname_key"]: r for r in surname_group_table(rows).collect()}
    assert surnames["birch"]["members"] == 3 and surnames["cole"]["members"] == 2  # 'COLE' and 'Cole' share a key


def test_equal_quantile_edges_fail(spark):
    df = spark.createDataFrame([(i, 5.0) for i in range(20)], "PassengerId long, fare_per_head double")
    with pytest.raises(ValueError):
        fare_bin_edges(df)
