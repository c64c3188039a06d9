"""Delivered CSV lines: the Spark parser against a plain Python reading of the same rules."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from steerage.plans.delivery import delivery_upsert_merge, ingest
from steerage.sources import delivery as dl
from steerage.sources.manifest import MANIFEST_FIELDS, read_lines

INTS = {"PassengerId", "Survived", "Pclass", "SibSp", "Parch"}
DOUBLES = {"Age", "Fare"}


def split_line(text):
    """Brute-force field splitter: None when the quoting is broken."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(text[j])
                j += 1
            fields.append("".join(buf))
            j += 1
            if j == n:
                return fields
            if text[j] != ",":
                return None
            i = j + 1
        else:
            j = text.find(",", i)
            piece = text[i:] if j < 0 else text[i:j]
            if '"' in piece and piece.startswith('"'):
                return None
            fields.append(piece)
            if j < 0:
                return fields
            i = j + 1


def typed(name, raw):
    if raw == "":
        return True, None
    if name in INTS:
        return (True, int(raw)) if re.fullmatch(r"[+-]?[0-9]+", raw) else (False, None)
    if name in DOUBLES:
        if raw.lower() == "nan":
            return True, None
        ok = re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", raw)
        return (True, float(raw)) if ok else (False, None)
    return True, raw


def brute_force(lines):
    by_file = {}
    for r in lines:
        by_file.setdefault(r["file_name"], []).append(r)
    valid, bad = {}, set()
    for name, rows in by_file.items():
        rows.sort(key=lambda r: r["line_no"])
        clean = lambda s: re.sub("\r$", "", re.sub("^﻿", "", s))
        header = split_line(clean(rows[0]["line"])) if rows[0]["line_no"] == 1 else None
        for r in rows:
            if r["line_no"] == 1:
                continue
            text = clean(r["line"])
            if text.strip() == "":
                continue
            fields = split_line(text)
            key = (name, r["line_no"])
            if header is None or fields is None or len(fields) != len(header):
                bad.add(key)
                continue
            rec, ok = {}, True
            for col, _ in MANIFEST_FIELDS:
                raw = fields[header.index(col)] if col in header else ""
                good, value = typed(col, raw)
                ok &= good
                rec[col] = value
            if ok and rec["PassengerId"] is not None:
                valid[key] = rec
            else:
                bad.add(key)
    return valid, bad


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=0, abs_tol=0) or a == b
    return a == b


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_parser_matches_brute_force(spark, scale):
    from tests.conftest import sf_dir

    lines = read_lines(spark, sf_dir(scale))
    want_valid, want_bad = brute_force(lines.collect())
    parsed = dl.parse_lines(lines).cache()
    got_valid = {(r["file_name"], r["line_no"]): r for r in dl.valid_rows(parsed).collect()}
    got_bad = {(r["file_name"], r["line_no"]) for r in dl.quarantined(parsed).collect()}
    assert got_bad == want_bad
    assert set(got_valid) == set(want_valid)
    for k, rec in want_valid.items():
        row = got_valid[k]
        for col, _ in MANIFEST_FIELDS:
            assert _same(row[col], rec[col]), (k, col, row[col], rec[col])


def test_dirty_line_forms(spark):
    # Made-up delivery file for the test: byte-order mark, carriage returns, blank line,
    # a quoted field with doubled quotes and commas, and one malformed line of each kind.
    header = "﻿PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked\r"
    body = [
        '1,1,1,"Doe, Mrs. Ann ""Annie""",female,nan,0,0,PC 1,10.5,,S\r',
        "",
        "   ",
        '2,0,3,"Roe, Mr. Bob",male,abt 40,0,0,7,8,,S',
        '3,0,3rd,"Poe, Mr. Ed",male,30,0,0,7,8,,S',
        '4,0,3,"Loe, Mr. Al,male,30,0,0,7,8,,S',
        '5,0,3,"Moe, Mr. Cy",male,30,0,0,7,8,,S,',
        '6,0,3,"Noe, Mr. Di",male',
        '7,0,2," Spaced ",male,,1,2,X 9,,B5 B6,',
    ]
    rows = [("delivery/2026-01-05/labelled_a_1.csv", i + 1, None, t) for i, t in enumerate([header] + body)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, received_at timestamp, line string")
    parsed = dl.parse_lines(lines)
    valid = {r["PassengerId"]: r for r in dl.valid_rows(parsed).collect()}
    bad = {r["line_no"]: r["reason"] for r in dl.quarantined(parsed).collect()}
    assert set(valid) == {1, 7}
    assert valid[1]["Name"] == 'Doe, Mrs. Ann "Annie"' and valid[1]["Age"] is None and valid[1]["Embarked"] == "S"
    assert valid[7]["Name"] == " Spaced " and valid[7]["Fare"] is None and valid[7]["Embarked"] is None
    assert set(bad) == {5, 6, 7, 8, 9}
    assert bad[7] == "unbalanced quotes" and bad[8] == "field count" and bad[5].startswith("unparsable")


def test_upsert_latest_wins_and_is_idempotent(spark, data_dir, tmp_path):
    merged = delivery_upsert_merge(spark, data_dir, str(tmp_path / "manifest"))
    again = delivery_upsert_merge(spark, data_dir, str(tmp_path / "manifest"))
    assert merged.count() == merged.select("PassengerId").distinct().count()
    assert merged.exceptAll(again).count() == 0 and again.exceptAll(merged).count() == 0
    rows, _ = ingest(spark, read_lines(spark, data_dir), str(tmp_path / "staged"))
    latest = rows.groupBy("PassengerId").agg(F.max(F.struct("received_at", "file_name", "line_no")).alias("m"))
    check = merged.join(latest, "PassengerId").filter(
        (F.col("m.received_at") != F.col("received_at")) | (F.col("m.file_name") != F.col("file_name")) | (F.col("m.line_no") != F.col("line_no"))
    )
    assert check.count() == 0
