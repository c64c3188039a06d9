"""Delivered CSV files, held line by line, parsed into typed manifest rows.

A delivery file is identified by ``file_name``; line 1 is its header. Parsing is done
with column expressions, line by line, so files are processed in parallel wherever
their lines live. Each data line is joined to its own file's header (one row per
file), and its fields are mapped to columns by header name.

Rules, per line:

* a leading byte-order mark and a trailing carriage return are ignored; blank lines are
  skipped;
* fields are comma-separated; a quoted field starts with a double quote and ends at
  the next lone quote, which must be followed by a comma or the line end; inside it
  commas are kept and a doubled quote stands for one quote; other text is kept as is;
* a line is valid when it splits this way, has as many fields as the header, and its
  typed fields parse (``PassengerId`` bigint; ``Survived``, ``Pclass``, ``SibSp``,
  ``Parch`` int; ``Age``, ``Fare`` double, where empty or ``nan`` is NULL); empty text
  fields are NULL. Invalid lines go to quarantine with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steerage.sources.manifest import MANIFEST_FIELDS

# Possessive repeats keep no way back, so the length of a field does not matter.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
UNQUOTED = r'[^,"][^,]*+'
FIELD = f"({QUOTED}|{UNQUOTED}|)"
LINE_PATTERN = f"^(?:,(?:{QUOTED}|{UNQUOTED}|))++$"
INT_PATTERN = r"^[+-]?[0-9]+$"
DOUBLE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
NAN_PATTERN = r"^(?i)nan$"

PARSED_COLUMNS = ["file_name", "line_no", "received_at"] + [n for n, _ in MANIFEST_FIELDS]
QUARANTINE_SCHEMA = "file_name string, line_no int, received_at timestamp, line string, reason string"


def clean_text(line: Column) -> Column:
    """The line without a leading byte-order mark or a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^﻿", ""), "\r$", "")


def split_fields(text: Column) -> Column:
    """Raw field texts of a line, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(f",{FIELD}"), 1)


def unquote(field: Column) -> Column:
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def _typed(raw: Column, data_type) -> tuple[Column, Column]:
    """(value, ok) for one raw field text; empty gives NULL and is fine."""
    empty = raw.isNull() | (raw == "")
    name = data_type.simpleString()
    if name in ("bigint", "int"):
        ok = empty | raw.rlike(INT_PATTERN)
        value = F.when(~empty & raw.rlike(INT_PATTERN), raw.try_cast(name))
        ok = ok & (empty | value.isNotNull())
    elif name == "double":
        is_nan = raw.rlike(NAN_PATTERN)
        ok = empty | is_nan | raw.rlike(DOUBLE_PATTERN)
        value = F.when(~empty & ~is_nan & raw.rlike(DOUBLE_PATTERN), raw.try_cast("double"))
    else:
        ok = F.lit(True)
        value = F.when(~empty, raw)
    return value, ok


def headers(lines: DataFrame) -> DataFrame:
    """(file_name, header): the column names of each file, from its first line."""
    return lines.filter(F.col("line_no") == 1).select(
        "file_name", F.transform(split_fields(clean_text(F.col("line"))), unquote).alias("header")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank data line with its typed columns, ``is_valid`` and ``reason``.

    ``lines`` has file_name, line_no, received_at and line.
    """
    text = clean_text(F.col("line"))
    data = lines.filter((F.col("line_no") > 1) & (F.trim(text) != "")).withColumn("_text", text)
    with_header = data.join(headers(lines), "file_name", "left")
    syntax_ok = F.concat(F.lit(","), F.col("_text")).rlike(LINE_PATTERN)
    fields = F.transform(split_fields(F.col("_text")), unquote)
    parsed = with_header.withColumns(
        {"_fields": fields, "_syntax": syntax_ok, "_count": F.size(fields) == F.size(F.col("header"))}
    )
    values, oks = {}, []
    for name, dtype in MANIFEST_FIELDS:
        pos = F.array_position(F.col("header"), F.lit(name))
        raw = F.when(pos > 0, F.try_element_at(F.col("_fields"), pos.cast("int")))
        value, ok = _typed(raw, dtype)
        values[name] = value.cast(dtype)
        oks.append(F.when(ok, F.lit(None)).otherwise(F.lit(name)))
    bad_fields = F.concat_ws(",", *oks)
    key_missing = values["PassengerId"].isNull()
    reason = (
        F.when(F.col("header").isNull(), F.lit("no header"))
        .when(~F.col("_syntax"), F.lit("unbalanced quotes"))
        .when(~F.col("_count"), F.lit("field count"))
        .when(bad_fields != "", F.concat(F.lit("unparsable: "), bad_fields))
        .when(key_missing, F.lit("missing PassengerId"))
    )
    return parsed.select(
        "file_name", "line_no", "received_at", "line",
        *[v.alias(k) for k, v in values.items()],
        reason.alias("reason"),
        F.coalesce(F.array_contains(F.col("header"), "Survived"), F.lit(False)).alias("labelled"),
    ).withColumn("is_valid", F.col("reason").isNull())


def valid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("is_valid")).select(*PARSED_COLUMNS)


def quarantined(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("is_valid")).select("file_name", "line_no", "received_at", "line", "reason")


def latest_per_passenger(rows: DataFrame) -> DataFrame:
    """One row per PassengerId: the delivery with the greatest (received_at, file_name, line_no).

    A single aggregation with partial aggregation before the shuffle; the winner replaces
    every column, NULLs included. Taking a maximum is order-free and idempotent, so files
    can be merged in any order and any number of times.
    """
    rest = [c for c in PARSED_COLUMNS if c != "PassengerId"]
    order = F.struct("received_at", "file_name", "line_no")
    return rows.groupBy("PassengerId").agg(F.max_by(F.struct(*rest), order).alias("_w")).select("PassengerId", "_w.*")


def upsert(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge delivered rows into a manifest keyed by PassengerId; the latest delivery wins."""
    return latest_per_passenger(current.select(*PARSED_COLUMNS).unionByName(updates.select(*PARSED_COLUMNS)))
