"""Odd tables: clashing column names, missing and repeated ids, tiny and huge numbers, uneven samples."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from steerage.llm import language, mixing, url_rules, vector_search
from steerage.session import materialized

CLASHING = ("_order", "_score", "_row", "size", "copy", "_best", "Score", "row", "_id", "_source", "_address", "_rest", "document")


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stages_return_further_columns_unchanged(spark, small_dir, name, stage):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    marks = {column: F.concat(F.lit(f"{column} "), F.col("doc_id").cast("string")) for column in CLASHING}
    kept = stage(spark, materialized(docs.withColumns(marks)), small_dir)
    assert set(docs.columns) | set(CLASHING) <= set(kept.columns)
    wrong = [F.count_if(~F.col(column).eqNullSafe(mark)) for column, mark in marks.items()]
    assert kept.count() > 0 and set(kept.agg(*wrong).first()) == {0}


def test_url_rules_keep_clashing_columns(spark):
    frame = spark.createDataFrame([("http://a.org/fr/x?y", "1", "2", "3")], "url string, _best string, _address string, _rest string")
    row = url_rules.judge_urls(frame, url_rules.SITE_RULES).first()
    assert (row["_best"], row["_address"], row["_rest"], row["rule"]) == ("1", "2", "3", "org/fr/")


def test_rows_without_an_id_do_not_overshoot_the_mix(spark):
    frame = materialized(spark.createDataFrame([(None, source, 10) for source in "ab" * 200], "doc_id long, source string, size long"))
    mixed = mixing.mix_sources(frame).groupBy("source", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    assert len(mixed) == 2 and all(abs(row.taken - row.target) <= 10 for row in mixed)


def test_tiny_and_huge_components(spark):
    rows = [(1, [1.0]), (2, [-1e-20]), (3, [0.0]), (4, [-0.001])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.search_vectors(frame.filter("vec_id = 1"), frame).collect()
    assert [(row.vec_id, row.score) for row in sorted(found, key=lambda row: row.rank)] == [(3, 0), (2, -256), (4, -256)]
    # The squares of the largest vector overflow, yet it is the nearest.
    rows = [(k, [float(k % 7), 1.0]) for k in range(400)] + [(1_000, [1e200, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    best = vector_search.search_vectors(frame.filter("vec_id = 1"), frame).filter("rank = 1").first()
    assert (best.vec_id, best.score) == (1_000, 2**63 - 1)


def test_few_long_documents_fill_a_dictionary_from_end_to_end(spark):
    # Made-up texts whose words change along the way.
    texts = ["".join(f"{chr(97 + k // 1_000)}{chr(97 + n)}x " for k in range(20_000)) for n in range(5)]
    rows = [(None, "long", text) for text in texts] + [(k, "short", f"word{k} ") for k in range(3)] + [(7, "short", "same")] * 300
    frame = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    learned = language.learn_dictionaries(frame)
    assert list(learned) == ["short", "long"]
    assert len(learned["long"]) > 0.9 * language.DICTIONARY_BYTES
    assert all(f" {chr(97 + part)}{chr(97 + n)}x ".encode() in learned["long"] for part in range(20) for n in range(5))
    assert learned["short"].count(b"same") == 1 and learned["short"].count(b"word") == 3


def test_numbers_are_no_letters():
    known = language.CompressionClassifier({"a": b"some words", "b": b"other text"})
    assert [known.identify(text)[0] for text in ("²", "½ Ⅷ 12", "", None)] == ["und"] * 4
    assert known.identify("² some words")[0] == "a"
