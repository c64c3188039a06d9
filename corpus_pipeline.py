"""Turn raw documents into a training mix, one stage after another.

Each stage takes the documents that the one before it wrote and returns those that it
keeps, with the same columns, whatever further ones they have; the last stage returns the mix. Of near duplicates exactly
one row stays, also when rows share an id or lack one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.llm.credentials import redact_credentials
from steerage.llm.decontamination import remove_test_passages
from steerage.llm.mixing import mix_sources, with_size
from steerage.llm.quality import ACCEPTED_FROM, fit_quality, score_quality
from steerage.llm.simhash import near_duplicate_components
from steerage.llm.text import unused_name
from steerage.session import materialized, scratch_path


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on ``labels``, rejects."""
    machine = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = unused_name(docs, "score")
    return score_quality(docs, machine, into=score).filter(F.col(score) >= ACCEPTED_FROM).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate component: one with the smallest id, if any row has an id."""
    # The row numbers must be the same in both uses, so they are stored with the rows.
    row = unused_name(docs, "row")
    numbered = materialized(docs.withColumn(row, F.monotonically_increasing_id()))
    key = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", F.col(row).alias("row"))
    components = near_duplicate_components(numbered.select(key.alias("_key"), "text"), id="_key")
    kept = components.filter(F.col("_key") == F.col("component_id")).select(F.col("_key.row").alias(row))
    return numbered.join(kept, row, "left_semi").select(docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of ``benchmark`` out of the texts."""
    return _with_length(remove_test_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def hide_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by their kind."""
    return _with_length(redact_credentials(docs))


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source gives its share; ``copy`` numbers the repeats.

    ``size``, ``source_size``, ``target`` and ``copy`` are added unless the documents have such columns.
    """
    whole = with_size(docs.select(F.struct("*").alias("document"), "doc_id", "source", "text")).drop("text")
    mixed = mix_sources(whole).filter("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    added = [name for name in ("size", "source_size", "target", "copy") if unused_name(docs, name) == name]
    return mixed.select("document.*", *added)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", cut_benchmark_passages),
    ("secret scans", hide_credentials),
    ("mixing sources to target weights", mix_by_weight),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each one's result written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
