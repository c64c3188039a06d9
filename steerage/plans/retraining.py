"""Retrain the survival model whenever deliveries have changed the manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.models.logistic import fit_l1_logistic
from steerage.plans.delivery import ingest
from steerage.plans.model_features import with_class_means
from steerage.session import materialized, scratch_path
from steerage.sources.delivery import latest_per_passenger
from steerage.sources.manifest import MANIFEST_COLUMNS, load_stack, read_lines
from steerage.sources.sinks import write_and_verify

FEATURES = ["female", "Pclass", "Age", "Fare", "SibSp"]


def with_deliveries(stack: DataFrame, delivered: DataFrame) -> DataFrame:
    """The manifest in which a passenger's latest delivery replaces or adds the whole row."""
    latest = latest_per_passenger(delivered).select(*MANIFEST_COLUMNS)
    return stack.select(*MANIFEST_COLUMNS).join(latest, "PassengerId", "left_anti").unionByName(latest)


def delivery_retraining_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Survival probability of every unlabelled passenger, by a model refitted on all labelled ones.

    Below ``output_dir`` it writes the parsed and the quarantined lines (``deliveries``), the
    merged ``manifest``, the fitted ``weights``, and the PassengerId,Survived CSV
    (``predictions``). A class or number of siblings that a delivery leaves out counts as 0.
    """
    out = output_dir or scratch_path(spark, "delivery_retraining")
    delivered, _ = ingest(spark, read_lines(spark, data_dir), f"{out}/deliveries")
    with_deliveries(load_stack(spark, data_dir), delivered).write.parquet(f"{out}/manifest")
    filled = with_class_means(spark.read.parquet(f"{out}/manifest"), ["Age", "Fare"])
    rows = filled.withColumn("female", F.col("Sex") == "female").select(
        "PassengerId", "Survived", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES]
    )
    rule = fit_l1_logistic(rows.filter("Survived is not null"), FEATURES, "Survived")
    spark.createDataFrame(rule.as_rows(), "feature string, coefficient double").write.parquet(f"{out}/weights")
    scored = rows.filter("Survived is null").select("PassengerId", rule.probability().alias("probability"))
    predicted = materialized(scored.withColumn("Survived", (F.col("probability") > 0.5).cast("int")))
    write_and_verify(spark, predicted, f"{out}/predictions")
    return predicted
