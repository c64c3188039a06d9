"""Survival with an effect of its own for every ticket, as travel parties share a fate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.models.group_effects import fit_group_effects
from steerage.plans.features import stacked_rows
from steerage.session import materialized

FEATURES = ["constant", "female", "child", "Pclass"]


def ticket_effect_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival probability of every unlabelled passenger by sex, childhood, class and ticket.

    A ticket that no labelled passenger has gets the effect 0.
    """
    rows = stacked_rows(spark, data_dir).withColumn("constant", F.lit(1))
    rows = materialized(rows.select("PassengerId", "is_train", "Survived", "Ticket", *FEATURES))
    model = fit_group_effects(rows.filter("is_train"), FEATURES, "Survived", "Ticket")
    fixed = sum((F.col(name) * float(b) for name, b in zip(FEATURES, model.coefficients)), F.lit(0.0))
    effect = F.coalesce("effect", F.lit(0.0))
    probability = 1 / (1 + F.exp(-(fixed + effect)))
    return rows.filter("not is_train").join(model.effects, "Ticket", "left").select(
        "PassengerId", effect.alias("ticket_effect"), probability.alias("probability"), (probability > 0.5).cast("int").alias("Survived")
    )
