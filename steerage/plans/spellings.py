"""How much variant spellings of tickets and surnames split groups that belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.functions.names import surname_key
from steerage.functions.spelling import composed, trimmed
from steerage.functions.ticket import ticket_prefix
from steerage.sources.manifest import load_labelled_distinct, load_stack


def ticket_prefix_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival per stored ticket prefix, beside that of all its spellings together."""
    counts = (
        load_labelled_distinct(spark, data_dir)
        .groupBy(ticket_prefix(F.col("Ticket")).alias("ticket_prefix"))
        .agg(F.count(F.lit(1)).alias("passengers"), F.count_if(F.col("Survived") == 1).alias("survivors"))
    )
    bare = F.upper(F.regexp_replace("ticket_prefix", r"[^\p{L}\p{Nd}]", ""))
    named = counts.withColumn("normalized_prefix", F.when(bare.rlike(r"^\p{Nd}+$"), "U0").otherwise(bare))
    groups = named.groupBy("normalized_prefix").agg(
        F.sum("passengers").alias("group_passengers"), F.sum("survivors").alias("group_survivors")
    )
    return named.join(groups, "normalized_prefix").select(
        "normalized_prefix",
        "ticket_prefix",
        "passengers",
        "survivors",
        (F.col("survivors") / F.col("passengers")).alias("survival_rate"),
        "group_passengers",
        "group_survivors",
        (F.col("group_survivors") / F.col("group_passengers")).alias("group_survival_rate"),
    )


def surname_normalized_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members, spellings and parties of each surname, and the parties that spellings split."""
    counts = (
        load_stack(spark, data_dir)
        .groupBy(surname_key(F.col("Name")).alias("_spelling"), "Ticket")
        .agg(F.count(F.lit(1)).alias("_members"))
    )
    names = counts.select("_spelling").distinct().withColumn("surname", trimmed(composed("_spelling")))
    parties = (
        counts.join(names, "_spelling")
        .groupBy("surname", "Ticket")
        .agg(F.sum("_members").alias("_members"), F.count(F.lit(1)).alias("_spellings"))
        .groupBy("surname")
        .agg(
            F.sum("_members").alias("members"),
            F.count(F.lit(1)).alias("parties"),
            F.count_if(F.col("_spellings") > 1).alias("split_parties"),
        )
    )
    spellings = names.groupBy("surname").agg(F.count(F.lit(1)).alias("spellings"))
    return parties.join(spellings, "surname").select("surname", "members", "spellings", "parties", "split_parties")
