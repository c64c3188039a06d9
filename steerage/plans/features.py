"""Passenger feature construction shared by the feature queries and the training jobs.

Statistics that the features need (class means, ticket sizes, fare edges, the port
mode, category vocabularies) are fitted on both manifests stacked, with one row per
distinct passenger, and applied to every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage import functions as fx
from steerage.functions.missing import clean_double
from steerage.operators.encode import apply_codes, first_appearance_vocabulary, label_codes, sorted_vocabulary
from steerage.operators.groups import group_table, with_group_size
from steerage.operators.quantiles import approx_quantiles, bin_by_edges, check_distinct_edges, exact_quantiles
from steerage.sources.manifest import load_stack

FARE_BAND_LABELS = [f"Pclass{k}_{side}" for k in (1, 2, 3) for side in ("High", "Low")]
FARE_BIN_PROBS = [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]
GROUP_FARE_FILL = 8.05


def row_features(df: DataFrame) -> DataFrame:
    """Features computed from each row alone: names, titles, cabin, ticket, family, person."""
    name, cabin, ticket = F.col("Name"), F.col("Cabin"), F.col("Ticket")
    out = df.withColumns(
        {
            "title_after_comma": fx.title_after_comma(name),
            "title_word": fx.title_word(name),
            "name_length": fx.name_length(name),
            "surname_key": fx.surname_key(name),
            "deck": fx.cabin_deck(cabin),
            "cabin_parity": fx.cabin_parity(cabin),
            "has_cabin": fx.has_cabin(cabin),
            "ticket_prefix": fx.ticket_prefix(ticket),
            "ticket_number": fx.ticket_number(ticket),
            "family_size": fx.family_size(F.col("SibSp"), F.col("Parch")),
            "person": fx.person_type(F.col("Age"), F.col("Sex")),
            "female": (F.coalesce(F.col("Sex") == "female", F.lit(False))).cast("int"),
            "male": (F.coalesce(F.col("Sex") == "male", F.lit(False))).cast("int"),
        }
    )
    out = out.withColumns(
        {
            "title_group": fx.title_group(F.col("title_after_comma")),
            "title_code": fx.title_code(F.col("title_word")),
            "family_category": fx.family_category(F.col("family_size")),
            "family_size_bin": fx.size_bin(F.col("family_size")),
            "child": (F.col("person") == "child").cast("int"),
            "female_adult": (F.col("person") == "female_adult").cast("int"),
            "male_adult": (F.col("person") == "male_adult").cast("int"),
        }
    )
    return out.withColumn("family_code", fx.family_code(F.col("family_category")))


def with_fare_per_head(df: DataFrame) -> DataFrame:
    """fare_filled (class mean for a missing fare), ticket_members and fare_per_head."""
    fare = clean_double(F.col("Fare"))
    class_fare = df.groupBy("Pclass").agg(F.avg(fare).alias("_class_fare"))
    out = with_group_size(df, "Ticket", "ticket_members").join(F.broadcast(class_fare), "Pclass", "left")
    return out.withColumn("fare_filled", F.coalesce(clean_double(F.col("Fare")), F.col("_class_fare"))).withColumn(
        "fare_per_head", F.col("fare_filled") / F.col("ticket_members")
    ).drop("_class_fare")


def with_fare_band(df: DataFrame) -> DataFrame:
    """class_mean of fare_per_head per Pclass, the Low/High band and its sorted code."""
    means = df.groupBy("Pclass").agg(F.avg("fare_per_head").alias("class_mean"))
    out = df.join(F.broadcast(means), "Pclass", "left")
    band = F.when(F.col("fare_per_head").isNull(), F.lit(None)).otherwise(
        F.concat(
            F.lit("Pclass"),
            F.col("Pclass").cast("string"),
            F.when(F.col("fare_per_head") <= F.col("class_mean"), F.lit("_Low")).otherwise(F.lit("_High")),
        )
    )
    out = out.withColumn("fare_band", band)
    return out.withColumn("fare_band_code", label_codes(F.col("fare_band"), FARE_BAND_LABELS))


def fare_bin_edges(df: DataFrame, approx: bool = False, accuracy: int = 100_000) -> list:
    """The six equal-frequency edges of fare_per_head; equal edges fail the job."""
    values = df.select(F.col("fare_per_head").alias("v")).filter(F.col("v").isNotNull())
    if approx:
        bounds = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
        inner = approx_quantiles(values, "v", FARE_BIN_PROBS[1:-1], accuracy)
        edges = [float(bounds["lo"])] + inner + [float(bounds["hi"])]
    else:
        edges = exact_quantiles(values.withColumn("g", F.lit(0)), "g", "v", FARE_BIN_PROBS).get(0, [])
    check_distinct_edges(edges)
    return edges


def with_fare_bins(df: DataFrame, edges: list) -> DataFrame:
    return df.withColumn("fare_bin", bin_by_edges(F.col("fare_per_head"), edges)).withColumn(
        "edges", F.array(*[F.lit(float(e)) for e in edges])
    )


def embarked_mode(df: DataFrame) -> DataFrame:
    """One row: the most frequent non-NULL Embarked value and its count; ties go to the smallest."""
    return (
        df.filter(F.col("Embarked").isNotNull())
        .groupBy("Embarked")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("Embarked").asc())
        .limit(1)
    )


def embarked_fill_value(df: DataFrame):
    """The port used to fill a missing Embarked: the mode, as a single value (or None)."""
    row = embarked_mode(df).first()
    return None if row is None else row["Embarked"]


def with_embarked_filled(df: DataFrame, fill_value=None) -> DataFrame:
    value = embarked_fill_value(df) if fill_value is None else fill_value
    return df.withColumn("embarked_filled", F.coalesce(F.col("Embarked"), F.lit(value).cast("string")))


def with_codes(df: DataFrame, first: dict | None = None, sorted_: dict | None = None, order_col: str = "PassengerId") -> DataFrame:
    """Add first-appearance codes (``first``: source -> target) and sorted codes (``sorted_``)."""
    out = df
    if first:
        out = apply_codes(out, first_appearance_vocabulary(out, list(first), order_col), first)
    if sorted_:
        out = apply_codes(out, sorted_vocabulary(out, list(sorted_), order_col), sorted_)
    return out


def ticket_group_table(df: DataFrame) -> DataFrame:
    return group_table(df, "Ticket", "ticket_id")


def surname_group_table(df: DataFrame) -> DataFrame:
    return group_table(df, "surname_key", "surname_id")


def with_group_features(df: DataFrame) -> DataFrame:
    """Join the ticket and surname group tables to each row."""
    tickets = ticket_group_table(df).select(
        "Ticket",
        F.col("members_bin").alias("ticket_members_bin"),
        F.col("perishing_women").alias("ticket_perishing_women"),
        F.col("surviving_men").alias("ticket_surviving_men"),
        "ticket_id",
    )
    surnames = surname_group_table(df).select(
        "surname_key",
        F.col("members_bin").alias("surname_members_bin"),
        F.col("perishing_women").alias("surname_perishing_women"),
        F.col("surviving_men").alias("surname_surviving_men"),
        "surname_id",
    )
    return df.join(tickets, "Ticket", "left").join(surnames, "surname_key", "left")


def stacked_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both manifests stacked, one row per passenger, with the row-level features."""
    return row_features(load_stack(spark, data_dir))
