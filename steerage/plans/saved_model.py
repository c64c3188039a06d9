"""A survival model that is fitted once, saved, and used by later jobs from the saved state alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.models.logistic import LinearRule, fit_l1_logistic, fit_l1_logistic_many
from steerage.operators.folds import stratified_kfold_assign
from steerage.operators.quantiles import running_counts
from steerage.plans.delivery import delivery_upsert_merge
from steerage.plans.model_features import Encoding, encode_passengers, fit_encoding
from steerage.session import materialized, scratch_path
from steerage.sources.manifest import load_labelled_distinct

FEATURES = [
    "SibSp", "Parch", "Cabin_Yes", "Embarked_C", "Embarked_Q", "Pclass_1", "Pclass_2", "Sex_female", "Age_scaled", "Fare_scaled",
]
EVALUATION_FOLDS = 5
GROUPED_BY = ("Sex", "Pclass", "Embarked")


def save_model(spark: SparkSession, encoding: Encoding, rule: LinearRule, path: str) -> None:
    """Write all fitted numbers as one small table of (part, name, value)."""
    rows = [("class age", str(key), value) for key, value in encoding.class_ages.items()] + [("age", "", encoding.age)]
    for name, (mean, deviation) in encoding.scales.items():
        rows += [("mean", name, mean), ("deviation", name, deviation)]
    rows += [("weight", name, value) for name, value in rule.as_rows()]
    spark.createDataFrame(rows, "part string, name string, value double").coalesce(1).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> tuple[Encoding, LinearRule]:
    """The encoding and the linear rule saved at ``path``."""
    parts: dict[str, dict[str, float]] = {}
    for part, name, value in spark.read.parquet(path).collect():
        parts.setdefault(part, {})[name] = value
    scales = {name: (mean, parts["deviation"][name]) for name, mean in parts["mean"].items()}
    encoding = Encoding({int(key): value for key, value in parts.get("class age", {}).items()}, parts["age"][""], scales)
    weights = parts["weight"]
    names = [name for name in weights if name != "intercept"]
    return encoding, LinearRule(names, [weights[name] for name in names], weights["intercept"])


def fit_saved_model(spark: SparkSession, data_dir: str, path: str) -> None:
    """Fit the model on the labelled manifest and save it at ``path``."""
    labelled = materialized(load_labelled_distinct(spark, data_dir))
    encoding = fit_encoding(labelled)
    save_model(spark, encoding, fit_l1_logistic(encode_passengers(labelled, encoding), FEATURES, "Survived"), path)


def saved_model_scores(spark: SparkSession, passengers: DataFrame, path: str) -> DataFrame:
    """Score passengers by the model at ``path``; a score depends on the passenger and the saved numbers only."""
    encoding, rule = load_model(spark, path)
    # Summed in a fixed order, so that a reloaded model gives the same digits.
    rule = LinearRule(FEATURES, [dict(zip(rule.names, rule.coefficients))[name] for name in FEATURES], rule.intercept)
    scored = encode_passengers(passengers, encoding).select("PassengerId", rule.probability().alias("probability"))
    return scored.withColumn("Survived", (F.col("probability") > 0.5).cast("int"))


def saved_model_scoring_job(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score the delivered unlabelled passengers by a saved model; without ``model_path`` one is fitted and saved first."""
    path = model_path or scratch_path(spark, "survival_model")
    if model_path is None:
        fit_saved_model(spark, data_dir, path)
    return saved_model_scores(spark, delivery_upsert_merge(spark, data_dir).filter("Survived is null"), path)


def _ranking(judged: DataFrame) -> DataFrame:
    """(group, auc): how often a survivor of the group has a higher probability than a non-survivor."""
    died = F.col("Survived") == 0
    values = judged.groupBy("group", "probability").agg(F.count_if(died).alias("_n"), F.count_if(~died).alias("_ones"))
    ranked = running_counts(values, "group", "probability")
    pairs = F.sum("_n") * F.sum("_ones")
    won = F.sum(F.col("_ones") * (F.col("_before") + F.col("_n") / 2))
    return ranked.groupBy("group").agg(F.when(pairs > 0, won / pairs).alias("auc"))


def group_report(scored: DataFrame) -> DataFrame:
    """Size, rates, log loss and ranking quality of (Survived, probability), for all rows and by each grouping column."""

    def group(name: str, value: Column) -> Column:
        return F.struct(F.lit(name).alias("group_name"), value.cast("string").alias("group_value"))

    groups = F.array(group("all", F.lit("all")), *[group(name, F.col(name)) for name in GROUPED_BY])
    judged = materialized(scored.select("Survived", "probability", F.explode(groups).alias("group")))
    given = F.when(F.col("Survived") == 1, F.col("probability")).otherwise(1 - F.col("probability"))
    figures = judged.groupBy("group").agg(
        F.count(F.lit(1)).alias("passengers"),
        F.avg("Survived").alias("survival_rate"),
        F.avg("probability").alias("mean_probability"),
        F.avg(-F.ln(given)).alias("log_loss"),
    )
    ranking = _ranking(judged).withColumnRenamed("group", "_group")
    joined = figures.join(ranking, figures.group.eqNullSafe(ranking._group))
    return joined.select("group.*", "passengers", "survival_rate", "mean_probability", "log_loss", "auc")


def survival_model_evaluation(spark: SparkSession, data_dir: str, k: int = EVALUATION_FOLDS) -> DataFrame:
    """How well the saved model's features predict passengers that were not fitted, overall and by group."""
    labelled = materialized(load_labelled_distinct(spark, data_dir))
    encoded = encode_passengers(labelled, keep=GROUPED_BY).select("PassengerId", "Survived", *FEATURES, *GROUPED_BY)
    rows = materialized(encoded.join(stratified_kfold_assign(labelled, "PassengerId", "Survived", k), "PassengerId"))
    weighted = rows.withColumns({f"_not{f}": (F.col("fold") != f).cast("double") for f in range(k)})
    rules = fit_l1_logistic_many(weighted, FEATURES, "Survived", [f"_not{f}" for f in range(k)])
    probability = F.coalesce(*[F.when(F.col("fold") == f, rule.probability()) for f, rule in enumerate(rules)])
    return group_report(rows.select("Survived", *GROUPED_BY, probability.alias("probability")))
