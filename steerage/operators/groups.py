"""Ticket and surname group features.

A group table has one row per key with the member count, its size bin, two outcome
flags and a collapsed id. It is built with one grouped aggregation (partial
aggregation before the shuffle, so a key held by a large share of the rows is cheap)
and joined back to the rows as a many-to-one lookup. The group tables grow with the
data, so they are never collected; AQE chooses broadcast or sort-merge from their
measured size and splits a skewed key on the row side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steerage.functions.family import size_bin
from steerage.operators.ranking import with_global_rank
from steerage.session import stored

MEMBER_BIN_EDGES = (0, 1, 4, 20)
#: How many of the largest groups have their sizes broadcast.
LARGEST_GROUPS = 1_000


def _has_relatives():
    return (F.col("SibSp") > 0) | (F.col("Parch") > 0)


def perishing_woman():
    """An adult woman with relatives aboard who died. A NULL label never qualifies."""
    return F.coalesce((F.col("person") == "female_adult") & (F.col("Survived") == 0) & _has_relatives(), F.lit(False))


def surviving_man():
    """An adult man with relatives aboard who survived. A NULL label never qualifies."""
    return F.coalesce((F.col("person") == "male_adult") & (F.col("Survived") == 1) & _has_relatives(), F.lit(False))


def with_group_size(df: DataFrame, key: str, name: str, row_key: str = "PassengerId") -> DataFrame:
    """Add ``name``: how many rows share the row's ``key``; null for a null key.

    The sizes of the largest groups are broadcast, and the rows of these groups are dealt by
    ``row_key`` in the join with the other sizes. So no task reads much more than its share of
    the rows, however many of them one group holds.
    """
    # Storing the constant, too, keeps Spark from turning this half of the join key into a filter.
    sizes = stored(df.groupBy(key).agg(F.count(F.lit(1)).alias(name)).withColumn("_deal", F.lit(0)))
    largest = sizes.orderBy(F.desc(name), key).limit(LARGEST_GROUPS).select(key, F.col(name).alias("_largest"))
    deal = F.when(F.col("_largest").isNull(), 0).otherwise(1 + F.pmod(F.hash(row_key), F.lit(1_000_000)))
    out = df.join(F.broadcast(largest), key, "left").withColumn("_deal", deal).join(sizes, [key, "_deal"], "left")
    return out.withColumn(name, F.coalesce("_largest", name)).drop("_largest", "_deal")


def group_table(df: DataFrame, key: str, id_name: str, min_members: int = 3) -> DataFrame:
    """One row per ``key``: members, members_bin, perishing_women, surviving_men, ``id_name``.

    ``df`` needs the key, person, Survived, SibSp and Parch. The id is the key's 0-based
    rank among all distinct keys in code-point order, or -1 when the group has fewer than
    ``min_members`` members.
    """
    groups = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("members"),
        F.max(perishing_woman().cast("int")).alias("perishing_women"),
        F.max(surviving_man().cast("int")).alias("surviving_men"),
    )
    ranked = with_global_rank(groups, [key], "_key_rank")
    return ranked.select(
        key,
        "members",
        size_bin(F.col("members"), MEMBER_BIN_EDGES).alias("members_bin"),
        F.col("perishing_women").cast("int").alias("perishing_women"),
        F.col("surviving_men").cast("int").alias("surviving_men"),
        F.when(F.col("members") < min_members, F.lit(-1)).otherwise(F.col("_key_rank")).cast("long").alias(id_name),
    )


def leave_one_out_flags(df: DataFrame, key: str, prefix: str) -> DataFrame:
    """Per row: the group's outcome flags computed over the other members only.

    The group keeps counts of qualifying members; a row subtracts its own contribution,
    so a flag never depends on the row's own label.
    """
    counts = df.groupBy(key).agg(
        F.sum(perishing_woman().cast("int")).alias("_pw"),
        F.sum(surviving_man().cast("int")).alias("_sm"),
    )
    joined = df.join(counts, key, "left")
    return joined.select(
        "PassengerId",
        ((F.col("_pw") - perishing_woman().cast("int")) > 0).cast("int").alias(f"{prefix}_perishing_women"),
        ((F.col("_sm") - surviving_man().cast("int")) > 0).cast("int").alias(f"{prefix}_surviving_men"),
    )


def fold_outcomes(df: DataFrame, key: str, k: int) -> DataFrame:
    """One row per ``key``: how many members of each of ``k`` folds qualify for each outcome flag, and of all.

    One aggregation serves every way to leave folds out. ``df`` needs a ``fold``, null for
    rows outside all folds.
    """
    counts = []
    for name, test in (("_pw", perishing_woman()), ("_sm", surviving_man())):
        by_fold = [F.count_if(test & (F.col("fold") == f)) for f in range(k)]
        counts += [F.count_if(test).alias(f"{name}_all"), F.array(*by_fold).alias(name)]
    return df.groupBy(key).agg(*counts)


def with_fold_outcomes(df: DataFrame, key: str, prefix: str, k: int) -> DataFrame:
    """Add the group's counts of ``fold_outcomes``, from which ``fold_flags`` makes flags.

    The counts are stored first. Only then can Spark split the rows of a large group over
    several tasks of the join.
    """
    outcomes = fold_outcomes(df, key, k)
    renamed = outcomes.select(key, *[F.col(c).alias(prefix + c) for c in outcomes.columns if c != key])
    return df.join(stored(renamed), key, "left")


def fold_flags(prefix: str, hidden: int | None = None) -> dict[str, Column]:
    """The group's outcome flags over its members in other folds than the row's own.

    With ``hidden``, the labels of that fold count for no one, as if it was not labelled yet.
    """
    def known(name: str) -> Column:
        name = prefix + name
        left = F.col(f"{name}_all") - F.coalesce(F.get(F.col(name), F.col("fold")), F.lit(0))
        if hidden is not None:
            left -= F.when(F.col("fold").eqNullSafe(F.lit(hidden)), 0).otherwise(F.col(name)[hidden])
        return (left > 0).cast("int")

    return {f"{prefix}_perishing_women": known("_pw"), f"{prefix}_surviving_men": known("_sm")}


def out_of_fold_flags(df: DataFrame, key: str, prefix: str, k: int, hidden: int | None = None) -> DataFrame:
    """Add the flags of ``fold_flags`` for the groups of ``key``."""
    counts = [prefix + c for c in ("_pw_all", "_pw", "_sm_all", "_sm")]
    return with_fold_outcomes(df, key, prefix, k).withColumns(fold_flags(prefix, hidden)).drop(*counts)
