"""Category codes and indicators.

* first-appearance codes (``factorize``): values numbered from 0 in the order in which
  they first appear along an ordering key; NULL is -1.
* sorted codes: values numbered from 0 in ascending order; NULL is -1.
* one-hot indicators in long form, one row per (key, indicator).

Vocabularies are computed for many columns at once: the columns are unpivoted into
(column, value) pairs and aggregated in one shuffle with partial aggregation, so a
value held by a third of all rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steerage.operators.ranking import with_group_rank
from steerage.session import stored


def _long_values(df: DataFrame, columns: list, order_col: str) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    long = df.select(F.col(order_col).alias("_order"), F.explode(cells).alias("_cell"))
    return long.select("_cell.*", "_order").filter(F.col("value").isNotNull())


def first_appearance_vocabulary(df: DataFrame, columns: list, order_col: str) -> DataFrame:
    """(column_name, value, code): codes by first appearance along ``order_col``."""
    firsts = _long_values(df, columns, order_col).groupBy("column_name", "value").agg(
        F.min("_order").alias("_first")
    )
    ranked = with_group_rank(firsts, ["column_name"], ["_first"], "code")
    return stored(ranked.select("column_name", "value", F.col("code").cast("int").alias("code")))


def sorted_vocabulary(df: DataFrame, columns: list, order_col: str) -> DataFrame:
    """(column_name, value, code): codes in ascending code-point order of the text value."""
    values = _long_values(df, columns, order_col).select("column_name", "value").distinct()
    ranked = with_group_rank(values, ["column_name"], ["value"], "code")
    return stored(ranked.select("column_name", "value", F.col("code").cast("int").alias("code")))


def apply_codes(df: DataFrame, vocabulary: DataFrame, columns: dict, missing: int = -1) -> DataFrame:
    """Join codes back: ``columns`` maps a source column to the name of its code column.

    Each join is a many-to-one lookup on (value). A stored vocabulary has a known size, so Spark
    broadcasts a small one without moving the rows, and merges a large one.
    """
    out = df
    for source, target in columns.items():
        vocab = vocabulary.filter(F.col("column_name") == source).select(
            F.col("value").alias("_v"), F.col("code").alias(target)
        )
        out = out.join(vocab, out[source].cast("string") == vocab["_v"], "left").drop("_v")
        out = out.withColumn(target, F.coalesce(F.col(target), F.lit(missing)).cast("int"))
    return out


def factorize(df: DataFrame, columns: dict, order_col: str) -> DataFrame:
    """First-appearance codes for each source column in ``columns`` (source -> target)."""
    vocab = first_appearance_vocabulary(df, list(columns), order_col)
    return apply_codes(df, vocab, columns)


def sorted_codes(df: DataFrame, columns: dict, order_col: str) -> DataFrame:
    """Sorted codes for each source column in ``columns`` (source -> target)."""
    vocab = sorted_vocabulary(df, list(columns), order_col)
    return apply_codes(df, vocab, columns)


def label_codes(c: Column, labels: list) -> Column:
    """Codes from a declared vocabulary in sorted order; an unseen non-NULL value fails the job."""
    expr = None
    for i, label in enumerate(sorted(labels)):
        expr = F.when(c == label, F.lit(i)) if expr is None else expr.when(c == label, F.lit(i))
    unseen = F.raise_error(F.concat(F.lit("unseen label: "), c.cast("string")))
    return F.when(c.isNull(), F.lit(None)).otherwise(expr.otherwise(unseen)).cast("int")


def observed_values(df: DataFrame, column: str, max_values: int = 10_000) -> list:
    """Sorted distinct non-NULL text values of a categorical column.

    The list becomes part of the query plan, so its size is checked: a column with more
    than ``max_values`` distinct values is not categorical and is rejected.
    """
    rows = (
        df.select(F.col(column).cast("string").alias("v"))
        .filter(F.col("v").isNotNull())
        .distinct()
        .limit(max_values + 1)
        .collect()
    )
    if len(rows) > max_values:
        raise ValueError(f"{column} has more than {max_values} distinct values")
    return sorted(r["v"] for r in rows)


def one_hot_long(df: DataFrame, key: str, columns: dict) -> DataFrame:
    """Long-form indicators: one row per (key, prefix_value) for every observed value.

    ``columns`` maps a source column to its prefix. A NULL source value gives 0 for all
    indicators of that column. The observed values are a table of their own, joined on the
    prefix; AQE broadcasts it by its measured size, and else splits the rows of a prefix.
    """
    cells = [F.struct(F.lit(p).alias("_prefix"), F.col(c).cast("string").alias("_own")) for c, p in columns.items()]
    own = df.select(key, F.explode(F.array(*cells)).alias("_cell")).select(key, "_cell.*")
    observed = own.filter("_own is not null").select(F.col("_prefix").alias("_of"), F.col("_own").alias("_value")).distinct()
    return own.join(observed, F.col("_prefix") == F.col("_of")).select(
        key,
        F.concat("_prefix", F.lit("_"), "_value").alias("feature"),
        F.coalesce((F.col("_own") == F.col("_value")).cast("int"), F.lit(0)).alias("value"),
    )
