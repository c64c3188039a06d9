"""Mix sources to target weights by choosing whole documents that fill each source's budget.

The mix holds ``volume`` times the words of all documents. Sources in code point order
(a missing source last) weigh 3, 1, 2 and so on, and share the mix by weight; no source gives
more than ``MOST_COPIES`` times its own words, and what it cannot give goes to the others.

Within a source every document is taken as often as the target holds the whole source.
The rest of the budget is a subset sum over document lengths: documents are counted by
exact length, each length first gives its proportional number, and a bounded-knapsack
dynamic program picks the lengths that fill what then remains, as near as they can.
Which documents of a length are taken follows a seeded hash, so that reruns agree.

The histogram of a source has one row for each length, however many documents it has;
only that histogram meets in one task. Null and blank texts have no words and are never
taken. Rows that repeat an id or lack one are documents of their own, told apart by their
place in the table, which must therefore be a stored one. The columns ``size``, ``source_size``, ``target`` and ``copies`` replace
those of the same names.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from steerage.operators.ranking import with_global_rank
from steerage.session import checkpoint_root

WEIGHTS = (3, 1, 2)
VOLUME = 1.5
MOST_COPIES = 2
SEED = 20240
_WORD = r"[^\x20\x09-\x0D]+"
_CLASS = ["_source", "_size"]
#: A plan of at most this many rows is sent to all tasks, so that the documents stay where they are.
MOST_SENT = 100_000


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words that each source should give, from (source, source_size); one row per source.

    Every pass fixes the sources whose share exceeds their limit and shares the rest by
    weight anew, until no share is above its limit.
    """
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    ranked = with_global_rank(sizes, [F.col("source").asc_nulls_last()], "_rank")
    shares = ranked.select(
        "source",
        "source_size",
        F.get(weights, (F.col("_rank") % len(WEIGHTS)).cast("int")).alias("_weight"),
        (F.col("source_size") * F.lit(float(MOST_COPIES))).alias("_limit"),
    ).checkpoint()
    total = shares.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        full = F.col("_limit") <= F.col("_weight") * F.lit(level)
        limited, weight = shares.agg(
            F.coalesce(F.sum(F.when(full, F.col("_limit"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, F.col("_weight"))), F.lit(0.0)),
        ).first()
        raised = (VOLUME * total - limited) / weight if weight else level
        if raised <= level:
            break
        level = raised
    return shares.select(
        "source", "source_size", F.least("_limit", F.col("_weight") * F.lit(level)).alias("target")
    )


def fill_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come nearest to ``budget``.

    The lengths are distinct and positive. Every length first gives the whole part of its
    proportional number. The longest documents that fit then use up what remains, but for
    a last part of about two usual documents, which the dynamic program fills.
    """
    total = int((lengths * counts).sum())
    taken = (counts * min(1.0, budget / total)).astype(np.int64)
    rest = budget - int((taken * lengths).sum())
    last_part = 2 * int(np.median(lengths))
    for k in np.argsort(-lengths):
        more = min(int(counts[k] - taken[k]), max(0, rest - last_part) // int(lengths[k]))
        taken[k] += more
        rest -= more * int(lengths[k])
    return taken + nearest_sum(lengths, counts - taken, rest)


def nearest_sum(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Bounded knapsack: the count of each length whose sum is nearest to ``budget``.

    The available counts are split into parcels of 1, 2, 4 and so on documents. ``first``
    holds the parcel that first reached each sum, which leads back to the sum's parts.
    """
    span = 2 * budget + 1
    first = np.full(span, -1, np.int64)
    reached = np.zeros(span, bool)
    reached[0] = True
    parcels: list[tuple[int, int]] = []
    for k in np.argsort(lengths):
        left, parcel = min(int(counts[k]), span // int(lengths[k])), 1
        while left and not reached[budget]:
            parcel = min(parcel, left)
            words = parcel * int(lengths[k])
            if words < span:
                new = words + np.flatnonzero(reached[: span - words] & ~reached[words:])
                first[new] = len(parcels)
                reached[new] = True
                parcels.append((k, parcel))
            left -= parcel
            parcel *= 2
    sums = np.flatnonzero(reached)
    best = int(sums[np.argmin(np.abs(sums - budget))])
    chosen = np.zeros_like(counts)
    while best:
        k, parcel = parcels[first[best]]
        chosen[k] += parcel
        best -= parcel * int(lengths[k])
    return chosen


def _plan_source(histogram: pd.DataFrame) -> pd.DataFrame:
    histogram = histogram.sort_values("_size")
    lengths, counts = histogram["_size"].to_numpy(np.int64), histogram["_documents"].to_numpy(np.int64)
    copies, budget = divmod(round(histogram["target"].iloc[0]), int((lengths * counts).sum()))
    return histogram.assign(_copies=copies, _extra=fill_budget(lengths, counts, budget))


def _cutoffs(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """The plan with the seeded position up to which each length's documents are taken once more.

    The positions of a length's n documents are cut into about sqrt(n) ranges. Counting
    the ranges finds the one with the last document to take, and only that one is sorted.
    """
    ranges = F.ceil(F.sqrt("_documents"))
    share = F.col("_order") / F.lit(2.0**64) + F.lit(0.5)
    partial = plan.filter("_extra > 0").select(*[F.col(k).alias(f"{k}_p") for k in _CLASS], "_documents", "_extra")
    placed = (
        sized.join(partial, [sized[k].eqNullSafe(partial[f"{k}_p"]) for k in _CLASS])
        .select(*_CLASS, "_order", "_place", "_extra", F.floor(share * ranges).alias("_range"))
    )
    so_far = Window.partitionBy(*_CLASS).orderBy("_range")
    last = (
        placed.groupBy(*_CLASS, "_extra", "_range")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_before", F.sum("_n").over(so_far) - F.col("_n"))
        .filter("_before < _extra and _extra <= _before + _n")
        .select(*[F.col(k).alias(f"{k}_l") for k in _CLASS], F.col("_range").alias("_last"), "_before")
    )
    in_order = Window.partitionBy(*_CLASS).orderBy("_order", "_place")
    cut = (
        placed.join(last, [*[placed[k].eqNullSafe(last[f"{k}_l"]) for k in _CLASS], placed._range == last._last])
        .withColumn("_taken", F.row_number().over(in_order) + F.col("_before"))
        .filter("_taken = _extra")
        .select(*[F.col(k).alias(f"{k}_c") for k in _CLASS], F.struct("_order", "_place").alias("_cutoff"))
    )
    return plan.join(cut, [plan[k].eqNullSafe(cut[f"{k}_c"]) for k in _CLASS], "left").select(
        *[F.col(k).alias(f"{k}_m") for k in _CLASS], "source_size", "target", "_copies", "_cutoff"
    )


def with_size(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``size``, the number of words between ASCII white space."""
    return df.withColumn("size", F.coalesce(F.regexp_count(F.col(text), F.lit(_WORD)), F.lit(0)).cast("long"))


def mix_sources(df: DataFrame, id: str = "doc_id", source: str = "source", size: str = "size") -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, how often the mix takes each document."""
    checkpoint_root(df.sparkSession)
    # The documents' own columns travel as one, so that none can clash with those of the plan.
    kept = df.drop("source_size", "target", "copies")
    keyed = kept.select(
        F.struct("*").alias("_document"),
        F.col(source).alias("_source"),
        F.col(size).alias("_size"),
        F.xxhash64(F.col(id), F.lit(SEED)).alias("_order"),
        F.monotonically_increasing_id().alias("_place"),
    )
    sized = keyed.select(*_CLASS, "_order", "_place").checkpoint()
    histogram = sized.groupBy(*_CLASS).agg(F.count(F.lit(1)).alias("_documents")).checkpoint()
    targets = source_targets(
        histogram.groupBy(F.col("_source").alias("source")).agg(
            F.sum(F.col("_size") * F.col("_documents")).alias("source_size")
        )
    )
    planned = histogram.join(targets, histogram._source.eqNullSafe(targets.source)).drop("source")
    columns = ", ".join(f"{name} {kind}" for name, kind in planned.dtypes)
    plan = (
        planned.filter("_size > 0")
        .groupBy("_source")
        .applyInPandas(_plan_source, f"{columns}, _copies long, _extra long")
        .unionByName(planned.filter("_size = 0"), allowMissingColumns=True)
        .checkpoint()
    )
    cut = _cutoffs(sized, plan).checkpoint()
    if cut.count() <= MOST_SENT:
        cut = F.broadcast(cut)
    copies = F.coalesce("_copies", F.lit(0)) + F.when(F.struct("_order", "_place") <= F.col("_cutoff"), 1).otherwise(0)
    return keyed.join(cut, [F.col(k).eqNullSafe(F.col(f"{k}_m")) for k in _CLASS]).select(
        *[F.col("_document")[column].alias(column) for column in kept.columns], "source_size", "target", copies.alias("copies")
    )


def mixed_document_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a weighted mix of all sources takes from each document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    checkpoint_root(spark)
    sized = with_size(documents.select("doc_id", "source", "text")).drop("text").checkpoint()
    return mix_sources(sized).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source"
    )
