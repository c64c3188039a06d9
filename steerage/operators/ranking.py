"""Global ranking that stays distributed at any size.

``row_number() over (order by ...)`` without a partition moves every row into one
task. Here the rows are range-partitioned and sorted within partitions; each row's
position inside its partition plus the running total of the sizes of the earlier
partitions gives its global rank. Only the per-partition sizes (one row per partition)
are combined in one place, so the work stays distributed at any size. The numbered
rows are checkpointed to the shared checkpoint folder so that recomputation after a
lost executor cannot renumber them.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steerage.session import checkpoint_root

_POS_MASK = (1 << 33) - 1


def _partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def with_global_rank(df: DataFrame, order_by: list, name: str = "rank") -> DataFrame:
    """Add a 0-based rank ``name`` in the order of ``order_by`` (columns or names).

    Ties in ``order_by`` get distinct ranks in an arbitrary but materialized order.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    checkpoint_root(df.sparkSession)
    numbered = (
        df.repartitionByRange(_partitions(df), *order)
        .sortWithinPartitions(*order)
        .withColumn("_rk_part", F.spark_partition_id())
        .withColumn("_rk_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # The checkpoint now holds the rows; the cached input is no longer needed.
    df.unpersist()
    # One number per range partition: the count of rows in the partitions before it.
    sizes = dict(numbered.groupBy("_rk_part").count().collect())
    before = [0, *accumulate(sizes.get(part, 0) for part in range(max(sizes, default=0)))]
    local = F.col("_rk_pos").bitwiseAND(F.lit(_POS_MASK))
    rank = F.get(F.array(*map(F.lit, before)), F.col("_rk_part")).cast("long") + local
    return numbered.withColumn(name, rank).drop("_rk_part", "_rk_pos")


def with_group_rank(df: DataFrame, group_by: list, order_by: list, name: str = "rank") -> DataFrame:
    """0-based rank within each group of ``group_by``, in the order of ``order_by``.

    The global rank over (group, order) minus the smallest rank of the group. The
    per-group minimum is a grouped aggregate joined back on the group key.
    """
    ranked = with_global_rank(df, list(group_by) + list(order_by), "_g_rank")
    keys = [f"_g_key{i}" for i in range(len(group_by))]
    first = ranked.groupBy(*group_by).agg(F.min("_g_rank").alias("_g_first")).select(
        *[F.col(g).alias(k) for g, k in zip(group_by, keys)], "_g_first"
    )
    cond = [F.col(g).eqNullSafe(F.col(k)) for g, k in zip(group_by, keys)]
    return (
        ranked.join(first, cond)
        .withColumn(name, F.col("_g_rank") - F.col("_g_first"))
        .drop("_g_rank", "_g_first", *keys)
    )
