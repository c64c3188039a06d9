"""Correlations of all pairs of columns in two passes over the rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def correlations(df: DataFrame, names: list[str]) -> np.ndarray:
    """The matrix of Pearson correlations, each over the rows that have both values; NaN if one is constant.

    The first pass finds the means. In the second, each task sums the products of the deviations
    from them for all pairs at once, as a few matrix products; Spark adds up the tasks' sums.
    """
    rows = df.select(*[F.col(name).cast("double").alias(name) for name in names])
    ends = rows.agg(*[F.struct(F.avg(name), F.min(name), F.max(name)).alias(name) for name in names]).first()
    center = np.array([cell[0] or 0.0 for cell in ends])
    varying = np.array([cell[1] != cell[2] for cell in ends])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((4, len(names), len(names)))
        for batch in batches:
            apart = np.column_stack([column.to_numpy(zero_copy_only=False) for column in batch.columns]) - center
            known = ~np.isnan(apart)
            apart, known = np.where(known, apart, 0.0), known.astype(float)
            total += [known.T @ known, apart.T @ known, (apart**2).T @ known, apart.T @ apart]
        yield pa.RecordBatch.from_pydict({"at": np.arange(total.size), "value": total.ravel()})

    total = np.zeros(4 * len(names) ** 2)
    for row in rows.mapInArrow(sums, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).collect():
        total[row["at"]] = row["value"]
    n, first, squares, products = total.reshape(4, len(names), len(names))
    n = np.maximum(n, 1)
    spread = squares - first**2 / n
    # Rounding may leave a tiny spread where the rows that have both values share one of them.
    spread[(spread <= 1e-12 * squares) | ~varying[:, None]] = np.nan
    return ((products - first * first.T / n) / np.sqrt(spread * spread.T)).clip(-1, 1)
