"""A caller's own Python function over a column or over whole rows.

The function runs in the tasks on Arrow batches and gets plain Python values, a missing one as
``None`` and NaN as NaN. What it returns must fit the declared type or be ``None``; anything
else fails the job instead of turning into a null. Built-in column functions are faster, so
this is for rules that they cannot express.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def _applied(values: Column, function: Callable, returns: DataType, given: tuple, named: dict) -> Column:
    kind = to_arrow_type(returns)

    @F.arrow_udf(returns)
    def apply(batch: pa.Array) -> pa.Array:
        return pa.array([function(value, *given, **named) for value in batch.to_pylist()], kind)

    return apply(values)


def map_column(df: DataFrame, column: str, function: Callable, returns: DataType, into: str, *given, **named) -> DataFrame:
    """Add ``into``: ``function`` of each value of ``column`` and the further arguments."""
    return df.withColumn(into, _applied(F.col(column), function, returns, given, named))


def map_rows(
    df: DataFrame, function: Callable, returns: DataType, into: str, *given, columns: Iterable[str] | None = None, **named
) -> DataFrame:
    """Add ``into``: ``function`` of each row, a dictionary of ``columns`` (all by default), and the further arguments."""
    return df.withColumn(into, _applied(F.struct(*(columns or df.columns)), function, returns, given, named))
