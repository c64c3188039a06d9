"""Missing values: in the manifests a double is missing when it is NULL or NaN."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_missing(c: Column) -> Column:
    """True when a double value is NULL or NaN."""
    return c.isNull() | F.isnan(c)


def present(c: Column) -> Column:
    """True when a double value is neither NULL nor NaN."""
    return c.isNotNull() & ~F.isnan(c)


def clean_double(c: Column) -> Column:
    """The value, with NaN turned into NULL so that aggregates skip it."""
    return F.when(~F.isnan(c), c)
