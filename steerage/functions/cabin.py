"""Cabin features: deck letter, parity of the cabin number, presence flag."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def cabin_deck(cabin: Column, missing: str = "0") -> Column:
    """First character with case kept, or ``missing`` when there is no cabin."""
    return F.substring(F.coalesce(cabin, F.lit(missing)), 1, 1)


def cabin_parity(cabin: Column) -> Column:
    """First run of decimal digits: 2 when even, 1 when odd, 0 when absent."""
    digits = F.regexp_extract(cabin, r"([0-9]+)", 1)
    last = F.substring(digits, -1, 1).cast("int")
    return (
        F.when(cabin.isNull() | (digits == ""), F.lit(0))
        .when(last % 2 == 0, F.lit(2))
        .otherwise(F.lit(1))
    )


def has_cabin(cabin: Column) -> Column:
    """0 when Cabin is NULL, 1 otherwise."""
    return F.when(cabin.isNull(), F.lit(0)).otherwise(F.lit(1))
