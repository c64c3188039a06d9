"""Family size, its category and the right-closed group-size bins."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sorted label codes of the family categories.
FAMILY_CODES = {"Large_Family": 0, "Single": 1, "Small_Family": 2}


def family_size(sibsp: Column, parch: Column) -> Column:
    return (sibsp + parch + F.lit(1)).cast("int")


def family_category(size: Column) -> Column:
    """'Single' up to 1, 'Small_Family' up to 4, 'Large_Family' above."""
    return (
        F.when(size <= 1, F.lit("Single"))
        .when(size <= 4, F.lit("Small_Family"))
        .when(size.isNotNull(), F.lit("Large_Family"))
    )


def family_code(category: Column) -> Column:
    return (
        F.when(category == "Large_Family", F.lit(0))
        .when(category == "Single", F.lit(1))
        .when(category == "Small_Family", F.lit(2))
    )


def size_bin(size: Column, edges=(0, 1, 4, 20)) -> Column:
    """Right-closed bins (0,1] -> 0, (1,4] -> 1, (4,20] -> 2; outside the edges is NULL."""
    expr = None
    for i in range(len(edges) - 1):
        cond = (size > edges[i]) & (size <= edges[i + 1])
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr
