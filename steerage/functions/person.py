"""Person type: child, adult woman or adult man."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def person_type(age: Column, sex: Column, adult_age: float = 18) -> Column:
    """'child' below ``adult_age``; else 'female_adult' for Sex 'female' exactly; else 'male_adult'.

    A NULL or NaN age is not below the limit, so it counts as an adult.
    """
    return (
        F.when(age < adult_age, F.lit("child"))
        .when(sex == "female", F.lit("female_adult"))
        .otherwise(F.lit("male_adult"))
    )
