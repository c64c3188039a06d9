"""Fixed title dictionaries and the dictionary recode used with them."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Title groups keyed by the text after the comma, case-sensitive. 'Jounkheer' is the
# spelling this mapping has always used, so 'Jonkheer' falls outside it and maps to NULL.
TITLE_GROUPS = {
    "Capt": "Officer", "Col": "Officer", "Major": "Officer", "Dr": "Officer", "Rev": "Officer",
    "Don": "Royal", "Sir": "Royal", "the Countess": "Royal", "Dona": "Royal", "Lady": "Royal",
    "Mme": "Mrs", "Ms": "Mrs", "Mrs": "Mrs",
    "Mlle": "Miss", "Miss": "Miss",
    "Mr": "Mr",
    "Master": "Master", "Jounkheer": "Master",
}

# Numeric title codes keyed by the single title word.
TITLE_CODES = {
    "Mr": 1,
    "Miss": 2, "Mlle": 2, "Ms": 2,
    "Mrs": 3, "Mme": 3,
    "Master": 4,
    "Dr": 5,
    "Rev": 6,
    "Major": 7, "Col": 7, "Capt": 7,
    "Don": 9, "Dona": 9, "Sir": 9,
    "Lady": 10, "Countess": 10, "Jonkheer": 10,
}


def map_values(c: Column, mapping: dict) -> Column:
    """Dictionary recode; a value outside the dictionary, NULL included, becomes NULL."""
    literal = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.when(c.isNotNull(), F.try_element_at(literal, c))


def title_group(title_after_comma: Column, mapping: dict | None = None) -> Column:
    return map_values(title_after_comma, TITLE_GROUPS if mapping is None else mapping)


def title_code(title_word: Column, mapping: dict | None = None) -> Column:
    return map_values(title_word, TITLE_CODES if mapping is None else mapping).cast("int")
