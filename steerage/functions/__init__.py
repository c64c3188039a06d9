"""Column expressions: every function takes and returns ``pyspark.sql.Column``.

They run inside whole-stage code generation; none of them is a Python UDF.
"""

from steerage.functions.missing import clean_double, is_missing, present
from steerage.functions.names import name_length, surname_key, title_after_comma, title_word
from steerage.functions.titles import TITLE_CODES, TITLE_GROUPS, map_values, title_code, title_group
from steerage.functions.cabin import cabin_deck, cabin_parity, has_cabin
from steerage.functions.ticket import ticket_number, ticket_prefix
from steerage.functions.family import (
    FAMILY_CODES,
    family_category,
    family_code,
    family_size,
    size_bin,
)
from steerage.functions.person import person_type

__all__ = [
    "clean_double", "is_missing", "present", "name_length", "surname_key", "title_after_comma",
    "title_word", "TITLE_CODES", "TITLE_GROUPS", "map_values", "title_code", "title_group",
    "cabin_deck", "cabin_parity", "has_cabin", "ticket_number", "ticket_prefix", "FAMILY_CODES",
    "family_category", "family_code", "family_size", "size_bin", "person_type",
]
