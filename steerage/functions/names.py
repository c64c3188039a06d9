"""Name parsing: titles, surname keys and lengths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The shortest text after a comma and a space, up to the next period.
TITLE_AFTER_COMMA_PATTERN = r", (.*?)\."
# A run of ASCII letters preceded by a space and followed directly by a period.
TITLE_WORD_PATTERN = r" ([A-Za-z]+)\."


def _first_group(c: Column, pattern: str) -> Column:
    # regexp_extract returns '' both for no match and for an empty group; the guard
    # keeps the two apart so that a name without a title gives NULL.
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, 1))


def title_after_comma(name: Column) -> Column:
    """First match of ``, (.*?)\\.``; may hold spaces, as in 'the Countess'."""
    return _first_group(name, TITLE_AFTER_COMMA_PATTERN)


def title_word(name: Column) -> Column:
    """First ASCII-letter word preceded by a space and followed by a period."""
    return _first_group(name, TITLE_WORD_PATTERN)


def surname_key(name: Column) -> Column:
    """Text before the first comma (the whole name without one), lower-cased, not trimmed.

    Each character is lower-cased by itself: a sigma stays the same at the end of a word.
    """
    return F.lower(F.translate(F.substring_index(name, ",", 1), "Σ", "σ"))


def name_length(name: Column) -> Column:
    """Number of Unicode code points, blanks and combining marks included."""
    return F.length(name)
