"""Uniform spelling of text: Unicode composed form and plain blanks."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: White space as Unicode defines it, not only that of ASCII.
_WHITE = r"(?U)\s+"


@F.arrow_udf(T.StringType())
def composed(texts: pa.Array) -> pa.Array:
    """Unicode composed form (NFC), for which Spark has no function."""
    return pa.array([text and unicodedata.normalize("NFC", text) for text in texts.to_pylist()], pa.string())


def trimmed(text: Column) -> Column:
    """The text without white space at both ends."""
    return F.regexp_replace(text, rf"^{_WHITE}|{_WHITE}$", "")


def single_spaced(text: Column) -> Column:
    """The text without white space at both ends, and with one blank for every run inside."""
    return F.regexp_replace(trimmed(text), _WHITE, " ")
