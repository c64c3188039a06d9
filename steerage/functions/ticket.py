"""Ticket parsing: prefix token and numeric reading."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def ticket_prefix(ticket: Column, numeric_token: str = "U0") -> Column:
    """First whitespace-separated token, empty for a blank ticket; ``numeric_token`` when all digits."""
    token = F.regexp_extract(ticket, r"^\s*(\S+)", 1)
    return F.when(token.rlike(r"^[0-9]+$"), F.lit(numeric_token)).otherwise(token)


def ticket_number(ticket: Column) -> Column:
    """The whole ticket read as a decimal number, or 0 when it does not parse."""
    return F.when(ticket.rlike(DECIMAL_PATTERN), F.trim(ticket).cast("double")).otherwise(F.lit(0.0))
