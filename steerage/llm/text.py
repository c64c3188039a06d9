"""Word splitting on UTF-8 bytes, and free column names, shared by the text operators.

Every byte of a character beyond ASCII is 0x80 or above, so byte tables split exactly
where the corresponding character classes would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def _alphanumeric_table() -> bytes:
    kept = bytearray(b" " * 256)
    for code in [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]:
        kept[code] = code
    for code in range(0x41, 0x5B):
        kept[code] = code + 32
    return bytes(kept)


ALPHANUMERIC = _alphanumeric_table()
ASCII_LOWER = bytes(code + 32 if 0x41 <= code <= 0x5A else code for code in range(256))


def alphanumeric_words(text: bytes | None) -> list[bytes]:
    """Runs of digits, ASCII letters (lower-cased) and characters beyond ASCII."""
    return text.translate(ALPHANUMERIC).split() if text else []


def spaced_words(text: bytes | None) -> list[bytes]:
    """Runs without ASCII white space (blank, tab to carriage return), A-Z lower-cased."""
    return text.translate(ASCII_LOWER).split() if text else []


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until ``df`` has no such column in any case."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
