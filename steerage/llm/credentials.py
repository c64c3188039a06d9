"""Find credentials in texts, also those whose parts only together give them away.

Strong findings stand alone: an assigned secret (``assign``), a cloud access key id
(``access``) and a long hexadecimal token (``hex``). Weak candidates are common in clean
text: a user or client id (``identifier``), a labelled password or key of any form
(``secret``), a connection address (``endpoint``), the user and password inside an address
(``login``) and a long token of mixed characters without a label (``mixed``). They are
joined by position: a candidate is reported only when complementary parts lie within
``SCOPE`` characters of it. A secret, login or mixed token needs an identifier, an access
key id or an endpoint, and those need one of the former. A login's own address completes it.

Labels may be parts of longer names, as in ``DB_PASSWORD``, ``clientSecret`` and
``aws_secret_access_key``. A quoted value runs to its closing quote, and a value may also be
the content of a markup element named like a label. In prose, as in "the user: alice said", a
plain word after a colon is no value; it is one only where label and value stand alone in
their line, or between commas, semicolons or brackets. A mixed token inside an address is
taken as part of the address.

Null texts count as empty and have no findings; a text may have any length, and equal
rows get equal results. The result column replaces one of the same name.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRONG_KINDS = ("assign", "access", "hex")
WEAK_KINDS = ("identifier", "secret", "endpoint", "login", "mixed")
_SECRET_KINDS = ("secret", "login", "mixed")
SCOPE = 200

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_STRONG = {
    # A run below the least length cannot hold a longer match, so the length is in the pattern.
    "access": re.compile(r"AKIA[A-Z0-9]{14,}"),
    "hex": re.compile(r"[0-9a-f]{16,}"),
}
# A label begins a word, or a part of one after an underscore or at a capital letter.
_PART = r"(?:(?<![^\W_])|(?-i:(?<=[a-z0-9])(?=[A-Z])))"
_BLANKS = r"[\x20\t]*+"
_GIVEN = rf"""["']?{_BLANKS}(?P<sign>=>|:=|[:=]){_BLANKS}"""


def _value(least: int, bare: str) -> str:
    """A value of some length after a sign: quoted to the closing quote, or bare; or an element's content."""
    quoted = "|".join(rf"{q}(?:[^{q}\\\n]|\\.){{{least},}}+{q}" for q in "\"'")
    return rf"""(?:{_GIVEN}(?:{quoted}|["']?(?P<bare>{bare}{{{least},}}))|>[^<>]{{{least},}}+(?=</))"""


_WEAK = {
    "identifier": re.compile(
        _PART + r"(?:user(?:_?name|_?id)?|login|client_?id|account_?id|key_?id)" + _value(3, r"[\w.@+-]"),
        re.ASCII | re.IGNORECASE,
    ),
    "secret": re.compile(
        _PART + r"(?:pass(?:wd|word|phrase)?|pwd|secret|token|(?:api|private|access|account|auth)[_-]?key)"
        r"(?:[_-]?(?:access|api|key|base|secret|token|value|[0-9]{1,3})){0,3}" + _value(6, r"""[^\s"',;]"""),
        re.ASCII | re.IGNORECASE,
    ),
    "endpoint": re.compile(
        r"""\b(?:(?:https?|ftps?|sftp|ssh|amqps?|rediss?|mongodb|mysql|mariadb|postgres(?:ql)?)(?:\+\w{1,20})?://[^\s"'<>]+"""
        r"""|[a-z][a-z0-9+.-]{1,20}://[^\s"'<>/?\#:@]*:[^\s"'<>/?\#]+@[^\s"'<>]+)"""
        "|" + _PART + r"(?:host|server|endpoint)" + _GIVEN + r"""["']?(?:[\w.-]+\.[\w.-]+|localhost\b)""",
        re.ASCII | re.IGNORECASE,
    ),
    "login": re.compile(r"""(?<=://)[^\s"'<>/?\#:@]*:[^\s"'<>/?\#]+(?=@)"""),
}
# What stands before the label and after the value of a setting.
_BEFORE = re.compile(r"""(?:\A|[\n,;{(\[])[\s"'*-]*(?:export\s+)?[\w.-]*\Z""")
_AFTER = re.compile(r"""[\x20\t"']*(?:[\r\n,;})\]#]|\Z)""")
_NEAR = 60
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}")
_RUN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
_SPANS = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), *[T.StructField(n, T.IntegerType()) for n in ("start", "end")]])
)
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


class _Parts:
    """Spans by start, to ask whether any lies within a distance of another span."""

    def __init__(self, spans: list):
        spans = sorted(map(tuple, spans))
        self.starts = [start for start, _ in spans]
        self.furthest = list(accumulate((end for _, end in spans), max))

    def near(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end + SCOPE)
        return before > 0 and self.furthest[before - 1] > start - SCOPE

    def overlap(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return before > 0 and self.furthest[before - 1] > start

    def cover(self, start: int, end: int) -> bool:
        before = bisect_right(self.starts, start)
        return before > 0 and self.furthest[before - 1] >= end


def _mixed(token: str) -> bool:
    """Whether small and capital letters and digits alternate as in random tokens, not as in names and paths."""
    kinds = all(any(map(is_kind, token)) for is_kind in (str.islower, str.isupper, str.isdigit))
    return kinds and 4 * len(_RUN.findall(token)) > len(token)


def _in_prose(text: str, found: re.Match) -> bool:
    """Whether the value is a plain word after a colon, and more words stand beside it."""
    groups = found.groupdict()
    if groups.get("sign") != ":" or not (groups.get("bare") or "").rstrip(".!?").isalpha():
        return False
    start, end = found.span()
    # The mark stands for what was cut off, so that only the text's own start counts as one.
    before = text[:start] if start <= _NEAR else "!" + text[start - _NEAR : start]
    return not (_BEFORE.search(before) and _AFTER.match(text, end))


def credential_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every finding, in characters, by start and then kind."""
    if not text:
        return []
    found = []
    for kind, pattern in _STRONG.items():
        found += [(kind, *m.span()) for m in pattern.finditer(text)]
    # The labelled patterns and addresses need one of these signs, which most texts lack.
    weak = {kind: [] for kind in WEAK_KINDS}
    if ":" in text or "=" in text or "</" in text:
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
        weak |= {kind: [m.span() for m in pattern.finditer(text) if not _in_prose(text, m)] for kind, pattern in _WEAK.items()}
    names = _Parts(weak["identifier"] + weak["endpoint"] + [span for kind, *span in found if kind == "access"])
    if names.starts:
        known = _Parts(weak["secret"] + weak["endpoint"])
        weak["mixed"] = [m.span() for m in _TOKEN.finditer(text) if not known.overlap(*m.span()) and _mixed(m[0])]
        strong = _Parts([span for _, *span in found])
        secrets = _Parts(
            [span for kind in _SECRET_KINDS for span in weak[kind]] + [span for kind, *span in found if kind != "access"]
        )
        for kind, spans in weak.items():
            # A secret of which a strong finding covers only a part is reported whole.
            partners, told = (names, strong.cover) if kind in _SECRET_KINDS else (secrets, strong.overlap)
            found += [(kind, *span) for span in spans if partners.near(*span) and not told(*span)]
    order = {kind: k for k, kind in enumerate(STRONG_KINDS + WEAK_KINDS)}
    return sorted(found, key=lambda x: (x[1], order[x[0]]))


@F.arrow_udf(_SPANS)
def _find(texts: pa.Array) -> pa.Array:
    rows = [
        [{"kind": k, "start": a, "end": b} for k, a, b in credential_spans(text.as_py())] for text in texts
    ]
    return pa.array(rows, _ARROW_SPANS)


@F.arrow_udf(T.StringType())
def _redact(texts: pa.Array) -> pa.Array:
    return pa.array([redacted(text.as_py()) for text in texts], pa.string())


def redacted(text: str | None) -> str | None:
    """The text with every finding replaced by its kind in brackets; overlaps become one."""
    if text is None:
        return None
    out, done = [], 0
    for kind, start, end in credential_spans(text):
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def find_credentials(df: DataFrame, text: str = "text", into: str = "credentials") -> DataFrame:
    """Add the findings of each text as an array of (kind, start, end)."""
    return df.withColumn(into, _find(F.col(text)))


def redact_credentials(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace every finding in the text column; all rows and other columns stay."""
    return df.withColumn(text, _redact(F.col(text)))


def _of_kinds(*kinds: str) -> Column:
    return F.filter("credentials", lambda span: span.kind.isin(*kinds))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def credential_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and positions of the credentials in every document."""
    found = find_credentials(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return found.select(
        "doc_id",
        *[F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in STRONG_KINDS],
        F.sha2(_joined(_of_kinds(*STRONG_KINDS)), 256).alias("base_sha256"),
        _joined(F.col("credentials")).alias("spans"),
    )
