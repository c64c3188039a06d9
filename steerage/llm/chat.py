"""Format conversations for training: a state machine over roles and a declarative template.

The template names the strings around a turn, the roles that may follow one another, and
the roles to learn from. The output is a list of text segments, each with a flag that says
whether its text counts in the training loss; their texts joined are the formatted
conversation. Only the texts of learned roles count, without the strings around them.

Where a text or role contains one of the template's own strings, a backslash goes after
that string's first character (and any backslashes already there), so a text cannot end
its turn, and reading the output back gives the exact input.

Turns are ordered by number, then role, then text, missing ones first. Missing roles and
texts are empty. A conversation that breaks the order of roles is still formatted, and
marked as out of order. Rows without a conversation id form one conversation.
"""

from __future__ import annotations

import re
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class ChatTemplate(NamedTuple):
    """``before_role`` role ``before_text`` text ``after_text``; ``follows`` maps a role to those that may come next."""

    before_role: str
    before_text: str
    after_text: str
    follows: dict[str | None, frozenset[str]]
    learned: frozenset[str]

    @property
    def controls(self) -> tuple[str, ...]:
        return self.before_role, self.before_text, self.after_text


#: ``None`` is the state before the first turn.
TURNS = ChatTemplate(
    before_role="<s>",
    before_text="[INST]",
    after_text="</s>",
    follows={
        None: frozenset({"system", "user"}),
        "system": frozenset({"user"}),
        "user": frozenset({"assistant"}),
        "assistant": frozenset({"user"}),
    },
    learned=frozenset({"assistant"}),
)


class Segment(NamedTuple):
    text: str
    loss: bool


class ChatFormatter:
    def __init__(self, template: ChatTemplate):
        for control in template.controls:
            if len(control) < 2 or "\\" in control or any(c[0] in control[1:] for c in template.controls):
                raise ValueError(f"no control string may begin inside another one: {control!r}")
        self.template = template
        # The first characters open a control string, so one never begins inside another.
        parts = "|".join(f"(?<={re.escape(c[0])}){{}}(?={re.escape(c[1:])})" for c in template.controls)
        self._place = re.compile(parts.replace("{}", r"\\*"))

    def escape(self, text: str) -> str:
        return self._place.sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._place.sub(lambda m: m[0][1:], text)

    def segments(self, turns: list[tuple[str, str]]) -> tuple[list[Segment], bool]:
        """The segments of a conversation, and whether its roles are in order."""
        template, role_before, in_order, out = self.template, None, True, []
        for role, text in turns:
            in_order = in_order and role in template.follows.get(role_before, ())
            out += [
                Segment(template.before_role + self.escape(role) + template.before_text, False),
                Segment(self.escape(text), role in template.learned),
                Segment(template.after_text, False),
            ]
            role_before = role
        return out, in_order

    def read(self, formatted: str) -> list[tuple[str, str]]:
        """The (role, text) turns of a formatted conversation."""
        template = self.template
        turns = []
        for turn in formatted.split(template.after_text)[:-1]:
            role, text = turn.removeprefix(template.before_role).split(template.before_text)
            turns.append((self.unescape(role), self.unescape(text)))
        return turns


_FORMATTED = T.StructType(
    [
        T.StructField(
            "segments",
            T.ArrayType(T.StructType([T.StructField("text", T.StringType()), T.StructField("loss", T.BooleanType())])),
        ),
        T.StructField("in_order", T.BooleanType()),
    ]
)
_ARROW_FORMATTED = pa.struct(
    [("segments", pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))), ("in_order", pa.bool_())]
)


def format_conversations(df: DataFrame, template: ChatTemplate = TURNS) -> DataFrame:
    """(conv_id, segments, in_order) from rows of (conv_id, turn, role, text)."""
    formatter = ChatFormatter(template)

    @F.arrow_udf(_FORMATTED)
    def formatted(conversations: pa.Array) -> pa.Array:
        rows = []
        for turns in conversations.to_pylist():
            segments, in_order = formatter.segments([(t["role"] or "", t["text"] or "") for t in turns])
            rows.append({"segments": [s._asdict() for s in segments], "in_order": in_order})
        return pa.array(rows, _ARROW_FORMATTED)

    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return df.groupBy("conv_id").agg(turns.alias("_turns")).select("conv_id", formatted("_turns").alias("_chat")).select(
        "conv_id", "_chat.segments", "_chat.in_order"
    )


_READ = {
    "n_turns": (T.LongType(), pa.int64()),
    "turns_sha256": (T.StringType(), pa.string()),
    "loss_chars": (T.LongType(), pa.int64()),
    "loss_sha256": (T.StringType(), pa.string()),
    "formatted_chars": (T.LongType(), pa.int64()),
}


def chat_digests(formatted: DataFrame, template: ChatTemplate = TURNS) -> DataFrame:
    """Read formatted conversations back: their turns, the learned text, and digests of both."""
    formatter = ChatFormatter(template)

    def digests(segments: list[dict]) -> dict:
        text = "".join(s["text"] for s in segments)
        turns = formatter.read(text)
        learned = "".join(formatter.unescape(s["text"]) for s in segments if s["loss"])
        return {
            "n_turns": len(turns),
            "turns_sha256": sha256("".join(f"{role}\n{said}\n" for role, said in turns).encode()).hexdigest(),
            "loss_chars": len(learned),
            "loss_sha256": sha256(learned.encode()).hexdigest(),
            "formatted_chars": len(text),
        }

    @F.arrow_udf(T.StructType([T.StructField(name, kind) for name, (kind, _) in _READ.items()]))
    def read(conversations: pa.Array) -> pa.Array:
        kind = pa.struct([(name, arrow) for name, (_, arrow) in _READ.items()])
        return pa.array([digests(segments) for segments in conversations.to_pylist()], kind)

    return formatted.withColumn("_read", read("segments")).select("conv_id", "_read.*", "in_order")
