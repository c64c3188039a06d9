"""Find licence wording in texts by templates with optional and replaceable parts.

A template is licence text with markup: ``<<optional>> ... <</optional>>`` may be left out,
and ``<<words N>>`` stands for up to N words of any kind, such as a year and a holder. A
template is compiled to an automaton over words: mandatory words must follow one another
exactly, in any case and with any punctuation. A template without markup is a plain phrase.
Of the templates that match from one word on, the longest match counts, so that a licence
is not taken for one whose name its own name begins with. Plain licence names always count.

Null and blank texts have no words and no licence; texts may have any length, and equal
rows get equal results. The result column replaces one of the same name.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import cache
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from steerage.llm.text import alphanumeric_words

#: Licence names; each place where one stands counts.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
_OPENING = (
    "<<optional>>free software you can redistribute it and or modify it<</optional>> <<optional>>licensed<</optional>> under "
)
_TERMS = "the <<optional>>terms <<optional>>and conditions<</optional>> of the<</optional>> "
_PUBLISHED = "<<optional>>as published by the free software foundation<</optional>> "
_LATER = " <<optional>>of the license<</optional>> <<optional>>or at your option any later version<</optional>>"
_GNU = {"": ("gpl", "2", "3"), "lesser ": ("lgpl", "2.1", "3"), "library ": ("lgpl", "2"), "affero ": ("agpl", "3")}


def _gnu_notices() -> dict[str, str]:
    """The notices that the GNU licences recommend, with the version after or before the name."""
    notices = {}
    for kind, (label, *versions) in _GNU.items():
        name = f"gnu {kind}general public license "
        if kind:
            notices[name] = label
        for version in versions:
            full = f"{label}-{version if '.' in version else version + '.0'}-notice"
            for number in (f"version {version}", f"v{version}"):
                notices[f"{_OPENING}{_TERMS}{name}{_PUBLISHED}<<optional>>either<</optional>> {number}{_LATER}"] = full
            notices[f"{_OPENING}<<optional>>the terms of<</optional>> version {version} of the {name}{_PUBLISHED}"] = full
    return notices


_CONDITIONS = {
    "nc": ("noncommercial", "non commercial"),
    "sa": ("sharealike", "share alike"),
    "nd": ("noderivatives", "noderivs", "no derivatives", "no derivs", "no derivative works"),
}


def _creative_commons_names() -> dict[str, str]:
    """The written-out names of the Creative Commons licences."""
    return {
        " ".join(["creative commons attribution", *words]): "-".join(["cc-by", *parts])
        for parts in ((), ("sa",), ("nd",), ("nc",), ("nc", "sa"), ("nc", "nd"))
        for words in product(*[_CONDITIONS[part] for part in parts])
    }


def _short_names() -> dict[str, str]:
    """Abbreviated licence names, and the identifiers that source files carry."""
    versions = "<<optional>>1.0<</optional>> <<optional>>2.0<</optional>> <<optional>>2.5<</optional>> <<optional>>3.0<</optional>> <<optional>>4.0<</optional>>"
    commons = ["by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd"]
    names = {f"cc {terms} {versions}": f"cc-{terms}" for terms in commons}
    for clauses in "234":
        names[f"bsd {clauses} clause <<optional>>license<</optional>>"] = f"bsd-{clauses}-clause"
    names["mozilla public license <<optional>>version<</optional>> 2.0"] = "mpl-2.0"
    names["mpl 2.0"] = "mpl-2.0"
    names[f"cc0 {versions}"] = "cc0"
    identifiers = {"mit": "mit", "isc": "isc", "unlicense": "unlicense", "apache-2.0": "apache-2.0", "mpl-2.0": "mpl-2.0"}
    identifiers |= {f"bsd-{clauses}-clause": f"bsd-{clauses}-clause" for clauses in "234"}
    identifiers |= {f"cc-{terms} {versions}": f"cc-{terms}" for terms in ["by", *commons]} | {f"cc0 {versions}": "cc0"}
    for label, *numbers in _GNU.values():
        for number in numbers:
            full = f"{label}-{number if '.' in number else number + '.0'}"
            identifiers[f"{full} <<optional>>only<</optional>> <<optional>>or later<</optional>>"] = full
    return names | {f"spdx license identifier {name}": label for name, label in identifiers.items()}


#: Notices and grants that state which licence applies.
TEMPLATES = {
    **_gnu_notices(),
    **_creative_commons_names(),
    **_short_names(),
    "licensed under the apache license version 2.0": "apache-2.0-notice",
    "licensed under <<optional>>a<</optional>> <<optional>>creative commons<</optional>> "
    "cc by nc <<optional>>sa<</optional>> 4.0": "cc-by-nc-4.0-notice",
    "released under the <<optional>>terms of the<</optional>> mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software "
    "and associated documentation files the software to deal in the software without restriction "
    "including without limitation the rights to use copy modify merge publish distribute sublicense "
    "and or sell copies of the software": "mit-grant",
    "permission to use copy modify and or distribute this software for any purpose with or without "
    "fee is hereby granted": "isc-grant",
    "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met": "bsd-grant",
    "copyright <<optional>>c<</optional>> <<words 8>> all rights reserved": "all-rights-reserved",
}
_MARKUP = re.compile(r"<<(/?\w+)(?:\s+(\d+))?>>")
ANY = None


class WordAutomaton:
    """The states of a template: each consumes one word, and some may be skipped."""

    def __init__(self, template: str):
        self.words: list[bytes | None] = []
        self.skips: dict[int, list[int]] = defaultdict(list)
        opened, done = [], 0
        for mark in [*_MARKUP.finditer(template), None]:
            self.words += alphanumeric_words(template[done : mark.start() if mark else None].encode())
            if mark is None:
                break
            done = mark.end()
            if mark[1] == "optional":
                opened.append(len(self.words))
            elif mark[1] == "/optional" and opened:
                self.skips[opened.pop()].append(len(self.words))
            elif mark[1] == "words" and mark[2]:
                for _ in range(int(mark[2])):
                    self.skips[len(self.words)].append(len(self.words) + 1)
                    self.words.append(ANY)
            else:
                raise ValueError(f"unknown or unbalanced markup: {mark[0]}")
        if opened:
            raise ValueError("an optional part is not closed")
        first = self._reach({0})
        if len(self.words) in first or any(self.words[s] is ANY for s in first):
            raise ValueError("a template must begin with a given word")
        self.starts = {self.words[s] for s in first}

    def _reach(self, states: set[int]) -> set[int]:
        reached, new = set(states), list(states)
        while new:
            further = [s for s in self.skips.get(new.pop(), ()) if s not in reached]
            reached.update(further)
            new += further
        return reached

    def end(self, words: list[bytes], start: int) -> int | None:
        """One past the last word of the longest match that begins at ``start``, if any."""
        states, found = self._reach({0}), None
        for at in range(start, len(words)):
            states = self._reach({s + 1 for s in states if s < len(self.words) and self.words[s] in (ANY, words[at])})
            if len(self.words) in states:
                found = at + 1
            if not states:
                break
        return found


@cache
def _by_first_word() -> dict[bytes, list[tuple[WordAutomaton, str, bool]]]:
    index = defaultdict(list)
    for table, named in ((PHRASES, True), (TEMPLATES, False)):
        for template, label in table.items():
            automaton = WordAutomaton(template)
            for word in automaton.starts:
                index[word].append((automaton, label, named))
    return dict(index)


def licence_places(text: bytes | None) -> tuple[int, list[tuple[int, int, str, bool]]]:
    """The number of words, and (start, end, label, is a plain name) of every match, in words."""
    index = _by_first_word()
    words = alphanumeric_words(text)
    places = []
    if not index.keys().isdisjoint(words):
        for at, word in enumerate(words):
            ends = [(automaton.end(words, at), label, named) for automaton, label, named in index.get(word, ())]
            longest = max((end for end, _, named in ends if end and not named), default=None)
            places += [(at, end, label, named) for end, label, named in ends if end and (named or end == longest)]
    return len(words), places


_FIELDS = {
    "n_words": (T.LongType(), pa.int64()),
    "n_base": (T.LongType(), pa.int64()),
    "first_word": (T.LongType(), pa.int64()),
    "last_word": (T.LongType(), pa.int64()),
    "base_labels": (T.StringType(), pa.string()),
    "labels": (T.StringType(), pa.string()),
    "score": (T.DoubleType(), pa.float64()),
}


def _summary(text: bytes | None) -> dict:
    n_words, places = licence_places(text)
    names = [(at, label) for at, _, label, named in places if named]
    covered = {w for start, end, *_ in places for w in range(start, end)}
    return {
        "n_words": n_words,
        "n_base": len(names),
        "first_word": min(names)[0] if names else None,
        "last_word": max(names)[0] if names else None,
        "base_labels": ",".join(sorted({label for _, label in names})),
        "labels": ",".join(sorted({label for _, _, label, _ in places})),
        "score": len(covered) / n_words if n_words else 0.0,
    }


@F.arrow_udf(T.StructType([T.StructField(name, kind) for name, (kind, _) in _FIELDS.items()]))
def _scan(texts: pa.Array) -> pa.Array:
    kind = pa.struct([(name, arrow) for name, (_, arrow) in _FIELDS.items()])
    return pa.array([_summary(text.as_py()) for text in texts], kind)


def scan_licences(df: DataFrame, text: str = "text", into: str = "licence") -> DataFrame:
    """Add word and match counts, labels, and the share of words that is licence wording."""
    return df.withColumn(into, _scan(F.col(text).cast("binary")))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names or states, to honour their terms."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return scan_licences(documents).select("doc_id", "licence.*")
