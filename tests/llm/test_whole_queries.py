"""Whole queries against plain Python versions of what they return, on small made-up tables."""

from __future__ import annotations

import re
from hashlib import sha256

import pytest

from steerage.llm import decontamination, licenses, mixing

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"

#: Made-up texts: names of licences, passages of the benchmark, nulls, repeats and odd characters.
TEXTS = [
    (1, f"Before {PASSAGE.upper()} after", "a"),
    (2, f"{PASSAGE[:-7]}, {PASSAGE}", "a"),
    (3, "short-item! short item", "b"),
    (4, None, "b"),
    (5, "", None),
    (6, "The MIT License, the mit  license; CC-BY 4.0 and GNU General Public License v2", None),
    (6, "apache license Été apacheé license", "b"),
    (7, "one two three four five six seven eight nine TENÉ", "c"),
    (7, "one two three four five six seven eight nine TENÉ", "c"),
    (None, "cc by " * 40, "c"),
]
ITEMS = [("10", PASSAGE), ("9", "Short item"), ("8", None), ("7", "..."), ("6", "two three four five six seven eight nine ten eleven")]


def _lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _words(text):
    return WORD.findall(_lowered(text))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(TEXTS, "doc_id long, text string, source string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _sorted(rows):
    return sorted(map(tuple, rows), key=repr)


def _contamination(text):
    words, hit, items = _words(text), set(), set()
    for item, passage in ITEMS:
        wanted = _words(passage)
        size = min(decontamination.WINDOW, len(wanted))
        windows = [wanted[k : k + size] for k in range(len(wanted) - size + 1)] if size else []
        for at in range(len(words) - size + 1):
            if words[at : at + size] in windows:
                hit.update(range(at, at + size))
                items.add(item)
    return len(words), len(hit), len(items), sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit)


def test_contamination_equals_trying_every_window(spark, folder):
    found = decontamination.document_contamination(spark, folder)
    assert found.columns == ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert _sorted(found.collect()) == _sorted((k, *_contamination(text)) for k, text, _ in TEXTS)


def _licence_names(text):
    words = _words(text)
    places = [
        (at, label)
        for name, label in licenses.PHRASES.items()
        for at in range(len(words))
        if words[at : at + len(name.split())] == name.split()
    ]
    ends = (min(places)[0], max(places)[0]) if places else (None, None)
    return len(words), len(places), *ends, ",".join(sorted({label for _, label in places}))


def test_licence_names_equal_trying_every_place(spark, folder):
    found = licenses.document_licences(spark, folder).collect()
    base = [(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found]
    assert _sorted(base) == _sorted((k, *_licence_names(text)) for k, text, _ in TEXTS)
    for row in found:
        assert set(row.base_labels.split(",")) <= set(row.labels.split(",")) or not row.base_labels
        assert 0 <= row.score <= 1


def _targets(sizes):
    """Shares by weight, where no source passes twice its size; what is above goes to the others."""
    weight = {source: (3, 1, 2)[k % 3] for k, source in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    left, open_sources, targets = 1.5 * sum(sizes.values()), set(sizes), {}
    while open_sources:
        total = sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if left * weight[s] / total > 2 * sizes[s]}
        if not full:
            return targets | {s: left * weight[s] / total for s in open_sources}
        targets |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2.0 * sizes[s] for s in full)
        open_sources -= full
    return targets


def test_mix_sizes_and_targets_equal_sharing_by_hand(spark, folder):
    found = mixing.mixed_document_words(spark, folder).collect()
    size = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert _sorted((r.doc_id, r.source, r["size"]) for r in found) == _sorted((k, s, size(text)) for k, text, s in TEXTS)
    sizes = {source: sum(size(text) for _, text, s in TEXTS if s == source) for _, _, source in TEXTS}
    targets = _targets(sizes)
    for source in sizes:
        rows = [r for r in found if r.source == source]
        assert {r.source_size for r in rows} == {sizes[source]}
        assert all(r.target == pytest.approx(targets[source]) for r in rows)
        # The words taken miss the target by less than the longest document.
        assert abs(sum(r.taken for r in rows) - targets[source]) <= max(r["size"] for r in rows)
        assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in rows)
    assert _sorted(mixing.mixed_document_words(spark, folder).collect()) == _sorted(found)
