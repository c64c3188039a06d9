"""Operators that compare documents with each other or with a budget: duplicates, leaks, mixing, and the pipeline."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from steerage.llm import decontamination, fm_index, mixing, simhash


def _slow_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in lowered).split(" ") if w]
    shingles = [" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_their_definition():
    for text in (None, "", " \t", "One", "Zwei Wörter", "a b c", "A B C d\u00a0e f\ng a b c a b c"):
        assert simhash.fingerprint((text or "").encode()) % 2**64 == _slow_fingerprint(text)


def _components(values):
    """Smallest index reachable over links of at most two bits, by comparing all pairs."""
    root = list(range(len(values)))
    def find(k):
        while root[k] != k:
            k = root[k]
        return k
    for a, b in combinations(range(len(values)), 2):
        if (int(values[a]) ^ int(values[b])).bit_count() <= simhash.MOST_BITS:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return [find(k) for k in range(len(values))]


def _linked_roots(spark, values):
    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    roots = dict(simhash.connected(simhash.fingerprint_links(frame)).collect())
    groups = defaultdict(set)
    for k, v in enumerate(values.view(np.int64)):
        groups[roots.get(int(v), int(v))].add(k)
    return sorted(map(sorted, groups.values()))


def test_links_connect_the_same_fingerprints_as_comparing_all_pairs(spark, monkeypatch):
    random = np.random.default_rng(3)
    values = list(random.integers(0, 2**64, 40, dtype=np.uint64))
    for _ in range(160):  # chains of small changes
        values.append(values[random.integers(len(values))] ^ np.uint64(sum(1 << int(b) for b in random.choice(64, random.integers(1, 4), False))))
    values = np.unique(np.array(values))
    groups = defaultdict(list)
    for k, root in enumerate(_components(values)):
        groups[root].append(k)
    expected = sorted(groups.values())
    assert _linked_roots(spark, values) == expected
    monkeypatch.setattr(simhash, "CROWD", 1)  # now every group takes the way of the crowded ones
    assert _linked_roots(spark, values) == expected


def test_components_of_odd_rows(spark):
    rows = [(5, None), (3, ""), (9, "a b c d"), (7, "A b c D"), (7, "a b c d")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("old"))
    found = simhash.near_duplicate_components(frame).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, found)) == [(3, 3), (5, 3), (7, 7), (7, 7), (9, 7)]
    assert simhash.near_duplicate_components(frame.filter("false")).count() == 0


def test_index_finds_every_occurrence():
    random = np.random.default_rng(5)
    for _ in range(50):
        words = random.integers(1, 4, random.integers(1, 80))
        length = int(random.integers(1, 5))
        phrases = random.integers(1, 5, (6, length))
        index = fm_index.PhraseIndex(words)
        for phrase, low, high in zip(phrases, *index.search(phrases)):
            expected = [k for k in range(len(words) - length + 1) if (words[k : k + length] == phrase).all()]
            assert sorted(index.locate(np.arange(low, high))) == expected


#: Made-up benchmark items and texts that quote them.
ITEMS = [(1, "a b c d e f g h i j k l"), (2, "Short item"), (3, None), (4, "..."), (10, "c d e f g h i j k l"), (None, "nameless passage")]
LEAKS = {
    1: ("x A b, c d e f g h i j y", 10, "1"),
    2: ("a b c d e f g h i", 0, ""),
    3: ("b c d e f g h i j k l short ITEM!", 13, "1,10,2"),
    4: (None, 0, ""),
    5: ("", 0, ""),
    6: ("short item short item", 4, "2"),
    7: ("short", 0, ""),
    8: ("item", 0, ""),
    9: ("a nameless passage", 2, ""),
}


def test_leaks_are_found_and_removed(spark, monkeypatch):
    documents = spark.createDataFrame([(k, text) for k, (text, *_) in LEAKS.items()], "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    for block_words in (decontamination.BLOCK_WORDS, 1):
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
        for row in decontamination.find_test_passages(documents, benchmark).collect():
            hits, items = sum(end - start for start, end in row.leaks.spans), ",".join(row.leaks["items"])
            assert (hits, items) == LEAKS[row.doc_id][1:], row.doc_id
        cleaned = dict(decontamination.remove_test_passages(documents, benchmark).collect())
        assert cleaned[1] == "x  y" and cleaned[3] == "!" and cleaned[2] == LEAKS[2][0] and cleaned[4] is None
    untouched = decontamination.find_test_passages(documents, benchmark.filter("false"))
    assert untouched.filter("size(leaks.spans) > 0").count() == 0


def test_nearest_sum_equals_trying_all_choices():
    random = np.random.default_rng(1)
    for _ in range(200):
        lengths = np.unique(random.integers(1, 12, 3))
        counts = random.integers(0, 4, len(lengths))
        budget = int(random.integers(0, 30))
        sums = {0}
        for length, count in zip(lengths, counts):
            sums = {s + int(length) * k for s in sums for k in range(count + 1)}
        chosen = mixing.nearest_sum(lengths, counts, budget)
        assert (chosen <= counts).all()
        assert abs(int(chosen @ lengths) - budget) == min(abs(s - budget) for s in sums)


def test_mix_meets_its_targets_and_repeats(spark):
    rows = [(k, None if k % 7 == 0 else f"s{k % 3}", "w " * (k % 50)) for k in range(3_000)]
    frame = spark.createDataFrame(rows + rows[:5], "doc_id long, source string, text string")
    first, second = (
        {tuple(r) for r in mixing.mix_sources(mixing.with_size(frame)).select("doc_id", "source", "size", "target", "copies").collect()}
        for _ in range(2)
    )
    assert first == second
    taken, sizes, target = defaultdict(int), defaultdict(int), {}
    for _, source, size, goal, copies in first:
        taken[source] += size * copies
        sizes[source] += size
        target[source] = goal
        assert 0 <= copies <= mixing.MOST_COPIES and (size or not copies)
    # s0 and s2 are the first and third source (weights 3 and 2), s1 the second; the missing one comes last.
    assert target["s0"] > target["s2"] > target["s1"]
    assert all(abs(taken[s] - target[s]) <= 60 for s in target)
    assert mixing.mix_sources(mixing.with_size(frame.filter("false"))).count() == 0


def test_excess_over_a_source_limit_goes_to_the_others(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 1000)], "source string, source_size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    left = 1.5 * 2010 - 20
    assert targets == {"a": 20.0, "b": left / 3, None: left * 2 / 3}


def test_pipeline_keeps_columns_and_takes_effect(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    mixed = corpus_pipeline.run(spark, small_dir)
    assert mixed.columns[: len(documents.columns)] == documents.columns
    assert 0 < mixed.select("doc_id").distinct().count() < documents.count()
    assert mixed.filter(F.col("text").rlike('token = "[0-9a-f]{16}')).count() == 0


def test_one_row_of_each_near_duplicate_group_stays(spark, small_dir):
    rows = [(7, "a b c d"), (7, "a b c d"), (7, "A b c d"), (None, "a b c d"), (9, "a b c d")]
    rows += [(None, "quite another text")] * 3 + [(7, "one more text of its own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, small_dir).collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept) == [
        (0, "quite another text"), (7, "a b c d"), (7, "one more text of its own")
    ]


def test_pipeline_stages_on_odd_and_empty_rows(spark, small_dir):
    kind = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(1, None, None, None, None), (1, None, None, None, None), (None, "a b", "en", "s", 3), (2, "", "en", None, 0)]
    for docs in (spark.createDataFrame(rows, kind), spark.createDataFrame([], kind)):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, small_dir)
            assert out.columns[:5] == docs.columns, name
            out.collect()
