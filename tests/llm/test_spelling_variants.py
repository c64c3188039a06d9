"""Near words, forms and roots against comparing every two words."""

from __future__ import annotations

from random import Random

import pytest

from steerage.llm import spelling_variants as spelling


def _near(a, b):
    """Whether exactly one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def slow_variants(counts):
    form, rows = {}, []
    for word, n in counts.items():
        near = [other for other in counts if _near(word, other)]
        best = min(near, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 2 * n else None
        rows.append((word, len(near)))
    out = []
    for word, n_near in rows:
        root = word
        while form[root]:
            root = form[root]
        out.append((word, form[word], root, counts[word], n_near, counts[form[word]] if form[word] else None))
    return sorted(out)


@pytest.mark.parametrize("shard", [5, 64, 4_096])
def test_equals_comparing_every_two_words(spark, shard):
    draw = Random(shard)
    # Made-up words over few letters, so that nearly all have neighbours, and some beyond 16 bits.
    counts = {"".join(draw.choices("abé\U0001d41a", k=draw.randint(1, 7))): 2 ** draw.randrange(9) for _ in range(400)}
    counts |= {"a" * 500: 1, "a" * 501: 9}
    rows = [(word, n, "x") for word, n in counts.items()] + [(None, 3, "x")]
    frame = spark.createDataFrame(rows, "word string, n long, shard string")
    assert sorted(map(tuple, spelling.spelling_variants(frame, shard).collect())) == slow_variants(counts)


def test_repeated_words_count_together_and_none_is_fine(spark):
    frame = spark.createDataFrame([("house", 1), ("house", 5), ("houses", 3)], "word string, n long")
    found = {row.word: (row.form, row.root, row.n) for row in spelling.spelling_variants(frame).collect()}
    assert found == {"house": (None, "house", 6), "houses": ("house", "house", 3)}
    assert spelling.spelling_variants(frame.filter("false")).count() == 0


def test_words_are_counted_over_whole_texts(spark):
    texts = [None, "", "ÀBCDE-abcde 1ABCDE2", "abcde Àbcde", "Àbcde " + "x " * 100_000 + "ABCDE", "shor shor shor", "Rarer rarer"]
    frame = spark.createDataFrame([(text, 1) for text in texts], "text string, n int")
    assert sorted(map(tuple, spelling.frequent_words(frame).collect())) == [("abcde", 4), ("Àbcde", 3)]
