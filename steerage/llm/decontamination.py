"""Find and remove benchmark passages in training texts through an index of each shard.

Every run of ``WINDOW`` words of a benchmark item is a test phrase; a shorter item is one
phrase. A shard is a batch of documents in one task. Its words are indexed once
(``PhraseIndex``), all phrases are searched in the index, their occurrences are located, and
overlapping ones merge into spans. A word that no phrase has ends every match, and a
stretch between such words that is shorter than the shortest phrase cannot hold one, so
the index leaves both out.

The benchmark is the query set. It is sent to the tasks in blocks of about ``BLOCK_WORDS``
words, with one pass over the documents for each block; each pass is stored before the next
block is sent, so the driver and the tasks hold one block at a time. Passages of an item without an id
are found like others, but name no item. Items without words take no part; repeated items
count once. Null texts have no words and stay null. The result columns replace those of the
same names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from steerage.llm.fm_index import PhraseIndex
from steerage.llm.text import alphanumeric_words
from steerage.session import materialized

WINDOW = 10
BLOCK_WORDS = 200_000
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


class TestPhrases(NamedTuple):
    """Word numbers from 2 (1 stands for all other words), and phrases by length with their items."""

    vocabulary: dict[bytes, int]
    phrases: dict[int, np.ndarray]
    items: dict[int, list[list[str]]]


def test_phrases(items: list[tuple[str | None, bytes]]) -> TestPhrases:
    vocabulary: dict[bytes, int] = {}
    found: dict[tuple[int, ...], set[str]] = {}
    for item, text in items:
        words = [vocabulary.setdefault(word, len(vocabulary) + 2) for word in alphanumeric_words(text)]
        for at in range(max(min(1, len(words)), len(words) - WINDOW + 1)):
            found.setdefault(tuple(words[at : at + WINDOW]), set()).update([] if item is None else [item])
    lengths = sorted({len(phrase) for phrase in found})
    grouped = {n: [phrase for phrase in found if len(phrase) == n] for n in lengths}
    return TestPhrases(
        vocabulary,
        {n: np.array(phrases) for n, phrases in grouped.items()},
        {n: [sorted(found[phrase]) for phrase in phrases] for n, phrases in grouped.items()},
    )


def phrase_blocks(benchmark: DataFrame, id: str = "item_id", text: str = "text") -> Iterator[TestPhrases]:
    """The benchmark's phrases in blocks of bounded size; the driver holds one block at a time."""
    rows = benchmark.filter(F.col(text).isNotNull())
    block, size, sent = [], 0, False
    for item, words in rows.select(F.col(id).cast("string"), F.col(text)).toLocalIterator():
        block.append((item, words.encode()))
        size += len(words) // 5
        if size >= BLOCK_WORDS:
            yield test_phrases(block)
            block, size, sent = [], 0, True
    if block or not sent:
        yield test_phrases(block)


class Findings(NamedTuple):
    n_words: int
    spans: list[tuple[int, int]]
    items: set[str]


def search_shard(texts: list[bytes | None], test: TestPhrases) -> list[Findings]:
    """Word spans and items that occur in each text of a shard."""
    known = test.vocabulary.get
    numbered = []
    for text in texts:
        words = alphanumeric_words(text)
        numbered.append(np.fromiter((known(word, 1) for word in words), np.int32, len(words)))
    results = [Findings(len(words), [], set()) for words in numbered]
    if not test.phrases:
        return results
    ends = np.cumsum([len(words) + 1 for words in numbered])
    sequence = np.ones(ends[-1] if len(ends) else 0, np.int32)
    for words, end in zip(numbered, ends):
        sequence[end - 1 - len(words) : end - 1] = words
    shared = np.r_[False, sequence > 1, False]
    starts, stops = np.flatnonzero(np.diff(shared.view(np.int8)) == 1), np.flatnonzero(np.diff(shared.view(np.int8)) == -1)
    long_enough = stops - starts >= min(test.phrases)
    starts, stops = starts[long_enough], stops[long_enough]
    if not len(starts):
        return results
    sizes = stops - starts + 1
    # Each stretch keeps the word that ends it, so that no phrase runs into the next one.
    origin = np.repeat(starts - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(sizes.sum())
    index = PhraseIndex(sequence[origin])
    edges = np.zeros(len(sequence) + 1, np.int64)
    for length, phrases in test.phrases.items():
        low, high = index.search(phrases)
        hits = high - low
        which = np.repeat(np.arange(len(phrases)), hits)
        rows = np.arange(hits.sum()) + np.repeat(low - np.r_[0, np.cumsum(hits)[:-1]], hits)
        places = origin[index.locate(rows)]
        np.add.at(edges, places, 1)
        np.add.at(edges, places + length, -1)
        documents = np.searchsorted(ends, places, side="right")
        for document, phrase in np.unique(np.stack([documents, which], 1), axis=0):
            results[document].items.update(test.items[length][phrase])
    covered = np.r_[0, np.cumsum(edges[:-1]) > 0, 0]
    change = np.diff(covered)
    for start, stop in zip(np.flatnonzero(change == 1), np.flatnonzero(change == -1)):
        document = int(np.searchsorted(ends, start, side="right"))
        first = int(ends[document]) - 1 - len(numbered[document])
        results[document].spans.append((int(start) - first, int(stop) - first))
    return results


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


_SPANS = T.ArrayType(T.ArrayType(T.LongType()))
_FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("spans", _SPANS),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)
_ARROW_FOUND = pa.struct(
    [("n_words", pa.int64()), ("spans", pa.list_(pa.list_(pa.int64()))), ("items", pa.list_(pa.string()))]
)


def find_test_passages(df: DataFrame, benchmark: DataFrame, text: str = "text", into: str = "leaks") -> DataFrame:
    """Add the number of words, the word spans that occur in the benchmark, and the items they come from."""
    shared, found = None, F.lit(None).cast(_FOUND)
    for block in phrase_blocks(benchmark):
        if shared is not None:
            df, found = materialized(df), F.col(into)
            shared.destroy()
        shared = df.sparkSession.sparkContext.broadcast(block)
        df = df.withColumn(into, _searcher(shared)(F.col(text).cast("binary"), found))
    return df


def _searcher(shared):
    @F.arrow_udf(_FOUND)
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        rows = []
        for found, before in zip(search_shard(texts.to_pylist(), shared.value), earlier.to_pylist()):
            spans, items = (before["spans"], before["items"]) if before else ([], [])
            rows.append(
                {
                    "n_words": found.n_words,
                    "spans": merged([*map(tuple, spans), *found.spans]),
                    "items": sorted(found.items.union(items)),
                }
            )
        return pa.array(rows, _ARROW_FOUND)

    return search


def without_words(text: str, spans: list[list[int]]) -> str:
    """The text without the words of the spans and what stands between them."""
    words = [m.span() for m in _WORD.finditer(text)]
    out, done = [], 0
    for start, end in spans:
        out.append(text[done : words[start][0]])
        done = words[end - 1][1]
    return "".join([*out, text[done:]])


@F.arrow_udf(T.StringType())
def _remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
    pairs = zip(texts.to_pylist(), spans.to_pylist())
    return pa.array([without_words(text, cut) if text and cut else text for text, cut in pairs], pa.string())


def remove_test_passages(df: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Cut benchmark passages out of the text column; all rows and other columns stay."""
    found = find_test_passages(df, benchmark, text, "_leaks")
    return found.withColumn(text, _remove(F.col(text), F.col("_leaks.spans"))).drop("_leaks")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document occurs in the benchmark, and in which items."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_test_passages(documents, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    hit = F.aggregate("leaks.spans", F.lit(0).cast("long"), lambda total, s: total + s[1] - s[0])
    return found.select("doc_id", "leaks.n_words", hit.alias("n_hit"), F.col("leaks.items").alias("_items")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("_items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
