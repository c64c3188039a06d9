"""Group spelling variants: each word's most frequent neighbour that is one letter away.

Two words are near if one inserted, deleted or replaced code point turns one into the other.
A word's form is its most frequent near word, if that occurs at least ``LEAST_LEAD`` times as
often, and its root is where its forms lead in the end.

The vocabulary is cut into shards of about ``SHARD`` entries. A shard indexes its words by one
bitset for every (position, letter). A word is then compared with the whole shard at once:
letter by letter, one set holds the words without an error so far, and others those with one
error; the sets for an inserted or deleted letter use the bitsets of the next or the previous
position. Near words agree on their first or second half, so each word only enters the shards
of its halves. The words of a half that very many share are dealt to a grid of shards in
which every two of them still meet.

Only counts and the best neighbour leave a shard, never pairs. Ties go to the word that comes
first in code-point order. Rows without a word are left out, and rows that repeat one count
together.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.llm.text import ASCII_LOWER
from steerage.session import materialized

SHARD = 4_096
LEAST_LETTERS = 5
LEAST_COUNT = 3
LEAST_LEAD = 2
_WORD = re.compile(r"[A-Za-z\u00C0-\u00FF]+")


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter[str] = Counter()
        for text in batch.column(0):
            if text.is_valid:
                counts.update(_WORD.findall(text.as_py().translate(ASCII_LOWER).decode()))
        yield pa.RecordBatch.from_pydict({"word": pa.array(counts, pa.string()), "n": pa.array(counts.values(), pa.int64())})


def frequent_words(df: DataFrame, text: str = "text") -> DataFrame:
    """(word, n): words of Latin letters in all texts, A-Z lower-cased; short and rare ones are left out."""
    counted = df.select(F.col(text).cast("binary")).mapInArrow(_counted, "word string, n long")
    words = counted.filter(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.sum("n").alias("n"))
    return words.filter(F.col("n") >= LEAST_COUNT)


class BitSlicedWords:
    """The indexed words of one shard as bitsets over their positions in it."""

    def __init__(self, words: list[str]):
        self.at: dict[tuple[int, str], int] = defaultdict(int)
        self.of_length: dict[int, int] = defaultdict(int)
        for k, word in enumerate(words):
            self.of_length[len(word)] |= 1 << k
            for place in enumerate(word):
                self.at[place] |= 1 << k

    def near(self, word: str, group: int, shorter: int) -> tuple[int, int]:
        """The near words of ``group`` whose shorter side has ``shorter`` letters, and those that share its first half.

        ``word`` has as many letters or one more.
        """
        at, size = self.at.get, len(word)
        exact, half = group, group
        if size == shorter:
            replaced, inserted = 0, group
            for place, letter in enumerate(word):
                agree = exact & at((place, letter), 0)
                replaced = replaced & at((place, letter), 0) | exact ^ agree
                inserted = inserted & at((place + 1, letter), 0) | agree
                exact = agree
                if place + 1 == shorter // 2:
                    half = exact
            return replaced & self.of_length.get(size, 0) | inserted & self.of_length.get(size + 1, 0), half
        deleted = 0
        for place, letter in enumerate(word):
            deleted = deleted & at((place - 1, letter), 0) | exact
            exact &= at((place, letter), 0)
            if place + 1 == shorter // 2:
                half = exact
        return deleted & self.of_length.get(shorter, 0), half


def _best_in_shard(shard: pa.Table) -> pa.Table:
    """For each word asked about, the number of its near words in the shard and the most frequent of them."""
    rows = shard.to_pylist()
    indexed = [row for row in rows if row["indexed"]]
    index = BitSlicedWords([row["word"] for row in indexed])
    groups: dict[tuple, int] = defaultdict(int)
    for k, row in enumerate(indexed):
        groups[row["key"], row["row"], row["column"]] |= 1 << k
    found = []
    for row in rows:
        group = groups.get((row["key"], row["row"], row["column"]), 0)
        if not row["asked"] or not group & (group - 1 if row["indexed"] else group):
            continue
        near, half = index.near(row["word"], group, row["shorter"])
        if row["key"][0] == "e":  # Words that share their first half too have met there.
            near ^= near & half
        if near:
            count, best = near.bit_count(), None
            while near:
                other = indexed[near.bit_length() - 1]
                near ^= 1 << near.bit_length() - 1
                best = min(best or (0, ""), (-other["n"], other["word"]))
            found.append((row["word"], count, -best[0], best[1]))
    columns = list(zip(*found)) or [()] * 4
    kinds = pa.string(), pa.int64(), pa.int64(), pa.string()
    return pa.table([pa.array(column, kind) for column, kind in zip(columns, kinds)], ["word", "n_near", "form_n", "form"])


def _halves(word: Column) -> Column:
    """Keys under which a word meets near ones: the first and last half, if the shorter word is as long or one letter shorter."""
    keys = []
    for less in (0, 1):
        shorter = F.length(word) - less
        begin = F.floor(shorter / 2).cast("int")
        for side, half in (("b", F.substring(word, F.lit(1), begin)), ("e", F.right(word, shorter - begin))):
            keys.append(F.struct(F.concat(F.lit(side), shorter.cast("string"), F.lit(":"), half).alias("key"), shorter.alias("shorter")))
    return F.filter(F.array(*keys), lambda key: key.shorter > 0)


def _in_shards(words: DataFrame, size: int) -> DataFrame:
    """Every word once for each shard that it is indexed in or asked about, or both."""
    entries = materialized(words.select("word", "n", F.explode(_halves(F.col("word"))).alias("half")).select("word", "n", "half.*"))
    crowded = entries.groupBy("key").count().filter(F.col("count") > size)
    parts = F.ceil(F.coalesce("count", F.lit(1)) / size)
    dealt = entries.join(crowded, "key", "left").withColumn("parts", parts)
    own = F.pmod(F.xxhash64("word"), F.col("parts"))

    def cell(part: Column) -> Column:
        """Row ``part`` of the grid asks about this word, and column ``part`` has it in its index."""
        mine = part == own
        asked = F.struct(part.alias("row"), own.alias("column"), mine.alias("indexed"), F.lit(True).alias("asked"))
        listed = F.struct(own.alias("row"), part.alias("column"), F.lit(True).alias("indexed"), F.lit(False).alias("asked"))
        return F.when(mine, F.array(asked)).otherwise(F.array(asked, listed))

    cells = F.flatten(F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), cell))
    spread = dealt.select("word", "n", "key", "shorter", F.explode(cells).alias("cell")).select("word", "n", "key", "shorter", "cell.*")
    shards = max(1, entries.count() // size)
    return spread.withColumn("shard", F.pmod(F.xxhash64("key", "row", "column"), F.lit(shards)))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for words with a form. Each round doubles the distance looked ahead, and counts at least double along it."""
    roots = materialized(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while not roots.filter("moved").isEmpty():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialized(
            roots.join(further, "root", "left").select(
                "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
            )
        )
    return roots.select("word", "root")


def spelling_variants(words: DataFrame, shard: int = SHARD) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every distinct word of (word, n)."""
    words = materialized(words.filter("word is not null").groupBy("word").agg(F.sum("n").alias("n")))
    met = _in_shards(words, shard).groupBy("shard").applyInArrow(_best_in_shard, "word string, n_near long, form_n long, form string")
    best = met.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form", "form_n")).alias("best")
    )
    leads = F.col("best.form_n") >= LEAST_LEAD * F.col("n")
    found = materialized(
        words.join(best, "word", "left").select(
            "word",
            F.when(leads, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(leads, F.col("best.form_n")).alias("form_n"),
        )
    )
    return found.join(_roots(found.filter("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
