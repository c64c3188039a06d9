"""Identify languages by compression: the language whose sample text helps most wins.

Each language gets a zstandard dictionary of raw sample text. A text is compressed with
every dictionary, and the smallest result names its language. When the second smallest is
nearly as small, the answer is marked as not accepted. Long texts are compressed in
blocks, so that a text's own beginning does not replace the dictionary.

The dictionaries are learned from at most ``DOCUMENTS_PER_LANGUAGE`` documents each, which share
``DICTIONARY_BYTES`` evenly, in pieces from across each text; rows that repeat a document count
once, and ids may be missing or repeated;
every text is then identified over its whole length. Null texts and texts without a letter are ``und``
(undetermined) with score 0, as is every text if no language was learned. Ties, which only
very short texts have, go to the language with the most labelled documents. The result
column replaces one of the same name.
"""

from __future__ import annotations

import re

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bounds of the learned sample. Documents are drawn by a hash of their id and text.
DOCUMENTS_PER_LANGUAGE = 100
DICTIONARY_BYTES = 100_000
#: Long documents are sampled in pieces of this many characters, from beginning to end.
PIECE = 250
BLOCK_BYTES = 4_096
#: Matches of four bytes, about a syllable; zstandard's levels look for longer ones.
_SETTINGS = zstandard.ZstdCompressionParameters(
    window_log=18,
    chain_log=16,
    hash_log=16,
    search_log=3,
    min_match=4,
    target_length=16,
    strategy=zstandard.STRATEGY_FAST,
    write_content_size=False,
    write_dict_id=False,
)
#: The least saving over the second language, as a share of its size, to accept an answer.
LEAST_MARGIN = 0.01
_OTHER = re.compile(r"[\W\d_]+")


def _letters(text: str) -> bytes:
    return _OTHER.sub(" ", text.lower()).encode()


def _across(text: Column, size: Column) -> Column:
    """The text, or if it is longer than ``size``, pieces of it at even distances that have this size together."""
    pieces = F.greatest(F.floor(size / PIECE), F.lit(2)).cast("int")
    piece = F.floor(size / pieces).cast("int")
    gap = (F.length(text) - piece) / (pieces - 1)
    cut = F.transform(F.sequence(F.lit(0), pieces - 1), lambda k: F.substring(text, F.floor(k * gap).cast("int") + 1, piece))
    return F.when(F.length(text) <= size, text).otherwise(F.array_join(cut, " "))


def learn_dictionaries(df: DataFrame, id: str = "doc_id", text: str = "text", language: str = "lang") -> dict[str, bytes]:
    """Raw dictionary content for each language that the rows name, the most frequent first."""
    labelled = df.filter(F.col(language).isNotNull() & (F.length(text) > 0)).select(
        F.col(language).alias("_language"), F.xxhash64(id, text).alias("_key"), F.col(text).alias("_text")
    )
    # Equal rows have one key and count once, as copies would teach a dictionary nothing. Dealt
    # out by key, each task draws its own first, so that a frequent language meets nowhere whole.
    order = Window.partitionBy("_language").orderBy("_key")
    drawn = (
        labelled.select("_language", "_key")
        .repartition("_language", "_key")
        .distinct()
        .withColumn("_place", F.row_number().over(order))
        .filter(F.col("_place") <= DOCUMENTS_PER_LANGUAGE)
        .withColumn("_share", F.floor(DICTIONARY_BYTES / F.count(F.lit(1)).over(Window.partitionBy("_language"))).cast("int"))
        .drop("_place")
    )
    # A few keys for each language, whose dictionaries every task holds anyway.
    rows = (
        labelled.join(F.broadcast(drawn), ["_language", "_key"])
        .select("_language", "_key", "_share", _across(F.col("_text"), F.col("_share")).alias("_sample"))
        .groupBy("_language", "_key")
        .agg(F.any_value("_share").alias("_share"), F.min("_sample").alias("_sample"))
        .collect()
    )
    samples: dict[str, list[bytes]] = {}
    for row in sorted(rows):
        samples.setdefault(row._language, []).append(_letters(row._sample)[: row._share])
    frequent = labelled.groupBy("_language").count().orderBy(F.desc("count"), "_language").collect()
    return {row[0]: b" ".join(samples[row[0]])[:DICTIONARY_BYTES] for row in frequent}


class CompressionClassifier:
    """Compressors primed with each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.compressors = {}
        for name in dictionaries:
            content = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(compression_params=_SETTINGS)
            self.compressors[name] = zstandard.ZstdCompressor(dict_data=content, compression_params=_SETTINGS)

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """The language, its margin over the second (0 to 1), and whether that is wide enough."""
        if not text or not self.compressors or not any(map(str.isalpha, text)):
            return "und", 0.0, False
        data = _letters(text)
        blocks = [data[at : at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)]
        sizes = sorted(
            (
                (sum(len(compressor.compress(block)) for block in blocks), name)
                for name, compressor in self.compressors.items()
            ),
            key=lambda size: size[0],
        )
        margin = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
        return sizes[0][1], margin, margin >= LEAST_MARGIN


_RESULT = T.StructType(
    [
        T.StructField("language", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("accepted", T.BooleanType()),
    ]
)


def identify_languages(df: DataFrame, dictionaries: dict[str, bytes], text: str = "text", into: str = "identified") -> DataFrame:
    """Add the language of each text, its score, and whether the margin allows to accept it."""
    shared = df.sparkSession.sparkContext.broadcast(dictionaries)
    loaded: list[CompressionClassifier] = []

    @F.arrow_udf(_RESULT)
    def identify(texts: pa.Array) -> pa.Array:
        if not loaded:
            loaded.append(CompressionClassifier(shared.value))
        found = [loaded[0].identify(text.as_py()) for text in texts]
        columns = [pa.array(values, kind) for values, kind in zip(
            zip(*found) if found else ((), (), ()), (pa.string(), pa.float64(), pa.bool_())
        )]
        return pa.StructArray.from_arrays(columns, names=_RESULT.names)

    return df.withColumn(into, identify(F.col(text)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out")
    )
    dictionaries = learn_dictionaries(documents.filter(~F.col("held_out")))
    return identify_languages(documents, dictionaries).select(
        "doc_id",
        "held_out",
        F.col("identified.language").alias("lang_pred"),
        "identified.score",
        "identified.accepted",
    )
