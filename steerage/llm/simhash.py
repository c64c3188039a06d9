"""Group near-duplicate texts whose SimHash fingerprints differ in few bits.

A fingerprint bit is set if more than half of a text's three-word shingle hashes have it.
Texts are linked when at most ``MOST_BITS`` of 64 bits differ, and a component holds all
texts that links connect. A text of fewer than three words is one shingle; a null or
blank text has fingerprint zero and is linked like any other.

Copies of one fingerprint count once. Two fingerprints within two bits agree on two of
their four 16-bit blocks, so only fingerprints that share such a pair of blocks are
compared. Their Hamming distances to ``PIVOTS`` reference fingerprints are computed once; a
pair whose distances to any reference differ by more than ``MOST_BITS`` is discarded, and
the exact distance decides the rest. A crowd of more than ``CROWD`` fingerprints on one
pair of blocks, as very many near copies make, is not compared pair by pair. There each
fingerprint also stands under every value one bit away from it: two are linked exactly if
they meet under a value, and at most 33 can meet there.

Rows that repeat an id are compared like other rows. The columns ``fingerprint`` and
``component_id`` replace those of the same names.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from steerage.llm.text import spaced_words
from steerage.session import checkpoint_root

SHINGLE_WORDS = 3
MOST_BITS = 2
HASH_SEED = 42
PIVOTS = 32
PIVOT_SEED = 11
CROWD = 1_000
_BLOCK_BITS = 16
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_REFERENCES = np.random.default_rng(PIVOT_SEED).integers(0, 2**64, PIVOTS, dtype=np.uint64)


def fingerprint(text: bytes | None) -> int:
    """The SimHash of a text, as a signed 64-bit number."""
    words = spaced_words(text)
    if not words:
        return 0
    shingles = zip(*[words[k:] for k in range(SHINGLE_WORDS)]) if len(words) >= SHINGLE_WORDS else [words]
    count = max(1, len(words) - SHINGLE_WORDS + 1)
    hashed = map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), map(b" ".join, shingles))
    octets = np.fromiter(hashed, "<u8", count).view(np.uint8).reshape(count, 8)
    ones = np.concatenate([np.bincount(octets[:, k], minlength=256) @ _BYTE_BITS for k in range(8)])
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


@F.arrow_udf(T.LongType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array([fingerprint(text.as_py()) for text in texts], pa.int64())


def close_pairs(values: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of distinct fingerprints within ``MOST_BITS`` bits: pivot distances first, then exact."""
    values = np.sort(values.view(np.uint64))
    table = np.bitwise_count(values[:, None] ^ _REFERENCES).astype(np.int8)
    pairs = []
    for k in range(len(values) - 1):
        left = np.arange(k + 1, len(values))
        for pivot in range(PIVOTS):
            if not len(left):
                break
            left = left[np.abs(table[left, pivot] - table[k, pivot]) <= MOST_BITS]
        left = left[np.bitwise_count(values[left] ^ values[k]) <= MOST_BITS]
        pairs += [(int(values[k].view(np.int64)), int(other)) for other in values[left].view(np.int64)]
    return pairs


_PAIRS = T.ArrayType(T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())]))


@F.arrow_udf(_PAIRS)
def _close_pairs(groups: pa.Array) -> pa.Array:
    found = [[{"a": a, "b": b} for a, b in close_pairs(np.array(g.as_py(), np.int64))] for g in groups]
    return pa.array(found, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``MOST_BITS`` bits of each other."""
    blocks = [((1 << _BLOCK_BITS) - 1) << _BLOCK_BITS * k for k in range(4)]
    masks = [a | b for a, b in combinations(blocks, 2)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    value = F.col("fingerprint")
    keyed = distinct.select(
        value, F.posexplode(F.array(*[value.bitwiseAND(F.lit(mask)) for mask in signed])).alias("_pair", "_shared")
    )
    sizes = keyed.groupBy("_pair", "_shared").agg(F.count(F.lit(1)).alias("_size")).filter("_size > 1")
    together = keyed.join(sizes, ["_pair", "_shared"]).checkpoint()
    compared = (
        together.filter(F.col("_size") <= CROWD)
        .groupBy("_pair", "_shared")
        .agg(F.collect_list("fingerprint").alias("_group"))
        .select(F.explode(_close_pairs("_group")).alias("_link"))
        .select("_link.a", "_link.b")
    )
    bits = [F.lit(1 << k if k < 63 else -(1 << 63)) for k in range(64)]
    free = F.filter(F.array(*bits), lambda bit: bit.bitwiseAND(F.get(F.array(*map(F.lit, signed)), F.col("_pair"))) == 0)
    met = (
        together.filter(F.col("_size") > CROWD)
        .select("_pair", value, F.explode(F.concat(F.array(F.lit(0).cast("long")), free)).alias("_bit"))
        .groupBy("_pair", value.bitwiseXOR(F.col("_bit")).alias("_value"))
        .agg(F.collect_list("fingerprint").alias("_group"))
        .filter(F.size("_group") > 1)
        .select(F.array_min("_group").alias("a"), F.explode("_group").alias("b"))
        .filter("a != b")
    )
    return compared.unionByName(met).distinct()


def _priority(node: str, turn: int) -> Column:
    return F.struct(F.xxhash64(F.col(node), F.lit(turn)).alias("hash"), F.col(node).alias("node"))


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node, where connected nodes share a root.

    In each round every node joins its neighbour (or itself) of the smallest seeded hash,
    and links between nodes that joined the same one vanish. Each round leaves only a
    fraction of the nodes, whatever the shape of the component.
    """
    links = links.select("a", "b").checkpoint()
    roots = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("root", F.col("node")).checkpoint()
    turn = 0
    while not links.isEmpty():
        turn += 1
        both = links.union(links.select("b", "a"))
        chosen = (
            both.groupBy("a")
            .agg(F.min(_priority("b", turn)).alias("_best"))
            .select(F.col("a").alias("_from"), F.least("_best", _priority("a", turn)).getField("node").alias("_to"))
            .checkpoint()
        )
        roots = (
            roots.join(chosen, roots.root == chosen._from, "left")
            .select("node", F.coalesce("_to", "root").alias("root"))
            .checkpoint()
        )
        moved = links.join(chosen, links.a == chosen._from).select(F.col("_to").alias("a"), "b")
        links = (
            moved.join(chosen, moved.b == chosen._from)
            .select(F.least("a", "_to").alias("a"), F.greatest("a", "_to").alias("b"))
            .filter("a != b")
            .distinct()
            .checkpoint()
        )
    return roots


def near_duplicate_components(df: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, fingerprint, component_id) for every row; the component is named by its smallest id."""
    checkpoint_root(df.sparkSession)
    printed = df.select(id, _fingerprints(F.col(text).cast("binary")).alias("fingerprint")).checkpoint()
    distinct = printed.groupBy("fingerprint").agg(F.min(id).alias("_first")).checkpoint()
    roots = connected(fingerprint_links(distinct))
    named = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "_first", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = named.groupBy("root").agg(F.min("_first").alias("component_id"))
    components = named.join(smallest, "root").select(F.col("fingerprint").alias("_value"), "component_id").checkpoint()
    return printed.join(components, printed.fingerprint == components._value).drop("_value")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate component of every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicate_components(documents).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
