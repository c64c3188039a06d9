"""Score text quality with a factorisation machine over words, structure and metadata.

A text's features are its distinct words, hashed to buckets, statistics of its form, and
numeric metadata columns that the caller names, on a logarithmic scale (0 if missing).
The machine adds a weight for each feature and an interaction for each pair of features,
the dot product of two short vectors. All pairs together cost linear time: half the
difference between the square of a sum and the sum of squares.

It is fitted on at most ``MOST_LABELLED`` labelled documents, drawn by a hash of their id; every
text is then scored over its whole length. Rows that share an id count as one document, and
so do its repeated equal labels; labels without an id are left out. Null and blank texts score as texts without
words. If no text is labelled, or all have one label, the score is that label's share (0.5
without any). The result column replaces one of the same name.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from steerage.llm.text import alphanumeric_words

MOST_LABELLED = 8_000
BUCKETS = 1 << 15
RANK = 8
STEPS = 300
BATCH = 50
STEP = 0.1
DECAY = 1e-4
SEED = 7
ACCEPTED_FROM = 0.7
_FORM = 9
_UPPER = re.compile(rb"[A-Z]")
_DIGIT = re.compile(rb"[0-9]")
_MARK = re.compile(rb"[!-/:-@\[-`{-~]")
_STOP = re.compile(rb"[.,;:?]")


def word_and_form_features(text: bytes | None) -> tuple[np.ndarray, list[float]]:
    """The buckets of the distinct words, and the statistics of form."""
    text = text or b""
    words = alphanumeric_words(text)
    distinct = set(words)
    buckets = np.unique(np.fromiter((crc32(w) % BUCKETS for w in distinct), np.int64, len(distinct)))
    length, count = max(1, len(text)), max(1, len(words))
    marks, stops = len(_MARK.findall(text)), len(_STOP.findall(text))
    lines = text.split(b"\n")
    form = [
        1.0,
        min(1.0, np.log1p(len(words)) / 12),
        len(distinct) / count,
        min(1.0, sum(map(len, words)) / count / 20),
        len(_UPPER.findall(text)) / length,
        len(_DIGIT.findall(text)) / length,
        min(1.0, (marks - stops) / count),
        min(1.0, stops / count),
        len(set(lines)) / len(lines),
    ]
    return buckets, form


def numbered(buckets: np.ndarray, others: Sequence[float]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values: words share a length of one, and the other features follow them."""
    values = np.concatenate([np.full(len(buckets), 1 / np.sqrt(max(1, len(buckets)))), others])
    return np.concatenate([buckets, np.arange(BUCKETS, BUCKETS + len(others))]), values


class FactorisationMachine(NamedTuple):
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, numbers: np.ndarray, values: np.ndarray) -> float:
        scaled = self.factors[numbers] * values[:, None]
        pairs = 0.5 * (scaled.sum(0) ** 2 - (scaled**2).sum(0)).sum()
        return float(_sigmoid(self.bias + self.weights[numbers] @ values + pairs))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n_metadata: int = 0) -> FactorisationMachine:
    """Adaptive gradient descent on the logistic loss, in seeded order."""
    random = np.random.default_rng(SEED)
    share = float(np.clip(labels.mean() if len(labels) else 0.5, 1e-6, 1 - 1e-6))
    bias = np.log(share / (1 - share))
    weights = np.zeros(BUCKETS + _FORM + n_metadata)
    factors = random.normal(0, 0.01, (len(weights), RANK))
    if len(set(labels.tolist())) < 2:
        return FactorisationMachine(bias, weights, np.zeros_like(factors))
    seen_w, seen_v = np.full_like(weights, 1e-6), np.full_like(factors, 1e-6)
    for _ in range(-(-STEPS * BATCH // len(rows))):
        order = random.permutation(len(rows))
        for chosen in np.split(order, range(BATCH, len(order), BATCH)):
            numbers = np.concatenate([rows[k][0] for k in chosen])
            values = np.concatenate([rows[k][1] for k in chosen])
            sizes = np.array([len(rows[k][0]) for k in chosen])
            starts, owner = np.r_[0, np.cumsum(sizes)[:-1]], np.repeat(np.arange(len(chosen)), sizes)
            scaled = factors[numbers] * values[:, None]
            sums = np.add.reduceat(scaled, starts)
            pairs = 0.5 * (sums**2 - np.add.reduceat(scaled**2, starts)).sum(1)
            linear = np.add.reduceat(weights[numbers] * values, starts)
            error = ((_sigmoid(bias + linear + pairs) - labels[chosen]) / len(chosen))[owner] * values
            used, place = np.unique(numbers, return_inverse=True)
            slope = np.bincount(place, error) + DECAY * weights[used]
            by_factor = error[:, None] * (sums[owner] - scaled)
            bend = np.stack([np.bincount(place, by_factor[:, f]) for f in range(RANK)], 1) + DECAY * factors[used]
            seen_w[used] += slope**2
            seen_v[used] += bend**2
            weights[used] -= STEP * slope / np.sqrt(seen_w[used])
            factors[used] -= STEP * bend / np.sqrt(seen_v[used])
    return FactorisationMachine(bias, weights, factors)


def _metadata(names: Sequence[str]) -> Column:
    """Numeric columns between -1 and 1; values beyond e^20 count as that, missing ones as 0."""
    values = [F.nanvl(F.col(name).cast("double"), F.lit(None)) for name in names]
    scaled = [F.signum(v) * F.least(F.lit(1.0), F.log1p(F.abs(v)) / 20) for v in values]
    return F.array(*[F.coalesce(v, F.lit(0.0)) for v in scaled]).cast("array<double>")


@F.arrow_udf(T.BinaryType())
def _packed(texts: pa.Array) -> pa.Array:
    """The statistics of form as doubles, then the buckets in two bytes each."""
    rows = map(word_and_form_features, texts.to_pylist())
    return pa.array([np.array(form).tobytes() + buckets.astype(np.uint16).tobytes() for buckets, form in rows], pa.binary())


def fit_quality(
    df: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality", metadata: Sequence[str] = ()
) -> FactorisationMachine:
    """Fit on the documents of ``df`` that ``labels`` marks 0 or 1; other and missing labels are left out."""
    drawn = (
        labels.filter(F.col(label).isin(0, 1) & F.col(id).isNotNull())
        .select(F.col(id).alias("_id"), F.col(label).alias("_label"), F.xxhash64(id).alias("_order"))
        .distinct()
        .orderBy("_order", "_id", "_label")
        .limit(MOST_LABELLED)
    )
    # At most MOST_LABELLED short rows.
    documents = df.select(F.col(id).alias("_doc"), F.col(text).cast("binary").alias("_text"), _metadata(metadata).alias("_metadata"))
    sample = documents.join(F.broadcast(drawn), F.col("_doc") == F.col("_id"))
    # One row a document and label, so the driver gets a bounded number; two bytes a distinct word.
    rows = (
        sample.select("_order", "_id", "_label", F.struct(_packed("_text").alias("packed"), "_metadata").alias("_features"))
        .groupBy("_order", "_id", "_label")
        .agg(F.min("_features").alias("_features"))
        .select("_order", "_id", "_label", "_features.*")
        .toPandas()
        .sort_values(["_order", "_id", "_label"])
    )
    split = _FORM * 8
    features = [
        numbered(np.frombuffer(packed[split:], np.uint16).astype(np.int64), [*np.frombuffer(packed[:split]), *values])
        for packed, values in zip(rows["packed"], rows["_metadata"])
    ]
    return fit(features, rows["_label"].to_numpy(float), len(metadata))


def score_quality(
    df: DataFrame, machine: FactorisationMachine, text: str = "text", into: str = "score", metadata: Sequence[str] = ()
) -> DataFrame:
    """Add the probability that each text is of good quality; ``metadata`` as in the fit."""
    if len(machine.weights) != BUCKETS + _FORM + len(metadata):
        raise ValueError("the machine was fitted on another number of metadata columns")
    shared = df.sparkSession.sparkContext.broadcast(machine)

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        rows = zip(texts, metadata.to_pylist())
        found = ((word_and_form_features(text.as_py()), values) for text, values in rows)
        return pa.array([shared.value.score(*numbered(words, [*form, *values])) for (words, form), values in found], pa.float64())

    return df.withColumn(into, score(F.col(text).cast("binary"), _metadata(metadata)))


def with_held_out(df: DataFrame, id: str = "doc_id") -> DataFrame:
    """Mark a fixed quarter of the documents, whose labels no fit may use."""
    return df.withColumn("held_out", F.crc32(F.col(id).cast("string")) % 4 == 2)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, fitted on three quarters of the labels."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "n_chars")
    labels = with_held_out(spark.read.parquet(f"{data_dir}/labels.parquet")).filter(~F.col("held_out"))
    machine = fit_quality(documents, labels, metadata=["n_chars"])
    scored = score_quality(with_held_out(documents), machine, metadata=["n_chars"])
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= ACCEPTED_FROM).cast("int").alias("predicted"))
