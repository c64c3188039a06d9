"""Exact top-k search by inner product that skips vectors by their distances to pivots.

Every vector's distances to ``PIVOTS`` pivot vectors are computed once. For a query, the largest
difference between its own and a vector's pivot distances is a lower bound of their
distance, and so bounds their inner product from above. Vectors are evaluated in the order
of that bound until no bound reaches the k-th best score.

Components are scaled by ``SCALE`` and rounded down, so scores are exact whole numbers, and ties go
to the smaller id. Vectors that are null, or hold a null or non-finite component, take no
part. A shorter vector counts as filled up with zeros; scores beyond 64 bits are held at
the limit. Rows that repeat an id are vectors of their own, and each such query row gets
its own neighbours; rows with the query's id are never among them.

Queries are sent to the tasks in blocks of ``QUERY_BLOCK``, with one pass over all vectors each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from steerage.session import checkpoint_root

SCALE = 256
NEIGHBOURS = 5
QUERY_EVERY = 50
PIVOTS = 24
QUERY_BLOCK = 10_000
#: Candidates evaluated together before the bound is tested again.
_STRIDE = 128
_EXACT = 2.0**52
_LIMITS = -(2**63), 2**63 - 1


def whole_vectors(df: DataFrame, id: str, vector: str) -> DataFrame:
    """(id, vector) with scaled whole components as doubles, of the vectors that take part."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def whole(x: Column) -> Column:
        # Doubles beyond this size are whole already, and may not fit the result of floor().
        scaled = x.cast("double") * SCALE
        return F.when(F.abs(scaled) < _EXACT, F.floor(scaled).cast("double")).otherwise(scaled)

    scaled = F.transform(vector, whole)
    return df.filter(F.col(id).isNotNull() & F.coalesce(usable, F.lit(False))).select(
        F.col(id).alias("vec_id"), scaled.alias("vector")
    )


def _matrix(vectors: list, width: int = 0) -> np.ndarray:
    """Vectors as rows, filled up with zeros to the longest one."""
    width = max([width, *map(len, vectors)])
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors[:, None, :] - pivots[None]) ** 2).sum(2))


def _scores(vectors: np.ndarray, query: np.ndarray) -> list[int]:
    """Exact inner products: in doubles where they hold every sum, else in Python's integers."""
    if np.abs(vectors).max(initial=0) * np.abs(query).max(initial=0) * len(query) < _EXACT:
        return (vectors @ query).astype(np.int64).tolist()
    whole = [int(x) for x in query]
    return [min(max(sum(int(a) * b for a, b in zip(v, whole)), _LIMITS[0]), _LIMITS[1]) for v in vectors]


def nearest(
    query_id: int, query: np.ndarray, query_table: np.ndarray, ids: np.ndarray, vectors: np.ndarray, table: np.ndarray,
    squares: np.ndarray, best: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """The best (-score, id) among ``best`` and the given vectors, but the query's own."""
    with np.errstate(invalid="ignore", over="ignore"):
        apart = np.abs(table - query_table).max(1)
        own = query @ query
        # The slack covers the rounding of distances, so that no bound is too low.
        bounds = (squares + own - apart**2) / 2 + 1e-9 * (squares + own) + 1e-6
    # Squares of huge components overflow. Such a vector has no bound and is always evaluated.
    bounds[np.isnan(bounds)] = np.inf
    order = np.argsort(-bounds)
    for at in range(0, len(order), _STRIDE):
        chosen = order[at : at + _STRIDE]
        if len(best) == NEIGHBOURS and bounds[chosen[0]] < -best[-1][0]:
            break
        chosen = chosen[ids[chosen] != query_id]
        found = [(-score, int(k)) for score, k in zip(_scores(vectors[chosen], query), ids[chosen])]
        best = sorted(best + found)[:NEIGHBOURS]
    return best


def _blocks(queries: DataFrame) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """The number of each block's first query row, and the rows' ids, vectors and pivot distances."""
    rows, first = queries.toLocalIterator(), 0
    while block := list(islice(rows, QUERY_BLOCK)):
        yield first, np.array([r.vec_id for r in block]), _matrix([r.vector for r in block]), _matrix([r.distances for r in block])
        first += len(block)


def search_vectors(queries: DataFrame, vectors: DataFrame, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score) of the nearest ``NEIGHBOURS`` vectors of each query."""
    spark = vectors.sparkSession
    checkpoint_root(spark)
    context = spark.sparkContext
    whole = whole_vectors(vectors, id, vector)
    pivots = context.broadcast(_matrix([r.vector for r in whole.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()]))

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def distances(column: pa.Array) -> pa.Array:
        rows = _matrix(column.to_pylist(), pivots.value.shape[1])
        marks = np.pad(pivots.value, ((0, 0), (0, rows.shape[1] - pivots.value.shape[1])))
        return pa.array(list(_distances(rows, marks)), pa.list_(pa.float64()))

    table = whole.withColumn("distances", distances("vector")).checkpoint()
    asked = whole_vectors(queries, id, vector).withColumn("distances", distances("vector"))
    kind = "query_row long, query_id long, vec_id long, score long"
    found = spark.createDataFrame([], kind)
    for block in _blocks(asked):
        found = found.union(table.mapInArrow(_search(context.broadcast(block)), kind))
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= NEIGHBOURS)
        .select("query_id", "rank", "vec_id", "score")
    )


def _search(shared):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, query_ids, queries, tables = shared.value
        best: list[list[tuple[int, int]]] = [[] for _ in query_ids]
        for batch in batches:
            ids = batch.column("vec_id").to_numpy()
            vectors = _matrix(batch.column("vector").to_pylist(), queries.shape[1])
            wide = np.pad(queries, ((0, 0), (0, vectors.shape[1] - queries.shape[1])))
            table, squares = _matrix(batch.column("distances").to_pylist()), (vectors**2).sum(1)
            for k, query_id in enumerate(query_ids):
                best[k] = nearest(query_id, wide[k], tables[k], ids, vectors, table, squares, best[k])
        rows = [(k, int(q), i, -score) for k, (q, found) in enumerate(zip(query_ids, best), first) for score, i in found]
        names = ["query_row", "query_id", "vec_id", "score"]
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], pa.int64()) for c in range(4)], names=names)

    return search


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most similar embeddings of every fiftieth one."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    return search_vectors(embeddings.filter(F.col("vec_id") % QUERY_EVERY == 0), embeddings)
