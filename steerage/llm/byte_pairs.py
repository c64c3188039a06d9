"""Byte-level BPE with a public vocabulary: texts to token ids and back, exactly.

A pattern splits each text into pieces, and each piece is encoded on its own. One that is a
token as a whole gets that token's id. Any other starts as single bytes, and the leftmost of
its adjacent pairs with the lowest rank is contracted until no pair is a token. DuckDB does
this inside the tasks with one recursive query for many pieces: rows of (piece, position, id)
join the table of merges. Equal pairs of a piece are contracted together where their order
makes no difference, so long runs of a character take few steps. Decoding joins ids to the
vocabulary and aggregates their bytes in order.

Tasks forget the pieces of earlier blocks beyond ``MOST_KNOWN``, and blocks end after the text
that fills them, so that memory is bounded; texts of any length are encoded whole. A null text has no tokens, as an empty one. Special tokens are
not known: their strings are ordinary text. Rows and other columns stay as they are; the
result column replaces one of the same name. An id outside the vocabulary is an error.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Contractions, words with the blank before them, numbers, other signs, and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
MOST_KNOWN = 300_000
BLOCK_CHARACTERS = 2_000_000
BLOCK_TOKENS = 1_000_000

# A merged token is early if it can be part of one with a lower rank. Contracting several
# such pairs at once could then skip the lower rank, so only the leftmost is contracted.
_MERGES = """
CREATE TABLE merges AS
WITH cuts AS (
  SELECT id, hex, unnest(range(2, length(hex)::INT, 2)) AS cut FROM vocabulary
), pairs AS (
  SELECT a.id AS a, b.id AS b, c.id AS merged
  FROM cuts c JOIN vocabulary a ON a.hex = c.hex[:c.cut] JOIN vocabulary b ON b.hex = c.hex[c.cut + 1:]
)
SELECT *, merged IN (SELECT a FROM pairs WHERE merged < a UNION SELECT b FROM pairs WHERE merged < b) AS early
FROM pairs"""

# Every row knows its right neighbour; ``first`` packs the lowest rank and its leftmost position. The left token of a contracted pair disappears, the
# right one becomes the merged token, and the neighbour before them is told. In a run such as
# aaaa the pairs overlap, and every second one counts.
_CONTRACT = """
WITH RECURSIVE tokens(step, piece, pos, id, next_pos, next_id) AS (
  SELECT 0, * FROM pieces
  UNION ALL (
  WITH pairs AS (
    SELECT t.piece, t.pos, t.next_pos, m.merged, m.early, t.id = t.next_id AS twin
    FROM tokens t JOIN merges m ON m.a = t.id AND m.b = t.next_id
  ), best AS (
    SELECT piece, min(merged::BIGINT << 36 | pos) AS first FROM pairs GROUP BY piece
  ), lowest AS (
    SELECT p.*, p.pos = (b.first & 68719476735) AS leftmost FROM pairs p JOIN best b ON b.piece = p.piece AND b.first >> 36 = p.merged
  ), twins AS (
    SELECT *, row_number() OVER run AS place, lag(next_pos) OVER run IS DISTINCT FROM pos AS opens
    FROM lowest WHERE twin AND NOT early WINDOW run AS (PARTITION BY piece ORDER BY pos)
  ), hits AS (
    SELECT pos, next_pos, merged FROM lowest WHERE leftmost OR NOT (twin OR early)
    UNION
    SELECT pos, next_pos, merged
    FROM (SELECT *, max(place) FILTER (opens) OVER (PARTITION BY piece ORDER BY pos) AS opened FROM twins)
    WHERE (place - opened) % 2 = 0
  )
  SELECT t.step + 1, t.piece, t.pos, coalesce(l.merged, t.id), coalesce(r.next_pos, t.next_pos), coalesce(r.merged, t.next_id)
  FROM tokens t SEMI JOIN best b ON b.piece = t.piece
  LEFT JOIN hits l ON l.next_pos = t.pos
  LEFT JOIN hits r ON r.pos = t.next_pos
  ANTI JOIN hits gone ON gone.pos = t.pos)
)
SELECT piece, id FROM tokens JOIN (SELECT piece, max(step) AS step FROM tokens GROUP BY piece) USING (piece, step)
ORDER BY pos"""

_DECODE = """
SELECT doc, unhex(string_agg(coalesce(hex, error('an id is not in the vocabulary')), '' ORDER BY place)) AS said
FROM ids LEFT JOIN vocabulary USING (id) GROUP BY doc"""


def read_ranks(path: str) -> bytes:
    """The content of a rank file: lines of a token in base 64 and its rank, which is its id."""
    with open(path, "rb") as file:
        return file.read()


class BytePairCoder:
    """Encodes and decodes blocks of texts in this process."""

    def __init__(self, ranks: bytes):
        lines = map(bytes.split, ranks.splitlines())
        self.ids = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._bytes = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)
        self._known: dict[str, bytes] = {}
        self._split = regex.compile(SPLIT)
        self._db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        tokens = pa.table({"id": pa.array(self.ids.values(), pa.int32()), "hex": [token.hex() for token in self.ids]})
        self._query("CREATE TABLE vocabulary AS SELECT * FROM tokens", tokens=tokens)
        self._db.execute(_MERGES)

    def _query(self, sql: str, **tables: pa.Table) -> duckdb.DuckDBPyConnection:
        for name, table in tables.items():
            self._db.register(name, table)
        return self._db.execute(sql)

    def _contracted(self, pieces: list[bytes]) -> Iterator[bytes]:
        """The packed ids of each piece, none of which is empty."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids = self._bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        at = np.arange(len(ids))
        last = np.zeros(len(ids), bool)
        last[np.cumsum(sizes) - 1] = True
        columns = {
            "piece": np.repeat(np.arange(len(pieces)), sizes),
            "pos": at,
            "id": ids,
            "next_pos": pa.array(at + 1, mask=last),
            "next_id": pa.array(np.roll(ids, -1), mask=last),
        }
        found = self._query(_CONTRACT, pieces=pa.table(columns)).fetchnumpy()
        ends = np.cumsum(np.bincount(found["piece"], minlength=len(pieces))) * 4
        packed = np.asarray(found["id"]).astype("<u4").tobytes()
        return (packed[start:end] for start, end in zip([0, *ends], ends))

    def _learn(self, pieces: set[str]) -> None:
        """Encode pieces that were not met before."""
        split = []
        for piece in pieces:
            whole = self.ids.get(piece.encode())
            if whole is None:
                split.append(piece)
            else:
                self._known[piece] = whole.to_bytes(4, "little")
        if split:
            self._known.update(zip(split, self._contracted([piece.encode() for piece in split])))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids, packed as little-endian unsigned 32-bit integers."""
        out, block, size = [], [], 0
        for k, text in enumerate(texts, 1):
            block.append(self._split.findall(text or ""))
            size += len(text or "")
            if size >= BLOCK_CHARACTERS or k == len(texts):
                needed = set().union(*block)
                if len(self._known) > MOST_KNOWN:
                    self._known = {piece: self._known[piece] for piece in needed if piece in self._known}
                self._learn(needed.difference(self._known))
                out += [b"".join(map(self._known.__getitem__, pieces)) for pieces in block]
                block, size = [], 0
        return out

    def decode(self, rows: list[np.ndarray]) -> list[bytes]:
        """The bytes that each row of ids stands for."""
        out, block, size = [b""] * len(rows), [], 0
        for k, ids in enumerate(rows):
            block.append(k)
            size += len(ids)
            if size >= BLOCK_TOKENS or k == len(rows) - 1:
                docs = np.repeat(block, [len(rows[doc]) for doc in block])
                ids = np.concatenate([rows[doc] for doc in block])
                table = pa.table({"doc": docs, "place": np.arange(len(ids)), "id": ids})
                for doc, said in self._query(_DECODE, ids=table).fetchall():
                    out[doc] = said
                block, size = [], 0
        return out


@lru_cache(maxsize=1)
def _coder(ranks: bytes) -> BytePairCoder:
    return BytePairCoder(ranks)


def _rows(ids: pa.ListArray) -> list[np.ndarray | None]:
    return [row.values.to_numpy() if row.is_valid else None for row in ids]


def encode_texts(df: DataFrame, ranks: bytes, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add the token ids of each text."""

    @F.arrow_udf(T.ArrayType(T.IntegerType(), False))
    def encoded(texts: pa.Array) -> pa.Array:
        packed = _coder(ranks).encode(texts.to_pylist())
        ends = np.cumsum([0, *map(len, packed)]) // 4
        return pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(packed), "<i4"))

    return df.withColumn(into, encoded(text))


def decode_tokens(df: DataFrame, ranks: bytes, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the bytes that each row's token ids stand for; null ids give null."""

    @F.arrow_udf(T.BinaryType())
    def decoded(arrays: pa.Array) -> pa.Array:
        rows = _rows(arrays)
        said = _coder(ranks).decode([np.empty(0, np.int32) if row is None else row for row in rows])
        return pa.array([None if row is None else one for row, one in zip(rows, said)], pa.binary())

    return df.withColumn(into, decoded(ids))


@F.arrow_udf(T.BinaryType())
def _packed(arrays: pa.Array) -> pa.Array:
    return pa.array([None if row is None else row.astype("<u4").tobytes() for row in _rows(arrays)], pa.binary())


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, and digests of their ids and of what these decode to."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    tokens = decode_tokens(encode_texts(documents, ranks).drop("text"), ranks)
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(_packed("token_ids"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
