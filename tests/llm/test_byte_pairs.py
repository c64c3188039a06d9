"""Byte-pair encoding against the tiktoken library, and decoding back to the same text."""

from __future__ import annotations

import os
from hashlib import sha256
from random import Random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from steerage.llm import byte_pairs

_LETTERS = Random(3).choices("abcdefghijklmnopqrstuvwxyz", k=3_000)
# Made-up odd texts: runs of one sign, white space of all kinds, marks, and other scripts.
ODD = [
    None, "", " ", "a", "\n\n\n", "don't  we'll\t\tstop 　 x", "<|endoftext|>", "-" * 2_001, "a" * 100_000, "aab" * 300,
    "".join(_LETTERS), "\x00\x1c\x85 ﻿", "é ½ ²Ⅷ १२३", "漢字かな交じり文" * 40, "🙂👩‍👩‍👧" * 9, "'S'll 'd", "Straße naïve",
]


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE))


@pytest.fixture(scope="module")
def library(ranks):
    tokens = byte_pairs.BytePairCoder(ranks).ids
    return tiktoken.Encoding("ranks", pat_str=byte_pairs.SPLIT, mergeable_ranks=tokens, special_tokens={})


def test_ids_and_bytes_match_the_library(spark, ranks, library):
    frame = spark.createDataFrame([(text, "kept") for text in ODD + ODD[4:6]], "text string, token_ids string").coalesce(1)
    coded = byte_pairs.decode_tokens(byte_pairs.encode_texts(frame, ranks), ranks).collect()
    assert [row.text for row in coded] == ODD + ODD[4:6]
    for row in coded:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    assert byte_pairs.encode_texts(frame.filter("false"), ranks).count() == 0


def test_small_blocks_change_nothing(ranks, library, monkeypatch):
    for name in ("MOST_KNOWN", "BLOCK_CHARACTERS", "BLOCK_TOKENS"):
        monkeypatch.setattr(byte_pairs, name, 7)
    coder = byte_pairs.BytePairCoder(ranks)
    rows = [np.frombuffer(packed, "<i4") for packed in coder.encode(ODD)]
    assert [row.tolist() for row in rows] == [library.encode_ordinary(text or "") for text in ODD]
    assert coder.decode(rows) == [(text or "").encode() for text in ODD]


def test_unknown_ids_are_an_error_and_null_stays_null(spark, ranks):
    frame = spark.createDataFrame([(None,), ([],)], "token_ids array<int>")
    assert [row.decoded for row in byte_pairs.decode_tokens(frame, ranks).collect()] == [None, b""]
    with pytest.raises(Exception, match="not in the vocabulary"):
        byte_pairs.BytePairCoder(ranks).decode([np.array([10**6], np.int32)])


def test_every_document_is_encoded(spark, small_dir, library):
    texts = dict(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit(""))).collect())
    found = byte_pairs.document_tokens(spark, small_dir).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = library.encode_ordinary(texts[row.doc_id])
        packed = np.array(ids, "<u4").tobytes()
        assert row.n_tokens == len(ids) and row.ids_sha256 == sha256(packed).hexdigest()
        assert row.decoded_sha256 == sha256(texts[row.doc_id].encode()).hexdigest()
