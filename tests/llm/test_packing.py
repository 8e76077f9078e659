"""Packing documents into token sequences, against the whole texts' ids and the rules of a sequence."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from pawledger.llm import packing, queries

# Made up for the test: contractions, digits, signs, accents, decomposed letters, odd blanks and special names.
ODD_TEXTS = [None, "", " \t\n ", "It's 2024, isn't it?", "DON'T 'stop' 'S 've--x", "éÉ é ÀΣ ΟΔΟΣ İ ß ﬁ",
             "a b c\x1cd\x85e​f", "<|endoftext|> x", "a_b__c #$%&*|", "日本語 テスト", "x" * 9000, "word " * 9000]


@pytest.fixture(scope="module")
def tokenizer():
    whole = Tokenizer.from_file(packing.default_tokenizer_file())
    whole.encode_special_tokens = True
    return whole


def whole_ids(tokenizer, text) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]


def test_pieces_hold_the_ids_of_the_whole_text(spark, tokenizer):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string").selectExpr("*", "1 AS length")
    found = {}
    for row in sorted(packing.token_pieces(docs, window=64).collect(), key=lambda r: r["start"]):
        assert row["start"] == len(found.setdefault(row["doc_id"], [])) and row["length"] == len(row["token_ids"]) <= 64
        found[row["doc_id"]] += row["token_ids"]
    assert found == {i: whole_ids(tokenizer, t) for i, t in enumerate(ODD_TEXTS)}


def check_sequences(rows, window):
    ends = {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert not ends or max(ends.values()) <= window
    assert sorted(ends) == list(range(len(ends)))
    return len(ends)


def test_sequences_have_no_gaps_and_little_padding(spark):
    rng = np.random.default_rng(3)
    lengths = np.minimum(512, np.exp(rng.normal(4.5, 1, 20_000)).astype(int) + 1).tolist() + [77] * 10_000
    pieces = spark.createDataFrame([(None if i % 50 == 0 else i // 2, x, "kept") for i, x in enumerate(lengths)],
                                   "doc_id long, length long, offset string").repartition(7)
    rows = packing.pack_pieces(pieces, window=512).collect()
    assert sorted(r["length"] for r in rows) == sorted(lengths)
    assert check_sequences(rows, 512) * 512 < 1.01 * sum(lengths)
    assert packing.pack_pieces(pieces.limit(0)).count() == 0


def test_least_squares_meets_the_optimality_conditions():
    rng = np.random.default_rng(4)
    for _ in range(20):
        a, b = rng.integers(0, 3, (8, 15)).astype(float), rng.integers(0, 50, 8).astype(float)
        x = packing.non_negative_least_squares(a, b)
        gradient = a.T @ (b - a @ x)
        assert x.min() >= 0 and gradient.max() < 1e-6 and np.abs(gradient[x > 0]).max(initial=0) < 1e-6


def test_given_documents_are_packed_whole(spark, data_root, tokenizer):
    data_dir = os.path.join(data_root, "sf0.001")
    rows = queries.packed_sequences(spark, data_dir).collect()
    expected = {}
    for doc in queries.read(spark, data_dir, "documents").select("doc_id", "text").collect():
        ids = whole_ids(tokenizer, doc["text"])
        for start in range(0, len(ids), 4096):
            piece = np.array(ids[start:start + 4096], "<u4")
            expected[doc["doc_id"], start] = (len(piece), zlib.crc32(piece), len(ids))
    assert {(r["doc_id"], r["start"]): (r["length"], r["ids_crc32"], r["doc_tokens"]) for r in rows} == expected
    assert len(rows) == len(expected)
    assert check_sequences(rows, 4096) * 4096 < 1.05 * sum(r["length"] for r in rows)
