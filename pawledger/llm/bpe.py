"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file.

``encode_documents`` and ``decode_documents`` run inside Arrow batches. Whole
texts are encoded: a long text is cut into pieces of about ``PIECE_CHARS``
characters, but only before a blank that follows a non-blank. No match of the
split pattern spans such a place and none looks behind it, so the ids are those
of the uncut text; a text without such places stays in one piece. A run of
white space longer than a piece holds no such place, and the split pattern
cannot step back through millions of characters. It is one match of the
pattern, less its last character if more text follows, and is encoded as such.
Special tokens are never produced: their strings are ordinary text.

NULL and empty texts give an empty id list and empty decoded bytes. Only the
id and text columns are read, so other columns may have any name; repeated rows
are encoded once each.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pawledger.llm.batches import small_parts

# Contractions, letters, digits, other signs and white space, each with at most one leading blank.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The characters that the pattern takes as white space.
WHITE_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"

PIECE_CHARS = 100_000
SAFE_CUT = re.compile(r"(?<=\S)[ \n]")

_codecs: dict[int, object] = {}


def default_rank_file(folder: str | None = None) -> str:
    """The multilingual rank file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def read_rank_file(path: str) -> bytes:
    """The rank file's bytes (under 1 MB for a vocabulary of 50,000), to be sent to the executors."""
    with open(path, "rb") as file:
        return file.read()


def codec(rank_lines: bytes, pattern: str = SPLIT_PATTERN):
    """The tiktoken encoding for a rank file's content, built once per worker process and pattern."""
    import tiktoken

    key = hash((rank_lines, pattern))
    if key not in _codecs:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        _codecs[key] = tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    return _codecs[key]


def pieces(text: str, piece_chars: int = PIECE_CHARS) -> Iterator[str]:
    """Cut ``text`` at safe places into pieces of at least ``piece_chars`` characters (the last may be shorter)."""
    start = 0
    while len(text) - start > piece_chars:
        cut = SAFE_CUT.search(text, start + piece_chars)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def parts_and_runs(text: str, piece_chars: int = PIECE_CHARS) -> Iterator[tuple[str, bool]]:
    """The text in order, as pieces to be split by the pattern (False) and long runs of white space (True)."""
    start = 0
    for run in re.finditer(f"[{WHITE_SPACE}]{{{max(piece_chars, 2)},}}", text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        yield from ((piece, False) for piece in pieces(text[start:run.start()], piece_chars))
        yield text[run.start():end], True
        start = end
    yield from ((piece, False) for piece in pieces(text[start:], piece_chars))


def encode_text(rank_lines: bytes, text: str, piece_chars: int = PIECE_CHARS) -> np.ndarray:
    """Token ids of a whole text as unsigned 32-bit integers."""
    if len(text) <= piece_chars:
        return np.asarray(codec(rank_lines).encode_ordinary(text), dtype=np.uint32)
    return np.concatenate([np.asarray(codec(rank_lines, r"\s+" if run else SPLIT_PATTERN).encode_ordinary(part), dtype=np.uint32)
                           for part, run in parts_and_runs(text, piece_chars)])


def _shared_ranks(spark: SparkSession, rank_file: str | None):
    return spark.sparkContext.broadcast(read_rank_file(rank_file or default_rank_file()))


def encode_documents(docs: DataFrame, rank_file: str | None = None, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """doc_id and token_ids (array of int) of every document."""
    ranks = _shared_ranks(docs.sparkSession, rank_file)

    def encode(batches):
        for batch in small_parts(batches):
            ids = [encode_text(ranks.value, text.as_py() or "", piece_chars) for text in batch.column("text")]
            offsets = np.cumsum([0, *map(len, ids)])
            values = np.concatenate(ids).view(np.int32) if ids else np.empty(0, np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))],
                ["doc_id", "token_ids"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(encode, "doc_id long, token_ids array<int>")


def list_slices(column: pa.ListArray) -> Iterator[np.ndarray]:
    """The rows of an Arrow list column as numpy views, NULL as empty."""
    offsets = column.offsets.to_numpy()
    values = column.values.to_numpy(zero_copy_only=False)
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        yield values[start:end]


def decode_documents(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """doc_id, token_ids and the raw decoded bytes (``decoded``) of every encoded document."""
    ranks = _shared_ranks(encoded.sparkSession, rank_file)

    def decode(batches):
        encoding = codec(ranks.value)
        for batch in batches:
            decoded = [encoding.decode_bytes(ids.tolist()) for ids in list_slices(batch.column("token_ids"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("token_ids"), pa.array(decoded, pa.binary())],
                ["doc_id", "token_ids", "decoded"])

    return (encoded.select("doc_id", "token_ids")
            .mapInArrow(decode, "doc_id long, token_ids array<int>, decoded binary"))


def token_digests(decoded: DataFrame) -> DataFrame:
    """Per document the token count, the digest of its ids (little-endian, 32 bits each) and of its decoded bytes."""
    import hashlib

    def digest(batches):
        for batch in batches:
            ids = list(list_slices(batch.column("token_ids")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x) for x in ids], pa.int64()),
                 pa.array([hashlib.sha256(x.astype("<i4").tobytes()).hexdigest() for x in ids], pa.string()),
                 pa.array([hashlib.sha256(x.as_buffer() or b"").hexdigest() for x in batch.column("decoded")],
                          pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return decoded.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
