"""Conversations as training text, assembled column by column.

A turn becomes ``<|role|>`` and a line break, its text, then ``<|end|>`` and a
line break. Control strings inside a text, those of this template and of other
common ones, get a backslash after their first character (one more if they have
some already), which ``unescape`` takes away again. Spans of the assistant's
texts are returned beside the formatted text as the loss mask.

For a batch of turns the segment lengths and their cumulative offsets are
computed in numpy, and headers and contents are scattered into one preallocated
buffer that becomes the Arrow column; no turn is ever a Python string.

Turns are ordered by turn number, then role and text; NULL numbers come first.
NULL roles and texts are empty. Turns without a conv_id form one conversation.
Repeated rows are repeated turns. A conversation must fit in memory, as its
formatted text does. Only conv_id, turn, role and text are read.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawledger.llm.batches import group_starts, whole_groups

# The rest of each control string after its first character: <|...  <s> </s> [INST] [/INST] <<SYS>> <</SYS>>
CONTROL_REST = r"(?=\||/?s>|/?INST\]|</?SYS>>)"
ESCAPED = re.compile((r"([<\[]\\*)\\" + CONTROL_REST).encode())

HEAD, HEAD_END, TURN_END = b"<|", b"|>\n", b"<|end|>\n"
TURN = re.compile(rb"<\|([^|]*)\|>\n(.*?)<\|end\|>\n", re.S)

FORMATTED_SCHEMA = "conv_id long, formatted string, loss_spans array<struct<start: int, end: int>>"


def escape(text: F.Column) -> F.Column:
    return F.regexp_replace(text, r"([<\[]\\*)" + CONTROL_REST, r"$1\\")


def unescape(text: bytes) -> bytes:
    return ESCAPED.sub(rb"\1", text)


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column without NULLs, and its offsets into them."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All turns as one byte array, with the start of each turn and of each text in it."""
    parts = [HEAD, column_bytes(roles), HEAD_END, column_bytes(texts), TURN_END]
    lengths = np.stack([np.full(len(roles), len(p)) if isinstance(p, bytes) else np.diff(p[1]) for p in parts], axis=1)
    ends = np.cumsum(lengths.ravel()).reshape(lengths.shape)
    starts = ends - lengths
    out = np.empty(int(ends[-1, -1]), np.uint8)
    for place, part in enumerate(parts):
        if isinstance(part, bytes):
            out[starts[:, place, None] + np.arange(len(part))] = np.frombuffer(part, np.uint8)
        else:
            data, offsets = part
            out[np.repeat(starts[:, place] - offsets[:-1], lengths[:, place]) + np.arange(len(data))] = data
    return out, np.append(starts[:, 0], len(out)), starts[:, 3]


def format_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, formatted and loss_spans (byte ranges of the assistant's texts) of every conversation."""
    def form(batches):
        for batch in whole_groups(batches, ["conv_id"]):
            out, turn_starts, text_starts = assemble(batch.column("role"), batch.column("content"))
            first = group_starts(batch, ["conv_id"])
            offsets = turn_starts[np.append(first, batch.num_rows)]
            spoken = batch.column("loss").to_numpy(zero_copy_only=False)
            base = np.repeat(offsets[:-1], np.diff(np.append(first, batch.num_rows)))
            begin = (text_starts - base)[spoken]
            end = (turn_starts[1:] - len(TURN_END) - base)[spoken]
            spans = pa.StructArray.from_arrays([pa.array(begin, pa.int32()), pa.array(end, pa.int32())], ["start", "end"])
            counts = np.concatenate([[0], np.cumsum(spoken)])[np.append(first, batch.num_rows)]
            formatted = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id").take(pa.array(first)), formatted.cast(pa.string()),
                 pa.ListArray.from_arrays(pa.array(counts, pa.int32()), spans)], ["conv_id", "formatted", "loss_spans"])

    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    named = F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("|"), F.lit("%7C"))
    return (turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", named.alias("role"),
                         escape(text).alias("content"), (role == "assistant").alias("loss"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "content")
            .select("conv_id", "role", "content", "loss").mapInArrow(form, FORMATTED_SCHEMA))


def read_turns(formatted: bytes) -> list[tuple[bytes, bytes]]:
    """The roles and texts of a formatted conversation."""
    return [(role.replace(b"%7C", b"|").replace(b"%25", b"%"), unescape(text)) for role, text in TURN.findall(formatted)]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Sizes and digests of each formatted conversation's turns and of the text under its loss mask, read back from it."""
    def digest(batches):
        for batch in batches:
            rows = []
            for conv_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_spans")), strict=True):
                data = text.encode()
                turns = read_turns(data)
                spoken = b"".join(unescape(data[s["start"]:s["end"]]) for s in spans)
                rows.append((conv_id, len(turns), hashlib.sha256(b"".join(r + b"\n" + t + b"\n" for r, t in turns)).hexdigest(),
                             len(spoken.decode()), hashlib.sha256(spoken).hexdigest(), len(text)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)],
                                                 ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                        "loss_sha256 string, formatted_chars long")
