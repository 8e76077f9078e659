"""Writing and reading web archives (WARC 1.1) compressed with a Zstandard dictionary.

Each task writes one ``.warc.zst`` file. It trains a dictionary on the records
it is about to write, puts it in a leading skippable frame, and compresses every
record in a frame of its own, so that a reader can start at any record. Of
records with equal payloads of at least ``MIN_REVISIT_BYTES`` the one with the
smallest page_id is a ``response``; the others are ``revisit`` records without
payload that refer to it.

A file is written under a temporary name in the shared folder and renamed when
complete; the table of files that the write returns names only complete files,
so a task that runs twice leaves at most an unused file. NULL html is an empty
payload, a NULL url an empty target address, and a NULL page_id is kept as such
(it never is the response of other pages). A page that is given twice is a
response twice.
An empty table writes no file. Only page_id, url and html are read.
"""

from __future__ import annotations

import re
import struct
import uuid
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawledger.operators.joins import checked_broadcast
from pawledger.session import checkpointed, new_work_dir

MIN_REVISIT_BYTES = 100

# Bytes of records from which a file's dictionary is built, and its size at most.
# Longer records are trained on in slices, so that a few of them suffice.
TRAINING_BYTES = 8_000_000
DICTIONARY_BYTES = 64_000
SLICE_BYTES = 32_000

LEVEL = 3
DICTIONARY_FRAME = 0x184D2A5D  # the skippable frame that holds a .warc.zst file's dictionary
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURED = "1970-01-01T00:00:00Z"  # the tables carry no capture time

FILE_SCHEMA = "file string, records long"
RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(reference: str) -> int | None:
    number = reference.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def build_record(page_id: int | None, url: str, payload: bytes, digest: str, refers_to: int | None, revisit: bool) -> bytes:
    """One WARC record: headers, then the HTTP response, without its body for a revisit."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    safe_url = url.replace("\r", "%0D").replace("\n", "%0A")
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_id(page_id)}",
             f"WARC-Target-URI: {safe_url}", f"WARC-Date: {CAPTURED}", f"WARC-Payload-Digest: sha256:{digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        lines[2:2] = [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {record_id(refers_to)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """page_id, url, type, refers_to, payload size, digest and payload of a record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    refers_to = page_of(fields["WARC-Refers-To"]) if "WARC-Refers-To" in fields else None
    return (page_of(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"], refers_to, size,
            fields["WARC-Payload-Digest"].removeprefix("sha256:"), payload)


def train_dictionary(records: list[bytes]) -> bytes:
    """A Zstandard dictionary for the records, or nothing if they hold too little text to train one."""
    import zstandard

    samples = [record[at:at + SLICE_BYTES] for record in records for at in range(0, len(record), SLICE_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes() if len(samples) >= 8 else b""
    except zstandard.ZstdError:
        return b""


def write_archive(out, records) -> int:
    """Write records to an open binary file and return their number."""
    import zstandard

    head, size, records = [], 0, iter(records)
    for record in records:
        head.append(record)
        size += len(record)
        if size >= TRAINING_BYTES:
            break
    dictionary = train_dictionary(head)
    out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
    compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    written = 0
    for part in (head, records):
        for record in part:
            out.write(compressor.compress(record))
            written += 1
    return written


def read_archive(source):
    """The records of an open ``.warc.zst`` file, one at a time."""
    import zstandard

    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary frame")
    dictionary = source.read(size)
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    rest = b""
    while True:
        frame = decompressor.decompressobj()
        parts = []
        while not frame.eof:
            data = rest or source.read(1 << 20)
            rest = b""
            if not data:
                if parts:
                    raise EOFError("the archive ends inside a record")
                return
            parts.append(frame.decompress(data))
        rest = frame.unused_data
        yield b"".join(parts)


def arrow_uri(path: str) -> str:
    """The address under the scheme that Arrow knows; Spark's s3a and s3n name the same buckets as s3."""
    return re.sub(r"^s3[an]://", "s3://", path)


def open_folder(path: str):
    """The file system and plain path of a folder given as a path or URI."""
    from pyarrow import fs

    path = arrow_uri(path)
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def write_warc(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archive ``pages`` in ``folder`` (by default a new one under the shared folder); returns file and records."""
    folder = folder or new_work_dir(pages.sparkSession, "warc")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    described = (pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"))
                 .withColumn("digest", F.sha2("payload", 256)))
    # Only payloads that occur more than once need a reference.
    firsts = (described.filter(F.length("payload") >= MIN_REVISIT_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("pages")).filter("pages > 1 AND first_id IS NOT NULL")
              .select("digest", "first_id"))
    marked = described.join(checked_broadcast(firsts, materialize=True), "digest", "left")

    def write(batches):
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        name = f"{path}/{uuid.uuid4().hex}.warc.zst"

        def records():
            for batch in batches:
                columns = [batch.column(c) for c in ("page_id", "url", "payload", "digest", "first_id")]
                for row in range(batch.num_rows):
                    page_id, url, body, digest, first_id = (c[row].as_py() for c in columns)
                    revisit = first_id is not None and first_id != page_id
                    yield build_record(page_id, url, body, digest, first_id, revisit)

        some = records()
        first = next(some, None)
        if first is None:
            return
        with system.open_output_stream(name + ".part", compression=None) as out:
            written = write_archive(out, chain([first], some))
        system.move(name + ".part", name)
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([written], pa.int64())], ["file", "records"])

    # Computed once: the files named here are the ones that exist.
    return checkpointed(marked.select("page_id", "url", "payload", "digest", "first_id").mapInArrow(write, FILE_SCHEMA)
                        .withColumn("folder", F.lit(folder)))


def read_warc(files: DataFrame) -> DataFrame:
    """The records of archives named by ``write_warc``, one row per record; payload is NULL for revisits."""
    def read(batches):
        for batch in batches:
            for name, folder in zip(batch.column("file").to_pylist(), batch.column("folder").to_pylist(), strict=True):
                rows, held = [], 0
                with open_folder(folder)[0].open_input_stream(name, compression=None) as source:
                    for record in read_archive(source):
                        row = parse_record(record)
                        rows.append(row if row[2] == "response" else (*row[:6], None))
                        held += len(record)
                        if held > 16_000_000:
                            yield record_batch(rows)
                            rows, held = [], 0
                if rows:
                    yield record_batch(rows)

    return files.select("file", "folder").mapInArrow(read, RECORD_SCHEMA)


def record_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
