"""Files of token ids from which single documents can be read.

A file is a sequence of independent zstandard frames, one for each document's
ids (little-endian unsigned 32-bit), followed by two skippable frames: the
documents' ids, and a seek table with each frame's compressed size, plain size
and checksum.  This is the public zstandard seekable format, so plain zstandard
tools can unpack a file whole.  A reader finds a document in the tables and
unpacks that frame alone.

Spark's text writer stores the files, so they can lie in any store that Spark
reaches and appear only when their task has succeeded.  It ends every record
with a separator; a file is one record, and the seek table's closing magic
number is that separator.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise import session
from ratewise.llm.encoding import WORD_LEVEL, encoder, slices, tokenizer_file
from ratewise.llm.storage import small_batches

INDEX_MAGIC, TABLE_MAGIC, CLOSING_MAGIC = 0x184D2A5D, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
CLOSING = struct.pack("<I", CLOSING_MAGIC)
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
DOCUMENT = np.dtype([("doc_id", "<i8"), ("null", "<i8")])


def _checksum(plain: bytes) -> int:
    return xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF


class FileBuilder:
    """Collects documents and gives a file's bytes, all but the closing magic number."""

    def __init__(self):
        self.packer = zstandard.ZstdCompressor(level=1)
        self.clear()

    def clear(self) -> None:
        self.frames, self.entries, self.documents, self.size = [], [], [], 0

    def add(self, doc_id: int | None, plain: bytes) -> None:
        frame = self.packer.compress(plain)
        self.frames.append(frame)
        self.entries.append((len(frame), len(plain), _checksum(plain)))
        self.documents.append((doc_id or 0, doc_id is None))
        self.size += len(frame)

    def finish(self, part: int, nth: int) -> bytes:
        index = struct.pack("<II", part, nth) + np.array(self.documents, DOCUMENT).tobytes()
        table = np.array(self.entries, ENTRY).tobytes() + struct.pack("<IB", len(self.entries), HAS_CHECKSUMS)
        out = b"".join([
            *self.frames, struct.pack("<II", INDEX_MAGIC, len(index)), index,
            struct.pack("<II", TABLE_MAGIC, len(table) + len(CLOSING)), table,
        ])
        self.clear()
        return out


class TokenFile:
    """Reads a file's tables, and single documents on request."""

    def __init__(self, content: bytes):
        self.content = content
        count, _, magic = struct.unpack("<IBI", content[-9:])
        if magic != CLOSING_MAGIC:
            raise ValueError("not a token file: its closing magic number is missing")
        table = len(content) - 9 - count * ENTRY.itemsize
        self.entries = np.frombuffer(content, ENTRY, count, table)
        index = table - 8 - count * DOCUMENT.itemsize
        self.documents = np.frombuffer(content, DOCUMENT, count, index)
        self.part, self.nth = struct.unpack("<II", content[index - 8 : index])
        self.ends = np.cumsum(self.entries["packed"], dtype=np.int64)
        self.unpacker = zstandard.ZstdDecompressor()

    def doc_ids(self) -> list[int | None]:
        return [None if d["null"] else int(d["doc_id"]) for d in self.documents]

    def tokens(self, i: int) -> bytes:
        entry, end = self.entries[i], int(self.ends[i])
        plain = self.unpacker.decompress(self.content[end - int(entry["packed"]) : end])
        if _checksum(plain) != entry["checksum"]:
            raise ValueError(f"frame {i} of part {self.part} is damaged: its checksum differs")
        return plain


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 2,
                      file_bytes: int = 8 << 20) -> None:
    """Write the ids of ``docs`` (``doc_id, text``), each ended by ``end_id``, as files in ``folder``.

    Documents follow each other by ascending id, nulls first, equal ids by a
    hash of their text.  A null text is an empty one.  A file closes when it
    reaches ``file_bytes``.  An empty table gives a folder without documents.
    """
    small_batches(docs.sparkSession)
    path, end = tokenizer or tokenizer_file(WORD_LEVEL), np.array([end_id], "<u4").tobytes()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, nth, file = TaskContext.get().partitionId(), 0, FileBuilder()
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for s in slices(texts, 8_000_000):
                for doc_id, raw in zip(ids[s], encoder(path).encode(texts[s])):
                    file.add(doc_id, raw + end)
                    if file.size >= file_bytes:
                        yield pa.RecordBatch.from_pydict({"file": [file.finish(part, nth)]})
                        nth += 1
        if file.frames:
            yield pa.RecordBatch.from_pydict({"file": [file.finish(part, nth)]})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    files = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(build, "file binary")
    (
        files.select(F.col("file").cast("string"))
        .write.option("maxRecordsPerFile", 1)
        .option("encoding", "ISO-8859-1")
        .option("lineSep", CLOSING.decode("ISO-8859-1"))
        .text(folder)
    )


def read_token_files(spark: SparkSession, folder: str, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """Documents of ``folder``, or only those of ``doc_ids``.

    Returns ``doc_id, start, n_tokens, ids_crc32`` and ``tokens``, the ids'
    bytes, of which the checksum is.  ``start`` counts the ids of all documents before it, in the order written.
    Frames of other documents stay packed.
    """
    wanted = None if doc_ids is None else frozenset(doc_ids)
    contents = spark.read.format("binaryFile").load(folder).where("length > 0").select("content")

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                f = TokenFile(content.as_py())
                yield pa.RecordBatch.from_pydict(
                    {"part": [f.part], "nth": [f.nth], "n": [int(f.entries["plain"].sum(dtype=np.int64)) // 4]})

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                f = TokenFile(content.as_py())
                starts = np.cumsum(f.entries["plain"], dtype=np.int64) // 4 - f.entries["plain"] // 4
                at = [i for i, d in enumerate(f.doc_ids()) if wanted is None or d in wanted]
                ids = f.doc_ids()
                for k in range(0, len(at), 2000):
                    some = at[k : k + 2000]
                    tokens = [f.tokens(i) for i in some]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([f.part] * len(some)), pa.array([f.nth] * len(some)),
                        pa.array([ids[i] for i in some], pa.int64()), pa.array(starts[some]),
                        pa.array([len(t) // 4 for t in tokens]), pa.array([zlib.crc32(t) for t in tokens]),
                        pa.array(tokens, pa.binary()),
                    ], names=["part", "nth", "doc_id", "in_file", "n_tokens", "ids_crc32", "tokens"])

    # One row a file: a running total over them fits one task.
    order = Window.orderBy("part", "nth").rowsBetween(Window.unboundedPreceding, -1)
    files = contents.mapInArrow(totals, "part long, nth long, n long").select(
        "part", "nth", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("before"))
    found = contents.mapInArrow(documents,
        "part long, nth long, doc_id long, in_file long, n_tokens long, ids_crc32 long, tokens binary")
    return found.join(files, ["part", "nth"]).select(
        "doc_id", (F.col("before") + F.col("in_file")).alias("start"), "n_tokens", "ids_crc32", "tokens")


def document_token_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """All documents written as token files and read back: place, length and checksum of each."""
    session.prepare(spark)
    writer = session.TableWriter(spark, "token_files")
    folder = writer.path("files")
    write_token_files(session.read_table(spark, table_dir, "documents"), folder)
    return read_token_files(spark, folder).drop("tokens")
