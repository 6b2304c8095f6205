"""Token-id files: one array of concatenated ids with Elias-Fano coded document boundaries.

A file holds documents in ascending ``doc_id`` order::

    "TIDS", version, bytes of an id (2 or 4)      header, little-endian
    file number, documents, of them without a doc_id, smallest doc_id, ids
    ids                                           of all documents, concatenated
    Elias-Fano sequence                           first id of each document, and the end
    Elias-Fano sequence                           doc_id less the smallest, where there is one
    "EFTK"                                        end mark

File numbers ascend with ``doc_id``, so the files in their order are one long array.  Any document of a
file is found from its number in constant time, without a table of 64-bit offsets.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallerflow.llm import elias_fano
from tallerflow.llm.binary_files import read_files, write_files
from tallerflow.llm.word_tokens import word_tokens
from tallerflow.session import materialize
from tallerflow.sources.tables import read_table

END_ID = 1
#: A file is closed at so many ids; one document is never split.
FILE_IDS = 1 << 23
ENDING = b"EFTK"
_HEAD = struct.Struct("<4sHHqqqqq")
VERSION = 1


def pack_file(number: int, doc_ids: list[int | None], ids: list[bytes]) -> bytes:
    """A file's bytes, but for the end mark.  ``ids``: each document's as little-endian 32-bit integers."""
    flat = np.frombuffer(b"".join(ids), "<u4")
    width = 2 if not len(flat) or flat.max() < 1 << 16 else 4
    bounds = np.concatenate(([0], np.cumsum([len(i) // 4 for i in ids])))
    known = [d for d in doc_ids if d is not None]
    least = known[0] if known else 0
    keys = np.array(known, np.int64).view(np.uint64) - np.array([least], np.int64).view(np.uint64)
    head = _HEAD.pack(b"TIDS", VERSION, width, number, len(doc_ids), len(doc_ids) - len(known), least, len(flat))
    return b"".join((head, flat.astype(f"<u{width}"), elias_fano.encode(bounds), elias_fano.encode(keys)))


class TokenFile:
    """A file that was read: ``number``, ``doc_ids``, and the ids of document ``i`` with ``[i]``."""

    def __init__(self, content: bytes) -> None:
        magic, version, width, self.number, count, unknown, least, size = _HEAD.unpack_from(content)
        if magic != b"TIDS" or version != VERSION or content[-4:] != ENDING:
            raise ValueError("not a complete token-id file")
        self.ids = np.frombuffer(content, f"<u{width}", size, _HEAD.size)
        at = _HEAD.size + size * width
        self.bounds = elias_fano.Sequence(memoryview(content)[at:])
        keys = elias_fano.Sequence(memoryview(content)[at + self.bounds.size:]).all()
        known = (keys + np.array([least], np.int64).view(np.uint64)).view(np.int64).tolist()
        self.doc_ids: list[int | None] = [None] * unknown + known
        assert len(self.doc_ids) == count

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __getitem__(self, i: int) -> np.ndarray:
        return self.ids[self.bounds[i] : self.bounds[i + 1]]


def write_token_files(documents: DataFrame, tokenizer_path: str, path: str | None = None, end_id: int = END_ID,
                      file_ids: int = FILE_IDS) -> str:
    """Encode ``text`` of ``documents``, end each with ``end_id`` and write the files; returns their folder.

    A null text is empty.  Rows without a ``doc_id`` come first; rows that share one keep their stored
    order.  An empty table gives no file.
    """
    ordered = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                               F.monotonically_increasing_id().alias("stored")) \
        .repartitionByRange("doc_id", "stored").sortWithinPartitions("doc_id", "stored").drop("stored")
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer_path)
        number = TaskContext.get().partitionId() << 32
        doc_ids: list[int | None] = []
        ids: list[bytes] = []
        size = 0

        def close() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"content": pa.array([pack_file(number, doc_ids, ids)], pa.binary())})

        for batch in batches:
            for doc_id, own in zip(batch["doc_id"].to_pylist(), tokens.encode(batch["text"].to_pylist()), strict=True):
                if size >= file_ids:
                    yield close()
                    number, doc_ids, ids, size = number + 1, [], [], 0
                doc_ids.append(doc_id)
                ids.append(own + end)
                size += len(ids[-1]) // 4
        if ids:
            yield close()

    return write_files(ordered.mapInArrow(pack, "content binary"), ENDING, path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``file``, ``place`` (of the document in its file), ``doc_id``, ``first`` (id in the file), ``ids`` (32-bit)."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                file = TokenFile(content.as_buffer().to_pybytes())
                bounds = file.bounds.all().astype(np.int64)
                for at in range(0, len(file), 1000):
                    part = bounds[at : at + 1001]
                    ids = pa.py_buffer(file.ids[part[0] : part[-1]].astype("<u4").tobytes())
                    offsets = pa.py_buffer((4 * (part - part[0])).astype(np.int32).tobytes())
                    count = len(part) - 1
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(count, file.number)), pa.array(np.arange(at, at + count)),
                        pa.array(file.doc_ids[at : at + count], pa.int64()), pa.array(part[:-1]),
                        pa.Array.from_buffers(pa.binary(), count, [None, offsets, ids]),
                    ], names=["file", "place", "doc_id", "first", "ids"])

    return read_files(spark, path).select("content") \
        .mapInArrow(unpack, "file long, place long, doc_id long, first long, ids binary")


def token_file_offsets(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the whole ``documents`` table as token-id files, and describe each document as read back from them.

    ``start`` counts the ids of all documents before it, across files.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = write_token_files(read_table(spark, data_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
    rows = read_token_files(spark, path).select(
        "file", "doc_id", "first", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    rows = materialize(rows, "token_rows")
    # One row for each file, so this order needs no more than one task.
    before = F.sum("n_ids").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("n_ids")) \
        .select("file", F.coalesce(before, F.lit(0)).alias("before"))
    return rows.join(files, "file").select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")
