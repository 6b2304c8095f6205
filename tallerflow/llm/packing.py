"""Packing of documents into training sequences by multiway differencing.

Documents become pieces of at most a quarter of a sequence, but for long ones, whose full sequences are cut
off first.  The pieces of a group go to as many windows as their tokens need.  Every piece starts as a
partition with one filled window; again and again the two partitions with the largest differences between
their windows are merged, the fullest windows of one with the emptiest of the other (Karmarkar and Karp).
The result is a set of near-equal windows.  When one exceeds the capacity, the number of windows rises.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallerflow.llm.word_tokens import word_tokens
from tallerflow.sources.tables import read_table

CAPACITY = 4096
END_ID = 2
#: A group is packed as soon as its pieces fill so many windows, which bounds the memory of a task.
GROUP_WINDOWS = 512

SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def difference(sizes: list[int], windows: int) -> np.ndarray:
    """Spread ``sizes`` over ``windows`` with near-equal sums; returns the window of each size."""
    count = len(sizes)
    heap: list[tuple[int, int, np.ndarray]] = []
    for i, size in enumerate(sizes):
        sums = np.zeros(windows, np.int64)
        sums[-1] = size
        heap.append((-size, i, sums))
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        _, a, left = heapq.heappop(heap)
        _, b, right = heapq.heappop(heap)
        # Sums ascend on both sides, so the right side is turned round.
        merged = left + right[::-1]
        order = np.argsort(merged, kind="stable")
        merged = merged[order]
        merges.append((a, b, order))
        heapq.heappush(heap, (int(merged[0] - merged[-1]), count + len(merges) - 1, merged))
    # From the last merge back: where the windows of each partition ended up.
    ends = {heap[0][1]: np.arange(windows)} if heap else {}
    for i in range(len(merges) - 1, -1, -1):
        a, b, order = merges[i]
        own = np.empty(windows, np.int64)
        own[order] = ends.pop(count + i)
        ends[a], ends[b] = own, own[::-1]
    return np.array([ends[i][-1] for i in range(count)], np.int64)


def fill_windows(sizes: list[int], capacity: int = CAPACITY) -> np.ndarray:
    """The window of each size, with no window above ``capacity`` and as few windows as differencing allows."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        window = difference(sizes, windows)
        if not len(sizes) or np.bincount(window, sizes).max() <= capacity:
            return window
        windows += 1


def pack_documents(documents: DataFrame, tokenizer_path: str, end_id: int = END_ID, capacity: int = CAPACITY,
                   group_windows: int = GROUP_WINDOWS) -> DataFrame:
    """Encode ``text`` of ``documents``, end each with ``end_id`` and pack all ids into sequences.

    Returns a row for each piece: ``doc_id``, ``start`` (ids of its document before it), ``length``,
    ``doc_tokens`` (of the whole document), ``sequence_id``, ``offset`` (in the sequence) and ``ids``
    (little-endian 32-bit integers).  Every id lies in exactly one piece and no sequence exceeds
    ``capacity``.  A null or empty text is its end id alone.  Rows are packed one by one, so repeated rows
    and rows without a ``doc_id`` are kept; other columns are ignored.  Each input partition is packed on
    its own and nothing is shuffled: hand over a stored table, so that a repeated task sees the same rows.
    """
    end = np.array([end_id], "<u4").tobytes()
    most = max(1, capacity // 4)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer_path)
        sequence = TaskContext.get().partitionId() << 32
        rows: list[tuple] = []
        pieces: list[tuple[int | None, int, int, bytes]] = []
        size = 0

        def group() -> pa.RecordBatch:
            nonlocal sequence, rows, pieces, size
            if pieces:
                lengths = [len(p[3]) // 4 for p in pieces]
                window = fill_windows(lengths, capacity)
                filled = np.zeros(int(window.max()) + 1, np.int64)
                for (doc_id, start, total, ids), at, length in zip(pieces, window.tolist(), lengths, strict=True):
                    rows.append((doc_id, start, length, total, sequence + at, int(filled[at]), ids))
                    filled[at] += length
                sequence += len(filled)
            columns = list(zip(*rows, strict=True))
            rows, pieces, size = [], [], 0
            kinds = [pa.int64()] * 6 + [pa.binary()]
            names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), tokens.encode(batch["text"].to_pylist()), strict=True):
                ids += end
                total = len(ids) // 4
                full = total // capacity * capacity
                for start in range(0, full, capacity):
                    rows.append((doc_id, start, capacity, total, sequence, 0, ids[4 * start : 4 * (start + capacity)]))
                    sequence += 1
                parts = -(-(total - full) // most)
                cuts = [full + (total - full) * i // parts for i in range(parts + 1)] if parts else []
                for start, stop in zip(cuts, cuts[1:], strict=False):
                    pieces.append((doc_id, start, total, ids[4 * start : 4 * stop]))
                size += total
                if size >= group_windows * capacity:
                    yield group()
        if rows or pieces:
            yield group()

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of the packed ``documents`` table with a digest of its ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
