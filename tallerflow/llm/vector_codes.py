"""Short codes for vectors: every part of a vector is replaced by the nearest entry of that part's codebook.

The nearest entry is found by equal-average search.  Entries are sorted by the sum of their components, and
the search goes outward from the part's own sum.  Two vectors of ``d`` components whose sums differ by ``g``
are at least ``g * g / d`` apart (squared), so the search ends once that exceeds the best distance found.
All numbers are integers, so results don't depend on how the table is divided among tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallerflow.session import materialize
from tallerflow.sources.tables import read_table

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
#: Numbers are held to this over the length of a part, so that squared distances fit 64 bits.
LIMIT = 1 << 30


class VectorCodes(NamedTuple):
    """``codes``: a row for each vector; ``codebooks``: the entries of each part as integers."""

    codes: DataFrame
    codebooks: list[np.ndarray]


def nearest_entries(vectors: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry of ``book`` for each row of ``vectors``, and the squared distance.

    Of entries at the same distance the first counts.
    """
    order = np.argsort(book.sum(axis=1), kind="stable")
    sums, own, width = book.sum(axis=1)[order], vectors.sum(axis=1), vectors.shape[1]
    far = np.iinfo(np.int64).max
    index, best = np.zeros(len(vectors), np.int64), np.full(len(vectors), far // width)
    rows = np.arange(len(vectors))
    above = np.searchsorted(sums, own)
    below = above - 1
    while len(rows):
        down = np.where(below >= 0, own[rows] - sums[below], far)
        up = np.where(above < len(sums), sums[np.minimum(above, len(sums) - 1)] - own[rows], far)
        # The nearer side is looked at first, so once it is too far, the other one is too.
        gap = np.minimum(down, up)
        going = gap < far
        going[going] = gap[going] ** 2 <= best[rows[going]] * width
        rows, above, below, lower = rows[going], above[going], below[going], (down <= up)[going]
        entry = order[np.where(lower, below, above)]
        distance = ((vectors[rows] - book[entry]) ** 2).sum(axis=1)
        better = (distance < best[rows]) | ((distance == best[rows]) & (entry < index[rows]))
        index[rows[better]], best[rows[better]] = entry[better], distance[better]
        below, above = below - lower, above + ~lower
    return index, best


def _parts(batch: pa.RecordBatch, count: int) -> np.ndarray:
    """The vectors of a batch, as (vector, part, component)."""
    return batch["vector"].flatten().to_numpy().reshape(batch.num_rows, count, -1)


def _sum_entries(books: list[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums up, for each entry, the parts that are nearest to it."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(books), *books[0].shape), np.int64)
        counts = np.zeros(sums.shape[:2], np.int64)
        for batch in batches:
            for part, vectors in enumerate(_parts(batch, len(books)).transpose(1, 0, 2)):
                index, _ = nearest_entries(vectors, books[part])
                np.add.at(sums[part], index, vectors)
                counts[part] += np.bincount(index, minlength=len(books[part]))
        part, entry, place = np.indices(sums.shape).reshape(3, -1)
        yield pa.RecordBatch.from_pydict({
            "part": part, "entry": entry, "place": place, "total": sums.ravel(), "vectors": np.repeat(counts.ravel(), sums.shape[2])})

    return add


def compress_vectors(embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> VectorCodes:
    """Learn codebooks for ``embedding`` and encode every vector with them.

    Each component ``x`` becomes ``floor(scale * x)``.  Codebooks start as the vectors with the ``entries``
    smallest ``vec_id``; in each of ``rounds`` every entry moves to the mean of the parts nearest to it,
    rounded down, and entries without any stay.

    ``codes`` has all columns of the input but ``embedding``, and ``code`` (binary, a byte for each part) and
    ``error`` (squared distance between the vector and its code); input columns of these names are replaced.
    Vectors that are null or hold null or non-finite numbers are left out, as are those that can't be cut
    into equal parts or differ in length from the vector with the smallest ``vec_id``.  Rows without a
    ``vec_id`` are encoded, but start a codebook only if there are too few others; repeated rows all count.
    Very large numbers are held to ``LIMIT``.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code is one byte for each part")
    vector = F.col("embedding").cast("array<double>")
    usable = (F.size(vector) > 0) & (F.size(vector) % parts == 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    others = [c for c in embeddings.columns if c not in ("embedding", "code", "error")]
    # Ordered by id, then by vector, so that rows that share an id always start the same codebooks.
    first = F.struct(F.col("vec_id").isNull(), "vec_id", vector)
    length = embeddings.where(usable).agg(F.min_by(F.size("embedding"), first)).first()[0]
    if length is None:
        return VectorCodes(embeddings.limit(0).select(*others, F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), [])
    most = float(LIMIT * parts // length)
    whole = F.transform(vector, lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(most)), F.lit(-most))))
    rows = materialize(embeddings.where(usable & (F.size(vector) == length)).select(F.struct(*others).alias("row"), whole.alias("vector")), "whole_vectors")
    first = F.struct(F.col("row.vec_id").isNull(), "row.vec_id", "vector")
    start = np.array([r.vector for r in rows.orderBy(first).limit(entries).collect()], np.int64)
    books = list(start.reshape(len(start), parts, -1).transpose(1, 0, 2))
    for _ in range(rounds):
        # One row for each component of a codebook, whatever the number of vectors.
        sums = rows.select("vector").mapInArrow(_sum_entries(books), "part long, entry long, place long, total long, vectors long") \
            .groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("vectors").alias("vectors"))
        books = [book.copy() for book in books]
        for row in sums.where("vectors > 0").collect():
            books[row.part][row.entry, row.place] = row.total // row.vectors

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest_entries(v, books[i]) for i, v in enumerate(_parts(batch, parts).transpose(1, 0, 2))]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([
                batch["row"], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(sum(distance for _, distance in found))],
                names=["row", "code", "error"])

    codes = rows.mapInArrow(encode, f"row {rows.schema['row'].dataType.simpleString()}, code binary, error long")
    return VectorCodes(codes.select(*(F.col("row").getField(c).alias(c) for c in others), "code", "error"), books)


def vector_code_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every usable row of ``embeddings``, with the error of its label and a digest of the codebooks."""
    codes, books = compress_vectors(read_table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    codes = materialize(codes.select("vec_id", "label", F.lower(F.hex("code")).alias("code"), "error"), "vector_codes")
    # Stored, so that Spark knows its size when it chooses how to join.
    totals = materialize(codes.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error")), "label_errors")
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of"))) \
        .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
