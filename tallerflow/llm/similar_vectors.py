"""Near-duplicate embeddings by lattice hashing.

Equal vectors form a class, which one stands for.  Vectors are projected at random and decoded to points of
the E8 lattice, in several tables; each also enters neighbouring cells.  Vectors that meet in a cell are
compared by cosine in double precision.  A pair that meets in several cells counts in the first of them, so
links are counted without writing pairs down.  Cells with very many vectors are cut into blocks, and each
block meets each other one.

The search is approximate: pairs at a cosine of 0.95 are found with a probability of about 0.99, closer ones
nearly always, and no pair below the limit is reported.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallerflow.llm.components import connected_components
from tallerflow.llm.lattice import cell_keys
from tallerflow.session import materialize
from tallerflow.sources.tables import read_table

SIMILARITY = 0.95
TABLES = 14
PARTS = 2
WIDTH = 1.5
SEED = 11
BLOCK_VECTORS = 512
BUCKET_VECTORS = 4096


def _lowest_linked(ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches through links."""
    low = ids.copy()
    while True:
        new = np.minimum(low, np.where(linked, low, np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max))
        if (new == low).all():
            return low
        low = new


def _count_cell(cell: int, ids: np.ndarray, weights: np.ndarray, vectors: np.ndarray, keys: np.ndarray, side: np.ndarray | None,
                similarity: float) -> pd.DataFrame | None:
    """Links of the vectors that share a cell, leaving out pairs that also share a cell with a smaller key."""
    linked = vectors @ vectors.T >= similarity
    if side is not None:
        linked &= side[:, None] != side
    np.fill_diagonal(linked, False)
    if not linked.any():
        return None
    smaller = np.where(keys < cell, keys, np.iinfo(np.int64).max)
    common, times = np.unique(smaller[smaller < np.iinfo(np.int64).max], return_counts=True)
    common = common[times > 1]
    earlier = np.zeros((len(ids), len(common)), np.float32)
    if len(common):
        place = np.minimum(np.searchsorted(common, smaller), len(common) - 1)
        row, column = np.nonzero(common[place] == smaller)
        earlier[row, place[row, column]] = 1
    counted = linked & (earlier @ earlier.T == 0)
    found = pd.DataFrame({"vec_id": ids, "links": counted @ weights, "low": _lowest_linked(ids, linked)})
    return found[linked.any(axis=1)]


def _count_links(similarity: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Counts links in every cell of a bucket; with two different blocks, only links between them."""

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("cell")
        cells, ids, weights, blocks = (rows[c].to_numpy() for c in ("cell", "vec_id", "weight", "block"))
        keys = np.stack(rows["keys"].to_numpy())
        starts = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1], [True])))
        units = rows["unit"].to_numpy()
        out = [pd.DataFrame({"vec_id": [], "links": [], "low": []}, dtype="int64")]
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            side = blocks[a:b] if rows["low"].iat[0] != rows["high"].iat[0] else None
            out.append(_count_cell(cells[a], ids[a:b], weights[a:b], np.stack(units[a:b]), keys[a:b], side, similarity))
        return pd.concat(out)

    return count


def similar_vectors(embeddings: DataFrame, similarity: float = SIMILARITY, tables: int = TABLES, parts: int = PARTS,
                    width: float = WIDTH, seed: int = SEED) -> DataFrame:
    """Links between the rows of ``embeddings`` (``vec_id``, ``embedding``) with a cosine of at least ``similarity``.

    Returns a row for each input row: ``vec_id``, ``n_links`` (other vectors linked with it directly),
    ``component_id`` (the smallest ``vec_id`` that links reach, itself included) and ``kept`` (``vec_id =
    component_id``).  Vectors that are null, empty, zero or hold null or non-finite numbers are linked with
    nothing, and so are rows without a ``vec_id``.  Repeated rows are linked with each other, and vectors of
    different lengths are never compared.  Other columns are ignored.
    """
    vector = F.col("embedding").cast("array<double>")
    norm = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x)
    finite = F.coalesce((norm > 0) & (norm < float("inf")), F.lit(False))
    usable = F.col("vec_id").isNotNull() & finite & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x))
    rows = embeddings.select(F.col("vec_id").cast("long"), vector.alias("vector"), F.coalesce(usable, F.lit(False)).alias("usable"))
    rows = materialize(rows, "vectors")
    classes = rows.where("usable").groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("weight"))

    def hash_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            for _, same in frame.groupby(frame["vector"].map(len)):
                units = np.stack(same["vector"].to_numpy())
                units = units / np.abs(units).max(axis=1, keepdims=True)
                units /= np.linalg.norm(units, axis=1, keepdims=True)
                keys = cell_keys(units, tables, parts, width, seed + units.shape[1])
                yield pa.RecordBatch.from_pydict({
                    "vec_id": pa.array(same["node"]), "weight": pa.array(same["weight"]), "unit": pa.array(list(units)), "keys": pa.array(list(keys))})

    hashed = classes.mapInArrow(hash_cells, "vec_id long, weight long, unit array<double>, keys array<long>")
    hashed = materialize(hashed, "lattice_cells")
    entered = hashed.select("vec_id", F.explode(F.array_distinct("keys")).alias("cell"))
    cells = entered.groupBy("cell").agg(F.count("*").alias("vectors")).where("vectors > 1") \
        .select("cell", "vectors", F.ceil(F.col("vectors") / BLOCK_VECTORS).alias("blocks"))
    cells = materialize(cells, "shared_cells")
    # Most cells hold a few vectors, so one call handles a bucket of them; a cell of several blocks has its own.
    buckets = -(-(cells.agg(F.sum("vectors")).first()[0] or 1) // BUCKET_VECTORS)
    members = hashed.select("*", F.explode(F.array_distinct("keys")).alias("cell")).join(cells, "cell") \
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks"))) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))) \
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other"),
                      "bucket": F.when(F.col("blocks") == 1, F.pmod("cell", F.lit(buckets))).otherwise(F.col("cell"))})
    links = members.groupBy("bucket", "low", "high").applyInPandas(_count_links(similarity), "vec_id long, links long, low long")
    links = materialize(links, "vector_links")
    counted = links.groupBy(F.col("vec_id").alias("node")).agg(F.sum("links").alias("links"))
    components = connected_components(links.select(F.col("vec_id").alias("a"), F.col("low").alias("b")))
    found = classes.join(counted, "node", "left").join(components, "node", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    joined = rows.withColumn("key", F.when(F.col("usable"), F.col("vector"))).join(
        found.withColumnRenamed("vector", "key"), "key", "left")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         F.coalesce("component_id", "vec_id").alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of the whole ``embeddings`` table."""
    return similar_vectors(read_table(spark, data_dir, "embeddings"))
