"""Near-duplicate documents by bottom-k sketches.

Two documents are linked when their sets of five-word shingles have a Jaccard similarity of at least
0.75.  One hash function orders all shingles; a document's sketch is the k smallest of its set.

1. Documents with equal sets form a class, which one document stands for.
2. Inverted lists of the retained values give overlaps.  A linked pair shares at least ``need`` of its
   k retained values, so it still shares one when each document lists only its ``k - need + 1`` rarest;
   values that no other document retains are not listed at all.  Passages that very many documents
   hold are common, so they hardly ever reach the lists.
3. Lists tie documents into loose groups, found as connected components with one tie a member.
4. Within a loose group, documents meet in blocks of bounded size.  Sketches of both documents give an
   estimate for the pair, and pairs that pass it are confirmed on the full sets.  Two blocks return ties
   of a spanning forest, never all pairs.
5. The blocks of a large group first meet along a tree, which ties nearly all of a large set of copies
   together at a cost that grows with its size.  Only documents left outside the group's largest component
   then meet the whole group, so no link is lost.

The sketch bounds are set 4.5 standard deviations below the expected overlap: a link is missed with a
probability under one in 100,000, and none is reported that the full sets do not confirm.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallerflow.llm.components import connected_components
from tallerflow.llm.shingles import shingle_sets
from tallerflow.session import materialize
from tallerflow.sources.tables import read_table

SIMILARITY = 0.75
SKETCH_SIZE = 64
DEVIATIONS = 4.5
#: Documents and shingles of a block; two blocks meet in one task.
BLOCK_DOCUMENTS = 256
BLOCK_SHINGLES = 1 << 20
#: Blocks that a block of a large group has below it in the tree of blocks.
BRANCHES = 8


def _least_overlap(size: int, similarity: float) -> int:
    """Retained values that a linked pair shares at least, but for a negligible chance."""
    return max(1, math.floor(size * similarity - DEVIATIONS * math.sqrt(size * similarity * (1 - similarity))))


def sketches(documents: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest`` (of the full set; null when it is empty) and ``sketch``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"].to_pylist()))
            kept = [s[:size].view(np.int64) for s in sets]
            offsets = np.concatenate(([0], np.cumsum([len(k) for k in kept]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"],
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(kept) if kept else [], pa.int64())),
            ], names=["doc_id", "n_shingles", "digest", "sketch"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(sketch, "doc_id long, n_shingles long, digest binary, sketch array<long>")


def _loose_groups(classes: DataFrame, size: int, similarity: float) -> DataFrame:
    """``doc_id``, ``group``: documents tied through the lists of their rarest retained values."""
    values = classes.select("doc_id", "n_shingles", F.explode("sketch").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("documents"), F.min("doc_id").alias("first")) \
        .where("documents > 1")
    shared = values.join(common, "value")
    # Sets that are linked with small ones only have full sketches; a larger partner retains just some of the shared values.
    overlap = F.ceil(F.col("n_shingles") * F.lit(similarity) - 1e-9)
    need = F.when(F.col("n_shingles") < similarity * (size + 1) - 1e-9, overlap) \
        .otherwise(F.least(overlap, F.lit(_least_overlap(size, similarity))))
    kept = F.least("n_shingles", F.lit(size))
    # Values that no other document retains come first in the order, so they use up places in the list.
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("documents", "value"))
    alone = kept - F.count("*").over(Window.partitionBy("doc_id"))
    listed = shared.withColumn("place", place + alone).where(F.col("place") <= kept - need + 1)
    ties = listed.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    return connected_components(ties).select(F.col("node").alias("doc_id"), F.col("component").alias("group"))


def _estimate(own: np.ndarray, others: np.ndarray, sizes: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Jaccard similarity of a document and each of ``others`` from the smallest values of both, up to ``limits``.

    ``others`` has a sorted sketch in each row, filled up with the largest value.
    """
    place = np.searchsorted(own, others)
    shared = own[np.minimum(place, len(own) - 1)] == others
    shared &= np.arange(others.shape[1]) < sizes[:, None]
    rank = np.arange(1, others.shape[1] + 1) + place - np.cumsum(shared, axis=1) + shared
    union = np.minimum(limits, len(own) + sizes - shared.sum(axis=1))
    return (shared & (rank <= limits[:, None])).sum(axis=1) / union


def link_sets(ids: np.ndarray, sets: list[np.ndarray], components: np.ndarray, side: np.ndarray | None = None,
              similarity: float = SIMILARITY, size: int = SKETCH_SIZE) -> list[tuple[int, int]]:
    """Links among ``sets`` that tie ``components`` together, as a spanning forest.

    With ``side``, only links between its two values count.
    """
    count = len(sets)
    root = components.copy()
    lengths = np.array([len(s) for s in sets])
    lows = np.full((count, size), np.iinfo(np.uint64).max, np.uint64)
    for row, own in zip(lows, sets, strict=True):
        row[: min(size, len(own))] = own[:size]
    kept = np.minimum(lengths, size)
    least = _least_overlap(size, similarity) / size
    out = []
    for i in range(count):
        near = (root[i + 1:] != root[i]) & (np.minimum(lengths[i + 1:], lengths[i]) >=
                                            similarity * np.maximum(lengths[i + 1:], lengths[i]) - 1e-9)
        if side is not None:
            near &= side[i + 1:] != side[i]
        found = np.flatnonzero(near) + i + 1
        if len(found):
            # Sketches of two small sets hold all their values, whose union may be larger than a sketch.
            small = np.maximum(lengths[found], lengths[i]) <= size
            likely = _estimate(sets[i][:size], lows[found], kept[found], np.where(small, 2 * size, size))
            found = found[likely >= np.where(small, similarity, least) - 1e-9]
        if not len(found):
            continue
        joined = np.concatenate([sets[j] for j in found])
        place = np.minimum(np.searchsorted(sets[i], joined), lengths[i] - 1)
        starts = np.concatenate(([0], np.cumsum(lengths[found])[:-1]))
        common = np.add.reduceat((sets[i][place] == joined).astype(np.int64), starts)
        for j in found[common >= similarity * (lengths[i] + lengths[found] - common) - 1e-9]:
            if root[j] != root[i]:
                out.append((int(ids[i]), int(ids[j])))
                root[root == root[j]] = root[i]
    return out


def _blocks() -> Column:
    """Blocks that the grouped documents need."""
    return F.greatest(F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES))


def _tree_meetings(members: DataFrame) -> DataFrame:
    """``members`` with ``block`` and the blocks it meets: itself, the one above it and those below it."""
    blocks = members.groupBy("group").agg(_blocks().alias("blocks"))
    below = F.transform(F.sequence(F.lit(0), F.lit(BRANCHES - 1)), lambda i: F.col("block") * BRANCHES + i)
    above = F.floor(F.col("block") / BRANCHES)
    return members.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks"))) \
        .withColumn("others", F.array_distinct(F.concat(F.array("block", above), F.filter(below, lambda b: b < F.col("blocks"))))) \
        .withColumn("component", F.col("doc_id"))


def _other_meetings(members: DataFrame, components: DataFrame) -> DataFrame:
    """The meetings that the tree of blocks left out and that may still tie components of a group together.

    Documents of a group's largest component have the first blocks and meet only the other documents, which
    meet all blocks.
    """
    # Up to two blocks have all met.
    large = members.groupBy("group").agg(_blocks().alias("blocks")).where("blocks > 2").select("group")
    known = members.join(large, "group").join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left") \
        .withColumn("component", F.coalesce("component", "doc_id"))
    largest = known.groupBy("group", "component").agg(F.count("*").alias("documents")) \
        .groupBy("group").agg(F.max(F.struct("documents", "component")).alias("most"), F.count("*").alias("components")) \
        .where("components > 1").select("group", F.col("most.component").alias("largest"))
    known = known.join(largest, "group").withColumn("inside", F.col("component") == F.col("largest"))
    blocks = known.groupBy("group", "inside").agg(_blocks().alias("blocks")).groupBy("group").agg(
        F.max(F.when(F.col("inside"), F.col("blocks"))).alias("first"), F.max(F.when(~F.col("inside"), F.col("blocks"))).alias("rest"))
    place = F.xxhash64("doc_id")
    return known.join(blocks, "group") \
        .withColumn("block", F.when(F.col("inside"), F.pmod(place, F.col("first"))).otherwise(F.col("first") + F.pmod(place, F.col("rest")))) \
        .withColumn("others", F.sequence(F.when(F.col("inside"), F.col("first")).otherwise(F.lit(0)), F.col("first") + F.col("rest") - 1))


def _confirmed_links(texts: DataFrame, meetings: DataFrame, similarity: float, size: int) -> DataFrame:
    """``a``, ``b``: links between documents whose blocks meet, confirmed on their full sets."""
    pairs = texts.join(meetings, "doc_id") \
        .select("group", "doc_id", "text", "component", "block", F.explode("others").alias("other")) \
        .select("group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                "block", "component", "doc_id", "text")

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "text"])
        sets = list(shingle_sets(rows["text"].tolist()))
        full = np.array([len(s) > 0 for s in sets], bool)
        side = rows["block"].to_numpy()[full] if rows["low"].iat[0] != rows["high"].iat[0] else None
        found = link_sets(rows["doc_id"].to_numpy()[full], [s for s in sets if len(s)], rows["component"].to_numpy()[full],
                          side, similarity, size)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return pairs.groupBy("group", "low", "high").applyInPandas(link, "a long, b long")


def _linked_components(texts: DataFrame, members: DataFrame, similarity: float, size: int) -> DataFrame:
    """``node``, ``component`` of all linked documents in loose groups."""
    components = connected_components(_confirmed_links(texts, _tree_meetings(members), similarity, size))
    others = materialize(_other_meetings(members, components), "meetings")
    if others.isEmpty():
        return components
    more = _confirmed_links(texts, others, similarity, size)
    return connected_components(components.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of at least ``similarity``.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns a row for each of its
    rows: ``doc_id``, ``n_shingles`` (size of the set), ``component_id`` (the smallest ``doc_id`` reachable
    through links, itself included) and ``kept`` (``doc_id = component_id``).  A document whose text is null
    or holds no word has an empty set and is linked with nothing.  Texts stored under one ``doc_id`` count as
    one document.  Rows without a ``doc_id`` link nothing and are kept, with a null ``component_id``, unless
    a document with an id has the same set.
    """
    rows = materialize(sketches(documents, sketch_size), "sketches")
    # Equal digests mean equal sketches, so a class has that of any of its rows.
    chosen = materialize(rows.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
        .where("doc_id is not null"), "classes")
    sizes = chosen.groupBy("doc_id").agg(F.sum("n_shingles").alias("n_shingles"))
    members = materialize(_loose_groups(chosen, sketch_size, similarity).join(sizes, "doc_id"), "loose_groups")
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(members, "doc_id", "left_semi")
    components = _linked_components(materialize(texts, "member_texts"), members, similarity, sketch_size)
    classes = chosen.select("digest", F.col("doc_id").alias("node")).join(components, "node", "left") \
        .select("digest", F.coalesce("component", "node").alias("component_id"))
    return rows.join(classes, "digest", "left").select(
        "doc_id", "n_shingles",
        F.coalesce("component_id", F.col("doc_id")).alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
