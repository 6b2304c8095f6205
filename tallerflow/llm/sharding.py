"""Shards of near-equal size through fixed virtual slots.

Every record is hashed into one of 4096 virtual slots, for good.  A small map says which shard holds a
slot.  It is made from the bytes of each slot, carries a version, and is the only thing that changes
when shards are rebalanced or added: slots move, records are never hashed again.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallerflow.session import materialize
from tallerflow.sources.tables import read_table

VIRTUAL_SLOTS = 4096
SHARDS = 16


def slotted(documents: DataFrame, slots: int = VIRTUAL_SLOTS) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32`` and ``virtual_slot`` of each row."""
    text = F.coalesce("text", F.lit(""))
    return documents.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                            F.crc32(text.cast("binary")).alias("text_crc32")) \
        .withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int"))


def slot_sizes(rows: DataFrame) -> DataFrame:
    """``virtual_slot``, ``bytes``, ``rows``: one row for each slot in use."""
    return rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))


def balanced_map(sizes: DataFrame, shards: int = SHARDS, current: DataFrame | None = None) -> DataFrame:
    """``version``, ``virtual_slot``, ``shard``: the next version of the slot map.

    Without a ``current`` map, slots go to the smallest shard so far, largest slot first.  With one, slots
    stay where they are, but for those that must leave a shard above the mean size (or one that is gone).
    Only the sizes of the fixed number of slots reach the Spark driver.
    """
    rows = sizes.select("virtual_slot", "bytes").collect()
    held: dict[int, int] = {}
    version = 0
    if current is not None:
        for row in current.select("version", "virtual_slot", "shard").collect():
            version = max(version, row["version"])
            held[row["virtual_slot"]] = row["shard"]
    total = [0] * shards
    target = sum(r["bytes"] for r in rows) / shards
    out, loose, kept = {}, [], defaultdict(list)
    for size, slot in sorted(((r["bytes"], r["virtual_slot"]) for r in rows), reverse=True):
        shard = held.get(slot, shards)
        if shard < shards and total[shard] + size <= target:
            total[shard] += size
            out[slot] = shard
            kept[shard].append(slot)
        else:
            loose.append((size, slot))
    heap = [(size, shard) for shard, size in enumerate(total)]
    heapq.heapify(heap)
    for size, slot in loose:
        least, shard = heapq.heappop(heap)
        out[slot] = shard
        heapq.heappush(heap, (least + size, shard))
    return sizes.sparkSession.createDataFrame(
        [(version + 1, slot, shard) for slot, shard in sorted(out.items())], "version int, virtual_slot int, shard int")


def place_in_shards(rows: DataFrame, slot_map: DataFrame, sizes: DataFrame) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, the gapless position of the row in its shard.

    Rows are numbered inside their virtual slot, after the rows of the shard's earlier slots, so no task
    orders a whole shard.
    """
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1))
    starts = slot_map.join(sizes, "virtual_slot").withColumn("start", F.coalesce(before, F.lit(0))) \
        .select("virtual_slot", "shard", "start")
    inside = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")) - 1
    return rows.withColumn("inside", inside).join(F.broadcast(starts), "virtual_slot") \
        .withColumn("slot", F.col("start") + F.col("inside")).drop("start", "inside")


def shard_documents(documents: DataFrame, shards: int = SHARDS, slots: int = VIRTUAL_SLOTS) -> DataFrame:
    """Put every row of ``documents`` into one of ``shards`` shards of near-equal bytes.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot`` (position in the shard, from 0) and
    ``virtual_slot``.  A null text has no bytes; rows with a null ``doc_id`` and repeated rows are placed like
    any other.  Other columns are ignored.
    """
    rows = materialize(slotted(documents, slots), "slotted")
    sizes = materialize(slot_sizes(rows), "slot_sizes")
    slot_map = materialize(balanced_map(sizes, shards), "slot_map")
    return place_in_shards(rows, slot_map, sizes)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and position of every row of the ``documents`` table, by near-equal bytes."""
    placed = shard_documents(read_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
