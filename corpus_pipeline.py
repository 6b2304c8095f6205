"""From raw documents to packed training sequences.

Quality rules take low-quality documents out, lines that several documents share are removed, one document of each
group of near-duplicates stays, and the rest is packed into sequences.  Each stage's result is a stored table, which
the next stage reads, so a run can be continued from any of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallerflow.llm.line_deduplication import drop_repeated_lines
from tallerflow.llm.near_duplicates import near_duplicates
from tallerflow.llm.packing import pack_documents
from tallerflow.llm.quality_rules import reject_low_quality
from tallerflow.session import materialize
from tallerflow.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the rules learned from the ``labels`` table."""
    return reject_low_quality(docs, read_table(spark, sf_dir, "labels"))


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier document holds."""
    kept = drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def _with_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with ``key``: the ``doc_id`` if one row alone has it, else a number of the row's own above all ids."""
    shared = docs.groupBy(F.col("doc_id").alias("shared_id")).agg(F.count("*").alias("rows")).where("rows > 1 or shared_id is null")
    shared = materialize(shared, "shared_ids")
    if shared.isEmpty():
        return docs.withColumn("key", F.col("doc_id"))
    above = F.monotonically_increasing_id() + F.lit((docs.agg(F.max("doc_id")).first()[0] or 0) + 1)
    keyed = docs.join(shared, F.col("doc_id").eqNullSafe(F.col("shared_id")), "left") \
        .withColumn("key", F.when(F.col("rows").isNull(), F.col("doc_id")).otherwise(above))
    # Stored, as the numbers may differ when they are made again.
    return materialize(keyed.select(*docs.columns, "key"), "keyed_documents")


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, also among rows that have no ``doc_id`` or share one."""
    keyed = _with_keys(docs)
    copies = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "text")).where("not kept").select(F.col("doc_id").alias("key"))
    return keyed.join(copies, "key", "left_anti").select(*docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their places in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [("quality rules", quality), ("line dedup", lines), ("near dedup", near_copies), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
