"""Removal of lines that several documents share (boilerplate, navigation, licence notes).

Lines are exploded, normalised and hashed; distinct documents are counted for each hash, and lines over
the threshold go, except in the document with the smallest id.  Only hashes and positions are shuffled
for the decision; the texts move once, to be put together again from the positions that stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallerflow.session import materialize
from tallerflow.sources.tables import read_table

MIN_DOCUMENTS = 2
MIN_LENGTH = 10

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(line: Column) -> Column:
    """The line with A-Z lower-cased; other letters keep their case."""
    # lower() also changes other letters, so it serves pure ASCII only.
    return F.when(F.octet_length(line) == F.char_length(line), F.lower(line)).otherwise(F.translate(line, _UPPER, _LOWER))


def drop_repeated_lines(documents: DataFrame, min_documents: int = MIN_DOCUMENTS,
                        min_length: int = MIN_LENGTH) -> DataFrame:
    """``documents`` with shared lines removed from ``text``, and with ``n_lines`` and ``n_dropped`` added.

    A line's key is the line without ASCII white space at its ends and with A-Z lower-cased.  A line goes when its key has at least ``min_length`` characters and at least ``min_documents`` distinct
    ``doc_id`` hold it, except in the smallest of those.  A null or empty text is one empty line and comes
    back empty.  All rows of a ``doc_id`` count as one document, and repeated rows stay repeated.  Rows
    without a ``doc_id`` don't count as documents, but lose shared lines.  Other columns are passed on;
    input columns named ``n_lines`` or ``n_dropped`` are replaced.
    """
    whole = documents.select(F.struct("*").alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("text_hash", F.xxhash64("text"))
    # Two hashes make 128 bits, so that different lines do not meet in one key.
    lines = whole.select("doc_id", "text_hash", F.posexplode(F.split("text", "\n")).alias("place", "line")) \
        .select("doc_id", "text_hash", "place", F.btrim("line", F.lit(" \t\n\x0b\f\r")).alias("line")) \
        .where(F.char_length("line") >= min_length) \
        .select("doc_id", "text_hash", "place", lower_ascii(F.col("line")).alias("key")) \
        .select("doc_id", "text_hash", "place", F.xxhash64("key").alias("key_1"), F.xxhash64(F.lit(1), "key").alias("key_2"))
    lines = materialize(lines, "line_keys")
    shared = lines.groupBy("key_1", "key_2") \
        .agg(F.count_distinct("doc_id").alias("documents"), F.min("doc_id").alias("holder")) \
        .where(F.col("documents") >= min_documents)
    dropped = lines.join(shared, ["key_1", "key_2"]).where(~F.col("doc_id").eqNullSafe(F.col("holder"))) \
        .groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")) \
        .agg(F.collect_set("place").alias("dropped"))
    joined = whole.join(dropped, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")
    split = joined.withColumn("lines", F.split("text", "\n"))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    kept = F.when(F.col("dropped").isNull(), F.col("text")) \
        .otherwise(F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n"))
    others = [F.col("row").getField(c).alias(c) if c != "text" else kept.alias("text")
              for c in documents.columns if c not in ("n_lines", "n_dropped")]
    return split.select(*others, F.size("lines").cast("long").alias("n_lines"),
                        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def deduplicated_line_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before and after removal over the whole ``documents`` table, with a digest of what stays."""
    kept = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
