"""Binary files written and read by Spark, one file for each row.

Spark's own writer and committer put the files in place, so any file system that Spark knows will do and
lost or repeated tasks leave nothing behind.  That writer ends each record with a separator; the formats
written here all end with a fixed number, which serves as the separator.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallerflow.session import scratch_path


def write_files(contents: DataFrame, ending: bytes, path: str | None = None) -> str:
    """Write the binary column ``content`` of each row, followed by ``ending``, to a file of its own.

    Returns the folder: ``path``, or a new one under the shared checkpoint folder.
    """
    path = path or scratch_path(contents.sparkSession, f"files-{uuid.uuid4().hex}")
    contents.select(F.col("content").cast("string").alias("value")).write \
        .option("encoding", "ISO-8859-1").option("lineSep", ending.decode("latin-1")).option("maxRecordsPerFile", 1).text(path)
    return path


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """``path`` and ``content`` of each file in the folder."""
    return spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
