"""Delivered CSV files in a landing folder, read as text lines with their file identity.

Spark cuts a large file into splits that are read by different tasks, so no task knows the number of
its first line. Lines are therefore numbered in two steps: one pass counts the lines of every split, and
the sums of earlier splits of the same file shift the places that lines have within their own. Rows have
the same shape as the ``feed_lines`` table: ``(path, modified_at, line_no, line)``, with ``path``
relative to ``root``. Every line ends in a line feed; fields hold none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path, as Spark reports file paths."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString()


def _lines(files: DataFrame, root_uri: str) -> DataFrame:
    """Lines with their file and the byte at which their split begins."""
    full = F.col("_metadata.file_path")
    prefix = root_uri.rstrip("/") + "/"
    relative = F.when(full.startswith(prefix), F.expr(f"substring(_metadata.file_path, {len(prefix) + 1})")).otherwise(full)
    return files.select(relative.alias("path"), F.col("_metadata.file_modification_time").alias("modified_at"),
                        F.col("_metadata.file_block_start").alias("split_start"), F.col("value").alias("line"))


def number_lines(lines: DataFrame) -> DataFrame:
    """Give the lines of whole files their ``line_no`` (from 1), however the files are split.

    A split's lines follow each other in one task, so the first id of a split tells each line's place in it.
    """
    placed = lines.withColumn("__id", F.monotonically_increasing_id())
    splits = placed.groupBy("path", "split_start").agg(F.min("__id").alias("__first"), F.count(F.lit(1)).alias("__lines"))
    earlier = Window.partitionBy("path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    shifts = splits.select("path", "split_start",
                           (F.coalesce(F.sum("__lines").over(earlier), F.lit(0)) - F.col("__first") + 1).alias("__shift"))
    return (placed.join(shifts, ["path", "split_start"])
                  .select("path", "modified_at", (F.col("__id") + F.col("__shift")).alias("line_no"), "line"))


def read_lines(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Every line of every file under ``folder`` (batch)."""
    files = spark.read.format("text").option("lineSep", "\n").load(folder)
    return number_lines(_lines(files, qualified(spark, root)))


def read_lines_stream(spark: SparkSession, folder: str, root: str,
                      max_files: int | None = None) -> DataFrame:
    """Lines of files added under ``folder``, as a stream, oldest file first.

    A micro-batch holds whole files; its sink numbers their lines with ``number_lines``.
    """
    reader = (spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
                   .option("latestFirst", "false"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return _lines(reader.load(folder), qualified(spark, root))
