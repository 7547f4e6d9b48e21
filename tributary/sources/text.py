"""Text sources and sinks."""

from __future__ import annotations

import codecs
import os
import shutil
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.schemas import TEXT_LINE
from tributary.sources.tables import read_table


def read_line_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of text lines ``(path, line_no, line)``, exactly as stored."""
    return read_table(spark, tables_dir, name, TEXT_LINE)


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files as ``(path, line)`` rows, one per line.

    Files are split across tasks, so no task holds a whole large file.
    """
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("path"),
                                        F.col("value").alias("line"))


def write_lines(df: DataFrame, column: str, path: str, single_file: bool = False) -> None:
    """Write one column as UTF-8 text, one value per line.

    ``single_file`` leaves one data file in the folder. On a local or mounted
    file system the tasks write their rows as usual and then copy them into
    that file side by side. Where a file can only be written from its start
    to its end, such as on an object store, one task has to write all rows.
    """
    out = df.select(F.col(column).alias("value"))
    if single_file:
        spark = df.sparkSession
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
        if files.getUri().getScheme() == "file":
            out.write.mode("overwrite").text(path)
            _join_files(spark, files, folder)
            return
        out = out.repartition(1)
    # Readers take one U+FEFF at the start of a file for a byte-order mark, so a text starting with it gets one more.
    first_in_file = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    marked = F.when(first_in_file & F.col("value").startswith("\ufeff"), F.concat(F.lit("\ufeff"), "value"))
    out = out.select(F.coalesce(marked, "value").alias("value"))
    out.write.mode("overwrite").text(path)


def _join_files(spark: SparkSession, files, folder) -> None:
    """Replace the text files just written to a mounted folder by one; each is copied to its place by its own task."""
    root = files.makeQualified(folder).toUri().getPath()
    sizes = {s.getPath().getName(): s.getLen() for s in files.listStatus(folder)}
    parts = sorted(name for name in sizes if name.startswith("part-"))
    with open(os.path.join(root, next((p for p in parts if sizes[p]), parts[0])), "rb") as first:
        # as in write_lines, a text that starts with U+FEFF gets one more at the start of the file
        mark = codecs.BOM_UTF8 if first.read(3) == codecs.BOM_UTF8 else b""
    joined = os.path.join(root, "_joined")  # readers skip this name until the file is whole
    starts = list(accumulate((sizes[p] for p in parts), initial=len(mark)))
    with open(joined, "wb") as target:
        target.write(mark)
        target.truncate(starts[-1])

    def copy(place: tuple[str, int]) -> None:
        name, start = place
        with open(os.path.join(root, name), "rb") as source, open(joined, "r+b") as target:
            target.seek(start)
            shutil.copyfileobj(source, target, 1 << 20)

    spark.sparkContext.parallelize(list(zip(parts, starts)), len(parts)).foreach(copy)
    for name in parts:
        files.delete(spark._jvm.org.apache.hadoop.fs.Path(folder, name), False)  # with its checksum file
    os.rename(joined, os.path.join(root, parts[0]))


def read_lines_back(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Text files as one column of lines."""
    return spark.read.text(path).select(F.col("value").alias(column))
