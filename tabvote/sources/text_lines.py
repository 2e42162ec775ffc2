"""Text files of any size as numbered lines.

Spark reads a large file in blocks, each in some task, so a line's number is the
count of lines in all earlier blocks plus its place in its own block.  Only the
counts, one row for each block, are added up in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabvote.session import fresh_dir
from tabvote.sources.tables import checked_broadcast


def read_text(spark: SparkSession, source: str) -> DataFrame:
    """Lines of the text files under ``source``; only a line feed ends a line."""
    return spark.read.option("lineSep", "\n").text(source)


def numbered_lines(text: DataFrame, name: Column | None = None) -> DataFrame:
    """file_path, position (from 1) and line for each line of :func:`read_text`'s files.

    ``name`` tells which file a line belongs to, by default its own path.  Uncompressed
    files of one name count as consecutive parts of one file, in order of their paths;
    a line that is cut between parts is put together again.  The last line feed of a
    file opens no new line.

    The lines are written once to the shared folder, since block limits may change when
    files are read again, for example with another number of executors.
    """
    spark, staged = text.sparkSession, fresh_dir(text.sparkSession, "text_lines")
    meta = F.col("_metadata")
    name = meta["file_path"] if name is None else name
    (text.select(name.alias("file_path"), meta["file_path"].alias("part"), meta["file_size"].alias("size"),
                 meta["file_block_start"].alias("block"), F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"))
     .write.parquet(f"{staged}/lines"))
    lines = spark.read.parquet(f"{staged}/lines")

    block = ["file_path", "part", "block"]
    part, in_order = Window.partitionBy("file_path", "part"), Window.partitionBy("file_path").orderBy("part", "block")
    counted = lines.groupBy(*block).agg(
        F.min("row").alias("first"), F.max("row").alias("last"), F.max("size").alias("size"),
        F.sum(F.octet_length("line") + 1).alias("bytes"))
    # A part whose lines, each with a line feed, are one byte longer than the file ends
    # inside a line.  Spark drops a byte order mark, which has three bytes.
    unended = F.pmod(F.sum("bytes").over(part) - F.col("size"), F.lit(3)) == 1
    ended = F.col("last") - F.col("first") + F.when(F.col("open_end"), 0).otherwise(1)
    (counted.withColumn("open_end", unended & (F.col("block") == F.max("block").over(part)))
     .select(*block, "first", "last", "open_end",
             F.lag("open_end", 1, False).over(in_order).alias("open_start"),
             (F.sum(ended).over(in_order) - ended).alias("before"))
     .write.parquet(f"{staged}/blocks"))
    blocks = spark.read.parquet(f"{staged}/blocks")

    cut = ((F.col("row") == F.col("first")) & F.col("open_start")) | ((F.col("row") == F.col("last")) & F.col("open_end"))
    placed = lines.join(checked_broadcast(blocks), block).select(
        "file_path", "part", (F.col("before") + F.col("row") - F.col("first") + 1).alias("position"), "line", cut.alias("cut"))
    whole = placed.filter("NOT cut").select("file_path", "position", "line")
    if blocks.filter("open_end").isEmpty():   # no line is cut, which saves a second look at all lines
        return whole
    pieces = F.array_sort(F.collect_list(F.struct("part", "line")))
    return whole.unionByName(placed.filter("cut").groupBy("file_path", "position").agg(F.array_join(pieces["line"], "").alias("line")))
