"""Numbered text lines from files, for the text-format loaders.

Record boundaries in FASTQ, SAM or FASTA text come from line positions, which
Spark's text reader doesn't give. It does tell which split of which file a line
is from, and a task reads each split in order. So each split's lines are counted
first; a second scan numbers them within their split and adds the lines of the
splits before. Both scans must cut the files at the same places. Any storage that
Spark reads will do, compressed files are unpacked, and large plain ones are read
by several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strandline.common import cut_lineage, small

# First lines of a split that are kept with its count.
HEAD_LINES = 3


def read_split_text(spark: SparkSession, path: str, separator: str = "\n") -> DataFrame:
    """The pieces between separators of all files that ``path`` names, with the
    file and the place of the split that they are from: ``file, block, line``.

    Spark cuts files by the number of cores that it has at the time of each scan.
    Here the cuts are fixed when this function is called, for as many scans as
    follow."""
    own = spark.newSession()
    for size in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"):
        own.conf.set(size, spark.conf.get(size))
    own.conf.set("spark.sql.files.minPartitionNum", str(spark.sparkContext.defaultParallelism))
    text = own.read.option("lineSep", separator).text(path)
    lines = text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))
    # What is built on the union runs with the caller's settings.
    return spark.createDataFrame([], lines.schema).union(lines)


def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], bool, pa.RecordBatch]]:
    """Cut batches where the split changes: the split, whether it is new, and its
    rows. A task has the rows of a split together and in order."""
    last = None
    for rows in batches:
        if not rows.num_rows:
            continue
        file, block = rows.column("file").dictionary_encode(), rows.column("block").to_numpy()
        code = file.indices.to_numpy()
        edges = np.flatnonzero((code[1:] != code[:-1]) | (block[1:] != block[:-1])) + 1
        for low, high in zip([0, *edges.tolist()], [*edges.tolist(), rows.num_rows]):
            split = file[low].as_py(), int(block[low])
            yield split, split != last, rows.slice(low, high - low)
            last = split


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each split: its lines and the first of them."""
    found: list[list] = []
    for split, new, rows in split_runs(batches):
        if new:
            found.append([*split, 0, []])
        found[-1][2] += rows.num_rows
        lacks = HEAD_LINES - len(found[-1][3])
        found[-1][3] += rows.column("line").slice(0, lacks).to_pylist()
    if found:
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.list_(pa.string())]
        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*found), kinds)], ["file", "block", "lines", "head"])


def split_table(lines: DataFrame) -> DataFrame:
    """Per split of ``read_split_text``: ``before`` (lines of the file before it)
    and ``following`` (the first lines after it). One row for each split."""
    splits = cut_lineage(lines.mapInArrow(_count, "file string, block long, lines long, head array<string>"))
    order = Window.partitionBy("file").orderBy("block")
    before = F.sum("lines").over(order.rowsBetween(Window.unboundedPreceding, -1))
    # Every split has a line, so the next lines are in as many splits at most.
    following = F.slice(F.flatten(F.collect_list("head").over(order.rowsBetween(1, HEAD_LINES))), 1, HEAD_LINES)
    return splits.select("file", "block", F.coalesce(before, F.lit(0)).alias("before"), following.alias("following"))


def without_return(line) -> F.Column:
    """A line without one carriage return at its end."""
    return F.regexp_replace(line, r"\r\z", "")


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``n``, a line's number in its split from 1."""
    seen = 0
    for _, new, rows in split_runs(batches):
        seen = 0 if new else seen
        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(np.arange(seen + 1, seen + rows.num_rows + 1))], [*rows.schema.names, "n"])
        seen += rows.num_rows


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file, line_no, line`` of every file that ``path`` (a file, folder or
    glob) names: the full path, the number from 1, and the text without its line
    end. The files must not change while they are read."""
    lines = read_split_text(spark, path)
    numbered = lines.mapInArrow(_number, "file string, block long, line string, n long")
    splits = split_table(lines).select("file", "block", "before")
    return numbered.join(small(splits), ["file", "block"]).select("file", (F.col("before") + F.col("n")).alias("line_no"), without_return("line").alias("line"))
