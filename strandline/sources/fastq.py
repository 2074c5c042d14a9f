"""FASTQ records: validation, read names and mate pairing.

Raw records arrive one row per FASTQ record (``file, ordinal, header, seq,
plus, qual``), as written by :func:`read_fastq_text` or by any upstream
ingest. Paired files are interleaved: records ``2k`` and ``2k+1`` of a file
are the two mates of one fragment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strandline.common import cut_lineage, fresh_output, small
from strandline.sinks.text import write_table
from strandline.sources.text_lines import read_split_text, split_runs, split_table, without_return

READ_COLUMNS = ["file", "ordinal", "name", "mate", "seq", "qual"]


def read_name(header) -> F.Column:
    """Header without '@', cut at the first white space, with a final '/1'
    or '/2' removed."""
    h = F.col(header) if isinstance(header, str) else header
    bare = F.regexp_extract(h, r"^@(\S*)", 1)
    return F.regexp_replace(bare, r"/[12]$", "")


def _reason() -> F.Column:
    return (
        F.when(~F.col("header").startswith("@"), F.lit("bad_header"))
        .when(~F.col("plus").startswith("+"), F.lit("bad_separator"))
        .when(F.col("seq").isNull() | (F.length("seq") == 0), F.lit("empty_sequence"))
        .when(F.col("qual").isNull() | (F.length("seq") != F.length("qual")), F.lit("length_mismatch"))
    )


def fastq_quarantine(reads: DataFrame) -> DataFrame:
    """Records that fail validation, with the reason."""
    return reads.withColumn("reason", _reason()).filter(F.col("reason").isNotNull()).select(
        "file", "ordinal", "header", "reason"
    )


def ingest_fastq(reads: DataFrame) -> DataFrame:
    """Valid FASTQ records as ``file, ordinal, name, mate, seq, qual``.

    A record is valid when its header starts with '@', its separator with '+',
    its sequence is not empty and has the length of its quality string.
    Records ``2k`` and ``2k+1`` of one file are mates 1 and 2 when both are
    valid and carry the same name; every other valid record is unpaired
    (mate 0), including an odd last record. The pairing window is keyed by
    (file, fragment number), so each window holds at most two rows.
    """
    valid = reads.filter(_reason().isNull()).select(
        "file", "ordinal", read_name("header").alias("name"), "seq", "qual"
    )
    frag = Window.partitionBy("file", F.floor(F.col("ordinal") / 2))
    names = F.collect_set("name").over(frag)
    n = F.count(F.lit(1)).over(frag)
    paired = (n == 2) & (F.size(names) == 1)
    return valid.withColumn(
        "mate",
        F.when(paired, (F.col("ordinal") % 2 + 1).cast("int")).otherwise(F.lit(0)),
    ).select(*READ_COLUMNS)


def stored_reads(reads: DataFrame) -> DataFrame:
    """Typed reads written to the shared folder, for jobs that read them many times."""
    out = fresh_output(reads.sparkSession, "reads")
    write_table(reads, out)
    return reads.sparkSession.read.parquet(out)


def read_fastq_text(lines: DataFrame) -> DataFrame:
    """Group FASTQ text lines (``file, line_no`` from 1, ``line``) into
    records of four lines. The record boundary is taken from the line number,
    never from the text, so a quality line starting with '@' is harmless."""
    rec = F.floor((F.col("line_no") - 1) / 4)
    part = (F.col("line_no") - 1) % 4
    return lines.groupBy("file", rec.alias("ordinal")).agg(
        F.max(F.when(part == 0, F.col("line"))).alias("header"),
        F.max(F.when(part == 1, F.col("line"))).alias("seq"),
        F.max(F.when(part == 2, F.col("line"))).alias("plus"),
        F.max(F.when(part == 3, F.col("line"))).alias("qual"),
    ).fillna("", ["header", "seq", "plus", "qual"])


def _four_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records that begin in each split. The last may lack lines, which the next
    splits hold; those are null, and ``has`` tells how many it has."""
    held, at = None, 0

    def records(lines: pa.Array, split: tuple[str, int], ordinal: int) -> pa.RecordBatch:
        n = -(-len(lines) // 4)
        fields = [lines.take(pa.array([4 * i + k if 4 * i + k < len(lines) else None for i in range(n)], pa.int64())) for k in range(4)]
        has = np.minimum(len(lines) - 4 * np.arange(n), 4)
        columns = [pa.array([split[0]] * n, pa.string()), pa.array([split[1]] * n, pa.int64()), pa.array(ordinal + np.arange(n)), *fields, pa.array(has.astype(np.int32))]
        return pa.RecordBatch.from_arrays(columns, ["file", "block", "ordinal", "header", "seq", "plus", "qual", "has"])

    last = None
    for split, new, rows in split_runs(batches):
        lines = rows.column("line")
        if new:
            if held is not None and len(held):
                yield records(held, last, at)
            before = rows.column("before")[0].as_py()
            # The first lines may belong to a record of the split before.
            skip, at, held, last = -before % 4, -(-before // 4), lines.slice(0, 0), split
        skipped = min(skip, len(lines))
        skip -= skipped
        held = pa.concat_arrays([held, lines.slice(skipped)])
        whole = len(held) // 4 * 4
        if whole:
            yield records(held.slice(0, whole), split, at)
            at, held = at + whole // 4, held.slice(whole)
    if held is not None and len(held):
        yield records(held, last, at)


def scan_fastq_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw records of all FASTQ files that ``path`` names, plain or compressed:
    ``file`` (the full path), ``ordinal`` from 0 and the four lines as they are.
    Nothing is validated.

    Each task forms the records that begin in its part of a file, so records are
    never shuffled. A record that runs into the next part gets its last lines from
    the table of parts, which holds the first three lines of each."""
    lines = read_split_text(spark, path)
    splits = cut_lineage(split_table(lines))
    placed = lines.join(small(splits.select("file", "block", "before")), ["file", "block"])
    found = placed.mapInArrow(_four_lines, "file string, block long, ordinal long, header string, seq string, plus string, qual string, has int")
    found = found.join(small(splits.select("file", "block", "following")), ["file", "block"])
    fields = ["header", "seq", "plus", "qual"]
    lines = [F.when(F.col("has") > i, F.col(name)).otherwise(F.get("following", i - F.col("has"))) for i, name in enumerate(fields)]
    return found.select("file", "ordinal", *(without_return(F.coalesce(line, F.lit(""))).alias(name) for line, name in zip(lines, fields)))
