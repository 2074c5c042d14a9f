"""Pluggable external aligners.

:func:`align_with` runs any aligner program that reads interleaved FASTQ on
standard input and writes SAM on standard output, once per partition of the
reads. Mates are kept together by hash-partitioning on (file, fragment) and
sorting each partition by (file, ordinal), so an aligner sees both mates of a
pair one after the other. The SAM text it prints is parsed with the same
native expressions as any other SAM input.
"""

from __future__ import annotations

import subprocess
import threading

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from strandline.sources.sam import ingest_sam_text, sam_quarantine

_LINES = StructType([
    StructField("file", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])


def _run_partition(command: list[str], label_col: str = "part"):
    def run(batches):
        proc = subprocess.Popen(command, stdin=subprocess.PIPE, stdout=subprocess.PIPE, text=True)
        failure = []

        def feed():
            try:
                for b in batches:
                    for name, seq, qual in zip(b["name"], b["seq"], b["qual"]):
                        proc.stdin.write(f"@{name}\n{seq}\n+\n{qual}\n")
                proc.stdin.close()
            except Exception as exc:  # surfaced after the reader finishes
                failure.append(exc)
                proc.stdin.close()

        writer = threading.Thread(target=feed, daemon=True)
        writer.start()
        label = f"{label_col}-{id(proc)}"
        out, n = [], 0
        for line in proc.stdout:
            n += 1
            out.append((label, n, line.rstrip("\n")))
            if len(out) >= 10_000:
                yield pd.DataFrame(out, columns=["file", "line_no", "line"])
                out = []
        writer.join()
        code = proc.wait()
        if failure:
            raise failure[0]
        if code != 0:
            raise RuntimeError(f"aligner exited with status {code}: {' '.join(command)}")
        if out:
            yield pd.DataFrame(out, columns=["file", "line_no", "line"])

    return run


def aligner_output(reads: DataFrame, command: list[str], partitions: int | None = None) -> DataFrame:
    """Raw SAM lines (``file, line_no, line``) printed by ``command`` for
    typed reads, one aligner process per partition with mates adjacent."""
    spark = reads.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    frag = F.floor(F.col("ordinal") / 2)
    ordered = reads.repartition(n, "file", frag).sortWithinPartitions("file", "ordinal").select("name", "seq", "qual")
    return ordered.mapInPandas(_run_partition(list(command)), _LINES)


def align_with(reads: DataFrame, command: list[str], contigs: DataFrame, partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed alignment records from an external aligner, and the output
    lines that did not parse (with the reason)."""
    lines = aligner_output(reads, command, partitions)
    return ingest_sam_text(lines, contigs), sam_quarantine(lines)
