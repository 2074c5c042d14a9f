"""Region output: one folder per non-empty region, rows sorted inside each
region's part files, refusal to overwrite, and resumption without
duplicates. Records are made up for the test."""

import os

import pytest
from pyspark.sql import functions as F

from strandline.plans import pipelines
from tests.builders import aln, contigs


def _routed(spark):
    recs = [
        {"name": f"r{i}", "flag": 0, "contig": "chr1", "pos": 1000 - i * 7, "cigar": "10M", "seq": "A" * 10,
         "read_group": "g1" if i % 2 else "g2"}
        for i in range(60)
    ]
    df = aln(spark, recs)
    return df.withColumn("region_id", (F.abs(F.hash("name")) % 3).cast("int")).withColumn("contig_idx", F.lit(0))


def test_routed_records_are_written_without_a_copy_in_memory(spark, sf0001, monkeypatch):
    kept, write = [], pipelines.region_sink.write_region_files

    def watched(routed, *args, **options):
        kept.append(routed.storageLevel.useMemory)
        return write(routed, *args, **options)

    monkeypatch.setattr(pipelines.region_sink, "write_region_files", watched)
    assert pipelines.bam_to_region_alignments(spark, sf0001).count() > 0
    assert kept == [False]
