"""Runs chosen by their kind of input."""

import pytest
from pyspark.sql import functions as F

from strandline.plans import align_jobs
from strandline.sources.fastq import fastq_quarantine, ingest_fastq


def test_unknown_mode_is_refused(spark):
    with pytest.raises(ValueError, match="single"):
        align_jobs.prepare_run(spark, "/nowhere", mode="other")


def test_single_end_run(spark, sf0001, tmp_path):
    out = str(tmp_path / "run")
    got = align_jobs.prepare_run(spark, sf0001, mode="single", target=25, read_group={"id": "lane"}, output=out)
    alone = align_jobs.align_reads(spark, sf0001).where("pos is not null")
    flag = F.when(F.col("reverse"), 16).otherwise(0)
    expected = alone.select("name", "contig", "pos", "mapq", "cigar", flag.alias("flag"))
    found = got.select("name", "contig", "pos", "mapq", "cigar", F.expr("flag & ~1024").alias("flag"))
    assert sorted(map(tuple, found.distinct().collect())) == sorted(map(tuple, expected.distinct().collect()))
    assert got.where("read_group != 'lane' or mate_pos is not null or tlen != 0").count() == 0
    raw = spark.read.parquet(f"{sf0001}/reads.parquet")
    counts = spark.read.parquet(f"{out}/read_stats").first()
    assert counts["input"] + spark.read.parquet(f"{out}/quarantine").count() == ingest_fastq(raw).count()
    assert counts["unmapped"] == counts["input"] - alone.count() and counts["unrouted"] == 0
    assert spark.read.parquet(f"{out}/fastq_quarantine").count() == fastq_quarantine(raw).count()
    with pytest.raises(FileExistsError):
        align_jobs.prepare_run(spark, sf0001, mode="single", output=out)
