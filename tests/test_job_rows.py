"""Rows of whole jobs on a genome, reads and records made up here."""

import random

import pytest
from pyspark.sql import functions as F

from builders import aln
from strandline.plans import align_jobs, pipelines, variant_jobs

COMPLEMENT = str.maketrans("ACGT", "TGCA")
random.seed(11)
GENOME = "".join(random.choice("ACGT") for _ in range(2000)) + "GT" + "".join(random.choice("ACGT") for _ in range(396)) + "AG" + "".join(random.choice("ACGT") for _ in range(2600))


def reverse(seq):
    return seq.translate(COMPLEMENT)[::-1]


def pair(file, n, name, start, qualities=("I" * 100, "I" * 100), change=None):
    """Mates at ``start`` and 200 bases on."""
    one = GENOME[start - 1 : start + 99]
    if change:
        one = one[: change[0] - start] + change[1] + one[change[0] - start + 1 :]
    seqs = one, reverse(GENOME[start + 199 : start + 299])
    return [(file, n + i, f"@{name} {i + 1}:N:0:A", seq, "+", q) for i, (seq, q) in enumerate(zip(seqs, qualities))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    other = {"A": "C", "C": "A", "G": "T", "T": "G"}[GENOME[3049]]
    reads = pair("dna", 0, "plain", 101)
    for i in range(12):  # every second fragment has another base at 3050
        reads += pair("dna", len(reads), f"v{i}", 2960 + 7 * i, change=(3050, other) if i % 2 else None)
    # A file in the older encoding; ';' lies below its zero.
    reads += pair("old", 0, "bad", 501, ("h" * 100, ";" + "h" * 99)) + pair("old", 2, "good", 701, ("h" * 100,) * 2)
    for i, left in enumerate((50, 40, 60)):
        reads.append(("x_rna_1", i, f"@s{i}", GENOME[2000 - left : 2000] + GENOME[2400 : 2500 - left], "+", "I" * 100))
    tables = {
        "reads": (reads, "file string, ordinal long, header string, seq string, plus string, qual string"),
        "genome": ([("c1", 1, GENOME)], "contig string, start long, seq string"),
        "contigs": ([(0, "c1", len(GENOME))], "contig_idx int, contig string, length long"),
        "known_sites": ([("c1", 5, "A")], "contig string, pos long, ref string"),
        "read_groups": ([("rg1", "@RG\tID:rg1\tSM:s\tLB:l")], "id string, header_line string"),
        "gene_models": ([(i, "c1", f, s, e, "+", f'gene_id "{g}";') for i, (f, s, e, g) in enumerate([("exon", 1900, 2000, "g1"), ("exon", 2401, 2500, "g1"), ("exon", 100, 400, "g2")])], "line_no long, contig string, feature_type string, start long, end long, strand string, attributes string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    records = [{"name": "p", "flag": 99, "contig": "c1", "pos": 50, "cigar": "100M", "mate_contig": "c1", "mate_pos": 200}, {"name": "p", "flag": 147, "contig": "c1", "pos": 200, "cigar": "100M", "mate_contig": "c1", "mate_pos": 50}]
    aln(spark, [*records, {"name": "u", "flag": 4}]).write.parquet(f"{path}/alignments.parquet")
    return path


def test_aligned_run_and_its_merge(spark, folder):
    rows = pipelines.bam_to_region_alignments(spark, folder, target=1)
    assert [tuple(r) for r in rows.orderBy("pos").select("contig_idx", "pos", "name", "flag", "cigar", "mate_pos", "read_group").collect()] == [(0, 50, "p", 99, "100M", 200, "rg1"), (0, 200, "p", 147, "100M", 50, "rg1")]
    merged = pipelines.merge_region_outputs(rows.union(rows), distinct=True)
    assert [(r["rank"], r["pos"]) for r in merged.orderBy("rank").collect()] == [(1, 50), (2, 200)]


def test_merge_sorts_only_the_columns_asked_for(spark, folder):
    rows = pipelines.bam_to_region_alignments(spark, folder, target=1)
    merged = pipelines.merge_region_outputs(rows.union(rows), True, ["contig_idx", "pos"])
    assert [tuple(r) for r in merged.orderBy("rank").select("rank", "contig_idx", "pos").collect()] == [(1, 0, 50), (2, 0, 200)]
    assert merged.columns == ["contig_idx", "pos", "rank"]


def test_mates_of_rejected_reads_keep_their_flags(spark, folder, tmp_path):
    rows = align_jobs.fastq_to_region_alignments(spark, folder, target=1, output=str(tmp_path / "run")).where("name in ('plain', 'bad', 'good')")
    got = [tuple(r) for r in rows.select("name", "flag", "pos", "mate_pos", "tlen", F.substring("qual", 1, 1)).orderBy("pos").collect()]
    assert got == [("plain", 99, 101, 301, 300, "I"), ("plain", 147, 301, 101, -300, "I"), ("bad", 99, 501, 701, 300, "I"), ("good", 99, 701, 901, 300, "I"), ("good", 147, 901, 701, -300, "I")]
    assert [r.name for r in spark.read.parquet(str(tmp_path / "run/quality_rejects")).collect()] == ["bad"]


def test_align_only_run(spark, folder):
    rows = align_jobs.align_only_routed(spark, folder, target=1).where("name = 'bad'").orderBy("pos")
    assert [(r.flag, r.pos, r.mapq, r.cigar, r.qual[-1]) for r in rows.collect()] == [(99, 501, 60, "100M", "h"), (147, 701, 60, "100M", ";")]


def test_reads_to_variants(spark, folder, tmp_path):
    out = str(tmp_path / "run")
    calls = variant_jobs.fastq_to_variants(spark, folder, read_group={"sample": "me"}, output=out).collect()
    assert [(r.sample, r.contig, r.pos, r.ref, r.genotype, r.depth, r.alt_depth) for r in calls] == [("me", "c1", 3050, GENOME[3049], "0/1", 12, 6)]
    lines = [r.value for r in spark.read.text(f"{out}/variants").collect()]
    assert f"##contig=<ID=c1,length={len(GENOME)}>" in lines and any(x.endswith("FORMAT\tme") for x in lines)
    assert [x.split("\t")[:2] + x.split("\t")[-1:] for x in lines if x[0] != "#"] == [["c1", "3050", "0/1:6,6"]]
