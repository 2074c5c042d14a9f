"""Text inputs and outputs: FASTA, FASTQ, SAM, BED and .dict. All sequences,
names and qualities below are made up for the tests; some lines are broken
on purpose."""



import pytest

from strandline.sinks.fastq import mate_fastq
from strandline.sinks.sam import sam_lines
from strandline.sources.fastq import ingest_fastq, read_fastq_text
from strandline.sources.sam import ingest_sam_text, sam_quarantine
from tests.builders import aln, contigs


def _lines(spark, file, text):
    rows = [(file, i + 1, line) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "file string, line_no long, line string")


def test_fastq_text_records_and_pairing(spark):
    text = "\n".join([
        "@p1/1", "ACGT", "+", "@III",
        "@p1/2", "TTGA", "+p1/2", "IIII",
        "@q 1:N:0:AC", "ACG", "+", "II",
        "@q 2:N:0:AC", "ACG", "+", "III",
        "@odd", "GGGG", "+", "IIII",
    ])
    recs = read_fastq_text(_lines(spark, "r.fq", text))
    typed = sorted((r.ordinal, r.name, r.mate) for r in ingest_fastq(recs).collect())
    assert typed == [(0, "p1", 1), (1, "p1", 2), (3, "q", 0), (4, "odd", 0)]
    out = sorted((r.output, r.rank, r.name) for r in mate_fastq(ingest_fastq(recs)).collect())
    assert out == [(0, 0, "q"), (0, 1, "odd"), (1, 0, "p1"), (2, 0, "p1")]


def test_sam_round_trip(spark):
    c = contigs(spark, [("chr1", 1000), ("chr2", 500)])
    rg = spark.createDataFrame([("g1", "@RG\tID:g1\tSM:s")], "id string, header_line string")
    a = aln(spark, [
        {"name": "a", "flag": 99, "contig": "chr1", "pos": 10, "cigar": "4M", "mate_contig": "chr1", "mate_pos": 50, "tlen": 44,
         "seq": "ACGT", "qual": "IIII", "read_group": "g1", "tags": [("NM", "i", "0"), ("XA", "Z", "chr2,+5,4M,1;")]},
        {"name": "b", "flag": 4, "contig": None, "pos": None, "cigar": None, "seq": "AC", "qual": "II", "read_group": None},
    ])
    lines = sam_lines(a, c, rg).orderBy("line_no")
    text = [r.line for r in lines.collect()]
    assert text[:4] == ["@HD\tVN:1.6", "@SQ\tSN:chr1\tLN:1000", "@SQ\tSN:chr2\tLN:500", "@RG\tID:g1\tSM:s"]
    assert text[4] == "a\t99\tchr1\t10\t60\t4M\t=\t50\t44\tACGT\tIIII\tRG:Z:g1\tNM:i:0\tXA:Z:chr2,+5,4M,1;"
    back = _lines(spark, "x.sam", "\n".join(text + ["short\tline", "c\t0\tchr1\tX\t60\t4M\t*\t0\t0\tACGT\tIIII"]))
    parsed = {r.name: r for r in ingest_sam_text(back, c).collect()}
    assert parsed["a"].mate_contig == "chr1" and parsed["a"].read_group == "g1"
    assert [tuple(t) for t in parsed["a"].tags] == [("NM", "i", "0"), ("XA", "Z", "chr2,+5,4M,1;")]
    assert parsed["b"].contig is None and parsed["b"].pos is None and parsed["b"].contig_idx is None
    bad = sorted(r.reason for r in sam_quarantine(back).collect())
    assert bad == ["bad_position", "too_few_fields"]



def test_sam_parts_are_one_file(spark, tmp_path):
    """Header lines come once, before all records (rows made up for the test)."""
    from strandline.sinks.sam import write_sam
    from tests.builders import aln, contigs

    records = aln(spark, [{"name": f"r{i:02}", "flag": 0, "contig": "b" if i % 2 else "a", "pos": 50 - i, "cigar": "100M"} for i in range(40)])
    groups = spark.createDataFrame([("y", "@RG\tID:y"), ("x", "@RG\tID:x")], "id string, header_line string")
    write_sam(records, contigs(spark, [("a", 500), ("b", 400)]), groups, f"{tmp_path}/sam")
    lines = [x for part in sorted((tmp_path / "sam").glob("part-*")) for x in part.read_text().splitlines()]
    assert lines[:5] == ["@HD\tVN:1.6", "@SQ\tSN:a\tLN:500", "@SQ\tSN:b\tLN:400", "@RG\tID:x", "@RG\tID:y"]
    places = [(x.split("\t")[2], int(x.split("\t")[3])) for x in lines[5:]]
    assert len(places) == 40 and places == sorted(places)
