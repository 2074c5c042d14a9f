"""A made-up aligner script stands in for a real aligner: it reports every
read unmapped, except reads whose sequence starts with 'AC', which it places
on chr1 at position 7. The test checks the plumbing, not alignment."""

import sys
import textwrap

from strandline.operators.external import align_with

FAKE_ALIGNER = textwrap.dedent(
    """
    import sys
    print("@HD\\tVN:1.6")
    print("@SQ\\tSN:chr1\\tLN:1000")
    lines = sys.stdin.read().split("\\n")
    for i in range(0, len(lines) - 3, 4):
        name, seq, qual = lines[i][1:], lines[i + 1], lines[i + 3]
        if seq.startswith("AC"):
            print(f"{name}\\t0\\tchr1\\t7\\t60\\t{len(seq)}M\\t*\\t0\\t0\\t{seq}\\t{qual}\\tNM:i:0")
        else:
            print(f"{name}\\t4\\t*\\t0\\t0\\t*\\t*\\t0\\t0\\t{seq}\\t{qual}")
    print("broken\\tline")
    """
)


def test_align_with_external_program(spark, tmp_path):
    script = tmp_path / "fake_aligner.py"
    script.write_text(FAKE_ALIGNER)
    reads = spark.createDataFrame(
        [("f", 0, "r1", 1, "ACGT", "IIII"), ("f", 1, "r1", 2, "TTTT", "IIII"), ("f", 2, "r2", 0, "ACCA", "IIII")],
        "file string, ordinal long, name string, mate int, seq string, qual string",
    )
    contigs = spark.createDataFrame([(0, "chr1", 1000)], "contig_idx int, contig string, length long")
    recs, bad = align_with(reads, [sys.executable, str(script)], contigs, partitions=2)
    got = sorted((r.name, r.flag, r.contig, r.pos, r.cigar, r.contig_idx) for r in recs.collect())
    assert got == [("r1", 0, "chr1", 7, "4M", 0), ("r1", 4, None, None, None, None), ("r2", 0, "chr1", 7, "4M", 0)]
    assert [r.reason for r in bad.collect()] == ["too_few_fields", "too_few_fields"]
