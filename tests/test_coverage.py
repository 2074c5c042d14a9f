"""Depth over capture targets against a count base by base."""

import re
from collections import defaultdict

from strandline.operators import coverage
from tests.builders import aln, contigs


def test_depth_counts_fragments_once(spark):
    # Made-up records: overlapping mates, a deletion, an intron, clips, a
    # repeated record, a duplicate and one that runs past the contig.
    placed = [
        ("a", 99, "c", 11, "20M"), ("a", 147, "c", 21, "20M"), ("b", 0, "c", 15, "5M4D5M3N2M"), ("b", 0, "c", 15, "5M4D5M3N2M"),
        ("d", 1024, "c", 11, "30M"), ("e", 16, "c", 90, "3S20M"), ("f", 0, "c", 12, "4=2I1X3M"), ("g", 4, None, None, None), ("h", 0, "other", 11, "20M"),
    ]
    records = aln(spark, [dict(name=n, flag=f, contig=c, pos=p, cigar=g) for n, f, c, p, g in placed])
    lines = [(1, "c", 10, 35, "x"), (2, "c", 10, 35, None), (3, "c", 85, 120, "end"), (4, "c", 50, 60, "empty"), (5, "c", 105, 110, "beyond"), (6, "c", 18, 18, "one")]
    targets = spark.createDataFrame(lines, "line_no long, contig string, start long, end long, name string")

    fragments = defaultdict(set)
    for name, flag, contig, pos, cigar in placed:
        if contig != "c" or flag & (4 | 256 | 1024 | 2048):
            continue
        for n, op in re.findall(r"(\d+)(.)", cigar):
            if op in "M=X":
                for at in range(pos, min(pos + int(n), 101)):
                    fragments[at].add(name)
            pos += int(n) if op in "M=XDN" else 0
    expected = []
    for line_no, contig, start, end, name in lines:
        depth = [len(fragments[at]) for at in range(start, end + 1)]
        expected.append((line_no, contig, start, end, name, len(depth), sum(depth) / len(depth), sum(d >= 1 for d in depth), sum(d >= 2 for d in depth)))
    got = coverage.target_coverage(records, targets, contigs(spark, [("c", 100), ("other", 50)]), min_depth=2)
    assert sorted(tuple(r) for r in got.collect()) == expected
